"""Streaming aggregations of geocoding requests: hourly counts per country and locality visits.

Requests can arrive days late and must still be counted. Results are therefore stored in tables
that any batch can update, rather than in streaming state that a watermark on ``requested_at`` would
evict. Processed request IDs are also stored in a table, sharded by request day. Duplicates share
that day, so they are detected however late they arrive, and each batch reads only the shards for
its own days.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from mapstead.functions.points import is_valid_position
from mapstead.model.layers import LONG, TEXT, TIME, column
from mapstead.operators.copies import deduplicate_with_counts
from mapstead.operators.skew import Lookup
from mapstead.operators.spatial import PointLocator
from mapstead.sources.tables import StoredTable, Target
from mapstead.sources.upserts import SETTLE_BATCHES, KeyedTable
from mapstead.streaming import files
from mapstead.workspace import materialize

LATENESS_THRESHOLD = "INTERVAL 10 MINUTES"
VISIT_GAP = "30 MINUTES"

SEEN_SCHEMA = StructType(
    [
        column("request_id", LONG, "A request that has been counted."),
        column("requested_at", TIME, "When it was made."),
    ]
)

REQUEST_COUNT = column("request_count", LONG, "Number of different requests.")

HOURLY_SCHEMA = StructType(
    [
        column(
            "hour_start", TIME, "Start of the UTC hour in which the requests were made."
        ),
        column("country", TEXT, "The country they were made in, or 'unlocated'."),
        REQUEST_COUNT,
        column(
            "late_count", LONG, "How many of them were received over ten minutes later."
        ),
    ]
)

VISITS_SCHEMA = StructType(
    [
        column("device_id", LONG, "The device that sent the requests."),
        column("area_id", TEXT, "The locality they were made in."),
        column("first_at", TIME, "When the visit's first request was made."),
        column("last_at", TIME, "When its last request so far was made."),
        REQUEST_COUNT,
    ]
)


def _day_sql(timestamp_col: str) -> str:
    """Return a SQL expression that converts a timestamp to UTC days since the Unix epoch."""
    return f"floor(unix_seconds({timestamp_col}) / 86400)"


class RequestJob(ABC):
    """Base job that applies deduplicated requests to a table. Areas are prepared only once."""

    def __init__(self, table: StoredTable, key: Sequence[str], areas_df: DataFrame):
        self.target = table.target
        self.table = table
        self.key = key
        self.locator = PointLocator(areas_df)
        description = f"The requests that {table.name} has counted."
        day_expr = _day_sql("requested_at")
        self.seen = StoredTable(
            self.target, f"{table.name}_seen", SEEN_SCHEMA, description, shard=day_expr
        )

    def start(self, inbox: str, every: str | None = None) -> StreamingQuery:
        """Start the streaming query or resume from its checkpoint. Files may arrive in any order."""
        stream_df = files.read_file_stream(self.target.spark, inbox, "geocode_requests")
        return files.start(stream_df, self.target, self.table.name, self.apply, every)

    def apply(self, batch_df: DataFrame, number: int) -> None:
        """Deduplicate a micro-batch and apply it to the table, unless already applied.

        Request IDs are recorded last, so a batch replayed after an interruption treats the same
        requests as new.
        """
        if self.seen.has_applied(number):
            return
        days = list(batch_df.selectExpr(f"collect_set({self.seen.shard})").first()[0])
        seen_df = self.seen.read_shards(lambda day: day.isin(days))
        requests_df = materialize(
            batch_df.distinct().join(seen_df, "request_id", "left_anti")
        )
        if not self.table.has_applied(number):
            changes_df = self.changes(requests_df, days)
            KeyedTable(self.table, self.key).revise(
                number, changes_df, removed=F.col("gone")
            )
        self.seen.append(number, requests_df.select(*SEEN_SCHEMA.names))
        self.seen.settle(SETTLE_BATCHES)

    @abstractmethod
    def changes(self, requests_df: DataFrame, days: list[int]) -> DataFrame:
        """Return a row per key changed by the requests on ``days``. ``gone`` marks deletes."""

    def result(self) -> DataFrame:
        """Return the current contents of the table."""
        return self.table.read()


class HourlyCountryCounts(RequestJob):
    """Counts requests per hour and country, using the lowest code where territories overlap."""

    def __init__(self, target: Target, countries: DataFrame):
        description = "Geocoding requests per hour and country."
        day_expr = _day_sql("hour_start")
        table = StoredTable(
            target, "hourly_requests", HOURLY_SCHEMA, description, shard=day_expr
        )
        super().__init__(table, ["hour_start", "country"], countries)

    def changes(self, requests_df: DataFrame, days: list[int]) -> DataFrame:
        """Add the batch's counts to the stored counts for the same hour and country."""
        requests_df = requests_df.select(
            "request_id",
            F.window("requested_at", "1 hour")["start"].alias("hour_start"),
            F.expr(f"received_at > requested_at + {LATENESS_THRESHOLD} AS late"),
            "lon",
            "lat",
        )
        request_cols = ["request_id", "hour_start", "late"]
        increments_df = (
            self.locator.covering(requests_df.where(is_valid_position()))
            .select(*request_cols, "country")
            .unionByName(requests_df.select(*request_cols), allowMissingColumns=True)
            .groupBy(*request_cols)
            .agg(F.expr("nvl(min(country), 'unlocated') AS country"))
            .selectExpr(*self.key, "1L AS request_count", "bigint(late) AS late_count")
        )
        stored_df = self.table.read_shards(lambda day: day.isin(days))
        return (
            increments_df.unionByName(
                stored_df.withColumn("stored", F.lit(True)), allowMissingColumns=True
            )
            .groupBy(*self.key)
            .agg(
                F.sum("request_count").alias("request_count"),
                F.sum("late_count").alias("late_count"),
                F.expr("bool_or(stored IS NULL) AS changed"),
            )
            .where("changed")
            .withColumn("gone", F.lit(False))
        )


class LocalityVisits(RequestJob):
    """Sessionizes requests by device and locality. A gap of over 30 minutes starts a new visit."""

    def __init__(self, target: Target, localities: DataFrame):
        description = (
            "Visits of devices to localities. A late request may extend or join visits."
        )
        table = StoredTable(
            target,
            "locality_visits",
            VISITS_SCHEMA,
            description,
            shard=_day_sql("last_at"),
        )
        areas_df = deduplicate_with_counts(localities, "area_id").drop("copies")
        super().__init__(table, ["device_id", "area_id", "first_at"], areas_df)

    def _stays(self, requests_df: DataFrame) -> DataFrame:
        """Pre-aggregate requests into 30-minute windows, each of which belongs to a single visit.

        This leaves at most 48 rows to sort per device, day and locality, regardless of volume.
        """
        valid_df = requests_df.where(
            is_valid_position() & F.isnotnull("device_id")
        ).drop("received_at")
        return (
            self.locator.covering(valid_df)
            .groupBy("request_id", "device_id", "requested_at")
            .agg(F.min("area_id").alias("area_id"))
            .groupBy("device_id", "area_id", F.window("requested_at", VISIT_GAP))
            .agg(
                F.min("requested_at").alias("first_at"),
                F.max("requested_at").alias("last_at"),
                F.count("*").alias("request_count"),
            )
            .drop("window")
        )

    def changes(self, requests_df: DataFrame, days: list[int]) -> DataFrame:
        """Merge the batch's partial visits with the stored visits they may extend."""
        session_key = ["device_id", "area_id"]
        gap = F.expr(f"INTERVAL {VISIT_GAP}")
        partial_visits = Lookup(self._stays(requests_df))
        # Look back one day from the batch's first day; visits that ended earlier cannot be extended.
        open_visits_df = self.table.read_shards(
            lambda day: day >= F.lit(min(days, default=None)) - 1
        )
        intervals_df = partial_visits.join(
            open_visits_df, session_key, "left_semi"
        ).withColumn("stored", F.lit(True))
        intervals_df = intervals_df.unionByName(
            partial_visits.rows, allowMissingColumns=True
        )

        window_spec = Window.partitionBy(*session_key).orderBy("first_at", "last_at")
        prev_max_end = F.max("last_at").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        visits_df = (
            intervals_df.withColumn("opens", F.col("first_at") > prev_max_end + gap)
            .withColumn("visit", F.count_if("opens").over(window_spec))
            .groupBy(*session_key, "visit")
            .agg(
                F.min("first_at").alias("begin"),
                F.max("last_at").alias("last_at"),
                F.sum("request_count").alias("request_count"),
                F.expr("collect_list(nvl2(stored, first_at, NULL)) AS stored_as"),
                F.expr("bool_or(stored IS NULL) AS changed"),
            )
        )
        # Delete a stored visit's old row if it now starts earlier or merged into an earlier visit.
        return (
            visits_df.where("changed")
            .withColumn(
                "first_at", F.expr("explode(array_union(array(begin), stored_as))")
            )
            .withColumn("gone", F.expr("first_at != begin"))
        )
