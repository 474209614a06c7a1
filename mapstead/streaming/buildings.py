"""Streaming jobs that append building deliveries or upsert them into a table of current records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from mapstead.functions import boxes
from mapstead.model.layers import BUILDINGS, ID, VERSION
from mapstead.operators.clustering import with_source_row
from mapstead.plans.landing import REGION
from mapstead.plans.updates import as_versioned_table, prepare_delivery_records
from mapstead.sources.inputs import DELIVERY
from mapstead.sources.tables import ClusteredTable, StoredTable, Target
from mapstead.sources.upserts import SETTLE_BATCHES
from mapstead.streaming import files

SCHEMA = StructType([*BUILDINGS.table_schema, DELIVERY])

MAIN_COLUMNS = ("id", "version", "delivery", "class", "height")


class BuildingLanding:
    """Appends every delivered building in the region to a table, clustering each batch's files."""

    def __init__(self, target: Target, region: boxes.Box = REGION):
        self.target, self.region = target, region
        self.table = ClusteredTable(
            target, "delivered_buildings", SCHEMA, BUILDINGS.description
        )

    def start(self, inbox: str, every: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if one exists."""
        stream_df = files.read_file_stream(
            self.target.spark, inbox, "building_deliveries"
        )
        return files.start(
            with_source_row(stream_df), self.target, self.table.name, self.apply, every
        )

    def apply(self, batch_df: DataFrame, number: int) -> None:
        """Append a micro-batch unless already applied, periodically reclustering recent batches."""
        in_region_df = batch_df.where(
            boxes.intersects_unvalidated("bbox", self.region.sql)
        )
        self.table.append(number, prepare_delivery_records(in_region_df))
        self.table.settle(SETTLE_BATCHES)

    def result(self) -> DataFrame:
        """Return the main columns, geometry size and bounding box of every ingested row."""
        size_expr = "length(geometry) AS geometry_bytes"
        return self.table.read().selectExpr(
            *MAIN_COLUMNS, size_expr, *boxes.BBOX_FIELDS
        )


class BuildingUpserts:
    """Keeps the latest record for each building, even when versions arrive out of order.

    The stored table is the only state, so no watermark is needed and late data is never dropped.
    """

    def __init__(self, target: Target):
        self.target = target
        self.table = ClusteredTable(
            target, "current_buildings", SCHEMA, BUILDINGS.description
        )
        self.history = StoredTable(
            target,
            "building_versions",
            StructType([ID, VERSION, DELIVERY]),
            "Every version of a building that has arrived, whether or not it became current.",
        )

    def start(self, inbox: str, every: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if one exists."""
        stream_df = files.read_file_stream(
            self.target.spark, inbox, "building_deliveries"
        )
        return files.start(stream_df, self.target, self.table.name, self.apply, every)

    def apply(self, batch_df: DataFrame, number: int) -> None:
        """Record a micro-batch in the history and upsert it. Each write is idempotent."""
        self.history.append(number, batch_df.select(*self.history.schema.names))
        self.history.settle(SETTLE_BATCHES)
        as_versioned_table(self.table).upsert(
            number, prepare_delivery_records(batch_df)
        )

    def result(self) -> DataFrame:
        """Return each building's current record, distinct version count and first delivery."""
        version_stats = self.history.read().groupBy("id")
        version_stats = version_stats.agg(
            F.expr("int(count(DISTINCT version)) AS versions_seen"),
            F.min("delivery").alias("first_delivery"),
        )
        return self.table.read().select(*MAIN_COLUMNS).join(version_stats, "id")
