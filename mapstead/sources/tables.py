"""Versioned Parquet catalog tables with comments, supporting atomic overwrite and append.

Each write creates a new folder, and the catalog entry points to the current version's folders::

    <location>/<table>/_versions/000002.json
                      /v000001-<name>/part-*.parquet
                      /v000001-<name>/_meta/envelopes/    bounding boxes of this folder's files
                      /v000002-<name>/...

Until superseded rows are compacted away, the entry is a view that filters them out (merge-on-read).
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mapstead.functions import boxes
from mapstead.model.drift import validate_schema
from mapstead.model.layers import LayerSpec
from mapstead.operators.clustering import (
    SOURCE_ROW_COLUMN,
    Clustering,
    file_count,
    repartition_unclustered,
    get_size_weighted_boxes,
)
from mapstead.settings import ROWS_PER_FILE
from mapstead.sources.folders import Folder
from mapstead.sources.versions import Batch, Version, Versions
from mapstead.workspace import new_folder, remove_if_owned

log = logging.getLogger(__name__)

DEFAULT_CATALOG = "spark_catalog"
DEFAULT_SCHEMA = "map_features"

# Table property keys.
SRID_PROPERTY = "geometry.srid"
CLUSTERING_PROPERTY = "clustering.keys"
RELEASE_PROPERTY = "source.release"

ENVELOPES = "_meta/envelopes"

# Two partition columns, and the column for the version at which a change supersedes older rows.
SHARD, BATCH, SINCE = "_shard", "_batch", "_since"

MANIFEST_COLUMNS = "file_name string, row_count bigint, " + ", ".join(
    f"{field} double" for field in boxes.BBOX_FIELDS
)

# The parent folder of a file in the manifest.
FILE_FOLDER_SQL = "regexp_replace(file_name, '/[^/]*$', '')"

# The shard number parsed from a row's file path. Predicates on it prune files from the scan.
FILE_SHARD_SQL = (
    f"try_cast(regexp_extract(_metadata.file_path, '/{SHARD}=([^/]*)') AS BIGINT)"
)


def quote_identifier(*names: str) -> str:
    """Build a backtick-quoted, multi-part SQL identifier."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def with_column_metadata(df: DataFrame, schema: StructType) -> DataFrame:
    """Attach the declared comments and coordinate system, so they persist in the written files."""
    current_metadata = {field.name: field.metadata for field in df.schema}
    stale_fields = [
        field for field in schema if current_metadata[field.name] != field.metadata
    ]
    updates = {
        f.name: F.expr(quote_identifier(f.name)).alias(f.name, metadata=f.metadata)
        for f in stale_fields
    }
    return df.withColumns(updates) if updates else df


@dataclass(frozen=True)
class Target:
    """The catalog and schema that tables are written to. Files go to the schema's location."""

    spark: SparkSession
    catalog: str = DEFAULT_CATALOG
    schema: str = DEFAULT_SCHEMA
    location: str | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str = "features") -> "Target":
        """Return a target for a new, empty schema in the cluster's shared folder."""
        location = Folder(spark, new_folder(spark, purpose))
        return cls(
            spark, schema=location.name.replace("-", "_"), location=location.path
        )

    @cached_property
    def folder(self) -> Folder:
        """The root folder for table data. Creates the schema if it does not exist."""
        create_sql = (
            f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(self.catalog, self.schema)}"
        )
        if self.location:
            self.spark.sql(f"{create_sql} LOCATION :path", {"path": self.location})
            return Folder(self.spark, self.location)
        self.spark.sql(create_sql)
        database = self.spark.catalog.getDatabase(
            quote_identifier(self.catalog, self.schema)
        )
        return Folder(self.spark, database.locationUri)

    def qualified(self, table: str) -> str:
        """Return a table's fully qualified name, quoted for use in SQL."""
        return quote_identifier(self.catalog, self.schema, table)

    def table(self, layer: LayerSpec, min_files: int = 1) -> "ClusteredTable":
        """Return a handle to a layer's landed table, which may not exist yet."""
        return ClusteredTable(
            self,
            layer.name,
            layer.table_schema,
            layer.description,
            min_files,
            layer.is_detailed,
        )


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Return a table's properties from the catalog."""
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())


def write_sharded(df: DataFrame, shard: Column, folder: Folder) -> None:
    """Write ``df`` partitioned by shard. Rebalancing splits large shards across several tasks."""
    sharded = df.withColumn(SHARD, shard).hint("rebalance", SHARD)
    sharded.write.parquet(folder.path, partitionBy=SHARD)


def _supersedes_sql(key: Sequence[str]) -> str:
    """Build the join condition: change ``new`` has the key of row ``old`` and a later version."""
    row_version = r"int(regexp_extract(old._metadata.file_path, '.*/v([0-9]+)-'))"
    key_conditions = (
        f"{quote_identifier('new', name)} = {quote_identifier('old', name)}"
        for name in key
    )
    return " AND ".join((*key_conditions, f"new.{SINCE} > {row_version}"))


@dataclass(frozen=True)
class StoredTable:
    """A table with a declared schema and comments, partitioned by ``shard`` (integer SQL)."""

    target: Target
    name: str
    schema: StructType
    description: str
    _: KW_ONLY
    shard: str = "0"

    @property
    def spark(self) -> SparkSession:
        return self.target.spark

    @property
    def full_name(self) -> str:
        return self.target.qualified(self.name)

    @cached_property
    def versions(self) -> Versions:
        return Versions(self.target.folder / self.name)

    def read(self) -> DataFrame:
        """Read the current version through the catalog; empty if nothing has been committed."""
        if not self.spark.catalog.tableExists(self.full_name):
            version = self.versions.current()
            if not version.parts:
                return self._rows(version, [])
            self.register(version)
        return self.spark.table(self.full_name)

    def read_shards(self, predicate: Callable[[Column], Column]) -> DataFrame:
        """Read the shards whose number satisfies ``predicate``."""
        version = self.versions.current()
        return self._rows(version, version.parts, predicate(F.expr(FILE_SHARD_SQL)))

    def open(self, paths: Sequence[str], schema: StructType | str) -> DataFrame:
        """Read the given table folders or files directly, including any superseded rows."""
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", "true")
        return reader.parquet(*((self.versions.root / path).path for path in paths))

    def replace(
        self, df: DataFrame, release: str | None = None, update: str | None = None
    ) -> None:
        """Atomically overwrite the table and reset its batch history."""
        self.commit(Version(release=release, update=update, settled=[self.write(df)]))

    def append(self, batch: Batch, df: DataFrame, row_count: int | None = None) -> None:
        """Append a batch idempotently, leaving existing files unchanged."""
        if not self.has_applied(batch):
            self.commit(
                self.versions.current().adding(batch, [self.write(df, row_count)])
            )

    def has_applied(self, batch: Batch) -> bool:
        """Return whether a batch was committed; if so, sync the catalog to the current version."""
        version = self.versions.current()
        if version.has(batch):
            self.register(version)
        return version.has(batch)

    def rewrite(self) -> None:
        """Compact the whole table, dropping superseded rows."""
        current = self.versions.current()
        part = self.write(self._rows(current, current.parts))
        ledger = [*current.ledger, *current.changes]
        self.commit(
            replace(current, settled=[part], recent=[], changes=[], ledger=ledger)
        )

    def settle(self, min_parts: int = 1) -> list[str]:
        """Compact the folders added since the last compaction, if there are at least ``min_parts``.

        No other data is read or changed. Returns the folders written.
        """
        current = self.versions.current()
        if len(current.recent) < min_parts:
            return []
        part = self.write(self._rows(current, current.recent))
        self.commit(replace(current, settled=[*current.settled, part], recent=[]))
        return [part]

    def clean(self) -> list[Folder]:
        """Delete unreferenced folders written by this process, and return those from earlier runs.

        Call this only when no job is writing the table or still reading an earlier version.
        """
        return [
            folder for folder in self.versions.unused() if not remove_if_owned(folder)
        ]

    def write(self, df: DataFrame, row_count: int | None = None) -> str:
        """Validate the schema, write ``df`` to a new uncommitted folder and return its name."""
        validate_schema(
            self.name, df.drop(SOURCE_ROW_COLUMN, BATCH).schema, self.schema
        )
        folder = self.versions.new_folder()
        self._fill(folder, with_column_metadata(df, self.schema), row_count)
        return folder.name

    def commit(self, *versions: Version) -> None:
        """Commit the versions in order and register the latest in the catalog."""
        *_, latest = map(self.versions.commit, versions)
        log.info("%s: committed version %d", self.name, latest.number)
        self.register(latest)

    def register(self, version: Version) -> None:
        """Register a version in the catalog, with the declared comments and table properties."""
        spark, name = self.spark, self.full_name
        entry_type = "VIEW" if version.changes else "TABLE"
        entry = (
            spark.catalog.getTable(name) if spark.catalog.tableExists(name) else None
        )
        if entry and (entry.tableType == "VIEW") != (entry_type == "VIEW"):
            if entry.tableType == "MANAGED":
                raise ValueError(
                    f"{name} is a managed table, which this library did not make"
                )
            spark.sql(f"DROP {'TABLE' if entry_type == 'VIEW' else 'VIEW'} {name}")
        if version.changes:
            self._register_view(version)
        else:
            self._point(name, version.parts, self.schema, self.description)
            if entry and not version.recent:
                self._update_comments()
        if entry and entry.tableType == "VIEW":
            self._forget_earlier_entries(version)
        if properties := self._properties(version):
            assignments = ", ".join(f"'{key}' = ?" for key in properties)
            spark.sql(
                f"ALTER {entry_type} {name} SET TBLPROPERTIES ({assignments})",
                list(properties.values()),
            )

    def _properties(self, version: Version) -> dict[str, str]:
        return {RELEASE_PROPERTY: version.release} if version.release else {}

    def _change_schema(self, version: Version) -> StructType:
        return StructType([self.schema[name] for name in version.key]).add(
            SINCE, "integer"
        )

    def _rows(
        self, version: Version, paths: Sequence[str], file_filter: Column | None = None
    ) -> DataFrame:
        """Read the files under ``paths`` that match ``file_filter``, excluding superseded rows."""
        df = self.open(paths, self.schema).alias("old")
        if paths and file_filter is not None:
            df = df.where(file_filter)
        if not (paths and version.changes):
            return df
        changes = self.open(version.changes, self._change_schema(version)).alias("new")
        return df.join(changes, F.expr(_supersedes_sql(version.key)), "left_anti")

    def _point(
        self, name: str, parts: Sequence[str], schema: StructType, description: str
    ) -> None:
        pattern = parts[0] if len(parts) == 1 else "{" + ",".join(parts) + "}"
        spark = self.spark
        path = (self.versions.root / pattern).path
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {name} SET LOCATION :path", {"path": path})
        else:
            spark.catalog.createTable(
                name, path, "parquet", schema, description, recursiveFileLookup="true"
            )

    def _register_view(self, version: Version) -> None:
        """Register a view over two new backing tables, so readers switch to both atomically.

        The view has no join hint, since Spark measures the size of the changed keys on each read.
        """
        rows_table, changes_table = map(
            self.target.qualified, self._entries_behind(version)
        )
        self._point(
            rows_table,
            version.parts,
            self.schema,
            f"All stored rows behind {self.name}.",
        )
        self._point(
            changes_table,
            version.changes,
            self._change_schema(version),
            "Keys of changed rows.",
        )
        self.spark.sql(
            f"""CREATE OR REPLACE VIEW {self.full_name} COMMENT :description AS
                SELECT old.* FROM {rows_table} AS old
                LEFT ANTI JOIN {changes_table} AS new ON {_supersedes_sql(version.key)}""",
            {"description": self.description},
        )

    def _entries_behind(self, version: Version) -> list[str]:
        return [
            f"{self.name}__v{version.number}_{suffix}" for suffix in ("rows", "changes")
        ]

    def _forget_earlier_entries(self, version: Version) -> None:
        """Drop the backing tables of earlier views from the catalog, keeping their data files."""
        schema = quote_identifier(self.target.catalog, self.target.schema)
        for entry in self.spark.catalog.listTables(schema, f"{self.name}__v*"):
            if (
                entry.tableType == "EXTERNAL"
                and entry.name not in self._entries_behind(version)
            ):
                self.spark.sql(f"DROP TABLE {self.target.qualified(entry.name)}")

    def _update_comments(self) -> None:
        """Sync the catalog's table and column comments with the declared ones."""
        spark, name = self.spark, self.full_name
        spark.sql(f"COMMENT ON TABLE {name} IS :text", {"text": self.description})
        for stored, declared in zip(spark.table(name).schema, self.schema):
            if stored.metadata.get("comment") != declared.metadata["comment"]:
                alter_sql = f"ALTER TABLE {name} ALTER COLUMN {quote_identifier(declared.name)} COMMENT :text"
                spark.sql(alter_sql, {"text": declared.metadata["comment"]})

    def _fill(self, folder: Folder, df: DataFrame, row_count: int | None) -> None:
        write_sharded(df, F.expr(self.shard), folder)


class PartialScan(NamedTuple):
    """The rows returned by a pruned scan, with the number of files opened and skipped."""

    rows: DataFrame
    files_opened: int
    files_skipped: int


@dataclass(frozen=True)
class ClusteredTable(StoredTable):
    """A table clustered by its bbox columns, with a manifest of per-file envelopes.

    Files are balanced by row count, or by size with ``by_bytes``, which requires measuring the
    geometries first.
    """

    min_files: int = 1
    by_bytes: bool = False

    def manifest(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Return the ``file_name``, ``row_count`` and envelope of each non-empty data file."""
        parts = self.versions.current().parts if parts is None else parts
        manifest_paths = sorted({f"{part.split('/')[0]}/{ENVELOPES}" for part in parts})
        return self.open(manifest_paths, MANIFEST_COLUMNS).where(
            F.expr(FILE_FOLDER_SQL).isin(list(parts))
        )

    def scan_files(
        self, filter_manifest: Callable[[DataFrame], DataFrame]
    ) -> PartialScan:
        """Read only the files that ``filter_manifest`` selects from the manifest.

        File names are collected to the driver, where Spark needs them to plan any scan.
        """
        version = self.versions.current()
        if not version.parts:
            raise FileNotFoundError(f"Table {self.full_name} has not been written yet")
        manifest = self.manifest(version.parts)
        file_names = (
            filter_manifest(manifest)
            .select("file_name")
            .distinct()
            .toArrow()[0]
            .to_pylist()
        )
        files_skipped = manifest.count() - len(file_names)
        log.info(
            "%s: opening %d files, skipping %d",
            self.name,
            len(file_names),
            files_skipped,
        )
        return PartialScan(
            self._rows(version, file_names), len(file_names), files_skipped
        )

    def scan(self, window: boxes.Box) -> PartialScan:
        """Read the rows whose bbox intersects a window, pruning files by their envelopes."""
        scan = self.scan_files(
            lambda files: files.where(boxes.intersects(boxes.FLAT_BOX_SQL, window.sql))
        )
        return scan._replace(
            rows=scan.rows.where(
                boxes.intersects_unvalidated(boxes.FLAT_BOX_SQL, window.sql)
            )
        )

    def arrange(
        self, df: DataFrame, weighted_df: DataFrame, weighted_count: int
    ) -> DataFrame:
        """Repartition ``df`` into one partition per output file, balanced using ``weighted_df``."""
        clustering = Clustering.fitted(weighted_df, weighted_count, self.min_files)
        return clustering.arrange(df, BATCH if BATCH in df.columns else None)

    def _properties(self, version: Version) -> dict[str, str]:
        srid = str(self.schema["geometry"].metadata["srid"])
        spatial_properties = {
            SRID_PROPERTY: srid,
            CLUSTERING_PROPERTY: ",".join(boxes.BBOX_FIELDS),
        }
        return super()._properties(version) | spatial_properties

    def _fill(self, folder: Folder, df: DataFrame, row_count: int | None) -> None:
        """Write the data files, then compute their envelopes from the written bbox columns.

        The output is partitioned by the ``BATCH`` column if it is present.
        """
        if self.by_bytes:
            weighted_df, weighted_count = get_size_weighted_boxes(df)
        else:
            weighted_df = df
            weighted_count = df.count() if row_count is None else row_count
        partition_col = BATCH if BATCH in df.columns else None
        self.arrange(df, weighted_df, weighted_count).write.parquet(
            folder.path, partitionBy=partition_col
        )
        file_name = F.regexp_extract("_metadata.file_path", f"{folder.name}/.*", 0)
        envelopes = (
            self.open([folder.name], self.schema)
            .select(file_name.alias("file_name"), *boxes.BBOX_FIELDS)
            .coalesce(max(1, weighted_count // ROWS_PER_FILE(self.spark)))
            .groupBy("file_name")
            .agg(F.count("*").alias("row_count"), *boxes.bounds_aggregates())
        )
        envelopes.write.parquet((folder / ENVELOPES).path)


class UnclusteredTable(ClusteredTable):
    """A baseline table without spatial clustering, used to measure the benefit of clustering."""

    def arrange(
        self, df: DataFrame, weighted_df: DataFrame, weighted_count: int
    ) -> DataFrame:
        return repartition_unclustered(
            df, file_count(self.spark, weighted_count, self.min_files)
        )
