"""Source releases: Parquet folders ``<root>/release/<name>/theme=<theme>/type=<type>``."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mapstead.model.drift import validate_schema
from mapstead.model.layers import LayerSpec
from mapstead.sources.folders import Folder
from mapstead.workspace import run_concurrently

DEFAULT_RELEASE = "2026-06-17.0"

# Format schemas for comparison: only field names, order and types, with no truncation.
_SCHEMA_TO_STRING_OPTIONS = {
    "show_field_metadata": False,
    "show_schema_metadata": False,
    "element_size_limit": 1 << 20,
}

INVENTORY_COLUMNS = """release string, theme string, type string, row_count bigint,
    column_names string, is_latest boolean, file_count bigint"""


@dataclass(frozen=True)
class Release:
    """A pinned release under a source root."""

    root: str
    name: str = DEFAULT_RELEASE

    def folder(self, layer: LayerSpec) -> str:
        """Return the path of a layer's partition folder."""
        return f"{self.root.rstrip('/')}/release/{self.name}/theme={layer.theme}/type={layer.type}"

    def read(self, spark: SparkSession, layer: LayerSpec) -> DataFrame:
        """Read a layer after validating that every file exactly matches the declared schema.

        Only the leaf folder is read, so partition discovery adds no ``theme`` or ``type`` column.
        """
        folder = Folder(spark, self.folder(layer))
        sample_paths = _one_file_per_schema(folder) if folder.exists() else []
        if not sample_paths:
            raise FileNotFoundError(
                f"Release {self.name} has no {layer.name} in {folder.path}"
            )
        for path in sample_paths:
            actual_schema = spark.read.parquet(path).schema
            validate_schema(
                f"{layer.name}, file {path}", actual_schema, layer.source_schema
            )
        return spark.read.schema(layer.source_schema).parquet(folder.path)


def _arrow_can_open(folder: Folder) -> bool:
    try:
        fs, path = FileSystem.from_uri(quote(folder.uri, safe="/:=@"))
        return fs.get_file_info(path).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _one_file_per_schema(folder: Folder) -> list[str]:
    """Read all Parquet footers in a Spark job and return the first path for each distinct schema.

    If Arrow can access the file system, tasks fetch only the footers. Otherwise Spark loads whole
    files, which is slower but works on any file system that Spark supports.
    """

    def read_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if "content" in batch.schema.names:
                sources = (
                    pa.BufferReader(content.as_buffer()) for content in batch["content"]
                )
            else:
                sources = (
                    quote(path, safe="/:=@") for path in batch["path"].to_pylist()
                )
            schemas = [
                pq.read_schema(source).to_string(**_SCHEMA_TO_STRING_OPTIONS)
                for source in sources
            ]
            yield pa.record_batch(
                {"schema": pa.array(schemas, pa.string()), "path": batch["path"]}
            )

    files = folder.files().select(
        "path", *([] if _arrow_can_open(folder) else ["content"])
    )
    footers = files.mapInArrow(read_schemas, "schema string, path string")
    first_paths = footers.groupBy("schema").agg(F.min("path"))
    return sorted(path for _, path in first_paths.collect())


def inventory(spark: SparkSession, root: str) -> DataFrame:
    """Return the row count, file count and columns per release, theme and type under ``root``."""

    def summarize_folder(folder: Folder) -> DataFrame:
        release, theme, feature_type = (
            part.rpartition("=")[2] for part in folder.path.split("/")[-3:]
        )
        df = spark.read.parquet(folder.path)
        rows_and_files = df.selectExpr("true AS is_row").union(
            folder.files().selectExpr("false")
        )
        return rows_and_files.select(
            F.lit(release).alias("release"),
            F.lit(theme).alias("theme"),
            F.lit(feature_type).alias("type"),
            F.expr("count_if(is_row) AS row_count"),
            F.lit(",".join(df.columns)).alias("column_names"),
            F.lit(None).alias("is_latest"),
            F.expr("count_if(NOT is_row) AS file_count"),
        )

    summaries = run_concurrently(
        spark, summarize_folder, Folder(spark, root).glob("release/*/theme=*/type=*"), 8
    )
    if not summaries:
        return spark.createDataFrame([], INVENTORY_COLUMNS)
    latest = F.max("release").over(Window.partitionBy("theme", "type"))
    return reduce(DataFrame.union, summaries).withColumn(
        "is_latest", F.col("release") == latest
    )
