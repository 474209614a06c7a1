"""File exports. The output folder holds only the latest complete export, readable by any tool.

Each export is staged in the sibling folder ``_<name>.history`` and then renamed into place. The
previous export is archived in that folder; expiring it is the owner's responsibility.
"""

import uuid

from pyspark.sql import DataFrame

from mapstead.settings import ROWS_PER_FILE
from mapstead.sources.folders import Folder

# Marker file that identifies a folder as an export, which later exports may replace.
MARKER = "_EXPORT"


def export(
    df: DataFrame, root: str, *partition_cols: str, file_format: str = "parquet"
) -> DataFrame:
    """Publish ``df`` to ``root``, partitioned by ``partition_cols``, and read it back."""
    spark = df.sparkSession
    folder = Folder(spark, root)
    run_id = uuid.uuid4().hex
    if folder.exists() and not (folder / MARKER).exists() and folder.size():
        raise FileExistsError(f"{root} holds files that are not an earlier export")
    history = folder / f"../_{folder.name}.history"
    staging = history / f"staged-{run_id}"
    writer = df.write.format(file_format).option(
        "maxRecordsPerFile", ROWS_PER_FILE(spark)
    )
    writer.save(staging.path, partitionBy=list(partition_cols) or None)
    (staging / MARKER).write_text("")
    if folder.exists():
        folder.rename(history / f"replaced-{run_id}")
    staging.rename(folder)
    return spark.read.format(file_format).schema(df.schema).load(root)
