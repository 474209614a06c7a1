"""Temporary storage in the cluster's shared folder, and concurrent execution of independent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from mapstead.sources.folders import Folder

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)

# Name suffix that identifies the folders owned by this process.
_RUN_ID = uuid.uuid4().hex[:16]


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="mapstead-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared folder."""
    return f"{shared_root(spark).rstrip('/')}/mapstead/{prefix}-{uuid.uuid4().hex}"


class OwnedFolder(Folder):
    """A uniquely named folder owned by this process. The library deletes no other folders."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(
            parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex[:16]}{_RUN_ID}").path
        )

    def remove_later(self) -> None:
        """Schedule deletion for when the current :func:`short_lived` block or the application exits."""
        if cleanup := _cleanup.get():
            cleanup.callback(self._system.delete, self._handle, True)
        else:
            self._system.deleteOnExit(self._handle)


def remove_if_owned(folder: Folder) -> bool:
    """Delete a folder if it is an :class:`OwnedFolder` of this process. Return True if deleted."""
    return folder.name.endswith(_RUN_ID) and folder._system.delete(folder._handle, True)


@contextmanager
def short_lived() -> Iterator[None]:
    """Delete the block's temporary tables on exit, so they do not accumulate in streaming jobs."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a temporary table to truncate lineage and survive executor loss."""
    spark = rows.sparkSession
    folder = OwnedFolder(Folder(spark, shared_root(spark)) / "mapstead", "work")
    rows.write.option("parquet.enable.dictionary", "false").parquet(folder.path)
    folder.remove_later()
    return spark.read.schema(rows.schema).parquet(folder.path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(m.alias(name) for name, m in metrics.items()))
    )
    return materialized_df, observation.get


def run_concurrently(
    spark: SparkSession, job: Callable, items: Iterable, workers: int = 4
) -> list:
    """Call ``job`` on each item using up to ``workers`` threads, so their Spark stages overlap."""
    if workers == 1:
        return [job(item) for item in items]
    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
