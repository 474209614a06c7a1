"""Size thresholds for choosing execution plans, read from the Spark session configuration.

These thresholds never drop rows. They only control how work is partitioned, or when a job switches
to its strategy for large data.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer setting with a default; call it with a session to get its value."""

    key: str
    default: int

    def __call__(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of the broadcast side of a join.
BROADCAST_BYTES = IntSetting("spark.mapstead.broadcastBytes", 64 << 20)

# Maximum number of rows per key, or edges per graph, processed by a single task.
ROWS_PER_TASK = IntSetting("spark.mapstead.rowsPerTask", 500_000)

# Maximum number of points per grid cell for brute-force comparison in a radius search.
POINTS_PER_CELL = IntSetting("spark.mapstead.pointsPerCell", 512)

# Target number of rows per data file of a stored table.
ROWS_PER_FILE = IntSetting("spark.mapstead.rowsPerFile", 1_000_000)


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)
