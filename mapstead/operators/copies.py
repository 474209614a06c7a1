"""Deduplication of identical rows before a join, to limit fan-out.

A geometry repeated a million times under different ids would otherwise multiply the join output
for every nearby row by a million.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_with_counts(df: DataFrame, key: str = "id") -> DataFrame:
    """Deduplicate on all columns but ``key``, keeping the smallest key and counting ``copies``."""
    value_cols = [name for name in df.columns if name != key]
    # min() on a string uses a sort aggregate; sorting by hash is far faster than by full geometry.
    groups = df.groupBy(F.xxhash64(*value_cols).alias("_hash"), *value_cols)
    return groups.agg(F.min(key).alias(key), F.count("*").alias("copies")).drop("_hash")


def hash_key(*expressions: str) -> Column:
    """Hash the expressions into a compact, null-safe join key."""
    return F.expr(f"unhex(sha2(to_json(struct({', '.join(expressions)})), 256))")


def _geometry_key() -> Column:
    return hash_key("bbox", "sha2(geometry, 256)").alias("outline")


def get_distinct_geometries(features: DataFrame) -> DataFrame:
    """Return the distinct ``bbox`` and ``geometry`` pairs, keyed by ``outline``."""
    return features.select(_geometry_key(), "bbox", "geometry").distinct()


def replace_geometry_with_key(features: DataFrame) -> DataFrame:
    """Replace ``bbox`` and ``geometry`` with the key used by :func:`get_distinct_geometries`."""
    return features.select("*", _geometry_key()).drop("bbox", "geometry")
