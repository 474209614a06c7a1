"""Helpers for defining Arrow UDFs and evaluating expensive expressions exactly once per row."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

BINARY = pa.binary()
BOOLEAN = pa.bool_()
DOUBLE = pa.float64()
INT = pa.int32()
LONG = pa.int64()


def arrow_struct_type(**fields: pa.DataType) -> pa.DataType:
    """Return an Arrow struct type with the given fields, in order."""
    return pa.struct(fields)


def arrow_batch_udf(
    return_type: pa.DataType,
) -> Callable[[Callable], Callable[..., Column]]:
    """Return a decorator that wraps a function of Arrow arrays as a UDF. Needs no SparkSession."""
    return F.arrow_udf(from_arrow_type(return_type))


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of a struct expression as columns.

    Catalyst inlines a projected expression into every filter that references it. Wrapping it in a
    generator evaluates it once, while still allowing column pruning and predicate pushdown on
    other columns.
    """
    return df.select("*", F.inline(F.array(struct_expr)))


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row; see :func:`with_struct_fields`."""
    return df.withColumn(name, F.explode(F.array(expr)))
