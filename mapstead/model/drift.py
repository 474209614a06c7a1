"""Detect schema drift by strictly comparing an actual schema with the declared one.

``DataFrame.to(schema)`` would silently fill missing columns with nulls, drop extra columns and
narrow types. Releases with schema drift are rejected instead.
"""

from pyspark.sql.types import StructType


class SchemaDriftError(ValueError):
    """Raised on a schema mismatch. ``problem`` is its kind and ``column`` the affected column."""

    def __init__(self, table: str, problem: str, column: str, detail: str):
        super().__init__(f"{table}: column '{column}' {detail}")
        self.table = table
        self.problem = problem
        self.column = column


def validate_schema(table: str, actual: StructType, expected: StructType) -> None:
    """Raise on the first mismatch in column names, nested types or order. Nullability is ignored."""
    for name in expected.names:
        if name not in actual.names:
            raise SchemaDriftError(table, "missing_column", name, "is missing")
    for position, name in enumerate(actual.names):
        if name not in expected.names or name in actual.names[:position]:
            raise SchemaDriftError(table, "extra_column", name, "is not declared")
    for name in expected.names:
        actual_type, expected_type = (
            schema[name].dataType.simpleString() for schema in (actual, expected)
        )
        if actual_type != expected_type:
            raise SchemaDriftError(
                table,
                "wrong_type",
                name,
                f"is {actual_type} instead of {expected_type}",
            )
    for position, (name, actual_name) in enumerate(
        zip(expected.names, actual.names), start=1
    ):
        if name != actual_name:
            detail = f"belongs at position {position}, where '{actual_name}' is"
            raise SchemaDriftError(table, "wrong_order", name, detail)
