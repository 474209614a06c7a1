"""Change detection between consecutive releases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from mapstead.functions import points, sphere
from mapstead.model.layers import PLACES
from mapstead.sources import inputs
from mapstead.sources.inputs import Source


def _comparable_sql(expr: str, dtype: DataType) -> str:
    """Return SQL that converts every map in ``expr`` to sorted entries, which Spark can compare."""
    if "map<" not in dtype.simpleString():
        return expr
    if isinstance(dtype, ArrayType):
        return (
            f"transform({expr}, item -> {_comparable_sql('item', dtype.elementType)})"
        )
    if isinstance(dtype, MapType):
        entry_type = (
            StructType().add("key", dtype.keyType).add("value", dtype.valueType)
        )
        return f"sort_array({_comparable_sql(f'map_entries({expr})', ArrayType(entry_type))})"
    fields = (
        f"'{f.name}', {_comparable_sql(f'{expr}.`{f.name}`', f.dataType)}"
        for f in dtype
    )
    return f"IF({expr} IS NULL, NULL, named_struct({', '.join(fields)}))"


def diff_releases(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the IDs added, removed or changed between two snapshots, with the changed columns.

    All values are compared, so changes without a version bump are also detected.
    """

    def name_if_changed_sql(field: StructField) -> str:
        values = (
            _comparable_sql(f"{s}.`{field.name}`", field.dataType)
            for s in ("old", "new")
        )
        return f"IF({' <=> '.join(values)}, NULL, '{field.name}')"

    changed_cols = (
        f"concat_ws(',', {', '.join(map(name_if_changed_sql, old_df.schema))})"
    )
    joined = old_df.alias("old").join(
        new_df.alias("new"), F.expr("old.id = new.id"), "full"
    )
    return joined.selectExpr(
        "nvl(old.id, new.id) AS id",
        "IF(old.id IS NULL, 'added', IF(new.id IS NULL, 'removed', 'changed')) AS change",
        "old.version AS old_version",
        "new.version AS new_version",
        f"explode(array(IF(old.id = new.id, {changed_cols}, NULL))) AS changed_columns",
    ).where("changed_columns IS DISTINCT FROM ''")


def release_diff_places(spark: SparkSession, source: Source) -> DataFrame:
    """Diff the places layer against the next release."""
    next_release = inputs.table(spark, source, "raw_places_next")
    return diff_releases(inputs.rows(spark, source, PLACES), next_release)


def moved_places(
    spark: SparkSession, source: Source, min_distance_m: float = 1.0
) -> DataFrame:
    """Return the places that moved in the next release, with both positions and the distance.

    Any data derived from their old positions is stale. ``version_raised`` is false for moves that
    a consumer tracking only versions would miss.
    """

    def read_positions(table_name: str, prefix: str) -> DataFrame:
        places = points.extract_valid_points(inputs.table(spark, source, table_name))
        prefixed_cols = (
            f"{name} AS {prefix}_{name}" for name in ("lon", "lat", "version")
        )
        return places.selectExpr("id", *prefixed_cols)

    coord_cols = "old_lon", "old_lat", "new_lon", "new_lat"
    return (
        read_positions("raw_places", "old")
        .join(read_positions("raw_places_next", "new"), "id")
        .selectExpr(
            "id",
            *coord_cols,
            f"{sphere.great_circle_sql(*coord_cols)} AS distance_m",
            "(new_version > old_version) IS TRUE AS version_raised",
        )
        .where(F.col("distance_m") >= min_distance_m)
    )
