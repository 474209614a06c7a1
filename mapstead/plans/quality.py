"""Data quality checks against the documented layer schemas: values, geometry and completeness."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructField

from mapstead.functions import boxes
from mapstead.functions.batch import with_column_once
from mapstead.functions.geometry import describe
from mapstead.model.layers import (
    BUILDINGS,
    DIVISION_AREAS,
    LAYERS,
    PLACES,
    WATER,
    LayerSpec,
)
from mapstead.model.vocabulary import (
    COUNTRY_CODE,
    DIVISION_SUBTYPES,
    HEX_COLOUR,
    REGION_CODE,
    to_sql_list,
)
from mapstead.sources import inputs
from mapstead.sources.extracts import export
from mapstead.sources.inputs import Source
from mapstead.workspace import new_folder, run_concurrently

# Tolerance for vertices outside the bbox, whose bounds are stored in single precision.
BOX_TOLERANCE = 1e-5

# Division subtypes from country down to county require an admin_level.
REQUIRES_ADMIN_LEVEL = f"subtype IN {to_sql_list(DIVISION_SUBTYPES[: DIVISION_SUBTYPES.index('county') + 1])}"


class Rule(NamedTuple):
    """A named SQL predicate that rows must satisfy. A null result means the rule does not apply."""

    name: str
    condition: str


def _regex_rule(name: str, column: str, pattern: str) -> Rule:
    return Rule(name, rf"{column} RLIKE r'\A(?:{pattern})\z'")


def _conditional_rule(name: str, precondition: str, condition: str) -> Rule:
    return Rule(name, f"IF({precondition}, {condition}, NULL)")


def vocabulary_rules(layer: LayerSpec) -> list[Rule]:
    """Build one rule for each column that has documented allowed values."""
    return [
        Rule(
            f"{field.name}_allowed",
            f"{field.name} IN {to_sql_list(field.metadata['allowed_values'])}",
        )
        for field in layer.attributes
        if "allowed_values" in field.metadata
    ]


PLACE_RULES = (
    *vocabulary_rules(PLACES),
    Rule("confidence_range", "confidence BETWEEN 0 AND 1"),
    *(
        Rule(
            f"{name}_list",
            f"array_size(array_distinct({name})) = greatest(size({name}), 1)",
        )
        for name in ("websites", "emails", "socials", "phones")
    ),
    Rule("addresses_list", "array_size(addresses.country) > 0"),
    _conditional_rule(
        "zero_confidence_closed",
        "confidence = 0",
        "operating_status = 'permanently_closed'",
    ),
    _conditional_rule(
        "basic_category_empty",
        "nvl(categories.primary, '') = ''",
        "nvl(basic_category, '') = ''",
    ),
    Rule(
        "taxonomy_primary_last",
        "taxonomy.primary = try_element_at(taxonomy.hierarchy, -1)",
    ),
)

BUILDING_RULES = (
    *vocabulary_rules(BUILDINGS),
    _regex_rule("facade_color_hex", "facade_color", HEX_COLOUR),
    _regex_rule("roof_color_hex", "roof_color", HEX_COLOUR),
)

DIVISION_RULES = (
    *vocabulary_rules(DIVISION_AREAS),
    _conditional_rule(
        "admin_level_present", REQUIRES_ADMIN_LEVEL, "admin_level IS NOT NULL"
    ),
    Rule(
        "admin_level_value",
        """CASE WHEN subtype = 'country' THEN admin_level = 0
                WHEN subtype = 'region' THEN admin_level = 1
                WHEN subtype IN ('macrocounty', 'county') THEN admin_level > 1 END""",
    ),
    _regex_rule("country_code", "country", COUNTRY_CODE),
    _regex_rule("region_code", "region", REGION_CODE),
    Rule("theme_constant", f"theme = '{DIVISION_AREAS.theme}'"),
    Rule("type_constant", f"type = '{DIVISION_AREAS.type}'"),
    Rule("is_land_matches_class", "is_land = (class = 'land')"),
)

# The rules below use the ``findings`` column added by :func:`with_geometry_findings`.
IS_PRESENT = "findings.status != 'missing'"
IS_READABLE = "findings.status IN ('ok', 'out_of_range')"
EXPECTED_TYPE = Rule("geometry_type", "findings.expected_type")

WATER_RULES = (*vocabulary_rules(WATER), EXPECTED_TYPE)

GEOMETRY_RULES = (
    Rule("box_present", "findings.finite_box"),
    Rule("geometry_present", IS_PRESENT),
    _conditional_rule("box_order", "findings.finite_box", "findings.valid_box"),
    _conditional_rule("geometry_readable", IS_PRESENT, IS_READABLE),
    _conditional_rule("coordinate_range", IS_READABLE, "findings.status = 'ok'"),
    EXPECTED_TYPE,
    Rule("box_covers", "findings.covered"),
)

# A row that fails any of these is quarantined, with each failed rule listed as a reason.
QUARANTINE_RULES = (
    Rule("bad_box", "findings.valid_box"),
    Rule("bad_geometry", "findings.status = 'ok'"),
    Rule("wrong_type", "findings.expected_type"),
    Rule("box_mismatch", "findings.covered"),
)


def rule_report(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Count the checked and failed rows for each rule in a single pass."""
    result_exprs = (
        f"""struct('{name}' AS rule, count({condition}) AS checked,
                   count_if(NOT ({condition})) AS failed)"""
        for name, condition in rules
    )
    return df.selectExpr(f"array({', '.join(result_exprs)}) AS results").select(
        F.inline("results")
    )


def failed_rule_names(rules: Iterable[Rule]) -> Column:
    """Return the comma-separated names of the rules that a row fails, or null if there are none."""
    name_exprs = (f"IF(NOT ({condition}), '{name}', NULL)" for name, condition in rules)
    return F.expr(f"nullif(concat_ws(',', {', '.join(name_exprs)}), '')")


def with_geometry_findings(df: DataFrame, layer: LayerSpec) -> DataFrame:
    """Add a ``findings`` struct of bbox and geometry checks; a check that cannot run is null."""
    is_valid_bbox = boxes.is_valid("bbox")
    findings = F.struct(
        "shape.status",
        boxes.is_finite("bbox").alias("finite_box"),
        is_valid_bbox.alias("valid_box"),
        F.expr(
            f"shape.geometry_type IN {to_sql_list(layer.geometry_types)} AS expected_type"
        ),
        F.when(
            is_valid_bbox, boxes.contains("bbox", "shape.envelope", BOX_TOLERANCE)
        ).alias("covered"),
    )
    profiled_df = with_column_once(df, "shape", describe.profile("geometry"))
    return profiled_df.withColumn("findings", findings).drop("shape")


def quality_places(spark: SparkSession, source: Source) -> DataFrame:
    """Count the places that fail each documented value rule."""
    return rule_report(inputs.rows(spark, source, PLACES), PLACE_RULES)


def quality_buildings(spark: SparkSession, source: Source) -> DataFrame:
    """Count the buildings that fail each documented value rule."""
    return rule_report(inputs.rows(spark, source, BUILDINGS), BUILDING_RULES)


def quality_water(spark: SparkSession, source: Source) -> DataFrame:
    """Count the water rows that fail each documented value rule."""
    return rule_report(
        with_geometry_findings(inputs.rows(spark, source, WATER), WATER), WATER_RULES
    )


def quality_division_areas(spark: SparkSession, source: Source) -> DataFrame:
    """Count the administrative areas that fail each documented value rule."""
    return rule_report(inputs.rows(spark, source, DIVISION_AREAS), DIVISION_RULES)


def quality_geometry(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows in each layer with a duplicate id or an invalid bbox or geometry."""

    def build_layer_report(layer: LayerSpec) -> DataFrame:
        df = inputs.rows(spark, source, layer).select("id", "bbox", "geometry")
        uniqueness_report_df = (
            df.groupBy("id")
            .count()
            .selectExpr(
                "'id_unique'", "nvl(sum(count), 0)", "nvl(sum(nullif(count, 1)), 0)"
            )
        )
        return rule_report(with_geometry_findings(df, layer), GEOMETRY_RULES).union(
            uniqueness_report_df
        )

    return inputs.union_layers(build_layer_report)


def quarantine(df: DataFrame, layer: LayerSpec, output: str) -> DataFrame:
    """Write all rows unchanged, in one pass, to ``verdict=accepted`` or ``verdict=<reasons>``."""
    verdict = F.coalesce(failed_rule_names(QUARANTINE_RULES), F.lit("accepted"))
    classified_df = with_geometry_findings(df, layer).withColumn("verdict", verdict)
    return export(classified_df.drop("findings"), output, "verdict")


def quarantine_features(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Quarantine each layer's rows that spatial queries cannot use, and list them with reasons."""
    output_root = output or new_folder(spark, "quarantine")

    def quarantine_layer(layer: LayerSpec) -> DataFrame:
        written_df = quarantine(
            inputs.rows(spark, source, layer), layer, f"{output_root}/{layer.name}"
        )
        return written_df.where("verdict != 'accepted'").selectExpr(
            "id", "verdict AS reasons"
        )

    quarantined_df = inputs.union_layers(
        dict(zip(LAYERS, run_concurrently(spark, quarantine_layer, LAYERS))).get
    )
    return quarantined_df.groupBy("layer", "id", "reasons").agg(
        F.count("*").alias("copies")
    )


def _is_empty_sql(field: StructField) -> str:
    if isinstance(field.dataType, StringType | BinaryType):
        return f"octet_length(`{field.name}`) = 0"
    if isinstance(field.dataType, ArrayType | MapType):
        return f"size(`{field.name}`) = 0"
    return "false"


def compute_completeness(df: DataFrame) -> DataFrame:
    """Count the null and zero-length values of each top-level column in a single pass."""
    count_exprs = (
        f"""struct('{field.name}' AS column_name, count(*) AS row_count,
                   count(*) - count(`{field.name}`) AS null_count,
                   count_if({_is_empty_sql(field)}) AS empty_count)"""
        for field in df.schema
    )
    fill_rate_sql = "try_divide(row_count - null_count - empty_count, row_count)"
    return (
        df.selectExpr(f"array({', '.join(count_exprs)}) AS columns")
        .select(F.inline("columns"))
        .selectExpr("*", f"{fill_rate_sql} AS filled_share")
    )


def column_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Report the completeness of every column in every layer."""
    return inputs.union_layers(
        lambda layer: compute_completeness(inputs.rows(spark, source, layer))
    )
