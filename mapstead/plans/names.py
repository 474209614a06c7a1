"""Feature names across all layers: localized names and variants with country perspectives."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapstead.model.layers import LayerSpec
from mapstead.plans import statements
from mapstead.sources import inputs
from mapstead.sources.inputs import Source


def localized_names(
    spark: SparkSession, source: Source, languages: Sequence[str] = ("fr", "de", "el")
) -> DataFrame:
    """Return each named feature's display name per language tag, defaulting to its primary name."""

    def read_names(layer: LayerSpec) -> DataFrame:
        named_features = inputs.rows(spark, source, layer).where("names IS NOT NULL")
        names = named_features.selectExpr(
            "id", "names.primary AS fallback", "names.common"
        )
        return inputs.deduplicate_features(layer, names)

    return (
        inputs.union_layers(read_names)
        .withColumn("lang", F.explode(F.lit(list(languages))))
        .selectExpr(
            "layer",
            "id",
            "lang",
            "nvl(common[lang], fallback) AS name",
            "nvl2(common[lang], 'common', nvl2(fallback, 'primary', 'none')) AS name_source",
        )
    )


LOCALIZED_NAMES_SQL = f"""
    SELECT layer, id, lang, coalesce(names.common[lang], names."primary") AS name,
           CASE WHEN names.common[lang] IS NOT NULL THEN 'common'
                WHEN names."primary" IS NOT NULL THEN 'primary' ELSE 'none' END AS name_source
    FROM {statements.all_features("names")}, unnest(['fr', 'de', 'el']) t(lang)
    WHERE names IS NOT NULL"""


def name_variants(
    spark: SparkSession, source: Source, viewer_country: str = "XG"
) -> DataFrame:
    """Return each official, short or alternate name and its visibility in ``viewer_country``."""
    is_listed = F.array_contains(
        "rule.perspectives.countries", viewer_country
    ).eqNullSafe(True)
    mode = F.col("rule.perspectives.mode")
    is_shown = F.when(mode == "accepted_by", is_listed).when(
        mode == "disputed_by", ~is_listed
    )

    def read_name_rules(layer: LayerSpec) -> DataFrame:
        rules = inputs.rows(spark, source, layer).select("id", "names.rules")
        return inputs.deduplicate_features(layer, rules.where("size(rules) > 0"))

    return (
        inputs.union_layers(read_name_rules)
        .select("layer", "id", F.posexplode("rules").alias("index", "rule"))
        .select(
            "layer",
            "id",
            F.expr("index + 1 AS position"),
            *(f"rule.{name}" for name in ("variant", "language", "value", "side")),
            F.get("rule.between", 0).alias("range_start"),
            F.get("rule.between", 1).alias("range_end"),
            is_shown.otherwise(True).alias("shown"),
        )
    )


NAME_VARIANTS_SQL = f"""
    WITH entries AS (
        SELECT layer, id, n, names.rules[n] AS r
        FROM {statements.all_features("names")}, unnest(range(1, len(names.rules) + 1)) t(n))
    SELECT layer, id, n::INT AS position, r.variant, r.language, r.value, r.side,
           r."between"[1] AS range_start, r."between"[2] AS range_end,
           CASE r.perspectives.mode
               WHEN 'accepted_by' THEN list_contains(r.perspectives.countries, 'XG') IS TRUE
               WHEN 'disputed_by' THEN list_contains(r.perspectives.countries, 'XG') IS NOT TRUE
               ELSE true END AS shown
    FROM entries"""
