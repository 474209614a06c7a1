"""Impute missing attributes with models trained on the rows where they are present.

A fifth of the labelled rows is held out, by a hash of the id, so that accuracy can be evaluated
from each result. The models are fitted on all other labelled rows.
"""

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mapstead.functions.batch import with_struct_fields
from mapstead.functions.geometry import describe
from mapstead.functions.text import normalized_name
from mapstead.model.layers import BUILDINGS, PLACES
from mapstead.model.vocabulary import BUILDING_SUBTYPES, to_sql_list
from mapstead.operators.ranking import top_per_group
from mapstead.operators.skew import Lookup
from mapstead.plans.buildings import FLOOR_HEIGHT_M
from mapstead.sources import inputs
from mapstead.sources.inputs import Source
from mapstead.workspace import materialize, materialize_with_metrics

HOLDOUT_SHARE = 0.2

# Additive smoothing applied to every (term, label) count in naive Bayes.
SMOOTHING = 0.05

MAX_HEIGHT_M = 500
PLAUSIBLE_HEIGHT = f"IF(height > 0 AND height <= {MAX_HEIGHT_M}, height, NULL)"
PLAUSIBLE_FLOORS = "IF(num_floors BETWEEN 1 AND 200, num_floors, NULL)"

IS_TRAINING = "known IS NOT NULL AND NOT is_holdout"


def _build_examples(df: DataFrame, label_expr: str, *features: Column) -> DataFrame:
    """Select ``id``, the ``known`` label, the holdout flag and the feature columns."""
    is_sampled = f"xxhash64(id) / {2.0**64}D + 0.5 < {HOLDOUT_SHARE}"
    is_holdout = F.expr(f"{label_expr} IS NOT NULL AND {is_sampled} AS is_holdout")
    return df.select("id", F.expr(f"{label_expr} AS known"), is_holdout, *features)


def _read_buildings_with_measures(spark: SparkSession, source: Source) -> DataFrame:
    return with_struct_fields(
        inputs.rows(spark, source, BUILDINGS), describe.measures("geometry")
    )


def _classify_naive_bayes(df: DataFrame, label_expr: str, terms: Column) -> DataFrame:
    """Train a naive Bayes classifier on term lists and predict a label for every row.

    The model is a table of counts, so it scales to any number of terms and labels. Each distinct
    list is scored against the labels that co-occur with at least one of its terms, falling back to
    the most frequent label if there are none.
    """
    examples = materialize(
        _build_examples(df, label_expr, F.sort_array(terms).alias("terms"))
    )
    training = examples.where(IS_TRAINING).selectExpr("known AS label", "terms")
    term_counts = Lookup(
        training.selectExpr("label", "explode(terms) AS term")
        .groupBy("term", "label")
        .count()
    )
    label_stats = Lookup(
        training.groupBy("label").agg(
            F.expr("count(*) AS rows"), F.expr("sum(size(terms)) AS seen")
        ),
        commonest=F.expr("min(struct(-rows, label)).label"),
    )
    smoothed_total = (
        F.col("seen") / SMOOTHING + term_counts.rows.select("term").distinct().count()
    )
    exploded_terms = (
        examples.select("terms").distinct().withColumn("term", F.explode("terms"))
    )
    term_scores = (
        term_counts.join(exploded_terms, ["term"])
        .groupBy("terms", "label")
        .agg(F.sum(F.log1p(F.col("count") / SMOOTHING)).alias("evidence"))
    )
    score = F.log("rows") + F.col("evidence") - F.size("terms") * F.log(smoothed_total)
    sort_order = [F.round(score, 9).desc(), "label"]
    top_labels = top_per_group(
        label_stats.join(term_scores, ["label"]), ["terms"], sort_order, 1
    )
    top_labels = Lookup(top_labels.select("terms", "label"))
    prediction = F.coalesce("label", F.lit(label_stats.metrics["commonest"]))
    return top_labels.join(examples, ["terms"], "left").select(
        "id", "known", "is_holdout", prediction
    )


def predict_building_height(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each building's height from its floor count, subtype, class and footprint area.

    The model is a ridge regression on log height, solved in one pass. The other features get
    separate weights when the floor count is missing, since they then act as proxies for it.
    """
    has_floors = f"{PLAUSIBLE_FLOORS} IS NOT NULL"
    features = {
        "floors": f"nvl(ln({PLAUSIBLE_FLOORS}), 0D)",
        "broad_use": f"concat_ws(' ', string({has_floors}), subtype)",
        "narrow_use": f"concat_ws(' ', string({has_floors}), class)",
        "size": f"IF({has_floors} OR subtype IS NOT NULL, NULL, string(floor(2 * log2(area_m2))))",
    }
    columns = (F.expr(f"{expr} AS {name}") for name, expr in features.items())
    examples, metrics = materialize_with_metrics(
        _build_examples(
            _read_buildings_with_measures(spark, source), PLAUSIBLE_HEIGHT, *columns
        ),
        training=F.expr(f"count_if({IS_TRAINING})"),
    )
    if metrics["training"]:
        hasher = FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=1 << 10
        )
        examples = hasher.transform(examples).withColumn("label", F.log("known"))
        model = LinearRegression(solver="normal", regParam=0.01).fit(
            examples.where(IS_TRAINING)
        )
        examples = model.transform(examples)
        height_expr = f"exp(least(greatest(prediction, 0D), ln({MAX_HEIGHT_M})))"
    else:
        height_expr = f"exp(floors) * {FLOOR_HEIGHT_M}D"
    predictions = examples.selectExpr("id", "known", "is_holdout", height_expr)
    return predictions.toDF("id", "known_height", "is_holdout", "predicted_height")


def predict_building_subtype(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each building's subtype from its size, shape and materials."""
    height_expr = f"nvl({PLAUSIBLE_HEIGHT}, {PLAUSIBLE_FLOORS} * {FLOOR_HEIGHT_M}D)"
    features = {
        "footprint": "floor(3 * log2(area_m2))",
        "compactness": "floor(160 * try_divide(area_m2, length_m * length_m))",
        "height": f"floor(3 * log2({height_expr}))",
        **{name: name for name in ("roof_shape", "roof_material", "facade_material")},
    }
    terms = F.array_compact(
        F.array(*(F.expr(f"'{name} ' || {expr}") for name, expr in features.items()))
    )
    label_expr = f"IF(subtype IN {to_sql_list(BUILDING_SUBTYPES)}, subtype, NULL)"
    predictions = _classify_naive_bayes(
        _read_buildings_with_measures(spark, source), label_expr, terms
    )
    return predictions.toDF("id", "known_subtype", "is_holdout", "predicted_subtype")


def predict_place_category(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each named place's basic category from the tokens in its name and brand."""
    places = inputs.rows(spark, source, PLACES).where("names.primary != ''")
    text = normalized_name(
        F.expr("upper(concat_ws(' ', names.primary, brand.names.primary))")
    )
    tokens = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    label_expr = "IF(basic_category = '', NULL, basic_category)"
    predictions = _classify_naive_bayes(places, label_expr, F.array_distinct(tokens))
    return predictions.toDF("id", "known_category", "is_holdout", "predicted_category")
