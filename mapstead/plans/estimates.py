"""Approximate quantiles, distinct counts and window counts from compact, mergeable sketches."""

import math
from collections import Counter

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapstead.functions import boxes
from mapstead.functions.batch import with_column_once
from mapstead.functions.text import normalized_name
from mapstead.model.layers import BUILDINGS, PLACES
from mapstead.operators.grid import box_join
from mapstead.plans.buildings import read_building_points
from mapstead.sources import inputs
from mapstead.sources.extracts import export
from mapstead.sources.inputs import Source
from mapstead.workspace import new_folder

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# HyperLogLog sketches have 2 ** 15 buckets, for a standard error of 0.6%.
SKETCH_BITS = 15

# The position summary has at most STRIPS longitude strips, each with SLICES latitude quantiles.
STRIPS = 440
SLICES = 225


def approx_height_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of building height per subtype."""
    quantiles = F.percentile_approx("height", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        inputs.rows(spark, source, BUILDINGS)
        .where("height > 0 AND height < double('inf')")
        .groupBy("subtype")
        .agg(F.count("*").alias("height_count"), quantiles.alias("q"))
        .selectExpr(
            "subtype", "height_count", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def approx_distinct_names(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct place names per 1-degree and 10-degree grid cell.

    Sketches are built once per 1-degree cell, then merged for the 10-degree cells.
    """
    places = inputs.rows(spark, source, PLACES).where(boxes.is_valid("bbox"))
    places = places.select("names.primary", *boxes.centre_columns("bbox"))
    return (
        with_column_once(places, "name", normalized_name("primary"))
        .where("name IS NOT NULL")
        .groupBy(F.floor("lon").alias("x"), F.floor("lat").alias("y"))
        .agg(
            F.count("*").alias("places"),
            F.hll_sketch_agg("name", SKETCH_BITS).alias("sketch"),
        )
        .withColumn("cell_size", F.expr("explode(array(1, 10))"))
        .groupBy(
            "cell_size",
            *(
                F.expr(f"try_cast(floor({axis} / cell_size) AS INT) AS cell_{axis}")
                for axis in "xy"
            ),
        )
        .agg(
            F.sum("places").alias("place_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_names"),
        )
    )


def summarize_positions(positions: DataFrame) -> DataFrame:
    """Build an equi-depth histogram of ``lon`` strips, each with its ``lat`` quantiles.

    Takes two scans and shuffles only sketches. Each heavy-hitter longitude gets its own strip, so
    any strip whose width a window only partly covers holds at most 2 / STRIPS of the positions.
    """
    lon_probabilities = [i / STRIPS for i in range(1, STRIPS)]
    edges = Counter(
        positions.approxQuantile("lon", lon_probabilities, 1 / QUANTILE_ACCURACY)
        or [0.0]
    )
    heavy_hitter_splits = (
        math.nextafter(edge, math.inf) for edge, count in edges.items() if count > 1
    )
    splits = sorted({-math.inf, *edges, *heavy_hitter_splits, math.inf})
    bucketed = Bucketizer(splits=splits, inputCol="lon", outputCol="strip").transform(
        positions
    )
    lat_probabilities = ", ".join(f"{(i + 0.5) / SLICES}D" for i in range(SLICES))
    return (
        bucketed.groupBy("strip")
        .agg(
            F.count("*").alias("positions"),
            *boxes.bounds_aggregates(boxes.POINT_BOX_SQL),
            F.expr(
                f"percentile_approx(lat, array({lat_probabilities}), {QUANTILE_ACCURACY}) AS latitudes"
            ),
        )
        .drop("strip")
    )


def estimate_window_counts(summary: DataFrame, windows: DataFrame) -> DataFrame:
    """Estimate the position count in each valid ``bbox`` by ``area_id``, using only the summary.

    Partly covered strips are weighted by the fraction of their width in the window. The estimate
    is clamped to within 2 / STRIPS of the total count from both its lower and upper bounds. The
    latitude quantiles add an error of at most 1 / SLICES.
    """
    windows = windows.select("area_id", "bbox").where(boxes.is_valid("bbox"))
    total = summary.agg(F.sum("positions")).first()[0] or 0
    max_error = f"{2 * total / STRIPS}D"
    strips = summary.selectExpr(
        "positions", "latitudes", f"{boxes.FLAT_BOX_SQL} AS strip"
    )
    slices_in_window = (
        "size(filter(latitudes, lat -> lat >= bbox.ymin AND lat <= bbox.ymax))"
    )
    overlap_width = "least(strip.xmax, bbox.xmax) - greatest(strip.xmin, bbox.xmin)"
    return (
        box_join(windows, "bbox", strips, "strip")
        .selectExpr(
            "area_id",
            f"positions * {slices_in_window} / size(latitudes) AS in_band",
            f"nvl(try_divide({overlap_width}, strip.xmax - strip.xmin), 1) AS share",
        )
        .union(windows.selectExpr("area_id", "0D", "1D"))
        .groupBy("area_id")
        .agg(
            F.expr("sum(in_band * share) AS guess"),
            F.expr("sum(in_band * floor(share)) AS fewest"),
            F.expr("sum(in_band) AS most"),
        )
        .selectExpr(
            "area_id",
            f"{total}L AS total_buildings",
            f"least(greatest(guess, most - {max_error}), fewest + {max_error}, {total}D) AS estimate",
        )
    )


def approx_window_counts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a summary of building positions and use it to estimate each search area's count."""
    summary = summarize_positions(read_building_points(spark, source))
    stored_summary = export(summary, output or new_folder(spark, "summary"))
    return estimate_window_counts(
        stored_summary, inputs.table(spark, source, "search_areas")
    )
