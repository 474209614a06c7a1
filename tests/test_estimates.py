"""Test approximate aggregations against exact results, and models against holdout labels."""

import math
import random
from collections import Counter
from statistics import fmean, median

from mapstead.plans import estimates, predictions
from tests.support import plain
from tests.support.tables import BBOX_FIELDS, group_by_key
from tests.support.world import write_tables


def test_approx_height_quantiles(spark, tables):
    rows = (
        row for row in tables.rows("buildings") if 0 < (row["height"] or 0) < math.inf
    )
    heights = group_by_key((row["subtype"], row["height"]) for row in rows)
    result = estimates.approx_height_quantiles(spark, tables.folder).collect()
    assert {row[0]: row[1] for row in result} == {
        key: len(v) for key, v in heights.items()
    }
    for subtype, count, *quantiles in result:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in heights[subtype]
            assert (
                sum(height < estimate for height in heights[subtype])
                <= (probability + 0.01) * count
            )
            assert (
                sum(height <= estimate for height in heights[subtype])
                >= (probability - 0.01) * count
            )


def test_approx_distinct_names(spark, tables):
    names_by_cell = group_by_key(
        (
            (
                cell_size,
                *(
                    math.floor(coord / cell_size)
                    for coord in plain.bbox_centre(row.box)
                ),
            ),
            name,
        )
        for row in tables.rows("places")
        if row.box and (name := plain.normalize_text(row["names.primary"]))
        for cell_size in (1, 10)
    )
    result = estimates.approx_distinct_names(spark, tables.folder).collect()
    assert {row[:3]: row.place_count for row in result} == {
        k: len(v) for k, v in names_by_cell.items()
    }
    for row in result:
        exact = len(set(names_by_cell[row[:3]]))
        assert abs(row.distinct_names - exact) <= max(2, 0.05 * exact)


def assert_close_counts(result, positions, windows):
    assert sorted(row.area_id for row in result) == sorted(windows)
    for area_id, total, estimate in result:
        exact = sum(
            plain.boxes_overlap(position * 2, windows[area_id])
            for position in positions
        )
        assert total == len(positions) and 0 <= estimate <= total
        assert abs(estimate - exact) <= max(5, 0.01 * total)


def test_approx_window_counts(spark, tables):
    positions = [
        plain.bbox_centre(row.box) for row in tables.rows("buildings") if row.box
    ]
    windows = {
        row["area_id"]: row.box for row in tables.rows("search_areas") if row.box
    }
    assert_close_counts(
        estimates.approx_window_counts(spark, tables.folder).collect(),
        positions,
        windows,
    )


def test_window_estimates_are_within_tolerance_on_skewed_data(spark):
    rng = random.Random(0)
    positions = [(1.0, 1.0)] * 8_000 + [
        (rng.gauss(1, 2), rng.gauss(1, 2)) for _ in range(16_000)
    ]
    bounds = (-5.0, 0.999999, 1.0, 1.000001, 3.0)
    windows = dict(
        enumerate(
            (xmin, -5.0, xmax, ymax)
            for xmin in bounds
            for xmax in bounds
            for ymax in bounds
            if xmin <= xmax
        )
    )
    summary_df = estimates.summarize_positions(
        spark.createDataFrame(positions, "lon double, lat double")
    )
    assert summary_df.selectExpr("sum(size(latitudes))").first()[0] <= 100_000
    bbox_ddl = ", ".join(f"{field}: double" for field in BBOX_FIELDS)
    windows_df = spark.createDataFrame(
        windows.items(), f"area_id bigint, bbox struct<{bbox_ddl}>"
    )
    assert_close_counts(
        estimates.estimate_window_counts(summary_df, windows_df).collect(),
        positions,
        windows,
    )


def split(result):
    """Split prediction rows into training labels and holdout (label, prediction) pairs."""
    train_labels = [
        label
        for _, label, is_holdout, _ in result
        if label is not None and not is_holdout
    ]
    holdout = [
        (label, predicted) for _, label, is_holdout, predicted in result if is_holdout
    ]
    assert 0.15 <= len(holdout) / (len(holdout) + len(train_labels)) <= 0.25
    return train_labels, holdout


def accuracy_gain_over_baseline(result):
    train_labels, holdout = split(result)
    assert {row[3] for row in result} <= set(train_labels)
    majority_class = Counter(train_labels).most_common(1)[0][0]
    return fmean(
        (label == predicted) - (label == majority_class) for label, predicted in holdout
    )


def test_height_model_beats_median_baseline_without_label_leakage(
    spark, sample, tmp_path
):
    result = sorted(predictions.predict_building_height(spark, sample.folder).collect())
    train_labels, holdout = split(result)
    baseline_mae = fmean(abs(label - median(train_labels)) for label, _ in holdout)
    assert (
        fmean(abs(label - predicted) for label, predicted in holdout)
        <= 0.75 * baseline_mae
    )

    holdout_ids = {row.id for row in result if row.is_holdout}
    modified_rows = [
        r | {"height": 400.0} if r["id"] in holdout_ids else r
        for r in sample.rows("buildings")
    ]
    rerun_df = predictions.predict_building_height(
        spark, write_tables(tmp_path, raw_buildings=modified_rows)
    )
    for before, after in zip(result, sorted(rerun_df.collect()), strict=True):
        assert math.isclose(before.predicted_height, after.predicted_height)


def test_subtype_model_beats_majority_class_baseline(spark, sample):
    result = predictions.predict_building_subtype(spark, sample.folder).collect()
    assert accuracy_gain_over_baseline(result) >= 0.05


def test_category_model_beats_majority_class_baseline(spark, sample):
    result = predictions.predict_place_category(spark, sample.folder).collect()
    assert accuracy_gain_over_baseline(result) >= 0.3


def test_category_model_supports_1000_classes(spark, tmp_path):
    rows = [
        {
            "id": f"p{n}",
            "names": {"primary": f"The k{n % 1000}"},
            "basic_category": f"c{n % 1000}",
        }
        for n in range(8000)
    ]
    result_df = predictions.predict_place_category(
        spark, write_tables(tmp_path, raw_places=rows)
    )
    assert accuracy_gain_over_baseline(result_df.collect()) >= 0.99


def test_rows_with_invalid_values_get_predictions(spark, world):
    heights = predictions.predict_building_height(spark, world.folder).collect()
    subtypes = predictions.predict_building_subtype(spark, world.folder).collect()
    categories = predictions.predict_place_category(spark, world.folder).collect()
    assert len(heights) == len(subtypes) == len(world.rows("buildings"))
    assert len(categories) == sum(
        bool(row["names.primary"]) for row in world.rows("places")
    )
    assert all(0 < row.predicted_height < math.inf for row in heights)
    assert all(row[3] for row in subtypes + categories)
