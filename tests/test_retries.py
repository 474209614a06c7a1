"""Test that retrying partially completed tasks, as after executor loss, does not change results."""

from pyspark import TaskContext
from pyspark.sql import functions as F

from mapstead.model.layers import BUILDINGS
from mapstead.operators.skew import Lookup
from mapstead.plans import landing
from mapstead.sources import inputs
from mapstead.sources.tables import Target
from tests.support.tables import assert_rows_equal


def fail_first_task_attempt(df):
    """Return the same rows, but fail each task's first attempt after it yields its batches."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a failure made up for the test")

    return df.mapInArrow(fail_once, df.schema)


def test_landing_writes_each_row_once(spark, world):
    table = Target.fresh(spark).table(BUILDINGS, min_files=4)
    landing.land(
        table,
        BUILDINGS,
        fail_first_task_attempt(inputs.rows(spark, world.folder, BUILDINGS)),
    )
    expected = [(row["id"],) for row in world.rows("buildings") if row.in_region]
    assert_rows_equal(table.read().select("id"), expected)
    assert_rows_equal(
        table.manifest().agg(F.count("*"), F.sum("row_count")), [(4, len(expected))]
    )


def test_lookup_metrics_and_join_are_unaffected_by_retries(spark, tight_limits):
    left_df = spark.range(600).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id AS a")
    right_df = spark.range(300).selectExpr("id % 100 AS key", "id AS b")
    lookup = Lookup(fail_first_task_attempt(right_df), rows=F.count("*"))
    assert lookup.metrics["rows"] == 300
    assert_rows_equal(
        lookup.join(fail_first_task_attempt(left_df), ["key"]),
        left_df.join(right_df, "key").collect(),
    )
