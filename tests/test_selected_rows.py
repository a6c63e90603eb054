"""Rows of a few keys are picked out before anything else is shuffled."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortkit.operators.bitmaps import rows_of
from tests.conftest import assert_same_rows, spark_rows


def test_rows_of_equal_a_semi_join_and_drop_others_before_the_shuffle(spark):
    rows = spark.range(20_000).select(F.nullif(F.col("id") % 5000, F.lit(7)).alias("a"), F.lit("x").alias("b"), "id")
    members = spark.createDataFrame([(3, "x"), (3, "x"), (9, "y"), (None, "x"), (4999, "x")], "a long, b string")
    found = rows_of(rows, members, ["a", "b"])
    assert_same_rows(spark_rows(found), [(a, "x", a + 5000 * i) for a in (3, 4999) for i in range(4)])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join Inner, (a#") < plan.index("shiftrightunsigned")
