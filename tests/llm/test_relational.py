"""Tests that skew-aware joins and prefix sums match their standard Spark equivalents."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tillwatch.llm.relational import skew_aware_left_join, add_exclusive_prefix_sum


@pytest.fixture
def rows(spark):
    return spark.range(300).selectExpr(
        "nullif(if(id % 3 = 0, 0, id % 20), 7) AS key", "id"
    )


@pytest.mark.parametrize("hot_keys", [0, 3, 100])
def test_skew_aware_join_matches_left_join_for_any_hot_key_count(rows, hot_keys):
    lookup = (
        rows.filter("key != 5")
        .groupBy("key")
        .agg(F.count("*").alias("uses"), F.max("id"))
    )
    expected = rows.join(lookup, "key", "left").drop("uses")
    assert_same_rows(skew_aware_left_join(rows, lookup, "key", hot_keys), expected)


def test_range_partitioned_prefix_sum_matches_single_window(rows):
    expected_sum = F.sum("id").over(Window.partitionBy("key").orderBy("id")) - F.col(
        "id"
    )
    with_ranges = rows.dropna().withColumn("range", F.floor(F.col("id") / 40))
    actual = add_exclusive_prefix_sum(with_ranges, "key", ["id"], F.col("id"), "before")
    assert_same_rows(actual, rows.dropna().withColumn("before", expected_sum))
