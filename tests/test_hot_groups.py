"""Tests that sliced windows, joins and quantiles match unsliced results and mitigate key skew."""

import random

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    index_by_key,
    get_physical_plan,
    override_spark_conf,
)
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.running import (
    max_before,
    with_running_totals,
    sum_before,
    group_sum,
    cumulative_sum,
)
from tillwatch.operators.slicing import MAX_SLICES, SLICE_ROWS_SETTING, Slicing
from tillwatch.operators.transaction_features import (
    slice_histories_and_cards,
    with_card_and_history_features,
)
from tillwatch.sources.literals import create_small_dataframe

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

EVENTS = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "warm", "", None]),
        st.none() | st.integers(0, 5),
        st.none() | st.integers(-9, 9),
    ),
    max_size=60,
)


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(events=EVENTS, slice_rows=st.integers(1, 6))
def test_running_totals_match_sequential_scan_per_group(spark, events, slice_rows):
    rows = [(row_id, *event) for row_id, event in enumerate(events)]
    df = create_small_dataframe(
        spark, rows, "id long, key string, time long, value long"
    )
    value = F.col("value")
    totals = {
        "before": sum_before(value),
        "so_far": cumulative_sum(value),
        "overall": group_sum(value),
        "highest": max_before(value),
    }
    with override_spark_conf(spark, {SLICE_ROWS_SETTING: str(slice_rows)}):
        slicing = Slicing.measure(df, ["key"], [F.col("time"), F.col("id")])
    result = with_running_totals(df, slicing, totals)
    assert result.columns == [*df.columns, *totals]

    actual = index_by_key(result, "id")
    assert len(actual) == len(rows)
    sorted_rows = sorted(
        rows, key=lambda row: (-1 if row[2] is None else row[2], row[0])
    )
    for i, (row_id, key, _, current) in enumerate(sorted_rows):
        prior = [
            row[3] for row in sorted_rows[:i] if row[1] == key and row[3] is not None
        ]
        group_total = sum(row[3] or 0 for row in rows if row[1] == key)
        expected = [
            sum(prior),
            sum(prior) + (current or 0),
            group_total,
            max(prior, default=None),
        ]
        assert [actual[row_id][name] for name in totals] == expected


@pytest.mark.parametrize("hot_key", [-1, None])
def test_hot_key_is_split_when_all_timestamps_tie(spark, hot_key):
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id") % 50_000)
    df = spark.range(300_000).withColumns({"key": key, "time": F.lit(0)})
    slicing = Slicing.measure(df, ["key"], [F.col("time"), F.col("id")])
    max_rows = (
        slicing.tag(df)
        .groupBy("key", slicing.column)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_rows < 20_000
    assert len({cut["key"] for cut in slicing.cuts}) == 1


def test_table_without_hot_keys_is_not_sliced(spark):
    df = spark.range(100_000).withColumn("key", F.col("id") % 10_000)
    assert not Slicing.measure(df, ["key"], [F.col("id")]).cuts


def make_skewed_transactions(spark, rows, hot_key=-1):
    """Generate transactions with null timestamps; a third use ``hot_key`` as user and card."""
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id") % 50_000)
    return spark.range(0, rows, numPartitions=4).select(
        F.col("id").alias("tx_id"),
        key.alias("id_user"),
        key.cast("string").alias("card_mask_hash"),
        F.lit(None).cast("timestamp").alias("timestamp_tr"),
        F.lit(1.0).alias("amount"),
        F.lit("fail").alias("status"),
        F.lit(None).cast("string").alias("error_group"),
    )


def test_hot_users_and_cards_are_detected_in_single_pass(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = make_skewed_transactions(spark, 90_000)
    by_user, by_card = slice_histories_and_cards(df.mapInArrow(count_rows, df.schema))
    assert by_user.cuts and by_card.cuts
    assert rows_read.value == 90_000


@pytest.mark.parametrize(
    ("rows", "hot_key", "chosen"),
    [
        (600_000, -1, {}),
        (6_000_000, None, {}),
        (6_000_000, -1, {SLICE_ROWS_SETTING: "10000"}),
    ],
)
def test_single_pass_slice_count_approximates_count_first(spark, rows, hot_key, chosen):
    df = make_skewed_transactions(spark, rows, hot_key)
    grouping = (["id_user"], [F.col("tx_id")])
    with override_spark_conf(spark, chosen):
        baseline = Slicing.measure(df, *grouping)
        (single_pass,) = Slicing.measure_together(df, [grouping], count_first=False)
    assert {cut["key"] for cut in single_pass.cuts} == {baseline.cuts[0]["key"]}
    assert len(single_pass.cuts) == pytest.approx(len(baseline.cuts), rel=0.2)


def test_single_pass_slice_count_is_bounded(spark):
    with override_spark_conf(spark, {SLICE_ROWS_SETTING: "2"}):
        by_user, _ = slice_histories_and_cards(make_skewed_transactions(spark, 600_000))
    assert MAX_SLICES / 4 < len(by_user.cuts) < MAX_SLICES


@pytest.mark.parametrize("rows", [0, 1, 60])
def test_single_pass_slicing_preserves_results_with_null_keys_and_duplicates(
    spark, rows
):
    df = make_skewed_transactions(spark, rows).union(
        make_skewed_transactions(spark, rows, hot_key=None)
    )
    unsliced = with_card_and_history_features(df.union(df)).toArrow()
    with override_spark_conf(spark, {SLICE_ROWS_SETTING: "7"}):
        assert_same_rows(with_card_and_history_features(df.union(df)), unsliced)
    assert len(unsliced) == 4 * rows


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, tiny_slices, how):
    rng = random.Random(1)
    keys = [rng.choice([1, 1, 1, 2, None, rng.randrange(40)]) for _ in range(200)]
    fact_df = create_small_dataframe(
        spark, zip(keys, range(200), strict=True), "key long, id long"
    )
    dim_rows = [(key, f"about {key}") for key in [None, 1, *range(3, 30)]]
    dim_df = create_small_dataframe(spark, dim_rows, "key long, detail string")
    slicing = Slicing.measure(fact_df, ["key"], [F.col("id")])
    assert slicing.cuts
    with override_spark_conf(spark, NO_BROADCAST):
        assert_same_rows(
            lookup_join(fact_df, dim_df, slicing, how), fact_df.join(dim_df, "key", how)
        )


def test_lookup_join_matches_hot_keys_across_integer_types(spark, tiny_slices):
    fact_df = spark.range(100).withColumn("key", F.lit(1).cast("long"))
    dim_df = create_small_dataframe(spark, [(1,)], "key int")
    slicing = Slicing.measure(fact_df, ["key"], [F.col("id")])
    assert lookup_join(fact_df, dim_df, slicing, "inner").count() == 100


def test_window_and_lookup_join_on_tagged_rows_share_one_shuffle(spark, tiny_slices):
    fact_df = spark.range(200).withColumns(
        {"key": F.col("id") % 2, "side": F.col("id") % 3}
    )
    dim_df = spark.range(6).select(
        (F.col("id") % 2).alias("key"), (F.col("id") % 3).alias("side")
    )
    slicing = Slicing.measure(fact_df, ["key"], [F.col("id")])
    ranked_df = with_running_totals(
        slicing.tag(fact_df), slicing, {"place": cumulative_sum(F.lit(1))}
    )
    with override_spark_conf(spark, NO_BROADCAST):
        base_shuffles = get_physical_plan(ranked_df).count("Exchange hashpartitioning")
        joined_df = lookup_join(ranked_df, dim_df, slicing, also_on=["side"])
        assert (
            get_physical_plan(joined_df).count("Exchange hashpartitioning")
            == base_shuffles + 1
        )
        assert joined_df.count() == 200
