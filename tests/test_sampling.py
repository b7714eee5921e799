"""Tests for sampling, stratified folds and class weights."""

from collections import Counter
from itertools import pairwise

import pytest

from tests.support import assert_same_rows
from tillwatch.operators.sampling import sample_rows, with_class_weights, with_folds
from tillwatch.plans.training import stratified_folds
from tillwatch.sources.literals import create_small_dataframe
from tillwatch.sources.tables import read_users


def test_sample_has_exact_size_and_is_uniform_and_partition_independent(spark):
    df = spark.range(100_000)
    sample_ids = {row["id"] for row in sample_rows(df, "id", 10_000).collect()}
    assert len(sample_ids) == 10_000
    assert sum(row_id < 50_000 for row_id in sample_ids) / 10_000 == pytest.approx(
        0.5, abs=0.02
    )
    assert {
        row["id"] for row in sample_rows(df.repartition(3), "id", 10_000).collect()
    } == sample_ids
    assert {row["id"] for row in sample_rows(df, "id", 60_000).collect()} > sample_ids
    assert {
        row["id"] for row in sample_rows(df, "id", 10_000, seed=1).collect()
    } != sample_ids


def test_folds_are_stratified_and_shuffled(spark, sample_dir):
    assignments = stratified_folds(spark, sample_dir).orderBy("id_user").collect()
    assert len(assignments) == read_users(spark, sample_dir).count()
    for label in (0, 1):
        fold_sizes = Counter(
            row["fold"] for row in assignments if row["is_fraud"] == label
        )
        assert set(fold_sizes) == {1, 2, 3, 4, 5}
        assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
    folds = [row["fold"] for row in assignments if row["is_fraud"] == 0]
    assert 0.14 < sum(a == b for a, b in pairwise(folds)) / len(folds) < 0.26


def test_folds_are_independent_of_partitioning_and_slicing(
    spark, tiny_sample_dir, request
):
    expected = stratified_folds(spark, tiny_sample_dir)
    request.getfixturevalue("tiny_slices")
    users = (
        read_users(spark, tiny_sample_dir).select("id_user", "is_fraud").repartition(5)
    )
    assert_same_rows(with_folds(users, "id_user", "is_fraud"), expected)


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([0, 0, 0, 1], {(0, 1.0, 2 / 3), (1, 3.0, 2.0)}),
        ([0, 0], {(0, 1.0, 0.5)}),
        ([1], {(1, 0.0, 0.5)}),
    ],
)
def test_class_weights(spark, labels, expected):
    weighted = with_class_weights(
        create_small_dataframe(spark, zip(labels), "label int"), "label"
    )
    assert set(weighted.collect()) == expected
