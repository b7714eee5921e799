"""Tests for ROC-AUC, threshold selection and early stopping."""

import math
import random

import pytest

from tests.support import (
    index_by_key,
    pairwise_auc,
)
from tillwatch.operators import metrics
from tillwatch.plans.evaluation import approx_roc_auc
from tillwatch.plans.training import load_model_features
from tillwatch.sources.literals import create_small_dataframe


def make_predictions_df(spark, rows):
    return create_small_dataframe(spark, rows, "label int, prob double")


def test_best_threshold_selects_lowest_on_tie(spark):
    df = make_predictions_df(
        spark, [(1, 0.95), (1, 0.61), (0, 0.55), (1, 0.31), (0, 0.15), (0, 0.05)]
    )
    assert metrics.select_best_threshold(df, "label", "prob").collect() == [
        (0.16, 6 / 7, 0.75, 1.0)
    ]
    assert metrics.roc_auc(df, "label", "prob").collect() == [(3, 3, 8 / 9)]


@pytest.mark.parametrize("rows", [[(1, 0.09), (0, 0.01)], [(0, 0.9)], []])
def test_best_threshold_falls_back_to_default_without_true_positives(spark, rows):
    df = make_predictions_df(spark, rows)
    assert metrics.select_best_threshold(df, "label", "prob").collect() == [
        (0.5, 0.0, 0.0, 0.0)
    ]
    assert metrics.sweep_thresholds(df, "label", "prob").count() == 40


def test_score_equal_to_threshold_is_flagged(spark):
    df = make_predictions_df(
        spark, [(1, percent / 100) for percent in metrics.THRESHOLD_PERCENTS]
    )
    sweep = metrics.sweep_thresholds(df, "label", "prob").orderBy("threshold")
    assert [row["tp"] for row in sweep.collect()] == list(range(40, 0, -1))


def test_score_just_below_threshold_is_not_flagged(spark):
    scores = [
        math.nextafter(percent / 100, 0) for percent in metrics.THRESHOLD_PERCENTS
    ]
    sweep = metrics.sweep_thresholds(
        make_predictions_df(spark, [(1, s) for s in scores]), "label", "prob"
    )
    assert [row["tp"] for row in sweep.orderBy("threshold").collect()] == list(
        range(39, -1, -1)
    )


def test_roc_auc_matches_pairwise_reference(spark, tiny_slices):
    rng = random.Random(3)
    groups = {
        "distinct": [(rng.randrange(2), rng.random()) for _ in range(150)],
        "ties": [(rng.randrange(2), rng.randrange(30) / 30) for _ in range(150)],
        "one class": [(0, 0.1), (0, 0.2)],
    }
    rows = [(name, *row) for name, group_rows in groups.items() for row in group_rows]
    df = create_small_dataframe(spark, rows, "name string, label int, prob double")
    actual = index_by_key(metrics.roc_auc(df, "label", "prob", ["name"]), "name")
    for name, group_rows in groups.items():
        assert actual[name]["auc"] == pytest.approx(pairwise_auc(group_rows))
    overall_auc = metrics.roc_auc(df, "label", "prob").first()["auc"]
    assert overall_auc == pytest.approx(pairwise_auc(row[1:] for row in rows))


@pytest.mark.parametrize("spread", [0.5, 1e-2, 1e-7, 0.0])
def test_auc_interval_tightly_bounds_exact_auc_for_any_score_spread(spark, spread):
    rng = random.Random(4)
    rows = [
        (label, 0.4 + spread * (rng.random() + label / 5)) for label in [0, 0, 1] * 200
    ]
    result = metrics.roc_auc_interval(
        make_predictions_df(spark, rows), "label", "prob"
    ).first()
    assert (result["n_fraud"], result["n_good"]) == (200, 400)
    assert result["auc_low"] <= pairwise_auc(rows) <= result["auc_high"]
    assert result["auc_high"] - result["auc_low"] <= 0.005
    assert result["auc_low"] <= result["auc_estimate"] <= result["auc_high"]


def test_auc_interval_is_null_for_single_class(spark):
    result = metrics.roc_auc_interval(
        make_predictions_df(spark, [(0, 0.2)]), "label", "prob"
    )
    assert result.collect() == [(0, 1, None, None, None)]
