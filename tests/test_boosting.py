"""Tests for boosted tree training: a brute-force reference, edge cases, and held-out accuracy."""

import csv
import math
import random
from dataclasses import replace
from itertools import groupby
from operator import itemgetter
from statistics import mean, median

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    index_by_key,
    reference_margin,
    pairwise_auc,
    trace_decision_path,
    collect_records,
    override_spark_conf,
)
from tillwatch.models.batches import BATCH_BYTES_SETTING, arrow_batch_row_limit
from tillwatch.models.inputs import (
    build_category_mapping,
    encode_categories,
    get_feature_columns,
)
from tillwatch.models.store import load_model
from tillwatch.models.trees import Node, Tree
from tillwatch.operators.user_features import NUMERIC_USER_FEATURES
from tillwatch.plans import training
from tillwatch.sources.literals import create_small_dataframe

SCHEMA = "x double, y double, kind string, label int, fold int"


def sigmoid(margin):
    return 1 / (1 + math.exp(-margin))


def make_noisy_rows(num_rows):
    rng = random.Random(6)
    rows = []
    for _ in range(num_rows):
        x = rng.choice([None, *range(12)])
        y = rng.randrange(12)
        kind = rng.choice(["a", "b", "c", None])
        fraud_prob = (
            0.05 + 0.4 * (x is None or x > 8) + 0.3 * (y < 3) + 0.2 * (kind == "b")
        )
        rows.append((x, y, kind, int(rng.random() < fraud_prob), rng.randrange(1, 4)))
    return rows


def best_single_feature_auc(users):
    aucs = (
        pairwise_auc((u["is_fraud"], u[name]) for u in users)
        for name in NUMERIC_USER_FEATURES
    )
    return max(max(auc, 1 - auc) for auc in aucs)


def brute_force_margins(rows, fraud_weight, settings):
    """Compute margins using leaf-wise boosting with an exhaustive split search on raw rows."""
    margins = [0.0] * len(rows)

    def compute_gradient_stats(leaf):
        weights = [fraud_weight if rows[n]["label"] else 1 for n in leaf]
        probs = [sigmoid(margins[n]) for n in leaf]
        gradient = sum(
            w * (p - rows[n]["label"]) for w, p, n in zip(weights, probs, leaf)
        )
        hessian = sum(w * p * (1 - p) for w, p in zip(weights, probs))
        return gradient, hessian + settings.l2_penalty

    def score_leaf(leaf):
        gradient, hessian = compute_gradient_stats(leaf)
        return gradient**2 / hessian

    def iter_splits(depth, leaf):
        for feature in ("x", "y") if depth < settings.max_depth else ():
            for threshold in range(12):
                left = [
                    n
                    for n in leaf
                    if rows[n][feature] is not None and rows[n][feature] <= threshold
                ]
                right = sorted(set(leaf) - set(left))
                if min(len(left), len(right)) >= settings.min_leaf_rows:
                    yield score_leaf(left) + score_leaf(right) - score_leaf(
                        leaf
                    ), depth, leaf, left, right

    for _ in range(settings.max_rounds):
        leaves = [(0, list(range(len(rows))))]
        while len(leaves) < settings.max_leaves:
            _, depth, leaf, left, right = max(
                split for candidate in leaves for split in iter_splits(*candidate)
            )
            leaves.remove((depth, leaf))
            leaves += [(depth + 1, left), (depth + 1, right)]
        for _, leaf in leaves:
            gradient, hessian = compute_gradient_stats(leaf)
            for n in leaf:
                margins[n] -= settings.learning_rate * gradient / hessian
    return margins


def test_arrow_byte_limit_is_lifted_only_within_context_unless_explicitly_set(spark):
    def count_batches():
        def emit_row_counts(batches):
            return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

        wide_df = spark.range(100, numPartitions=1).select(
            F.rpad(F.col("id"), 2**20, "x")
        )
        return len(wide_df.mapInArrow(emit_row_counts, "rows long").collect())

    with arrow_batch_row_limit(spark):
        assert count_batches() == 1
        with override_spark_conf(spark, {BATCH_BYTES_SETTING: "8m"}):
            assert count_batches() > 10
    assert count_batches() > 1


def test_feature_columns_are_inferred_from_schema(spark):
    schema = "id_user long, email string, is_fraud int, day date, age int, vip boolean, tier string"
    assert get_feature_columns(create_small_dataframe(spark, [], schema)) == [
        "age",
        "vip",
        "tier",
    ]


def test_category_encoding_join_fallback_matches_broadcast(
    spark, awkward_dir, tiny_slices
):
    users = training.load_model_features(spark, awkward_dir).select("id_user", "gender")
    category_mapping = build_category_mapping(users, ["gender"])
    joined_df = encode_categories(users, category_mapping, ["gender"], max_broadcast=0)
    assert_same_rows(joined_df, encode_categories(users, category_mapping, ["gender"]))


def test_exported_trees_reproduce_node_cover_and_validation_auc(
    spark, sample_dir, tmp_path
):
    nodes = collect_records(
        training.fit_boosted_trees(spark, sample_dir, str(tmp_path))
    )
    rounds = [list(rows) for _, rows in groupby(nodes, itemgetter("boost_round"))]
    trees = [
        Tree(index, index + 1, [Node(*itemgetter(*Node._fields)(row)) for row in rows])
        for index, rows in enumerate(rounds)
    ]
    valid_aucs = [rows[0]["valid_auc"] for rows in rounds]
    best_round = valid_aucs.index(max(valid_aucs)) + 1
    assert len(trees) == best_round + 50
    assert [rows[0]["kept"] for rows in rounds] == [True] * best_round + [False] * 50
    assert load_model(spark, str(tmp_path / "model")).last.trees == trees[:best_round]

    users = collect_records(training.load_model_features(spark, sample_dir))
    folds = index_by_key(training.stratified_folds(spark, sample_dir), "id_user")
    validation_users = [user for user in users if folds[user["id_user"]]["fold"] == 5]
    train_users = [user for user in users if folds[user["id_user"]]["fold"] != 5]
    assert all(sum(node.is_leaf for node in tree.nodes) <= 31 for tree in trees)
    for num_trees in (1, best_round, len(trees)):
        scores = [
            (user["is_fraud"], reference_margin(trees[:num_trees], user))
            for user in validation_users
        ]
        assert valid_aucs[num_trees - 1] == pytest.approx(
            pairwise_auc(scores), abs=1e-12
        )
        paths = [
            trace_decision_path(trees[num_trees - 1], user) for user in train_users
        ]
        assert max(map(len, paths)) <= 7
        for node in trees[num_trees - 1].nodes:
            assert node.cover == sum(node in path for path in paths)
    overall_auc = pairwise_auc(
        (user["is_fraud"], reference_margin(trees[:best_round], user)) for user in users
    )
    assert overall_auc > best_single_feature_auc(users)


def test_cross_validation_beats_single_feature_baseline_and_saves_consistent_outputs(
    spark, sample_dir, tmp_path
):
    rows = collect_records(
        training.train_and_label_users(spark, sample_dir, str(tmp_path))
    )
    users = index_by_key(training.load_model_features(spark, sample_dir), "id_user")
    train_users = [
        users[row["id_user"]] | row for row in rows if row["split"] == "train"
    ]
    model = load_model(spark, str(tmp_path / "model"))
    report = index_by_key(spark.read.parquet(str(tmp_path / "training_report")), "fold")
    assert len(train_users) == len(users)
    assert set(report) == {0, 1, 2, 3, 4, 5}

    for fold, metrics in report.items():
        fold_users = [user for user in train_users if fold in (0, user["fold"])]
        assert metrics["n"] == len(fold_users)
        assert metrics["tp"] == sum(
            user["predicted"] * user["is_fraud"] for user in fold_users
        )
        auc = pairwise_auc((user["is_fraud"], user["prob"]) for user in fold_users)
        assert metrics["valid_auc"] == pytest.approx(auc)
    assert (
        mean(report[fold]["valid_auc"] for fold in range(1, 6))
        > best_single_feature_auc(train_users) + 0.05
    )
    for booster in model.boosters:
        assert report[booster.fold]["best_round"] == len(booster.trees)
    train_scores = [
        (u["is_fraud"], reference_margin(model.last.trees, u))
        for u in train_users
        if u["fold"] != 5
    ]
    assert report[5]["train_auc"] == pytest.approx(pairwise_auc(train_scores))
    for user in train_users[::20]:
        fold_trees = model.boosters[user["fold"] - 1].trees
        assert user["prob"] == pytest.approx(
            sigmoid(reference_margin(fold_trees, user))
        )

    def compute_f1(threshold_pct):
        flagged_labels = [
            user["is_fraud"]
            for user in train_users
            if user["prob"] >= threshold_pct / 100
        ]
        return 2 * sum(flagged_labels) / (len(flagged_labels) + report[0]["n_fraud"])

    assert {row["threshold"] for row in rows} == {model.threshold}
    assert model.threshold == max(range(10, 90, 2), key=compute_f1) / 100

    test_predictions = {row["id_user"]: row for row in rows if row["split"] == "test"}
    for user in collect_records(
        training.load_model_features(spark, sample_dir, "test")
    )[::20]:
        expected = mean(
            sigmoid(reference_margin(booster.trees, user)) for booster in model.boosters
        )
        assert test_predictions[user["id_user"]]["prob"] == pytest.approx(expected)
    saved_predictions = {
        int(record["id_user"]): int(record["is_fraud"])
        for path in (tmp_path / "predictions").glob("*.csv")
        for record in csv.DictReader(path.read_text().splitlines())
    }
    assert saved_predictions == {
        id_user: row["predicted"] for id_user, row in test_predictions.items()
    }


def test_transaction_model_meets_auc_threshold_on_held_out_users(
    spark, large_sample_dir
):
    scores = training.fit_transaction_model(spark, large_sample_dir).filter(
        "role = 'valid'"
    )
    user_scores = (
        scores.groupBy("id_user").agg(F.max("label"), F.avg("prob")).drop("id_user")
    )
    assert pairwise_auc(user_scores.collect()) >= 0.7
