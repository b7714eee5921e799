"""Tests for toxicity scoring: the FTRL update rule, held-out accuracy, and edge cases."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import generate_text, table, texts
from tests.support import pairwise_auc, collect_records
from tillwatch.llm import ftrl, jobs, toxicity

LABEL_SCHEMA = "doc_id long, toxic int"

# Synthetic words used in place of real insults.
INSULTS = ["grubnork", "snivwit", "dolthax"]


def make_toxic_text(seed):
    return f"{generate_text(seed, 30)} {INSULTS[seed % 3]} {generate_text(-seed, 30)} {INSULTS[(seed + 1) % 3]}"


@pytest.fixture(scope="module")
def model(spark):
    doc_rows = [
        (n, make_toxic_text(n) if n % 4 == 0 else generate_text(n)) for n in range(400)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(400)]
    docs = texts(
        spark, [*doc_rows, doc_rows[0], (None, "no id"), (500, None), (501, "")]
    )
    labels = table(
        spark,
        [*label_rows, label_rows[0], (None, 1), (500, 1), (501, None), (999, 1)],
        LABEL_SCHEMA,
    )
    return toxicity.train_toxicity_model(docs, labels)


def score_texts(spark, model, input_texts):
    scored_df = texts(spark, list(enumerate(input_texts))).select(
        "doc_id", model.score(F.col("text"))
    )
    return [score for _, score in sorted(scored_df.collect())]


def test_sparse_model_detects_insults(spark, model):
    scores = score_texts(
        spark,
        model,
        [
            make_toxic_text(1_000).upper(),
            generate_text(1_001),
            generate_text(1_002, 100_000),
        ],
    )
    assert scores[0] > 0.5 > max(scores[1:])
    assert len(model.linear.columns) < 100


def test_null_empty_and_blank_texts_have_equal_scores(spark, model):
    null_score, empty_score, blank_score = score_texts(spark, model, [None, "", " \t"])
    assert 0 <= null_score == empty_score == blank_score < 0.5


def test_scoring_does_not_truncate_long_text(spark, model):
    filler = "kati " * 200_000
    clean_score, toxic_score = score_texts(
        spark, model, [filler, filler + " ".join(INSULTS)]
    )
    assert toxic_score > clean_score


def test_drop_toxic_preserves_clean_rows(spark, model):
    docs = texts(
        spark,
        [
            (1, generate_text(1)),
            (1, generate_text(1)),
            (None, None),
            (2, make_toxic_text(2)),
        ],
    )
    assert toxicity.drop_toxic(docs, model).collect() == docs.collect()[:3]


@pytest.mark.parametrize("marks", [[], [(1, 0)]])
def test_model_without_positive_examples_predicts_non_toxic(spark, marks):
    docs = texts(spark, [(doc_id, generate_text(doc_id)) for doc_id, _ in marks])
    trained_model = toxicity.train_toxicity_model(
        docs, table(spark, marks, LABEL_SCHEMA)
    )
    assert max(score_texts(spark, trained_model, [make_toxic_text(1), None])) < 0.5


def test_features_are_unigrams_bigrams_and_skip_grams():
    def get_feature_indices(text):
        return set(toxicity.extract_word_features([text]).columns)

    assert len(get_feature_indices("one two three")) == 3 + 2 + 1
    assert (
        len(
            get_feature_indices("one two three")
            & get_feature_indices("one other three")
        )
        == 2 + 1
    )


def test_sampling_caps_size_and_downsamples_majority_class(spark):
    docs = spark.range(5_000).selectExpr(
        "id AS doc_id", "'x' AS text", "int(id < 40) AS toxic"
    )
    sample = ftrl.draw_sample(docs, docs, "toxic", 200)
    sampled_labels = [row["label"] for row in sample.rows.collect()]
    assert 150 < len(sampled_labels) <= 200
    assert sum(sampled_labels) > 30
    assert sample.rates == {1: 1.0, 0: 160 / 4_960}


def test_learner_matches_published_ftrl_update_rule():
    settings = ftrl.FtrlSettings(alpha=0.5, beta=1.0, l1=0.3, l2=0.1, passes=1)
    space = ftrl.FeatureSpace(toxicity.extract_word_features, 2**21)
    examples = [
        (make_toxic_text(n) if n % 2 else generate_text(n), n % 2) for n in range(40)
    ]
    z, n = {}, {}

    def compute_weight(column):
        shrunk_z = max(abs(z.get(column, 0)) - settings.l1, 0)
        learning_rate = settings.alpha / (settings.beta + math.sqrt(n.get(column, 0)))
        return -math.copysign(shrunk_z, z.get(column, 0)) / (
            1 / learning_rate + settings.l2
        )

    for start in range(0, len(examples), 8):
        gradients = {}
        for text, label in examples[start : start + 8]:
            features = space.extract([text])
            row = dict(zip(features.columns.tolist(), features.values)) | {
                space.columns: 1.0
            }
            prob = 1 / (
                1
                + math.exp(-sum(compute_weight(c) * value for c, value in row.items()))
            )
            for column, value in row.items():
                gradients[column] = gradients.get(column, 0) + (prob - label) * value
        for column, grad in gradients.items():
            prev_n = n.get(column, 0)
            sigma = (math.sqrt(prev_n + grad**2) - math.sqrt(prev_n)) / settings.alpha
            z[column], n[column] = (
                z.get(column, 0) + grad - sigma * compute_weight(column),
                prev_n + grad**2,
            )

    learner = ftrl.FtrlLearner(1, space, settings)
    learner.learn(iter(examples))
    columns, (weights,) = learner.nonzero_weights()
    expected = {
        column: compute_weight(column) for column in z if compute_weight(column)
    }
    assert dict(zip(columns.tolist(), weights)) == pytest.approx(expected, abs=1e-4)


def test_held_out_auc_and_accuracy_meet_thresholds(spark, large_sample_dir):
    labels = jobs.read_input(spark, large_sample_dir, "labels")
    rows = collect_records(
        jobs.score_toxicity(spark, large_sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    # Some low-quality texts are labelled toxic but contain no insult, so no model can detect them.
    assert (
        pairwise_auc((row["toxic"], row["score"]) for row in rows if row["quality"])
        > 0.98
    )
    assert pairwise_auc((row["toxic"], row["score"]) for row in rows) > 0.96
    assert np.mean([row["predicted"] == row["toxic"] for row in rows]) > 0.98
