"""Tests for language identification: held-out accuracy, calibration and undetermined texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import SYLLABLES, documents, generate_text, texts
from tests.support import index_by_key, collect_records
from tillwatch.llm import jobs, language
from tillwatch.llm.ftrl import softmax

EDGE_CASE_ROWS = [
    (None, generate_text(1), "aa", None),
    (900, None, "never seen", None),
    (901, "123 !?", "never seen", None),
    (902, generate_text(2), None, None),
    *[(903, generate_text(3), "aa", None)] * 3,
]


@pytest.fixture(scope="module")
def training_rows():
    rows = [
        (n, generate_text(n, 30, lang), lang, "web")
        for n, lang in enumerate(list(SYLLABLES) * 30)
    ]
    return rows + EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return language.train_language_model(documents(spark, training_rows))


def identify(spark, model, input_texts):
    predictions = texts(spark, list(enumerate(input_texts))).select(
        "doc_id", model.identify(F.col("text"))
    )
    return [tuple(prediction) for _, prediction in sorted(predictions.collect())]


def test_sparse_model_identifies_language_of_unseen_texts(spark, model):
    predictions = identify(
        spark, model, [generate_text(-1, 20, lang).upper() for lang in SYLLABLES]
    )
    assert [lang for lang, _ in predictions] == model.languages == list(SYLLABLES)
    assert all(0.6 < score <= 1 for _, score in predictions)
    assert len(model.linear.columns) < 3_000


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        identify(spark, model, [None, "", " \n", "12 + 3", "\u0301"])
        == [("und", 0.0)] * 5
    )


def test_long_text_is_not_truncated(spark, model):
    ((lang, _),) = identify(spark, model, ["1 " * 500_000 + generate_text(4, 20, "cc")])
    assert lang == "cc"


def test_model_is_independent_of_row_order_and_partitioning(
    spark, model, training_rows
):
    retrained = language.train_language_model(
        documents(spark, training_rows[::-1]).repartition(5)
    )
    assert np.array_equal(retrained.linear.weights, model.linear.weights)
    assert retrained.temperature == model.temperature


def test_filter_keeps_matching_rows_unchanged(spark, model):
    docs = texts(
        spark,
        [
            (1, generate_text(5)),
            (1, generate_text(5)),
            (2, generate_text(6, lang="bb")),
            (3, None),
        ],
    )
    assert language.filter_by_language(docs, model).collect() == docs.collect()[:3]
    assert (
        language.filter_by_language(docs, model, ["bb"]).collect()
        == docs.collect()[2:3]
    )


def test_trains_on_empty_or_single_language_corpus(spark):
    empty_model = language.train_language_model(documents(spark, []))
    assert identify(spark, empty_model, ["word"]) == [("und", 0.0)]
    docs = texts(spark, [(1, "word"), (2, "42")])
    assert (
        language.filter_by_language(docs, empty_model).collect() == docs.collect()[:1]
    )
    monolingual_model = language.train_language_model(
        documents(spark, [(1, "kati", "aa", None)])
    )
    assert identify(spark, monolingual_model, ["word", None]) == [
        ("aa", 1.0),
        ("und", 0.0),
    ]


def test_tie_resolves_to_first_language_in_sort_order(spark):
    tied_model = language.train_language_model(
        documents(spark, [(1, "x", "bb", None), (2, "x", "aa", None)])
    )
    assert identify(spark, tied_model, ["x"]) == [("aa", pytest.approx(0.5))]


def test_idf_counts_each_document_once(spark):
    input_texts = ["ab ab ab", "ab", "cd", ""]
    idf = language.compute_idf(
        texts(spark, list(enumerate(input_texts))).repartition(3)
    )
    columns = np.concatenate(
        [language.count_char_ngrams([text]).columns for text in input_texts]
    )
    assert idf == pytest.approx(
        1 + np.log(5 / (1 + np.bincount(columns, minlength=len(idf))))
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    calibrated_logits = rng.normal(size=(4_000, 3))
    labels = [
        rng.choice(3, p=probabilities)
        for probabilities in softmax(calibrated_logits.T).T
    ]
    assert language.fit_temperature(4 * calibrated_logits, labels) == pytest.approx(
        4, rel=0.1
    )


def test_held_out_accuracy_exceeds_threshold(spark, sample_dir):
    docs_by_id = index_by_key(jobs.read_input(spark, sample_dir, "documents"), "doc_id")
    predictions = collect_records(jobs.identify_languages(spark, sample_dir))
    is_correct = [
        row["lang_pred"] == docs_by_id[row["doc_id"]]["lang"]
        for row in predictions
        if row["held_out"]
    ]
    assert len(predictions) == len(docs_by_id)
    assert np.mean(is_correct) > 0.98
