"""Tests for quality scoring: shrinkage against a pure Python reference, and held-out accuracy."""

import math
import random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.llm.support import generate_text, table, texts
from tests.support import index_by_key, collect_records
from tillwatch.llm import jobs, quality
from tillwatch.sources.literals import create_small_dataframe

EVIDENCE_SCHEMA = "doc_id long, host string, path string, evidence double"
LABEL_SCHEMA = "doc_id long, quality int"


def reference_prior_weight(groups_by_parent):
    """Return the ratio of within-group to between-group variance, given each parent's groups."""
    groups = [group for siblings in groups_by_parent for group in siblings]
    within_variance = sum((x - mean(g)) ** 2 for g in groups for x in g) / sum(
        len(g) - 1 for g in groups
    )
    between_sum_squares = effective_size = 0
    for siblings in groups_by_parent:
        pooled = sum(siblings, [])
        between_sum_squares += sum(
            len(g) * (mean(g) - mean(pooled)) ** 2 for g in siblings
        )
        effective_size += len(pooled) - sum(len(g) ** 2 for g in siblings) / len(pooled)
    return max(
        within_variance
        * effective_size
        / (
            between_sum_squares
            - (len(groups) - len(groups_by_parent)) * within_variance
        ),
        1,
    )


def logit(probability):
    return math.log(probability / (1 - probability))


def test_priors_and_scores_match_reference_implementation(spark):
    rng = random.Random(3)
    site_means = {
        ("a", "news"): 0.7,
        ("a", None): 0.5,
        ("b", "ads"): 0.3,
        ("b", "x"): 0.4,
        ("c", ""): 0.6,
    }
    doc_sites = [
        site for site, size in zip(site_means, [40, 20, 30, 3, 1]) for _ in range(size)
    ]
    rows = [
        (n, *site, site_means[site] + rng.uniform(-0.29, 0.29))
        for n, site in enumerate(doc_sites)
    ]
    actual = index_by_key(
        quality.pool_evidence(
            create_small_dataframe(
                spark, [*rows, (-1, None, "x", 0.2)], EVIDENCE_SCHEMA
            )
        ),
        "doc_id",
    )

    def get_evidence(host, *paths):
        return [
            row[3] for row in rows if row[1] == host and (not paths or row[2] in paths)
        ]

    global_mean = mean([0.2, *(row[3] for row in rows)])
    host_weight = reference_prior_weight([[get_evidence(host) for host in "abc"]])
    path_weight = reference_prior_weight(
        [[get_evidence(*site) for site in site_means if site[0] == h] for h in "abc"]
    )
    for doc_id, host, path, evidence in rows:
        prior = global_mean
        for group, weight in (
            (get_evidence(host), host_weight),
            (get_evidence(host, path), path_weight),
        ):
            prior = (sum(group) - evidence + weight * prior) / (len(group) - 1 + weight)
        assert actual[doc_id]["path_prior"] == pytest.approx(prior)
        assert logit(actual[doc_id]["score"]) == pytest.approx(
            logit(evidence) + logit(prior) - logit(global_mean), abs=1e-6
        )
    assert actual[-1]["score"] == pytest.approx(0.2)
    assert actual[len(rows) - 1]["score"] == pytest.approx(rows[-1][3])


def test_score_equals_evidence_without_between_site_variance(spark):
    rows = [
        (None, host, "p", evidence)
        for host in "ab"
        for evidence in (0.0, 0.5, 0.5, 1.0)
    ]
    actual = collect_records(
        quality.pool_evidence(create_small_dataframe(spark, rows, EVIDENCE_SCHEMA))
    )
    assert len(actual) == len(rows)
    assert all(
        row["score"] == pytest.approx(row["evidence"], abs=1e-6) for row in actual
    )


def test_scores_pages_by_text_and_url(spark):
    def generate_spam(seed):
        return generate_text(seed).replace(" ", "### ")

    training_docs = texts(
        spark, [(n, generate_spam(n) if n % 3 else generate_text(n)) for n in range(60)]
    )
    labels = [*[(n, int(n % 3 == 0)) for n in range(60)], (None, 1), (1, None)]
    model = quality.train_quality_model(
        training_docs, table(spark, labels, LABEL_SCHEMA)
    )
    pages = [
        (n, generate_text(n), f"https://Good.org/news/{n}") for n in range(100, 110)
    ]
    pages += [
        (n, generate_spam(n), f"http://farm.net/spam/{n}") for n in range(110, 120)
    ]
    pages += [
        (1, None, None),
        (2, "", "no address"),
        (3, generate_text(3, 100_000), "http://new.org"),
    ]
    docs = table(spark, pages, "doc_id long, text string, url string")
    actual = index_by_key(
        quality.score_documents(docs, model, *quality.extract_site(F.col("url"))),
        "doc_id",
    )
    assert (actual[100]["host"], actual[100]["path"]) == ("good.org", "news")
    assert actual[100]["score"] > actual[100]["evidence"] > 0.5
    assert actual[110]["score"] < actual[110]["evidence"] < 0.5
    assert (
        (actual[1]["host"], actual[1]["evidence"])
        == (actual[2]["host"], actual[2]["evidence"])
        == (None, 0)
    )
    assert actual[3]["score"] == pytest.approx(actual[3]["evidence"])


def test_empty_input_returns_empty_result(spark):
    docs = texts(spark, [])
    model = quality.train_quality_model(docs, table(spark, [], LABEL_SCHEMA))
    assert (
        quality.score_documents(docs, model, F.col("host"), F.col("path")).collect()
        == []
    )


def test_held_out_accuracy_exceeds_threshold(spark, sample_dir):
    labels = jobs.read_input(spark, sample_dir, "labels")
    rows = collect_records(
        jobs.score_quality(spark, sample_dir).filter("held_out").join(labels, "doc_id")
    )
    assert mean(row["predicted"] == row["quality"] for row in rows) > 0.96
