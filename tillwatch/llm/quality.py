"""Document quality scoring with hierarchical empirical Bayes.

A classifier scores each text independently, and the probabilities are aggregated by host and path.
Host rates are shrunk towards the corpus rate, and path rates towards their host's rate, by an amount
that depends on the between-group variance. The path rate then replaces the corpus rate as the
document's prior, so borderline texts are decided by the other documents from the same site.
"""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.basics import sigmoid
from tillwatch.llm.ftrl import (
    Features,
    FeatureSpace,
    FtrlSettings,
    LinearModel,
    draw_sample,
    fit,
)
from tillwatch.llm.relational import skew_aware_left_join
from tillwatch.llm.tokens import Tokens, tokenize_characters, tokenize_words
from tillwatch.llm.url_filter import extract_host, extract_path
from tillwatch.workspace import materialize_to_parquet

MAX_TRAINING_ROWS = 16_000

SETTINGS = FtrlSettings(alpha=2.0, beta=0.1, l1=0.001, l2=0.001, passes=10)

_CHAR_CLASSES = _LETTER, _CAPITAL, _DIGIT, _SPACE, _LINE_BREAK, _PROSE_MARK, _SYMBOL = (
    range(7)
)
_PUNCTUATION_CHARS = ".,;:?'\"()-"
_NUM_WORD_FEATURES = 4
_NUM_FEATURES = len(_CHAR_CLASSES) ** 2 + _NUM_WORD_FEATURES

# Maximum prior weight in documents, used when groups differ only by chance. The minimum is 1.
_FULL_SHRINKAGE = 1e15

_PROBABILITY_EPSILON = 1e-9


class QualityModel(NamedTuple):
    """A fitted quality classifier for individual texts."""

    linear: LinearModel

    def evidence(self, text: Column) -> Column:
        """Return the probability that the full text is high quality.

        Null texts and texts with no letters or digits score 0.
        """
        has_content = text.rlike(r"[\p{L}\p{N}]")
        return F.when(has_content, self.linear.probabilities(text)[1]).otherwise(0.0)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    settings: FtrlSettings = SETTINGS,
) -> QualityModel:
    """Train on at most ``max_rows`` documents ``(doc_id, text)`` labelled by ``labels.quality``.

    Rows with a null id, text or label are skipped, duplicate rows count once, and other columns are
    ignored. With no positive examples, every text is classified as low quality.
    """
    valid_labels = labels.select("doc_id", F.col("quality").cast("int")).filter(
        F.col("quality").isin(0, 1)
    )
    sample = draw_sample(docs, valid_labels, "quality", max_rows)
    return QualityModel(
        fit(
            sample, [0, 1], FeatureSpace(extract_text_features, _NUM_FEATURES), settings
        )
    )


def extract_site(url: Column) -> tuple[Column, Column]:
    """Return a URL's host (null if missing) and the first directory of its path."""
    return F.nullif(extract_host(url), F.lit("")), F.regexp_extract(
        extract_path(url), "^/([^/]*)/", 1
    )


def score_documents(
    docs: DataFrame, model: QualityModel, host: Column, path: Column
) -> DataFrame:
    """Score each row of ``(doc_id, text)`` from its text and its site; see :func:`pool_evidence`.

    ``host`` and ``path`` are expressions over ``docs``, such as those from :func:`extract_site`.
    Other columns are ignored, and ids are passed through unchanged, including nulls and duplicates.
    """
    site_cols = host.cast("string").alias("host"), path.cast("string").alias("path")
    predictions = docs.select(
        "doc_id", *site_cols, model.evidence(F.col("text")).alias("evidence")
    )
    return pool_evidence(materialize_to_parquet(predictions))


def pool_evidence(predictions: DataFrame) -> DataFrame:
    """Add ``host_prior``, ``path_prior`` and the final ``score`` to ``(host, path, evidence)``.

    Priors are leave-one-out to avoid double-counting a row's evidence. The score equals the evidence
    for a host's only row and for rows with a null host. A null path forms its own group, and rows
    are not deduplicated. ``predictions`` is read several times and should be materialized.
    """
    evidence = F.col("evidence")
    row_count = F.col("uses")
    total = F.col("total")
    path_stats = materialize_to_parquet(
        predictions.groupBy("host", "path").agg(
            F.count("*").alias("uses"),
            F.sum(evidence).alias("total"),
            F.sum(evidence * evidence).alias("squares"),
        )
    )
    corpus_rate = path_stats.agg(F.sum(total) / F.sum(row_count)).first()[0] or 0.0
    path_stats = path_stats.filter(F.col("host").isNotNull()).withColumnRenamed(
        "uses", "rows"
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("rows", "total", "squares")]
    host_stats = materialize_to_parquet(
        path_stats.groupBy("host").agg(*sum_exprs, F.count("*").alias("uses"))
    )
    parent_stats = host_stats.selectExpr(
        "host", "uses", "rows AS parent_rows", "total AS parent_total"
    )
    path_stats = materialize_to_parquet(
        skew_aware_left_join(path_stats, parent_stats, "host")
    )

    corpus_rows, corpus_total = host_stats.agg(F.sum("rows"), F.sum(total)).first()
    corpus_cols = {
        "parent_rows": F.lit(corpus_rows or 1),
        "parent_total": F.lit(corpus_total or 0.0),
    }
    host_weight = estimate_prior_weight(host_stats.withColumns(corpus_cols))
    path_weight = estimate_prior_weight(path_stats)

    def shrink_rate(
        count_col: str, total_col: str, prior: Column, weight: float
    ) -> Column:
        leave_one_out_rate = (F.col(total_col) - evidence + weight * prior) / (
            F.col(count_col) - 1 + weight
        )
        return F.coalesce(leave_one_out_rate, prior)

    site_key = F.struct("host", "path").alias("site")
    site_stats = path_stats.select(
        site_key, F.col("rows").alias("uses"), "rows", "total", *corpus_cols
    )
    corpus_prior = F.lit(corpus_rate)
    return (
        skew_aware_left_join(predictions.select("*", site_key), site_stats, "site")
        .withColumn(
            "host_prior",
            shrink_rate("parent_rows", "parent_total", corpus_prior, host_weight),
        )
        .withColumn(
            "path_prior", shrink_rate("rows", "total", F.col("host_prior"), path_weight)
        )
        .withColumn(
            "score",
            sigmoid(
                _logit(evidence) + _logit(F.col("path_prior")) - _logit(corpus_prior)
            ),
        )
        .select(*predictions.columns, "host_prior", "path_prior", "score")
    )


def estimate_prior_weight(group_stats: DataFrame) -> float:
    """Estimate the prior's pseudo-count as the ratio of within-group to between-group variance.

    Both are estimated by the method of moments from each group's ``rows``, ``total`` and
    ``squares`` and its ``parent_rows`` and ``parent_total``.
    """
    row_count = F.col("rows").cast("double")
    total = F.col("total")
    row_fraction = row_count / F.col("parent_rows")
    parent_rate = F.col("parent_total") / F.col("parent_rows")
    within_var = F.try_divide(
        F.sum(F.col("squares") - total**2 / row_count), F.sum(row_count - 1)
    )
    excess_sum_sq = (
        F.sum(row_count * (total / row_count - parent_rate) ** 2)
        - F.sum(1 - row_fraction) * within_var
    )
    between_var = F.try_divide(excess_sum_sq, F.sum(row_count * (1 - row_fraction)))
    weight = group_stats.agg(
        F.when(between_var > 0, within_var / between_var).otherwise(_FULL_SHRINKAGE)
    ).first()[0]
    return min(max(weight, 1.0), _FULL_SHRINKAGE)


def extract_text_features(texts: Sequence[str]) -> Features:
    """Extract character-class bigram frequencies, n-gram repetition ratios and inverse word count."""
    num_texts = len(texts)
    num_pairs = len(_CHAR_CLASSES) ** 2
    classes, text_ids = tokenize_characters(texts, _classify_character)
    flat_indices = (
        text_ids[1:] * num_pairs + classes[:-1] * len(_CHAR_CLASSES) + classes[1:]
    )[text_ids[:-1] == text_ids[1:]]
    bigram_counts = np.bincount(flat_indices, minlength=num_texts * num_pairs).reshape(
        num_texts, num_pairs
    )
    words = tokenize_words(texts)
    ratios = [
        bigram_counts / bigram_counts.sum(axis=1, keepdims=True),
        *(
            _repetition_ratio(ngrams, num_texts)
            for ngrams in (words, words.grams(1), words.grams(1, 2))
        ),
        1 / (1 + np.bincount(words.owners, minlength=num_texts)),
    ]
    rows, columns = np.indices((num_texts, _NUM_FEATURES), np.uint32).reshape(2, -1)
    return Features(rows, columns, np.sqrt(np.column_stack(ratios)).ravel(), num_texts)


def _repetition_ratio(ngrams: Tokens, texts: int) -> np.ndarray:
    sorted_keys = np.sort(ngrams.values >> 16 | ngrams.owners.astype(np.uint64) << 48)
    repeat_text_ids = (
        sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 48
    ).astype(np.intp)
    return np.bincount(repeat_text_ids, minlength=texts) / (
        1 + np.bincount(ngrams.owners, minlength=texts)
    )


def _logit(probability: Column) -> Column:
    return F.log(
        (probability + _PROBABILITY_EPSILON) / (1 - probability + _PROBABILITY_EPSILON)
    )


def _classify_character(character: str) -> int:
    if character.isspace():
        return _LINE_BREAK if character == "\n" else _SPACE
    if unicodedata.category(character)[0] in "LM":
        return _CAPITAL if character.isupper() else _LETTER
    if character.isdigit():
        return _DIGIT
    return _PROSE_MARK if character in _PUNCTUATION_CHARS else _SYMBOL
