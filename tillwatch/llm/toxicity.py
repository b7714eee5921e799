"""Toxicity scoring using logistic regression on hashed word n-grams and skip-grams.

FTRL-proximal gives rare words a high learning rate, and its L1 penalty leaves only a few hundred
non-zero weights, so the model is shipped with every task and scoring needs no shuffle. Weights are
non-negative, so benign words cannot offset toxic ones.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.ftrl import (
    Features,
    FeatureSpace,
    FtrlSettings,
    LinearModel,
    draw_sample,
    fit,
)
from tillwatch.llm.tokens import tokenize_words

THRESHOLD = 0.5
MAX_TRAINING_ROWS = 24_000

SETTINGS = FtrlSettings(
    alpha=2.0,
    beta=1.0,
    l1=0.5,
    l2=0.001,
    passes=6,
    dropout=0.4,
    non_negative=True,
    ratio_prior=8,
)

# Unigrams and word pairs use separate hash ranges, so the far more numerous pairs never collide
# with a unigram.
_NUM_FEATURES_PER_TYPE = 2**20

# Pairs are mostly redundant with their unigrams, so they need stronger evidence to enter the model.
_WORD_PAIR_WEIGHT = 0.25

_TYPICAL_WORDS = 100


class ToxicityModel(NamedTuple):
    """A fitted toxicity classifier. Apply :meth:`score` to the text column of any DataFrame."""

    linear: LinearModel

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Nulls score low, like empty text."""
        return self.linear.probabilities(text)[1]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    settings: FtrlSettings = SETTINGS,
) -> ToxicityModel:
    """Train on at most ``max_rows`` documents ``(doc_id, text)`` labelled by ``labels.toxic``.

    Rows with a null ID, text or label are skipped, duplicate rows count once, and other columns are
    ignored. If there are no toxic examples, every text scores below the threshold.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        F.col("toxic").isin(0, 1)
    )
    feature_space = FeatureSpace(extract_word_features, 2 * _NUM_FEATURES_PER_TYPE)
    return ToxicityModel(
        fit(
            draw_sample(docs, valid_labels, "toxic", max_rows),
            [0, 1],
            feature_space,
            settings,
        )
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose ``text`` scores below the threshold, preserving all columns."""
    return docs.filter(model.score(F.col("text")) < threshold)


def extract_word_features(texts: Sequence[str]) -> Features:
    """Extract unigram, bigram and 1-skip-bigram presence features, scaled down for long texts."""
    unigrams = tokenize_words(texts)
    word_pairs = unigrams.grams(1), unigrams.grams(2)
    occurrences = [(unigrams.owners, unigrams.values % _NUM_FEATURES_PER_TYPE)]
    occurrences += [
        (grams.owners, _NUM_FEATURES_PER_TYPE + grams.values % _NUM_FEATURES_PER_TYPE)
        for grams in word_pairs
    ]
    features = Features.count(occurrences, len(texts))
    smoothed_lengths = (
        np.bincount(unigrams.owners, minlength=len(texts)) + _TYPICAL_WORDS / 5
    )
    length_scale = (_TYPICAL_WORDS / smoothed_lengths) ** 0.25
    values = np.where(features.columns < _NUM_FEATURES_PER_TYPE, 1.0, _WORD_PAIR_WEIGHT)
    return features._replace(values=values * length_scale.take(features.rows))
