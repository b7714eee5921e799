"""Sparse logistic regression on text, trained with FTRL-proximal (McMahan et al., 2013).

A bounded sample is partitioned into shards, each task trains on one shard, and the weights are
averaged (Mann et al., 2009). Training takes one Spark job, failed tasks can safely be retried, and
only weights that are nonzero after L1 regularization are collected to the driver. The model does
not depend on how the input is partitioned.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.tokens import MAX_CHUNK_TEXTS, iter_chunks

MAX_CLASSES = 256

# Row and column indices are packed into 32 bits when counting features.
MAX_COLUMNS = 2**32 // MAX_CHUNK_TEXTS

_ROWS_PER_SHARD = 4_000
_ROWS_PER_STEP = 8

_TIE_BREAK = 1e-6

# Approximate limit on the feature values a task buffers, regardless of text length.
_VALUES_PER_WINDOW = 6_000_000


class Features(NamedTuple):
    """A sparse matrix in coordinate (COO) format, one row per text. ``texts`` is the row count."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    texts: int

    @classmethod
    def count(
        cls, coords: Iterable[tuple[np.ndarray, np.ndarray]], num_texts: int
    ) -> "Features":
        """Build a count matrix from pairs of ``(rows, columns)`` index arrays."""
        cells = np.concatenate(
            [rows * MAX_COLUMNS + columns.astype(np.uint32) for rows, columns in coords]
        )
        cells, counts = np.unique(cells, return_counts=True)
        return cls(
            cells // MAX_COLUMNS,
            cells % MAX_COLUMNS,
            counts.astype(np.float32),
            num_texts,
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by ``(outputs, columns)`` weights and return an ``(outputs, texts)`` array."""
        rows = self.rows.astype(np.intp)
        columns = self.columns.astype(np.intp)
        terms = (
            output_weights.take(columns) * self.values for output_weights in weights
        )
        return np.array([np.bincount(rows, term, self.texts) for term in terms], float)


class FeatureSpace(NamedTuple):
    """A text feature extractor and its number of feature columns."""

    extract: Callable[[Sequence[str]], Features]
    columns: int


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.

    ``l1`` and ``l2`` are the elastic-net penalties for one pass over a shard. ``dropout`` is the
    fraction of features dropped in each step, so the model does not rely on any single feature.
    ``non_negative`` clips feature weights at zero, so a feature can only raise a class's logit.

    If ``ratio_prior`` is set, each feature of a binary problem is scaled by its log-count ratio
    (Wang and Manning, 2012), smoothed with that pseudocount. This lets rare but discriminative
    features overcome the L1 penalty.
    """

    alpha: float
    beta: float
    l1: float
    l2: float
    passes: int
    dropout: float = 0.0
    non_negative: bool = False
    ratio_prior: float | None = None


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A sparse linear model: weights for the sorted active ``columns`` and one bias per output.

    A binary model has a single output, the log-odds of the second class.
    """

    space: FeatureSpace
    columns: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def logits(self, text: Column) -> Column:
        """Return an array column with one logit per class."""
        return self._apply(text, lambda logits: logits)

    def probabilities(self, text: Column, temperature: float = 1.0) -> Column:
        """Return an array column with one probability per class."""
        return self._apply(text, lambda logits: softmax(logits / temperature))

    def _apply(
        self, text: Column, activation: Callable[[np.ndarray], np.ndarray]
    ) -> Column:
        """Compute the logits of ``text`` in an Arrow UDF and apply ``activation`` to them.

        The weights, at most one per column and output, are serialized in the task closure.
        """

        @F.arrow_udf("array<double>")
        def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weight_indices = np.zeros(self.space.columns, np.int32)
            weight_indices[self.columns] = np.arange(len(self.columns)) + 1
            weights = np.pad(self.weights, [(0, 0), (1, 0)])
            for batch in batches:
                scores = np.zeros((len(weights), len(batch)))
                for rows, texts in iter_chunks(batch):
                    features = self.space.extract(texts)
                    reindexed = features._replace(
                        columns=weight_indices.take(features.columns)
                    )
                    scores[:, rows] = reindexed.times(weights)
                outputs = activation(_to_class_logits(scores + self.bias[:, None]))
                offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(outputs)
                yield pa.ListArray.from_arrays(offsets, outputs.T.ravel())

        return classify(text)


class TrainingSample(NamedTuple):
    """Training rows ``(ticket, label, text)``. ``ticket`` is a hash used to randomize row order.

    ``rates`` maps each label to its sampling rate.
    """

    rows: DataFrame
    size: int
    rates: Mapping[object, float]


def draw_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> TrainingSample:
    """Draw a stratified sample of up to ``max_rows`` documents, as balanced as class sizes allow.

    Only ids are ranked and broadcast, so the corpus is not shuffled. Rows with a null id, label or
    text are excluded, and rows are deduplicated by id and label.
    """
    labelled = labels.select("doc_id", F.col(label).alias("label")).dropna()
    class_counts = (
        labelled.groupBy("label")
        .count()
        .orderBy("count", "label")
        .take(MAX_CLASSES + 1)
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"{label} has more than {MAX_CLASSES} different values")
    rates, size, rate = {}, 0, F.lit(0.0)
    for index, (value, count) in enumerate(class_counts):
        quota = min(count, math.ceil((max_rows - size) / (len(class_counts) - index)))
        rates[value], size = quota / count, size + quota
    if rates:
        rate = F.map_from_arrays(F.lit(list(rates)), F.lit(list(rates.values())))[
            F.col("label")
        ]
    sampled_ids = (
        labelled.filter(
            F.pmod(F.xxhash64(F.lit("draw"), "doc_id"), F.lit(2**52)) < rate * 2**52
        )
        .distinct()
        .withColumn("ticket", F.xxhash64(F.lit("order"), "doc_id"))
        .orderBy("ticket", "label")
        .limit(max_rows)
    )
    texts = (
        docs.select("doc_id", "text").dropna().join(F.broadcast(sampled_ids), "doc_id")
    )
    return TrainingSample(
        texts.groupBy("ticket", "label").agg(F.min("text").alias("text")), size, rates
    )


def fit(
    sample: TrainingSample,
    classes: Sequence,
    space: FeatureSpace,
    settings: FtrlSettings,
) -> LinearModel:
    """Fit a model for ``classes``, correcting the bias for the per-class sampling rates.

    The first class is favoured in a tie or when there are no training rows.
    """
    num_outputs = len(classes) if len(classes) > 2 else 1
    class_to_index = {value: index for index, value in enumerate(classes)}

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = (
            (text, class_to_index[label])
            for batch in batches
            for rows, texts in iter_chunks(batch["text"])
            for text, label in zip(texts, batch["label"][rows].to_pylist(), strict=True)
            if label in class_to_index
        )
        learner = FtrlLearner(num_outputs, space, settings)
        if learner.learn(examples):
            columns, weights = learner.nonzero_weights()
            yield pa.record_batch({"columns": [columns], "weights": [weights.ravel()]})

    num_shards = max(math.ceil(sample.size / _ROWS_PER_SHARD), 1)
    shard_results = (
        sample.rows.repartitionById(num_shards, F.hash("ticket"))
        .sortWithinPartitions("ticket", "label")
        .mapInArrow(train_shard, "columns array<long>, weights array<float>")
        .toArrow()
    )
    models = [
        [cell.values.to_numpy() for cell in shard]
        for shard in zip(*shard_results.columns)
    ]
    columns = np.unique(
        np.concatenate([[space.columns], *(indices for indices, _ in models)])
    )
    mean = np.zeros((num_outputs, len(columns)), np.float32)
    for indices, weights in models:
        mean[:, np.searchsorted(columns, indices)] += weights.reshape(
            num_outputs, -1
        ) / len(models)
    shift = -np.log([sample.rates.get(value) or 1.0 for value in classes] or [1.0])
    bias = (
        mean[:, -1]
        + (shift - shift[0])[-num_outputs:]
        - (_TIE_BREAK if models else 1.0)
    )
    return LinearModel(space, columns[:-1], mean[:, :-1], bias)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits of shape ``(classes, texts)`` to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


class _MiniBatch(NamedTuple):
    """A mini-batch of examples whose feature indices are remapped to positions in ``columns``."""

    columns: np.ndarray
    features: Features
    classes: Sequence[int]


class FtrlLearner:
    """The FTRL-proximal state of one shard. The column after the last feature is the bias."""

    def __init__(self, num_outputs: int, space: FeatureSpace, settings: FtrlSettings):
        self._space, self._settings = space, settings
        self._gradients = np.zeros((num_outputs, space.columns + 1), np.float32)
        self._squares = np.zeros_like(self._gradients)
        self._scales = np.full(space.columns + 1, not settings.ratio_prior, np.float32)
        self._passes = 1
        self._random = np.random.default_rng(0)

    def learn(self, examples: Iterator[tuple[str, int]]) -> int:
        """Train on ``(text, class index)`` pairs and return the number of examples."""
        window, num_values, num_rows = [], 0, 0
        while batch := list(islice(examples, _ROWS_PER_STEP)):
            window.append(self._prepare(*zip(*batch, strict=True)))
            num_values = num_values + len(window[-1].features.values)
            num_rows = num_rows + len(batch)
            if num_values >= _VALUES_PER_WINDOW:
                self._replay(window)
                window, num_values = [], 0
        self._replay(window)
        return num_rows

    def nonzero_weights(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the columns with a nonzero weight for any output, and their weights."""
        updated = np.flatnonzero(self._squares.any(axis=0))
        weights = self._weights(
            self._gradients[:, updated], np.sqrt(self._squares[:, updated])
        )
        weights *= self._scales[updated]
        is_nonzero = weights.any(axis=0)
        return updated[is_nonzero], weights[:, is_nonzero]

    def _prepare(self, texts: Sequence[str], classes: Sequence[int]) -> _MiniBatch:
        features = self._space.extract(texts)
        size = len(texts)
        columns = np.append(
            features.columns, np.full(size, self._space.columns, np.uint32)
        )
        columns, indices = np.unique(columns, return_inverse=True)
        rows = np.append(features.rows, np.arange(size)).astype(np.uint8)
        values = np.append(features.values, np.ones(size)).astype(np.float32)
        return _MiniBatch(
            columns, Features(rows, indices.astype(np.int32), values, size), classes
        )

    def _count_ratios(self, window: Sequence[_MiniBatch]) -> np.ndarray:
        """Return each feature's log-count ratio for the second of two classes, clipped at zero."""
        counts = np.zeros((2, self._space.columns + 1), np.float32)
        for columns, features, classes in window:
            np.add.at(
                counts, (np.take(classes, features.rows), columns[features.columns]), 1
            )
        sizes = counts[:, -1:] + 1
        log_neg, log_pos = np.log1p(
            counts / (self._settings.ratio_prior * sizes / sizes.sum())
        )
        return np.append(np.maximum(log_pos - log_neg, 0)[:-1], np.float32(1))

    def _replay(self, window: Sequence[_MiniBatch]) -> None:
        if self._settings.ratio_prior:
            # Keep a feature's scale fixed once it has been used in training.
            self._scales = np.where(
                self._scales > 0, self._scales, self._count_ratios(window)
            )
            for columns, features, _ in window:
                features.values[:] *= self._scales[columns][features.columns]
        for epoch in range(self._settings.passes):
            self._passes = max(self._passes, epoch + 1)
            for batch in window:
                self._update(batch)

    def _update(self, batch: _MiniBatch) -> None:
        columns, features = batch.columns, batch.features
        if self._settings.dropout:
            keep_mask = (
                self._random.random(len(features.values)) >= self._settings.dropout
            )
            keep_mask[-features.texts :] = True
            features = features._replace(values=features.values * keep_mask)
        grad_sums = self._gradients.take(columns, 1)
        squared_sums = self._squares.take(columns, 1)
        grad_norms = np.sqrt(squared_sums)
        weights = self._weights(grad_sums, grad_norms)
        errors = softmax(_to_class_logits(features.times(weights)))
        errors[batch.classes, np.arange(features.texts)] -= 1
        transposed = Features(
            features.columns, features.rows, features.values, len(columns)
        )
        gradient = transposed.times(errors[-len(weights) :]).astype(np.float32)
        squared_sums += gradient**2
        sigma = (np.sqrt(squared_sums) - grad_norms) / self._settings.alpha
        self._gradients[:, columns] = grad_sums + gradient - sigma * weights
        self._squares[:, columns] = squared_sums

    def _weights(self, grad_sums: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        settings = self._settings
        l1 = settings.l1 * self._passes
        l2 = settings.l2 * self._passes
        denominator = (settings.beta + grad_norms) / settings.alpha + l2
        weights = (np.clip(grad_sums, -l1, l1) - grad_sums) / denominator
        if settings.non_negative:
            np.maximum(weights[:, :-1], 0, out=weights[:, :-1])
        return weights


def _to_class_logits(outputs: np.ndarray) -> np.ndarray:
    return np.pad(outputs, [(1, 0), (0, 0)]) if len(outputs) == 1 else outputs
