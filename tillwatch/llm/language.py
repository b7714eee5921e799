"""Language identification by multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are trained on a bounded
sample using follow-the-regularised-leader (FTRL) with an elastic-net penalty. Part of the sample
is held out to calibrate the probabilities with temperature scaling.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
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
from tillwatch.llm.tokens import iter_chunks, tokenize_letters, mix_hash_bits
from tillwatch.workspace import temporary_table

UNDETERMINED = "und"
MIN_SCORE = 0.5
MAX_TRAINING_ROWS = 24_000

SETTINGS = FtrlSettings(alpha=1.0, beta=0.05, l1=0.002, l2=0.001, passes=2)

_MAX_NGRAM_LENGTH = 4
_NUM_FEATURES = 2**18

# Document frequencies are split into this many column blocks for the shuffle.
_NUM_BLOCKS = 256

# About one in this many sampled rows is held out for calibration.
_CALIBRATION_STRIDE = 8
_TEMPERATURES = np.geomspace(0.05, 20, 121)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Apply :meth:`identify` to any text column."""

    languages: Sequence[str]
    linear: LinearModel
    temperature: float

    def identify(self, text: Column) -> Column:
        """Return a struct of the full text's most likely ``lang`` and its probability ``score``.

        Ties go to the language that sorts first. The result is ``und`` with score 0 if the text is
        null or has no letters, or if the model was trained without labelled text.
        """
        fallback = F.struct(
            F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
        )
        if not self.languages:
            return fallback
        probabilities = F.array(F.lit(1.0))
        if len(self.languages) > 1:
            probabilities = self.linear.probabilities(text, self.temperature)
        best_position = F.array_position(
            probabilities, F.array_max(probabilities)
        ).cast("int")
        language = F.element_at(F.lit(list(self.languages)), best_position)
        prediction = F.struct(
            language.alias("lang"), F.array_max(probabilities).alias("score")
        )
        return F.when(_has_letter(text), prediction).otherwise(fallback)


def train_language_model(
    docs: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    settings: FtrlSettings = SETTINGS,
) -> LanguageModel:
    """Train on ``(doc_id, text, lang)``, fitting the weights on at most ``max_rows`` rows.

    Rows with a null in these columns or with no letters are not used to fit the weights. Duplicate
    rows are sampled once, and other columns are ignored. ``doc_id`` is only used for sampling.
    """
    labelled = docs.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull())
    space = FeatureSpace(partial(tf_idf, idf=compute_idf(labelled)), _NUM_FEATURES)
    sample = draw_sample(labelled, labelled, "lang", max_rows)
    with temporary_table(sample.rows.filter(_has_letter(F.col("text")))) as rows:
        min_hash_by_lang = dict(rows.groupBy("label").agg(F.min("ticket")).collect())
        languages = sorted(min_hash_by_lang)
        # Keep at least one training row per language.
        held_out = F.col("ticket") % _CALIBRATION_STRIDE == 0
        held_out &= ~F.col("ticket").isin(list(min_hash_by_lang.values()))
        model = fit(
            sample._replace(rows=rows.filter(~held_out)), languages, space, settings
        )
        calibration = (
            rows.filter(held_out).select("label", model.logits(F.col("text"))).collect()
        )
    labels = [languages.index(label) for label, _ in calibration]
    temperature = fit_temperature(
        np.array([logits for _, logits in calibration]), labels
    )
    return LanguageModel(languages, model, temperature)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    target_languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows classified as a target language with at least ``min_score``, with all columns.

    ``target_languages`` defaults to all of the model's languages. If it is omitted and the model
    has no languages, only texts with no letters are dropped.
    """
    if target_languages is None and not model.languages:
        return docs.filter(_has_letter(F.col("text")))
    prediction = model.identify(F.col("text"))
    languages = list(model.languages if target_languages is None else target_languages)
    return docs.filter(
        prediction["lang"].isin(languages) & (prediction["score"] >= min_score)
    )


def fit_temperature(logits: np.ndarray, labels: Sequence[int]) -> float:
    """Return the temperature minimizing log loss on ``(texts, classes)`` logits, or 1 if empty.

    Labels are smoothed with a pseudocount of one error. Otherwise, perfect predictions would drive
    the temperature to zero.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - smoothing) + smoothing / logits.shape[1]
    )

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.sum(
            targets * (np.logaddexp.reduce(scaled, axis=1, keepdims=True) - scaled)
        )

    return float(min(_TEMPERATURES, key=log_loss))


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each feature over all of ``docs``.

    Each task emits one fixed-size table of partial counts, regardless of its input size.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_NUM_FEATURES, np.int64)
        num_docs = 0
        for batch in batches:
            num_docs += len(batch)
            for _, texts in iter_chunks(batch["text"]):
                np.add.at(doc_freqs, count_char_ngrams(texts).columns, 1)
        blocks = {
            "block": np.arange(_NUM_BLOCKS),
            "counts": np.split(doc_freqs, _NUM_BLOCKS),
        }
        yield pa.record_batch(blocks | {"texts": np.full(_NUM_BLOCKS, num_docs)})

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, num_docs = 0, 0
        for batch in batches:
            counts += (
                batch["counts"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
            )
            num_docs += batch["texts"].to_numpy().sum()
        yield pa.record_batch(
            {"block": batch["block"][:1], "counts": [counts], "texts": [num_docs]}
        )

    schema = "block long, counts array<long>, texts long"
    partial_counts = docs.select("text").dropna().mapInArrow(count_partition, schema)
    totals = (
        partial_counts.groupBy("block")
        .applyInArrow(merge_counts, schema)
        .toArrow()
        .sort_by("block")
    )
    if not len(totals):
        return np.ones(_NUM_FEATURES, np.float32)
    doc_freqs = totals["counts"].combine_chunks().flatten().to_numpy()
    return (1 + np.log((1 + totals["texts"][0].as_py()) / (1 + doc_freqs))).astype(
        np.float32
    )


def count_char_ngrams(texts: Sequence[str]) -> Features:
    """Count hashed character n-grams of length 1 to 4. Word boundaries count as characters."""
    char_codes, text_ids = tokenize_letters(texts)
    hashes, coords = mix_hash_bits(char_codes + 1), []
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        same_text = text_ids[: len(hashes)] == text_ids[length - 1 :]
        coords.append(
            (
                text_ids[: len(hashes)][same_text],
                hashes[same_text] & (_NUM_FEATURES - 1),
            )
        )
        hashes = mix_hash_bits(hashes[:-1] + char_codes[length:])
    return Features.count(coords, len(texts))


def tf_idf(texts: Sequence[str], idf: np.ndarray) -> Features:
    """Compute TF-IDF features with sublinear term frequencies, L2-normalized per text."""
    counts = count_char_ngrams(texts)
    values = (1 + np.log(counts.values)) * idf.take(counts.columns)
    norms = np.sqrt(np.bincount(counts.rows, values**2, len(texts)))
    return counts._replace(values=values / norms.take(counts.rows))


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")
