"""Binary classification metrics: ROC-AUC, precision, recall, F1 and threshold selection."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.basics import flag, safe_rate
from tillwatch.operators.running import with_running_totals, sum_before
from tillwatch.operators.slicing import Slicing
from tillwatch.sources.literals import create_small_dataframe
from tillwatch.workspace import materialize

# Candidate decision thresholds, in percent, and the fallback when none yields a true positive.
THRESHOLD_PERCENTS = range(10, 90, 2)
DEFAULT_THRESHOLD = 0.5

_AUC_BINS = 8_192
_MAX_BINS_SPLIT_PER_PASS = 32
_ROUNDING_TOLERANCE = 1e-12
_AUC_INTERVAL_SCHEMA = (
    "n_fraud long, n_good long, auc_estimate double, auc_low double, auc_high double"
)


class _Bin(NamedTuple):
    """A histogram bin with class counts for probabilities from ``low`` to ``high``."""

    low: float
    high: float
    frauds: int
    goods: int

    @property
    def doubt(self) -> int:
        """The number of fraud/good pairs in this bin whose relative order is unknown."""
        return self.frauds * self.goods if self.low < self.high else 0


def roc_auc(
    predictions: DataFrame, label: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ROC-AUC per group: the fraction of correctly ranked fraud/good pairs.

    Ties count as half, and the AUC is null if either class is missing. Pairs are never generated:
    each distinct score only needs the number of good rows below it, which is a sliced running sum.
    """
    score_counts = materialize(
        predictions.groupBy(*by, score_col).agg(*_class_counts(label))
    )
    n_fraud = F.col("n_fraud")
    n_good = F.col("n_good")
    ranked = with_running_totals(
        score_counts,
        Slicing.measure(score_counts, by, [F.col(score_col)]),
        {"goods_below": sum_before(n_good)},
    )
    concordant_pairs = F.sum(n_fraud * (F.col("goods_below") + n_good / 2))
    return ranked.groupBy(*by).agg(
        F.zeroifnull(F.sum(n_fraud)).alias("n_fraud"),
        F.zeroifnull(F.sum(n_good)).alias("n_good"),
        F.try_divide(
            concordant_pairs, F.sum(n_fraud).cast("double") * F.sum(n_good)
        ).alias("auc"),
    )


def roc_auc_interval(
    predictions: DataFrame, label: str, probability_col: str, max_width: float = 0.005
) -> DataFrame:
    """Return one row with guaranteed ROC-AUC bounds, computed from a bounded-size histogram.

    Only pairs in the same probability bin are ambiguous. While the interval is wider than
    ``max_width``, the bins with the most such pairs are split. ``predictions`` is evaluated once.
    """
    scores = materialize(predictions.select(label, probability_col))
    bins = _split_bins(scores, label, probability_col, [_Bin(0.0, 1.0, 0, 0)])
    n_fraud = sum(bin_.frauds for bin_ in bins)
    n_good = sum(bin_.goods for bin_ in bins)
    if not (n_pairs := n_fraud * n_good):
        return create_small_dataframe(
            predictions.sparkSession,
            [(n_fraud, n_good, None, None, None)],
            _AUC_INTERVAL_SCHEMA,
        )

    while (width := sum(bin_.doubt for bin_ in bins) / n_pairs) > max(
        max_width - 2 * _ROUNDING_TOLERANCE, 0
    ):
        bins.sort(key=lambda bin_: -bin_.doubt)
        bins_to_split = [bin_ for bin_ in bins[:_MAX_BINS_SPLIT_PER_PASS] if bin_.doubt]
        bins[: len(bins_to_split)] = _split_bins(
            scores, label, probability_col, bins_to_split
        )

    concordant_pairs = n_good_below = 0
    for bin_ in sorted(bins):
        concordant_pairs += bin_.frauds * (n_good_below + bin_.goods / 2)
        n_good_below += bin_.goods
    estimate = concordant_pairs / n_pairs
    margin = width / 2 + _ROUNDING_TOLERANCE
    bounds = estimate, max(estimate - margin, 0.0), min(estimate + margin, 1.0)
    return create_small_dataframe(
        predictions.sparkSession, [(n_fraud, n_good, *bounds)], _AUC_INTERVAL_SCHEMA
    )


def confusion_metrics(
    df: DataFrame, label: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts and fraud-class precision, recall and F1 (0 where undefined)."""
    is_fraud = F.col(label) == 1
    is_good = F.col(label) == 0
    is_flagged = F.col(prediction_col) == 1
    counts = df.groupBy(*by).agg(
        F.count_if(is_flagged & is_fraud).alias("tp"),
        F.count_if(is_flagged & is_good).alias("fp"),
        F.count_if(~is_flagged & is_fraud).alias("fn"),
        F.count_if(~is_flagged & is_good).alias("tn"),
    )
    return counts.withColumns(_precision_recall_f1())


def sweep_thresholds(
    predictions: DataFrame,
    label: str,
    probability_col: str,
    percents: Sequence[int] = THRESHOLD_PERCENTS,
) -> DataFrame:
    """Compute precision, recall and F1 at each threshold in a single pass over the scores.

    Scores are rounded down to a whole percent and counted, which leaves about 100 buckets.
    """
    score = F.col(probability_col)
    rounded_pct = F.rint(100 * F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)))
    floor_pct = rounded_pct - flag(score < rounded_pct / 100)
    bucket_counts = predictions.groupBy(floor_pct.alias("reached")).agg(
        *_class_counts(label)
    )
    threshold_pct = F.col("threshold_pct")
    flagged_buckets = F.filter(
        "tallies", lambda bucket: bucket["reached"] >= threshold_pct
    )
    true_positives = _array_sum(flagged_buckets["n_fraud"])
    return (
        bucket_counts.agg(F.collect_list(F.struct("*")).alias("tallies"))
        .select("tallies", F.explode(F.lit(list(percents))).alias("threshold_pct"))
        .select(
            threshold_pct,
            (threshold_pct / 100).alias("threshold"),
            true_positives.alias("tp"),
            _array_sum(flagged_buckets["n_good"]).alias("fp"),
            (_array_sum(F.col("tallies.n_fraud")) - true_positives).alias("fn"),
        )
        .withColumns(_precision_recall_f1())
    )


def select_best_threshold(
    predictions: DataFrame, label: str, probability_col: str
) -> DataFrame:
    """Return one row: the lowest threshold that maximizes F1, or the default if every F1 is 0."""
    f1, threshold = F.col("f1"), F.col("threshold")
    return (
        sweep_thresholds(predictions, label, probability_col)
        .filter((f1 > 0) | (threshold == DEFAULT_THRESHOLD))
        .orderBy(f1.desc(), threshold)
        .limit(1)
        .select(threshold, f1, "precision", "recall")
    )


def tune_threshold(predictions: DataFrame, label: str, probability_col: str) -> float:
    """Return the threshold chosen by :func:`select_best_threshold` as a float."""
    return select_best_threshold(predictions, label, probability_col).first()[
        "threshold"
    ]


def _split_bins(
    scores: DataFrame, label: str, probability_col: str, bins: Sequence[_Bin]
) -> list[_Bin]:
    """Split ``bins`` into at most about 8,000 narrower bins in a single pass."""
    score = F.col(probability_col)
    splits_per_bin = _AUC_BINS // len(bins)
    bin_id_exprs = [
        F.when(
            score.between(low, high),
            F.floor((score - low) / (high - low) * splits_per_bin)
            + i * (splits_per_bin + 1),
        )
        for i, (low, high, *_) in enumerate(bins)
    ]
    binned = scores.withColumn("band", F.coalesce(*bin_id_exprs)).filter(
        F.col("band").isNotNull()
    )
    bin_stats = binned.groupBy("band").agg(
        F.min(score), F.max(score), *_class_counts(label)
    )
    return [_Bin(*row[1:]) for row in bin_stats.collect()]


def _class_counts(label: str) -> list[Column]:
    return [
        F.count_if(F.col(label) == 1).alias("n_fraud"),
        F.count_if(F.col(label) == 0).alias("n_good"),
    ]


def _precision_recall_f1() -> dict[str, Column]:
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return {
        "precision": safe_rate(tp, tp + fp),
        "recall": safe_rate(tp, tp + fn),
        "f1": safe_rate(2 * tp, 2 * tp + fp + fn),
    }


def _array_sum(counts: Column) -> Column:
    return F.aggregate(
        counts, F.lit(0).cast("long"), lambda total, count: total + count
    )
