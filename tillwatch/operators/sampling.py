"""Sampling, stratified folds and class weights.

Rows are randomized by a seeded hash of the key, so the same keys give the same result regardless
of row order, file layout or cluster size.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.running import with_running_totals, sum_before
from tillwatch.operators.slicing import Slicing

SEED = 42
FOLDS = 5


def sample_rows(df: DataFrame, key: str, size: int, seed: int = SEED) -> DataFrame:
    """Uniformly sample ``size`` rows by their unique ``key``, or all rows if there are fewer.

    Selects the rows with the lowest hashes. Rows with high hashes are filtered out first; otherwise
    every task would send ``size`` rows to the final merge. The filter keeps ``2 * size + 200`` rows
    on average, so the probability of keeping too few is below 1e-40.
    """
    key_hash = _seeded_hash(key, seed)
    fraction = (2 * size + 200) / max(df.count(), 1)
    if fraction < 1:
        df = df.filter(key_hash < int((fraction - 0.5) * 2**64))
    return df.orderBy(key_hash, key).limit(size)


def with_folds(
    df: DataFrame, key: str, label: str, n_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign a stratified, 1-based ``fold`` round-robin over each class's randomly ordered rows.

    Within a class, fold sizes differ by at most one, and any extra rows go to the earliest folds.
    """
    class_slicing = Slicing.measure(df, [label], [_seeded_hash(key, seed), F.col(key)])
    ranked = with_running_totals(df, class_slicing, {"fold": sum_before(F.lit(1))})
    return ranked.withColumn("fold", (F.col("fold") % n_folds + 1).cast("int"))


class ClassSizes(NamedTuple):
    """Row counts for labels 0 and 1, and the class weights that correct their imbalance."""

    good: int
    fraud: int

    @classmethod
    def of(cls, df: DataFrame, label: str) -> "ClassSizes":
        """Count the rows in each class."""
        return cls(
            *df.agg(
                F.count_if(F.col(label) == 0), F.count_if(F.col(label) == 1)
            ).first()
        )

    @property
    def imbalance_ratio(self) -> float | None:
        """The ratio of good rows to fraud rows, or None if there are no fraud rows."""
        return self.good / self.fraud if self.fraud else None

    def ratio_weight(self, label: Column) -> Column:
        """Return a weight of 1 for good rows and the imbalance ratio for fraud rows."""
        return F.when(label == 1, F.lit(self.imbalance_ratio)).otherwise(1.0)

    def balanced_weight(self, label: Column) -> Column:
        """Return weights that sum to half the total row count within each class."""
        class_size = F.when(label == 1, float(self.fraud)).otherwise(float(self.good))
        return F.try_divide(F.lit(self.good + self.fraud), 2 * class_size)


def with_class_weights(df: DataFrame, label: str) -> DataFrame:
    """Add ``ratio_weight`` for boosted trees and ``balanced_weight`` for rule trees."""
    sizes = ClassSizes.of(df, label)
    return df.withColumns(
        {
            "ratio_weight": sizes.ratio_weight(F.col(label)),
            "balanced_weight": sizes.balanced_weight(F.col(label)),
        }
    )


def _seeded_hash(key: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), key)
