"""Shared helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def safe_rate(part: Column, whole: Column) -> Column:
    """Divide two counts, clamping the denominator to at least 1 so that 0 / 0 returns 0."""
    return part / F.greatest(whole, F.lit(1))


def percentage(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole``, or null if ``whole`` is zero."""
    return F.try_divide(part * 100.0, whole)


def log_scale(value: Column) -> Column:
    """Return ln(1 + value) to compress long-tailed distributions, or null if value <= -1."""
    return F.log1p(value)


def sigmoid(margin: Column) -> Column:
    """Convert a log-odds margin to a probability."""
    return 1.0 / (1.0 + F.exp(-margin))


def apply_threshold(probability: Column, threshold: float | Column) -> Column:
    """Return 1 if the probability is at least the threshold, otherwise 0."""
    return flag(probability >= threshold)
