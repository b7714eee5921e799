"""Skew-aware joins and prefix sums, implemented using only DataFrame functions."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAX_HOT_KEYS = 10_000

# Keys with fewer rows cannot cause skew, so they are excluded from the hot key ranking.
_MIN_HOT_KEY_COUNT = 8

_RANGES_PER_PARTITION = 8


def create_literal_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame of known size that needs no Python workers on the executors."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def skew_aware_left_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    max_hot_keys: int = MAX_HOT_KEYS,
    is_long: bool = False,
) -> DataFrame:
    """Left join ``df`` to a materialized lookup table with one narrow row per ``join_key``.

    ``lookup.uses`` must hold each key's frequency. The ``max_hot_keys`` most frequent keys are
    broadcast-joined to avoid shuffling their rows. The remaining keys are too infrequent to cause
    skew, and their rows are shuffled. ``df`` is read twice.

    Spark may broadcast all of ``lookup`` if its files are small. Set ``is_long`` to force a
    sort-merge join for a table whose many narrow rows take far more space in memory than on disk.
    """
    hot_lookup = (
        lookup.filter(F.col("uses") >= _MIN_HOT_KEY_COUNT)
        .orderBy(F.desc("uses"), join_key)
        .limit(max_hot_keys)
    )
    non_hot_df = df.join(
        F.broadcast(hot_lookup.select(join_key)), join_key, "left_anti"
    )
    non_hot_df = non_hot_df.join(
        lookup.hint("merge") if is_long else lookup, join_key, "left"
    )
    return (
        df.join(F.broadcast(hot_lookup), join_key).unionByName(non_hot_df).drop("uses")
    )


def rows_per_range(spark: SparkSession, num_rows: int) -> int:
    """Return the range size that splits ``num_rows`` into a few ranges per shuffle partition."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return num_rows // (_RANGES_PER_PARTITION * num_partitions) + 1


def add_exclusive_prefix_sum(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value`` over each group's preceding rows, without moving a group to one task.

    The ``range`` column must split each group into contiguous ranges of ``order_cols``, sized by
    :func:`rows_per_range`. A window sum is computed within each range and offset by the total of the
    preceding ranges. The offsets are broadcast, so the caller must bound the number of groups.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_ranges = (
        Window.partitionBy(group_col).orderBy("range").rowsBetween(*preceding_frame)
    )
    preceding_rows = (
        Window.partitionBy(group_col, "range")
        .orderBy(*order_cols)
        .rowsBetween(*preceding_frame)
    )
    range_offsets = (
        df.groupBy(group_col, "range")
        .agg(F.sum(value).alias(output_col))
        .withColumn(output_col, F.zeroifnull(F.sum(output_col).over(preceding_ranges)))
    )
    return (
        df.join(F.broadcast(range_offsets), [group_col, "range"])
        .withColumn(
            output_col,
            F.col(output_col) + F.zeroifnull(F.sum(value).over(preceding_rows)),
        )
        .drop("range")
    )


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2**53
