"""Data profiling: completeness, class balance, label rates and correlations.

Each profile scans the table once, regardless of the number of columns.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    TimestampType,
)

from tillwatch.functions.basics import column, percentage
from tillwatch.operators.frames import get_numeric_columns
from tillwatch.operators.running import with_running_totals, cumulative_sum
from tillwatch.operators.slicing import Slicing
from tillwatch.sources.literals import pad_groups
from tillwatch.workspace import materialize

_TYPE_LABELS = {
    IntegralType: "integer",
    FractionalType: "float",
    StringType: "text",
    TimestampType: "time",
}

# HyperLogLog sketches use 2**14 buckets, for a standard error of 0.8%.
SKETCH_BITS = 14

TOP_CORRELATIONS = 10

_MOMENT_SCHEMA = (
    "a long, b long, n double, products double,"
    " mean_x double, squares_x double, low_x double, high_x double,"
    " mean_y double, squares_y double, low_y double, high_y double"
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its type label, its non-null count and the table's shape."""
    n_cols = len(df.columns)
    return _aggregate_per_column(
        df,
        lambda field: [
            F.lit(_get_type_label(field.dataType)).alias("kind"),
            F.count(column(field.name)).alias("non_null"),
            F.count("*").alias("n_rows"),
            F.lit(n_cols).alias("n_cols"),
        ],
    )


def approx_distinct_count(value: Column) -> Column:
    """Estimate the distinct non-null count with an HLL sketch that stays small for small groups."""
    value_hash = F.when(value.isNotNull(), F.xxhash64(value))
    return F.hll_sketch_estimate(F.hll_sketch_agg(value_hash, SKETCH_BITS))


def profile_columns_approx(df: DataFrame) -> DataFrame:
    """Return exact row and non-null counts and an approximate distinct count for each column."""
    return _aggregate_per_column(
        df,
        lambda field: [
            F.count("*").alias("n_rows"),
            F.count(column(field.name)).alias("non_null"),
            approx_distinct_count(column(field.name)).alias("distinct_estimate"),
        ],
    )


def profile_columns_exact(df: DataFrame) -> DataFrame:
    """Return exact row, non-null, distinct and (for strings) character counts for each column."""
    value, count = F.col("value"), F.col("count")
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    value_counts = (
        df.select(
            [_to_canonical_string(field).alias(field.name) for field in df.schema]
        )
        .unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    n_chars = F.zeroifnull(F.sum(F.length(value) * count))
    return (
        pad_groups(value_counts, ["column_name"], zip(df.columns))
        .groupBy("column_name")
        .agg(
            F.zeroifnull(F.sum(count)).alias("n_rows"),
            F.zeroifnull(F.sum(F.when(value.isNotNull(), count))).alias("non_null"),
            F.count(value).alias("n_distinct"),
            F.when(F.col("column_name").isin(string_columns), n_chars).alias("n_chars"),
        )
    )


def compute_class_distribution(df: DataFrame, label: str) -> DataFrame:
    """Compute each binary class's row count and percentage, and the negative-to-positive ratio."""
    label_value, class_size = F.col(label), F.col("n")
    imbalance_ratio = F.try_divide(
        F.sum(F.when(label_value == 0, class_size).otherwise(0)),
        F.sum(F.when(label_value == 1, class_size)),
    )
    class_counts = df.groupBy(label).agg(F.count("*").alias("n"))
    return (
        class_counts.agg(
            F.collect_list(F.struct(label, "n")).alias("classes"),
            F.sum(class_size).alias("total"),
            imbalance_ratio.alias("imbalance_ratio"),
        )
        .select(F.inline("classes"), "total", "imbalance_ratio")
        .select(
            label,
            class_size,
            percentage(class_size, F.col("total")).alias("pct"),
            "imbalance_ratio",
        )
    )


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Unpivot to ``(*id_columns, feature, value)``, casting values to string and dropping nulls."""
    string_df = df.select(
        *id_columns, *[F.col(name).cast("string") for name in columns]
    )
    return string_df.unpivot(list(id_columns), None, "feature", "value").filter(
        F.col("value").isNotNull()
    )


def compute_label_rates(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute the fraud rate per value of each categorical column, ranked within the column."""
    rates = materialize(
        unpivot_categories(df, columns, [label])
        .groupBy("feature", "value")
        .agg(F.count("*").alias("n"), F.count_if(F.col(label) == 1).alias("n_fraud"))
        .withColumn("rate_pct", percentage(F.col("n_fraud"), F.col("n")))
    )
    by_rate_desc = Slicing.measure(
        rates, ["feature"], [0 - F.col("rate_pct"), F.col("value")]
    )
    ranked = with_running_totals(
        rates, by_rate_desc, {"rank": cumulative_sum(F.lit(1))}
    )
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def compute_correlation_matrix(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute Pearson correlations ``(col_a, col_b, corr)`` for all pairs of numeric columns.

    Each pair uses the rows where both values are present, and is null if either is constant there.
    """
    pairs = combinations_with_replacement(columns or get_numeric_columns(df), 2)
    a, b = F.col("col_a"), F.col("col_b")
    symmetric_pairs = F.array(
        F.struct(a, b), F.struct(b.alias("col_a"), a.alias("col_b"))
    )
    return _compute_correlations(df, list(pairs)).select(
        F.inline(F.array_distinct(symmetric_pairs)), "corr"
    )


def compute_top_correlations(
    df: DataFrame, label: str, top_n: int = TOP_CORRELATIONS
) -> DataFrame:
    """Return the numeric columns with the highest signed correlation with the label."""
    pairs = [(name, label) for name in get_numeric_columns(df) if name != label]
    return top_correlations_from_matrix(_compute_correlations(df, pairs), label, top_n)


def top_correlations_from_matrix(
    matrix: DataFrame, label: str, top_n: int = TOP_CORRELATIONS
) -> DataFrame:
    """Like :func:`compute_top_correlations`, using a :func:`compute_correlation_matrix` result."""
    label_correlations = matrix.filter(
        (F.col("col_b") == label) & (F.col("col_a") != label)
    )
    return rank_features(
        label_correlations.select(F.col("col_a").alias("feature"), "corr"),
        "corr",
        top_n,
    )


def rank_features(feature_scores: DataFrame, score_col: str, top_n: int) -> DataFrame:
    """Rank the ``top_n`` features by descending score, then name. Expects one row per feature."""
    sort_entry = F.struct(
        F.isnull(score_col), -F.col(score_col), "feature", F.struct("*").alias("row")
    )
    top_features = feature_scores.agg(
        F.slice(F.sort_array(F.collect_list(sort_entry)), 1, top_n).alias("leaders")
    )
    return top_features.select(F.posexplode("leaders.row")).select(
        "col.*", (F.col("pos") + 1).alias("rank")
    )


def _compute_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute per-batch moments with matrix products and merge them into a correlation per pair."""
    names = list(dict.fromkeys(name for pair in pairs for name in pair))
    pair_indices = [(names.index(a), names.index(b)) for a, b in pairs]

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = np.array(pair_indices).T
        for batch in batches:
            values = np.array(
                [array.to_numpy(zero_copy_only=False) for array in batch.columns]
            )
            is_valid = ~np.isnan(values)
            indicators = is_valid.astype(float)
            # Centre on the batch means to avoid catastrophic cancellation with large values.
            batch_means = np.nansum(values, axis=1) / np.maximum(
                indicators.sum(axis=1), 1
            )
            deviations = np.where(is_valid, values - batch_means[:, None], 0.0)
            counts = indicators @ indicators.T
            mean = deviations @ indicators.T / np.maximum(counts, 1)
            masks = is_valid & is_valid[:, None]
            column_stats = {
                "mean": mean + batch_means[:, None],
                "squares": deviations**2 @ indicators.T - counts * mean**2,
                "low": np.array(
                    [values.min(1, where=mask, initial=np.inf) for mask in masks]
                ).T,
                "high": np.array(
                    [values.max(1, where=mask, initial=-np.inf) for mask in masks]
                ).T,
            }
            pair_stats = {
                "n": counts,
                "products": deviations @ deviations.T - counts * mean * mean.T,
            }
            yield pa.record_batch(
                {"a": a, "b": b}
                | {name: matrix[a, b] for name, matrix in pair_stats.items()}
                | {f"{name}_x": matrix[a, b] for name, matrix in column_stats.items()}
                | {f"{name}_y": matrix[b, a] for name, matrix in column_stats.items()}
            )

    numeric_df = df.select([column(name).cast("double") for name in names])
    batch_moments = pad_groups(
        numeric_df.mapInArrow(compute_moments, _MOMENT_SCHEMA), ["a", "b"], pair_indices
    )
    a = F.col("a")
    b = F.col("b")
    n = F.col("n")
    pair_window = Window.partitionBy("a", "b")
    mean_offsets = {}
    sum_squares = []
    has_variance = []
    for side in ("x", "y"):
        mean = F.col(f"mean_{side}")
        mean_offsets[side] = mean - F.try_divide(
            F.sum(n * mean).over(pair_window), F.sum(n).over(pair_window)
        )
        sum_squares.append(F.sum(F.col(f"squares_{side}") + n * F.col(side) ** 2))
        has_variance.append(F.min(f"low_{side}") < F.max(f"high_{side}"))
    sum_products = F.sum(F.col("products") + n * F.col("x") * F.col("y"))
    pearson = F.try_divide(
        sum_products, F.sqrt(sum_squares[0]) * F.sqrt(sum_squares[1])
    )
    clamped = (
        F.when((a == b) | (pearson > 1), 1.0)
        .when(pearson < -1, -1.0)
        .otherwise(pearson)
    )
    return (
        batch_moments.withColumns(mean_offsets)
        .groupBy(a, b)
        .agg(F.when(has_variance[0] & has_variance[1], clamped).alias("corr"))
        .select(F.lit(names)[a].alias("col_a"), F.lit(names)[b].alias("col_b"), "corr")
    )


def _aggregate_per_column(
    df: DataFrame, build_aggregates: Callable[[StructField], list[Column]]
) -> DataFrame:
    column_stats = [
        F.struct(F.lit(f.name).alias("column_name"), *build_aggregates(f))
        for f in df.schema
    ]
    return df.agg(F.array(column_stats).alias("columns")).select(F.inline("columns"))


def _get_type_label(data_type: DataType) -> str:
    labels = (
        label
        for base_type, label in _TYPE_LABELS.items()
        if isinstance(data_type, base_type)
    )
    return next(labels, data_type.typeName())


def _to_canonical_string(field: StructField) -> Column:
    """Cast to a string that preserves value equality, unaffected by time zone or negative zero."""
    value = column(field.name)
    if isinstance(field.dataType, TimestampType):
        value = F.unix_micros(value)
    elif isinstance(field.dataType, FractionalType):
        value = value + 0
    return value.cast("string")
