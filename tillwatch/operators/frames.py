"""DataFrame helpers for projection, null filling, unions and sorting."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillwatch.functions.basics import column


def project(
    df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns (default: all) except ``drop``, whose columns need not exist."""
    names = df.columns if keep is None else dict.fromkeys(keep)
    return df.select([column(name) for name in names if name not in drop])


def get_numeric_columns(
    df: DataFrame, exclude: Sequence[str] = ("id_user",)
) -> list[str]:
    """Return the numeric column names, omitting the identifiers in ``exclude``."""
    numeric_cols = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_cols if name not in exclude]


def fill_missing(
    df: DataFrame, columns: Sequence[str], value: float | str
) -> DataFrame:
    """Fill nulls in ``columns`` with ``value``, skipping columns that do not exist."""
    existing_cols = [name for name in columns if name in df.columns]
    return df.fillna(value, existing_cols)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(label: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label`` column with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label), "*") for name, df in dfs.items()
    )


def sort_events(transactions: DataFrame) -> DataFrame:
    """Sort globally by user and timestamp, both with nulls last, breaking ties by ``tx_id``.

    Spark range-partitions on all three columns, so a hot user is spread across many tasks.
    """
    return transactions.orderBy(
        F.asc_nulls_last("id_user"), F.asc_nulls_last("timestamp_tr"), "tx_id"
    )


def preview(df: DataFrame, order_by: str = "id_user", rows: int = 5) -> DataFrame:
    """Return the first few rows, sorted by ``order_by`` for reproducible output."""
    return df.orderBy(order_by).limit(rows)
