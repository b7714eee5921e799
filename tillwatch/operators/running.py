"""Skew-tolerant running totals within groups of any size."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwatch.operators.slicing import Slicing


class WindowAggregate(NamedTuple):
    """An aggregate from a group's first row to ``last_row``; ``combine`` merges partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    last_row: int

    def over(self, window: WindowSpec) -> Column:
        """Apply the aggregate over an ordered window."""
        frame = window.rowsBetween(Window.unboundedPreceding, self.last_row)
        return self.aggregate(self.value).over(frame)


def sum_before(value: Column) -> WindowAggregate:
    """Sum over the group's preceding rows, returning 0 if there are no values."""
    return WindowAggregate(value, F.sum, _null_safe_add, -1)


def cumulative_sum(value: Column) -> WindowAggregate:
    """Sum over the group's rows up to and including the current row."""
    return WindowAggregate(value, F.sum, _null_safe_add, Window.currentRow)


def group_sum(value: Column) -> WindowAggregate:
    """Sum over the whole group."""
    return WindowAggregate(value, F.sum, _null_safe_add, Window.unboundedFollowing)


def max_before(value: Column) -> WindowAggregate:
    """Take the maximum over the group's preceding rows, returning null if there are no values."""
    return WindowAggregate(value, F.max, F.greatest, -1)


def with_running_totals(
    df: DataFrame,
    slicing: Slicing,
    aggregates: Mapping[str, WindowAggregate],
    source: DataFrame | None = None,
) -> DataFrame:
    """Add ``aggregates`` using the keys and order of ``slicing``, shuffling the rows only once.

    The window runs within each slice. Offsets from a hot key's other slices come from a
    pre-aggregated table with one row per slice. That table is broadcast, as the number of slices
    is bounded by ``slicing.MAX_SLICES``. If ``df`` only adds columns to a cheaper DataFrame, pass
    that as ``source`` so the pre-aggregation does not recompute them.
    """
    partition_keys = [*slicing.keys, slicing.column]
    slice_window = Window.partitionBy(partition_keys).orderBy(*slicing.order)
    result = slicing.tag(df).withColumns(
        {name: agg.over(slice_window) for name, agg in aggregates.items()}
    )
    temp_columns = [] if slicing.column in df.columns else [slicing.column]
    offsets = dict.fromkeys(aggregates, F.lit(None))
    if slicing.cuts:
        offsets_df = _compute_slice_offsets(
            df if source is None else source, slicing, aggregates
        )
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"_carry_{name}")) for name in partition_keys
        ]
        result = result.join(F.broadcast(offsets_df), join_condition, "left")
        temp_columns += offsets_df.columns
        offsets = {name: F.col(f"_carry_{name}") for name in aggregates}
    return result.withColumns(
        {
            name: agg.combine(offsets[name], F.col(name))
            for name, agg in aggregates.items()
        }
    ).drop(*temp_columns)


def _compute_slice_offsets(
    df: DataFrame, slicing: Slicing, aggregates: Mapping[str, WindowAggregate]
) -> DataFrame:
    """For each slice of a hot key, compute the other slices' contribution to each aggregate."""
    partition_keys = [*slicing.keys, slicing.column]
    slice_totals = (
        slicing.tag(df.filter(slicing.is_hot()))
        .groupBy(partition_keys)
        .agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
    )
    key_window = Window.partitionBy(*slicing.keys)
    preceding = key_window.orderBy(slicing.column).rowsBetween(
        Window.unboundedPreceding, -1
    )
    following = key_window.orderBy(F.desc(slicing.column)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    output_columns = {name: F.col(name) for name in partition_keys}
    for name, agg in aggregates.items():
        agg_expr = agg.aggregate(F.col(name))
        output_columns[name] = agg_expr.over(preceding)
        if agg.last_row == Window.unboundedFollowing:
            output_columns[name] = agg.combine(
                output_columns[name], agg_expr.over(following)
            )
    return slice_totals.select(
        [value.alias(f"_carry_{name}") for name, value in output_columns.items()]
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))
