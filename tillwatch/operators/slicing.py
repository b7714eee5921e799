"""Data skew mitigation: split hot keys into slices so that no single task is overloaded.

One reseller account or wallet card can account for a third of a table. Adaptive query execution
cannot split a window over such a key, or a join whose other side is an aggregate. :class:`Slicing`
detects these keys in a sample and splits each into consecutive ranges of a sort order; windows and
joins then partition by key *and* slice. The sample only affects load balancing: results are exact
for any slice boundaries.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillwatch.functions.basics import flag

# Session config that sets the rows per slice instead of deriving it from the table size.
SLICE_ROWS_SETTING = "spark.tillwatch.sliceRows"

_MIN_SLICE_ROWS = 5_000
_MAX_SLICE_ROWS = 2_000_000
_SLICES_PER_PARTITION = 16

# Together these cap the sample at about a million narrow rows, regardless of table size.
MAX_SLICES = 65_536
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True, eq=False)
class Slicing:
    """Range boundaries that split a table's hot keys into slices.

    ``cuts`` holds the sorted boundaries, each a key hash followed by the values of ``order``.
    For a hot key, a row's slice ID is the number of boundaries at or before it. All other keys
    are left unsplit, in slice 0.
    """

    keys: Sequence[str]
    key_hash: Column
    order: Sequence[Column]
    cuts: Sequence[dict]
    cut_schema: StructType

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column],
        row_count: int | None = None,
    ) -> "Slicing":
        """Sample ``df`` to detect hot keys, including null. Pass ``row_count`` to skip the count.

        Rows that tie on ``order`` share a slice, so it should be nearly unique within a key. The
        result applies to any DataFrame with these columns, so measure the cheapest one.
        """
        return cls.measure_together(df, [(keys, order)], row_count)[0]

    @classmethod
    def measure_together(
        cls,
        df: DataFrame,
        groupings: Sequence[tuple[Sequence[str], Sequence[Column]]],
        row_count: int | None = None,
        count_first: bool = True,
    ) -> list["Slicing"]:
        """Run :meth:`measure` for several ``(keys, order)`` pairs, sharing one count and sample.

        If ``count_first`` is false, ``df`` is read once and its size is estimated from the sample.
        This suits large tables; for small ones, counting first avoids sampling altogether.
        """
        # Cast so that equal keys hash identically, even if a DataFrame uses a narrower type.
        typed_keys = [
            [F.col(k).try_cast(df.schema[k].dataType) for k in keys]
            for keys, _ in groupings
        ]
        hashes = [F.xxhash64(*keys) if keys else F.lit(0) for keys in typed_keys]
        sort_keys = [
            F.struct(_sort_key_columns(key_hash, order))
            for key_hash, (_, order) in zip(hashes, groupings)
        ]
        sort_keys_df = df.select(
            [sort_key.alias(f"position_{i}") for i, sort_key in enumerate(sort_keys)]
        )
        row_count = df.count() if row_count is None and count_first else row_count
        slice_rows = _rows_per_slice(df.sparkSession, row_count or 0)
        boundary_lists = [[] for _ in groupings]
        if row_count is None or row_count > 2 * slice_rows:
            stride = min(_SAMPLES_PER_SLICE, slice_rows)
            sampled_df = sort_keys_df.sample(stride / slice_rows, seed=0)
            sample = (
                _downsample(sampled_df, stride, slice_rows)
                if row_count is None
                else sampled_df
            ).toArrow()
            boundary_lists = [
                _select_slice_boundaries(
                    pa.table(col.flatten(), col.type.names), stride
                )
                for col in sample.columns
            ]
        return [
            cls(keys, key_hash, order, boundaries, field.dataType)
            for (keys, order), key_hash, boundaries, field in zip(
                groupings, hashes, boundary_lists, sort_keys_df.schema
            )
        ]

    def within(self, key: str) -> "Slicing":
        """Return a copy with the same boundaries and ``key`` as an additional grouping key."""
        return replace(self, keys=[*self.keys, key])

    @property
    def column(self) -> str:
        """The name of the slice ID column."""
        return "_slice_of_" + "_".join(self.keys)

    def is_hot(self) -> Column:
        """Return whether the row's key is split into multiple slices."""
        return self.key_hash.isin(sorted({boundary["key"] for boundary in self.cuts}))

    def tag(self, df: DataFrame) -> DataFrame:
        """Add the slice ID column if it is not already present.

        Operators call this themselves. Tag a DataFrame in advance to let several operators share
        one shuffle, and drop :attr:`column` afterwards.
        """
        if self.column in df.columns:
            return df
        if not self.cuts:
            return df.withColumn(self.column, F.lit(0))
        slice_id = F.col(self.column)
        sort_key = F.when(
            self.is_hot(), F.struct(_sort_key_columns(self.key_hash, self.order))
        )
        tagged = df.withColumns({self.column: F.lit(0), "_position": sort_key})
        # Binary search, resolving one bit of the slice ID per step. Wrapping each step in explode
        # keeps it in codegen while preventing the optimizer from inlining it twice.
        for bit in reversed(range(len(self.cuts).bit_length())):
            pivots = json.dumps(self.cuts[2**bit - 1 :: 2 ** (bit + 1)], default=str)
            pivot = F.get(
                F.from_json(F.lit(pivots), ArrayType(self.cut_schema)), slice_id
            )
            refined_id = 2 * slice_id + flag(F.col("_position") >= pivot)
            tagged = tagged.withColumn(self.column, F.explode(F.array(refined_id)))
        return tagged.drop("_position")

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per slice of its key. Expects one row per key."""
        if not self.cuts:
            return self.tag(df)
        slice_ids_by_key = {}
        for i, boundary in enumerate(self.cuts):
            slice_ids_by_key.setdefault(boundary["key"], [i]).append(i + 1)
        slice_map = F.from_json(
            F.lit(json.dumps(slice_ids_by_key)), "map<string, array<int>>"
        )
        slice_ids = F.when(self.is_hot(), slice_map[self.key_hash.cast("string")])
        return df.withColumn(self.column, F.explode(slice_ids.otherwise(F.lit([0]))))


def _sort_key_columns(key_hash: Column, order: Sequence[Column]) -> list[Column]:
    order_columns = [col.alias(f"order_{i}") for i, col in enumerate(order)]
    return [key_hash.alias("key"), *order_columns]


def _select_slice_boundaries(sample: pa.Table, stride: int) -> list[dict]:
    """Take every ``stride``-th sorted row, keeping distinct ones with the previous pick's key."""
    sort_order = [(name, "ascending") for name in sample.column_names]
    sorted_sample = sample.sort_by(sort_order, null_placement="at_start")
    candidates = sorted_sample.take(
        np.arange(0, len(sorted_sample), stride)
    ).to_pylist()
    return [
        curr
        for prev, curr in pairwise(candidates)
        if curr["key"] == prev["key"] and curr != prev
    ]


def _downsample(sample: DataFrame, stride: int, min_slice_rows: int) -> DataFrame:
    """Downsample from ``stride`` rows per ``min_slice_rows`` to ``stride`` per target-size slice.

    The target size follows :func:`_rows_per_slice`, using an estimated row count. The sample is
    split into random buckets, each of which extrapolates the table's row count from its own, so no
    task holds the entire original sample.
    """
    conf = sample.sparkSession.conf
    n_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    max_slice_rows = int(conf.get(SLICE_ROWS_SETTING, str(_MAX_SLICE_ROWS)))
    estimated_rows = F.count("*").over(Window.partitionBy("share")) * (
        n_partitions * min_slice_rows / stride
    )
    target_rows = estimated_rows / (_SLICES_PER_PARTITION * n_partitions)
    slice_rows = F.greatest(
        F.least(target_rows, F.lit(max_slice_rows)), estimated_rows / MAX_SLICES
    )
    return (
        sample.withColumns(
            {"share": F.floor(F.rand(1) * n_partitions), "draw": F.rand(2)}
        )
        .withColumn("kept", F.col("draw") * slice_rows < min_slice_rows)
        .filter("kept")
        .select(sample.columns)
    )


def _rows_per_slice(spark: SparkSession, row_count: int) -> int:
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_rows = row_count // (_SLICES_PER_PARTITION * n_partitions)
    default_rows = min(max(target_rows, _MIN_SLICE_ROWS), _MAX_SLICE_ROWS)
    return max(
        int(spark.conf.get(SLICE_ROWS_SETTING, str(default_rows))),
        row_count // MAX_SLICES + 1,
    )
