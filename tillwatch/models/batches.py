"""Vectorized tree evaluation over Arrow record batches, run on the executors."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillwatch.functions.basics import column
from tillwatch.models.trees import Booster, Node, Tree
from tillwatch.sources.schemas import require_columns

INPUTS = "inputs"
MARGINS = "margins"

# Each node costs a few NumPy calls per batch, so use larger batches than Spark's default.
ROWS_PER_BATCH = 50_000

_MAX_CACHE_BYTES = 16 * 2**20

# Apply several trees to one small chunk of margins at a time so the chunk stays in the CPU cache.
_TREES_PER_PASS = 16
_MARGIN_CHUNK_SIZE = 2**14

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_NO_BYTE_LIMIT = 2**31 - 1


def pack_features(
    df: DataFrame, names: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Select the ``keep`` columns and a struct of the features, casting non-strings to double."""
    require_columns(df.columns, names, "The model's input table")
    string_cols = {
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    }
    values = [
        column(n) if n in string_cols else column(n).cast("double").alias(n)
        for n in names
    ]
    # A model with no splits uses no features, but Arrow cannot transfer an empty struct.
    return df.select(*map(column, keep), F.struct(values or [F.lit(0.0)]).alias(INPUTS))


def arrow_batch_row_limit(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches in this thread's jobs by row count only, as :func:`rebatch` does.

    Otherwise Spark measures every buffer after each row, which takes several times as long as
    converting a row of many small columns. A byte limit set on the session still applies.
    """
    return arrow_batch_byte_limit(spark, _NO_BYTE_LIMIT)


@contextmanager
def arrow_batch_byte_limit(spark: SparkSession, limit: int) -> Iterator[None]:
    """Cap Arrow batches in this thread's jobs at ``limit`` bytes, unless the session sets a cap."""
    sc = spark.sparkContext
    previous_limit = sc.getLocalProperty(BATCH_BYTES_SETTING)
    sc.setLocalProperty(BATCH_BYTES_SETTING, str(limit))
    try:
        yield
    finally:
        sc.setLocalProperty(BATCH_BYTES_SETTING, previous_limit)


def rebatch(
    batches: Iterable[pa.RecordBatch], target_rows: int = ROWS_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches into batches of about ``target_rows`` rows."""
    buffered, num_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        num_rows += len(batch)
        if num_rows >= target_rows:
            yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()
            buffered, num_rows = [], 0
    if num_rows:
        yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


class FeatureBatch:
    """The packed features of one batch, stored so that each split is one vectorized operation.

    Row sets are bitmaps with one bit per row, so the sets for a whole tree fit in the CPU cache.
    """

    def __init__(self, batch: pa.RecordBatch):
        self.size = len(batch)
        self._values = {}
        self._categories = {}
        self._codes = {}
        self._answers = {}
        self._by_code = defaultdict(dict)
        features = batch[INPUTS]
        for field, values in zip(features.type, features.flatten(), strict=True):
            if not pa.types.is_primitive(field.type):
                encoded = pc.dictionary_encode(values, null_encoding="encode")
                self._categories[field.name] = encoded.dictionary
                categories = encoded.dictionary.to_pylist()
                self._codes[field.name] = {
                    value: code for code, value in enumerate(categories)
                }
                values = encoded.indices.cast(
                    pa.uint8() if len(categories) <= 256 else pa.int64()
                )
            self._values[field.name] = values.to_numpy(zero_copy_only=False)

    def coded(self, name: str) -> tuple[np.ndarray, pa.Array | None]:
        """Return ``(codes, dictionary)`` for a categorical feature, else ``(values, None)``."""
        return self._values[name], self._categories.get(name)

    def goes_left(self, split: Node) -> np.ndarray:
        """Return a boolean mask of the rows that satisfy the split condition."""
        return self.answers([split]).view(bool)

    def answers(self, splits: Sequence[Node]) -> np.ndarray:
        """Return one integer per row, with bit ``n`` set if the row satisfies ``splits[n]``."""
        return self._numbers(list(map(self._meeting, splits)))

    def leaves(self, tree: Tree) -> np.ndarray:
        """Return the index of the leaf that each row reaches."""
        codes, leaves = self.leaf_codes(tree)
        return leaves.take(codes)

    def leaf_codes(self, tree: Tree) -> tuple[np.ndarray, np.ndarray]:
        """Return a compact leaf code per row and a lookup array from code to leaf index.

        Leaves are assigned Gray codes from right to left, so adjacent leaves differ by one bit.
        Each split separates two adjacent leaves and flips that bit for all rows ending to its left.
        """
        nodes = tree.nodes
        empty_mask = np.zeros((self.size + 7) // 8, np.uint8)
        bit_planes, leaves, stack = [], {}, []
        # exclusive_mask holds the rows that end left of the node's subtree; inclusive_mask also
        # holds the rows that end inside it.
        node, exclusive_mask, inclusive_mask, code = (
            nodes[0],
            empty_mask,
            ~empty_mask,
            0,
        )
        while True:
            while node.left_child is not None:
                left_mask = inclusive_mask & self._meeting(node)
                if exclusive_mask is not empty_mask:
                    left_mask |= exclusive_mask
                stack.append((nodes[node.left_child], exclusive_mask, left_mask))
                node, exclusive_mask = nodes[node.right_child], left_mask
            leaves[code] = node.node
            if not stack:
                break
            node, exclusive_mask, inclusive_mask = stack.pop()
            bit = (len(leaves) & -len(leaves)).bit_length() - 1
            code ^= 1 << bit
            if bit < len(bit_planes):
                bit_planes[bit] ^= inclusive_mask
            else:
                bit_planes.append(inclusive_mask.copy())
        leaf_by_code = [leaves.get(code, node.node) for code in range(max(leaves) + 1)]
        return self._numbers(bit_planes), np.array(leaf_by_code)

    def leaf_values(self, tree: Tree) -> np.ndarray:
        """Return the tree's contribution to each row's margin."""
        codes, values = self._coded_values(tree)
        return values.take(codes, mode="clip")

    def margins(self, booster: Booster) -> np.ndarray:
        """Compute the booster's raw margin for each row."""
        margins = np.zeros(self.size)
        self.add_trees(margins, booster.trees)
        return margins

    def add_trees(self, margins: np.ndarray, trees: Sequence[Tree]) -> None:
        """Add leaf values to ``margins`` in tree order, so the same leaves give identical sums."""
        for offset in range(0, len(trees), _TREES_PER_PASS):
            tree_outputs = list(
                map(self._coded_values, trees[offset : offset + _TREES_PER_PASS])
            )
            for start in range(0, self.size, _MARGIN_CHUNK_SIZE):
                chunk = margins[start : start + _MARGIN_CHUNK_SIZE]
                for codes, values in tree_outputs:
                    chunk += values.take(
                        codes[start : start + _MARGIN_CHUNK_SIZE], mode="clip"
                    )

    def _coded_values(self, tree: Tree) -> tuple[np.ndarray, np.ndarray]:
        codes, leaves = self.leaf_codes(tree)
        return codes, np.array(
            [tree.nodes[leaf].leaf_value or 0.0 for leaf in leaves.tolist()]
        )

    def _numbers(self, bit_planes: Sequence[np.ndarray]) -> np.ndarray:
        """Combine row bitmaps into one integer per row, taking bit ``n`` from ``bit_planes[n]``."""
        codes = np.zeros(self.size, np.min_scalar_type(2 ** len(bit_planes) - 1))
        for bit_plane in reversed(bit_planes):
            codes += codes
            codes |= np.unpackbits(bit_plane, count=self.size)
        return codes

    def _meeting(self, split: Node) -> np.ndarray:
        """Return the bitmap of rows satisfying the split, cached since trees share many splits."""
        cache_key = (split.feature, split.threshold, *(split.categories or ()))
        if cache_key not in self._answers:
            if len(self._answers) * self.size >= 8 * _MAX_CACHE_BYTES:
                self._answers.clear()
            self._answers[cache_key] = self._tested(split)
        return self._answers[cache_key]

    def _tested(self, split: Node) -> np.ndarray:
        values = self._values[split.feature]
        if split.categories is None:
            # Numeric nulls are NaN here, so they always fail the threshold comparison.
            return np.packbits(values <= split.threshold)
        codes = self._codes[split.feature]
        left_codes = [
            codes[category] for category in split.categories if category in codes
        ]
        if values.dtype != np.uint8:
            is_left = np.zeros(len(codes), bool)
            is_left[left_codes] = True
            return np.packbits(is_left.take(values))
        mask = np.zeros((self.size + 7) // 8, np.uint8)
        mask_by_code = self._by_code[split.feature]
        for code in left_codes:
            if code not in mask_by_code:
                mask_by_code[code] = np.packbits(values == code)
            mask |= mask_by_code[code]
        return mask
