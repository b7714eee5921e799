"""Approximate nearest neighbours by query-aware LSH collision counting (Huang et al., 2015).

Each block of vectors is indexed as one sorted array per random projection. A query centres a window
on its projected value in each array and widens the windows iteratively instead of rehashing. A
vector gets one collision for each window it falls into. Candidates that reach the collision
threshold are verified by computing their exact distance.

Each pair of query block and vector block is searched in one task. Blocks are hash-partitioned by
id, so duplicate vectors cause no skew and memory per task is independent of the table size.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Window half-width as a multiple of the search radius. This value best separates near from far.
_REACH = 1.4

# Approximate fraction of a block covered by the initial windows.
_FIRST_SHARE = 1 / 16

_LEAST_GROWTH = 1.1

_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class SearchSettings:
    """Settings for building and searching the index.

    The radius grows by a factor of up to ``growth`` per step. The collision threshold is ``margin``
    standard deviations below the expected count at that radius; a larger margin improves recall.
    """

    projections: int = 128
    growth: float = 2.0
    margin: float = 1.0
    block_vectors: int = 8_192
    block_queries: int = 8_192
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            self.growth <= 1
            or min(self.projections, self.block_vectors, self.block_queries) < 1
        ):
            raise ValueError("growth must exceed 1, and the counts must be positive")

    @property
    def threshold(self) -> int:
        """The minimum collision count for a vector to become a candidate."""
        collision_prob = math.erf(_REACH / math.sqrt(2))
        stddev = math.sqrt(self.projections * collision_prob * (1 - collision_prob))
        return min(
            max(int(self.projections * collision_prob - self.margin * stddev), 1),
            self.projections,
        )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's approximate ``k`` nearest vectors.

    Both inputs are ``(vec_id, embedding)``; other columns are ignored. ``score`` is the exact
    Euclidean distance, and ties go to the smaller id. A query never matches its own id or a vector
    of a different dimension, and matches all others if there are at most ``k``. Rows are dropped if
    the id is null or the vector is null, empty, all zeros or has a null or non-finite component.
    Duplicate ids are reported once, with the minimum distance.
    """
    num_vector_blocks = max(math.ceil(vectors.count() / settings.block_vectors), 1)
    num_query_blocks = max(math.ceil(queries.count() / settings.block_queries), 1)
    cogroup_keys = ["vector_block", "query_block", "length"]
    blocked_vectors = _filter_valid_vectors(vectors).withColumn(
        "vector_block", _assign_block(num_vector_blocks)
    )
    blocked_vectors = blocked_vectors.withColumn(
        "query_block", _explode_block_ids(num_query_blocks)
    )
    blocked_queries = _filter_valid_vectors(queries).withColumn(
        "query_block", _assign_block(num_query_blocks)
    )
    blocked_queries = blocked_queries.withColumn(
        "vector_block", _explode_block_ids(num_vector_blocks)
    )

    def search_block_pair(vector_block: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(vector_block) and len(query_block):
            index = CollisionIndex(*_to_numpy_arrays(vector_block), settings)
            for start in range(0, len(query_block), _QUERY_BATCH_SIZE):
                results += index.search(
                    *_to_numpy_arrays(query_block.slice(start, _QUERY_BATCH_SIZE)), k
                )
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        blocked_vectors.groupBy(cogroup_keys)
        .cogroup(blocked_queries.groupBy(cogroup_keys))
        .applyInArrow(search_block_pair, "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


class CollisionIndex:
    """Sorted projections of one vector block. ``verified`` counts exact distance computations."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, settings: SearchSettings):
        self._ids = ids
        self._vectors = vectors
        self._settings = settings
        self._directions = _directions(vectors.shape[1], settings)
        projected = self._directions @ vectors.T
        self._order = projected.argsort(axis=1)
        self._sorted = np.take_along_axis(projected, self._order, axis=1)
        self.verified = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> list[tuple[np.ndarray, ...]]:
        """Return ``(query_ids, neighbour_ids, distances)`` arrays for each query's top ``k``."""
        centres = self._directions @ queries.T
        low = high = self._places(centres, "left")
        radius = self._first_radius(low)
        collisions = np.zeros((len(query_ids), len(self._ids)), np.int32)
        top_k = [(np.empty(0, np.int64), np.empty(0))] * len(query_ids)
        active_queries = set(range(len(query_ids)))
        while active_queries:
            new_low = self._places(centres - _REACH * radius, "left")
            new_high = self._places(centres + _REACH * radius, "right")
            new_low[~np.isfinite(radius)], new_high[~np.isfinite(radius)] = 0, len(
                self._ids
            )
            for i in sorted(active_queries):
                spans = (new_low[i], low[i]), (high[i], new_high[i])
                candidates = self._newly_frequent(collisions[i], spans)
                candidates = candidates[self._ids[candidates] != query_ids[i]]
                if len(candidates):
                    top_k[i] = self._verify(queries[i], candidates, top_k[i], k)
                kth_distance = top_k[i][1][-1] if len(top_k[i][1]) == k else np.inf
                is_exhausted = (new_high[i] - new_low[i]).min() == len(self._ids)
                if kth_distance <= radius[i] or is_exhausted:
                    active_queries.remove(i)
                else:
                    growth = self._growth(collisions[i], k)
                    radius[i] = min(radius[i] * growth, kth_distance)
            low, high = new_low, new_high
        return [
            (np.full(len(ids), query_id), ids, distances)
            for query_id, (ids, distances) in zip(query_ids, top_k)
        ]

    def _places(self, values: np.ndarray, side: str) -> np.ndarray:
        """Return insertion indices for ``(projections, queries)`` values, with one row per query."""
        return np.array(
            [
                row.searchsorted(row_values, side)
                for row, row_values in zip(self._sorted, values)
            ]
        ).T

    def _first_radius(self, positions: np.ndarray) -> np.ndarray:
        half_width = math.ceil(len(self._ids) * _FIRST_SHARE / 2)
        last_index = len(self._ids) - 1
        lower, upper = (
            np.take_along_axis(
                self._sorted, np.clip(positions.T + offset, 0, last_index), axis=1
            )
            for offset in (-half_width, half_width)
        )
        min_radius = max(
            np.abs(self._sorted[:, [0, -1]]).min() * 1e-9, np.finfo(float).tiny
        )
        return np.maximum(np.median(upper - lower, axis=0) / (2 * _REACH), min_radius)

    def _growth(self, collisions: np.ndarray, k: int) -> float:
        """Return the radius growth factor, which decreases as the top collision counts rise.

        In high dimensions, even a slightly oversized radius would verify most of the block.
        """
        pivot = max(len(collisions) - k - 1, 0)
        collision_rate = (np.partition(collisions, pivot)[pivot] + 0.5) / (
            self._settings.projections + 1
        )
        estimated_growth = _REACH / NormalDist().inv_cdf((1 + collision_rate) / 2)
        return min(max(estimated_growth, _LEAST_GROWTH), self._settings.growth)

    def _newly_frequent(self, collisions: np.ndarray, spans: tuple) -> np.ndarray:
        """Update ``collisions`` in place from ``spans`` and return rows that just met the threshold."""
        added_rows = [
            row[start:stop]
            for starts, stops in spans
            for row, start, stop in zip(self._order, starts.tolist(), stops.tolist())
        ]
        threshold = self._settings.threshold
        was_below_threshold = collisions < threshold
        collisions += np.bincount(np.concatenate(added_rows), minlength=len(collisions))
        return np.flatnonzero(was_below_threshold & (collisions >= threshold))

    def _verify(
        self, query: np.ndarray, candidates: np.ndarray, top_k: tuple, k: int
    ) -> tuple:
        self.verified += len(candidates)
        ids = np.append(top_k[0], self._ids[candidates])
        distances = np.append(
            top_k[1], np.sqrt(np.square(self._vectors[candidates] - query).sum(axis=1))
        )
        order = np.lexsort((ids, distances))
        order = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
        return ids[order], distances[order]


def _directions(dim: int, settings: SearchSettings) -> np.ndarray:
    """Generate Gaussian-like projections, orthogonalised to reduce collision count variance."""
    rng = np.random.default_rng(settings.seed)
    basis_size = min(dim, settings.projections)
    samples = rng.standard_normal(
        (math.ceil(settings.projections / basis_size), dim, basis_size)
    )
    return np.hstack(np.linalg.qr(samples).Q).T[: settings.projections] * math.sqrt(dim)


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.astype(float).reshape(len(table), -1)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    # NaN sorts above infinity, so the min and max are enough to detect non-finite components.
    max_abs = F.greatest(F.abs(F.array_max(vector)), F.abs(F.array_min(vector)))
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    return (
        df.select(
            F.col("vec_id").cast("long").alias("vec_id"), vector.alias("embedding")
        )
        .filter(
            F.col("vec_id").isNotNull()
            & has_no_nulls
            & (max_abs > 0)
            & (max_abs < math.inf)
        )
        .withColumn("length", F.size(vector))
    )


def _assign_block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
