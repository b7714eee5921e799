"""Tests for per-task memory usage and correctness of batched tree scoring."""

import gc
import tracemalloc
import weakref

import numpy as np
import pyarrow as pa
import pytest

from tillwatch.models.batches import INPUTS, ROWS_PER_BATCH, FeatureBatch
from tillwatch.models.trees import Booster, Node, Tree


@pytest.fixture
def no_cycle_collector():
    gc.disable()
    yield
    gc.enable()


def make_numeric_batch():
    values = pa.array(np.arange(ROWS_PER_BATCH, dtype=float))
    return FeatureBatch(
        pa.record_batch({INPUTS: pa.StructArray.from_arrays([values], ["x"])})
    )


def make_stump_booster(num_trees):
    leaves = [Node(1, leaf_value=1.0), Node(2, leaf_value=0.0)]
    roots = [Node(0, "x", n, left_child=1, right_child=2) for n in range(num_trees)]
    return Booster(1, [Tree(n, n + 1, [root, *leaves]) for n, root in enumerate(roots)])


def test_scored_batch_is_freed_without_cyclic_gc(no_cycle_collector):
    batch = make_numeric_batch()
    batch.margins(make_stump_booster(3))
    batch_ref = weakref.ref(batch)
    del batch
    assert batch_ref() is None


def measure_peak_bytes(num_batches, booster):
    tracemalloc.start()
    try:
        for _ in range(num_batches):
            assert make_numeric_batch().margins(booster)[1] == len(booster.trees) - 1
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_split_condition_cache_memory_is_bounded():
    assert measure_peak_bytes(1, make_stump_booster(900)) < 20 * 2**20


def test_peak_memory_does_not_grow_with_batch_count(no_cycle_collector):
    assert measure_peak_bytes(20, make_stump_booster(100)) < 1.2 * measure_peak_bytes(
        1, make_stump_booster(100)
    )


def test_cached_split_condition_uses_one_bit_per_row():
    extra_bytes = measure_peak_bytes(1, make_stump_booster(300)) - measure_peak_bytes(
        1, make_stump_booster(100)
    )
    assert extra_bytes < 200 * ROWS_PER_BATCH / 4


@pytest.mark.parametrize("leaves", [1, 2, 256, 257])
def test_leaf_assignment_is_correct_across_tree_sizes(leaves):
    nodes = []
    for n in range(leaves - 1):
        split = Node(2 * n, "x", n, left_child=2 * n + 1, right_child=2 * n + 2)
        nodes += [split, Node(2 * n + 1, leaf_value=n)]
    tree = Tree(0, 1, [*nodes, Node(len(nodes), leaf_value=leaves - 1)])
    batch = make_numeric_batch()
    feature_values = np.arange(ROWS_PER_BATCH)
    assert np.array_equal(
        batch.leaf_values(tree), np.minimum(feature_values, leaves - 1)
    )
    assert np.array_equal(
        batch.leaves(tree), np.minimum(2 * feature_values + 1, len(nodes))
    )


def test_add_trees_matches_sequential_summation_exactly():
    batch, trees = make_numeric_batch(), []
    for n in range(37):
        root = Node(0, "x", 1_300 * n, left_child=1, right_child=2)
        trees.append(
            Tree(n, n + 1, [root, Node(1, leaf_value=n / 7), Node(2, leaf_value=-0.1)])
        )
    margins = np.random.default_rng(1).normal(size=ROWS_PER_BATCH)
    expected = margins.copy()
    for n in range(37):
        expected += np.where(np.arange(ROWS_PER_BATCH) <= 1_300 * n, n / 7, -0.1)
    batch.add_trees(margins, trees)
    assert np.array_equal(margins, expected)
