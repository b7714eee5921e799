"""Vectorized Smith-Waterman local alignment for batches of word sequence pairs within a task."""

from collections.abc import Sequence

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

_CELLS_PER_ROW = 2**16

# Each DP cell is packed as score * _SCORE_UNIT + the alignment's start offset in the passage.
_SCORE_UNIT = 2**32


def align(items: Sequence[np.ndarray], passages: Sequence[np.ndarray]) -> np.ndarray:
    """Return each pair's best local alignment as ``(score, start, stop)``, with passage offsets.

    Ties go to the alignment that ends first in the item, then in the passage. Pairs of similar
    length are padded into one matrix and processed together, one item word at a time. Within a
    batch, items aligned to the same passage share the computation for their common prefix.
    """
    results = np.zeros((len(items), 3), np.int64)
    pending = np.argsort([-len(passage) for passage in passages], kind="stable")
    while len(pending):
        batch_size = max(_CELLS_PER_ROW // (len(passages[pending[0]]) + 1), 1)
        batch, pending = pending[:batch_size], pending[batch_size:]
        batch = sorted(batch, key=lambda i: (passages[i].tobytes(), items[i].tobytes()))
        results[batch] = _align_padded(
            _pad_sequences([items[i] for i in batch], 0),
            _pad_sequences([passages[i] for i in batch], 1),
        )
    return results


def _pad_sequences(sequences: Sequence[np.ndarray], pad_value: int) -> np.ndarray:
    lengths = np.array([len(sequence) for sequence in sequences])
    matrix = np.full((len(sequences), lengths.max()), pad_value, np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = np.concatenate(sequences)
    return matrix


def _shared_prefix_lengths(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Return each item's common prefix length with the previous item, or 0 if passages differ."""
    same_passage = (passages[1:] == passages[:-1]).all(axis=1)
    prefix_lengths = np.logical_and.accumulate(items[1:] == items[:-1], axis=1).sum(
        axis=1
    )
    return np.append(0, prefix_lengths * same_passage)


def _align_padded(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    prefix_lengths = _shared_prefix_lengths(items, passages)
    init_row = np.arange(passages.shape[1] + 1)
    gap_penalties = init_row * GAP * _SCORE_UNIT
    # A pair shares the previous pair's DP row until their items diverge, then gets its own copy.
    has_row = prefix_lengths == 0
    pair_to_row, passages = np.cumsum(has_row) - 1, passages[has_row]
    dp = np.tile(init_row, (len(passages), 1))
    best, stop = np.zeros((2, len(passages)), np.int64)
    for position, column in enumerate(items.T):
        has_row = prefix_lengths <= position
        if len(parents := pair_to_row[has_row]) > len(dp):
            dp, passages, best, stop = (
                array[parents] for array in (dp, passages, best, stop)
            )
            pair_to_row = np.cumsum(has_row) - 1
        rows, word = np.arange(len(dp)), column[has_row]
        step = np.where(
            passages == word[:, None], MATCH * _SCORE_UNIT, MISMATCH * _SCORE_UNIT
        )
        dp[:, 1:] = np.maximum(dp[:, :-1] + step, dp[:, 1:] + GAP * _SCORE_UNIT)
        # The gap penalty is linear, so a running maximum accounts for skipped passage words.
        dp = (
            np.maximum.accumulate(np.maximum(dp, init_row) - gap_penalties, axis=1)
            + gap_penalties
        )
        end = (dp // _SCORE_UNIT).argmax(axis=1)
        improved = dp[rows, end] // _SCORE_UNIT > best // _SCORE_UNIT
        best, stop = np.where(improved, dp[rows, end], best), np.where(
            improved, end, stop
        )
    return np.column_stack([best // _SCORE_UNIT, best % _SCORE_UNIT, stop])[pair_to_row]
