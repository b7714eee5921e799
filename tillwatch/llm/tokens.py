"""Executor-side tokenization of Arrow text batches into arrays of characters and word hashes.

Texts are never split or truncated. The output for a text is independent of the rest of its batch.
"""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_CHUNK_TEXTS = 1_024

# Small enough for a chunk's arrays to fit in the CPU cache.
_CHUNK_BYTES = 2**17

# Kana and Han characters. They are written without spaces, so each counts as a word.
_UNSPACED_SCRIPT_RANGE = range(0x3040, 0xA000)

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Tokens(NamedTuple):
    """Flattened character or word tokens. ``owners`` holds each token's source text index."""

    values: np.ndarray
    owners: np.ndarray

    def grams(self, *offsets: int) -> "Tokens":
        """Hash n-grams or skip-grams of each token and those at ``offsets`` in the same text."""
        count = max(len(self.values) - offsets[-1], 0)
        hashes = self.values[:count]
        for offset in offsets:
            hashes = (
                mix_hash_bits(hashes + offset) + self.values[offset : offset + count]
            )
        is_same_text = self.owners[:count] == self.owners[offsets[-1] :]
        return Tokens(
            mix_hash_bits(hashes)[is_same_text], self.owners[:count][is_same_text]
        )

    def to_lists(self, texts: int) -> pa.ListArray:
        """Return one list of signed 64-bit hashes per text."""
        offsets = np.searchsorted(self.owners, np.arange(texts + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, self.values.view(np.int64))


def iter_chunks(texts: pa.Array) -> Iterator[tuple[slice, list[str]]]:
    """Yield ``(row_slice, texts)`` for small chunks of complete texts.

    Nulls become empty strings and invalid UTF-8 is replaced with U+FFFD.
    """
    encoded = texts.cast(pa.large_binary())
    sizes = (
        pc.binary_length(encoded).fill_null(0).to_numpy()
        + _CHUNK_BYTES // MAX_CHUNK_TEXTS
    )
    chunk_ids = (np.cumsum(sizes) - sizes) // _CHUNK_BYTES
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(texts)]
    ):
        row_slice = slice(start, stop)
        yield row_slice, [
            (text or b"").decode(errors="replace")
            for text in encoded[row_slice].to_pylist()
        ]


def tokenize_characters(
    texts: Sequence[str], encode_char: Callable[[str], int]
) -> Tokens:
    """Pad each text with a space on both sides and map every character with ``encode_char``."""
    code_points = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), np.uint32
    )
    lookup = np.bincount(code_points).astype(np.uint32)
    unique_code_points = np.flatnonzero(lookup)
    lookup[unique_code_points] = [
        encode_char(chr(code_point)) for code_point in unique_code_points
    ]
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.uint32), [len(text) + 2 for text in texts]
    )
    return Tokens(lookup.take(code_points), text_indices)


def tokenize_letters(texts: Sequence[str]) -> Tokens:
    """Return lowercase code points, collapsing each run of non-letters into a single 0."""
    codes, text_indices = tokenize_characters(
        texts, lambda char: _normalize_character(char, "LM")
    )
    keep_mask = codes != 0
    keep_mask[1:] |= (codes[:-1] != 0) | (text_indices[:-1] != text_indices[1:])
    keep_mask[:1] = True
    return Tokens(codes[keep_mask], text_indices[keep_mask])


def tokenize_words(texts: Sequence[str]) -> Tokens:
    """Return a case-insensitive 64-bit hash for each run of letters and digits."""
    codes, text_indices = tokenize_characters(
        texts, lambda char: _normalize_character(char, "LMN")
    )
    is_word_char = codes != 0
    is_joinable = is_word_char & (
        (codes < _UNSPACED_SCRIPT_RANGE.start) | (codes >= _UNSPACED_SCRIPT_RANGE.stop)
    )
    word_starts = (
        np.flatnonzero(is_word_char[1:] & ~(is_joinable[1:] & is_joinable[:-1])) + 1
    )
    # Compute polynomial hash terms over the whole chunk, then rescale each word to cancel its offset.
    sums = np.add.reduceat(codes * _powers(_HASH_MULTIPLIER, len(codes)), word_starts)
    inverse_powers = _powers(pow(_HASH_MULTIPLIER, -1, 2**64), len(codes))[word_starts]
    return Tokens(
        mix_hash_bits(mix_hash_bits(sums * inverse_powers)), text_indices[word_starts]
    )


def mix_hash_bits(hashes: np.ndarray) -> np.ndarray:
    """Mix unsigned 32-bit or 64-bit values so that both high and low bits are well distributed."""
    width = 8 * hashes.itemsize
    mixed = hashes * (_HASH_MULTIPLIER >> (64 - width))
    mixed ^= mixed >> (width // 2)
    return mixed


def _normalize_character(char: str, categories: str) -> int:
    return ord(char.lower()[0]) if unicodedata.category(char)[0] in categories else 0


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
