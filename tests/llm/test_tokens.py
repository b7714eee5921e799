"""Test array-based tokenization against a pure Python reference."""

import unicodedata
from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillwatch.llm import tokens

TEXTS = st.lists(
    st.text("aAbÉé1 .\n\x00\u0301\U0001f600", max_size=20), min_size=1, max_size=5
)


def reference_tokenize(text):
    runs = groupby(
        text.lower(), lambda character: unicodedata.category(character)[0] in "LMN"
    )
    return ["".join(run) for is_word, run in runs if is_word]


@given(TEXTS)
@settings(deadline=None)
def test_word_hashes_match_iff_words_are_equal(texts):
    actual = tokens.tokenize_words(texts)
    expected = [
        (text_index, word)
        for text_index, text in enumerate(texts)
        for word in reference_tokenize(text)
    ]
    assert actual.owners.tolist() == [text_index for text_index, _ in expected]
    pairs = {
        (word, word_hash)
        for (_, word), word_hash in zip(expected, actual.values.tolist())
    }
    assert len(pairs) == len(dict(pairs)) == len(set(actual.values.tolist()))


@given(TEXTS)
@settings(deadline=None)
def test_batch_tokenization_matches_per_text_tokenization(texts):
    for tokenize in (
        tokens.tokenize_letters,
        lambda batch: tokens.tokenize_words(batch).grams(1, 2),
    ):
        per_text_tokens = [tokenize([text]).values for text in texts]
        assert (
            tokenize(texts).values.tolist() == np.concatenate(per_text_tokens).tolist()
        )


def test_scripts_without_spaces_are_tokenized_per_character():
    assert len(tokens.tokenize_words(["abc日本語def"]).values) == 5


def test_chunking_preserves_text_content_and_order():
    texts = [None, "", "long " * 100_000, *["short"] * 3_000]
    chunks = list(tokens.iter_chunks(pa.array(texts)))
    assert [text for _, chunk in chunks for text in chunk] == [
        text or "" for text in texts
    ]
    assert all(
        len(chunk) == len(texts[row_slice]) <= tokens.MAX_CHUNK_TEXTS
        for row_slice, chunk in chunks
    )


def test_invalid_utf8_byte_is_replaced():
    assert next(tokens.iter_chunks(pa.array([b"a\xffb"])))[1] == ["a\ufffdb"]
