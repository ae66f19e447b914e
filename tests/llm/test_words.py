"""Tests for task-local tokenization, hashing and integer packing."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.plain import ascii_lower, word_ngrams, split_words
from wardlight.llm.blocks import pack, unpack
from wardlight.llm.words import (
    TokenizedTexts,
    slices_by_size,
    window_hashes,
    window_starts,
)

texts = st.lists(st.none() | st.text("aAb\x00é😀 \t\n ", max_size=40), max_size=6)


@given(texts)
def test_tokenization_matches_regex_reference(values):
    tokens = TokenizedTexts.split(pa.array(values, pa.string()), lower=True)
    expected = [split_words(ascii_lower(text)) for text in values]
    assert tokens.counts.tolist() == list(map(len, expected))
    assert tokens.spellings(np.arange(len(tokens.starts))).cast(
        pa.string()
    ).to_pylist() == sum(expected, [])


@given(texts, st.integers(1, 7))
def test_window_hashes_match_iff_ngrams_are_equal(values, width):
    tokens = TokenizedTexts.split(pa.array(values, pa.string()))
    hashes = window_hashes(tokens.hashes(), width)[
        window_starts(tokens.bounds, width)
    ].tolist()
    ngrams = [
        ngram for text in values for ngram in word_ngrams(split_words(text), width)
    ]
    assert len(hashes) == len(ngrams)
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))


def test_long_word_hash_depends_on_every_byte_and_position():
    words = ["a" * n + "b" + "a" * (99 - n) for n in range(100)] + [
        "a" * n for n in range(1, 100)
    ]
    assert len(set(TokenizedTexts.split(pa.array(words)).hashes().tolist())) == len(
        words
    )


@given(texts, st.integers(1, 50))
def test_slices_cover_each_value_exactly_once(values, size):
    assert [
        value
        for batch in slices_by_size(pa.array(values, pa.string()), size)
        for value in values[batch]
    ] == values


@given(st.lists(st.integers(0, 2**64 - 1)))
def test_pack_unpack_round_trip(numbers):
    assert unpack(pack(np.array(numbers, np.uint64))).tolist() == numbers
