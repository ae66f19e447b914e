"""Tests for BPE encoding and decoding against Hugging Face ``tokenizers``, which defines the vocabulary format."""

import os
import random
import time
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.made_up import CLASHING_COLUMNS, documents, edge_case_documents
from tests.llm.plain import digest
from wardlight.llm import queries, tokenizer
from wardlight.llm.merge_tree import MergeTable
from wardlight.llm.words import counts_to_offsets
from wardlight.sources.tables import read_table

parametrize_tokenizer_files = pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json"]
)


@cache
def both(name):
    return tokenizer.Vocabulary.load(name), Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], name))
    )


def assert_matches_reference_tokenizer(name, texts):
    vocabulary, reference = both(name)
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert vocabulary.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=40), max_size=8),
    st.randoms(),
)
def test_merge_table_applies_leftmost_lowest_rank_merge_first(words, rng):
    words = [word for word in words for _ in range(rng.choice([1, 20]))]
    pairs = rng.sample([(left, right) for left in range(6) for right in range(6)], 20)
    merged_ids = [rng.randrange(6) for _ in pairs]

    def apply_merges(word):
        while candidates := [
            (pairs.index(pair), pos)
            for pos, pair in enumerate(zip(word, word[1:]))
            if pair in pairs
        ]:
            rank, pos = min(candidates)
            word = [*word[:pos], merged_ids[rank], *word[pos + 2 :]]
        return word

    merges = MergeTable(
        [(*pair, merged_id) for pair, merged_id in zip(pairs, merged_ids)]
    )
    symbols, offsets = merges.apply(
        np.array(sum(words, []), np.int64), counts_to_offsets(list(map(len, words)))
    )
    assert [
        symbols[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(apply_merges, words))


FRAGMENTS = ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]
FRAGMENTS += ["'s", "'LL", "  ", "\r\n", "\x1c", "\x85", "ΟΣ", "İ", "é"]


@parametrize_tokenizer_files
@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.text(max_size=6) | st.sampled_from(FRAGMENTS), max_size=10).map(
            "".join
        ),
        max_size=4,
    )
)
def test_encode_and_decode_match_reference_on_arbitrary_text(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@parametrize_tokenizer_files
def test_pretokenization_matches_reference_on_common_characters(name):
    chars = map(chr, [*range(0x2100), 0xA7CB, 0x1F600, 0x11F04, 0x323B0])
    assert_matches_reference_tokenizer(
        name, [f"a{c}b {c}! E{c}\u0323 1{c}{c}" for c in chars]
    )


@parametrize_tokenizer_files
def test_long_words_are_merged_without_chunking(name):
    assert_matches_reference_tokenizer(
        name,
        [
            "a" * 5_001,
            "".join(random.Random(0).choices("theinor", k=4_000)),
            "漢字" * 300,
        ],
    )


def test_encodes_100k_character_word_in_under_two_seconds():
    (vocabulary, reference), word = both(queries.VOCABULARY_FILE), "".join(
        random.Random(1).choices("etaoinshrdlu", k=100_000)
    )
    start_time = time.process_time()
    ids = vocabulary.encode(pa.array([word]))
    assert time.process_time() - start_time < 2
    assert ids.to_pylist() == [reference.encode(word, add_special_tokens=False).ids]


def test_decode_skips_null_and_unknown_ids_and_replaces_invalid_utf8():
    vocabulary, reference = both("byte_bpe_50k.json")
    partial_char_ids = reference.encode("😀").ids[:1]
    ids = pa.array(
        [None, [], [64, None, -3, 10**6, 65], partial_char_ids], pa.list_(pa.int32())
    )
    assert vocabulary.decode(ids).to_pylist() == [
        "",
        "",
        "ab",
        reference.decode(partial_char_ids),
    ]


def test_edge_case_rows_round_trip_exactly(spark):
    vocabulary, _ = both("byte_bpe_50k.json")
    rows = tokenizer.decode(
        tokenizer.encode(documents(spark, edge_case_documents()), vocabulary),
        vocabulary,
    ).collect()
    assert len(rows) == len(edge_case_documents())
    assert all(
        row.decoded == (row.text or "")
        and all(row[name] == name for name in CLASHING_COLUMNS)
        for row in rows
    )
    assert tokenizer.round_trip(documents(spark, []), vocabulary).collect() == []


def test_round_trip_report_matches_reference_on_sample(spark, tiny_dir):
    _, reference = both(queries.VOCABULARY_FILE)
    expected = []
    for doc_id, text in (
        read_table(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    ):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (
                doc_id,
                len(ids),
                digest(" ".join(map(str, ids))),
                digest(reference.decode(ids, False)),
            )
        )
    assert sorted(
        map(tuple, queries.token_round_trip(spark, tiny_dir).collect())
    ) == sorted(expected)
