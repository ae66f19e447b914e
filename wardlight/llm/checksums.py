"""Compute CRC-32 checksums of all words and word n-grams in a batch of texts, without building n-gram strings.

Each distinct word is added once to an Aho-Corasick automaton, surrounded by delimiters, with its checksum and length
as the payload. One scan of the texts emits the payloads in order. The checksum of two concatenated strings can be
derived from their checksums and the length of the second, so adjacent payloads combine into n-gram checksums.
"""

import re
import zlib
from functools import cache
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa

from wardlight.llm.words import ALPHANUMERIC, counts_to_offsets, concat_ranges

# Lowercases A-Z and maps every word delimiter byte to a space.
_NORMALISATION_TABLE = bytes(
    byte if re.fullmatch(ALPHANUMERIC, bytes([byte])) else 0x20 for byte in range(256)
).lower()

# These markers never occur in a word, so they are safe to use as special entries in the automaton.
_TEXT_END, _STAND_IN = b"$", b"#%d"

# Longer words are replaced with short placeholders, because the automaton uses a node and a stack frame per byte.
_MAX_ENTRY_LENGTH = 200

_LENGTH_SHIFT = 32


def scan_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the checksum and byte length of every word in order, and each text's offsets into those arrays."""
    cleaned = (
        text.translate(_NORMALISATION_TABLE)
        for text in texts.fill_null("").cast(pa.large_binary()).to_pylist()
    )
    stream = b"".join(b" %s %s " % (text, _TEXT_END) for text in cleaned)
    entries = {word: word for word in set(stream.split())} | {_TEXT_END: b""}
    if long_words := [word for word in entries if len(word) > _MAX_ENTRY_LENGTH]:
        placeholders = {
            entries.pop(word): _STAND_IN % i for i, word in enumerate(long_words)
        }
        entries |= {placeholder: word for word, placeholder in placeholders.items()}
        stream = re.sub(
            rb"(?<= )[^ ]{%d,}" % (_MAX_ENTRY_LENGTH + 1),
            lambda match: placeholders[match[0]],
            stream,
        )

    automaton = ahocorasick.Automaton()
    for entry, word in entries.items():
        automaton.add_word(
            f" {entry.decode('latin-1')} ",
            len(word) << _LENGTH_SHIFT | zlib.crc32(word),
        )
    automaton.make_automaton()
    payloads = np.fromiter(
        map(itemgetter(1), automaton.iter(stream.decode("latin-1"))), np.int64
    )

    ends = np.flatnonzero(payloads == 0)
    word_payloads = payloads[payloads != 0]
    return (
        word_payloads.astype(np.uint32),
        word_payloads >> _LENGTH_SHIFT,
        np.append(0, ends - np.arange(len(ends))),
    )


def _apply_tables(tables: np.ndarray, checksums: np.ndarray) -> np.ndarray:
    return np.bitwise_xor.reduce(
        [
            table[checksums >> 8 * byte_idx & 0xFF]
            for byte_idx, table in enumerate(tables)
        ]
    )


@cache
def _advance_tables(power: int) -> np.ndarray:
    """Build the four per-byte lookup tables that advance a checksum by ``2 ** power`` bytes of input."""
    if power:
        return _apply_tables(_advance_tables(power - 1), _advance_tables(power - 1))
    zero_byte_crcs = [
        [zlib.crc32(b"\0", byte << 8 * byte_idx) for byte in range(256)]
        for byte_idx in range(4)
    ]
    return np.array(zero_byte_crcs, np.uint32) ^ zlib.crc32(b"\0")


def combine_checksums(
    left: np.ndarray, right: np.ndarray, right_lengths: np.ndarray
) -> np.ndarray:
    """Combine the ``left`` and ``right`` checksums into the checksums of their strings joined by a space."""
    advanced = _apply_tables(_advance_tables(0), left) ^ zlib.crc32(b" ")
    for power in range(int(right_lengths.max(initial=0)).bit_length()):
        rows = np.flatnonzero(right_lengths >> power & 1)
        advanced[rows] = _apply_tables(_advance_tables(power), advanced[rows])
    return advanced ^ right


def ngram_checksums(texts: pa.Array, max_order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the checksums of all n-grams of 1 to ``max_order`` words, grouped by text, and each text's offsets."""
    word_crcs, lengths, word_offsets = scan_words(texts)
    counts = [
        np.maximum(np.diff(word_offsets) - shift, 0) for shift in range(max_order)
    ]
    ngram_offsets = counts_to_offsets(sum(counts))
    checksums = np.empty(ngram_offsets[-1], np.uint32)
    write_offsets = ngram_offsets[:-1]
    ngram_crcs = word_crcs
    for shift, count in enumerate(counts):
        if shift:
            ngram_crcs = combine_checksums(
                ngram_crcs[:-1], word_crcs[shift:], lengths[shift:]
            )
        checksums[concat_ranges(write_offsets, count)] = ngram_crcs[
            concat_ranges(word_offsets[:-1], count)
        ]
        write_offsets = write_offsets + count
    return checksums, ngram_offsets
