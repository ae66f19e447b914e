"""Splitting a batch of texts into words, and hashing words and windows of words, inside a task."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# What a word consists of, as classes of UTF-8 bytes.
NON_SPACE = rb"[^\x20\x09-\x0D]"
ALPHANUMERIC = rb"[0-9A-Za-z\x80-\xFF]"
PUNCTUATION = rb"[!-/:-@\[-`{-~]"

_SLICE_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST_FACTOR, _SECOND_FACTOR = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    values = values + _STEP
    values ^= values >> 30
    values *= _FIRST_FACTOR
    values ^= values >> 27
    values *= _SECOND_FACTOR
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """The hash of ``first`` followed by ``second``."""
    return mix64(first * _STEP + np.asarray(second).astype(np.uint64, copy=False))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` words from each position at which that many are left, built by doubling."""
    if len(hashes) < width:
        return hashes[:0]
    windows, covered = hashes, 1
    for bit in f"{width:b}"[1:]:
        windows = combine_hashes(windows[:-covered], windows[covered:])
        covered = 2 * covered
        if bit == "1":
            windows = combine_hashes(windows[:-1], hashes[covered:])
            covered = covered + 1
    return windows


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive groups of the given sizes begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from each ``starts[i]``, all in one array."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """The positions from which ``width`` words stay inside one text."""
    return concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - width + 1, 0))


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def slices_by_size(values: pa.Array, size: int = _SLICE_BYTES) -> Iterator[slice]:
    """Cut strings or lists into runs of about ``size`` bytes or elements. No value is ever cut."""
    measure = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    before = counts_to_offsets(measure(values).fill_null(0).to_numpy() + 1)[:-1]
    starts = np.flatnonzero(np.diff(before // size, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


@cache
def _build_byte_mask(letters: bytes) -> bytes:
    return bytes(
        re.fullmatch(letters, bytes([byte])) is not None for byte in range(256)
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of some texts, as byte ranges of ``data``. Text ``i`` has the words from ``bounds[i]`` on."""

    data: bytes
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, letters: bytes = NON_SPACE, lower: bool = False
    ) -> Self:
        """Take the longest runs of ``letters`` as words, with A-Z lower-cased if asked. Null has no words."""
        encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        data = b"\n".join([b"", *encoded, b"\n" * 8])
        origins = (
            counts_to_offsets(
                np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
            )
            + 1
        )
        inside = np.frombuffer(data.translate(_build_byte_mask(letters)), np.bool_)
        starts, ends = (
            (np.flatnonzero(inside[1:] != inside[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        return cls(
            data.lower() if lower else data,
            origins,
            starts,
            ends,
            np.searchsorted(starts, origins),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.bounds)

    def texts_of(self, positions: np.ndarray) -> np.ndarray:
        """The text in which each of these words stands."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each whole word, summed from its chunks of eight bytes."""
        lengths = self.ends - self.starts
        chunks = (lengths + 7) >> 3
        offsets = concat_ranges(0, chunks) << 3
        eight_from = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        values = eight_from[np.repeat(self.starts, chunks) + offsets]
        left = (np.repeat(lengths, chunks) - offsets).view(np.uint64)
        values <<= (8 - np.minimum(left, 8)) << 3
        return np.add.reduceat(
            mix64(mix64(values) + left + (seed << 32)), counts_to_offsets(chunks)[:-1]
        )

    def spellings(self, positions: np.ndarray) -> pa.Array:
        """The bytes of the words at ``positions``."""
        lengths = self.ends[positions] - self.starts[positions]
        content = np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts[positions], lengths)
        ]
        buffers = [
            None,
            pa.py_buffer(counts_to_offsets(lengths)),
            pa.py_buffer(content),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(positions), buffers)
