"""Reference implementations of logic shared by several operators."""

import math
import re
from fractions import Fraction
from hashlib import sha256

import numpy as np


def ascii_lower(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    """Split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: list[str], width: int) -> list[tuple[str, ...]]:
    """Return all n-grams of ``width`` words, in order."""
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def null_last(number: int | None) -> float:
    """Return a sort key that orders nulls last."""
    return math.inf if number is None else number


def digest(text: str) -> str:
    """Return the SHA-256 digest as lowercase hex."""
    return sha256(text.encode()).hexdigest()


def split_alphanumeric_words(text: str | None) -> list[str]:
    """Lowercase A-Z and extract words made of digits, ASCII letters and non-ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def periodic_runs(
    words: list, min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Return the start, length and smallest period of each periodic run, by comparing the words at every shift."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        long_enough = lengths >= max(min_words, min_repeats * period)
        for span in zip(starts[long_enough].tolist(), lengths[long_enough].tolist()):
            periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def run_summary(words: list[str]) -> tuple:
    """Return the run count, the most repeated run, its repeats in thousandths, and digests of the runs and remaining words."""
    runs = periodic_runs(words)
    dropped_positions = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    return (
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        digest(
            "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        ),
        digest(
            " ".join(
                word
                for position, word in enumerate(words)
                if position not in dropped_positions
            )
        ),
    )
