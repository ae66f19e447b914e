"""Licence notice detection using a positional inverted index of rare words.

1. A first pass counts the documents containing each template word to compute its inverse document frequency (IDF).
2. Every key phrase is indexed by its rarest words and their positions in the phrase.
3. A second pass looks up the rare words of each text. Every posting implies a start position for its phrase, and a
   phrase is a candidate only where all of its postings agree. Candidates are verified word for word.
4. A template matches where all its key phrases occur in order, about as far apart as in the template.

Frequencies only determine which words are looked up and their weights in the score, so they never cause a missed match.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, sort_array

from wardlight.functions.arrow import Batches
from wardlight.llm.frames import chunked_arrow_udf, unused_name
from wardlight.llm.licence_templates import TEMPLATES, Template
from wardlight.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    counts_to_offsets,
    slices_by_size,
    concat_ranges,
    sorted_unique,
)
from wardlight.runtime import ship_package

_INDEXED_WORDS = 2

# Every task holds the index in memory, so the total size of the template text is capped.
_MAX_TEMPLATE_BYTES = 8 << 20

_MATCH = {
    "template": pa.int32(),
    "label": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "score": pa.float64(),
}
_SCAN = pa.struct({"n_words": pa.int64(), "matches": pa.list_(pa.struct(_MATCH))})


class _Phrase(NamedTuple):
    """A key phrase, which begins ``offset`` words into its template."""

    template: int
    offset: int
    words: np.ndarray


class Catalogue:
    """Templates encoded as word ids. All out-of-vocabulary words map to the id ``len(vocabulary)``."""

    def __init__(self, templates: Sequence[Template]):
        if (
            sum(len(template.text.encode()) for template in templates)
            > _MAX_TEMPLATE_BYTES
        ):
            raise ValueError(
                f"templates may have {_MAX_TEMPLATE_BYTES} bytes in all; scan for them in parts"
            )
        word_to_id: dict[bytes, int] = {}
        self.labels = [label for label, _ in templates]
        self.wordings = []
        self.phrases = []
        self.phrases_of = []
        for template_id, (label, text) in enumerate(templates):
            template_words = []
            first_phrase = len(self.phrases)
            for part_index, part in enumerate(
                re.split(rb"[\[\]]", text.encode().lower())
            ):
                words = [
                    word_to_id.setdefault(word, len(word_to_id))
                    for word in re.findall(ALPHANUMERIC + b"+", part)
                ]
                if words and part_index % 2:
                    self.phrases.append(
                        _Phrase(template_id, len(template_words), np.array(words))
                    )
                template_words += words
            if first_phrase == len(self.phrases):
                raise ValueError(
                    f"a template of {label!r} has no key phrase in square brackets"
                )
            self.wordings.append(np.array(template_words))
            self.phrases_of.append(range(first_phrase, len(self.phrases)))
        self.vocabulary = pa.array(list(word_to_id), pa.large_binary())

    def read(self, texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
        """Tokenize ``texts`` and return the words with their vocabulary ids."""
        words = TokenizedTexts.split(texts, ALPHANUMERIC, lower=True)
        word_ids = pc.index_in(
            words.spellings(np.arange(len(words.starts))), self.vocabulary
        )
        return words, word_ids.fill_null(len(self.vocabulary)).to_numpy()

    def rarities(self, docs: DataFrame) -> np.ndarray:
        """Compute each word's inverse document frequency over ``docs``. Each task emits one count per word."""
        num_slots = len(self.vocabulary) + 1

        def count_doc_frequencies(batches: Batches) -> Batches:
            doc_freqs = np.zeros(num_slots, np.int64)
            for texts in (
                batch["text"][chunk]
                for batch in batches
                for chunk in slices_by_size(batch["text"])
            ):
                words, word_ids = self.read(texts)
                known_positions = np.flatnonzero(word_ids < num_slots - 1)
                doc_word_pairs = sorted_unique(
                    words.texts_of(known_positions) * num_slots
                    + word_ids[known_positions]
                )
                doc_freqs += np.bincount(
                    doc_word_pairs % num_slots, minlength=num_slots
                )
                doc_freqs[-1] += len(texts)
            yield pa.record_batch(
                {"word": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
            )

        ship_package(docs.sparkSession)
        partial_counts = docs.select("text").mapInArrow(
            count_doc_frequencies, "word long, holders long"
        )
        counts = dict(partial_counts.groupBy("word").sum("holders").collect())
        *doc_freqs, num_docs = (counts.get(word_id, 0) for word_id in range(num_slots))
        return np.log((num_docs + 1) / (np.array(doc_freqs) + 0.5))


class RareWordIndex:
    """Inverted index from the rarest words of each key phrase to (phrase, position) postings."""

    def __init__(self, catalogue: Catalogue, idf: np.ndarray, slop: int):
        self._catalogue = catalogue
        self._rarities = idf
        self._drift = slop
        postings = sorted(
            (phrase.words[position], phrase_id, position)
            for phrase_id, phrase in enumerate(catalogue.phrases)
            for position in np.argsort(-idf[phrase.words], kind="stable")[
                :_INDEXED_WORDS
            ]
        )
        word_ids, self._phrases, self._positions = (
            np.array(postings, np.int64).reshape(-1, 3).T
        )
        self._postings_of_word = np.bincount(word_ids, minlength=len(idf) + 1)
        self._postings_of_phrase = np.bincount(self._phrases)

    def candidates(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase ids and starts on which all of a phrase's postings agree, sorted by phrase, then start."""
        rare_positions = np.flatnonzero(self._postings_of_word[word_ids])
        counts = self._postings_of_word[word_ids[rare_positions]]
        postings = concat_ranges(
            counts_to_offsets(self._postings_of_word)[word_ids[rare_positions]], counts
        )
        starts = np.repeat(rare_positions, counts) - self._positions[postings]
        stride = len(word_ids) + 1
        keys, votes = np.unique(
            (self._phrases[postings] * stride + starts)[starts >= 0], return_counts=True
        )
        return np.divmod(
            keys[votes == self._postings_of_phrase[keys // stride]], stride
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the word count and template matches of each text."""
        words, word_ids = self._catalogue.read(texts)
        raw_matches = sorted(self._matches(words, word_ids))
        text_indices = words.texts_of(
            np.array([start for start, *_ in raw_matches], np.int64)
        )
        matches = [
            (
                template_id,
                self._catalogue.labels[template_id],
                start - text_start,
                end - text_start,
                score,
            )
            for (start, template_id, end, score), text_start in zip(
                raw_matches, words.bounds[text_indices].tolist()
            )
        ]
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        matches_per_text = pa.ListArray.from_arrays(
            offsets, pa.array(matches, pa.struct(_MATCH))
        )
        return pa.StructArray.from_arrays(
            [words.counts, matches_per_text], fields=list(_SCAN)
        )

    def _places(
        self, words: TokenizedTexts, word_ids: np.ndarray
    ) -> dict[int, list[int]]:
        """Map each phrase to the sorted start positions where it matches exactly within a single text."""
        (phrase_ids, all_starts), phrase_starts = self.candidates(
            word_ids
        ), defaultdict(list)
        for phrase_id, first, count in zip(
            *np.unique(phrase_ids, return_index=True, return_counts=True)
        ):
            expected = self._catalogue.phrases[phrase_id].words
            starts = all_starts[first : first + count]
            starts = starts[
                starts + len(expected) <= words.bounds[words.texts_of(starts) + 1]
            ]
            phrase_starts[int(phrase_id)] = starts[
                (word_ids[starts[:, None] + np.arange(len(expected))] == expected).all(
                    axis=1
                )
            ].tolist()
        return phrase_starts

    def _matches(
        self, words: TokenizedTexts, word_ids: np.ndarray
    ) -> Iterator[tuple[int, int, int, float]]:
        catalogue = self._catalogue
        phrase_starts = self._places(words, word_ids)
        for template_id in {
            catalogue.phrases[phrase_id].template for phrase_id in phrase_starts
        }:
            phrase_ids = catalogue.phrases_of[template_id]
            for start, text_index in zip(
                phrase_starts[phrase_ids[0]],
                words.texts_of(phrase_starts[phrase_ids[0]]),
            ):
                text_start, text_end = words.bounds[
                    text_index : text_index + 2
                ].tolist()
                if (
                    end := self._chain_end(phrase_ids, start, text_end, phrase_starts)
                ) is not None:
                    first_phrase = catalogue.phrases[phrase_ids[0]]
                    last_phrase = catalogue.phrases[phrase_ids[-1]]
                    template_words = catalogue.wordings[template_id]
                    words_before = first_phrase.offset + self._drift
                    words_after = (
                        len(template_words)
                        - last_phrase.offset
                        - len(last_phrase.words)
                        + self._drift
                    )
                    context = word_ids[
                        max(text_start, start - words_before) : min(
                            text_end, end + words_after
                        )
                    ]
                    weights = self._rarities[template_words]
                    yield start, template_id, end, 1 - weights[
                        ~np.isin(template_words, context)
                    ].sum() / weights.sum()

    def _chain_end(
        self,
        phrase_ids: range,
        start: int,
        text_end: int,
        phrase_starts: dict[int, list[int]],
    ) -> int | None:
        """Return the earliest end of the last phrase, or None if the phrases do not match in order from ``start``."""
        previous = self._catalogue.phrases[phrase_ids[0]]
        reachable = {start}
        for phrase_id in phrase_ids[1:]:
            phrase = self._catalogue.phrases[phrase_id]
            starts = phrase_starts[phrase_id]
            next_reachable = set()
            for position in reachable:
                expected = position + phrase.offset - previous.offset
                lower_bound = max(
                    position + len(previous.words), expected - self._drift
                )
                upper_bound = min(text_end, expected + self._drift + 1)
                next_reachable.update(
                    starts[
                        bisect_left(starts, lower_bound) : bisect_left(
                            starts, upper_bound
                        )
                    ]
                )
            previous, reachable = phrase, next_reachable
        return min(reachable) + len(previous.words) if reachable else None


def scan_licences(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, slop: int = 8
) -> DataFrame:
    """Find all licence template matches in each ``text``.

    Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lower-cased, and are indexed from 0.
    The gap between two key phrases may differ from the template by up to ``slop`` words, to allow for names and years.

    Returns every input row with three added columns, which replace any of the same names: ``n_words``,
    ``licences`` (the distinct labels, sorted) and ``matches``. A match has the index of its ``template``, the
    ``label``, the ``start`` of the first key phrase, the exclusive ``end`` of the last one, and a ``score`` from 0 to
    1: the IDF-weighted fraction of the template's words that occur in or around the match. Matches may overlap, and
    are sorted by start, then template.

    Null and empty texts have no words and no matches, and long texts are not truncated. Duplicate rows get identical
    results and each counts towards the document frequencies. Only those counts are shuffled.
    """
    if slop < 0:
        raise ValueError("the drift cannot be negative")
    catalogue = Catalogue(templates)
    index = RareWordIndex(catalogue, catalogue.rarities(docs), slop)
    scan_col = unused_name(docs, "scan")
    scanned = docs.withColumn(
        scan_col, chunked_arrow_udf(docs.sparkSession, index.scan, _SCAN)("text")
    )
    scan = col(scan_col)
    labels = sort_array(array_distinct(scan["matches"]["label"]))
    columns = {
        "n_words": scan["n_words"],
        "licences": labels,
        "matches": scan["matches"],
    }
    return scanned.withColumns(columns).drop(scan_col)
