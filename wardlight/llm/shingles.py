"""Build word shingle sets and compare them exactly within each *cell*, a group small enough for one task."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from wardlight.llm.frames import aliased_columns, chunked_arrow_udf, row_keys
from wardlight.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    combine_hashes,
    concat_ranges,
    sorted_unique,
    window_hashes,
)
from wardlight.operators.joins import attach


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. Fewer than ``width`` words form a single shingle."""
    words = TokenizedTexts.split(texts, lower=True)
    hashes = words.hashes()
    shingles = window_hashes(hashes, width)

    def build_shingle_set(start: int, end: int) -> np.ndarray:
        if end - start >= width:
            return sorted_unique(shingles[start : end - width + 1])
        return combine_hashes(
            window_hashes(hashes[start:end], max(1, end - start)), end - start
        )

    return list(
        map(build_shingle_set, words.bounds[:-1].tolist(), words.bounds[1:].tolist())
    )


def build_shingle_table(docs: DataFrame, sets: DataFrame, width: int) -> DataFrame:
    """Return ``id`` and ``shingles`` for each row of ``sets``, computed from the text of its ``first`` document."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        sets = compute_shingle_sets(texts, width)
        return pa.ListArray.from_arrays(
            counts_to_offsets(list(map(len, sets))), np.concatenate(sets).view(np.int64)
        )

    keys = row_keys()
    texts = docs.select(
        *aliased_columns(keys), "text", spark_partition_id().alias("part")
    )
    representatives = sets.select("id", *(f"first.{key}" for key in keys))
    texts = (
        attach(texts, representatives, list(keys), "inner", spread_by=["part"])
        .select("id", "text")
        .distinct()
    )
    return texts.select(
        "id",
        chunked_arrow_udf(docs.sparkSession, compute_shingles, pa.list_(pa.int64()))(
            "text"
        ).alias("shingles"),
    )


class SymmetricDifferences:
    """Compute exact symmetric difference sizes between shingle sets.

    Each set is stored as its delta from the majority set (the shingles in more than half of the sets). Two sets have
    the same symmetric difference as their deltas. The deltas of near-duplicates overlap little, so an inverted index
    can compare one set against all others in a few operations per pair.
    """

    def __init__(self, sets: list[np.ndarray]):
        shingles, frequencies = np.unique(np.concatenate(sets), return_counts=True)
        majority_set = shingles[2 * frequencies > len(sets)]
        deltas = (
            [
                np.setxor1d(shingle_set, majority_set, assume_unique=True)
                for shingle_set in sets
            ]
            if len(majority_set)
            else sets
        )
        self._lengths = np.array(list(map(len, deltas)))
        self._numbers, _ = pd.factorize(np.concatenate(deltas))
        self._holders = np.repeat(np.arange(len(sets)), self._lengths)[
            np.argsort(self._numbers)
        ]
        self._counts = np.bincount(self._numbers)
        self._set_bounds, self._holder_bounds = counts_to_offsets(
            self._lengths
        ), counts_to_offsets(self._counts)

    def to_all(self, set_index: int) -> np.ndarray:
        """Return the size of the symmetric difference between the set at ``set_index`` and each set."""
        shingle_ids = self._numbers[
            self._set_bounds[set_index] : self._set_bounds[set_index + 1]
        ]
        postings = self._holders[
            concat_ranges(self._holder_bounds[shingle_ids], self._counts[shingle_ids])
        ]
        return (
            self._lengths[set_index]
            + self._lengths
            - 2 * np.bincount(postings, minlength=len(self._lengths))
        )


def jaccard_threshold_coefficients(threshold: Fraction) -> tuple[int, int]:
    """Return the ``allowance`` (budget) per shingle in a set and the ``price`` (cost) per differing shingle.

    Two sets meet the Jaccard threshold if and only if ``price * len(a ^ b) <= allowance_a + allowance_b``. A shingle
    known to differ can therefore be dropped once its cost is subtracted from the allowance.
    """
    return (
        threshold.denominator - threshold.numerator,
        threshold.denominator + threshold.numerator,
    )


def connect_within_cells(members: DataFrame, price: int) -> DataFrame:
    """Compare the sets within each cell and return connected components rather than individual edges.

    ``members`` has the columns ``cell``, ``shingles``, ``allowance``, ``label`` (shared by sets known to be connected)
    and ``leads``. The result maps each non-root ``label`` to the ``root`` of its component within the cell. The root
    is the label flagged by ``leads`` if the component has one, and otherwise the smallest label.
    """

    def find_components(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("leads", "descending"), ("label", "ascending")])
        differences = SymmetricDifferences(
            [shingles.values.to_numpy() for shingles in cell["shingles"]]
        )
        (label_codes, labels), allowances = (
            pd.factorize(cell["label"].to_numpy()),
            cell["allowance"].to_numpy(),
        )
        roots = np.arange(len(labels))
        # Every new edge has an endpoint outside the most common label and an endpoint with a non-negative allowance,
        # so it is enough to probe from the smaller of those two groups.
        for set_index in np.flatnonzero(
            min(
                label_codes != np.bincount(label_codes).argmax(),
                allowances >= 0,
                key=np.sum,
            )
        ):
            is_neighbor = (
                price * differences.to_all(set_index)
                <= allowances + allowances[set_index]
            )
            is_neighbor[set_index] = True
            should_merge = np.zeros(len(labels), np.bool_)
            should_merge[roots[label_codes[is_neighbor]]] = True
            roots[should_merge[roots]] = should_merge.argmax()
            if not roots.any():
                break
        is_non_root = roots != np.arange(len(labels))
        return pa.table(
            {"label": labels[is_non_root], "root": labels[roots[is_non_root]]}
        )

    cells = members.select("cell", "label", "leads", "allowance", "shingles").groupBy(
        "cell"
    )
    return cells.applyInArrow(find_components, "label long, root long")
