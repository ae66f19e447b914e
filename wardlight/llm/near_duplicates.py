"""Near-duplicate detection using a chosen-path similarity join on sets of word shingles.

1. Deduplicate identical shingle sets, so that each is processed once regardless of how many documents share it.
2. Partition the sets with the ``chosen_path`` trees and compare all pairs within small nodes. Similar sets form
   candidate groups (see ``candidates``).
3. Verify each edge within a group against the full sets and compute connected components (see ``crowds``).
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from wardlight.llm.candidates import STRIDE, candidate_groups
from wardlight.llm.chosen_path import Forest, MinHasher, compute_sketches
from wardlight.llm.crowds import linked_components
from wardlight.llm.frames import (
    Workspace,
    join_lookup,
    aliased_columns,
    chunked_arrow_udf,
    row_keys,
    unused_name,
)
from wardlight.llm.shingles import compute_shingle_sets, build_shingle_table
from wardlight.operators.joins import attach

# Trees are deep enough to separate sets that have this much similarity to the whole corpus due to boilerplate.
_BACKGROUND_SIMILARITY = 0.4

_EMBEDDING = pa.struct(
    {
        "digest": pa.binary(),
        "size": pa.int64(),
        "tokens": pa.binary(),
        "sketch": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and search parameters for near-duplicate detection.

    ``recall`` is the probability of finding a pair at exactly ``similarity`` in the deepest nodes. The false negative
    rate is much lower for more similar documents and for nodes that terminate early. Nodes with at most
    ``leaf_size`` sets are compared exhaustively.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999
    leaf_size: int = 256
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.similarity <= 1
            and 0 < self.recall < 1
            and self.shingle_words > 0
            and self.leaf_size > 0
        ):
            raise ValueError(f"out of range: {self}")

    @property
    def threshold(self) -> Fraction:
        """The similarity threshold as an exact fraction, so that 4 shared shingles out of 5 meet 0.8."""
        return Fraction(self.similarity).limit_denominator(1_000_000)

    def forest(self, num_sets: int) -> Forest:
        """Build a forest for ``num_sets`` distinct sets. More sets need deeper trees, and more trees to keep recall."""
        levels = math.log(max(1, num_sets / self.leaf_size), 1 / _BACKGROUND_SIMILARITY)
        return Forest(
            self.threshold,
            STRIDE * max(1, math.ceil(levels / STRIDE)),
            self.recall,
            self.seed,
        )


def near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``component_size`` for each input row.

    Each text is split on ASCII whitespace, with A-Z lowercased, and converted to a set of word shingles. A text shorter
    than the shingle size is a single shingle. Documents match if their Jaccard similarity meets the threshold.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``kept`` marks rows with that id.

    Null texts and texts without words never match. Each row is a separate document, even if ids are duplicated,
    and duplicate rows get identical results. ``component_id`` is null only if every ``doc_id`` in the component is.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    with Workspace(docs.sparkSession, "near-duplicates") as workspace:
        assignments = workspace.result(_assign_components(docs, settings, workspace))
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    return assignments.select(
        "doc_id",
        "n_shingles",
        "component_id",
        is_canonical.alias("kept"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``near_duplicates`` component, preserving all columns.

    Keeps the row with the smallest ``doc_id``. If several rows tie, as duplicate rows do, exactly one is kept.
    """
    join_keys = row_keys()
    lookup_name = unused_name(docs, "copies")
    with Workspace(docs.sparkSession, "near-duplicates") as workspace:
        duplicates = _assign_components(docs, settings, workspace).filter(
            "component_size > 1"
        )
        decisions = workspace.result(duplicates.groupBy(*join_keys, "stays").count())
    joined = join_lookup(
        docs, decisions, join_keys, lookup_name, spread_by=spark_partition_id()
    )
    decision = col(lookup_name)
    deduplicated = joined.filter(
        decision.isNull() | (decision["stays"] & (decision["count"] == 1))
    )
    if decisions.filter("stays AND count > 1").count():
        tied_rows = joined.filter(decision["stays"] & (decision["count"] > 1))
        deduplicated = deduplicated.union(
            tied_rows.groupBy(decision)
            .agg(first(struct("*")).alias("row"))
            .select("row.*")
        )
    return deduplicated.drop(lookup_name)


def _assign_components(
    docs: DataFrame, settings: SimilaritySettings, workspace: Workspace
) -> DataFrame:
    """Return each row's keys, its component, and whether the keys match the component's canonical row."""
    signatures = workspace.table(_compute_signatures(docs, settings))
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    # The tokens and sketch are determined by the set, so adding them to the grouping key does not change the groups.
    grouped = signatures.filter("size > 0").groupBy(
        "digest", "size", "tokens", "sketch"
    )
    grouped = grouped.agg(F.min(sort_key).alias("first"), count("*").alias("copies"))
    sets = workspace.table(grouped.withColumn("id", monotonically_increasing_id()))

    roots = workspace.table(_find_component_roots(docs, sets, settings, workspace))
    with_roots = attach(
        sets.select("id", "digest", "first", "copies"), roots, ["id"], spread_by=["id"]
    )
    with_roots = with_roots.filter("root IS NOT NULL OR copies > 1").withColumn(
        "root", coalesce("root", "id")
    )
    component_stats = with_roots.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("copies").alias("members")
    )
    components = attach(
        with_roots.select("digest", "root"),
        workspace.table(component_stats),
        ["root"],
        spread_by=["digest"],
    )
    components = workspace.table(components.filter("members > 1").drop("root"))
    return attach(
        signatures, components, ["digest"], spread_by=list(row_keys())
    ).select(
        *row_keys(),
        col("size").alias("n_shingles"),
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        coalesce("members", lit(1)).alias("component_size"),
        (isnull("first") | col("first").eqNullSafe(sort_key)).alias("stays"),
    )


def _compute_signatures(docs: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return each row's keys with the 128-bit digest, size, MinHash tokens and sketch of its shingle set."""
    hasher = MinHasher(settings.seed)

    def compute_batch_signatures(texts: pa.Array) -> pa.Array:
        sets = compute_shingle_sets(texts, settings.shingle_words)
        tokens = np.stack([hasher.of(shingles) for shingles in sets])
        sketches = compute_sketches(tokens)
        columns = [
            pa.array([xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]),
            pa.array([len(shingles) for shingles in sets]),
            pa.array([row.tobytes() for row in tokens]),
            pa.ListArray.from_arrays(
                np.arange(len(sets) + 1) * sketches.shape[1], sketches.ravel()
            ),
        ]
        return pa.StructArray.from_arrays(columns, fields=list(_EMBEDDING))

    signature = chunked_arrow_udf(
        docs.sparkSession, compute_batch_signatures, _EMBEDDING
    )("text")
    return docs.select(*aliased_columns(row_keys()), signature.alias("set")).select(
        *row_keys(), "set.*"
    )


def _find_component_roots(
    docs: DataFrame, sets: DataFrame, settings: SimilaritySettings, workspace: Workspace
) -> DataFrame:
    """Return the ``id`` and connected component ``root`` of every set in a candidate group."""
    groups = candidate_groups(
        sets, settings.forest(sets.count()), settings.leaf_size, workspace
    )
    members = workspace.table(groups.join(sets.select("id", "size", "first"), "id"))
    shingles = workspace.table(
        build_shingle_table(docs, members, settings.shingle_words)
    )
    return linked_components(
        members.drop("first"), shingles, settings.threshold, workspace
    )
