"""Candidate generation for the chosen-path join: group potentially similar sets by their MinHash tokens.

Every set descends every tree. Most soon land in singleton nodes and are pruned. Small nodes are compared exhaustively
by sketch within one task, and large nodes are split further. Pairs are never materialized as rows: a node emits one
edge per member, enough to preserve the connectivity of its similar pairs. Members of a large node that is too dense to
split, or is at maximum depth, are linked without comparison. Groups are the connected components of these edges, so
each set belongs to one group regardless of how often it collides with others.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from wardlight.functions.arrow import Batches, align_batches_to_groups
from wardlight.llm.chosen_path import TOKENS, Forest
from wardlight.llm.components import connected_components
from wardlight.llm.frames import Workspace, union_all
from wardlight.operators.joins import attach

# Number of tree levels traversed between shuffles.
STRIDE = 4


def candidate_groups(
    sets: DataFrame, forest: Forest, leaf_size: int, workspace: Workspace
) -> DataFrame:
    """Return ``id``, ``group`` and ``company`` for each set that has a candidate edge.

    ``sets`` must have the columns ``id``, ``size``, ``tokens`` and ``sketch``. ``company`` counts a set's collisions
    with other sets, and is highest near the centre of a group.
    """
    members = sets.select("id", "tokens")
    levels = []
    hubs = []
    for depth in range(STRIDE, forest.depth + 1, STRIDE):
        assignments = _descend(members, forest)
        shared_nodes = workspace.table(
            assignments.groupBy("node").count().filter("count > 1")
        )
        levels.append(
            workspace.table(
                attach(assignments, shared_nodes, ["node"], "inner", spread_by=["id"])
            )
        )
        large = levels[-1].filter(col("count") > leaf_size).select("id", "node")
        if depth == forest.depth or not large.count():
            hubs.append(large)
            break
        dense = workspace.table(_find_dense_nodes(large, forest))
        hubs.append(attach(large, dense, ["node"], "left_semi", spread_by=["id"]))
        members = attach(large, dense, ["node"], "left_anti", spread_by=["id"]).join(
            sets.select("id", "tokens"), "id"
        )

    leaves = (
        union_all(levels)
        .filter(col("count") <= leaf_size)
        .join(sets.select("id", "size", "sketch"), "id")
    )
    # Each unsplit large node becomes a synthetic hub vertex with a negative ID.
    edges = _link_within_leaves(leaves, forest).union(
        union_all(hubs).selectExpr("id", "~shiftrightunsigned(node, 1)")
    )
    components = connected_components(edges, workspace).toDF("id", "group")
    grouped = components.union(components.selectExpr("group AS id", "group").distinct())
    return grouped.join(
        levels[0].groupBy("id").agg(F.sum("count").alias("company")), "id"
    )


def _find_dense_nodes(large: DataFrame, forest: Forest) -> DataFrame:
    """Find large nodes whose members are so similar that splitting would replicate rather than separate them.

    Every set starts in one large node per tree. A node is dense if its members are still in at least half that many
    large nodes on average.
    """
    with_counts = large.withColumn("nodes", count("*").over(Window.partitionBy("id")))
    avg_counts = with_counts.groupBy("node").agg(avg("nodes").alias("nodes"))
    return avg_counts.filter(2 * col("nodes") >= forest.trees).select("node")


def _descend(members: DataFrame, forest: Forest) -> DataFrame:
    """Assign each member to nodes ``STRIDE`` levels below its ``node``, or below the roots if that column is absent."""
    roots = None if "node" in members.columns else forest.roots()

    def assign_nodes(batches: Batches) -> Batches:
        for batch in batches:
            tokens = np.frombuffer(
                b"".join(batch["tokens"].to_pylist()), "<u2"
            ).reshape(-1, TOKENS)
            if roots is None:
                rows = np.arange(len(batch))
                nodes = batch["node"].to_numpy().view(np.uint64)
            else:
                rows = np.repeat(np.arange(len(batch)), len(roots))
                nodes = np.tile(roots, len(batch))
            rows, nodes = forest.descend(tokens, rows, nodes, STRIDE)
            yield pa.record_batch(
                {"node": nodes.view(np.int64), "id": batch["id"].take(rows)}
            )

    return members.mapInArrow(assign_nodes, "node long, id long")


def _link_within_leaves(leaves: DataFrame, forest: Forest) -> DataFrame:
    def build_edges(batch: pa.RecordBatch) -> pa.RecordBatch:
        nodes, ids, sizes = (batch[name].to_numpy() for name in ("node", "id", "size"))
        sketches = batch["sketch"].flatten().to_numpy().reshape(len(batch), -1)
        roots = ids[
            spanning_roots(nodes, lambda *pair: forest.may_link(sizes, sketches, *pair))
        ]
        return pa.record_batch({"id": ids[ids != roots], "root": roots[ids != roots]})

    def link_partition(batches: Batches) -> Batches:
        return (
            build_edges(batch) for batch, _ in align_batches_to_groups(batches, "node")
        )

    return (
        leaves.repartition("node")
        .sortWithinPartitions("node", "id")
        .mapInArrow(link_partition, "id long, root long")
    )


def spanning_roots(
    nodes: np.ndarray, is_similar: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return, for each row, the index of the first row in its node that is reachable through ``is_similar`` pairs.

    Rows must be sorted by node. All nodes are searched in lockstep. Each step compares one pivot row per node with the
    unvisited rows, so a pair is skipped only if it is already connected, and a node of near-duplicates takes one step.
    """
    roots = np.arange(len(nodes))
    remaining = np.arange(len(nodes))
    while len(remaining):
        remaining = remaining[
            np.lexsort((roots[remaining] == remaining, nodes[remaining]))
        ]
        is_pivot = np.append(True, nodes[remaining][1:] != nodes[remaining][:-1])
        node_idx = np.cumsum(is_pivot) - 1
        is_unvisited = ~is_pivot & (roots[remaining] == remaining)
        pivots = remaining[is_pivot][node_idx[is_unvisited]]
        candidates = remaining[is_unvisited]
        is_match = is_similar(pivots, candidates)
        roots[candidates[is_match]] = roots[pivots[is_match]]
        has_unvisited = (
            np.bincount(node_idx[is_unvisited][~is_match], minlength=node_idx[-1] + 1)
            > 0
        )
        remaining = remaining[~is_pivot & has_unvisited[node_idx]]
    return roots
