"""Spatially partition the donors of long series into compact tiles, and route query rows to nearby tiles.

Rows are *points*: ``paciente``, ``family``, ``row_id`` and the family's values in the array ``point``. Splits come
from a small sample and only affect load balancing; the bounding boxes used for routing enclose all donors.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wardlight.functions.arrow import Batches, group_row_indices, lists_to_matrix
from wardlight.functions.boxes import BoxTree
from wardlight.functions.nearest import DistanceTolerance
from wardlight.functions.sql import array, aliased_exprs
from wardlight.runtime import checkpoint_dataframe

SERIES_KEYS = ("paciente", "family")

_SAMPLES_PER_TILE = 32

# Approximate cap on the tile count, beyond which tiles grow instead. Bounds the sample and broadcast tree sizes.
_MAX_TILES = 16_384


def _group_by_series(rows: pa.Table) -> Iterator[tuple[tuple, pa.Table]]:
    for row_idx in group_row_indices(rows, SERIES_KEYS):
        yield tuple(rows[name][row_idx[0]].as_py() for name in SERIES_KEYS), rows.take(
            row_idx
        )


def _with_tile(rows: pa.Table, tile_ids: np.ndarray) -> list[pa.RecordBatch]:
    return rows.append_column("tile", pa.array(tile_ids, pa.int64())).to_batches()


def _trees(donors: DataFrame, rows_per_tile: int) -> dict[tuple, BoxTree]:
    samples_per_tile = min(_SAMPLES_PER_TILE, rows_per_tile)
    sample_modulus = max(
        rows_per_tile // samples_per_tile,
        math.ceil(donors.count() / (_MAX_TILES * samples_per_tile)),
    )
    sample = donors.filter(
        f"pmod(xxhash64('tile', row_id), {sample_modulus}) = 0"
    ).toArrow()
    series_to_split = {
        key: rows["point"]
        for key, rows in _group_by_series(sample)
        if len(rows) > samples_per_tile
    }
    return {
        key: BoxTree(lists_to_matrix(points), samples_per_tile)
        for key, points in series_to_split.items()
    }


def _assign_leaves_to_tiles(tree: BoxTree, rows_per_tile: int) -> np.ndarray:
    """Bin-pack leaves into tiles. Rare null patterns create small leaves, and merging them reduces query fan-out."""
    leaf_sizes = np.bincount(tree.leaf_of)
    remaining_capacity = 0
    leaf_to_tile = np.zeros(len(leaf_sizes), np.int64)
    tile_id = -1
    for leaf in np.argsort(leaf_sizes, kind="stable")[-np.count_nonzero(leaf_sizes) :]:
        if leaf_sizes[leaf] > remaining_capacity:
            tile_id = tile_id + 1
            remaining_capacity = min(_SAMPLES_PER_TILE, rows_per_tile)
        leaf_to_tile[leaf], remaining_capacity = (
            tile_id,
            remaining_capacity - leaf_sizes[leaf],
        )
    return leaf_to_tile


class Tiles:
    """A spatial partitioning of ``donors`` into tiles of up to about ``rows_per_tile`` rows.

    A series without a tree is assigned to tile 0. No trees are built if ``rows_per_tile`` is ``None``.
    """

    def __init__(self, donors: DataFrame, rows_per_tile: int | None, width: int):
        sc, trees = donors.sparkSession.sparkContext, (
            _trees(donors, rows_per_tile) if rows_per_tile else {}
        )
        trees = {
            key: (tree, _assign_leaves_to_tiles(tree, rows_per_tile))
            for key, tree in trees.items()
        }
        broadcast_trees = sc.broadcast(trees)

        def assign_tiles(batches: Batches) -> Batches:
            for key, rows in (
                series
                for batch in batches
                for series in _group_by_series(pa.table(batch))
            ):
                tree, leaf_to_tile = broadcast_trees.value.get(
                    key, (None, np.zeros(1, np.int64))
                )
                leaves = (
                    tree.locate(lists_to_matrix(rows["point"]))
                    if tree
                    else np.zeros(len(rows), np.int64)
                )
                yield from _with_tile(
                    rows.append_column("leaf", pa.array(leaves)), leaf_to_tile[leaves]
                )

        self.donors = donors.selectExpr("*", "0L AS leaf", "0L AS tile")
        if trees:
            self.donors = checkpoint_dataframe(
                donors.mapInArrow(assign_tiles, self.donors.schema)
            )
            templates = {
                "low": "min({})",
                "high": "max({})",
                "complete": "count({}) = count(*)",
            }
            box_exprs = {
                name: array(template.format(f"get(point, {j})") for j in range(width))
                for name, template in templates.items()
            }
            box_exprs = {
                name: f"slice({expr}, 1, max(size(point)))"
                for name, expr in box_exprs.items()
            }
            boxes = (
                self.donors.filter("leaf > 0")
                .groupBy(*SERIES_KEYS, "leaf")
                .agg(*aliased_exprs(box_exprs))
                .toArrow()
            )
            for key, rows in _group_by_series(boxes):
                trees[key][0].enclose(
                    rows["leaf"].to_numpy(),
                    *(lists_to_matrix(rows[name]) for name in box_exprs),
                )
        self._trees = sc.broadcast(trees) if trees else None

    def visits(self, queries: DataFrame, tolerance: DistanceTolerance) -> DataFrame:
        """Return one row per query and ``tile`` that may contain a donor within the query's distance ``limits``."""
        if (broadcast_trees := self._trees) is None:
            return queries.selectExpr("*", "0L AS tile")

        def route_queries(batches: Batches) -> Batches:
            for key, rows in (
                series
                for batch in batches
                for series in _group_by_series(pa.table(batch))
            ):
                if key not in broadcast_trees.value:
                    yield from _with_tile(rows, np.zeros(len(rows)))
                    continue
                points, limits = (
                    lists_to_matrix(rows[name]).T.copy() for name in ("point", "limits")
                )
                tree, leaf_to_tile = broadcast_trees.value[key]
                packed_pairs = [
                    row_idx << 32 | leaf_to_tile[leaves]
                    for row_idx, leaves in tree.leaves_near(
                        points, tolerance.reach(limits)
                    )
                ]
                if packed_pairs:
                    row_idx, tile_ids = np.divmod(
                        np.unique(np.concatenate(packed_pairs)), 1 << 32
                    )
                    for start in range(0, len(row_idx), len(rows)):
                        chunk = slice(start, start + len(rows))
                        yield from _with_tile(
                            rows.take(row_idx[chunk]), tile_ids[chunk]
                        )

        return queries.mapInArrow(
            route_queries, StructType([*queries.schema]).add("tile", "long")
        )
