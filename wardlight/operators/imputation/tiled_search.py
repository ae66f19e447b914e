"""Distributed exact nearest-donor search for series too long for one task, without an all-pairs comparison.

Donors are processed in ``row_id`` order in geometrically growing batches (*waves*). Later waves are partitioned into
:mod:`~wardlight.operators.imputation.tiles` of bounded size. A query (a row with missing values) is routed only to
tiles whose bounding boxes could contain a donor strictly nearer than those from earlier waves. Its search radius
therefore shrinks as the waves grow, and a query with exact matches is no longer shuffled. A tile with many queries
is replicated across tasks, each of which indexes it for its own queries. A cell's donors are stored in one row,
which is excluded from later waves once it cannot be improved.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, expr

from wardlight.functions.arrow import Batches, group_row_indices, lists_to_matrix
from wardlight.functions.nearest import (
    CLOSED,
    NO_DONOR,
    DistanceTolerance,
    look_up_donors,
)
from wardlight.functions.sql import array, double, aliased_exprs, with_columns
from wardlight.limits import SEARCH_ROWS
from wardlight.operators.imputation.tiles import SERIES_KEYS, Tiles
from wardlight.operators.joins import attach, null_safe_join
from wardlight.operators.ordering import with_rank
from wardlight.operators.reshape import MEASURE_NO
from wardlight.runtime import (
    materialize_to_parquet,
    checkpoint_dataframe,
    ship_package,
    get_shuffle_partitions,
    spread,
)

CELL_SCHEMA = (
    f"row_id bigint, {MEASURE_NO} int, paciente bigint, "
    "donors array<struct<distance: double, donor_row_id: bigint, donor_value: double>>"
)

_WAVE_GROWTH = 4

# Donor rows and query rows per task, as multiples of the single-task series limit (SEARCH_ROWS).
_TILE_SIZE, _VISITORS = 20, 3

_TILE = (*SERIES_KEYS, "tile")
_SO_FAR = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


@dataclass(frozen=True)
class ColumnFamily:
    """Columns that are compared together, with the number of neighbours and whether to weight by inverse distance."""

    columns: Sequence[str]
    neighbours: int
    by_distance: bool


def build_cell_table(
    queries: pa.Table | pa.RecordBatch,
    measure_offset: int,
    nearest: tuple[np.ndarray, np.ndarray],
    donor_ids: np.ndarray,
    donor_values: np.ndarray,
    include_mask: np.ndarray | bool = False,
) -> pa.Table:
    """Convert one task's ``nearest`` donors for one family to rows of :data:`CELL_SCHEMA`.

    Cells without donors are omitted unless they are set in ``include_mask``.
    """
    distances, donor_idx = nearest
    has_donor = donor_idx != NO_DONOR
    rows, columns = cells = np.nonzero(has_donor[:, :, 0] | include_mask)
    counts = has_donor[cells].sum(axis=1)
    matched_idx = donor_idx[has_donor]
    donors = pa.StructArray.from_arrays(
        [
            distances[has_donor],
            donor_ids[matched_idx],
            donor_values[matched_idx, columns.repeat(counts)],
        ],
        ["distance", "donor_row_id", "donor_value"],
    )
    return pa.table(
        {
            "row_id": queries["row_id"].take(rows),
            MEASURE_NO: (measure_offset + columns).astype(np.int32),
            "paciente": queries["paciente"].take(rows),
            "donors": pa.ListArray.from_arrays(
                np.append(0, counts).cumsum(dtype=np.int32), donors
            ),
        }
    )


def family_offsets(families: Sequence[ColumnFamily]) -> list[int]:
    """Return the index of each family's first column in the concatenated column list."""
    return list(
        accumulate((len(family.columns) for family in families[:-1]), initial=0)
    )


def search_long_series(
    hours: DataFrame, families: Sequence[ColumnFamily], tolerance: DistanceTolerance
) -> DataFrame:
    """Return each missing cell's nearest donors as a :data:`CELL_SCHEMA` row, omitting cells without donors."""
    ship_package(hours.sparkSession)
    rows_per_tile = _TILE_SIZE * SEARCH_ROWS.of(hours.sparkSession)
    points = _build_points_with_waves(hours, families, rows_per_tile)
    k_expr = f"{array(family.neighbours for family in families for _ in family.columns)}[{MEASURE_NO}]"
    limit_exprs = {
        "to_beat": f"coalesce(get(donors, {k_expr} - 1).distance, double('inf'))"
    }
    top_k_exprs = {
        "donors": f"slice(sort_array(flatten(collect_list(donors))), 1, {k_expr})"
    }

    def search(wave: int, queries: DataFrame) -> DataFrame:
        donors = _deduplicate_points(points.filter(f"wave = {wave}"), families)
        # The first wave is not split into tiles, so it produces exactly one row per cell.
        return _search_wave(
            queries,
            Tiles(donors, rows_per_tile if wave else None, _max_family_width(families)),
            families,
            tolerance,
        )

    resolved_dfs = []
    cells = search(0, _select_incomplete_points(points, families))
    for wave in range(1, points.selectExpr("coalesce(max(wave), 0) + 1").first()[0]):
        cells = materialize_to_parquet(with_columns(cells, limit_exprs))
        is_unresolved = col("to_beat") > tolerance.offset
        resolved_dfs.append(cells.filter(~is_unresolved).drop(*limit_exprs))
        new_matches = search(
            wave,
            _select_unresolved_points(points, cells.filter(is_unresolved), families),
        )
        candidates = (
            cells.filter(is_unresolved).drop(*limit_exprs).unionByName(new_matches)
        )
        cells = candidates.groupBy("row_id", MEASURE_NO, "paciente").agg(
            *aliased_exprs(top_k_exprs)
        )
    return reduce(DataFrame.unionByName, resolved_dfs, cells).filter("size(donors) > 0")


def _max_family_width(families: Sequence[ColumnFamily]) -> int:
    return max(len(family.columns) for family in families)


def _build_points_with_waves(
    hours: DataFrame, families: Sequence[ColumnFamily], first_wave_size: int
) -> DataFrame:
    """Return the ``point`` and ``wave`` for each hour and family with at least one observed value."""
    point_exprs = (
        f"struct({i} AS family, {array(family.columns)} AS point)"
        for i, family in enumerate(families)
    )
    valid_points = hours.selectExpr(
        "paciente", "row_id", f"inline({array(point_exprs)})"
    ).filter("array_max(point) IS NOT NULL")
    wave_expr = f"int(ceil(log({_WAVE_GROWTH}, ceil(nth / {first_wave_size}))))"
    return checkpoint_dataframe(
        with_columns(
            with_rank(valid_points, SERIES_KEYS, ["row_id"], "nth"), {"wave": wave_expr}
        ).drop("nth")
    )


def _deduplicate_points(
    points: DataFrame, families: Sequence[ColumnFamily]
) -> DataFrame:
    """Keep the first k duplicates of each point. Later ones always lose ties and cannot be split across tiles."""
    dedup_keys = ", ".join(
        [
            *SERIES_KEYS,
            *(f"get(point, {j})" for j in range(_max_family_width(families))),
        ]
    )
    ranked = with_columns(
        points,
        {"nth": f"count(*) OVER (PARTITION BY {dedup_keys} ORDER BY row_id {_SO_FAR})"},
    )
    max_neighbours = max(family.neighbours for family in families)
    return checkpoint_dataframe(
        ranked.filter(f"nth <= {max_neighbours}").select(
            *SERIES_KEYS, "row_id", "point"
        )
    )


def _with_distance_limits(points: DataFrame, limits: Iterable[str]) -> DataFrame:
    return points.selectExpr(
        *SERIES_KEYS,
        "row_id",
        "point",
        f"slice({array(limits)}, 1, size(point)) AS limits",
    )


def _select_incomplete_points(
    points: DataFrame, families: Sequence[ColumnFamily]
) -> DataFrame:
    """Select points with missing values, with unbounded distance ``limits`` for the missing columns."""
    limits = (
        f"if(get(point, {j}) IS NULL, double('inf'), {double(CLOSED)})"
        for j in range(_max_family_width(families))
    )
    return _with_distance_limits(
        points.filter("exists(point, value -> value IS NULL)"), limits
    )


def _select_unresolved_points(
    points: DataFrame, cells: DataFrame, families: Sequence[ColumnFamily]
) -> DataFrame:
    """Select the points of the unresolved ``cells``, with their current k-th nearest distances as ``limits``."""
    family_idx = f"{array(i for i, family in enumerate(families) for _ in family.columns)}[{MEASURE_NO}]"
    col_idx = f"{array(j for family in families for j in range(len(family.columns)))}[{MEASURE_NO}]"
    limits = {
        f"limit_{j}": f"max(if({col_idx} = {j}, to_beat, {double(CLOSED)}))"
        for j in range(_max_family_width(families))
    }
    limits_df = cells.groupBy("row_id", expr(f"{family_idx} AS family")).agg(
        *aliased_exprs(limits)
    )
    return checkpoint_dataframe(
        spread(
            _with_distance_limits(points.join(limits_df, ["row_id", "family"]), limits),
            "row_id",
        )
    )


def _pack_donors(donors: DataFrame) -> DataFrame:
    """Serialise each tile's donors into one row per batch, which is much faster to replicate, shuffle and sort."""
    keys_df = donors.select(*_TILE, "row_id")
    keys = keys_df.columns
    schema = keys_df.selectExpr("*", "X'' AS donor_ids", "X'' AS donor_points").schema

    def pack_batches(batches: Batches) -> Batches:
        for table in map(pa.table, batches):
            for group in map(table.take, group_row_indices(table, _TILE)):
                ids = group["row_id"].to_numpy().astype(np.int64)
                points = lists_to_matrix(group["point"]).astype(float)
                packed_row = (
                    group.select(keys)
                    .slice(0, 1)
                    .append_column("donor_ids", pa.array([ids.tobytes()]))
                )
                yield from packed_row.append_column(
                    "donor_points", pa.array([points.tobytes()])
                ).to_batches()

    return donors.select(*keys, "point").mapInArrow(pack_batches, schema)


def _unpack_donors(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise ``packed`` into donor IDs and points, sorted by ascending ID."""
    ids = np.frombuffer(b"".join(packed["donor_ids"].to_pylist()), np.int64)
    points = np.frombuffer(b"".join(packed["donor_points"].to_pylist())).reshape(
        len(ids), -1
    )
    order = ids.argsort()
    return ids[order], points.take(order, axis=0)


def _search_wave(
    queries: DataFrame,
    tiles: Tiles,
    families: Sequence[ColumnFamily],
    tolerance: DistanceTolerance,
) -> DataFrame:
    """Cogroup queries with tiles, and return each cell that has no distance limit or has donors within it."""
    spark = queries.sparkSession
    null_pattern = f"xxhash64({', '.join(f'get(point, {j}) IS NULL' for j in range(_max_family_width(families)))})"
    routed = with_columns(tiles.visits(queries, tolerance), {"kind": null_pattern})
    queries_per_task = _VISITORS * SEARCH_ROWS.of(spark)
    # A series whose donors were exhausted in an earlier wave has no tile in this one, so skip shuffling its queries.
    pattern_counts = null_safe_join(
        routed.groupBy(*_TILE, "kind").count(),
        tiles.donors.select(*_TILE).distinct(),
        _TILE,
        "left_semi",
    )
    # Queries with the same null pattern share an index, so keep them together when assigning tile replicas.
    offset_expr = (
        f"sum(count) OVER (PARTITION BY {', '.join(_TILE)} ORDER BY kind) - count"
    )
    pattern_offsets = checkpoint_dataframe(
        with_columns(pattern_counts, {"ahead": offset_expr})
    )
    replica_counts = pattern_offsets.groupBy(*_TILE).agg(
        *aliased_exprs({"copies": f"ceil(sum(count) / {queries_per_task})"})
    )
    salted_queries = attach(
        routed, pattern_offsets, [*_TILE, "kind"], "inner"
    ).selectExpr(
        *_TILE,
        f"(ahead + pmod(xxhash64('copy', row_id), count)) DIV {queries_per_task} AS copy",
        "row_id",
        "point",
        "limits",
    )
    replicated_donors = attach(
        _pack_donors(tiles.donors), replica_counts, _TILE, "inner"
    ).selectExpr(
        *(f"{key} AS host_{key}" for key in _TILE),
        "explode(sequence(0L, copies - 1)) AS host_copy",
        "donor_ids",
        "donor_points",
    )

    def search_tile(query_table: pa.Table, donor_table: pa.Table) -> pa.Table:
        if query_table.num_rows == 0:
            return pa.table({})
        family_idx = query_table["family"][0].as_py()
        ids, values = _unpack_donors(donor_table)
        points = lists_to_matrix(query_table["point"])
        limits = lists_to_matrix(query_table["limits"])
        nearest = look_up_donors(
            points, limits, values, families[family_idx].neighbours, tolerance
        )
        return build_cell_table(
            query_table,
            family_offsets(families)[family_idx],
            nearest,
            ids,
            values,
            np.isinf(limits),
        )

    # Searches are few and long-running, so over-partition to reduce the chance of two hashing to the same task.
    num_searches = replica_counts.selectExpr("coalesce(sum(copies), 1)").first()[0]
    num_partitions = max(
        num_searches, 4 * min(num_searches, get_shuffle_partitions(spark))
    )

    def group_by_replica(df: DataFrame) -> GroupedData:
        keys = df.columns[: len(_TILE) + 1]
        return df.repartition(num_partitions, *keys).groupBy(*keys)

    return (
        group_by_replica(salted_queries)
        .cogroup(group_by_replica(replicated_donors))
        .applyInArrow(search_tile, CELL_SCHEMA)
    )
