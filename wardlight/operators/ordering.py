"""Window functions that stay parallel on skewed groups.

A standard window sorts each group in a single task. Here an oversized group is first split into *blocks* of
consecutive rows. The window runs within each block, and cross-block state (a running total, the last
non-null value) comes from a summary table with one row per block. Results are identical to a standard
window, as is the plan when no group is oversized. Task count grows with the table, so task size does not.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    expr,
    from_json,
    get,
    lit,
    struct,
    when,
)

from wardlight.functions.sql import array, aliased_exprs, with_columns
from wardlight.limits import BLOCK_ROWS
from wardlight.operators.joins import attach, null_safe_join
from wardlight.runtime import checkpoint_dataframe, estimate_num_partitions

POSITION = "_position"

_BLOCK = "_block"
_TASK = "_window_task"
_SAMPLES_PER_BLOCK = 32
_LOCAL_OR_CARRIED = "if({own} IS NULL, {received}, {own})"
_CARRIED_OR_LOCAL = "if({received} IS NULL, {own}, {received})"

# Splitting adds stages, so it is only worthwhile when some group spans at least this many blocks.
_MIN_BLOCKS = 4

# Approximate cap on the block count. Beyond it blocks get larger, which bounds collect and broadcast sizes.
_MAX_BLOCKS = 32_768


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into SQL templates for block-wise evaluation.

    ``within`` evaluates it inside a block and ``summary`` aggregates a block to one value. ``across`` derives
    each block's carried value from the summaries, and ``combine`` merges that with the block's local result.
    """

    value: str
    within: str
    summary: str
    across: str
    combine: str


def running_sum(value: str) -> Scan:
    """Build a scan for the cumulative sum of ``value`` through the current row. ``value`` must not be null."""
    return Scan(
        value,
        "sum({value}) {up_to_here}",
        "sum({value})",
        "sum({summary}) {before}",
        "{own} + coalesce({received}, 0)",
    )


def running_max(value: str) -> Scan:
    """Build a scan for the cumulative maximum of ``value`` through the current row."""
    return Scan(
        value,
        "max({value}) {up_to_here}",
        "max({value})",
        "max({summary}) {before}",
        "greatest({own}, {received})",
    )


def group_sum(value: str) -> Scan:
    """Build a scan for the sum of ``value`` over the whole group."""
    return Scan(
        value,
        "sum({value}) {whole}",
        "sum({value})",
        "sum({summary}) {whole}",
        _CARRIED_OR_LOCAL,
    )


def group_mean(value: str) -> Scan:
    """Build a scan for the mean of ``value`` over the whole group."""
    return Scan(
        value,
        "avg({value}) {whole}",
        "struct(sum({value}) AS total, count({value}) AS n)",
        "try_divide(sum({summary}.total) {whole}, sum({summary}.n) {whole})",
        _CARRIED_OR_LOCAL,
    )


def last_known(value: str) -> Scan:
    """Build a scan for the last non-null ``value`` at or before the current row."""
    return Scan(
        value,
        "last({value}, true) {up_to_here}",
        "max_by({value}, if(({value}) IS NULL, NULL, {rank}))",
        "last({summary}, true) {before}",
        _LOCAL_OR_CARRIED,
    )


def next_known(value: str) -> Scan:
    """Build a scan for the first non-null ``value`` at or after the current row."""
    return Scan(
        value,
        "last({value}, true) {back_to_here}",
        "min_by({value}, if(({value}) IS NULL, NULL, {rank}))",
        "last({summary}, true) {after}",
        _LOCAL_OR_CARRIED,
    )


def previous_row(column: str) -> Scan:
    """Build a scan for the value of ``column`` in the previous row (``lag``)."""
    boundary_expr = "if(_starts_block, {received}, {own})"
    return Scan(
        column,
        "lag({value}) {ordered}",
        "({last_row}).{value}",
        "lag({summary}) {ordered}",
        boundary_expr,
    )


def next_row(column: str) -> Scan:
    """Build a scan for the value of ``column`` in the next row (``lead``)."""
    boundary_expr = "if(_ends_block, {received}, {own})"
    return Scan(
        column,
        "lead({value}) {ordered}",
        "({first_row}).{value}",
        "lead({summary}) {ordered}",
        boundary_expr,
    )


def scan(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    scans: Mapping[str, Scan],
    *,
    numbered: bool = False,
) -> DataFrame:
    """Add one column per entry of ``scans``, partitioned by ``group_by`` and sorted ascending by ``order_by``.

    ``order_by`` must be unique within a group. If ``numbered``, a 1-based row number within the group
    is first added as :data:`POSITION`, which the scans may reference.
    """
    num_rows, boundaries = _find_block_boundaries(df, group_by, order_by)
    if boundaries:
        df = _with_block_ids(df, group_by, order_by, boundaries)
    partitioned_df = _dealt(df, group_by, num_rows * (len(df.columns) + len(scans)))
    sort_key = f"struct({', '.join(order_by)})"
    if numbered:
        df = partitioned_df = _with_positions(df, partitioned_df, group_by, order_by)
        sort_key = POSITION
    if scans:
        df = _apply_scans(df, partitioned_df, group_by, order_by, sort_key, scans)
    return df.drop(_BLOCK, _TASK)


def with_rank(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add the 1-based row number within each group as a bigint column ``name``."""
    return scan(df, group_by, order_by, {}, numbered=True).withColumnRenamed(
        POSITION, name
    )


def with_row_ids(df: DataFrame, group_by: Sequence[str], position: str) -> DataFrame:
    """Add a ``row_id`` ordered by the ``group_by`` columns, such as a source file, and then by ``position``.

    Only one row per group is sorted. IDs start at 0 and have gaps only where the positions do.
    """
    range_aggs = {
        "_last": f"max({position})",
        "_ids": f"1L + max({position}) - min({position})",
    }
    end_offsets = scan(
        checkpoint_dataframe(df.groupBy(*group_by).agg(*aliased_exprs(range_aggs))),
        [],
        group_by,
        {"_end": running_sum("_ids")},
    )
    with_offsets = attach(
        df,
        checkpoint_dataframe(
            end_offsets.selectExpr(*group_by, "_end - 1 - _last AS _offset")
        ),
        group_by,
        spread_by=[position],
    )
    return with_columns(with_offsets, {"row_id": f"{position} + _offset"}).drop(
        "_offset"
    )


def _window_clauses(group_by: Sequence[str], order_by: Sequence[str]) -> dict[str, str]:
    """Build the ``OVER`` clauses referenced by scan templates.

    Look-ahead windows reverse the sort order, because a frame that ends at the last row takes quadratic time.
    """
    partition = f"PARTITION BY {', '.join(group_by)}" if group_by else ""
    forward = f"{partition} ORDER BY {', '.join(order_by)}"
    backward = (
        f"{partition} ORDER BY {', '.join(f'{column} DESC' for column in order_by)}"
    )
    return {
        "ordered": f"OVER ({forward})",
        "up_to_here": f"OVER ({forward} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)",
        "before": f"OVER ({forward} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        "whole": f"OVER ({forward} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
        "back_to_here": f"OVER ({backward} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)",
        "after": f"OVER ({backward} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
    }


def _dealt(df: DataFrame, group_by: Sequence[str], num_cells: int) -> DataFrame:
    """Repartition ``df`` for a window over ``num_cells`` values, unless Spark's own partitioning is sufficient.

    Blocks are assigned to tasks round-robin. With hashing, the largest task would grow with the block count.
    """
    num_partitions = estimate_num_partitions(df.sparkSession, num_cells)
    if num_partitions and _BLOCK in df.columns:
        partition_id = f"int(pmod(pmod({_group_hash(group_by)}, {num_partitions}) + coalesce({_BLOCK}, 0), {num_partitions}))"
        return with_columns(df, {_TASK: partition_id}).repartitionById(
            num_partitions, _TASK
        )
    return (
        df.repartition(num_partitions, *group_by) if num_partitions and group_by else df
    )


def _block_window_clauses(
    partitioned_df: DataFrame, block_keys: Sequence[str], order_by: Sequence[str]
) -> dict[str, str]:
    """Build the per-block window clauses. Also partitioning by the task column lets Spark skip another shuffle."""
    return _window_clauses(
        [*block_keys, _TASK] if _TASK in partitioned_df.columns else block_keys,
        order_by,
    )


def _with_positions(
    df: DataFrame,
    partitioned_df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add row numbers. Block offsets are precomputed from the key columns to keep downstream plans small."""
    if _BLOCK not in df.columns:
        return with_columns(
            partitioned_df,
            {POSITION: f"count(*) {_window_clauses(group_by, order_by)['up_to_here']}"},
        )
    block_keys = [*group_by, _BLOCK]
    block_sizes = df.filter(f"{_BLOCK} IS NOT NULL").groupBy(*block_keys).count()
    offsets = checkpoint_dataframe(
        block_sizes.selectExpr(
            *block_keys,
            f"sum(count) {_window_clauses(group_by, [_BLOCK])['before']} AS _earlier",
        )
    )
    with_offsets = null_safe_join(
        partitioned_df, broadcast(offsets), block_keys, "left"
    )
    position = f"coalesce(_earlier, 0) + count(*) {_block_window_clauses(partitioned_df, block_keys, order_by)['up_to_here']}"
    return with_columns(with_offsets, {POSITION: position}).drop("_earlier")


def _apply_scans(
    df: DataFrame,
    partitioned_df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    sort_key: str,
    scans: Mapping[str, Scan],
) -> DataFrame:
    """Evaluate ``scans`` and combine results across any blocks. ``sort_key`` is the ordering as a single expression.

    Windows run on ``partitioned_df``. Block summaries come from the same rows in ``df``, which need not be shuffled.
    """
    has_blocks = _BLOCK in df.columns
    block_keys = [*group_by, _BLOCK] if has_blocks else group_by
    local_windows = _block_window_clauses(partitioned_df, block_keys, order_by)
    cross_block_windows = _window_clauses(group_by, [_BLOCK])
    local_exprs = {
        name: s.within.format(value=s.value, **local_windows)
        for name, s in scans.items()
    }
    if not has_blocks:
        return with_columns(partitioned_df, local_exprs)

    # Scans that need a block's first or last row share one aggregate expression, so Spark computes it once.
    row_struct = f"struct({', '.join(sorted({s.value for s in scans.values() if s.value in df.columns}))})"
    template_args = {
        "rank": sort_key,
        "first_row": f"min_by({row_struct}, {sort_key})",
        "last_row": f"max_by({row_struct}, {sort_key})",
    }
    summary_aggs = {
        name: s.summary.format(value=s.value, **template_args)
        for name, s in scans.items()
    }
    carried_exprs = {
        f"{name}_received": s.across.format(summary=name, **cross_block_windows)
        for name, s in scans.items()
    }
    per_block = (
        df.filter(f"{_BLOCK} IS NOT NULL")
        .groupBy(*block_keys)
        .agg(*aliased_exprs(summary_aggs))
    )

    boundary_flags = {
        "_starts_block": f"lag(1) {local_windows['ordered']} IS NULL",
        "_ends_block": f"lead(1) {local_windows['ordered']} IS NULL",
    }
    local_results = with_columns(partitioned_df, local_exprs | boundary_flags)
    joined = null_safe_join(
        local_results,
        broadcast(per_block.select(*block_keys, *aliased_exprs(carried_exprs))),
        block_keys,
        "left",
    )
    combined_exprs = {
        name: s.combine.format(own=name, received=f"{name}_received")
        for name, s in scans.items()
    }
    return with_columns(joined, combined_exprs).drop(*carried_exprs, *boundary_flags)


def _group_hash(group_by: Sequence[str]) -> str:
    return f"xxhash64({', '.join(['0', *group_by])})"


def _find_block_boundaries(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> tuple[int, list[tuple[int, str]]]:
    """Return the estimated row count and the sorted block start boundaries as (group hash, JSON key) pairs.

    Keys are sampled by hash, so boundaries are independent of the input partitioning, and only the key columns
    are scanned. Every 32nd sampled key in a group is a boundary, so small groups are never split.
    """
    key_sql = ", ".join([*group_by, *order_by])
    block_rows = BLOCK_ROWS.of(df.sparkSession)
    samples_per_block = min(_SAMPLES_PER_BLOCK, block_rows)

    def sample_keys(modulus: int) -> DataFrame:
        return df.filter(f"pmod(xxhash64('cut', {key_sql}), {modulus}) = 0").select(
            *group_by, *order_by
        )

    modulus = block_rows // samples_per_block
    sample_counts = sample_keys(modulus).groupBy(*group_by).count()
    size_aggs = (
        f"coalesce(sum(count), 0) * {modulus}",
        f"sum(count DIV {samples_per_block})",
        f"max(count DIV {samples_per_block})",
    )
    num_rows, num_blocks, max_group_blocks = sample_counts.selectExpr(
        *size_aggs
    ).first()
    if not num_blocks or max_group_blocks < _MIN_BLOCKS:
        return num_rows, []
    ranked = sample_keys(modulus * math.ceil(num_blocks / _MAX_BLOCKS)).selectExpr(
        "*", f"row_number() {_window_clauses(group_by, order_by)['ordered']} AS _nth"
    )
    boundaries = (
        ranked.filter(f"_nth % {samples_per_block} = 0")
        .repartition(1)
        .sortWithinPartitions(*group_by, *order_by)
    )
    return num_rows, [
        tuple(row)
        for row in boundaries.selectExpr(
            _group_hash(group_by), f"to_json(struct({key_sql}))"
        ).collect()
    ]


def _with_block_ids(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    boundaries: list[tuple[int, str]],
) -> DataFrame:
    """Assign block IDs by binary search over ``boundaries``. Groups that are not split get null."""
    key = struct(*group_by, *order_by)
    key_type = df.select(key).schema[0].dataType.simpleString()
    boundary_keys = from_json(
        lit(f"[{','.join(key_json for _, key_json in boundaries)}]"),
        f"array<{key_type}>",
    )
    steps = expr(
        array(1 << bit for bit in reversed(range(len(boundaries).bit_length())))
    )

    def advance_search(index: Column, step: Column) -> Column:
        return when(
            get(boundary_keys, index + step - 1) <= key, index + step
        ).otherwise(index)

    block_id = aggregate(steps, lit(0), advance_search)
    hashes = ", ".join(sorted({f"{group_hash}L" for group_hash, _ in boundaries}))
    return df.withColumn(
        _BLOCK, when(expr(f"{_group_hash(group_by)} IN ({hashes})"), block_id)
    )
