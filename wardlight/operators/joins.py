"""Skew-resistant many-to-one joins against a lookup table with one row per join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    count,
    desc,
    expr,
    lit,
    map_entries,
    octet_length,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from wardlight.functions.sql import with_columns
from wardlight.limits import BLOCK_ROWS, BROADCAST_BYTES
from wardlight.runtime import get_shuffle_partitions

# Only the most frequent keys are salted. Any other key accounts for less than 0.01% of the rows.
_MAX_SALTED_KEYS = 10_000
_MAX_SALTS = 16_384


def null_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared ``keys`` using null-safe equality, keeping only the left side's key columns."""
    renamed = {key: f"_lookup_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {lookup_key}" for key, lookup_key in renamed.items()
    )
    return df.join(lookup.withColumnsRenamed(renamed), expr(condition), how).drop(
        *renamed.values()
    )


def _value_size_in_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size within a row: an 8-byte slot plus any variable-length data."""
    if isinstance(data_type, StringType | BinaryType):
        data_size = octet_length(value) + 8
    elif isinstance(data_type, ArrayType):
        data_size = aggregate(
            value,
            lit(16).cast("long"),
            lambda acc, x: acc + _value_size_in_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        data_size = _value_size_in_bytes(map_entries(value), ArrayType(entry_type))
    elif isinstance(data_type, StructType):
        data_size = sum(
            (
                _value_size_in_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(8),
        )
    else:
        return lit(8)
    return coalesce(data_size, lit(0)).cast("long") + 8


def size_in_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df``, including strings and nested values."""
    return df.agg(F.sum(_value_size_in_bytes(struct("*"), df.schema))).first()[0] or 0


def attach(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    tasks: int | None = None,
    *,
    spread_by: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Join ``df`` to ``lookup`` with an inner, left, semi or anti join.

    The lookup is scanned first to estimate its size, so it should be cheap to read twice. A small lookup is broadcast.
    Otherwise both sides are shuffled, and skewed keys are salted with a hash of the ``spread_by`` columns.
    If ``tasks`` is set, the shuffled join is a shuffle hash join with that many partitions, which avoids a sort.
    """
    spark = df.sparkSession
    if size_in_bytes(lookup) <= BROADCAST_BYTES.of(spark):
        return null_safe_join(df, broadcast(lookup), keys, how)

    rows_per_task = BLOCK_ROWS.of(spark)
    skewed_keys = (
        df.groupBy(*keys)
        .count()
        .filter(f"count > {rows_per_task}")
        .orderBy(desc("count"), *keys)
    )
    salts = skewed_keys.limit(_MAX_SALTED_KEYS).selectExpr(
        *keys, f"least(count DIV {rows_per_task}, {_MAX_SALTS}) AS _top"
    )
    # Both sides must use identical salts, so materialize the small set of skewed keys on the driver.
    salts = broadcast(spark.createDataFrame(salts.toArrow(), salts.schema))
    salted_df = null_safe_join(df, salts, keys, "left").withColumn(
        "_salt",
        expr(f"coalesce(pmod(xxhash64('salt', {', '.join(spread_by)}), _top + 1), 0)"),
    )
    replicated_lookup = null_safe_join(lookup, salts, keys, "left").withColumn(
        "_salt", expr("explode(sequence(0, coalesce(_top, 0)))")
    )
    if not tasks:
        return null_safe_join(
            salted_df.drop("_top"),
            replicated_lookup.drop("_top"),
            [*keys, "_salt"],
            how,
        ).drop("_salt")
    # A null-safe condition would trigger another shuffle. A struct join key matches nulls without it.
    join_key = {"_key": f"struct({', '.join(keys)}, _salt)"}
    left, right = (
        with_columns(side, join_key).drop("_top", "_salt").repartition(tasks, "_key")
        for side in (salted_df, replicated_lookup)
    )
    return left.join(right.drop(*keys).hint("shuffle_hash"), "_key", how).drop("_key")


def join_with_duplicates(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a narrow ``df`` that may contain many exact duplicates, which hash-based salting cannot spread out.

    Duplicates are collapsed to counts before the shuffle and expanded after it. Large counts are split across tasks.
    """
    rows_per_task = BLOCK_ROWS.of(df.sparkSession)
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    joined = row_counts.filter(f"_copies <= {rows_per_task}").join(lookup, key, how)
    skewed_rows = row_counts.filter(f"_copies > {rows_per_task}")
    if skewed_rows.count():
        chunk_offsets = {"_done": f"explode(sequence(0, _copies - 1, {rows_per_task}))"}
        chunks = with_columns(skewed_rows.join(lookup, key, how), chunk_offsets)
        repartitioned = chunks.repartition(
            get_shuffle_partitions(df.sparkSession), key, "_done"
        )
        chunk_counts = with_columns(
            repartitioned, {"_copies": f"least(_copies - _done, {rows_per_task})"}
        )
        joined = joined.unionByName(chunk_counts.drop("_done"))
    return joined.withColumn("_copies", expr("explode(sequence(1, _copies))")).drop(
        "_copies"
    )
