"""Group WARC records into transactions, with one nested row per capture."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wardlight.functions.arrow import Batches
from wardlight.llm.frames import Workspace, join_lookup
from wardlight.llm.warc import RECORD_SCHEMA
from wardlight.operators.joins import attach

_MAIN_TYPES = ("response", "revisit", "resource")
_KEYS = {"capture_id": pa.string(), "part": pa.int64()}
_MEMBER = pa.struct(RECORD_SCHEMA)
_CAPTURE = pa.schema(
    _KEYS
    | {
        "response": _MEMBER,
        "requests": pa.list_(_MEMBER),
        "metadata": pa.list_(_MEMBER),
    }
)


def assemble_captures(records: DataFrame, most_records: int = 10_000) -> DataFrame:
    """Group ``read_warc`` records into captures by their ``WARC-Concurrent-To`` references, across all files.

    Returns ``capture_id``, ``part``, ``response`` (the response, revisit or resource record, whose ID is the capture
    ID), and the ``requests`` and ``metadata`` arrays in file order. References are followed transitively and in both
    directions, since crawlers differ in which record points to which. A record connected to several responses is
    assigned to the nearest, with ties broken by smallest ID. Other record types are dropped.

    A record with no connected response becomes its own capture with a null ``response``. A missing record ID is derived
    from the file and position. Records are deduplicated by ID, for example when a file is read twice. A capture with
    more than ``most_records`` records is split into rows numbered by ``part``, with the response in part 0. Columns
    outside the ``read_warc`` schema are ignored.
    """
    with Workspace(records.sparkSession, "captures") as workspace:
        record_id = coalesce("record_id", concat_ws("#", "file", "position"))
        filtered = records.select(*RECORD_SCHEMA.names).where(
            col("type").isin(*_MAIN_TYPES, "request", "metadata")
        )
        records = workspace.table(filtered.withColumn("record_id", record_id))
        mapping = _resolve_capture_ids(records, workspace)
        num_parts = ceil(count("*") / most_records).alias("parts")
        oversized = workspace.table(
            mapping.groupBy("capture_id").agg(num_parts).where("parts > 1")
        )

        row_num = row_number().over(
            Window.partitionBy("record_id").orderBy("file", "position")
        )
        deduped = records.withColumn("reading", row_num).where("reading = 1")
        keyed = attach(
            deduped.join(mapping, "record_id", "left"),
            oversized,
            ["capture_id"],
            spread_by=["record_id"],
        )
        keyed = keyed.select(
            coalesce("capture_id", "record_id").alias("capture_id"),
            coalesce(pmod(xxhash64("record_id"), "parts"), lit(0)).alias("part"),
            struct(*RECORD_SCHEMA.names).alias("record"),
        )
        partitioned = keyed.repartition(*_KEYS).sortWithinPartitions(
            *_KEYS, "record.file", "record.position"
        )
        return workspace.result(
            partitioned.mapInArrow(_nest_records, from_arrow_schema(_CAPTURE))
        )


def _nest_records(batches: Batches) -> Batches:
    """Nest sorted records into captures. Each batch's last capture is buffered, as it may continue in the next."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        key_changed = pc.or_(
            *(pc.not_equal(rows[key][1:], rows[key][:-1]) for key in _KEYS)
        )
        bounds = np.append(0, np.flatnonzero(key_changed) + 1)
        yield _build_capture_batch(bounds, rows)
        pending = [rows[bounds[-1] :]]
    yield from (
        _build_capture_batch(np.array([0, len(rows)]), rows) for rows in pending
    )


def _build_capture_batch(bounds: np.ndarray, rows: pa.RecordBatch) -> pa.RecordBatch:
    def collect_records(*types: str) -> pa.ListArray:
        indices = np.flatnonzero(
            pc.is_in(rows["record"].field("type"), pa.array(types))
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(indices, bounds), rows["record"].take(indices)
        )

    main_records = collect_records(*_MAIN_TYPES)
    offsets = main_records.offsets.to_numpy()
    response = main_records.values.take(
        pa.array(offsets[:-1], mask=np.diff(offsets) == 0)
    )
    keys = (rows[key].take(bounds[:-1]) for key in _KEYS)
    return pa.record_batch(
        [*keys, response, collect_records("request"), collect_records("metadata")],
        _CAPTURE.names,
    )


def _resolve_capture_ids(records: DataFrame, workspace: Workspace) -> DataFrame:
    """Map ``record_id`` to ``capture_id`` for request and metadata records connected to a response.

    Uses breadth-first search. Many records may reference the same ID, so joins are salted by each edge's other endpoint
    to avoid skew.
    """

    def drop_visited(edges: DataFrame, visited: DataFrame) -> DataFrame:
        return workspace.table(
            attach(
                edges,
                visited.select("record_id"),
                ["record_id"],
                "anti",
                spread_by=["neighbour"],
            )
        )

    references = records.select("record_id", explode("concurrent_to").alias("other"))
    pending_edges = references.selectExpr(
        "stack(2, record_id, other, other, record_id) AS (record_id, neighbour)"
    )
    frontier = records.where(col("type").isin(*_MAIN_TYPES)).selectExpr(
        "record_id", "record_id AS capture_id"
    )
    mapping = frontier.limit(0)
    while (pending_edges := drop_visited(pending_edges, frontier)).count():
        neighbours = frontier.withColumnRenamed("record_id", "neighbour")
        candidates = attach(
            pending_edges, neighbours, ["neighbour"], "inner", spread_by=["record_id"]
        )
        frontier = workspace.table(
            candidates.groupBy("record_id").agg(F.min("capture_id").alias("capture_id"))
        )
        if not frontier.count():
            break
        mapping = mapping.union(frontier)
    return mapping


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add an ``original`` column with the capture that holds each revisit's payload.

    The column is null for non-revisits, and when the original capture is in an archive that was not read.
    """
    ref_id = col("response.refers_to")
    with Workspace(captures.sparkSession, "revisits") as workspace:
        original_ids = captures.select(ref_id.alias("capture_id")).dropna().distinct()
        originals = workspace.result(
            captures.where("part = 0").join(original_ids, "capture_id", "semi")
        )
    return join_lookup(
        captures.drop("original"),
        originals,
        {"capture_id": ref_id},
        "original",
        col("capture_id"),
    )
