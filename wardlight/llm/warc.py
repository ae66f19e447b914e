"""Read and write WARC 1.1 web archives (ISO 28500) on any file system supported by Spark."""

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wardlight.functions.arrow import Batches
from wardlight.limits import BLOCK_ROWS
from wardlight.llm.frames import Workspace
from wardlight.llm.raw_files import (
    GZIP_WBITS,
    decompress_gzip_members,
    read_raw_chunks,
    split_after,
    truncate_chunks,
)
from wardlight.llm.words import slices_by_size
from wardlight.operators.joins import attach
from wardlight.runtime import run_concurrently, ship_package, get_shuffle_partitions
from wardlight.sources import files

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "position": pa.int64(),
        "record_id": pa.string(),
        "type": pa.string(),
        "date": pa.string(),
        "target_uri": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "declared_digest": pa.string(),
        "http_head": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

# The ``type`` of a placeholder row for a corrupt section of a file.
DAMAGED = "damaged"
_DAMAGED_HEADERS = {"warc-type": DAMAGED, "content-type": "application/warc-fields"}

_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d+\r\n")
_UNKNOWN_URI = "about:blank"
_URI_CHARACTERS = "%:/?#[]@!$&'()*+,;="
_URI_PARTS = re.compile(r"(?:[^:/?#]+://(?:[^/?#]*@)?([^/?#]*))?/?([^#]*)")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_BATCH_BYTES = 4 << 20
_MAX_CONCURRENT_RENAMES = 32


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, the conventional WARC encoding."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_warc(
    pages_df: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    least_revisit_bytes: int = 0,
    level: int = 3,
) -> None:
    """Write pages (``page_id``, ``url``, ``html``) to the new directory ``path``, one ``.warc.gz`` file per task.

    Each row produces a request, a response and a metadata record containing its ``page-id``, linked by
    ``WARC-Concurrent-To``. Each record is a separate gzip member compressed at ``level``. Payloads of at least
    ``least_revisit_bytes`` are deduplicated: the row with the smallest ``page_id`` is written as the response, and
    the others as revisit records that refer to it.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``; other URLs are percent-encoded. A null
    ``page_id`` sorts last. Ties go to the smallest URL, and among identical rows exactly one is the response.
    Other columns are ignored. An empty DataFrame produces a directory with no records.
    """
    spark = pages_df.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def encode_batches(batches: Batches) -> Batches:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in slices_by_size(batch["payload"])
        ):
            yield pa.record_batch(
                {
                    "members": [
                        _compress_records(_build_capture_records(row, date), level)
                        for row in rows.to_pylist()
                    ]
                }
            )

    with Workspace(spark, "archive") as workspace:
        captures_df = _with_record_ids(
            pages_df, least_revisit_bytes, workspace
        ).mapInArrow(encode_batches, "members binary")
        # The text writer copies bytes unchanged, and its line separator restores the byte ``_compress_records`` drops.
        captures_df.select(col("members").cast("string")).write.text(
            path, compression="none", lineSep="\0"
        )
    part_files = files.glob_paths(spark, path, "part-*.txt")
    renames = [
        partial(files.rename, spark, part, part.removesuffix(".txt") + ".warc.gz")
        for part in part_files
    ]
    run_concurrently(spark, renames, _MAX_CONCURRENT_RENAMES)


def _with_record_ids(
    pages_df: DataFrame, least_revisit_bytes: int, workspace: Workspace
) -> DataFrame:
    """Add a unique ``capture`` ID to each row and, for revisits, the ID and URL of the original capture."""
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    rank = struct(isnull("page_id").alias("unnamed"), "page_id", "url")
    df = pages_df.select(
        col("page_id").cast("long"), col("url").cast("string"), payload
    )
    df = df.withColumns({"content": unhex(sha2("payload", 256)), "rank": rank})
    counts_df = (
        df.where(octet_length("payload") >= least_revisit_bytes)
        .groupBy("content", "rank")
        .count()
    )
    groups_df = counts_df.groupBy("content").agg(
        F.min(struct("rank", "count")).alias("first"), F.sum("count").alias("n")
    )
    originals_df = workspace.table(
        groups_df.where("n > 1").selectExpr(
            "content", "first.rank AS original", "first.count AS ties"
        )
    )

    flagged_df = attach(
        df.withColumn("part", spark_partition_id()),
        originals_df,
        ["content"],
        spread_by=["part"],
    )
    flagged_df = flagged_df.drop("part").withColumn(
        "is_original", expr("rank <=> original")
    )
    if originals_df.where("ties > 1").count():
        is_tied = expr("is_original AND ties > 1")
        flagged_df = flagged_df.where(~is_tied).unionByName(
            _number_duplicate_captures(flagged_df.where(is_tied))
        )

    def build_capture_id(rank_column: str, *extra_columns: Column) -> Column:
        return md5(
            to_json(struct("content", col(rank_column).alias("rank"), *extra_columns))
        )

    is_revisit = expr("original IS NOT NULL AND NOT is_original")
    return flagged_df.select(
        "page_id",
        "url",
        "payload",
        build_capture_id(
            "rank", when(~col("is_original"), monotonically_increasing_id())
        ).alias("capture"),
        when(is_revisit, build_capture_id("original")).alias("original"),
        when(is_revisit, col("original.url")).alias("original_url"),
    )


def _number_duplicate_captures(tied_df: DataFrame) -> DataFrame:
    """Flag exactly one row in each group of identical rows as the original.

    The rows have no tiebreaker, so they are deduplicated and re-expanded with sequence numbers across many tasks.
    """
    spark = tied_df.sparkSession
    block_rows = BLOCK_ROWS.of(tied_df.sparkSession)
    blocks_df = tied_df.distinct().withColumn(
        "done", expr(f"explode(sequence(0, ties - 1, {block_rows}))")
    )
    row_numbers = expr(f"explode(sequence(done, least(done + {block_rows}, ties) - 1))")
    numbered_df = blocks_df.repartition(
        get_shuffle_partitions(spark), "content", "done"
    ).withColumn("number", row_numbers)
    return numbered_df.withColumn("is_original", col("number") == 0).drop(
        "done", "number"
    )


def _record_id(capture_id: str, role: int = 0) -> str:
    """Build a version 8 UUID from a capture ID, encoding the record's role in the variant digit."""
    return f"<urn:uuid:{capture_id[:8]}-{capture_id[8:12]}-8{capture_id[13:16]}-{8 + role:x}{capture_id[17:20]}-{capture_id[20:]}>"


def _encode_uri(url: str | None) -> str:
    return quote(url or _UNKNOWN_URI, _URI_CHARACTERS)


def _build_capture_records(page: dict, date: str) -> list[bytes]:
    """Build the request, response (or revisit) and metadata records for one page."""
    uri = _encode_uri(page["url"])
    payload = page["payload"]
    response_id = _record_id(page["capture"])

    def build_record(
        record_type: str, role: int, content_type: str, headers: str, block: bytes
    ) -> bytes:
        header_text = (
            f"WARC/1.1\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: {_record_id(page['capture'], role)}\r\n"
            f"WARC-Date: {date}\r\nWARC-Target-URI: {uri}\r\n{headers}\r\n"
            f"Content-Type: {content_type}\r\nContent-Length: {len(block)}"
        )
        return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])

    host, target = _URI_PARTS.match(uri).groups("")
    request = f"GET /{target} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    response = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    record_type, headers = (
        "response",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
    )
    if page["original"]:
        record_type, payload = "revisit", b""
        headers += (
            f"\r\nWARC-Profile: {_REVISIT_PROFILE}\r\nWARC-Refers-To: {_record_id(page['original'])}"
            f"\r\nWARC-Refers-To-Target-URI: {_encode_uri(page['original_url'])}\r\nWARC-Refers-To-Date: {date}"
        )
    fields = "" if page["page_id"] is None else f"page-id: {page['page_id']}\r\n"
    return [
        build_record(
            "request",
            1,
            "application/http; msgtype=request",
            f"WARC-Concurrent-To: {response_id}",
            request,
        ),
        build_record(
            record_type,
            0,
            "application/http; msgtype=response",
            headers,
            response.encode() + payload,
        ),
        build_record(
            "metadata",
            2,
            "application/warc-fields",
            f"WARC-Concurrent-To: {response_id}",
            fields.encode(),
        ),
    ]


def _compress_records(records: list[bytes], level: int) -> bytes:
    """Compress records into concatenated gzip members, omitting the final byte.

    That byte is the high byte of the metadata record's length, which is zero because the record is small.
    """
    return b"".join(zlib.compress(record, level, GZIP_WBITS) for record in records)[:-1]


def read_warc(
    spark: SparkSession, path: str, payloads: bool = True, strict: bool = True
) -> DataFrame:
    """Read the ``.warc.gz`` and ``.warc`` files under ``path``, returning one ``RECORD_SCHEMA`` row per record.

    The payload is the content block, excluding ``http_head`` for HTTP messages. Its size and digest are always
    computed from the bytes read, but the bytes themselves are returned only if ``payloads`` is set. ``fields`` holds
    the parsed named fields of a block, with the values of a repeated name joined by newlines. Files are streamed, so
    they can be of any size.

    A truncated or malformed record or gzip member raises an error. If ``strict`` is false, it instead produces one
    ``DAMAGED`` row with the reason in ``fields['error']``, and intact records before and after it are read normally.
    """
    ship_package(spark)

    def parse_batches(batches: Batches) -> Batches:
        sub_batches = (
            batch[row_slice]
            for batch in batches
            for row_slice in slices_by_size(batch["chunk"])
        )
        rows = (
            row
            for batch in sub_batches
            for row in zip(*(column.to_numpy(False) for column in batch.columns))
        )
        buffer, buffered_bytes = [], 0
        for (file, file_size), file_rows in groupby(rows, itemgetter(0, 1)):
            chunks = truncate_chunks(file_size, map(itemgetter(2), file_rows))
            for position, (headers, block) in enumerate(
                _parse_records(
                    decompress_gzip_members(chunks) if file.endswith(".gz") else chunks
                )
            ):
                if strict and headers == _DAMAGED_HEADERS:
                    raise ValueError(f"{file}: {block.decode()}")
                buffer.append(
                    {"file": file, "position": position}
                    | _record_to_row(headers, block, payloads)
                )
                buffered_bytes += len(block) + 1000
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)

    # Any two-byte delimiter occurs roughly every 64 KiB in compressed data.
    chunks_df = read_raw_chunks(spark, path, ".warc.gz", "\r\n").union(
        read_raw_chunks(spark, path, ".warc", _BLANK_LINE.decode())
    )
    return chunks_df.mapInArrow(parse_batches, from_arrow_schema(RECORD_SCHEMA))


def _parse_named_fields(block: bytes) -> dict[str, str]:
    fields: dict[str, str] = {}
    for line in _HEADER_FOLD_PATTERN.sub(" ", block.decode(errors="replace")).split(
        "\r\n"
    ):
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.lower(), value.strip()
            fields[name] = f"{fields[name]}\n{value}" if name in fields else value
    return fields


def _parse_records(
    chunks: Iterable[bytes | str],
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers and content block.

    Decompression errors are reported unless the preceding record was already reported as damaged.
    """
    error_reported = False
    for chunk_type, chunk_group in groupby(filter(None, chunks), type):
        if chunk_type is bytes:
            for headers, block in _parse_contiguous_records(chunk_group):
                error_reported = headers == _DAMAGED_HEADERS
                yield headers, block
        elif not error_reported:
            yield _DAMAGED_HEADERS, f"error: {next(chunk_group)}".encode()


def _parse_contiguous_records(
    chunks: Iterable[bytes],
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Parse records from contiguous bytes, resynchronising at the next WARC version line after an error."""
    parts = split_after(_BLANK_LINE, chunks)
    pushback = []
    in_sync = True

    def read_part() -> bytes | None:
        return pushback.pop() if pushback else next(parts, None)

    for raw_header in filter(
        None, (part.lstrip(b"\r\n") for part in iter(read_part, None))
    ):
        try:
            yield _parse_record(raw_header, read_part)
            in_sync = True
        except _DamagedRecord as error:
            if in_sync or raw_header.startswith(b"WARC/"):
                yield _DAMAGED_HEADERS, f"error: {error}".encode()
            in_sync = False
            if version_line := _VERSION_LINE.search(error.taken):
                pushback.extend(
                    reversed(
                        [
                            *split_after(
                                _BLANK_LINE, [error.taken[version_line.start() :]]
                            )
                        ]
                    )
                )


class _DamagedRecord(Exception):
    """A record could not be parsed. ``taken`` holds the consumed bytes, which may include the next record's start."""

    def __init__(self, message: str, consumed: bytes):
        super().__init__(message)
        self.taken = consumed


def _parse_record(
    raw_header: bytes, read_part: Callable[[], bytes | None]
) -> tuple[dict[str, str], bytes]:
    """Parse the record starting with ``raw_header``. Only ``Content-Length`` determines where its block ends."""
    headers = _parse_named_fields(raw_header)
    if (
        not raw_header.startswith(b"WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise _DamagedRecord(
            f"no WARC record begins with {raw_header[:60]!r}", raw_header[1:]
        )
    length = int(headers["content-length"])
    block = bytearray()
    # The delimiter match may overlap the block's trailing line breaks; any remainder precedes the next header.
    while len(block) <= length and (part := read_part()):
        block += part
    if len(block) < length:
        raise _DamagedRecord(
            f"the data ends inside record {headers.get('warc-record-id')}", bytes(block)
        )
    if block[length:].strip(b"\r\n"):
        raise _DamagedRecord(
            f"record {headers.get('warc-record-id')} does not end where it says",
            bytes(block),
        )
    return headers, bytes(block[:length])


def _record_to_row(headers: dict[str, str], block: bytes, payloads: bool) -> dict:
    content_type = headers.get("content-type", "").lower()
    http_head = None
    payload = block
    if content_type.startswith("application/http"):
        raw_header, _, payload = block.partition(_BLANK_LINE)
        http_head = raw_header.decode(errors="replace")
    uri = headers.get("warc-target-uri")
    return {
        "record_id": headers.get("warc-record-id"),
        "type": headers.get("warc-type"),
        "date": headers.get("warc-date"),
        "target_uri": uri and uri.strip("<>"),
        "concurrent_to": headers.get("warc-concurrent-to", "").split(),
        "refers_to": headers.get("warc-refers-to"),
        "declared_digest": headers.get("warc-payload-digest"),
        "http_head": http_head,
        "fields": (
            _parse_named_fields(block)
            if content_type.startswith("application/warc-fields")
            else None
        ),
        "payload_bytes": len(payload),
        "payload_digest": payload_digest(payload),
        "payload": payload if payloads else None,
    }
