"""Tests for WARC writing, reading and capture assembly."""

import base64
import gzip
import hashlib
import random
import zlib
from collections import Counter

import pytest
from pyspark.errors import PythonException

from tests.llm.made_up import row_counts, random_text, table, with_clashing_columns
from tests.llm.plain import null_last
from wardlight.llm import queries
from wardlight.llm.captures import assemble_captures, resolve_revisits
from wardlight.llm.raw_files import read_raw_chunks
from wardlight.llm.warc import DAMAGED, read_warc, write_warc

# Synthetic pages, including a payload that looks like a WARC record and a URL that attempts header injection.
PAGES = [
    (5, "https://a.example/x?y=1#z", "<p>same</p>"),
    (3, "https://b.example/é ü", "<p>same</p>"),
    (None, "https://c.example", "<p>same</p>"),
    (7, None, None),
    (6, "", ""),
    (
        8,
        "http://d.example/\r\nWARC-Type: evil",
        "x\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00😀\r\n",
    ),
    (9, "http://e.example", "repeated\r\n\r\n"),
    (9, "http://e.example", "repeated\r\n\r\n"),
    (9, "http://f.example", "repeated\r\n\r\n"),
    (9, "http://e.example", "\r\n\r"),
    (10, "http://g.example", random_text(1, 300_000)),
    *((100 + i, f"http://h.example/{i}", "<p>hot</p>") for i in range(20)),
    *[(200, "http://i.example", "<p>tied</p>")] * 20,
]


def pages_table(spark, rows):
    return with_clashing_columns(
        table(spark, rows, page_id="long", url="string", html="string")
    )


def record(record_type, record_id, *concurrent_ids, block=b"", extra=""):
    header = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\n{extra}Content-Length: {len(block)}"
    )
    header += f"\r\nWARC-Record-ID:\r\n <{record_id}>" if record_id else ""
    header += "".join(
        f"\r\nWARC-Concurrent-To: <{concurrent_id}>" for concurrent_id in concurrent_ids
    )
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_round_trip_returns_each_page_as_response_or_revisit_of_first_copy(
    any_spark, tmp_path
):
    pages_table(any_spark, PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    expected, first_ids = Counter(), {}
    for page_id, _, html in sorted(PAGES, key=lambda page: null_last(page[0])):
        payload = (html or "").encode()
        sha1 = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[
            page_id,
            len(payload),
            sha1,
            "revisit" if payload in first_ids else "response",
            first_ids.get(payload),
        ] += 1
        first_ids.setdefault(payload, page_id)
    report_df = queries.archive_round_trip(any_spark, str(tmp_path))
    assert (
        row_counts(
            report_df,
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
        )
        == expected
    )


def test_writes_one_gzip_member_per_record_and_preserves_payloads(spark, tmp_path):
    output_dir = tmp_path / "archives [1]"
    write_warc(pages_table(spark, PAGES), str(output_dir), least_revisit_bytes=11)
    members = []
    for path in output_dir.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            members.append(
                (decompressor := zlib.decompressobj(31)).decompress(remaining)
            )
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert len(members) == 3 * len(PAGES)
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )

    captures = resolve_revisits(
        assemble_captures(read_warc(spark, str(output_dir)))
    ).collect()
    payloads = Counter(
        bytes((capture.original or capture).response.payload).decode()
        for capture in captures
    )
    assert payloads == Counter(html or "" for *_, html in PAGES)
    assert (
        Counter(capture.response.type for capture in captures)["revisit"] == 2 + 2 + 19
    )
    assert all(
        len(capture.requests) == len(capture.metadata) == 1 for capture in captures
    )
    assert "GET /x?y=1 HTTP/1.1\r\nHost: a.example" in {
        capture.requests[0].http_head for capture in captures
    }


def test_assembly_follows_links_in_both_directions_and_across_files(
    any_spark, tmp_path
):
    binary = bytes(range(256)) * 3
    plain_records = [
        record("warcinfo", "info"),
        record("request", "q1", "r1"),
        record("request", "q2"),
        record("response", "r2", "q2", block=binary),
        record("metadata", "m2", "q2"),
        record("metadata", "m3", "m2"),
        record("metadata", "both", "r2", "r1"),
        record("request", "lonely", "absent"),
        record("revisit", "r3", extra="WARC-Refers-To: <elsewhere>\r\n"),
    ]
    gzip_records = [
        record("resource", "r1"),
        record("metadata", None, "r1"),
        record("request", "q1", "r1"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))

    captures = resolve_revisits(
        assemble_captures(with_clashing_columns(read_warc(any_spark, str(tmp_path))))
    ).collect()
    members = {
        capture.capture_id: [
            [row.record_id[-6:] for row in rows]
            for rows in (capture.requests, capture.metadata)
        ]
        for capture in captures
    }
    assert members == {
        "<r1>": [["<q1>"], ["<both>", "c.gz#1"]],
        "<r2>": [["<q2>"], ["<m2>", "<m3>"]],
        "<r3>": [[], []],
        "<lonely>": [["onely>"], []],
    }
    responses = {capture.capture_id: capture.response for capture in captures}
    assert responses["<lonely>"] is None and responses["<r2>"].payload == binary
    assert all(capture.original is None for capture in captures)


def test_splits_oversized_capture_without_data_loss(spark, tmp_path):
    metadata_records = [record("metadata", f"m{i}", "r") for i in range(200)]
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(b"".join([record("response", "r"), *metadata_records]))
    )
    parts = assemble_captures(
        read_warc(spark, str(tmp_path)), most_records=40
    ).collect()
    assert (
        sum(len(part.metadata) for part in parts) == 200
        and max(len(part.metadata) for part in parts) < 60
    )
    assert [part.part for part in parts if part.response] == [0]


def test_resolves_all_links_skewed_to_one_response_and_request(any_spark, tmp_path):
    base_records = [
        record("response", "r"),
        record("request", "q", "r"),
        record("response", "apart"),
    ]
    metadata_records = [record("metadata", f"m{i}", "rq"[i % 2]) for i in range(200)]
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(b"".join([*base_records, *metadata_records]))
    )
    captures_df = assemble_captures(read_warc(any_spark, str(tmp_path)))
    members_df = captures_df.selectExpr(
        "capture_id", "requests.record_id AS requests", "metadata.record_id AS notes"
    )
    assert sorted(map(tuple, members_df.collect())) == [
        ("<apart>", [], []),
        ("<r>", ["<q>"], [f"<m{i}>" for i in range(200)]),
    ]


# Deliberately corrupt files.
@pytest.mark.parametrize(
    "content", [b"not an archive", record("response", "r", block=b"x" * 50)[:-20]]
)
def test_corrupt_file_raises(spark, tmp_path, content):
    (tmp_path / "a.warc").write_bytes(content)
    with pytest.raises(PythonException, match="a.warc"):
        read_warc(spark, str(tmp_path)).collect()


def test_lenient_mode_reports_corrupt_segments_and_keeps_valid_records(spark, tmp_path):
    # Deliberately corrupt: garbage bytes, a truncated block, a truncated header, a block longer than its
    # Content-Length, and a Content-Length that extends past the end of the file.
    corrupt_segments = [
        b"stray\r\n\r\nbytes",
        record("response", "cut", block=b"x" * 500)[:-150],
        record("response", "headless")[:-10],
        record("response", "long", block=b"x")[:-4] + b"more\r\n\r\nand more\r\n\r\n",
        record("response", "endless", block=b"x" * 9000)[:200],
    ]
    valid_records = [
        record("response", f"r{i}", block=b"a\r\n\r\nb")
        for i in range(len(corrupt_segments))
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(b"".join(map(bytes.__add__, corrupt_segments, valid_records)))
    )

    records_df = read_warc(spark, str(tmp_path), strict=False)
    rows = records_df.orderBy("position").collect()
    assert [row.type for row in rows] == [DAMAGED, "response"] * len(corrupt_segments)
    assert "<cut>" in rows[2].fields["error"] and all(
        row.payload == b"a\r\n\r\nb" for row in rows[1::2]
    )
    assert sorted(
        row.capture_id for row in assemble_captures(records_df).collect()
    ) == [f"<r{n}>" for n in range(5)]


def test_truncated_gzip_yields_complete_records_and_one_damaged_row(spark, tmp_path):
    blocks = [
        random.Random(seed).randbytes(size) + b"\r\n"
        for seed, size in enumerate((200_000, 10, 300))
    ]
    members = [
        gzip.compress(record("resource", f"r{i}", block=block))
        for i, block in enumerate(blocks)
    ]
    # Truncate the last gzip member in its header, in its content, and just before the end of its block.
    offsets = (1, 9, 30, 250, len(members[2]) - 14)
    for offset in offsets:
        (tmp_path / f"{offset}.warc.gz").write_bytes(
            b"".join([*members[:2], members[2][:offset]])
        )
    rows = (
        read_warc(spark, str(tmp_path), strict=False)
        .orderBy("file", "position")
        .collect()
    )
    assert [row.payload if row.type == "resource" else row.type for row in rows] == [
        *blocks[:2],
        DAMAGED,
    ] * len(offsets)
    with pytest.raises(PythonException, match="warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


def test_lenient_mode_continues_after_checksum_mismatch(spark, tmp_path):
    members = [
        gzip.compress(record("resource", f"r{i}", block=b"right"), 0) for i in range(3)
    ]
    # Corrupt the second gzip member so that its checksum no longer matches.
    (tmp_path / "a.warc.gz").write_bytes(
        members[0] + members[1].replace(b"right", b"wrong") + members[2]
    )
    rows = read_warc(spark, str(tmp_path), strict=False).collect()
    assert [row.record_id or row.type for row in rows] == ["<r0>", DAMAGED, "<r2>"]


def test_streams_uncompressed_archive_in_small_chunks_from_one_split(spark, tmp_path):
    session = spark.newSession()
    block = b"line\r\n\r\n" * 20
    session.conf.set("spark.sql.files.maxPartitionBytes", 2_000)
    (tmp_path / "a.warc").write_bytes(
        b"".join(record("resource", f"r{i}", block=block) for i in range(300))
    )
    assert (
        max(
            len(row.chunk)
            for row in read_raw_chunks(
                session, str(tmp_path), ".warc", "\r\n\r\n"
            ).collect()
        )
        < 200
    )
    rows = read_warc(session, str(tmp_path)).collect()
    assert [(row.position, row.record_id, row.payload) for row in rows] == [
        (n, f"<r{n}>", block) for n in range(300)
    ]


def test_empty_table_yields_no_captures(spark, tmp_path):
    pages_table(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archive_round_trip(spark, str(tmp_path)).collect() == []
