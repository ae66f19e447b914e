"""Tests for anchor-based PII detection against reference regexes. All names, numbers and secrets are synthetic."""

import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import row_counts, documents, edge_case_documents, random_text
from tests.llm.plain import digest, ascii_lower
from wardlight.llm import queries
from wardlight.llm.personal_data import find_personal_data, mask_personal_data, spans_of
from wardlight.sources.tables import read_table


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(digits):
    return (
        sum(digits[::-2]) + sum(2 * n - 9 * (n > 4) for n in digits[-2::-2])
    ) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def find_spans_by_regex(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


FRAGMENTS = [*"@..-- +()aZ_é😀٣0189", "255", "256", "0007", "1.2.3"]
FRAGMENTS += ["4111", "1111 1111", "00000000", "a@b", ".com", "+1 "]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_parsers_match_reference_regexes(text):
    assert [
        span for span in spans_of(text, ascii_lower(text)) if span[0] in PATTERNS
    ] == find_spans_by_regex(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 a@b.c@d.e, x@y", [("email", "a@b.c")]),
        ("999.1.1.1.1 and 1.2.3.4.5.6.7.8", [("ip", "1.2.3.4"), ("ip", "5.6.7.8")]),
        ("4111-1111-1111-1111, 4111111111111112", [("card", "4111-1111-1111-1111")]),
        ("Tel: (030) 555-0100.", [("local_phone", "(030) 555-0100")]),
        (
            "from [2001:db8::8a2e:370:7334] at 12:30:45, std::cafe",
            [("ipv6", "2001:db8::8a2e:370:7334")],
        ),
        ("ftp://ann:pw@host/ and https://host:80/", [("login", "ann:pw")]),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 BIC",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN GB83WEST12345698765432", []),
        ("SSN 123-45-6789, ssn 000-45-6789", [("ssn", "123-45-6789")]),
        ("Account no. 12-345678.", [("account", "12-345678")]),
        (
            'TOKEN = "ab8ca1b325bc4f85"; a token of thanks; password: required',
            [("secret", "ab8ca1b325bc4f85")],
        ),
        (
            "at 221 Old Baker Street, down the road, 5 Main Streets",
            [("street", "221 Old Baker Street")],
        ),
    ],
)
def test_span_boundaries_and_validation(text, expected):
    assert [
        (kind, text[start:end])
        for kind, start, end in spans_of(text, ascii_lower(text))
    ] == expected


@pytest.mark.parametrize(
    "unit", ["1", "1.", "a@", "+1 ", ":a", "token=", "iban", "://", "a."]
)
def test_anchor_dense_text_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    spans_of(unit * 30_000, unit * 30_000)
    assert time.process_time() - start_time < 3


def test_edge_case_rows_are_annotated_and_masked_independently(spark):
    filler = random_text(1, 200_000)
    rows = [
        *edge_case_documents(),
        (1, f"{filler} é ann@mail.example"),
        (2, "+4111111111111111@a.b or 10.0.0.1"),
    ]
    annotated_df = find_personal_data(documents(spark, rows)).selectExpr(
        "*", "size(spans) AS n"
    )
    assert row_counts(annotated_df, "doc_id", "n", passes_through=True) == Counter(
        (i, len(find_spans_by_regex(text))) for i, text in rows
    )
    masked = row_counts(
        mask_personal_data(documents(spark, rows)),
        "doc_id",
        "text",
        passes_through=True,
    )
    assert masked == Counter(
        [*edge_case_documents(), (1, f"{filler} é [EMAIL]"), (2, "[EMAIL] or [IP]")]
    )
    assert find_personal_data(documents(spark, [])).collect() == []


def test_report_matches_reference_regexes_on_sample(spark, small_dir):
    texts = dict(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    report = queries.personal_data_report(spark, small_dir).collect()
    assert len(report) == len(texts) and sum(row.n_card for row in report) > 0
    for row in report:
        spans = find_spans_by_regex(texts[row.doc_id])
        serialized = [":".join(map(str, span)) for span in spans]
        assert row.base_sha256 == digest(",".join(serialized)) and set(
            serialized
        ) <= set(row.spans.split(","))
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in PATTERNS
        )
