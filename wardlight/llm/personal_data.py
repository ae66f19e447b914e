"""Detect and mask personal data (PII) using anchor expansion.

A single Aho-Corasick pass over a text finds the anchors: at-signs, URI schemes, keywords such as "IBAN", and
numeric prefixes. Each anchor triggers the parser for its kind, which expands to the match boundaries and validates
the candidate. A parser never rescans text it has consumed, so the runtime is linear in the text length.
"""

import ipaddress
import string
from collections import defaultdict
from collections.abc import Callable, Container
from functools import cache
from itertools import product
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardlight.llm.frames import chunked_arrow_udf

_DIGITS = frozenset(string.digits)
_ALPHANUMERIC = _DIGITS | frozenset(string.ascii_letters)
_MAILBOX_CHARS = _ALPHANUMERIC | frozenset("._%+-")
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | {"-"}
_PHONE_CHARS = _DIGITS | frozenset(" ().-")
_IPV6_CHARS = frozenset(string.hexdigits + ":")
_USER_INFO_CHARS = _ALPHANUMERIC | frozenset("-._~%!$&'()*+,;=:")
_SECRET_CHARS = _ALPHANUMERIC | frozenset("_-+/=")
_KEYWORD_SEPARATORS = frozenset(" :#=.\"'")

_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class _ParseResult(NamedTuple):
    """The span a parser consumed. Anchors of the same kind are skipped up to ``end``, even if the span is invalid."""

    start: int
    end: int
    valid: bool


def _run_end(text: str, at: int, charset: Container[str]) -> int:
    while at < len(text) and text[at] in charset:
        at += 1
    return at


def _run_start(text: str, at: int, charset: Container[str], floor: int) -> int:
    while at > floor and text[at - 1] in charset:
        at -= 1
    return at


def _scan_groups(
    text: str, at: int, charset: Container[str], separators: str, most: int = -1
) -> tuple[list[str], int]:
    """Return up to ``most`` runs of ``charset`` delimited by single separators, and the end offset of the last."""
    groups, end = [], at
    while len(groups) != most and (stop := _run_end(text, at, charset)) > at:
        groups.append(text[at:stop])
        end, at = stop, stop + 1
        if stop == len(text) or text[stop] not in separators:
            break
    return groups, end


def _parse_email(text: str, at: int, after: int, floor: int) -> _ParseResult:
    start = _run_start(text, at, _MAILBOX_CHARS, floor)
    labels, end = _scan_groups(text, after, _DOMAIN_LABEL_CHARS, ".")
    return (
        _ParseResult(start, end, True)
        if start < at and len(labels) > 1
        else _ParseResult(at, after, False)
    )


def _parse_ipv4(text: str, at: int, after: int, floor: int) -> _ParseResult:
    start = _run_start(text, at, _DIGITS, floor)
    octets, end = _scan_groups(text, start, _DIGITS, ".", most=4)
    return _ParseResult(
        start,
        end,
        len(octets) == 4
        and all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in octets),
    )


def _parse_card(text: str, at: int, after: int, floor: int) -> _ParseResult:
    groups, end = _scan_groups(text, at, _DIGITS, " -")
    digits = "".join(groups)[::-1]
    luhn_terms = (
        sum(divmod(int(digit) << (position % 2), 10))
        for position, digit in enumerate(digits)
    )
    return _ParseResult(at, end, 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0)


def _parse_phone_digits(
    text: str, start: int, digits_start: int, fewest_digits: int
) -> _ParseResult:
    number = text[digits_start : _run_end(text, digits_start, _PHONE_CHARS)].rstrip(
        " ().-"
    )
    return _ParseResult(
        start,
        digits_start + len(number),
        fewest_digits <= sum(map(str.isdigit, number)) <= 15,
    )


def _parse_phone(text: str, at: int, after: int, floor: int) -> _ParseResult:
    return _parse_phone_digits(text, at, at + 1, fewest_digits=10)


def _parse_local_phone(text: str, at: int, after: int, floor: int) -> _ParseResult:
    start = _run_end(text, after, " ")
    return _parse_phone_digits(text, start, start, fewest_digits=7)


def _parse_ipv6(text: str, at: int, after: int, floor: int) -> _ParseResult:
    start = _run_start(text, at, _IPV6_CHARS, floor)
    end = _run_end(text, at, _IPV6_CHARS)
    is_delimited = not (text[start - 1 : start] + text[end : end + 1]).strip(
        string.punctuation + string.whitespace
    )
    try:
        return _ParseResult(
            start,
            end,
            is_delimited
            and end - start > 6
            and bool(int(ipaddress.IPv6Address(text[start:end]))),
        )
    except ValueError:
        return _ParseResult(start, end, False)


def _parse_url_credentials(text: str, at: int, after: int, floor: int) -> _ParseResult:
    end = _run_end(text, after, _USER_INFO_CHARS)
    return _ParseResult(
        after, end, text.startswith("@", end) and ":" in text[after:end]
    )


def _parse_iban(text: str, at: int, after: int, floor: int) -> _ParseResult:
    start = _run_end(text, after, _KEYWORD_SEPARATORS)
    groups, _ = _scan_groups(
        text, start, _DIGITS | frozenset(string.ascii_uppercase), " ", most=9
    )
    fallback_end = start + len(groups[0]) if groups else after
    while len(number := "".join(groups)) >= 15:
        if len(number) <= 34 and number[:2].isalpha() and number[2:4].isdigit():
            if (
                int("".join(str(int(char, 36)) for char in number[4:] + number[:4]))
                % 97
                == 1
            ):
                return _ParseResult(start, start + len(" ".join(groups)), True)
        groups.pop()
    return _ParseResult(start, fallback_end, False)


def _parse_ssn(text: str, at: int, after: int, floor: int) -> _ParseResult:
    start = _run_end(text, after, _KEYWORD_SEPARATORS)
    groups, end = _scan_groups(text, start, _DIGITS, " -", most=3)
    is_well_formed = [len(group) for group in groups] == [3, 2, 4] and all(
        map(int, groups)
    )
    return _ParseResult(
        start, end, is_well_formed and groups[0] != "666" and groups[0] < "900"
    )


def _parse_account(text: str, at: int, after: int, floor: int) -> _ParseResult:
    start = _run_end(text, after, _KEYWORD_SEPARATORS)
    groups, end = _scan_groups(text, start, _DIGITS, " -")
    return _ParseResult(start, end, 6 <= sum(map(len, groups)) <= 17)


def _parse_secret(text: str, at: int, after: int, floor: int) -> _ParseResult:
    start = _run_end(text, after, _KEYWORD_SEPARATORS)
    if not {":", "="} & set(text[after:start]):
        return _ParseResult(at, start, False)
    end = _run_end(text, start, _SECRET_CHARS)
    return _ParseResult(
        start, end, end - start >= 8 and not _DIGITS.isdisjoint(text[start:end])
    )


def _parse_street_address(text: str, at: int, after: int, floor: int) -> _ParseResult:
    """Parse a house number followed by one to three capitalised words and a capitalised street suffix."""
    start = at + 1
    if text[start].isupper() and not text[after : after + 1].isalnum():
        for num_words in range(4):
            end = start - 1
            start = _run_start(text, start - 1, _ALPHANUMERIC, floor)
            if num_words and text[start:end].isdigit() and end - start <= 5:
                return _ParseResult(start, after, True)
            if not text[start:end].istitle() or text[start - 1 : start] != " ":
                break
    return _ParseResult(at, after, False)


def _digit_pairs(*separators: str) -> list[str]:
    return [
        "".join(chars) for chars in product(string.digits, separators, string.digits)
    ]


# The parser and anchors for each kind. The order of entries breaks ties between spans with the same start.
_PARSERS_BY_KIND: dict[
    str, tuple[Callable[[str, int, int, int], _ParseResult], list[str]]
] = {
    "email": (_parse_email, ["@"]),
    "ip": (_parse_ipv4, _digit_pairs(".")),
    "card": (_parse_card, _digit_pairs("", " ", "-")),
    "phone": (_parse_phone, [f"+{digit}" for digit in string.digits]),
    "local_phone": (_parse_local_phone, ["tel:", "phone:", "fax:"]),
    "ipv6": (_parse_ipv6, [f":{char}" for char in "0123456789abcdef"]),
    "login": (_parse_url_credentials, ["://"]),
    "iban": (_parse_iban, ["iban"]),
    "ssn": (_parse_ssn, ["ssn", "social security number"]),
    "account": (_parse_account, ["account number", "account no", "acct"]),
    "secret": (
        _parse_secret,
        ["password", "passwd", "secret", "token", "apikey", "api_key", "api-key"],
    ),
    "street": (
        _parse_street_address,
        [" street", " avenue", " road", " boulevard", " lane", " drive"],
    ),
}
KINDS = tuple(_PARSERS_BY_KIND)


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    parsers_by_anchor = defaultdict(list)
    for kind, (parse, anchors) in enumerate(_PARSERS_BY_KIND.values()):
        for anchor in anchors:
            parsers_by_anchor[anchor].append((kind, parse))
    automaton = ahocorasick.Automaton()
    for anchor, parsers in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton


def spans_of(text: str, lowered: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each match in ``text``, finding anchors in its ASCII-lowercased copy ``lowered``."""
    cursors, matches = [0] * len(KINDS), []
    for last_index, (length, parsers) in _build_anchor_automaton().iter(lowered):
        for kind, parse in parsers:
            if last_index + 1 - length >= cursors[kind]:
                start, cursors[kind], valid = parse(
                    text, last_index + 1 - length, last_index + 1, cursors[kind]
                )
                if valid:
                    matches.append((start, kind, cursors[kind]))
    return [(KINDS[kind], start, end) for start, kind, end in sorted(matches)]


def _find_spans(texts: pa.Array) -> pa.Array:
    texts = texts.fill_null("")
    return pa.array(
        map(spans_of, texts.to_pylist(), pc.ascii_lower(texts).to_pylist()), _SPANS
    )


def _mask_spans(texts: pa.Array) -> pa.Array:
    masked = texts.to_pylist()
    for row, spans in enumerate(_find_spans(texts).to_pylist()):
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += [
                    masked[row][cursor : span["start"]],
                    f"[{span['kind'].upper()}]",
                ]
            cursor = max(cursor, span["end"])
        if parts:
            masked[row] = "".join([*parts, masked[row][cursor:]])
    return pa.array(masked, pa.string())


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start`` and ``end`` of each match in ``text``, ordered by start, then ``KINDS``.

    Offsets are in code points, and the end is exclusive. Within a kind, matches are leftmost and non-overlapping, and
    a candidate that fails validation is dropped without retrying its substrings. Spans of different kinds may overlap.

    Rows are processed independently, without a shuffle, so ids, ties and duplicates have no effect. A null or empty
    text has no spans. Other columns pass through, except an existing ``spans`` column, which is replaced.
    """
    return docs.withColumn(
        "spans", chunked_arrow_udf(docs.sparkSession, _find_spans, _SPANS)(col("text"))
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each match in ``text`` with its kind, e.g. ``[EMAIL]``, merging overlaps and preserving nulls."""
    return docs.withColumn(
        "text",
        chunked_arrow_udf(docs.sparkSession, _mask_spans, pa.string())(col("text")),
    )
