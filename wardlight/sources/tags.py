"""Idempotency tags that record a table's committed writes so that retries can be detected."""

import json
import re

_TAG_PATTERN = re.compile(r"([\w-]*?)(0|[1-9]\d*)?", re.ASCII)


def parse_tag(tag: str) -> tuple[str, int]:
    """Validate a tag and split it into its prefix and numeric suffix (-1 if it has none)."""
    if not (match := _TAG_PATTERN.fullmatch(tag)):
        raise ValueError(
            f"a tag may hold only letters, digits, '_' and '-', not {tag!r}"
        )
    return match[1], int(match[2] or -1)


class TagSet:
    """An exact set of tags. Consecutive numeric suffixes, such as micro-batch IDs, are stored as inclusive ranges."""

    def __init__(self, serialized: bytes = b"{}"):
        self._runs: dict[str, list[list[int]]] = json.loads(serialized)

    def __bytes__(self) -> bytes:
        return json.dumps(self._runs).encode()

    def __contains__(self, tag: str) -> bool:
        prefix, number = parse_tag(tag)
        return any(start <= number <= end for start, end in self._runs.get(prefix, ()))

    def add(self, tag: str) -> None:
        """Add ``tag`` to the set. Empty tags are ignored."""
        if tag:
            prefix, number = parse_tag(tag)
            intervals = [*self._runs.get(prefix, ()), [number, number]]
            adjacent = [
                interval
                for interval in intervals
                if interval[0] - 1 <= number <= interval[1] + 1
            ]
            merged = [
                min(start for start, _ in adjacent),
                max(end for _, end in adjacent),
            ]
            self._runs[prefix] = [
                *(interval for interval in intervals if interval not in adjacent),
                merged,
            ]
