"""Synthetic documents for testing the corpus operators."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardlight.runtime import create_small_dataframe

Document = tuple[int | None, str | None]

# Names that collide with the operators' internal columns, plus some that need quoting.
CLASHING_COLUMNS = (
    "row",
    "found",
    "_found",
    "spread",
    "count",
    "_salt",
    "text_hash",
    "repeats",
    "copies",
    "scores",
    "lines",
)
CLASHING_COLUMNS += (
    "kept",
    "boilerplate",
    "site",
    "id",
    "part",
    "cut",
    "a.b",
    "odd `name`",
)


def random_text(seed: int, n_words: int) -> str:
    """Generate random words. Texts with different seeds share no multi-word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeghilmnoprstué", k=rng.randint(3, 9)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"x{seed}y{position}"
    return " ".join(words)


def edge_case_documents() -> list[Document]:
    """Return documents covering nulls, empty, blank, short and very long texts, duplicate rows and ids, and special characters."""
    shared_text = random_text(901, 80)
    long_text = random_text(902, 30_000)
    return [
        (9001, None),
        (9002, None),
        (9003, ""),
        (9004, ""),
        (9005, " \t\r\n\x0b\x0c "),
        (9006, "one"),
        (9007, " ONE\n"),
        (9008, shared_text),
        (9008, shared_text),
        (9008, random_text(903, 70)),
        (9009, shared_text.replace(" ", " \r\n\t")),
        (None, shared_text),
        (None, random_text(904, 60)),
        (None, None),
        (-(2**63), "É é a b a\x00b a\x1fb 😀 漢字 İ ΟΔΟΣ \x00"),
        (9010, long_text),
        (9011, f"{random_text(905, 10)} {long_text}"),
        (9012, "z" * 20_000),
        (9013, "again " * 500),
        (9014, "again " * 50),
    ]


def table(spark: SparkSession, rows: Iterable[Sequence], **schema: str) -> DataFrame:
    """Create a DataFrame with three partitions from ``rows``."""
    return create_small_dataframe(
        spark, [dict(zip(schema, row)) for row in rows], schema
    ).repartition(3)


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a documents DataFrame that also includes all ``CLASHING_COLUMNS``."""
    return with_clashing_columns(table(spark, rows, doc_id="long", text="string"))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add ``CLASHING_COLUMNS``, each with its own name as a literal value."""
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def row_counts(df: DataFrame, *columns: str, passes_through: bool = False) -> Counter:
    """Count rows grouped by ``columns``. With ``passes_through``, also assert that ``CLASHING_COLUMNS`` are unchanged."""
    rows = df.collect()
    if passes_through:
        assert len(set(df.columns)) == len(df.columns)
        assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)
    return Counter(tuple(row[name] for name in columns) for row in rows)
