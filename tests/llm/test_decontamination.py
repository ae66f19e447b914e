"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import re
from collections import Counter, defaultdict

import pyarrow as pa

from tests.llm.made_up import (
    row_counts,
    documents,
    edge_case_documents,
    random_text,
    table,
    with_clashing_columns,
)
from tests.llm.plain import digest, ascii_lower, word_ngrams
from wardlight.llm import frames, queries
from wardlight.llm.decontamination import (
    BenchmarkIndex,
    decontaminate,
    find_contamination,
)
from wardlight.llm.words import TokenizedTexts
from wardlight.sources.tables import read_table

QUESTION = random_text(1, 40)
ITEMS = [
    (2, QUESTION),
    (10, f"{random_text(2, 3)} {' '.join(QUESTION.split()[20:35])}"),
    (3, "What's 6x7?"),
    (3, "What's 6x7?"),
    (3, "Again, again"),
    (None, "no name"),
    (4, None),
    (5, "?!"),
]


def normalised_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in (
        (item_id, normalised_words(text)) for item_id, text in items
    ):
        for ngram in word_ngrams(words, min(13, len(words))) if words else ():
            item_ids_by_ngram[ngram] |= set() if item_id is None else {str(item_id)}
    for doc_id, text in rows:
        words = normalised_words(text)
        hit_positions = set()
        matched_ids = set()
        for width in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(word_ngrams(words, width)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), len(hit_positions), ",".join(
            sorted(matched_ids)
        ), bool(hit_positions) and 20 * len(hit_positions) >= len(words)


def benchmark(spark, items):
    return with_clashing_columns(table(spark, items, item_id="long", text="string"))


def test_contamination_matches_brute_force(any_spark):
    words = QUESTION.split()
    texts = [
        QUESTION.upper().replace("É", "é").replace(" ", " _\n"),
        " ".join(words[:12]),
        " ".join(words[12:]),
        f"{random_text(3, 247)} {' '.join(words[:13])}",
        f"{random_text(4, 248)} {' '.join(words[:13])}",
        "what s 6x7 what",
        "s 6x7 no name",
        f"{random_text(5, 200_000)} {QUESTION}",
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    docs = documents(any_spark, rows).orderBy("doc_id")
    annotated = find_contamination(docs, benchmark(any_spark, ITEMS)).selectExpr(
        "*", "array_join(item_ids, ',') AS met"
    )
    actual = row_counts(
        annotated,
        "doc_id",
        "n_words",
        "n_hit",
        "met",
        "contaminated",
        passes_through=True,
    )
    assert actual == Counter(brute_force(rows, ITEMS))


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    original_hashes = TokenizedTexts.hashes
    monkeypatch.setattr(
        TokenizedTexts,
        "hashes",
        lambda self, seed=0: original_hashes(self, seed) * seed,
    )
    index = BenchmarkIndex(pa.table({"item_id": ["1"], "text": ["a b c d"]}), width=3)
    scans = index.scan(pa.array(["a b x c b a", "x b c d", "a b", "c"])).to_pylist()
    assert [scan["spans"] for scan in scans] == [
        [],
        [{"first_word": 1, "words": 3}],
        [],
        [],
    ]


def test_repetitive_item_in_repetitive_text_is_verified_once_per_position():
    index = BenchmarkIndex(
        pa.table({"item_id": ["1", "2"], "text": ["la " * 50_000, "la " * 13]}),
        width=13,
    )
    (scan,) = index.scan(pa.array(["La, " * 100_000])).to_pylist()
    assert scan == {
        "n_words": 100_000,
        "spans": [{"first_word": 0, "words": 100_000}],
        "item_ids": ["1", "2"],
    }


def test_drops_contaminated_documents_and_removes_spans_from_the_rest(spark):
    prefix = random_text(6, 900)
    suffix = random_text(7, 20)
    clean_rows = [row for row in edge_case_documents() if "again" not in (row[1] or "")]
    rows = [
        (1, QUESTION),
        (2, f"{prefix}: “ {QUESTION}.\n{suffix} What's 6x7?"),
        *clean_rows,
    ]
    docs = documents(spark, rows)
    items = benchmark(spark, ITEMS)
    trimmed_row = (2, f"{prefix}: “ {suffix} ")
    assert decontaminate(docs, items).columns == docs.columns
    assert row_counts(
        decontaminate(docs, items), "doc_id", "text", passes_through=True
    ) == Counter([trimmed_row, *clean_rows])
    assert row_counts(
        decontaminate(docs, items, cut_spans=False), "doc_id", "text"
    ) == Counter(rows[1:])
    assert row_counts(
        decontaminate(docs, items, least_percent=101), "doc_id", "text"
    ) == Counter([(1, ""), trimmed_row, *clean_rows])


def test_removes_spans_of_all_benchmark_shards_without_materializing_document_text(
    piecemeal_spark, monkeypatch
):
    written_columns = []
    original_write = frames._write_and_read
    monkeypatch.setattr(
        frames,
        "_write_and_read",
        lambda df, path: written_columns.append(df.columns) or original_write(df, path),
    )
    items = [(seed, random_text(seed, 15)) for seed in range(20, 26)]
    docs = documents(
        piecemeal_spark, [(1, " stays ".join(text for _, text in items)), (2, None)]
    )
    cleaned = decontaminate(docs, benchmark(piecemeal_spark, items), least_percent=101)
    assert row_counts(cleaned, "doc_id", "text", passes_through=True) == Counter(
        [(1, "stays " * 5), (2, None)]
    )
    assert written_columns == [
        ["item_id", "text"],
        *[["doc_id", "text_hash", "spans", "item_ids"]] * 3,
    ]


def test_removes_spans_from_every_chunk_of_large_batch(spark):
    rows = [
        (doc_id, f"{'filler ' * 10_000}{doc_id} {QUESTION if doc_id % 3 else ''}")
        for doc_id in range(60)
    ]
    cleaned = decontaminate(documents(spark, rows).coalesce(1), benchmark(spark, ITEMS))
    assert row_counts(cleaned, "doc_id", "text") == Counter(
        (doc_id, text.removesuffix(QUESTION)) for doc_id, text in rows
    )


def test_plan_has_one_python_udf_and_no_shuffle(spark, tiny_dir):
    cleaned = decontaminate(
        *(read_table(spark, tiny_dir, name) for name in ("documents", "benchmark"))
    )
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_empty_tables(spark):
    assert decontaminate(documents(spark, []), benchmark(spark, ITEMS)).collect() == []
    assert (
        decontaminate(documents(spark, [(1, QUESTION)]), benchmark(spark, [])).count()
        == 1
    )


def test_report_matches_brute_force_on_sample_data(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    items = read_table(spark, small_dir, "benchmark").collect()
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(re.findall("[^,]+", matched_ids)),
            digest(matched_ids),
            is_contaminated,
        )
        for doc_id, n_words, n_hit, matched_ids, is_contaminated in brute_force(
            rows, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert sorted(
        map(tuple, queries.contamination_report(spark, small_dir).collect())
    ) == sorted(expected)
