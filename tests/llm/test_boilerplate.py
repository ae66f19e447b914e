"""Tests for removing boilerplate lines shared by many pages of a site."""

import random
from collections import Counter

from tests.compare import assert_same_rows, run_sql
from tests.llm.made_up import (
    row_counts,
    edge_case_documents,
    random_text,
    table,
    with_clashing_columns,
)
from wardlight.llm import queries
from wardlight.llm.boilerplate import url_host, remove_boilerplate


def pages_table(spark, rows):
    return with_clashing_columns(
        table(spark, rows, doc_id="long", source="string", text="string")
    )


def test_removes_line_only_when_site_frequency_exceeds_ratio(any_spark):
    rows = [
        (1, "https://A.example/1", "menu\nhalf\n\nfirst", "half\n\nfirst"),
        (2, "http://a.example:80/2", " menu\t\r\nhalf\nmenu\n", "half\n"),
        (3, "https://a.example/3", "menu", ""),
        (4, "https://a.example/4", None, None),
        (5, "https://b.example/1", "menu\nmenu\nmenu", "menu\nmenu\nmenu"),
        (6, "https://b.example/2", "", ""),
        (None, "not an address", "twice\nx", "x"),
        (8, None, "twice", ""),
        (8, None, "twice", ""),
    ]
    cleaned = remove_boilerplate(
        pages_table(any_spark, rows), url_host("source"), ratio=0.5
    )
    assert row_counts(cleaned, "doc_id", "text", passes_through=True) == Counter(
        (row[0], row[3]) for row in rows
    )


def test_removed_lines_match_brute_force_across_host_sizes(any_spark):
    rng, host_sizes, rows = (
        random.Random(0),
        {"small": 10, "middling": 50, "large": 1_000},
        [],
    )
    for host, size in host_sizes.items():
        pages = [[random_text(len(rows) + page, 4)] for page in range(size)]
        for doc_freq in (
            count for count in (1, 2, 3, 4, 5, 19, 20, 21, size) if count <= size
        ):
            for page in rng.sample(pages, doc_freq):
                page.insert(
                    rng.randint(0, len(page)),
                    f"{rng.choice(['', ' '])}held by {doc_freq}",
                )
        rows += [
            (doc_id, host, "\n".join(page))
            for doc_id, page in enumerate(pages, len(rows))
        ]
    counts = Counter(
        (host, line)
        for _, host, text in rows
        for line in set(map(str.strip, text.split("\n")))
    )
    boilerplate = {
        key
        for key, count in counts.items()
        if count > 1 and 50 * count > host_sizes[key[0]]
    }
    assert Counter(host for host, _ in boilerplate) == {
        "small": 5,
        "middling": 8,
        "large": 2,
    }
    expected = (
        (
            doc_id,
            [
                line
                for line in text.split("\n")
                if (host, line.strip()) not in boilerplate
            ],
        )
        for doc_id, host, text in rows
    )
    cleaned = remove_boilerplate(pages_table(any_spark, rows))
    assert row_counts(cleaned, "doc_id", "text") == Counter(
        (doc_id, "\n".join(lines)) for doc_id, lines in expected
    )


def test_query_matches_sql_with_skewed_site_and_edge_cases(
    any_spark, small_dir, tmp_path
):
    rows = [
        (
            i,
            None if i % 9 == 0 else f"s{i % 3 // 2}",
            f"top {i % 4}\n{random_text(i, 5)}\n{i % 70}",
        )
        for i in range(600)
    ]
    rows += [(doc_id, "s0", text) for doc_id, text in edge_case_documents()]
    rows += [(700 + i, "long", "\n".join(map(str, range(i, 20_000)))) for i in range(6)]
    pages_table(any_spark, rows).select("doc_id", "source", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for data_dir in (small_dir, str(tmp_path)):
        expected = run_sql(data_dir, queries.TEXTS_WITHOUT_BOILERPLATE_SQL)
        assert sum(expected["n_dropped"].to_pylist()) > 0
        assert_same_rows(
            queries.texts_without_boilerplate(any_spark, data_dir), expected
        )


def test_plan_has_no_python_udf_or_sort_merge_join(spark, tiny_dir):
    plan = (
        queries.texts_without_boilerplate(spark, tiny_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "SortMergeJoin")
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(pages_table(spark, [])).collect() == []
