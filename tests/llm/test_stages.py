"""Tests for the five pipeline stages from raw documents to tokens."""

from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.made_up import (
    CLASHING_COLUMNS,
    row_counts,
    replace_random_words,
    edge_case_documents,
    random_text,
    table,
    with_clashing_columns,
)
from wardlight.llm.queries import VOCABULARY_FILE
from wardlight.llm.tokenizer import Vocabulary

MENU = "home about contact"
QUESTION = random_text(500, 30)


def write_tables(spark, data_dir, texts, labels):
    rows = [
        (doc_id, text, "en", None if doc_id is None else "site", len(text or ""))
        for doc_id, text in texts
    ]
    docs_df = table(
        spark,
        rows,
        doc_id="long",
        text="string",
        lang="string",
        source="string",
        n_chars="long",
    )
    with_clashing_columns(docs_df).selectExpr("*", "'mine' AS n_words").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, labels, doc_id="long", quality="int", toxic="int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, [(1, QUESTION)], item_id="long", text="string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_stages_remove_expected_documents_and_interrupted_run_resumes(
    spark, tmp_path, monkeypatch
):
    clean = {i: random_text(i, 120) for i in range(100)}
    low_quality = {
        i: random_text(i, 120).upper().replace(" ", "!! ") for i in range(100, 140)
    }
    # "blorf" is a placeholder for a toxic word.
    toxic = {
        i: f"{random_text(i, 60)} you blorf {random_text(-i - 900, 60)}"
        for i in range(140, 180)
    }
    duplicates = {
        200: clean[50],
        201: replace_random_words(clean[51], 0, 1),
        202: f"{MENU}\n{clean[52]}",
    }
    contaminated = {300: f"{random_text(300, 90)} {QUESTION}"}
    texts = (
        clean
        | {i: f"{MENU}\n{clean[i]}" for i in range(20)}
        | low_quality
        | toxic
        | duplicates
        | contaminated
    )
    labels = [
        (i, int(i not in low_quality), int(i in toxic)) for i in range(180) if i % 4
    ]
    write_tables(spark, tmp_path, [*texts.items(), *edge_case_documents()], labels)

    def interrupt(*args):
        raise KeyboardInterrupt

    stages = list(corpus_pipeline.STAGES)
    run_dir = str(tmp_path / "run")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:3], (stages[3][0], interrupt)]
    )
    with pytest.raises(KeyboardInterrupt):
        corpus_pipeline.run(spark, str(tmp_path), run_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, interrupt) for name, _ in stages[:3]] + stages[3:],
    )
    token_rows = corpus_pipeline.run(spark, str(tmp_path), run_dir).collect()

    outputs = [spark.read.parquet(f"{run_dir}/{name}/*") for name, _ in stages[:4]]
    assert all(
        output.dtypes == spark.read.parquet(f"{tmp_path}/documents.parquet").dtypes
        for output in outputs
    )
    rows_by_stage = [output.collect() for output in outputs]
    ids_by_stage = [{row.doc_id for row in rows} & set(texts) for rows in rows_by_stage]
    assert ids_by_stage == [set(clean | duplicates | contaminated)] * 2 + [
        set(clean | contaminated),
        set(clean),
    ]
    assert {
        row.doc_id: row.text for row in rows_by_stage[-1] if row.doc_id in clean
    } == clean
    assert all(
        row.n_words == "mine" and all(row[name] == name for name in CLASHING_COLUMNS)
        for row in rows_by_stage[-1]
    )
    assert all(
        row.n_chars == len(row.text)
        for row in rows_by_stage[-1]
        if row.text is not None
    )
    vocabulary = Vocabulary.load(VOCABULARY_FILE)
    ids = vocabulary.encode(pa.array([row.text for row in rows_by_stage[-1]]))
    digests = [
        sha256(text.encode()).hexdigest() for text in vocabulary.decode(ids).to_pylist()
    ]
    expected = Counter(
        (row.doc_id, digest, *token_ids)
        for row, digest, token_ids in zip(rows_by_stage[-1], digests, ids.to_pylist())
    )
    assert (
        Counter((row.doc_id, row.decoded_sha256, *row.ids) for row in token_rows)
        == expected
    )


def test_each_stage_keeps_expected_edge_case_rows(spark, tmp_path):
    edge_cases = edge_case_documents()
    clean = [(i, random_text(i, 40)) for i in range(80)]
    # "blorf" is a placeholder for a toxic word.
    toxic = [(i, f"{random_text(i, 39)} blorf") for i in range(80, 160)]
    toxic_edge_cases = [(None, "blorf"), (9020, "blorf"), (9020, "blorf")]
    contaminated = [(None, QUESTION), (9008, QUESTION)]
    rows = [*clean, *toxic, *edge_cases, *toxic_edge_cases, *contaminated]
    write_tables(spark, tmp_path, rows, [(i, None, int(i >= 80)) for i in range(160)])
    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    edge_case_df = docs_df.filter("doc_id IS NULL OR doc_id NOT BETWEEN 0 AND 159")
    input_counts = Counter(edge_cases + toxic_edge_cases + contaminated)

    def run_stage(stage, df):
        return row_counts(
            stage(spark, df, str(tmp_path)), "doc_id", "text", passes_through=True
        )

    assert run_stage(corpus_pipeline.keep_good_documents, docs_df) == Counter(
        rows
    ) - Counter(toxic + toxic_edge_cases)
    stripped_counts = (
        input_counts - Counter(toxic_edge_cases[1:]) + Counter({(9020, ""): 2})
    )
    stripped_counts += Counter({(9008, ""): 2})
    assert run_stage(
        corpus_pipeline.drop_boilerplate_lines, edge_case_df
    ) == stripped_counts - Counter(edge_cases[7:9])
    duplicates = [
        *(edge_cases[i] for i in (6, 8, 10, 11, 16, 19)),
        *toxic_edge_cases[:2],
        contaminated[0],
    ]
    assert run_stage(
        corpus_pipeline.keep_one_of_each_group, edge_case_df
    ) == input_counts - Counter(duplicates)
    assert run_stage(
        corpus_pipeline.drop_benchmark_material, edge_case_df
    ) == input_counts - Counter(contaminated)
    tokens_df = corpus_pipeline.encode_tokens(
        spark, edge_case_df, str(tmp_path)
    ).selectExpr("doc_id", "n_tokens > 0 AS worded")
    assert row_counts(tokens_df, "doc_id", "worded") == Counter(
        (doc_id, bool((text or "").strip())) for doc_id, text in input_counts.elements()
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
