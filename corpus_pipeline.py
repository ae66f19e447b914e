"""Five-stage pipeline from raw documents to training tokens. Each stage's output is materialized as Parquet.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains the ``documents``, ``labels`` and ``benchmark`` tables; ``$TOKENIZER_DIR`` contains the vocabulary.
See each stage's operator for how it handles nulls, empty and very long texts, ties, duplicate rows and empty tables.
Every stage except the last returns exactly its input columns, regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, struct

from wardlight.llm.boilerplate import remove_boilerplate
from wardlight.llm.decontamination import decontaminate
from wardlight.llm.near_duplicates import drop_near_duplicates
from wardlight.llm.quality import co_train
from wardlight.llm.queries import VOCABULARY_FILE
from wardlight.llm.tokenizer import Vocabulary, round_trip
from wardlight.runtime import build_session, create_scratch_dir, spread
from wardlight.sources import files
from wardlight.sources.tables import read_table


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, after a stage has shortened the text."""
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifier labels as low-quality or toxic."""
    return co_train(docs, read_table(spark, sf_dir, "labels")).filter(docs)


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines, detected per source. No documents are dropped."""
    cleaned = remove_boilerplate(
        docs.select(struct("*").alias("row"), "source", "text"), site="source"
    )
    return _recompute_n_chars(
        cleaned.select(col("row").withField("text", col("text")).alias("row")).select(
            "row.*"
        )
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (five-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def drop_benchmark_material(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove any benchmark passages from the rest."""
    return _recompute_n_chars(
        decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, the token count, the BPE ``ids`` and a hash of the decoded text.

    A training job can use ``decoded_sha256`` to verify that its vocabulary matches the one used for encoding.
    """
    return round_trip(docs, Vocabulary.load(VOCABULARY_FILE)).selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_material),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final output.

    Each stage writes under ``folder``, so an interrupted run resumes after its last completed stage. Use a separate
    folder for each version of the input. If ``folder`` is omitted, outputs are kept only until the application exits.
    """
    folder = folder or create_scratch_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        attempts = files.glob_paths(spark, folder, f"{name}/*")
        success_markers = files.glob_paths(spark, folder, f"{name}/*/_SUCCESS")
        path = (
            success_markers[0].removesuffix("/_SUCCESS")
            if success_markers
            else f"{folder}/{name}/attempt-{len(attempts)}"
        )
        if not success_markers:
            stage(spark, spread(docs, "doc_id"), sf_dir).write.parquet(path)
        docs = spark.read.parquet(files.escape_glob(path))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate, decontaminate and tokenize a corpus."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    tokens = run(
        build_session("corpus preparation"), arguments.data_dir, arguments.output_dir
    )
    tokens.agg(count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show()
