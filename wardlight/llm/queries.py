"""Queries that run the corpus operators on ``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels``.

Each query summarises a whole table in a few columns, with digests in place of texts. Where the result can be
expressed in SQL, an equivalent DuckDB statement is defined next to the query.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    get,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    when,
)

from wardlight.llm import tokenizer
from wardlight.llm.boilerplate import remove_boilerplate
from wardlight.llm.captures import assemble_captures, resolve_revisits
from wardlight.llm.decontamination import find_contamination
from wardlight.llm.language_model import score_documents
from wardlight.llm.licence_templates import NAME_TEMPLATES
from wardlight.llm.licences import scan_licences
from wardlight.llm.near_duplicates import SimilaritySettings, near_duplicates
from wardlight.llm.neighbours import BitIndex
from wardlight.llm.periodic_runs import collapse_runs
from wardlight.llm.personal_data import find_personal_data
from wardlight.llm.quality import co_train
from wardlight.llm.repeated_passages import remove_repeated_passages
from wardlight.llm.resampling import ResamplingConfig, compute_importance_scores
from wardlight.llm.warc import read_warc, write_warc
from wardlight.runtime import create_scratch_dir, spread
from wardlight.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"

_PATTERN_KINDS = ("email", "ip", "card", "phone")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"), "doc_id")


def _words_digest() -> Column:
    """Return the SHA-256 of the words in ``text``, joined by single spaces."""
    return sha2(
        trim(regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\x09-\x0D]", " ")), 256
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files to a new ``output_dir/pages``, read them back, and report each assembled capture."""
    output_dir = f"{output_dir or create_scratch_dir(spark, 'archives')}/pages"
    write_warc(read_table(spark, data_dir, "pages"), output_dir)
    return resolve_revisits(
        assemble_captures(read_warc(spark, output_dir, payloads=False))
    ).selectExpr(
        "bigint(metadata[0].fields['page-id']) AS page_id",
        "coalesce(original.response.payload_bytes, response.payload_bytes) AS payload_bytes",
        "coalesce(original.response.payload_digest, response.payload_digest) AS payload_digest",
        "response.type AS record_type",
        "bigint(original.metadata[0].fields['page-id']) AS refers_to",
        "requests[0].target_uri AS requested_uri",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and a Jaccard threshold of 0.8."""
    return near_duplicates(
        _read_documents(spark, data_dir),
        SimilaritySettings(shingle_words=4, similarity=0.8),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the kinds that need no context keyword."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*_PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return (
        BitIndex.build(vectors)
        .search(vectors.filter("vec_id % 100 = 0"), k=10)
        .drop("measured")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's log-probability under a trigram model fitted on a 90% training split."""
    return score_documents(
        _read_documents(spark, data_dir), crc32(col("doc_id").cast("string")) % 10 != 0
    )


REPEATED_PASSAGE_REPORT_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS MATERIALIZED (
    SELECT row, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position, len(words) AS n FROM texts
), windows AS (
    SELECT *, CASE WHEN position + 49 <= n THEN string_agg(word, ' ') OVER ahead END AS passage FROM words
    WINDOW ahead AS (PARTITION BY row ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), repeats AS (
    SELECT *, passage IS NOT NULL AND doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY passage) AS repeated
    FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY row ORDER BY position ROWS 49 PRECEDING) AS removed FROM repeats
)
SELECT texts.doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (row)
GROUP BY row, texts.doc_id
"""


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages and report each document's removed word count and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(_read_documents(spark, data_dir), width=50)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _words_digest().alias("kept_sha256")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's BPE token count, with digests of the token ids and the decoded text."""
    vocabulary = tokenizer.Vocabulary.load(VOCABULARY_FILE, tokenizer_dir)
    return tokenizer.round_trip(_read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH pages AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, source, text, count(*) OVER (PARTITION BY source) AS site_pages
    FROM documents
), lines AS (
    SELECT row, source, site_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS position
    FROM (SELECT *, string_split(text, chr(10)) AS lines FROM pages)
), counted AS (
    SELECT *, count(DISTINCT row) OVER (PARTITION BY source, bare) AS holders
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM lines)
), cleaned AS (
    SELECT row, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
        coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '') AS text
    FROM (SELECT *, bare <> '' AND holders > 1 AND holders / site_pages > 0.02 AS dropped FROM counted)
    GROUP BY row
)
SELECT doc_id, source, coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped, 0) AS n_dropped, cleaned.text
FROM pages LEFT JOIN cleaned USING (row)
"""


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated lines that occur in more than 2% of the documents from the same source."""
    cleaned = remove_boilerplate(
        read_table(spark, data_dir, "documents"), site="source"
    )
    return cleaned.select("doc_id", "source", "n_lines", "n_dropped", "text")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, with a digest of the matched item ids."""
    flagged = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return flagged.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities, and whether to keep it."""
    docs = _read_documents(spark, data_dir)
    scored = co_train(docs, read_table(spark, data_dir, "labels")).score(docs)
    return scored.select("doc_id", "quality_score", "toxic_score", "keep")


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count, its top run, and digests of all runs and the remaining words.

    The top run has the most repetitions, with ties going to the first. It is null for a document without runs.
    """

    def pick_more_repetitive(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    lines = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    collapsed = collapse_runs(docs.select("doc_id", "text"))
    return collapsed.withColumn(
        "top", aggregate("runs", get("runs", 0), pick_more_repetitive)
    ).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "top.*",
        expr("1000 * top.length DIV top.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        _words_digest().alias("collapsed_sha256"),
    )


_ALPHANUMERIC_WORDS_SQL = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

IMPORTANCE_SAMPLE_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, wanted, {_ALPHANUMERIC_WORDS_SQL} AS words
    FROM (SELECT doc_id, text, false AS wanted FROM documents UNION ALL SELECT NULL, text, true FROM benchmark)
), words AS MATERIALIZED (
    SELECT row, wanted, unnest(words) AS word FROM texts
), bits AS (
    SELECT word, encode(word)::BIT AS bits FROM words GROUP BY word
), buckets AS MATERIALIZED (
    -- CRC-32, bit by bit, with its reflected polynomial.
    SELECT word, xor(4294967295, list_reduce(
        [get_bit(bits, xor(i, 7)::INT)::BIGINT FOR i IN range(bit_length(bits))],
        lambda crc, b: xor(crc >> 1, xor(crc & 1, b) * 3988292384), 4294967295
    )) % 10000 AS bucket FROM bits
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 1e4) / ((s + 1) * (sum(t) OVER () + 1e4)))) AS gain
    FROM (SELECT bucket, count_if(wanted) AS t, count_if(NOT wanted) AS s FROM words NATURAL JOIN buckets GROUP BY ALL)
), weights AS (
    SELECT row, floor(sum(gain) / count(*))::BIGINT AS mean_gain FROM words NATURAL JOIN buckets NATURAL JOIN gains
    GROUP BY row
), scores AS (
    SELECT doc_id, len(words) AS n_features, coalesce(mean_gain, 0) AS weight, n_features >= 20 AS eligible,
        (('0x' || sha256(concat('2024:', doc_id))[:8])::BIGINT + 0.5e0) / 4294967296 AS uniform,
        weight + floor(-1000 * ln(-ln(uniform)))::BIGINT AS score
    FROM texts LEFT JOIN weights USING (row) WHERE NOT wanted
)
SELECT doc_id, n_features, weight, score, CASE WHEN eligible AND 10 * place <= peers THEN place END AS rank
FROM (
    SELECT *, row_number() OVER (PARTITION BY eligible ORDER BY score DESC, doc_id) AS place,
        count(*) OVER (PARTITION BY eligible) AS peers
    FROM scores
)
"""


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's unigram importance weight against the benchmark, and rank the 10% sampled by weight."""
    target = read_table(spark, data_dir, "benchmark")
    return compute_importance_scores(
        _read_documents(spark, data_dir), target, ResamplingConfig(longest_gram=1)
    )


LICENCE_MENTIONS_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents
), phrases AS (
    SELECT row, position, string_agg(word || ' ', '') OVER ahead AS phrase
    FROM (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS position FROM texts)
    WINDOW ahead AS (PARTITION BY row ORDER BY position ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
), names(name, label) AS (
    VALUES ('gnu general public license', 'gpl'), ('apache license', 'apache'), ('cc by', 'cc-by'),
        ('mit license', 'mit')
), mentions AS (
    SELECT row, position, label FROM phrases JOIN names ON starts_with(phrase, name || ' ')
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(position) AS first_word, max(position) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN mentions USING (row)
GROUP BY row, doc_id, len(words)
"""


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions one of four common licences, all its labels, and its best match score."""
    scanned = scan_licences(_read_documents(spark, data_dir).select("doc_id", "text"))
    return scanned.withColumn(
        "names",
        F.filter("matches", lambda match: match["template"] < len(NAME_TEMPLATES)),
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(names)) AS n_base",
        "array_min(names.start) AS first_word",
        "array_max(names.start) AS last_word",
        "array_join(sort_array(array_distinct(names.label)), ',') AS base_labels",
        "array_join(licences, ',') AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
    )
