"""Select the subset of a corpus that resembles a target dataset using importance resampling (Xie et al., 2023).

Word n-grams are hashed into buckets. Each bucket gets the log-ratio of its frequencies in the target and the corpus,
and a document's weight is the mean log-ratio of its n-grams. Gumbel top-k sampling then selects documents without
replacement, in proportion to the exponential of their weights. Log-ratios, weights and scores are scaled by 1000.

Texts are read once and never shuffled. Their bucket ids are materialized, counted in one pass and scored in another.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    expr,
    floor,
    isnull,
    lit,
    ln,
    monotonically_increasing_id,
    sha2,
    spark_partition_id,
    substring,
    when,
)

from wardlight.functions.arrow import Batches
from wardlight.llm.checksums import ngram_checksums
from wardlight.llm.frames import (
    Workspace,
    join_lookup,
    aliased_columns,
    chunked_arrow_udf,
    row_keys,
    unused_name,
)
from wardlight.llm.words import counts_to_offsets, slices_by_size
from wardlight.operators.joins import attach
from wardlight.operators.ordering import with_rank
from wardlight.runtime import create_small_dataframe

_SCORE_SCALE = 1000

# The driver and every task keep one value per bucket in memory.
_MAX_BUCKETS = 1 << 22


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings for importance resampling.

    N-grams of up to ``longest_gram`` words are hashed into ``buckets`` buckets. ``share`` is the sampling fraction
    among documents with at least ``least_words`` words.
    """

    longest_gram: int = 2
    buckets: int = 10_000
    share: float = 0.1
    least_words: int = 20
    seed: int = 2024

    def __post_init__(self):
        if not (
            self.longest_gram > 0
            and 0 < self.buckets <= _MAX_BUCKETS
            and 0 <= self.share <= 1
        ):
            raise ValueError(f"out of range: {self}")

    @property
    def least_features(self) -> int:
        """The number of n-grams in a document with exactly ``least_words`` words."""
        return sum(
            max(0, self.least_words - offset) for offset in range(self.longest_gram)
        )

    @property
    def bucket_type(self) -> np.dtype:
        """The smallest dtype that can hold every bucket id."""
        return np.min_scalar_type(self.buckets - 1)

    def quota(self, num_eligible: int) -> int:
        """Return the sample size. ``share`` is parsed from its decimal string to avoid floating-point error."""
        return math.floor(Fraction(str(self.share)) * num_eligible)


def compute_importance_scores(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (null unless sampled) per row of ``docs``.

    ``target`` needs a ``text`` column; extra columns in either input are ignored. Words are runs of digits, ASCII
    letters and non-ASCII characters, with A-Z lowercased. N-grams are bucketed by the CRC-32 of their space-joined
    words. Frequencies are computed over all rows of both inputs with add-one smoothing, so an empty target is uniform.

    A null or empty text has no n-grams and a weight of 0. The noise depends only on the seed and ``doc_id``, with null
    treated as an empty string. Ties are broken by ascending id, nulls last. Duplicate rows are counted and ranked
    individually.
    """
    return _score_and_rank(docs, target, config).drop("text_hash")


def resample(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return the rows of ``docs`` sampled by ``compute_importance_scores``, with all their columns.

    Rows with the same id and text are kept or dropped together, even if the sample cutoff falls between them.
    """
    keys = row_keys()
    marker_col = unused_name(docs, "drawn")
    with Workspace(docs.sparkSession, "resampling") as workspace:
        sampled_keys = workspace.result(
            _score_and_rank(docs, target, config)
            .filter("rank IS NOT NULL")
            .select(*keys)
            .distinct()
        )
    joined = join_lookup(
        docs, sampled_keys, keys, marker_col, spread_by=spark_partition_id()
    )
    return joined.filter(col(marker_col).isNotNull()).drop(marker_col)


def _score_and_rank(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig
) -> DataFrame:
    spark = docs.sparkSession

    def hash_to_buckets(texts: pa.Array) -> pa.Array:
        checksums, offsets = ngram_checksums(texts, config.longest_gram)
        buckets = (checksums % config.buckets).astype(config.bucket_type)
        buffers = [
            None,
            pa.py_buffer(offsets * buckets.itemsize),
            pa.py_buffer(buckets),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), buffers)

    buckets = chunked_arrow_udf(spark, hash_to_buckets, pa.binary())("text").alias(
        "buckets"
    )
    with Workspace(spark, "resampling") as workspace:
        hashed = workspace.table(docs.select(*aliased_columns(row_keys()), buckets))
        log_ratios = compute_bucket_log_ratios(
            _bucket_counts(hashed, config),
            _bucket_counts(target.select(buckets), config),
        )

        def compute_weights(packed: pa.Array) -> pa.Array:
            counts = pc.binary_length(packed).to_numpy() // config.bucket_type.itemsize
            totals = np.diff(
                counts_to_offsets(log_ratios[_unpack_buckets(packed, config)])[
                    counts_to_offsets(counts)
                ]
            )
            return pa.array(totals // np.maximum(counts, 1))

        weighted = hashed.select(
            *row_keys(),
            expr(
                f"octet_length(buckets) DIV {config.bucket_type.itemsize} AS n_features"
            ),
            chunked_arrow_udf(spark, compute_weights, pa.int64())("buckets").alias(
                "weight"
            ),
        )
        score_columns = {
            "score": col("weight") + _gumbel_noise(config.seed),
            "place": monotonically_increasing_id(),
        }
        return _with_ranks(
            workspace.result(weighted.withColumns(score_columns)), config
        )


def _unpack_buckets(packed: pa.Array, config: ResamplingConfig) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), config.bucket_type)


def _bucket_counts(hashed: DataFrame, config: ResamplingConfig) -> list[int]:
    """Count the n-grams in each bucket. Each task pre-aggregates its rows, so frequent words do not cause skew."""

    def count_partition(batches: Batches) -> Batches:
        totals = np.zeros(config.buckets, np.int64)
        for packed in (batch["buckets"] for batch in batches):
            for chunk in slices_by_size(packed):
                totals += np.bincount(
                    _unpack_buckets(packed[chunk], config), minlength=config.buckets
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "grams": totals[totals > 0]}
        )

    partial_counts = hashed.select("buckets").mapInArrow(
        count_partition, "bucket long, grams long"
    )
    counts = dict(partial_counts.groupBy("bucket").sum("grams").collect())
    return [counts.get(bucket, 0) for bucket in range(config.buckets)]


def compute_bucket_log_ratios(corpus: list[int], target: list[int]) -> np.ndarray:
    """Return each bucket's log-ratio of smoothed target to corpus frequency, scaled by 1000 and rounded down."""
    corpus_size = sum(corpus) + len(corpus)
    target_size = sum(target) + len(target)
    ratios = (
        (target_count + 1.0) * corpus_size / ((corpus_count + 1.0) * target_size)
        for corpus_count, target_count in zip(corpus, target)
    )
    return np.array([math.floor(_SCORE_SCALE * math.log(ratio)) for ratio in ratios])


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-_SCORE_SCALE * ln(-ln(uniform)))


def _with_ranks(scored: DataFrame, config: ResamplingConfig) -> DataFrame:
    """Rank the top rows without a global sort, by adding each row's position among ties to the count of higher scores.

    Scores are logarithms scaled by 1000, so even the largest corpus has only tens of thousands of distinct values.
    Their histogram determines the cutoff score, and only rows at or above the cutoff are shuffled.
    """
    is_eligible = col("n_features") >= config.least_features
    score_counts = sorted(
        scored.filter(is_eligible).groupBy("score").count().collect(), reverse=True
    )
    *rank_offsets, num_eligible = counts_to_offsets(
        [count for _, count in score_counts]
    ).tolist()
    sample_size = config.quota(num_eligible)
    offset_rows = [
        {"score": score, "above": offset}
        for (score, _), offset in zip(score_counts, rank_offsets)
        if offset < sample_size
    ]

    is_candidate = (
        is_eligible & (col("score") >= offset_rows[-1]["score"])
        if offset_rows
        else lit(False)
    )
    candidates = scored.filter(is_candidate).withColumn("unnamed", isnull("doc_id"))
    ranked_within_score = with_rank(
        candidates, ["score"], ["unnamed", *row_keys(), "place"], "among_equals"
    )
    offsets_df = create_small_dataframe(
        scored.sparkSession, offset_rows, {"score": "long", "above": "long"}
    )
    rank = col("above") + col("among_equals")
    ranked = attach(
        ranked_within_score, offsets_df, ["score"], spread_by=["place"]
    ).withColumn("rank", when(rank <= sample_size, rank))
    unranked = scored.filter(~is_candidate).withColumn("rank", lit(None).cast("long"))
    return unranked.unionByName(ranked.select(*unranked.columns)).drop("place")
