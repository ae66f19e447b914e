"""Document scoring with an n-gram language model trained on the corpus itself.

All n-grams of all training documents are counted; nothing is pruned or sampled. The counts stay sharded across the
cluster. Each block of documents fetches the counts for its own n-grams, builds that part of the backoff automaton and
runs its documents through it.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from wardlight.functions.arrow import Batches
from wardlight.llm.automaton import END, BackoffAutomaton, Smoothing, build_ngrams
from wardlight.llm.blocks import Block, count_words, word_blocks
from wardlight.llm.frames import Workspace, union_all
from wardlight.llm.shards import MESSAGE_SCHEMA, Shards, unpack_totals
from wardlight.llm.words import combine_hashes

# Unigrams use the full hash. About one longer n-gram in a hundred million collides and shares its count with another.
_WORD_KEY_BITS = 64
_GRAM_KEY_BITS = 48
_END_HASH = 0x5BD1E9955BD1E995


def score_documents(
    docs: DataFrame,
    train_filter: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
) -> DataFrame:
    """Score every document with a model of the given ``order``, trained on the rows where ``train_filter`` is true.

    Texts are split on ASCII whitespace, with A-Z lower-cased, and one end token is appended. Returns one
    row per input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (the unigram log10 probability), ``score`` (the model's
    log10 probability) and ``perplexity``. Other columns are ignored.

    A null or empty text is just the end token. Rows where ``train_filter`` is null are held out. Duplicate rows are
    counted and scored once per occurrence. Without any training rows every token is unknown and every score is 0.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    passthrough = [
        col("doc_id").cast("long").alias("doc_id"),
        coalesce(~train_filter, lit(True)).alias("held_out"),
    ]
    with Workspace(spark, "language-model") as work:
        blocks = work.result(word_blocks(docs, passthrough, lower=True))
        num_words = count_words(blocks)
        shards = [
            Shards.holding(spark, num_words, _GRAM_KEY_BITS if n else _WORD_KEY_BITS)
            for n in range(order)
        ]
        # Count one n-gram length at a time, so that only one of the large shuffles is on disk at once.
        counts = [
            work.result(_corpus_counts(blocks, shards[:length]))
            for length in range(1, order + 1)
        ]
    num_tokens, vocab_size = (
        total or 0
        for total in counts[0].selectExpr("sum(tally[0])", "sum(tally[1])").first()
    )

    def score_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = Block(rows)
        ngrams = _BlockNGrams(block, shards)
        totals = [
            ngrams.in_gram_order(
                n, unpack_totals(responses.filter(pc.field("length") == n + 1))
            )
            for n in range(order)
        ]

        def compute_scores(length: int) -> np.ndarray:
            automaton = BackoffAutomaton(
                ngrams.levels[:length],
                totals[:length],
                num_tokens,
                vocab_size,
                smoothing,
            )
            return ngrams.per_document(automaton.read(ngrams.tokens))

        model_scores = compute_scores(order)
        return pa.table(
            {
                "doc_id": block.carried("doc_id"),
                "held_out": block.carried("held_out"),
                "n_tokens": ngrams.lengths,
                "n_known": ngrams.per_document(np.minimum(totals[0], 1)[ngrams.tokens]),
                "train_tokens": np.full(len(ngrams.lengths), num_tokens),
                "base_score": compute_scores(1),
                "score": model_scores,
                "perplexity": 10 ** (-model_scores / ngrams.lengths),
            }
        )

    block_groups, count_groups = (
        shards[0].grouped(df, "block")
        for df in (blocks, union_all(counts).drop("tally"))
    )
    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double, perplexity double"
    )
    return block_groups.cogroup(count_groups).applyInArrow(score_block, schema)


class _BlockNGrams:
    """A block's tokens and distinct n-grams, with the hash keys that the shards count them by."""

    def __init__(self, block: Block, shards: list[Shards]):
        bounds = block.bounds()
        self.lengths = np.diff(bounds) + 1
        self.tokens = np.insert(block.words() + 1, bounds[1:], END)
        self.levels, self.ending = build_ngrams(self.tokens, len(shards))
        hashes = [np.insert(block.vocabulary().hashes(), END, _END_HASH)]
        for level in self.levels[1:]:
            hashes.append(
                combine_hashes(hashes[-1][level.history], hashes[0][level.label])
            )
        self.keys = [
            level_shards.keys(level_hashes)
            for level_shards, level_hashes in zip(shards, hashes)
        ]

    def longest_counts(self, doc_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted keys of the highest-order n-grams and their counts over the documents in ``doc_mask``."""
        ngram_ids = self.ending[-1][np.repeat(doc_mask, self.lengths)]
        key_order = np.argsort(self.keys[-1])
        return (
            self.keys[-1][key_order],
            np.bincount(ngram_ids[ngram_ids >= 0], minlength=len(key_order))[key_order],
        )

    def in_gram_order(self, depth: int, values_by_key: np.ndarray) -> np.ndarray:
        """Reorder values from ascending key order to n-gram order."""
        values_by_ngram = np.empty_like(values_by_key)
        values_by_ngram[np.argsort(self.keys[depth])] = values_by_key
        return values_by_ngram

    def per_document(self, token_values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each document."""
        return np.add.reduceat(token_values, np.cumsum(self.lengths) - self.lengths)


def _corpus_counts(blocks: DataFrame, shards: list[Shards]) -> DataFrame:
    """Return training counts for each block's highest-order n-grams. ``tally`` holds the total and distinct counts."""

    def count_ngrams(batches: Batches) -> Batches:
        for block in Block.each(batches):
            ngrams = _BlockNGrams(block, shards)
            train_mask = ~block.carried("held_out").to_numpy(zero_copy_only=False)
            yield shards[-1].messages(*ngrams.longest_counts(train_mask), block.number)

    def sum_by_key(
        keys: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, list[int]]:
        ngram_ids, _ = pd.factorize(keys)
        totals = np.bincount(ngram_ids, counts).astype(np.int64)
        return totals[ngram_ids], [totals.sum(), np.count_nonzero(totals)]

    return (
        shards[-1]
        .answers(blocks.mapInArrow(count_ngrams, MESSAGE_SCHEMA), sum_by_key)
        .withColumn("length", lit(len(shards)))
    )
