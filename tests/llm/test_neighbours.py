"""Tests for the one-bit quantized vector index, checked against exact nearest-neighbour search."""

import math
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import table, with_clashing_columns
from wardlight.llm import queries
from wardlight.llm.frames import Workspace
from wardlight.llm.neighbours import BitIndex, DistanceEstimator, Quantizer
from wardlight.sources.tables import read_table


def vectors_table(spark, rows):
    return with_clashing_columns(
        table(spark, rows, vec_id="long", embedding="array<double>")
    )


def check_and_compute_recall(results, rows, query_ids, k=10):
    """Validate every returned score and rank against the exact distances, and return recall@k."""
    vectors = {vec_id: np.array(vector, float) for vec_id, vector in rows}
    hits = 0
    for query_id in query_ids:
        distances = {
            i: np.linalg.norm(vector - vectors[query_id])
            for i, vector in vectors.items()
            if i != query_id
        }
        neighbours = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: (row.score, row.vec_id),
        )
        assert [row["rank"] for row in neighbours] == list(range(1, k + 1))
        assert [row.score for row in neighbours] == pytest.approx(
            [distances[row.vec_id] for row in neighbours], rel=1e-12
        )
        hits += len(
            {row.vec_id for row in neighbours}
            & set(sorted(distances, key=lambda i: (distances[i], i))[:k])
        )
    return hits / (k * len(query_ids))


def test_distance_estimates_are_unbiased_and_lower_bounds_hold():
    rng = np.random.default_rng(0)
    vectors = rng.normal(3, 1, (2_000, 100))
    query_vectors = rng.normal(3, 1, (50, 100))
    quantizer = Quantizer.around(vectors.mean(axis=0), seed=1)
    codes = pa.table(quantizer.encode(vectors))
    estimates, lower_bounds = np.stack(
        list(
            map(
                DistanceEstimator(quantizer, codes, sigmas=2.5).distances, query_vectors
            )
        ),
        axis=1,
    )
    exact = np.square(query_vectors[:, None] - vectors).sum(axis=2)
    assert len(codes["code"][0].as_py()) == 128 // 8
    assert abs(np.mean(estimates - exact)) < 0.002 * exact.mean()
    assert np.polyfit(exact.ravel(), estimates.ravel(), 1)[0] == pytest.approx(
        1, abs=0.02
    )
    assert np.mean(lower_bounds > exact) < 0.01


def test_recall_is_high_with_few_exact_distance_computations(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(0, 1, (60, 96))
    rows = list(
        enumerate(
            (
                centroids[rng.integers(60, size=12_000)]
                + rng.normal(5, 0.7, (12_000, 96))
            ).tolist()
        )
    )
    vectors = vectors_table(spark, rows)
    results = (
        BitIndex.build(vectors).search(vectors.filter("vec_id % 600 = 0")).collect()
    )
    assert check_and_compute_recall(results, rows, range(0, 12_000, 600)) >= 0.97
    assert (
        np.mean([row.measured for row in results])
        < 0.15 * len(rows) / spark.sparkContext.defaultParallelism
    )


def test_longer_codes_prune_more_low_dimensional_vectors_at_same_recall(spark):
    rows = list(enumerate(np.random.default_rng(3).normal(size=(16_000, 32)).tolist()))
    vectors = vectors_table(spark, rows)
    mean_rerank_counts = []
    for index in (BitIndex.build(vectors, least_bits=64), BitIndex.build(vectors)):
        results = index.search(vectors.filter("vec_id % 1000 = 0")).collect()
        assert check_and_compute_recall(results, rows, range(0, 16_000, 1000)) >= 0.97
        mean_rerank_counts.append(np.mean([row.measured for row in results]))
    assert mean_rerank_counts[1] < mean_rerank_counts[0] / 2


def test_recall_on_sample_data(spark, small_dir):
    rows = (
        read_table(spark, small_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    query_ids = [vec_id for vec_id, _ in rows if vec_id % 100 == 0]
    assert (
        check_and_compute_recall(
            queries.nearest_vectors(spark, small_dir).collect(), rows, query_ids
        )
        >= 0.95
    )


def test_breaks_ties_by_smallest_id_across_tiles(any_spark):
    rng = np.random.default_rng(2)
    rows = [
        (i, [1.0, 2.0, 3.0] if i % 3 == 0 else rng.normal(size=3).tolist())
        for i in range(150)
    ]
    vectors = vectors_table(any_spark, rows)
    assert (
        check_and_compute_recall(
            BitIndex.build(vectors).search(vectors.filter("vec_id < 40")).collect(),
            rows,
            range(40),
        )
        == 1
    )


def test_queries_only_match_vectors_of_same_dimension(spark):
    rng = np.random.default_rng(4)
    rows_3d, rows_4d = (
        [(i, rng.normal(size=dim).tolist()) for i in ids]
        for dim, ids in ((3, range(60)), (4, range(60, 110)))
    )
    vectors = vectors_table(spark, rows_3d + rows_4d)
    results = (
        BitIndex.build(vectors)
        .search(vectors_table(spark, [rows_3d[0], rows_4d[40], (200, [1.0])]))
        .collect()
    )
    assert (
        check_and_compute_recall(results, rows_3d, [0])
        == check_and_compute_recall(results, rows_4d, [100])
        == 1
        and len(results) == 20
    )


def test_index_is_not_shuffled_with_multiple_query_batches(
    piecemeal_spark, monkeypatch, capsys
):
    rows = list(enumerate(np.random.default_rng(5).normal(size=(1_500, 16)).tolist()))
    index = BitIndex.build(vectors_table(piecemeal_spark, rows))
    original_result = Workspace.result
    monkeypatch.setattr(
        Workspace,
        "result",
        lambda workspace, df: df.explain("formatted") or original_result(workspace, df),
    )
    results = index.search(vectors_table(piecemeal_spark, rows[::100])).collect()
    shuffle_inputs = re.findall(r"\) Exchange\n(Input .*)", capsys.readouterr().out)
    assert len(shuffle_inputs) == 5 and not any(
        "embedding" in columns or "code" in columns for columns in shuffle_inputs
    )
    assert check_and_compute_recall(results, rows, range(0, 1_500, 100)) >= 0.97


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 1.0]),
        (10, [3.0, 4.0]),
        (11, [6.0, 8.0]),
        (11, [6.0, 8.0]),
    ]
    rows.append((12, [1.0, 2.0, 3.0]))
    vectors = vectors_table(spark, rows)
    results = BitIndex.build(vectors).search(vectors).drop("measured").collect()
    assert sorted(map(tuple, results)) == [
        (10, 1, 11, 5.0),
        (10, 2, 11, 5.0),
        (11, 1, 10, 5.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    vectors = vectors_table(spark, rows)
    assert BitIndex.build(vectors).search(vectors).collect() == []
