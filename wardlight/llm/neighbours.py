"""Approximate nearest neighbour search using randomly rotated one-bit codes (RaBitQ; Gao and Long, 2024).

Each vector is centred, randomly rotated and quantized to its sign bits plus two scalars: its distance from the centroid
and its cosine similarity to its sign vector. These give an unbiased estimate of its inner product with any query, with
an error bound. Exact distances are computed only for vectors whose bound does not rule them out of the current top k.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array_size, col, expr, lit, pmod, row_number

from wardlight.functions.arrow import Batches, coalesce_batches
from wardlight.llm.frames import Workspace, union_all
from wardlight.llm.limits import VECTOR_BYTES
from wardlight.runtime import create_small_dataframe, spread

_QUERY_BITS = 4
_ROUNDING_TOLERANCE = 1e-9

_NEIGHBOUR_SCHEMA = (
    "query_id long, query_hash long, vec_id long, score double, measured long"
)
_RESULT_TYPES = {
    "query_id": "long",
    "rank": "int",
    "vec_id": "long",
    "score": "double",
    "measured": "long",
}


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return (
        lists.flatten()
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(lists), -1)
    )


@dataclass(frozen=True)
class Quantizer:
    """Binary quantizer defined by a centroid and a random rotation with one output dimension per code bit."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centroid: np.ndarray, seed: int, least_bits: int = 64) -> Self:
        """Create a quantizer for ``centroid``. Codes are padded to whole 64-bit words, which only improves accuracy."""
        num_bits = 64 * math.ceil(max(1, least_bits, len(centroid)) / 64)
        q, r = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((num_bits, len(centroid)))
        )
        return cls(centroid, (q * np.sign(np.diag(r))).T)

    def directions(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's distance from the centroid and its rotated unit direction."""
        rotated = (vectors - self.centre) @ self.rotation
        radii = np.linalg.norm(rotated, axis=1)
        rotated[radii == 0, 0] = 1
        return radii, rotated / np.where(radii == 0, 1, radii)[:, None]

    def encode(self, vectors: np.ndarray) -> dict[str, object]:
        """Encode each vector as packed sign bits and two correction scalars."""
        radii, directions = self.directions(vectors)
        codes = [row.tobytes() for row in np.packbits(directions > 0, axis=1)]
        alignment = np.abs(directions).sum(axis=1) / math.sqrt(directions.shape[1])
        return {
            "code": pa.array(codes, pa.binary()),
            "radius": radii,
            "alignment": np.minimum(alignment, 1),
        }


class DistanceEstimator:
    """Estimates squared distances from a query to encoded vectors using only their packed codes and scalars."""

    def __init__(self, quantizer: Quantizer, codes: pa.Table, sigmas: float):
        self._quantizer = quantizer
        self._sigmas = sigmas
        self._radii = codes["radius"].to_numpy()
        self._words = (
            np.frombuffer(b"".join(codes["code"].to_pylist()), np.uint64)
            .reshape(len(codes), -1)
            .T.copy()
        )
        alignment = codes["alignment"].to_numpy()
        num_bits = 64 * len(self._words)
        self._sign_sums = 2.0 * np.bitwise_count(self._words).sum(axis=0) - num_bits
        self._correction = 1 / (alignment * math.sqrt(num_bits))
        self._variance = (1 - alignment**2) * num_bits / (num_bits - 1)

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return estimated squared distances and lower bounds that hold within ``sigmas`` standard deviations.

        The query is quantized to a few bits per component, so its inner product with a code takes a few popcounts.
        """
        (radius,), (direction,) = self._quantizer.directions(query[None])
        min_value = direction.min()
        step = np.ptp(direction) / (2**_QUERY_BITS - 1) or 1.0
        levels = np.rint((direction - min_value) / step).astype(np.uint8)
        dot_products = np.zeros(len(self._radii), np.int32)
        for bit in range(_QUERY_BITS):
            bit_plane = np.packbits(levels >> bit & 1).view(np.uint64)
            dot_products += (
                np.bitwise_count(self._words & bit_plane[:, None]).sum(
                    axis=0, dtype=np.int32
                )
                << bit
            )
        signed_dots = (
            step * (2 * dot_products - int(levels.sum())) + min_value * self._sign_sums
        )
        error = self._sigmas * np.sqrt(self._variance + len(direction) * step**2 / 12)
        sum_squares = radius**2 + self._radii**2
        scale = 2 * radius * self._radii * self._correction
        return sum_squares - scale * signed_dots, sum_squares * (
            1 - _ROUNDING_TOLERANCE
        ) - scale * (signed_dots + error)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    df = vectors.select(
        col("vec_id").cast("long"), "embedding", array_size("embedding").alias("width")
    )
    return df.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )


@dataclass(frozen=True)
class Codebook:
    """Centroids keyed by vector width, with the parameters needed to rebuild their quantizers."""

    centres: Mapping[int, np.ndarray]
    seed: int
    least_bits: int

    def quantizer(self, width: int) -> Quantizer:
        """Return the quantizer for vectors with ``width`` dimensions."""
        return Quantizer.around(self.centres[width], self.seed, self.least_bits)


def _split_by_width(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for width in batch["width"].unique().to_pylist():
            yield width, batch.filter(batch["width"].to_numpy() == width)


@dataclass(frozen=True)
class BitIndex:
    """Vector index that stores each valid input row with its ``width``, ``code``, ``radius`` and ``alignment``."""

    codebook: Codebook
    rows: DataFrame

    @classmethod
    def build(cls, vectors: DataFrame, seed: int = 0, least_bits: int = 256) -> Self:
        """Index ``vectors`` (``vec_id``, ``embedding``), centred on their mean. Other columns are ignored.

        A code has one bit per dimension. Error bounds shrink with the square root of the code length, so
        low-dimensional vectors are rotated into ``least_bits`` dimensions, leaving far fewer candidates to rerank.

        Rows with a null id are skipped, as are vectors that are null, empty, all zero, or contain a null or non-finite
        component. Distance is undefined across widths, so each width is indexed and searched separately.
        """
        valid_df = _filter_valid_vectors(vectors)

        def sum_batches(batches: Batches) -> Batches:
            for width, batch in _split_by_width(batches):
                totals = {
                    "axis": np.arange(width),
                    "total": _to_matrix(batch["embedding"]).sum(axis=0),
                }
                yield pa.record_batch(
                    {"width": [width] * width} | totals | {"rows": [len(batch)] * width}
                )

        partial_sums = valid_df.drop("vec_id").mapInArrow(
            sum_batches, "width long, axis long, total double, rows long"
        )
        means = (
            partial_sums.groupBy("width", "axis")
            .agg(expr("sum(total) / sum(rows) AS centre"))
            .toArrow()
            .to_pandas()
        )
        centroids = {
            width: axes.sort_values("axis").centre.to_numpy()
            for width, axes in means.groupby("width")
        }
        codebook = Codebook(centroids, seed, least_bits)

        def encode(batches: Batches) -> Batches:
            get_quantizer = lru_cache(4)(codebook.quantizer)
            for width, batch in _split_by_width(batches):
                columns = {name: batch[name] for name in batch.column_names}
                yield pa.record_batch(
                    columns
                    | get_quantizer(width).encode(_to_matrix(batch["embedding"]))
                )

        embedding_type = valid_df.schema["embedding"].dataType.simpleString()
        schema = f"vec_id long, embedding {embedding_type}, width int, code binary, radius double, alignment double"
        with Workspace(vectors.sparkSession, "bit-index") as workspace:
            return cls(
                codebook,
                workspace.result(spread(valid_df, "vec_id").mapInArrow(encode, schema)),
            )

    def search(self, queries: DataFrame, k: int = 10, sigmas: float = 2.5) -> DataFrame:
        """Find each query's ``k`` nearest neighbours by Euclidean distance, excluding rows with the query's own id.

        Returns ``query_id``, ``rank``, ``vec_id``, ``score`` (the exact distance) and ``measured``, the number of
        vectors that passed pruning and were reranked in that neighbour's task. Ties are broken by the smaller
        ``vec_id``. A true neighbour is missed only if overestimated by more than ``sigmas`` standard deviations.

        Invalid queries (see ``build``) are skipped and the rest are deduplicated. Duplicate index rows count as
        separate neighbours. The index is never shuffled. Queries are counted and then broadcast in batches of
        bounded size, so neither side has to fit on one machine.
        """
        spark, results = self.rows.sparkSession, []
        with Workspace(spark, "neighbours") as workspace:
            queries = workspace.table(
                _filter_valid_vectors(queries)
                .distinct()
                .selectExpr("*", "xxhash64(*) AS query_hash")
            )
            counts = dict(queries.groupBy("width").count().collect())
            for width in counts.keys() & self.codebook.centres.keys():
                quantizer, matches_width = (
                    self.codebook.quantizer(width),
                    col("width") == width,
                )
                batch_size = max(
                    1,
                    VECTOR_BYTES.of(spark)
                    // (8 * (quantizer.rotation.shape[1] + 2 * k)),
                )
                num_batches = math.ceil(counts[width] / batch_size)
                for batch_id in range(num_batches):
                    query_batch = queries.where(
                        matches_width
                        & (pmod("query_hash", lit(num_batches)) == batch_id)
                    )
                    query_batch = spark.sparkContext.broadcast(
                        _Search(query_batch.toArrow(), quantizer, k, sigmas, batch_size)
                    )
                    results.append(
                        workspace.result(
                            _top_k_neighbours(
                                self.rows.where(matches_width), query_batch, k
                            )
                        )
                    )
                    query_batch.destroy()
        return (
            union_all(results)
            if results
            else create_small_dataframe(spark, [], _RESULT_TYPES)
        )


def _top_k_neighbours(index_df: DataFrame, search: Broadcast, k: int) -> DataFrame:
    candidates = index_df.mapInArrow(
        lambda batches: search.value.nearest_in(batches), _NEIGHBOUR_SCHEMA
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "query_hash").orderBy("score", "vec_id")
    )
    return (
        candidates.withColumn("rank", rank)
        .where(col("rank") <= k)
        .select(*_RESULT_TYPES)
    )


@dataclass(frozen=True)
class _Search:
    """A query batch and its search parameters, broadcast to every task that scans the index."""

    asked: pa.Table
    quantizer: Quantizer
    k: int
    sigmas: float
    tile_rows: int

    def nearest_in(self, batches: Batches) -> Batches:
        """Yield each query's top k neighbours in a partition. Each tile tightens the pruning threshold for the next."""
        query_ids = self.asked["vec_id"].to_numpy()
        k = self.k
        if not len(query_ids):
            return
        queries = _to_matrix(self.asked["embedding"].combine_chunks())
        rerank_counts = np.zeros(len(query_ids), np.int64)
        neighbour_ids = [np.empty(0, np.int64)] * len(queries)
        scores = [np.empty(0)] * len(queries)
        for tile in coalesce_batches(filter(len, batches), self.tile_rows):
            estimator = DistanceEstimator(self.quantizer, tile, self.sigmas)
            ids = tile["vec_id"].to_numpy()
            vectors = _to_matrix(tile["embedding"].combine_chunks())
            for row, query in enumerate(queries):
                (estimates, lower_bounds), candidates = estimator.distances(
                    query
                ), np.flatnonzero(ids != query_ids[row])
                threshold = scores[row][-1] ** 2 if len(scores[row]) == k else np.inf
                if threshold == np.inf and len(candidates) > 4 * k:
                    shortlist = candidates[
                        np.argpartition(estimates[candidates], 4 * k)[: 4 * k]
                    ]
                    threshold = np.partition(
                        np.square(vectors[shortlist] - query).sum(axis=1), k - 1
                    )[k - 1]
                    lower_bounds[shortlist] = threshold
                candidates = candidates[~(lower_bounds[candidates] > threshold)]
                distances = np.append(
                    scores[row],
                    np.sqrt(np.square(vectors[candidates] - query).sum(axis=1)),
                )
                candidate_ids = np.append(neighbour_ids[row], ids[candidates])
                top_k = np.lexsort((candidate_ids, distances))[:k]
                neighbour_ids[row], scores[row] = candidate_ids[top_k], distances[top_k]
                rerank_counts[row] += len(candidates)
        rows = np.repeat(np.arange(len(queries)), list(map(len, neighbour_ids)))
        columns = [
            query_ids[rows],
            self.asked["query_hash"].to_numpy()[rows],
            *map(np.concatenate, (neighbour_ids, scores)),
        ]
        yield pa.record_batch(
            [*columns, rerank_counts[rows]],
            ["query_id", "query_hash", "vec_id", "score", "measured"],
        )
