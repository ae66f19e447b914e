"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from wardlight.functions.arrow import Batches, coalesce_batches
from wardlight.llm.frames import Workspace
from wardlight.llm.limits import TASK_EDGES
from wardlight.operators.joins import attach


def connected_components(pairs: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``vertex`` and ``root`` (the smallest vertex in its component) for every non-root vertex.

    ``pairs`` is an edge list with two non-null integer columns. The number of iterations is logarithmic in component
    size. Before each one, the edges are counted and every task contracts a bounded chunk of them locally, terminating
    once all remaining edges fit in one chunk. Otherwise, a high-degree vertex's edges are only aggregated or joined.
    """
    id_cols = pairs.columns
    edges = pairs.select(
        greatest(*id_cols).alias("high"), least(*id_cols).alias("low")
    ).filter("high > low")
    edges = workspace.table(edges.distinct())
    chunk_size = TASK_EDGES.of(pairs.sparkSession)
    while (num_partitions := math.ceil(edges.count() / chunk_size)) > 1:
        edges = workspace.table(
            _contract_locally(edges.coalesce(num_partitions), chunk_size).distinct()
        )
        if _is_star_forest(edges):
            return edges.toDF("vertex", "root")
        edges = workspace.table(_small_star(workspace.table(_large_star(edges))))
    return workspace.table(_contract_locally(edges.coalesce(1), chunk_size)).toDF(
        "vertex", "root"
    )


def _contract_locally(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Contract each chunk of ``chunk_size`` edges into stars within its partition."""

    def contract_partition(batches: Batches) -> Batches:
        for chunk in coalesce_batches(batches, chunk_size):
            vertices, endpoints = np.unique(
                np.concatenate(chunk.columns), return_inverse=True
            )
            endpoints = endpoints.reshape(2, -1)
            roots = np.arange(len(vertices))
            while endpoints.size:
                np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
                while (roots != roots[roots]).any():
                    roots = roots[roots]
                endpoints = roots[endpoints]
                endpoints = endpoints[:, endpoints[0] != endpoints[1]]
            is_non_root = vertices != vertices[roots]
            yield pa.record_batch(
                {"high": vertices[is_non_root], "low": vertices[roots[is_non_root]]}
            )

    return edges.mapInArrow(contract_partition, "high long, low long")


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex's larger neighbours to the minimum of that vertex and its neighbours."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("high", "low")
    joined = attach(edges, min_neighbours, ["low"], spread_by=["high"])
    return joined.select("high", coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to its smallest neighbour."""
    joined = attach(edges, _smallest_neighbours(edges), ["high"], spread_by=["low"])
    return joined.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex is either a star centre or a leaf with a single edge to its centre."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (vertex, downward)")
    degrees = endpoints.groupBy("vertex").agg(
        F.sum("downward").alias("downward"), count("*").alias("edges")
    )
    return degrees.filter("downward > 0 AND edges > 1").count() == 0
