"""Connected components by iterative, chunked graph contraction."""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, when, xxhash64

from driptide.operators.joins import lookup_join
from driptide.workspace import stage_to_parquet

# Pickle the UDFs by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Minimum number of edges that justifies the overhead of a separate task.
_MIN_CHUNK_SIZE = 5_000


def connected_components(edges: DataFrame, chunk_size: int = 250_000) -> DataFrame:
    """Label each ``node`` with the smallest node id in its connected component.

    ``edges`` has the bigint endpoint columns ``a`` and ``b``.

    Edges are partitioned into chunks of up to about ``chunk_size``, and each task contracts its
    local components to their smallest node. Nodes shared between chunks connect those components,
    producing a smaller graph for the next iteration. Chunks are range-partitioned by id, so a few
    iterations suffice when adjacent nodes have nearby ids. Otherwise, partitioning each edge by a
    random endpoint still shortens a path by a third per iteration. The edges of a high-degree node
    are distributed across chunks like any others.
    """
    levels = []
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    edges = stage_to_parquet(edges.select("a", "b"))
    while n_edges := edges.count():
        n_chunks = max(
            math.ceil(n_edges / chunk_size),
            min(parallelism, n_edges // _MIN_CHUNK_SIZE),
        )
        salt = lit(len(levels))
        partition_by_a = xxhash64(salt, "a") < xxhash64(salt, "b")
        partition_key = when(partition_by_a, col("a")).otherwise(col("b"))
        level = stage_to_parquet(
            edges.repartitionByRange(n_chunks, partition_key, "a", "b")
            .mapInArrow(_contract_chunk, "node bigint, root bigint")
            .groupBy("node")
            .agg(
                F.min("root").alias("component"),
                collect_set("root").alias("root_per_chunk"),
            )
        )
        levels.append(level.select("node", "component"))
        edges = level.selectExpr("component AS a", "explode(root_per_chunk) AS b")
        edges = edges.filter("a != b").distinct()

    if not levels:
        return edges.toDF("node", "component")
    labels = levels.pop()
    for level in reversed(levels):
        merged = lookup_join(
            level, labels.toDF("component", "merged"), "component", "left"
        )
        labels = stage_to_parquet(
            merged.select("node", coalesce("merged", "component").alias("component"))
        )
    return labels


def _contract_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
    a, b = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "root": nodes[root]})
