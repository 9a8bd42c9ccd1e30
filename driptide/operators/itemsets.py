"""Level-wise (Apriori-style) frequent itemset mining.

Candidates of the next size come from a self-join of the frequent itemsets on all but their last
item. Baskets are partitioned into blocks and stored as one bit vector per block and item. Each
task counts support for a bounded chunk of candidates in one block, so unlike the conditional trees
of FP-growth, its memory use doesn't grow with the number of baskets or candidates.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from driptide.operators.joins import union_by_name
from driptide.workspace import stage_to_parquet

# Pickle the UDFs by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of 64-bit words that a task processes per batch.
_WORDS_PER_BATCH = 1 << 18


def find_frequent_itemsets(
    baskets: DataFrame,
    min_count: int,
    baskets_per_task: int = 250_000,
    itemsets_per_task: int = 100_000,
) -> DataFrame:
    """Return the itemsets that occur in at least ``min_count`` baskets.

    ``baskets`` has an array ``items`` of distinct bigints, and is scanned twice. Each output row
    has the ``items`` in ascending order and their support count, ``freq``.
    """
    n_blocks = baskets.count() // baskets_per_task + 1
    block = monotonically_increasing_id() % n_blocks
    basket_blocks = stage_to_parquet(baskets.select("items", block.alias("block")))
    schema = "block bigint, item bigint, freq bigint, bits binary"
    vectors = stage_to_parquet(
        basket_blocks.groupBy("block").applyInArrow(_bit_vectors, schema)
    )

    counts = vectors.select(array("item").alias("items"), "freq")
    levels = []
    while True:
        totals = counts.groupBy("items").agg(F.sum("freq").alias("freq"))
        levels.append(stage_to_parquet(totals.filter(col("freq") >= min_count)))
        candidates = _grow(levels[-1])
        if not (n_candidates := candidates.count()):
            return union_by_name(*levels)
        n_chunks = n_candidates // itemsets_per_task + 1
        frequent_vectors = vectors.join(
            levels[-1].selectExpr("explode(items) AS item").distinct(), "item"
        )
        chunks = candidates.withColumn("chunk", pmod(xxhash64("items"), n_chunks))
        blocks = frequent_vectors.withColumn("chunk", _explode_range(n_chunks)).groupBy(
            "block", "chunk"
        )
        chunks = chunks.withColumn("block", _explode_range(n_blocks)).groupBy(
            "block", "chunk"
        )
        counts = blocks.cogroup(chunks).applyInArrow(
            _count, "items array<bigint>, freq bigint"
        )


def _explode_range(count: int) -> Column:
    return expr(f"explode(sequence(0L, {count - 1}L))")


def _grow(itemsets: DataFrame) -> DataFrame:
    """Generate candidates one item larger by self-joining ``itemsets`` on their prefix."""
    split = itemsets.selectExpr(
        "slice(items, 1, size(items) - 1)", "element_at(items, -1)"
    )
    pairs = split.toDF("prefix", "low").join(split.toDF("prefix", "high"), "prefix")
    return pairs.filter("low < high").selectExpr(
        "concat(prefix, array(low, high)) AS items"
    )


def _bit_vectors(block: pa.Table) -> pa.Table:
    """Return one row per item, with a bit set for each basket in the block that contains it."""
    baskets = block["items"].combine_chunks()
    items, item_indices, freq = np.unique(
        baskets.flatten(), return_inverse=True, return_counts=True
    )
    word, bit = np.divmod(
        pc.list_parent_indices(baskets).to_numpy().astype(np.uint64), 64
    )
    vectors = np.zeros((len(items), len(baskets) // 64 + 1), np.uint64)
    np.bitwise_or.at(vectors, (item_indices, word), 1 << bit)
    bits = pa.array(map(bytes, vectors), pa.binary())
    block_ids = np.full(len(items), block["block"][0].as_py())
    return pa.table({"block": block_ids, "item": items, "freq": freq, "bits": bits})


def _count(block: pa.Table, chunk: pa.Table) -> pa.Table:
    freq = np.zeros(len(chunk), np.int64)
    if len(block) and len(chunk):
        vectors = [np.frombuffer(bits, np.uint64) for bits in block["bits"].to_pylist()]
        # Items missing from this block map to the trailing all-zero vector.
        bit_matrix = np.stack([*vectors, np.zeros_like(vectors[0])])
        item_indices = pc.index_in(
            pc.list_flatten(chunk["items"]), block["item"]
        ).fill_null(-1)
        item_indices = item_indices.to_numpy().reshape(len(chunk), -1)
        batch_size = max(_WORDS_PER_BATCH // bit_matrix.shape[1], 1)
        for start in range(0, len(item_indices), batch_size):
            intersection = np.bitwise_and.reduce(
                bit_matrix[item_indices[start : start + batch_size].T]
            )
            freq[start : start + batch_size] = np.bitwise_count(intersection).sum(
                1, np.int64
            )
    return pa.table({"items": chunk["items"], "freq": freq}).filter(freq > 0)
