"""Weighted shard assignment by rendezvous hashing, using only built-in Spark functions.

Each (key, shard) pair is hashed to a score, and the key goes to the shard with the lowest one. A
shard's scores don't depend on which other shards exist. Adding or upweighting a shard only moves
records to it, removing or downweighting one only moves records off it, and no other records move.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    lit,
    log,
    row_number,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from driptide.functions.columns import isin_integers, quoted
from driptide.llm.documents import positional_aliases
from driptide.operators.joins import find_hot_keys
from driptide.workspace import stage_to_parquet

Shards = int | Mapping[int, float]


def shard_for_key(key: Column, shards: Shards) -> Column:
    """Return the shard for ``key``, given a shard count or a mapping of shard number to weight.

    A count gives equally weighted shards numbered from 0. A shard's expected share is proportional
    to its weight. Keys are hashed as strings, so integer width doesn't matter. Null is treated like
    any other key. Ties go to the lower shard number.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not any(weights.values()) or not all(
        0 <= w < math.inf for w in weights.values()
    ):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    key_hash = xxhash64(key.cast("string"))

    def score_shard(shard: int, weight: float) -> Column:
        # Each exponential score is the minimum with probability proportional to its rate (weight).
        uniform = (
            shiftrightunsigned(xxhash64(key_hash, lit(shard)), 12) + 0.5
        ) / 2.0**52
        return struct((-log(uniform) / weight).alias("wait"), lit(shard).alias("shard"))

    return array_min(
        array(*(score_shard(*item) for item in weights.items() if item[1]))
    )["shard"]


def assign_shards(
    records: DataFrame, shards: Shards, key: str = "doc_id", range_bits: int = 10
) -> DataFrame:
    """Add each record's ``shard`` (see `shard_for_key`) and its consecutive, zero-based ``slot``.

    Slots are ordered by key hash, so each shard's order is pseudorandom but reproducible. Records
    with the same key, including null, share a shard and get slots in arbitrary order. Existing
    ``shard`` or ``slot`` columns are replaced, and empty input gives empty output.

    To avoid sorting a whole shard, slots are numbered within ``2 ** range_bits`` hash ranges, with
    hot keys split into further parts. Only the parts' counts are accumulated across a shard.
    """
    payload = records.drop("shard", "slot")
    key_column = col(quoted(key))
    sharded = stage_to_parquet(
        records.select(
            *positional_aliases(payload),
            shard_for_key(key_column, shards).alias("shard"),
            xxhash64(lit("slot"), key_column.cast("string")).alias("position"),
            spark_partition_id().alias("origin"),
        )
    )
    is_hot = isin_integers("position", find_hot_keys(sharded, col("position")))
    sharded = sharded.withColumns(
        {
            "range": shiftright("position", 64 - range_bits),
            "part": when(is_hot, col("origin")).otherwise(-1),
        }
    )

    partition_keys = ["shard", "range", "part"]
    running_total = F.sum("count").over(
        Window.partitionBy("shard").orderBy("range", "part")
    )
    offsets = (
        sharded.groupBy(*partition_keys)
        .count()
        .select(*partition_keys, (running_total - col("count")).alias("first"))
    )
    rank = (
        row_number().over(Window.partitionBy(*partition_keys).orderBy("position")) - 1
    )
    ranked = sharded.withColumn("rank", rank).join(offsets, partition_keys)
    result = ranked.selectExpr(
        *sharded.columns[: len(payload.columns)], "shard", "first + rank"
    )
    return result.toDF(*payload.columns, "shard", "slot")
