"""Exact quantiles and ranks within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    isnull,
    lit,
    log1p,
    signum,
    spark_partition_id,
    struct,
    when,
)

from driptide.functions.numeric import TOLERANCE
from driptide.operators.scan import (
    ScanFunction,
    last_non_null,
    partition_aggregate,
    previous_non_null,
    running_sum,
    scan,
)
from driptide.workspace import checkpoint

# Number of buckets per factor of e. Narrow buckets split a few very large groups well; wide
# buckets reduce overhead when most groups are small.
NARROW_BUCKET_SCALE = 1024
WIDE_BUCKET_SCALE = 4


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Sum ``weight_col`` per key and distinct value.

    A computed value can differ in its last bit when a lost task is retried, and would then be
    shuffled to a different partition. Checkpointing first keeps the values stable.
    """
    checkpointed = checkpoint(df.select(*keys, value_col, weight_col))
    return checkpointed.groupBy(*keys, value_col).agg(
        F.sum(weight_col).alias(weight_col)
    )


def cumulative_distribution(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    bucket_scale: int = NARROW_BUCKET_SCALE,
    **extra_outputs: ScanFunction,
) -> DataFrame:
    """Add the cumulative weight in value order (``weight_through``) and ``total_weight`` per key.

    Values are sorted within buckets of similar magnitude, never as a whole. If a single value can
    be very frequent, pass a `histogram`. Use `value_at_position` to get quantiles from the result.
    """
    outputs = {
        "weight_through": running_sum(weight_col),
        "total_weight": partition_aggregate("sum", weight_col),
    }
    return scan(
        df,
        keys,
        value_col,
        {**outputs, **extra_outputs},
        _magnitude_bucket(value_col, bucket_scale),
    )


def value_at_position(value_col: str, position: Column) -> Column:
    """Aggregate a `cumulative_distribution` to the value at a 1-based, ascending ``position``."""
    return F.min(when(col("weight_through") >= position, col(value_col)))


def rank_with_ties(
    df: DataFrame, keys: Sequence[str], value_col: str, tiebreak_col: str
) -> DataFrame:
    """Add a 1-based ``rank`` by ascending ``value_col`` within each key, and ``n_ranked``.

    Adjacent values within the tolerance are treated as ties. Ties are broken by ascending
    ``tiebreak_col``, which must be unique.
    """
    rows = _partition_by_range(checkpoint(df), keys, struct(value_col, tiebreak_col))
    rows = scan(
        rows, keys, "_order", {"_below": previous_non_null(value_col)}, col("_range")
    )
    starts_tie_group = isnull("_below") | (col(value_col) - col("_below") > TOLERANCE)
    rows = rows.withColumn("_tied_at", when(starts_tie_group, col(value_col)))
    rows = scan(
        rows, keys, "_order", {"_tied_at": last_non_null("_tied_at")}, col("_range")
    )

    rows = _partition_by_range(
        rows.withColumn("_one", lit(1)), keys, struct("_tied_at", tiebreak_col)
    )
    outputs = {
        "rank": running_sum("_one"),
        "n_ranked": partition_aggregate("sum", "_one"),
    }
    return scan(rows, keys, "_order", outputs, col("_range")).select(
        *df.columns, *outputs
    )


def _magnitude_bucket(value_col: str, bucket_scale: int) -> Column:
    return floor(signum(value_col) * log1p(F.abs(value_col)) * bucket_scale)


def _partition_by_range(
    df: DataFrame, keys: Sequence[str], sort_key: Column
) -> DataFrame:
    """Split the rows into range partitions of about equal size, regardless of value distribution.

    Range bounds are sampled, so the checkpoint ensures that every consumer sees the same ranges.
    """
    partitioned = df.withColumn("_order", sort_key).repartitionByRange(*keys, "_order")
    return checkpoint(partitioned.withColumn("_range", spark_partition_id()))
