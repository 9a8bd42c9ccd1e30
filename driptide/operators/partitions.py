"""Repartitioning that scales the partition count with input size to keep task size bounded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Compressed file size. The same rows take fifty times as much in a task's hash tables and sorts.
TARGET_BYTES_PER_TASK = 4 << 20
_MAX_TASKS = 20_000
# Spark's default estimate for a source of unknown size exceeds this value.
_UNKNOWN_BYTES = 1 << 50


def gather(
    df: DataFrame,
    keys: Sequence[str],
    bytes_per_task: int = TARGET_BYTES_PER_TASK,
    *,
    in_ranges: bool = False,
) -> DataFrame:
    """Hash-partition ``df`` by ``keys``, or range-partition it if ``in_ranges`` is set.

    Subsequent aggregations and windows on these keys need no further shuffle. Creates one
    partition per ``bytes_per_task`` of input. If the input is small or of unknown size, uses the
    session's default partition count.
    """
    repartition = df.repartitionByRange if in_ranges else df.repartition
    source_bytes = _estimate_source_bytes(df)
    n_tasks = min(source_bytes // bytes_per_task, _MAX_TASKS)
    if (
        source_bytes >= _UNKNOWN_BYTES
        or n_tasks <= df.sparkSession.sparkContext.defaultParallelism
    ):
        return repartition(*keys)
    return repartition(n_tasks, *keys)


def _estimate_source_bytes(df: DataFrame) -> int:
    """Sum the source sizes of ``df``. Unlike the planner's estimate, joins don't inflate this."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))
