"""Merge overlapping or adjacent intervals into continuous episodes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, posexplode, sequence

from driptide.functions.columns import apply_expr_template, replace_each
from driptide.operators.scan import running_sum, scan, week_of
from driptide.workspace import checkpoint


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str = "start_min",
    end_col: str = "end_min",
    *,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key and episode, with its start, end and 1-based ``episode_no``.

    The columns in ``sums`` and ``maxima`` are aggregated over the episode's intervals.

    Each week is merged independently. An interval spanning several weeks is replicated into the
    later ones with a null start and null measures, so each week can distinguish runs that start a
    new episode from the run that continues one. A running count of episode starts then merges the
    runs across weeks.
    """
    first_week = week_of(intervals, start_col)
    weekly_intervals = intervals.select(
        *keys,
        start_col,
        end_col,
        *sums,
        *maxima,
        posexplode(sequence(first_week, week_of(intervals, end_col))).alias(
            "_visit", "_week"
        ),
    )
    weekly_intervals = replace_each(
        weekly_intervals, "if(_visit = 0, {0}, NULL)", [start_col, *sums, *maxima]
    )
    agg_exprs = [
        *apply_expr_template("max({0})", [end_col, *maxima]),
        *apply_expr_template("sum({0})", sums),
    ]
    min_start = F.min(start_col).alias(start_col)

    week_window = Window.partitionBy(*keys, "_week").orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        week_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_episode_start = coalesce(col(start_col) > prev_max_end, isnotnull(start_col))
    runs = (
        weekly_intervals.groupBy(*keys, "_week", start_col)
        .agg(*agg_exprs)
        .withColumn("_opens", is_episode_start.cast("long"))
        .withColumn("_run", F.sum("_opens").over(week_window))
        .groupBy(*keys, "_week", "_run")
        .agg(min_start, *agg_exprs, F.max("_opens").alias("_opens"))
    )
    numbered_runs = scan(
        checkpoint(runs),
        keys,
        "_run",
        {"episode_no": running_sum("_opens")},
        col("_week"),
    )
    return numbered_runs.groupBy(*keys, "episode_no").agg(min_start, *agg_exprs)
