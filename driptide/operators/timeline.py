"""Sweep-line operators that convert overlapping intervals into consecutive segments.

Each interval emits a positive delta at its start and a negative delta at its end. Deltas with the
same timestamp are summed, and their running sum gives the active total until the next delta. This
avoids comparing intervals pairwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull

from driptide.functions.clock import WEEK
from driptide.functions.columns import (
    apply_expr_template,
    sql_literal,
    quoted,
    replace_each,
)
from driptide.operators.partitions import gather
from driptide.operators.periods import split_periods
from driptide.operators.scan import next_order_value, running_sum, scan

# Tolerance for the floating-point error left in a running sum after its deltas cancel out.
_ZERO_TOLERANCE = 1e-9
# Multiples of this sum exactly up to about 1e22, and the remainders add negligible rounding error.
_COARSE_UNIT = 2.0**20


def interval_deltas(
    df: DataFrame, start: str, end: str, *measures: str, time: str = "charttime"
) -> DataFrame:
    """Explode each interval into two signed deltas in a single pass over the input.

    ``start`` and ``end`` are replaced by ``time`` and ``edge``, which is 1 at the start and -1 at
    the end. The measures are multiplied by ``edge``. Bounds aren't validated.
    """
    deltas = df.withColumn("edge", expr("explode(array(1, -1))")).withColumn(
        time, expr(f"if(edge = 1, {quoted(start)}, {quoted(end)})")
    )
    return replace_each(deltas, "edge * {0}", measures).drop(*{start, end} - {time})


def net_deltas(df: DataFrame, group_cols: Sequence[str], *measures: str) -> DataFrame:
    """Sum the signed deltas of each group, and count them in ``n_starts`` and ``n_ends``."""
    return df.groupBy(*group_cols).agg(
        *apply_expr_template("sum({0})", measures),
        expr("count_if(edge = 1) AS n_starts"),
        expr("count_if(edge = -1) AS n_ends"),
    )


def pivot_deltas(
    df: DataFrame,
    group_cols: Sequence[str],
    pivot_col: str,
    values: Sequence[str],
    delta_col: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Sum ``delta_col`` per group into one column for each of ``values``; null if no row matches.

    Conditional sums need one aggregation, whereas ``GroupedData.pivot`` needs two. Any
    ``extra_aggs`` are computed in the same aggregation.
    """
    pivot_col, delta_col = quoted(pivot_col), quoted(delta_col)
    return df.groupBy(*group_cols).agg(
        *extra_aggs,
        *(
            expr(
                f"sum({delta_col}) FILTER (WHERE {pivot_col} = {sql_literal(value)}) AS {quoted(value)}"
            )
            for value in values
        ),
    )


def segment_bounds(
    df: DataFrame, keys: Sequence[str], time: str, end: str = "endtime"
) -> DataFrame:
    """Add ``end``, the time of the key's next row. It is null in the key's last row."""
    return scan(df, keys, time, {end: next_order_value(time)})


def running_rates(
    df: DataFrame, keys: Sequence[str], time: str, cols: Sequence[str]
) -> DataFrame:
    """Replace each delta column with its running sum. Rows tied on ``time`` get the same sums."""
    return scan(df, keys, time, {name: running_sum(name) for name in cols})


def rate_segments(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    cols: Sequence[str],
    end: str = "endtime",
) -> DataFrame:
    """Compute `segment_bounds` and `running_rates` in a single scan."""
    running_sums = {name: running_sum(name) for name in cols}
    return scan(df, keys, time, {**running_sums, end: next_order_value(time)})


def sweep(
    intervals: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    start: str = "start_min",
    end: str = "end_min",
) -> DataFrame:
    """Return one segment per key and pair of consecutive distinct bounds, including idle segments.

    Each measure is summed over the intervals active in the segment, and ``n_running`` counts
    them. Every interval must start before it ends.
    """
    deltas, sum_cols = _aggregate_deltas(intervals, keys, measures, start, end)
    segments = rate_segments(deltas, keys, start, sum_cols, end)
    return _finalize_segments(segments, measures, end)


def sweep_weeks(
    intervals: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Run a cheaper `sweep` over minute indexes, for results independent of segment boundaries.

    Intervals are split at week boundaries so that each ``week`` can be swept independently. Every
    minute with an active interval is covered; idle minutes may or may not be.
    """
    return sweep_bounded(
        split_periods(intervals, WEEK, "week"), [*keys, "week"], measures
    )


def sweep_bounded(
    intervals: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Run `sweep` with a regular window, for keys known to span a bounded time range.

    The intervals are shuffled once, before exploding them into deltas doubles the row count. The
    number of partitions scales with the input size.
    """
    deltas, sum_cols = _aggregate_deltas(
        gather(intervals, keys), keys, measures, "start_min", "end_min"
    )
    quoted_keys = [quoted(key) for key in keys]
    window = f"PARTITION BY {', '.join(quoted_keys)} ORDER BY start_min"
    segments = deltas.selectExpr(
        *quoted_keys,
        "start_min",
        f"lead(start_min) OVER ({window}) AS end_min",
        *(
            f"sum({name}) OVER ({window} ROWS UNBOUNDED PRECEDING) AS {name}"
            for name in map(quoted, sum_cols)
        ),
    )
    return _finalize_segments(segments, measures, "end_min")


def split_magnitudes(
    df: DataFrame, measures: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Split large doubles into bulk and remainder columns, and also return all columns to sum.

    In a single running sum, a mistyped rate of 1e12 would cause permanent loss of precision.
    """
    dtypes = dict(df.dtypes)
    bulk_cols = {name: f"{name}_bulk" for name in measures if dtypes[name] == "double"}
    split_exprs = {}
    for name, bulk_col in bulk_cols.items():
        quoted_name = quoted(name)
        rounded_sql = f"rint({quoted_name} / {_COARSE_UNIT}D) * {_COARSE_UNIT}D"
        bulk_sql = f"if(abs({quoted_name}) < {_COARSE_UNIT}D, NULL, {rounded_sql})"
        split_exprs |= {
            bulk_col: expr(bulk_sql),
            name: expr(f"{quoted_name} - coalesce({bulk_sql}, 0)"),
        }
    return df.withColumns(split_exprs), [*measures, *bulk_cols.values()]


def join_magnitudes(sums: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Recombine the bulk and remainder columns created by `split_magnitudes`."""
    bulk_cols = {
        name: f"{name}_bulk" for name in measures if f"{name}_bulk" in sums.columns
    }
    totals = {
        name: expr(f"{quoted(name)} + coalesce({quoted(bulk_col)}, 0)")
        for name, bulk_col in bulk_cols.items()
    }
    return sums.withColumns(totals).drop(*bulk_cols.values())


def _aggregate_deltas(
    intervals: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    start: str,
    end: str,
) -> tuple[DataFrame, list[str]]:
    """Return the net deltas per key and timestamp, and the names of the summed columns."""
    intervals, sum_cols = split_magnitudes(intervals, measures)
    grouped_deltas = interval_deltas(
        intervals, start, end, *sum_cols, time=start
    ).groupBy(*keys, start)
    aggregated = grouped_deltas.agg(
        *apply_expr_template("sum({0})", sum_cols), expr("sum(edge) AS n_running")
    )
    return aggregated, [*sum_cols, "n_running"]


def _finalize_segments(
    segments: DataFrame, measures: Sequence[str], end: str
) -> DataFrame:
    """Drop each key's open-ended last segment, and set idle or near-zero measures to exactly 0."""
    zeroing_template = f"if(n_running > 0 AND abs({{0}}) > {_ZERO_TOLERANCE}, {{0}}, 0)"
    closed_segments = join_magnitudes(segments.filter(isnotnull(end)), measures)
    return replace_each(closed_segments, zeroing_template, measures)
