"""Split intervals into fixed-length periods.

Intervals are half-open, ``[start_min, end_min)``, in the minute indices of
`driptide.functions.clock`, with ``start_min < end_min``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, greatest, least, lit

from driptide.functions.clock import index_to_timestamp


def split_periods(
    intervals: DataFrame, period_minutes: int, period_col: str
) -> DataFrame:
    """Split each interval into one row per period of ``period_minutes`` that it overlaps.

    Bounds are clipped to the period, and the period index is added as ``period_col``. An interval
    that ends exactly at the start of a period doesn't overlap that period.
    """
    periods = f"sequence(floor(start_min / {period_minutes}), floor((end_min - 1) / {period_minutes}))"
    return intervals.withColumn(period_col, explode(expr(periods))).withColumns(
        {
            "start_min": expr(f"greatest(start_min, {period_col} * {period_minutes})"),
            "end_min": expr(f"least(end_min, ({period_col} + 1) * {period_minutes})"),
        }
    )


def shift_intervals(intervals: DataFrame, origin: str | int) -> DataFrame:
    """Make both bounds relative to ``origin``, a column or a constant minute index."""
    return intervals.withColumns(
        {bound: expr(f"{bound} - ({origin})") for bound in ("start_min", "end_min")}
    )


def clip(intervals: DataFrame, start: int, end: int | None = None) -> DataFrame:
    """Clip intervals to ``[start, end)``, dropping those entirely outside the range."""
    bounds = {"start_min": greatest("start_min", lit(start))}
    if end is not None:
        bounds["end_min"] = least("end_min", lit(end))
    return intervals.withColumns(bounds).filter("start_min < end_min")


def bounding_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one interval per key, from its earliest start to its latest end."""
    return intervals.groupBy(*keys).agg(
        F.min("start_min").alias("start_min"), F.max("end_min").alias("end_min")
    )


def time_bounds() -> list[Column]:
    """Convert ``start_min`` and ``end_min`` to the timestamps ``starttime`` and ``endtime``."""
    return [
        index_to_timestamp("start_min").alias("starttime"),
        index_to_timestamp("end_min").alias("endtime"),
    ]
