"""Row-level arithmetic on timeline segments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from driptide.functions.clock import HOUR, minutes_between
from driptide.functions.columns import sum_columns, quoted, replace_each


def zero_fill(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace nulls with 0. Unlike ``fillna``, this preserves NaN so bad input stays visible."""
    return replace_each(df, "coalesce({0}, 0)", cols)


def total_rate(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``total_rate``, the sum of the rate columns."""
    return df.withColumn("total_rate", sum_columns(cols))


def segment_hours(
    df: DataFrame, start_col: str = "starttime", end_col: str = "endtime"
) -> DataFrame:
    """Add ``hours``: the minute boundaries crossed, divided by 60. Null if either bound is null."""
    return df.withColumn("hours", minutes_between(start_col, end_col) / HOUR)


def integrate_rates(
    df: DataFrame, cols: Sequence[str], hours: str = "hours"
) -> DataFrame:
    """Replace each hourly rate with the amount delivered over ``hours``."""
    return replace_each(df, "{0} * " + quoted(hours), cols)


def total_amount(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``total_amount``, the sum of the amount columns. Nulls propagate."""
    return df.withColumn("total_amount", sum_columns(cols))
