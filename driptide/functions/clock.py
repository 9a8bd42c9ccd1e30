"""Wall-clock arithmetic that doesn't depend on the session's time zone.

Timestamps are timezone-naive, so every day has 24 hours. A minute index counts whole minutes since
0001-01-01 00:00:00; hour, day and week indexes are that index floor-divided by the period length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, date_add, expr, floor

from driptide.functions.columns import as_column

HOUR = 60
DAY = 24 * HOUR
WEEK = 7 * DAY

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def minute_interval(minutes: int) -> Column:
    """Return an interval literal of the given number of minutes."""
    return expr(f"INTERVAL '{minutes}' MINUTE")


def to_minute_index(timestamp: Column | str) -> Column:
    """Return the index of the minute that contains ``timestamp``."""
    return call_function(
        "div", as_column(timestamp) - expr(_ORIGIN), minute_interval(1)
    )


def index_to_timestamp(index: Column | str, period_minutes: int = 1) -> Column:
    """Return the start timestamp of the period at ``index``. Periods default to one minute."""
    return expr(_ORIGIN) + minute_interval(period_minutes) * as_column(index)


def to_date(day_index: Column | str) -> Column:
    """Convert a day index to a calendar date."""
    return date_add(expr("DATE '0001-01-01'"), as_column(day_index).cast("int"))


def to_period_index(minute_index: Column | str, period_minutes: int) -> Column:
    """Return the index of the ``period_minutes``-long period that contains ``minute_index``."""
    return floor(as_column(minute_index) / period_minutes)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Count minute boundaries crossed: 1 from 10:00:50 to 10:01:10, 0 from 10:00:05 to 10:00:55."""
    return to_minute_index(end) - to_minute_index(start)
