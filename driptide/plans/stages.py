"""Intermediate stages of the derived tables as queries, for tracing a value to its source.

Each takes a session and a data directory, and applies one more operator than its upstream stage.
"""

from pyspark.sql import DataFrame, SparkSession

from driptide.operators import measures, prepare, timeline
from driptide.plans import derived
from driptide.sources import tables
from driptide.spec import CATEGORIES, SERIES_KEYS, DEFAULT_SPEC

_SEGMENT_COLUMNS = (*SERIES_KEYS, "starttime", "endtime")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the twelve input columns and validate them against their declared types."""
    return tables.read_events(spark, tables.table_path(data_dir, "inputevents"))


def keep_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the rows whose amount is in ml."""
    return prepare.keep_unit(
        read_events(spark, data_dir), "amountuom", DEFAULT_SPEC.amount_unit
    )


def exclude_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the ml rows with a category other than pre-admission."""
    events = keep_unit(spark, data_dir)
    return prepare.exclude_category(
        events, "ordercategoryname", DEFAULT_SPEC.excluded_label
    )


def spread_point_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread each bolus over one hour."""
    return derived.spread_boluses(exclude_category(spark, data_dir))


def drop_missing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the rows that still have no rate."""
    return prepare.drop_missing_rate(spread_point_doses(spark, data_dir))


def recode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each row's label to its output category."""
    return derived.with_category(drop_missing_rate(spark, data_dir))


def interval_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit deltas that add each row's rate at its start and subtract it at its end."""
    events = recode_categories(spark, data_dir)
    return timeline.interval_deltas(events, "starttime", "endtime", "rate").select(
        *SERIES_KEYS, "charttime", "rate", "rateuom", "itemid", "category", "edge"
    )


def net_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the rate deltas per series, timestamp, category and rate unit."""
    group_keys = [*SERIES_KEYS, "charttime", "category", "rateuom"]
    return timeline.net_deltas(interval_deltas(spark, data_dir), group_keys, "rate")


def pivot_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the summed rate deltas into one column per category."""
    deltas = interval_deltas(spark, data_dir)
    group_keys = [*SERIES_KEYS, "charttime", "rateuom"]
    return timeline.pivot_deltas(deltas, group_keys, "category", CATEGORIES, "rate")


def segment_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments between consecutive deltas in each series."""
    starts = pivot_deltas(spark, data_dir).selectExpr(
        *SERIES_KEYS, "charttime AS starttime"
    )
    return timeline.segment_bounds(starts, SERIES_KEYS, "starttime")


def running_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's rate after each delta; null until the category first occurs."""
    return timeline.running_rates(
        pivot_deltas(spark, data_dir), SERIES_KEYS, "charttime", CATEGORIES
    )


def zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null rates with 0 for categories that haven't occurred yet."""
    return measures.zero_fill(running_rates(spark, data_dir), CATEGORIES)


def total_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the total rate across categories."""
    return measures.total_rate(zero_fill(spark, data_dir), CATEGORIES)


def segment_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each segment's duration in hours to the rate table."""
    return measures.segment_hours(derived.fluid_rates(read_events(spark, data_dir)))


def integrate_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume in ml per segment and category."""
    amounts = measures.integrate_rates(segment_hours(spark, data_dir), CATEGORIES)
    return amounts.select(*_SEGMENT_COLUMNS, *CATEGORIES)


def total_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the total amount across categories."""
    return measures.total_amount(integrate_rates(spark, data_dir), CATEGORIES)
