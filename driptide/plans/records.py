"""Cleaned records shared across analyses: doses, boluses, outputs, readings and arrivals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from driptide.functions.clock import DAY, HOUR, to_period_index, to_minute_index
from driptide.functions.columns import sum_columns, sql_literal
from driptide.functions.numeric import is_finite, is_positive
from driptide.operators.joins import lookup_join, union_by_name
from driptide.operators.measures import zero_fill
from driptide.operators.periods import shift_intervals, split_periods
from driptide.operators.timeline import pivot_deltas
from driptide.plans.derived import prepare_usable_rows
from driptide.spec import CATEGORIES, CATEGORY_BY_LABEL, DEFAULT_SPEC

UNKNOWN = "unknown"

# Values of item_group in the item dictionary.
MEAN_PRESSURE = "Mean pressure"
HEART_RATE = "Heart rate"
LACTATE = "Lactate"
VASOPRESSOR = "Vasopressor"
URINE = "Urine"

# Amount units that identify drug rows.
DRUG_UNITS = ("mg", "mmol")

# Valid ranges in mmHg, bpm and mmol/L. Readings outside them are monitor artefacts.
PLAUSIBLE_RANGE = {MEAN_PRESSURE: (20, 200), HEART_RATE: (20, 250), LACTATE: (0.1, 30)}


def get_doses(events: DataFrame) -> DataFrame:
    """Return the usable rows that can be aligned to a stay's minute grid.

    A dose has a stay ID, a finite rate and a non-empty ``[start_min, end_min)`` interval, with
    bounds floored to the minute. It delivers ``rate / 60`` per minute regardless of rate unit.
    """
    return align_to_minute_grid(prepare_usable_rows(events))


def align_to_minute_grid(df: DataFrame) -> DataFrame:
    """Add ``start_min`` and ``end_min`` and filter to valid doses."""
    return (
        df.filter(isnotnull("stay_id") & is_finite("rate"))
        .withColumns(
            {
                "start_min": to_minute_index("starttime"),
                "end_min": to_minute_index("endtime"),
            }
        )
        .filter("start_min < end_min")
    )


def delivered_volume(rate_col: str = "rate") -> Column:
    """Return the volume in ml delivered over a row's ``[start_min, end_min)`` interval."""
    return expr(f"{rate_col} * (end_min - start_min) / {HOUR}")


def in_categories(*categories: str) -> Column:
    """Build a pushdown-friendly predicate matching labels explicitly mapped to ``categories``."""
    labels = [
        label for label, category in CATEGORY_BY_LABEL.items() if category in categories
    ]
    return col("ordercategoryname").isin(labels)


def add_category_columns(
    df: DataFrame, value: str = "rate", suffix: str = ""
) -> DataFrame:
    """Add one column per category, set to ``value`` for the row's category and null otherwise."""
    return df.withColumns(
        {
            c + suffix: expr(f"if(category = {sql_literal(c)}, {value}, NULL)")
            for c in CATEGORIES
        }
    )


def sum_volumes_by_category(doses: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum each group's volume in ml per category (0 if absent) and add ``total_ml``."""
    sums = pivot_deltas(
        doses.withColumn("ml", delivered_volume()),
        group_cols,
        "category",
        CATEGORIES,
        "ml",
    )
    return zero_fill(sums, CATEGORIES).withColumn("total_ml", sum_columns(CATEGORIES))


def split_doses_by_day(events: DataFrame) -> DataFrame:
    """Split doses at midnight and add the ``day`` index."""
    return split_periods(get_doses(events), DAY, "day")


def get_arrivals(stays: DataFrame) -> DataFrame:
    """Return stays with a non-null ``intime``, adding its minute index as ``arrival``."""
    return stays.filter("intime IS NOT NULL").withColumn(
        "arrival", to_minute_index("intime")
    )


def align_doses_to_origin(
    events: DataFrame, origins: DataFrame, origin_col: str = "arrival"
) -> DataFrame:
    """Return doses for the stays in ``origins``, with minutes relative to ``origin_col``."""
    doses = get_doses(events).select(
        "stay_id", "category", "start_min", "end_min", "rate"
    )
    doses_with_origin = lookup_join(
        doses, origins.select("stay_id", origin_col), "stay_id"
    )
    return shift_intervals(doses_with_origin, origin_col).drop(origin_col)


def get_boluses(events: DataFrame) -> DataFrame:
    """Return intravenous fluid boluses with a stay ID, a start time and a positive amount."""
    return events.filter(
        (col("amountuom") == DEFAULT_SPEC.amount_unit)
        & in_categories("bolus")
        & (col("ordercategorydescription") == DEFAULT_SPEC.point_dose)
        & is_positive("amount")
    ).filter("stay_id IS NOT NULL AND starttime IS NOT NULL")


def get_outputs(output_events: DataFrame) -> DataFrame:
    """Return finite output measurements in ml with a stay ID and chart time, adding ``minute``."""
    return (
        output_events.filter(
            (col("volumeuom") == DEFAULT_SPEC.amount_unit) & is_finite("volume")
        )
        .filter("stay_id IS NOT NULL AND charttime IS NOT NULL")
        .withColumn("minute", to_minute_index("charttime"))
    )


def fluid_balance(
    events: DataFrame, output_events: DataFrame, period_minutes: int, origin: int = 0
) -> DataFrame:
    """Compute ``intake_ml``, ``output_ml`` and ``net_ml`` per stay and non-empty ``period``.

    Periods last ``period_minutes``, starting from minute ``origin``. Doses are prorated across
    periods, while each output is assigned to the period in which it was measured. Also supports
    streaming DataFrames.
    """
    intake = split_periods(
        shift_intervals(get_doses(events), origin), period_minutes, "period"
    ).select("stay_id", "period", delivered_volume().alias("intake_ml"))
    outputs = get_outputs(output_events).select(
        "stay_id",
        to_period_index(col("minute") - origin, period_minutes).alias("period"),
        col("volume").alias("output_ml"),
    )
    return (
        union_by_name(intake, outputs)
        .groupBy("stay_id", "period")
        .agg(
            expr("coalesce(sum(intake_ml), 0) AS intake_ml"),
            expr("coalesce(sum(output_ml), 0) AS output_ml"),
        )
        .withColumn("net_ml", expr("intake_ml - output_ml"))
    )


def filter_by_item_group(df: DataFrame, items: DataFrame, *groups: str) -> DataFrame:
    """Filter to rows whose item belongs to one of ``groups`` and add ``item_group``."""
    matching_items = items.filter(col("item_group").isin(*groups)).select(
        "itemid", "item_group"
    )
    return lookup_join(df, matching_items, "itemid")


def get_readings(chart_events: DataFrame, items: DataFrame, *groups: str) -> DataFrame:
    """Return readings in the given item groups with a non-null stay ID, chart time and value."""
    readings = chart_events.select("stay_id", "charttime", "itemid", "valuenum").filter(
        "stay_id IS NOT NULL AND charttime IS NOT NULL AND valuenum IS NOT NULL"
    )
    return filter_by_item_group(readings, items, *groups)


def get_vasopressors(events: DataFrame, items: DataFrame) -> DataFrame:
    """Return vasopressors of any unit or category with a stay ID, start time and positive rate."""
    infusions = events.filter(is_positive("rate")).filter(
        "stay_id IS NOT NULL AND starttime IS NOT NULL"
    )
    infusions = infusions.select("stay_id", "starttime", "endtime", "itemid", "rate")
    return filter_by_item_group(infusions, items, VASOPRESSOR)
