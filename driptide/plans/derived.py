"""Build the derived ``fluid_rates`` and ``fluid_amounts`` tables and their related views.

Charted data is used as is, without interval validation, unit conversion or deduplication.
`driptide.plans.audits` measures the impact of this on a given dataset.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from driptide.functions.numeric import TOLERANCE
from driptide.operators.measures import (
    integrate_rates,
    segment_hours,
    total_amount,
    total_rate,
    zero_fill,
)
from driptide.operators.prepare import (
    drop_missing_rate,
    exclude_category,
    keep_unit,
    recode_categories,
    spread_point_doses,
)
from driptide.operators.timeline import (
    interval_deltas,
    net_deltas,
    pivot_deltas,
    rate_segments,
)
from driptide.spec import DEFAULT_SPEC, IntakeSpec


def filter_fluid_rows(events: DataFrame, spec: IntakeSpec = DEFAULT_SPEC) -> DataFrame:
    """Filter intake events to fluids administered in the ICU."""
    fluid_events = keep_unit(events, "amountuom", spec.amount_unit)
    return exclude_category(fluid_events, "ordercategoryname", spec.excluded_label)


def spread_boluses(events: DataFrame, spec: IntakeSpec = DEFAULT_SPEC) -> DataFrame:
    """Convert point doses to infusions and flag them in ``was_spread``."""
    is_point_dose = col("ordercategorydescription").eqNullSafe(spec.point_dose)
    return spread_point_doses(
        events.withColumn("was_spread", is_point_dose),
        col("was_spread"),
        hourly_unit=spec.hourly_unit,
        duration=spec.spread_minutes,
    )


def with_category(events: DataFrame, spec: IntakeSpec = DEFAULT_SPEC) -> DataFrame:
    """Add ``category``, the name of the output column that the row's order category maps to."""
    return recode_categories(
        events, "ordercategoryname", spec.category_by_label, spec.default_category
    )


def prepare_usable_rows(
    events: DataFrame, spec: IntakeSpec = DEFAULT_SPEC
) -> DataFrame:
    """Prepare the derived tables' input rows as intervals with a rate and a category."""
    return (
        filter_fluid_rows(events, spec)
        .transform(spread_boluses, spec)
        .transform(drop_missing_rate)
        .transform(with_category, spec)
    )


def prepared_doses(events: DataFrame, spec: IntakeSpec = DEFAULT_SPEC) -> DataFrame:
    """Return the timeline's input rows for inspection or downstream analysis."""
    return prepare_usable_rows(events, spec).select(
        *spec.keys,
        "starttime",
        "endtime",
        "itemid",
        "rate",
        "rateuom",
        "category",
        "was_spread"
    )


def to_rate_deltas(events: DataFrame, spec: IntakeSpec = DEFAULT_SPEC) -> DataFrame:
    """Emit two deltas per usable row: ``+rate`` at its start and ``-rate`` at its end."""
    return interval_deltas(
        prepare_usable_rows(events, spec), "starttime", "endtime", "rate"
    )


def rate_changes(events: DataFrame, spec: IntakeSpec = DEFAULT_SPEC) -> DataFrame:
    """Return the net rate change per series, timestamp, category and rate unit."""
    group_cols = [*spec.keys, "charttime", "category", "rateuom"]
    changes = net_deltas(to_rate_deltas(events, spec), group_cols, "rate")
    return changes.withColumnRenamed("rate", "rate_change")


def rates_from_changes(
    changes: DataFrame, spec: IntakeSpec = DEFAULT_SPEC, delta_col: str = "rate"
) -> DataFrame:
    """Accumulate signed rate deltas, raw or already netted, into a rate table."""
    group_cols = [*spec.keys, "charttime", "rateuom"]
    return (
        pivot_deltas(changes, group_cols, "category", spec.categories, delta_col)
        .withColumnRenamed("charttime", "starttime")
        .transform(rate_segments, spec.keys, "starttime", spec.categories)
        .select(*spec.keys, "starttime", "endtime", *spec.categories)
        .transform(zero_fill, spec.categories)
        .transform(total_rate, spec.categories)
    )


def fluid_rates(events: DataFrame, spec: IntakeSpec = DEFAULT_SPEC) -> DataFrame:
    """Build consecutive segments per series, with per-category and total rates in ml/hour.

    Each interval boundary starts one segment per rate unit that changes at that time. When
    segments share a start, all but one have zero length. A series' last segment is open-ended.
    """
    return rates_from_changes(to_rate_deltas(events, spec), spec)


def amounts_from_rates(rates: DataFrame, spec: IntakeSpec = DEFAULT_SPEC) -> DataFrame:
    """Compute each segment's volume in ml (null if either bound is null) without a shuffle."""
    return (
        segment_hours(rates)
        .transform(integrate_rates, spec.categories)
        .transform(total_amount, spec.categories)
        .drop("total_rate", "hours")
    )


def fluid_amounts(events: DataFrame, spec: IntakeSpec = DEFAULT_SPEC) -> DataFrame:
    """Compute per-category and total volumes in ml for each `fluid_rates` segment."""
    return amounts_from_rates(fluid_rates(events, spec), spec)


def amounts_long(rates: DataFrame, spec: IntakeSpec = DEFAULT_SPEC) -> DataFrame:
    """Unpivot to one row per segment and category with its rate and amount; drop zero amounts."""
    segment_cols = [*spec.keys, "starttime", "endtime"]
    return (
        segment_hours(rates)
        .filter("hours > 0")
        .unpivot([*segment_cols, "hours"], list(spec.categories), "category", "rate")
        .select(*segment_cols, "category", "rate", expr("rate * hours AS amount"))
        .filter(F.abs("amount") >= TOLERANCE)
    )
