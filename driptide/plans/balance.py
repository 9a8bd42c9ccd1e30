"""Fluid balance analyses comparing intake with measured output."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from driptide.functions.clock import (
    DAY,
    HOUR,
    to_date,
    to_minute_index,
    index_to_timestamp,
)
from driptide.functions.numeric import TOLERANCE, is_finite, is_positive
from driptide.functions.units import ml_per_unit
from driptide.operators.episodes import merge_intervals
from driptide.operators.joins import lookup_join
from driptide.operators.periods import time_bounds
from driptide.operators.scan import previous_non_null, scan
from driptide.plans.records import URINE, fluid_balance, filter_by_item_group

# A gain of one percent of body weight, in ml per kg.
_ML_PER_KG_PERCENT = 10
# Adult weights outside this range are treated as data entry errors.
_PLAUSIBLE_WEIGHT_RANGE_KG = (20, 300)


def daily_net_volume(events: DataFrame, output_events: DataFrame) -> DataFrame:
    """Compute intake minus output per stay and calendar day, with the cumulative net volume."""
    return _cumulative_balance(events, output_events, DAY).select(
        "stay_id",
        to_date("period").alias("chart_date"),
        "intake_ml",
        "output_ml",
        "net_ml",
        "cumulative_net_ml",
    )


def overload_onset(
    events: DataFrame, output_events: DataFrame, stays: DataFrame, percent: float = 10.0
) -> DataFrame:
    """Return each stay's peak net gain and the hour its gain reached ``percent`` of body weight.

    Stays without a positive weight are excluded.
    """
    threshold_ml = col("weight_kg") * (percent * _ML_PER_KG_PERCENT)
    overload_hour = when(
        col("cumulative_net_ml") >= threshold_ml - TOLERANCE, col("period") + 1
    )
    return (
        _get_stay_weights(stays)
        .join(_cumulative_balance(events, output_events, HOUR), "stay_id", "left")
        .groupBy("stay_id", "weight_kg")
        .agg(
            expr("greatest(max(cumulative_net_ml), 0) AS peak_net_ml"),
            index_to_timestamp(F.min(overload_hour), HOUR).alias("onset_hour"),
        )
        .selectExpr(
            "stay_id",
            "peak_net_ml",
            f"peak_net_ml / ({_ML_PER_KG_PERCENT} * weight_kg) AS peak_percent",
            "onset_hour",
        )
    )


def time_to_negative_balance(
    events: DataFrame, output_events: DataFrame, days: int = 2
) -> DataFrame:
    """Find the start of each stay's first ``days`` consecutive days of negative fluid balance.

    Returns the start date, the days elapsed and the net gain accumulated before it. All three are
    null if there is no such run.
    """
    lookahead_window = (
        Window.partitionBy("stay_id").orderBy("period").rangeBetween(0, days - 1)
    )
    starts_negative_run = (
        count_if(col("net_ml") < -TOLERANCE).over(lookahead_window) == days
    )
    return (
        _cumulative_balance(events, output_events, DAY)
        .withColumn("turn", when(starts_negative_run, col("period")))
        .groupBy("stay_id")
        .agg(
            to_date(F.min("period")).alias("first_date"),
            to_date(F.min("turn")).alias("turn_date"),
            (F.min("turn") - F.min("period")).alias("days_to_turn"),
            expr("min_by(cumulative_net_ml - net_ml, turn) AS gained_ml"),
        )
    )


def low_urine_episodes(
    output_events: DataFrame,
    stays: DataFrame,
    items: DataFrame,
    ml_per_kg_hour: float = 0.5,
    min_minutes: int = 6 * HOUR,
    max_collection_minutes: int = 12 * HOUR,
) -> DataFrame:
    """Find episodes of sustained low urine output per kg (oliguria), a common trigger for fluids.

    Each measurement covers the interval since the previous one. Intervals longer than
    ``max_collection_minutes`` are monitoring gaps and count as unknown rather than low. So do
    intervals whose volume is missing, negative or in a unit other than ml or litres.
    Stays without a plausible weight are excluded.
    """
    ml = col("volume") * ml_per_unit("volumeuom")
    output_volumes = output_events.filter(
        "stay_id IS NOT NULL AND charttime IS NOT NULL"
    ).select(
        "stay_id",
        "itemid",
        "charttime",
        when(is_finite(ml) & (ml >= 0), ml).alias("ml"),
    )
    urine_volumes = (
        filter_by_item_group(output_volumes, items, URINE)
        .groupBy("stay_id", to_minute_index("charttime").alias("end_min"))
        .agg(expr("if(count(ml) = count(*), sum(ml), NULL) AS urine_ml"))
    )
    collection_intervals = scan(
        urine_volumes,
        ["stay_id"],
        "end_min",
        {"start_min": previous_non_null("end_min")},
    )
    duration = expr("end_min - start_min")
    urine_rate = expr("urine_ml / weight_kg") * HOUR / duration
    valid_weights = _get_stay_weights(stays).filter(
        col("weight_kg").between(*_PLAUSIBLE_WEIGHT_RANGE_KG)
    )
    low_output_intervals = lookup_join(
        collection_intervals, valid_weights, "stay_id"
    ).filter(
        (duration <= max_collection_minutes) & (urine_rate < ml_per_kg_hour - TOLERANCE)
    )
    return (
        merge_intervals(
            low_output_intervals, ["stay_id", "weight_kg"], sums=["urine_ml"]
        )
        .filter(duration >= min_minutes)
        .select(
            "stay_id",
            *time_bounds(),
            duration.alias("n_minutes"),
            "urine_ml",
            urine_rate.alias("ml_per_kg_hour"),
        )
    )


def _get_stay_weights(stays: DataFrame) -> DataFrame:
    return stays.filter(is_positive("weight_kg")).select("stay_id", "weight_kg")


def _cumulative_balance(
    events: DataFrame, output_events: DataFrame, period_minutes: int
) -> DataFrame:
    # Partition size is bounded by stay duration: one row per period, regardless of event count.
    stay_window = Window.partitionBy("stay_id").orderBy("period")
    return fluid_balance(events, output_events, period_minutes).withColumn(
        "cumulative_net_ml", F.sum("net_ml").over(stay_window)
    )
