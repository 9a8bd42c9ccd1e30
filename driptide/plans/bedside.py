"""Analyses that align fluid intake with bedside readings.

Readings are merged into the stay's timeline instead of being range-joined to its doses, so the
cost scales with the sum of the two row counts rather than their product.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, explode, expr, when

from driptide.functions.clock import (
    DAY,
    HOUR,
    minute_interval,
    to_minute_index,
    index_to_timestamp,
)
from driptide.functions.numeric import TOLERANCE, is_finite
from driptide.operators.joins import lookup_join, union_by_name
from driptide.operators.measures import total_rate
from driptide.operators.scan import (
    next_non_null,
    last_non_null,
    previous_non_null,
    running_sum,
    scan,
)
from driptide.operators.timeline import sweep_weeks
from driptide.plans.records import (
    LACTATE,
    MEAN_PRESSURE,
    PLAUSIBLE_RANGE,
    get_boluses,
    add_category_columns,
    get_doses,
    get_readings,
    delivered_volume,
)
from driptide.spec import CATEGORIES
from driptide.workspace import checkpoint


def rate_at_reading(events: DataFrame, chart: DataFrame) -> DataFrame:
    """Add the rates active in each reading's minute; null if its stay or timestamp is missing."""
    chart = chart.select("stay_id", "charttime", "itemid", "valuenum")
    chart = chart.withColumn("minute", to_minute_index("charttime"))
    doses = get_doses(events).select(
        "stay_id", "start_min", "end_min", "category", "rate"
    )
    intervals = union_by_name(add_category_columns(doses), _to_probe_intervals(chart))
    active_rates = (
        sweep_weeks(intervals, ["stay_id"], [*CATEGORIES, "n_probes"])
        .filter("n_probes > 0")
        .select("stay_id", col("start_min").alias("minute"), *CATEGORIES)
        .transform(total_rate, CATEGORIES)
    )
    return lookup_join(chart, active_rates, ["stay_id", "minute"], "left").drop(
        "minute"
    )


def add_prior_volume(events: DataFrame, probes: DataFrame) -> DataFrame:
    """Add ``given_ml``, the stay's cumulative intake before each row's ``minute``."""
    doses = get_doses(events).select("stay_id", "start_min", "end_min", "rate")
    week_window = Window.partitionBy("stay_id", "week").orderBy("start_min")
    # Aggregate each week to one row per probe minute, plus one for the time before its first probe.
    interval_volumes = (
        sweep_weeks(
            union_by_name(doses, _to_probe_intervals(probes)),
            ["stay_id"],
            ["rate", "n_probes"],
        )
        .withColumn(
            "minute", F.max(expr("if(n_probes > 0, start_min, NULL)")).over(week_window)
        )
        .groupBy("stay_id", "week", "minute")
        .agg(F.sum(delivered_volume()).alias("ml"))
    )
    totals = scan(
        checkpoint(interval_volumes),
        ["stay_id"],
        "minute",
        {"through": running_sum("ml")},
        col("week"),
    )
    totals = totals.selectExpr("stay_id", "minute", "through - ml AS given_ml")
    return probes.join(totals, ["stay_id", "minute"])


def intake_before_lactate(
    events: DataFrame, chart: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute intake in the 6 and 24 hours before each lactate result, and since the prior one."""
    lactate_results = (
        get_readings(chart, items, LACTATE)
        .filter(is_finite("valuenum"))
        .groupBy("stay_id", to_minute_index("charttime").alias("taken"))
        .agg(avg("valuenum").alias("lactate"))
    )
    scan_outputs = {
        "previous_taken": previous_non_null("taken"),
        "previous_lactate": previous_non_null("lactate"),
    }
    lactate_results = checkpoint(
        scan(lactate_results, ["stay_id"], "taken", scan_outputs)
    )
    probe_minutes_sql = (
        f"array(taken, taken - {6 * HOUR}, taken - {DAY}, previous_taken)"
    )
    probes = lactate_results.selectExpr(
        "*", f"posexplode({probe_minutes_sql}) AS (edge, minute)"
    )
    total_at_result, total_6h_ago, total_24h_ago, total_at_previous = (
        expr(f"max(given_ml) FILTER (WHERE edge = {edge})") for edge in range(4)
    )
    return (
        add_prior_volume(events, probes)
        .groupBy("stay_id", index_to_timestamp("taken").alias("charttime"))
        .agg(
            F.max("lactate").alias("lactate"),
            (total_at_result - total_6h_ago).alias("ml_6h"),
            (total_at_result - total_24h_ago).alias("ml_24h"),
            F.max("previous_lactate").alias("previous_lactate"),
            (total_at_result - total_at_previous).alias("ml_since_previous"),
        )
    )


def bolus_pressure_response(
    events: DataFrame, chart: DataFrame, items: DataFrame, min_ratio: float = 1.1
) -> DataFrame:
    """Flag whether mean pressure rose by a factor of at least ``min_ratio`` after each IV bolus.

    The latest reading in the two hours up to the bolus is compared with the earliest from one to
    three hours after it.
    """
    pressures = (
        get_readings(chart, items, MEAN_PRESSURE)
        .filter(col("valuenum").between(*PLAUSIBLE_RANGE[MEAN_PRESSURE]))
        .groupBy("stay_id", "charttime")
        .agg(avg("valuenum").alias("pressure"))
        .withColumn("time", col("charttime"))
    )
    # Each bolus needs two as-of lookups: backward from its start and forward from one hour later.
    hour_end = col("starttime") + minute_interval(HOUR)
    probes = (
        get_boluses(events)
        .groupBy("stay_id", "starttime")
        .agg(F.sum("amount").alias("bolus_ml"))
        .withColumn("time", explode(array("starttime", hour_end)))
    )
    scan_outputs = {
        "last_time": last_non_null("charttime"),
        "last_pressure": last_non_null("pressure"),
        "next_time": next_non_null("charttime"),
        "next_pressure": next_non_null("pressure"),
    }
    start = col("starttime")
    is_baseline = (col("time") == start) & (
        col("last_time") >= start - minute_interval(2 * HOUR)
    )
    # `last_non_null` always includes a reading at the same timestamp; `next_non_null` might not.
    pressure_after = when(col("last_time") == hour_end, col("last_pressure")).when(
        col("next_time") <= start + minute_interval(3 * HOUR), col("next_pressure")
    )
    return (
        scan(union_by_name(pressures, probes), ["stay_id"], "time", scan_outputs)
        .filter("starttime IS NOT NULL")
        .groupBy("stay_id", "starttime")
        .agg(
            F.max("bolus_ml").alias("bolus_ml"),
            F.max(when(is_baseline, col("last_pressure"))).alias("pressure_before"),
            F.max(when(col("time") == hour_end, pressure_after)).alias(
                "pressure_after"
            ),
        )
        .withColumn(
            "responded",
            col("pressure_after") >= col("pressure_before") * min_ratio - TOLERANCE,
        )
    )


def _to_probe_intervals(probes: DataFrame) -> DataFrame:
    """Convert each probe to a one-minute interval so that it gets its own segment in a sweep."""
    return probes.filter("stay_id IS NOT NULL AND minute IS NOT NULL").selectExpr(
        "stay_id", "minute AS start_min", "minute + 1 AS end_min", "1 AS n_probes"
    )
