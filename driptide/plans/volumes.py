"""Hourly, daily, total and peak fluid intake per stay."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    when,
)

from driptide.functions.clock import (
    DAY,
    HOUR,
    WEEK,
    to_period_index,
    to_date,
    to_minute_index,
    index_to_timestamp,
)
from driptide.functions.columns import sum_columns, apply_expr_template
from driptide.functions.numeric import (
    TOLERANCE,
    positive_or_null,
    is_positive,
    safe_ratio,
)
from driptide.operators.joins import lookup_join, union_by_name
from driptide.operators.measures import zero_fill
from driptide.operators.periods import (
    clip,
    bounding_intervals,
    shift_intervals,
    split_periods,
)
from driptide.operators.timeline import interval_deltas, rate_segments, sweep_bounded
from driptide.plans.records import (
    get_arrivals,
    add_category_columns,
    sum_volumes_by_category,
    split_doses_by_day,
    get_doses,
    align_doses_to_origin,
    in_categories,
    delivered_volume,
)
from driptide.spec import CATEGORIES
from driptide.workspace import stage_to_parquet

RESUSCITATION_FLUIDS = ("crystalloids", "bolus", "colloids")


def hourly_intake(events: DataFrame) -> DataFrame:
    """Compute ml per category, stay and clock hour, including idle hours between doses."""
    doses = get_doses(events).select(
        "stay_id", "start_min", "end_min", "category", "rate"
    )
    # One row per hour bounds the window size. Each row is then exploded to fill the gap after it.
    next_hour = lead("hour").over(Window.partitionBy("stay_id").orderBy("hour"))
    return (
        sum_volumes_by_category(split_periods(doses, HOUR, "hour"), ["stay_id", "hour"])
        .withColumn("n_idle", coalesce(next_hour - col("hour") - 1, lit(0)))
        .withColumn("later", expr("explode(sequence(0L, n_idle))"))
        .select(
            "stay_id",
            index_to_timestamp(expr("hour + later"), HOUR).alias("hour_start"),
            *apply_expr_template("if(later = 0, {0}, 0)", [*CATEGORIES, "total_ml"]),
        )
    )


def icu_day_volumes(events: DataFrame, stays: DataFrame) -> DataFrame:
    """Compute ``total_ml`` per stay and ``icu_day``. Day 1 starts at arrival; day 0 precedes it."""
    return (
        split_periods(align_doses_to_origin(events, get_arrivals(stays)), DAY, "day")
        .groupBy("stay_id", expr("int(day + 1) AS icu_day"))
        .agg(F.sum(delivered_volume()).alias("total_ml"))
    )


def icu_day_intake(events: DataFrame, stays: DataFrame) -> DataFrame:
    """Compute daily, cumulative and per-kilogram intake, with days counted from arrival."""
    # Each window partition has only one row per day, regardless of the stay's dose count.
    cumulative_window = Window.partitionBy("stay_id").orderBy("icu_day")
    return (
        icu_day_volumes(events, stays)
        .join(stays, "stay_id")
        .select(
            "stay_id",
            "icu_day",
            "total_ml",
            F.sum("total_ml").over(cumulative_window).alias("cumulative_ml"),
            _ml_per_kg(),
        )
    )


def stay_intake_totals(events: DataFrame, stays: DataFrame) -> DataFrame:
    """Compute each stay's total volume per category and its share of the hospital admission total."""
    stay_totals = stage_to_parquet(
        add_category_columns(
            get_doses(events).withColumn("ml", delivered_volume()), "ml"
        )
        .groupBy("stay_id")
        .agg(
            count("*").alias("n_doses"),
            index_to_timestamp(F.min("start_min")).alias("first_start"),
            index_to_timestamp(F.max("end_min")).alias("last_end"),
            *apply_expr_template("coalesce(sum({0}), 0)", CATEGORIES),
        )
        .withColumn("total_ml", sum_columns(CATEGORIES))
        .join(stays.select("stay_id", "hadm_id"), "stay_id", "left")
    )
    admission_totals = stay_totals.groupBy("hadm_id").agg(
        F.sum("total_ml").alias("admission_ml")
    )
    return lookup_join(stay_totals, admission_totals, "hadm_id", "left").select(
        "stay_id",
        "hadm_id",
        "n_doses",
        "first_start",
        "last_end",
        *CATEGORIES,
        "total_ml",
        safe_ratio("total_ml", "admission_ml").alias("admission_share"),
    )


def with_first_day_volumes(events: DataFrame, stays: DataFrame) -> DataFrame:
    """Return stays with a known arrival, adding per-category and total ml for the first 24 hours."""
    arrivals = get_arrivals(stays)
    volumes = sum_volumes_by_category(
        clip(align_doses_to_origin(events, arrivals), 0, DAY), ["stay_id"]
    )
    return zero_fill(
        arrivals.join(volumes, "stay_id", "left"), [*CATEGORIES, "total_ml"]
    )


def first_day_intake(events: DataFrame, stays: DataFrame) -> DataFrame:
    """Compute the ml given in each stay's first 24 hours, the exposure measure in cohort studies."""
    left_early = to_minute_index("outtime") < col("arrival") + DAY
    return with_first_day_volumes(events, stays).select(
        "stay_id",
        *CATEGORIES,
        "total_ml",
        _ml_per_kg(),
        coalesce(left_early, lit(False)).alias("left_early"),
    )


def peak_24h_intake(events: DataFrame) -> DataFrame:
    """Find each stay's peak 24-hour intake, starting at any minute from its first dose to its last.

    The sliding window's volume changes by the rate at its end minus the rate at its start. This
    slope is piecewise constant, so only its segment boundaries need to be evaluated.
    """
    keys = ["stay_id", "week"]
    week_window = Window.partitionBy(*keys)
    preceding_window = week_window.orderBy("start_min").rowsBetween(
        Window.unboundedPreceding, -1
    )
    segments = (
        sweep_bounded(_window_slopes(get_doses(events)), keys, ["slope", "may_begin"])
        .withColumn(
            "first_ml",
            coalesce(F.sum(delivered_volume("slope")).over(preceding_window), lit(0.0)),
        )
        .filter("may_begin > 0")
        .withColumn(
            "best_ml",
            expr(f"first_ml + greatest(slope, 0) * (end_min - 1 - start_min) / {HOUR}"),
        )
    )
    # The earliest peak must be in a segment that exceeds all preceding ones and is within
    # tolerance of the weekly maximum, which leaves about one row per week.
    candidates = segments.withColumns(
        {
            "record": F.max("best_ml").over(preceding_window),
            "week_ml": F.max("best_ml").over(week_window),
        }
    ).filter(
        f"(record IS NULL OR best_ml > record) AND best_ml >= week_ml - {TOLERANCE}"
    )

    shortfall = col("peak_ml") - TOLERANCE - col("first_ml")
    minutes_to_peak = when(
        shortfall > 0, ceil(shortfall * HOUR / col("slope"))
    ).otherwise(0)
    window_start = least(col("start_min") + minutes_to_peak, col("end_min") - 1)
    return (
        candidates.withColumn(
            "peak_ml", F.max("best_ml").over(Window.partitionBy("stay_id"))
        )
        .filter(f"best_ml >= peak_ml - {TOLERANCE}")
        .groupBy("stay_id")
        .agg(
            index_to_timestamp(F.min(window_start)).alias("window_start"),
            F.max("peak_ml").alias("peak_ml"),
        )
    )


def _window_slopes(doses: DataFrame) -> DataFrame:
    """Build slope intervals per stay and week for doses overlapping any window starting that week."""
    weeks = sequence(
        to_period_index(col("start_min") - (DAY - 1), WEEK),
        to_period_index(col("end_min") - 1, WEEK),
    )
    slope_intervals = doses.withColumn("week", explode(weeks)).selectExpr(
        "stay_id",
        "week",
        f"greatest(start_min, week * {WEEK}) AS start_min",
        f"least(end_min, (week + 1) * {WEEK} + {DAY}) AS end_min",
        f"stack(2, {DAY}, rate, 0, -rate) AS (ahead, slope)",
    )
    start_ranges = split_periods(bounding_intervals(doses, ["stay_id"]), WEEK, "week")
    return union_by_name(
        shift_intervals(slope_intervals, "ahead"),
        start_ranges.withColumn("may_begin", lit(1)),
    )


def time_to_resuscitation_volume(
    events: DataFrame, stays: DataFrame, ml_per_kg: float = 30.0
) -> DataFrame:
    """Compute the minutes from arrival until resuscitation fluids reach ``ml_per_kg``, if ever."""
    targets = get_arrivals(stays).filter(is_positive("weight_kg"))
    targets = targets.select(
        "stay_id", "arrival", (col("weight_kg") * ml_per_kg).alias("target_ml")
    )
    keys = ["stay_id", "target_ml"]
    doses = get_doses(events.filter(in_categories(*RESUSCITATION_FLUIDS)))
    doses = lookup_join(
        doses.select("stay_id", "start_min", "end_min", "rate"), targets, "stay_id"
    )
    doses = clip(shift_intervals(doses, "arrival"), 0)
    deltas = (
        interval_deltas(doses, "start_min", "end_min", "rate", time="start_min")
        .groupBy(*keys, "start_min")
        .agg(F.sum("rate").alias("rate"))
        .withColumn("moment", expr("rate * start_min"))
    )
    # Within a segment, the cumulative volume at minute n is (rate * n - moment) / 60.
    threshold = expr(f"(target_ml - {TOLERANCE}) * {HOUR} + moment")
    crossing_minute = least(
        greatest(ceil(threshold / col("rate")), "start_min"), "end_min"
    )
    first_crossings = (
        rate_segments(deltas, keys, "start_min", ["rate", "moment"], "end_min")
        .filter((col("rate") > 0) & (expr("rate * end_min") >= threshold))
        .groupBy("stay_id")
        .agg(F.min(crossing_minute).alias("crossing"))
    )
    minutes_to_target = expr(f"if(target_ml <= {TOLERANCE}, 0, crossing)")
    return targets.join(first_crossings, "stay_id", "left").select(
        *keys,
        minutes_to_target.alias("minutes_to_target"),
        index_to_timestamp(col("arrival") + minutes_to_target).alias("reached_at"),
    )


def daily_ingredient_load(events: DataFrame, items: DataFrame) -> DataFrame:
    """Compute water, sodium, energy and protein intake per stay and calendar day."""
    concentrations = (
        items.select("itemid", inline("ingredients"))
        .filter("ingredient IS NOT NULL AND per_ml IS NOT NULL")
        .groupBy("itemid", "ingredient")
        .agg(F.sum("per_ml").alias("per_ml"))
    )
    item_volumes = (
        split_doses_by_day(events)
        .groupBy("stay_id", "day", "itemid")
        .agg(F.sum(delivered_volume()).alias("ml"))
    )
    return (
        lookup_join(item_volumes, concentrations, "itemid")
        .groupBy("stay_id", to_date("day").alias("chart_date"), "ingredient")
        .agg(expr("sum(ml * per_ml) AS quantity"), count("*").alias("n_items"))
    )


def _ml_per_kg() -> Column:
    return (col("total_ml") / positive_or_null("weight_kg")).alias("ml_per_kg")
