"""Temporal patterns in fluid therapy: peak rates, gaps, episodes and category overlap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    col,
    count_distinct,
    explode,
    explode_outer,
    expr,
    inline,
    lit,
    struct,
    when,
)

from driptide.functions.clock import HOUR, to_minute_index, index_to_timestamp
from driptide.functions.columns import apply_expr_template
from driptide.functions.numeric import TOLERANCE
from driptide.operators.episodes import merge_intervals
from driptide.operators.joins import union_by_name
from driptide.operators.order_statistics import (
    WIDE_BUCKET_SCALE,
    cumulative_distribution,
    value_at_position,
)
from driptide.operators.periods import bounding_intervals, time_bounds
from driptide.operators.scan import partition_aggregate
from driptide.operators.timeline import interval_deltas, rate_segments, sweep_weeks
from driptide.plans.records import (
    get_arrivals,
    add_category_columns,
    get_doses,
    delivered_volume,
)
from driptide.spec import CATEGORIES, DEFAULT_SPEC
from driptide.workspace import checkpoint


def stay_rate_profile(events: DataFrame) -> DataFrame:
    """Compute each stay's time-weighted total rate statistics, idle time and peak concurrency."""
    doses = get_doses(events).select("stay_id", "start_min", "end_min", "rate")
    # Add a bounding interval per stay to include idle minutes. It is excluded from the dose count.
    segments = sweep_weeks(
        union_by_name(doses, bounding_intervals(doses, ["stay_id"])),
        ["stay_id"],
        ["rate"],
    )
    segments = segments.selectExpr(
        "stay_id",
        "start_min",
        "rate",
        "end_min - start_min AS length",
        "n_running - 1 AS n_doses",
    )
    rate_distribution = cumulative_distribution(
        checkpoint(segments),
        ["stay_id"],
        "rate",
        "length",
        WIDE_BUCKET_SCALE,
        peak=partition_aggregate("max", "rate"),
    )
    is_peak = col("rate") >= col("peak") - TOLERANCE
    return rate_distribution.groupBy("stay_id").agg(
        F.sum("length").alias("n_minutes"),
        expr("sum(if(n_doses = 0, length, 0)) AS idle_minutes"),
        expr("sum(rate * length) / sum(length) AS mean_rate"),
        value_at_position("rate", expr("(total_weight + 1) div 2")).alias(
            "median_rate"
        ),
        F.max("rate").alias("peak_rate"),
        index_to_timestamp(F.min(when(is_peak, col("start_min")))).alias("peak_time"),
        F.max("n_doses").alias("max_running"),
    )


def bolus_spread_sensitivity(
    events: DataFrame, spread_minutes: Sequence[int] = (15, 30, 60, 120)
) -> DataFrame:
    """Compute each stay's peak rate, active minutes and volume for each assumed bolus duration.

    All scenarios are computed as columns of one timeline, so only bolus rows are replicated.
    """
    durations = when(col("was_spread"), lit(list(spread_minutes)))
    variants = get_doses(events).withColumn("spread", explode_outer(durations))
    variants = variants.withColumns(
        {
            "rate": expr(f"rate * coalesce({DEFAULT_SPEC.spread_minutes} / spread, 1)"),
            "end_min": expr("coalesce(start_min + spread, end_min)"),
        }
    )
    measures = {
        f"{name}_{spread}": expr(f"if(spread != {spread}, 0, {value})")
        for spread in spread_minutes
        for name, value in {"rate": "rate", "n_doses": "1"}.items()
    }

    def aggregate_scenario(spread: int) -> Column:
        active_filter = f"FILTER (WHERE n_doses_{spread} > 0)"
        return struct(
            lit(spread).alias("spread_minutes"),
            expr(f"max(rate_{spread}) {active_filter}").alias("peak_rate"),
            expr(f"sum(end_min - start_min) {active_filter}").alias("active_minutes"),
            F.sum(delivered_volume(f"rate_{spread}")).alias("total_ml"),
        )

    return (
        sweep_weeks(variants.withColumns(measures), ["stay_id"], list(measures))
        .groupBy("stay_id")
        .agg(array(*map(aggregate_scenario, spread_minutes)).alias("outcomes"))
        .select("stay_id", inline("outcomes"))
    )


def intake_gaps(
    events: DataFrame, stays: DataFrame, min_minutes: int = 4 * HOUR
) -> DataFrame:
    """Find gaps in fluid intake of at least ``min_minutes`` between arrival and departure.

    If a stay has no departure time, its observation window ends when its last dose ends.
    """
    doses = _get_positive_rate_doses(events).selectExpr(
        "stay_id", "start_min", "end_min", "1 AS n_doses"
    )
    stay_windows = (
        get_arrivals(stays)
        .withColumn("end_min", to_minute_index("outtime"))
        .selectExpr("stay_id", "arrival AS start_min", "end_min")
        .filter("end_min IS NULL OR start_min < end_min")
        .withColumn("watched", lit(1))
    )
    count_cols = ["n_doses", "watched"]
    changes = (
        interval_deltas(
            union_by_name(doses, stay_windows),
            "start_min",
            "end_min",
            *count_cols,
            time="start_min",
        )
        .filter("start_min IS NOT NULL")
        .groupBy("stay_id", "start_min")
        .agg(*apply_expr_template("coalesce(sum({0}), 0)", count_cols))
    )
    gap_minutes = expr("end_min - start_min")
    return (
        rate_segments(changes, ["stay_id"], "start_min", count_cols, "end_min")
        .filter(expr("watched = 1 AND n_doses = 0") & (gap_minutes >= min_minutes))
        .select(
            "stay_id",
            index_to_timestamp("start_min").alias("gap_start"),
            index_to_timestamp("end_min").alias("gap_end"),
            gap_minutes.alias("gap_minutes"),
        )
    )


def category_episodes(events: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent doses into therapy episodes per stay and category."""
    keys = ["stay_id", "category"]
    sum_cols = ["n_doses", "total_ml"]
    doses = _get_positive_rate_doses(events).withColumns(
        {"n_doses": lit(1), "total_ml": delivered_volume()}
    )
    episodes = merge_intervals(doses, keys, sums=sum_cols)
    return episodes.select(*keys, "episode_no", *time_bounds(), *sum_cols)


def high_rate_episodes(
    events: DataFrame, min_rate: float = 500.0, min_minutes: int = 2 * HOUR
) -> DataFrame:
    """Find continuous episodes in which a stay's total rate is at least ``min_rate`` ml/hour."""
    high_rate_segments = (
        sweep_weeks(get_doses(events), ["stay_id"], ["rate"])
        .filter((col("n_running") > 0) & (col("rate") >= min_rate - TOLERANCE))
        .withColumns({"peak_rate": col("rate"), "total_ml": delivered_volume()})
    )
    return (
        merge_intervals(
            high_rate_segments, ["stay_id"], sums=["total_ml"], maxima=["peak_rate"]
        )
        .withColumn("n_minutes", expr("end_min - start_min"))
        .filter(col("n_minutes") >= min_minutes)
        .select("stay_id", *time_bounds(), "n_minutes", "peak_rate", "total_ml")
    )


def category_overlap(events: DataFrame) -> DataFrame:
    """Compute the overlap duration and distinct stay count for each pair of categories."""
    bitmask_sql = " + ".join(
        f"if({name} > 0, {1 << bit}, 0)" for bit, name in enumerate(CATEGORIES)
    )
    active_categories = F.filter(
        lit(list(CATEGORIES)), lambda _, bit: bit_get("mix", bit) == 1
    )
    # Self-pairs give each category's total active minutes.
    pairs = (
        sweep_weeks(
            add_category_columns(_get_positive_rate_doses(events), "1"),
            ["stay_id"],
            CATEGORIES,
        )
        .groupBy("stay_id", expr(bitmask_sql).alias("mix"))
        .agg(expr("sum(end_min - start_min) AS n_minutes"))
        .withColumn("members", active_categories)
        .withColumn("category_a", explode("members"))
        .withColumn("category_b", explode("members"))
        .groupBy("category_a", "category_b")
        .agg(
            F.sum("n_minutes").alias("shared_minutes"),
            count_distinct("stay_id").alias("n_stays"),
        )
    )
    shares = {
        f"share_of_{side}": col("shared_minutes")
        / F.max("shared_minutes").over(Window.partitionBy(f"category_{side}"))
        for side in "ab"
    }
    return pairs.withColumns(shares).filter("category_a < category_b")


def _get_positive_rate_doses(events: DataFrame) -> DataFrame:
    return get_doses(events).filter("rate > 0")
