"""Cohort tables for fluid studies: an hourly panel per stay and outcome curves."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    product,
    struct,
    when,
)

from driptide.functions.clock import (
    DAY,
    HOUR,
    to_period_index,
    to_minute_index,
    index_to_timestamp,
)
from driptide.functions.columns import apply_expr_template
from driptide.operators.joins import lookup_join, union_by_name
from driptide.operators.periods import clip, shift_intervals, split_periods
from driptide.plans.records import (
    HEART_RATE,
    LACTATE,
    MEAN_PRESSURE,
    UNKNOWN,
    get_arrivals,
    align_doses_to_origin,
    align_to_minute_grid,
    get_outputs,
    get_readings,
    get_vasopressors,
    delivered_volume,
)
from driptide.workspace import stage_to_parquet

_READING_GROUPS = {
    "mean_pressure": MEAN_PRESSURE,
    "heart_rate": HEART_RATE,
    "lactate": LACTATE,
}
# Valid readings in these groups lie strictly within these bounds.
_VALID_READING_FILTER = "valuenum > 0 AND valuenum < 300"


def hourly_stay_panel(
    events: DataFrame,
    output_events: DataFrame,
    chart: DataFrame,
    stays: DataFrame,
    transfers: DataFrame,
    items: DataFrame,
    max_reading_age: int = DAY,
) -> DataFrame:
    """Build one row per stay and hour, from arrival to the end of the stay (or last dose, if open).

    Each row has the hour's intake and output, the cumulative balance, the care unit at the hour's
    start, a vasopressor flag, and the latest readings in the ``max_reading_age`` minutes before
    the hour's end.

    Each source is first reduced to sparse hourly updates. These are combined in one aggregation
    and forward-filled over a window bounded by stay duration, which avoids range joins.
    """
    stays = get_arrivals(stays).select(
        "stay_id",
        "arrival",
        (to_minute_index("outtime") - col("arrival")).alias("length"),
    )

    def add_arrival(df: DataFrame) -> DataFrame:
        return lookup_join(df, stays.select("stay_id", "arrival"), "stay_id")

    hour = to_period_index(col("minute") - col("arrival"), HOUR)
    intake = split_periods(clip(align_doses_to_origin(events, stays), 0), HOUR, "hour")
    outputs = add_arrival(
        get_outputs(output_events).select("stay_id", "minute", "volume")
    )
    pressors = align_to_minute_grid(get_vasopressors(events, items)).select(
        "stay_id", "start_min", "end_min"
    )
    pressors = split_periods(
        clip(shift_intervals(add_arrival(pressors), "arrival"), 0), HOUR, "hour"
    )
    readings = (
        get_readings(chart, items, *_READING_GROUPS.values())
        .filter(_VALID_READING_FILTER)
        .groupBy("stay_id", "item_group", to_minute_index("charttime").alias("minute"))
        .agg(avg("valuenum").alias("value"))
    )
    reading_cols = [
        when(col("item_group") == group, struct("minute", "value")).alias(name)
        for name, group in _READING_GROUPS.items()
    ]
    valid_transfers = transfers.filter("intime IS NOT NULL").withColumn(
        "minute", to_minute_index("intime")
    )
    updates = union_by_name(
        stays.selectExpr("stay_id", "0L AS hour", "arrival", "length"),
        intake.select(
            "stay_id", "hour", "end_min", delivered_volume().alias("intake_ml")
        ),
        outputs.select("stay_id", hour.alias("hour"), col("volume").alias("output_ml")),
        pressors.selectExpr("stay_id", "hour", "true AS on_vasopressor"),
        add_arrival(readings).select(
            "stay_id", greatest(hour, lit(0)).alias("hour"), *reading_cols
        ),
        add_arrival(valid_transfers).selectExpr(
            "stay_id",
            f"greatest(ceil((minute - arrival) / {HOUR}), 0) AS hour",
            "struct(minute, transfer_id, careunit) AS move",
        ),
    )
    return _forward_fill_hourly(updates.filter("hour >= 0"), max_reading_age)


def _forward_fill_hourly(updates: DataFrame, max_reading_age: int) -> DataFrame:
    """Forward-fill hourly updates and generate rows for the missing hours."""
    fill_cols = ["arrival", "length", "move", *_READING_GROUPS]
    volume_cols = ["intake_ml", "output_ml"]
    cumulative_window = Window.partitionBy("stay_id").orderBy("hour")
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    hour_start = col("arrival") + HOUR * (col("hour") + col("quiet"))

    def null_if_stale(name: str) -> Column:
        is_fresh = col(name)["minute"] >= hour_start + HOUR - max_reading_age
        return when(is_fresh, col(name)["value"]).alias(name)

    return (
        updates.groupBy("stay_id", "hour")
        .agg(
            *apply_expr_template("coalesce(sum({0}), 0)", volume_cols),
            *apply_expr_template("max({0})", ["end_min", "on_vasopressor", *fill_cols]),
        )
        .withColumns(
            {
                **{
                    name: last(name, ignorenulls=True).over(cumulative_window)
                    for name in fill_cols
                },
                "cumulative_net_ml": F.sum(expr("intake_ml - output_ml")).over(
                    cumulative_window
                ),
                "next_hour": lead("hour").over(cumulative_window),
                "end_min": F.max("end_min").over(unbounded_window),
            }
        )
        .withColumn("n_hours", expr(f"ceil(coalesce(length, end_min, 0) / {HOUR})"))
        .withColumn("until", least("next_hour", "n_hours"))
        .filter("hour < until")
        .withColumn("quiet", expr("explode(sequence(0L, until - hour - 1))"))
        .select(
            "stay_id",
            index_to_timestamp(hour_start).alias("hour_start"),
            coalesce("move.careunit", lit(UNKNOWN)).alias("careunit"),
            *apply_expr_template("if(quiet = 0, {0}, 0)", volume_cols),
            "cumulative_net_ml",
            *map(null_if_stale, _READING_GROUPS),
            expr("quiet = 0 AND on_vasopressor <=> true AS on_vasopressor"),
        )
    )


def survival_by_net_balance(
    events: DataFrame,
    output_events: DataFrame,
    stays: DataFrame,
    admissions: DataFrame,
    landmark: int = 2 * DAY,
    study_end: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Compute daily cumulative incidence of death and live discharge by fluid balance sign.

    Balance is measured at the ``landmark``. Each admission contributes its first stay that reaches
    the landmark, and follow-up starts there to avoid immortal time bias. The two outcomes are
    competing risks, as in the Aalen-Johansen estimator. Unknown outcomes are censored, and open
    admissions are censored at ``study_end``.
    """
    follow_up_end = to_minute_index(
        expr(f"coalesce(dischtime, TIMESTAMP_NTZ '{study_end}')")
    )
    cohort = stage_to_parquet(
        get_arrivals(stays)
        .filter(to_minute_index("outtime") - col("arrival") >= landmark)
        .groupBy("hadm_id")
        .agg(F.min(struct("arrival", "stay_id")).alias("first"))
        .join(admissions, "hadm_id")
        .select(
            "first.*",
            ceil((follow_up_end - col("first.arrival") - landmark) / DAY).alias("day"),
            expr("if(dischtime IS NULL, NULL, hospital_expire_flag) AS died"),
        )
        .filter("day > 0")
    )
    baseline_intake = clip(align_doses_to_origin(events, cohort), 0, landmark).select(
        "stay_id", delivered_volume().alias("ml")
    )
    outputs = get_outputs(output_events).select("stay_id", "minute", "volume")
    baseline_outputs = lookup_join(
        outputs, cohort.select("stay_id", "arrival"), "stay_id"
    ).filter(f"minute - arrival BETWEEN 0 AND {landmark - 1}")
    outcome_counts = (
        union_by_name(
            cohort,
            baseline_intake,
            baseline_outputs.selectExpr("stay_id", "-volume AS ml"),
        )
        .groupBy("stay_id")
        .agg(
            expr("if(sum(ml) > 0.001, 'positive', 'negative') AS balance"),
            *apply_expr_template("max({0})", ["day", "died"]),
        )
        .groupBy("balance", expr("int(day) AS follow_up_day"))
        .agg(
            count("*").alias("n_ended"),
            expr("count_if(died = 1) AS n_died"),
            expr("count_if(died = 0) AS n_discharged"),
        )
    )
    return _incidence_curves(outcome_counts)


def _incidence_curves(outcome_counts: DataFrame) -> DataFrame:
    cumulative_window = Window.partitionBy("balance").orderBy("follow_up_day")
    at_risk_window = Window.partitionBy("balance").orderBy(desc("follow_up_day"))
    weight = lag("still_in", default=1.0).over(cumulative_window) / col("n_at_risk")
    return (
        outcome_counts.withColumn("n_at_risk", F.sum("n_ended").over(at_risk_window))
        .withColumn(
            "still_in",
            product(expr("1 - (n_died + n_discharged) / n_at_risk")).over(
                cumulative_window
            ),
        )
        .withColumn("weight", weight)
        .select(
            "balance",
            "follow_up_day",
            "n_at_risk",
            "n_died",
            "n_discharged",
            expr("n_ended - n_died - n_discharged AS n_censored"),
            "still_in",
            F.sum(expr("weight * n_died"))
            .over(cumulative_window)
            .alias("death_incidence"),
            F.sum(expr("weight * n_discharged"))
            .over(cumulative_window)
            .alias("discharge_incidence"),
        )
    )
