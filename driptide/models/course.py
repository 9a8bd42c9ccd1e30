"""Resample each stay into fixed-length steps with point-in-time features and fluid intake."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, last, lead, lit, when

from driptide.functions.clock import to_minute_index
from driptide.functions.columns import apply_expr_template, replace_each
from driptide.operators.joins import lookup_join, union_by_name
from driptide.operators.periods import clip, shift_intervals, split_periods
from driptide.plans.records import (
    HEART_RATE,
    LACTATE,
    MEAN_PRESSURE,
    PLAUSIBLE_RANGE,
    get_arrivals,
    get_doses,
    get_outputs,
    get_readings,
    get_vasopressors,
    delivered_volume,
)

# Output column -> (item group, normal value imputed until the first reading).
VITALS = {
    "pressure": (MEAN_PRESSURE, 78.0),
    "heart_rate": (HEART_RATE, 85.0),
    "lactate": (LACTATE, 1.5),
}


def clinical_course(
    events: DataFrame,
    chart_events: DataFrame,
    stays: DataFrame,
    items: DataFrame,
    step_minutes: int,
    max_steps: int | None = None,
    output_events: DataFrame | None = None,
) -> DataFrame:
    """Return one row per stay and ``step``, numbered from 0 at arrival, limited to ``max_steps``.

    Steps run until departure, or until the last record for an open stay. ``given_ml`` is the intake
    during the step. All other features use only data from before the step: the forward-filled
    `VITALS`, the previous step's ``last_given_ml``, ``last_output_ml`` and ``on_vasopressor``, and
    the cumulative ``net_ml``. Step 0 uses a one-step lookback before arrival.
    """
    stay_bounds = get_arrivals(stays).select(
        "stay_id", "arrival", to_minute_index("outtime").alias("departure")
    )
    boundary_rows = stay_bounds.selectExpr(
        "stay_id",
        "explode(array(arrival, coalesce(departure - 1, arrival))) AS start_min",
    )
    records = union_by_name(
        boundary_rows, _union_records(events, chart_events, items, output_events)
    )
    records = lookup_join(records, stay_bounds, "stay_id").withColumn(
        "end_min", expr("least(coalesce(end_min, start_min + 1), departure)")
    )
    horizon = None if max_steps is None else max_steps * step_minutes
    zero_fill_columns = ["given_ml", "output_ml", "vasopressor"]
    stay_window = Window.partitionBy("stay_id").orderBy("step")
    history_window = stay_window.rowsBetween(Window.unboundedPreceding, -1)
    # Aggregate to one row per stay and step, regardless of how many records were charted.
    sparse_steps = (
        split_periods(
            clip(shift_intervals(records, "arrival"), -step_minutes, horizon),
            step_minutes,
            "step",
        )
        .groupBy("stay_id", "step")
        .agg(
            F.sum(delivered_volume()).alias("given_ml"),
            F.sum("output_ml").alias("output_ml"),
            F.max("vasopressor").alias("vasopressor"),
            *apply_expr_template("avg({0})", VITALS),
        )
        .withColumn("n_quiet", lead("step").over(stay_window) - col("step") - 1)
    )
    dense_steps = (
        sparse_steps.withColumn(
            "later", expr("explode(sequence(0, coalesce(n_quiet, 0)))")
        )
        .withColumn("step", expr("int(step + later)"))
        .transform(
            replace_each, "if(later = 0, coalesce({0}, 0), 0)", zero_fill_columns
        )
    )
    return dense_steps.select(
        "stay_id",
        "step",
        "given_ml",
        *(
            coalesce(
                last(name, ignorenulls=True).over(history_window), lit(default)
            ).alias(name)
            for name, (_, default) in VITALS.items()
        ),
        lag("given_ml", default=0.0).over(stay_window).alias("last_given_ml"),
        lag("output_ml", default=0.0).over(stay_window).alias("last_output_ml"),
        lag("vasopressor", default=0).over(stay_window).alias("on_vasopressor"),
        coalesce(
            F.sum(expr("given_ml - output_ml")).over(history_window), lit(0.0)
        ).alias("net_ml"),
    ).filter("step >= 0")


def _union_records(
    events: DataFrame,
    chart_events: DataFrame,
    items: DataFrame,
    output_events: DataFrame | None,
) -> DataFrame:
    """Union all charted records into rows with ``start_min`` and, for intervals, ``end_min``."""
    vitals = get_readings(
        chart_events, items, *(group for group, _ in VITALS.values())
    ).select(
        "stay_id",
        to_minute_index("charttime").alias("start_min"),
        *(_plausible_value(group).alias(name) for name, (group, _) in VITALS.items()),
    )
    vasopressors = get_vasopressors(events, items).select(
        "stay_id",
        to_minute_index("starttime").alias("start_min"),
        to_minute_index("endtime").alias("end_min"),
        lit(1).alias("vasopressor"),
    )
    doses = get_doses(events).selectExpr(
        "stay_id", "start_min", "end_min", "rate", "0D AS output_ml"
    )
    if output_events is None:
        return union_by_name(doses, vitals, vasopressors)
    outputs = get_outputs(output_events).selectExpr(
        "stay_id", "minute AS start_min", "volume AS output_ml"
    )
    return union_by_name(doses, vitals, vasopressors, outputs)


def _plausible_value(group: str) -> Column:
    value = col("valuenum")
    return when(
        (col("item_group") == group) & value.between(*PLAUSIBLE_RANGE[group]), value
    )
