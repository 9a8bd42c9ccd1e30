"""Additional rate timelines: compacted, unit-converted, per drug or care unit, and net of output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, isnotnull, lit, when

from driptide.functions.clock import HOUR
from driptide.functions.columns import apply_expr_template
from driptide.functions.numeric import TOLERANCE, is_finite
from driptide.functions.units import ml_per_hour, ml_per_unit
from driptide.operators.joins import lookup_join, union_by_name
from driptide.operators.measures import total_rate, zero_fill
from driptide.operators.periods import time_bounds
from driptide.operators.scan import (
    next_non_null,
    last_non_null,
    next_order_value,
    partition_aggregate,
    running_sum,
    scan,
)
from driptide.operators.timeline import (
    interval_deltas,
    join_magnitudes,
    split_magnitudes,
    sweep,
)
from driptide.plans.records import (
    DRUG_UNITS,
    UNKNOWN,
    add_category_columns,
    get_doses,
    get_outputs,
)
from driptide.spec import CATEGORIES, DEFAULT_SPEC


def compact_rate_segments(events: DataFrame) -> DataFrame:
    """Build a minimal gapless timeline per stay, with a new row only when a category's rate changes."""
    doses = get_doses(events).select(
        "stay_id", "start_min", "end_min", "category", "rate"
    )
    deltas = interval_deltas(doses, "start_min", "end_min", "rate", time="minute")
    deltas, sum_cols = split_magnitudes(add_category_columns(deltas), CATEGORIES)
    net_deltas = deltas.groupBy("stay_id", "minute").agg(
        *apply_expr_template("sum({0})", sum_cols)
    )
    largest_change = greatest(
        *(expr(f"abs({c} + coalesce({c}_bulk, 0))") for c in CATEGORIES)
    )
    changes = net_deltas.withColumn(
        "changed_at", when(largest_change >= TOLERANCE, col("minute"))
    )
    scan_specs = {
        "next_change": next_non_null("changed_at"),
        "first": partition_aggregate("min", "minute"),
        "last": partition_aggregate("max", "minute"),
        **{name: running_sum(name) for name in sum_cols},
    }
    # Keep each stay's first and last boundaries even if no rate changes there.
    return (
        scan(changes, ["stay_id"], "minute", scan_specs)
        .filter("minute IN (first, changed_at) AND minute < last")
        .withColumns(
            {"start_min": col("minute"), "end_min": coalesce("next_change", "last")}
        )
        .transform(join_magnitudes, CATEGORIES)
        .select("stay_id", *time_bounds(), *CATEGORIES)
        .transform(zero_fill, CATEGORIES)
        .transform(total_rate, CATEGORIES)
    )


def convert_units(events: DataFrame) -> DataFrame:
    """Keep volume rows and convert them to ml and ml/hour. Unconvertible rates become null."""
    return events.filter(isnotnull(ml_per_unit())).withColumns(
        {
            "amount": col("amount") * ml_per_unit(),
            "amountuom": lit(DEFAULT_SPEC.amount_unit),
            "rate": ml_per_hour(),
            "rateuom": lit(DEFAULT_SPEC.hourly_unit),
        }
    )


def rates_in_converted_units(events: DataFrame) -> DataFrame:
    """Build a timeline per stay in ml/hour, converting litres, per-minute and per-kg rates."""
    doses = add_category_columns(get_doses(convert_units(events)))
    return (
        sweep(doses, ["stay_id"], CATEGORIES)
        .select("stay_id", *time_bounds(), *CATEGORIES)
        .transform(total_rate, CATEGORIES)
    )


def drug_rate_timeline(
    events: DataFrame, items: DataFrame, units: Sequence[str] = DRUG_UNITS
) -> DataFrame:
    """Build a dose rate timeline per stay, infused drug and rate unit, excluding idle periods."""
    keys = ["stay_id", "itemid", "rateuom"]
    infusions = (
        events.filter(col("amountuom").isin(*units) & is_finite("rate"))
        .filter("starttime < endtime")
        .dropna(subset=keys)
        .select(*keys, "starttime", "endtime", "rate")
    )
    segments = sweep(infusions, keys, ["rate"], "starttime", "endtime").filter(
        "n_running > 0"
    )
    return lookup_join(
        segments, items.select("itemid", "item_label"), "itemid", "left"
    ).select(*keys, "starttime", "endtime", "rate", "n_running", "item_label")


def care_unit_rate_timeline(events: DataFrame, stays: DataFrame) -> DataFrame:
    """Build a timeline of total rate, active doses and stays on fluids per first care unit.

    Segments within a stay never overlap, so a second sweep over them counts distinct stays.
    """
    doses = get_doses(events).select("stay_id", "start_min", "end_min", "rate")
    doses_with_unit = lookup_join(
        doses, stays.select("stay_id", "first_careunit"), "stay_id", "left"
    )
    doses_with_unit = doses_with_unit.withColumn(
        "careunit", coalesce("first_careunit", lit(UNKNOWN))
    )
    stay_segments = (
        sweep(doses_with_unit, ["stay_id", "careunit"], ["rate"])
        .filter("n_running > 0")
        .withColumnsRenamed({"rate": "total_rate", "n_running": "n_doses"})
    )
    return sweep(stay_segments, ["careunit"], ["total_rate", "n_doses"]).select(
        "careunit",
        *time_bounds(),
        "total_rate",
        "n_doses",
        col("n_running").alias("n_stays"),
    )


def net_rate_timeline(events: DataFrame, output_events: DataFrame) -> DataFrame:
    """Build a timeline of intake, output and net rates per stay.

    Each output is assumed to accumulate at a constant rate since the stay's previous measurement,
    or over the preceding hour for the first measurement.
    """
    outputs = get_outputs(output_events).select("stay_id", "minute", "volume")
    baselines = outputs.groupBy("stay_id").agg(
        (F.min("minute") - HOUR).alias("minute"), lit(0.0).alias("volume")
    )
    intake_deltas = interval_deltas(
        get_doses(events), "start_min", "end_min", "rate", time="minute"
    )
    boundaries = (
        union_by_name(
            intake_deltas.select("stay_id", "minute", "rate"), outputs, baselines
        )
        .groupBy("stay_id", col("minute").alias("start_min"))
        .agg(*apply_expr_template("sum({0})", ["rate", "volume"]))
        .withColumn("measured_at", expr("if(volume IS NULL, NULL, start_min)"))
    )
    scan_specs = {
        "end_min": next_order_value("start_min"),
        "rate": running_sum("rate"),
        "volume": next_non_null("volume"),
        "gathered_from": last_non_null("measured_at"),
        "gathered_until": next_non_null("measured_at"),
    }
    output_rate = expr(
        f"coalesce(volume * {HOUR} / (gathered_until - gathered_from), 0)"
    )
    return (
        scan(boundaries, ["stay_id"], "start_min", scan_specs)
        .filter("end_min IS NOT NULL")
        .select(
            "stay_id",
            *time_bounds(),
            expr("coalesce(rate, 0) AS intake_rate"),
            output_rate.alias("output_rate"),
        )
        .withColumn("net_rate", expr("intake_rate - output_rate"))
    )
