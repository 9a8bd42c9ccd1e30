"""Data quality audits for records that the derived tables drop, misinterpret or double-count."""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    isnull,
    least,
    lit,
    lower,
    regexp_replace,
    when,
)

from driptide.functions.clock import DAY, to_date, to_minute_index, index_to_timestamp
from driptide.functions.columns import apply_expr_template
from driptide.functions.numeric import TOLERANCE, is_finite, is_positive
from driptide.operators.clipping import sigma_clip
from driptide.operators.joins import lookup_join, union_by_name
from driptide.operators.prepare import recode_categories
from driptide.operators.scan import (
    next_non_null,
    next_order_value,
    partition_aggregate,
    running_sum,
    scan,
)
from driptide.operators.timeline import interval_deltas
from driptide.plans.derived import filter_fluid_rows, prepare_usable_rows
from driptide.plans.records import split_doses_by_day, get_doses, delivered_volume
from driptide.spec import CATEGORIES, CATEGORY_BY_LABEL, SERIES_KEYS, DEFAULT_SPEC

_PUNCTUATION = "[^A-Za-z0-9]"


def exclusion_funnel(events: DataFrame) -> DataFrame:
    """Summarize all input rows by whether the derived tables use them or why they are excluded."""
    is_bolus = col("ordercategorydescription") == DEFAULT_SPEC.point_dose
    outcome = (
        when(~col("amountuom").eqNullSafe(DEFAULT_SPEC.amount_unit), "other_unit")
        .when(isnull("ordercategoryname"), "no_category")
        .when(col("ordercategoryname") == DEFAULT_SPEC.excluded_label, "pre_admission")
        .when(is_bolus & isnull("amount"), "bolus_without_amount")
        .when(is_bolus, "used_bolus")
        .when(isnull("rate"), "no_rate")
        .otherwise("used_infusion")
    )
    return (
        events.groupBy(outcome.alias("outcome"), "amountuom")
        .agg(
            *_row_and_stay_counts(),
            F.sum(when(is_finite("amount"), col("amount"))).alias("amount_sum"),
        )
        .withColumn("row_share", col("n_rows") / events.agg(count("*")).scalar())
    )


def label_and_unit_audit(events: DataFrame) -> DataFrame:
    """Report the assigned and likely intended category for each label and rate unit in use."""
    category_by_normalized_label = {
        re.sub(_PUNCTUATION, "", label).lower(): category
        for label, category in CATEGORY_BY_LABEL.items()
    }
    normalized_label = lower(regexp_replace("ordercategoryname", _PUNCTUATION, ""))
    label_counts = (
        prepare_usable_rows(events)
        .groupBy("ordercategoryname", "rateuom", "category")
        .agg(*_row_and_stay_counts())
    )
    category_row_count = F.sum("n_rows").over(Window.partitionBy("category"))
    return recode_categories(
        label_counts,
        normalized_label,
        category_by_normalized_label,
        None,
        "meant_category",
    ).select(
        "ordercategoryname",
        "rateuom",
        "category",
        "meant_category",
        lower("rateuom")
        .eqNullSafe(DEFAULT_SPEC.hourly_unit.lower())
        .alias("unit_is_hourly"),
        "n_rows",
        "n_stays",
        (col("n_rows") / category_row_count).alias("category_share"),
    )


def volume_reconciliation(
    events: DataFrame,
    amounts: DataFrame,
    rel_tol: float = 0.01,
    abs_tol_ml: float = 0.001,
) -> DataFrame:
    """Reconcile each series' volume in the amount table with the amounts charted at the bedside."""
    is_missing_rate = isnull("rate") & ~col("ordercategorydescription").eqNullSafe(
        DEFAULT_SPEC.point_dose
    )
    recorded = filter_fluid_rows(events).select(
        *SERIES_KEYS,
        lit(1).alias("n_rows"),
        col("amount").alias("recorded_ml"),
        when(is_missing_rate, col("amount")).alias("unrated_ml"),
    )
    derived = amounts.select(*SERIES_KEYS, col("total_amount").alias("derived_ml"))
    sum_cols = ["n_rows", "recorded_ml", "unrated_ml", "derived_ml"]
    tolerance_ml = F.abs("recorded_ml") * rel_tol + abs_tol_ml
    is_close = expr("abs(derived_ml - recorded_ml)") <= tolerance_ml
    return (
        union_by_name(recorded, derived)
        .groupBy(*SERIES_KEYS)
        .agg(*apply_expr_template("coalesce(sum({0}), 0)", sum_cols))
        .withColumn(
            "agrees", is_finite("derived_ml") & is_finite("recorded_ml") & is_close
        )
    )


def double_charting_audit(events: DataFrame) -> DataFrame:
    """Report stays and items with overlapping doses, and the volume added by duplicates."""
    keys = ["stay_id", "itemid"]
    duplicate_cols = ["n_copies", "copied_ml"]
    distinct_doses = (
        get_doses(events.filter("itemid IS NOT NULL"))
        .groupBy(*keys, "start_min", "end_min", "rate")
        .agg(count("*").alias("n"))
        .withColumn(
            "copied_ml", when(col("n") > 1, (col("n") - 1) * delivered_volume())
        )
    )
    bounds = (
        interval_deltas(distinct_doses, "start_min", "end_min", time="start_min")
        .groupBy(*keys, "start_min")
        .agg(
            expr("sum(if(edge = 1, n, 0)) AS n_starts"),
            expr("sum(if(edge = -1, n, 0)) AS n_ends"),
            expr("sum(if(edge = 1, n - 1, 0)) AS n_copies"),
            expr("sum(if(edge = 1, copied_ml, 0)) AS copied_ml"),
        )
    )
    scan_outputs = {
        "n_running": running_sum("n_running"),
        "end_min": next_order_value("start_min"),
        "n_ends": next_non_null("n_ends"),
        **{name: partition_aggregate("sum", name) for name in duplicate_cols},
    }
    segments = scan(
        bounds.withColumn("n_running", expr("n_starts - n_ends")),
        keys,
        "start_min",
        scan_outputs,
    )
    # A dose has no overlaps if and only if it spans one segment and is the only dose active in it.
    non_overlapping_count = "count_if(n_running = 1 AND n_starts = 1 AND n_ends = 1)"
    return (
        segments.groupBy(*keys)
        .agg(
            F.sum("n_starts").alias("n_doses"),
            expr(f"sum(n_starts) - {non_overlapping_count} AS n_overlapping"),
            expr("sum(if(n_running > 1, end_min - start_min, 0)) AS overlap_minutes"),
            *apply_expr_template("max({0})", duplicate_cols),
        )
        .filter("overlap_minutes > 0")
    )


def stay_link_audit(
    events: DataFrame, output_events: DataFrame, chart: DataFrame, stays: DataFrame
) -> DataFrame:
    """Check that charted rows reference a known stay, match its IDs and fall in its time range."""
    sources = {
        "inputevents": events.withColumnRenamed("starttime", "charttime"),
        "outputevents": output_events,
        "chartevents": chart,
    }
    all_events = union_by_name(
        *(
            table.select(lit(name).alias("source_table"), *SERIES_KEYS, "charttime")
            for name, table in sources.items()
        )
    )
    stay_lookup = stays.selectExpr(
        "stay_id",
        "subject_id AS its_subject",
        "hadm_id AS its_hadm",
        "intime",
        "outtime",
    )
    finding = expr("""CASE WHEN its_subject IS NULL THEN 'no_stay'
                WHEN NOT (subject_id <=> its_subject AND hadm_id <=> its_hadm) THEN 'ids_differ'
                WHEN charttime IS NULL THEN 'no_time'
                WHEN charttime < intime THEN 'before_stay'
                WHEN charttime > outtime THEN 'after_stay'
                ELSE 'ok' END""")
    return (
        lookup_join(all_events, stay_lookup, "stay_id", "left")
        .groupBy("source_table", finding.alias("finding"))
        .agg(*_row_and_stay_counts())
    )


def derived_table_checks(rates: DataFrame) -> DataFrame:
    """Count open-ended, null-start, zero-length, negative and idle rate rows per series."""
    min_rate = least(*CATEGORIES)
    max_rate = greatest(*CATEGORIES)
    is_idle = (
        expr("starttime < endtime") & (min_rate >= -TOLERANCE) & (max_rate <= TOLERANCE)
    )
    return (
        rates.groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("n_rows"),
            expr("count_if(endtime IS NULL) AS n_open"),
            expr("count_if(starttime IS NULL) AS n_null_start"),
            expr("count_if(starttime = endtime) AS n_zero_length"),
            count_if(min_rate < -TOLERANCE).alias("n_negative"),
            count_if(is_idle).alias("n_idle"),
        )
        .withColumn(
            "is_sound",
            expr("n_open = 1 AND n_null_start + n_zero_length + n_negative = 0"),
        )
    )


def intake_known_at_midnight(events: DataFrame) -> DataFrame:
    """Compare each day's intake as charted by midnight with its final value."""
    is_known = to_minute_index("storetime") < (col("day") + 1) * DAY
    return (
        split_doses_by_day(events)
        .withColumns(
            {"ml": delivered_volume(), "is_known": coalesce(is_known, lit(False))}
        )
        .groupBy("stay_id", to_date("day").alias("chart_date"))
        .agg(
            F.sum("ml").alias("final_ml"),
            expr("sum(if(is_known, ml, 0)) AS known_ml"),
            expr("count_if(NOT is_known) AS n_late"),
            index_to_timestamp(to_minute_index(F.max("storetime"))).alias("settled_at"),
        )
    )


def clipped_rate_limits(events: DataFrame, n_sigma: float = 3.0) -> DataFrame:
    """Estimate a plausible rate range per item and unit by sigma-clipping data entry errors."""
    keys = ["itemid", "rateuom"]
    rates = events.filter(is_positive("rate")).dropna(subset=keys)
    return sigma_clip(rates, keys, "rate", n_sigma).withColumnsRenamed(
        {
            "n_passes": "n_rounds",
            "low": "low_rate",
            "high": "high_rate",
            "typical": "typical_rate",
        }
    )


def _row_and_stay_counts() -> list[Column]:
    return [count("*").alias("n_rows"), count_distinct("stay_id").alias("n_stays")]
