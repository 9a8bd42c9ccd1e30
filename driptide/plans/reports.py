"""Reports across stays, for ward managers, pharmacy and cohort studies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lag,
    lit,
    row_number,
    struct,
    trunc,
)

from driptide.functions.clock import DAY, HOUR, to_date, to_minute_index
from driptide.functions.columns import apply_expr_template
from driptide.functions.numeric import TOLERANCE, safe_ratio
from driptide.operators.joins import lookup_join, union_by_name
from driptide.operators.order_statistics import (
    cumulative_distribution,
    histogram,
    rank_with_ties,
    value_at_position,
)
from driptide.operators.periods import clip, split_periods
from driptide.operators.scan import last_non_null, next_order_value, running_sum, scan
from driptide.operators.timeline import interval_deltas
from driptide.plans.records import (
    UNKNOWN,
    split_doses_by_day,
    get_doses,
    align_doses_to_origin,
    get_vasopressors,
    delivered_volume,
)
from driptide.plans.volumes import with_first_day_volumes
from driptide.spec import CATEGORIES
from driptide.workspace import stage_to_parquet


def intake_by_care_unit(events: DataFrame, transfers: DataFrame) -> DataFrame:
    """Aggregate daily volume by category and the patient's care unit at the time of delivery.

    Transfers are unioned into the stay's timeline as segment boundaries to avoid a range join.
    """
    keys = ["stay_id", "category"]
    deltas = interval_deltas(
        get_doses(events), "start_min", "end_min", "rate", time="start_min"
    )
    transfer_events = transfers.filter("intime IS NOT NULL").select(
        "stay_id",
        explode(lit(list(CATEGORIES))).alias("category"),
        to_minute_index("intime").alias("start_min"),
        "transfer_id",
    )
    changes = (
        union_by_name(
            deltas.select(*keys, "start_min", "rate", "edge"), transfer_events
        )
        .groupBy(*keys, "start_min")
        .agg(
            F.sum("rate").alias("rate"),
            F.sum("edge").alias("n_running"),
            F.max("transfer_id").alias("transfer_id"),
        )
    )
    scan_specs = {
        "end_min": next_order_value("start_min"),
        "rate": running_sum("rate"),
        "n_running": running_sum("n_running"),
        "transfer_id": last_non_null("transfer_id"),
    }
    segments = scan(changes, keys, "start_min", scan_specs).filter("n_running > 0")
    return (
        split_periods(segments, DAY, "day")
        .groupBy(*keys, "day", "transfer_id")
        .agg(F.sum(delivered_volume()).alias("ml"))
        .join(transfers, ["stay_id", "transfer_id"], "left")
        .fillna({"careunit": UNKNOWN})
        .groupBy("careunit", to_date("day").alias("chart_date"), "category")
        .agg(F.sum("ml").alias("total_ml"), count_distinct("stay_id").alias("n_stays"))
    )


def intake_rollup(
    events: DataFrame, stays: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Aggregate volume, doses and stays by care unit, admission type and category, with subtotals.

    A dimension is null in rows that aggregate over it, and ``unknown`` where its value is missing.
    """
    # Pre-aggregate per (stay, category) and per stay so that row counts equal distinct stay counts.
    stay_totals = (
        get_doses(events)
        .withColumn("ml", delivered_volume())
        .groupingSets([["stay_id", "category"], ["stay_id"]], "stay_id", "category")
        .agg(F.sum("ml").alias("total_ml"), count("*").alias("n_doses"))
    )
    stay_attributes = lookup_join(
        stays.selectExpr("stay_id", "hadm_id", "first_careunit AS careunit"),
        admissions.select("hadm_id", "admission_type"),
        "hadm_id",
        "left",
    )
    stay_dims = ["careunit", "admission_type"]
    grouping_sets = [
        [*dims, "category"] for dims in (stay_dims, stay_dims[:1], stay_dims[1:], [])
    ]
    return (
        stay_totals.join(stay_attributes, "stay_id", "left")
        .fillna(UNKNOWN, stay_dims)
        .groupingSets(grouping_sets, *stay_dims, "category")
        .agg(
            *apply_expr_template("sum({0})", ["total_ml", "n_doses"]),
            count("*").alias("n_stays"),
        )
        .withColumn("ml_per_stay", expr("total_ml / n_stays"))
    )


def top_items_by_volume(
    events: DataFrame, items: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` items by delivered volume for each month and category."""
    totals = (
        split_doses_by_day(events.filter("itemid IS NOT NULL"))
        .groupBy(
            trunc(to_date("day"), "month").alias("month_start"), "category", "itemid"
        )
        .agg(F.sum(delivered_volume()).alias("total_ml"))
    )
    # Each window partition holds one row per item, regardless of the number of doses.
    window = Window.partitionBy("month_start", "category")
    volume_window = window.orderBy(desc("total_ml"), "itemid")
    is_new_tier = lag("total_ml").over(volume_window) - col("total_ml") > TOLERANCE
    ranked = (
        totals.withColumns(
            {"drops": is_new_tier, "group_ml": F.sum("total_ml").over(window)}
        )
        .withColumn("tier", count_if("drops").over(volume_window))
        .withColumn("volume_rank", row_number().over(window.orderBy("tier", "itemid")))
        .filter(col("volume_rank") <= top_n)
    )
    return ranked.join(items, "itemid", "left").select(
        "month_start",
        "category",
        "volume_rank",
        "itemid",
        "item_label",
        "total_ml",
        safe_ratio("total_ml", "group_ml").alias("volume_share"),
    )


def intake_around_vasopressor_start(
    events: DataFrame, items: DataFrame, hours_before: int = 12, hours_after: int = 24
) -> DataFrame:
    """Compute mean and median hourly intake across stays, aligned on their first vasopressor."""
    anchors = stage_to_parquet(
        get_vasopressors(events, items)
        .groupBy("stay_id")
        .agg(to_minute_index(F.min("starttime")).alias("anchor"))
    )
    window_start = -hours_before * HOUR
    window_end = hours_after * HOUR
    zero_padding = anchors.selectExpr(
        "stay_id",
        f"{window_start}L AS start_min",
        f"{window_end}L AS end_min",
        "0D AS rate",
    )
    doses = clip(
        align_doses_to_origin(events, anchors, "anchor"), window_start, window_end
    )
    hourly_volumes = (
        split_periods(union_by_name(doses, zero_padding), HOUR, "hour")
        .groupBy("stay_id", expr("int(hour) AS hour_offset"))
        .agg(F.sum(delivered_volume()).alias("ml"), lit(1).alias("n_stays"))
    )
    volume_histogram = histogram(hourly_volumes, ["hour_offset"], "ml", "n_stays")
    lower_median = value_at_position("ml", expr("(total_weight + 1) div 2"))
    upper_median = value_at_position("ml", expr("total_weight div 2 + 1"))
    return (
        cumulative_distribution(volume_histogram, ["hour_offset"], "ml", "n_stays")
        .groupBy("hour_offset")
        .agg(
            F.sum("n_stays").alias("n_stays"),
            expr("sum(ml * n_stays) / sum(n_stays) AS mean_ml"),
            ((lower_median + upper_median) / 2).alias("median_ml"),
        )
    )


def mortality_by_intake_quartile(
    events: DataFrame, stays: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Compute hospital mortality by admission type and first stay's first-day intake quartile."""
    first_stays = (
        with_first_day_volumes(events, stays)
        .groupBy("hadm_id")
        .agg(F.min(struct("arrival", "stay_id", "total_ml")).alias("first"))
    )
    cohort = (
        admissions.filter("hospital_expire_flag IN (0, 1)")
        .join(first_stays, "hadm_id")
        .select(
            "admission_type", "hospital_expire_flag", "first.stay_id", "first.total_ml"
        )
    )
    return (
        rank_with_ties(cohort, ["admission_type"], "total_ml", "stay_id")
        .groupBy(
            "admission_type", expr("int((4 * rank - 1) div n_ranked + 1) AS quartile")
        )
        .agg(
            count("*").alias("n_stays"),
            F.sum("hospital_expire_flag").alias("n_deaths"),
            avg("hospital_expire_flag").alias("death_share"),
            avg("total_ml").alias("mean_ml"),
        )
    )
