"""Population-level sketches, percentiles, similarity search and sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    trunc,
    when,
    xxhash64,
)

from driptide.functions.columns import isin_integers
from driptide.functions.numeric import log_volume
from driptide.operators.joins import find_frequent_keys, lookup_join, union_by_name
from driptide.operators.neighbours import nearest_neighbours
from driptide.operators.order_statistics import (
    cumulative_distribution,
    histogram,
    value_at_position,
)
from driptide.operators.timeline import sweep_weeks
from driptide.plans.records import get_doses, delivered_volume
from driptide.plans.volumes import icu_day_volumes, with_first_day_volumes
from driptide.spec import CATEGORIES
from driptide.workspace import stage_to_parquet

# 2^13 registers: about 8 kB per sketch, with a standard error of 1.2%.
_PATIENT_SKETCH_BITS = 13


def approx_rate_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute percentiles of each category's rate across stays, weighted by active minutes.

    Spark's quantile sketches don't support weights, so the percentiles come from a histogram of
    minutes per rate, with rates rounded to seven decimals.
    """
    active_segments = sweep_weeks(
        get_doses(events), ["stay_id", "category"], ["rate"]
    ).filter("n_running > 0")
    active_segments = active_segments.selectExpr(
        "category", "rint(rate * 1e7) / 1e7 AS rate", "end_min - start_min AS n_minutes"
    )
    rate_histogram = histogram(active_segments, ["category"], "rate", "n_minutes")
    quantiles = array(
        *(
            struct(
                lit(pct).alias("pct"),
                F.sum("n_minutes").alias("n_minutes"),
                value_at_position("rate", col("total_weight") * (pct / 100)).alias(
                    "rate"
                ),
            )
            for pct in percentiles
        )
    )
    return (
        cumulative_distribution(rate_histogram, ["category"], "rate", "n_minutes")
        .groupBy("category")
        .agg(quantiles.alias("quantiles"))
        .select("category", inline("quantiles"))
    )


def approx_daily_intake_bands(events: DataFrame, stays: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of daily intake per care unit and ICU day."""
    return (
        icu_day_volumes(events, stays)
        .filter("icu_day >= 1")
        .join(stays, "stay_id")
        .groupBy("first_careunit", "icu_day")
        .agg(
            count("*").alias("n_stays"),
            percentile_approx("total_ml", [0.1, 0.5, 0.9], accuracy=2000).alias(
                "bands"
            ),
        )
        .selectExpr(
            "*", "bands[0] AS p10_ml", "bands[1] AS p50_ml", "bands[2] AS p90_ml"
        )
        .drop("bands")
    )


def monthly_exposure_sketches(events: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of exposed patients per item and month."""
    return (
        events.dropna(subset=["subject_id", "itemid", "starttime"])
        .groupBy(
            "itemid", trunc(col("starttime").cast("date"), "month").alias("month_start")
        )
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("subject_id", _PATIENT_SKETCH_BITS).alias("patients"),
        )
    )


def approx_exposed_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per item from the sketches, monthly and overall (null month)."""
    overall = sketches.groupBy("itemid").agg(
        F.sum("n_rows").alias("n_rows"), hll_union_agg("patients").alias("patients")
    )
    estimate = hll_sketch_estimate("patients").alias("approx_patients")
    return union_by_name(sketches, overall).select(
        "itemid", "month_start", "n_rows", estimate
    )


def approx_heavy_stays(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the stays with at least ``min_share`` of all intake rows, such as holding stays.

    A fixed-size sketch finds heavy-hitter candidates and a second pass counts only those, which
    avoids shuffling a count for every stay.
    """
    stay_events = events.filter("stay_id IS NOT NULL")
    candidate_ids = find_frequent_keys(stay_events, "stay_id", min_share / 2)
    group_key = when(isin_integers("stay_id", candidate_ids), col("stay_id"))
    counts = stay_events.groupBy(group_key.alias("stay_id")).agg(
        count("*").alias("approx_rows")
    )
    return counts.withColumn("total_rows", expr("sum(approx_rows) OVER ()")).filter(
        isnotnull("stay_id") & (expr("approx_rows / total_rows") >= min_share)
    )


def approx_similar_stays(
    events: DataFrame, stays: DataFrame, n_neighbours: int = 5
) -> DataFrame:
    """Find each stay's nearest neighbours by first-day intake among other patients' stays."""
    features = with_first_day_volumes(events, stays).select(
        col("stay_id").alias("id"),
        col("subject_id").alias("owner"),
        array(*map(log_volume, CATEGORIES)).alias("vector"),
    )
    return nearest_neighbours(features, n_neighbours).toDF(
        "stay_id", "match_rank", "match_stay_id", "distance"
    )


def chart_review_sample(
    events: DataFrame, stays: DataFrame, samples_per_unit: int = 20, seed: int = 42
) -> DataFrame:
    """Return all stays with doses, flagging a seeded sample of ``samples_per_unit`` per care unit.

    ``sample_weight`` is the number of stays in the unit that each sampled stay represents.
    """
    totals = (
        get_doses(events)
        .groupBy("stay_id")
        .agg(F.sum(delivered_volume()).alias("total_ml"))
    )
    unit_col = "first_careunit"
    sample_key = struct(xxhash64(lit(seed), "stay_id").alias("draw"), "stay_id")
    candidates = stage_to_parquet(
        totals.join(stays.select("stay_id", unit_col), "stay_id")
    ).withColumn("lot", sample_key)
    # Spark applies the row-number limit within each task before the shuffle.
    row_number = F.row_number().over(Window.partitionBy(unit_col).orderBy("lot"))
    sampled = candidates.withColumn("place", row_number).filter(
        col("place") <= samples_per_unit
    )
    unit_stats = (
        union_by_name(candidates.select(unit_col), sampled.select(unit_col, "lot"))
        .groupBy(unit_col)
        .agg(
            F.max("lot").alias("last_lot"),
            expr("count_if(lot IS NULL) / count(lot) AS sample_weight"),
        )
    )
    return lookup_join(candidates, unit_stats, unit_col, null_safe=True).selectExpr(
        "stay_id", unit_col, "total_ml", "lot <= last_lot AS is_chosen", "sample_weight"
    )
