"""Deduplicate the change feed of intake corrections and measure its impact.

Changes are keyed by order and item. Each change deletes all rows with its key, and an upsert
also inserts a replacement row.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, max_by, struct

from driptide.functions.clock import to_date
from driptide.operators.joins import lookup_join, union_by_name
from driptide.plans.records import split_doses_by_day, delivered_volume
from driptide.sources.schemas import EVENT_COLUMNS

ROW_KEY = ("orderid", "itemid")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate to the latest upsert or delete per order and item, and add ``is_deleted``."""
    valid_changes = changes.filter("change_type IN ('upsert', 'delete')").dropna(
        subset=ROW_KEY
    )
    payload = struct(*(name for name in changes.columns if name not in ROW_KEY))
    return (
        valid_changes.groupBy(*ROW_KEY)
        .agg(max_by(payload, "change_id").alias("newest"))
        .select(*ROW_KEY, "newest.*")
        .withColumn("is_deleted", col("change_type") == "delete")
    )


def get_unapplied_changes(changes: DataFrame, target: DataFrame) -> DataFrame:
    """Return the latest change per order and item, unless ``target`` has it or a newer one."""
    applied = target.filter("change_id IS NOT NULL").alias("applied")
    join_conditions = [col(f"feed.{key}") == col(f"applied.{key}") for key in ROW_KEY]
    join_conditions.append(expr("feed.change_id <= applied.change_id"))
    return (
        get_latest_changes(changes)
        .alias("feed")
        .join(applied, join_conditions, "left_anti")
    )


def correction_impact(
    events: DataFrame, changes: DataFrame, min_ml: float = 0.001
) -> DataFrame:
    """Return the daily intake totals that the changes would alter by more than ``min_ml``."""
    latest_changes = get_latest_changes(changes)
    removed_keys = latest_changes.select(*ROW_KEY, lit(True).alias("is_removed"))
    upserts = latest_changes.filter("NOT is_deleted").withColumn("is_added", lit(True))
    original_events = lookup_join(
        events.select("orderid", *EVENT_COLUMNS), removed_keys, ROW_KEY, "left"
    )
    return (
        split_doses_by_day(union_by_name(original_events, upserts))
        .withColumn("ml", delivered_volume())
        .groupBy("stay_id", to_date("day").alias("chart_date"))
        .agg(
            expr("sum(if(is_added, 0, ml)) AS before_ml"),
            expr("sum(if(is_removed, 0, ml)) AS after_ml"),
        )
        .filter(expr("abs(after_ml - before_ml)") > min_ml)
    )
