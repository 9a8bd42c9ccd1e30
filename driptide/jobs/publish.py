"""Publish a derived table as plain Parquet, partitioned by month, for consumers without Spark."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, trunc
from pyspark.sql.types import StructType

from driptide.sources import files
from driptide.spec import SERIES_KEYS

MONTH_COLUMN = "month_start"


def publish_by_month(segments: DataFrame, folder: str) -> None:
    """Write the segments to a new ``folder``, partitioned by start month.

    Null start times get their own partition. Range partitioning by time balances the tasks, so a
    large month has many writers, a small one has one file, and readers can skip files by time.
    """
    month = trunc(col("starttime").cast("date"), "month")
    repartitioned = segments.repartitionByRange("starttime", F.hash(*segments.columns))
    repartitioned.withColumn(MONTH_COLUMN, month).write.parquet(
        folder, partitionBy=MONTH_COLUMN
    )


def republish_month(segments: DataFrame, folder: str, month: date) -> None:
    """Overwrite one month's partition with that month's ``segments``, even if there are none.

    The new version is fully staged before it is swapped in. The previous one is kept for rollback
    under ``_editions``, which readers of ``folder`` ignore. An interrupted swap is completed by the
    next republish or by `read_published`.
    """
    spark = segments.sparkSession
    first_day = month.replace(day=1)
    complete_pending_swaps(spark, folder)
    start_sql = f"TIMESTAMP_NTZ '{first_day:%Y-%m-%d}'"
    month_rows = segments.filter(
        f"starttime >= {start_sql} AND starttime < {start_sql} + INTERVAL 1 MONTH"
    )
    partition_dir = f"{folder}/{MONTH_COLUMN}={first_day:%Y-%m-%d}"
    version_dir = f"{folder}/_editions/{first_day:%Y-%m}-{uuid4().hex}"
    month_rows.hint("rebalance").write.parquet(f"{version_dir}/next")
    if files.exists(spark, partition_dir):
        files.move(spark, partition_dir, f"{version_dir}/previous")
    _move_in(spark, f"{version_dir}/next", partition_dir)


def complete_pending_swaps(spark: SparkSession, folder: str) -> None:
    """Promote each staged partition whose previous version has already been archived."""
    for pending in files.find(spark, folder, "_editions/*/next"):
        version_dir = pending.removesuffix("/next")
        year, month, _ = version_dir.rpartition("/")[2].split("-")
        if files.exists(spark, f"{version_dir}/previous"):
            _move_in(spark, pending, f"{folder}/{MONTH_COLUMN}={year}-{month}-01")


def read_published(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Complete any pending swaps, then read the published rows, including ``month_start``."""
    complete_pending_swaps(spark, folder)
    return spark.read.schema(f"{schema.toDDL()}, {MONTH_COLUMN} date").parquet(folder)


def monthly_summary(published: DataFrame) -> DataFrame:
    """Return the row count, series count and total volume per month of a published amount table."""
    return published.groupBy(MONTH_COLUMN).agg(
        count("*").alias("n_rows"),
        count_distinct(struct(*SERIES_KEYS)).alias("n_series"),
        F.sum("total_amount").alias("total_ml"),
    )


def _move_in(spark: SparkSession, pending: str, published: str) -> None:
    """Promote a staged partition, tolerating a concurrent reader or publisher moving it first."""
    try:
        files.move(spark, pending, published)
    except OSError:
        if files.exists(spark, pending):
            raise
