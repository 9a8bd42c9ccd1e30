"""Queries that replay a data folder through each streaming job and return its final table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from driptide.sources.tables import read_table
from driptide.streaming import intake, monitoring, volumes
from driptide.streaming.replay import replay


def stream_derived_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rate and amount tables incrementally and return the rate table."""
    return replay(spark, data_dir, ["inputevents"], intake.derived_tables, deliveries=3)


def stream_drop_resent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated intake records."""
    return replay(spark, data_dir, ["inputevents"], intake.drop_resent_rows)


def stream_hourly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intake volumes per stay, clock hour and category."""
    return replay(spark, data_dir, ["inputevents"], volumes.hourly_intake)


def stream_shift_net_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intake minus output per stay and nursing shift."""
    return replay(
        spark, data_dir, ["inputevents", "outputevents"], volumes.shift_net_volume
    )


def stream_corrected_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's dose count and total volume after applying all corrections."""
    job = partial(volumes.corrected_totals, read_table(spark, data_dir, "inputevents"))
    return replay(spark, data_dir, ["input_corrections"], job)


def stream_rate_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the infusions that exceeded their pump limit."""
    job = partial(
        monitoring.rate_limit_alerts, items=read_table(spark, data_dir, "d_items")
    )
    return replay(spark, data_dir, ["inputevents"], job)


def stream_bolus_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group intravenous boluses into resuscitation sessions."""
    return replay(spark, data_dir, ["inputevents"], monitoring.bolus_sessions)


def stream_unchecked_boluses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boluses with no blood pressure reading in the following hour."""
    job = partial(
        monitoring.unchecked_boluses, items=read_table(spark, data_dir, "d_items")
    )
    return replay(spark, data_dir, ["inputevents", "chartevents"], job)
