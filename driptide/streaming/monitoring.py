"""Streaming jobs that monitor pump limits, resuscitation sessions and missed pressure checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from driptide.functions.clock import (
    HOUR,
    minute_interval,
    to_period_index,
    to_minute_index,
)
from driptide.functions.numeric import is_finite
from driptide.functions.units import ml_per_hour
from driptide.operators.episodes import merge_intervals
from driptide.operators.joins import lookup_join, semi_join, union_by_name
from driptide.plans.records import MEAN_PRESSURE, get_boluses, get_readings
from driptide.sources.revised import VersionedTable
from driptide.spec import DEFAULT_SPEC
from driptide.streaming.job import StreamJob, apply_batches
from driptide.workspace import stage_to_parquet

_SESSION_COLUMNS = {
    "stay_id": "bigint",
    "session_start": "timestamp_ntz",
    "session_end": "timestamp_ntz",
    "n_boluses": "bigint",
    "total_ml": "double",
}
_BOLUS_COLUMNS = {
    "stay_id": "bigint",
    "orderid": "bigint",
    "starttime": "timestamp_ntz",
    "amount": "double",
}
_PRESSURE_CHECK_COLUMNS = {
    "stay_id": "bigint",
    "hour": "bigint",
    "charttime": "timestamp_ntz",
}
_HOURS_PER_MONTH = 730


def rate_limit_alerts(
    events: DataFrame, items: DataFrame, folder: str, margin: float = 0.001
) -> StreamJob:
    """Append an alert for each infusion that exceeds its pump limit by more than ``margin``."""
    spark = events.sparkSession
    output_path = f"{folder}/alerts"
    is_infusion = ~col("ordercategorydescription").eqNullSafe(DEFAULT_SPEC.point_dose)
    alerts = (
        events.filter(is_infusion & is_finite("rate"))
        .withColumn("ml_per_hour", ml_per_hour())
        .join(items.select("itemid", "item_label", "max_rate"), "itemid")
        .filter(col("ml_per_hour") > col("max_rate") + margin)
        .select(
            "stay_id",
            "orderid",
            "itemid",
            "item_label",
            "starttime",
            "ml_per_hour",
            "max_rate",
        )
    )
    # Spark's file sink keeps its own log of committed files, which makes appends exactly-once.
    writer = alerts.writeStream.format("parquet").option("path", output_path)
    return StreamJob(
        spark,
        folder,
        writer,
        lambda: spark.read.schema(alerts.schema).parquet(output_path),
    )


def bolus_sessions(
    events: DataFrame, folder: str, gap_minutes: int = 3 * HOUR
) -> StreamJob:
    """Sessionize each stay's boluses, with at most ``gap_minutes`` between consecutive starts.

    Each new bolus becomes a single-bolus session and is merged with the stay's existing sessions.
    A late bolus can therefore bridge two sessions, and individual boluses need not be stored.
    """
    sessions = VersionedTable(
        events.sparkSession, f"{folder}/sessions", _SESSION_COLUMNS, ["stay_id"]
    )
    # How long after its end a session can still be extended.
    grace_period = minute_interval(gap_minutes - DEFAULT_SPEC.spread_minutes)
    single_bolus_sessions = get_boluses(events).select(
        "stay_id",
        col("starttime").alias("session_start"),
        (col("starttime") + minute_interval(DEFAULT_SPEC.spread_minutes)).alias(
            "session_end"
        ),
        expr("1L AS n_boluses"),
        col("amount").alias("total_ml"),
    )

    def merge_sessions(batch: DataFrame, label: str) -> None:
        new_sessions = stage_to_parquet(batch)
        candidates = union_by_name(
            semi_join(sessions.read(touching=new_sessions), new_sessions, ["stay_id"]),
            new_sessions,
        )
        merged = merge_intervals(
            candidates.withColumn("open_until", col("session_end") + grace_period),
            ["stay_id"],
            "session_start",
            "open_until",
            sums=["n_boluses", "total_ml"],
        ).withColumn("session_end", col("open_until") - grace_period)
        sessions.upsert(merged, label)

    return apply_batches(single_bolus_sessions, folder, merge_sessions, [sessions])


def unchecked_boluses(
    events: DataFrame, chart: DataFrame, items: DataFrame, folder: str
) -> StreamJob:
    """Maintain a table of boluses with no mean pressure reading in the following hour.

    An unmatched bolus is inserted on arrival and deleted if a matching reading arrives later. A
    stream-stream outer join would require a watermark and would never emit the final boluses.
    """
    spark = events.sparkSession
    checks = VersionedTable(
        spark,
        f"{folder}/checks",
        _PRESSURE_CHECK_COLUMNS,
        bucket_by=["stay_id"],
        month=f"hour DIV {_HOURS_PER_MONTH}",
    )
    unchecked = VersionedTable(
        spark,
        f"{folder}/unchecked",
        {**_BOLUS_COLUMNS, "hour": "bigint"},
        ["stay_id", "hour", "starttime"],
        checks.bucket_by,
        checks.month,
        hidden=["hour"],
    )

    def update_unchecked(batch: DataFrame, label: str) -> None:
        checks.append(
            _get_hourly_pressure_checks(get_readings(batch, items, MEAN_PRESSURE)),
            label,
        )
        new_checks = checks.written_by(label)
        new_boluses = stage_to_parquet(
            _with_hour(batch.filter("starttime IS NOT NULL").select(*_BOLUS_COLUMNS))
        )
        pending_boluses = _with_hour(unchecked.read(touching=new_checks))
        matched = _join_pressure_checks(pending_boluses, new_checks, "semi")
        unmatched = _join_pressure_checks(
            new_boluses, checks.read(touching=new_boluses), "anti"
        )
        unchecked.replace(matched.select(*unchecked.keys).distinct(), unmatched, label)

    combined_stream = union_by_name(
        get_boluses(events).select(*_BOLUS_COLUMNS),
        chart.select("stay_id", "charttime", "itemid", "valuenum"),
    )
    return apply_batches(combined_stream, folder, update_unchecked, [unchecked, checks])


def _get_hourly_pressure_checks(pressures: DataFrame) -> DataFrame:
    """Return, per stay and clock hour, the last reading of that hour and the first of the next.

    These two readings are enough to determine whether a bolus given in that hour was checked.
    """
    return (
        pressures.groupBy(
            "stay_id",
            to_period_index(to_minute_index("charttime"), HOUR).alias("taken"),
        )
        .agg(F.min("charttime").alias("earliest"), F.max("charttime").alias("latest"))
        .selectExpr(
            "stay_id",
            "stack(2, taken, latest, taken - 1, earliest) AS (hour, charttime)",
        )
    )


def _join_pressure_checks(boluses: DataFrame, checks: DataFrame, how: str) -> DataFrame:
    start_time = col("starttime")
    check_time = col("charttime")
    within_hour = (check_time > start_time) & (
        check_time <= start_time + minute_interval(HOUR)
    )
    return lookup_join(boluses, checks, ["stay_id", "hour"], how, condition=within_hour)


def _with_hour(boluses: DataFrame) -> DataFrame:
    return boluses.withColumn(
        "hour", to_period_index(to_minute_index("starttime"), HOUR)
    )
