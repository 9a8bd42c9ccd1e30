"""Streaming jobs that maintain running volume totals per hour, shift and stay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from driptide.functions.clock import HOUR, index_to_timestamp
from driptide.functions.columns import apply_expr_template, replace_each
from driptide.operators.joins import semi_join, union_by_name
from driptide.operators.periods import split_periods
from driptide.plans.corrections import ROW_KEY, get_unapplied_changes
from driptide.plans.records import get_doses, fluid_balance, delivered_volume
from driptide.sources.revised import VersionedTable, month_of
from driptide.streaming.job import StreamJob, apply_batches, upsert_aggregates
from driptide.workspace import stage_to_parquet

_TOTALS_COLUMNS = {"stay_id": "bigint", "n_doses": "bigint", "total_ml": "double"}
_SUM_COLUMNS = ["n_doses", "total_ml"]
# For each (order, item), its contribution to the stay's totals and the latest change applied.
_LEDGER_COLUMNS = {
    "orderid": "bigint",
    "itemid": "bigint",
    "change_id": "bigint",
    **_TOTALS_COLUMNS,
}


def hourly_intake(events: DataFrame, folder: str) -> StreamJob:
    """Maintain the total volume (ml) and dose count per stay, clock hour and category."""
    hourly_totals = (
        split_periods(get_doses(events), HOUR, "hour")
        .groupBy(
            "stay_id", index_to_timestamp("hour", HOUR).alias("hour_start"), "category"
        )
        .agg(F.sum(delivered_volume()).alias("total_ml"), count("*").alias("n_doses"))
    )
    keys = ["stay_id", "hour_start", "category"]
    return upsert_aggregates(
        hourly_totals, folder, "hourly_intake", keys, month_of("hour_start")
    )


def shift_net_volume(
    events: DataFrame,
    output_events: DataFrame,
    folder: str,
    handover_hour: int = 7,
    shift_hours: int = 12,
) -> StreamJob:
    """Maintain intake, output and net volume per stay and nursing shift from two streams."""
    if 24 % shift_hours:
        raise ValueError("shifts must divide the day evenly")
    shift_minutes = shift_hours * HOUR
    offset_minutes = handover_hour * HOUR
    shift_totals = fluid_balance(
        events, output_events, shift_minutes, offset_minutes
    ).select(
        "stay_id",
        index_to_timestamp(col("period") * shift_minutes + offset_minutes).alias(
            "shift_start"
        ),
        "intake_ml",
        "output_ml",
        "net_ml",
    )
    keys = ["stay_id", "shift_start"]
    return upsert_aggregates(
        shift_totals, folder, "shift_net_volume", keys, month_of("shift_start")
    )


def corrected_totals(events: DataFrame, changes: DataFrame, folder: str) -> StreamJob:
    """Maintain per-stay dose counts and volumes as streamed ``changes`` correct static ``events``.

    The first call stores the uncorrected totals. Each batch then retracts the old contributions of
    the changed rows and adds the new ones, so totals are never recomputed from scratch.
    """
    spark = events.sparkSession
    ledger = VersionedTable(spark, f"{folder}/ledger", _LEDGER_COLUMNS, ROW_KEY)
    totals = VersionedTable(
        spark, f"{folder}/stay_totals", _TOTALS_COLUMNS, ["stay_id"]
    )
    if not ledger.revisions():
        ledger.append(
            _entries(events).withColumn("change_id", expr("bigint(NULL)")), "initial"
        )
    if not totals.revisions():
        totals.append(_sum_by_stay(ledger.read()), "initial")

    def apply_corrections(batch: DataFrame, label: str) -> None:
        batch = stage_to_parquet(batch)
        existing_entries = stage_to_parquet(
            semi_join(ledger.read(touching=batch), batch, ROW_KEY)
        )
        new_changes = stage_to_parquet(get_unapplied_changes(batch, existing_entries))
        retractions = replace_each(
            semi_join(existing_entries, new_changes, ROW_KEY), "-{0}", _SUM_COLUMNS
        )
        new_entries = _entries(new_changes.filter("NOT is_deleted"))
        deltas = stage_to_parquet(_sum_by_stay(union_by_name(retractions, new_entries)))
        updated = _sum_by_stay(
            union_by_name(
                semi_join(totals.read(touching=deltas), deltas, ["stay_id"]), deltas
            )
        )
        # Commit the ledger last so a batch retried before that commit finds the same changes.
        totals.replace(deltas, updated.filter("n_doses > 0"), label)
        ledger.upsert(
            union_by_name(new_entries, new_changes.select(*ROW_KEY, "change_id")), label
        )

    return apply_batches(changes, folder, apply_corrections, [totals, ledger])


def _entries(events: DataFrame) -> DataFrame:
    amounts = {"n_doses": expr("1L"), "total_ml": delivered_volume()}
    return get_doses(events).withColumns(amounts).select(*ROW_KEY, *_TOTALS_COLUMNS)


def _sum_by_stay(entries: DataFrame) -> DataFrame:
    return (
        entries.filter("stay_id IS NOT NULL")
        .groupBy("stay_id")
        .agg(*apply_expr_template("sum({0})", _SUM_COLUMNS))
    )
