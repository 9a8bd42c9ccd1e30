"""Streaming jobs that ingest intake rows and incrementally update the derived tables."""

from pyspark.sql import DataFrame

from driptide.jobs.refresh import IncrementalTables
from driptide.operators.joins import filter_candidates, without
from driptide.sources.revised import VersionedTable, month_of
from driptide.sources.schemas import EVENT_COLUMNS
from driptide.spec import DEFAULT_SPEC, IntakeSpec
from driptide.streaming.job import StreamJob, apply_batches
from driptide.workspace import stage_to_parquet

# Deduplication key: rows matching on these columns are duplicates, regardless of charting time.
RECORD_COLUMNS = ("orderid", *EVENT_COLUMNS)


def derived_tables(
    events: DataFrame, folder: str, spec: IntakeSpec = DEFAULT_SPEC
) -> StreamJob:
    """Maintain the `IncrementalTables` in ``folder`` so they match a full rebuild.

    A late-arriving row can split or change earlier segments of its series. Each batch rewrites
    only the affected weeks. The job's result is the rate table.
    """
    incremental = IncrementalTables(events.sparkSession, folder, spec)
    return apply_batches(
        events.select(*EVENT_COLUMNS), folder, incremental.refresh, incremental.tables
    )


def drop_resent_rows(events: DataFrame, folder: str) -> StreamJob:
    """Deduplicate records on ingestion, no matter how late the duplicates arrive.

    The target table is the job's only state. Each batch collapses its own duplicates before any
    shuffle, then looks for existing records only in the partitions that could contain them. Of
    those records, only candidate matches for the batch are shuffled.
    """
    events = events.select(*RECORD_COLUMNS)
    records = VersionedTable(
        events.sparkSession,
        f"{folder}/records",
        dict(events.dtypes),
        bucket_by=["orderid", "stay_id", "starttime"],
        month=month_of("starttime"),
    )

    def append_new_records(batch: DataFrame, label: str) -> None:
        # Stage the candidates so the join is planned with an accurate size estimate.
        existing = stage_to_parquet(
            filter_candidates(records.read(touching=batch), batch, RECORD_COLUMNS)
        )
        records.append(
            without(batch.distinct(), existing, RECORD_COLUMNS, unique=True), label
        )

    return apply_batches(events, folder, append_new_records, [records])
