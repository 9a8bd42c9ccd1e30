"""Tests for streaming jobs with late-arriving data, restarts and mid-batch failures."""

import shutil
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from driptide import fluid_amounts, fluid_rates
from driptide.jobs.refresh import IncrementalTables
from driptide.sources import files
from driptide.sources.schemas import SchemaError
from driptide.sources.tables import read_table, stream_table
from driptide.streaming import intake, monitoring, volumes
from driptide.streaming.replay import replay
from driptide.workspace import shared_folder
from tests.compare import assert_same_rows
from tests.failures import crash_after_writing
from tests.plans import rows_scanned, shuffles_of_writes
from tests.rows import (
    make_arrow_table,
    at,
    bolus,
    make_df,
    infusion,
    collect_sorted_tuples,
)

PRESSURE_ITEM_ID = 50


class FileStreamSource:
    """A directory-backed Parquet streaming source for one input table."""

    def __init__(self, spark, folder, name):
        self.name, self.folder = name, folder / name
        self.folder.mkdir()
        self.stream = stream_table(spark, str(self.folder), name)

    def deliver(self, *rows):
        pq.write_table(
            make_arrow_table(self.name, list(rows)),
            self.folder / f"{uuid4().hex}.parquet",
        )


@pytest.fixture
def events(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "inputevents")


@pytest.fixture
def folder(tmp_path):
    return f"{tmp_path}/job"


@pytest.fixture
def items(spark):
    rows = [
        {"itemid": 1, "item_label": "Saline", "max_rate": 600.0},
        {"itemid": PRESSURE_ITEM_ID, "item_group": "Mean pressure"},
    ]
    return make_df(spark, rows, "d_items")


def drain_with_crash_recovery(job, table_name):
    """Inject a crash after the batch writes to ``table_name``, then restart the job."""
    with crash_after_writing(table_name), pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        job.drain()
    job.drain()


def test_late_row_splits_stored_segments(spark, events, folder):
    initial_rows = [
        infusion("08:00", "12:00"),
        infusion(stay_id=None),
        infusion(stay_id=3),
    ]
    late_rows = [infusion("09:00", "10:00"), infusion(stay_id=None), infusion(end=None)]
    events.deliver(*initial_rows)
    intake.derived_tables(events.stream, folder).drain()
    events.deliver(*late_rows)
    drain_with_crash_recovery(
        intake.derived_tables(events.stream, folder), "fluid_rates"
    )
    tables = IncrementalTables(spark, folder)
    all_events_df = make_df(spark, initial_rows + late_rows)
    assert_same_rows(tables.rates.read(), fluid_rates(all_events_df))
    assert_same_rows(tables.amounts.read(), fluid_amounts(all_events_df))


def test_batch_shuffles_changes_only_for_log_and_rate_writes(events, folder):
    rows = [infusion(f"08:{n % 60:02}:{n // 60:02}", rate=n + 1.0) for n in range(500)]
    events.deliver(*rows)
    with shuffles_of_writes() as shuffle_row_counts:
        intake.derived_tables(events.stream, folder).drain()
    n_changes = 2 * len(rows)
    assert n_changes < sum(shuffle_row_counts) < 2.1 * n_changes


def test_batch_is_scanned_once_to_find_affected_weeks(spark, events, folder):
    initial_rows = [
        infusion(),
        infusion(stay_id=None),
        infusion(at("08:00", 90), at("09:00", 90)),
    ]
    late_rows = [
        infusion(f"08:{n % 60:02}:{n // 60:02}", rate=n + 1.0) for n in range(500)
    ]
    late_rows += [
        infusion(),
        infusion(stay_id=None),
        infusion(None),
        infusion(end=at("09:00", 120)),
    ]
    job = intake.derived_tables(events.stream, folder)
    scratch_before = list_scratch_folders(spark)
    for rows in ([infusion(amountuom=None)], initial_rows):
        events.deliver(*rows)
        job.drain()
    events.deliver(*late_rows)
    with rows_scanned(spark, "rate_changes") as scanned:
        job.drain()
    tables = IncrementalTables(spark, folder)
    all_events_df = make_df(spark, initial_rows + late_rows)
    assert_same_rows(tables.rates.read(), fluid_rates(all_events_df))
    assert_same_rows(tables.amounts.read(), fluid_amounts(all_events_df))
    assert list_scratch_folders(spark) <= scratch_before
    # One scan to find affected weeks, two to sum them, and up to three for range partitioning.
    assert len(late_rows) < scanned.value < 6.5 * len(late_rows)


def test_resent_rows_are_deduplicated(events, folder):
    records = [
        infusion(orderid=1),
        infusion(None, orderid=2),
        infusion("08:00:59.5", orderid=None),
    ]
    job = intake.drop_resent_rows(events.stream, folder)
    events.deliver(*records, records[0])
    job.drain()
    events.deliver(
        *(row | {"storetime": at("00:00", 300)} for row in records), infusion(orderid=4)
    )
    drain_with_crash_recovery(job, "records")
    assert collect_sorted_tuples(job.result(), "orderid") == [(1,), (2,), (4,), (None,)]


@pytest.mark.parametrize("threshold", ["10m", "1", "-1"])
def test_deduplication_with_nulls_and_nans_scans_stored_records_once(
    spark, events, folder, configured, threshold
):
    edge_case_rows = [
        {},
        infusion(None, None),
        infusion(rateuom=None),
        infusion(rate=float("nan")),
    ]
    initial_rows = [
        *edge_case_rows,
        infusion(),
        infusion(rate=0.0),
        *(infusion(orderid=n) for n in range(100)),
    ]
    # Hashing skips nulls, so the last row's hash collides with that of a stored record.
    new_rows = [
        infusion(rateuom=""),
        infusion(rate=None),
        infusion(orderid=1, subject_id=None),
    ]
    with configured({"spark.sql.autoBroadcastJoinThreshold": threshold}):
        job = intake.drop_resent_rows(events.stream, folder)
        for rows in ([], initial_rows + edge_case_rows):
            events.deliver(*rows)
            job.drain()
        events.deliver(*edge_case_rows * 100, infusion(rate=-0.0), *new_rows * 2)
        with rows_scanned(spark, "records") as scanned:
            job.drain()
    assert_same_rows(
        job.result(),
        make_df(spark, initial_rows + new_rows).select(*intake.RECORD_COLUMNS),
    )
    assert scanned.value == len(initial_rows)


def test_hourly_intake_includes_arbitrarily_late_rows(events, folder):
    job = volumes.hourly_intake(events.stream, folder)
    events.deliver(infusion("08:30", "10:00", 60.0), bolus(at("08:00", 200), 5.0))
    job.drain()
    events.deliver(infusion("08:00", "08:10", 60.0))
    drain_with_crash_recovery(job, "hourly_intake")
    events.deliver(infusion("08:00", "08:01", 60.0))
    job.drain()
    assert collect_sorted_tuples(job.result(), "hour_start", "total_ml", "n_doses") == [
        (at("08:00"), 41, 3),
        (at("09:00"), 60, 1),
        (at("08:00", 200), 5, 1),
    ]


def test_shift_net_volume_combines_streams_across_batches(
    spark, tmp_path, events, folder
):
    outputs = FileStreamSource(spark, tmp_path, "outputevents")
    job = volumes.shift_net_volume(events.stream, outputs.stream, folder)
    outputs.deliver(
        {"stay_id": 100, "charttime": at("07:00"), "volume": 50.0, "volumeuom": "ml"}
    )
    job.drain()
    events.deliver(infusion("06:00", "09:00"))
    job.drain()
    assert collect_sorted_tuples(job.result()) == [
        (100, at("19:00", 0), 10, 0, 10),
        (100, at("07:00"), 20, 50, -30),
    ]


def test_corrections_retract_volume_regardless_of_arrival_order(
    spark, tmp_path, folder
):
    def make_change(change_id, change_type, **overrides):
        return infusion(change_id=change_id, change_type=change_type, **overrides)

    original_df = make_df(spark, [infusion(orderid=n, stay_id=n) for n in (1, 1, 2, 3)])
    changes = FileStreamSource(spark, tmp_path, "input_corrections")
    job = volumes.corrected_totals(original_df, changes.stream, folder)
    assert collect_sorted_tuples(job.result()) == [(1, 2, 20), (2, 1, 10), (3, 1, 10)]

    changes.deliver(
        make_change(5, "delete", orderid=1),
        make_change(6, "upsert", orderid=2, stay_id=3),
    )
    drain_with_crash_recovery(job, "stay_totals")
    assert collect_sorted_tuples(job.result()) == [(3, 2, 20)]

    changes.deliver(
        make_change(4, "upsert", orderid=1, stay_id=1),
        make_change(6, "upsert", orderid=2, stay_id=3),
        make_change(7, "upsert", orderid=3, stay_id=3, rate=1.0),
    )
    volumes.corrected_totals(original_df, changes.stream, folder).drain()
    assert collect_sorted_tuples(job.result()) == [(3, 2, 11)]


def test_alerts_are_appended_across_restarts(events, items, folder):
    job = monitoring.rate_limit_alerts(events.stream, items, folder)
    events.deliver(
        infusion(rate=600.0), infusion(rate=601.0), bolus("08:00", 5.0, rate=999.0)
    )
    job.drain()
    events.deliver(
        infusion(rate=11.0, rateuom=" ML/MIN"), infusion(rate=999.0, itemid=2)
    )
    job.drain()
    job.drain()
    assert collect_sorted_tuples(job.result(), "item_label", "ml_per_hour") == [
        ("Saline", 601),
        ("Saline", 660),
    ]


def test_late_bolus_merges_two_sessions(events, folder):
    job = monitoring.bolus_sessions(events.stream, folder)
    events.deliver(
        bolus("08:00", 100.0), bolus("14:00", 200.0), bolus("17:00:01", 50.0)
    )
    job.drain()
    assert job.result().count() == 3
    events.deliver(bolus("11:00", 400.0))
    drain_with_crash_recovery(job, "sessions")
    assert collect_sorted_tuples(job.result()) == [
        (100, at("08:00"), at("15:00"), 3, 700),
        (100, at("17:00:01"), at("18:00:01"), 1, 50),
    ]


def test_pressure_checks_match_boluses_in_any_arrival_order(
    spark, tmp_path, events, items, folder
):
    def make_pressure_check(time):
        return {
            "stay_id": 100,
            "charttime": at(time),
            "itemid": PRESSURE_ITEM_ID,
            "valuenum": 70.0,
        }

    chart_events = FileStreamSource(spark, tmp_path, "chartevents")
    job = monitoring.unchecked_boluses(
        events.stream, chart_events.stream, items, folder
    )
    chart_events.deliver(make_pressure_check("03:30"))
    events.deliver(
        *(bolus(time, 100.0) for time in ("08:30", "08:30", "12:00", "20:00"))
    )
    job.drain()
    assert job.result().count() == 4
    chart_events.deliver(
        make_pressure_check("09:30"),
        make_pressure_check("12:00"),
        make_pressure_check("13:00:01"),
    )
    events.deliver(bolus("03:00", 100.0), bolus("20:00", 100.0))
    drain_with_crash_recovery(job, "checks")
    assert collect_sorted_tuples(job.result(), "starttime") == [
        (at("12:00"),),
        (at("20:00"),),
        (at("20:00"),),
    ]


@pytest.mark.parametrize(
    ("n_files", "partitioning"), [(1, []), (4, []), (2, ["ordercategorydescription"])]
)
def test_replay_resumes_and_processes_all_rows_for_any_file_layout(
    spark, tmp_path, awkward_dir, n_files, partitioning
):
    def make_job(stream, folder):
        jobs.append(intake.drop_resent_rows(stream, folder))
        return jobs[0]

    events_df = read_table(spark, awkward_dir, "inputevents")
    jobs = []
    original_conf = spark.conf.getAll
    events_df.repartition(n_files).write.parquet(
        f"{tmp_path}/inputevents.parquet", None, partitioning
    )
    result_df = replay(spark, str(tmp_path), ["inputevents"], make_job)
    assert_same_rows(result_df, events_df.select(*intake.RECORD_COLUMNS).distinct())
    assert all(
        jobs[0].tables[0].written_by(f"batch-{batch_id}").count() for batch_id in (0, 1)
    )
    assert spark.conf.getAll == original_conf


def test_stream_preserves_partition_columns_and_rejects_missing_columns(
    spark, tmp_path, folder
):
    events_df = make_df(spark, [bolus("08:00", 500.0)])
    partition_col = "ordercategorydescription"
    events_df.write.parquet(f"{tmp_path}/partitioned", partitionBy=partition_col)
    stream = stream_table(spark, f"{tmp_path}/partitioned", "inputevents")
    job = volumes.hourly_intake(stream, folder)
    job.drain()
    assert collect_sorted_tuples(job.result(), "total_ml") == [(500,)]

    events_df.drop(partition_col).write.parquet(f"{tmp_path}/lacking")
    with pytest.raises(SchemaError, match=f"{partition_col} is missing"):
        stream_table(spark, f"{tmp_path}/lacking", "inputevents")


def test_corrections_survive_compaction_and_retention(spark, tmp_path, folder):
    original_df = make_df(spark, [infusion(orderid=n, stay_id=n) for n in (1, 2, 3)])
    changes = FileStreamSource(spark, tmp_path, "input_corrections")
    job = volumes.corrected_totals(original_df, changes.stream, folder)
    for order_id in (1, 2):
        changes.deliver(
            infusion(change_id=order_id, change_type="delete", orderid=order_id)
        )
        job.drain()
    for table in job.tables:
        table.compact(max_revisions=0)

    obsolete_names = [
        path.rpartition("/")[2] for t in job.tables for path in t.obsolete_folders()
    ]
    assert sum(".initial." in name for name in obsolete_names) == 2
    retained_folder = shutil.copytree(
        folder, f"{folder}-kept", ignore=shutil.ignore_patterns(*obsolete_names)
    )
    restarted_job = volumes.corrected_totals(
        original_df, changes.stream, retained_folder
    )
    restarted_job.drain()
    assert collect_sorted_tuples(restarted_job.result()) == [(3, 1, 10)]
    assert all(table.has("batch-0") for table in restarted_job.tables)


def test_batches_clean_up_scratch_folders(spark, events, folder):
    job = monitoring.bolus_sessions(events.stream, folder)
    scratch_before = list_scratch_folders(spark)
    for time in ("08:00", "09:00"):
        events.deliver(bolus(time, 100.0))
        job.drain()
    assert list_scratch_folders(spark) <= scratch_before


def list_scratch_folders(spark):
    return set(files.find(spark, shared_folder(spark), "*"))
