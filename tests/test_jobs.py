"""Tests for the jobs that write tables: output, failure recovery and idempotency."""

from datetime import date
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, to_timestamp

from driptide import (
    build_derived_tables,
    fluid_amounts,
    fluid_rates,
    resume_derived_build,
)
from driptide.jobs import build, imports, publish, quarantine, queries
from driptide.jobs.merge import CorrectedIntake
from driptide.jobs.refresh import IncrementalTables
from driptide.operators import joins
from driptide.sources.catalog import TableExistsError, write_table
from driptide.sources.schemas import EVENT_COLUMNS, SchemaError
from driptide.sources.tables import read_tables
from tests.compare import assert_same_rows
from tests.failures import Crash, crash_before_writing, inject_failure
from tests.plans import rows_scanned, estimate_shuffled_rows
from tests.rows import at, make_df, infusion, collect_sorted_tuples


def test_build_creates_namespace_and_requires_explicit_overwrite(spark):
    events = make_df(spark, [infusion()])
    build_derived_tables(events, "first_build")
    with pytest.raises(TableExistsError):
        build_derived_tables(events.union(events), "first_build")
    assert_same_rows(spark.read.table("first_build.fluid_rates"), fluid_rates(events))

    build_derived_tables(events.union(events), "first_build", mode="overwrite")
    assert collect_sorted_tuples(
        spark.read.table("first_build.fluid_amounts"), "drips"
    ) == [(20,), (None,)]


def test_build_writes_nothing_if_amounts_table_exists(spark, namespace):
    write_table(spark.range(1), f"{namespace}.fluid_amounts")
    with pytest.raises(TableExistsError, match="fluid_amounts"):
        build_derived_tables(make_df(spark, [infusion()]), namespace)
    assert not spark.catalog.tableExists(f"{namespace}.fluid_rates")


def test_resume_writes_only_missing_or_stale_tables(spark, namespace):
    def resume(rows):
        return list(resume_derived_build(make_df(spark, rows), namespace).values())

    def list_data_files():
        return [
            spark.read.table(table).inputFiles()
            for table in (rates_table, amounts_table)
        ]

    rates_table = f"{namespace}.fluid_rates"
    amounts_table = f"{namespace}.fluid_amounts"
    initial_rows = [infusion()]
    updated_rows = [infusion()] * 2
    assert resume(initial_rows) == ["written", "written"]

    initial_files = list_data_files()
    assert resume(initial_rows) == ["kept", "kept"]
    # Simulate a new session without a metastore: the data files exist but catalog entries don't.
    for table in (rates_table, amounts_table):
        spark.sql(f"DROP TABLE {table}")
    assert resume(initial_rows) == ["kept", "kept"]
    assert list_data_files() == initial_files

    build.write_rates(make_df(spark, updated_rows), namespace, mode="overwrite")
    with pytest.raises(PySparkException, match="lost at"):
        write_table(
            inject_failure(spark.read.table(amounts_table), "stay_id"),
            amounts_table,
            "overwrite",
        )
    assert resume(updated_rows) == ["kept", "written"]
    assert collect_sorted_tuples(spark.read.table(amounts_table), "drips") == [
        (20,),
        (None,),
    ]


def test_preview_returns_subset_of_amounts_table(spark, small_dir):
    preview = queries.preview_fluid_amounts(spark, small_dir)
    assert preview.count() == 1000
    assert preview.exceptAll(queries.fluid_amounts(spark, small_dir)).isEmpty()


def test_validated_rates_exclude_quarantined_rows(spark, namespace):
    rows = [
        infusion(),
        infusion("12:00", "11:00"),
        infusion(rate=-1.0),
        infusion(amountuom="mg"),
    ]
    quarantine.build_validated_rates(make_df(spark, rows), namespace)
    quarantined = spark.read.table(f"{namespace}.{quarantine.QUARANTINED_ROWS_TABLE}")
    assert collect_sorted_tuples(quarantined, "reason") == [
        ("bad_rate",),
        ("reversed",),
    ]
    assert collect_sorted_tuples(
        spark.read.table(f"{namespace}.fluid_rates"), "total_rate"
    ) == [(0,), (10,)]
    with pytest.raises(SchemaError, match="amount is missing"):
        quarantine.validate_intervals(make_df(spark, rows).drop("amount"))


def test_import_combines_series_across_export_files(spark, namespace, tmp_path):
    line = "1,10,100,2024-01-01 08:00:00,2024-01-01 09:00:00,7,,ml,10,mL/hour,01-Drips,Continuous"
    # Synthetic files: one with CRLF line endings and one with a deliberately malformed line.
    (tmp_path / "a.csv").write_text(f"{','.join(EVENT_COLUMNS)}\r\n{line}\r\n")
    (tmp_path / "b.csv").write_text(f"\n1,10\n{line}")
    imports.build_from_export_files(spark, str(tmp_path), namespace)
    assert collect_sorted_tuples(
        spark.read.table(f"{namespace}.fluid_amounts"), "drips"
    ) == [(20,), (None,)]
    [bad_row] = spark.read.table(
        f"{namespace}.{imports.QUARANTINED_LINES_TABLE}"
    ).collect()
    assert (bad_row.file_name[-5:], bad_row.raw_line, bad_row.line_status) == (
        "b.csv",
        "1,10",
        "bad_shape",
    )


def test_refresh_rewrites_only_affected_series_and_is_idempotent(spark, tmp_path):
    initial_rows = [infusion(stay_id=1), infusion(stay_id=None), infusion(stay_id=3)]
    late_rows = [infusion("08:30", "10:00", stay_id=None), infusion(stay_id=4)]
    late_rows.append(infusion(stay_id=3, amountuom="mg"))
    tables = IncrementalTables(spark, str(tmp_path))
    events = make_df(spark, initial_rows + late_rows)
    tables.build(make_df(spark, initial_rows))
    for _ in range(2):
        tables.refresh(make_df(spark, late_rows), "late")
    assert set(collect_sorted_tuples(tables.amounts.written_by("late"), "stay_id")) == {
        (4,),
        (None,),
    }
    assert_same_rows(tables.rates.read(), fluid_rates(events))
    assert_same_rows(tables.amounts.read(), fluid_amounts(events))


def test_refresh_rewrites_only_affected_weeks(spark, tmp_path):
    def make_infusion(start_day, end_day):
        return infusion(
            start_day and at("08:00", start_day), end_day and at("10:00", end_day), 0.1
        )

    rows = [make_infusion(day, day) for day in range(2, 99, 14)]
    tables = IncrementalTables(spark, str(tmp_path))
    tables.build(make_df(spark, rows))
    for label, days, n_weeks in (
        ("within-a-week", (87, 87), 1),
        ("in-a-new-week-that-ends-the-one-before", (9, 9), 2),
        ("across-three-weeks-with-changes", (30, 58), 3),
        ("without-a-start", (None, 2), 2),
    ):
        rows.append(make_infusion(*days))
        tables.refresh(make_df(spark, rows[-1:]), label)
        assert (
            len(set(collect_sorted_tuples(tables.rates.written_by(label), "week")))
            == n_weeks
        )
    assert_same_rows(tables.rates.read(), fluid_rates(make_df(spark, rows)))
    assert_same_rows(tables.amounts.read(), fluid_amounts(make_df(spark, rows)))


def test_import_unions_compatible_extracts_and_fails_on_invalid_schema(
    spark, namespace, tmp_path
):
    events = make_df(spark, [infusion()])
    extracts = {
        "wide": events,
        "narrow": events.select(*reversed(EVENT_COLUMNS)).withColumn(
            "stay_id", lit(100)
        ),
        "zoned": events.withColumn("endtime", to_timestamp("endtime")),
    }
    paths = [f"{tmp_path}/{name}" for name in extracts]
    for path, extract in zip(paths, extracts.values()):
        extract.write.parquet(path)
    with pytest.raises(SchemaError, match="endtime is timestamp,"):
        imports.build_from_extracts(spark, paths, namespace)
    imports.build_from_extracts(spark, paths[:2], namespace)
    stored_rates = spark.read.table(f"{namespace}.fluid_rates")
    assert_same_rows(stored_rates, fluid_rates(events.union(events)))


def test_merge_keeps_derived_tables_consistent_after_crash_and_stale_changes(
    spark, tmp_path, awkward_dir
):
    events, changes = read_tables(
        spark, awkward_dir, "inputevents", "input_corrections"
    )
    intake = CorrectedIntake(spark, str(tmp_path))
    intake.load(events)
    intake.merge(changes.filter("change_id >= 100"))
    with crash_before_writing("fluid_amounts"), pytest.raises(Crash):
        intake.merge(changes)
    intake.merge(changes)
    expected = queries.merge_corrections(spark, awkward_dir)
    assert_same_rows(intake.read(), expected)
    assert_same_rows(intake.derived.rates.read(), fluid_rates(expected))
    assert_same_rows(intake.derived.amounts.read(), fluid_amounts(expected))


def test_merge_removes_empty_series(spark, tmp_path):
    intake = CorrectedIntake(spark, str(tmp_path))
    intake.load(
        make_df(spark, [infusion(orderid=1, stay_id=1), infusion(orderid=2, stay_id=2)])
    )
    changes = [
        {"change_id": 1, "change_type": "delete", "orderid": 1, "itemid": 1},
        infusion(change_id=2, change_type="upsert", orderid=2, stay_id=9),
    ]
    intake.merge(make_df(spark, changes, "input_corrections"))
    assert collect_sorted_tuples(intake.read(), "orderid", "stay_id", "change_id") == [
        (2, 9, 2)
    ]
    assert collect_sorted_tuples(intake.derived.amounts.read(), "stay_id") == [
        (9,),
        (9,),
    ]


def test_merge_above_broadcast_threshold_propagates_deletes_and_limits_shuffle(
    spark, tmp_path, configured
):
    valid_rows = [infusion(orderid=n, stay_id=n % 200 or None) for n in range(1000)]
    erroneous_rows = [
        infusion("07:00", at("07:00", 20), rate, orderid=1000 + n, stay_id=n or None)
        for n, rate in enumerate([1e18, float("inf"), float("nan"), 10.0])
    ]
    valid_rows += [
        infusion(at("08:00", 10), at("09:00", 10), 0.1, stay_id=n or None)
        for n in range(4)
    ]
    deletes = [
        row | {"change_id": 1, "change_type": "delete"} for row in erroneous_rows
    ]
    intake = CorrectedIntake(spark, str(tmp_path))
    intake.load(make_df(spark, valid_rows + erroneous_rows))
    # A single-word bitmap filter produces many false positives.
    with (
        configured({"spark.sql.autoBroadcastJoinThreshold": "1"}),
        patch.object(joins, "_BITMAP_WORDS", 1),
    ):
        intake.merge(make_df(spark, deletes, "input_corrections"))
        corrected = intake.read()
        assert len(corrected.collect()) == len(valid_rows)
        assert estimate_shuffled_rows(corrected) < len(valid_rows) / 5
    assert set(
        collect_sorted_tuples(
            intake.derived.touched_by(intake.table.revisions()[-1].label)
        )
    ) == {(1, 10, row["stay_id"]) for row in erroneous_rows}
    assert_same_rows(
        intake.derived.amounts.read(), fluid_amounts(make_df(spark, valid_rows))
    )


def test_merge_above_broadcast_threshold_avoids_full_scan_for_hot_keys(
    spark, tmp_path, configured
):
    def make_change(change_id, change_type, **overrides):
        return infusion(change_id=change_id, change_type=change_type, **overrides)

    unchanged_rows = [
        infusion(orderid=None),
        infusion(orderid=2, itemid=None),
        infusion(orderid=3),
    ] * 2
    rows = unchanged_rows + [infusion(orderid=1)] * 200 + [infusion(orderid=4)]
    latest_change = make_change(6, "upsert", orderid=1, stay_id=None)
    changes = [
        latest_change,
        latest_change,
        make_change(5, "delete", orderid=1),
        make_change(2, "upsert", orderid=4),
    ]
    changes += [
        make_change(7, "delete", orderid=None),
        make_change(8, "delete", orderid=2, itemid=None),
    ]
    changes.append(make_change(9, None, orderid=3))
    intake = CorrectedIntake(spark, str(tmp_path))
    intake.load(make_df(spark, rows))
    intake.merge(
        make_df(spark, [make_change(3, "delete", orderid=4)], "input_corrections")
    )
    with (
        configured({"spark.sql.autoBroadcastJoinThreshold": "1"}),
        rows_scanned(spark, "intake") as scanned,
    ):
        intake.merge(make_df(spark, changes, "input_corrections"))
    expected = make_df(
        spark, [*unchanged_rows, latest_change], "input_corrections"
    ).select(intake.read().columns)
    assert_same_rows(intake.read(), expected)
    assert_same_rows(intake.derived.rates.read(), fluid_rates(expected))
    # Allow one scan for the updated rows and one for the removed rows.
    assert len(rows) <= scanned.value < 2.5 * len(rows)


def test_republish_overwrites_only_target_month_partition(spark, tmp_path):
    def make_amounts(rate, days):
        rows = [
            infusion(at("08:00", day), at("09:00", day), rate, stay_id=day)
            for day in days
        ]
        return fluid_amounts(make_df(spark, [*rows, infusion(start=None)]))

    def read_summary():
        published = publish.read_published(
            spark, str(output_dir), initial_amounts.schema
        )
        return collect_sorted_tuples(
            publish.monthly_summary(published), "month_start", "total_ml"
        )

    def get_other_partition_mtimes():
        files = output_dir.glob("month_start=*/*.parquet")
        return {
            f: f.stat().st_mtime_ns for f in files if "2024-02" not in f.parent.name
        }

    output_dir = tmp_path / "published"
    initial_amounts = make_amounts(10.0, [1, 32, 61])
    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))
    publish.publish_by_month(initial_amounts, str(output_dir))
    initial_mtimes = get_other_partition_mtimes()

    publish.republish_month(make_amounts(99.0, [1, 32, 61]), str(output_dir), february)
    assert read_summary() == [(january, 10), (february, 99), (march, 10), (None, None)]
    with patch.object(publish, "_move_in", side_effect=Crash), pytest.raises(Crash):
        publish.republish_month(make_amounts(50.0, [32]), str(output_dir), february)
    assert read_summary() == [(january, 10), (february, 50), (march, 10), (None, None)]
    publish.republish_month(
        initial_amounts.filter(lit(False)), str(output_dir), february
    )
    assert read_summary() == [(january, 10), (march, 10), (None, None)]
    assert get_other_partition_mtimes() == initial_mtimes
