"""Tests for reading and writing data: schemas, catalog tables, exports and versioned tables."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, to_timestamp

from driptide import preview_table, read_events, write_table
from driptide.sources import files
from driptide.sources.catalog import TableExistsError
from driptide.sources.exports import parse_export_lines, write_export_folder
from driptide.sources.revised import VersionedTable
from driptide.sources.schemas import EVENT_COLUMNS, SchemaError
from driptide.sources.tables import read_table
from driptide.workspace import (
    checkpoint,
    scratch_folder,
    settle,
    stage_to_parquet,
    temporary_scratch,
)
from tests.compare import assert_same_rows
from tests.failures import inject_failure
from tests.rows import make_df, infusion, collect_sorted_tuples


def test_events_round_trip_by_table_name_or_path(
    spark, namespace, tmp_path, awkward_dir
):
    events = read_events(spark, f"{awkward_dir}/inputevents.parquet")
    for target in (f"{namespace}.events", f"{tmp_path}/events"):
        write_table(events, target)
        assert_same_rows(read_events(spark, target), events)
        assert preview_table(spark, target).count() == 1000
    with pytest.raises(ValueError, match="new path"):
        write_table(events, f"{tmp_path}/events", "overwrite")


def test_schema_error_reports_all_mismatches(spark, tmp_path):
    events = make_df(spark, [infusion()]).drop("rateuom")
    events.withColumn("starttime", to_timestamp("starttime")).write.parquet(
        f"{tmp_path}/events"
    )
    with pytest.raises(
        SchemaError, match="starttime is timestamp, expected.*rateuom is missing"
    ):
        read_events(spark, f"{tmp_path}/events")


def test_read_table_widens_numeric_types_and_never_null_fills_missing_columns(
    spark, tmp_path
):
    def write_and_read(df, name):
        df.write.parquet(f"{tmp_path}/{name}/inputevents.parquet")
        return read_table(spark, f"{tmp_path}/{name}", "inputevents")

    events = make_df(spark, [infusion(rate=2.5)])
    downcast_df = events.withColumns(
        {"stay_id": expr("int(stay_id)"), "rate": expr("float(rate)")}
    )
    assert_same_rows(write_and_read(downcast_df, "narrow"), events)
    assert (
        "storetime" not in write_and_read(events.drop("storetime"), "untimed").columns
    )
    with pytest.raises(SchemaError, match="ordercategorydescription is missing"):
        write_and_read(events.drop("ordercategorydescription"), "lacking")
    with pytest.raises(SchemaError, match="rate is string"):
        write_and_read(events.withColumn("rate", expr("string(rate)")), "text")


def test_write_table_is_atomic_and_requires_explicit_overwrite(spark, namespace):
    table_name = f"{namespace}.numbers"
    with pytest.raises(PySparkException, match="lost at"):
        write_table(inject_failure(spark.range(3), "id"), table_name)
    assert not spark.catalog.tableExists(table_name)

    write_table(spark.range(3), table_name)
    with pytest.raises(TableExistsError):
        write_table(spark.range(4), table_name)
    with pytest.raises(SchemaError):
        write_table(spark.range(4).toDF("other"), table_name, "overwrite")
    with pytest.raises(ValueError, match="mode"):
        write_table(spark.range(4), table_name, "replace")
    with pytest.raises(PySparkException, match="lost at"):
        write_table(inject_failure(spark.range(4), "id"), table_name, "overwrite")
    assert spark.read.table(table_name).count() == 3

    write_table(spark.range(5), table_name, "overwrite")
    assert spark.read.table(table_name).count() == 5


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    df = spark.range(3)
    assert (
        collect_sorted_tuples(checkpoint(df))
        == collect_sorted_tuples(stage_to_parquet(df))
        == [(0,), (1,), (2,)]
    )
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (
        checkpoint_dir
        in scratch_folder(spark, "trial")
        != scratch_folder(spark, "trial")
    )


def test_temporary_scratch_deletes_only_files_created_in_scope(spark):
    existing_df = stage_to_parquet(spark.range(3))
    with temporary_scratch(spark):
        scratch_file = stage_to_parquet(spark.range(3)).inputFiles()[0]
        assert files.exists(spark, scratch_file)
    assert not files.exists(spark, scratch_file) and existing_df.count() == 3


def test_temporary_scratch_preserves_files_from_other_threads(spark):
    original_conf = spark.conf.getAll
    with temporary_scratch(spark), ThreadPoolExecutor(2) as pool:
        thread_dfs = list(pool.map(settle, [spark.range(3).repartition(2)] * 2))
    assert [df.count() for df in thread_dfs] == [3, 3]
    assert spark.conf.getAll == original_conf


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_spark, "trial")


VALID_LINE = (
    "1,10,100,2024-03-10 02:30:00,2024-03-10 03:00:00,7,5.5,ml,11,mL/hour,01-Drips,Push"
)


def make_export_line(**overrides):
    return ",".join(
        (dict(zip(EVENT_COLUMNS, VALID_LINE.split(","))) | overrides).values()
    )


def test_export_lines_are_strictly_validated(spark):
    # Synthetic lines, most of them deliberately malformed.
    expected = {
        None: "skipped",
        "": "skipped",
        'subject_id,"broken': "skipped",
        " ": "bad_shape",
        VALID_LINE + ",": "bad_shape",
        VALID_LINE + "\n": "bad_shape",
        VALID_LINE[:40]: "bad_shape",
        make_export_line(rateuom='"a\rb"'): "bad_shape",
        make_export_line(rateuom='"open'): "bad_shape",
        make_export_line(rateuom='"a"b'): "bad_shape",
        make_export_line(rateuom='a"b'): "bad_shape",
        make_export_line(stay_id="1.0"): "bad_value",
        make_export_line(stay_id=" 1"): "bad_value",
        make_export_line(stay_id=str(2**63)): "bad_value",
        make_export_line(starttime="2023-02-29 00:00:00"): "bad_value",
        make_export_line(starttime="2024-01-01 24:00:00"): "bad_value",
        make_export_line(starttime="2024-01-01T08:00:00"): "bad_value",
        make_export_line(starttime="2024-1-1 08:00:00"): "bad_value",
        make_export_line(rate="NaN"): "bad_value",
        make_export_line(rate="1e999"): "bad_value",
        make_export_line(rate="5d"): "bad_value",
        make_export_line(rate='"12,5"'): "bad_value",
        make_export_line(stay_id=str(-(2**63)), rate="-.5e1"): "ok",
        make_export_line(rateuom='"' + 'x""' * 20_000 + '"'): "ok",
        "," * 11: "ok",
    }
    lines = make_df(
        spark, [{"raw_line": line} for line in expected], "input_export_lines"
    )
    parsed = parse_export_lines(lines).collect()
    assert {row.raw_line: row.line_status for row in parsed} == expected
    assert all(
        row[c] is None
        for row in parsed
        if row.line_status != "ok"
        for c in EVENT_COLUMNS
    )


def test_export_fields_are_unquoted_but_otherwise_unchanged(spark):
    string_fields = {
        "amountuom": " mL ",
        "rateuom": '""',
        "ordercategoryname": '"a, ""b"""',
    }
    line = make_export_line(stay_id='"100"', **string_fields)
    parsed = parse_export_lines(
        make_df(spark, [{"raw_line": line}], "input_export_lines")
    )
    timestamps = datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 3)
    assert collect_sorted_tuples(parsed, *EVENT_COLUMNS) == [
        (1, 10, 100, *timestamps, 7, 5.5, " mL ", 11.0, None, 'a, "b"', "Push")
    ]


def test_export_writes_one_ordered_file_per_file_name(spark, tmp_path):
    large_file_rows = [
        {"line_id": -n, "file_name": "large", "raw_line": str(-n)} for n in range(25)
    ]
    small_file_rows = [
        {"line_id": 10**n, "file_name": "small", "raw_line": line}
        for n, line in enumerate(["a", None, "", "two\nlines", "b"])
    ]
    write_export_folder(
        make_df(spark, large_file_rows + small_file_rows, "input_export_lines"),
        f"{tmp_path}/files",
    )

    def read_exported_files(name):
        return [
            path.read_text() for path in tmp_path.glob(f"files/file_name={name}/*.txt")
        ]

    assert read_exported_files("small") == ["a\n\nb\n"]
    assert read_exported_files("large") == ["".join(f"{n}\n" for n in range(-24, 1))]


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        columns = {"key": "bigint", "value": "string"}
        return VersionedTable(spark, f"{tmp_path}/a table", columns, ["key"])

    @pytest.fixture
    def rows(self, spark):
        return lambda values: spark.sql(
            f"SELECT bigint(key) AS key, value FROM VALUES {values} AS given(key, value)"
        )

    def test_changes_apply_in_order_across_compaction(self, table, rows):
        assert table.read().count() == 0
        table.append(rows("(1, 'a'), (1, 'a'), (2, 'b'), (NULL, 'c')"), "first")
        snapshot_df = table.read()
        table.upsert(rows("(NULL, 'd'), (3, 'e')"), "second")
        table.replace(rows("(2, ''), (3, '')"), rows("(3, 'f')"), "third")
        assert collect_sorted_tuples(table.read()) == [
            (1, "a"),
            (1, "a"),
            (3, "f"),
            (None, "d"),
        ]
        assert table.obsolete_folders() == []

        table.compact(max_revisions=0)
        table.upsert(rows("(1, 'g')"), "fourth")
        assert collect_sorted_tuples(table.read()) == [(1, "g"), (3, "f"), (None, "d")]
        assert table.obsolete_folders() == [r.folder for r in table.revisions()[:2]]
        assert collect_sorted_tuples(snapshot_df) == [
            (1, "a"),
            (1, "a"),
            (2, "b"),
            (None, "c"),
        ]

    def test_key_lookup_and_compaction_prune_unaffected_partitions(
        self, spark, table, rows
    ):
        def get_input_partitions(df):
            return {path.split("/")[-2] for path in df.inputFiles()}

        table.append(spark.range(100).selectExpr("id AS key", "'a' AS value"), "all")
        table.upsert(rows("(7, 'b')"), "one")
        pruned_df = table.read(touching=rows("(7, '')"))
        assert (
            len(get_input_partitions(pruned_df)),
            len(get_input_partitions(table.read())),
        ) == (1, 4)
        assert collect_sorted_tuples(pruned_df.filter("key = 7")) == [(7, "b")]

        rows_before_compaction = collect_sorted_tuples(table.read())
        table.compact(max_revisions=1)
        assert len(files.find(spark, table.revisions()[-1].folder, "partition=*")) == 1
        assert collect_sorted_tuples(table.read()) == rows_before_compaction

    def test_append_is_idempotent_per_label(self, table, rows):
        table.append(rows("(1, 'a')"), "batch-0")
        table.append(rows("(1, 'a')"), "batch-0")
        assert collect_sorted_tuples(table.read()) == [(1, "a")]

    def test_uncommitted_write_is_invisible_and_can_be_retried(self, table, rows):
        table.append(rows("(1, 'a')"), "batch-0")
        # Simulate a write that fails just before creating its commit marker.
        uncommitted_path = Path(
            table.folder, "000000001.change.batch-1.4.0", "partition=0"
        )
        uncommitted_df = rows("(1, 'half')").selectExpr(
            "*", "'replacing' AS _role", "1 AS _revision"
        )
        uncommitted_df.write.parquet(str(uncommitted_path))
        assert collect_sorted_tuples(table.read()) == [(1, "a")]
        table.upsert(rows("(1, 'b')"), "batch-1")
        assert collect_sorted_tuples(table.read()) == [(1, "b")]

    def test_rejects_invalid_labels_and_column_types(self, table, rows):
        with pytest.raises(ValueError, match="label"):
            table.append(rows("(1, 'a')"), "../up")
        with pytest.raises(SchemaError, match="value is int"):
            table.append(rows("(1, 2)"), "first")
