"""End-to-end query tests for large-table code paths: disabled broadcasts and a single hot key."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, explode, expr, isnull

from driptide.jobs.queries import refresh_late_rows
from driptide.jobs.refresh import IncrementalTables
from driptide.operators import joins
from driptide.plans import orders, queries
from driptide.plans.derived import fluid_amounts, fluid_rates
from tests.compare import assert_same_rows
from tests.plans import final_plan, estimate_shuffled_rows, shuffles_of_writes
from tests.rows import at, make_df, infusion, write_tables

N_ORDERS, N_ON_HUB = 10_000, 6_000


@pytest.fixture(autouse=True)
def without_broadcasts(configured):
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def hub(spark):
    """Return skewed infusion orders in which IDs up to `N_ON_HUB` all have `prev_orderid` 0."""
    order_ids = explode(expr(f"sequence(0L, {N_ORDERS - 1}L)"))
    events = make_df(spark, [infusion()]).withColumn("orderid", order_ids)
    return events.withColumn(
        "prev_orderid", expr(f"if(orderid <= {N_ON_HUB}, 0L, NULL)")
    )


def test_titration_steps_have_low_shuffle_overhead_with_hot_key(hub):
    steps = orders.titration_steps(hub)
    assert sorted(row.orderid for row in steps.collect()) == list(
        range(1, N_ON_HUB + 1)
    )
    assert estimate_shuffled_rows(steps) < 1.1 * (N_ORDERS + N_ON_HUB)


def test_infusion_chains_avoid_join_fan_out_with_hot_key(hub):
    chains = orders.infusion_chains(hub)
    expected = [
        (n, 0, N_ON_HUB + 1) if n <= N_ON_HUB else (n, n, 1) for n in range(N_ORDERS)
    ]
    assert sorted(row[:3] for row in chains.collect()) == expected
    assert estimate_shuffled_rows(chains) < 2 * N_ORDERS


def test_build_and_refresh_shuffle_each_rate_change_once_per_use(spark, tmp_path):
    initial_rows = [
        infusion(f"08:{n % 60:02}:{n // 60:02}", rate=n + 1.0) for n in range(500)
    ]
    tables = IncrementalTables(spark, str(tmp_path))
    with shuffles_of_writes() as build_shuffle_rows:
        tables.build(make_df(spark, initial_rows))
    with shuffles_of_writes() as refresh_shuffle_rows:
        tables.refresh(make_df(spark, [infusion()]), "late")
    n_changes = 2 * len(initial_rows)
    assert sum(build_shuffle_rows) < 2.1 * n_changes
    assert sum(refresh_shuffle_rows) < 2.1 * n_changes


def test_build_shuffles_single_week_interval_as_one_record(spark, tmp_path):
    rows = [infusion(f"08:{n % 60:02}:{n // 60:02}", rate=n + 1.0) for n in range(500)]
    with shuffles_of_writes() as build_shuffle_rows:
        IncrementalTables(spark, str(tmp_path)).build(make_df(spark, rows))
    assert sum(build_shuffle_rows) < 2.1 * len(rows)


def test_build_reads_input_events_once(spark, tmp_path):
    rows = [
        infusion(),
        infusion(),
        infusion("10:00", "09:30"),
        infusion("11:00", "11:00"),
    ]
    rows += [
        infusion(end=at("09:00", 9)),
        infusion(end=None),
        infusion(None),
        infusion(None, None),
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    events = make_df(spark, rows)
    tables = IncrementalTables(spark, str(tmp_path))
    tables.build(events.mapInArrow(count_rows, events.schema))
    assert rows_read.value == len(rows)
    assert_same_rows(tables.rates.read(), fluid_rates(events))


def test_refreshed_amounts_are_read_and_flagged_without_being_shuffled(
    spark, tmp_path, configured
):
    rows = [
        infusion(
            f"08:{n % 60:02}:{n // 60:02}", stay_id=n % 2 or None, storetime=at("12:00")
        )
        for n in range(500)
    ]
    rows.append(infusion("08:30", "10:00", stay_id=None))
    with configured({"spark.sql.autoBroadcastJoinThreshold": "1"}):
        amounts = refresh_late_rows(spark, write_tables(tmp_path, inputevents=rows))
        assert len(amounts.collect()) > len(rows)
        assert estimate_shuffled_rows(amounts) < 10
    expected = fluid_amounts(make_df(spark, rows)).withColumn(
        "rebuilt", isnull("stay_id")
    )
    assert_same_rows(amounts, expected)


@pytest.mark.parametrize(
    ("n_keys", "kind", "threshold", "is_broadcast"),
    [
        (4, "bigint", "1", True),
        (5, "bigint", "1", False),
        (4, "string", "1", False),
        (4, "bigint", "-1", False),
    ],
)
def test_count_first_broadcasts_dimension_only_if_size_is_bounded(
    spark, configured, n_keys, kind, threshold, is_broadcast
):
    dimension = spark.range(n_keys).withColumn("value", col("id").cast(kind))
    with (
        configured({"spark.sql.autoBroadcastJoinThreshold": threshold}),
        patch.object(joins, "_BITMAP_WORDS", 4),
    ):
        joined = joins.lookup_join(
            spark.range(10), dimension, "id", "left", count_first=True
        )
        assert ("BroadcastHashJoin" in final_plan(joined)) == is_broadcast
        assert joined.selectExpr("count(*)", "count(value)").first() == (10, n_keys)


def test_double_charting_audit_scans_input_events_once(spark, small_dir):
    audit = queries.double_charting_audit(spark, small_dir)
    assert final_plan(audit).count("FileScan") == 1
