"""Tests for the generic operators against brute-force reference implementations."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    first,
    floor,
    last,
    lead,
    lit,
    spark_partition_id,
)

from driptide.operators import scan as scans
from driptide.operators.clipping import sigma_clip
from driptide.operators.components import connected_components
from driptide.operators.episodes import merge_intervals
from driptide.operators.itemsets import find_frequent_itemsets
from driptide.operators.joins import find_hot_keys, lookup_join, semi_join
from driptide.operators.neighbours import nearest_neighbours
from driptide.operators.order_statistics import (
    cumulative_distribution,
    rank_with_ties,
    value_at_position,
)
from driptide.operators.periods import split_periods
from driptide.operators.timeline import sweep, sweep_weeks
from tests.compare import assert_same_rows
from tests.plans import final_plan, estimate_shuffled_rows
from tests.rows import collect_sorted_tuples

MANY_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "8",
}


def table(spark, rows, schema):
    names = [column.split()[0] for column in schema.split(", ")]
    columns = list(zip(*rows)) or [[]] * len(names)
    return spark.createDataFrame(pa.table(dict(zip(names, map(list, columns)))), schema)


def largest_task_share(df):
    """Return the fraction of rows produced by the largest task in the final stage."""
    rows_per_task = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


def test_scan_matches_window_functions(spark):
    rng = Random(0)
    rows = [
        (key, position, rng.choice([None, None, rng.randrange(-9, 9)]))
        for key in (None, 1, 2)
        for position in [None, *rng.sample(range(-200, 200), 70)]
    ]
    df = table(spark, rows, "key bigint, position bigint, value bigint")
    outputs = {
        "total": scans.running_sum("value"),
        "latest": scans.last_non_null("value"),
        "previous": scans.previous_non_null("value"),
        "following": scans.next_non_null("value"),
        "next": scans.next_order_value("position"),
        "greatest": scans.partition_aggregate("max", "value"),
    }
    window = Window.partitionBy("key").orderBy("position")
    expected = {
        "total": F.sum("value").over(window),
        "latest": last("value", True).over(window),
        "previous": last("value", True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "following": first("value", True).over(
            window.rowsBetween(1, Window.unboundedFollowing)
        ),
        "next": lead("position").over(window),
        "greatest": F.max("value").over(Window.partitionBy("key")),
    }
    result = scans.scan(df, ["key"], "position", outputs, floor(col("position") / 10))
    assert_same_rows(result, df.withColumns(expected))


def test_scan_requires_explicit_block_for_double_order_column(spark):
    df = table(spark, [(1, 0.5)], "key bigint, level double")
    with pytest.raises(TypeError, match="level"):
        scans.scan(df, ["key"], "level", {"total": scans.running_sum("level")})


@pytest.mark.parametrize("operator", [sweep, sweep_weeks])
def test_sweeps_distribute_single_key_across_tasks(spark, configured, operator):
    intervals = spark.range(5000).selectExpr(
        "1 AS stay", "id * 200 AS start_min", "id * 200 + 500 AS end_min", "1D AS rate"
    )
    with configured(MANY_TASKS_CONF):
        assert largest_task_share(operator(intervals, ["stay"], ["rate"])) < 0.25


def test_sweep_weeks_shuffles_once_and_scales_partitions_with_input(spark):
    def get_shuffle_partition_counts(n_rows):
        intervals = spark.range(n_rows).selectExpr(
            "id % 99 AS stay", "id AS start_min", "id + 5 AS end_min", "1D AS rate"
        )
        plan = (
            sweep_weeks(intervals, ["stay"], ["rate"])
            ._jdf.queryExecution()
            .executedPlan()
        )
        return list(
            map(int, re.findall(r"hashpartitioning\(.*?, (\d+)\)", plan.toString()))
        )

    [n_partitions] = get_shuffle_partition_counts(1 << 24)
    assert get_shuffle_partition_counts(10 << 24) == [10 * n_partitions]


def test_idle_segments_have_exactly_zero_rate(spark):
    rows = [(1, 0, 20, 0.1), (1, 10, 30, 0.2), (1, 40, 50, 1.0)]
    intervals = table(
        spark, rows, "key bigint, start_min bigint, end_min bigint, rate double"
    )
    idle = sweep(intervals, ["key"], ["rate"]).filter("n_running = 0")
    assert collect_sorted_tuples(idle, "start_min", "end_min", "rate") == [
        (30, 40, 0.0)
    ]


def test_split_periods_handles_interval_spanning_zero(spark):
    intervals = table(spark, [(-61, 60)], "start_min bigint, end_min bigint")
    segments = split_periods(intervals, 60, "hour")
    assert collect_sorted_tuples(segments) == [(-61, -60, -2), (-60, 0, -1), (0, 60, 0)]


def test_merge_intervals_across_weeks(spark):
    rng = Random(1)
    rows = [
        (
            rng.choice([None, 1, 2]),
            start,
            start + 1260 * rng.choice([1, 1, 1, 2, 20]),
            1,
        )
        for start in (1260 * rng.randrange(400) for _ in range(200))
    ]
    episodes_by_key = defaultdict(list)
    for key, start, end, _ in sorted(rows, key=lambda row: row[1]):
        episodes = episodes_by_key[key]
        if episodes and start <= episodes[-1][1]:
            episodes[-1] = (
                episodes[-1][0],
                max(episodes[-1][1], end),
                episodes[-1][2] + 1,
            )
        else:
            episodes.append((start, end, 1))
    intervals = table(
        spark, rows, "key bigint, start_min bigint, end_min bigint, n bigint"
    )
    assert Counter(
        collect_sorted_tuples(merge_intervals(intervals, ["key"], sums=["n"]))
    ) == Counter(
        (key, episode_number, *episode)
        for key, episodes in episodes_by_key.items()
        for episode_number, episode in enumerate(episodes, 1)
    )


@pytest.mark.parametrize(
    ("how", "null_safe"),
    [("inner", False), ("left", False), ("semi", True), ("anti", False)],
)
def test_lookup_join_salts_hot_keys_when_broadcast_is_disabled(
    spark, configured, how, null_safe
):
    # A third of the fact rows share a key, and another third are duplicates with a null key.
    facts = spark.range(0, 9000, 1, 24).selectExpr(
        "int(CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END) AS key",
        "if(id % 3 = 2, 0, id) AS id",
    )
    dimension = spark.range(900).selectExpr(
        "nullif(id, 0) AS key", "id * 2 AS attribute"
    )
    join_condition = (
        facts.key.eqNullSafe(dimension.key) if null_safe else facts.key == dimension.key
    )
    expected = facts.join(dimension, join_condition, how).drop(dimension.key).toArrow()
    assert "BroadcastHashJoin" in final_plan(lookup_join(facts, dimension, "key", how))
    with configured(MANY_TASKS_CONF):
        joined = lookup_join(facts, dimension, "key", how, null_safe=null_safe)
        assert "Broadcast" not in final_plan(joined)
        assert largest_task_share(joined) < 0.25
        assert_same_rows(joined, expected)


def test_only_hot_keys_get_salt_buckets_proportional_to_row_count(spark):
    assert find_hot_keys(spark.range(250_000), col("id")) == {}
    key = expr("CASE WHEN id < 3000 THEN -1 WHEN id < 3400 THEN -2 ELSE id END")
    assert find_hot_keys(spark.range(9000), key) == {-1: 60, -2: 8}


def test_semi_join_avoids_fan_out_with_hot_key_on_both_sides(spark, configured):
    skewed_df = spark.range(10_000).selectExpr("id", "if(id < 6000, 0, id) AS key")
    with configured(MANY_TASKS_CONF):
        matched = semi_join(skewed_df, skewed_df, ["key"])
        assert len(matched.collect()) == 10_000
        assert estimate_shuffled_rows(matched) < 20_000


def test_weighted_quantiles_are_exact(spark):
    rng = Random(2)
    values = {
        0.0,
        *(rng.choice([-1, 1]) * rng.lognormvariate(0, 3) for _ in range(300)),
    }
    rows = [(1, value, rng.randrange(1, 20)) for value in values]
    expanded = sorted(value for _, value, weight in rows for _ in range(weight))
    positions = [1, 2, len(expanded) // 2, len(expanded)]
    df = table(spark, rows, "key bigint, value double, weight bigint")
    result = cumulative_distribution(df, ["key"], "value", "weight").agg(
        *(value_at_position("value", lit(position)) for position in positions)
    )
    assert list(result.first()) == [expanded[position - 1] for position in positions]


def test_near_equal_values_are_ranked_by_tiebreaker(spark, configured):
    rng = Random(3)
    base_values = {
        number: rng.choice([0.0, 0.0, 0.0078125, 5.0, 5.00001]) for number in range(200)
    }
    rows = [
        (None, value + rng.uniform(-4e-7, 4e-7), n) for n, value in base_values.items()
    ]
    expected = sorted(base_values, key=lambda number: (base_values[number], number))
    with configured(MANY_TASKS_CONF):
        df = table(spark, rows, "key string, value double, number bigint")
        ranked = rank_with_ties(df, ["key"], "value", "number")
        ranked = collect_sorted_tuples(ranked, "rank", "number", "n_ranked")
    assert ranked == [(rank, number, 200) for rank, number in enumerate(expected, 1)]


@pytest.mark.parametrize("chunk_size", [150, 250_000])
def test_connected_components_on_path_cycle_and_star_graphs(spark, chunk_size):
    nodes = Random(4).sample(range(-(10**12), 10**12), 700)
    path = nodes[:400]
    cycle = nodes[400:450]
    star = nodes[450:]
    edges = [
        *zip(path, path[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *((star[0], n) for n in star),
    ]
    result = connected_components(
        table(spark, edges + edges[:9], "a bigint, b bigint"), chunk_size
    )
    assert collect_sorted_tuples(result) == sorted(
        (n, min(component)) for component in (path, cycle, star) for n in component
    )


def test_sigma_clip_iterates_until_convergence(spark):
    rng = Random(5)
    inliers = [round(rng.gauss(100, 3), 1) for _ in range(300)]
    outliers = [1e9, 1e4, 1e4, 300.0, 130.0, 1e-3]
    groups = {"typos": inliers + outliers, "flat": [0.1] * 50, "one": [3.0]}
    expected = []
    for key, values in sorted(groups.items()):
        retained, n_passes = np.array(values), 0
        while (
            is_outlier := abs((logs := np.log(retained)) - logs.mean())
            > 3 * logs.std() + 1e-6
        ).any():
            retained = retained[~is_outlier]
            n_passes = n_passes + 1
        geometric_mean = pytest.approx(math.exp(np.log(retained).mean()))
        expected.append(
            (
                key,
                len(values),
                len(retained),
                n_passes,
                retained.min(),
                retained.max(),
                geometric_mean,
            )
        )
    rows = [(key, value) for key, values in groups.items() for value in values]
    clipped = sigma_clip(
        table(spark, rows, "key string, rate double"), ["key"], "rate", 3.0
    )
    assert collect_sorted_tuples(clipped) == expected
    assert expected[-1][3] >= 3


@pytest.mark.parametrize("per_task", [200, 1_000_000])
def test_frequent_itemsets_with_single_or_multiple_tasks(spark, per_task):
    rng = Random(6)
    baskets = [rng.sample(range(-5, 60), rng.randrange(8)) for _ in range(600)]
    baskets += [[3, 1, 4, 15, 9, 2, 6]] * 5
    support_counts = Counter(
        items
        for basket in baskets
        for size in range(1, 8)
        for items in combinations(sorted(basket), size)
    )
    df = table(spark, [(basket,) for basket in baskets], "items array<bigint>")
    assert collect_sorted_tuples(
        find_frequent_itemsets(df, 5, per_task, per_task)
    ) == sorted(
        (list(items), count) for items, count in support_counts.items() if count >= 5
    )


def test_nearest_neighbours_with_duplicate_vectors_and_skewed_owners(spark, configured):
    rng = np.random.default_rng(7)
    vectors = rng.normal(6, 1.5, (6000, 9)) * (rng.random((6000, 9)) < 0.6)
    owners = np.arange(6000) // 2
    vectors[:2000], owners[1000:3000] = 0, -1
    rows = zip(range(6000), owners.tolist(), vectors.tolist())
    points = table(spark, rows, "id bigint, owner bigint, vector array<double>")
    with configured(MANY_TASKS_CONF):
        result = np.array(collect_sorted_tuples(nearest_neighbours(points, 5)))
    query_ids, ranks, neighbour_ids = result[:, :3].astype(int).T
    assert (query_ids == np.repeat(range(6000), 5)).all() and (
        ranks == [1, 2, 3, 4, 5] * 6000
    ).all()
    assert len(set(zip(query_ids, neighbour_ids))) == len(result)
    assert (owners[query_ids] != owners[neighbour_ids]).all()
    assert np.allclose(
        result[:, 3],
        np.linalg.norm(vectors[query_ids] - vectors[neighbour_ids], axis=1),
    )
    exact_distances = [
        np.sort(np.linalg.norm(vectors[owners != owner] - vector, axis=1))[:5]
        for owner, vector in zip(owners, vectors)
    ]
    assert np.mean(result[:, 3] <= 1.2 * np.concatenate(exact_distances) + 1e-6) > 0.97


def test_nearest_neighbours_with_fewer_than_k_candidates(spark):
    rows = [(1, 1, [0.0]), (2, 1, [1.0]), (3, 2, [3.0])]
    points = table(spark, rows, "id bigint, owner bigint, vector array<double>")
    assert collect_sorted_tuples(nearest_neighbours(points, 5)) == [
        (1, 1, 3, 3.0),
        (2, 1, 3, 2.0),
        (3, 1, 2, 2.0),
        (3, 2, 1, 3.0),
    ]
