"""Tests that approximate and sampled results stay within error bounds of the exact values."""

import numpy as np
import pandas as pd
import pytest

from driptide.definitions import load_sql_definition
from driptide.plans import queries, summaries
from driptide.sources.tables import read_tables
from driptide.spec import CATEGORIES
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(table, *keys):
    rows_by_key = {tuple(row[key] for key in keys): row for row in table.to_pylist()}
    assert len(rows_by_key) == table.num_rows
    return rows_by_key


def assert_percentile(estimate, pct, values):
    values = np.asarray(values)
    assert values.min() - 1e-6 <= estimate <= values.max() + 1e-6
    assert np.mean(values < estimate - 1e-6) <= (pct + 1) / 100
    assert np.mean(values <= estimate + 1e-6) >= (pct - 1) / 100


def test_rate_quantiles(spark, data_dir):
    sql = f"""SELECT category, sum(rate) AS rate FROM ({load_sql_definition("dose_minutes")})
              GROUP BY category, stay_id, moment"""
    exact = dict(list(run_sql(sql, data_dir).to_pandas().groupby("category").rate))
    actual = index_by_key(
        queries.approx_rate_quantiles(spark, data_dir).toArrow(), "category", "pct"
    )
    assert set(actual) == {(c, pct) for c in exact for pct in (5, 25, 50, 75, 95, 99)}
    for (category, pct), row in actual.items():
        assert row["n_minutes"] == len(exact[category])
        assert_percentile(row["rate"], pct, exact[category])


def test_daily_intake_bands(spark, data_dir):
    sql = f"""SELECT first_careunit, icu_day, list(total_ml) AS volumes
              FROM ({load_sql_definition("icu_day_intake")}) JOIN icustays USING (stay_id)
              WHERE icu_day >= 1 GROUP BY ALL"""
    keys = "first_careunit", "icu_day"
    exact = index_by_key(run_sql(sql, data_dir), *keys)
    actual = index_by_key(
        queries.approx_daily_intake_bands(spark, data_dir).toArrow(), *keys
    )
    assert actual.keys() == exact.keys()
    for key, row in actual.items():
        assert row["n_stays"] == len(exact[key]["volumes"])
        for pct in (10, 50, 90):
            assert_percentile(row[f"p{pct}_ml"], pct, exact[key]["volumes"])


def test_exposed_patients(spark, data_dir):
    sql = """SELECT itemid, date_trunc('month', starttime)::DATE AS month_start,
                    count(*) AS n_rows, count(DISTINCT subject_id) AS n_patients
             FROM inputevents
             WHERE subject_id IS NOT NULL AND itemid IS NOT NULL AND starttime IS NOT NULL
             GROUP BY itemid, ROLLUP (month_start)"""
    keys = "itemid", "month_start"
    exact = index_by_key(run_sql(sql, data_dir), *keys)
    actual = index_by_key(
        queries.approx_exposed_patients(spark, data_dir).toArrow(), *keys
    )
    assert actual.keys() == exact.keys()
    for key, row in actual.items():
        assert row["n_rows"] == exact[key]["n_rows"]
        assert row["approx_patients"] == pytest.approx(
            exact[key]["n_patients"], rel=0.05, abs=2
        )


def test_sketches_deduplicate_patients_across_months(spark):
    events_df = spark.range(150_000).selectExpr(
        "id % 100000 AS subject_id",
        "1L AS itemid",
        "make_timestamp_ntz(2024, 1 + id div 75000, 1, 0, 0, 0) AS starttime",
    )
    result_df = summaries.approx_exposed_patients(
        summaries.monthly_exposure_sketches(events_df)
    )
    estimates = sorted(row.approx_patients for row in result_df.collect())
    assert estimates == pytest.approx([75_000, 75_000, 100_000], rel=0.05)


def test_similar_stays(spark, data_dir):
    sql = f"FROM ({load_sql_definition('first_day_intake')}) JOIN icustays USING (stay_id)"
    stays = run_sql(sql, data_dir).to_pandas().set_index("stay_id")
    vectors = np.log1p(stays[list(CATEGORIES)].clip(lower=0))
    actual = queries.approx_similar_stays(spark, data_dir).toArrow().to_pandas()
    n_within_tolerance = 0
    for stay_id, subject_id in stays.subject_id.items():
        candidates = vectors[stays.subject_id != subject_id]
        distances = pd.Series(
            np.linalg.norm(candidates - vectors.loc[stay_id], axis=1), candidates.index
        )
        matches = actual[actual.stay_id == stay_id].sort_values("match_rank")
        assert (
            list(matches.match_rank) == [1, 2, 3, 4, 5]
            and matches.match_stay_id.is_unique
        )
        assert matches.distance.is_monotonic_increasing
        assert np.allclose(matches.distance, distances[matches.match_stay_id])
        n_within_tolerance += (
            matches.distance <= 1.2 * np.sort(distances)[:5] + 1e-6
        ).sum()
    assert len(actual) == 5 * len(stays) and n_within_tolerance >= 0.9 * len(actual)


def test_chart_review_sample(spark, data_dir):
    sql = f"""SELECT stay_id, first_careunit, total_ml
              FROM ({load_sql_definition("stay_intake_totals")}) JOIN icustays USING (stay_id)"""
    actual = queries.chart_review_sample(spark, data_dir).toArrow()
    assert_same_rows(
        actual.drop_columns(["is_chosen", "sample_weight"]), run_sql(sql, data_dir)
    )
    for _, unit_stays in actual.to_pandas().groupby("first_careunit", dropna=False):
        assert unit_stays.is_chosen.sum() == min(20, len(unit_stays))
        assert np.allclose(
            unit_stays.sample_weight, len(unit_stays) / min(20, len(unit_stays))
        )


def test_sample_depends_on_seed_not_partitioning(spark, medium_dir):
    def sample_stay_ids(events_df, seed):
        sample_df = summaries.chart_review_sample(events_df, stays_df, seed=seed)
        return {row.stay_id for row in sample_df.where("is_chosen").collect()}

    events_df, stays_df = read_tables(spark, medium_dir, "inputevents", "icustays")
    assert (
        sample_stay_ids(events_df.repartition(5, "itemid"), 1)
        == sample_stay_ids(events_df, 1)
        != sample_stay_ids(events_df, 2)
    )
