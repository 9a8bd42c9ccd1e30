"""Tests for model accuracy on held-out data, NumPy parity, and recovery of simulated effects."""

from datetime import timedelta

import numpy as np
import pytest

from driptide.cli import get_named_queries
from driptide.definitions import load_sql_definition
from driptide.models import daily_mix, effect, policy, prediction, queries, trajectories
from driptide.models.course import clinical_course
from driptide.sources.tables import read_tables
from driptide.spec import CATEGORIES
from tests.compare import assert_same_rows, run_sql
from tests.rows import at, bolus, make_df, infusion, collect_sorted_tuples, write_tables

MODELS = [
    name
    for name, query in get_named_queries().items()
    if query.__module__ == queries.__name__
]
PRESSURE_ITEM_ID = 50
ITEMS = [
    {"itemid": PRESSURE_ITEM_ID, "item_group": "Mean pressure"},
    {"itemid": 9, "item_group": "Vasopressor"},
]


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", MODELS)
def test_models_return_finite_values_on_edge_case_data(spark, request, name, data):
    result = getattr(queries, name)(spark, request.getfixturevalue(data)).toArrow()
    assert result.num_rows > 0 or data == "empty_dir"
    for column in result.columns:
        if column.type == "double":
            assert np.isfinite(column.drop_null().to_numpy()).all()
    for output_col in {"risk", "predicted_ml", "predicted_category", "score"} & {
        *result.column_names
    }:
        assert result[output_col].null_count == 0


def compute_roc_auc(labels, scores):
    n_positive = (labels == 1).sum()
    return (scores.rank()[labels == 1].mean() - (n_positive + 1) / 2) / (
        len(labels) - n_positive
    )


def test_mortality_risk_beats_volume_baseline_and_is_calibrated(spark, large_dir):
    result = queries.mortality_risk(spark, large_dir).toArrow().to_pandas()
    volumes = (
        get_named_queries()["first_day_intake"](spark, large_dir).toArrow().to_pandas()
    )
    assert (
        sorted(result.stay_id) == sorted(volumes.stay_id)
        and result.risk.between(0, 1).all()
    )
    labeled = result.merge(volumes, on="stay_id").query("died in (0, 1)")
    test = labeled[labeled.is_test]
    training = labeled[~labeled.is_test]
    assert compute_roc_auc(test.died, test.risk) > compute_roc_auc(
        test.died, test.total_ml
    )
    assert training.risk.mean() == pytest.approx(training.died.mean(), abs=0.01)


def test_mortality_risk_ignores_held_out_outcomes(spark, medium_dir):
    table_names = "inputevents", "icustays", "admissions", "patients"
    events, stays, admissions, patients = read_tables(spark, medium_dir, *table_names)
    training_stays = stays.where("intime < TIMESTAMP_NTZ '2024-10-01'")
    training_admissions = admissions.join(training_stays, "hadm_id", "left_semi")
    assert_same_rows(
        prediction.mortality_risk(events, stays, training_admissions, patients).drop(
            "died"
        ),
        prediction.mortality_risk(events, stays, admissions, patients).drop("died"),
    )


def test_forecast_beats_previous_day_baseline(spark, medium_dir):
    sql = f"""WITH days AS (SELECT stay_id, moment::DATE AS chart_date, fsum(ml) AS ml
                            FROM ({load_sql_definition("dose_minutes")}) GROUP BY ALL)
              SELECT stay_id, today.chart_date, today.chart_date >= '2024-10-01' AS is_test,
                     yesterday.ml AS previous_ml, today.ml AS actual_ml
              FROM days AS today JOIN days AS yesterday USING (stay_id)
              WHERE today.chart_date = yesterday.chart_date + 1"""
    result = queries.next_day_intake_forecast(spark, medium_dir).toArrow()
    assert_same_rows(result.drop_columns("predicted_ml"), run_sql(sql, medium_dir))
    test = result.to_pandas().query("is_test")
    errors = (
        test[["predicted_ml", "previous_ml"]].sub(test.actual_ml, axis=0).abs().median()
    )
    assert errors.predicted_ml < 0.9 * errors.previous_ml


def test_forecast_has_no_leakage_from_target_day(spark, medium_dir):
    def make_stay_events(stay_id, last_end):
        start = at("08:00", 300)
        return [
            infusion(start, end, stay_id=stay_id)
            for end in (at("01:00", 301), last_end)
        ]

    events, stays = read_tables(spark, medium_dir, "inputevents", "icustays")
    paired_events = make_df(
        spark,
        make_stay_events(-1, at("00:05", 301)) + make_stay_events(-2, at("23:00", 301)),
    )
    result = prediction.next_day_intake_forecast(
        events.union(paired_events), stays
    ).where("stay_id < 0")
    first, second = result.collect()
    assert (
        first.actual_ml != second.actual_ml
        and first.predicted_ml == second.predicted_ml
    )


def test_category_model_beats_per_item_mode_baseline(spark, medium_dir):
    sql = f"""SELECT stay_id, orderid, itemid, starttime,
                     if(ordercategoryname IS NULL, NULL, coalesce(listed_as, 'enteral_nutrition'))
                         AS actual_category
              FROM inputevents
              LEFT JOIN ({load_sql_definition("category_labels")}) ON label = ordercategoryname
              WHERE amountuom = 'ml'
                AND ordercategoryname IS DISTINCT FROM '16-Pre Admission/Non-ICU'
                AND (ordercategoryname IS NOT NULL AND starttime < '2024-10-01') IS"""
    result = queries.missing_category_model(spark, medium_dir).toArrow()
    held_out = run_sql(f"{sql} NOT TRUE", medium_dir)
    assert_same_rows(result.drop_columns("predicted_category"), held_out)
    training = run_sql(f"{sql} TRUE", medium_dir).to_pandas()
    mode_by_item = training.groupby("itemid").actual_category.agg(
        lambda labels: labels.mode()[0]
    )
    test = result.to_pandas().dropna(subset="actual_category")
    baseline = test.itemid.map(mode_by_item).fillna(training.actual_category.mode()[0])
    accuracy = (test.predicted_category == test.actual_category).mean()
    assert accuracy > (baseline == test.actual_category).mean() + 0.1


@pytest.fixture(scope="module")
def daily_volumes(small_dir):
    sql = f"""SELECT stay_id, hour_start::DATE AS chart_date,
                     sum(COLUMNS(* EXCLUDE (stay_id, hour_start)))
              FROM ({load_sql_definition("hourly_intake")})
              SEMI JOIN ({load_sql_definition("stream_hourly_intake")}) USING (stay_id, hour_start)
              GROUP BY ALL ORDER BY ALL"""
    return run_sql(sql, small_dir).to_pandas()


def centred_mixes(daily_volumes):
    log_volumes = np.log1p(daily_volumes[list(CATEGORIES)].clip(lower=0)).to_numpy()
    return log_volumes - log_volumes.mean(axis=0)


def test_mix_components_match_numpy_svd(spark, small_dir, daily_volumes):
    _, singular_values, axes = np.linalg.svd(
        centred_mixes(daily_volumes), full_matrices=False
    )
    result = queries.intake_mix_components(spark, small_dir).toArrow().to_pandas()
    for i, axis in enumerate(axes[:3]):
        component = result[result.component == i + 1].sort_values("category")
        assert np.allclose(
            component.loading, axis * np.sign(max(axis, key=abs)), atol=1e-8
        )
        assert np.allclose(
            component.variance_share,
            singular_values[i] ** 2 / (singular_values**2).sum(),
        )


def test_identical_days_have_no_principal_components(spark):
    events = make_df(
        spark, [infusion(rate=0.7, stay_id=stay_id) for stay_id in range(7)]
    )
    assert daily_mix.intake_mix_components(events).isEmpty()


def test_unusual_day_scores_match_squared_mahalanobis_distance(
    spark, small_dir, daily_volumes
):
    centred = centred_mixes(daily_volumes)
    precision = np.linalg.inv(np.cov(centred.T, bias=True) + 0.001 * np.eye(9))
    scores = np.einsum("ij,jk,ik->i", centred, precision, centred)
    result = queries.unusual_intake_days(spark, small_dir).orderBy(
        "stay_id", "chart_date"
    )
    result = result.toArrow().to_pandas()
    assert np.allclose(result.score, scores) and np.allclose(
        result.total_ml, daily_volumes.total_ml
    )
    assert list(result.is_unusual) == list(scores > 27.88)


def test_trajectories_are_assigned_to_nearest_centroid(spark, medium_dir):
    sql = f"""SELECT stay_id, floor(date_diff('minute', intime, moment) / 240) AS block,
                     sum(ml) AS ml
              FROM ({load_sql_definition("arrivals")})
              LEFT JOIN ({load_sql_definition("dose_minutes")}) USING (stay_id)
              WHERE outtime >= intime + INTERVAL 48 HOUR GROUP BY ALL"""
    blocks = run_sql(sql, medium_dir).to_pandas()
    volumes = blocks.pivot(index="stay_id", columns="block", values="ml")
    volumes = volumes.reindex(columns=range(12)).fillna(0)
    result = queries.intake_trajectory_clusters(spark, medium_dir).toArrow().to_pandas()
    result = result.set_index("stay_id").sort_index()
    assert result.index.equals(volumes.index) and np.allclose(
        result.total_ml, volumes.sum(axis=1)
    )
    vectors = np.log1p(volumes.clip(lower=0))
    centroids = vectors.groupby(result.cluster_id).mean()
    distances = np.linalg.norm(
        vectors.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.allclose(
        result.distance, distances[np.arange(len(result)), result.cluster_id]
    )
    assert (distances.argmin(axis=1) == result.cluster_id).mean() >= 0.98


@pytest.mark.parametrize("rates", [[], [5.0], [5.0, 5.00001, 500.0]])
def test_rare_trajectories_form_singleton_clusters(spark, rates):
    stays = [
        {"stay_id": n, "intime": at("00:00"), "outtime": at("00:00", 3)}
        for n in range(300)
    ]
    events = make_df(
        spark, [infusion(rate=rate, stay_id=n) for n, rate in enumerate(rates)]
    )
    result = trajectories.intake_trajectory_clusters(
        events, make_df(spark, stays, "icustays")
    )
    cluster_sizes = result.toArrow().to_pandas().cluster_id.value_counts()
    assert sorted(cluster_sizes) == [1] * len(rates) + [300 - len(rates)]


def make_pressure_reading(stay_id, chart_time, value):
    return {
        "stay_id": stay_id,
        "charttime": chart_time,
        "itemid": PRESSURE_ITEM_ID,
        "valuenum": value,
    }


def test_clinical_course_features_have_no_lookahead(spark):
    vasopressor = infusion("09:00", "09:10", itemid=9, amountuom="mg")
    events = [infusion("08:30", "09:30", 100.0), vasopressor]
    readings = [
        make_pressure_reading(100, at("08:00"), 60.0),
        make_pressure_reading(100, at("09:10"), 999.0),
    ]
    outputs = [
        {"stay_id": 100, "charttime": at("09:59"), "volume": 30.0, "volumeuom": "ml"}
    ]
    stays = [{"stay_id": 100, "intime": at("08:00"), "outtime": at("12:30")}]
    course = clinical_course(
        make_df(spark, [*events, bolus("13:00", 500.0)]),
        make_df(spark, readings, "chartevents"),
        make_df(spark, stays, "icustays"),
        make_df(spark, ITEMS, "d_items"),
        step_minutes=60,
        output_events=make_df(spark, outputs, "outputevents"),
    )
    columns = [
        "step",
        "given_ml",
        "pressure",
        "on_vasopressor",
        "last_output_ml",
        "net_ml",
    ]
    assert collect_sorted_tuples(course, *columns) == [
        (0, 50, 78, 0, 0, 0),
        (1, 50, 60, 0, 0, 50),
        (2, 0, 60, 1, 30, 70),
        (3, 0, 60, 0, 0, 70),
        (4, 0, 60, 0, 0, 70),
    ]


def make_synthetic_trial(spark, folder, pressures, volumes, died, step_duration):
    """Write synthetic stays and return a function that reads the resulting tables by name.

    Each step has a pressure reading five minutes before it and a bolus at its start.
    """
    times = [at("08:00") + step_duration * i for i in range(pressures.shape[1] + 1)]
    lead_time = timedelta(minutes=5)
    data_dir = write_tables(
        folder,
        inputevents=[
            bolus(times[t], ml, stay_id=n) for (n, t), ml in np.ndenumerate(volumes)
        ],
        chartevents=[
            make_pressure_reading(n, times[t] - lead_time, p)
            for (n, t), p in np.ndenumerate(pressures)
        ],
        icustays=[
            {
                "stay_id": n,
                "hadm_id": n,
                "subject_id": n,
                "intime": times[0],
                "outtime": times[-1],
            }
            for n in range(len(died))
        ],
        admissions=[
            {"hadm_id": n, "hospital_expire_flag": flag} for n, flag in enumerate(died)
        ],
        d_items=ITEMS,
    )
    return lambda *table_names: read_tables(spark, data_dir, *table_names)


@pytest.mark.parametrize("true_difference", [0.0, -0.1])
def test_weighting_removes_confounding_by_severity(spark, tmp_path, true_difference):
    rng = np.random.default_rng(0)
    is_hypotensive = rng.random((12_000, 3)) < 0.4
    is_high_dose = rng.random(is_hypotensive.shape) < np.where(is_hypotensive, 0.7, 0.3)
    risk = (
        0.22
        + 0.7 * is_hypotensive.mean(axis=1)
        + 2 * true_difference * is_high_dose.mean(axis=1)
    )
    died = (rng.random(len(risk)) < risk).astype(int).tolist()
    pressures = np.where(is_hypotensive, 55.0, 80.0)
    volumes = np.where(is_high_dose, 500.0, 20.0)
    load_tables = make_synthetic_trial(
        spark, tmp_path, pressures, volumes, died, timedelta(hours=1)
    )
    table_names = (
        "inputevents",
        "chartevents",
        "icustays",
        "admissions",
        "patients",
        "d_items",
    )
    result = effect.early_volume_effect(*load_tables(*table_names), hours=3)
    adjusted, crude = result.orderBy("method").collect()
    assert crude.n_stays == adjusted.n_stays == 12_000 > adjusted.effective_stays
    assert crude.difference_low > true_difference + 0.08
    assert adjusted.risk_difference == pytest.approx(true_difference, abs=0.03)
    assert 0.02 < adjusted.difference_high - adjusted.difference_low < 0.08


def test_policy_recommends_optimal_dose_for_held_out_stays(spark, tmp_path):
    rng = np.random.default_rng(1)
    is_hypotensive = rng.random((6000, 1)) < 0.5
    volumes = rng.choice(
        policy.DOSE_ML, is_hypotensive.shape, p=[0.15, 0.4, 0.15, 0.15, 0.15]
    )
    optimal_ml = np.where(is_hypotensive, 1000.0, 0.0)
    died = (
        (rng.random(6000) < np.where(volumes == optimal_ml, 0.05, 0.35)[:, 0])
        .astype(int)
        .tolist()
    )
    died[5000:] = [None] * 1000
    load_tables = make_synthetic_trial(
        spark,
        tmp_path,
        np.where(is_hypotensive, 55.0, 90.0),
        volumes,
        died,
        timedelta(hours=4),
    )
    table_names = (
        "inputevents",
        "outputevents",
        "chartevents",
        "icustays",
        "admissions",
        "d_items",
    )
    result = (
        policy.fluid_dosing_policy(*load_tables(*table_names))
        .where("stay_id >= 5000")
        .orderBy("stay_id")
    )
    result = result.toArrow().to_pandas()
    assert list(result.recommended_ml) == list(optimal_ml[5000:, 0])
    assert (result.usual_ml == 250).all()
    assert np.allclose(
        result.recommended_survival - result.usual_survival, 0.3, atol=0.06
    )


def test_policy_credits_delayed_rewards_and_requires_sufficient_evidence():
    unwell, recovering, deteriorating, survived, died = range(5)
    transition_counts = np.zeros((3, 5, 5))
    (
        transition_counts[unwell, 0, deteriorating],
        transition_counts[unwell, 2, recovering],
    ) = (300, 100)
    transition_counts[recovering, 0, [survived, died]] = 90, 5
    transition_counts[recovering, 4, survived] = 5
    transition_counts[deteriorating, 0, [survived, died]] = 100, 100
    transition_counts[deteriorating, 1, [survived, died]] = 53, 47
    recommendations = policy.improve_policy(transition_counts, min_precedents=30)
    assert [entry.recommended_ml for entry in recommendations] == [500, 0, 0]
    assert recommendations[unwell].recommended_survival == pytest.approx(0.95)
