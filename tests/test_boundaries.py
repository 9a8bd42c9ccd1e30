"""Boundary tests for the batch queries, checked against hand-calculated results.

Auto-broadcast is disabled so that every join uses the same strategy as on large tables.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import product
from typing import NamedTuple

import pytest

from driptide.plans import queries
from tests.rows import (
    CRYSTALLOIDS,
    DRIPS,
    IV_BOLUS,
    at,
    bolus,
    infusion,
    collect_sorted_tuples,
    write_tables,
)

URINE, PRESSURE, LACTATE, PRESSOR = 40, 50, 60, 70
ITEMS = [
    {"itemid": 1, "ingredients": [{"ingredient": "salt", "per_ml": 0.5}] * 2},
    {"itemid": URINE, "item_group": "Urine"},
    {"itemid": PRESSURE, "item_group": "Mean pressure"},
    {"itemid": LACTATE, "item_group": "Lactate"},
    {"itemid": PRESSOR, "item_group": "Vasopressor"},
]
FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)


class BoundaryCase(NamedTuple):
    columns: str
    expected: list[tuple]
    tables: dict[str, list[dict]]


def make_case(columns, expected, inputevents=(), **tables) -> BoundaryCase:
    return BoundaryCase(
        columns,
        expected,
        {"d_items": ITEMS, "inputevents": list(inputevents), **tables},
    )


def stay(
    stay_id=100, intime="08:00", outtime=None, weight_kg=80.0, **overrides
) -> dict:
    times = {
        "intime": at(intime),
        "outtime": at(outtime) if isinstance(outtime, str) else outtime,
    }
    ids = {"subject_id": 1, "hadm_id": 10, "stay_id": stay_id}
    return {**ids, **times, "weight_kg": weight_kg, **overrides}


def output(time, volume, unit="ml", stay_id=100) -> dict:
    measurement = {"itemid": URINE, "volume": volume, "volumeuom": unit}
    return {
        "stay_id": stay_id,
        "charttime": at(time) if isinstance(time, str) else time,
    } | measurement


def reading(time, value, itemid=PRESSURE, stay_id=100, day=1) -> dict:
    return {
        "stay_id": stay_id,
        "charttime": at(time, day),
        "itemid": itemid,
        "valuenum": value,
    }


def transfer(transfer_id, time, careunit) -> dict:
    return {
        "transfer_id": transfer_id,
        "stay_id": 100,
        "intime": at(time),
        "careunit": careunit,
    }


def change(change_id, change_type, orderid, **overrides) -> dict:
    return infusion(
        change_id=change_id, change_type=change_type, orderid=orderid, **overrides
    )


# stay_id -> (weight, volume, unit) for the second of three urine measurements, three hours apart.
URINE_BY_STAY = {
    1: (80.0, 20.0, "ml"),
    2: (80.0, 500.0, "mL"),
    3: (80.0, 0.02, "L"),
    4: (80.0, -20.0, "ml"),
    5: (800.0, 300.0, "ml"),
    6: (80.0, 20.0, "cups"),
    7: (80.0, 120.0, "ml"),
}
# Pressure readings for each stay around a bolus at 08:00.
PRESSURE_READINGS = [
    reading(time, value, stay_id=stay_id)
    for stay_id, pressure_by_time in {
        1: {"06:00": 50.0, "08:59:59.999999": 61.0, "09:30": 90.0},
        2: {"05:59:59.999999": 50.0, "09:00": 62.0, "09:00:00.000001": 90.0},
        3: {"08:00": 50.0, "11:00": 55.0},
        4: {"08:00:00.000001": 50.0, "11:00:00.000001": 64.0},
    }.items()
    for time, value in pressure_by_time.items()
]
EXPECTED_PRESSURE_RESPONSES = [
    (1, 50, 90, True),
    (2, None, 62, None),
    (3, 50, 55, True),
    (4, None, None, None),
]
HUGE_RATE_EVENTS = [
    infusion("08:00", "09:00", 1e12),
    infusion("08:30", "10:00", 0.1),
    infusion("11:00", "12:00", 5.0),
]
EXPECTED_HUGE_RATE_TIMELINE = list(
    zip(
        map(at, ["08:00", "08:30", "09:00", "10:00", "11:00"]),
        [1e12, 1e12 + 0.1, 0.1, 0, 5],
    )
)

CASES = {
    "low_urine_episodes": make_case(
        "stay_id n_minutes urine_ml ml_per_kg_hour",
        [(1, 360, 120, 0.25), (3, 360, 120, 0.25)],
        icustays=[
            stay(n, weight_kg=weight) for n, (weight, *_) in URINE_BY_STAY.items()
        ],
        outputevents=[
            output(*measurement, stay_id=n)
            for n, (_, *volume_and_unit) in URINE_BY_STAY.items()
            for measurement in (
                ("08:00", 300.0),
                ("11:00", *volume_and_unit),
                ("14:00", 100.0),
            )
        ],
    ),
    **{
        f"bolus_pressure_response, {order}": make_case(
            "stay_id pressure_before pressure_after responded",
            EXPECTED_PRESSURE_RESPONSES,
            [bolus("08:00", 500.0, stay_id=n) for n in (1, 2, 3, 4)],
            chartevents=PRESSURE_READINGS[::step],
        )
        for order, step in (("forwards", 1), ("backwards", -1))
    },
    "compact_rate_segments": make_case(
        "starttime endtime drips",
        [
            (at("07:00"), at("08:00"), 0),
            (at("08:00"), at("10:00"), 10),
            (at("10:00"), at("12:00"), 0),
        ],
        [infusion("07:00", "12:00", 0.0), infusion(), infusion("09:00", "10:00")],
    ),
    "compact_rate_segments, huge rate": make_case(
        "starttime drips", EXPECTED_HUGE_RATE_TIMELINE, HUGE_RATE_EVENTS
    ),
    "rates_in_converted_units, huge rate": make_case(
        "starttime drips", EXPECTED_HUGE_RATE_TIMELINE, HUGE_RATE_EVENTS
    ),
    "rates_in_converted_units": make_case(
        "bolus drips",
        [(500, 200)],
        [
            bolus("08:00", 0.5, amountuom="L "),
            infusion(rate=2.0, rateuom="mL/min"),
            *(
                infusion(rate=1.0, rateuom="mL/kg/hour", patientweight=kg)
                for kg in (0.0, 80.0)
            ),
        ],
    ),
    "drug_rate_timeline": make_case(
        "starttime endtime rate n_running",
        [(at("08:00"), at("08:00:30"), 20, 2), (at("09:00"), at("10:00"), 10, 1)],
        [
            infusion(*times, amountuom="mg")
            for times in [("08:00", "08:00:30")] * 2 + [("09:00", "10:00")]
        ],
    ),
    "care_unit_rate_timeline": make_case(
        "careunit total_rate n_doses n_stays",
        [("East", 20, 2, 1), ("unknown", 20, 2, 2)],
        [infusion(stay_id=n) for n in (1, 1, 2, 3)],
        icustays=[stay(1, first_careunit="East"), stay(2)],
    ),
    "net_rate_timeline": make_case(
        "starttime endtime net_rate",
        [(at("08:00"), at("09:00"), -20), (at("09:00"), at("11:00"), -50)],
        [infusion()],
        outputevents=[
            output("09:00", 30.0),
            output("11:00", 60.0),
            output("11:00:59", 40.0),
        ],
    ),
    "hourly_intake": make_case(
        "hour_start total_ml",
        [(at("08:00"), 30), (at("09:00"), 0), (at("10:00"), 1)],
        [infusion("08:30", "09:00", 60.0), infusion("10:59", "11:00:59", 60.0)],
    ),
    "icu_day_intake": make_case(
        "icu_day total_ml cumulative_ml",
        [(0, 10, 10), (1, 240, 250)],
        [infusion("07:00", at("08:00", 2))],
        icustays=[stay(intime="08:00:59")],
    ),
    "first_day_intake": make_case(
        "stay_id total_ml left_early",
        [(1, 0, True), (100, 240, False)],
        [infusion("07:00", at("09:00", 2))],
        icustays=[stay(1, outtime=at("07:59", 2)), stay(outtime=at("08:00", 2))],
    ),
    "peak_24h_intake": make_case(
        "window_start peak_ml",
        [(at("09:00"), 500)],
        [infusion("00:00", "01:00"), bolus(at("08:00", 2), 500.0)],
    ),
    "time_to_resuscitation_volume": make_case(
        "stay_id minutes_to_target",
        [(1, None), (100, 120)],
        [
            infusion("07:00", "10:00", 1200.0, ordercategoryname=CRYSTALLOIDS),
            infusion(rate=9000.0, stay_id=1),
        ],
        icustays=[stay(1), stay()],
    ),
    "stay_intake_totals": make_case(
        "stay_id n_doses admission_share",
        [(1, 3, 0.75), (2, 1, 0.25), (3, 1, None)],
        [infusion(stay_id=n) for n in (1, 1, 1, 2, 3)],
        icustays=[stay(1), stay(2)],
    ),
    "daily_ingredient_load": make_case(
        "chart_date quantity n_items",
        [(FIRST, 10, 1), (SECOND, 240, 1)],
        [infusion("23:00", at("00:00", 3)), infusion(itemid=2)],
    ),
    "stay_rate_profile": make_case(
        "n_minutes idle_minutes median_rate peak_time max_running",
        [(360, 180, 0, at("08:00"), 1)],
        [infusion(), infusion("09:00", "10:00"), infusion("13:00", "14:00")],
    ),
    "bolus_spread_sensitivity": make_case(
        "spread_minutes peak_rate active_minutes",
        [(15, 240, 30), (30, 120, 60), (60, 120, 90), (120, 60, 150)],
        [bolus("08:00", 60.0), bolus("08:30", 60.0)],
    ),
    "intake_gaps": make_case(
        "gap_start gap_minutes",
        [(at("08:00"), 240)],
        [infusion("09:00", "10:00", 0.0), infusion("12:00", "13:00")],
        icustays=[stay(outtime="16:59:59")],
    ),
    "category_episodes": make_case(
        "episode_no endtime n_doses",
        [(1, at("10:00"), 2), (2, at("11:00"), 1)],
        [infusion(), infusion("09:00", "10:00"), infusion("10:01", "11:00")],
    ),
    "high_rate_episodes": make_case(
        "starttime n_minutes peak_rate total_ml",
        [(at("08:00"), 120, 600, 1100)],
        [
            bolus("08:00", 500.0),
            bolus("09:00", 600.0),
            infusion("10:01", "12:00", 900.0),
        ],
    ),
    "category_overlap": make_case(
        "category_a category_b shared_minutes share_of_a share_of_b",
        [("bolus", "drips", 30, 0.25, 0.5)],
        [infusion(), infusion(), bolus("07:00", 5.0), bolus("08:30", 5.0)],
    ),
    "daily_net_volume": make_case(
        "chart_date net_ml cumulative_net_ml",
        [(FIRST, 10, 10), (SECOND, -30, -20)],
        [infusion("23:00", at("00:00", 2))],
        outputevents=[output(at("00:00", 2), 30.0), output("08:00", 99.0, "mL")],
    ),
    "overload_onset": make_case(
        "peak_percent onset_hour",
        [(10, at("09:00"))],
        [bolus("08:00", 8000.0)],
        outputevents=[output("09:00", 500.0)],
        icustays=[stay()],
    ),
    "time_to_negative_balance": make_case(
        "days_to_turn gained_ml",
        [(3, 9)],
        [infusion()],
        outputevents=[output(at("08:00", day), 1.0) for day in (2, 4, 5)],
    ),
    "rate_at_reading": make_case(
        "valuenum total_rate",
        [(1, 0), (2, 10), (3, 0), (4, None)],
        [infusion("08:00:30", "09:00:30")],
        chartevents=[
            *map(reading, ["07:59:59", "08:00", "09:00"], [1.0, 2.0, 3.0]),
            reading("08:30", 4.0, stay_id=None),
        ],
    ),
    "intake_before_lactate": make_case(
        "lactate ml_6h ml_24h previous_lactate ml_since_previous",
        [(2, 0, 0, None, None), (4, 5, 10, 2, 10)],
        [infusion()],
        chartevents=[
            reading(time, value, LACTATE)
            for time, value in {"08:00": 1.0, "08:00:59": 3.0, "14:30": 4.0}.items()
        ],
    ),
    "intake_by_care_unit": make_case(
        "careunit total_ml",
        [("West", 7.5), ("unknown", 2.5)],
        [infusion()],
        transfers=[transfer(1, "08:15:50", "East"), transfer(2, "08:15:10", "West")],
    ),
    "intake_around_vasopressor_start": make_case(
        "hour_offset median_ml",
        [(hour, 2.5 if hour in (-1, 0) else 0) for hour in range(-12, 24)],
        [
            infusion(),
            *(
                infusion("08:30", itemid=PRESSOR, amountuom="mg", stay_id=n)
                for n in (1, 100)
            ),
        ],
    ),
    "top_items_by_volume": make_case(
        "volume_rank itemid",
        [(1, 7), (2, 1), (3, 2), (4, 3), (5, 4)],
        [infusion(itemid=n) for n in (7, 7, 6, 5, 4, 3, 2, 1)],
    ),
    "double_charting_audit": make_case(
        "n_doses n_overlapping overlap_minutes n_copies copied_ml",
        [(3, 2, 60, 1, 10)],
        [infusion(), infusion("08:00:59"), infusion("09:00", "10:00")],
    ),
    "stay_link_audit": make_case(
        "finding n_rows",
        [("after_stay", 1), ("before_stay", 1), ("ids_differ", 1), ("ok", 2)],
        [
            *map(infusion, ["07:59:59", "08:00", "12:00", "12:00:01"]),
            infusion(None, hadm_id=None),
        ],
        icustays=[stay(outtime="12:00")],
    ),
    "intake_known_at_midnight": make_case(
        "chart_date known_ml n_late",
        [(FIRST, 0, 1), (SECOND, 10, 0)],
        [infusion("23:00", at("01:00", 2), storetime=at("00:00", 2))],
    ),
    "volume_reconciliation": make_case(
        "stay_id agrees",
        [(1, True), (2, False)],
        [
            infusion(rate=rate, amount=100.0, stay_id=n)
            for n, rate in ((1, 101.0), (2, 101.01))
        ],
    ),
    "titration_steps": make_case(
        "orderid direction pause_minutes",
        [(2, "same", 0), (3, "down", -1)],
        [
            *[infusion(orderid=1, prev_orderid=1)] * 2,
            infusion("09:00:59", "10:00", orderid=2, prev_orderid=1),
            infusion("09:59:59", "11:00", 5.0, orderid=3, prev_orderid=2),
        ],
    ),
    "infusion_chains": make_case(
        "orderid chain_id n_orders",
        [(1, 1, 2), (2, 1, 2), (3, 3, 1), (4, 4, 1)],
        [
            infusion(orderid=n, prev_orderid=prev_id)
            for n, prev_id in enumerate([2, 1, 9, 9], 1)
        ],
    ),
    "exclusion_funnel": make_case(
        "outcome amountuom n_rows n_stays amount_sum row_share",
        [
            ("bolus_without_amount", "ml", 1, 1, None, 0.1),
            ("no_category", "ml", 1, 1, 10, 0.1),
            ("no_rate", "ml", 1, 1, 10, 0.1),
            ("other_unit", "mL", 1, 1, 10, 0.1),
            ("other_unit", None, 1, 1, 10, 0.1),
            ("pre_admission", "ml", 1, 1, 5, 0.1),
            ("used_bolus", "ml", 1, 1, 5, 0.1),
            ("used_infusion", "ml", 3, 1, 20, 0.3),
        ],
        [
            bolus("08:00", None),
            infusion(ordercategoryname=None, rate=None),
            infusion(rate=None, ordercategorydescription=None),
            infusion(amountuom="mL", ordercategoryname=None),
            infusion(amountuom=None),
            bolus("08:00", 5.0, ordercategoryname="16-Pre Admission/Non-ICU"),
            bolus("08:00", 5.0),
            *[infusion()] * 2,
            infusion(stay_id=None, amount=float("inf")),
        ],
    ),
    "label_and_unit_audit": make_case(
        "ordercategoryname rateuom category meant_category unit_is_hourly n_rows category_share",
        [
            ("01 DRIPS ", "mL/hour", "enteral_nutrition", "drips", True, 1, 0.5),
            (DRIPS, "ML/HOUR", "drips", "drips", True, 3, 0.75),
            (DRIPS, None, "drips", "drips", False, 1, 0.25),
            (IV_BOLUS, "mL/hour", "bolus", "bolus", True, 1, 1),
            ("Drips", "mL/min", "enteral_nutrition", None, False, 1, 0.5),
        ],
        [
            infusion(ordercategoryname="01 DRIPS "),
            *[infusion(rateuom="ML/HOUR")] * 3,
            infusion(rateuom=None),
            infusion(rate=None),
            bolus("08:00", 5.0),
            infusion(ordercategoryname="Drips", rateuom="mL/min"),
        ],
    ),
    "derived_table_checks": make_case(
        "stay_id n_rows n_open n_null_start n_zero_length n_negative n_idle is_sound",
        [
            (1, 4, 1, 0, 0, 0, 1, True),
            (2, 2, 1, 0, 0, 1, 0, False),
            (3, 2, 1, 1, 0, 0, 0, False),
            (4, 4, 1, 0, 2, 0, 0, False),
        ],
        [
            infusion(stay_id=1),
            infusion("10:00", "11:00", stay_id=1),
            infusion("09:00", "08:00", stay_id=2),
            infusion(None, stay_id=3),
            infusion(stay_id=4),
            infusion(stay_id=4, rateuom="mL/min"),
        ],
    ),
    "intake_rollup": make_case(
        "careunit admission_type category total_ml n_doses n_stays ml_per_stay",
        [
            (careunit, admission_type, *totals)
            for careunit, admission_type, totals in product(
                ["unknown", None],
                ["unknown", None],
                [
                    ("bolus", 50, 1, 1, 50),
                    ("drips", 30, 3, 2, 15),
                    (None, 80, 4, 2, 40),
                ],
            )
        ],
        [
            infusion(),
            infusion(),
            bolus("08:00", 50.0),
            infusion(stay_id=1),
            infusion(stay_id=None),
        ],
        icustays=[stay()],
        admissions=[{"hadm_id": 11, "admission_type": "Urgent"}],
    ),
    "mortality_by_intake_quartile": make_case(
        "admission_type quartile n_stays n_deaths death_share mean_ml",
        [
            ("Urgent", 4, 1, 0, 0, 0),
            (None, 1, 1, 0, 0, 0),
            (None, 2, 1, 1, 1, 10.0000005),
            (None, 3, 1, 0, 0, 10),
            (None, 4, 2, 1, 0.5, 30),
        ],
        [
            infusion(stay_id=stay_id, rate=rate)
            for stay_id, rate in {
                1: 10.0000005,
                2: 10.0,
                3: 20.0,
                4: 40.0,
                5: 1.0,
                7: 99.0,
            }.items()
        ],
        icustays=[*(stay(n, hadm_id=n) for n in range(7)), stay(7, hadm_id=6)],
        admissions=[
            *(
                {"hadm_id": n, "hospital_expire_flag": died}
                for n, died in enumerate([0, 1, 0, 0, 1, None])
            ),
            {"hadm_id": 6, "hospital_expire_flag": 0, "admission_type": "Urgent"},
        ],
    ),
    "correction_impact": make_case(
        "stay_id chart_date before_ml after_ml",
        [(1, FIRST, 20, 0), (2, FIRST, 10, 0), (9, FIRST, 0, 5), (9, SECOND, 0, 10)],
        [infusion(orderid=n, stay_id=n) for n in (1, 1, 2, 3, 4)],
        input_corrections=[
            change(1, "upsert", 1, stay_id=1),
            change(2, "delete", 1),
            change(3, "review", 1, stay_id=1),
            *[change(4, "upsert", 2, stay_id=9, start="23:30", end=at("01:00", 2))] * 2,
            change(5, "upsert", 3, stay_id=3, rate=10.0009),
            change(6, "delete", 4, itemid=2),
            change(7, "upsert", None, stay_id=4),
        ],
    ),
    "hourly_stay_panel": make_case(
        "hour_start careunit cumulative_net_ml mean_pressure lactate on_vasopressor",
        [
            (at("08:30"), "unknown", 5, 70, 2, False),
            (at("09:30"), "East", 2, 90, None, True),
            (at("10:30"), "West", 2, 90, None, False),
            (at("11:30"), "West", 2, 90, None, False),
        ],
        [infusion(), infusion("09:30", "10:30:59", itemid=PRESSOR, amountuom="mg")],
        outputevents=[output("08:29", 99.0), output("09:30", 3.0)],
        chartevents=[
            *map(
                reading,
                ["09:29", "09:29:59", "09:30", "09:31"],
                [60.0, 80.0, 90.0, 300.0],
            ),
            reading("09:30", 2.0, LACTATE, day=0),
        ],
        transfers=[transfer(1, "09:30:59", "East"), transfer(2, "09:31", "West")],
        icustays=[stay(intime="08:30:20", outtime="12:30:40"), stay(1)],
    ),
    "survival_by_net_balance": make_case(
        "balance follow_up_day n_at_risk n_censored still_in death_incidence discharge_incidence",
        [
            ("negative", 1, 4, 1, 0.75, 0.25, 0),
            ("negative", 2, 2, 0, 0, 0.625, 0.375),
            ("positive", 1, 1, 0, 0, 0, 1),
        ],
        [infusion(stay_id=5), infusion(at("08:00", 3), at("09:00", 3), stay_id=1)],
        icustays=[stay(n, outtime=at("08:00", 3), hadm_id=n) for n in range(6)],
        admissions=[
            {"hadm_id": n, "dischtime": at(time, day), "hospital_expire_flag": died}
            for n, (time, day, died) in enumerate(
                [("08:00", 3, 1), ("08:00", 4, 1), ("08:01", 3, None)]
                + [("08:01", 4, 1), ("08:00", 5, 0), ("09:00", 3, 0)]
            )
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    """Yield a future per selected case. Planning dominates small queries, so run them concurrently."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_case(name, data_dir):
        query = getattr(queries, name.partition(",")[0])
        result = query(session, write_tables(data_dir, **CASES[name].tables))
        return collect_sorted_tuples(result, *CASES[name].columns.split())

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    names = [params["name"] for params in selected]
    yield {
        name: pool.submit(run_case, name, tmp_path_factory.mktemp("case"))
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    rows = results[name].result()
    rounded = [
        tuple(round(v, 7) if isinstance(v, float) else v for v in row) for row in rows
    ]
    assert rounded == CASES[name].expected
