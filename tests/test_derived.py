"""Example-based, property-based and query plan tests for the rate and amount tables."""

import math
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driptide import IntakeSpec, fluid_amounts, fluid_rates, read_events
from driptide.spec import CATEGORIES, CATEGORY_BY_LABEL, SERIES_KEYS
from tests.compare import assert_same_rows
from tests.plans import final_plan
from tests.rows import (
    CRYSTALLOIDS,
    ORAL,
    at,
    bolus,
    make_df,
    infusion,
    collect_sorted_tuples,
)


def test_computes_rates_and_amounts_for_example_stay(spark):
    events = make_df(
        spark,
        [
            infusion("08:00", "12:00", 100.0, ordercategoryname=CRYSTALLOIDS),
            infusion("09:00", "10:30", 20.0),
            bolus("10:00", 500.0),
            bolus("13:00", 120.0, ordercategoryname=ORAL),
        ],
    )
    columns = [
        "starttime",
        "endtime",
        "bolus",
        "crystalloids",
        "drips",
        "oral_gastric_intake",
    ]
    assert collect_sorted_tuples(fluid_rates(events), *columns, "total_rate") == [
        (at("08:00"), at("09:00"), 0, 100, 0, 0, 100),
        (at("09:00"), at("10:00"), 0, 100, 20, 0, 120),
        (at("10:00"), at("10:30"), 500, 100, 20, 0, 620),
        (at("10:30"), at("11:00"), 500, 100, 0, 0, 600),
        (at("11:00"), at("12:00"), 0, 100, 0, 0, 100),
        (at("12:00"), at("13:00"), 0, 0, 0, 0, 0),
        (at("13:00"), at("14:00"), 0, 0, 0, 120, 120),
        (at("14:00"), None, 0, 0, 0, 0, 0),
    ]
    assert collect_sorted_tuples(fluid_amounts(events), *columns, "total_amount") == [
        (at("08:00"), at("09:00"), 0, 100, 0, 0, 100),
        (at("09:00"), at("10:00"), 0, 100, 20, 0, 120),
        (at("10:00"), at("10:30"), 250, 50, 10, 0, 310),
        (at("10:30"), at("11:00"), 250, 50, 0, 0, 300),
        (at("11:00"), at("12:00"), 0, 100, 0, 0, 100),
        (at("12:00"), at("13:00"), 0, 0, 0, 0, 0),
        (at("13:00"), at("14:00"), 0, 0, 0, 120, 120),
        (at("14:00"), None, None, None, None, None, None),
    ]


def segment(start, end, rate, amount):
    start, end = (at(time) if isinstance(time, str) else time for time in (start, end))
    return (start, end, rate, amount)


def closing(start):
    return segment(start, None, 0, None)


SINGLE_DOSE_SEGMENTS = [segment("08:00", "09:00", 10, 10), closing("09:00")]
DOUBLE_DOSE_SEGMENTS = [segment("08:00", "09:00", 20, 20), closing("09:00")]
DST_START_DAY = 70

# Input rows, and the expected (starttime, endtime, total_rate, total_amount).
EDGE_CASES = {
    "only exactly ml counts": (
        [infusion(amountuom=unit) for unit in ("mL", "mg", None)],
        [],
    ),
    "pre-admission and unlabelled rows are dropped": (
        [
            infusion(ordercategoryname=label)
            for label in ("16-Pre Admission/Non-ICU", None)
        ],
        [],
    ),
    "a bolus lasts an hour whatever was charted": (
        [bolus("08:00", 50.0, endtime=at("12:00"), rate=7.0, rateuom="mL/min")],
        [segment("08:00", "09:00", 50, 50), closing("09:00")],
    ),
    "no description is no bolus": (
        [infusion(ordercategorydescription=None, amount=99.0)],
        SINGLE_DOSE_SEGMENTS,
    ),
    "a row without a rate leaves no trace": (
        [infusion(rate=None), bolus("08:00", None)],
        [],
    ),
    "units are summed unconverted, with a row each": (
        [infusion(), infusion("08:00", "10:00", 2.0, rateuom="mL/min")],
        [
            segment("08:00", "08:00", 12, 0),
            segment("08:00", "09:00", 12, 12),
            segment("09:00", "10:00", 2, 2),
            closing("10:00"),
        ],
    ),
    "equal neighbours stay apart": (
        [infusion(), infusion("09:00", "10:00")],
        [SINGLE_DOSE_SEGMENTS[0], segment("09:00", "10:00", 10, 10), closing("10:00")],
    ),
    "a repeated row counts twice": ([infusion(), infusion()], DOUBLE_DOSE_SEGMENTS),
    "unlisted labels share a column": (
        [
            infusion(ordercategoryname="98-Other"),
            infusion(ordercategoryname="99-Unlisted"),
        ],
        DOUBLE_DOSE_SEGMENTS,
    ),
    "crossing a minute boundary is a minute": (
        [infusion("08:00:50", "08:01:10", 60.0)],
        [segment("08:00:50", "08:01:10", 60, 1), closing("08:01:10")],
    ),
    "staying within a minute is none": (
        [infusion("08:00:05", "08:00:55", 60.0)],
        [segment("08:00:05", "08:00:55", 60, 0), closing("08:00:55")],
    ),
    "zero length leaves only a bound": (
        [infusion("08:00", "08:00")],
        [closing("08:00")],
    ),
    "reversed bounds give a negative rate": (
        [infusion("09:00", "08:00")],
        [segment("08:00", "09:00", -10, -10), closing("09:00")],
    ),
    "a null end comes first": (
        [infusion(end=None)],
        [closing("08:00"), segment(None, "08:00", -10, None)],
    ),
    "a null start comes first": (
        [infusion(start=None)],
        [closing("09:00"), segment(None, "09:00", 10, None)],
    ),
    "null starts in two units tie": (
        [infusion(start=None), infusion(None, "10:00", 2.0, rateuom="mL/min")],
        [
            segment("09:00", "10:00", 2, 2),
            closing("10:00"),
            segment(None, "09:00", 12, None),
            segment(None, None, 12, None),
        ],
    ),
    "a null id is a series like any other": (
        [infusion(hadm_id=None)],
        SINGLE_DOSE_SEGMENTS,
    ),
    "daylight saving doesn't exist": (
        [infusion(at("01:30", DST_START_DAY), at("02:30", DST_START_DAY))],
        [
            segment(at("01:30", DST_START_DAY), at("02:30", DST_START_DAY), 10, 10),
            closing(at("02:30", DST_START_DAY)),
        ],
    ),
    "a segment may span weeks without a change": (
        [infusion("08:00", at("08:00", 31))],
        [segment("08:00", at("08:00", 31), 10, 7200), closing(at("08:00", 31))],
    ),
}


@pytest.fixture(scope="module")
def edge_case_tables(spark):
    """Compute rates and amounts for all edge cases at once, using one stay_id per case."""
    rows = [
        row | {"stay_id": stay_id}
        for stay_id, (case_rows, _) in enumerate(EDGE_CASES.values())
        for row in case_rows
    ]
    events = make_df(spark, rows)
    columns = ["stay_id", "starttime", "endtime"]
    return (
        collect_sorted_tuples(fluid_rates(events), *columns, "total_rate"),
        collect_sorted_tuples(fluid_amounts(events), *columns, "total_amount"),
    )


@pytest.mark.parametrize(("stay", "case"), list(enumerate(EDGE_CASES)))
def test_edge_case(edge_case_tables, stay, case):
    rates, amounts = (
        [row[1:] for row in table if row[0] == stay] for table in edge_case_tables
    )
    expected = EDGE_CASES[case][1]
    assert rates == [(start, end, rate) for start, end, rate, _ in expected]
    assert amounts == [(start, end, amount) for start, end, _, amount in expected]


def test_maps_labels_to_category_columns(spark):
    column_by_label = {**CATEGORY_BY_LABEL, "01-drips": "enteral_nutrition"}
    rows = [
        infusion(rate=2.0**n, ordercategoryname=label)
        for n, label in enumerate(column_by_label)
    ]
    rates = fluid_rates(make_df(spark, rows))
    assert rates.columns == [
        *SERIES_KEYS,
        "starttime",
        "endtime",
        *sorted(CATEGORIES),
        "total_rate",
    ]
    active_segment = rates.filter("endtime IS NOT NULL").first()
    assert [active_segment[column] for column in column_by_label.values()] == [
        2.0**n for n in range(9)
    ]


def test_propagates_nan_rate_within_category(spark):
    rates = fluid_rates(make_df(spark, [infusion(rate=math.nan)])).collect()
    assert len(rates) == 2 and all(
        math.isnan(row.drips) and row.bolus == 0 for row in rates
    )


def test_applies_custom_spec(spark):
    spec = IntakeSpec(
        keys=("hadm_id",),
        spread_minutes=30,
        category_by_label={ORAL: "by_mouth"},
        default_category="by_vein",
    )
    rows = [
        infusion(stay_id=1),
        bolus("08:00", 100.0, stay_id=2, ordercategoryname=ORAL),
    ]
    assert collect_sorted_tuples(fluid_amounts(make_df(spark, rows), spec)) == [
        (10, at("08:00"), at("08:30"), 100, 5, 105),
        (10, at("08:30"), at("09:00"), 0, 5, 5),
        (10, at("09:00"), None, None, None, None),
    ]


@pytest.mark.parametrize("choice", [{"keys": ()}, {"spread_minutes": 0}])
def test_rejects_invalid_spec(choice):
    with pytest.raises(ValueError):
        IntakeSpec(**choice)


@st.composite
def well_formed_infusions(draw):
    start = at("00:00") + timedelta(minutes=draw(st.integers(0, 60)) * 504)
    return infusion(
        start,
        start + timedelta(minutes=draw(st.sampled_from([1, 45, 504, 1008, 25_000]))),
        draw(st.floats(0, 1000)),
        stay_id=draw(st.integers(1, 3)),
        ordercategoryname=draw(st.sampled_from(list(CATEGORY_BY_LABEL))),
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(rows=st.lists(well_formed_infusions(), min_size=10, max_size=40))
def test_segments_are_contiguous_and_amounts_match_active_infusions(spark, rows):
    amounts = fluid_amounts(make_df(spark, rows)).orderBy("starttime").collect()
    for stay_id in {row["stay_id"] for row in rows}:
        segments = [s for s in amounts if s.stay_id == stay_id]
        assert [s.endtime for s in segments] == [s.starttime for s in segments[1:]] + [
            None
        ]
        for s in segments[:-1]:
            hours = (s.endtime - s.starttime) / timedelta(hours=1)
            expected = dict.fromkeys(CATEGORIES, 0.0)
            for row in rows:
                if (
                    row["stay_id"] == stay_id
                    and row["starttime"] <= s.starttime < row["endtime"]
                ):
                    expected[CATEGORY_BY_LABEL[row["ordercategoryname"]]] += (
                        row["rate"] * hours
                    )
            assert {c: s[c] for c in CATEGORIES} == pytest.approx(expected, abs=1e-6)
    expected_total = sum(
        r["rate"] * ((r["endtime"] - r["starttime"]) / timedelta(hours=1)) for r in rows
    )
    assert sum(s.total_amount or 0 for s in amounts) == pytest.approx(
        expected_total, abs=1e-6
    )


def test_result_is_independent_of_row_order_partitioning_and_time_zone(
    spark, configured, awkward_dir
):
    events = read_events(spark, f"{awkward_dir}/inputevents.parquet")
    expected = fluid_amounts(events).toArrow()
    conf_overrides = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    with configured(conf_overrides):
        assert_same_rows(fluid_amounts(events.repartition(5, "amount")), expected)


def test_plan_has_single_scan_with_pushdown_and_no_joins_or_python_udfs(
    spark, small_dir
):
    plan = final_plan(
        fluid_amounts(read_events(spark, f"{small_dir}/inputevents.parquet"))
    )
    assert plan.count("FileScan") == 1
    assert "EqualTo(amountuom,ml)" in plan
    assert "itemid" not in plan and "remark" not in plan
    assert "Join" not in plan and "Python" not in plan
