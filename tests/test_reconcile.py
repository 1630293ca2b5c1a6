"""Tests for selecting observations and reconciling them into one value per month."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from panelflow.operators import cells, periods, reconcile, splits
from panelflow.operators.indicators import select_measures
from tests.builders import (
    CATALOG,
    CUM,
    CUR,
    make_timestamp,
    make_df,
    make_observation,
    collect_sorted,
)

pytestmark = pytest.mark.usefixtures("spark")

ABSENT = "absent"

# Each case lists (month, cur, cum) inputs and the expected values, which must match exactly.
CASES = {
    "a reported value wins": (
        [(202001, 10, 100), (202002, 20, 185), (202003, 30, 300)],
        [10, 20, 30],
    ),
    "null falls back": (
        [(202001, 10, 10), (202002, None, 30), (202003, None, 60)],
        [10, 20, 30],
    ),
    "zeros share the February total": ([(202001, 0, 0), (202002, 0, 185)], [100, 85]),
    "nulls come from the filled total": (
        [(202001, None, 0), (202002, None, 185)],
        [99.99999999999999, 85.00000000000001],
    ),
    "each month is judged alone": ([(202001, 0, 0), (202002, 90, 185)], [100, 90]),
    "differences cross years": (
        [(201912, 100, 1200), (202001, None, 0), (202002, None, 185)],
        [100, -1100, 85.00000000000001],
    ),
    "a later zero stands": ([(202002, 85, 185), (202003, 0, 300)], [85, 0]),
    "a null total restarts": (
        [(202003, 115, 300), (202004, None, None), (202005, None, 500)],
        [115, None, 500],
    ),
    "an absent total is skipped": (
        [(202003, 115, 300), (202004, 90, ABSENT), (202005, None, 500)],
        [115, 90, 200],
    ),
    "no February, no January": (
        [(202001, None, 0), (202002, None, None)],
        [None, None],
    ),
    "no month is added": ([(202002, None, 185)], [185]),
    "the repair ignores January's total": (
        [(202001, 0, 120), (202002, 0, 185)],
        [100, 85],
    ),
    "the repair needs a positive total": ([(202001, 0, 0), (202002, 0, 0)], [0, 0]),
    "a zero total counts after January": (
        [(202003, ABSENT, 300), (202004, ABSENT, 0), (202005, ABSENT, 500)],
        [300, -300, 500],
    ),
    "the zero tolerance is inclusive": (
        [(202001, 1e-12, 0), (202002, 2e-12, 185)],
        [100, 2e-12],
    ),
    "filling accepts a negative total": (
        [(202001, None, 0), (202002, 0, -185)],
        [-99.99999999999999, 0],
    ),
    "an absent January total is not filled": (
        [(202001, None, ABSENT), (202002, None, 185)],
        [100, 185],
    ),
    "another year's February doesn't count": (
        [(201901, 0, 0), (202002, 85, 185), (202101, 0, 0)],
        [0, 85, 0],
    ),
}


def aligned(series):
    rows = [
        make_observation(1, 0, indicator, str(month), value, reg_code=code)
        for code, months in series.items()
        for month, *values in months
        for indicator, value in zip((CUR, CUM), values, strict=True)
        if value is not ABSENT
    ]
    candidates_df = cells.extract_archive_candidates(make_df("observations", rows))
    return reconcile.align_measures(
        select_measures(candidates_df, make_df("energy_catalog", CATALOG))
    )


def reconciled_values(case, **options):
    series_df = reconcile.reconcile(aligned({"01": CASES[case][0]}), **options)
    return [value for _, value in collect_sorted(series_df, "sj_code", "value")]


@pytest.fixture(scope="module")
def reconciled_cases(spark):
    series_df = reconcile.reconcile(
        aligned({name: months for name, (months, _) in CASES.items()})
    )
    return collect_sorted(series_df, "reg_code", "sj_code", "value")


@pytest.mark.parametrize("case", CASES)
def test_reconciliation_rule(reconciled_cases, case):
    assert [value for name, _, value in reconciled_cases if name == case] == CASES[
        case
    ][1]


def test_reconciliation_options():
    assert (
        reconciled_values("differences cross years", reset_yearly=True)[1]
        == 99.99999999999999
    )
    assert reconciled_values(
        "zeros share the February total", jan_weight=3.0, feb_weight=2.0
    ) == [111, 74]
    assert reconciled_values(
        "nulls come from the filled total", zero_is_missing=False
    ) == [100, 185]
    assert reconciled_values("the zero tolerance is inclusive", unit_factor=100.0) == [
        1e-10,
        2e-10,
    ]


def test_reset_yearly_recovers_monthly_values_from_cumulative_totals():
    rng, months, expected = random.Random(3), [], []
    for year in range(2011, 2024):
        sampled_months = sorted(rng.sample(range(1, 13), rng.randrange(13)))
        values = [rng.randrange(1, 500) for _ in sampled_months]
        totals = zip(sampled_months, accumulate(values), strict=True)
        months += [(year * 100 + month, ABSENT, total) for month, total in totals]
        expected += values
    series_df = reconcile.reconcile(aligned({"01": months}), reset_yearly=True)
    assert [
        value for _, value in collect_sorted(series_df, "sj_code", "value")
    ] == expected


def test_feb_cumulative_comes_from_same_year_when_january_is_missing():
    aligned_df = aligned(
        {"01": [(201902, 1, 10), (201912, 1, 99), (202002, 1, 20), (202103, 1, 5)]}
    )
    totals = collect_sorted(
        reconcile.attach_feb_cumulative(aligned_df), "sj_code", "feb_cum"
    )
    assert [total for _, total in totals] == [10, 10, 20, None]


def test_cumulative_increase_is_allocated_across_missing_months():
    aligned_df = aligned(
        {
            "01": [
                (202001, 0, 0),
                (202003, 15, 200),
                (202005, None, 260),
                (202006, 0, None),
            ]
        }
    )
    assert collect_sorted(
        reconcile.spread_cumulative_gaps(aligned_df), "sj_code", "holes", "value"
    ) == [
        ("202001", 2, pytest.approx(100)),
        ("202002", 2, pytest.approx(85)),
        ("202004", 2, 30),
        ("202005", 2, 30),
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_deduplication_keeps_first_numeric_value_from_latest_fetch(partitions):
    rows = [
        make_observation(1, 0, CUR, "202001", 5),
        make_observation(2, 0, CUR, "202001", None),
        make_observation(3, 0, CUR, "202002", "n/a"),
        make_observation(3, 1, CUR, "202002", 0),
        make_observation(3, 2, CUR, "202002", 7),
        make_observation(9, 0, CUR, "202002", 8, fetched_at=make_timestamp(0)),
        make_observation(4, 0, CUR, "202003", 1),
        make_observation(5, 0, CUR, "202003", 2, fetched_at=make_timestamp(4)),
        make_observation(6, 0, None, "202003", 3),
        make_observation(6, 1, CUR, "202013", 3),
    ]
    candidates_df = cells.extract_archive_candidates(
        make_df("observations", rows * 2).repartition(partitions)
    )
    latest = collect_sorted(cells.get_latest_cells(candidates_df), "sj_code", "value")
    assert latest == [("202001", None), ("202002", 0), ("202003", 2)]
    duplicates = collect_sorted(
        cells.duplicate_cells(candidates_df),
        "fetch_id",
        "nodes",
        "distinct_values",
        "kept_value",
    )
    assert duplicates == [(3, 3, 2, 0)]


@pytest.mark.parametrize(
    ("arguments", "kept"),
    [
        (("2011,-2023",), ["201101", "201506", "202312"]),
        (("2011,-2023", " 201506 "), ["201506", "202312"]),
        (("2023,-2011",), []),
        (("LAST13", "202301"), ["201012", "201101", "201506", "202312", "202401"]),
        (("LAST13", "202301", "202312"), ["202312"]),
    ],
)
def test_in_period_filters_months(arguments, kept):
    months_df = make_df(
        "sj_code STRING",
        [("201012",), ("201101",), ("201506",), ("202312",), ("202401",)],
    )
    assert [
        code
        for (code,) in collect_sorted(months_df.filter(periods.in_period(*arguments)))
    ] == kept


def split(series, ratios, **options):
    ratios_df = make_df(
        "energy_type STRING, year INT, ratio DOUBLE",
        [("wind", *item) for item in ratios.items()],
    )
    series_df = reconcile.reconcile(aligned(series)).withColumn("reg_name", F.lit("甲"))
    return splits.split_region(series_df, ratios_df, **options)


def zone_values(zones_df):
    pivoted_df = (
        zones_df.groupBy("sj_code")
        .pivot("zone", ["whole", "east", "west"])
        .max("value")
    )
    return [tuple(values) for _, *values in collect_sorted(pivoted_df)]


def test_split_matches_published_values_exactly():
    # Unlike the other cases, these expected values come from a published report; the inputs are derived from them.
    months = [
        (201201, 0, 0),
        (201202, 233.2, 449.9),
        (201301, 0, 0),
        (201302, 0, 506.61),
    ]
    assert zone_values(
        split({"150000": months}, {2012: 0.2743622449, 2013: 0.2798161667})
    ) == [
        (243.18918918918916, 66.72193188135675, 176.46725730783243),
        (233.2, 63.98127551067999, 169.21872448931998),
        (273.84324324324325, 76.62576660101999, 197.21747664222326),
        (232.76675675675676, 65.13190161086699, 167.6348551458898),
    ]


@pytest.mark.parametrize(
    ("missing_ratio", "unrated"), [(1.0, (200, 200, 0)), (None, (200, None, None))]
)
def test_split_applies_ratios_without_clamping_and_defaults_missing_ratios(
    missing_ratio, unrated
):
    months = [(year * 100 + 6, 200, ABSENT) for year in range(2011, 2015)] + [
        (201506, None, ABSENT)
    ]
    ratios = {2011: 0.0, 2012: 1.5, 2013: None, 2015: 0.25}
    zones_df = split({"150000": months}, ratios, missing_ratio=missing_ratio)
    assert zone_values(zones_df) == [
        (200, 0, 200),
        (200, 300, -100),
        unrated,
        unrated,
        (None, None, None),
    ]


def test_zones_are_added_only_for_split_region():
    zones_df = split(dict.fromkeys(["150000", "1500001"], [(202006, 1, 1)]), {})
    assert collect_sorted(zones_df, "reg_code", "reg_name") == [
        ("150000", "甲"),
        ("150000", "甲 蒙东"),
        ("150000", "甲 蒙西"),
        ("1500001", "甲"),
    ]
