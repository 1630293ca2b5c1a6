"""Tests for pivoting report data into vertical and wide layouts."""

import re

import pytest

from panelflow.functions.months import calendar_columns
from panelflow.operators import pivots
from tests.builders import make_df

pytestmark = pytest.mark.usefixtures("spark")


def make_labeled_df(cells):
    rows = [
        ("wind", name, month, f"{int(month[4:])}月", "label", value, rank)
        for rank, (name, month, value) in enumerate(cells)
    ]
    string_fields = "energy_type STRING, reg_name STRING, sj_code STRING, sj_name STRING, zb_name STRING"
    return make_df(f"{string_fields}, value DOUBLE, rank INT", rows).withColumns(
        calendar_columns()
    )


CELLS = [
    ("a.`b`", "202010", None),
    ("a.`b`", "202010", 5.0),
    ("a.`b`", "202010", 6.0),
    ("A.`B`", "202002", 0.0),
    ("empty", "202002", None),
    ("A.`B`", "202011", None),
]


def test_vertical_layout_drops_empty_months_and_regions():
    vertical_df = pivots.pivot_regions(make_labeled_df(CELLS), priority="rank", keys=())
    assert vertical_df.columns == ["Year", "Month", "A.`B`", "a.`b`"]
    assert vertical_df.collect() == [(2020, 2, 0.0, None), (2020, 10, None, 5.0)]


def test_wide_layout_orders_months_by_code_and_keeps_empty_months():
    wide_df = pivots.build_wide_report(
        make_labeled_df(CELLS), "LAST13", priority="rank", newest_first=True
    )
    assert wide_df.columns == ["energy_type", "line_no", "指标", "11月", "10月", "2月"]
    assert [row[1:] for row in wide_df.collect()] == [
        (1, "数据库：分省月度数据", None, None, None),
        (2, "时间：LAST13", None, None, None),
        (3, "地区：A.`B`", None, None, None),
        (4, "label", None, None, 0.0),
        (5, "地区：a.`b`", None, None, None),
        (6, "label", None, 5.0, None),
    ]
