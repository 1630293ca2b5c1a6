"""End-to-end tests for report runs."""

import csv
import hashlib
import io
import shutil
from dataclasses import replace

import pytest
from panelflow.jobs.reporting import RunError
from panelflow.operators.runs import REPORT_KEYS
from panelflow.plans.dataset import Dataset
from panelflow.plans.reports import queries
from panelflow.sinks.versions import read_current
from tests.builders import (
    CUM,
    CUR,
    make_timestamp,
    body,
    make_node,
    make_response,
    make_run,
    collect_sorted,
    write_tables,
)

SPECIAL_CHARS_TEXT = 'b."𠮷"\n`x`'
WIND_LABEL = "风力发电量当期值(GWh)"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    split_region_body = body(
        [
            make_node(CUR, "202001", 0),
            make_node(CUR, "202002", 0),
            make_node(CUM, "202002", 185),
            make_node(CUR, "202010", None),
        ],
        {"202001": "", "202002": "2020年2月", "202010": "2020年10月"},
    )
    regular_body = body(
        [
            make_node(CUR, "202002", 0.1 + 0.2),
            make_node(CUR, "202003", 0),
            make_node(CUR, "202401", 9),
        ],
        {"202003": "3, 月"},
    )
    bodies_by_region = {
        "150000": split_region_body,
        "01": regular_body,
        "02": body([make_node(CUR, "202002", None)]),
        "03": regular_body,
    }
    responses = [
        make_response(10 * run_id + index, response_body, run_id=run_id, reg_code=code)
        for run_id in (1, 2)
        for index, (code, response_body) in enumerate(bodies_by_region.items())
    ]
    responses += [
        responses[0],
        make_response(30, "<html>", run_id=3),
        make_response(31, regular_body, run_id=3),
        make_response(32, body(), run_id=3),
        make_response(33, "", run_id=3),
        make_response(80, body(), run_id=8),
    ]
    all_region_names = f"{SPECIAL_CHARS_TEXT}, 甲,,空,甲 蒙东,甲"
    runs = [
        make_run(1, all_region_names, "wind,wind", save_long=True),
        make_run(2, all_region_names, layout="vertical", outdir="../别处"),
        make_run(
            3, SPECIAL_CHARS_TEXT, "wind,solar,Wind", submitted_at=make_timestamp(1)
        ),
        make_run(4, "甲", layout="WIDE"),
        make_run(5, " , "),
        make_run(6, "甲,无,未"),
        make_run(7, "甲", "coal,wind"),
        make_run(8, SPECIAL_CHARS_TEXT, layout="vertical", time_value=""),
    ]
    regions = [
        (1, "150000", "甲", None),
        (2, "01", SPECIAL_CHARS_TEXT, None),
        (3, "02", "空", None),
        (4, "03", "甲 蒙东", None),
    ]
    return write_tables(
        tmp_path_factory.mktemp("reports"),
        report_runs=runs,
        responses=responses,
        region_codes=regions,
        split_ratios=[{"line_no": 1, "ratio_year": 2020, "wind_ime_ratio": "0.25"}],
    )


@pytest.fixture(scope="module")
def inputs(spark, tables):
    return Dataset(spark, tables).report_inputs


def test_single_run_raises_first_validation_error(spark, tables):
    with pytest.raises(RunError, match=r"unknown_region \(无\)"):
        queries.check_report_runs(spark, tables, run_id=6)


def test_regional_report_uses_stored_responses(spark, tables):
    report_df = queries.regional_report(
        spark, tables, regions="甲", energies="wind", end_month="202001"
    )
    # February is filtered out before reconciliation, so January cannot be imputed.
    assert collect_sorted(report_df, "zone", "sj_code", "value") == [
        (zone, "202001", 0) for zone in ("east", "west", "whole")
    ]
