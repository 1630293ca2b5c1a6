"""Tests that writes can be safely rerun against the same output directory, as in a scheduler retry."""

import inspect

import pyarrow.parquet as pq
import pytest

from panelflow.registry import QUERIES
from panelflow.sinks.versions import read_current, replace_table
from tests.builders import (
    CUM,
    CUR,
    make_timestamp,
    body,
    make_node,
    make_observation,
    make_response,
    make_run,
    collect_sorted,
    write_tables,
)

QUERIES_WITH_OUT_DIR = [
    name
    for name, query in QUERIES.items()
    if "out_dir" in inspect.signature(query).parameters
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    months = [
        f"{year}{month:02}" for year in range(2020, 2025) for month in range(1, 13)
    ]
    observations = [
        make_observation(1, index, CUR, month, 100 + index % 12)
        for index, month in enumerate(months)
    ]
    observations += [
        make_observation(1, 99, CUM, "202002", 201),
        make_observation(2, 0, CUR, "202003", 150, fetched_at=make_timestamp(days=50)),
    ]
    responses = [
        make_response(run_id, body([make_node(CUR, "202003", run_id)]), run_id=run_id)
        for run_id in (1, 2)
    ]
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        observations=observations,
        responses=[*responses, responses[0], make_response(9, "oops")],
        report_runs=[
            make_run(1, "甲", save_long=True),
            make_run(2, "甲", layout="vertical"),
        ],
        region_codes=[(1, "01", "甲", None)],
        ratio_files=[
            (1, "01", make_timestamp(0), "year,wind_IME_ratio\n2020,0.5"),
            (2, "01", make_timestamp(1), "year\nnone"),
        ],
    )


def test_read_current_ignores_partially_written_version(spark, tmp_path):
    replace_table(spark.range(1), str(tmp_path))
    (tmp_path / "000002").mkdir()
    assert collect_sorted(read_current(spark, str(tmp_path))) == [(0,)]
    replace_table(spark.range(5, 6), str(tmp_path))
    assert collect_sorted(read_current(spark, str(tmp_path))) == [(5,)]
