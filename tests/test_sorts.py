"""Tests that jobs minimize sorts, since each sort buffers another copy of a task's rows."""

import pytest
from pyspark.sql import DataFrameWriter

from panelflow.conventions import SERIES_KEY
from panelflow.models import breaks, forecasting
from panelflow.operators.reconcile import spread_cumulative_gaps
from panelflow.streaming.runtime import replay, start_commit_stream
from tests.builders import (
    CUR,
    make_df,
    make_observation,
    collect_sorted,
    make_usable_series,
    write_tables,
)


@pytest.fixture
def series(spark):
    """Return a series with one missing month, sorted like reconciliation output. This counts as the first sort."""
    df = make_usable_series(
        {"01": [None if month == 30 else 100 + month % 12 for month in range(60)]}
    )
    return df.repartition(*SERIES_KEY).sortWithinPartitions(*SERIES_KEY, "month_no")


@pytest.fixture
def sorts_of(capsys):
    def count_sorts(df):
        df.explain()
        return capsys.readouterr().out.count("- Sort [")

    return count_sorts


def test_imputation_reuses_sort_order_to_index_observed_months(series, sorts_of):
    assert sorts_of(forecasting.impute_months(series)) <= 5


def test_seasonal_component_adds_no_extra_sort(series, sorts_of):
    assert sorts_of(breaks.detect_level_shifts(series)) == 4
    assert sorts_of(forecasting.impute_months(series)) == 4


def test_naive_forecast_adds_no_extra_sort(series, sorts_of):
    assert sorts_of(forecasting.forecast_year(series, 2016)) == 3


def test_spread_cumulative_gaps_requires_no_sort(spark, sorts_of):
    rows = [
        (2020, 2, 10.0, None),
        (2020, 3, 0.0, 50.0),
        (2020, 5, 7.0, 60.0),
        (2020, 7, 9.0, 69.0),
    ]
    rows += [(2021, 1, None, 4.0), (2021, 3, -1.0, 189.0), (2021, 5, 1.0, 0.0)]
    schema = "reg_code STRING, energy_type STRING, year INT, month INT, cur DOUBLE, cum DOUBLE"
    allocated_df = spread_cumulative_gaps(
        make_df(schema, [("01", "wind", *row) for row in rows]).repartition(*SERIES_KEY)
    )
    assert sorts_of(allocated_df) == 0
    assert collect_sorted(allocated_df, "sj_code", "holes", "value") == [
        ("202001", 2, 20),
        ("202003", 2, 20),
        ("202004", 1, 3),
        ("202101", 1, 4),
        ("202102", 2, pytest.approx(85)),
        ("202103", 2, pytest.approx(100)),
    ]


def test_replay_splits_rows_into_batches_without_a_partitioned_write(
    spark, tmp_path, monkeypatch
):
    rows = [
        make_observation(fetch_id, 0, CUR, "202001", 1) for fetch_id in (9, 1, 3, 7, 1)
    ]
    batches = []

    def start_query(stream, root):
        return start_commit_stream(
            stream,
            root,
            lambda _, batch_df: batches.append(collect_sorted(batch_df, "fetch_id")),
        )

    monkeypatch.delattr(DataFrameWriter, "partitionBy")
    replay(
        spark, write_tables(tmp_path, observations=rows), ["observations"], start_query
    )
    assert batches == [[(1,), (1,), (3,)], [(7,), (9,)]]
