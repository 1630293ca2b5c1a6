"""Tests that queries minimize shuffles and partition rows by series key."""

import pytest
from pyspark.sql import DataFrameWriter

from panelflow.operators import joins, ordering
from panelflow.registry import QUERIES
from tests.builders import (
    CUM,
    CUR,
    make_timestamp,
    body,
    make_df,
    make_node,
    make_observation,
    make_response,
    collect_sorted,
    write_tables,
)
from tests.comparison import assert_matches_sql
from tests.test_plans import shuffle_keys


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Write synthetic tables for three repeatedly fetched series, with one duplicate cell per fetch."""
    cells = [
        (CUR, "202001"),
        (CUR, "202002"),
        (CUM, "202002"),
        (CUM, "202003"),
        (CUR, "202002"),
    ]
    rows = [
        make_observation(
            fetch_id,
            node_pos,
            *cell,
            fetch_id * node_pos,
            fetched_at=make_timestamp(days=60 * fetch_id),
            reg_code=f"0{fetch_id % 3}",
        )
        for fetch_id in range(9)
        for node_pos, cell in enumerate(cells)
    ]
    return write_tables(
        tmp_path_factory.mktemp("shuffles"),
        observations=rows,
        responses=[
            make_response(
                1, body([make_node(CUR, "202001", 7), make_node(CUR, "202004", 8)])
            )
        ],
        region_codes=[(1, "01", "first", None)],
    )


@pytest.fixture
def explained(capsys):
    """Return a function that captures a DataFrame's physical plan, or its final adaptive plan once executed."""

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.rsplit("== Initial Plan ==", 1)[0]

    return explain


@pytest.fixture
def written_plans(monkeypatch, explained):
    """Capture the physical plans of Parquet writes, keyed by table name and listed in write order."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        plans.setdefault(path.split("/")[-2], []).append(explained(writer._df))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_deduplicates_only_hot_groups(spark):
    sizes = {"busy": 30, None: 20, "quiet": 4}
    df = make_df(
        "group STRING, key INT, step INT",
        [(name, n % 2, n) for name in sizes for n in range(sizes[name])],
    )
    deduplicated_df = ordering.deduplicate_hot_groups(
        df, ["group", "key"], ["step"], ["group"], busy_rows=10
    )
    latest_hot_rows = [(None, 18), (None, 19), ("busy", 28), ("busy", 29)]
    assert collect_sorted(deduplicated_df, "group", "step") == latest_hot_rows + [
        ("quiet", step) for step in range(4)
    ]


def test_refresh_writes_figures_and_series_without_rebalancing(
    spark, tables, written_plans
):
    assert_matches_sql(
        QUERIES["refresh_monthly_series"](spark, tables),
        "refresh_monthly_series",
        tables,
    )
    assert [
        "REBALANCE" in plan
        for plan in written_plans["figures"] + written_plans["monthly_series"]
    ] == [False] * 4
    assert len(shuffle_keys(written_plans["monthly_series"][0])) == 1


def test_duplicate_cells_uses_one_scan_and_one_shuffle(spark, tables, explained):
    duplicates_df = QUERIES["duplicate_cells"](spark, tables)
    plan = explained(duplicates_df)
    assert (
        shuffle_keys(plan) == ["fetch_id, reg_code, energy_type, zb_code"]
        and plan.count("FileScan") == 1
    )
    assert_matches_sql(duplicates_df, "duplicate_cells", tables)


def test_reading_streamed_cells_shuffles_once_by_series_key(spark, tables, explained):
    stored_df = QUERIES["stream_latest_observations"](spark, tables)
    assert shuffle_keys(explained(stored_df)) == ["reg_code, energy_type"]
    assert_matches_sql(stored_df, "stream_latest_observations", tables)


def test_reading_streamed_zones_shuffles_once_by_series_key(spark, tables, explained):
    stored_df = QUERIES["stream_monthly_series"](spark, tables)
    assert shuffle_keys(explained(stored_df)) == ["reg_code, energy_type"]
    assert_matches_sql(stored_df, "stream_monthly_series", tables)


def test_upsert_shuffles_cells_by_series_key(spark, tables, explained, written_plans):
    stored_df = QUERIES["upsert_observations"](spark, tables)
    init_plan, merge_plan = written_plans["cells"]
    assert shuffle_keys(init_plan)[:2] == ["bucket", "reg_code, energy_type"]
    assert "SortMergeJoin" in merge_plan
    assert shuffle_keys(explained(stored_df)) == ["reg_code, energy_type"]
    assert_matches_sql(stored_df, "upsert_observations", tables)


def test_revision_history_of_unskewed_series_uses_one_shuffle(
    spark, tables, written_plans
):
    assert_matches_sql(
        QUERIES["revision_history"](spark, tables), "revision_history", tables
    )
    assert list(map(shuffle_keys, written_plans["history"])) == [
        ["reg_code, energy_type"]
    ]


def test_vintages_of_unskewed_series_are_not_shuffled_by_month(
    spark, tables, explained
):
    vintages_df = QUERIES["series_as_of"](spark, tables)
    vintages_df.collect()
    keys = shuffle_keys(explained(vintages_df))
    assert "reg_code, energy_type" in keys and not any("sj_code" in key for key in keys)
    assert_matches_sql(vintages_df, "series_as_of", tables)


def test_alerts_for_large_batches_are_computed_after_one_shuffle(
    spark, tables, written_plans, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert_matches_sql(
        QUERIES["stream_revision_alerts"](spark, tables),
        "stream_revision_alerts",
        tables,
    )
    assert shuffle_keys(written_plans["alerts"][0]) == [
        "bucket",
        "reg_code, energy_type, sj_code",
    ]
    assert ["LeftSemi" in plan for plan in written_plans["alerts"]] == [False] * 3
