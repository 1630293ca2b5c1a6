"""Large inputs increase the task count rather than the task size, without changing query results."""

import random
import shutil
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelflow.plans.dataset import Dataset
from panelflow.registry import QUERIES
from tests.builders import (
    CUM,
    CUR,
    make_arrow_table,
    body,
    make_node,
    make_observation,
    make_response,
    write_tables,
)
from tests.comparison import assert_matches_sql, assert_same_rows

TASK_INPUT_BYTES_KEY = "spark.panelflow.taskInputBytes"
GROWTH_INDICATOR_CODE = "A03010K03"
QUERY_NAMES = [
    "clean_monthly_panel",
    "impute_missing_months",
    "detect_level_breaks",
    "stream_latest_observations",
    "stream_monthly_series",
    "coherent_tree_forecast",
    "latest_observations",
    "spread_cumulative_gaps",
    "stream_revision_alerts",
    "published_growth_audit",
    "forecast_monthly_series",
    "select_measures",
    "monthly_series",
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Write six synthetic series with missing months and a level shift, each fetched twice with revised values."""
    rng, rows = random.Random(3), []
    for fetch_id, (revision_factor, region) in enumerate(product((1.0, 1.1), range(6))):
        for year in range(2019, 2025):
            ytd_total = 0.0
            for month in range(1, 13):
                monthly_value = round(
                    revision_factor
                    * (20 + month + rng.random())
                    * (2 if year > 2021 else 1),
                    2,
                )
                ytd_total += monthly_value
                measures = (
                    {CUR: monthly_value, CUM: ytd_total, GROWTH_INDICATOR_CODE: 5}
                    if (year + month) % 11
                    else {}
                )
                for code, value in measures.items():
                    row = make_observation(
                        fetch_id,
                        len(rows),
                        code,
                        f"{year}{month:02}",
                        value,
                        reg_code=f"{region}",
                    )
                    rows.append(row)
    data_dir = write_tables(
        tmp_path_factory.mktemp("sizes"),
        responses=[
            make_response(i, body([make_node(CUR, "202001", i)])) for i in range(8)
        ],
        region_codes=[
            (region, f"{region}", f"region {region}", None) for region in range(6)
        ],
    )
    pq.write_table(
        make_arrow_table("observations", rows),
        f"{data_dir}/observations.parquet",
        row_group_size=200,
    )
    return data_dir


@pytest.fixture(scope="module")
def quarter(tables):
    return Path(tables, "observations.parquet").stat().st_size // 4 + 1


def one_core_session(spark, task_input_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.leafNodeDefaultParallelism", 1)
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set(TASK_INPUT_BYTES_KEY, task_input_bytes)
    return session


@pytest.fixture(scope="module")
def outcomes(spark, tables, quarter, run_ahead):
    def run_baseline_and_split(name):
        sc = spark.sparkContext
        tracker = spark.sparkContext.statusTracker()
        sc.setJobGroup(f"whole {name}", name)
        baseline_table = QUERIES[name](
            one_core_session(spark, 4 * quarter), tables
        ).toArrow()
        sc.setJobGroup(f"divided {name}", name)
        split_df = QUERIES[name](one_core_session(spark, quarter), tables)
        split_table = split_df.toArrow()
        jobs = filter(
            None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(f"divided {name}"))
        )
        stages = filter(
            None,
            (
                tracker.getStageInfo(stage_id)
                for job in jobs
                for stage_id in job.stageIds
            ),
        )
        return (
            baseline_table,
            split_table,
            max(stage.numTasks for stage in stages),
            split_df.sparkSession,
        )

    return run_ahead(run_baseline_and_split)


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_large_input_is_split_across_more_tasks(outcomes, quarter, name):
    baseline_table, split_table, max_stage_tasks, session = outcomes[name].result()
    assert max_stage_tasks >= 4
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == str(quarter)
    assert session.conf.get("spark.sql.shuffle.partitions") == "8"
    assert baseline_table.num_rows
    assert_same_rows(split_table, baseline_table)


def test_input_splitting_preserves_caller_session_config(spark, tables, quarter):
    session = one_core_session(spark, quarter)
    original_conf = session.conf.getAll
    assert Dataset(session, tables).observations.rdd.getNumPartitions() == 4
    assert session.conf.getAll == original_conf
    assert Dataset(spark, tables).observations.sparkSession is spark


def test_response_file_ingestion_is_split_across_tasks(spark, tmp_path):
    rows = [make_response(i, body([make_node(CUR, "202001", i)])) for i in range(80)]
    tables = write_tables(tmp_path / "tables")
    responses_path = Path(tables, "responses.parquet")
    pq.write_table(
        make_arrow_table("responses", rows), responses_path, row_group_size=5
    )

    session = one_core_session(spark, responses_path.stat().st_size // 8)
    report_df = QUERIES["ingest_response_files"](
        session, tables, str(tmp_path / "root")
    )
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in (tmp_path / "root" / "loaded").rglob("*.parquet")
    ]
    assert sum(row_counts) == 80 and max(row_counts) <= 40
    assert_matches_sql(report_df, "ingest_response_files", tables)


def test_series_sort_partitions_scale_with_input_size(spark, tables, quarter):
    sessions = [
        one_core_session(spark, task_input_bytes)
        for task_input_bytes in (4 * quarter, 2 * quarter, quarter)
    ]
    assert [
        Dataset(session, tables).usable.rdd.getNumPartitions() for session in sessions
    ] == [1, 4, 8]


def test_region_sort_partitions_are_not_coalesced(spark, tables, quarter):
    assert (
        Dataset(
            one_core_session(spark, quarter), tables
        ).usable_by_region.rdd.getNumPartitions()
        == 8
    )


def test_gap_filling_partitions_are_not_coalesced(spark, tables, quarter):
    assert (
        QUERIES["spread_cumulative_gaps"](
            one_core_session(spark, quarter), tables
        ).rdd.getNumPartitions()
        == 8
    )


def test_forecasting_is_split_across_tasks(spark, tables, quarter):
    forecasts_df = QUERIES["forecast_monthly_series"](
        one_core_session(spark, quarter), tables
    )
    row_counts = [
        pq.read_metadata(uri.removeprefix("file://")).num_rows
        for uri in forecasts_df.inputFiles()
    ]
    assert sum(row_counts) == 72 and max(row_counts) <= 36


def test_reconciliation_partitions_are_not_coalesced(spark, tables, quarter):
    assert (
        QUERIES["monthly_series"](
            one_core_session(spark, quarter), tables
        ).rdd.getNumPartitions()
        == 8
    )


@pytest.fixture(scope="module")
def one_row_group(tables, tmp_path_factory):
    """Copy the tables with observations in one row group; return the directory and a quarter of that file's size."""
    data_dir = shutil.copytree(tables, tmp_path_factory.mktemp("undivided") / "tables")
    observations_path = data_dir / "observations.parquet"
    pq.write_table(pq.read_table(f"{tables}/observations.parquet"), observations_path)
    return str(data_dir), observations_path.stat().st_size // 4 + 1


def test_large_row_group_sort_is_split_across_tasks(spark, one_row_group):
    data_dir, task_input_bytes = one_row_group
    figures_df = Dataset(one_core_session(spark, task_input_bytes), data_dir).figures
    row_counts = [
        row["count"]
        for row in figures_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(row_counts) <= sum(row_counts) / 2


def test_large_row_group_does_not_change_results(spark, tables, one_row_group):
    data_dir, task_input_bytes = one_row_group
    for name in ("forecast_monthly_series", "spread_cumulative_gaps", "coerce_values"):
        actual_table = QUERIES[name](
            one_core_session(spark, task_input_bytes), data_dir
        ).toArrow()
        assert actual_table.num_rows
        assert_same_rows(actual_table, QUERIES[name](spark, tables).toArrow())


def test_small_row_groups_are_read_directly_from_source(spark, tables, quarter):
    observations_df = Dataset(one_core_session(spark, quarter), tables).observations
    assert observations_df.inputFiles() == [
        Path(tables, "observations.parquet").as_uri()
    ]
