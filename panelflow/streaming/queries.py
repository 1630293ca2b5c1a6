"""Queries that replay the tables in a data directory through a streaming job and return its output table.

Calling a query again with the same ``out_dir`` resumes the job from its stored state.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelflow.conventions import CELL_KEY
from panelflow.jobs.loading import OBSERVATIONS
from panelflow.plans.dataset import Dataset
from panelflow.streaming import observations, responses
from panelflow.streaming.runtime import replay


def stream_ingest_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten responses into the observation table as they arrive, and quarantine invalid ones."""
    return replay(spark, data_dir, ["responses"], responses.start_ingest, out_dir).read(
        OBSERVATIONS
    )


def stream_latest_observations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest value for each cell as fetches arrive."""
    store = replay(
        spark, data_dir, ["observations"], observations.start_latest_cells, out_dir
    )
    cells = store.read(observations.LATEST_CELLS)
    return cells.select(
        *CELL_KEY, "value", "precedence.fetched_at", "precedence.fetch_id"
    )


def stream_monthly_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the reconciled monthly series, with region names and zone splits, as values are revised."""
    dataset = Dataset(spark, data_dir)
    start_query = partial(
        observations.start_zone_series,
        catalog=dataset.catalog,
        regions=dataset.regions,
        ratios=dataset.split_ratios,
    )
    return replay(spark, data_dir, ["observations"], start_query, out_dir).read(
        observations.ZONE_SERIES
    )


def stream_revision_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain alerts for monthly values revised by more than 5% since they were first fetched."""
    start_query = partial(
        observations.start_revision_alerts, catalog=Dataset(spark, data_dir).catalog
    )
    return replay(spark, data_dir, ["observations"], start_query, out_dir).read(
        observations.ALERTS
    )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of accepted and failed responses per energy type."""
    store = replay(
        spark, data_dir, ["responses"], responses.start_daily_health, out_dir
    )
    return store.read(responses.DAILY_HEALTH)


def stream_failure_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize failed responses into bursts to distinguish source outages from isolated errors."""
    store = replay(
        spark, data_dir, ["responses"], responses.start_failure_bursts, out_dir
    )
    return store.read(responses.BURSTS)


def stream_run_progress(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match incoming responses to incoming runs and report when each run has all required responses."""
    start_query = partial(
        responses.start_run_progress, codes=Dataset(spark, data_dir).region_codes
    )
    return replay(
        spark, data_dir, ["report_runs", "responses"], start_query, out_dir
    ).read(responses.RUN_PROGRESS)
