"""Cast archive values, deduplicate to the latest observations, and track their revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.conventions import CELL_KEY, SERIES_KEY
from panelflow.functions.months import utc_month_start
from panelflow.jobs import cell_table, series_table
from panelflow.operators import archive_audits, cells, revisions
from panelflow.operators.indicators import tag_measures
from panelflow.plans.dataset import Dataset
from panelflow.session import new_scratch_path
from panelflow.sinks.table_store import TableStore
from panelflow.sinks.versions import replace_table


def _load_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.extract_archive_candidates(Dataset(spark, data_dir).observations)


def coerce_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive row's measure and numeric value, distinguishing missing, unparseable and zero."""
    dataset = Dataset(spark, data_dir)
    typed = tag_measures(cells.coerce_values(dataset.observations), dataset.catalog)
    return typed.select("fetch_id", "node_pos", "measure", "value", "state").distinct()


def select_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest monthly values and year-to-date totals, excluding all other indicators."""
    latest = cells.get_latest_cells(Dataset(spark, data_dir).figures, "measure")
    return latest.select(*SERIES_KEY, "sj_code", "measure", "value")


def latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value for each cell and the fetch it came from."""
    latest = cells.get_latest_cells(_load_candidates(spark, data_dir), "sj_name")
    return latest.select(
        *CELL_KEY, "sj_name", "value", "precedence.fetched_at", "precedence.fetch_id"
    )


def duplicate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells duplicated within a single fetch, along with the value that deduplication keeps."""
    return cells.duplicate_cells(_load_candidates(spark, data_dir)).select(
        "fetch_id",
        "fetched_at",
        *CELL_KEY,
        "nodes",
        "distinct_values",
        "kept_value",
        "min_value",
        "max_value",
    )


def upsert_observations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the responses into the cell table, initializing it from the archive on the first run."""
    dataset = Dataset(spark, data_dir)
    store = TableStore(dataset.session, out_dir or new_scratch_path(spark, "cells"))
    if not store.commit_count():
        cell_table.init_cell_table(store, dataset.observations)
    cell_table.merge_responses(store, dataset.responses)
    return cell_table.read_cell_table(store)


def refresh_monthly_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply all new fetches, including late-arriving ones, to the series table and return the changes.

    A new table is first initialized with the fetches from before the latest fetch month.
    """
    dataset = Dataset(spark, data_dir)
    store = TableStore(dataset.session, out_dir or new_scratch_path(spark, "series"))
    if not store.commit_count():
        cutoff = dataset.observations.agg(
            F.unix_seconds(utc_month_start(F.max("fetched_at")))
        ).first()[0]
        initial_batch = dataset.observations.filter(
            F.col("fetched_at") < F.timestamp_seconds(F.lit(cutoff or 0))
        )
        series_table.apply_fetches(store, initial_batch, dataset.catalog)
    return series_table.apply_fetches(store, dataset.observations, dataset.catalog)


def revision_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every published version of each cell, with its validity interval, to the ``history`` table."""
    history = revisions.revision_history(_load_candidates(spark, data_dir))
    return replace_table(
        history, f"{out_dir or new_scratch_path(spark, 'revisions')}/history"
    )


def series_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time snapshots of the monthly series as of the end of each fetch year."""
    dataset = Dataset(spark, data_dir)
    vintages = revisions.series_as_of(dataset.figures, dataset.observations)
    return vintages.select("vintage", *SERIES_KEY, "sj_code", "value")


def revision_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and magnitude of revisions to initially fetched monthly values."""
    monthly_values = Dataset(spark, data_dir).figures.filter(F.col("measure") == "cur")
    return revisions.revision_sizes(revisions.compute_revision_factors(monthly_values))


def published_growth_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values whose growth differs from the API's published rate by more than one percentage point."""
    latest = cells.get_latest_cells(_load_candidates(spark, data_dir))
    return archive_audits.find_growth_mismatches(
        latest, Dataset(spark, data_dir).catalog
    )


def approx_distinct_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and approximate distinct cell and region counts for each fetch month."""
    return archive_audits.estimate_distinct_cells(Dataset(spark, data_dir).observations)


def approx_busiest_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot series whose frequent refetches dominate the archive."""
    return archive_audits.find_hot_series(Dataset(spark, data_dir).observations)
