"""Queries that reconcile the archive into monthly series and split regions into zones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.conventions import (
    DEFAULT_TIME_LABEL,
    DEFAULT_TIME_VALUE,
    FEB_WEIGHT,
    GWH_PER_UNIT,
    JAN_WEIGHT,
    SERIES_KEY,
    SPLIT_REGION_CODE,
)
from panelflow.functions.numbers import is_missing
from panelflow.operators import panel, periods, reconcile, splits
from panelflow.operators.cells import has_valid_cell_key, extract_response_candidates
from panelflow.operators.indicators import select_measures
from panelflow.plans.dataset import Dataset
from panelflow.session import materialize, new_scratch_path
from panelflow.sinks.versions import replace_table

_MONTH_KEYS = (*SERIES_KEY, "sj_code")


def _get_latest_months(data: Dataset, count: int) -> list[str]:
    return periods.get_latest_months(
        data.observations.filter(has_valid_cell_key()), count
    )


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive one value per series and month from reported and cumulative values, repairing January and February."""
    series = Dataset(spark, data_dir).series(with_labels=True)
    return series.select(*_MONTH_KEYS, "sj_name", "value", "zb_code", "zb_name")


def corrected_series(spark: SparkSession, data_dir: str, **repair) -> DataFrame:
    """Return the series for analysis in GWh, with differencing reset each year and each value's derivation method.

    Pass ``unit_factor=1`` and ``reset_yearly=False`` to reproduce the values of ``monthly_series``.
    """
    series = reconcile.reconcile_for_analysis(
        Dataset(spark, data_dir).aligned(), **repair
    )
    return series.select(*_MONTH_KEYS, "gwh", "method", "usable")


def align_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's reported value, year-to-date total and February cumulative total, before any repair."""
    aligned = reconcile.attach_feb_cumulative(Dataset(spark, data_dir).aligned())
    return aligned.select(*_MONTH_KEYS, "has_cur", "has_cum", "cur", "cum", "feb_cum")


def flag_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each month's current and cumulative measures as missing if they are absent, null or zero."""
    flags = [
        is_missing(F.col(measure)).alias(f"{measure}_missing")
        for measure in ("cur", "cum")
    ]
    return (
        Dataset(spark, data_dir)
        .aligned(partition_by=())
        .select(*_MONTH_KEYS, "cur", "cum", *flags)
    )


def fill_jan_cumulative(
    spark: SparkSession,
    data_dir: str,
    jan_weight: float = JAN_WEIGHT,
    feb_weight: float = FEB_WEIGHT,
) -> DataFrame:
    """Impute missing January cumulative totals, with and without treating zero as missing."""
    return Dataset(spark, data_dir).totals.select(
        *_MONTH_KEYS,
        "cum",
        reconcile.filled_cumulative(jan_weight, feb_weight).alias("filled"),
        reconcile.filled_cumulative(
            jan_weight, feb_weight, zero_is_missing=False
        ).alias("filled_keep_zero"),
    )


def decumulate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive monthly values by differencing the cumulative totals, with and without a yearly reset."""
    totals = Dataset(spark, data_dir).totals.withColumn(
        "total", reconcile.filled_cumulative()
    )
    with_yearly_diff = reconcile.decumulate(
        totals, reset_yearly=True
    ).withColumnRenamed("diff", "diff_yearly")
    return reconcile.decumulate(with_yearly_diff).select(
        *_MONTH_KEYS, "total", "prev_month", "diff", "diff_yearly"
    )


def prefer_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported values, falling back to differenced totals, before the January and February repair."""
    return reconcile.derive_values(Dataset(spark, data_dir).aligned()).select(
        *_MONTH_KEYS, "value"
    )


def repair_jan_feb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired January and February rows, with their values before and after the repair."""
    derived = reconcile.derive_values(Dataset(spark, data_dir).aligned())
    repaired = reconcile.repair_jan_feb(
        derived.withColumn("unrepaired", F.col("value"))
    )
    return repaired.filter(F.col("method") == "repaired").select(
        *_MONTH_KEYS, "feb_cum", "unrepaired", "value"
    )


def convert_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the published series to GWh to match its label, with no other correction."""
    series = reconcile.reconcile(
        Dataset(spark, data_dir).aligned(), unit_factor=GWH_PER_UNIT
    )
    return series.select(*_MONTH_KEYS, F.col("value").alias("gwh"))


def union_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the series from the archive with those from the stored responses, tagged by ``origin``."""
    data = Dataset(spark, data_dir)
    measures_by_origin = {
        "observations": data.figures,
        "responses": select_measures(
            extract_response_candidates(data.responses), data.catalog
        ),
    }
    aligned_dfs = [
        reconcile.align_measures(measures).withColumn("origin", F.lit(origin))
        for origin, measures in measures_by_origin.items()
    ]
    series = reconcile.reconcile(
        DataFrame.unionByName(*aligned_dfs), ("origin", *SERIES_KEY)
    )
    return series.select("origin", *_MONTH_KEYS, "value")


def last_n_months(spark: SparkSession, data_dir: str, count: int = 13) -> DataFrame:
    """Reconcile the series from only the latest ``count`` months; ``recency`` 1 is the most recent."""
    data = Dataset(spark, data_dir)
    months = _get_latest_months(data, count)
    recency = F.array_position(
        F.lit(months).cast("array<string>"), F.col("sj_code")
    ).cast("int")
    return data.series(F.col("sj_code").isin(months)).select(
        *_MONTH_KEYS, recency.alias("recency"), "value"
    )


def range_edge_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that depend on the requested period, for the default period and the last 13 months."""
    data = Dataset(spark, data_dir)
    period_filters = {
        DEFAULT_TIME_LABEL: periods.in_period(DEFAULT_TIME_VALUE),
        "LAST13": F.col("sj_code").isin(_get_latest_months(data, 13)),
    }
    return periods.find_edge_effects(data.aligned(), period_filters)


def spread_cumulative_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing months from the increase in the cumulative total across each gap."""
    return reconcile.spread_cumulative_gaps(Dataset(spark, data_dir).aligned())


def clean_monthly_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a gap-filled ``panel`` table for modelling, and write implausible values to ``quarantine``."""
    root = out_dir or new_scratch_path(spark, "panel")
    screened = materialize(panel.screen_months(Dataset(spark, data_dir).aligned()))
    replace_table(panel.get_rejected_values(screened), f"{root}/quarantine")
    return replace_table(panel.fill_panel(screened), f"{root}/panel")


def apply_year_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split region's series with each year's ``ratio`` and the resulting ``east`` share."""
    data = Dataset(spark, data_dir)
    series = data.series().filter(F.col("reg_code") == SPLIT_REGION_CODE)
    return splits.apply_year_ratio(series, data.split_ratios).select(
        *_MONTH_KEYS, "value", "ratio", "east"
    )


def split_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all listed series with region names, adding east and west zones for the split region."""
    return (
        Dataset(spark, data_dir)
        .zones()
        .select(*_MONTH_KEYS, "zone", "reg_name", "value")
    )


def _load_aligned_with_ratios(data: Dataset) -> tuple[DataFrame, DataFrame]:
    ratios = materialize(data.uploaded_ratios)
    return (
        splits.filter_regions_with_ratios(data.aligned(partition_by=()), ratios),
        ratios,
    )


def split_listed_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every region with a ratio file into east and west, with nulls where the file has no ratio."""
    aligned, ratios = _load_aligned_with_ratios(Dataset(spark, data_dir))
    return splits.split_listed_regions(reconcile.reconcile(aligned), ratios)


def split_with_carried_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every region with a ratio file into east and west, forward-filling ratios into later years."""
    aligned, ratios = _load_aligned_with_ratios(Dataset(spark, data_dir))
    return splits.split_with_carried_ratios(
        reconcile.reconcile_for_analysis(aligned).filter("usable"), ratios
    )
