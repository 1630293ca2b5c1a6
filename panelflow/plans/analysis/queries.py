"""Reshape, aggregate, rank and audit the monthly series."""

from pyspark.sql import DataFrame, SparkSession

from panelflow.conventions import DEFAULT_TIME_LABEL, DEFAULT_TIME_VALUE, SERIES_KEY
from panelflow.operators import hierarchy, pivots, series_audits, summaries
from panelflow.operators.periods import in_period
from panelflow.plans.dataset import Dataset
from panelflow.session import materialize


def month_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each energy type's month columns in both sort orders, exposing blank or conflicting headers."""
    return pivots.month_axis(
        Dataset(spark, data_dir).aligned(with_labels=True, partition_by=())
    )


def pivot_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot calendar months into columns per series and year, so width is independent of series count."""
    return pivots.pivot_calendar_months(Dataset(spark, data_dir).series())


def energy_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the four energy types into columns, compute shares and validate against the total."""
    return summaries.energy_mix(Dataset(spark, data_dir).usable_by_region)


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly and annual output and completeness for every series."""
    return summaries.period_totals(Dataset(spark, data_dir).corrected)


def national_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum monthly output across top-level regions without double-counting subregions or zones."""
    dataset = Dataset(spark, data_dir)
    return summaries.national_totals(dataset.usable, dataset.regions)


def year_on_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly and trailing 12-month output with the same period a year earlier."""
    return summaries.year_on_year_growth(Dataset(spark, data_dir).usable)


def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three producers within each region and at the top level, per energy type and year."""
    dataset = Dataset(spark, data_dir)
    return summaries.top_regions(dataset.usable, dataset.regions)


def rollup_region_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up leaf regions to all their ancestors, alongside each ancestor's own values."""
    dataset = Dataset(spark, data_dir)
    usable = materialize(dataset.usable.select(*SERIES_KEY, "sj_code", "gwh"))
    return hierarchy.rollup_leaves(usable, hierarchy.build_region_tree(dataset.regions))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly output quantiles per energy type and year, for setting validation thresholds."""
    return summaries.compute_value_quantiles(Dataset(spark, data_dir).usable)


def repair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reported, derived, estimated and negative values in the published series."""
    return series_audits.repair_summary(Dataset(spark, data_dir).series())


def jan_feb_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find years whose published January and February don't sum to the February year-to-date total."""
    return series_audits.find_jan_feb_mismatches(Dataset(spark, data_dir).series())


def year_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sum of each year's monthly values with its December year-to-date total."""
    return series_audits.year_total_audit(Dataset(spark, data_dir).aligned())


def cumulative_decreases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cumulative totals that decrease within a year, which would produce negative monthly values."""
    return series_audits.cumulative_decreases(Dataset(spark, data_dir).totals)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find month ranges that still have no usable value after reconciliation."""
    return series_audits.series_gaps(Dataset(spark, data_dir).corrected)


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage and staleness for every known region and energy type, to prioritize fetches."""
    dataset = Dataset(spark, data_dir)
    return series_audits.series_coverage(
        dataset.usable, dataset.observations, dataset.regions, dataset.catalog
    )


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the requests, by region, energy type and year range, needed to backfill all missing months."""
    dataset = Dataset(spark, data_dir)
    return series_audits.refetch_plan(dataset.usable, dataset.regions, dataset.catalog)


def outlier_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers relative to neighbouring months, such as values with a misplaced decimal point."""
    return series_audits.outlier_months(Dataset(spark, data_dir).usable)


def feb_weight_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the fixed February weight against alternatives on years with a reported January value."""
    return series_audits.feb_weight_backtest(Dataset(spark, data_dir).year_starts)
