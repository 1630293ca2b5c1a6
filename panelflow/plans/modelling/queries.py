"""Queries that fit, forecast, impute, cluster and seasonally adjust the corrected series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.conventions import SERIES_KEY
from panelflow.models import (
    balancing,
    breaks,
    clusters,
    coherence,
    feb_weights,
    forecasting,
    holidays,
    neighbours,
    seasons,
    trend,
)
from panelflow.operators.hierarchy import build_region_tree
from panelflow.operators.reconcile import (
    attach_feb_cumulative,
    month_window,
    reconcile_for_analysis,
)
from panelflow.plans.dataset import Dataset
from panelflow.session import materialize, new_scratch_path
from panelflow.sinks.versions import replace_table


def _load_complete_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.collect_complete_years(Dataset(spark, data_dir).usable)


def _load_reported_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).usable.filter(F.col("method") == "reported")


def _select_feb_weight_rows(aligned: DataFrame) -> DataFrame:
    """Select the training rows for February weights, plus each series' first row so no series is dropped."""
    is_needed = (F.col("month") == 1) | (F.row_number().over(month_window()) == 1)
    months = (
        attach_feb_cumulative(aligned).withColumn("needed", is_needed).filter("needed")
    )
    return materialize(months.select(*SERIES_KEY, "year", "month", "cur", "feb_cum"))


def _store_and_evaluate(
    df: DataFrame, prediction_col: str, root: str, table_name: str
) -> DataFrame:
    stored = replace_table(df, f"{root}/{table_name}")
    errors = forecasting.compute_median_errors(
        stored, "actual_gwh", error=prediction_col, naive_error="naive_gwh"
    )
    replace_table(errors, f"{root}/errors")
    return stored


def seasonal_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' typical distribution of annual output across the twelve months."""
    return seasons.seasonal_profiles(_load_complete_years(spark, data_dir))


def robust_seasonal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected values from an outlier-robust fit of annual level and monthly seasonality."""
    return seasons.robust_seasonal_fit(_load_complete_years(spark, data_dir))


def wind_solar_complementarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether wind and solar output offset each other seasonally in each region."""
    return seasons.wind_solar_complementarity(Dataset(spark, data_dir).usable_by_region)


def balance_energy_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust monthly output by energy source to match both the monthly and the annual totals."""
    return balancing.balance_energy_months(Dataset(spark, data_dir).usable_by_region)


def similar_seasonal_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five regions with the nearest seasonal profile to each series, as imputation donors."""
    return neighbours.find_nearest_profiles(
        seasons.build_profile_vectors(_load_complete_years(spark, data_dir))
    )


def cluster_seasonal_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign seasonal profiles to four clusters per energy type, and write centroids and sizes to ``clusters``."""
    assignments, centroids = clusters.cluster_profiles(
        seasons.build_profile_vectors(_load_complete_years(spark, data_dir))
    )
    replace_table(
        centroids, f"{out_dir or new_scratch_path(spark, 'seasonal-types')}/clusters"
    )
    return assignments


def fit_growth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' long-run annual growth, controlling for seasonality."""
    return trend.growth_trend(_load_reported_months(spark, data_dir))


def learn_feb_weight(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_training_year: int = 2021,
) -> DataFrame:
    """Fit a February weight per series, writing ``weights`` and the holdout ``errors`` for later years."""
    root = out_dir or new_scratch_path(spark, "feb-weights")
    months = _select_feb_weight_rows(Dataset(spark, data_dir).aligned())
    weights = replace_table(
        feb_weights.learn_feb_weights(months, last_training_year), f"{root}/weights"
    )
    replace_table(
        feb_weights.compute_holdout_errors(months, weights, last_training_year),
        f"{root}/errors",
    )
    return weights


def learned_weight_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrected series, allocating January and February by each series' learned weight."""
    aligned = materialize(Dataset(spark, data_dir).aligned(partition_by=()))
    weighted = feb_weights.with_feb_weights(
        aligned, feb_weights.learn_feb_weights(_select_feb_weight_rows(aligned))
    )
    series = reconcile_for_analysis(weighted, feb_weight=F.col("feb_weight"))
    return series.select(
        *SERIES_KEY, "sj_code", "gwh", "method", "usable", "feb_weight"
    )


def forecast_monthly_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, year: int = 2024
) -> DataFrame:
    """Forecast ``year``, by default the one after the default report period, and write ``forecasts`` and ``errors``."""
    root = out_dir or new_scratch_path(spark, "forecast")
    forecasts = forecasting.forecast_year(Dataset(spark, data_dir).usable, year)
    return _store_and_evaluate(forecasts, "forecast_gwh", root, "forecasts")


def impute_missing_months(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute unreported months, writing the results to ``estimates`` and holdout errors to ``errors``.

    About one month in ten is held out from the model, a different calendar month each year.
    """
    root = out_dir or new_scratch_path(spark, "imputation")
    is_holdout = (F.col("year") + F.col("month")) % 10 == 0
    estimates = forecasting.impute_months(
        _load_reported_months(spark, data_dir), is_holdout
    )
    return _store_and_evaluate(estimates, "estimate_gwh", root, "estimates")


def detect_level_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect persistent level shifts not explained by seasonality, trend or single-month outliers."""
    return breaks.detect_level_shifts(Dataset(spark, data_dir).usable)


def holiday_seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each series for seasonality and the moving Lunar New Year holiday."""
    return holidays.seasonally_adjust(
        Dataset(spark, data_dir).usable, holidays.build_lunar_new_year_calendar(spark)
    )


def listed_holiday_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust for the manually listed holiday in the regions that observe it, inferring unlisted years."""
    data = Dataset(spark, data_dir, archive="holiday_observations")
    return holidays.seasonally_adjust(data.usable, data.table("holiday_calendar"))


def coherent_tree_forecast(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Reconcile forecasts so that subregions sum to their parents and energy sources don't exceed the total.

    ``base_gwh`` is the independent forecast of each series, and ``pooled_gwh`` uses pooled seasonality.
    """
    data = Dataset(spark, data_dir)
    month_keys = [*SERIES_KEY, "sj_code"]
    forecasts = materialize(
        forecasting.forecast_year(data.usable_by_region, year, min_months=24)
    )
    coherent = coherence.reconcile_forecasts(
        forecasting.pool_seasonality(forecasts), build_region_tree(data.regions)
    )
    base = forecasts.select(
        *month_keys,
        F.lit("whole").alias("part"),
        F.col("forecast_gwh").alias("base_gwh"),
    )
    joined = coherent.withColumnRenamed("base_gwh", "pooled_gwh").join(
        base, [*month_keys, "part"], "left"
    )
    return joined.select(*coherent.columns, "pooled_gwh")
