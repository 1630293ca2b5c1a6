"""Log-scale decomposition of a time series into trend, seasonality and level."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelflow.conventions import SERIES_KEY


def series_window(*extra_keys: str) -> WindowSpec:
    """Return a window partitioned by series and ``extra_keys``. Needs no extra shuffle after reconciliation."""
    return Window.partitionBy(*SERIES_KEY, *extra_keys)


def growth_trend(reported: DataFrame, min_months: int = 36) -> DataFrame:
    """Fit each series' ``yearly_factor`` by least squares, with calendar-month fixed effects.

    Centring within each calendar month removes the fixed effects, so the fit needs only sums of
    squares and cross-products.
    """
    time = F.col("year").cast("double")
    log_gwh = F.log("gwh")
    count = F.count("*")
    moments = reported.groupBy(*SERIES_KEY, "month").agg(
        count.alias("months"),
        (F.var_pop(time) * count).alias("time_time"),
        (F.covar_pop(time, log_gwh) * count).alias("time_level"),
        (F.var_pop(log_gwh) * count).alias("level_level"),
    )
    slope = F.try_divide(F.sum("time_level"), F.sum("time_time"))
    residual_sum_squares = F.greatest(
        F.sum("level_level") - slope * F.sum("time_level"), F.lit(0.0)
    )
    fits = moments.groupBy(*SERIES_KEY).agg(
        F.sum("months").cast("int").alias("months"),
        F.exp(slope).alias("yearly_factor"),
        F.exp(F.sqrt(residual_sum_squares / F.sum("months"))).alias("scatter_factor"),
    )
    return fits.filter(F.col("months") >= min_months)


def detrend(months: DataFrame, min_months_in_year: int = 6) -> DataFrame:
    """Add ``trend`` and ``swing`` from ``log_gwh``, which is null for rows to exclude from the fit.

    The slope is the median growth between matching calendar months, so it is robust to seasonality,
    outliers and occasional level shifts. ``swing`` is the detrended value's deviation from its yearly
    median; it is null in years with too few months to estimate a level.
    """
    log_gwh = F.col("log_gwh")
    month_no = F.col("month_no")
    preceding_window = (
        series_window("month")
        .orderBy("month_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    log_change = log_gwh - F.last(log_gwh, True).over(preceding_window)
    elapsed_months = month_no - F.last(
        F.when(log_gwh.isNotNull(), month_no), True
    ).over(preceding_window)
    slope = F.zeroifnull(F.median("growth").over(series_window()))

    detrended = log_gwh - F.col("trend")
    year_window = series_window("year")
    has_enough_months = F.count(log_gwh).over(year_window) >= min_months_in_year
    return (
        months.withColumn("growth", log_change / elapsed_months)
        .withColumn("trend", slope * month_no)
        .withColumn(
            "swing",
            F.when(
                has_enough_months, detrended - F.median(detrended).over(year_window)
            ),
        )
    )


def decompose(months: DataFrame) -> DataFrame:
    """Add ``trend``, ``season`` and ``level``, which sum to ``log_gwh``.

    Rows with a null ``log_gwh`` don't affect the fit but still get ``trend`` and ``season``, so they
    can be estimated using the level of nearby rows.
    """
    # A window per calendar month would require an extra sort.
    deviations = [
        F.when(F.col("month") == month, F.col("swing")) for month in range(1, 13)
    ]
    monthly_medians = F.array(
        *[F.median(deviation).over(series_window()) for deviation in deviations]
    )
    season = F.zeroifnull(F.get(monthly_medians, F.col("month") - 1))
    return (
        detrend(months)
        .withColumn("season", season)
        .withColumn("level", F.col("log_gwh") - F.col("trend") - F.col("season"))
    )
