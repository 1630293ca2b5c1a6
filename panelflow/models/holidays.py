"""Seasonal adjustment that accounts for the lunar New Year moving between January and February."""

from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelflow.conventions import SERIES_KEY
from panelflow.functions.numbers import clamp, is_missing, sorted_median
from panelflow.models.trend import detrend, series_window
from panelflow.session import materialize

# The first day of each Chinese lunar year.
NEW_YEAR_DAYS = """
    2000-02-05 2001-01-24 2002-02-12 2003-02-01 2004-01-22 2005-02-09 2006-01-29 2007-02-18
    2008-02-07 2009-01-26 2010-02-14 2011-02-03 2012-01-23 2013-02-10 2014-01-31 2015-02-19
    2016-02-08 2017-01-28 2018-02-16 2019-02-05 2020-01-25 2021-02-12 2022-02-01 2023-01-22
    2024-02-10 2025-01-29 2026-02-17 2027-02-06 2028-01-26 2029-02-13 2030-02-03 2031-01-23
    2032-02-11 2033-01-31 2034-02-19 2035-02-08
""".split()

# Industry slows down from a week before New Year's Day until the Lantern Festival.
_HOLIDAY_DAYS = range(-7, 15)


def build_lunar_new_year_calendar(spark: SparkSession) -> DataFrame:
    """Build a calendar with one ``holiday_date`` per day of the holiday periods around ``NEW_YEAR_DAYS``."""
    days = [
        date.fromisoformat(iso_date) + timedelta(offset)
        for iso_date in NEW_YEAR_DAYS
        for offset in _HOLIDAY_DAYS
    ]
    return spark.createDataFrame(pa.table({"holiday_date": days}))


def compute_holiday_exposures(calendar: DataFrame) -> DataFrame:
    """Compute each month's holiday share minus its mean share, for January to March of each listed year.

    Duplicate and null dates are ignored. There are three rows per year, so windows and broadcasts stay small.
    """
    day = F.col("holiday_date")
    day_counts = [F.count_if(F.month(day) == month) for month in (1, 2, 3)]
    distinct_dates = calendar.select(day).filter(F.month(day) <= 3).distinct()
    years = distinct_dates.groupBy(F.year(day).alias("year")).agg(
        F.array(*day_counts).alias("days_off")
    )
    months = years.select("year", F.posexplode("days_off").alias("place", "days"))
    mean_days = F.avg("days").over(Window.partitionBy("place"))
    duration = 3 * F.avg("days").over(Window.partitionBy())
    exposure = (F.col("days") - mean_days) / duration
    return months.select(
        "year", (F.col("place") + 1).alias("month"), exposure.alias("exposure")
    )


def _compute_seasonal_deviations(months: DataFrame) -> DataFrame:
    """Return observed January to March rows, with ``swing`` centred on its calendar-month median and clamped."""
    observed = months.filter(
        (F.col("month") <= 3) & ~F.col("is_shared") & F.col("swing").isNotNull()
    )
    deviation = clamp(
        F.col("swing") - F.median("swing").over(series_window("month")), -0.3, 0.3
    )
    return observed.repartition(*SERIES_KEY).withColumn("swing", deviation)


def _estimate_holiday_effects(months: DataFrame, prior_weight: float) -> DataFrame:
    """Estimate each series' ``effect``: the change in log output for a month containing the entire holiday.

    A series has only a few observed Januaries, so its slope is shrunk towards that of its energy type.
    """
    regression_stats = (
        _compute_seasonal_deviations(months)
        .groupBy(*SERIES_KEY, "month")
        .agg(
            F.regr_sxy("swing", "exposure").alias("signal"),
            F.regr_sxx("swing", "exposure").alias("weight"),
        )
        .groupBy(*SERIES_KEY)
        .agg(F.sum("signal").alias("signal"), F.sum("weight").alias("weight"))
    )
    energy_priors = regression_stats.groupBy("energy_type").agg(
        (F.sum("signal") / (F.sum("weight") + prior_weight)).alias("common")
    )
    effect = (F.col("signal") + prior_weight * F.col("common")) / (
        F.col("weight") + prior_weight
    )
    return (
        months.select(*SERIES_KEY)
        .distinct()
        .join(regression_stats, list(SERIES_KEY), "left")
        .join(F.broadcast(energy_priors), "energy_type", "left")
        .fillna(0.0)
        .select(*SERIES_KEY, effect.alias("effect"))
    )


def _infer_exposures(with_effects: DataFrame, min_evidence: float = 0.1) -> DataFrame:
    """Infer exposures missing from the calendar by regressing all series' residuals on their holiday effects.

    The exposure stays unknown if too few series respond to the holiday.
    """
    effect = F.col("effect")
    deviation = F.col("swing")
    exposure = F.col("exposure")
    baseline = F.avg(deviation - effect * exposure).over(series_window("month"))
    unlisted = (
        _compute_seasonal_deviations(with_effects)
        .withColumn("surprise", deviation - baseline)
        .filter(exposure.isNull())
    )
    fits = (
        unlisted.dropna(subset="surprise")
        .groupBy("year", "month")
        .agg(
            F.sum(effect * F.col("surprise")).alias("signal"),
            F.sum(effect * effect).alias("evidence"),
        )
    )
    # The holiday only shifts between months, so their mean reflects the year's level and is subtracted.
    fitted = F.col("signal") / F.col("evidence")
    inferred = (fitted - F.avg(fitted).over(Window.partitionBy("year"))).alias(
        "inferred"
    )
    return fits.filter(F.col("evidence") >= min_evidence).select(
        "year", "month", inferred
    )


def _is_jan_feb_split() -> Column:
    """Return whether a month's value comes from a weighted split of a combined January and February total."""
    month, method = F.col("month"), F.col("method")
    is_imputed_january = (
        (month == 1) & (method == "cumulative") & is_missing(F.col("cum"))
    )
    uses_imputed_total = F.bool_or(is_imputed_january).over(series_window("year")) & (
        method != "reported"
    )
    return (month <= 2) & ((method == "repaired") | uses_imputed_total)


def _compute_pooled_seasonality(months: DataFrame) -> DataFrame:
    """Compute ``common_swing`` per catalog energy type and calendar month, pooled over all regions."""
    mean_deviation = F.avg(clamp(F.col("swing"), -1.0, 1.0)).alias("common_swing")
    return (
        months.filter(~F.col("is_shared"))
        .groupBy("energy_type", "month")
        .agg(mean_deviation)
    )


def _with_seasonal_factor(months: DataFrame) -> DataFrame:
    """Add ``season``, the calendar month's seasonal factor excluding the holiday, normalized to a mean of 1.

    ``common_swing`` counts as one extra year, so an outlier in a short series isn't mistaken for seasonality.
    """
    by_month = series_window("month")
    by_series = series_window()
    observed_values, split_values = (
        F.collect_list(F.when(condition, F.col("swing") - F.col("holiday"))).over(
            by_month
        )
        for condition in (~F.col("is_shared"), F.col("is_shared"))
    )
    series_values = F.when(F.size(observed_values) > 0, observed_values).otherwise(
        split_values
    )
    deviations = F.sort_array(
        F.array_append(series_values, F.zeroifnull("common_swing"))
    )
    # Weight calendar months equally in the mean, regardless of how many years each appears in.
    weighted = months.withColumns(
        {"swings": deviations, "part": 1 / F.count("*").over(by_month)}
    )
    unscaled = weighted.withColumn("season", F.exp(sorted_median(F.col("swings"))))
    mean = F.sum(F.col("season") * F.col("part")).over(by_series) / F.sum("part").over(
        by_series
    )
    return unscaled.withColumn("season", F.col("season") / mean)


def seasonally_adjust(
    usable: DataFrame, calendar: DataFrame, prior_weight: float = 2.0
) -> DataFrame:
    """Compute each month's ``adjusted_gwh``: ``gwh`` divided by ``seasonal_factor`` and ``holiday_factor``.

    Where January and February were split from one total by fixed weights, only their sum is observed.
    They carry no information about the holiday, and are adjusted jointly to the same level.

    ``calendar`` has a ``holiday_date`` for each day off. ``holiday_dates`` indicates whether a month's
    exposure was ``listed``, ``inferred`` from all series, or is ``unknown``, which gives a factor of 1.
    """
    gwh, is_split = F.col("gwh"), F.col("is_shared")
    detrended = detrend(usable.withColumn("log_gwh", F.log(gwh))).withColumn(
        "is_shared", _is_jan_feb_split()
    )
    with_exposures = detrended.join(
        F.broadcast(compute_holiday_exposures(calendar)), ["year", "month"], "left"
    )
    exposure = (
        F.when(F.col("month") > 3, 0.0).otherwise(F.col("exposure")).alias("exposure")
    )
    months = materialize(
        with_exposures.select(
            *SERIES_KEY,
            "sj_code",
            "year",
            "month",
            gwh,
            "method",
            "swing",
            is_split,
            exposure
        )
    )
    effects = materialize(_estimate_holiday_effects(months, prior_weight))
    inferred = _infer_exposures(months.join(effects, list(SERIES_KEY)))
    pooled = months.join(
        F.broadcast(_compute_pooled_seasonality(months)),
        ["energy_type", "month"],
        "left",
    )
    pooled = pooled.join(F.broadcast(inferred), ["year", "month"], "left")
    holiday = F.when(~is_split, F.col("effect") * F.coalesce("exposure", "inferred"))
    with_effects = pooled.join(effects.hint("merge"), list(SERIES_KEY))
    seasonal = _with_seasonal_factor(
        with_effects.withColumn("holiday", F.zeroifnull(holiday))
    )

    def sum_jan_feb(value: Column) -> Column:
        return F.sum(F.when(is_split, value)).over(series_window("year"))

    season = F.when(
        is_split, gwh / sum_jan_feb(gwh) * sum_jan_feb(F.col("season"))
    ).otherwise(F.col("season"))
    factors = seasonal.withColumns(
        {"seasonal_factor": season, "holiday_factor": F.exp("holiday")}
    )
    adjusted = gwh / F.col("seasonal_factor") / F.col("holiday_factor")
    exposure_source = F.when(F.col("exposure").isNotNull(), "listed").when(
        F.col("inferred").isNotNull(), "inferred"
    )
    extra_cols = [
        adjusted.alias("adjusted_gwh"),
        exposure_source.otherwise("unknown").alias("holiday_dates"),
    ]
    return factors.select(
        *SERIES_KEY,
        "sj_code",
        gwh,
        "method",
        "seasonal_factor",
        "holiday_factor",
        *extra_cols
    )
