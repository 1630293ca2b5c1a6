"""Seasonal output profiles, estimated from years with twelve usable months."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.conventions import SERIES_KEY
from panelflow.functions.months import month_code
from panelflow.functions.numbers import sorted_median
from panelflow.operators.summaries import value_for_energy


def collect_complete_years(usable: DataFrame, min_years: int = 3) -> DataFrame:
    """Return one row per series with enough complete ``years``, each with a ``total`` and twelve ``months``."""
    months = [
        F.max(F.when(F.col("month") == month, F.col("gwh"))) for month in range(1, 13)
    ]
    return (
        usable.groupBy(*SERIES_KEY, "year")
        .agg(
            F.count("*").alias("count"),
            F.sum("gwh").alias("total"),
            F.array(*months).alias("months"),
        )
        .where(F.col("count") == 12)
        .groupBy(*SERIES_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("year", "total", "months"))).alias(
                "years"
            )
        )
        .where(F.size("years") >= min_years)
    )


def _sorted_shares() -> Column:
    """Return each calendar month's shares of annual output across complete years, in ascending order."""

    def compute_month_shares(index: Column) -> Column:
        return F.sort_array(
            F.transform("years", lambda year: year["months"][index] / year["total"])
        )

    return F.transform(F.sequence(F.lit(0), F.lit(11)), compute_month_shares)


def seasonal_profiles(years: DataFrame) -> DataFrame:
    """Compute each calendar month's median, minimum and maximum share from ``collect_complete_years`` output."""
    shares = F.col("shares")
    return years.select(
        *SERIES_KEY, F.posexplode(_sorted_shares()).alias("index", "shares")
    ).select(
        *SERIES_KEY,
        (F.col("index") + 1).alias("month"),
        F.size(shares).alias("years"),
        sorted_median(shares).alias("typical_share"),
        F.array_min(shares).alias("min_share"),
        F.array_max(shares).alias("max_share"),
    )


def build_profile_vectors(years: DataFrame) -> DataFrame:
    """Build each series' ``profile``, an array of its twelve median monthly shares."""
    return years.select(
        *SERIES_KEY, F.transform(_sorted_shares(), sorted_median).alias("profile")
    )


def _median_polish(tables: np.ndarray, iterations: int) -> np.ndarray:
    """Return the median polish residuals for a batch of year-by-month tables."""
    for _ in range(iterations):
        tables = tables - np.median(tables, axis=2, keepdims=True)
        tables = tables - np.median(tables, axis=1, keepdims=True)
    return tables


def robust_seasonal_fit(years: DataFrame, iterations: int = 10) -> DataFrame:
    """Fit ``expected_gwh`` for each month from ``collect_complete_years``; ``surprise`` is actual / expected.

    Tukey's median polish decomposes log output into year and month effects and is robust to
    outliers. It runs in NumPy because each iteration would require two sorts in Spark.
    """

    @F.pandas_udf("ARRAY<DOUBLE>")
    def compute_factors(series: pd.Series) -> pd.Series:
        results = []
        for _, group in series.groupby(series.map(len)):
            tables = np.log(np.stack(group.to_list())).reshape(len(group), -1, 12)
            factors = np.exp(_median_polish(tables, iterations)).reshape(len(group), -1)
            results.append(pd.Series(list(factors), index=group.index))
        return pd.concat(results).sort_index()

    values = F.flatten("years.months")
    fitted = years.select(
        *SERIES_KEY,
        "years.year",
        values.alias("values"),
        compute_factors(values).alias("factors"),
    )
    index = F.col("index")
    gwh = F.col("values")[index]
    return fitted.select(
        "*", F.posexplode_outer("factors").alias("index", "surprise")
    ).select(
        *SERIES_KEY,
        month_code(F.col("year")[(index / 12).cast("int")] * 12 + index % 12).alias(
            "sj_code"
        ),
        gwh.alias("gwh"),
        (gwh / F.col("surprise")).alias("expected_gwh"),
        "surprise",
    )


def wind_solar_complementarity(usable: DataFrame) -> DataFrame:
    """Measure how well each region's wind and solar output offset each other over the seasons."""
    year_window = Window.partitionBy("reg_code", "year")
    outputs = {
        "wind": F.col("wind"),
        "solar": F.col("solar"),
        "joint": F.col("wind") + F.col("solar"),
    }
    shares = (
        usable.where(F.col("energy_type").isin("wind", "solar"))
        .groupBy("reg_code", "year", "month")
        .agg(
            value_for_energy("wind").alias("wind"),
            value_for_energy("solar").alias("solar"),
        )
        .select(
            "reg_code",
            F.count(outputs["joint"]).over(year_window).alias("months"),
            *[
                (gwh / F.sum(gwh).over(year_window)).alias(name)
                for name, gwh in outputs.items()
            ],
        )
        .where(F.col("months") == 12)
    )
    has_variance = (
        F.least(*[F.max(name) - F.min(name) for name in ("wind", "solar")]) >= 1e-12
    )
    # The built-in ``corr`` would fail the job on a region whose shares are constant.
    correlation = F.try_divide(
        F.covar_pop("wind", "solar"), F.stddev_pop("wind") * F.stddev_pop("solar")
    )
    return shares.groupBy("reg_code").agg(
        (F.count("*") / 12).cast("int").alias("years"),
        F.when(has_variance, correlation).alias("correlation"),
        *[F.min(name).alias(f"lowest_{name}_share") for name in outputs],
    )
