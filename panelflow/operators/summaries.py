"""Totals, shares, growth and rankings over the corrected series.

``corrected`` is the output of ``reconcile.reconcile_for_analysis``; ``usable`` holds only its usable rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.conventions import (
    SERIES_KEY,
    SOURCE_ENERGIES,
    TOTAL_ENERGY,
    MIN_USABLE_VALUE,
)
from panelflow.operators.reconcile import month_window
from panelflow.session import materialize


def value_for_energy(energy_type: str, value_col: str = "gwh") -> Column:
    """Return an aggregate for one energy type's value, assuming at most one row per type in each group."""
    return F.max(F.when(F.col("energy_type") == energy_type, F.col(value_col)))


def energy_mix(usable: DataFrame) -> DataFrame:
    """Pivot energy types per region and month, add shares, and flag source sums that exceed the total."""
    energy_types = (TOTAL_ENERGY, *SOURCE_ENERGIES)
    mix = (
        usable.filter(F.col("energy_type").isin(*energy_types))
        .groupBy("reg_code", "sj_code")
        .agg(*[value_for_energy(energy).alias(energy) for energy in energy_types])
    )
    total = F.col(TOTAL_ENERGY)
    source_sum = sum(F.zeroifnull(energy) for energy in SOURCE_ENERGIES)
    return mix.withColumns(
        {
            "wind_solar_share": (F.col("wind") + F.col("solar")) / total,
            "thermal_share": F.col("thermal") / total,
            "exceeds_total": source_sum - total > MIN_USABLE_VALUE,
        }
    )


def period_totals(corrected: DataFrame) -> DataFrame:
    """Compute quarterly and annual output and completeness per series. Annual rows use quarter 0."""
    is_usable = F.col("usable")
    quarters = F.array(F.ceil(F.col("month") / 3).cast("int"), F.lit(0))
    by_period = (
        corrected.withColumn("quarter", F.explode(quarters))
        .groupBy(*SERIES_KEY, "year", "quarter")
        .agg(
            F.count_if(is_usable).cast("int").alias("months"),
            F.count_if(is_usable & (F.col("method") != "reported"))
            .cast("int")
            .alias("derived"),
            F.sum(F.when(is_usable, F.col("gwh"))).alias("gwh"),
        )
    )
    expected_months = F.when(F.col("quarter") == 0, 12).otherwise(3)
    return by_period.withColumn("complete", F.col("months") == expected_months)


def national_totals(usable: DataFrame, regions: DataFrame) -> DataFrame:
    """Sum monthly output across top-level regions, which already include their subregions."""
    top_level = regions.filter(F.col("parent_code").isNull()).select("reg_code")
    totals = (
        usable.join(top_level, "reg_code", "left_semi")
        .groupBy("energy_type", "sj_code")
        .agg(
            F.sum("gwh").alias("gwh"),
            F.count("*").alias("regions"),
            F.max("gwh").alias("largest"),
        )
    )
    return totals.select(
        "energy_type",
        "sj_code",
        "gwh",
        "regions",
        (top_level.agg(F.count("*")).scalar() - F.col("regions")).alias(
            "regions_missing"
        ),
        (F.col("largest") / F.col("gwh")).alias("largest_share"),
    )


def year_on_year_growth(usable: DataFrame) -> DataFrame:
    """Compute month-on-month, year-on-year and trailing 12-month growth factors."""

    def rolling_sum(num_months: int, lag_months: int) -> Column:
        window = month_window().rangeBetween(1 - num_months - lag_months, -lag_months)
        return F.when(
            F.count("*").over(window) == num_months, F.sum("gwh").over(window)
        )

    return usable.select(
        *SERIES_KEY,
        "sj_code",
        "gwh",
        (F.col("gwh") / rolling_sum(1, lag_months=1)).alias("month_factor"),
        (F.col("gwh") / rolling_sum(1, lag_months=12)).alias("year_factor"),
        rolling_sum(12, lag_months=0).alias("trailing_gwh"),
        (rolling_sum(12, lag_months=0) / rolling_sum(12, lag_months=12)).alias(
            "trailing_factor"
        ),
    )


def top_regions(usable: DataFrame, regions: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` subregions by output for each parent region, energy type and complete year.

    Each task shuffles only its local top N rows and partial sums, so this scales to any number of
    subregions per parent.
    """
    group_keys = ["parent_code", "energy_type", "year"]
    by_year = usable.groupBy(*SERIES_KEY, "year").agg(
        F.sum("gwh").alias("gwh"), F.count("*").alias("months")
    )
    complete_years = by_year.filter(F.col("months") == 12).drop("months")
    candidates = materialize(
        complete_years.join(regions.fillna({"parent_code": ""}), "reg_code")
    )

    # Round to three decimals so that floating-point summation order doesn't affect tie-breaking.
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.round("gwh", 3).desc(), "reg_code"
    )
    top_regions = candidates.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= top_n)
    totals = candidates.groupBy(*group_keys).agg(F.sum("gwh").alias("group_gwh"))
    share = F.col("gwh") / F.col("group_gwh")
    return top_regions.join(totals, group_keys).select(
        *group_keys, "place", "reg_code", "reg_name", "gwh", share.alias("share")
    )


def compute_value_quantiles(usable: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate monthly output quantiles by energy type and year, with a rank error of ``1 / accuracy``."""
    percentiles = (5, 50, 95, 99)
    quantiles = F.percentile_approx("gwh", [pct / 100 for pct in percentiles], accuracy)
    return usable.groupBy("energy_type", "year").agg(
        F.count("*").alias("months"),
        F.min("gwh").alias("min_gwh"),
        *[
            quantiles[index].alias(f"p{pct:02}")
            for index, pct in enumerate(percentiles)
        ],
        F.max("gwh").alias("max_gwh"),
    )
