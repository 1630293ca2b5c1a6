"""Data quality checks on the reconciled series: estimated values, gaps and anomalies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.conventions import (
    GWH_PER_UNIT,
    SERIES_KEY,
    MIN_USABLE_VALUE,
    ZERO_TOLERANCE,
)
from panelflow.functions.evaluation import with_pushdown_barrier
from panelflow.functions.months import month_code
from panelflow.functions.numbers import is_missing, sorted_median
from panelflow.operators.ordering import exact_median
from panelflow.operators.reconcile import month_window, reconcile_for_analysis
from panelflow.session import materialize


def repair_summary(series: DataFrame) -> DataFrame:
    """Count months, regions and negative values by energy type, year and reconciliation method."""
    repair_label = F.when(F.col("month") == 1, "january_repaired").otherwise(
        "february_repaired"
    )
    method = F.when(F.col("method") == "repaired", repair_label).otherwise(
        F.col("method")
    )
    by_region = series.groupBy(*SERIES_KEY, "year", method.alias("method")).agg(
        F.count("*").alias("months"), F.count_if(F.col("value") < 0).alias("negative")
    )
    return by_region.groupBy("energy_type", "year", "method").agg(
        F.sum("months").alias("months"),
        F.count("*").alias("regions"),
        F.sum("negative").alias("negative"),
    )


def find_jan_feb_mismatches(series: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Find years whose January and February values don't sum to the February year-to-date total."""

    def value_for_month(month: int, value: Column) -> Column:
        return F.max(F.when(F.col("month") == month, value))

    is_reported = ~is_missing(F.col("cur"))
    january = value_for_month(1, F.col("value"))
    february = value_for_month(2, F.col("value"))
    by_year = (
        series.filter((F.col("month") <= 2) & (F.col("feb_cum") > ZERO_TOLERANCE))
        .groupBy(*SERIES_KEY, "year")
        .agg(
            january.alias("january"),
            february.alias("february"),
            F.max("feb_cum").alias("feb_cum"),
            (january + february - F.max("feb_cum")).alias("excess"),
            value_for_month(1, is_reported).alias("january_reported"),
            value_for_month(2, is_reported).alias("february_reported"),
        )
    )
    return by_year.filter(F.abs("excess") > tolerance)


def year_total_audit(aligned: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Compare the sum of each year's usable months with its December year-to-date total."""
    is_year_total = (F.col("month") == 12) & (F.col("cum") > ZERO_TOLERANCE)
    december_gwh = F.when(is_year_total, F.col("cum") * GWH_PER_UNIT)
    by_year = (
        reconcile_for_analysis(aligned.withColumn("december_gwh", december_gwh))
        .groupBy(*SERIES_KEY, "year")
        .agg(
            F.count_if("usable").cast("int").alias("months"),
            F.sum(F.when(F.col("usable"), F.col("gwh"))).alias("sum_gwh"),
            F.max("december_gwh").alias("december_gwh"),
        )
    )
    ratio = F.col("sum_gwh") / F.col("december_gwh")
    status = (
        F.when(F.col("december_gwh").isNull(), "no_total")
        .when(F.col("months") < 12, "incomplete")
        .when(F.abs(ratio - 1) > tolerance + 1e-9, "mismatch")
        .otherwise("ok")
    )
    return by_year.withColumns({"ratio": ratio, "status": status})


def cumulative_decreases(aligned: DataFrame) -> DataFrame:
    """Find year-to-date totals that are lower than the previous non-missing total in the same year."""
    year_window = month_window((*SERIES_KEY, "year"))
    totals = aligned.filter(~is_missing(F.col("cum"))).select(
        *SERIES_KEY,
        "sj_code",
        "cum",
        F.lag("sj_code").over(year_window).alias("prev_month"),
        F.lag("cum").over(year_window).alias("prev_cum"),
    )
    decreases = totals.filter(F.col("cum") < F.col("prev_cum"))
    return decreases.withColumn("decrease", F.col("prev_cum") - F.col("cum"))


def series_gaps(corrected: DataFrame) -> DataFrame:
    """Find gaps between usable months and count the absent, null and non-positive months in each.

    Running counts of invalid rows are differenced across each gap, which avoids generating rows
    for absent months.
    """
    running_window = month_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    invalid_conditions = {
        "nulls": F.col("gwh").isNull(),
        "not_positive": F.col("gwh").isNotNull() & ~F.col("usable"),
    }
    running_counts = {
        name: F.count_if(cond).over(running_window)
        for name, cond in invalid_conditions.items()
    }

    def lag_diff(column: str) -> Column:
        return (F.col(column) - F.lag(column).over(month_window())).cast("int")

    gaps = (
        corrected.withColumns(running_counts)
        .filter("usable")
        .withColumns(
            {
                "months": lag_diff("month_no") - 1,
                **{name: lag_diff(name) for name in invalid_conditions},
            }
        )
        .filter(F.col("months") > 0)
    )
    return gaps.select(
        *SERIES_KEY,
        month_code(F.col("month_no") - F.col("months")).alias("from_month"),
        month_code(F.col("month_no") - 1).alias("to_month"),
        "months",
        (F.col("months") - F.col("nulls") - F.col("not_positive")).alias("absent"),
        *invalid_conditions,
    )


def _build_expected_series(regions: DataFrame, catalog: DataFrame) -> DataFrame:
    energy_types = catalog.agg(F.collect_list("energy_type")).scalar()
    return regions.withColumn("energies", energy_types).withColumn(
        "energy_type", F.explode("energies")
    )


def series_coverage(
    usable: DataFrame, observations: DataFrame, regions: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute coverage and staleness for every region and energy type in the lookups."""
    month_ranges = materialize(
        usable.groupBy(*SERIES_KEY).agg(
            F.count("*").cast("int").alias("months"),
            F.min("month_no").alias("first_no"),
            F.max("month_no").alias("last_no"),
        )
    )
    last_fetches = observations.groupBy(*SERIES_KEY).agg(
        F.max("fetched_at").alias("last_fetched_at")
    )
    expected = _build_expected_series(regions, catalog)
    coverage = expected.join(month_ranges, list(SERIES_KEY), "left").join(
        last_fetches, list(SERIES_KEY), "left"
    )
    return coverage.select(
        *SERIES_KEY,
        "reg_name",
        F.zeroifnull("months").alias("months"),
        month_code(F.col("first_no")).alias("first_month"),
        month_code(F.col("last_no")).alias("last_month"),
        (month_ranges.agg(F.max("last_no")).scalar() - F.col("last_no")).alias(
            "months_behind"
        ),
        "last_fetched_at",
    )


def refetch_plan(
    usable: DataFrame, regions: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Plan the fewest requests that backfill every expected series without refetching complete years.

    A series should cover every month from its first usable month (or the archive's first, if it
    has none) to the archive's last. ``time_value`` is the year range to request.
    """
    by_year = usable.groupBy(*SERIES_KEY, "year").agg(
        F.count("*").alias("months"),
        F.min("month_no").alias("first_no"),
        F.max("month_no").alias("last_no"),
    )
    coverage = materialize(
        by_year.groupBy(*SERIES_KEY).agg(
            F.map_from_entries(F.collect_list(F.struct("year", "months"))).alias(
                "months"
            ),
            F.min("first_no").alias("first_no"),
            F.max("last_no").alias("last_no"),
        )
    )
    archive_bounds = coverage.agg(F.min("first_no"), F.max("last_no")).first()
    earliest, latest = (F.lit(month_no).cast("int") for month_no in archive_bounds)

    start = F.coalesce("first_no", earliest)
    year = F.col("year")
    expected_months = F.least(latest, year * 12 + 11) - F.greatest(start, year * 12) + 1
    # Gaps and islands: year minus row number is constant across consecutive years.
    island_id = year - F.row_number().over(
        Window.partitionBy(*SERIES_KEY).orderBy("year")
    )
    return (
        _build_expected_series(regions, catalog)
        .join(coverage, list(SERIES_KEY), "left")
        .withColumn(
            "year",
            F.explode(F.sequence((start / 12).cast("int"), (latest / 12).cast("int"))),
        )
        .withColumn(
            "lacking", expected_months - F.zeroifnull(F.try_element_at("months", year))
        )
        .filter(F.col("lacking") > 0)
        .withColumn("stretch", island_id)
        .groupBy(*SERIES_KEY, "stretch")
        .agg(
            F.format_string("%04d,-%04d", F.min(year), F.max(year)).alias("time_value"),
            F.sum("lacking").alias("months_lacking"),
        )
        .drop("stretch")
    )


def flag_outliers(
    months: DataFrame,
    gwh: Column,
    window_radius: int = 6,
    min_neighbours: int = 6,
    max_factor: float = 3.0,
) -> DataFrame:
    """Add ``typical_gwh``, the rolling median of neighbouring months, and each outlier's ``direction``.

    Months with a null ``gwh`` are neither flagged nor counted as neighbours.
    """
    preceding = F.collect_list(gwh).over(
        month_window().rangeBetween(-window_radius, -1)
    )
    following = F.collect_list(gwh).over(month_window().rangeBetween(1, window_radius))
    baseline = F.col("typical_gwh")
    median = F.when(
        F.size("neighbours") >= min_neighbours, sorted_median(F.col("neighbours"))
    )
    with_neighbours = months.withColumn(
        "neighbours", F.sort_array(F.concat(preceding, following))
    )
    with_baseline = with_neighbours.withColumn(
        "typical_gwh", with_pushdown_barrier(median)
    ).drop("neighbours")
    is_outlier = F.greatest(gwh, baseline) / F.least(gwh, baseline) > max_factor + 1e-9
    return with_baseline.withColumn(
        "direction", F.when(is_outlier, F.when(gwh > baseline, "high").otherwise("low"))
    )


def outlier_months(usable: DataFrame, **outlier_options) -> DataFrame:
    """Return the months flagged by ``flag_outliers`` with the given ``outlier_options``."""
    outliers = flag_outliers(usable, F.col("gwh"), **outlier_options).dropna(
        subset="direction"
    )
    return outliers.select(
        *SERIES_KEY, "sj_code", "gwh", "typical_gwh", "direction", "method"
    )


def is_reported_january() -> Column:
    """Return a predicate for January rows whose reported value gives the actual split of ``feb_cum``."""
    return (
        (F.col("month") == 1)
        & (F.col("cur") > MIN_USABLE_VALUE)
        & (F.col("feb_cum") > F.col("cur"))
    )


def feb_weight_backtest(
    months: DataFrame, weight_pcts: Sequence[int] = range(70, 111, 5)
) -> DataFrame:
    """Backtest each candidate February weight against the reported January values."""
    keys = ["energy_type", "weight_pct"]
    actuals = materialize(
        months.filter(is_reported_january()).select("energy_type", "cur", "feb_cum")
    )
    estimate = F.col("feb_cum") / (1 + F.col("weight_pct") / 100)
    predictions = actuals.withColumn(
        "weight_pct", F.explode(F.lit(list(weight_pcts)))
    ).withColumns({"estimate": estimate, "error": F.abs(estimate / F.col("cur") - 1)})
    metrics = predictions.groupBy(*keys).agg(
        F.count("*").alias("cases"),
        F.avg("error").alias("mean_error"),
        (F.sum("estimate") / F.sum("cur")).alias("bias_factor"),
    )
    return metrics.join(
        exact_median(predictions, keys, "error", "median_error"), keys
    ).select(*keys, "cases", "mean_error", "median_error", "bias_factor")
