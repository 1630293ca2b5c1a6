"""Forecasting of future months and imputation of missing months."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.conventions import SERIES_KEY
from panelflow.functions.months import month_code, month_of
from panelflow.functions.numbers import clamp, sorted_median
from panelflow.models.trend import decompose, series_window
from panelflow.operators.reconcile import month_window

# Bound on log values that keeps ``exp`` from underflowing or overflowing.
_MAX_LOG = 700.0


def _add_placeholder_months(
    df: DataFrame, months: Column, *value_cols: str, kept: Sequence[str] = ()
) -> DataFrame:
    """Explode each row over ``months``, copying ``kept`` columns and nulling ``value_cols`` in added rows."""
    target = F.col("target")
    exploded = df.withColumn("targets", months).withColumn(
        "target", F.explode("targets")
    )
    return exploded.select(
        *SERIES_KEY,
        *kept,
        target.alias("month_no"),
        F.floor(target / 12).alias("year"),
        (target % 12 + 1).alias("month"),
        *[
            F.when(target == F.col("month_no"), F.col(name)).alias(name)
            for name in value_cols
        ],
    )


def _predicted_gwh(level: Column) -> Column:
    return F.exp(clamp(F.col("trend") + F.col("season") + level, -_MAX_LOG, _MAX_LOG))


def forecast_year(
    usable: DataFrame, year: int, min_months: int = 36, recent_months: int = 12
) -> DataFrame:
    """Forecast the twelve months of ``year`` from the earlier years of each series.

    Trend and seasonality are fitted on the full history and the level on the last ``recent_months``, so
    the forecast tracks level shifts. For evaluation, ``actual_gwh`` is the value reported later and
    ``naive_gwh`` is the seasonal naive baseline: the last value for the same calendar month.
    """
    month_no = F.col("month_no")
    is_history = F.col("year") < year
    next_month = F.lead("month_no", 1, (year + 1) * 12).over(month_window())
    first_missing = F.greatest(month_no + 1, F.lit(year * 12))
    missing_months = F.when(
        first_missing < next_month, F.sequence(first_missing, next_month - 1)
    )
    observed = usable.filter(F.col("year") <= year).withColumns(
        {
            "history_gwh": F.when(is_history, F.col("gwh")),
            "actual_gwh": F.when(F.col("method") == "reported", F.col("gwh")),
            "history_rows": F.count_if(is_history).over(series_window()),
            "row_no": F.row_number().over(month_window()),
        }
    )
    eligible = observed.filter(F.col("history_rows") >= min_months).withColumn(
        "is_recent", F.col("row_no") > F.col("history_rows") - recent_months
    )
    target_months = F.array_prepend(F.coalesce(missing_months, F.array()), month_no)
    months = _add_placeholder_months(
        eligible, target_months, "history_gwh", "actual_gwh", "is_recent"
    )

    level = F.median(F.when(F.col("is_recent"), F.col("level"))).over(series_window())
    # Matches the ordering of the first window in ``decompose``, so the two share a sort.
    naive = F.max_by("history_gwh", F.when(is_history, month_no)).over(
        series_window("month").orderBy("month_no")
    )
    decomposed = decompose(
        months.withColumns({"log_gwh": F.log("history_gwh"), "naive_gwh": naive})
    )
    fitted = decomposed.withColumn("level", level)
    return fitted.filter(~is_history).select(
        *SERIES_KEY,
        month_code(month_no).alias("sj_code"),
        _predicted_gwh(F.col("level")).alias("forecast_gwh"),
        "actual_gwh",
        "naive_gwh",
    )


def pool_seasonality(forecasts: DataFrame, residual_weight: float = 0.5) -> DataFrame:
    """Shrink each series' twelve ``forecast_gwh`` towards the pooled seasonality of its catalog energy type.

    Each series keeps its level and the first annual harmonic of its deviation from the pooled
    seasonality. The residual is mostly noise and is scaled by ``residual_weight``.
    """
    window = series_window()
    seasonal = F.col("swing")
    angle = month_of("sj_code") * (math.pi / 6)
    centred = forecasts.withColumn(
        "swing", F.log("forecast_gwh") - F.avg(F.log("forecast_gwh")).over(window)
    )
    pooled = centred.groupBy("energy_type", "sj_code").agg(
        F.avg(seasonal).alias("common")
    )
    deviation = seasonal - F.col("common")
    harmonic = sum(
        2 * F.avg(deviation * basis).over(window) * basis
        for basis in (F.sin(angle), F.cos(angle))
    )
    shrunk_gwh = F.col("forecast_gwh") * F.exp(
        (residual_weight - 1) * (deviation - harmonic)
    )
    smoothed = centred.join(F.broadcast(pooled), ["energy_type", "sj_code"]).withColumn(
        "forecast_gwh", shrunk_gwh
    )
    return smoothed.select(*forecasts.columns)


def impute_months(
    reported: DataFrame,
    hidden: Column | bool = False,
    min_months: int = 24,
    half_window: int = 9,
) -> DataFrame:
    """Impute the missing months between each series' first and last observations.

    The level is the median over ``half_window`` observed months on each side of the gap. Rows matching
    ``hidden`` are held out: they are treated as missing and returned with their ``actual_gwh`` for
    evaluation. ``naive_gwh`` is the forward-filled baseline.
    """
    month_no = F.col("month_no")
    is_known = F.col("known_gwh").isNotNull()
    known_month_no = F.when(is_known, month_no)
    masked = reported.withColumns(
        {"known_gwh": F.when(~F.lit(hidden), F.col("gwh")), "actual_gwh": F.col("gwh")}
    )
    in_range = month_no.between(
        *[agg_func(known_month_no).over(series_window()) for agg_func in (F.min, F.max)]
    )
    is_eligible = in_range & (F.count("known_gwh").over(series_window()) >= min_months)
    target_months = F.sequence(
        month_no, F.coalesce(F.lead(month_no).over(month_window()) - 1, month_no)
    )
    eligible = masked.withColumn("eligible", is_eligible).filter("eligible")
    # Rank only the observed months so that one window frame can span a gap of any length.
    ranked = eligible.withColumn(
        "known_rank", F.count("known_gwh").over(month_window())
    )
    months = _add_placeholder_months(
        ranked, target_months, "known_gwh", "actual_gwh", kept=["known_rank"]
    )

    rank_window = series_window().orderBy("known_rank")
    fitted = decompose(months.withColumn("log_gwh", F.log("known_gwh"))).withColumns(
        {
            "levels": F.collect_list("level").over(
                rank_window.rangeBetween(1 - half_window, half_window)
            ),
            "naive_gwh": F.last("known_gwh", True).over(rank_window),
        }
    )
    gaps = fitted.filter(~is_known).withColumn("levels", F.sort_array("levels"))
    return gaps.select(
        *SERIES_KEY,
        month_code(month_no).alias("sj_code"),
        _predicted_gwh(sorted_median(F.col("levels"))).alias("estimate_gwh"),
        "actual_gwh",
        "naive_gwh",
    )


def compute_median_errors(
    df: DataFrame, actual_col: str, **prediction_cols: str
) -> DataFrame:
    """Compute the row count and each prediction's median relative error, per energy type and for ``all``.

    Medians are approximated with mergeable sketches and have a relative rank error of at most 1/10,000.
    """
    errors = [
        F.percentile_approx(
            F.abs(F.col(column) / F.col(actual_col) - 1), 0.5, 10_000
        ).alias(name)
        for name, column in prediction_cols.items()
    ]
    comparable = df.dropna(subset=[actual_col, *prediction_cols.values()])
    report = comparable.rollup("energy_type").agg(F.count("*").alias("cases"), *errors)
    return report.fillna({"energy_type": "all"})
