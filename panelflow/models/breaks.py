"""Detection of level shifts in a series, such as those caused by new plants or a changed reporting scope."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.conventions import SERIES_KEY
from panelflow.functions.numbers import array_sum, sorted_median
from panelflow.models.trend import decompose, series_window
from panelflow.operators.reconcile import month_window

# Noise floor: published figures are rounded, so even a constant series has this much uncertainty.
_MIN_NOISE = 0.01


def _absolute_deviation(levels: Column) -> Column:
    """Sum a sorted array's absolute deviations from its median, as its upper half minus its lower half."""
    half = F.shiftright(F.size(levels), 1)
    upper = F.slice(levels, F.size(levels) - half + 1, half)
    lower = F.slice(levels, 1, half)
    return array_sum(upper) - array_sum(lower)


def detect_level_shifts(
    usable_df: DataFrame,
    window_months: int = 12,
    min_periods: int = 6,
    min_factor: float = 1.15,
    min_score: float = 6.0,
) -> DataFrame:
    """Return the first month of each level shift, after removing seasonality and trend.

    Compares the medians of up to ``window_months`` months on each side of a candidate change point,
    which is robust to isolated outliers. ``factor`` is their ratio and must reach ``min_factor`` in
    either direction; ``score`` is their difference in standard errors. Among nearby candidates, only
    the best fit is kept. ``before_gwh`` and ``after_gwh`` are that month's output at each level.
    """
    # Exclude imputed months, which follow a fixed weight rather than the series' own seasonality.
    observed = usable_df.filter(F.col("method").isin("reported", "difference"))
    level = F.col("level")
    before = F.col("before")
    after = F.col("after")
    # The median absolute difference between two independent normal values is 0.954 standard deviations.
    noise = F.greatest(
        F.median("step").over(series_window()) / 0.954, F.lit(_MIN_NOISE)
    )
    windowed = (
        decompose(observed.withColumn("log_gwh", F.log("gwh")))
        .withColumns(
            {
                "step": F.abs(level - F.lag(level).over(month_window())),
                "before": F.sort_array(
                    F.collect_list(level).over(
                        month_window().rowsBetween(-window_months, -1)
                    )
                ),
                "after": F.sort_array(
                    F.collect_list(level).over(
                        month_window().rowsBetween(0, window_months - 1)
                    )
                ),
            }
        )
        .withColumn("noise", noise)
        .filter(F.least(F.size(before), F.size(after)) >= min_periods)
    )
    shift = sorted_median(after) - sorted_median(before)
    split_cost = _absolute_deviation(before) + _absolute_deviation(after)
    variance = math.pi / 2 * (1 / F.size(before) + 1 / F.size(after))
    candidates = windowed.filter(F.abs(shift) >= math.log(min_factor)).withColumns(
        {
            "score": F.abs(shift) / (F.col("noise") * F.sqrt(variance)),
            "gain": _absolute_deviation(F.sort_array(F.concat(before, after)))
            - split_cost,
        }
    )
    rank = F.struct("gain", "month_no")
    is_best = rank == F.max(rank).over(
        month_window().rangeBetween(-window_months, window_months)
    )
    breaks = candidates.withColumn("is_best", is_best).filter(
        F.col("is_best") & (F.col("score") >= min_score)
    )
    expected = F.col("trend") + F.col("season")
    return breaks.select(
        *SERIES_KEY,
        "sj_code",
        F.exp(expected + sorted_median(before)).alias("before_gwh"),
        F.exp(expected + sorted_median(after)).alias("after_gwh"),
        F.exp(shift).alias("factor"),
        "score",
    )
