"""Per-series February weights, learned to replace the fixed weight used in the January/February repair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.conventions import FEB_WEIGHT, SERIES_KEY
from panelflow.functions.numbers import clamp
from panelflow.models.forecasting import compute_median_errors
from panelflow.operators.series_audits import is_reported_january


def learn_feb_weights(
    months: DataFrame, last_training_year: int = 9999, prior_weight: float = 2.0
) -> DataFrame:
    """Estimate each series' ``feb_weight``, the February-to-January ratio, from its reported Januaries.

    ``months`` holds aligned rows with ``feb_cum``. Each series' median is shrunk towards its energy type's
    median, which counts as ``prior_weight`` observations, so the weight is stable with little or no data.
    """
    is_training = F.col("year") <= last_training_year
    ratio = F.when(
        is_reported_january() & is_training,
        (F.col("feb_cum") - F.col("cur")) / F.col("cur"),
    )
    samples = months.withColumn("log_ratio", clamp(F.log(ratio), -1.0, 1.0))

    series_stats = samples.groupBy(*SERIES_KEY).agg(
        F.count("log_ratio").cast("int").alias("train_cases"),
        F.count_if(is_reported_january() & ~is_training)
        .cast("int")
        .alias("test_cases"),
        F.median("log_ratio").alias("own"),
    )
    # Rounding to three decimals leaves at most 2001 distinct values, which bounds the median's memory use.
    energy_priors = samples.groupBy("energy_type").agg(
        F.median(F.round("log_ratio", 3)).alias("common")
    )

    series_weight = F.col("train_cases") / (F.col("train_cases") + prior_weight)
    shrunk_log_ratio = F.col("common") + series_weight * F.zeroifnull(
        F.col("own") - F.col("common")
    )
    feb_weight = F.coalesce(F.exp(shrunk_log_ratio), F.lit(FEB_WEIGHT))
    return series_stats.join(F.broadcast(energy_priors), "energy_type").select(
        *SERIES_KEY, "train_cases", "test_cases", feb_weight.alias("feb_weight")
    )


def with_feb_weights(aligned: DataFrame, weights: DataFrame) -> DataFrame:
    """Add each series' ``feb_weight``, for ``reconcile(..., feb_weight=col("feb_weight"))``."""
    weighted = aligned.join(
        weights.select(*SERIES_KEY, "feb_weight"), list(SERIES_KEY), "left"
    )
    return weighted.fillna({"feb_weight": FEB_WEIGHT})


def compute_holdout_errors(
    months: DataFrame, weights: DataFrame, last_training_year: int
) -> DataFrame:
    """Compute the median error of the learned and fixed weights on holdout Januaries, per energy type."""
    holdout = months.filter(
        is_reported_january() & (F.col("year") > last_training_year)
    )
    estimates = with_feb_weights(holdout, weights).withColumns(
        {
            "learned": F.col("feb_cum") / (1 + F.col("feb_weight")),
            "fixed": F.col("feb_cum") / (1 + FEB_WEIGHT),
        }
    )
    return compute_median_errors(
        estimates, "cur", learned_error="learned", fixed_error="fixed"
    )
