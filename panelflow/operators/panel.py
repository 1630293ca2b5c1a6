"""Build a gap-free monthly panel for modelling, recording the origin of every value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.conventions import GWH_PER_UNIT, SERIES_KEY
from panelflow.functions.months import month_code, month_number
from panelflow.operators.reconcile import (
    month_window,
    reconcile_for_analysis,
    spread_cumulative_gaps,
)
from panelflow.operators.series_audits import flag_outliers

_MONTH_KEYS = (*SERIES_KEY, "sj_code")


def screen_months(aligned: DataFrame) -> DataFrame:
    """Reconcile and validate the series, adding ``trusted`` and a ``reason`` for rejected reported values.

    ``cur`` and ``cum`` stay in source units, and ``cur`` is set to null unless it is trusted.
    """
    reconciled = reconcile_for_analysis(
        aligned.withColumn("source", F.struct("cur", "cum"))
    )
    flagged = flag_outliers(reconciled, F.when(F.col("usable"), F.col("gwh")))
    is_reported = F.col("method") == "reported"
    reason = F.when(~F.col("usable"), "not_positive").otherwise(
        F.concat(F.lit("too_"), "direction")
    )
    is_trusted = is_reported & reason.isNull()
    return flagged.select(
        *_MONTH_KEYS,
        "year",
        "month",
        "gwh",
        "typical_gwh",
        is_trusted.alias("trusted"),
        F.when(is_reported, reason).alias("reason"),
        F.when(is_trusted, F.col("source.cur")).alias("cur"),
        "source.cum",
    )


def get_rejected_values(screened: DataFrame) -> DataFrame:
    """Return the reported values that ``screen_months`` excluded from the panel."""
    return screened.filter(F.col("reason").isNotNull()).select(
        *_MONTH_KEYS, "gwh", "typical_gwh", "reason"
    )


def fill_panel(screened: DataFrame) -> DataFrame:
    """Return ``gwh`` and ``origin`` for every month between a series' first and last known values.

    Trusted months are ``reported``. Other months are imputed from the increase in the year-to-date total
    (``from_total``) or, failing that, linearly interpolated between the nearest known values (``interpolated``).
    """
    reported = screened.select(
        *_MONTH_KEYS,
        F.when(F.col("trusted"), F.col("gwh")).alias("reported"),
        F.col("gwh").alias("original_gwh"),
    )
    imputed = spread_cumulative_gaps(screened).select(
        *_MONTH_KEYS, (F.col("value") * GWH_PER_UNIT).alias("from_total")
    )
    combined = reported.unionByName(imputed, allowMissingColumns=True).repartition(
        *SERIES_KEY
    )
    value_cols = ("reported", "from_total", "original_gwh")
    months = combined.groupBy(
        *SERIES_KEY, month_number("sj_code").alias("month_no")
    ).agg(*[F.max(name).alias(name) for name in value_cols])

    month_no = F.col("month_no")
    target_month = F.col("target")
    value = F.coalesce("reported", "from_total")
    known_point = F.when(value.isNotNull(), F.struct(month_no, value.alias("gwh")))
    reverse_window = month_window().orderBy(month_no.desc())
    with_bounds = months.withColumns(
        {
            "before": F.last(known_point, ignorenulls=True).over(month_window()),
            "after": F.lag(known_point).over(reverse_window),
            "targets": F.sequence(
                month_no,
                F.coalesce(F.lead(month_no).over(month_window()) - 1, month_no),
            ),
        }
    ).withColumn("after", F.last("after", ignorenulls=True).over(reverse_window))
    # Explode each row to generate the missing months that follow it.
    calendar = with_bounds.withColumn("target", F.explode("targets"))
    calendar = calendar.withColumns(
        {name: F.when(target_month == month_no, F.col(name)) for name in value_cols}
    )

    fraction = (target_month - F.col("before.month_no")) / (
        F.col("after.month_no") - F.col("before.month_no")
    )
    interpolated = F.col("before.gwh") * (1 - fraction) + F.col("after.gwh") * fraction
    origins = [F.when(F.col(name).isNotNull(), name) for name in value_cols[:2]]
    return calendar.select(
        *SERIES_KEY,
        month_code(target_month).alias("sj_code"),
        F.coalesce(value, interpolated).alias("gwh"),
        F.coalesce(*origins, F.lit("interpolated")).alias("origin"),
        "original_gwh",
    ).dropna(subset="gwh")
