"""Period filters. Months are filtered before repairs are applied, so the chosen period can affect values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.conventions import SERIES_KEY
from panelflow.functions.months import period_of, within_bounds
from panelflow.functions.numbers import values_differ, is_missing
from panelflow.functions.text import strip_to_null
from panelflow.operators.reconcile import reconcile


def month_bounds(
    period: Column, start_month: Column, end_month: Column
) -> dict[str, Column]:
    """Return ``from_month`` and ``to_month`` for a ``period_of`` struct, applying start and end overrides.

    A one-sided range does not filter anything, so both bounds are null unless both are known.
    """
    start = F.coalesce(strip_to_null(start_month), period["from_month"])
    end = F.coalesce(strip_to_null(end_month), period["to_month"])
    return {
        "from_month": F.when(end.isNotNull(), start),
        "to_month": F.when(start.isNotNull(), end),
    }


def in_period(time_value: str, start_month: str = "", end_month: str = "") -> Column:
    """Return a predicate for ``sj_code`` in a fixed period. It constant-folds to a range for pushdown."""
    bounds = month_bounds(
        period_of(F.lit(time_value)), F.lit(start_month), F.lit(end_month)
    )
    return within_bounds(F.col("sj_code"), **bounds)


def get_latest_months(cells: DataFrame, month_count: int) -> list[str]:
    """Return the latest ``month_count`` distinct month codes in descending order."""
    latest_rows = (
        cells.select("sj_code").distinct().orderBy(F.desc("sj_code")).take(month_count)
    )
    return [row.sj_code for row in latest_rows]


def lookback_months() -> Column:
    """Parse n from a ``LAST<n>`` ``time_label``. Returns null for other labels or requests with bounds."""
    month_count = F.regexp_extract("time_label", r"\ALAST(\d{1,4})\z", 1).try_cast(
        "int"
    )
    return F.when(F.col("from_month").isNull(), month_count)


def resolve_request_bounds(latest_months: Sequence[str]) -> dict[str, Column]:
    """Resolve request bounds as the service does: explicit bounds, a year, the last n months, or all months.

    ``latest_months`` is the result of ``get_latest_months`` on the store and must cover the longest lookback.
    """
    label = F.col("time_label")
    lookback = lookback_months()
    year = F.when(label.rlike(r"\A\d{4}\z"), label)
    lookback_start = F.when(lookback == 0, "999999").otherwise(
        F.get(F.split(F.lit(",".join(latest_months)), ","), lookback - 1)
    )
    return {
        "from_month": F.coalesce(
            "from_month", F.concat(year, F.lit("01")), lookback_start, F.lit("000001")
        ),
        "to_month": F.coalesce(
            "to_month", F.concat(year, F.lit("12")), F.lit("999912")
        ),
    }


def find_edge_effects(aligned: DataFrame, periods: Mapping[str, Column]) -> DataFrame:
    """Find months whose value within a period (``cut_value``) differs from the unfiltered ``full_value``.

    ``periods`` maps each label to a month predicate. All versions of a series are reconciled
    and compared in one task, after a single shuffle.
    """
    labels = F.array_compact(
        F.array(*[F.when(predicate, label) for label, predicate in periods.items()])
    )
    versions = aligned.repartition(*SERIES_KEY).withColumn(
        "period", F.explode(F.array_append(labels, F.lit(None).cast("string")))
    )
    is_full_series = F.col("period").isNull()
    full_value = F.max(F.when(is_full_series, F.col("value"))).over(
        Window.partitionBy(*SERIES_KEY, "sj_code")
    )
    # Reported values are the same in every version, so only derived values need comparing.
    derived = reconcile(versions, (*SERIES_KEY, "period")).filter(
        is_missing(F.col("cur"))
    )
    comparison = derived.select(
        "period",
        *SERIES_KEY,
        "sj_code",
        F.col("value").alias("cut_value"),
        full_value.alias("full_value")
    )
    return comparison.filter(
        ~is_full_series & values_differ(F.col("cut_value"), F.col("full_value"))
    )
