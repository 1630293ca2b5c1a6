"""Reconcile reported monthly values (``cur``) and year-to-date totals (``cum``) into one value per month.

The service often publishes January and February only as a combined total and sends zero for unknown
values. An absent cell, a null and a zero therefore have different meanings in this module.

``keys`` lists the columns that identify a series. Add key columns to reconcile multiple versions of a
series independently, such as one per report run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelflow.conventions import (
    FEB_WEIGHT,
    GWH_PER_UNIT,
    JAN_WEIGHT,
    SERIES_KEY,
    MIN_USABLE_VALUE,
    ZERO_TOLERANCE,
)
from panelflow.functions.months import calendar_columns, month_code
from panelflow.functions.numbers import array_sum, is_missing
from panelflow.session import partition_for_windows


def month_window(keys: Sequence[str] = SERIES_KEY) -> WindowSpec:
    """Return a per-series window ordered by month. Steps that use it share one shuffle and one sort."""
    return Window.partitionBy(*keys).orderBy("month_no")


def align_measures(
    candidates: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    with_labels: bool = False,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Pivot the highest-precedence ``cur`` and ``cum`` values into one row per series and month.

    ``candidates`` has ``sj_code``, ``measure``, ``value`` and ``precedence``, with any number of rows
    per cell. ``has_cur`` and ``has_cum`` distinguish absent cells from null values. ``with_labels``
    keeps ``sj_name``, which is otherwise dropped before the shuffle. ``partition_by`` repartitions
    for downstream windows at this step, where the rows are narrowest.
    """
    record = F.struct("precedence.*", "value", *(["sj_name"] if with_labels else []))
    measures = candidates.select(
        *keys,
        "sj_code",
        F.when(F.col("measure") == "cur", record).alias("cur"),
        F.when(F.col("measure") == "cum", record).alias("cum"),
    )
    latest_measures = measures.groupBy(*keys, "sj_code").agg(
        F.max("cur").alias("cur"), F.max("cum").alias("cum")
    )
    cur, cum = F.col("cur"), F.col("cum")
    columns = {
        "has_cur": cur.isNotNull(),
        "has_cum": cum.isNotNull(),
        "cur": cur["value"],
        "cum": cum["value"],
    }
    if with_labels:
        columns["sj_name"] = F.coalesce(cur, cum)["sj_name"]
    aligned = latest_measures.withColumns(columns)
    return (
        partition_for_windows(aligned, *partition_by) if partition_by else aligned
    ).withColumns(calendar_columns())


def convert_units(aligned: DataFrame, unit_factor: float) -> DataFrame:
    """Multiply both measures by ``unit_factor``."""
    return aligned.withColumns(
        {name: F.col(name) * unit_factor for name in ("cur", "cum")}
    )


def attach_feb_cumulative(
    aligned: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Add ``feb_cum``, the February year-to-date total for each row's year."""
    feb_record = F.when(F.col("month") == 2, F.struct("year", "cum"))
    running_window = month_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Use lead for January and forward-fill later months, reusing the sort order of the other windows.
    nearest_feb = F.when(
        F.col("month") == 1, F.lead(feb_record).over(month_window(keys))
    ).otherwise(F.last(feb_record, True).over(running_window))
    return aligned.withColumn("feb_cum", nearest_feb).withColumn(
        "feb_cum", F.when(F.col("feb_cum.year") == F.col("year"), F.col("feb_cum.cum"))
    )


def filled_cumulative(
    jan_weight: float | Column = JAN_WEIGHT,
    feb_weight: float | Column = FEB_WEIGHT,
    zero_is_missing: bool = True,
) -> Column:
    """Return ``cum``, imputing a missing January total as January's weighted share of ``feb_cum``."""
    needs_estimate = (
        (F.col("month") == 1)
        & F.col("has_cum")
        & is_missing(F.col("cum"), zero_is_missing)
    )
    estimate = F.col("feb_cum") * (jan_weight / (jan_weight + feb_weight))
    return F.when(needs_estimate, estimate).otherwise(F.col("cum"))


def decumulate(
    totals: DataFrame, keys: Sequence[str] = SERIES_KEY, reset_yearly: bool = False
) -> DataFrame:
    """Add ``prev_month``, its ``prev_total``, and ``diff``, the change in ``total`` since that month.

    The previous month is the nearest one with a cumulative cell, skipping gaps. If there is none or its
    total is null, ``diff`` equals ``total``. ``reset_yearly`` limits the lookback to the same year.
    """
    preceding_window = month_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    cum_cell = F.when(F.col("has_cum"), F.struct("year", "sj_code", "total"))
    previous = F.col("previous")
    if reset_yearly:
        previous = F.when(previous["year"] == F.col("year"), previous)
    return (
        totals.withColumn("previous", F.last(cum_cell, True).over(preceding_window))
        .withColumns(
            {"prev_month": previous["sj_code"], "prev_total": previous["total"]}
        )
        .withColumn("diff", F.col("total") - F.coalesce("prev_total", F.lit(0.0)))
        .drop("previous")
    )


def prefer_current(differenced: DataFrame) -> DataFrame:
    """Coalesce ``cur`` and ``diff`` into ``value``, recording its source in ``method``.

    Only nulls fall back to ``diff``; a reported zero is kept.
    """
    method = (
        F.when(F.col("cur").isNotNull(), "reported")
        .when(F.col("diff").isNull(), "none")
        .when(F.col("prev_total").isNotNull(), "difference")
        .otherwise("cumulative")
    )
    return differenced.withColumns(
        {"value": F.coalesce("cur", "diff"), "method": method}
    )


def derive_values(
    aligned: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    reset_yearly: bool = False,
    **fill_options,
) -> DataFrame:
    """Run all steps that precede ``repair_jan_feb``, passing ``fill_options`` to ``filled_cumulative``."""
    return (
        attach_feb_cumulative(aligned, keys)
        .withColumn("total", filled_cumulative(**fill_options))
        .transform(decumulate, keys, reset_yearly)
        .transform(prefer_current)
    )


def repair_jan_feb(
    monthly_values: DataFrame,
    jan_weight: float | Column = JAN_WEIGHT,
    feb_weight: float | Column = FEB_WEIGHT,
) -> DataFrame:
    """Impute a missing January or February value as its weighted share of a positive ``feb_cum``.

    Each month is evaluated independently, so a reported February is kept even if January is imputed.
    """
    is_repairable = (
        (F.col("month") <= 2)
        & is_missing(F.col("value"))
        & (F.col("feb_cum") > ZERO_TOLERANCE)
    )
    weight = F.when(F.col("month") == 1, jan_weight).otherwise(feb_weight)
    estimate = F.col("feb_cum") / (jan_weight + feb_weight) * weight
    return monthly_values.withColumns(
        {
            "value": F.when(is_repairable, estimate).otherwise(F.col("value")),
            "method": F.when(is_repairable, "repaired").otherwise(F.col("method")),
        }
    )


def reconcile(
    aligned: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    *,
    unit_factor: float = 1.0,
    reset_yearly: bool = False,
    jan_weight: float | Column = JAN_WEIGHT,
    feb_weight: float | Column = FEB_WEIGHT,
    zero_is_missing: bool = True,
) -> DataFrame:
    """Add the reconciled ``value`` and its ``method`` to the output of ``align_measures``.

    The defaults reproduce the published reports: source units, with differences computed
    across year boundaries. Pass a weight as a column to vary it by series.
    ``zero_is_missing`` applies to the January total only.
    """
    weights = {"jan_weight": jan_weight, "feb_weight": feb_weight}
    converted = convert_units(aligned, unit_factor)
    monthly_values = derive_values(
        converted, keys, reset_yearly, zero_is_missing=zero_is_missing, **weights
    )
    return repair_jan_feb(monthly_values, **weights)


def reconcile_for_analysis(aligned: DataFrame, **reconcile_options) -> DataFrame:
    """Reconcile with values converted to ``gwh`` and differences reset each year, adding a ``usable`` flag.

    ``reconcile_options`` overrides the options passed to ``reconcile``.
    """
    series = reconcile(
        aligned,
        **{"unit_factor": GWH_PER_UNIT, "reset_yearly": True, **reconcile_options},
    )
    is_usable = F.coalesce(F.col("gwh") > MIN_USABLE_VALUE, F.lit(False))
    return series.withColumnRenamed("value", "gwh").withColumn("usable", is_usable)


def _positive_by_month(measure: str) -> list[Column]:
    """Return one column per calendar month, holding that month's positive values and null otherwise."""
    value = F.col(measure)
    return [
        F.when((F.col("month") == month) & (value > ZERO_TOLERANCE), value)
        for month in range(1, 13)
    ]


def spread_cumulative_gaps(
    aligned: DataFrame, feb_weight: float = FEB_WEIGHT, min_remainder: float = 0.005
) -> DataFrame:
    """Allocate the unexplained increase between two cumulative totals across the months with no value.

    Returns one row per imputed month, including absent months, with its ``value`` and ``holes``, the number
    of months sharing the increase. Aggregates to one row per series and year, and requires no sort.
    """
    month = F.col("month")
    all_months = F.sequence(F.lit(1), F.lit(12))
    by_year = aligned.groupBy(*SERIES_KEY, "year").agg(
        F.array(*map(F.max, _positive_by_month("cum"))).alias("totals"),
        F.array(*map(F.sum, _positive_by_month("cur"))).alias("known"),
    )
    months_with_total = F.filter(
        all_months, lambda m: F.get("totals", m - 1).isNotNull()
    )
    missing_months = F.filter(all_months, lambda m: F.get("known", m - 1).isNull())
    bounds = {
        "opening": F.zeroifnull(F.array_max(F.filter("anchors", lambda m: m < month))),
        "closing": F.array_min(F.filter("anchors", lambda m: m >= month)),
    }
    opening_month = F.col("opening")
    closing_month = F.col("closing")
    cum_delta = F.get("totals", closing_month - 1) - F.zeroifnull(
        F.get("totals", opening_month - 1)
    )
    gaps = (
        by_year.withColumn("anchors", months_with_total)
        .withColumn("month", F.explode(missing_months))
        .withColumns(bounds)
        .withColumn(
            "explained",
            F.array_compact(
                F.slice("known", opening_month + 1, closing_month - opening_month)
            ),
        )
        .withColumn("remainder", cum_delta - array_sum(F.reverse("explained")))
        .filter(F.col("remainder") > min_remainder)
    )
    missing_count = closing_month - opening_month - F.size("explained")
    weight = F.when(month == 2, feb_weight).otherwise(1.0)
    gap_includes_feb = (
        (opening_month < 2) & (closing_month >= 2) & F.get("known", 1).isNull()
    )
    total_weight = F.when(gap_includes_feb, missing_count - 1 + feb_weight).otherwise(
        missing_count
    )
    return gaps.select(
        *SERIES_KEY,
        month_code(F.col("year") * 12 + month - 1).alias("sj_code"),
        missing_count.alias("holes"),
        (F.col("remainder") * weight / total_weight).alias("value"),
    )
