"""Pivoted DataFrame layouts, intended for analysis in Spark rather than file export."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from panelflow.conventions import (
    DATABASE_TITLE,
    LABEL_HEADING,
    REGION_TITLE_PREFIX,
    SERIES_KEY,
    TIME_TITLE_PREFIX,
)
from panelflow.operators.layouts import month_headings
from panelflow.operators.ordering import with_cumulative_weight


def month_axis(series: DataFrame) -> DataFrame:
    """Rank each energy type's months in ascending and descending order, with one row per month and label."""
    label = F.coalesce("sj_name", F.lit("")).alias("label")
    labels = series.groupBy("energy_type", "sj_code", label).agg(
        F.count("*").alias("regions")
    )
    energy_window = Window.partitionBy("energy_type")
    month_codes = labels.select("energy_type", "sj_code").distinct()
    ranked_months = month_codes.withColumns(
        {
            "oldest_first": F.row_number().over(energy_window.orderBy("sj_code")),
            "newest_first": F.row_number().over(
                energy_window.orderBy(F.desc("sj_code"))
            ),
        }
    )
    return labels.join(ranked_months, ["energy_type", "sj_code"])


def pivot_calendar_months(series: DataFrame) -> DataFrame:
    """Pivot months into columns ``m01`` to ``m12``, with one row per series and year that has a value."""
    month_cols = [
        F.max(F.when(F.col("month") == month, F.col("value"))).alias(f"m{month:02}")
        for month in range(1, 13)
    ]
    return (
        series.filter(F.col("value").isNotNull())
        .groupBy(*SERIES_KEY, "year")
        .agg(*month_cols)
    )


def _collect_axis(sorted_values: DataFrame) -> list[Row]:
    limit = int(sorted_values.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    axis = sorted_values.take(limit + 1)
    if len(axis) > limit:
        raise ValueError(
            f"More than {limit} columns; write report files or keep the long form"
        )
    return axis


def _pivot(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    pivot_values: list[str],
    priority: str,
) -> DataFrame:
    """Pivot on positions in ``pivot_values`` so that headings can contain arbitrary text."""
    position = F.array_position(
        F.lit(pivot_values).cast("array<string>"), F.col(pivot_col)
    )
    non_null_rows = df.filter(F.col("value").isNotNull()).withColumn("slot", position)
    positions = list(range(1, len(pivot_values) + 1))
    return (
        non_null_rows.groupBy(*keys)
        .pivot("slot", positions)
        .agg(F.min_by("value", priority))
    )


def pivot_regions(
    df: DataFrame, priority: str, keys: Sequence[str] = ("energy_type",)
) -> DataFrame:
    """Build the sorted vertical layout: ``keys``, ``Year``, ``Month`` and one column per region name."""
    non_null_rows = df.filter(F.col("value").isNotNull())
    region_names = [
        row.reg_name
        for row in _collect_axis(
            non_null_rows.select("reg_name").distinct().sort("reg_name")
        )
    ]
    pivoted = _pivot(
        non_null_rows, [*keys, "year", "month"], "reg_name", region_names, priority
    )
    return pivoted.orderBy(*keys, "year", "month").toDF(
        *keys, "Year", "Month", *region_names
    )


def build_wide_report(
    df: DataFrame,
    time_label: str,
    priority: str,
    keys: Sequence[str] = ("energy_type",),
    newest_first: bool = False,
) -> DataFrame:
    """Build the wide layout: ``keys``, ``line_no``, the label column and one column per month.

    Months with duplicate headings fall back to their codes to avoid ambiguous column names.
    """
    axis = _collect_axis(month_headings(df).sort("sj_code", ascending=not newest_first))
    heading_counts = Counter(heading.lower() for _, heading in axis)
    headings = {
        code: heading if heading_counts[heading.lower()] == 1 else code
        for code, heading in axis
    }
    pivoted = _pivot(
        df, [*keys, "reg_name", "zb_name"], "sj_code", list(headings), priority
    )
    month_cols = pivoted.columns[len(keys) + 2 :]
    pivoted = with_cumulative_weight(
        pivoted.withColumn("lines", F.lit(2)), keys, ["reg_name", "zb_name"], "lines"
    )

    titles = [DATABASE_TITLE, TIME_TITLE_PREFIX + time_label]
    line_offset = F.col("weight_before") + len(titles)
    reports = df.select(*keys).distinct()
    title_lines = reports.select(
        *keys, F.posexplode(F.lit(titles)).alias("pos", "label")
    )
    heading = F.concat(F.lit(REGION_TITLE_PREFIX), "reg_name")
    heading_lines = pivoted.select(
        *keys, line_offset.alias("pos"), heading.alias("label")
    )
    data_lines = pivoted.select(
        *keys,
        (line_offset + 1).alias("pos"),
        F.col("zb_name").alias("label"),
        *month_cols,
    )
    lines = data_lines.unionByName(
        title_lines.union(heading_lines), allowMissingColumns=True
    )
    return (
        lines.withColumn("pos", F.col("pos") + 1)
        .orderBy(*keys, "pos")
        .toDF(*keys, "line_no", LABEL_HEADING, *headings.values())
    )
