"""Extract monthly values from the report file lines returned by ``read_report_lines``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.conventions import LONG, REGION_TITLE_PREFIX, VERTICAL, WIDE
from panelflow.functions.csv_text import csv_cells
from panelflow.functions.evaluation import with_pushdown_barrier
from panelflow.functions.months import is_month
from panelflow.functions.numbers import as_number, values_differ
from panelflow.operators.layouts import LONG_COLUMNS

_VALUE_KEYS = ("energy_type", "reg_name", "sj_code")


def _parse_csv_cells(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("line_no") > 0).withColumn(
        "cells", with_pushdown_barrier(csv_cells(F.col("text")))
    )


def _format_month_code(year: Column, month: Column) -> Column:
    is_well_formed = year.rlike(r"\A\d{1,4}\z") & month.rlike(r"\A\d{1,2}\z")
    return F.when(is_well_formed, F.concat(F.lpad(year, 4, "0"), F.lpad(month, 2, "0")))


def _unpivot_cells(lines: DataFrame, num_label_columns: int) -> DataFrame:
    """Unpivot to one row per ``cell`` with its column ``heading``, skipping the leading label columns."""
    exploded = lines.select("*", F.posexplode("cells").alias("column", "cell"))
    return exploded.filter(F.col("column") >= num_label_columns).withColumn(
        "heading", F.get("headings", F.col("column"))
    )


def _extract_numeric_values(
    cells: DataFrame, region_name: Column, heading: Column, month: Column
) -> DataFrame:
    """Return the numeric cells. ``sj_code`` is null unless ``heading`` represents a valid month."""
    return (
        cells.filter(F.col("cell") != "")
        .select(
            "path",
            "energy_type",
            region_name.alias("reg_name"),
            heading.alias("heading"),
            F.when(is_month(month), month).alias("sj_code"),
            with_pushdown_barrier(as_number(F.col("cell"))).alias("value"),
        )
        .dropna(subset="value")
    )


def wide_figures(lines: DataFrame) -> DataFrame:
    """Extract wide-layout values, forward-filling the region from the preceding region title line.

    Months are parsed from headings like ``202003`` or ``2020年3月``.
    """
    label = F.get("cells", 0)
    heading = F.col("heading")
    title_region = F.when(
        label.startswith(REGION_TITLE_PREFIX),
        F.substr(label, F.lit(len(REGION_TITLE_PREFIX) + 1)),
    )
    region = F.last(title_region, ignorenulls=True).over(
        Window.partitionBy("path").orderBy("line_no")
    )
    parsed_month = _format_month_code(
        *(
            F.regexp_extract(heading, r"\A(\d{4})年(\d{1,2})月", group)
            for group in (1, 2)
        )
    )
    cells = _unpivot_cells(_parse_csv_cells(lines).withColumn("region", region), 1)
    return _extract_numeric_values(
        cells, F.col("region"), heading, F.coalesce(parsed_month, heading)
    )


def vertical_figures(lines: DataFrame) -> DataFrame:
    """Extract vertical-layout values: year and month in the first two columns, then one column per region."""
    year, month = F.get("cells", 0), F.get("cells", 1)
    cells = _unpivot_cells(_parse_csv_cells(lines), 2)
    return _extract_numeric_values(
        cells,
        F.col("heading"),
        F.concat_ws("-", year, month),
        _format_month_code(year, month),
    )


def long_figures(lines: DataFrame) -> DataFrame:
    """Extract long-layout values, one per line, looking up columns by heading."""

    def get_cell(heading: str) -> Column:
        return F.get("cells", F.array_position("headings", heading).cast("int") - 1)

    cells = _parse_csv_cells(lines).withColumn("cell", get_cell("value"))
    return _extract_numeric_values(
        cells, get_cell("reg_name"), get_cell("sj_code"), get_cell("sj_code")
    )


VALUE_READERS = {WIDE: wide_figures, VERTICAL: vertical_figures, LONG: long_figures}


def describe_files(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Return each file's data line count, column count, and the count, min and max of its monthly values."""
    kind = F.col("kind")
    cells = csv_cells(F.col("text"))
    first_value_pos = (
        F.when(kind == WIDE, 2)
        .when(kind == VERTICAL, 3)
        .otherwise(LONG_COLUMNS.index("value") + 1)
    )
    value_cells = F.slice(
        cells, first_value_pos, F.when(kind == LONG, 1).otherwise(F.size("headings"))
    )
    values = F.when(F.col("line_no") > 0, F.array_remove(value_cells, "")).otherwise(
        F.array()
    )
    return (
        lines.withColumn("values", with_pushdown_barrier(values.cast("array<double>")))
        .groupBy(*keys)
        .agg(
            F.max("line_no").alias("line_count"),
            F.max(F.size("headings")).alias("column_count"),
            F.sum(F.size("values")).alias("value_count"),
            F.min(F.array_min("values")).alias("min_value"),
            F.max(F.array_max("values")).alias("max_value"),
        )
    )


def compare_reports(figures: DataFrame) -> DataFrame:
    """Count the ``files`` containing each energy type, region and month, and flag any value ``conflict``."""
    by_file = figures.groupBy(*_VALUE_KEYS, "path").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    return by_file.groupBy(*_VALUE_KEYS).agg(
        F.count("*").alias("files"),
        F.min("path").alias("first_path"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
        values_differ(F.min("low"), F.max("high")).alias("conflict"),
    )
