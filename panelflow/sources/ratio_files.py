"""Readers for ratio files, which hold the east zone's share of a region's output, one row per year.

All readers return ``line_no``, ``year`` and a numeric column for each of ``RATIO_COLUMNS``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.conventions import RATIO_COLUMNS, RATIO_HEADER_SUFFIX
from panelflow.functions.csv_text import csv_cells, split_csv_records
from panelflow.functions.evaluation import with_pushdown_barrier
from panelflow.functions.numbers import as_number
from panelflow.functions.text import strip


def _cell_by_header(cells: Column, column_name: str) -> Column:
    return F.get(cells, F.array_position("header", column_name).cast("int") - 1)


def _has_bad_year(cells: Column) -> Column:
    return ~F.coalesce(strip(_cell_by_header(cells, "year")), F.lit("")).rlike(
        r"\A\d{1,4}\z"
    )


def inspect_ratio_files(files: DataFrame) -> DataFrame:
    """Parse each ``csv_text`` into ``header`` and ``lines``, and record any validation error in ``fault``.

    ``fault`` is ``no_year_column``, ``bad_year`` or null. Each file is validated independently,
    without a shuffle, so an invalid file never affects another.
    """
    records = F.col("records")
    parsed = files.withColumn(
        "records", F.transform(split_csv_records(F.col("csv_text")), csv_cells)
    )
    parsed = parsed.withColumns(
        {"header": F.get(records, 0), "lines": F.slice(records, 2, F.size(records))}
    )
    error_code = F.when(
        ~F.coalesce(F.array_contains("header", "year"), F.lit(False)), "no_year_column"
    ).when(F.exists("lines", _has_bad_year), "bad_year")
    return parsed.drop("records").withColumn("fault", with_pushdown_barrier(error_code))


def ratio_lines(parsed_files: DataFrame) -> DataFrame:
    """Explode the output of ``inspect_ratio_files`` into ratio rows, keeping the file-level columns.

    An invalid file yields a single placeholder row with ``line_no`` 0 and its ``fault``.
    """
    cells = F.col("cells")
    file_columns = [
        name
        for name in parsed_files.columns
        if name not in ("csv_text", "header", "lines")
    ]
    lines = parsed_files.select(
        *file_columns,
        "header",
        F.posexplode_outer(F.when(F.col("fault").isNull(), F.col("lines"))).alias(
            "pos", "cells"
        ),
    )
    return lines.filter(F.col("fault").isNotNull() | cells.isNotNull()).select(
        *file_columns,
        F.coalesce(F.col("pos") + 1, F.lit(0)).alias("line_no"),
        strip(_cell_by_header(cells, "year")).try_cast("int").alias("year"),
        *[
            as_number(_cell_by_header(cells, name + RATIO_HEADER_SUFFIX)).alias(name)
            for name in RATIO_COLUMNS
        ],
    )


def read_ratio_file(spark: SparkSession, path: str) -> DataFrame:
    """Read ratio rows from the CSV file at ``path``. Raise ``ValueError`` if it fails validation."""
    parsed_files = inspect_ratio_files(
        spark.read.text(path, wholetext=True).toDF("csv_text")
    )
    validation_row = parsed_files.select("fault").first()
    error_code = validation_row.fault if validation_row else "no_year_column"
    if error_code:
        raise ValueError(f"The ratio file {path} cannot be used: {error_code}")
    return ratio_lines(parsed_files).drop("fault")


def stored_ratio_lines(split_ratios: DataFrame) -> DataFrame:
    """Parse ratio rows from the ``split_ratios`` table, which stores ratios as raw strings."""
    return split_ratios.select(
        "line_no",
        F.col("ratio_year").alias("year"),
        *[
            as_number(F.col(name + RATIO_HEADER_SUFFIX.lower())).alias(name)
            for name in RATIO_COLUMNS
        ],
    )
