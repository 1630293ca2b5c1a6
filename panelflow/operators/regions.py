"""Lookups between region names and codes. Duplicate names or codes resolve to their last line in the file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.functions.text import strip_to_null
from panelflow.operators.ordering import keep_last


def clean_region_lines(lines: DataFrame) -> DataFrame:
    """Trim each field and drop lines with a missing code or name."""
    trimmed_cols = {
        name: strip_to_null(name) for name in ("reg_code", "reg_name", "parent_code")
    }
    return lines.withColumns(trimmed_cols).dropna(subset=["reg_code", "reg_name"])


def build_code_lookup(lines: DataFrame) -> DataFrame:
    """Build a lookup from ``reg_name`` to ``reg_code``."""
    entries = lines.select("reg_name", "reg_code", "line_no")
    return keep_last(entries, ["reg_name"], ["line_no"]).drop("line_no")


def build_region_lookup(lines: DataFrame) -> DataFrame:
    """Build a lookup from ``reg_code`` to ``reg_name`` and ``parent_code``."""
    return keep_last(lines, ["reg_code"], ["line_no"]).drop("line_no")


def flag_effective_lines(lines: DataFrame) -> DataFrame:
    """Add ``last_for_name`` and ``last_for_code`` to flag the lines used by each lookup."""
    flagged = lines
    for key, flag_col in (("reg_name", "last_for_name"), ("reg_code", "last_for_code")):
        last_lines = lines.groupBy(key).agg(F.max("line_no").alias("line_no"))
        flags = last_lines.select("line_no", F.lit(True).alias(flag_col))
        flagged = flagged.join(flags, "line_no", "left").fillna({flag_col: False})
    return flagged


def join_region_names(series: DataFrame, regions: DataFrame) -> DataFrame:
    """Add ``reg_name`` from the output of ``build_region_lookup``, dropping rows with unmatched codes."""
    return series.join(regions.select("reg_code", "reg_name"), "reg_code")
