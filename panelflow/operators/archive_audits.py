"""Data quality audits of the stored tables: unknown keys, inconsistent values and duplication."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.conventions import GROWTH_SUFFIXES, SERIES_KEY, MIN_USABLE_VALUE
from panelflow.functions.months import calendar_columns, utc_month
from panelflow.operators.cells import has_valid_cell_key
from panelflow.operators.indicators import indicator_codes


def _explode_keys_by_kind(keys: Mapping[str, Column]) -> Column:
    """Explode a mapping of kinds to key arrays into one (``kind``, ``keys``) row per entry."""
    entries = [
        F.struct(F.lit(kind).alias("kind"), values.alias("keys"))
        for kind, values in keys.items()
    ]
    return F.inline(F.array(*entries))


def extract_key_references(
    df: DataFrame, source: str, id_col: str, keys: Mapping[str, Column]
) -> DataFrame:
    """Extract the keys referenced by each ``id_col`` value; ``keys`` maps each kind to an array column."""
    keys_by_kind = df.select(
        F.lit(source).alias("source"),
        F.col(id_col).alias("user"),
        _explode_keys_by_kind(keys),
    )
    return keys_by_kind.select("source", "user", "kind", F.explode("keys").alias("key"))


def unknown_keys(
    references: list[DataFrame], region_lines: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Find keys from ``extract_key_references`` missing from the lookup tables, and count the ids using each."""
    region_keys = region_lines.unpivot([], ["reg_code", "reg_name"], "kind", "key")
    known_keys = region_keys.union(catalog.unpivot([], ["energy_type"], "kind", "key"))
    counts = (
        reduce(DataFrame.union, references)
        .filter(F.col("key").isNotNull())
        .groupBy("source", "kind", "key")
        .agg(F.count_distinct("user").alias("uses"))
    )
    unmatched = counts.join(known_keys.distinct(), ["kind", "key"], "left_anti")
    return unmatched.select("source", "kind", F.col("key").alias("unknown_key"), "uses")


def find_growth_mismatches(
    cells: DataFrame, catalog: DataFrame, tolerance_pct: float = 1.0
) -> DataFrame:
    """Find values that are inconsistent with the year-over-year growth published by the service.

    ``cells`` holds the current values. ``implied_value`` is the prior-year value with the published
    growth applied; either year's value may be the incorrect one.
    """
    codes = indicator_codes(catalog).withColumn("is_growth", F.lit(False))
    codes = codes.union(
        indicator_codes(catalog, GROWTH_SUFFIXES).withColumn("is_growth", F.lit(True))
    )
    value = F.col("value")
    is_growth = F.col("is_growth")
    usable_value = F.max(F.when(~is_growth & (value > MIN_USABLE_VALUE), value))
    measure_window = Window.partitionBy(*SERIES_KEY, "measure").orderBy("month_no")

    dated = cells.join(F.broadcast(codes), ["energy_type", "zb_code"]).withColumns(
        calendar_columns()
    )
    paired = dated.select(
        *SERIES_KEY,
        "sj_code",
        "measure",
        usable_value.over(measure_window.rangeBetween(0, 0)).alias("value"),
        usable_value.over(measure_window.rangeBetween(-12, -12)).alias(
            "year_ago_value"
        ),
        F.when(is_growth, value).alias("published_pct"),
    )
    compared = paired.withColumns(
        {
            "computed_pct": (value / F.col("year_ago_value") - 1) * 100,
            "implied_value": F.col("year_ago_value")
            * (1 + F.col("published_pct") / 100),
        }
    )
    return compared.filter(
        F.abs(F.col("computed_pct") - F.col("published_pct")) > tolerance_pct
    )


def estimate_distinct_cells(
    observations: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Count rows and estimate distinct cells and regions, per energy type and fetch month.

    The totals (``fetch_month`` is ``all``) merge the monthly HyperLogLog sketches, so the archive is scanned
    once and only sketches are shuffled. The default precision has a standard error of 0.8 percent.
    """
    sketch_keys = {
        "cells": F.xxhash64("reg_code", "zb_code", "sj_code"),
        "regions": F.xxhash64("reg_code"),
    }
    monthly_sketches = (
        observations.filter(has_valid_cell_key())
        .groupBy("energy_type", utc_month("fetched_at").alias("fetch_month"))
        .agg(
            F.count("*").alias("row_count"),
            *[
                F.hll_sketch_agg(key, precision_bits).alias(name)
                for name, key in sketch_keys.items()
            ],
        )
    )
    return (
        monthly_sketches.withColumn(
            "fetch_month", F.explode(F.array("fetch_month", F.lit("all")))
        )
        .groupBy("energy_type", "fetch_month")
        .agg(
            F.sum("row_count").alias("row_count"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_keys
            ],
        )
    )


def find_hot_series(observations: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the series that account for at least ``min_share`` of all archive rows.

    Counts are partially aggregated before the shuffle and the total comes from the file footers, so
    exact counts cost no more than a frequent-items sketch would.
    """
    counts = observations.groupBy(*SERIES_KEY).agg(F.count("*").alias("row_estimate"))
    counts = counts.withColumn("total_rows", observations.agg(F.count("*")).scalar())
    return counts.filter(F.col("row_estimate") / F.col("total_rows") >= min_share)
