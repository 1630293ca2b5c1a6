"""Split a region's output between its east and west zones using yearly ratios."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.conventions import (
    EAST_SUFFIX,
    RATIO_COLUMNS,
    RATIO_COLUMN_BY_ENERGY,
    SERIES_KEY,
    SPLIT_REGION_CODE,
    WEST_SUFFIX,
)
from panelflow.functions.numbers import clamp
from panelflow.operators.ordering import keep_last


def _is_valid_ratio() -> Column:
    return F.col("ratio").between(0, 1)


def get_latest_valid_files(inspected_files: DataFrame) -> DataFrame:
    """Return each region's latest valid ratio file, which fully supersedes earlier uploads."""
    valid_files = inspected_files.filter(F.col("fault").isNull()).drop("csv_text")
    return keep_last(valid_files, ["reg_code"], ["uploaded_at", "file_id"])


def ratios_by_energy(lines: DataFrame, file_keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot each file to one ``ratio`` per ``energy_type`` and ``year``, keeping each year's last line."""
    keys = [*file_keys, "year"]
    deduplicated = keep_last(
        lines.select(*keys, "line_no", *RATIO_COLUMNS), keys, ["line_no"]
    )
    ratio_cols = [
        F.col(column).alias(energy) for energy, column in RATIO_COLUMN_BY_ENERGY.items()
    ]
    return deduplicated.unpivot(keys, ratio_cols, "energy_type", "ratio")


def apply_year_ratio(
    series: DataFrame, ratios: DataFrame, missing_ratio: float | None = 1.0
) -> DataFrame:
    """Join the yearly ``ratio`` from a single ratio file and add the ``east`` and ``west`` values.

    Years without a ratio fall back to ``missing_ratio``. The default, used by reports, allocates
    all output to the east; ``None`` leaves both zones null. A file has at most one ratio per energy
    type and four-digit year, which bounds the broadcast size.
    """
    bounded_ratios = ratios.filter(F.col("year").between(0, 9999))
    with_ratio = series.join(
        F.broadcast(bounded_ratios), ["energy_type", "year"], "left"
    )
    east = F.col("value") * F.coalesce("ratio", F.lit(missing_ratio))
    return with_ratio.withColumns({"east": east, "west": F.col("value") - east})


def split_region(
    named_series: DataFrame,
    ratios: DataFrame,
    reg_code: str = SPLIT_REGION_CODE,
    missing_ratio: float | None = 1.0,
) -> DataFrame:
    """Set ``zone`` to ``whole`` on every input row and add ``east`` and ``west`` rows for one region.

    Zone rows share their region's code, so filter to ``whole`` rows before summing across regions.
    """
    zone = F.col("zone")
    zones = F.when(
        F.col("reg_code") == reg_code, F.lit(["whole", "east", "west"])
    ).otherwise(F.lit(["whole"]))
    suffix = (
        F.when(zone == "east", EAST_SUFFIX)
        .when(zone == "west", WEST_SUFFIX)
        .otherwise("")
    )
    value = (
        F.when(zone == "east", F.col("east"))
        .when(zone == "west", F.col("west"))
        .otherwise(F.col("value"))
    )
    return (
        apply_year_ratio(named_series, ratios, missing_ratio)
        .withColumn("zone", F.explode(zones))
        .withColumns({"reg_name": F.concat("reg_name", suffix), "value": value})
        .drop("ratio", "east", "west")
    )


def filter_regions_with_ratios(series: DataFrame, ratios: DataFrame) -> DataFrame:
    """Filter ``series`` to the regions present in ``ratios``."""
    return series.join(ratios.select("reg_code").distinct(), "reg_code", "left_semi")


def split_listed_regions(series: DataFrame, ratios: DataFrame) -> DataFrame:
    """Split each region by its own ratios, flagging missing or invalid ratios in ``ratio_status``."""
    lookup = ratios.select(*SERIES_KEY, "year", "ratio", F.lit(True).alias("has_line"))
    status = (
        F.when(F.col("has_line").isNull(), "no_line")
        .when(F.col("ratio").isNull(), "no_number")
        .when(~_is_valid_ratio(), "out_of_range")
        .otherwise("ok")
    )
    east = F.col("value") * F.col("ratio")
    with_ratio = series.join(lookup, [*SERIES_KEY, "year"], "left")
    return with_ratio.select(
        *SERIES_KEY,
        "sj_code",
        "value",
        "ratio",
        status.alias("ratio_status"),
        east.alias("east"),
        (F.col("value") - east).alias("west"),
    )


def split_with_carried_ratios(usable: DataFrame, ratios: DataFrame) -> DataFrame:
    """Split each month using the latest valid ratio from the same year or earlier."""
    history = (
        ratios.filter(_is_valid_ratio())
        .groupBy(*SERIES_KEY)
        .agg(F.collect_list(F.struct("year", "ratio")).alias("history"))
    )
    as_of_ratio = F.array_max(
        F.filter("history", lambda entry: entry["year"] <= F.col("year"))
    )
    east = F.col("gwh") * F.col("carried.ratio")
    with_history = usable.join(history, list(SERIES_KEY), "left")
    return with_history.withColumn("carried", as_of_ratio).select(
        *SERIES_KEY,
        "sj_code",
        F.col("carried.year").alias("ratio_year"),
        "carried.ratio",
        east.alias("east_gwh"),
        (F.col("gwh") - east).alias("west_gwh"),
    )


def extrapolate_ratios(
    ratios: DataFrame, min_points: int = 3, years_ahead: int = 2
) -> DataFrame:
    """Estimate ratios for years without a valid one using linear regression on the valid ratios."""
    trends = (
        ratios.filter(_is_valid_ratio())
        .groupBy(*SERIES_KEY)
        .agg(
            F.collect_list("year").alias("years"),
            F.regr_slope("ratio", "year").alias("slope"),
            F.avg("year").alias("mean_year"),
            F.avg("ratio").alias("mean_ratio"),
        )
        .filter(F.size("years") >= min_points)
    )
    year_range = F.sequence(F.array_min("years"), F.array_max("years") + years_ahead)
    predicted_ratio = F.col("mean_ratio") + F.col("slope") * (
        F.col("year") - F.col("mean_year")
    )
    return trends.withColumn(
        "year", F.explode(F.array_except(year_range, "years"))
    ).select(
        *SERIES_KEY,
        "year",
        F.size("years").alias("points"),
        clamp(predicted_ratio, 0.0, 1.0).alias("ratio"),
    )
