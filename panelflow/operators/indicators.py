"""Look up indicator codes and names in the energy catalog.

The catalog has one row per energy type and does not grow with the data, so it is broadcast.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.conventions import INDICATOR_NAME_SUFFIX, MEASURE_SUFFIXES


def indicator_codes(
    catalog: DataFrame, suffixes: Mapping[str, str] = MEASURE_SUFFIXES
) -> DataFrame:
    """Return the ``zb_code`` for each ``energy_type`` and ``measure`` (``cur`` or ``cum``)."""
    codes = [
        F.struct(
            F.concat("base", F.lit(suffix)).alias("zb_code"),
            F.lit(measure).alias("measure"),
        )
        for measure, suffix in suffixes.items()
    ]
    return catalog.select("energy_type", F.inline(F.array(*codes)))


def tag_measures(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``measure``: ``cur`` or ``cum`` for the energy type's two indicators, otherwise ``other``."""
    tagged = df.join(
        F.broadcast(indicator_codes(catalog)), ["energy_type", "zb_code"], "left"
    )
    return tagged.fillna({"measure": "other"})


def select_measures(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Filter to monthly values and year-to-date totals, adding ``measure`` to distinguish them."""
    return df.join(F.broadcast(indicator_codes(catalog)), ["energy_type", "zb_code"])


def label_series(series: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the ``zb_code`` and ``zb_name`` under which reconciled values are published."""
    labels = catalog.select(
        "energy_type",
        F.concat("base", F.lit(MEASURE_SUFFIXES["cur"])).alias("zb_code"),
        F.concat("cn", F.lit(INDICATOR_NAME_SUFFIX)).alias("zb_name"),
    )
    return series.join(F.broadcast(labels), "energy_type")
