"""Matrix balancing of monthly generation by source against monthly and annual totals."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.conventions import SOURCE_ENERGIES, TOTAL_ENERGY
from panelflow.functions.months import month_code
from panelflow.operators.summaries import value_for_energy

SOURCES = (*SOURCE_ENERGIES, "other")


def _fit_margins(
    matrices: np.ndarray, source_targets: np.ndarray, tolerance: float = 1e-13
) -> np.ndarray:
    """Apply iterative proportional fitting in place to a stack of positive month-by-source matrices."""
    month_targets = matrices.sum(axis=2)
    month_targets *= (source_targets.sum(axis=1) / month_targets.sum(axis=1))[:, None]
    unconverged = np.arange(len(matrices))
    while unconverged.size:
        fitted = matrices[unconverged]
        fitted *= (source_targets[unconverged] / fitted.sum(axis=1))[:, None, :]
        month_factors = month_targets[unconverged] / fitted.sum(axis=2)
        matrices[unconverged] = fitted * month_factors[:, :, None]
        unconverged = unconverged[np.abs(month_factors - 1).max(axis=1) > tolerance]
    return matrices


def _build_source_array(value_column: str) -> Column:
    source_values = [
        value_for_energy(energy_type, value_column) for energy_type in SOURCE_ENERGIES
    ]
    residual = value_for_energy(TOTAL_ENERGY, value_column)
    for source_value in source_values:
        residual = residual - source_value
    return F.array(*source_values, residual)


def balance_energy_months(usable_df: DataFrame, min_gwh: float = 0.001) -> DataFrame:
    """Scale each region-year's month-by-``SOURCES`` matrix to match its row and column targets.

    Each source's target is its December year-to-date total. The sum of these targets is allocated to
    months in proportion to their total generation. Only strictly positive matrices are balanced,
    which guarantees a unique solution.
    """

    @F.pandas_udf("ARRAY<DOUBLE>")
    def balance_matrices(entries: pd.Series, targets: pd.Series) -> pd.Series:
        matrices = np.stack(entries.to_list()).reshape(len(entries), 12, -1)
        return pd.Series(
            list(
                _fit_margins(matrices, np.stack(targets.to_list())).reshape(
                    len(entries), -1
                )
            )
        )

    def all_positive(array_column: str) -> Column:
        return F.forall(array_column, lambda gwh: gwh > min_gwh)

    matrices = (
        usable_df.groupBy("reg_code", "year", "month")
        .agg(
            _build_source_array("gwh").alias("entries"),
            _build_source_array("cum").alias("totals"),
        )
        .where(all_positive("entries"))
        .groupBy("reg_code", "year")
        .agg(
            F.flatten(
                F.sort_array(F.collect_list(F.struct("month", "entries")))["entries"]
            ).alias("entries"),
            F.max_by("totals", "month").alias("targets"),
        )
        .where((F.size("entries") == 12 * len(SOURCES)) & all_positive("targets"))
    )
    index = F.col("index")
    cells = matrices.select(
        "*",
        F.posexplode(balance_matrices("entries", "targets")).alias(
            "index", "balanced_gwh"
        ),
    )
    return cells.select(
        "reg_code",
        month_code(F.col("year") * 12 + F.floor(index / len(SOURCES))).alias("sj_code"),
        F.lit(list(SOURCES))[index % len(SOURCES)].alias("source"),
        F.col("entries")[index].alias("gwh"),
        "balanced_gwh",
    )
