"""Hierarchical forecast reconciliation across the region tree and across energy types.

Each region's output has four non-negative components (``parts``): the three reported sources and
"other". Total generation is their sum, so the sources can't exceed it. A parent usually produces more
than its listed children, and the residual is treated as an extra child, the parent's ``rest``.

The bottom-up pass computes a ``demand`` vector per region: its required components, followed by its
unallocated generation, indexed by the subset of sources that have no forecast and so could account for it.
The top-down pass allocates each parent's reconciled components among its children's demands.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.conventions import SOURCE_ENERGIES, TOTAL_ENERGY
from panelflow.functions.numbers import array_sum
from panelflow.operators.summaries import value_for_energy
from panelflow.session import materialize

_ENERGIES = (*SOURCE_ENERGIES, TOTAL_ENERGY)
_SOURCES = len(SOURCE_ENERGIES)
_PARTS = len(_ENERGIES)
# One indicator row per subset of sources, and the pairwise containment matrix of those subsets.
_SOURCE_SUBSETS = (np.arange(2**_SOURCES)[:, None] >> np.arange(_SOURCES)) & 1
_IS_SUBSET = (_SOURCE_SUBSETS[:, None] <= _SOURCE_SUBSETS).all(axis=2)
_DEMAND_SIZE = _PARTS + len(_SOURCE_SUBSETS)
_BALANCING_STEPS = 100
# Child errors partly cancel when summed, so children absorb only this share of a discrepancy with their
# parent. A large discrepancy indicates a structural break and must not propagate, so the reduction is capped.
_CONCEDED_SHARE, _MAX_CONCESSION = 0.1, 0.01


def _blend_forecast(forecast: np.ndarray, required: np.ndarray) -> np.ndarray:
    """Raise ``forecast`` most of the way to ``required`` if it falls short; use ``required`` if it is NaN."""
    reduction = np.minimum(
        _CONCEDED_SHARE * (required - forecast), _MAX_CONCESSION * required
    )
    return np.fmax(forecast, required - np.nan_to_num(reduction))


def _compute_demand(base: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Compute each region's demand from its base forecasts (NaN if missing) and summed child demands."""
    base_sources = base[:, :_SOURCES]
    total = base[:, _SOURCES]
    child_sources = below[:, :_SOURCES]
    is_missing = np.isnan(base_sources)
    sources = _blend_forecast(base_sources, child_sources)
    # Children's unallocated generation must fit the headroom of their unforecast sources, or count as "other".
    excess = (
        below[:, _PARTS:] @ _IS_SUBSET
        - np.maximum(sources - child_sources, 0) @ _SOURCE_SUBSETS.T
    )
    other = below[:, _SOURCES] + np.where(
        is_missing @ _SOURCE_SUBSETS.T > 0, 0, excess
    ).max(axis=1)
    min_total = sources.sum(axis=1) + below[:, _SOURCES] + excess.max(axis=1)
    unallocated = np.maximum(np.fmax(total, min_total) - sources.sum(axis=1) - other, 0)
    unallocated_by_subset = unallocated[:, None] * (
        is_missing[:, None] == _SOURCE_SUBSETS
    ).all(axis=2)
    scale = np.divide(
        _blend_forecast(total, min_total),
        min_total,
        out=np.ones_like(min_total),
        where=total < min_total,
    )
    return np.column_stack([sources, other, unallocated_by_subset]) * scale[:, None]


def _compute_allocation_matrices(parts: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Compute one flattened matrix per parent that maps a child's demand to its components.

    Required components are scaled down proportionally if they exceed the parent's. Unallocated generation
    is distributed over eligible components in proportion to their headroom, and any overflow is rebalanced.
    """

    def compute_scale(available: np.ndarray, requested: np.ndarray) -> np.ndarray:
        return np.divide(
            available,
            requested,
            out=np.ones_like(requested),
            where=requested > available,
        )

    required = below[:, :_PARTS]
    unallocated = below[:, _PARTS:, None]
    headroom = np.maximum(parts - required, 0)
    weights = headroom[:, None] * np.column_stack(
        [_SOURCE_SUBSETS, np.ones(len(_SOURCE_SUBSETS))]
    )
    for _ in range(_BALANCING_STEPS):
        weights /= np.maximum(weights.sum(axis=2, keepdims=True), np.finfo(float).tiny)
        weights *= compute_scale(headroom, (weights * unallocated).sum(axis=1))[:, None]
    scale_matrices = compute_scale(parts, required)[:, None] * np.eye(_PARTS)
    return np.concatenate([scale_matrices, weights], axis=1).reshape(
        len(parts), _DEMAND_SIZE * _PARTS
    )


def _apply_numpy_udf(
    func: Callable[[np.ndarray, np.ndarray], np.ndarray], values_col: str, below: str
) -> Column:
    """Apply a NumPy function, as an Arrow UDF, to a component or forecast column and a demand column."""

    @F.arrow_udf("ARRAY<DOUBLE>")
    def apply_batch(left: pa.Array, right: pa.Array) -> pa.Array:
        values, demands = (
            array.flatten().to_numpy(zero_copy_only=False) for array in (left, right)
        )
        result = func(values.reshape(-1, _PARTS), demands.reshape(-1, _DEMAND_SIZE))
        return pa.ListArray.from_arrays(
            np.arange(len(result) + 1) * result.shape[1], result.ravel()
        )

    return apply_batch(values_col, below)


def _apply_allocation(demand_col: str, matrix_col: str) -> Column:
    def compute_component(column: Column) -> Column:
        return array_sum(
            F.transform(
                demand_col,
                lambda amount, row: amount * F.get(matrix_col, row * _PARTS + column),
            )
        )

    return F.transform(F.lit(list(range(_PARTS))), compute_component)


def _aggregate_demands_by_level(
    base_forecasts: DataFrame, tree: DataFrame
) -> list[DataFrame]:
    """Return one DataFrame per depth, root first, with ``demand`` and the summed child demands (``below``)."""
    levels = []
    child_demands = base_forecasts.limit(0).select(
        "reg_code", "sj_code", F.col("base").alias("demand")
    )
    demand_sum = F.array(
        *[F.zeroifnull(F.sum(F.get("demand", index))) for index in range(_DEMAND_SIZE)]
    )
    for depth in range(base_forecasts.agg(F.max("depth")).first()[0] or 0, -1, -1):
        at_depth = F.col("depth") == depth
        months = base_forecasts.filter(at_depth).unionByName(
            child_demands, allowMissingColumns=True
        )
        aggregated = months.groupBy("reg_code", "sj_code").agg(
            F.array(*[F.max(F.get("base", index)) for index in range(_PARTS)]).alias(
                "base"
            ),
            demand_sum.alias("below"),
            (F.count("demand") > 0).alias("is_parent"),
        )
        joined = aggregated.join(
            tree.filter(at_depth).select("reg_code", "parent_code"), "reg_code", "left"
        )
        levels.insert(
            0,
            materialize(
                joined.withColumn(
                    "demand", _apply_numpy_udf(_compute_demand, "base", "below")
                )
            ),
        )
        child_demands = levels[0].select(
            F.col("parent_code").alias("reg_code"), "sj_code", "demand"
        )
    return levels


def _allocate_top_down(levels: list[DataFrame]) -> DataFrame:
    """Add each region's reconciled components (``parts``) and child allocation matrix (``grants``)."""
    demand = F.col("demand")
    root_parts = F.array_append(
        F.slice(demand, 1, _SOURCES), array_sum(F.slice(demand, _PARTS, _DEMAND_SIZE))
    )
    allocated = []
    for level in levels:
        if allocated:
            parents = (
                allocated[-1]
                .filter("is_parent")
                .select(F.col("reg_code").alias("parent_code"), "sj_code", "grants")
            )
            level = level.join(parents, ["parent_code", "sj_code"])
        level = level.withColumn(
            "parts", _apply_allocation("demand", "grants") if allocated else root_parts
        )
        allocated.append(
            materialize(
                level.withColumn(
                    "grants",
                    _apply_numpy_udf(_compute_allocation_matrices, "parts", "below"),
                )
            )
        )
    return reduce(DataFrame.unionByName, allocated)


def reconcile_forecasts(forecasts: DataFrame, tree: DataFrame) -> DataFrame:
    """Reconcile per-series ``forecast_gwh`` into coherent forecasts, keeping the originals as ``base_gwh``.

    Each region has rows where ``part`` is ``whole``. Parents also have residual ``rest`` rows, whose
    ``parent_code`` is the region itself. Rows with a given ``parent_code`` sum to that region's ``whole``,
    and sources never exceed total generation in any ``whole`` or ``rest``. Already coherent forecasts are
    unchanged, and regions outside the tree are reconciled independently. An energy type without a
    forecast gets the value implied by the hierarchy and a null ``base_gwh``.

    Each level is processed once per pass, and a parent uses only the sum of its children's demands.
    """
    base = F.array(*[value_for_energy(energy, "forecast_gwh") for energy in _ENERGIES])
    base_forecasts = materialize(
        forecasts.groupBy("reg_code", "sj_code")
        .agg(base.alias("base"))
        .join(tree.select("reg_code", "depth"), "reg_code", "left")
        .fillna({"depth": 0})
        .sortWithinPartitions("depth")
    )
    allocated = _allocate_top_down(_aggregate_demands_by_level(base_forecasts, tree))

    is_whole = F.col("part") == "whole"
    index = F.col("index")
    residual = F.zip_with(
        "parts",
        _apply_allocation("below", "grants"),
        lambda total, used: F.greatest(total - used, F.lit(0.0)),
    )
    part_labels = F.when(F.col("is_parent"), F.lit(["whole", "rest"])).otherwise(
        F.lit(["whole"])
    )
    exploded = allocated.withColumn("part", F.explode(part_labels))
    exploded = exploded.withColumn(
        "amounts", F.when(is_whole, F.col("parts")).otherwise(residual)
    )
    by_energy = F.array_append(F.slice("amounts", 1, _SOURCES), array_sum("amounts"))
    is_known = (
        F.get("base", index).isNotNull()
        | (F.get("parts", index) > 0)
        | (index == _SOURCES)
    )
    return (
        exploded.select("*", F.posexplode(by_energy).alias("index", "forecast_gwh"))
        .filter(is_known)
        .select(
            "reg_code",
            "part",
            F.when(is_whole, F.col("parent_code"))
            .otherwise(F.col("reg_code"))
            .alias("parent_code"),
            F.get(F.lit(list(_ENERGIES)), index).alias("energy_type"),
            "sj_code",
            F.when(is_whole, F.get("base", index)).alias("base_gwh"),
            "forecast_gwh",
        )
    )
