"""Exact k-nearest-neighbour search over regions' seasonal profiles, without an all-pairs comparison.

A k-d tree recursively splits each energy type's points until every leaf (``box``) is small enough for
one task. Each query point searches its own box first, which bounds the distance to its true nearest
neighbours, and then searches only the other boxes within that radius.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.conventions import SERIES_KEY
from panelflow.functions.numbers import array_sum
from panelflow.session import materialize

_MONTHS = 12
_BOX_KEYS = ["energy_type", "box"]

# Maximum jitter per coordinate. It breaks ties so that a box of identical profiles can still be split.
_JITTER = 1e-12


def _harmonic_coordinates() -> Column:
    """Project the profile onto annual harmonics, concentrating variance in few axes. Preserves distances."""
    angles = [
        [2 * math.pi * axis * month / _MONTHS for month in range(_MONTHS)]
        for axis in range(_MONTHS)
    ]
    hartley_basis = ((np.cos(angles) + np.sin(angles)) / math.sqrt(_MONTHS)).tolist()

    def project(weights: Column, axis: Column) -> Column:
        jitter = F.hash("reg_code", axis) * (_JITTER / 2**31)
        terms = F.zip_with(
            "profile",
            weights,
            lambda share, weight: F.nanvl(share, F.lit(0.0)) * weight,
        )
        return array_sum(terms) + jitter

    return F.transform(F.lit(hartley_basis), project)


def _build_kd_tree(
    points: DataFrame, box_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their leaf ``box``, and the ``axis`` and ``cut`` of the splits at each level.

    Box ``n`` is split into ``2n`` and ``2n + 1`` at the median of its widest axis.
    """

    def build_split_candidate(axis: int) -> Column:
        quantiles = F.percentile_approx(F.col("position")[axis], [0.1, 0.5, 0.9], 100)
        return F.struct(
            (quantiles[2] - quantiles[0]).alias("width"),
            F.lit(axis).alias("axis"),
            quantiles[1].alias("cut"),
        )

    levels = []
    points = materialize(
        points.withColumns(
            {"position": _harmonic_coordinates(), "box": F.lit(1).cast("bigint")}
        )
    )
    while (
        not points.groupBy(_BOX_KEYS).count().where(F.col("count") > box_size).isEmpty()
    ):
        best_split = F.greatest(*map(build_split_candidate, range(_MONTHS)))
        boxes = points.groupBy(_BOX_KEYS).agg(
            F.count("*").alias("count"), best_split.alias("widest")
        )
        splits = materialize(
            boxes.where(F.col("count") > box_size).select(
                *_BOX_KEYS, "widest.axis", "widest.cut"
            )
        )
        child_box = 2 * F.col("box") + (F.get("position", "axis") > F.col("cut")).cast(
            "int"
        )
        reassigned = points.join(splits, _BOX_KEYS, "left").withColumn(
            "box", F.coalesce(child_box, "box")
        )
        points = materialize(reassigned.drop("axis", "cut"))
        levels.append(splits)
    return points, levels


def _find_boxes_within_radius(queries: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Return one row per query point and box within its search radius (``reach``), excluding its own box."""
    # ``gaps`` holds the squared distance from the query point to the box along each axis.
    probes = queries.withColumns(
        {
            "home": F.col("box"),
            "box": F.lit(1).cast("bigint"),
            "gaps": F.array_repeat(F.lit(0.0), _MONTHS),
        }
    )
    offset = F.get("position", "axis") - F.col("cut")
    side = F.col("side")
    far_side_gaps = F.transform(
        "gaps",
        lambda gap, axis: F.when(axis == F.col("axis"), offset**2).otherwise(gap),
    )
    distance = F.sqrt(array_sum("gaps"))
    for splits in levels:
        probes = (
            probes.join(splits, _BOX_KEYS, "left")
            .withColumn(
                "side", F.explode_outer(F.when(F.col("cut").isNotNull(), F.lit([0, 1])))
            )
            .withColumns(
                {
                    "box": F.coalesce(2 * F.col("box") + side, "box"),
                    "gaps": F.when(
                        side != (offset > 0).cast("int"), far_side_gaps
                    ).otherwise(F.col("gaps")),
                }
            )
            .where(distance < F.col("reach") - 10 * _JITTER)
            .drop("axis", "cut", "side")
        )
    return probes.where(F.col("box") != F.col("home"))


def _find_neighbours_in_boxes(
    queries: DataFrame, candidates: DataFrame, keys: list[str], k: int
) -> DataFrame:
    """Find each query point's ``k`` nearest candidates with the same ``keys``, excluding self-matches."""

    def search(query_pdf: pd.DataFrame, candidate_pdf: pd.DataFrame) -> pd.DataFrame:
        if query_pdf.empty:
            return pd.DataFrame()
        candidate_pdf = candidate_pdf.sort_values("reg_code")
        query_vecs = np.stack(query_pdf.profile.to_list())
        candidate_vecs = np.stack(candidate_pdf.profile.to_list())
        centre = candidate_vecs.mean(axis=0)
        scores = ((candidate_vecs - centre) ** 2).sum(axis=1) - 2 * (
            query_vecs - centre
        ) @ (candidate_vecs - centre).T
        # Take one extra neighbour, because a query point matches itself in its own box.
        num_nearest = min(k + 1, len(candidate_vecs))
        nearest = np.argpartition(scores, num_nearest - 1, axis=1)[:, :num_nearest]
        matches = query_pdf.loc[
            query_pdf.index.repeat(num_nearest), list(SERIES_KEY)
        ].assign(
            neighbour_code=candidate_pdf.reg_code.to_numpy()[nearest].ravel(),
            distance=np.linalg.norm(
                candidate_vecs[nearest] - query_vecs[:, None], axis=2
            ).ravel(),
        )
        return matches[matches.reg_code != matches.neighbour_code]

    grouped = [
        df.select(*keys, "reg_code", "profile").groupBy(keys)
        for df in (queries, candidates)
    ]
    schema = (
        "reg_code STRING, energy_type STRING, neighbour_code STRING, distance DOUBLE"
    )
    return grouped[0].cogroup(grouped[1]).applyInPandas(search, schema)


def _keep_k_nearest(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*SERIES_KEY).orderBy("distance", "neighbour_code")
    )
    ranked = matches.select(
        *SERIES_KEY, rank.alias("place"), "neighbour_code", "distance"
    )
    return ranked.where(F.col("place") <= k)


def find_nearest_profiles(
    points: DataFrame, k: int = 5, box_size: int = 1024
) -> DataFrame:
    """Find the ``k`` nearest other regions of the same energy type for each row of ``build_profile_vectors``."""
    points, levels = _build_kd_tree(points, max(box_size, 4 * k))
    same_box_matches = _keep_k_nearest(
        _find_neighbours_in_boxes(points, points, _BOX_KEYS, k), k
    )
    if not levels:
        return same_box_matches

    same_box_matches = materialize(same_box_matches)
    radius = F.when(F.count("*") == k, F.max("distance")).otherwise(float("inf"))
    queries = points.join(
        same_box_matches.groupBy(*SERIES_KEY).agg(radius.alias("reach")),
        list(SERIES_KEY),
    )
    probes = materialize(
        _find_boxes_within_radius(queries, levels).select(
            *_BOX_KEYS, "reg_code", "profile"
        )
    )

    # Handle skew by salting queries and replicating hot boxes, so each replica gets a bounded number of queries.
    salt_counts = probes.groupBy(_BOX_KEYS).agg(
        F.ceil(F.count("*") / (4 * box_size)).cast("int").alias("copies")
    )
    salted_queries = probes.join(salt_counts, _BOX_KEYS).withColumn(
        "copy", F.pmod(F.hash("reg_code"), "copies")
    )
    replicas = points.join(salt_counts, _BOX_KEYS).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
    cross_box_matches = _find_neighbours_in_boxes(
        salted_queries, replicas, [*_BOX_KEYS, "copy"], k
    )
    return _keep_k_nearest(same_box_matches.drop("place").union(cross_box_matches), k)
