"""Traverse the region hierarchy, which may have any depth and contain orphans or cycles.

Both traversals use pointer jumping, doubling the distance covered in each iteration. A depth of
1,000 takes ten iterations, and no intermediate result is larger than the output.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.conventions import SERIES_KEY
from panelflow.operators.joins import allow_skew_join
from panelflow.session import materialize


def _materialize_and_count_unresolved(paths: DataFrame) -> tuple[DataFrame, int]:
    materialized = materialize(paths)
    return materialized, materialized.filter(F.col("status").isNull()).count()


def region_ancestry(regions: DataFrame) -> DataFrame:
    """Resolve the root (``top_code``) and ``depth`` of each region from ``build_region_lookup``.

    ``status`` is ``ok``, ``orphan`` if the root's parent is not in the lookup, or ``cycle``, in which
    case the other columns are null. ``shortcuts`` holds the ancestors 1, 2, 4, ... levels up.
    """
    known_parents = regions.select(
        F.col("reg_code").alias("parent_code"), F.lit(True).alias("has_parent")
    )
    has_parent = F.col("has_parent").isNotNull()
    # A path has a null status until it reaches its root. ``top_code`` is the furthest ancestor found so far.
    paths, unresolved_count = _materialize_and_count_unresolved(
        regions.join(allow_skew_join(known_parents), "parent_code", "left").select(
            "reg_code",
            F.when(F.col("parent_code").isNull(), "ok")
            .when(~has_parent, "orphan")
            .alias("status"),
            F.when(has_parent, F.col("parent_code"))
            .otherwise(F.col("reg_code"))
            .alias("top_code"),
            has_parent.cast("bigint").alias("depth"),
            F.array_compact(F.array(F.when(has_parent, F.col("parent_code")))).alias(
                "shortcuts"
            ),
        )
    )
    is_unresolved = F.col("status").isNull()
    prev_unresolved_count = None
    # If an iteration resolves no paths, all remaining paths lead into a cycle.
    while unresolved_count and unresolved_count != prev_unresolved_count:
        ancestor_paths = paths.select(
            F.col("reg_code").alias("via"),
            "status",
            "top_code",
            F.col("depth").alias("further"),
        )
        unresolved_paths = paths.filter(is_unresolved).select(
            "reg_code", F.col("top_code").alias("via"), "depth", "shortcuts"
        )
        extended_paths = unresolved_paths.join(ancestor_paths, "via").select(
            "reg_code",
            "status",
            "top_code",
            F.col("depth") + F.col("further"),
            F.when(
                is_unresolved, F.array_append("shortcuts", F.col("top_code"))
            ).otherwise(F.col("shortcuts")),
        )
        prev_unresolved_count = unresolved_count
        paths, unresolved_count = _materialize_and_count_unresolved(
            paths.filter(~is_unresolved).union(extended_paths)
        )

    return paths.select(
        "reg_code",
        F.coalesce("status", F.lit("cycle")).alias("status"),
        F.when(~is_unresolved, F.col("top_code")).alias("top_code"),
        F.when(~is_unresolved, F.col("depth").cast("int")).alias("depth"),
        F.when(~is_unresolved, F.col("shortcuts")).alias("shortcuts"),
    )


def build_region_tree(regions: DataFrame) -> DataFrame:
    """Return ``region_ancestry`` without cycles, adding the resolved ``parent_code`` and ``is_leaf``."""
    acyclic = region_ancestry(regions).filter(F.col("status") != "cycle")
    tree = acyclic.withColumn("parent_code", F.get("shortcuts", 0))
    parents = tree.select(
        F.col("parent_code").alias("reg_code"), F.lit(False).alias("is_leaf")
    )
    return materialize(
        tree.join(parents.distinct(), "reg_code", "left").fillna({"is_leaf": True})
    )


def sum_over_descendants(
    df: DataFrame, tree: DataFrame, keys: list[str], value_cols: list[str]
) -> DataFrame:
    """Sum ``value_cols`` by ``keys`` over each region's descendants, excluding the region itself."""
    sums = [F.sum(name).alias(name) for name in value_cols]
    edges = tree.filter(F.col("parent_code").isNotNull()).select(
        "reg_code", "parent_code"
    )
    totals = (
        df.join(edges, "reg_code")
        .groupBy(F.col("parent_code").alias("reg_code"), *keys)
        .agg(*sums)
    )

    height = tree.agg(F.max("depth")).first()[0] or 1
    for level in range((height - 1).bit_length()):
        targets = F.array_compact(F.array("reg_code", F.get("shortcuts", level)))
        jumps = tree.select("reg_code", F.explode(targets).alias("target"))
        totals = (
            totals.join(jumps, "reg_code")
            .groupBy(F.col("target").alias("reg_code"), *keys)
            .agg(*sums)
        )
    return totals


def rollup_leaves(usable_series: DataFrame, tree: DataFrame) -> DataFrame:
    """Compare each region's own output with the sum over its leaf descendants."""
    month_keys = ["energy_type", "sj_code"]
    leaves = tree.filter("is_leaf").select("reg_code", F.lit(1).alias("leaves"))
    leaf_rows = usable_series.join(leaves, "reg_code").withColumnsRenamed(
        {"gwh": "leaf_gwh", "leaves": "reporting"}
    )
    own_output = usable_series.select(
        *SERIES_KEY, "sj_code", F.col("gwh").alias("own_gwh")
    )
    return (
        sum_over_descendants(leaf_rows, tree, month_keys, ["reporting", "leaf_gwh"])
        .join(own_output, ["reg_code", *month_keys], "left")
        .join(sum_over_descendants(leaves, tree, [], ["leaves"]), "reg_code")
        .select("reg_code", *month_keys, "leaves", "reporting", "leaf_gwh", "own_gwh")
        .withColumn("coverage", F.col("leaf_gwh") / F.col("own_gwh"))
    )
