"""Order-dependent transformations that stay parallel on heavily skewed data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.session import materialize


def keep_last(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_cols``.

    Uses an aggregate rather than a window, so each task shuffles at most one row per key.
    """
    other_cols = [
        name for name in df.columns if name not in keys and name not in order_cols
    ]
    packed = df.select(*keys, F.struct(*order_cols, *other_cols).alias("winner"))
    last_rows = packed.groupBy(*keys).agg(F.max("winner").alias("winner"))
    return last_rows.select(*keys, "winner.*").select(*df.columns)


def deduplicate_hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    group_cols: Sequence[str],
    busy_rows: int = 100_000,
) -> DataFrame:
    """Apply ``keep_last`` to groups with more than ``busy_rows`` rows, without shuffling the other rows.

    ``group_cols`` must be a subset of ``keys`` with few distinct keys per group, so that every resulting
    group fits in one task. Rows shuffled by group compress better than rows shuffled by the full key.
    """
    hot_groups = F.broadcast(
        df.groupBy(*group_cols)
        .count()
        .filter(F.col("count") > busy_rows)
        .select(*group_cols)
    )
    join_condition = [
        F.col(f"rows.{name}").eqNullSafe(F.col(f"busy.{name}")) for name in group_cols
    ]
    other_rows, hot_rows = (
        df.alias("rows").join(hot_groups.alias("busy"), join_condition, how)
        for how in ("anti", "semi")
    )
    return other_rows.unionByName(keep_last(hot_rows, keys, order_cols))


def with_cumulative_weight(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], weight_col: str
) -> DataFrame:
    """Add ``weight_before``, the sum of ``weight_col`` over a group's preceding rows, and ``weight_total``.

    A window would process each group in a single task. Instead, the table is range-partitioned,
    each partition is summed independently, and only the subtotals are combined across partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_cols).withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    offsets = (
        partitioned.groupBy(*keys, "range_no")
        .agg(F.sum(weight_col).alias("subtotal"))
        .select(
            *keys,
            "range_no",
            (
                F.sum("subtotal").over(group_window.orderBy("range_no"))
                - F.col("subtotal")
            ).alias("offset"),
            F.sum("subtotal").over(group_window).alias("weight_total"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "range_no")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.join(offsets, [*keys, "range_no"])
        .withColumn(
            "weight_before",
            F.col("offset")
            + F.sum(weight_col).over(running_window)
            - F.col(weight_col),
        )
        .drop("range_no", "offset")
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of each group's non-null values, for groups of any size.

    Spark's built-in ``median`` holds all distinct values of a group in a single task's memory.
    """
    histogram = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    ranked = with_cumulative_weight(histogram, keys, [value_col], "count")
    count_before = F.col("weight_before")
    total_count = F.col("weight_total")
    median_rows = ranked.filter(
        total_count.between(2 * count_before, 2 * (count_before + F.col("count")))
    )
    return median_rows.groupBy(*keys).agg(F.avg(value_col).alias(output_col))
