"""Helpers for joining a large, possibly skewed table to a smaller table of arbitrary size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.session import materialize

MAX_BROADCAST_ROWS = 200_000


def allow_skew_join(lookup: DataFrame) -> DataFrame:
    """Add a rebalance hint to an aggregated lookup so Spark can apply skew join optimization.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. An
    aggregate on the join key does not, so a single task would process all rows of the hot key.
    """
    return lookup.hint("rebalance")


def broadcast_if_small(keys: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow DataFrame if ``row_count`` is within the limit; otherwise apply ``allow_skew_join``."""
    return (
        F.broadcast(keys) if row_count <= MAX_BROADCAST_ROWS else allow_skew_join(keys)
    )


def filter_by_keys(df: DataFrame, keys: DataFrame, exact: bool = True) -> DataFrame:
    """Filter a large table to the rows matching ``keys``, minimizing scan and shuffle cost.

    A range filter on the first key column lets the scan skip row groups, and small key sets are
    broadcast to avoid a shuffle. With ``exact=False``, large key sets also avoid the shuffle by
    skipping the join, so unmatched rows within the range may remain.
    """
    leading_col = keys.columns[0]
    approx_key_count = F.approx_count_distinct(F.xxhash64(*keys.columns))
    key_count, min_key, max_key = keys.agg(
        approx_key_count, F.min(leading_col), F.max(leading_col)
    ).first()
    in_range = df.filter(F.col(leading_col).between(min_key, max_key))
    if key_count > MAX_BROADCAST_ROWS and not exact:
        return in_range
    distinct_keys = broadcast_if_small(keys.distinct(), key_count)
    return in_range.join(distinct_keys, keys.columns, "left_semi").select(*df.columns)


def exclude_existing_keys(
    df: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose ``keys`` are not in ``existing``. Compares only keys to avoid shuffling wide rows."""
    if existing.isEmpty():
        return df
    return filter_by_keys(
        df, materialize(df.select(*keys).subtract(existing.select(*keys).distinct()))
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``, assuming rows with the same key are identical.

    If the duplicate keys are few enough to broadcast, only their rows are shuffled.
    """
    duplicate_keys = materialize(
        df.groupBy(key).count().filter(F.col("count") > 1).select(key)
    )
    duplicate_key_count = duplicate_keys.count()
    if not duplicate_key_count:
        return df
    duplicate_keys = broadcast_if_small(duplicate_keys, duplicate_key_count)
    deduplicated = df.join(duplicate_keys, key, "left_semi").dropDuplicates([key])
    return (
        df.join(duplicate_keys, key, "left_anti")
        .unionByName(deduplicated)
        .select(*df.columns)
    )
