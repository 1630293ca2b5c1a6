"""Deduplicate the archive of overlapping fetches to one value per cell."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.conventions import CELL_KEY, OBSERVATION_KEY, SERIES_KEY
from panelflow.functions.months import is_month
from panelflow.functions.numbers import as_number, first_non_null, is_missing
from panelflow.operators.ordering import keep_last, deduplicate_hot_groups
from panelflow.operators.responses import (
    get_accepted_responses,
    flatten_compact_payload,
    flatten_datanodes,
)

# DDL for the ``precedence`` column of an archive row, for tables that store it.
PRECEDENCE_SCHEMA = "precedence STRUCT<fetched_at TIMESTAMP, fetch_id BIGINT, is_number BOOLEAN, earliness INT>"


def coerce_values(observations: DataFrame) -> DataFrame:
    """Add the numeric ``value`` and its ``state``: ``null``, ``not_numeric``, ``zero`` or ``number``."""
    state = (
        F.when(F.col("raw_value").isNull(), "null")
        .when(F.col("value").isNull(), "not_numeric")
        .when(is_missing(F.col("value")), "zero")
        .otherwise("number")
    )
    return observations.withColumn("value", as_number(F.col("raw_value"))).withColumn(
        "state", state
    )


def has_valid_cell_key() -> Column:
    """Return a predicate for rows with an indicator code and a valid month."""
    return F.col("zb_code").isNotNull() & is_month(F.col("sj_code"))


def precedence(*fetch_order_cols: str) -> Column:
    """Build the sort key used to deduplicate a cell; the row with the highest key is kept.

    A later fetch overrides an earlier one, even if its value is null. Within a fetch, the first
    numeric value ranks highest, or the first row if none is numeric.
    """
    return F.struct(
        *fetch_order_cols,
        F.col("value").isNotNull().alias("is_number"),
        F.bitwise_not("node_pos").alias("earliness"),
    )


def extract_archive_candidates(observations: DataFrame) -> DataFrame:
    """Return archive rows with a valid cell key, adding ``value`` and ``precedence``."""
    typed = coerce_values(observations.filter(has_valid_cell_key()))
    return typed.withColumn("precedence", precedence("fetched_at", "fetch_id"))


def extract_response_candidates(responses: DataFrame) -> DataFrame:
    """Return data nodes with a valid cell key from accepted responses, adding ``precedence``."""
    nodes = flatten_datanodes(get_accepted_responses(responses)).filter(
        has_valid_cell_key()
    )
    return nodes.withColumn("precedence", precedence("fetched_at", "response_id"))


def union_stored_candidates(observations: DataFrame, answers: DataFrame) -> DataFrame:
    """Union archive values with responses that have a ``compact_payload``. Responses win timestamp ties."""
    archive_rows = coerce_values(observations).withColumn("is_response", F.lit(False))
    response_rows = flatten_compact_payload(answers).withColumns(
        {"is_response": F.lit(True), "fetch_id": F.col("response_id")}
    )
    columns = [
        *CELL_KEY,
        "sj_name",
        "value",
        precedence("fetched_at", "is_response", "fetch_id").alias("precedence"),
    ]
    return (
        archive_rows.select(*columns)
        .union(response_rows.select(*columns))
        .filter(has_valid_cell_key())
    )


def get_latest_cells(
    candidates: DataFrame, *extra_cols: str, by_series: bool = False
) -> DataFrame:
    """Return the latest record for each cell, with its ``precedence``, ``value`` and ``extra_cols``.

    ``by_series`` partitions by series, which shuffles less data but scans the candidates three times.
    """
    records = candidates.select(*CELL_KEY, "precedence", "value", *extra_cols)
    if by_series:
        records = deduplicate_hot_groups(
            records, CELL_KEY, ["precedence"], SERIES_KEY
        ).repartition(*SERIES_KEY)
    return keep_last(records, CELL_KEY, ["precedence"])


def get_fetch_readings(candidates: DataFrame) -> DataFrame:
    """Return the first non-null ``value`` for each fetch and cell."""
    value = first_non_null(F.col("value"), F.col("node_pos"))
    return candidates.groupBy(*OBSERVATION_KEY).agg(value.alias("value"))


def duplicate_cells(candidates: DataFrame) -> DataFrame:
    """Find cells with multiple nodes in one fetch, reporting the retained value and the value range.

    Nodes are shuffled once, co-located with the other months of their fetch for better compression.
    A single sort then finds the few duplicates, so distinct counts are computed only for those.
    """
    observation_window = Window.partitionBy(*OBSERVATION_KEY)
    nodes = candidates.select(*OBSERVATION_KEY, "node_pos", "value").dropna(
        subset=OBSERVATION_KEY
    )
    flagged = nodes.repartition("fetch_id", *SERIES_KEY, "zb_code").withColumn(
        "repeats",
        F.min("node_pos").over(observation_window)
        < F.max("node_pos").over(observation_window),
    )
    return (
        flagged.filter("repeats")
        .distinct()
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.count("*").cast("int").alias("nodes"),
            F.count_distinct("value").cast("int").alias("distinct_values"),
            first_non_null(F.col("value"), F.col("node_pos")).alias("kept_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
