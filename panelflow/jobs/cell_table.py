"""Maintain a table of current cell values by upserting newly fetched responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.conventions import CELL_KEY, SERIES_KEY
from panelflow.operators.cells import (
    extract_archive_candidates,
    get_latest_cells,
    extract_response_candidates,
)
from panelflow.operators.joins import exclude_existing_keys
from panelflow.sinks.table_store import Table, TableStore

CELLS = Table(
    "cells",
    "reg_code STRING, energy_type STRING, zb_code STRING, sj_code STRING, value DOUBLE,"
    " fetched_at TIMESTAMP, action STRING",
    key=CELL_KEY,
    lookup=SERIES_KEY,
    group=SERIES_KEY,
)
MERGED = Table("merged", "response_id BIGINT")


def init_cell_table(store: TableStore, observations: DataFrame) -> None:
    """Initialize an empty store with the latest archived value for each cell."""
    cells = get_latest_cells(extract_archive_candidates(observations), by_series=True)
    with store.commit("archive"):
        store.write(
            CELLS,
            cells.select("*", "precedence.fetched_at", F.lit("kept").alias("action")),
        )


def merge_responses(store: TableStore, responses: DataFrame) -> None:
    """Upsert accepted responses not yet merged. Values older than the stored ones are ignored as ``stale``."""
    responses = exclude_existing_keys(responses, store.read(MERGED), ["response_id"])
    if responses.select("response_id").isEmpty():
        return
    source = get_latest_cells(extract_response_candidates(responses))
    affected_cells = store.read(CELLS, matching=responses.select(*SERIES_KEY))
    target = affected_cells.select(
        *CELL_KEY, F.struct("value", "fetched_at").alias("stored")
    )

    incoming = F.struct("value", "precedence.fetched_at")
    is_stale = F.col("precedence.fetched_at") < F.col("stored.fetched_at")
    action = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(is_stale, "stale")
        .otherwise("updated")
    )
    # Force a sort-merge join: the stored cells compress so well that Spark would broadcast millions of rows.
    merged = source.join(target.hint("merge"), list(CELL_KEY), "left").select(
        *CELL_KEY,
        F.when(is_stale, F.col("stored")).otherwise(incoming).alias("figure"),
        action.alias("action")
    )
    with store.commit("merge"):
        store.write(CELLS, merged.select(*CELL_KEY, "figure.*", "action"))
        store.write(MERGED, responses.select("response_id").distinct())


def read_cell_table(store: TableStore) -> DataFrame:
    """Return the current cells with the ``action`` that the latest merge applied to each."""
    in_latest_merge = F.col("commit_no") == store.commit_count() - 1
    action = F.when(in_latest_merge, F.col("action")).otherwise("kept")
    return store.in_force(CELLS).select(
        *CELL_KEY, "value", "fetched_at", action.alias("action")
    )
