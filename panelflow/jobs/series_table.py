"""Incrementally refresh the monthly series table, recomputing only the series affected by new fetches.

A revised total can change months that were not refetched, so the current source values are stored
alongside the series, and each affected series is reconciled in full.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.conventions import SERIES_KEY
from panelflow.operators.cells import PRECEDENCE_SCHEMA, extract_archive_candidates
from panelflow.operators.indicators import label_series, select_measures
from panelflow.operators.joins import filter_by_keys
from panelflow.operators.ordering import keep_last, deduplicate_hot_groups
from panelflow.operators.reconcile import align_measures, reconcile
from panelflow.operators.revisions import diff_series
from panelflow.session import materialize
from panelflow.sinks.table_store import SHARD_COLUMN, Table, TableStore

_MONTH = "reg_code STRING, energy_type STRING, sj_code STRING"

FIGURES = Table(
    "figures",
    f"{_MONTH}, measure STRING, value DOUBLE, sj_name STRING, {PRECEDENCE_SCHEMA}",
    key=(*SERIES_KEY, "sj_code", "measure"),
    order="precedence",
    lookup=SERIES_KEY,
)
MONTHLY_SERIES = Table(
    "monthly_series",
    f"{_MONTH}, sj_name STRING, value DOUBLE, zb_code STRING, zb_name STRING",
    key=(*SERIES_KEY, "sj_code"),
    lookup=SERIES_KEY,
)
CHANGES = Table(
    "changes",
    f"{_MONTH}, change STRING, old_value DOUBLE, new_value DOUBLE",
    compacted=False,
)
# A fetch may arrive in several batches, so it is reapplied if its row count or position sum changes.
APPLIED = Table("applied", "fetch_id BIGINT, nodes BIGINT, positions BIGINT")


def prepare_figures(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Select the archived observations needed for reconciliation, with the columns of ``FIGURES``."""
    candidates = extract_archive_candidates(select_measures(observations, catalog))
    return candidates.select(*FIGURES.key, "precedence", "value", "sj_name")


def reconcile_affected_series(
    store: TableStore, new_values: DataFrame, with_labels: bool = False
) -> DataFrame:
    """Store new values and return the affected series, reconciled. Must be called within a commit."""
    incoming = store.sharded(
        FIGURES,
        deduplicate_hot_groups(new_values, FIGURES.key, [FIGURES.order], SERIES_KEY),
    )
    stored_values = store.write_and_recall(
        FIGURES,
        keep_last(incoming, (*FIGURES.key, SHARD_COLUMN), [FIGURES.order]),
        SERIES_KEY,
    )
    # The store holds only a few versions of each cell, so even hot series are small at this point.
    keys = (*SERIES_KEY, SHARD_COLUMN)
    return reconcile(
        align_measures(store.sharded(FIGURES, stored_values), keys, with_labels), keys
    )


def apply_fetches(
    store: TableStore, observations: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Apply all pending fetches to the series table and return the resulting changes.

    Source values, series, the change log and the record of applied fetches are committed atomically.
    The initial load logs no changes.
    """
    fetches = observations.groupBy("fetch_id").agg(
        F.count("*").alias("nodes"), F.sum("node_pos").alias("positions")
    )
    pending_fetches = materialize(
        fetches.join(store.read(APPLIED), fetches.columns, "left_anti")
    )
    is_initial_load = not store.commit_count()
    if not is_initial_load:
        if pending_fetches.isEmpty():
            return store.read(CHANGES).limit(0)
        observations = filter_by_keys(observations, pending_fetches.select("fetch_id"))

    with store.commit("fetches"):
        store.write(APPLIED, pending_fetches)
        affected_series = reconcile_affected_series(
            store, prepare_figures(observations, catalog), with_labels=True
        )
        updated_series = store.write(
            MONTHLY_SERIES, label_series(affected_series, catalog)
        )
        if is_initial_load:
            return store.read(CHANGES)
        previous_series = store.committed().read(
            MONTHLY_SERIES, matching=updated_series.select(*SERIES_KEY)
        )
        return store.write(CHANGES, diff_series(previous_series, updated_series))
