"""Load each response into the observations table exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.functions.months import is_month, month_code, month_number
from panelflow.functions.text import path_label
from panelflow.operators.joins import exclude_existing_keys, deduplicate_by_key
from panelflow.operators.responses import (
    decode_responses,
    is_accepted,
    flatten_labelled_nodes,
    payload_sizes,
)
from panelflow.sinks.table_store import Table, TableStore
from panelflow.sources.tables import SCHEMAS

OBSERVATIONS = Table(
    "observations",
    "response_id BIGINT, node_pos INT, fetched_at TIMESTAMP, reg_code STRING, energy_type STRING,"
    " zb_code STRING, zb_name STRING, sj_code STRING, sj_name STRING, value DOUBLE",
    compacted=False,
)
QUARANTINE = Table(
    "quarantine", f"{SCHEMAS['responses']}, reason STRING", compacted=False
)
LOADED = Table(
    "loaded",
    "response_id BIGINT, energy_type STRING, reg_code STRING, reason STRING, nodes INT",
)


def _get_new_responses(store: TableStore, responses: DataFrame) -> DataFrame:
    """Return one row per ``response_id`` not yet recorded in the ``LOADED`` tracking table.

    Ids are assigned in arrival order, so the lookup usually scans only the most recent entries.
    """
    already_loaded = store.read(LOADED, matching=responses.select("response_id"))
    return deduplicate_by_key(
        exclude_existing_keys(responses, already_loaded, ["response_id"]), "response_id"
    )


def load_responses(store: TableStore, responses: DataFrame) -> None:
    """Append new responses to the observations or quarantine table. Must be called within a commit."""
    new_responses = _get_new_responses(store, responses)
    decoded = decode_responses(new_responses).select(
        *responses.columns, "reason", "payload"
    )
    decoded = decoded.withColumns(
        {
            "body": F.when(~is_accepted(), F.col("body")),
            "nodes": payload_sizes()["nodes"],
        }
    ).persist()
    try:
        energy_partition = path_label(F.col("energy_type")).alias("energy")
        store.write(
            OBSERVATIONS, flatten_labelled_nodes(decoded), folder=energy_partition
        )
        store.write(QUARANTINE, decoded.filter(~is_accepted()))
        store.write(LOADED, decoded)
    finally:
        decoded.unpersist()


def summarize_loaded_data(store: TableStore) -> DataFrame:
    """Return the stored response counts, node counts and month range per energy type and region."""
    keys = ["energy_type", "reg_code"]
    response_stats = (
        store.read(LOADED)
        .groupBy(*keys)
        .agg(
            F.count_if(is_accepted()).alias("accepted"),
            F.count_if(~is_accepted()).alias("rejected"),
            F.count_if(is_accepted() & (F.col("nodes") == 0)).alias("empty"),
        )
    )
    month_no = F.when(is_month(F.col("sj_code")), month_number("sj_code"))
    node_stats = (
        store.read(OBSERVATIONS)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("nodes"),
            F.count("value").alias("numbers"),
            month_code(F.min(month_no)).alias("first_month"),
            month_code(F.max(month_no)).alias("last_month"),
        )
    )
    return response_stats.join(node_stats, keys, "left").fillna(0, ["nodes", "numbers"])
