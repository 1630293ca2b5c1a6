"""Queries that validate, parse, flatten, load and audit the stored responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.conventions import SERIES_KEY
from panelflow.functions.months import period_of, within_bounds
from panelflow.jobs.loading import summarize_loaded_data, load_responses
from panelflow.operators import response_audits, responses
from panelflow.operators.joins import deduplicate_by_key
from panelflow.plans.dataset import Dataset
from panelflow.session import new_scratch_path
from panelflow.sinks.table_store import TableStore
from panelflow.sinks.versions import replace_table
from panelflow.sources.response_files import (
    read_response_folders,
    write_response_folders,
)

_NODE_COLUMNS = ("response_id", "node_pos", *SERIES_KEY, "zb_code", "sj_code", "value")


def _load_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.get_accepted_responses(Dataset(spark, data_dir).responses)


def _load_accepted_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.get_accepted_responses(
        deduplicate_by_key(Dataset(spark, data_dir).responses, "response_id")
    )


def scan_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the responses to one directory per energy type and read them back with their bodies unchanged."""
    path = f"{out_dir or new_scratch_path(spark, 'responses')}/files"
    write_response_folders(Dataset(spark, data_dir).responses, path)
    return read_response_folders(spark, path)


def reject_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the rejected responses with their reasons, and write their bodies to the ``quarantine`` table."""
    rejected = responses.get_rejected_responses(Dataset(spark, data_dir).responses)
    quarantined = replace_table(
        rejected, f"{out_dir or new_scratch_path(spark, 'rejects')}/quarantine"
    )
    return quarantined.select("response_id", "run_id", *SERIES_KEY, "reason")


def normalize_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the typed ``payloads`` table, and return each response's encoding and size."""
    size_cols = responses.payload_sizes()
    summary_cols = ["response_id", "body_wrapped", "returndata_wrapped", *size_cols]
    payloads = _load_accepted_deduplicated(spark, data_dir).withColumns(size_cols)
    table = payloads.select(*summary_cols, "fetched_at", *SERIES_KEY, "payload.*")
    return replace_table(
        table, f"{out_dir or new_scratch_path(spark, 'normalized')}/payloads"
    ).select(*summary_cols)


def extract_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the label of every dimension code from each accepted response."""
    return responses.extract_labels(_load_accepted(spark, data_dir))


def flatten_datanodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension codes and value of each data node, without labels."""
    return responses.flatten_datanodes(
        _load_accepted_deduplicated(spark, data_dir)
    ).select(*_NODE_COLUMNS)


def filter_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter data nodes to the year range of their own request, and add its ``time_label``."""
    with_period = _load_accepted_deduplicated(spark, data_dir).withColumn(
        "period", period_of(F.col("time_value"))
    )
    in_range = within_bounds(
        F.col("sj_code"), F.col("period.from_month"), F.col("period.to_month")
    )
    nodes = responses.flatten_datanodes(with_period).filter(in_range)
    return nodes.select(*_NODE_COLUMNS, F.col("period.label").alias("time_label"))


def responses_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the accepted responses to long format, with one labelled observation per data node."""
    return responses.flatten_labelled_nodes(
        _load_accepted_deduplicated(spark, data_dir)
    ).select(
        "response_id",
        "node_pos",
        *SERIES_KEY,
        "zb_code",
        "zb_name",
        "sj_code",
        "sj_name",
        "value",
    )


def ingest_response_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the responses to one directory per energy type, ingest them, and return the load summary."""
    data = Dataset(spark, data_dir)
    root = out_dir or new_scratch_path(spark, "ingest")
    write_response_folders(data.responses, f"{root}/files")
    store = TableStore(data.session, root)
    with store.commit("files"):
        load_responses(store, read_response_folders(data.session, f"{root}/files"))
    return summarize_loaded_data(store)


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest label of every indicator, region and month, and how often it changed."""
    return response_audits.label_dictionary(
        responses.extract_labels(_load_accepted(spark, data_dir))
    )


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types found in payloads, and when each was first seen."""
    return response_audits.detect_schema_drift(_load_accepted(spark, data_dir))


def response_request_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses with the wrong region, an indicator of another energy type, or unrequested months."""
    catalog = Dataset(spark, data_dir).catalog
    return response_audits.find_request_mismatches(
        _load_accepted(spark, data_dir), catalog
    )
