"""Streaming helpers for file sources, exactly-once micro-batch commits and table replay."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelflow import filesystem
from panelflow.operators.joins import exclude_existing_keys
from panelflow.session import new_scratch_path, size_session_for_input
from panelflow.sinks.table_store import TableStore
from panelflow.sinks.versions import next_version_path
from panelflow.sources.tables import SCHEMAS, read_table, table_path

# Unique key of each table. The first column is an ID assigned at ingestion.
_ROW_KEYS = {
    "observations": ("fetch_id", "node_pos"),
    "responses": ("response_id",),
    "report_runs": ("run_id",),
}


def read_stream(
    spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int = 2000
) -> DataFrame:
    """Stream the Parquet files under ``source_dir`` using the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=max_files_per_trigger
    ).parquet(source_dir)


def start_commit_stream(
    stream: DataFrame,
    root: str,
    apply_batch: Callable[[TableStore, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``apply_batch`` on each micro-batch as a single commit to the store at ``root``.

    The checkpoint is also stored under ``root``, so a restarted query resumes from it. With a trigger
    ``interval`` such as ``1 minute`` it runs indefinitely; otherwise it processes available data and stops.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(batch.sparkSession, root)
        # Batch IDs reset if the checkpoint is lost, but the new query ID keeps the label unique.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        label = f"batch{batch_id}-of-{query_id}"
        # Spark reprocesses a batch if the job stopped between this commit and the checkpoint commit.
        if store.last_label() != label:
            with store.commit(label):
                apply_batch(store, batch)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", f"{root}/stream")
        .trigger(**trigger)
        .start()
    )


def _write_replay_batches(df: DataFrame, path: str, num_batches: int) -> None:
    """Write a table in batches, split into consecutive ranges of its first column (the ingestion ID).

    Each range is written separately to avoid the sort that a partitioned write would require.
    """
    row_id = F.col(df.columns[0])
    id_as_double = row_id.cast("double")
    lower_bound, upper_bound = df.agg(
        F.min(id_as_double), F.max(id_as_double) + 1
    ).first()
    bucket = F.width_bucket(
        id_as_double, F.lit(lower_bound), F.lit(upper_bound), num_batches
    )
    for batch_number, min_id, max_id in (
        df.groupBy(bucket).agg(F.min(row_id), F.max(row_id)).collect()
    ):
        df.filter(row_id.between(min_id, max_id)).write.parquet(
            f"{path}/delivery={batch_number}"
        )


def replay(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    start_query: Callable[..., StreamingQuery],
    root: str | None = None,
    num_batches: int = 3,
) -> TableStore:
    """Backfill a streaming job by replaying stored tables in full, and return the job's store.

    ``start_query`` takes one stream per table plus ``root``. Rows not yet in ``<root>/inbox`` are split
    into ``num_batches`` batches and moved there one at a time, with the job restarted for each batch.
    Rerunning after an interruption or after a table has grown never replays a row twice. To stream a
    directory in place without copying it, pass the job a ``read_stream`` of that directory instead.
    """
    spark = size_session_for_input(
        spark, *[table_path(data_dir, table) for table in tables]
    )
    root = root or new_scratch_path(spark, "stream")
    staging_dir = f"{root}/waiting-{uuid.uuid4().hex}"
    source_dirs = {table: f"{root}/inbox/{table}" for table in tables}
    try:
        for table, source_dir in source_dirs.items():
            filesystem.make_dirs(spark, source_dir)
            existing_rows = spark.read.schema(SCHEMAS[table]).parquet(
                source_dir, recursiveFileLookup=True
            )
            new_rows = exclude_existing_keys(
                read_table(spark, data_dir, table), existing_rows, _ROW_KEYS[table]
            )
            _write_replay_batches(new_rows, f"{staging_dir}/{table}", num_batches)

        streams = [
            read_stream(spark, source_dir, table)
            for table, source_dir in source_dirs.items()
        ]
        for batch_number in range(1, num_batches + 1):
            destinations = {
                f"{staging_dir}/{table}/delivery={batch_number}": source_dir
                for table, source_dir in source_dirs.items()
            }
            batch_dirs = [
                batch_dir
                for batch_dir in destinations
                if filesystem.exists(spark, batch_dir)
            ]
            for batch_dir in batch_dirs:
                filesystem.move(
                    spark, batch_dir, next_version_path(spark, destinations[batch_dir])
                )
            # Always run on the last iteration to pick up any batch that an earlier call left unprocessed.
            if batch_dirs or batch_number == num_batches:
                start_query(*streams, root=root).awaitTermination()
    finally:
        filesystem.delete_scratch_dir(spark, staging_dir)
    return TableStore(spark, root)
