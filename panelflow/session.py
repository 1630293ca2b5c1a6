"""Spark session configuration and the shared scratch directory for intermediate results."""

import math
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
TASK_INPUT_SETTING = "spark.panelflow.taskInputBytes"
WINDOW_TASKS_SETTING = "spark.panelflow.windowTasks"

# An observation takes about 3 bytes in Parquet and over 200 in a sort, so Spark's 128 MB would expand to gigabytes.
DEFAULT_TASK_INPUT_BYTES = 4 * 2**20

# Splits align to row groups, so a task may read this multiple of its target size even with small row groups.
_MAX_SHARES_PER_TASK = 2

# Settings the CLI applies to its own session. The library never sets them on a caller's session.
RECOMMENDED_SETTINGS = {
    # Splitting a skewed join key is worth a possible extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid writing one file per shuffle partition when a small batch is cached for several writes.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Recording the Python call site of every expression would double the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {setting: spark.conf.get(setting, None) for setting in values}
    for setting, value in values.items():
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        for setting, value in previous_values.items():
            if value is None:
                spark.conf.unset(setting)
            else:
                spark.conf.set(setting, value)


def _get_task_input_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_INPUT_SETTING, None) or DEFAULT_TASK_INPUT_BYTES)


def size_session_for_input(spark: SparkSession, *paths: str) -> SparkSession:
    """Return a session that keeps task size bounded however large the highly compressed tables at ``paths`` are.

    Spark divides a table evenly across cores. If the size per core is within ``TASK_INPUT_SETTING``, return
    ``spark`` itself. Otherwise return a clone that uses more tasks, leaving the caller's settings unchanged.
    """
    task_bytes = _get_task_input_bytes(spark)
    parallelism = int(
        spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
        or spark.sparkContext.defaultParallelism
    )
    num_scan_tasks = math.ceil(
        max(filesystem.get_size_bytes(spark, path) for path in paths) / task_bytes
    )
    if num_scan_tasks <= parallelism:
        return spark

    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    upper_limits = {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.files.openCostInBytes": task_bytes // 32,
        # Shuffle data is far less compressed than the stored files.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes * 4,
    }
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for setting, limit in upper_limits.items():
        session.conf.set(
            setting,
            min(limit, parse_bytes(spark.conf.get(setting, None) or str(limit))),
        )
    partition_settings = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    )
    num_partitions = max(
        2 * num_scan_tasks,
        *[int(spark.conf.get(setting, None) or 0) for setting in partition_settings],
    )
    for setting in partition_settings:
        session.conf.set(setting, num_partitions)
    session.conf.set(WINDOW_TASKS_SETTING, 2 * num_scan_tasks)
    return session


def rebalance_scan(df: DataFrame, path: str) -> DataFrame:
    """Rebalance ``df``, a full scan of the table at ``path``, to about ``TASK_INPUT_SETTING`` bytes per task.

    Spark can't split a Parquet row group, and its own writer puts tens of millions of observations into one.
    If row counts reveal oversized splits, the table is copied once into small files. Copying streams the rows,
    whereas a shuffle into many partitions would hold the whole row group in memory, as a sort does.
    """
    spark = df.sparkSession
    target_tasks = math.ceil(
        filesystem.get_size_bytes(spark, path) / _get_task_input_bytes(spark)
    )
    if target_tasks <= _MAX_SHARES_PER_TASK:
        return df
    split_counts = (
        df.select(F.spark_partition_id().alias("split")).groupBy("split").count()
    )
    max_split_rows, total_rows = split_counts.agg(
        F.max("count"), F.sum("count")
    ).first()
    if (
        not total_rows
        or max_split_rows <= _MAX_SHARES_PER_TASK * total_rows / target_tasks
    ):
        return df
    # Write several files per target task so that they pack evenly into partitions.
    return materialize(
        df, "zstd", rows_per_file=math.ceil(total_rows / target_tasks / 4)
    )


def partition_for_windows(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, using the partition count set by ``size_session_for_input``, if any.

    Adaptive execution would coalesce these partitions by compressed size, although each task buffers its rows
    once per sort.
    """
    num_partitions = df.sparkSession.conf.get(WINDOW_TASKS_SETTING, None)
    return (
        df.repartition(int(num_partitions), *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a folder that ends with it.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="panelflow-")
    filesystem.delete_scratch_dir_on_exit(spark, temp_dir)
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_dir(spark)}/panelflow/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, compression: str | None = None, rows_per_file: int | None = None
) -> DataFrame:
    """Write ``df`` to a scratch table that lasts for the lifetime of the application, and read it back.

    This truncates the lineage, survives executor loss, and gives the optimizer the actual
    size of the result, so that later joins broadcast it only if it is small.
    """
    path = new_scratch_path(df.sparkSession, "scratch")
    writer = (
        df.write.option("maxRecordsPerFile", rows_per_file)
        if rows_per_file
        else df.write
    )
    writer.parquet(path, compression=compression)
    filesystem.delete_scratch_dir_on_exit(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
