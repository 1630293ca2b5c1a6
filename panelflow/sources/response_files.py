"""Read and write responses from the statistics service as partitioned files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow import filesystem
from panelflow.functions.text import path_label
from panelflow.operators.joins import exclude_existing_keys
from panelflow.sources.tables import SCHEMAS

_BODY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY,"
    " energy_type STRING, reg_code STRING"
)


def write_response_folders(responses: DataFrame, path: str) -> None:
    """Append responses not yet in ``path`` as Parquet partitioned by energy type, with bodies unchanged."""
    filesystem.make_dirs(responses.sparkSession, path)
    new_responses = exclude_existing_keys(
        responses, read_response_folders(responses.sparkSession, path), ["response_id"]
    )
    with_partition_key = new_responses.withColumn(
        "energy", path_label(F.col("energy_type"))
    )
    with_partition_key.write.mode("append").partitionBy("energy").parquet(path)


def read_response_folders(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all responses under ``path``."""
    return spark.read.schema(SCHEMAS["responses"]).parquet(
        path, recursiveFileLookup=True
    )


def read_body_files(spark: SparkSession, path: str, time_value: str) -> DataFrame:
    """Read raw response bodies, one per file, from ``energy_type=.../reg_code=...`` partitions.

    The partition columns hold the request parameters, so filtering on either enables partition pruning.
    ``fetched_at`` is the file's modification time and ``response_id`` is a hash of its path.
    """
    files = spark.read.format("binaryFile").schema(_BODY_FILE_SCHEMA).load(path)
    return files.select(
        F.xxhash64("path").alias("response_id"),
        F.lit(None).cast("bigint").alias("run_id"),
        F.col("modificationTime").alias("fetched_at"),
        "reg_code",
        "energy_type",
        F.lit(time_value).alias("time_value"),
        F.lit(200).alias("http_status"),
        F.col("content").cast("string").alias("body"),
    )
