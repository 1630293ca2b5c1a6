"""Outputs that are fully replaced on each job run, stored as numbered versions under one path.

A rerun never modifies files that readers may be using, and a failed run leaves the previous version current.
"""

from pyspark.sql import DataFrame, SparkSession

from panelflow import filesystem


def next_version_path(spark: SparkSession, path: str) -> str:
    """Return the directory for the next version under ``path``."""
    versions = [
        int(name) for name in filesystem.list_names(spark, path) if name.isdigit()
    ]
    return f"{path}/{max(versions, default=0) + 1:06}"


def current_version_path(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest version that has a ``_SUCCESS`` marker."""
    for name in reversed(filesystem.list_names(spark, path)):
        if filesystem.exists(spark, f"{path}/{name}/_SUCCESS"):
            return f"{path}/{name}"
    raise FileNotFoundError(f"{path} holds no complete version")


def has_version(spark: SparkSession, path: str) -> bool:
    """Return whether a complete version exists under ``path``."""
    return any(
        filesystem.exists(spark, f"{path}/{name}/_SUCCESS")
        for name in filesystem.list_names(spark, path)
    )


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next version of the Parquet table at ``path``, and read it back."""
    version_path = next_version_path(df.sparkSession, path)
    df.write.parquet(version_path)
    return df.sparkSession.read.schema(df.schema).parquet(version_path)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest complete version that ``replace_table`` wrote at ``path``."""
    return spark.read.parquet(current_version_path(spark, path))
