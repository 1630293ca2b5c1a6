"""Corpus table schemas and DataFrame helpers shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelflow.operators.joins import broadcast_if_small
from panelflow.session import materialize
from panelflow.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}

# ``monotonically_increasing_id`` stores the row number in the low bits and the partition ID in the high bits.
_ROW_BITS = 33


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the columns that ``SCHEMAS`` declares for a table, cast to their declared types."""
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    df = spark.read.parquet(table_path(data_dir, table_name))
    return df.select(*(F.col(column).cast(data_type) for column, data_type in fields))


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null IDs and replacing null text with an empty string."""
    text = F.coalesce("text", F.lit("")).alias("text")
    return docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), text
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on ``doc_id``, broadcasting small ID sets to avoid a shuffle."""
    ids = materialize(excluded.select("doc_id").distinct())
    ids = broadcast_if_small(ids, ids.count())
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")


def with_position(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``position``, a zero-based global row number, without a single-partition sort.

    Range partitions are numbered independently. Only per-partition counts are gathered and broadcast.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = materialize(
        sorted_df.withColumn("position", F.monotonically_increasing_id()), "zstd"
    )
    numbered = numbered.withColumn("_range", F.shiftright("position", _ROW_BITS))
    partition_sizes = numbered.groupBy("_range").agg(
        F.count("*").alias("size"), F.min("position").alias("first")
    )
    preceding_rows = F.sum("size").over(Window.orderBy("_range")) - F.col("size")
    offsets = partition_sizes.select(
        "_range", (preceding_rows - F.col("first")).alias("_shift")
    )
    with_offsets = numbered.join(F.broadcast(offsets), "_range")
    return with_offsets.select(
        *df.columns, (F.col("position") + F.col("_shift")).alias("position")
    )
