"""Sample data and helpers for the corpus tests. All texts here and in the tests are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelflow.llm.tables import SCHEMAS
from panelflow.plans import plain_sql

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS ",
    "É É \x1c \x85 \x00 😀😀",
    "\n\na\n\na\n \n",
]


def random_text(seed: int, num_words: int, vocabulary: int = 2000) -> str:
    """Generate random text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    syllables = ["ta", "ri", "mo", "ne", "ku", "sé", "lo", "vi", "da", "pu"]
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from tuples, with at most three partitions."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of documents with sequential IDs starting at 0."""
    return make_df(spark, enumerate(texts), "doc_id BIGINT, text STRING")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's columns, plus one whose name needs quoting."""
    return df.withColumns({name: F.lit("theirs") for name in (*names, "odd.name")})


def read_input_rows(data_dir: str, table: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the named reference query in DuckDB against the corpus tables."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.register(
                table, pq.read_table(Path(data_dir, f"{table}.parquet"))
            )
        return connection.sql(plain_sql.build_statement(query_name)).to_arrow_table()


def uses_python_udf(df: DataFrame) -> bool:
    """Return whether the physical plan contains a Python UDF operator."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
