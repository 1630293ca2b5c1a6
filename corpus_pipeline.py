"""From raw documents to training tokens: filter, deduplicate, decontaminate, mask and tokenize.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
process texts without truncation, pass extra columns through, and return empty output for empty input.
Duplicate rows are collapsed by near-deduplication; the other stages process each copy identically.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow import filesystem
from panelflow.llm import bpe, decontamination, pii, quality, simhash
from panelflow.llm.queries import load_multilingual_tokenizer, get_surrogate_key
from panelflow.llm.tables import read_corpus_table
from panelflow.session import RECOMMENDED_SETTINGS, new_scratch_path
from panelflow.sinks import versions


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have null text or fail a base rule or a rule learned from the labels."""
    rules = quality.learn_quality_rules(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return quality.drop_low_quality(docs, rules)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group. Null and blank texts form one group."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with a null text or id are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars`` for modified texts. Nulls are preserved."""
    wrapped = docs.select("text", F.struct("*").alias("document"))
    masked = pii.replace_personal_data(wrapped, get_surrogate_key(spark))
    n_chars = F.when(F.col("n_replaced") > 0, F.length("text")).otherwise(
        F.col("document.n_chars")
    )
    document = (
        F.col("document").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return masked.select(document.alias("document")).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with its token ids and a round-trip flag. Null text yields no tokens."""
    return bpe.tokenize(docs, load_multilingual_tokenizer()).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("pii_surrogates", replace_personal_data),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written as Parquet to the shared scratch directory and read back. It is deleted
    once the next stage completes, so at most two copies of the corpus exist at a time.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    filesystem.make_dirs(spark, scratch_dir)
    filesystem.delete_scratch_dir_on_exit(spark, scratch_dir)
    for index, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{index}")
        docs = spark.read.parquet(f"{scratch_dir}/{index}")
        if index:
            filesystem.delete_scratch_dir(spark, f"{scratch_dir}/{index - 1}")
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, out_dir: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage's output under ``out_dir`` in a table named after the stage.

    Resumes after the last completed stage, so an interruption loses at most one stage of work. Because
    checkpoints are reused, changed input requires a new ``out_dir``.
    """
    paths = [f"{out_dir}/{name}" for name, _ in STAGES]
    completed = max(
        (
            index
            for index, path in enumerate(paths, 1)
            if versions.has_version(spark, path)
        ),
        default=0,
    )
    docs = (
        versions.read_current(spark, paths[completed - 1])
        if completed
        else read_corpus_table(spark, sf_dir, "documents")
    )
    for (_, stage), path in zip(STAGES[completed:], paths[completed:], strict=True):
        docs = versions.replace_table(stage(spark, docs, sf_dir), path)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run or resume the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--outdir", required=True, help="folder for the result of each stage"
    )
    options = parser.parse_args(argv)
    spark = SparkSession.builder.config(map=RECOMMENDED_SETTINGS).getOrCreate()
    print(
        f"{run_with_checkpoints(spark, options.data, options.outdir).count()} documents in {options.outdir}/{STAGES[-1][0]}"
    )


if __name__ == "__main__":
    main()
