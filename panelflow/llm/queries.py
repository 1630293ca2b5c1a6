"""Queries that run each corpus operator on its full input table, given a Spark session and a data directory."""

import os
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.llm import (
    bpe,
    chat,
    decontamination,
    lm_scoring,
    page_differencing,
    pii,
    quality,
    repeats,
    simhash,
)
from panelflow.llm.batches import to_binary_array, lengths_to_offsets
from panelflow.llm.tables import read_corpus_table

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SURROGATE_KEY_SETTING = "spark.panelflow.surrogates.secret"
# This key is public, so it is only suitable for testing and demos.
TRIAL_SURROGATE_KEY = "panelflow-trial"


def load_multilingual_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the tokenizer from ``VOCABULARY_FILE`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return bpe.Tokenizer(bpe.read_ranks(path))


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the surrogate key from the ``SURROGATE_KEY_SETTING`` session config, falling back to the trial key."""
    return spark.conf.get(SURROGATE_KEY_SETTING, TRIAL_SURROGATE_KEY)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the matching items."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(docs, items)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return simhash.group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text with boilerplate removed, and the neighbour it was compared with."""
    return page_differencing.extract_main_text(
        read_corpus_table(spark, data_dir, "pages")
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations for training, excluding any that are a prefix of a longer conversation."""
    return chat.format_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates and count the mentions replaced."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return pii.replace_personal_data(docs, get_surrogate_key(spark))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    tokenizer = load_multilingual_tokenizer(tokenizer_dir)
    digests = _token_digests(tokenizer.encode(F.col("text")), tokenizer).alias(
        "digests"
    )
    return (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", digests)
        .select("doc_id", "digests.*")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and those learned from the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    rules = quality.learn_quality_rules(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality.evaluate_quality(docs, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a digest of the remaining bytes."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return repeats.remove_repeats(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on the 80% of documents not held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = lm_scoring.score_documents(
        docs, lm_scoring.train_language_model(docs.filter(~held_out))
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def _token_digests(token_ids: Column, tokenizer: bpe.Tokenizer) -> Column:
    @F.arrow_udf("n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING")
    def digest_tokens(id_lists: pa.Array) -> pa.Array:
        counts = id_lists.value_lengths().cast(pa.int64())
        id_bytes = (
            id_lists.flatten().to_numpy().astype("<i4", copy=False).view(np.uint8)
        )
        contents = to_binary_array(
            id_bytes, 4 * lengths_to_offsets(counts.to_numpy())
        ), tokenizer.decode_batch(id_lists)
        digests = [
            pa.array([sha256(value.as_buffer()).hexdigest() for value in column])
            for column in contents
        ]
        return pa.StructArray.from_arrays(
            [counts, *digests], ["n_tokens", "ids_sha256", "decoded_sha256"]
        )

    return digest_tokens(token_ids)
