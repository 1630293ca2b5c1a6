"""Distributed training of a recurrent language model, and document-level scoring with it.

Text is ASCII-lowercased and split on ASCII whitespace, with one end token appended per document.
The network predicts the most frequent words directly and maps all others to a single UNK token, whose
probability is divided among them in proportion to their smoothed counts. It therefore has the same
event space as the unigram baseline reported alongside it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.batches import byte_slices, lengths_to_offsets, split_words
from panelflow.llm.gru import END_TOKEN_ID, GruModel, Trainer
from panelflow.session import materialize

UNK_TOKEN_ID = 1
SMOOTHING = 0.5
MAX_VOCAB_WORD_BYTES = 64

_FIRST_WORD_ID = 2
_TEXT_BATCH_BYTES = 8 * 1024 * 1024
# Training passes per epoch, as (start bucket, end bucket, learning rate) over 16 document hash buckets.
# The first is a short warm-up, because weight averaging only works for networks with a similar starting point.
_PASSES = ((0, 1, 0.03), (1, 4, 0.02), (4, 9, 0.01), (9, 16, 0.005))
_AVERAGING_FAN_IN = 64
_WEIGHT_SCHEMA = "source INT, name STRING, n_tokens BIGINT, weights BINARY"
_PARTIAL_SCHEMA = "doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, log_counts DOUBLE, score DOUBLE, unlisted ARRAY<STRING>"


class _Tokens(NamedTuple):
    """Tokenized texts: token ids, per-text lengths, and the words with their row and vocabulary indices."""

    ids: np.ndarray
    lengths: np.ndarray
    words: pa.Array
    rows: np.ndarray
    places: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """The top training words by descending count. The network uses the first ``network_words`` of them."""

    words: pa.Array
    counts: np.ndarray
    network_words: int
    documents: int
    all_words: int
    distinct_words: int

    @property
    def train_tokens(self) -> int:
        """The total number of training tokens, including end tokens."""
        return self.all_words + self.documents

    @property
    def total_mass(self) -> float:
        """The sum of smoothed counts over all observed tokens, plus one placeholder for unseen tokens."""
        return self.train_tokens + SMOOTHING * (
            self.distinct_words + bool(self.documents) + 1
        )

    def frequencies(self) -> np.ndarray:
        """Return the smoothed count of each token in the network's vocabulary."""
        top_counts = self.counts[: self.network_words]
        unk_count = (
            self.all_words
            - top_counts.sum()
            + SMOOTHING * (self.distinct_words - len(top_counts) + 1)
        )
        return np.concatenate(
            [[self.documents + SMOOTHING, unk_count], top_counts + SMOOTHING]
        )

    def tokenize(self, texts: pa.Array) -> _Tokens:
        """Tokenize texts. Out-of-vocabulary (OOV) words get the vocabulary index ``len(self.words)``."""
        words, rows = split_words(pc.ascii_lower(texts))
        ranks = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        ids = np.full(len(words) + len(texts), END_TOKEN_ID, np.int32)
        ids[np.arange(len(words)) + rows] = np.where(
            ranks < self.network_words, ranks + _FIRST_WORD_ID, UNK_TOKEN_ID
        )
        return _Tokens(
            ids, np.bincount(rows, minlength=len(texts)) + 1, words, rows, ranks
        )


@dataclass(frozen=True)
class LanguageModel:
    """The network and vocabulary sent to each task, plus a ``(word, count)`` DataFrame of all training words."""

    network: GruModel
    vocabulary: Vocabulary
    word_counts: DataFrame


def train_language_model(
    docs: DataFrame,
    network_words: int = 4094,
    hidden: int = 16,
    classes: int = 48,
    epochs: int = 1,
    max_listed_words: int = 1 << 18,
) -> LanguageModel:
    """Compute word counts and train the network on all ``docs`` for the given number of ``epochs``.

    In each pass, every task trains a copy of the network on its partition, and the copies are
    averaged, weighted by token count. The weights therefore depend on how the input is partitioned.
    At most ``max_listed_words`` words are sent to the tasks; the remaining counts stay in a DataFrame.
    Null texts are treated as empty, rows are not deduplicated, and empty input yields an untrained model.
    """
    partial_counts = docs.select("text").mapInArrow(
        _count_words, "word STRING, count BIGINT"
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    vocabulary = _build_vocabulary(
        word_counts, docs.count(), network_words, max_listed_words
    )
    network = GruModel.untrained(vocabulary.frequencies(), hidden, classes)
    for epoch in range(epochs):
        bucket = F.pmod(F.xxhash64("doc_id", F.lit(epoch)), F.lit(16))
        for start_bucket, end_bucket, learning_rate in _PASSES:
            texts = docs.filter(bucket.between(start_bucket, end_bucket - 1)).select(
                "text"
            )
            network = _train_pass(texts, network, vocabulary, learning_rate)
    return LanguageModel(network, vocabulary, word_counts)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` per row.

    ``score`` and ``base_score`` are the log10 probabilities of the full text under the model and the unigram
    baseline. ``n_known`` counts tokens seen in training. A null or blank text has only the end token.
    Rows are scored independently, even with null or duplicate ids. Other columns are ignored.
    """
    network = model.network
    vocabulary = model.vocabulary

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield _compute_partial_scores(batch, network, vocabulary)

    partial_scores = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score_batches, _PARTIAL_SCHEMA
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )
    oov_words = partial_scores.select("row", F.explode("unlisted").alias("word")).join(
        model.word_counts, "word", "left"
    )
    log_count = F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)
    oov_stats = oov_words.groupBy("row").agg(
        F.count("count").alias("more_known"), F.sum(log_count).alias("more")
    )
    oov_score = F.coalesce("more", F.lit(0.0))
    return partial_scores.join(oov_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.train_tokens).cast("long").alias("train_tokens"),
        (
            F.col("log_counts")
            + oov_score
            - F.col("n_tokens") * math.log10(vocabulary.total_mass)
        ).alias("base_score"),
        (F.col("score") + oov_score).alias("score"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"]
        words = pa.chunked_array(
            [split_words(pc.ascii_lower(texts[rows]))[0] for rows in byte_slices(texts)]
        )
        yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])


def _build_vocabulary(
    word_counts: DataFrame, n_docs: int, network_words: int, max_words: int
) -> Vocabulary:
    """Build a vocabulary of at most ``max_words`` short words, using a histogram to pick the frequency cutoff."""
    is_short = F.octet_length("word") <= MAX_VOCAB_WORD_BYTES
    binned_counts = word_counts.withColumn(
        "grade", F.when(is_short, F.floor(8 * F.log2("count"))).otherwise(-1)
    )
    histogram = (
        binned_counts.groupBy("grade")
        .agg(F.count("*").alias("words"), F.sum("count").alias("uses"))
        .collect()
    )
    bins = [row.grade for row in histogram if row.grade >= 0]
    top_bins = [
        bin_id
        for bin_id in bins
        if sum(row.words for row in histogram if row.grade >= bin_id) <= max_words
    ]
    top_words = binned_counts.filter(F.col("grade").isin(top_bins)).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    return Vocabulary(
        words=top_words["word"].combine_chunks(),
        counts=top_words["count"].to_numpy(),
        network_words=min(network_words, len(top_words)),
        documents=n_docs,
        all_words=sum(row.uses for row in histogram),
        distinct_words=sum(row.words for row in histogram),
    )


def _train_pass(
    texts: DataFrame, network: GruModel, vocabulary: Vocabulary, learning_rate: float
) -> GruModel:
    top_indices = np.arange(vocabulary.network_words)
    vocabulary = replace(
        vocabulary,
        words=vocabulary.words.take(top_indices),
        counts=vocabulary.counts[top_indices],
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, n_tokens = Trainer(network, learning_rate), 0
        for batch in filter(len, batches):
            for rows in byte_slices(batch["text"], _TEXT_BATCH_BYTES):
                ids = vocabulary.tokenize(batch["text"][rows]).ids
                trainer.learn(ids)
                n_tokens += len(ids)
        if n_tokens:
            yield from (
                _serialize_weights(0, name, n_tokens, values)
                for name, values in trainer.model.weights.items()
            )

    weights_df = texts.mapInArrow(train_partition, _WEIGHT_SCHEMA).withColumn(
        "source", F.spark_partition_id()
    )
    n_models = texts.rdd.getNumPartitions()
    while n_models > 1:
        merged_source = F.floor(F.col("source") / _AVERAGING_FAN_IN).cast("int")
        groups = weights_df.withColumn("source", merged_source).groupBy(
            "source", "name"
        )
        weights_df, n_models = groups.applyInArrow(_average_weights, _WEIGHT_SCHEMA), -(
            -n_models // _AVERAGING_FAN_IN
        )
    averaged_weights = {
        row.name: np.frombuffer(row.weights, np.float32).reshape(
            network.weights[row.name].shape
        )
        for row in weights_df.collect()
    }
    return replace(network, weights=network.weights | averaged_weights)


def _serialize_weights(
    source: int, name: str, n_tokens: int, weights: np.ndarray
) -> pa.RecordBatch:
    blob = weights.astype(np.float32).tobytes()
    return pa.record_batch(
        {
            "source": np.int32([source]),
            "name": [name],
            "n_tokens": [n_tokens],
            "weights": [blob],
        }
    )


def _average_weights(rows: pa.Table) -> pa.Table:
    token_counts = rows["n_tokens"].to_numpy()
    weight_arrays = [
        np.frombuffer(blob, np.float32) for blob in rows["weights"].to_pylist()
    ]
    mean = np.average(weight_arrays, axis=0, weights=token_counts)
    return pa.table(
        _serialize_weights(
            rows["source"][0].as_py(), rows["name"][0].as_py(), token_counts.sum(), mean
        )
    )


def _compute_partial_scores(
    batch: pa.RecordBatch, network: GruModel, vocabulary: Vocabulary
) -> pa.RecordBatch:
    """Compute document scores without the log counts of OOV words, which are emitted for a downstream join."""
    oov_index = len(vocabulary.words)
    log_counts = np.append(np.log10(vocabulary.counts + SMOOTHING), 0.0)
    log_probs_given_unk = log_counts - np.log10(vocabulary.frequencies()[UNK_TOKEN_ID])
    log_probs_given_unk[: vocabulary.network_words] = 0.0
    log_end_count = np.log10(vocabulary.documents + SMOOTHING)

    all_ids, parts = [], []
    for row_slice in byte_slices(batch["text"], _TEXT_BATCH_BYTES):
        ids, lengths, words, rows, ranks = vocabulary.tokenize(batch["text"][row_slice])
        oov_counts = np.bincount(rows[ranks == oov_index], minlength=len(lengths))
        columns = {
            "doc_id": batch["doc_id"][row_slice],
            "n_tokens": lengths,
            "n_known": lengths - oov_counts - (not vocabulary.documents),
            "log_counts": np.bincount(rows, log_counts[ranks], len(lengths))
            + log_end_count,
            "score": np.bincount(rows, log_probs_given_unk[ranks], len(lengths)).astype(
                np.float64
            ),
            "unlisted": pa.ListArray.from_arrays(
                lengths_to_offsets(oov_counts), words.filter(ranks == oov_index)
            ),
        }
        all_ids.append(ids)
        parts.append(pa.record_batch(columns))
    scored = pa.concat_batches(parts)
    network_scores = network.log_likelihoods(
        np.concatenate(all_ids), scored["n_tokens"].to_numpy()
    ) / np.log(10)
    score_index = scored.schema.get_field_index("score")
    return scored.set_column(
        score_index, "score", pa.array(scored["score"].to_numpy() + network_scores)
    )
