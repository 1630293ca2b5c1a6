"""Detect test items in training documents: BM25 retrieval for every passage, then an n-gram overlap check."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.llm import batches as arrow
from panelflow.llm.block_max_wand import BlockMaxIndex
from panelflow.llm.tables import select_document_texts, exclude_documents
from panelflow.operators.joins import allow_skew_join
from panelflow.session import materialize

BM25_K1, BM25_B = 1.2, 0.75

_FULL_SCORE = 1 << 30
_LEAK_SCHEMA = "doc_id BIGINT, item_id BIGINT, score DOUBLE, question_overlap DOUBLE, answer_overlap DOUBLE"
_LEAK_TYPES = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
_ASCII_FOLDING = bytes(
    ord(chr(byte).lower() if chr(byte).isalnum() else " ") for byte in range(128)
)
_BYTE_FOLDING = _ASCII_FOLDING + bytes(range(128, 256))


@dataclass(frozen=True)
class LeakCriteria:
    """Settings that determine when a passage counts as a leak of a test item.

    ``min_score`` is the retrieval threshold, as a fraction of the item's BM25 score against itself. Overlap is
    the fraction of a question's or answer's words covered by n-grams of length ``run_words`` found in the passage.
    An item longer than ``excerpt_words`` is indexed as excerpts with 50% overlap, so partial quotes are
    also detected and passage length stays bounded.
    A passage starts every ``stride`` words and is long enough to contain any excerpt that starts within that stride.
    Each index shard holds about ``index_bytes`` of items and requires its own pass over the documents.
    """

    min_score: float = 0.5
    min_overlap: float = 0.5
    run_words: int = 4
    excerpt_words: int = 64
    stride: int = 128
    index_bytes: int = 8 * 1024 * 1024


def find_leaks(
    docs: DataFrame, items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return one row per ``doc_id`` and leaked ``item_id``, with the maximum score and overlaps across passages.

    ``items`` has ``item_id`` and either ``text``, whose last quarter is treated as the answer, or
    ``question`` and ``answer``. An item has leaked if a passage matches its question, or ``min_overlap`` times
    ``excerpt_words`` words from anywhere in it; ``with_answer`` indicates whether the answer also matches. A long
    item's overlaps are those of its best excerpts. Matching ignores case and punctuation. Items with no
    words in the question, null texts and documents without an id never match, and duplicate rows count once.
    """
    weighted_excerpts = materialize(
        _add_bm25_weights(_build_excerpts(items, criteria.excerpt_words))
    )
    total_bytes = weighted_excerpts.agg(F.sum("bytes")).first()[0] or 0
    shard_count = math.ceil(total_bytes / criteria.index_bytes)
    shard_expr = F.pmod(F.xxhash64("item"), F.lit(shard_count))
    shards = (
        weighted_excerpts.filter(shard_expr == shard_id).toArrow()
        for shard_id in range(shard_count)
    )
    scans = [
        _scan(select_document_texts(docs), _ItemIndex(shard, criteria))
        for shard in shards
        if len(shard)
    ]
    passages = reduce(
        DataFrame.union, scans or [docs.sparkSession.createDataFrame([], _LEAK_SCHEMA)]
    )
    max_metrics = (
        F.max(name).alias(name)
        for name in ("question_overlap", "answer_overlap", "score")
    )
    leaks = passages.groupBy("doc_id", "item_id").agg(*max_metrics)
    return leaks.withColumn(
        "with_answer", F.col("answer_overlap") >= criteria.min_overlap
    )


def flag_contamination(
    docs: DataFrame, items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, leaked ``item_ids``, and maximum score and overlaps."""
    metrics = ("score", "question_overlap", "answer_overlap")
    leaks = (
        find_leaks(docs, items, criteria)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list("item_id")).alias("item_ids"),
            *(F.max(name).alias(name) for name in metrics),
        )
    )
    return (
        docs.select("doc_id")
        .join(leaks, "doc_id", "left")
        .select(
            "doc_id",
            F.col("item_ids").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            *(F.coalesce(name, F.lit(0.0)).alias(name) for name in metrics),
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop the rows of ``docs`` in which ``find_leaks`` detects a test item, preserving all columns."""
    return exclude_documents(docs, find_leaks(docs, items, criteria))


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into lowercase words without punctuation. Return a dictionary, indices into it, and row indices."""
    data, offsets = arrow.to_bytes_and_offsets(texts)
    normalized = np.frombuffer(data.tobytes().translate(_BYTE_FOLDING), np.uint8)
    words, row_indices = arrow.split_words(
        arrow.to_binary_array(normalized, offsets).view(pa.string())
    )
    encoded = words.dictionary_encode()
    dictionary = encoded.dictionary
    indices = encoded.indices.to_numpy()
    is_non_ascii = pc.invert(pc.string_is_ascii(dictionary))
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(dictionary.filter(is_non_ascii)), r"[^\pL\pM\pN]+", ""
    )
    dictionary = pc.replace_with_mask(dictionary, is_non_ascii, cleaned)
    is_non_empty = (pc.binary_length(dictionary).to_numpy() > 0)[indices]
    return dictionary, indices[is_non_empty], row_indices[is_non_empty]


def _tokenize_column(text: Column) -> Column:
    @F.arrow_udf("ARRAY<STRING>")
    def tokenize_texts(texts: pa.Array) -> pa.Array:
        dictionary, indices, row_indices = _tokenize(texts)
        offsets = arrow.lengths_to_offsets(
            np.bincount(row_indices, minlength=len(texts))
        )
        return pa.ListArray.from_arrays(offsets, dictionary.take(indices))

    return tokenize_texts(text.cast("string"))


def _build_excerpts(items: DataFrame, max_words: int) -> DataFrame:
    """Split items into overlapping excerpts for indexing, each with a unique ``item`` id.

    ``words`` holds up to ``max_words`` words from offset ``start``; the first ``asked`` belong to the question.
    """
    if "text" in items.columns:
        words = _tokenize_column(F.col("text"))
        question_length = F.ceil(F.size(words) * 3 / 4)
    else:
        question = _tokenize_column(F.col("question"))
        words = F.concat(question, _tokenize_column(F.col("answer")))
        question_length = F.size(question)
    tokenized = items.select(
        F.col("item_id").cast("long"),
        words.alias("words"),
        question_length.alias("asked"),
    )
    tokenized = materialize(tokenized.distinct().filter(F.col("asked") > 0))
    last_start = F.greatest(F.size("words") - max_words, F.lit(0))
    start = F.col("start")
    starts = F.array_union(
        F.sequence(F.lit(0), last_start, F.lit(math.ceil(max_words / 2))),
        F.array(last_start),
    )
    excerpt_question_length = F.least(
        F.greatest(F.col("asked") - start, F.lit(0)), F.lit(max_words)
    )
    excerpt_columns = {
        "words": F.slice("words", start + 1, F.lit(max_words)),
        "asked": excerpt_question_length,
        "item": F.monotonically_increasing_id(),
    }
    return materialize(
        tokenized.withColumn("start", F.explode(starts)).withColumns(excerpt_columns)
    )


def _add_bm25_weights(excerpts: DataFrame) -> DataFrame:
    """Add each term's BM25 weight, normalized by its excerpt's score against itself."""
    excerpt_count, mean_length = excerpts.agg(
        F.count("*"), F.avg(F.size("words"))
    ).first()

    occurrences = excerpts.select(
        "item", F.size("words").alias("length"), F.explode("words").alias("term")
    )
    postings = occurrences.groupBy("item", "length", "term").agg(
        F.count("*").alias("uses")
    )
    doc_frequencies = allow_skew_join(
        postings.groupBy("term").agg(F.count("*").alias("items"))
    )
    idf = F.log1p((excerpt_count - F.col("items") + 0.5) / (F.col("items") + 0.5))
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * F.col("length") / (mean_length or 1))
    weight = idf * F.col("uses") * (BM25_K1 + 1) / (F.col("uses") + length_norm)
    impact = F.ceil(
        _FULL_SCORE * weight / F.sum(weight).over(Window.partitionBy("item"))
    )
    impacts = postings.join(doc_frequencies, "term").select(
        "item", "term", impact.alias("impact")
    )
    item_postings = impacts.groupBy("item").agg(
        F.collect_list(F.struct("term", "impact")).alias("postings")
    )
    return excerpts.join(item_postings, "item").withColumn(
        "bytes", F.octet_length(F.array_join("words", " ")) + 1
    )


class _ItemIndex:
    """An index over one shard of test items, queried with the passages of a batch of documents."""

    def __init__(self, items: pa.Table, criteria: LeakCriteria):
        words = items["words"].combine_chunks()
        postings = items["postings"].combine_chunks()
        terms, impacts = postings.flatten().flatten()
        terms = terms.dictionary_encode()
        item_indices = pc.list_parent_indices(postings).to_numpy()
        self._criteria = criteria
        self._vocabulary = terms.dictionary
        self._index = BlockMaxIndex(
            terms.indices.to_numpy(), item_indices, impacts.to_numpy()
        )
        self._ids = items["item_id"].to_pylist()
        self._asked = items["asked"].to_numpy()
        self._opens_item = items["start"].to_numpy() == 0
        self._words = pc.index_in(words.flatten(), self._vocabulary).to_numpy()
        self._offsets = arrow.lengths_to_offsets(words.value_lengths().to_numpy())

    def leaks(self, docs: pa.RecordBatch) -> Iterator[tuple]:
        """Yield a ``_LEAK_SCHEMA`` row for each passage and retrieved excerpt that pass the overlap check."""
        criteria = self._criteria
        doc_ids = docs["doc_id"].to_numpy()
        dictionary, indices, row_indices = _tokenize(docs["text"])
        terms = (
            pc.index_in(dictionary, self._vocabulary).fill_null(-1).to_numpy()[indices]
        )
        starts, stops = self._passages(np.bincount(row_indices, minlength=len(docs)))
        in_vocab_offsets = arrow.lengths_to_offsets(terms >= 0)
        query_lengths = in_vocab_offsets[stops] - in_vocab_offsets[starts]
        query_terms = terms[terms >= 0][
            arrow.index_ranges(in_vocab_offsets[starts], query_lengths)
        ]
        threshold = max(1, math.ceil(criteria.min_score * _FULL_SCORE))
        candidates = self._index.search(
            np.repeat(np.arange(len(query_lengths)), query_lengths),
            query_terms,
            threshold,
        )

        for passage, item, score in candidates.tolist():
            passage_terms = terms[starts[passage] : stops[passage]].tolist()
            words = self._words[self._offsets[item] : self._offsets[item + 1]].tolist()
            question_length = self._asked[item]
            parts = words[:question_length], words[question_length:]
            overlap_counts = [
                _count_overlapping_words(part, passage_terms, criteria.run_words)
                for part in parts
            ]
            question_overlap, answer_overlap = (
                count / max(1, len(part))
                for count, part in zip(overlap_counts, parts, strict=True)
            )
            if (
                max(
                    question_overlap * self._opens_item[item],
                    sum(overlap_counts) / criteria.excerpt_words,
                )
                >= criteria.min_overlap
            ):
                yield doc_ids[row_indices[starts[passage]]], self._ids[item], min(
                    score / _FULL_SCORE, 1.0
                ), question_overlap, answer_overlap

    def _passages(self, doc_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        max_excerpt_length = int(np.diff(self._offsets).max())
        stride = max(self._criteria.stride, max_excerpt_length)
        offsets = arrow.lengths_to_offsets(doc_lengths)
        counts = np.maximum(1, (doc_lengths - max_excerpt_length) // stride + 1)
        starts = np.repeat(offsets[:-1], counts) + stride * arrow.index_ranges(
            0, counts
        )
        return starts, np.minimum(
            starts + stride + max_excerpt_length - 1, np.repeat(offsets[1:], counts)
        )


def _count_overlapping_words(
    words: list[int], passage: list[int], ngram_size: int
) -> int:
    """Count the ``words`` covered by an n-gram that also appears in the passage."""
    n = min(ngram_size, len(words))

    def iter_ngrams(sequence: list[int]) -> Iterator[tuple]:
        return zip(*(sequence[offset:] for offset in range(n)), strict=False)

    passage_ngrams = set(iter_ngrams(passage))
    return len(
        {
            start + offset
            for start, ngram in enumerate(iter_ngrams(words))
            if ngram in passage_ngrams
            for offset in range(n)
        }
    )


def _scan(texts: DataFrame, index: _ItemIndex) -> DataFrame:
    column_names = [field.split()[0] for field in _LEAK_SCHEMA.split(", ")]

    def search_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in arrow.byte_slices(batch["text"]):
                if leaks := list(index.leaks(batch[rows])):
                    yield pa.record_batch(
                        list(map(pa.array, zip(*leaks, strict=True), _LEAK_TYPES)),
                        column_names,
                    )

    return texts.mapInArrow(search_passages, _LEAK_SCHEMA)
