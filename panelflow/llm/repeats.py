"""Exact substring deduplication: remove passages that occur earlier in the corpus, using sharded suffix arrays."""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow import filesystem
from panelflow.llm import batches as arrow
from panelflow.llm.byte_ranges import (
    RANGE_DTYPE,
    RANGE_SCHEMA,
    merge_ranges,
    ranges_to_batch,
    to_structured_array,
)
from panelflow.llm.suffix_arrays import head_length, sample_suffixes
from panelflow.llm.suffix_index import SuffixIndex
from panelflow.llm.tables import select_document_texts
from panelflow.operators.joins import broadcast_if_small
from panelflow.session import materialize, new_scratch_path, settings

WINDOW_BYTES = 100
SHARD_TEXT_BYTES = 8 * 1024 * 1024
MAX_PIECES_COMPARED = 2048

# Every step writes its output to a table, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# A piece covers consecutive windows that sample the same suffix, which starts at byte offset ``lead`` in the piece.
_PIECE_SCHEMA = "doc_id BIGINT, start INT, lead INT, piece BINARY"


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_BYTES, batches: int = 4
) -> DataFrame:
    """Remove from each ``text`` every substring of ``window`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same document.
    Adds ``removed_spans``, the maximal ``(start, stop)`` UTF-8 byte ranges removed, and ``kept_bytes``,
    which is binary because a span may end inside a character. Existing columns with these names are
    overwritten. Null text is treated as empty, and nothing is removed from rows with a null id. Rows
    with the same id must be duplicates and count as one document.
    """
    spans_by_doc = _collect_ranges_by_doc(
        find_repeated_spans(docs, window, batches), "removed_spans"
    )
    source = docs.drop("removed_spans", "kept_bytes")
    spans = F.coalesce(spans_by_doc["removed_spans"], F.array())
    joined = source.join(
        spans_by_doc, source["doc_id"] == spans_by_doc["doc_id"], "left"
    )
    kept_bytes = _remove_spans(source["text"].cast("binary"), spans)
    return joined.select(
        source["*"], spans.alias("removed_spans"), kept_bytes.alias("kept_bytes")
    )


def find_repeated_spans(
    docs: DataFrame, window: int = WINDOW_BYTES, batches: int = 4
) -> DataFrame:
    """Return the ``(doc_id, start, stop)`` spans that ``remove_repeats`` removes.

    Documents are added to a temporary ``SuffixIndex`` in id order, in ``batches`` of roughly equal
    size. The result does not depend on the number of batches.
    """
    spark = docs.sparkSession
    texts = select_document_texts(docs)
    doc_id = F.col("doc_id")
    quantiles = F.percentile_approx(
        doc_id, [batch / batches for batch in range(1, batches + 1)]
    )
    n_bytes, min_id, max_id, bounds = texts.agg(
        F.sum(F.octet_length("text")), F.min(doc_id), F.max(doc_id), quantiles
    ).first()
    if not n_bytes:
        return spark.createDataFrame([], RANGE_SCHEMA)
    n_shards = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), n_bytes // SHARD_TEXT_BYTES
    )
    index_dir = new_scratch_path(spark, "suffix-index")
    with settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        index = SuffixIndex(spark, index_dir, n_shards, window)
        for previous_end, batch_end in pairwise(
            sorted({min_id - 1, *bounds[:-1], max_id})
        ):
            index.add(texts.filter(doc_id.between(previous_end + 1, batch_end)))
        matches = materialize(merge_ranges(index.matches()), "zstd")
        filesystem.delete_scratch_dir(spark, index_dir)
        return _verify_matches(texts, matches, window, MAX_PIECES_COMPARED)


def find_verified_spans(
    docs: DataFrame,
    matches: DataFrame,
    window: int = WINDOW_BYTES,
    max_pieces: int = MAX_PIECES_COMPARED,
) -> DataFrame:
    """Return the same spans as ``find_repeated_spans``, using the ``matches`` of an existing ``SuffixIndex``.

    Matched windows are compared byte for byte, and every occurrence after the first is a repeat.
    Each comparison group contains at most ``max_pieces`` pieces of text.
    """
    return _verify_matches(
        select_document_texts(docs),
        materialize(merge_ranges(matches), "zstd"),
        window,
        max_pieces,
    )


def _verify_matches(
    texts: DataFrame, matches: DataFrame, window: int, max_pieces: int
) -> DataFrame:
    matched = texts.withColumn("text", F.col("text").cast("binary")).join(
        _collect_ranges_by_doc(matches, "ranges"), "doc_id"
    )
    pieces = matched.mapInArrow(
        partial(_extract_matched_pieces, window=window), _PIECE_SCHEMA
    )
    partitioned = (
        _assign_comparison_groups(pieces, window, max_pieces)
        .repartition("core")
        .sortWithinPartitions("core")
    )
    first_occurrences = partitioned.mapInArrow(
        partial(_find_earliest_windows, window=window), RANGE_SCHEMA
    )
    return materialize(
        merge_ranges(matches, minus=first_occurrences, extend=window - 1)
    )


def _collect_ranges_by_doc(ranges: DataFrame, output_col: str) -> DataFrame:
    return ranges.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias(output_col)
    )


def _assign_comparison_groups(
    pieces: DataFrame, window: int, max_pieces: int
) -> DataFrame:
    """Assign a ``core`` grouping key that identical windows share, with at most ``max_pieces`` pieces per key.

    The initial key is a hash of the suffix's head. A frequent head in many different contexts would
    cause skew, so its pieces are split into pieces with fewer windows, which share more bytes. If still
    skewed, they are split into single windows and deduplicated to the earliest occurrence.
    """
    n_leads = window - head_length(window) + 1
    pieces = materialize(_split_pieces(pieces, window, n_leads), "zstd")
    unskewed_parts = []
    for width in (math.isqrt(n_leads), 1):
        skewed_keys = materialize(
            pieces.groupBy("core")
            .count()
            .filter(F.col("count") > max_pieces)
            .select("core")
        )
        n_skewed = skewed_keys.count()
        if not n_skewed:
            break
        skewed_keys = broadcast_if_small(skewed_keys, n_skewed)
        unskewed_parts.append(pieces.join(skewed_keys, "core", "left_anti"))
        subpieces = _split_pieces(
            pieces.join(skewed_keys, "core", "left_semi"), window, width
        )
        earliest = subpieces.groupBy("core", "lead", "piece").agg(
            F.min(F.struct("doc_id", "start")).alias("at")
        )
        pieces = materialize(earliest.select("at.*", "lead", "piece", "core"), "zstd")
    return reduce(DataFrame.unionByName, unskewed_parts, pieces)


def _split_pieces(pieces: DataFrame, window: int, width: int) -> DataFrame:
    """Split pieces into buckets of ``width`` lead offsets and hash the bytes common to each bucket's windows."""
    lead, piece = F.col("lead"), F.col("piece")
    last_lead = lead - (F.length(piece) - window)
    bucket_starts = F.sequence(last_lead - last_lead % width, lead, F.lit(width))
    bucket_start = F.col("floor")
    bucket_end = F.least(bucket_start + width - 1, F.lit(window - head_length(window)))
    max_lead = F.least(lead, bucket_end)
    min_lead = F.greatest(last_lead, bucket_start)
    return pieces.withColumn("floor", F.explode(bucket_starts)).select(
        "doc_id",
        (F.col("start") + lead - max_lead).alias("start"),
        max_lead.alias("lead"),
        piece.substr(lead - max_lead + 1, max_lead - min_lead + window).alias("piece"),
        F.xxhash64(
            bucket_start,
            piece.substr(lead - bucket_start + 1, bucket_start + window - bucket_end),
        ).alias("core"),
    )


def _extract_matched_pieces(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in arrow.byte_slices(batch["text"]):
            doc_ids, starts, passages = _passages(batch[rows], window)
            data, offsets = arrow.to_bytes_and_offsets(passages)
            for (
                passage_indices,
                suffixes,
                first_windows,
                window_counts,
            ) in sample_suffixes(data, offsets, window):
                lengths = window_counts + window - 1
                content = data[arrow.index_ranges(first_windows, lengths)]
                pieces = {
                    "doc_id": doc_ids[passage_indices],
                    "start": (
                        starts[passage_indices]
                        + first_windows
                        - offsets[passage_indices]
                    ).astype(np.int32),
                    "lead": (suffixes - first_windows).astype(np.int32),
                    "piece": arrow.to_binary_array(
                        content, arrow.lengths_to_offsets(lengths)
                    ),
                }
                yield _deduplicate_pieces(pa.record_batch(pieces))


def _passages(
    docs: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the document id, start offset and bytes of each range of windows."""
    data, offsets = arrow.to_bytes_and_offsets(docs["text"])
    rows = np.repeat(np.arange(len(docs)), docs["ranges"].value_lengths().to_numpy())
    starts, stops = (field.to_numpy() for field in docs["ranges"].flatten().flatten())
    bounds = zip(
        (offsets[rows] + starts).tolist(),
        (offsets[rows] + stops + window - 1).tolist(),
        strict=True,
    )
    passages = pa.array(
        [data[start:stop].tobytes() for start, stop in bounds], pa.large_binary()
    )
    return docs["doc_id"].to_numpy()[rows], starts, passages


def _deduplicate_pieces(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Sort pieces into corpus order and keep the first occurrence of each."""
    ordered = pieces.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    return ordered.filter(arrow.first_occurrence_mask(ordered["piece"]))


def _find_earliest_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield ranges covering the start offset of each distinct window's earliest occurrence."""
    chunks = (
        batch[start : start + 1024]
        for batch in batches
        for start in range(0, len(batch), 1024)
    )
    for pieces in map(_deduplicate_pieces, arrow.rebatch_by_key(chunks, "core")):
        data, offsets = arrow.to_bytes_and_offsets(pieces["piece"])
        window_counts = np.diff(offsets) - window + 1
        rows = np.repeat(np.arange(len(pieces)), window_counts)
        window_offsets = arrow.index_ranges(0, window_counts)
        group_ids = arrow.factorize(pieces["core"])
        needs_comparison = (np.bincount(group_ids)[group_ids] > 1)[rows]
        content = sliding_window_view(data, window)[
            (offsets[rows] + window_offsets)[needs_comparison]
        ]
        windows = pa.Array.from_buffers(
            pa.binary(window), len(content), [None, pa.py_buffer(content.ravel())]
        )
        is_earliest = ~needs_comparison
        is_earliest[needs_comparison] = arrow.first_occurrence_mask(windows)
        continues_range = np.append(
            is_earliest & np.roll(is_earliest, 1) & (window_offsets > 0), False
        )
        is_range_start = is_earliest & ~continues_range[:-1]
        is_range_end = is_earliest & ~continues_range[1:]
        starts = pieces["start"].to_numpy()[rows] + window_offsets
        doc_ids = pieces["doc_id"].to_numpy()[rows[is_range_start]]
        yield ranges_to_batch(
            to_structured_array(
                RANGE_DTYPE, doc_ids, starts[is_range_start], starts[is_range_end] + 1
            )
        )


def _remove_spans(content: Column, spans: Column) -> Column:
    @F.arrow_udf("BINARY")
    def remove_span_bytes(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        data, offsets = arrow.to_bytes_and_offsets(texts)
        rows = np.repeat(
            np.arange(len(span_lists)), span_lists.value_lengths().to_numpy()
        )
        starts, stops = (
            offsets[rows] + field.to_numpy() for field in span_lists.flatten().flatten()
        )
        segment_lengths = np.diff(
            np.column_stack([starts, stops]).ravel(), prepend=0, append=len(data)
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        removed_lengths = np.bincount(rows, stops - starts, len(texts)).astype(np.int64)
        return arrow.to_binary_array(
            data[keep_mask], offsets - arrow.lengths_to_offsets(removed_lengths)
        )

    return remove_span_bytes(content, spans)
