"""A persistent suffix array index, built incrementally by the logarithmic method (Bentley and Saxe, 1980)."""

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelflow import filesystem
from panelflow.llm import suffix_arrays
from panelflow.llm.byte_ranges import (
    RANGE_DTYPE,
    RANGE_SCHEMA,
    compute_covered_ranges,
    ranges_to_batch,
)
from panelflow.llm.tables import select_document_texts

_PAGE_SCHEMA = "shard INT, level INT, size INT, page BINARY"
_PAGE_FIELDS = pa.schema(
    {"shard": pa.int32(), "level": pa.int32(), "size": pa.int32(), "page": pa.binary()}
)
_PAGE_ENTRIES = 4096
_SORT_BATCH_SIZE = 400_000
# Sentinel levels for pages that hold the incoming batch's entries or match ranges.
_NEW, _MATCHES = -1, -2


class SuffixIndex:
    """Incremental index that finds candidate duplicate substrings of ``window`` bytes in documents.

    Level k is the suffix array of 2**k batches. Each new batch is sorted into a suffix array and scanned
    against every level; equal-sized levels are then merged, like carries in a binary counter. As a
    result, n batches need log(n) levels and each entry is rewritten log(n) times.

    Each array is hash-partitioned by head into ``shards``, and a task holds one shard of all levels.
    Arrays are deduplicated by head, with a map-side combine, so duplicates do not cause shard skew.
    Only a single writer is supported. A batch becomes visible once its commit marker exists. To reopen
    an index, pass its folder with the same ``shards`` and ``window``.
    """

    def __init__(self, spark: SparkSession, folder: str, shards: int, window: int):
        self._spark = spark
        self._folder = folder
        self._layout = _Layout(shards, window)
        self._written_here: set[str] = set()
        self._suffix = f"-shards{shards}-window{window}"
        if not all(batch_name.endswith(self._suffix) for batch_name in self._batches()):
            raise ValueError(
                f"The index in {folder} has other shards or another window"
            )

    def levels(self) -> dict[int, str]:
        """Map each active level to the name of the batch that wrote it."""
        batches = self._batches()
        count = len(batches)
        return {
            k: batches[(count >> k << k) - 1]
            for k in range(count.bit_length())
            if count >> k & 1
        }

    def add(self, docs: DataFrame) -> None:
        """Index a batch of documents, recording matches within the batch and against all earlier batches."""
        layout, levels = self._layout, self.levels()
        target_level = min(set(range(len(levels) + 1)) - levels.keys())
        batch_name = f"{len(self._batches()):08d}-{uuid.uuid4().hex}{self._suffix}"

        def scan_and_merge(pages: pa.Table) -> pa.Table:
            return layout.scan_and_merge(pages, target_level)

        new_pages = select_document_texts(docs).mapInArrow(
            layout.sort_batch, _PAGE_SCHEMA
        )
        stored_pages = self._read(levels.values(), "suffixes")
        pages = (
            new_pages.unionByName(stored_pages)
            .groupBy("shard")
            .applyInArrow(scan_and_merge, _PAGE_SCHEMA)
        )
        labelled_pages = pages.selectExpr(
            "*", f"IF(level = {_MATCHES}, 'matches', 'suffixes') AS part"
        )
        labelled_pages.write.partitionBy("part").parquet(
            f"{self._folder}/{batch_name}", compression="none"
        )
        for partition in ("matches", "suffixes"):
            filesystem.make_dirs(self._spark, self._path(batch_name, partition))
        filesystem.create_marker(self._spark, f"{self._folder}/commits/{batch_name}")

        self._written_here.add(batch_name)
        for merged_batch in self._written_here.intersection(
            levels[level] for level in range(target_level)
        ):
            filesystem.delete_scratch_dir(
                self._spark, self._path(merged_batch, "suffixes")
            )

    def matches(self) -> DataFrame:
        """Return candidate ranges ``(doc_id, start, stop)`` covering the start of every duplicated window.

        Candidates are matched on the head only; ``repeats.find_verified_spans`` compares the full windows.
        """
        return self._read(self._batches(), "matches").mapInArrow(
            _unpack_matches, RANGE_SCHEMA
        )

    def _batches(self) -> list[str]:
        return filesystem.list_names(self._spark, f"{self._folder}/commits")

    def _path(self, batch: str, partition: str) -> str:
        return f"{self._folder}/{batch}/part={partition}"

    def _read(self, batches: Iterable[str], partition: str) -> DataFrame:
        paths = [self._path(batch, partition) for batch in batches]
        return self._spark.read.schema(_PAGE_SCHEMA).parquet(*paths)


@dataclass(frozen=True)
class _Layout:
    """Serializable index parameters and the operations that run on executors."""

    shards: int
    window: int

    def sort_batch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Convert a partition of documents into sorted runs for each shard."""
        buffer, buffered_count = [], 0
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            for entries in suffix_arrays.sample_entries(
                doc_ids, batch["text"], self.window
            ):
                buffer.append(entries)
                buffered_count += len(entries)
                if buffered_count >= _SORT_BATCH_SIZE:
                    yield self._sorted_run(buffer)
                    buffer, buffered_count = [], 0
        if buffered_count:
            yield self._sorted_run(buffer)

    def scan_and_merge(self, pages: pa.Table, target_level: int) -> pa.Table:
        """Scan one shard of the new batch against each level, merging in levels below ``target_level``."""
        shard = pages["shard"][0].as_py()
        dtype = suffix_arrays.entry_dtype(self.window)
        output, arrays_by_level = [], defaultdict(list)
        for row in pages.to_pylist():
            if row["level"] == _MATCHES:
                output.append(row)
            else:
                arrays_by_level[row["level"]].append(
                    suffix_arrays.unpack(row["page"], row["size"], dtype)
                )
        new_entries, matched = suffix_arrays.merge_scan(
            arrays_by_level.pop(_NEW, [np.empty(0, dtype)])
        )
        output += _pack_pages(shard, _MATCHES, _window_ranges(matched))
        for level in sorted(arrays_by_level):
            merged, matched = suffix_arrays.merge_scan(
                [*arrays_by_level.pop(level), new_entries]
            )
            output += _pack_pages(shard, _MATCHES, _window_ranges(matched))
            if level < target_level:
                new_entries = merged
        return pa.Table.from_pylist(
            output + _pack_pages(shard, target_level, new_entries), _PAGE_FIELDS
        )

    def _sorted_run(self, chunks: list[np.ndarray]) -> pa.RecordBatch:
        entries, matched = suffix_arrays.merge_scan(chunks)
        ranges = _window_ranges(matched)
        rows = self._dealt(_NEW, entries, suffix_arrays.head_hashes(entries))
        for start in range(0, len(ranges), _PAGE_ENTRIES):
            rows += _pack_pages(
                ranges["doc_id"][start] % self.shards,
                _MATCHES,
                ranges[start : start + _PAGE_ENTRIES],
            )
        return pa.RecordBatch.from_pylist(rows, _PAGE_FIELDS)

    def _dealt(self, level: int, entries: np.ndarray, hashes: np.ndarray) -> list[dict]:
        order = np.argsort(hashes % self.shards, kind="stable")
        shards, starts = np.unique(hashes[order] % self.shards, return_index=True)
        runs = zip(shards, np.split(entries.take(order), starts[1:]), strict=True)
        return [page for shard, run in runs for page in _pack_pages(shard, level, run)]


def _window_ranges(entries: np.ndarray) -> np.ndarray:
    return compute_covered_ranges(entries["doc_id"], entries["start"], entries["stop"])


def _pack_pages(shard: int, level: int, entries: np.ndarray) -> list[dict]:
    chunks = (
        entries[start : start + _PAGE_ENTRIES]
        for start in range(0, len(entries), _PAGE_ENTRIES)
    )
    return [
        dict(shard=shard, level=level, size=len(chunk), page=suffix_arrays.pack(chunk))
        for chunk in chunks
    ]


def _unpack_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield ranges_to_batch(
                suffix_arrays.unpack(row["page"], row["size"], RANGE_DTYPE)
            )
