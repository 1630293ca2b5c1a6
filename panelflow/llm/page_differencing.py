"""Extract the main text of web pages by removing the lines each page shares with its URL neighbour."""

import os
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.llm.batches import byte_slices
from panelflow.llm.html_lines import (
    CONTENT,
    FURNITURE,
    Line,
    is_prose,
    extract_text_lines,
)
from panelflow.llm.tables import with_position
from panelflow.llm.urls import url_host, url_path, url_query

DUPLICATE_THRESHOLD = 0.9

_RESULT_SCHEMA = "page_id BIGINT, url STRING, text STRING, neighbour_id BIGINT, n_lines BIGINT, n_shared BIGINT"
_RESULT_FIELDS = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
    | {"neighbour_id": pa.int64(), "n_lines": pa.int64(), "n_shared": pa.int64()}
)


def find_url_neighbours(pages: DataFrame) -> DataFrame:
    """Return ``(page_id, neighbour_id, neighbour_path)`` for the previous and next path on each page's host.

    Paths include the query string, and each is represented by its page with the smallest id. Ranking
    uses range partitioning, so large hosts are spread across tasks. Pages without a host have no neighbours.
    """
    page_paths = _with_path(pages).select(
        "page_id", url_host(F.col("url")).alias("host"), "path"
    )
    page_paths = page_paths.filter((F.col("host") != "") & F.col("page_id").isNotNull())
    paths = page_paths.groupBy("host", "path").agg(
        F.min("page_id").alias("neighbour_id")
    )
    ranked = with_position(paths, "host", "path")
    adjacent_position = F.explode(
        F.array(F.col("position") - 1, F.col("position") + 1)
    ).alias("position")
    candidates = ranked.select(
        "host", adjacent_position, "neighbour_id", F.col("path").alias("neighbour_path")
    )
    pairs = ranked.drop("neighbour_id").join(candidates, ["host", "position"])
    return page_paths.join(pairs, ["host", "path"]).select(
        "page_id", "neighbour_id", "neighbour_path"
    )


def extract_main_text(pages: DataFrame, check_markup: bool = True) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text``, ``n_chars`` and neighbour diff statistics for each row.

    Each page is aligned with the neighbour that has the most similar path, and the lines in their longest
    common subsequence (``n_shared`` of ``n_lines``) are removed. A neighbour sharing at least
    ``DUPLICATE_THRESHOLD`` of the text is treated as a duplicate article, and the other one is preferred.

    Differencing alone keeps rotating ads and reader comments, and drops paragraphs that two articles
    share. ``check_markup`` corrects both where the page's markup identifies boilerplate or article
    content. The remaining lines are joined with blank lines.

    Null HTML yields empty text, and pages without a neighbour have no shared lines removed. Duplicate
    rows are preserved and other columns are ignored. Pages are parsed twice so that they are never
    materialized and are shuffled only once, in compressed form.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    line_hashes = pages.drop("url").mapInArrow(
        _hash_page_lines, "neighbour_id BIGINT, lines ARRAY<BIGINT>"
    )
    neighbours = (
        find_url_neighbours(pages)
        .join(line_hashes, "neighbour_id")
        .groupBy("page_id")
        .agg(
            F.collect_set(F.struct("neighbour_id", "neighbour_path", "lines")).alias(
                "neighbours"
            )
        )
    )
    compressed = pages.withColumns(
        {"html": _compress_html(F.col("html")), "size": F.octet_length("html")}
    )
    joined = _with_path(compressed.join(neighbours, "page_id", "left"))
    extracted = joined.mapInArrow(
        partial(_extract_batches, check_markup=check_markup), _RESULT_SCHEMA
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "neighbour_id", "n_lines", "n_shared"
    )


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence, using Hirschberg's linear-space algorithm."""
    common = set(left) & set(right)
    indices = [i for i, line in enumerate(left) if line in common]
    aligned = _align(
        [left[i] for i in indices], [line for line in right if line in common]
    )
    return [indices[i] for i in aligned]


def _align(left: list[int], right: list[int]) -> list[int]:
    if left == right[: len(left)]:
        return list(range(len(left)))
    if len(left) == 1 or not right:
        return [0] if left[0] in right else []
    mid = len(left) // 2
    lengths = (
        _lcs_lengths(left[:mid], right)
        + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
    )
    split = int(lengths.argmax())
    return _align(left[:mid], right[:split]) + [
        mid + i for i in _align(left[mid:], right[split:])
    ]


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the length of the longest common subsequence of ``left`` and each prefix of ``right``."""
    lines = np.array(right)
    lengths = np.zeros(len(right) + 1, np.int32)
    for line in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (lines == line))
        )
    return lengths


def _with_path(pages: DataFrame) -> DataFrame:
    return pages.withColumn(
        "path", F.concat(url_path(F.col("url")), url_query(F.col("url")))
    )


def _compress_html(html: Column) -> Column:
    @F.arrow_udf("BINARY")
    def compress(pages: pa.Array) -> pa.Array:
        return pa.array(
            [
                pa.compress(page.as_buffer() or b"", "zstd", asbytes=True)
                for page in pages
            ],
            pa.binary(),
        )

    return compress(html)


def _hash_lines(lines: list[Line]) -> list[int]:
    return [xxhash.xxh3_64_intdigest(line.text.encode()) >> 1 for line in lines]


def _hash_page_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [
            _hash_lines(extract_text_lines(page.as_py() or ""))
            for page in batch["html"]
        ]
        yield pa.record_batch(
            {
                "neighbour_id": batch["page_id"],
                "lines": pa.array(hashes, pa.list_(pa.int64())),
            }
        )


def _extract_batches(
    batches: Iterator[pa.RecordBatch], check_markup: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in byte_slices(batch["html"]):
            pages = [
                page | _diff_page(page, check_markup)
                for page in batch[rows].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(pages, _RESULT_FIELDS)


def _diff_page(page: dict, check_markup: bool) -> dict:
    lines = extract_text_lines(
        pa.decompress(page["html"], page["size"] or 0, "zstd", asbytes=True).decode()
    )
    eligible = _article_candidate_mask(lines) if check_markup else [True] * len(lines)
    weights = [
        len(line.text) * is_eligible
        for line, is_eligible in zip(lines, eligible, strict=True)
    ]
    neighbour_id, shared = _find_template_lines(page, _hash_lines(lines), weights)
    removed = {i for i in shared if not (check_markup and is_prose(lines[i]))}
    text = "\n\n".join(
        line.text for i, line in enumerate(lines) if eligible[i] and i not in removed
    )
    return {
        "text": text,
        "neighbour_id": neighbour_id,
        "n_lines": len(lines),
        "n_shared": len(shared),
    }


def _find_template_lines(
    page: dict, hashes: list[int], weights: list[int]
) -> tuple[int | None, list[int]]:
    """Return the id of the closest non-duplicate neighbour and the indices of the shared lines.

    If all neighbours are duplicates, fall back to the one that leaves the most text.
    """

    def path_distance_key(neighbour: dict) -> tuple:
        common_prefix = os.path.commonprefix(
            [page["path"] or "", neighbour["neighbour_path"]]
        )
        return -len(common_prefix), neighbour["neighbour_path"], neighbour["lines"]

    min_weight, best_match = sum(weights), (None, [])
    for neighbour in sorted(page["neighbours"] or [], key=path_distance_key):
        shared = longest_common_subsequence(hashes, neighbour["lines"])
        shared_weight = sum(weights[i] for i in shared)
        if shared_weight < min_weight:
            min_weight = shared_weight
            best_match = (neighbour["neighbour_id"], shared)
        if min_weight < DUPLICATE_THRESHOLD * sum(weights):
            break
    return best_match


def _article_candidate_mask(lines: list[Line]) -> list[bool]:
    """Return a mask of candidate article lines, excluding boilerplate and link-only lines that aren't prose.

    If the markup identifies an article, only its content and title qualify.
    """
    has_article = any(line.zone == CONTENT for line in lines)
    lacks_title = not any(line.zone == CONTENT and line.tag == "h1" for line in lines)

    def is_candidate(line: Line) -> bool:
        if line.zone == FURNITURE or (line.only_links and not is_prose(line)):
            return False
        return (
            line.zone == CONTENT
            or not has_article
            or (lacks_title and line.tag == "h1")
        )

    return list(map(is_candidate, lines))
