"""Tests for substring deduplication against a brute-force reference, and for incremental suffix index updates."""

import hashlib
import random
import re

import pytest

from panelflow.llm import queries, repeats
from panelflow.llm.suffix_index import SuffixIndex
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_input_rows,
    with_conflicting_columns,
)


def reference_repeated_spans(texts, window):
    """Return the removed spans and remaining bytes for each text."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\x01" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"\x01+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask, strict=True)
                    if not is_removed
                ),
            )
        )
    return results


def expected_span_rows(texts, window):
    return [
        (doc_id, *span)
        for doc_id, (spans, _) in enumerate(reference_repeated_spans(texts, window))
        for span in spans
    ]


def test_handles_edge_case_rows_and_window_boundaries(spark):
    passage = random_text(1, 200).encode("ascii", "ignore").decode()
    long_text = random_text(2, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        f"<{passage[:99]}>",
        f"[{passage[5:105]}]",
        passage[:60],
        passage[60:120],
    ]
    texts += [
        "a" * 100,
        "a" * 101,
        "\x00" * 300,
        "né " * 30_000,
        long_text,
        f"x{long_text[1000:]}{long_text[:150]}",
    ]
    texts += [f"é{passage[200:320]}é", f"©{passage[200:320]}è", passage]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "removed_spans", "kept_bytes", "start", "ranges"
    )
    null_id_df = docs_df.filter(f"doc_id = {len(texts) - 1}").withColumn(
        "doc_id", docs_df.doc_id + None
    )
    rows = repeats.remove_repeats(
        docs_df.union(docs_df).union(null_id_df), batches=3
    ).collect()
    expected = dict(enumerate(reference_repeated_spans(texts, 100))) | {
        None: ([], passage.encode())
    }
    assert len(rows) == 2 * len(texts) + 1
    assert all(
        (row.removed_spans, row.kept_bytes) == expected[row.doc_id] for row in rows
    )
    assert {row["start"] for row in rows} == {"theirs"}


def test_handles_empty_table_and_texts_shorter_than_window(spark):
    assert repeats.remove_repeats(documents(spark, [])).collect() == []
    assert (
        repeats.find_repeated_spans(
            documents(spark, EDGE_CASE_TEXTS), batches=1
        ).collect()
        == []
    )


def test_index_compacts_levels_and_can_be_reopened(spark, tmp_path):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab", k=rng.randrange(150))) for _ in range(50)]
    docs_df, levels = documents(spark, texts), []
    for batch in (3, 0, 4, 1, 2):
        index = SuffixIndex(spark, str(tmp_path), shards=3, window=13)
        index.add(docs_df.filter(f"doc_id % 5 = {batch}"))
        levels.append(sorted(index.levels()))
    assert levels == [[0], [1], [0, 1], [2], [0, 2]]
    assert sorted(
        repeats.find_verified_spans(docs_df, index.matches(), 13).collect()
    ) == expected_span_rows(texts, 13)
    with pytest.raises(ValueError, match="other shards"):
        SuffixIndex(spark, str(tmp_path), shards=4, window=13)


def test_finds_exact_spans_for_passage_repeated_in_many_contexts(spark, tmp_path):
    shared_passages = random_text(0, 45), random_text(1, 14)
    texts = [
        f"{random_text(seed, 25)} {shared_passages[seed % 2]} {random_text(-seed - 999, 25)}"
        for seed in range(2, 200)
    ]
    docs_df = documents(spark, texts)
    index = SuffixIndex(spark, str(tmp_path), shards=2, window=100)
    index.add(docs_df)
    assert sorted(
        repeats.find_verified_spans(docs_df, index.matches(), max_pieces=3).collect()
    ) == expected_span_rows(texts, 100)


def test_query_matches_brute_force_reference(spark, data_dir):
    docs = sorted(read_input_rows(data_dir, "documents"), key=lambda doc: doc["doc_id"])
    expected = []
    for doc, (spans, kept_bytes) in zip(
        docs, reference_repeated_spans([doc["text"] for doc in docs], 100), strict=True
    ):
        n_bytes = len((doc["text"] or "").encode())
        expected.append(
            (
                doc["doc_id"],
                n_bytes,
                n_bytes - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert sorted(queries.repeat_removal(spark, data_dir).collect()) == expected
