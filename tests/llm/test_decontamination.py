"""Tests for block-max WAND against exhaustive scoring, and for leak detection in synthetic documents."""

import math
from collections import Counter

import numpy as np
import pytest

from panelflow.llm import queries
from panelflow.llm.block_max_wand import BlockMaxIndex
from panelflow.llm.decontamination import (
    LeakCriteria,
    drop_contaminated,
    find_leaks,
    flag_contamination,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    random_text,
    read_input_rows,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    random_text(1000 + seed, 16 + 2 * seed, 100_000) for seed in range(24)
]


def make_benchmark_df(spark, extra_rows=()):
    return make_df(
        spark, [*enumerate(BENCHMARK_ITEMS), *extra_rows], "item_id BIGINT, text STRING"
    )


@pytest.mark.parametrize("threshold", [1, 40, 90, 10_000])
def test_search_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(threshold)
    impacts = rng.integers(1, 30, (60, 300)) * (
        rng.random((60, 300)) < 0.6 / np.arange(1, 61)[:, None] ** 0.6
    )
    query_terms = rng.random((1500, 60)) < 0.3 * rng.random((1500, 1))
    index = BlockMaxIndex(*np.nonzero(impacts), impacts[impacts > 0])
    hits = index.search(
        *(np.repeat(indices, 2) for indices in np.nonzero(query_terms)), threshold
    )
    scores = query_terms @ impacts
    assert sorted(hits.tolist()) == [
        [*pair, scores[tuple(pair)]]
        for pair in np.argwhere(scores >= threshold).tolist()
    ]


def test_finds_items_at_every_offset_across_index_shards(spark):
    texts = [
        f"{random_text(offset, offset)} {BENCHMARK_ITEMS[offset % 24]} {random_text(offset, offset % 3 * 70)}"
        for offset in range(400)
    ]
    leaks = find_leaks(
        documents(spark, texts),
        make_benchmark_df(spark),
        LeakCriteria(index_bytes=3000),
    ).collect()
    assert sorted(leaks) == [
        (offset, offset % 24, 1.0, 1.0, 1.0, True) for offset in range(400)
    ]


def test_flags_obfuscated_leaks_and_keeps_clean_documents(spark):
    words = BENCHMARK_ITEMS[20].split()
    contaminated = [
        "“" + "!! ".join(words).upper() + "”",
        " ".join(words[:20] + ["other"] + words[21:]),
    ]
    contaminated += [
        f"{random_text(1, 200_000)} {BENCHMARK_ITEMS[3]}\n{BENCHMARK_ITEMS[20]}"
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        " ".join(sorted(words)),
        " ".join(words[:6]),
        random_text(2, 5000),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, contaminated + clean), "item_id", "score", "contaminated"
    )
    benchmark_df = with_conflicting_columns(
        make_benchmark_df(
            spark, [(20, BENCHMARK_ITEMS[20]), (90, None), (91, ""), (None, "?!")]
        ),
        "words",
        "item",
    )

    flags = sorted(flag_contamination(docs_df, benchmark_df).collect())
    assert [row.item_ids for row in flags] == [[20], [20], [3, 20]] + [[]] * len(clean)
    assert [row.contaminated for row in flags] == [True] * 3 + [False] * len(clean)
    clean_df = drop_contaminated(docs_df.union(docs_df), benchmark_df)
    assert clean_df.columns == docs_df.columns and clean_df.count() == 2 * len(clean)


def test_question_and_answer_are_verified_separately(spark):
    qa_pairs = [
        ("how many moons circle the planet zorb in the tale", "seven of the moons"),
        ("who rules the tale", None),
    ]
    benchmark_df = make_df(
        spark,
        [(0, *qa_pairs[0]), (1, *qa_pairs[1])],
        "item_id BIGINT, question STRING, answer STRING",
    )
    texts = [
        f"Q: {qa_pairs[0][0]}? A: {qa_pairs[0][1]}.",
        f"{qa_pairs[0][0]}? Nobody knows.",
        qa_pairs[0][1],
        qa_pairs[1][0],
    ]
    leaks = sorted(find_leaks(documents(spark, texts), benchmark_df).collect())
    assert [(row.doc_id, row.item_id, row.with_answer) for row in leaks] == [
        (0, 0, True),
        (1, 0, False),
        (3, 1, False),
    ]

    def bm25_weight(term, term_freq):
        doc_freq = 1 + (term in qa_pairs[1][0].split())
        return (
            math.log1p((2.5 - doc_freq) / (doc_freq + 0.5))
            * term_freq
            / (term_freq + 1.2 * (0.25 + 0.75 * 14 / 9))
        )

    weights = {
        term: bm25_weight(term, term_freq)
        for term, term_freq in Counter(" ".join(qa_pairs[0]).split()).items()
    }
    assert leaks[1].score == pytest.approx(
        1 - (weights["seven"] + weights["of"]) / sum(weights.values())
    )


def test_finds_fifty_word_excerpts_of_long_item(spark):
    words = random_text(77, 20_000, 100_000).split()
    starts = [*range(0, 64, 3), 14_980, 17_000, len(words) - 50]
    excerpt_texts = [
        f"{random_text(start, 100)} {' '.join(words[start : start + 50])} {random_text(1, 30)}"
        for start in starts
    ]
    texts = [
        " ".join(words),
        *excerpt_texts,
        " ".join(words[900:915]),
        " ".join(sorted(words[:200])),
    ]
    leaks = sorted(
        find_leaks(
            documents(spark, texts), make_benchmark_df(spark, [(99, " ".join(words))])
        ).collect()
    )
    assert [(row.doc_id, row.item_id) for row in leaks] == [
        (doc_id, 99) for doc_id in range(len(starts) + 1)
    ]
    assert leaks[0] == (0, 99, 1.0, 1.0, 1.0, True)
    assert (
        not leaks[1].with_answer
        and leaks[-1].with_answer
        and leaks[-1].question_overlap == 0
    )


def test_empty_tables(spark):
    docs_df = documents(spark, BENCHMARK_ITEMS[:1])
    assert flag_contamination(docs_df, make_benchmark_df(spark).limit(0)).collect() == [
        (0, False, [], 0.0, 0.0, 0.0)
    ]
    assert (
        flag_contamination(docs_df.limit(0), make_benchmark_df(spark)).collect() == []
    )


def test_query_flags_documents_containing_benchmark_items(spark, data_dir):
    def normalize(text):
        return "".join(filter(str.isalnum, (text or "").casefold()))

    items = {
        item["item_id"]: normalize(item["text"])
        for item in read_input_rows(data_dir, "benchmark")
    }
    texts = {
        doc["doc_id"]: normalize(doc["text"])
        for doc in read_input_rows(data_dir, "documents")
    }
    expected = {
        doc_id: [item_id for item_id in sorted(items) if items[item_id] in text]
        for doc_id, text in texts.items()
    }
    assert {
        row.doc_id: row.item_ids
        for row in queries.benchmark_contamination(spark, data_dir).collect()
    } == expected
    assert any(expected.values())
