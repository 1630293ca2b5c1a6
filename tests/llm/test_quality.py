"""Tests for text statistics against a reference implementation, and for rule learning on synthetic and real labels."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from panelflow.llm import quality, queries
from panelflow.llm.decision_lists import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from panelflow.llm.tables import read_corpus_table
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    random_text,
    run_reference_sql,
    with_conflicting_columns,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def base_statistics(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)}
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_statistics_match_reference_implementation(spark):
    nine_words = "a b c d e f g h i"
    threshold_text = f"{nine_words} {' '.join(f'w{n}' for n in range(42))} {nine_words}"
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 8,
        "x " * 9,
        nine_words,
        nine_words,
        threshold_text,
        threshold_text.replace("w0 ", ""),
        "a\r\na\na\r\n#<|>",
    ]
    texts += [random_text(seed, 40 * seed, vocabulary=3) for seed in range(12)] + [
        random_text(1, 500_000),
        random_text(2, 19),
    ]
    rows = (
        quality.evaluate_quality(documents(spark, texts), [])
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(row[name] for name in BASE_COLUMNS) for row in rows] == list(
        map(base_statistics, texts)
    )
    assert all(row.kept != row.base_failed for row in rows)
    assert [
        rows[texts.index(threshold_text) + offset].base_failed for offset in (0, 1)
    ] == [False, True]


def test_sequential_covering_recovers_true_rules_from_noisy_labels():
    rng = np.random.default_rng(0)

    def generate_examples():
        features = {name: rng.random(6000) for name in ("a", "b", "c", "noise")}
        return features, (features["a"] > 0.85) | (
            (features["b"] <= 0.3) & (features["c"] > 0.6)
        )

    train_features, train_labels = generate_examples()
    rules = learn_rules(train_features, train_labels ^ (rng.random(6000) < 0.04))
    test_features, test_labels = generate_examples()
    assert (
        np.mean(
            np.any([rule.holds(test_features) for rule in rules], axis=0) == test_labels
        )
        > 0.98
    )
    assert len(rules) <= 3
    assert any(
        {"b", "c"} <= {condition.feature for condition in rule.conditions}
        for rule in rules
    )
    assert learn_rules(train_features, rng.random(6000) < 0.1) == []


def test_first_matching_rule_respects_rule_order(spark):
    rules = [
        Rule((Condition("x", True, 2), Condition("x", False, 3))),
        Rule((Condition("x", True, 1),)),
    ]
    matched = (
        spark.range(1, 5)
        .select(first_matching_rule(rules, {"x": F.col("id")}))
        .collect()
    )
    assert [row[0] for row in matched] == [None, "x > 1", "x > 2 AND x <= 3", "x > 1"]


def test_handles_edge_case_labels_and_conflicting_columns(spark):
    texts = [
        random_text(seed, 60).upper() if seed % 3 == 0 else random_text(seed, 60)
        for seed in range(60)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts + EDGE_CASE_TEXTS),
        "statistics",
        "quality",
        "kept",
        "draw",
    )
    labels = [(seed, int(seed % 3 > 0)) for seed in range(45)] * 2 + [
        (None, 0),
        (1, None),
        (0, 1),
        (999, 0),
    ]
    labels = make_df(spark, labels, "doc_id BIGINT, quality INT")
    filtered_df = quality.drop_low_quality(
        docs_df.union(docs_df),
        quality.learn_quality_rules(docs_df.union(docs_df), labels),
    )
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(
        [seed for seed in range(60) if seed % 3] * 2
    )
    assert quality.learn_quality_rules(docs_df, labels.limit(0)) == []
    assert quality.learn_quality_rules(docs_df.limit(0), labels) == []
    assert quality.evaluate_quality(docs_df.limit(0), []).collect() == []


def test_word_repetition_rule_keeps_long_documents(spark):
    repetitive_texts = [
        " ".join(f"{word} " * 3 for word in random_text(seed, 30).split())
        for seed in range(15)
    ]
    docs_df = documents(
        spark,
        [
            *repetitive_texts,
            *(random_text(seed, 90) for seed in range(30)),
            random_text(0, 50_000),
        ],
    )
    labels_df = make_df(
        spark,
        [(doc_id, int(doc_id >= 15)) for doc_id in range(45)],
        "doc_id BIGINT, quality INT",
    )
    filtered_df = quality.drop_low_quality(
        docs_df, quality.learn_quality_rules(docs_df, labels_df)
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(15, 46))


def test_learned_rules_predict_held_out_labels(spark, data_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    rules = quality.learn_quality_rules(docs_df, labels_df.filter("doc_id % 2 = 0"))
    predictions_df = quality.evaluate_quality(docs_df, rules).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    rows = predictions_df.filter("NOT base_failed").collect()
    assert rules and np.mean([row.kept == bool(row.quality) for row in rows]) > 0.95


def test_query_matches_reference_sql(spark, data_dir):
    stats_df = queries.quality_verdicts(spark, data_dir).select("doc_id", *BASE_COLUMNS)
    assert_same_rows(
        stats_df.toArrow(), run_reference_sql("base_quality_statistics", data_dir)
    )
