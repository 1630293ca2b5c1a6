"""Tests for SimHash fingerprints, the trie join and near-duplicate grouping against an all-pairs reference."""

import random
from collections import Counter
import re

import numpy as np
import pytest
import xxhash

from panelflow.llm import queries, simhash
from panelflow.llm.components import connected_components
from panelflow.llm.trie_join import TrieForest
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    random_text,
    read_input_rows,
    with_conflicting_columns,
)


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(fingerprints, max_distance=3):
    """Label each fingerprint with the smallest index in its connected component."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while (
        labels != (new_labels := np.where(adjacency, labels, len(values)).min(axis=1))
    ).any():
        labels = new_labels
    return labels.tolist()


def expected_groups(texts):
    fingerprints = list(map(fingerprint, texts))
    return [
        (i, f"{fingerprints[i]:016x}", label)
        for i, label in enumerate(components(fingerprints))
    ]


def clustered_fingerprints(seed, count):
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    while len(set(fingerprints)) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return list(dict.fromkeys(fingerprints))


@pytest.mark.parametrize("budget", [0, 1, 3, 6, 64])
def test_trie_join_finds_each_pair_within_hamming_distance_once(budget):
    leaves = np.concatenate(
        [
            np.sort(np.array(clustered_fingerprints(1, n), np.uint64))
            for n in (600, 5, 90)
        ]
    )
    trie_ids = np.repeat([7, 8, 9], [600, 5, 90])
    pairs = [
        sorted(pair)
        for batch in TrieForest(trie_ids, leaves).close_pairs(budget)
        for pair in zip(*batch)
    ]
    adjacency = (np.bitwise_count(leaves[:, None] ^ leaves) <= budget) & (
        trie_ids[:, None] == trie_ids
    )
    assert sorted(pairs) == np.argwhere(np.triu(adjacency, 1)).tolist()


def test_oversized_tries_are_split_without_losing_edges(spark):
    fingerprints = clustered_fingerprints(2, 700)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges_df = simhash.find_hamming_links(
        make_df(spark, enumerate(signed), "node BIGINT, bits BIGINT"),
        3,
        max_trie_leaves=16,
    )
    parents = dict(connected_components(edges_df).collect())
    assert [parents.get(node, node) for node in range(len(fingerprints))] == components(
        fingerprints
    )


def test_long_chain_forms_one_connected_component(spark):
    nodes = random.Random(0).sample(range(-20, 20), 40)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [
        (101, 100)
    ] * 2
    parents = connected_components(
        make_df(spark, edges, "node BIGINT, parent BIGINT")
    ).collect()
    assert sorted(parents) == [(node, -20) for node in range(-19, 20)] + [(101, 100)]


def test_handles_edge_case_rows_duplicates_and_conflicting_columns(spark):
    long_text = random_text(1, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + " more",
        "TWO words",
        *[random_text(2, 50)] * 40,
        random_text(3, 50),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "bits", "node", "fingerprint", "component_id"
    )
    expected = expected_groups(texts)
    assert sorted(
        simhash.group_near_duplicates(docs_df.union(docs_df)).collect()
    ) == sorted(expected * 2)

    null_id_df = docs_df.filter("doc_id = 3").withColumn(
        "doc_id", docs_df.doc_id + None
    )
    deduplicated_df = simhash.drop_near_duplicates(
        docs_df.union(docs_df.filter("doc_id % 2 = 1")).union(null_id_df)
    )
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        {None, *(label for *_, label in expected)}
    )
    assert simhash.group_near_duplicates(docs_df.limit(0)).collect() == []


def test_query_matches_all_pairs_reference(spark, data_dir):
    docs = sorted(read_input_rows(data_dir, "documents"), key=lambda doc: doc["doc_id"])
    doc_ids = [doc["doc_id"] for doc in docs]
    expected = [
        (doc_ids[i], fingerprint_hex, doc_ids[label])
        for i, fingerprint_hex, label in expected_groups([doc["text"] for doc in docs])
    ]
    assert sorted(queries.simhash_groups(spark, data_dir).collect()) == expected
