"""Near-duplicate detection using SimHash fingerprints and a self-join of binary tries."""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.llm.batches import rebatch_by_key
from panelflow.llm.components import connected_components
from panelflow.llm.tables import select_document_texts, exclude_documents
from panelflow.llm.trie_join import TrieForest
from panelflow.operators.joins import broadcast_if_small
from panelflow.session import materialize

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_TRIE_LEAVES = 1024

_SHINGLE_BATCH_SIZE = 1 << 15
_SINGLE_BITS = np.left_shift(1, np.arange(64, dtype=np.int64))


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the full text as a long: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and ASCII letters are lowercased. Text shorter than a shingle
    is treated as one shingle, and null or blank text has fingerprint 0.
    """

    @F.arrow_udf("BIGINT")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _fingerprint(value.as_py() or b"", shingle_words) for value in texts
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return compute_fingerprints(text.cast("binary"))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_trie_leaves: int = MAX_TRIE_LEAVES,
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Groups are connected components of fingerprints within Hamming distance ``max_distance``. Identical
    fingerprints are deduplicated before the join, so any number of copies costs one leaf. Null and blank
    texts are grouped like any other. Rows with a null id are dropped and other columns are ignored.
    """
    fingerprint = simhash(F.col("text"), shingle_words).alias("bits")
    doc_fingerprints = materialize(
        select_document_texts(docs).select("doc_id", fingerprint)
    )
    leaves = materialize(
        doc_fingerprints.groupBy("bits").agg(F.min("doc_id").alias("node"))
    )
    parents = connected_components(
        find_hamming_links(leaves, max_distance, max_trie_leaves)
    )
    groups = leaves.join(parents, "node", "left")
    return doc_fingerprints.join(groups, "bits").select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.coalesce("parent", "node").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Rows with the same id are kept or dropped together, and are deduplicated on ``(doc_id, text)``.
    Rows with a null id are always kept.
    """
    groups = group_near_duplicates(docs, shingle_words, max_distance).groupBy("doc_id")
    doc_status = groups.agg(
        (F.min("component_id") == F.col("doc_id")).alias("stays"),
        F.count("*").alias("rows"),
    )
    affected = materialize(doc_status.filter(~F.col("stays") | (F.col("rows") > 1)))
    unique_docs = exclude_documents(docs, affected)
    dup_ids = affected.filter("stays").select("doc_id")
    n_dup_ids = dup_ids.count()
    if not n_dup_ids:
        return unique_docs
    dup_docs = docs.join(
        broadcast_if_small(dup_ids, n_dup_ids),
        docs["doc_id"] == dup_ids["doc_id"],
        "left_semi",
    )
    return unique_docs.union(dup_docs.dropDuplicates(["doc_id", "text"]))


def find_hamming_links(
    leaves: DataFrame, max_distance: int, max_trie_leaves: int = MAX_TRIE_LEAVES
) -> DataFrame:
    """Return ``(node, parent)`` edges connecting exactly the distinct ``bits`` within ``max_distance``.

    Each trie emits a spanning forest of its matching pairs, so it produces fewer edges than leaves.
    """
    tries = _partition_into_tries(
        leaves, max_distance + 1, max(max_trie_leaves, 2 ** (max_distance + 1))
    )
    partitioned = tries.repartition("trie").sortWithinPartitions("trie")
    return partitioned.mapInArrow(
        partial(_spanning_links, budget=max_distance), "node BIGINT, parent BIGINT"
    )


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.uint32)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _partition_into_tries(
    leaves: DataFrame, n_blocks: int, max_leaves: int
) -> DataFrame:
    """Partition leaves into tries of at most ``max_leaves`` so that every matching pair shares a trie.

    With more bit blocks than allowed bit differences, a matching pair must agree on a whole block, so each
    value of each block gets its own trie. Oversized tries are split again on the bits that still vary in them.
    """
    initial_masks = np.array(
        [
            np.bitwise_or.reduce(_SINGLE_BITS[block::n_blocks])
            for block in range(n_blocks)
        ]
    )
    members = _assign_to_tries(
        leaves.withColumns({"trie": F.lit(0), "masks": F.lit(initial_masks)})
    )
    completed_parts = []
    while True:
        varying_bits = F.bit_or("bits").bitwiseXOR(F.bit_and("bits")).alias("varying")
        sizes = members.groupBy("trie").agg(F.count("*").alias("size"), varying_bits)
        masks = _block_masks(F.col("varying"), n_blocks).alias("masks")
        oversized_tries = materialize(
            sizes.filter(F.col("size") > max_leaves).select("trie", masks)
        )
        n_oversized = oversized_tries.count()
        if not n_oversized:
            return reduce(DataFrame.unionByName, completed_parts, members)
        oversized_tries = broadcast_if_small(oversized_tries, n_oversized)
        completed_parts.append(members.join(oversized_tries, "trie", "left_anti"))
        members = materialize(_assign_to_tries(members.join(oversized_tries, "trie")))


def _block_masks(varying_bits: Column, n_blocks: int) -> Column:
    """Distribute the set bits of ``varying_bits`` round-robin across an array of ``n_blocks`` masks."""
    set_bits = F.filter(
        F.lit(_SINGLE_BITS), lambda bit: bit.bitwiseAND(varying_bits) != 0
    )

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(set_bits, lambda _, i: i % n_blocks == block)
        return F.aggregate(
            block_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.lit(list(range(n_blocks))), build_mask)


def _assign_to_tries(members: DataFrame) -> DataFrame:
    exploded = members.select("trie", "bits", "node", F.explode("masks").alias("mask"))
    trie_id = F.xxhash64("trie", "mask", F.col("bits").bitwiseAND(F.col("mask")))
    return exploded.select(trie_id.alias("trie"), "bits", "node")


def _spanning_links(
    batches: Iterator[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "trie"):
        trie_ids = batch["trie"].to_numpy()
        bits = batch["bits"].to_numpy().view(np.uint64)
        order = np.lexsort((bits, trie_ids))
        nodes = batch["node"].to_numpy()[order]
        components = TrieForest(trie_ids[order], bits[order]).classes(budget)
        min_nodes = nodes.copy()
        np.minimum.at(min_nodes, components, nodes)
        has_parent = min_nodes[components] != nodes
        yield pa.record_batch(
            {"node": nodes[has_parent], "parent": min_nodes[components][has_parent]}
        )
