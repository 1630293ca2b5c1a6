"""Tests that byte-level BPE matches a reference implementation and tiktoken, and round-trips losslessly."""

import hashlib
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from panelflow.llm import bpe, queries
from panelflow.llm.merge_trees import MergeTable
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    random_text,
    read_input_rows,
    with_conflicting_columns,
)

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def library():
    ranks = bpe.read_ranks(Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE))
    return tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_bpe_merge(piece, ranks):
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, index = min(pairs)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return [ranks[part] for part in parts]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("abc", min_size=1, max_size=40), max_size=4),
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True),
)
def test_segment_trees_merge_leftmost_lowest_rank_pair(texts, tokens):
    ranks = SINGLE_BYTES | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    pieces = [text.encode() * repeats for text in texts for repeats in (1, 5)]
    merged = MergeTable(ranks).merge(pa.array(pieces, pa.binary()))
    assert merged.to_pylist() == [reference_bpe_merge(piece, ranks) for piece in pieces]


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 100_000,
        " " * 5000 + "x",
        "it's <|endoftext|>  12³ 中文\r\n",
        random_text(1, 100_000),
    ]
    texts += [
        "".join(f"a{chr(code)}{chr(code)} {chr(code)}1" for code in range(0x500)),
        "a \u3000 b\u180e\ufeff",
    ]
    rng = random.Random(0)
    texts += [
        "".join(rng.choices("   \n\xa0é's1.", k=rng.randrange(12))) for _ in range(3000)
    ]
    tokenizer = queries.load_multilingual_tokenizer()
    docs = with_conflicting_columns(
        documents(spark, texts + texts[3:5]), "token_ids", "n_tokens"
    )
    rows = (
        bpe.tokenize(docs, tokenizer)
        .withColumn("decoded", tokenizer.decode(F.col("token_ids")))
        .collect()
    )
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert row.round_trip and row.token_ids == library.encode_ordinary(
            row.text or ""
        )
        assert (row.n_tokens, row.decoded) == (
            len(row.token_ids),
            (row.text or "").encode(),
        )
    assert bpe.tokenize(docs.limit(0), tokenizer).collect() == []


def test_decoding_null_and_unknown_ids(spark):
    decoded = bpe.Tokenizer(SINGLE_BYTES).decode(F.col("ids"))
    assert make_df(spark, [(None,), ([195],)], "ids ARRAY<INT>").select(
        decoded
    ).collect() == [(b"",), (b"\xc3",)]
    with pytest.raises(PythonException):
        make_df(spark, [([256],)], "ids ARRAY<INT>").select(decoded).collect()
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Tokenizer({b"a": 0})


def test_round_trip_query_returns_expected_digests(spark, data_dir, library):
    def build_expected_row(doc):
        token_ids = library.encode_ordinary(doc["text"] or "")
        payloads = (
            struct.pack(f"<{len(token_ids)}I", *token_ids),
            (doc["text"] or "").encode(),
        )
        return (
            doc["doc_id"],
            len(token_ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    rows = queries.token_round_trip(spark, data_dir).collect()
    assert sorted(rows) == sorted(
        map(build_expected_row, read_input_rows(data_dir, "documents"))
    )
