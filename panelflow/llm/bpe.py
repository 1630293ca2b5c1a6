"""Byte-level BPE encoding and decoding with the ranks of a ``.tiktoken`` vocabulary file."""

import base64
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.llm.batches import (
    to_binary_array,
    byte_slices,
    lengths_to_offsets,
    to_bytes_and_offsets,
)
from panelflow.llm.merge_trees import MergeTable

# Pre-tokenization pattern of the public byte-level vocabularies. Each matched piece is merged separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TEXT_BATCH_BYTES = 12 * 1024 * 1024
_LIST_BATCH_SIZE = 512
_TOKEN_COLUMNS = ("token_ids", "n_tokens", "round_trip")


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read token ranks from a file with one ``<base64 token> <rank>`` line per token."""
    lines = Path(path).read_bytes().splitlines()
    pairs = (line.rsplit(b" ", 1) for line in lines if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class Tokenizer:
    """A BPE tokenizer for a single vocabulary of bounded size, without special tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._table = MergeTable(ranks)

    def encode(self, text: Column) -> Column:
        """Encode each full text as token ids. A null or empty text gives an empty array.

        Spark repeats the encoding for each Python UDF applied to the result, so apply only one.
        """

        @F.arrow_udf("ARRAY<INT>")
        def encode_texts(texts: pa.Array) -> pa.Array:
            return self.encode_batch(texts)

        return encode_texts(text)

    def decode(self, token_ids: Column) -> Column:
        """Decode token ids to bytes. A null array gives empty bytes; a null or unknown id raises an error.

        The result is binary, because a slice of a text's tokens may end inside a character.
        """

        @F.arrow_udf("BINARY")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return self.decode_batch(id_lists)

        return decode_ids(token_ids)

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Encode an Arrow array of texts inside a task. See ``encode``."""
        slices = byte_slices(texts, _TEXT_BATCH_BYTES)
        return pa.concat_arrays([_encode(texts[rows], self._table) for rows in slices])

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        """Decode an Arrow array of token id lists inside a task. See ``decode``."""
        starts = range(0, len(id_lists) or 1, _LIST_BATCH_SIZE)
        return pa.concat_arrays(
            [
                _decode(id_lists[start : start + _LIST_BATCH_SIZE], self._table.tokens)
                for start in starts
            ]
        )


def tokenize(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the text).

    Existing columns with these names are replaced. Null and empty texts have no tokens. No shuffle is needed.
    """

    @F.arrow_udf("token_ids ARRAY<INT>, n_tokens BIGINT, round_trip BOOLEAN")
    def encode_and_verify(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode_batch(texts)
        round_trip_ok = pc.equal(
            tokenizer.decode_batch(ids), texts.fill_null("").cast(pa.binary())
        )
        return pa.StructArray.from_arrays(
            [ids, ids.value_lengths().cast(pa.int64()), round_trip_ok], _TOKEN_COLUMNS
        )

    encoded = encode_and_verify("text")
    return docs.withColumns({name: encoded[name] for name in _TOKEN_COLUMNS})


def _encode(texts: pa.Array, merge_table: MergeTable) -> pa.ListArray:
    """Encode texts, pre-tokenizing each distinct word once and merging each distinct piece once.

    ``SPLIT_PATTERN`` always starts a piece at a space next to a visible character, and text beyond
    that boundary affects no match, so it is safe to split the texts into words there.
    """
    data, offsets = to_bytes_and_offsets(texts)
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == ord(" ")) & (is_visible[:-2] | is_visible[2:])
    is_boundary[offsets[offsets > 0] - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()

    pretokenize = regex.compile(SPLIT_PATTERN).findall
    chunks = np.array_split(words.dictionary.to_numpy(zero_copy_only=False), 256)
    matches = pa.concat_arrays(
        [pa.array(map(pretokenize, chunk), pa.list_(pa.binary())) for chunk in chunks]
    )
    pieces = matches.flatten().dictionary_encode()
    word_token_ids = _concat_lists(
        merge_table.merge(pieces.dictionary).take(pieces.indices),
        matches.offsets.to_numpy(),
    )
    return _concat_lists(
        word_token_ids.take(words.indices), np.searchsorted(boundaries, offsets)
    )


def _concat_lists(lists: pa.ListArray, boundaries: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``boundaries``."""
    return pa.ListArray.from_arrays(lists.offsets.take(boundaries), lists.values)


def _decode(id_lists: pa.Array, vocabulary: pa.Array) -> pa.Array:
    tokens = vocabulary.take(id_lists.flatten())
    if tokens.null_count:
        raise ValueError("A token id is null or not in the vocabulary")
    data, token_offsets = to_bytes_and_offsets(tokens)
    return to_binary_array(
        data,
        token_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ],
    )
