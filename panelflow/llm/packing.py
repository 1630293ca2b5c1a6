"""Compress text columns before a shuffle, since the default shuffle codec compresses prose poorly."""

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelflow.llm.batches import lengths_to_offsets


def packed(text: Column) -> Column:
    """Compress each text into one Zstandard frame. Output is deterministic, and nulls are treated as empty."""

    @F.arrow_udf("BINARY")
    def compress_texts(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=1).compress
        return pa.array(
            [compress(value.as_buffer() or b"") for value in texts], pa.binary()
        )

    return compress_texts(text)


def unpack_texts(frames: Column) -> Column:
    """Decompress an array of frames produced by ``packed`` into an array of strings."""

    @F.arrow_udf("ARRAY<STRING>")
    def decompress_texts(lists: pa.Array) -> pa.Array:
        decompress = zstandard.ZstdDecompressor().decompress
        texts = pa.array(
            [decompress(frame.as_buffer()) for frame in lists.flatten()], pa.binary()
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lists.value_lengths().to_numpy()),
            texts.view(pa.string()),
        )

    return decompress_texts(frames)
