"""Half-open byte ranges within documents, as NumPy structured arrays and as DataFrames."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.batches import rebatch_by_key

RANGE_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("stop", "<i4")])
RANGE_SCHEMA = "doc_id BIGINT, start INT, stop INT"


def to_structured_array(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    """Build a structured array from one column per field."""
    return np.asarray(np.rec.fromarrays(columns, dtype=dtype)).view(dtype)


def ranges_to_batch(ranges: np.ndarray) -> pa.RecordBatch:
    """Convert a structured array of ranges to a record batch matching ``RANGE_SCHEMA``."""
    return pa.record_batch(
        {name: np.ascontiguousarray(ranges[name]) for name in RANGE_DTYPE.names}
    )


def compute_covered_ranges(
    doc_ids: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    weights: np.ndarray | int = 1,
):
    """Return the maximal ranges over which the total weight of the input ranges is positive."""
    weights = np.broadcast_to(weights, len(doc_ids))
    event_doc_ids = np.tile(doc_ids, 2)
    positions = np.concatenate([starts, stops])
    order = np.lexsort((positions, event_doc_ids))
    event_doc_ids = event_doc_ids[order]
    positions = positions[order]
    depths = np.cumsum(np.concatenate([weights, -weights])[order])
    is_last_at_position = np.ones(len(event_doc_ids), bool)
    is_last_at_position[:-1] = (event_doc_ids[1:] != event_doc_ids[:-1]) | (
        positions[1:] != positions[:-1]
    )
    boundaries = np.flatnonzero(is_last_at_position)[
        np.diff(depths[is_last_at_position] > 0, prepend=False)
    ]
    return to_structured_array(
        RANGE_DTYPE,
        event_doc_ids[boundaries[::2]],
        positions[boundaries[::2]],
        positions[boundaries[1::2]],
    )


def merge_ranges(
    ranges: DataFrame, minus: DataFrame | None = None, extend: int = 0
) -> DataFrame:
    """Subtract ``minus``, add ``extend`` to each remaining stop, and merge overlapping or adjacent ranges.

    When subtracting, ``ranges`` must not overlap each other.
    """
    weighted = ranges.withColumn("weight", F.lit(1))
    if minus is not None:
        weighted = weighted.unionByName(minus.withColumn("weight", F.lit(-1)))

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "doc_id"):
            remaining = compute_covered_ranges(
                *(batch[name].to_numpy() for name in (*RANGE_DTYPE.names, "weight"))
            )
            yield ranges_to_batch(
                compute_covered_ranges(
                    remaining["doc_id"], remaining["start"], remaining["stop"] + extend
                )
            )

    return (
        weighted.repartition("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(merge_partition, RANGE_SCHEMA)
    )
