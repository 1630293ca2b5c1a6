"""Sparse suffix arrays with minimizer-based suffix sampling (Grabowski and Raniszewski, 2015).

A *window* is a substring of the minimum match length. Each window selects its minimizer, the suffix
that starts at the lowest hash in the window, and contains that suffix's *head*, a fixed-length
prefix. Equal windows select equal heads at equal offsets, so sampling never misses a match.
Adjacent windows usually share a minimizer: one suffix in 38 is kept for 100-byte windows.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from panelflow.llm.batches import to_bytes_and_offsets
from panelflow.llm.byte_ranges import RANGE_DTYPE, to_structured_array

_WINDOW_BATCH_SIZE = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Samples(NamedTuple):
    """Sampled suffixes: the row index and byte offset of each, and the run of windows that select it."""

    rows: np.ndarray
    suffixes: np.ndarray
    first_windows: np.ndarray
    window_counts: np.ndarray


def head_length(window: int) -> int:
    """Return the length in bytes of the prefix used as the suffix sort key."""
    return max(1, window // 4)


def entry_dtype(window: int) -> np.dtype:
    """Return the dtype of an entry: the head and the range of window starts that selected the suffix."""
    return np.dtype([("head", f"S{head_length(window)}"), *RANGE_DTYPE.descr])


def sample_suffixes(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[Samples]:
    """Yield the minimizer suffixes of concatenated texts in batches of bounded size."""
    for batch_start in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        minimizers = _pick_suffixes(
            data[batch_start : batch_start + _WINDOW_BATCH_SIZE + window - 1], window
        )
        is_run_start = np.ones(len(minimizers), bool)
        is_run_start[1:] = minimizers[1:] != minimizers[:-1]
        local_offsets = (
            offsets[
                slice(
                    *np.searchsorted(
                        offsets, [batch_start, batch_start + len(minimizers) + window]
                    )
                )
            ]
            - batch_start
        )
        boundaries = np.concatenate([local_offsets, local_offsets - window + 1])
        is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(minimizers))]] = (
            True
        )
        run_starts = np.flatnonzero(is_run_start)
        rows = np.searchsorted(offsets, run_starts + batch_start, "right") - 1
        suffixes = (minimizers[run_starts] & _POSITION_MASK).astype(
            np.int64
        ) + batch_start
        samples = Samples(
            rows,
            suffixes,
            run_starts + batch_start,
            np.diff(run_starts, append=len(minimizers)),
        )
        within_text = samples.first_windows + window <= offsets[rows + 1]
        yield Samples(*(column[within_text] for column in samples))


def sample_entries(
    doc_ids: np.ndarray, texts: pa.Array, window: int
) -> Iterator[np.ndarray]:
    """Yield batches of unsorted suffix array entries for complete texts."""
    data, offsets = to_bytes_and_offsets(texts)
    dtype = entry_dtype(window)
    for rows, suffixes, first_windows, window_counts in sample_suffixes(
        data, offsets, window
    ):
        heads = (
            sliding_window_view(data, head_length(window))[suffixes]
            .view(dtype["head"])
            .ravel()
        )
        starts = first_windows - offsets[rows]
        yield to_structured_array(
            dtype, heads, doc_ids[rows], starts, starts + window_counts
        )


def merge_scan(arrays: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged suffix array deduplicated by head, and all entries that share a head.

    The stable sort detects and merges sorted runs, so this is a linear scan for sorted inputs.
    """
    entries = np.concatenate(arrays)
    entries = entries.take(np.argsort(entries["head"], kind="stable"))
    matches_previous = np.zeros(len(entries) + 1, bool)
    matches_previous[1:-1] = entries["head"][1:] == entries["head"][:-1]
    return entries.compress(~matches_previous[:-1]), entries.compress(
        matches_previous[:-1] | matches_previous[1:]
    )


def head_hashes(entries: np.ndarray) -> np.ndarray:
    """Return a non-negative hash of each entry's full head."""
    length = entries.dtype["head"].itemsize
    heads = entries.view(np.uint8).reshape(len(entries), entries.itemsize)[:, :length]
    return (
        (heads @ np.cumprod(np.full(length, _HASH_MULTIPLIER))) >> np.uint64(24)
    ).astype(np.int64)


def pack(entries: np.ndarray) -> bytes:
    """Compress entries or ranges. Numeric fields are byte-shuffled first to group their zero bytes."""
    byte_matrix = entries.view(np.uint8).reshape(len(entries), entries.itemsize)
    heads = byte_matrix[:, : -RANGE_DTYPE.itemsize]
    range_bytes = byte_matrix[:, -RANGE_DTYPE.itemsize :]
    return pa.compress(heads.tobytes() + range_bytes.T.tobytes(), "zstd", asbytes=True)


def unpack(page: bytes, size: int, dtype: np.dtype) -> np.ndarray:
    """Decompress a page of ``size`` records written by ``pack``."""
    data = np.frombuffer(pa.decompress(page, size * dtype.itemsize, "zstd"), np.uint8)
    heads, range_bytes = np.split(
        data, [size * (dtype.itemsize - RANGE_DTYPE.itemsize)]
    )
    byte_matrix = np.empty((size, dtype.itemsize), np.uint8)
    byte_matrix[:, : -RANGE_DTYPE.itemsize] = heads.reshape(size, -1)
    byte_matrix[:, -RANGE_DTYPE.itemsize :] = range_bytes.reshape(-1, size).T
    return byte_matrix.view(dtype).ravel()


def _pick_suffixes(data: np.ndarray, window: int) -> np.ndarray:
    """Return each window's minimizer: its lowest hash, with that hash's leftmost position in the low bits."""
    head_len = head_length(window)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    leading_bytes = np.ndarray(len(data) - head_len + 1, "<u8", padded, strides=(1,))
    keys = leading_bytes * (_HASH_MULTIPLIER << np.uint64(8 * max(0, 8 - head_len)))
    keys &= ~_POSITION_MASK
    keys |= np.arange(len(keys), dtype=np.uint64)
    num_candidates, span = window - head_len + 1, 1
    while span < num_candidates:
        step = min(span, num_candidates - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span += step
    return keys
