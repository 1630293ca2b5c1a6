"""Byte-pair encoding (BPE) with segment trees: merge the leftmost lowest-rank pair until none remain.

Each piece has a min segment tree with one leaf per byte position, storing ``rank * width + position`` for
the pair starting there, so the root gives the next merge. A merge updates three leaves: its own, the
merged right token's, and the previous remaining token's. A piece of n bytes therefore takes O(n log n).
"""

from array import array
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelflow.llm.batches import index_ranges, lengths_to_offsets, to_bytes_and_offsets

NO_RANK = 1 << 21
# Length buckets for vectorised merging. Longer pieces are rare and are merged one at a time.
_WIDTHS = (4, 8, 16, 32, 64)
_LEAF_BATCH_SIZE = 1 << 17


class MergeTable:
    """BPE merge lookup tables for a vocabulary whose ranks are also its token ids."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if max(len(ranks) - 1, *ranks.values()) >= NO_RANK:
            raise ValueError(f"A vocabulary may have {NO_RANK} tokens at most")
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        splits = (
            (token[:i], token[i:]) for token in ranks for i in range(1, len(token))
        )
        pairs = [
            (_encode_pair(ranks[a], ranks[b]), ranks[a + b])
            for a, b in splits
            if a in ranks and b in ranks
        ]
        self._pairs, self._pair_ranks = np.array(
            [*sorted(pairs), (_encode_pair(NO_RANK, NO_RANK), NO_RANK)]
        ).T.copy()

    def merge(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids for each piece. Pieces already in the vocabulary skip merging."""
        data, offsets = to_bytes_and_offsets(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # Store each token's id at the offset of its first byte.
        ids = np.full(len(data), NO_RANK, np.int32)
        ids[starts] = pc.index_in(pieces, self.tokens).fill_null(NO_RANK).to_numpy()
        buckets = np.where(
            ids[starts] == NO_RANK, np.searchsorted(_WIDTHS, lengths), -1
        )
        for bucket, width in enumerate(_WIDTHS):
            piece_indices = np.flatnonzero(buckets == bucket)
            for batch in np.array_split(
                piece_indices, len(piece_indices) * width // _LEAF_BATCH_SIZE + 1
            ):
                positions = index_ranges(starts[batch], lengths[batch])
                mask = np.arange(width) < lengths[batch, None]
                padded_ids = np.full(mask.shape, NO_RANK)
                padded_ids[mask] = self._byte_ids[data[positions]]
                ids[positions] = self._merge_side_by_side(padded_ids)[mask]
        if len(long_indices := np.flatnonzero(buckets == len(_WIDTHS))):
            pair_ranks = dict(
                zip(self._pairs.tolist(), self._pair_ranks.tolist(), strict=True)
            )
            for span in map(slice, starts[long_indices], offsets[long_indices + 1]):
                ids[span] = _merge_long_piece(
                    self._byte_ids[data[span]].tolist(), pair_ranks
                )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(ids != NO_RANK)[offsets], ids[ids != NO_RANK]
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = _encode_pair(left, right)
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], NO_RANK
        )

    def _merge_side_by_side(self, padded_ids: np.ndarray) -> np.ndarray:
        """Merge a batch of ``NO_RANK``-padded pieces, one per row, applying one merge per unfinished row per step.

        All working arrays have ``2 * width`` entries per piece. Positions ``width`` and -1 contain no token
        and act as sentinels for out-of-bounds neighbours.
        """
        n_pieces, width = padded_ids.shape
        ids = np.hstack([padded_ids, np.full_like(padded_ids, NO_RANK)])
        trees = np.empty(ids.shape, np.int32)
        trees[:, width:] = self._ranks(
            padded_ids, ids[:, 1 : width + 1]
        ) * width + np.arange(width)
        for node in range(width - 1, 0, -1):
            trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])
        next_pos = np.tile(np.arange(1, 2 * width + 1, dtype=np.int16), n_pieces)
        prev_pos, ids, trees = next_pos - 2, ids.ravel(), trees.ravel()

        def update_leaves(
            rows: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
        ) -> None:
            nodes = width + positions
            values = ranks * width + positions
            trees[rows + nodes] = values
            for _ in range(width.bit_length() - 1):
                values = np.minimum(values, trees[rows + (nodes ^ 1)])
                nodes = nodes >> 1
                trees[rows + nodes] = values

        rows = np.arange(n_pieces) * 2 * width
        while len(rows := rows[trees[rows + 1] < NO_RANK * width]):
            merged_ids, start = np.divmod(trees[rows + 1].astype(np.int64), width)
            prev = prev_pos[rows + start]
            right = next_pos[rows + start]
            end = next_pos[rows + start] = next_pos[rows + right]
            prev_pos[rows + end], ids[rows + start], ids[rows + right] = (
                start,
                merged_ids,
                NO_RANK,
            )
            update_leaves(rows, right.astype(np.int64), NO_RANK)
            # Without a left neighbour this writes to the first leaf, which the next update corrects.
            update_leaves(
                rows, np.maximum(prev, 0), self._ranks(ids[rows + prev], merged_ids)
            )
            update_leaves(rows, start, self._ranks(merged_ids, ids[rows + end]))
        return ids.reshape(n_pieces, 2 * width)[:, :width]


def _encode_pair(left, right):
    return left * (NO_RANK + 1) + right


def _merge_long_piece(ids: list[int], pair_ranks: Mapping[int, int]) -> list[int]:
    """Apply BPE merges to one long piece, setting positions removed by a merge to ``NO_RANK``."""
    width, ids = len(ids), [*ids, NO_RANK]
    next_pos = array("i", range(1, width + 1))
    prev_pos = array("i", range(-1, width))

    def compute_leaf(pos: int) -> int:
        return (
            pair_ranks.get(_encode_pair(ids[pos], ids[next_pos[pos]]), NO_RANK) * width
            + pos
        )

    def update_leaf(pos: int) -> None:
        node, value = width + pos, compute_leaf(pos)
        while node and tree[node] != value:
            tree[node] = value
            node, value = node >> 1, min(value, tree[node ^ 1])

    tree = array("q", map(compute_leaf, range(width))) * 2
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] < NO_RANK * width:
        merged_id, start = divmod(tree[1], width)
        right = next_pos[start]
        ids[start], ids[right], next_pos[start] = merged_id, NO_RANK, next_pos[right]
        prev_pos[next_pos[start]] = start
        for pos in (right, max(prev_pos[start], 0), start):
            update_leaf(pos)
    return ids[:-1]
