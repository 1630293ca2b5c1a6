"""Threshold retrieval from an inverted index by block-max WAND (Ding and Suel, 2011).

Queries are processed in batches, so each step of the algorithm is vectorized across many queries.
"""

import numpy as np

from panelflow.llm.batches import index_ranges, lengths_to_offsets

BLOCK_POSTINGS = 8

# A cursor packs its query, current item and posting index into one integer, from high bits to low.
_BITS = 23
_MASK = (1 << _BITS) - 1
_QUERY_BATCH_SIZE = 1024


class BlockMaxIndex:
    """An inverted index with integer impacts and the maximum impact per posting list and per block."""

    def __init__(self, terms: np.ndarray, items: np.ndarray, impacts: np.ndarray):
        """Build the index from one posting per distinct (term, item) pair. Both ids are zero-based."""
        term_count = int(terms.max()) + 1
        self._end = int(items.max()) + 1
        if max(term_count + len(terms), self._end) > _MASK:
            raise ValueError(
                f"An index holds at most {_MASK} items, and as many terms and postings"
            )
        # Every list ends with a sentinel posting, one past the last item, which no cursor moves beyond.
        addresses = np.append(terms, range(term_count)) << _BITS | np.append(
            items, [self._end] * term_count
        )
        order = np.argsort(addresses)
        self._addresses = addresses[order]
        self._impacts = np.append(impacts, [0] * term_count)[order]
        self._items = self._addresses & _MASK

        lengths = np.bincount(self._addresses >> _BITS)
        self._list_starts = lengths_to_offsets(lengths)[:-1]
        self._list_max = np.repeat(
            np.maximum.reduceat(self._impacts, self._list_starts), lengths
        )
        is_block_start = (index_ranges(0, lengths) % BLOCK_POSTINGS == 0) | (
            self._items == self._end
        )
        self._block = np.cumsum(is_block_start) - 1
        self._block_max = np.maximum.reduceat(
            self._impacts, np.flatnonzero(is_block_start)
        )
        self._block_last = np.maximum.reduceat(
            self._items, np.flatnonzero(is_block_start)
        )

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return all ``(query, item, score)`` rows that score at least ``threshold``, which must be positive.

        ``queries`` holds the query id for each of ``terms``, in ascending order. A term counts once per query.
        """
        results = [np.empty((0, 3), np.int64)]
        for batch_start in range(
            0, int(queries.max(initial=-1)) + 1, _QUERY_BATCH_SIZE
        ):
            batch = slice(
                *np.searchsorted(
                    queries, [batch_start, batch_start + _QUERY_BATCH_SIZE]
                )
            )
            cursors = np.sort(
                self._cursors(
                    queries[batch] - batch_start, self._list_starts[terms[batch]]
                )
            )
            cursors = cursors[np.diff(cursors, prepend=-1) > 0]
            while len(cursors):
                cursors, hits = self._step(cursors, threshold)
                results.append(hits + [batch_start, 0, 0])
        return np.concatenate(results)

    def _step(
        self, cursors: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Evaluate each query's pivot and return the advanced cursors and any hits.

        The pivot is the first item at which the cumulative list upper bounds reach the threshold.
        """
        postings = cursors & _MASK
        starts = np.flatnonzero(np.diff(cursors >> 2 * _BITS, prepend=-1))
        ends = np.append(starts[1:], len(cursors))
        cumulative_bounds = lengths_to_offsets(self._list_max[postings])
        pivots = (
            np.searchsorted(cumulative_bounds, cumulative_bounds[starts] + threshold)
            - 1
        )
        has_pivot = pivots < ends
        starts = starts[has_pivot]
        ends = ends[has_pivot]
        pivots = cursors[pivots[has_pivot]] >> _BITS
        queries = pivots >> _BITS
        pivot_items = pivots & _MASK

        pivot_ends = np.searchsorted(cursors, (pivots + 1) << _BITS)
        counts = pivot_ends - starts
        group_offsets = lengths_to_offsets(counts)[:-1]
        postings = self._seek(
            postings[index_ranges(starts, counts)], np.repeat(pivot_items, counts)
        )
        blocks = self._block[postings]
        is_candidate = (
            np.add.reduceat(self._block_max[blocks], group_offsets) >= threshold
        )

        candidate_postings = postings[np.repeat(is_candidate, counts)]
        on_pivot = self._items[candidate_postings] == np.repeat(
            pivot_items[is_candidate], counts[is_candidate]
        )
        scores = np.add.reduceat(
            self._impacts[candidate_postings] * on_pivot,
            lengths_to_offsets(counts[is_candidate])[:-1],
        )
        hits = np.column_stack(
            [queries[is_candidate], pivot_items[is_candidate], scores]
        )[scores >= threshold]

        # If the block upper bound is below the threshold, no item can match until a block ends or the next cursor is reached.
        next_items = np.where(
            pivot_ends < ends,
            cursors.take(pivot_ends, mode="clip") >> _BITS & _MASK,
            self._end,
        )
        skip_targets = np.minimum(
            np.minimum.reduceat(self._block_last[blocks], group_offsets) + 1, next_items
        )
        targets = np.where(is_candidate, pivot_items + 1, skip_targets)
        advanced = self._cursors(
            np.repeat(queries, counts), self._seek(postings, np.repeat(targets, counts))
        )
        return (
            np.sort(
                np.concatenate(
                    [advanced, cursors[index_ranges(pivot_ends, ends - pivot_ends)]]
                )
            ),
            hits,
        )

    def _seek(self, postings: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Advance each posting to the first one at or after its target item. One step is usually enough."""
        postings = postings + (self._items[postings] < targets)
        lagging = np.flatnonzero(self._items[postings] < targets)
        addresses = self._addresses[postings[lagging]] & ~_MASK | targets[lagging]
        postings[lagging] = np.searchsorted(self._addresses, addresses)
        return postings

    def _cursors(self, queries: np.ndarray, postings: np.ndarray) -> np.ndarray:
        """Build packed cursors for the postings, dropping exhausted lists."""
        items = self._items[postings]
        return (queries << 2 * _BITS | items << _BITS | postings)[items < self._end]
