"""Task-local Hamming distance self-join over binary tries of 64-bit fingerprints."""

from collections.abc import Iterator

import numpy as np

_FRONTIER_PAIRS = 1 << 16


class TrieForest:
    """Path-compressed binary tries stored in flat arrays. Node IDs below ``len(leaves)`` are leaves.

    ``leaves`` are unsigned fingerprints, unique and ascending within each run of equal ``trie_ids``.
    A node's ``path`` stores its bit prefix, and its ``known`` mask marks the bits in that prefix.
    """

    def __init__(self, trie_ids: np.ndarray, leaves: np.ndarray):
        leaf_count = len(leaves)
        # Internal node ``leaf_count + i`` branches between leaves ``i`` and ``i + 1``.
        suffix_masks = leaves[1:] ^ leaves[:-1]
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_masks |= suffix_masks >> np.uint64(shift)
        same_trie = trie_ids[1:] == trie_ids[:-1]
        heights = np.bitwise_count(suffix_masks)

        self.leaf_count = leaf_count
        self.path = np.concatenate([leaves, leaves[:-1]])
        self.known = ~np.concatenate([np.zeros(leaf_count, np.uint64), suffix_masks])
        self.zero, self.one = np.zeros((2, 2 * leaf_count - 1), np.int64)
        # Merge subtrees bottom-up, recording each subtree's root at its first and last leaf.
        subtree_root = np.arange(leaf_count)
        other_end = np.arange(leaf_count)
        for height in np.unique(heights[same_trie]):
            splits = np.flatnonzero(same_trie & (heights == height))
            parents = leaf_count + splits
            first = other_end[splits]
            last = other_end[splits + 1]
            self.zero[parents], self.one[parents] = (
                subtree_root[splits],
                subtree_root[splits + 1],
            )
            subtree_root[first] = subtree_root[last] = parents
            other_end[first], other_end[last] = last, first

        self._forks = leaf_count + np.flatnonzero(same_trie)

    def close_pairs(self, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, in batches, all leaf pairs in the same trie within Hamming distance ``budget``.

        Each pair has one lowest common ancestor, so traversal starts from the two children of every
        internal node. A node pair is pruned once its prefixes differ in too many bits; otherwise the
        shallower node is expanded. Batches are processed depth-first to bound memory usage.
        """
        stack = [(self.zero[self._forks], self.one[self._forks])]
        while stack:
            left, right = stack.pop()
            if len(left) > _FRONTIER_PAIRS:
                stack.append((left[_FRONTIER_PAIRS:], right[_FRONTIER_PAIRS:]))
                left = left[:_FRONTIER_PAIRS]
                right = right[:_FRONTIER_PAIRS]
            left_mask = self.known[left]
            right_mask = self.known[right]
            distances = np.bitwise_count(
                (self.path[left] ^ self.path[right]) & left_mask & right_mask
            )
            swap = left_mask > right_mask
            within_budget = distances <= budget
            shallow = np.where(swap, right, left)[within_budget]
            deep = np.where(swap, left, right)[within_budget]
            is_leaf_pair = shallow < self.leaf_count
            yield shallow[is_leaf_pair], deep[is_leaf_pair]
            shallow = shallow[~is_leaf_pair]
            deep = deep[~is_leaf_pair]
            if len(shallow):
                stack.append(
                    (
                        np.concatenate([self.zero[shallow], self.one[shallow]]),
                        np.tile(deep, 2),
                    )
                )

    def classes(self, budget: int) -> np.ndarray:
        """Label each leaf with the smallest leaf ID in its connected component of ``close_pairs``."""
        roots = np.arange(self.leaf_count)
        for left, right in self.close_pairs(budget):
            while (roots_differ := roots[left] != roots[right]).any():
                left = roots[left[roots_differ]]
                right = roots[right[roots_differ]]
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while (roots != (grandparents := roots[roots])).any():
                    roots = grandparents
        return roots
