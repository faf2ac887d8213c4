"""Tree index for finding all pairs of 64-bit fingerprints within a small Hamming distance.

Fingerprints that are close in Gray code order share many bits. Each node stores the bits common to
all fingerprints in its subtree, so a search compares them only once and prunes the subtree when the
accumulated distance exceeds the threshold. See Tang et al., "Efficient Processing of
Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (2015).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tablewright.llm.arrays import run_offsets

_FANOUT = 4
# Maximum number of (query, node) pairs expanded at once.
_FRONTIER = 1 << 15


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit code in the reflected Gray code sequence."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


class GrayIndex:
    """An index of fingerprints partitioned into cells, with comparisons only within a cell."""

    def __init__(self, fingerprints: np.ndarray, cells: np.ndarray):
        order = np.lexsort([gray_rank(fingerprints), cells])
        self.fingerprints = fingerprints[order]
        cell_offsets = run_offsets(cells[order])
        self._cell_ends = np.repeat(cell_offsets[1:], np.diff(cell_offsets))

        # Levels, bottom-up: each node's bit pattern and a mask of the bits no ancestor covers.
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        patterns = self.fingerprints
        masks = ~np.zeros_like(self.fingerprints)
        while len(patterns) > 1:
            child_offsets = np.arange(0, len(patterns), _FANOUT)
            shared_ones = np.bitwise_and.reduceat(patterns & masks, child_offsets)
            shared_masks = shared_ones | np.bitwise_and.reduceat(
                ~patterns & masks, child_offsets
            )
            self._levels.append(
                (patterns, masks & ~np.repeat(shared_masks, _FANOUT)[: len(masks)])
            )
            patterns, masks = shared_ones, shared_masks
        self._levels.append((patterns, masks))

    def links(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index pairs of all fingerprints within ``max_distance`` bits, in bounded batches."""
        queries = np.flatnonzero(
            np.arange(len(self.fingerprints)) + 1 < self._cell_ends
        )
        root = np.zeros_like(queries)
        return self._search(len(self._levels) - 1, queries, root, root + max_distance)

    def roots(self, max_distance: int) -> np.ndarray:
        """Map each fingerprint to the first one in its connected component, within its cell."""
        parents = np.arange(len(self.fingerprints))
        for src, dst in self.links(max_distance):
            while len(unmerged := np.flatnonzero(parents[src] != parents[dst])):
                src = parents[src[unmerged]]
                dst = parents[dst[unmerged]]
                np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
                while not np.array_equal(grandparents := parents[parents], parents):
                    parents = grandparents
        return self.fingerprints[parents]

    def _search(
        self,
        level: int,
        queries: np.ndarray,
        nodes: np.ndarray,
        remaining_distance: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search each node's subtree, pruning branches that exceed the remaining distance."""
        patterns, masks = self._levels[level]
        n_leaves = _FANOUT**level
        in_range = ((nodes + 1) * n_leaves > queries + 1) & (
            nodes * n_leaves < self._cell_ends[queries]
        )
        queries = queries[in_range]
        nodes = nodes[in_range]
        remaining_distance = remaining_distance[in_range]
        remaining_distance -= np.bitwise_count(
            (self.fingerprints[queries] ^ patterns[nodes]) & masks[nodes]
        )
        candidates = np.flatnonzero(remaining_distance >= 0)
        if level == 0:
            yield queries[candidates], nodes[candidates]
            return
        for start in range(0, len(candidates), _FRONTIER):
            parents = np.repeat(candidates[start : start + _FRONTIER], _FANOUT)
            children = nodes[parents] * _FANOUT + np.arange(len(parents)) % _FANOUT
            yield from self._search(
                level - 1, queries[parents], children, remaining_distance[parents]
            )
