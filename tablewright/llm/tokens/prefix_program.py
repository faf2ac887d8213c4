"""Count the BPE tokens of every prefix of a word using dynamic programming.

Removing the last token from a valid encoding leaves a valid encoding. The last token of a prefix is
therefore the unique suffix token that is compatible with the last token of the remaining prefix,
meaning BPE would not merge across their boundary. The token count is that of the remaining prefix
plus one, so no prefix is ever re-encoded from scratch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

from tablewright.llm.arrays import lengths_to_offsets, concat_ranges
from tablewright.llm.tokens.vocabulary import ABSENT, PairHashTable

# Sentinel inserted before each word; no token can match it.
_WORD_START = 256
# Below this many remaining words, a Python loop is faster than a vectorized NumPy step.
_MIN_VECTORIZED_WORDS = 100


class PrefixTokenCounter:
    """Counts prefix tokens for a vocabulary with separate end-of-word tokens."""

    def __init__(
        self,
        tokens: Sequence[tuple[bytes, bool]],
        merges: Mapping[tuple[int, int], int],
    ):
        """Initialize from ``(token_bytes, ends_word)`` pairs and merges in rank order."""
        if len(set(merges.values())) < len(merges):
            raise ValueError("every token has to come from a single merge")
        self._no_token = len(tokens)
        self._length = np.array([len(token_bytes) for token_bytes, _ in tokens])
        self._rank, self._left, self._right = np.zeros((3, len(tokens) + 1), np.int64)
        self._merge_ranks = {pair: rank for rank, pair in enumerate(merges, 1)}
        for pair, token in merges.items():
            self._rank[token] = self._merge_ranks[pair]
            self._left[token], self._right[token] = pair
        self._merge_table = PairHashTable(self._merge_ranks)
        self._index_endings(tokens)

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return, for each byte, the token count of its word if the word ended at that byte.

        Adjacent words share computation for their common prefix, so sorted input is fastest.
        """
        lengths = np.diff(offsets)
        starts = lengths_to_offsets(lengths + 1)[:-1]
        positions = concat_ranges(starts + 1, lengths)
        symbols = np.full(len(data) + len(lengths), _WORD_START, np.int16)
        symbols[positions] = data

        last_ids = np.full(len(symbols), self._no_token)
        n_inner, n_final = np.zeros((2, len(symbols)), np.int32)
        depth = 0
        prefix_ids = np.zeros(len(lengths), np.int64)
        while len(starts) >= _MIN_VECTORIZED_WORDS:
            depth += 1
            active = lengths >= depth
            starts, lengths = starts[active], lengths[active]
            ends = starts + depth
            is_new_prefix = (
                np.diff(prefix_ids[active] << 8 | symbols[ends], prepend=-1) != 0
            )
            prefix_ids = np.cumsum(is_new_prefix) - 1
            new_ends = ends[is_new_prefix]
            candidates = self._longest_tokens(symbols, new_ends).ravel()
            tokens = self._last_tokens(
                candidates, np.tile(new_ends, 2), last_ids
            ).reshape(2, -1)
            last_ids[ends] = tokens[0, prefix_ids]
            n_inner[ends], n_final[ends] = (
                n_inner[new_ends - self._length[tokens]] + 1
            )[:, prefix_ids]

        ends = concat_ranges(starts + depth + 1, lengths - depth)
        inner, final = self._longest_tokens(symbols, ends)
        self._continue_words(inner, ends, last_ids, n_inner)
        n_final[ends] = (
            n_inner[ends - self._length[self._last_tokens(final, ends, last_ids)]] + 1
        )
        return n_final[positions]

    def _index_endings(self, tokens: Sequence[tuple[bytes, bool]]) -> None:
        """Build a trie of reversed tokens and link each one to its longest proper suffix token."""
        edges: dict[tuple[int, int], int] = {}
        node_tokens: dict[tuple[int, bool], int] = {}
        for token in np.flatnonzero(self._producible()).tolist():
            token_bytes, ends_word = tokens[token]
            node = 0
            for byte in reversed(token_bytes):
                node = edges.setdefault((node, byte), len(edges) + 1)
            node_tokens[node, ends_word] = token
        byte_nodes = [edges.get((0, byte)) for byte in range(256)]
        if any(
            (node, end) not in node_tokens
            for node in byte_nodes
            for end in (False, True)
        ):
            raise ValueError("every byte needs a token, inside a word and at its end")

        longest = [[self._no_token], [self._no_token]]
        self._shorter = np.full(len(tokens), self._no_token)
        for (parent, _), node in edges.items():
            for ends_word, by_node in enumerate(longest):
                by_node.append(node_tokens.get((node, ends_word), by_node[parent]))
                if by_node[node] != by_node[parent]:
                    self._shorter[by_node[node]] = by_node[parent]
        self._edges, self._longest = PairHashTable(edges), np.array(longest)

    def _producible(self) -> np.ndarray:
        """Return a mask of tokens whose bytes encode back to them. BPE never emits the others."""
        is_byte = self._rank == 0
        producible = is_byte | self._stay_apart(self._left, self._right, self._rank)
        for _ in range(self._length.max()):
            producible &= is_byte | producible[self._left] & producible[self._right]
        return producible[:-1]

    def _longest_tokens(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the longest word-internal (row 0) and end-of-word (row 1) token at each end."""
        deepest_nodes = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        nodes = deepest_nodes
        positions = ends
        while len(active):
            nodes = self._edges.get(nodes, symbols[positions])
            matched = np.flatnonzero(nodes != ABSENT)
            active = active[matched]
            nodes = nodes[matched]
            positions = positions[matched] - 1
            deepest_nodes[active] = nodes
        return self._longest.take(deepest_nodes, axis=1)

    def _last_tokens(
        self, longest: np.ndarray, ends: np.ndarray, last_ids: np.ndarray
    ) -> np.ndarray:
        """Return the token ending at each position that is compatible with the preceding token."""
        tokens = longest.copy()
        pending = np.arange(len(ends))
        while len(pending):
            candidates = tokens[pending]
            prev_tokens = last_ids[ends[pending] - self._length[candidates]]
            incompatible = np.flatnonzero(
                ~self._stay_apart(prev_tokens, candidates, ABSENT)
            )
            pending = pending[incompatible]
            tokens[pending] = self._shorter[candidates[incompatible]]
        return tokens

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray | int
    ) -> np.ndarray:
        """Check that no merge with rank below ``rank_limit`` crosses each token pair's boundary.

        Merges are undone in reverse order. The pair exposed at the boundary by each step must not
        take priority over the undone merge; rank ties go to the leftmost pair.
        """
        compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            crosses = self._merge_table.get(left, right) < rank_limit
            compatible[pending[crosses]] = False
            left_rank = self._rank[left]
            right_rank = self._rank[right]
            undo_left = np.flatnonzero(~crosses & (left_rank > right_rank))
            undo_right = np.flatnonzero(
                ~crosses & (left_rank <= right_rank) & (right_rank > 0)
            )
            pending = np.concatenate([pending[undo_left], pending[undo_right]])
            rank_limit = np.concatenate(
                [left_rank[undo_left], right_rank[undo_right] + 1]
            )
            left = np.concatenate([self._right[left[undo_left]], left[undo_right]])
            right = np.concatenate([right[undo_left], self._left[right[undo_right]]])
        return compatible

    def _continue_words(
        self,
        longest: np.ndarray,
        ends: np.ndarray,
        last_ids: np.ndarray,
        n_inner: np.ndarray,
    ) -> None:
        """Apply the recurrence in a scalar loop to the remaining bytes of the longest words."""
        tables = (
            self._rank,
            self._left,
            self._right,
            self._length,
            self._shorter,
            last_ids,
            n_inner,
        )
        rank, left_child, right_child, length, suffix_link, last_ids, n_inner = map(
            memoryview, tables
        )

        def is_compatible(left: int, right: int) -> bool:
            rank_limit = ABSENT
            while self._merge_ranks.get((left, right), ABSENT) >= rank_limit:
                if rank[left] > rank[right]:
                    rank_limit, left = rank[left], right_child[left]
                elif rank[right]:
                    rank_limit = rank[right] + 1
                    right = left_child[right]
                else:
                    return True
            return False

        for end, token in zip(memoryview(ends), memoryview(longest)):
            while not is_compatible(last_ids[end - length[token]], token):
                token = suffix_link[token]
            last_ids[end], n_inner[end] = token, n_inner[end - length[token]] + 1
