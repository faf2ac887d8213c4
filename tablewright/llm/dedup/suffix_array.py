"""Build suffix arrays (SA-IS) and permuted longest-common-prefix (PLCP) arrays for a text shard.

Sorting follows Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure
Induced-Sorting" (2009). The PLCP array follows Kärkkäinen, Manzini and Puglisi, "Permuted
Longest-Common-Prefix Array" (2009). A text is an integer array ending in a unique 0 sentinel.

A suffix is S-type if it is smaller than the next suffix in the text, and L-type if it is larger.
An LMS (leftmost S-type) suffix is an S-type suffix that directly follows an L-type one.
"""

from __future__ import annotations

import numpy as np

from tablewright.llm.arrays import lengths_to_offsets, run_offsets

_MIN_LOOKAHEAD = 2048
_INDEX_BITS = 32


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    text = text.astype(np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_starts = np.flatnonzero(is_lms)

    approx_suffixes = _induced_sort(
        text, is_s_type, lms_starts[_stable_sort(text[lms_starts])[1]]
    )
    order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        approx_suffixes[is_lms[approx_suffixes]]
    ]
    ranks = _rank_lms_substrings(text, lms_starts, order)
    if ranks.max() + 1 < len(ranks):
        order = build_suffix_array(ranks)
    return _induced_sort(text, is_s_type, lms_starts[order])


def build_plcp_array(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in the suffix array, in text order.

    If both are preceded by the same symbol, the LCP is one less than at the previous position, so
    only the other positions are compared. Symbols must fit in 16 bits and are compared four at a
    time.
    """
    padded = np.concatenate([text, np.zeros(4, text.dtype)]).astype("<u2")
    packed_symbols = np.ndarray(len(text) + 1, "<u8", padded, strides=padded.strides)
    preceding_symbols = text[suffixes - 1]
    ranks = np.flatnonzero(preceding_symbols[1:] != preceding_symbols[:-1])
    starts = suffixes[ranks + 1]
    prev_starts = suffixes[ranks]

    match_ends, match_length = np.arange(len(text)), 0
    while len(starts):
        diff_bits = (
            packed_symbols[starts + match_length]
            ^ packed_symbols[prev_starts + match_length]
        )
        equal_low_bits = np.bitwise_count(~diff_bits & (diff_bits - 1))
        match_ends[starts] = starts + match_length + equal_low_bits // 16
        equal = np.flatnonzero(diff_bits == 0)
        starts = starts[equal]
        prev_starts = prev_starts[equal]
        match_length = match_length + 4
    return np.maximum.accumulate(match_ends) - np.arange(len(text))


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. All positions in a run of equal symbols share one type."""
    runs = run_offsets(text)
    symbols = text[runs[:-1]]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], True), np.diff(runs))


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Induce the order of L-type suffixes from the LMS ``seeds``, then of S-type from L-type."""
    max_symbol = int(text.max())
    counts = np.bincount(2 * text + is_s_type, minlength=2 * max_symbol + 2)
    l_suffixes = _scan_buckets(text, ~is_s_type, counts[::2], seeds)
    # Reverse the alphabet so that the right-to-left pass can reuse the left-to-right scan.
    seeds = l_suffixes[is_s_type[l_suffixes - 1]][::-1]
    s_suffixes = _scan_buckets(max_symbol - text, is_s_type, counts[::-2], seeds)[::-1]

    is_s_slot = np.repeat(np.tile([False, True], max_symbol + 1), counts)
    suffixes = np.empty(len(text), np.int64)
    suffixes[~is_s_slot], suffixes[is_s_slot] = l_suffixes, s_suffixes
    return suffixes


def _scan_buckets(
    text: np.ndarray, is_target: np.ndarray, counts: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Sort the suffixes selected by ``is_target``, given their ``counts`` per first symbol.

    Each symbol has a bucket of free slots followed by its seeds. For each scanned suffix, its
    predecessor, if selected, is written to the first free slot of the predecessor's bucket. All
    slots before the next free one are final, so they are processed in one vectorized step.
    """
    sizes = np.column_stack(
        [counts, np.bincount(text[seeds], minlength=len(counts))]
    ).ravel()
    is_seed = np.repeat(np.tile([False, True], len(counts)), sizes)
    first_free = lengths_to_offsets(sizes)[:-1:2].copy()
    slots = np.full(len(is_seed), -1, np.int64)
    slots[is_seed] = seeds
    predecessor_buckets = np.roll(np.where(is_target, text, -1), 1)

    cursor, lookahead = 0, _MIN_LOOKAHEAD
    while cursor < len(slots):
        batch = slots[cursor : cursor + lookahead]
        free_index = batch.argmin()
        if batch[free_index] < 0:
            batch = batch[:free_index]
        cursor = cursor + len(batch)
        lookahead = max(2 * len(batch), _MIN_LOOKAHEAD)
        buckets, order = _stable_sort(predecessor_buckets.take(batch))
        skip = buckets.searchsorted(0)
        buckets, order = buckets[skip:], order[skip:]
        indices = np.arange(len(buckets))
        bucket_starts = indices.copy()
        bucket_starts[1:] *= buckets[1:] != buckets[:-1]
        positions = (
            first_free.take(buckets) + indices - np.maximum.accumulate(bucket_starts)
        )
        slots[positions] = (batch.take(order) - 1) % len(text)
        first_free[buckets] = positions + 1
    return slots[~is_seed]


def _stable_sort(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted values and original indices. Packing them is faster than stable ``argsort``."""
    packed = values.astype(np.int64) << _INDEX_BITS | np.arange(len(values))
    packed.sort()
    return packed >> _INDEX_BITS, packed & ((1 << _INDEX_BITS) - 1)


def _rank_lms_substrings(
    text: np.ndarray, starts: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, given their sorted ``order``."""
    lengths = np.diff(starts, append=starts[-1])[order]
    starts = starts[order]
    is_duplicate = np.append(False, lengths[1:] == lengths[:-1])
    candidates = np.flatnonzero(is_duplicate)
    depth = 0
    while len(candidates):
        equal = text[starts[candidates] + depth] == text[starts[candidates - 1] + depth]
        is_duplicate[candidates] = equal
        candidates = candidates[equal & (lengths[candidates] > depth)]
        depth = depth + 1
    ranks = np.empty(len(starts), np.int32)
    ranks[order] = np.cumsum(~is_duplicate) - 1
    return ranks
