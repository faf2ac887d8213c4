"""Segment texts by minimizer, so that identical windows get the same anchor at any position.

A window is a fixed-length byte range within a text, and its anchor is the hash of its minimizer,
the n-gram in it with the lowest hash. A segment spans consecutive windows with the same anchor.
Every window belongs to exactly one segment, so the byte ranges of adjacent segments overlap.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tablewright.llm.arrays import concat_ranges, run_offsets

# Number of windows hashed per block, sized to keep the working set in the CPU cache.
_BLOCK = 1 << 15
_PLACE_MASK = np.uint64((1 << 32) - 1)
_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


class Segments(NamedTuple):
    """Segments as parallel arrays. ``recurs`` flags an anchor n-gram that occurs more than once."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, ngram_size: int
) -> Segments:
    """Split the texts in ``data`` into segments of at most ``window`` windows each."""
    if np.diff(offsets).max(initial=0) < window:
        return Segments(*np.zeros((5, 0), np.int64))
    change_points, positions, anchors = _find_minimizers(data, window, ngram_size)

    # Split window ranges at minimizer changes and at text boundaries.
    window_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([change_points, offsets[:-1], window_ends]))
    rows = np.searchsorted(offsets[1:-1], boundaries[:-1], "right")
    valid_indices = np.flatnonzero(
        boundaries[:-1] < np.minimum(boundaries[1:], window_ends[rows])
    )
    minimizer_indices = (
        np.searchsorted(change_points, boundaries[valid_indices], "right") - 1
    )

    runs = run_offsets(rows[valid_indices], anchors[minimizer_indices])
    first, last = runs[:-1], runs[1:] - 1
    run_starts = boundaries[valid_indices[first]]
    run_ends = boundaries[valid_indices[last] + 1]
    n_segments = -((run_starts - run_ends) // window)
    run_indices = np.repeat(np.arange(len(first)), n_segments)
    starts = run_starts[run_indices] + window * concat_ranges(0, n_segments)
    rows = rows[valid_indices[first]][run_indices]
    return Segments(
        row=rows,
        start=starts - offsets[rows],
        length=np.minimum(run_ends[run_indices] - starts, window) + window - 1,
        anchor=anchors[minimizer_indices[first]][run_indices].view(np.int64),
        recurs=(
            positions[minimizer_indices[first]] != positions[minimizer_indices[last]]
        )[run_indices],
    )


def _find_minimizers(
    data: np.ndarray, window: int, ngram_size: int
) -> list[np.ndarray]:
    """Return the window offsets where the minimizer changes, with its position and hash."""
    blocks = []
    for block_start in range(0, len(data) - window + 1, _BLOCK):
        hashes = _hash_ngrams(
            data[block_start : block_start + _BLOCK + window - 1], ngram_size
        )
        minimizers = hashes & ~_PLACE_MASK | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while step := min(width, window - ngram_size + 1 - width):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        change_points = run_offsets(minimizers)[:-1]
        positions = (minimizers[change_points] & _PLACE_MASK).view(np.int64)
        blocks.append(
            (block_start + change_points, block_start + positions, hashes[positions])
        )
    return [np.concatenate(column) for column in zip(*blocks)]


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the ``ngram_size`` bytes at each offset, doubling the hashed width from eight bytes."""
    width = min(ngram_size, 8)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data) - width + 1, "<u8", padded, strides=padded.strides)
    hashes = _mix_hash(words & np.uint64((1 << 8 * width) - 1))
    while step := min(width, ngram_size - width):
        hashes = _mix_hash(hashes[:-step] * _MULTIPLIER + hashes[step:])
        width = width + step
    return hashes


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values *= _MULTIPLIER
    values ^= values >> np.uint64(32)
    return values
