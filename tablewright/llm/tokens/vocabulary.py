"""Vocabulary file loading and a hash table for BPE merge lookups."""

from __future__ import annotations

import os
from collections.abc import Mapping

import numpy as np
from pyspark.sql import SparkSession

from tablewright.runtime import filesystem

_FIELD_BITS = 21
ABSENT = (1 << _FIELD_BITS) - 1
_FIBONACCI_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def read_vocabulary(spark: SparkSession, path: str | None, default_name: str) -> str:
    """Read a tokenizer file as text, defaulting to ``default_name`` under ``TOKENIZER_DIR``.

    Plain paths are read locally; URIs can use any file system that Spark supports. The vocabulary
    is broadcast to executors, so they do not need a copy of the file.
    """
    path = str(path or filesystem.join(os.environ["TOKENIZER_DIR"], default_name))
    if ":/" in path:
        return filesystem.read_text(spark, path)
    with open(path, encoding="utf-8") as file:
        return file.read()


class PairHashTable:
    """An open-addressing hash table mapping integer pairs to integers, all below ``ABSENT``.

    Each key and value are packed into one 64-bit slot and the load factor is low, so nearly every
    lookup takes a single read.
    """

    def __init__(self, entries: Mapping[tuple[int, int], int]):
        table = np.array([(*pair, value) for pair, value in entries.items()], np.int64)
        if table.max(initial=0) >= ABSENT:
            raise ValueError(f"a vocabulary may have at most {ABSENT} entries")
        left, right, values = table.reshape(-1, 3).T
        self._bits = len(entries).bit_length() + 2
        keys = left << _FIELD_BITS | right
        order = np.argsort(self._home(keys))
        # Linear probing: each key takes its home slot or, on collision, follows the previous key.
        steps = np.arange(len(keys))
        positions = np.maximum.accumulate(self._home(keys)[order] - steps) + steps
        self._slots = np.full(positions.max(initial=1 << self._bits) + 2, -1, np.int64)
        self._slots[positions] = (keys << _FIELD_BITS | values)[order]

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the value for each pair, or ``ABSENT`` if the pair is missing."""
        keys = (left.astype(np.int64) << _FIELD_BITS | right).ravel()
        positions = self._home(keys)
        slots = self._slots.take(positions)
        missed = slots >> _FIELD_BITS != keys
        pending = np.flatnonzero(missed & (slots >= 0))
        while len(pending):
            positions[pending] += 1
            slots[pending] = probed = self._slots.take(positions[pending])
            pending = pending[(probed >> _FIELD_BITS != keys[pending]) & (probed >= 0)]
        return (slots & ABSENT).reshape(left.shape)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * _FIBONACCI_HASH_MULTIPLIER
            >> np.uint64(64 - self._bits)
        ).view(np.int64)
