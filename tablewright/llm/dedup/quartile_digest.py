"""Locality-sensitive digests of whole documents, robust to edits and comparable across corpora.

Byte triplets from a sliding window are hashed into buckets. The digest encodes the text length,
the quartile ratios of the bucket counts, and each bucket's quartile in two bits. The scheme
follows Oliver, Cheng and Chen, "TLSH - A Locality Sensitive Hash" (2013), but uses a custom hash
and layout, so the digests are not compatible with those of other tools.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.arrays import binary_array, get_string_buffers, struct_array
from tablewright.llm.batches import text_bytes, with_computed_columns

_WINDOW_SIZE = 5
_BUCKET_BITS = 8
_NUM_BUCKETS = 1 << _BUCKET_BITS
# A triplet is the current byte and two earlier bytes in the window. Each pair of lags has its own
# odd hash multiplier.
_LAGS = tuple(combinations(range(1, _WINDOW_SIZE), 2))
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0xCC9E2D51], np.uint32
)
_BLOCK = 1 << 16

# The header has one byte for the length and one for each of the two quartile ratios.
_HEADER_BYTES = 3
_DIGEST_BYTES = _HEADER_BYTES + _NUM_BUCKETS // 4
_LENGTH_STEP = 1.5
_RATIO_STEPS = 16
# Distance added by a bucket whose quartiles differ by three. Smaller differences are added as is.
_OPPOSITE_QUARTILE_PENALTY = 6
# Distance added per step of difference beyond the first in a header byte, and the cap per byte.
_HEADER_STEP, _HEADER_LIMIT = 12, 96
MAX_DIGEST_DISTANCE = (
    _NUM_BUCKETS * _OPPOSITE_QUARTILE_PENALTY + _HEADER_BYTES * _HEADER_LIMIT
)
# Of the 16 quartile pairs, six differ by one, four differ by two and two differ by three.
_EXPECTED_RANDOM_DISTANCE = (
    _NUM_BUCKETS * (6 * 1 + 4 * 2 + 2 * _OPPOSITE_QUARTILE_PENALTY) / 16
)


def with_digest(
    docs: DataFrame, text_col: str = "text", name: str = "fingerprint"
) -> DataFrame:
    """Add a column with the digest of each full text, as 134 lowercase hex digits.

    Texts of any length get a digest, and identical texts get identical digests. Null or empty text
    gets all zeros. Rows are processed independently, so IDs may be null or duplicated.
    An existing column with the output name is overwritten, and empty input gives empty output.
    """

    def compute_digests(texts: pa.Array) -> pa.StructArray:
        digests = _encode_digests(_count_triplets(*get_string_buffers(texts)))
        offsets = np.arange(len(texts) + 1) * 2 * _DIGEST_BYTES
        return struct_array(
            **{name: binary_array(digests.tobytes().hex().encode(), offsets)}
        )

    return with_computed_columns(
        docs,
        text_bytes(text_col),
        compute_digests,
        f"`{name}` string",
        piece_size=1 << 17,
    )


def digest_distance(left_digest: Column | str, right_digest: Column | str) -> Column:
    """Return the distance, from 0 to ``MAX_DIGEST_DISTANCE``, or null if a digest is invalid."""

    def parse_bytes(start: Column, size: int) -> list[Column]:
        hex_parts = [
            F.substring(digest, 2 * start + 1, 2 * size)
            for digest in (left_digest, right_digest)
        ]
        return [F.conv(part, 16, 10).cast("long") for part in hex_parts]

    def header_cost(start: Column) -> Column:
        left, right = parse_bytes(start, 1)
        steps = F.abs(left - right)
        return F.least(
            F.greatest(steps, (steps - 1) * _HEADER_STEP), F.lit(_HEADER_LIMIT)
        )

    def bucket_cost(start: Column) -> Column:
        # In Gray code, quartiles one apart differ in one bit and those two apart in both. Those
        # three apart differ only in the high bit, and neither has the low bit set.
        left, right = parse_bytes(start, 4)
        diff_bits = left.bitwiseXOR(right)
        low_bit_unset = F.bitwise_not(left.bitwiseOR(right)).bitwiseAND(0x55555555)
        opposite = F.shiftright(diff_bits, 1).bitwiseAND(low_bit_unset)
        return F.bit_count(diff_bits) + (_OPPOSITE_QUARTILE_PENALTY - 1) * F.bit_count(
            opposite
        )

    def sum_costs(starts: range, cost_fn: Callable[[Column], Column]) -> Column:
        zero = F.lit(0).cast("long")
        return F.aggregate(
            F.lit(list(starts)), zero, lambda acc, start: acc + cost_fn(start)
        )

    digest_pattern = F.lit(rf"\A[0-9a-f]{{{2 * _DIGEST_BYTES}}}\z")
    return F.when(
        F.rlike(left_digest, digest_pattern) & F.rlike(right_digest, digest_pattern),
        sum_costs(range(_HEADER_BYTES), header_cost)
        + sum_costs(range(_HEADER_BYTES, _DIGEST_BYTES, 4), bucket_cost),
    )


def digest_similarity(left_digest: Column | str, right_digest: Column | str) -> Column:
    """Return the similarity, from 1 (identical) to 0 (no closer than chance, or invalid)."""
    return F.greatest(
        1 - digest_distance(left_digest, right_digest) / _EXPECTED_RANDOM_DISTANCE,
        F.lit(0.0),
    )


def _count_triplets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of bucket counts per text. The window is zero-padded at each text's start."""
    n_texts, pad = len(offsets) - 1, _WINDOW_SIZE - 1
    padded = np.insert(data, np.repeat(offsets[:-1], pad), 0)
    # Triplets that end in the padding are counted in an extra last row, which is discarded.
    rows = np.column_stack([np.full(n_texts, n_texts), np.arange(n_texts)]).ravel()
    run_lengths = np.column_stack([np.full(n_texts, pad), np.diff(offsets)]).ravel()
    row_starts = np.repeat((rows * _NUM_BUCKETS).astype(np.uint32), run_lengths)

    counts = np.zeros((n_texts + 1) * _NUM_BUCKETS, np.int64)
    for start in range(pad, len(padded), _BLOCK):
        block = padded[start - pad : start + _BLOCK].astype(np.uint32)
        second, third = block << 8, block << 16
        for (near_lag, far_lag), multiplier in zip(_LAGS, _HASH_MULTIPLIERS):
            buckets = (
                block[pad:]
                | second[pad - near_lag : -near_lag]
                | third[pad - far_lag : -far_lag]
            )
            buckets *= multiplier
            buckets >>= 32 - _BUCKET_BITS
            buckets += row_starts[start : start + _BLOCK]
            counts += np.bincount(buckets, minlength=len(counts))
    return counts.reshape(-1, _NUM_BUCKETS)[:-1]


def _encode_digests(counts: np.ndarray) -> np.ndarray:
    """Encode each row of bucket counts as a row of digest bytes."""
    quartiles = np.sort(counts, axis=1)[
        :, _NUM_BUCKETS // 4 - 1 : -1 : _NUM_BUCKETS // 4
    ]
    levels = sum(
        (counts > quartile[:, None]).view(np.uint8) for quartile in quartiles.T
    )
    gray_codes = levels ^ levels >> 1
    body = sum(gray_codes[:, position::4] << 6 - 2 * position for position in range(4))
    length_codes = np.log1p(counts.sum(axis=1) // len(_LAGS)) // np.log(_LENGTH_STEP)
    ratios = _RATIO_STEPS * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    return np.column_stack([length_codes, ratios, body]).astype(np.uint8)
