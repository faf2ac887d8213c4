"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Fingerprints that differ in at most ``d`` bits agree on one of any ``d + 1`` disjoint sets of bits.
Each distinct fingerprint is therefore assigned to ``d + 1`` buckets, each searched with a
Gray-order index. Oversized buckets are split the same way on their remaining bits. Tasks emit at
most one edge per fingerprint and bucket rather than all pairs, and the groups are the connected
components of the resulting graph.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.literals import array_literal
from tablewright.llm.arrays import run_offsets, struct_array
from tablewright.llm.batches import (
    map_groups,
    row_key,
    text_bytes,
    with_computed_columns,
)
from tablewright.llm.dedup.gray_index import GrayIndex
from tablewright.operators.components import connected_components
from tablewright.operators.joins import lookup
from tablewright.operators.shaping import union_all
from tablewright.runtime.scratch import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_BUCKET_COLUMNS = ["mask_id", "bits"]
_ROW_KEY_COLUMN = "_tablewright_key"


def with_simhash(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, the 64-bit SimHash of each full text as a signed long.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in over half of the shingles' XXH64 hashes, counting duplicates. A text with fewer than
    ``shingle_words`` words forms one shingle, and null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.StructArray:
        digests = b"".join(
            _compute_simhash(text, shingle_words) for text in texts.to_pylist()
        )
        return struct_array(fingerprint=np.frombuffer(digests, np.int64))

    return with_computed_columns(
        docs, text_bytes(), compute_fingerprints, "fingerprint long"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_cell: int = 50_000,
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    Rows within a Hamming distance of ``max_distance`` are connected, and ``component_id`` is the
    smallest ID in the row's connected component, including its own. Null and blank texts are
    matched like any other, and duplicate rows are preserved. Rows with a null ID are grouped too,
    but ``component_id`` is null only if all IDs in the component are. Texts of any length are
    hashed in full, other columns may have any name, and empty input gives empty output.

    ``max_cell`` is the maximum number of fingerprints searched together in one bucket. It affects
    only load balancing.
    """
    members = _assign_duplicate_groups(docs, shingle_words, max_distance, max_cell)
    return members.select(
        "key.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_cell: int = 50_000,
) -> DataFrame:
    """Keep one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept, nulls last. Duplicate rows collapse to one, and
    ties between other rows with the same ID are broken by a hash of the text.
    """
    members = _assign_duplicate_groups(docs, shingle_words, max_distance, max_cell)
    canonical_keys = members.filter(F.col("key") == F.col("keeper")).select(
        F.col("key").alias(_ROW_KEY_COLUMN)
    )
    distinct = docs.withColumn(_ROW_KEY_COLUMN, row_key()).dropDuplicates(
        [_ROW_KEY_COLUMN]
    )
    return distinct.join(canonical_keys.distinct(), _ROW_KEY_COLUMN, "left_semi").drop(
        _ROW_KEY_COLUMN
    )


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_cell: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` with a match to ``root``, the largest in its component."""
    if not 0 <= max_distance < 64:
        raise ValueError("the distance has to be from 0 to 63 bits")
    edges = map_groups(
        _assign_buckets(fingerprints, max_distance + 1, max_cell),
        _BUCKET_COLUMNS,
        partial(_cluster_within_buckets, max_distance=max_distance),
        "fingerprint long, root long",
    )
    return connected_components(edges).toDF("fingerprint", "root")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, max_cell: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``keeper`` (its group's canonical row key)."""
    hashed = with_simhash(docs.select("doc_id", "text"), shingle_words)
    rows = materialize(
        hashed.select(row_key().alias("key"), "fingerprint"), "fingerprints"
    )
    min_key = F.min(F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")).alias(
        "first"
    )
    distinct = materialize(rows.groupBy("fingerprint").agg(min_key), "distinct")

    roots = cluster_fingerprints(distinct.select("fingerprint"), max_distance, max_cell)
    clustered = distinct.join(roots, "fingerprint", "left")
    clustered = materialize(
        clustered.withColumn("root", F.coalesce("root", "fingerprint")), "rooted"
    )
    canonical_keys = clustered.groupBy("root").agg(
        F.min("first")["key"].alias("keeper")
    )
    canonical_keys = lookup(
        clustered.drop("first"), canonical_keys, "root", spread_by=["fingerprint"]
    )
    return lookup(rows, canonical_keys.drop("root"), "fingerprint", spread_by=["key"])


def _assign_buckets(fingerprints: DataFrame, n_bands: int, max_cell: int) -> DataFrame:
    """Return ``fingerprint, mask_id, bits`` rows in which every matching pair shares a bucket."""
    final_buckets = []
    # Masks are indexed as in a heap: the children of mask i start at i * n_bands + 1.
    masks, frontier = [0], [0]
    pending = fingerprints.withColumn("mask_id", F.lit(0))
    while True:
        frontier = [
            refined for mask in frontier for refined in _refine_mask(mask, n_bands)
        ]
        masks += frontier
        mask_array = array_literal(
            np.array(masks, np.uint64).view(np.int64).tolist(), "bigint"
        )
        child_mask_ids = F.sequence(
            F.col("mask_id") * n_bands + 1, F.col("mask_id") * n_bands + n_bands
        )
        buckets = pending.select(
            "fingerprint", F.explode(child_mask_ids).alias("mask_id")
        )
        buckets = buckets.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.get(mask_array, "mask_id"))
        )

        oversized = (
            buckets.groupBy(*_BUCKET_COLUMNS).count().filter(F.col("count") > max_cell)
        )
        oversized = materialize(oversized.select(*_BUCKET_COLUMNS), "crowded")
        if oversized.isEmpty() or 64 - max(map(int.bit_count, frontier)) < n_bands:
            return union_all([*final_buckets, buckets])
        join_oversized = partial(
            lookup, buckets, oversized, _BUCKET_COLUMNS, spread_by=["fingerprint"]
        )
        final_buckets.append(join_oversized(how="left_anti"))
        pending = materialize(join_oversized(how="left_semi"), "pending")


def _refine_mask(mask: int, n_bands: int) -> list[int]:
    """Distribute a mask's unset bits round-robin across ``n_bands`` copies of it."""
    unset_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    return [mask | sum(unset_bits[band::n_bands]) for band in range(n_bands)]


def _cluster_within_buckets(rows: pa.RecordBatch, max_distance: int) -> dict:
    sizes = np.diff(run_offsets(*[rows[name].to_numpy() for name in _BUCKET_COLUMNS]))
    bucket_ids = np.repeat(np.arange(len(sizes)), sizes)
    index = GrayIndex(rows["fingerprint"].to_numpy().view(np.uint64), bucket_ids)
    fingerprints = index.fingerprints.view(np.int64)
    roots = index.roots(max_distance).view(np.int64)
    return {
        "fingerprint": fingerprints[fingerprints != roots],
        "root": roots[fingerprints != roots],
    }


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    # On bytes, lower() and split() handle only ASCII letters and ASCII whitespace.
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
