"""Tests for SimHash near-duplicate grouping against a brute-force, all-pairs reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tablewright.llm import queries
from tablewright.llm.dedup import gray_index, simhash
from tests.brute_force import highest_connected
from tests.comparison import assert_same_rows, rows_of, run_sql
from tests.llm.corpora import (
    create_documents_df,
    create_df,
    make_edge_case_rows,
    select_columns,
    generate_text,
)


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hash_bits)),
        2,
    )


def reference_component_roots(fingerprints, max_distance):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    return highest_connected(list(fingerprints), edges)


def reference_duplicate_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = reference_component_roots(set(fingerprints), 2)
    group_id_by_root = {}
    rows_with_id = [
        (doc_id, value)
        for (doc_id, _), value in zip(rows, fingerprints)
        if doc_id is not None
    ]
    for doc_id, value in sorted(rows_with_id):
        group_id_by_root.setdefault(roots[value], doc_id)
    return [
        (row[0], value, group_id_by_root.get(roots[value]))
        for row, value in zip(rows, fingerprints)
    ]


def generate_clustered_fingerprints(size, seed=0):
    """Generate distinct fingerprints in clusters and chains, most a few bit flips from an earlier one."""
    rng = random.Random(seed)
    fingerprints = [0, (1 << 64) - 1]
    while len(fingerprints) < size:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3, 30]))
        )
        fingerprints.append(
            rng.choice(fingerprints[-9:] + fingerprints[:3]) ^ flip_mask
        )
    return sorted(set(fingerprints))


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 77, 1 << 40, (1 << 64) - 1], np.uint64)
    assert (
        gray_index.gray_rank(ranks ^ ranks >> np.uint64(1)).tolist() == ranks.tolist()
    )


@pytest.mark.parametrize("distance", [0, 2, 5])
def test_index_finds_exactly_the_same_bucket_pairs_within_hamming_distance(
    monkeypatch, distance
):
    monkeypatch.setattr(gray_index, "_FRONTIER", 100)
    fingerprints = generate_clustered_fingerprints(700)
    index = gray_index.GrayIndex(
        np.array(fingerprints, np.uint64), np.array([v % 3 for v in fingerprints])
    )
    actual = [
        tuple(sorted(index.fingerprints[[left, right]].tolist()))
        for batch in index.links(distance)
        for left, right in zip(*batch)
    ]
    assert sorted(actual) == [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if left % 3 == right % 3 and (left ^ right).bit_count() <= distance
    ]


def test_oversized_buckets_are_split_without_changing_clusters(spark, as_if_large):
    fingerprints = generate_clustered_fingerprints(400)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_df(
        spark, "fingerprint long", [(value,) for value in signed_fingerprints]
    )
    bucket_sizes = (
        simhash._assign_buckets(fingerprints_df, 3, 40)
        .groupBy("mask_id", "bits")
        .count()
        .collect()
    )
    assert (
        max(row["count"] for row in bucket_sizes)
        <= 40
        < len(signed_fingerprints)
        < len(bucket_sizes)
    )

    actual = dict(
        simhash.cluster_fingerprints(fingerprints_df, 2, max_cell=40).collect()
    )
    expected = reference_component_roots(fingerprints, 2)
    root_pairs = {
        (actual.get(signed, signed), expected[unsigned])
        for signed, unsigned in zip(signed_fingerprints, fingerprints)
    }
    assert (
        len(root_pairs)
        == len(set(expected.values()))
        == len({root for root, _ in root_pairs})
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    base_text = generate_text(3000, "near")
    rows = [
        *make_edge_case_rows(),
        (90, base_text),
        (80, base_text.upper().replace("Ö", "ö") + " end"),
        (None, base_text),
    ]
    docs = create_documents_df(spark, rows, "fingerprint", "key", "root")
    groups = rows_of(simhash.find_near_duplicate_groups(docs))
    expected = reference_duplicate_groups(rows)
    assert_same_rows([(row[0], row[1] % (1 << 64), row[2]) for row in groups], expected)

    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    canonical_rows = {
        row for row, (doc_id, _, group_id) in zip(rows, expected) if doc_id == group_id
    }
    assert_same_rows(
        select_columns(deduplicated, "doc_id", "text"), list(canonical_rows)
    )
    assert {0, 1, 2, 77, 80, 90} & {doc_id for doc_id, _ in canonical_rows} == {
        0,
        77,
        80,
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        simhash.find_near_duplicate_groups(create_documents_df(spark, [])).collect()
        == []
    )


def test_groups_query_matches_reference_on_sample_documents(spark, sample_dir):
    rows = run_sql(sample_dir, "SELECT doc_id, text FROM documents ORDER BY 1")
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in reference_duplicate_groups(rows)
    ]
    assert rows_of(queries.simhash_groups(spark, sample_dir)) == expected
