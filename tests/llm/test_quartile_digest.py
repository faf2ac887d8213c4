"""Tests for quartile digests: parity with a byte-by-byte reference and sensitivity to edits."""

from itertools import combinations, product
from math import log

from tablewright.llm.dedup import quartile_digest
from tablewright.llm.dedup.quartile_digest import (
    MAX_DIGEST_DISTANCE,
    digest_distance,
    digest_similarity,
    with_digest,
)
from tests.llm.corpora import (
    create_documents_df,
    create_df,
    make_edge_case_rows,
    select_columns,
    generate_text,
)

GRAY_CODES = ["00", "01", "11", "10"]


def reference_digest(text):
    data = bytes(4) + (text or "").encode()
    counts = [0] * 256
    hash_params = list(
        zip(combinations((1, 2, 3, 4), 2), quartile_digest._HASH_MULTIPLIERS.tolist())
    )
    for i, ((near_lag, far_lag), multiplier) in product(
        range(4, len(data)), hash_params
    ):
        triplet = data[i] + 256 * data[i - near_lag] + 65536 * data[i - far_lag]
        counts[triplet * multiplier % 2**32 // 2**24] += 1
    quartiles = [sorted(counts)[rank] for rank in (63, 127, 191)]
    ratios = [16 * quartile // max(quartiles[2], 1) for quartile in quartiles[:2]]
    header = [int(log(len(data) - 3, 1.5)), *ratios]
    bits = "".join(
        GRAY_CODES[sum(count > quartile for quartile in quartiles)] for count in counts
    )
    return bytes(header).hex() + f"{int(bits, 2):0128x}"


def reference_digest_distance(left, right):
    def decode_levels(digest):
        bits = f"{int(digest[6:], 16):0512b}"
        return [GRAY_CODES.index(bits[i : i + 2]) for i in range(0, 512, 2)]

    header_diffs = [
        abs(a - b) for a, b in zip(bytes.fromhex(left[:6]), bytes.fromhex(right[:6]))
    ]
    header_distance = sum(
        diff if diff < 2 else min(12 * (diff - 1), 96) for diff in header_diffs
    )
    return header_distance + sum(
        (0, 1, 2, 6)[abs(a - b)]
        for a, b in zip(decode_levels(left), decode_levels(right))
    )


def test_digest_matches_reference_for_edge_case_rows(spark):
    rows = make_edge_case_rows()
    actual = select_columns(
        with_digest(create_documents_df(spark, rows, "fingerprint")),
        "doc_id",
        "fingerprint",
    )
    assert actual == [(doc_id, reference_digest(text)) for doc_id, text in rows]
    assert actual[0][1] == "0" * 134


def test_distance_reaches_both_bounds_and_is_null_for_invalid_digests(spark):
    digests = [
        reference_digest(generate_text(size, size)) for size in (0, 3, 90, 100, 900)
    ]
    digests.append("ffffff" + "a" * 128)
    pairs = list(product(digests, repeat=2))
    invalid_pairs = [
        (digests[1], invalid) for invalid in (None, "", "0" * 133, "g" * 134)
    ]
    pairs_df = create_df(spark, "one string, other string", pairs + invalid_pairs)
    distances = [
        row[0] for row in pairs_df.select(digest_distance("one", "other")).collect()
    ]
    assert distances == [reference_digest_distance(*pair) for pair in pairs] + [
        None
    ] * len(invalid_pairs)
    assert {0, MAX_DIGEST_DISTANCE} < set(distances)


def test_similarity_decreases_as_more_text_is_replaced(spark):
    text = generate_text(600, 1)
    replacement = generate_text(600, 2)
    edits = [
        (text, replacement[:size] + text[size:]) for size in (0, 40, 900, len(text))
    ]
    digests_df = with_digest(create_df(spark, "text string, edit string", edits))
    digests_df = with_digest(digests_df, "edit", "edited")
    similarities = [
        row[0]
        for row in digests_df.select(
            digest_similarity("fingerprint", "edited")
        ).collect()
    ]
    assert (
        1 == similarities[0] > similarities[1] > similarities[2] > similarities[3] > 0
    )


def test_empty_input_returns_no_rows(spark):
    assert with_digest(create_documents_df(spark, [])).collect() == []
