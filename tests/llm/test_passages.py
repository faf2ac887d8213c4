"""Tests for suffix arrays and repeated passage removal against brute-force references."""

import os
import random
from collections import Counter
from hashlib import sha256
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import queries
from tablewright.llm.arrays import get_string_buffers
from tablewright.llm.dedup import anchors, passages
from tablewright.llm.dedup.suffix_array import build_plcp_array, build_suffix_array
from tests.comparison import assert_same_rows, rows_of, run_sql
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    select_columns,
    generate_text,
)


def reference_passage_removal(texts, window):
    """Yield each text's removed spans and kept bytes, finding duplicates by counting every window."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    for text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                removal_mask[i : i + window] = b"\1" * window
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield [(run[0], run[-1] + 1) for run in runs], kept_bytes


def assert_removal_matches_reference(spark, rows, window, *extra_columns, **options):
    deduplicated = passages.remove_repeated_passages(
        create_documents_df(spark, rows, *extra_columns), window, **options
    )
    expected = reference_passage_removal([text for _, text in rows], window)
    assert_same_rows(
        select_columns(deduplicated, "doc_id", "removed_spans", "kept_bytes"),
        [(doc_id, *result) for (doc_id, _), result in zip(rows, expected)],
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([1, 2, 3, 257]), max_size=40), st.integers(1, 4))
def test_suffix_and_plcp_arrays_match_brute_force(symbols, repeats):
    text = symbols * repeats + [0]
    suffixes = build_suffix_array(np.array(text))
    assert suffixes.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    lcp_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]])) for a, b in pairwise(suffixes)
    ]
    assert build_plcp_array(np.array(text), suffixes)[suffixes].tolist() == [
        0,
        *lcp_lengths,
    ]


def test_suffix_array_handles_deep_recursion_on_fibonacci_string():
    text, previous = b"\1\2", b"\1"
    while len(text) < 6000:
        text, previous = text + previous, text
    text += b"\0"
    actual = build_suffix_array(np.frombuffer(text, np.uint8))
    assert actual.tolist() == sorted(range(len(text)), key=lambda start: text[start:])


@pytest.mark.parametrize(("window", "gram"), [(1, 1), (6, 2), (20, 9), (20, 20)])
def test_each_window_is_in_one_segment_and_identical_windows_share_an_anchor(
    monkeypatch, window, gram
):
    monkeypatch.setattr(anchors, "_BLOCK", 64)
    rng = random.Random(0)
    texts = [bytes(rng.choices(b"aaab", k=size)) for size in (0, 300, 5, 20, 0, 400)]
    texts.append(b"ab" * 90)
    segments = anchors.split_into_segments(
        *get_string_buffers(pa.array(texts * 2)), window, gram
    )
    positions, anchor_by_window = [], {}
    for row, start, length, anchor, _ in zip(*segments):
        for offset in range(start, start + length - window + 1):
            positions.append((row, offset))
            assert (
                anchor_by_window.setdefault(
                    (texts * 2)[row][offset : offset + window], anchor
                )
                == anchor
            )
    lengths = enumerate(map(len, texts * 2))
    assert positions == [
        (row, offset)
        for row, length in lengths
        for offset in range(length - window + 1)
    ]


def test_removal_handles_edge_case_rows_and_window_size_boundaries(spark):
    filler = "".join(random.Random(0).choices("abcdefghij", k=900))
    window_sized = filler[:200]
    too_short = filler[200:399]
    split_passage = filler[400:700]
    texts = [
        f"1{window_sized}2",
        f"3{window_sized}4",
        f"5{too_short}6",
        f"7{too_short}8",
    ]
    texts += [
        split_passage[:150],
        split_passage[150:],
        split_passage,
        f"{filler[700:]}+{filler[700:]}",
        "y" * 200,
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, start=100)]
    assert_removal_matches_reference(
        spark, rows, 200, "owner", "spans", "data", "kept_bytes"
    )


def test_skewed_anchors_are_resegmented_without_missing_duplicates(
    spark, as_if_large, monkeypatch
):
    rng = random.Random(0)
    shared_text = generate_text(8)
    gram_sizes = []
    noise = ["".join(rng.choices("ab", k=rng.randint(0, 30))) for _ in range(200)]
    texts = [prefix + shared_text + suffix for prefix, suffix in pairwise(noise)] + [
        generate_text(30, 1)
    ] * 100
    find_candidates = passages._candidates

    def record_gram_size(texts, window, gram):
        gram_sizes.append(gram)
        return find_candidates(texts, window, gram)

    monkeypatch.setattr(passages, "_candidates", record_gram_size)
    assert_removal_matches_reference(spark, list(enumerate(texts)), 24, crowd=2)
    assert gram_sizes == [4, 21, 24]


def test_text_drops_partially_removed_multibyte_characters(spark):
    rows = [(1, "xäshared partäx"), (2, "yŤshared partöy"), (3, None), (4, "")]
    deduplicated = passages.remove_repeated_passages(
        create_documents_df(spark, rows), window=8
    )
    assert rows_of(deduplicated.select("doc_id", "text", "kept_bytes")) == [
        (1, "xx", b"x\xc3\xa4x"),
        (2, "yy", b"y\xc5\xb6y"),
        (3, None, b""),
        (4, "", b""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        passages.remove_repeated_passages(create_documents_df(spark, [])).collect()
        == []
    )


def test_report_query_matches_reference_on_sample_documents(spark, sample_dir):
    rows = run_sql(sample_dir, "SELECT doc_id, text FROM documents ORDER BY 1")
    assert rows_of(queries.repeated_passage_report(spark, sample_dir)) == [
        (
            doc_id,
            size := len(text.encode()),
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            rows, reference_passage_removal([row[1] for row in rows], 200)
        )
    ]
