"""Tests for sequence packing with multiple sequence lengths."""

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest

from tablewright.llm import queries
from tablewright.llm.tokens.packing import (
    pack_best_fit,
    pack_sequences,
    pack_token_ids,
    compute_sequence_costs,
)
from tests.comparison import rows_of
from tests.llm.corpora import create_df

TOKEN_COUNTS_SCHEMA = "doc_id long, n_tokens long"


def reference_best_fit(sizes, costs):
    """Return the free space in each item's best-fit bin before placement, scanning all open bins."""
    capacities = []
    fills = []
    free_before_placement = []
    for size in sizes:
        candidates = [
            (free, i)
            for i, capacity in enumerate(capacities)
            if (free := capacity - fills[i]) >= size
        ]
        if not candidates:
            capacities.append(
                min(
                    (capacity for capacity in costs if capacity >= size),
                    key=lambda c: costs[c] / c,
                )
            )
            fills.append(0)
        bin_id = min(candidates)[1] if candidates else len(fills) - 1
        free_before_placement.append(capacities[bin_id] - fills[bin_id])
        fills[bin_id] += size
    return free_before_placement


def validate_and_summarize_bins(rows):
    """Assert that each bin's chunks are contiguous and fit, then return (capacity, fill) per bin."""
    rows = [row for row in rows if row.n_tokens]
    placements = sorted(
        (row.bin_id, row.bin_capacity, row.bin_offset, row.n_tokens) for row in rows
    )
    bins = []
    for _, chunks in groupby(placements, lambda chunk: chunk[0]):
        _, capacities, offsets, sizes = zip(*chunks)
        assert [*offsets, sum(sizes)] == list(accumulate(sizes, initial=0))
        assert len(set(capacities)) == 1 and sum(sizes) <= capacities[0]
        bins.append((capacities[0], sum(sizes)))
    return bins


def test_opens_bins_with_lowest_cost_per_token_and_shrinks_them_after_packing():
    placements = pack_best_fit([12, 7, 6, 3, 3, 2], costs={4: 5, 8: 8, 16: 20})
    assert placements.tolist() == [
        [0, 16, 0],
        [1, 8, 0],
        [2, 8, 0],
        [0, 16, 12],
        [3, 4, 0],
        [2, 8, 6],
    ]


def test_best_fit_matches_reference():
    costs = {40: 45, 64: 60, 100: 120}
    sizes = sorted(random.Random(0).choices(range(1, 101), k=600), reverse=True)
    capacities, free_before_placement = {}, []
    for size, (bin_id, _, offset) in zip(sizes, pack_best_fit(sizes, costs).tolist()):
        free_before_placement.append(
            capacities.setdefault(bin_id, 64 if size <= 64 else 100) - offset
        )
    assert free_before_placement == reference_best_fit(sizes, costs)


def test_multiple_lengths_cost_less_than_max_length_only():
    rng = random.Random(0)
    costs = compute_sequence_costs()
    sizes = sorted(
        (min(4096, int(rng.lognormvariate(6.5, 1))) for _ in range(2000)), reverse=True
    )

    def compute_total_cost(cost_by_capacity):
        capacities = dict(pack_best_fit(sizes, cost_by_capacity)[:, :2].tolist())
        return sum(costs[capacity] for capacity in capacities.values())

    assert compute_total_cost(costs) < compute_total_cost({4096: costs[4096]})


def test_edge_case_token_counts_preserve_all_tokens(spark):
    rows = [
        (1, None),
        (2, 0),
        (3, -5),
        (4, 10),
        (5, 25),
        (6, 3),
        (6, 3),
        (None, 4),
        (None, 7),
    ]
    docs = create_df(spark, TOKEN_COUNTS_SCHEMA, rows).selectExpr(
        "*", "'x' AS chunk", "'x' AS group", "0 AS bin_id"
    )
    packed = pack_sequences(docs, {5: 6, 10: 10}, group_size=4)
    assert [row[:4] for row in rows_of(packed)] == [
        *[(None, 0, 0, 4), (None, 0, 0, 7), (1, 0, 0, 0), (2, 0, 0, 0), (3, 0, 0, 0)],
        *[
            (4, 0, 0, 10),
            (5, 0, 0, 10),
            (5, 1, 10, 10),
            (5, 2, 20, 5),
            (6, 0, 0, 3),
            (6, 0, 0, 3),
        ],
    ]
    placements = packed.collect()
    assert all((row.bin_id is None) == (row.n_tokens == 0) for row in placements)
    assert all(
        capacity == (5 if fill <= 5 else 10)
        for capacity, fill in validate_and_summarize_bins(placements)
    )


def test_grouped_packing_is_efficient_and_independent_of_partitioning(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 300)
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 700, id % 911) AS n_tokens"
    )
    packed = pack_sequences(docs, group_size=1000)
    capacities, fills = zip(*validate_and_summarize_bins(packed.collect()))
    assert sum(fills) / sum(capacities) > 0.97
    assert rows_of(pack_sequences(docs.repartition(5), group_size=1000)) == rows_of(
        packed
    )


def test_sequences_contain_each_token_once_and_are_right_padded(spark, as_if_large):
    rows = [("a", [1, 2, 3]), ("a", [4, 5, 6]), (None, [7]), ("b", None), ("c", [])]
    rows += [("long", list(range(2005))), *[("again", [8] * 13)] * 50]
    docs = create_df(spark, "doc_id string, token_ids array<int>", rows)
    docs = docs.selectExpr("*", "'x' AS n_tokens", "'x' AS segments")
    chunk_counts = Counter()
    for _, tokens, segments in pack_token_ids(
        docs, -1, {5: 6, 10: 10}, group_size=40
    ).collect():
        end = 0
        for doc_id, token_start, n_tokens, bin_offset in segments:
            assert bin_offset == end
            end += n_tokens
            chunk_counts[doc_id, token_start, *tokens[bin_offset:end]] += 1
        assert tokens[end:] == [-1] * ((5 if end <= 5 else 10) - end)
    assert chunk_counts == Counter(
        (doc_id, start, *ids[start : start + 10])
        for doc_id, ids in rows
        for start in range(0, len(ids or []), 10)
    )


def test_empty_input_returns_no_rows_and_missing_capacity_raises(spark):
    assert (
        pack_token_ids(
            create_df(spark, "doc_id long, token_ids array<int>", []), 0
        ).collect()
        == []
    )
    assert pack_sequences(create_df(spark, TOKEN_COUNTS_SCHEMA, [])).collect() == []
    with pytest.raises(ValueError, match="capacity"):
        pack_sequences(create_df(spark, TOKEN_COUNTS_SCHEMA, []), {})


def test_query_packs_all_tokens_of_sample_documents(spark, sample_dir):
    placements = queries.packed_sequences(spark, sample_dir).collect()
    tokens_per_doc = Counter()
    for row in placements:
        tokens_per_doc[row.doc_id] += row.n_tokens
    assert tokens_per_doc == dict(
        queries.token_counts(spark, sample_dir)[["doc_id", "n_tokens"]].collect()
    )
    capacities, fills = zip(*validate_and_summarize_bins(placements))
    assert sum(fills) / sum(capacities) > 0.99
