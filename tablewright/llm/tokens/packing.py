"""Best-fit packing of documents into training sequences of several allowed lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import map_groups
from tablewright.operators.joins import lookup
from tablewright.operators.shaping import repeat_rows
from tablewright.runtime.scratch import materialize

_BINS_PER_GROUP = 1 << 32
_CHUNK_SORT_KEYS = [
    ("n_tokens", "descending"),
    ("doc_id", "ascending"),
    ("chunk", "ascending"),
]
_PLACEMENT_SCHEMA = "chunk int, token_start long, n_tokens long, bin_id long, bin_capacity int, bin_offset int"


def compute_sequence_costs(
    capacities: Iterable[int] = (512, 1024, 2048, 4096),
    overhead: float = 128,
    attention_span: float = 32768,
) -> dict[int, float]:
    """Return the training step cost, in tokens, for each sequence length.

    The cost is a fixed ``overhead`` plus the sequence length plus a quadratic attention term. The
    linear and quadratic terms are equal at a length of ``attention_span``.
    """
    return {size: overhead + size + size * size / attention_span for size in capacities}


def pack_sequences(
    docs: DataFrame, costs: Mapping[int, float] | None = None, group_size: int = 20_000
) -> DataFrame:
    """Pack all documents into sequences, splitting only those that exceed the largest capacity.

    The result has one row per chunk: ``doc_id``, ``chunk`` (zero-based), ``token_start`` and
    ``n_tokens`` within the document, and ``bin_id``, ``bin_capacity`` and ``bin_offset``.

    Oversized documents are split into chunks of the largest capacity plus a remainder. A document
    with a null, zero or negative count yields one row with zero tokens and a null bin. Rows with
    null or duplicate IDs are packed normally, and ties in chunk size are broken by ID. The result
    is independent of input partitioning. All other columns are dropped, regardless of name, and
    empty input returns an empty DataFrame.

    Args:
        docs: DataFrame with ``n_tokens`` and ``doc_id`` (numeric, string or a struct of those).
        costs: Mapping of allowed sequence length to cost per sequence. Defaults to
            ``compute_sequence_costs()``.
        group_size: Approximate number of chunks packed together. Chunks are hash-partitioned, so
            each group follows the corpus size distribution and more groups add no extra padding.
    """
    costs = dict(compute_sequence_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError(
            "packing needs at least one capacity, and all have to be positive"
        )
    chunks = _assign_chunk_groups(docs, max(costs), group_size)

    def pack_group(group: pa.RecordBatch) -> dict:
        group = group.sort_by(_CHUNK_SORT_KEYS)
        sizes = group["n_tokens"].to_numpy()
        placements = np.zeros((len(sizes), 3), np.int64)
        placements[sizes > 0] = pack_best_fit(sizes[sizes > 0].tolist(), costs)
        placements[:, 0] += group["group"][0].as_py() * _BINS_PER_GROUP
        bin_columns = [pa.array(column, mask=sizes == 0) for column in placements.T]
        names = [*group.schema.names, "bin_id", "bin_capacity", "bin_offset"]
        return dict(zip(names, [*group.columns, *bin_columns]))

    schema = (
        f"doc_id {chunks.schema['doc_id'].dataType.simpleString()}, {_PLACEMENT_SCHEMA}"
    )
    return map_groups(chunks, ["group"], pack_group, schema, piece_size=0)


def pack_token_ids(
    docs: DataFrame,
    pad_id: int,
    costs: Mapping[int, float] | None = None,
    group_size: int = 20_000,
) -> DataFrame:
    """Pack ``doc_id, token_ids`` rows into padded training sequences using ``pack_sequences``.

    The result has one row per sequence: ``bin_id``, ``token_ids`` padded to capacity with
    ``pad_id``, and the ordered ``segments``. Each segment holds a chunk's ``doc_id``,
    ``token_start``, ``n_tokens`` and ``bin_offset``, from which attention masks can be derived.

    Null or empty lists contribute no tokens. Lists are never truncated and are packed once per
    row, even with null or duplicate IDs. All other columns are dropped, regardless of name, and
    empty input returns an empty DataFrame.
    """
    costs = compute_sequence_costs() if costs is None else costs
    doc_key = F.struct("doc_id", F.xxhash64("token_ids").alias("digest")).alias(
        "doc_id"
    )
    n_tokens = F.array_size("token_ids").alias("n_tokens")
    keyed_docs = materialize(docs.select(doc_key, "token_ids", n_tokens), "tokens")
    placements = materialize(
        pack_sequences(keyed_docs, costs, group_size), "placements"
    )

    max_size = max(costs)
    slices = F.transform(
        _chunk_starts(F.col("n_tokens"), max_size),
        lambda i: F.slice("token_ids", i + 1, max_size),
    )
    chunks = keyed_docs.dropDuplicates(["doc_id"]).select(
        "doc_id", F.posexplode(slices)
    )
    assigned_chunks = lookup(
        placements.dropna(subset="bin_id"),
        chunks.toDF("doc_id", "chunk", "tokens"),
        ["doc_id", "chunk"],
        spread_by=["bin_id"],
    )

    segment = F.struct("doc_id.doc_id", "token_start", "n_tokens", "bin_offset").alias(
        "segment"
    )
    contents = F.sort_array(F.collect_list(F.struct("bin_offset", segment, "tokens")))
    padding = F.array_repeat(
        F.lit(pad_id), (F.col("bin_capacity") - F.sum("n_tokens")).cast("int")
    )
    bins = assigned_chunks.groupBy("bin_id", "bin_capacity").agg(
        F.concat(F.flatten(contents["tokens"]), padding).alias("token_ids"),
        contents["segment"].alias("segments"),
    )
    return bins.drop("bin_capacity")


def pack_best_fit(sizes: Sequence[int], costs: Mapping[int, float]) -> np.ndarray:
    """Run best-fit decreasing and return a (bin ID, bin capacity, offset) row per item.

    ``sizes`` must be in descending order. Each item goes to the open bin, of any capacity, with the
    least free space that still fits it. If there is none, a new bin is opened with the lowest
    per-token cost among the capacities that fit. Finally, each bin is resized to the cheapest
    capacity that holds its contents.
    """
    by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    by_token_cost = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, -capacity)
    )
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    bin_loads: list[int] = []
    placements = []
    for size in sizes:
        best_fit_index = bisect_left(free_spaces, size)
        if best_fit_index < len(free_spaces):
            free_space = free_spaces[best_fit_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_index]
        else:
            free_space, bin_id = _first_fitting_capacity(by_token_cost, size), len(
                bin_loads
            )
            bin_loads.append(0)
        placements.append((bin_id, bin_loads[bin_id]))
        bin_loads[bin_id] += size
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)

    capacities = [_first_fitting_capacity(by_cost, load) for load in bin_loads]
    rows = [(bin_id, capacities[bin_id], offset) for bin_id, offset in placements]
    return np.array(rows, np.int64).reshape(-1, 3)


def _first_fitting_capacity(capacities: Sequence[int], size: int) -> int:
    return next(capacity for capacity in capacities if capacity >= size)


def _chunk_starts(n_tokens: Column, max_size: int) -> Column:
    return F.sequence(F.lit(0), F.greatest(n_tokens - 1, F.lit(0)), F.lit(max_size))


def _assign_chunk_groups(docs: DataFrame, max_size: int, group_size: int) -> DataFrame:
    """Split documents into chunks and hash each chunk to a ``group``.

    Duplicate rows are salted with a copy number so that they spread across groups.
    """
    total = F.greatest(F.col("n_tokens").cast("long"), F.lit(0)).alias("total")
    doc_counts = materialize(docs.groupBy("doc_id", total).count(), "counts")
    starts = _chunk_starts(F.col("total"), max_size)
    (n_chunks,) = doc_counts.agg(F.sum(F.size(starts) * F.col("count"))).first()
    n_groups = ceil((n_chunks or 1) / group_size)
    return (
        repeat_rows(doc_counts, "count", "doc_id", "copy")
        .select("*", F.posexplode(starts).alias("chunk", "token_start"))
        .select(
            "doc_id",
            "chunk",
            "token_start",
            F.least(F.col("total") - F.col("token_start"), F.lit(max_size)).alias(
                "n_tokens"
            ),
            F.pmod(
                F.xxhash64("doc_id", "total", "copy", "chunk"), F.lit(n_groups)
            ).alias("group"),
        )
    )
