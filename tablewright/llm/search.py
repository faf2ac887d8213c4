"""Exact top-k maximum inner product search for a table of queries against a table of vectors.

Both tables are partitioned into blocks, and a task searches one vector block for one query block.
It scans the vectors in descending norm order and prunes those whose upper bound is below the
query's current k-th best score. See Li et al., "FEXIPRO: Fast and Exact Inner Product Retrieval in
Recommender Systems" (2017).
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablewright.llm.arrays import list_lengths, concat_ranges, run_offsets
from tablewright.runtime.scratch import materialize
from tablewright.runtime.shipping import ship_package
from tablewright.runtime.sizing import get_core_count, get_shuffle_partitions

# Inner products of integer vectors whose squared norms are below this fit in 64 bits.
_INTEGER_LIMIT = 9.2e18
_QUERY_TILE, _VECTOR_TILE = 256, 1024
# Partial inner products use the leading singular directions that hold this fraction of the energy.
_HEAD_ENERGY_RATIO = 0.85
# Bounds are widened by this fraction of the product of the norms, well above any rounding error.
_ROUNDING_MARGIN = 1e-9
_COMPONENTS_PER_BATCH = 1 << 20


def quantize(vector: Column | str, scale: float = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if it is non-finite or too large."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < _INTEGER_LIMIT, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    skip_own_id: bool = True,
    block_components: int = 1 << 22,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id, rank, vec_id, score``.

    Ranks start at 1 and ties go to the smaller ID. Scores are exact longs if both tables hold
    integers, and doubles otherwise. Shorter vectors, including empty ones, are zero-padded.
    Rows are dropped if their ID or vector is null, a component is null or non-finite, or the norm
    is large enough that a score could overflow. Rows are deduplicated by ID, keeping the
    lexicographically largest vector. Other columns are ignored, and the result is empty if either
    input is empty.

    Args:
        queries: Rows with an integer ``vec_id`` and an ``embedding``.
        vectors: The rows to search, with the same columns.
        k: Maximum number of results per query.
        skip_own_id: Whether to exclude the vector with the same ID as the query.
        block_components: Approximate number of components per block, which bounds task memory.
    """
    if k < 1:
        raise ValueError("k has to be positive")
    spark = vectors.sparkSession
    ship_package(spark)
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, vectors = _prepare_vectors(queries, score_type), _prepare_vectors(
        vectors, score_type
    )
    shape_aggs = F.count("*"), F.max(F.size("embedding"))
    shapes = [df.agg(*shape_aggs).first() for df in (queries, vectors)]
    dim = max(1, *[max_dim or 0 for _, max_dim in shapes])
    n_query_blocks, n_vector_blocks = (
        max(1, ceil(n * dim / block_components)) for n, _ in shapes
    )
    n_vector_blocks = max(n_vector_blocks, ceil(get_core_count(spark) / n_query_blocks))

    def search_block(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        query_ids = query_block["vec_id"].to_numpy()
        vector_ids = vector_block["vec_id"].to_numpy()
        index = NormSortedIndex(vector_ids, _to_matrix(vector_block, dim), k)
        excluded_ids = query_ids if skip_own_id else None
        rows, neighbor_ids, scores = index.search(
            _to_matrix(query_block, dim), excluded_ids
        )
        return pa.table(
            {"query_id": query_ids[rows], "vec_id": neighbor_ids, "score": scores}
        )

    n_partitions = max(get_shuffle_partitions(spark), 2 * n_vector_blocks)
    queries = _assign_block_pairs(
        queries, ("query_block", n_query_blocks), ("vector_block", n_vector_blocks)
    )
    vectors = _assign_block_pairs(
        vectors, ("vector_block", n_vector_blocks), ("query_block", n_query_blocks)
    )
    block_keys = ["query_block", "vector_block"]
    left, right = (
        df.repartition(n_partitions, *block_keys).groupBy(*block_keys)
        for df in (queries, vectors)
    )
    candidates = left.cogroup(right).applyInArrow(
        search_block, f"query_id long, vec_id long, score {score_type}"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class NormSortedIndex:
    """An index over one block of vectors, sorted by descending norm and rotated to its SVD basis."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self._k = k
        norms = np.linalg.norm(vectors, axis=1)
        vector_bytes = vectors.view(f"V{vectors.shape[1] * vectors.itemsize}").ravel()
        order = np.lexsort(
            [ids, np.unique(vector_bytes, return_inverse=True)[1], -norms]
        )
        # Among duplicate vectors, only the k lowest IDs can rank in the top k. Keep one extra in
        # case the query's own ID is excluded.
        order = order[concat_ranges(0, np.diff(run_offsets(vector_bytes[order]))) <= k]
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._lengths = norms[order]

        scaled = self._vectors / (self._lengths.max(initial=0) or 1)
        self._rotation, energy, _ = np.linalg.svd(scaled.T @ scaled)
        self._head_size = 1 + np.searchsorted(
            np.cumsum(energy), _HEAD_ENERGY_RATIO * energy.sum()
        )
        self._heads, self._rests = self._rotate(self._vectors)
        self.scored_pairs = 0

    def search(
        self, queries: np.ndarray, excluded_ids: np.ndarray | None
    ) -> list[np.ndarray]:
        """Return the top ``k`` per query as arrays of query row indices, vector IDs and scores."""
        tiles = np.array_split(np.arange(len(queries)), 1 + len(queries) // _QUERY_TILE)
        results = []
        for tile in tiles:
            tile_excluded_ids = None if excluded_ids is None else excluded_ids[tile]
            rows, *ids_and_scores = self._search_tile(queries[tile], tile_excluded_ids)
            results.append((tile[rows], *ids_and_scores))
        return [np.concatenate(column) for column in zip(*results)]

    def _rotate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the leading rotated components, and the residual norms plus a rounding margin."""
        rotated = vectors @ self._rotation
        residual_norms = np.linalg.norm(rotated[:, self._head_size :], axis=1)
        margins = _ROUNDING_MARGIN**0.5 * np.linalg.norm(rotated, axis=1)
        return rotated[:, : self._head_size].copy(), residual_norms + margins

    def _search_tile(
        self, queries: np.ndarray, excluded_ids: np.ndarray | None
    ) -> list[np.ndarray]:
        heads, residual_norms = self._rotate(queries)
        norm_bounds = np.linalg.norm(queries, axis=1) * (1 + _ROUNDING_MARGIN)
        thresholds = np.full(len(queries), -np.inf)
        top_k = [np.zeros(0, np.int64), self._ids[:0], queries[:0, 0]]
        for start in range(0, len(self._ids), _VECTOR_TILE):
            # Norms never increase, so a query can stop once its upper bound is below its threshold.
            active = np.flatnonzero(norm_bounds * self._lengths[start] >= thresholds)
            if not len(active):
                break
            tile = slice(start, start + _VECTOR_TILE)
            partial_scores = heads[active] @ self._heads[tile].T
            # By Cauchy-Schwarz, the remaining components change a score by no more than this.
            residual_bounds = np.outer(residual_norms[active], self._rests[tile])
            if start == 0 and partial_scores.shape[1] > self._k:
                thresholds = np.partition(
                    partial_scores - residual_bounds, -self._k - 1, axis=1
                )[:, -self._k - 1]
            rows, columns = np.nonzero(
                partial_scores + residual_bounds >= thresholds[active, None]
            )
            rows, columns = active[rows], start + columns
            if excluded_ids is not None:
                keep_mask = excluded_ids[rows] != self._ids[columns]
                rows, columns = rows[keep_mask], columns[keep_mask]

            candidates = rows, self._ids[columns], self._scores(queries, rows, columns)
            rows, ids, scores = map(np.concatenate, zip(top_k, candidates))
            order = np.lexsort([ids, -scores, rows])
            ranks = concat_ranges(0, np.bincount(rows))
            top_k = [column[order[ranks < self._k]] for column in (rows, ids, scores)]
            kth_indices = order[ranks == self._k - 1]
            thresholds[rows[kth_indices]] = scores[kth_indices]
        return top_k

    def _scores(
        self, queries: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Compute the inner products of query-vector pairs from the unrotated vectors."""
        self.scored_pairs += len(rows)
        n_batches = 1 + len(rows) * queries.shape[1] // _COMPONENTS_PER_BATCH
        batches = zip(
            np.array_split(rows, n_batches), np.array_split(columns, n_batches)
        )
        return np.concatenate(
            [
                (queries[query_idx] * self._vectors[vector_idx]).sum(axis=1)
                for query_idx, vector_idx in batches
            ]
        )


def _prepare_vectors(df: DataFrame, element_type: str) -> DataFrame:
    vector = F.col("embedding").cast(f"array<{element_type}>")
    squared_norm = F.aggregate(
        vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    # Spark orders NaN above infinity, so this also filters out non-finite vectors.
    in_range = squared_norm < (
        _INTEGER_LIMIT if element_type == "long" else float("inf")
    )
    valid_df = df.filter(F.isnotnull("vec_id") & in_range)
    by_id = valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return materialize(by_id.agg(F.max(vector).alias("embedding")), "vectors")


def _assign_block_pairs(
    df: DataFrame, block_spec: tuple[str, int], other_block_spec: tuple[str, int]
) -> DataFrame:
    """Hash each row to a block and replicate it for every block of the other table."""
    return df.select(
        "*",
        F.pmod(F.hash("vec_id"), F.lit(block_spec[1])).alias(block_spec[0]),
        F.explode(F.sequence(F.lit(0), F.lit(other_block_spec[1] - 1))).alias(
            other_block_spec[0]
        ),
    )


def _to_matrix(table: pa.Table, dim: int) -> np.ndarray:
    embeddings = table["embedding"].combine_chunks()
    components = embeddings.flatten().to_numpy()
    matrix = np.zeros((len(embeddings), dim), components.dtype)
    matrix[np.arange(dim) < list_lengths(embeddings)[:, None]] = components
    return matrix
