"""Byte-level BPE encoding and decoding from a rank file, matching ``tiktoken`` output."""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.arrays import (
    binary_array,
    get_string_buffers,
    list_array,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
)
from tablewright.llm.batches import sanitize_utf8, with_computed_columns
from tablewright.llm.tokens.pieces import split_texts
from tablewright.llm.tokens.vocabulary import ABSENT, PairHashTable, read_vocabulary

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for the default rank file.
DEFAULT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Pieces are padded to the next bucket width. Vectorized merging is quadratic in the width, so
# pieces too long for any bucket (e.g. a megabyte without spaces) use a heap-based merge instead.
_BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512, 1024)


def encode_texts(
    docs: DataFrame, ranks: str | None = None, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column, without truncation.

    Each match of ``pattern``, which must have no capturing groups, is encoded separately. Special
    tokens are treated as ordinary text. Null or empty text yields an empty list. Rows are encoded
    independently, so duplicate rows and null IDs are allowed. Text length is unlimited.
    Existing output columns are overwritten, and empty input returns an empty DataFrame.
    """
    broadcast_ranks = _broadcast_ranks(docs.sparkSession, ranks)
    splitter = regex.compile(pattern)

    def encode(texts: pa.Array) -> pa.StructArray:
        return struct_array(
            token_ids=_get_worker_codec(broadcast_ranks.value).encode(texts, splitter)
        )

    return with_computed_columns(docs, sanitize_utf8(), encode, "token_ids array<int>")


def decode_tokens(df: DataFrame, ranks: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The bytes may be invalid UTF-8 if the list was truncated. A null list yields empty bytes. A list
    containing a null or unknown ID yields null.
    """
    broadcast_ranks = _broadcast_ranks(df.sparkSession, ranks)

    def decode(ids: pa.ListArray) -> pa.StructArray:
        return struct_array(
            decoded=_get_worker_codec(broadcast_ranks.value).decode(ids)
        )

    return with_computed_columns(df, F.col("token_ids"), decode, "decoded binary")


class ByteCodec:
    """Encodes and decodes Arrow arrays. A token's ID is its rank."""

    def __init__(self, rank_file: str):
        entries = (line.split() for line in rank_file.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._byte_ids = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        by_rank = {rank: token for token, rank in self._ranks.items()}
        self._spellings = pa.array(
            map(by_rank.get, range(max(by_rank) + 1)), pa.binary()
        )
        self._merges = PairHashTable(
            {
                (self._ranks[token[:split]], self._ranks[token[split:]]): rank
                for token, rank in self._ranks.items()
                for split in range(1, len(token))
                if token[:split] in self._ranks and token[split:] in self._ranks
            }
        )

    def encode(self, texts: pa.Array, splitter: regex.Pattern) -> pa.ListArray:
        """Return the token IDs of each text, encoding each distinct piece only once."""
        pieces = split_texts(texts, splitter)
        distinct = pieces.values.dictionary_encode()
        encoded = self._encode_pieces(distinct.dictionary).take(distinct.indices)
        return list_array(
            encoded.values, encoded.offsets.to_numpy()[pieces.offsets.to_numpy()]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        out_of_range = (ids < 0) | (ids >= len(self._spellings))
        token_bytes = self._spellings.take(pa.array(ids, mask=out_of_range))
        data, token_offsets = get_string_buffers(token_bytes)
        offsets = lengths_to_offsets(list_lengths(id_lists))
        n_unknown = np.diff(
            np.searchsorted(pc.indices_nonzero(token_bytes.is_null()), offsets)
        )
        return pc.if_else(
            n_unknown == 0, binary_array(data, token_offsets[offsets]), None
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        data, offsets = get_string_buffers(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # A piece has at most one token per byte, so the token buffer can reuse the byte offsets.
        tokens = np.full(len(data), ABSENT, np.int32)
        exact_match_ids = (
            pc.index_in(pieces, self._spellings).fill_null(ABSENT).to_numpy()
        )
        tokens[starts[lengths > 0]] = exact_match_ids[lengths > 0]

        buckets = np.where(
            exact_match_ids == ABSENT, np.searchsorted(_BUCKET_WIDTHS, lengths), -1
        )
        for bucket, width in enumerate(_BUCKET_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            positions = concat_ranges(starts[rows], lengths[rows])
            valid_mask = np.arange(width + 1) < lengths[rows, None]
            matrix = np.full(valid_mask.shape, ABSENT, np.int32)
            matrix[valid_mask] = self._byte_ids[data[positions]]
            tokens[positions] = self._merge_rows(matrix)[valid_mask]
        for row in np.flatnonzero(buckets == len(_BUCKET_WIDTHS)):
            merged = self._merge_long(pieces[row].as_py())
            tokens[starts[row] : starts[row] + len(merged)] = merged

        is_token = tokens != ABSENT
        return list_array(tokens[is_token], lengths_to_offsets(is_token)[offsets])

    def _merge_rows(self, tokens: np.ndarray) -> np.ndarray:
        """Repeatedly merge the leftmost lowest-rank pair in each row until no merges remain.

        Each row must end with at least one ``ABSENT`` pad. Every iteration shifts tokens left after
        the merge, shrinking the matrix by one column, and drops finished rows from the active set.
        """
        result = np.full_like(tokens, ABSENT)
        ranks = np.full_like(tokens, ABSENT)
        ranks[:, :-1] = self._merges.get(tokens[:, :-1], tokens[:, 1:])
        row_ids = np.arange(len(tokens))
        while len(row_ids):
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(row_ids)), merge_pos]
            active = merged != ABSENT
            result[row_ids[~active], : tokens.shape[1]] = tokens[~active]
            row_ids, merge_pos, merged, tokens, ranks = (
                arr.compress(active, axis=0)
                for arr in (row_ids, merge_pos, merged, tokens, ranks)
            )

            shift_mask = np.arange(tokens.shape[1] - 1) > merge_pos[:, None]
            tokens = np.where(shift_mask, tokens[:, 1:], tokens[:, :-1])
            ranks = np.where(shift_mask, ranks[:, 1:], ranks[:, :-1])
            rows = np.arange(len(row_ids))
            tokens[rows, merge_pos] = merged
            ranks[rows, merge_pos] = self._merges.get(
                merged, tokens[rows, merge_pos + 1]
            )
            # Index -1 wraps around to the last column, which is padding and never merges.
            ranks[rows, merge_pos - 1] = self._merges.get(
                tokens[rows, merge_pos - 1], merged
            )
        return result

    def _merge_long(self, piece: bytes) -> list[int]:
        """Encode one piece in O(n log n) with a heap, in the same order as ``_merge_rows``."""
        size = len(piece)
        token_end = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(start: int) -> None:
            middle = token_end[start]
            rank = self._ranks.get(piece[start : token_end[middle]])
            if middle < size and rank is not None:
                heapq.heappush(heap, (rank, start, middle, token_end[middle]))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if token_end[start] == middle and token_end[middle] == end:
                token_end[start], token_end[middle], prev_start[end] = end, 0, start
                push_candidate(start)
                if start:
                    push_candidate(prev_start[start])
        return [
            self._ranks[piece[start:end]]
            for start, end in enumerate(token_end[:size])
            if end
        ]


def _broadcast_ranks(spark: SparkSession, path: str | None) -> Broadcast:
    return spark.sparkContext.broadcast(read_vocabulary(spark, path, DEFAULT_RANKS))


@lru_cache(maxsize=1)
def _get_worker_codec(rank_file: str) -> ByteCodec:
    return ByteCodec(rank_file)
