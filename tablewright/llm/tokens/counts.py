"""Exact token counts for texts and all their prefixes, for token budgeting and truncation."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.arrays import list_array, lengths_to_offsets, struct_array
from tablewright.llm.batches import sanitize_utf8, with_computed_columns
from tablewright.llm.tokens.vocabulary import read_vocabulary
from tablewright.llm.tokens.word_tokenizer import (
    WordTokenizer,
    validate_tokenizer_definition,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"


def count_tokens(
    docs: DataFrame, tokenizer: str | None = None, limit: int = 2048
) -> DataFrame:
    """Add ``n_tokens``, ``over_limit`` and the truncation columns ``fit_chars`` and ``fit_tokens``.

    ``fit_chars`` is the length in code points of the longest prefix with at most ``limit`` tokens,
    and ``fit_tokens`` is its token count. Counts match the ``tokenizers`` library without adding
    special tokens; a special token already in the text counts as one. Null or empty text has zero
    tokens. Each row is counted independently and in full, regardless of length, ID or duplicates.
    Existing output columns are overwritten, and empty input returns an empty DataFrame.

    Args:
        docs: DataFrame with a ``text`` column.
        tokenizer: Path to a ``tokenizer.json`` for a lowercasing BPE with end-of-word tokens.
        limit: Token budget per text.
    """
    if limit < 0:
        raise ValueError("the limit may not be negative")

    def summarize(prefix_counts: list[np.ndarray]) -> pa.StructArray:
        totals = np.array([counts[-1] for counts in prefix_counts])
        fit_chars = [
            len(counts) - 1 - np.argmax(counts[::-1] <= limit)
            for counts in prefix_counts
        ]
        return struct_array(
            n_tokens=totals,
            over_limit=totals > limit,
            fit_chars=np.array(fit_chars),
            fit_tokens=np.array(
                [counts[end] for counts, end in zip(prefix_counts, fit_chars)]
            ),
        )

    schema = "n_tokens long, over_limit boolean, fit_chars long, fit_tokens long"
    return _with_prefix_tables(docs, tokenizer, summarize, schema)


def with_prefix_counts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``prefix_counts``, whose element ``i`` is the token count of the first ``i`` code points.

    Persist the column to apply other budgets later with ``longest_prefix``. Counts are not
    monotonic: extending a word can reduce them. A prefix ending inside a character that
    normalization recomposes (e.g. between ``e`` and a combining accent) gets the count after the
    full character, so truncation never splits it. Null text is treated as empty and yields ``[0]``.
    """

    def to_list_column(prefix_counts: list[np.ndarray]) -> pa.StructArray:
        offsets = lengths_to_offsets(
            np.array([len(counts) for counts in prefix_counts])
        )
        return struct_array(
            prefix_counts=list_array(np.concatenate(prefix_counts), offsets)
        )

    return _with_prefix_tables(
        docs, tokenizer, to_list_column, "prefix_counts array<int>"
    )


def longest_prefix(prefix_counts: Column | str, budget: Column | int) -> Column:
    """Return how many code points fit a token budget, or null if the budget is null or negative."""
    within_budget = F.transform(F.reverse(prefix_counts), lambda count: count <= budget)
    return F.size(prefix_counts) - F.nullifzero(F.array_position(within_budget, True))


def _with_prefix_tables(
    docs: DataFrame,
    tokenizer: str | None,
    build_columns: Callable[[list[np.ndarray]], pa.StructArray],
    schema: str,
) -> DataFrame:
    spark = docs.sparkSession
    definition = read_vocabulary(spark, tokenizer, DEFAULT_TOKENIZER)
    validate_tokenizer_definition(definition)
    broadcast = spark.sparkContext.broadcast(definition)

    def compute(texts: pa.Array) -> pa.StructArray:
        return build_columns(
            _get_worker_tokenizer(broadcast.value).prefix_counts(texts.to_pylist())
        )

    return with_computed_columns(docs, sanitize_utf8(), compute, schema)


@lru_cache(maxsize=1)
def _get_worker_tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)
