"""Tests for byte-level BPE: parity with ``tiktoken`` and encode/decode round trips."""

import base64
import os
import random
import sys
from hashlib import sha256
from itertools import batched, product
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken

from tablewright.llm import queries
from tablewright.llm.tokens import byte_bpe
from tests.comparison import rows_of, run_sql
from tests.llm.corpora import (
    create_documents_df,
    create_df,
    make_edge_case_rows,
    select_columns,
)


def get_rank_file_path(name=byte_bpe.DEFAULT_RANKS):
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_tiktoken_encoder(ranks_text):
    entries = map(str.split, ranks_text.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "test",
        pat_str=byte_bpe.DEFAULT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    ).encode_ordinary


@pytest.mark.parametrize(
    "name", [byte_bpe.DEFAULT_RANKS, "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_rows_match_tiktoken_and_round_trip(spark, name):
    rows = make_edge_case_rows()
    ranks_path = get_rank_file_path(name)
    encoded = byte_bpe.encode_texts(
        create_documents_df(spark, rows, "token_ids", "decoded"), str(ranks_path)
    )
    encode = load_tiktoken_encoder(ranks_path.read_text())
    decoded = byte_bpe.decode_tokens(encoded, str(ranks_path))
    assert select_columns(decoded, "doc_id", "token_ids", "decoded") == [
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
    ]


@pytest.mark.parametrize("seed", range(4))
def test_merges_match_tiktoken_with_ties_and_unordered_ranks_across_lengths(seed):
    rng = random.Random(seed)
    merged_tokens = [
        bytes(letters) for size in (2, 3, 4) for letters in product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(merged_tokens, 20)
    ranks = "\n".join(
        f"{base64.b64encode(token).decode()} {rank}"
        for rank, token in enumerate(tokens)
    )
    texts = [
        "".join(rng.choices("aab", k=size))
        for size in [*range(40), 1024, 1025, 3000] * 2
    ]
    splitter = regex.compile(byte_bpe.DEFAULT_PATTERN)
    actual = byte_bpe.ByteCodec(ranks).encode(pa.array(texts), splitter)
    assert actual.to_pylist() == list(map(load_tiktoken_encoder(ranks), texts))


def test_pretokenization_matches_tiktoken_across_unicode():
    # The contraction is a separate pre-token only after a letter, a digit or whitespace.
    code_points = [*range(0xD800), *range(0xE000, 0x40000), sys.maxunicode]
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in batch)
        for batch in batched(code_points, 1000)
    ]
    ranks = get_rank_file_path().read_text()
    splitter = regex.compile(byte_bpe.DEFAULT_PATTERN)
    actual = byte_bpe.ByteCodec(ranks).encode(pa.array(texts), splitter).to_pylist()
    encode = load_tiktoken_encoder(ranks)
    assert [
        text[0] for text, ids in zip(texts, actual, strict=True) if ids != encode(text)
    ] == []


def test_decode_handles_null_empty_and_invalid_token_lists(spark):
    rows = [(None,), ([],), ([64, None],), ([-1],), ([10**6],), ([64, 127],)]
    decoded = byte_bpe.decode_tokens(create_df(spark, "token_ids array<int>", rows))
    assert [row.decoded for row in decoded.collect()] == [
        b"",
        b"",
        None,
        None,
        None,
        b"a\xc3",
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        byte_bpe.decode_tokens(
            byte_bpe.encode_texts(create_documents_df(spark, []))
        ).collect()
        == []
    )


def test_round_trip_query_matches_tiktoken_on_sample_documents(spark, sample_dir):
    encode = load_tiktoken_encoder(get_rank_file_path().read_text())
    assert rows_of(queries.byte_bpe_round_trip(spark, sample_dir)) == [
        (
            doc_id,
            len(ids := encode(text)),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in run_sql(
            sample_dir, "SELECT doc_id, text FROM documents ORDER BY 1"
        )
    ]
