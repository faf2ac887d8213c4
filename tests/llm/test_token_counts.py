"""Tests for prefix token counts, using the ``tokenizers`` library as the reference."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright.llm import queries
from tablewright.llm.tokens import counts, word_tokenizer
from tests.comparison import rows_of, run_sql
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    select_columns,
    generate_text,
)

FRAGMENTS = [
    *"abest'!1 \nΣÉß漢😀\x1c\x85",
    *"re ll ing aaaaaaaa </w> <| <|endoftext|>".split(),
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], counts.DEFAULT_TOKENIZER)
    )


@pytest.fixture(scope="module")
def count(library):
    return lambda text: len(library.encode(text or "", add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def tokenizer(library):
    return word_tokenizer.WordTokenizer(library.to_str())


@pytest.mark.parametrize("n_texts", [5, 1500])
def test_prefix_counts_match_encoding_each_prefix(tokenizer, count, n_texts):
    rng = random.Random(n_texts)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(n_texts)
    ]
    for text, prefix_counts in zip(texts, tokenizer.prefix_counts(texts), strict=True):
        assert prefix_counts.tolist() == [
            count(text[:end]) for end in range(len(text) + 1)
        ], text


def test_total_counts_match_reference_across_unicode(tokenizer, count):
    rng = random.Random(0)
    alphabet = [*map(chr, range(0xD800)), *map(chr, range(0xE000, 0x20000))]
    alphabet += [
        *FRAGMENTS,
        *"İ\u0301\u0323\u0338\u1100\u1161\u11a8\u0958\u2000",
    ] * 3000
    texts = ["".join(rng.choices(alphabet, k=20)) for _ in range(1500)]
    assert [
        prefix_counts[-1] for prefix_counts in tokenizer.prefix_counts(texts)
    ] == list(map(count, texts))


def test_prefix_counts_are_independent_of_chunk_size(tokenizer, monkeypatch):
    texts = [generate_text(300), "", "it's  x" * 40]
    expected = [
        prefix_counts.tolist() for prefix_counts in tokenizer.prefix_counts(texts)
    ]
    monkeypatch.setattr(
        word_tokenizer, "_STRETCH", re.compile(r".{1,50}[^ ]*", re.DOTALL)
    )
    assert [
        prefix_counts.tolist() for prefix_counts in tokenizer.prefix_counts(texts)
    ] == expected


def test_prefix_ending_inside_composed_character_counts_full_character(
    tokenizer, count
):
    text = "zxe\N{COMBINING ACUTE ACCENT}"
    (prefix_counts,) = tokenizer.prefix_counts([text])
    assert prefix_counts.tolist() == [
        0,
        count("z"),
        count("zx"),
        count(text),
        count(text),
    ]


def test_edge_case_rows_are_counted_without_truncation(spark, count):
    rows = make_edge_case_rows()
    counts_df = counts.count_tokens(
        create_documents_df(spark, rows, "N_TOKENS", "a.b"), limit=100
    )
    assert select_columns(counts_df, "doc_id", "`a.b`", "n_tokens", "over_limit") == [
        (doc_id, "extra", count(text), count(text) > 100) for doc_id, text in rows
    ]


@pytest.mark.parametrize("limit", [0, 7, 1000])
def test_truncation_keeps_longest_prefix_within_limit(spark, count, limit):
    texts = ["", " international " * 9, *[generate_text(12, seed) for seed in range(8)]]
    docs = counts.with_prefix_counts(create_documents_df(spark, list(enumerate(texts))))
    docs = docs.withColumn("from_table", counts.longest_prefix("prefix_counts", limit))
    actual = select_columns(
        counts.count_tokens(docs, limit=limit), "fit_chars", "from_table", "fit_tokens"
    )
    for text, row in zip(texts, actual, strict=True):
        prefix_length = max(
            end for end in range(len(text) + 1) if count(text[:end]) <= limit
        )
        assert row == (prefix_length, prefix_length, count(text[:prefix_length]))


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, count):
    docs = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert select_columns(counts.count_tokens(docs), "n_tokens") == [(count("a�b"),)]


def test_empty_input_returns_no_rows(spark):
    assert counts.count_tokens(create_documents_df(spark, [])).collect() == []


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word-end"):
        unsupported_tokenizer_path = os.path.join(
            os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
        )
        counts.count_tokens(create_documents_df(spark, []), unsupported_tokenizer_path)


def test_token_counts_query_matches_reference_on_sample_documents(
    spark, sample_dir, count
):
    actual = queries.token_counts(spark, sample_dir).drop("fit_chars", "fit_tokens")
    assert rows_of(actual) == [
        (doc_id, len(text.encode()), n_tokens := count(text), n_tokens > 2048)
        for doc_id, text in run_sql(
            sample_dir, "SELECT doc_id, text FROM documents ORDER BY 1"
        )
    ]
