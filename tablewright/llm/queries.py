"""Predefined corpus queries, each a function ``(spark, data_dir) -> DataFrame``.

The data directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic) and ``embeddings`` (vec_id, embedding). Large operator outputs are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.batches import text_bytes
from tablewright.llm.dedup.passages import remove_repeated_passages
from tablewright.llm.dedup.simhash import find_near_duplicate_groups
from tablewright.llm.filters.quality import fit_quality, score_quality
from tablewright.llm.filters.toxicity import fit_toxicity, score_toxicity
from tablewright.llm.filters.training import is_held_out
from tablewright.llm.search import quantize, top_inner_products
from tablewright.llm.tokens.byte_bpe import decode_tokens, encode_texts
from tablewright.llm.tokens.counts import count_tokens
from tablewright.llm.tokens.packing import pack_sequences
from tablewright.operators.shaping import repartition_if_small
from tablewright.queries import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from a data directory."""
    return repartition_if_small(
        spark.read.parquet(table_path(data_dir, "documents")), "doc_id"
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table, excluding the held-out 20% test split."""
    return spark.read.parquet(table_path(data_dir, "labels")).filter(~is_held_out())


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and how much of it fits in 2,048 tokens."""
    return count_tokens(read_documents(spark, data_dir), limit=2048).select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        "n_tokens",
        "over_limit",
        "fit_chars",
        "fit_tokens",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's tokens to packed sequences of 512 to 4,096 tokens."""
    return pack_sequences(count_tokens(read_documents(spark, data_dir)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and clause match statistics."""
    docs = read_documents(spark, data_dir)
    scored_df = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, data_dir))
    )
    return _select_predictions(scored_df, "toxicity", "n_clauses", "clause_weight")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using ``source`` as the host and ``lang`` as the path."""
    docs = read_documents(spark, data_dir)
    model = fit_quality(docs, read_training_labels(spark, data_dir))
    scored_df = score_quality(docs, model, host=F.col("source"), path=F.col("lang"))
    predictions = _select_predictions(
        scored_df, "quality", "text_quality", "host_prior", "path_prior"
    )
    return predictions.withColumn("keep", F.col("predicted") == 1)


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 200+ bytes and report each document's removals and output digest."""
    docs = read_documents(spark, data_dir)
    docs = docs.select(
        "doc_id", "text", F.length(text_bytes()).cast("long").alias("n_bytes")
    )
    return remove_repeated_passages(docs, window=200).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by quantized inner product for each ID divisible by 50."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    vectors = embeddings.select(
        "vec_id", quantize("embedding", scale=256).alias("embedding")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token IDs and decoded bytes."""
    return decode_tokens(encode_texts(read_documents(spark, data_dir))).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _select_predictions(
    scored_df: DataFrame, score_col: str, *extra_cols: str
) -> DataFrame:
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col(score_col).alias("score"),
        (F.col(score_col) >= 0.5).cast("int").alias("predicted"),
        *extra_cols,
    )
