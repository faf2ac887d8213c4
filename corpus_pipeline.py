"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with the labelled
documents used to train the filters. All but the last return the columns of ``docs``.

In every stage, texts are processed without truncation, any column may be null, extra columns pass
through regardless of name, and empty input gives empty output. Duplicate rows are treated
identically until the third stage deduplicates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.dedup.passages import remove_repeated_passages
from tablewright.llm.dedup.simhash import drop_near_duplicates
from tablewright.llm.filters.quality import fit_quality, score_quality
from tablewright.llm.filters.toxicity import fit_toxicity, score_toxicity
from tablewright.llm.queries import read_documents, read_training_labels
from tablewright.llm.tokens.counts import count_tokens
from tablewright.llm.tokens.packing import pack_sequences
from tablewright.runtime.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept."""
    model = fit_toxicity(
        read_documents(spark, sf_dir), read_training_labels(spark, sf_dir)
    )
    inputs = _alias_passthrough_columns(docs, "text")
    return _restore_passthrough_columns(
        score_toxicity(inputs, model).filter(F.col("toxicity") < 0.5), inputs, docs
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents based on text, source and language. Blank texts are dropped."""
    model = fit_quality(
        read_documents(spark, sf_dir), read_training_labels(spark, sf_dir)
    )
    inputs = _alias_passthrough_columns(docs, "doc_id", "text", "source", "lang")
    scored = score_quality(inputs, model, host=F.col("source"), path=F.col("lang"))
    return _restore_passthrough_columns(
        scored.filter(F.col("quality") >= 0.5), inputs, docs
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each SimHash cluster, and drop duplicate rows."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 200 bytes or more, and drop documents that become empty.

    ``n_chars`` is recomputed for modified texts. Texts that were already null or empty are kept.
    """
    inputs = _alias_passthrough_columns(docs, "doc_id", "text", "n_chars")
    deduplicated = remove_repeated_passages(inputs, window=200)
    is_unchanged = F.size("removed_spans") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered = deduplicated.filter(is_unchanged | (F.col("text") != "")).withColumn(
        "n_chars", n_chars
    )
    return _restore_passthrough_columns(filtered, inputs, docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document's tokens to positions in sequences of 512 to 4,096 tokens.

    A document without tokens gets a row with no bin assigned.
    """
    return pack_sequences(count_tokens(docs.select("doc_id", "text")))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each stage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _alias_passthrough_columns(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Alias all columns except ``input_columns`` to avoid collisions with an operator's output."""
    names = [
        name if name in input_columns else f"_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return docs.toDF(*names)


def _restore_passthrough_columns(
    result: DataFrame, aliased: DataFrame, docs: DataFrame
) -> DataFrame:
    """Select the columns of ``aliased`` from ``result`` and restore their names from ``docs``."""
    return result.select(*aliased.columns).toDF(*docs.columns)
