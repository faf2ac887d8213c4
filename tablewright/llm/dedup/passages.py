"""Remove every passage that occurs more than once in a corpus, using sharded suffix arrays.

Identical windows have the same anchor (see ``anchors``), so segments are sharded by anchor and
each shard's suffix array finds its duplicates independently of the other shards.

* Only positions and hashes are shuffled at first. Bytes are fetched just for segments whose anchor
  occurs more than once, since no other segment can contain a duplicate.
* Identical segments are deduplicated before sharding and carry an occurrence count. They are
  identified by their anchor and a digest, 128 bits in total.
* A hot anchor with many distinct segments, such as boilerplate on every page, would skew one shard.
  Its segments are split again with longer n-grams, up to whole windows, until they spread out.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.arrays import (
    binary_array,
    get_string_buffers,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
)
from tablewright.llm.batches import (
    map_groups,
    map_batches,
    row_key,
    text_bytes,
    with_computed_columns,
)
from tablewright.llm.dedup.anchors import split_into_segments
from tablewright.llm.dedup.suffix_array import build_plcp_array, build_suffix_array
from tablewright.operators.joins import lookup
from tablewright.operators.shaping import union_all
from tablewright.runtime.scratch import materialize, releasing_shuffles

_SHARD_BYTES = 1 << 20
# In a shard, 0 is the end sentinel, 1 separates segments, and byte values are shifted to start at 2.
_SEPARATOR, _FIRST_BYTE = 1, 2
_KEY = "_tablewright_key"
_SPANS = "_tablewright_spans"
_CUT_TEXT = "_tablewright_text"


def remove_repeated_passages(
    docs: DataFrame, window: int = 200, crowd: int = 1000
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also occurs elsewhere.

    All occurrences are removed, including overlapping ones and those within one document. Matches
    never cross document boundaries. Every row is kept, with ``text`` updated and two columns added:

    * ``removed_spans``: the merged removed spans, as ``start`` and ``end`` input byte offsets.
    * ``kept_bytes``: the exact remaining bytes. ``text`` omits any partial UTF-8 characters.

    Text shorter than the window is unchanged, and null text stays null and keeps no bytes.
    Duplicate rows match each other. IDs may be null or duplicated, and texts may have any length.
    Existing columns with the output names are overwritten, and empty input gives empty output.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns. It is scanned three times.
        window: Minimum length of a duplicate passage, in UTF-8 bytes.
        crowd: Maximum number of distinct segments per anchor in one shard. Affects only load
            balancing.
    """
    if window < 1 or crowd < 1:
        raise ValueError("window and crowd have to be positive")
    texts = docs.select(row_key().alias("owner"), text_bytes().alias("data"))
    gram_sizes = sorted({ceil(window / 6), window - window // 8, window})
    with releasing_shuffles(docs.sparkSession):
        spans = materialize(
            _group_spans_by_owner(
                _find_duplicate_spans(texts, window, gram_sizes, crowd)
            ),
            "spans",
        )

    docs_with_spans = docs.withColumn(_KEY, row_key()).join(
        spans.toDF(_KEY, _SPANS), _KEY, "left"
    )
    has_spans = F.isnotnull(_SPANS)
    cleaned = with_computed_columns(
        docs_with_spans,
        F.struct(F.when(has_spans, text_bytes()), _SPANS),
        _remove_spans,
        f"removed_spans array<struct<start int, end int>>, kept_bytes binary, {_CUT_TEXT} string",
    )
    return cleaned.withColumns(
        {
            "text": F.when(has_spans, F.col(_CUT_TEXT)).otherwise(F.col("text")),
            "kept_bytes": F.when(has_spans, F.col("kept_bytes")).otherwise(
                text_bytes()
            ),
        }
    ).drop(_KEY, _SPANS, _CUT_TEXT)


def _find_duplicate_spans(
    texts: DataFrame, window: int, gram_sizes: Sequence[int], crowd: int
) -> DataFrame:
    """Return ``owner, start, end`` spans covering the duplicate windows in ``owner, data`` rows."""
    candidates = _candidates(texts, window, gram_sizes[0])
    distinct_segments = _deduplicate_segments(
        texts, candidates, crowd if gram_sizes[1:] else None
    )
    segment_key = F.struct("anchor", "digest").alias("owner")

    span_dfs = [
        map_groups(
            distinct_segments.filter(~F.col("crowded")).drop("crowded"),
            ["anchor"],
            partial(_find_shard_duplicates, window=window),
            "anchor long, digest long, start int, end int",
            _SHARD_BYTES,
        ).select(segment_key, "start", "end")
    ]
    skewed_segments = distinct_segments.filter("crowded")
    if not skewed_segments.isEmpty():
        # Emit duplicated segments twice so that the next pass still detects them as duplicates.
        data_copies = F.array_repeat("data", F.least("copies", F.lit(2)).cast("int"))
        skewed_texts = skewed_segments.select(
            segment_key, F.explode(data_copies).alias("data")
        )
        span_dfs.append(
            _find_duplicate_spans(skewed_texts, window, gram_sizes[1:], crowd)
        )

    spans = materialize(
        _group_spans_by_owner(union_all(span_dfs)).select("owner.*", "spans"), "found"
    )
    return (
        lookup(candidates, spans, ["anchor", "digest"], spread_by=["owner", "start"])
        .select("owner", F.col("start").alias("origin"), F.inline("spans"))
        .selectExpr("owner", "origin + start AS start", "origin + end AS end")
    )


def _candidates(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """Return ``anchor, owner, start, length, digest`` for segments whose anchor is not unique."""

    def hash_segments(piece: pa.RecordBatch) -> dict:
        data, offsets = get_string_buffers(piece["data"])
        segments = split_into_segments(data, offsets, window, gram)
        starts = offsets[segments.row] + segments.start
        content = data.tobytes()
        bounds = zip(starts.tolist(), (starts + segments.length).tolist())
        digests = [
            xxhash.xxh3_64_intdigest(content[start:end]) for start, end in bounds
        ]
        return {
            **segments._asdict(),
            "owner": piece["owner"].take(segments.row),
            "digest": np.array(digests, np.uint64).view(np.int64),
        }

    owner_type = texts.schema["owner"].dataType.simpleString()
    schema = f"anchor long, owner {owner_type}, start int, length int, digest long, recurs boolean"
    segments = materialize(map_batches(texts, hash_segments, schema), "segments")
    occurrences = F.sum(F.when(F.col("recurs"), 2).otherwise(1)).alias("sightings")
    shared_anchors = (
        segments.groupBy("anchor")
        .agg(occurrences)
        .filter("sightings > 1")
        .select("anchor")
    )
    candidates = lookup(
        segments,
        shared_anchors,
        "anchor",
        spread_by=["owner", "start"],
        how="left_semi",
    )
    return materialize(candidates.drop("recurs"), "candidates")


def _deduplicate_segments(
    texts: DataFrame, candidates: DataFrame, crowd: int | None
) -> DataFrame:
    """Return ``anchor, digest, copies, crowded, data`` for each distinct candidate segment."""
    first_occurrence = F.min(F.struct("owner", "start", "length")).alias("example")
    distinct = candidates.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"), first_occurrence
    )
    distinct = distinct.select("anchor", "digest", "copies", "example.*")
    if crowd is None:
        distinct = distinct.withColumn("count", F.lit(None))
    else:
        distinct = materialize(distinct, "distinct")
        hot_anchors = distinct.groupBy("anchor").count().filter(F.col("count") > crowd)
        hot_anchors = materialize(hot_anchors, "crowds")
        distinct = lookup(
            distinct, hot_anchors, "anchor", spread_by=["digest"], how="left"
        )

    is_skewed = F.isnotnull("count").alias("crowded")
    segment_list = F.collect_list(
        F.struct("anchor", "digest", "copies", is_skewed, "start", "length")
    )
    segments_by_owner = distinct.groupBy("owner").agg(segment_list.alias("wanted"))
    sources = (
        texts.dropDuplicates(["owner"])
        .join(segments_by_owner, "owner")
        .select("data", "wanted")
    )
    schema = "anchor long, digest long, copies long, crowded boolean, data binary"
    return materialize(map_batches(sources, _extract_segments, schema), "variants")


def _extract_segments(piece: pa.RecordBatch) -> dict:
    data, offsets = get_string_buffers(piece["data"])
    segments = pa.RecordBatch.from_struct_array(piece["wanted"].flatten())
    starts = (
        np.repeat(offsets[:-1], list_lengths(piece["wanted"]))
        + segments["start"].to_numpy()
    )
    lengths = segments["length"].to_numpy()
    content = data.tobytes()
    bounds = zip(starts.tolist(), (starts + lengths).tolist())
    segment_bytes = b"".join([content[start:end] for start, end in bounds])
    columns = dict(zip(segments.schema.names, segments.columns))
    return {**columns, "data": binary_array(segment_bytes, lengths_to_offsets(lengths))}


def _find_shard_duplicates(shard: pa.RecordBatch, window: int) -> dict:
    """Return the byte spans of consecutive duplicate windows in each segment of a shard."""
    data, offsets = get_string_buffers(shard["data"])
    lengths = np.diff(offsets)
    segment_starts = lengths_to_offsets(lengths + 1)[:-1]
    text = np.insert(data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR)
    text[-1] = 0

    suffixes = build_suffix_array(text)
    equals_previous = build_plcp_array(text, suffixes) >= window
    is_duplicate = equals_previous | np.repeat(
        shard["copies"].to_numpy() > 1, lengths + 1
    )
    is_duplicate[suffixes[:-1][equals_previous[suffixes[1:]]]] = True
    # Discard windows that cross a separator. They are invalid and cannot match a valid window.
    is_duplicate[
        concat_ranges(
            segment_starts + lengths - window + 1, np.full(len(segment_starts), window)
        )
    ] = False

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    rows = np.searchsorted(segment_starts, run_starts, "right") - 1
    return {
        "anchor": shard["anchor"].take(rows),
        "digest": shard["digest"].take(rows),
        "start": run_starts - segment_starts[rows],
        "end": run_ends - segment_starts[rows] + window - 1,
    }


def _group_spans_by_owner(spans: DataFrame) -> DataFrame:
    """Collect each text's distinct spans into one list, whose size is bounded by the text length."""
    return spans.groupBy("owner").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )


def _remove_spans(rows: pa.StructArray) -> pa.StructArray:
    removed_spans, kept_parts = [], []
    for data, spans in zip(*[column.to_pylist() for column in rows.flatten()]):
        merged: list[dict] = []
        for span in sorted(spans or [], key=lambda span: span["start"]):
            if merged and span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(span)
        gaps = zip(
            [0, *[run["end"] for run in merged]],
            [*[run["start"] for run in merged], None],
        )
        removed_spans.append(merged)
        kept_parts.append([data[start:end] for start, end in gaps if merged])
    texts = [
        "".join(part.decode(errors="ignore") for part in parts) for parts in kept_parts
    ]
    return struct_array(
        removed_spans=pa.array(removed_spans, rows.type[1].type),
        kept_bytes=pa.array(map(b"".join, kept_parts), pa.binary()),
        **{_CUT_TEXT: pa.array(texts)},
    )
