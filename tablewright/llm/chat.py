"""Format conversations for training and compute their loss masks.

A turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.
Roles and texts are escaped to prevent special token injection: each sequence of ``<``, zero or more
backslashes and ``|`` gets an extra backslash. In roles, ``%`` and newlines are also percent-encoded.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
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
from tablewright.llm.batches import map_batches, sanitize_utf8
from tablewright.operators.joins import lookup
from tablewright.operators.numbering import running_total
from tablewright.operators.shaping import repeat_rows
from tablewright.runtime.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_TURN_COLUMNS = ["turn", "role", "text"]
_FORMATTED_SCHEMA = "part long, page long, formatted string, loss_spans array<struct<start int, end int>>"
_TURNS_PER_BATCH = 1 << 12


def format_conversations(
    turns: DataFrame, loss_roles: Sequence[str] = ("assistant",), part_turns: int = 4096
) -> DataFrame:
    """Convert ``conv_id, turn, role, text`` to ``conv_id, part, page, formatted, loss_spans``.

    ``loss_spans`` holds the zero-based ``start`` and ``end`` code point offsets of the text of each
    turn whose role is in ``loss_roles``.

    Each row holds at most ``part_turns`` turns, so a very long conversation is spread over many
    tasks. A conversation is page 0 of part 0 unless its turn numbers reach that limit, in which case
    it continues in further parts. A part has multiple pages only if null or duplicate turn numbers
    push it over the limit. Concatenating rows in part and page order gives the full conversation.

    A null role or text is treated as empty. Turns with a null number sort last, in a null part.
    Ties on turn number are broken by role and text, and duplicate rows are kept. Rows with a null
    ``conv_id`` form one conversation. Texts are never truncated. Other columns are dropped
    regardless of name, and empty input gives empty output.
    """
    if part_turns < 1:
        raise ValueError("a part has to hold at least one turn")
    key = F.struct("conv_id", _floor_div(F.col("turn"), part_turns).alias("part"))
    keyed_turns = turns.select(
        key, "turn", sanitize_utf8("role"), sanitize_utf8("text")
    ).toDF("key", *_TURN_COLUMNS)
    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_COLUMNS))).alias("turns")
    parts = (
        _with_pages(keyed_turns, part_turns)
        .groupBy("key.conv_id", "key.part", "page")
        .agg(sorted_turns)
    )

    def escape_turn(turn: Column) -> Column:
        role = F.replace(turn["role"], F.lit("%"), F.lit("%25"))
        role = F.replace(role, F.lit("\n"), F.lit("%0A"))
        return F.struct(
            escape(role).alias("role"),
            escape(turn["text"]).alias("text"),
            turn["role"].isin(list(loss_roles)).alias("has_loss"),
        )

    schema = f"conv_id {parts.schema[0].dataType.simpleString()}, {_FORMATTED_SCHEMA}"
    parts = parts.withColumn("turns", F.transform("turns", escape_turn))
    return map_batches(parts, _render_turns, schema, _TURNS_PER_BATCH)


def escape(text: Column) -> Column:
    """Escape the text so that it contains no ``<|``. Reversible with ``unescape``."""
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Restore text escaped by ``escape``."""
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring(
            F.substring_index(turn, "\n", 1), len(TURN_START) + 1, F.length(turn)
        )
        role = F.replace(
            F.replace(header, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")
        )
        text = F.substr(turn, F.instr(turn, "\n") + 1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    turns = F.array_remove(F.split(formatted, re.escape(TURN_END)), "")
    return F.transform(turns, parse_turn)


def extract_loss_texts(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Extract the unescaped text of each span in a loss mask."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            F.substring(formatted, span.start + 1, span.end - span.start)
        ),
    )


def _with_pages(turns: DataFrame, page_size: int) -> DataFrame:
    """Add a ``page`` column based on each turn's position within its ``key``.

    Only turns in oversized parts are numbered. Duplicates are aggregated first and the distinct
    turns are range-partitioned and sorted, so no task has to process an entire part.
    """
    first_page = F.lit(0).cast("long").alias("page")
    oversized_parts = turns.groupBy("key").count().filter(F.col("count") > page_size)
    oversized_parts = materialize(oversized_parts, "overfull")
    if oversized_parts.isEmpty():
        return turns.select("*", first_page)

    part_offsets = running_total(oversized_parts, ["key"], "count", "origin").drop(
        "count"
    )
    join_offsets = partial(
        lookup,
        turns,
        materialize(part_offsets, "origins"),
        "key",
        spread_by=_TURN_COLUMNS,
    )
    turn_counts = materialize(
        join_offsets().groupBy("key", "origin", *_TURN_COLUMNS).count(), "turns"
    )
    turn_offsets = running_total(
        turn_counts, ["key", *_TURN_COLUMNS], "count", "before"
    )
    page = _floor_div(F.col("before") - F.col("origin") + F.col("copy") - 1, page_size)
    paged = repeat_rows(turn_offsets, "count", "before", "copy").select(
        *turns.columns, page.alias("page")
    )
    return join_offsets(how="left_anti").select("*", first_page).unionByName(paged)


def _floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    dividend = dividend.cast("long")
    return F.call_function("div", dividend, F.lit(divisor)) - (
        dividend % divisor < 0
    ).cast("int")


def _render_turns(parts: pa.RecordBatch) -> dict:
    """Render turns by scattering their five segments into one buffer, one column at a time."""
    roles, texts, has_loss = parts["turns"].flatten().flatten()
    start, newline, end = (
        pa.repeat(delimiter, len(texts)) for delimiter in (TURN_START, "\n", TURN_END)
    )
    segments = [start, roles, newline, texts, end]

    def get_segment_offsets(length_func: Callable[[pa.Array], pa.Array]) -> np.ndarray:
        return lengths_to_offsets(
            np.column_stack([length_func(column) for column in segments]).ravel()
        )

    byte_starts = get_segment_offsets(pc.binary_length)
    char_starts = get_segment_offsets(pc.utf8_length)
    buffer = pa.allocate_buffer(byte_starts[-1])
    target = np.frombuffer(buffer, np.uint8)
    for index, column in enumerate(segments):
        data, offsets = get_string_buffers(column)
        target[
            concat_ranges(byte_starts[index : -1 : len(segments)], np.diff(offsets))
        ] = data

    n_turns = list_lengths(parts["turns"])
    part_offsets = lengths_to_offsets(n_turns)
    *_, text_starts, text_ends = char_starts[:-1].reshape(-1, len(segments)).T
    part_char_starts = np.repeat(
        char_starts[part_offsets[:-1] * len(segments)], n_turns
    )
    loss_mask = has_loss.to_numpy(zero_copy_only=False)
    spans = struct_array(
        start=(text_starts - part_char_starts)[loss_mask],
        end=(text_ends - part_char_starts)[loss_mask],
    )
    return {
        "conv_id": parts["conv_id"],
        "part": parts["part"],
        "page": parts["page"],
        "formatted": binary_array(buffer, byte_starts[part_offsets * len(segments)]),
        "loss_spans": list_array(spans, lengths_to_offsets(loss_mask)[part_offsets]),
    }
