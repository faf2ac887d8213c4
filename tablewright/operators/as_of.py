"""As-of join of rows to the latest preceding marker in their group, e.g. lines to a file header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.joins import lookup
from tablewright.runtime.scratch import checkpoint, materialize

# Broadcast only within both limits, since each row is compared with every marker in its group.
_BROADCAST_BYTES = 32 << 20
_BROADCAST_MARKERS_PER_GROUP = 1024
_POSITIONS_PER_BLOCK = 4096


def join_as_of(
    rows: DataFrame, markers: DataFrame, group: str, position: str
) -> DataFrame:
    """Left join each row to the non-key columns of the latest preceding marker in its ``group``.

    Both inputs need ``group`` and an integer ``position`` that is unique within a group. Each
    marker applies to the span of positions up to the next marker. Spans carry only a hash of the
    marker's payload, and payloads are deduplicated, so both are usually small enough to broadcast,
    which avoids shuffling ``rows``. Otherwise, groups are split into blocks of positions and
    joined per block, so no single task processes an entire group.
    """
    payload = F.struct(
        *[name for name in markers.columns if name not in (group, position)]
    )
    markers = checkpoint(
        markers.select(
            F.col(group).alias("_group"),
            F.col(position).alias("_start"),
            F.md5(F.to_json(payload)).alias("_digest"),
            payload.alias("_payload"),
        )
    )
    payloads = markers.select("_digest", "_payload").dropDuplicates(["_digest"])
    can_broadcast_spans, can_broadcast_payloads = _check_broadcast_limits(markers)
    markers = markers.drop("_payload")
    if can_broadcast_spans:
        block = F.lit(0)
        spans = F.broadcast(_markers_to_spans(markers.withColumn("_block", block)))
    else:
        block = _block_id(position)
        row_blocks = rows.select(F.col(group).alias("_group"), block.alias("_block"))
        spans = _markers_to_spans(_markers_by_block(markers, row_blocks))

    join_condition = (
        (F.col(group) == F.col("_group"))
        & (block == F.col("_block"))
        & (F.col(position) > F.col("_start"))
        & (F.isnull("_end") | (F.col(position) <= F.col("_end")))
    )
    rows_with_digest = rows.join(spans, join_condition, "left").select(
        *rows.columns, "_digest"
    )
    if can_broadcast_payloads:
        joined = rows_with_digest.join(F.broadcast(payloads), "_digest", "left")
    else:
        joined = lookup(
            rows_with_digest, payloads, "_digest", spread_by=[position], how="left"
        )
    return joined.select(*rows.columns, "_payload.*")


def _check_broadcast_limits(markers: DataFrame) -> tuple[bool, bool]:
    """Return whether the spans and the distinct payloads are each small enough to broadcast."""
    span_bytes = F.octet_length(F.to_json(F.struct("_group", "_start", "_digest")))
    payload_bytes = F.octet_length(F.to_json("_payload"))
    groups = markers.groupBy("_group").agg(
        F.count("*").alias("n"), F.sum(span_bytes).alias("span")
    )
    payloads = markers.groupBy("_digest").agg(F.max(payload_bytes).alias("payload"))
    sizes = groups.unionByName(payloads, allowMissingColumns=True)
    max_markers, span_total, payload_total = (
        sizes.agg(F.max("n"), F.sum("span"), F.sum("payload")).fillna(0).first()
    )
    can_broadcast_spans = (
        max_markers <= _BROADCAST_MARKERS_PER_GROUP and span_total <= _BROADCAST_BYTES
    )
    return can_broadcast_spans, payload_total <= _BROADCAST_BYTES


def _block_id(position: str) -> Column:
    return F.expr(f"{position} div {_POSITIONS_PER_BLOCK}")


def _markers_by_block(markers: DataFrame, row_blocks: DataFrame) -> DataFrame:
    """Return each block's markers plus the latest marker carried forward from earlier blocks."""
    block_markers = markers.withColumn("_block", _block_id("_start"))
    preceding_blocks = (
        Window.partitionBy("_group")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_starts = (
        block_markers.drop("_payload")
        .unionByName(row_blocks, allowMissingColumns=True)
        .groupBy("_group", "_block")
        .agg(F.max("_start").alias("_start"))
        .withColumn("_start", F.max("_start").over(preceding_blocks))
        .dropna(subset="_start")
    )
    carried_forward = lookup(
        materialize(prev_starts, "blocks"),
        markers,
        ["_group", "_start"],
        spread_by=["_block"],
    )
    return block_markers.unionByName(carried_forward)


def _markers_to_spans(markers: DataFrame) -> DataFrame:
    window = Window.partitionBy("_group", "_block").orderBy("_start")
    return markers.withColumn("_end", F.lead("_start").over(window))
