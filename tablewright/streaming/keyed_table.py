"""A Parquet sink that maintains the latest row for each key."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.operators.shaping import union_all
from tablewright.runtime import filesystem

_COMMITTED, _LATEST = "_COMMITTED", "_LATEST"


class KeyedTable:
    """Merge-on-read upserts for plain Parquet, which does not support in-place updates.

    A batch writes only its changed rows, to ``changes-<batch>``, so its cost is independent of
    table size. Every ``snapshot_every`` batches, starting with the first, the table is compacted to
    ``snapshot-<batch>`` instead, which bounds read amplification. A marker file commits each
    folder, so readers never see a partial batch, and a replayed batch overwrites its folder.
    Folders older than the last snapshot are no longer read, so a retention policy can remove them.

    ``schema`` is required only to read the table before the first batch is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str | None = None,
        snapshot_every: int = 16,
    ) -> None:
        self._spark = spark
        self._path = path
        self._keys = keys
        self._schema = schema
        self._snapshot_every = snapshot_every

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Insert or update rows by key. ``updates_df`` must have at most one row per key."""
        if batch_id % self._snapshot_every == 0:
            folder = self._folder("snapshot", batch_id)
            output_df = self._merge([updates_df, *self._parts(before=batch_id)])
        else:
            folder = self._folder("changes", batch_id)
            output_df = updates_df
        output_df.write.mode("overwrite").parquet(folder)
        filesystem.write_text(self._spark, filesystem.join(folder, _COMMITTED), "")
        filesystem.write_text(
            self._spark, filesystem.join(self._path, _LATEST), str(batch_id)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row per key, optionally limited to batch IDs below ``before``."""
        parts = self._parts(self._next_batch() if before is None else before)
        return self._merge(parts) if parts else self._load([])

    def _next_batch(self) -> int:
        """Return the next batch ID, listing commits only if ``_LATEST`` is missing or mid-write."""
        pointer_path = filesystem.join(self._path, _LATEST)
        if filesystem.exists(self._spark, pointer_path):
            if latest_batch_id := filesystem.read_text(self._spark, pointer_path):
                return int(latest_batch_id) + 1
        markers = filesystem.glob(
            self._spark, filesystem.join(self._path, "*", _COMMITTED)
        )
        batch_ids = [
            int(re.search(rf"-(\d+)/{_COMMITTED}$", marker)[1]) for marker in markers
        ]
        return max(batch_ids, default=-1) + 1

    def _parts(self, before: int) -> list[DataFrame]:
        """Load earlier batches, newest first, back to and including their most recent snapshot."""
        parts = []
        for batch_id in reversed(range(before)):
            snapshot_path = self._folder("snapshot", batch_id)
            if filesystem.exists(self._spark, snapshot_path):
                return [*parts, self._load([snapshot_path])]
            parts.append(self._load([self._folder("changes", batch_id)]))
        return parts

    def _merge(self, parts: Sequence[DataFrame]) -> DataFrame:
        """Union and deduplicate by key, preferring parts listed first. Null keys compare equal."""
        if len(parts) == 1:
            return parts[0]
        combined_df = union_all(
            part.withColumn("_age", F.lit(age)) for age, part in enumerate(parts)
        )
        row_number = F.row_number().over(
            Window.partitionBy(*self._keys).orderBy("_age")
        )
        return (
            combined_df.withColumn("_place", row_number)
            .filter(F.col("_place") == 1)
            .drop("_age", "_place")
        )

    def _folder(self, prefix: str, batch_id: int) -> str:
        return filesystem.join(self._path, f"{prefix}-{batch_id}")

    def _load(self, folders: list[str]) -> DataFrame:
        return self._spark.read.load(folders, "parquet", self._schema)
