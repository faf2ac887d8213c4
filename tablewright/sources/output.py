"""Manage a job's output directory."""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from fnmatch import fnmatchcase
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tablewright.runtime import filesystem
from tablewright.runtime.concurrency import map_concurrently
from tablewright.sources.json_records import read_json, write_json

_log = logging.getLogger(__name__)

# Holds an empty marker file per output, to distinguish job outputs from unrelated files.
_MARKER_DIR = "_results"
_STATUS = "_STATUS"
_UNFINISHED = "unfinished"
_FINISHED = "finished"
MANIFEST = "_MANIFEST"


class IncompleteOutputError(Exception):
    """A set of related outputs is incomplete because its job is still running or has failed."""


class InputReplaced(Exception):
    """Tables were overwritten after a stream read them or other tables were linked to them."""


class OutputFolder:
    """Writes each output to a named subdirectory and returns a DataFrame that reads it back.

    A write overwrites only the previous output of that name, so reruns are idempotent, even after
    an interrupted run. A write is rejected if its path equals, contains or is inside one of the
    job's ``inputs``, or if it would overwrite anything other than a previous output.
    """

    def __init__(
        self, spark: SparkSession, path: str, inputs: Iterable[str] = ()
    ) -> None:
        self._spark = spark
        self._path = filesystem.qualify(spark, path)
        self._inputs = [filesystem.qualify(spark, location) for location in inputs]

    def write_table(
        self, name: str, df: DataFrame, searched_by: str | None = None
    ) -> DataFrame:
        """Write one Parquet table.

        Bloom filters are enabled on the ``searched_by`` column, so point lookups can skip row
        groups even though the table is not sorted by it.
        """
        target = self._claim(name)
        writer = df.write.mode("overwrite")
        if searched_by:
            writer = writer.option(f"parquet.bloom.filter.enabled#{searched_by}", True)
        writer.parquet(target)
        _log.info("wrote %s", target)
        return self._spark.read.schema(df.schema).parquet(target)

    def write_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several Parquet tables concurrently."""
        return map_concurrently(
            self._spark, lambda name: self.write_table(name, tables[name]), tables
        )

    def write_json(
        self,
        name: str,
        df: DataFrame,
        keep_nulls: bool = False,
        folders_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write JSON Lines partitioned by ``folders_by``. The result omits the partition columns."""
        target = self._claim(name)
        write_json(df, target, "overwrite", keep_nulls, folders_by)
        _log.info("wrote %s", target)
        return read_json(self._spark, target, df.drop(*folders_by).schema)

    @contextmanager
    def as_one_result(self, names: Iterable[str], **manifest: Any) -> Iterator[None]:
        """Mark the directory as incomplete until the block has written the named outputs.

        Use this for tables that reference each other. An interrupted run can leave a mix of new and
        stale tables, and ``require_complete_output`` prevents readers from joining them. The
        ``manifest`` is stored with a unique ``version`` for each run.
        """
        manifest_path = self._apart_from_inputs(MANIFEST)
        for name in names:
            self._claim(name)
        status_path = filesystem.join(self._path, _STATUS)
        filesystem.write_text(self._spark, status_path, _UNFINISHED)
        content = json.dumps({"version": uuid.uuid4().hex, **manifest}, indent=2)
        filesystem.write_text(self._spark, manifest_path, content)
        yield
        filesystem.write_text(self._spark, status_path, _FINISHED)

    def _apart_from_inputs(self, name: str) -> str:
        target = filesystem.join(self._path, name)
        for location in self._inputs:
            if _paths_overlap(target, location):
                raise ValueError(f"output {target} overlaps input {location}")
        return target

    def _claim(self, name: str) -> str:
        """Validate and return an output path, creating its marker before any data is written."""
        target = self._apart_from_inputs(name)
        marker_path = filesystem.join(self._path, _MARKER_DIR, name)
        if not filesystem.is_file(self._spark, marker_path):
            if filesystem.exists(self._spark, target):
                raise FileExistsError(f"{target} is not the result of an earlier job")
            filesystem.write_text(self._spark, marker_path, "")
        return target


def require_complete_output(spark: SparkSession, output_dir: str) -> None:
    """Raise ``IncompleteOutputError`` if a job started writing the tables and has not finished."""
    status_path = filesystem.join(output_dir, _STATUS)
    if (
        filesystem.exists(spark, status_path)
        and filesystem.read_text(spark, status_path) != _FINISHED
    ):
        raise IncompleteOutputError(
            f"the last job that wrote {output_dir} has not finished; run it again"
        )


def read_manifest(spark: SparkSession, output_dir: str) -> dict[str, Any]:
    """Read the manifest of a complete output directory, or return an empty version if it has none."""
    require_complete_output(spark, output_dir)
    path = filesystem.join(output_dir, MANIFEST)
    if not filesystem.exists(spark, path):
        return {"version": ""}
    return json.loads(filesystem.read_text(spark, path))


def _paths_overlap(target: str, location: str) -> bool:
    """Return whether either path contains the other. ``location`` may include wildcards."""
    pattern = re.sub(r"\{[^}]*\}", "*", location)
    return all(
        segment == segment_pattern or fnmatchcase(segment, segment_pattern)
        for segment, segment_pattern in zip(
            target.split("/"), pattern.rstrip("/").split("/")
        )
    )
