"""Make this package importable in the Python workers of a session."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tablewright.runtime import filesystem
from tablewright.runtime.scratch import scratch_path

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_lock = threading.Lock()
_shipped_application_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package's modules to all current and future executors, once per application.

    This is a no-op if the package is an archive already distributed by ``--py-files``.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_application_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                name = module.relative_to(_PACKAGE_DIR.parent).as_posix()
                archive.writestr(name, module.read_bytes())
        path = filesystem.qualify(
            spark, scratch_path(spark, _PACKAGE_DIR.name) + ".zip"
        )
        filesystem.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_application_ids.add(sc.applicationId)
