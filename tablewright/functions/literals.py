"""Literal expressions for small lookup tables."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal, converting dicts to structs.

    ``lit`` would build one expression per element; this builds just one, which is constant-folded.
    """
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
