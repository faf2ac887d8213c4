"""Small synthetic test corpora, including deliberate edge cases."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "Two words",
    "We're sure it's 12,345.6 -- they'll've said ''s' 'd 'r",
    "ΟΔΟΣ İstanbul STRASSE ß café cafe\u0301 \u212b \u1100\u1161\u11a8 漢字 😀\u200d😀",
    "<|endoftext|>a!<|startoftext|><|endoftext|>\u0338 <|ENDOFTEXT|> </w>",
    "nul\x00 unit\x1f next\x85 wide\u3000 hard\xa0 line\u2028 feed\x0c tab\x0b end  ",
    "z" * 3000,
    "same again",
    "same again",
]


def generate_text(num_words: int, seed: object = 0) -> str:
    """Generate deterministic sentences of synthetic words, distinct for each seed."""
    rng = random.Random(repr(seed))
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu ya ze ön".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        + rng.choice([""] * 9 + [",", "."])
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a very long text, null IDs and duplicate IDs and rows."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(40_000)]))
    duplicate = (77, generate_text(60, "twice"))
    return [
        *rows,
        (None, generate_text(50, 1)),
        (None, generate_text(50, 2)),
        (3, generate_text(50, 3)),
        duplicate,
        duplicate,
    ]


def create_df(spark: SparkSession, ddl: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and rows, coalesced to at most three partitions."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def create_documents_df(
    spark: SparkSession, rows: Sequence[tuple], *extra_columns: str
) -> DataFrame:
    """Create a ``doc_id``/``text`` DataFrame, with optional extra columns to test name collisions."""
    docs = create_df(spark, "doc_id long, text string", rows)
    return docs.select("*", *[F.lit("extra").alias(name) for name in extra_columns])


def select_columns(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a list of tuples."""
    return list(map(tuple, df.select(*columns).collect()))
