"""Parse the VCF INFO field, a semicolon-separated list of ``key=value`` tokens.

An *entry* is a token that contains ``=`` and whose value is not ``.``; it is split at the first
``=``. A key with multiple entries on one line resolves to the value of the last. Keys are stored
as data rather than columns, so there can be any number of them and they may differ only by case.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.pairs import deduplicate_pairs
from tablewright.functions.text import substring_after, substring_before
from tablewright.operators.shaping import compute_once

GENE_KEY = "Gene.refGene"
POPULATION_FREQUENCY_KEY = "gnomAD_genome_ALL"
CLINICAL_SIGNIFICANCE_KEY = "CLNSIG"


def extract_info(variants: DataFrame) -> DataFrame:
    """Select each variant's line ID and raw INFO string."""
    return variants.select("line_id", "INFO")


def explode_info(variants: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode INFO into one ``info_key, info_value`` row per entry, including duplicate keys."""
    token = F.col("piece")
    key = substring_before(token, "=")
    value = substring_after(token, "=")
    return (
        variants.select(
            *passthrough_cols, F.explode(F.split("INFO", ";")).alias("piece")
        )
        .filter(is_entry(token))
        .select(*passthrough_cols, key.alias("info_key"), value.alias("info_value"))
    )


def is_entry(piece: Column) -> Column:
    """Check whether an INFO token is an entry. Only tokens ending in ``=.`` need to be split."""
    is_missing = piece.endswith("=.") & (substring_after(piece, "=") == ".")
    return piece.contains("=") & ~is_missing


def deduplicated_info_pairs(key_suffix: str = "") -> Column:
    """Return a ``(key, value)`` array of each key's last value, optionally filtered by suffix."""
    tokens = F.split("INFO", ";")
    if key_suffix:
        tokens = F.filter(
            tokens, lambda piece: substring_before(piece, "=").endswith(key_suffix)
        )
    split_entries = F.transform(
        F.filter(tokens, is_entry), lambda entry: F.split(entry, "=", 2)
    )
    pairs = F.transform(
        split_entries, lambda kv: F.struct(kv[0].alias("key"), kv[1].alias("value"))
    )
    return deduplicate_pairs(pairs)


def parse_info_map() -> Column:
    """Parse INFO into a map, keeping the last value for each key."""
    return F.map_from_entries(deduplicated_info_pairs())


def with_info_values(variants: DataFrame, keys: Mapping[str, str]) -> DataFrame:
    """Add a column with the last value of each requested INFO key, or null if it has none.

    ``keys`` maps output column names to INFO keys. This is much cheaper than ``parse_info_map``:
    a single scan of INFO extracts the requested entries into a short string, which is then
    searched from the end for each key.
    """
    first_chars = "".join(_escape_regex(key[0]) for key in keys.values())
    key_pattern = "|".join(map(_escape_regex, keys.values()))
    # The first-character lookahead skips most unrelated entries without trying every key.
    entry_pattern = rf";(?=[{first_chars}])(?:{key_pattern})=(?!\.(?:;|\z))[^;]*"
    matches = F.regexp_extract_all(
        F.concat(F.lit(";"), "INFO"), F.lit(entry_pattern), 0
    )

    def get_last_value(key: str) -> Column:
        matched_entries = F.col("_wanted")
        prefix = f";{key}="
        after_last_prefix = F.substring_index(matched_entries, prefix, -1)
        return F.when(
            matched_entries.contains(prefix), substring_before(after_last_prefix, ";")
        )

    extracted_df = compute_once(variants, _wanted=F.array_join(matches, ""))
    values = {name: get_last_value(key) for name, key in keys.items()}
    return compute_once(extracted_df, **values).drop("_wanted")


def _escape_regex(key: str) -> str:
    return "".join(char if char.isalnum() else f"\\{char}" for char in key)
