"""Restore referential integrity and merge duplicate rows created by reloads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.constraints import TableSpec
from tablewright.operators.joins import lookup
from tablewright.runtime.scratch import materialize

QUARANTINED = "quarantined"
MERGED = "merged"
REPOINTED = "repointed"
KEPT = "kept"


def plan_repairs(
    tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]
) -> dict[str, DataFrame]:
    """Return every row with its repair ``action``, ``survivor_key`` and remapped foreign keys.

    ``specs`` must list parents before children. A row whose parent is missing or quarantined is
    quarantined unchanged, and ``broken_reference`` names the first such foreign key. All other rows
    have their foreign keys remapped to the surviving parent records. Parent tables are then
    deduplicated on all columns but the primary key, and the row with the highest key survives.
    """
    parent_names = {parent for spec in specs for parent in spec.foreign_keys.values()}
    plans: dict[str, DataFrame] = {}
    for spec in specs:
        df = _repointed(tables[spec.name], spec, plans)
        primary_key = F.col(spec.key)
        is_valid = F.isnull("broken_reference")
        survivor_key = primary_key
        if spec.name in parent_names:
            df = materialize(df, "repointed")
            dedup_columns = list(spec.columns)[1:]
            max_keys_df = (
                df.filter(is_valid)
                .groupBy(*dedup_columns)
                .agg(F.max(primary_key).alias("highest"))
            )
            df = lookup(
                df, max_keys_df, dedup_columns, spread_by=[spec.key], how="left"
            )
            survivor_key = F.coalesce("highest", primary_key)
        action = (
            F.when(~is_valid, QUARANTINED)
            .when(survivor_key != primary_key, MERGED)
            .when(F.col("moved"), REPOINTED)
            .otherwise(KEPT)
        )
        repair_columns = action.alias("action"), F.when(is_valid, survivor_key).alias(
            "survivor_key"
        )
        df = df.select(*spec.columns, "broken_reference", *repair_columns)
        plans[spec.name] = materialize(df, "repairs")
    return plans


def _repointed(
    source_df: DataFrame, spec: TableSpec, plans: Mapping[str, DataFrame]
) -> DataFrame:
    df, new_keys = source_df, {}
    for column, parent in spec.foreign_keys.items():
        key_map_df = plans[parent].select(plans[parent].columns[0], "survivor_key")
        key_map_df = key_map_df.toDF(column, f"_new_{column}")
        df = lookup(
            df,
            key_map_df,
            column,
            spread_by=[spec.key],
            how="left",
            sample_from=source_df,
        )
        new_keys[column] = F.col(f"_new_{column}")

    violations = [
        F.when(new_key.isNull(), column) for column, new_key in new_keys.items()
    ]
    broken_reference = F.coalesce(*violations, F.lit(None).cast("string"))
    is_remapped = reduce(
        or_,
        [F.col(name) != new_key for name, new_key in new_keys.items()],
        F.lit(False),
    )
    foreign_keys = {
        name: F.nvl2(broken_reference, F.col(name), new_key)
        for name, new_key in new_keys.items()
    }
    return df.withColumns(
        {"broken_reference": broken_reference, "moved": is_remapped, **foreign_keys}
    )
