"""Not-null, primary key and foreign key constraints for tables without database enforcement."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.literals import array_literal
from tablewright.operators.joins import lookup
from tablewright.operators.shaping import sum_by, union_all
from tablewright.runtime.scratch import materialize_unless_broadcastable

NOT_NULL = "not_null"
PRIMARY_KEY = "primary_key"
FOREIGN_KEY = "foreign_key"


class Constraint(NamedTuple):
    """A constraint on a single column."""

    table_name: str
    rule: str
    column_name: str


@dataclass(frozen=True)
class TableSpec:
    """A table definition. All columns are non-nullable, and the first is an integer primary key.

    ``columns`` maps names to SQL types, and ``foreign_keys`` maps columns to parent tables.
    """

    name: str
    columns: Mapping[str, str]
    foreign_keys: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        """The primary key column."""
        return next(iter(self.columns))

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def rules(self) -> list[Constraint]:
        """All constraints that the table must satisfy."""
        return [
            *[Constraint(self.name, NOT_NULL, column) for column in self.columns],
            Constraint(self.name, PRIMARY_KEY, self.key),
            *[
                Constraint(self.name, FOREIGN_KEY, column)
                for column in self.foreign_keys
            ],
        ]


class ConstraintViolation(Exception):
    """Raised when a table violates a required constraint."""


def check_constraints(
    tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]
) -> DataFrame:
    """Count violations per constraint, returning ``table_name, rule, column_name, violations``.

    ``not_null`` counts nulls, ``primary_key`` counts duplicates of non-null keys beyond the first
    occurrence, and ``foreign_key`` counts rows whose non-null value is missing from the direct
    parent. Satisfied constraints are reported with a count of 0.
    """
    return _ConstraintChecker(tables, specs).violations()


def require_constraints(
    tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]
) -> None:
    """Raise ``ConstraintViolation`` listing the violated constraints, if there are any."""
    violations = (
        check_constraints(tables, specs).filter(F.col("violations") > 0).collect()
    )
    if violations:
        raise ConstraintViolation(
            "; ".join(
                f"{table}.{column} breaks {rule} in {count} rows"
                for table, rule, column, count in sorted(violations)
            )
        )


def cascade_delete(
    tables: Mapping[str, DataFrame],
    specs: Sequence[TableSpec],
    predicates: Mapping[str, Column],
) -> dict[str, DataFrame]:
    """Return the tables with rows matching ``predicates`` and all their descendants removed.

    ``specs`` must list parents before children. Children are joined against the deleted keys
    rather than the remaining ones, so rows that were already orphaned are retained.
    """
    parent_names = {parent for spec in specs for parent in spec.foreign_keys.values()}
    deleted_keys: dict[str, DataFrame] = {}
    retained_tables = {}
    for spec in specs:
        retained_df = df = tables[spec.name]
        deleted_dfs = []
        if spec.name in predicates:
            should_delete = F.coalesce(predicates[spec.name], F.lit(False))
            retained_df = retained_df.filter(~should_delete)
            deleted_dfs.append(df.filter(should_delete))
        for column, parent in spec.foreign_keys.items():
            if parent not in deleted_keys:
                continue
            deleted_keys_df = deleted_keys[parent].toDF(column)
            retained_df = lookup(
                retained_df,
                deleted_keys_df,
                column,
                spread_by=[spec.key],
                how="left_anti",
                sample_from=df,
            )
            if spec.name in parent_names:
                deleted_dfs.append(
                    lookup(
                        df,
                        deleted_keys_df,
                        column,
                        spread_by=[spec.key],
                        how="left_semi",
                    )
                )
        if deleted_dfs and spec.name in parent_names:
            deleted_keys[spec.name] = materialize_unless_broadcastable(
                union_all(deleted_dfs).select(spec.key), "gone"
            )
        retained_tables[spec.name] = retained_df.select(*df.columns)
    return retained_tables


class _ConstraintChecker:
    """Checks each constraint type across all tables at once, so that they share shuffles.

    Constraints are identified by index (the ``number`` column) during the shuffles and mapped
    back to their names at the end.
    """

    def __init__(
        self, tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]
    ) -> None:
        self._tables = tables
        self._specs = specs
        self._rules = [constraint for spec in specs for constraint in spec.rules]

    def violations(self) -> DataFrame:
        spark = self._tables[self._specs[0].name].sparkSession
        zero_counts_df = spark.range(len(self._rules), numPartitions=1).select(
            F.col("id").cast("int").alias("number"), F.lit(0).alias("violations")
        )
        violation_dfs = [
            zero_counts_df,
            *map(self._null_cells, self._specs),
            self._repeated_keys(),
        ]
        if any(spec.foreign_keys for spec in self._specs):
            violation_dfs.append(self._orphans())
        labels = F.get(array_literal(self._rules, "array<string>"), "number")
        return sum_by(union_all(violation_dfs), ["number"], ["violations"]).select(
            *[
                labels[index].alias(name)
                for index, name in enumerate(Constraint._fields)
            ],
            "violations",
        )

    def _null_cells(self, spec: TableSpec) -> DataFrame:
        """Return one row per null cell. Filter pushdown skips Parquet row groups without nulls."""
        violated_ids = [
            F.when(
                F.isnull(column),
                self._rules.index(Constraint(spec.name, NOT_NULL, column)),
            )
            for column in spec.columns
        ]
        return (
            self._tables[spec.name]
            .filter(reduce(or_, map(F.isnull, spec.columns)))
            .select(
                F.explode(F.array(*violated_ids)).alias("number"),
                F.lit(1).alias("violations"),
            )
            .dropna()
        )

    def _repeated_keys(self) -> DataFrame:
        """Count duplicate primary keys as the row count minus the distinct key count.

        Keys are mostly consecutive, so each range of 64 is packed into a 64-bit bitmap before
        the shuffle.
        """
        keys_df = union_all(
            self._values(
                spec.name, spec.key, Constraint(spec.name, PRIMARY_KEY, spec.key)
            )
            for spec in self._specs
        )
        distinct_count = F.bit_count(F.bit_or(F.expr("shiftleft(1L, int(value & 63))")))
        return (
            keys_df.groupBy("number", F.shiftright("value", 6))
            .agg((F.count("*") - distinct_count).alias("violations"))
            .select("number", "violations")
        )

    def _orphans(self) -> DataFrame:
        """Count orphaned rows. Foreign keys are aggregated before the join to avoid skew."""
        primary_keys = {spec.name: spec.key for spec in self._specs}
        foreign_key_dfs, parent_key_dfs = [], []
        for spec in self._specs:
            for column, parent in spec.foreign_keys.items():
                constraint = Constraint(spec.name, FOREIGN_KEY, column)
                foreign_key_dfs.append(self._values(spec.name, column, constraint))
                parent_key_dfs.append(
                    self._values(parent, primary_keys[parent], constraint)
                )
        return (
            union_all(foreign_key_dfs)
            .groupBy("number", "value")
            .agg(F.count("*").alias("violations"))
            .join(union_all(parent_key_dfs), ["number", "value"], "left_anti")
            .drop("value")
        )

    def _values(
        self, table_name: str, column: str, constraint: Constraint
    ) -> DataFrame:
        """Return a column's non-null values, tagged with the index of the constraint to check."""
        constraint_id = F.lit(self._rules.index(constraint)).alias("number")
        return (
            self._tables[table_name]
            .select(constraint_id, F.col(column).alias("value"))
            .dropna()
        )
