"""Relational constraint checks for tables whose storage layer does not enforce them.

The ``check_*`` operators return violations for inspection. Jobs call :func:`enforce` to validate
data before publishing: it only counts violations, and covers any number of tables in one shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.errors import RejectedInputError
from churnmart.operators.columns import has_null, melt, union_all
from churnmart.operators.joins import lookup_join
from churnmart.operators.sizing import SizedFrame
from churnmart.schema import Table
from churnmart.session import local_frame

_UNLIMITED = 2**62


class ConstraintError(RejectedInputError):
    """Raised on constraint violations. ``violations`` maps each violated constraint to a count."""

    def __init__(self, violations: Mapping[str, int]):
        self.violations = dict(violations)
        summary = "; ".join(
            f"{name}: {count}" for name, count in sorted(violations.items())
        )
        super().__init__(f"broken constraints: {summary}")


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column: ``column_name, row_count, null_count, passed``."""
    counts_df = df.agg(
        F.count("*").alias("row_count"), *(F.count(c).alias(c) for c in columns)
    )
    null_counts = {name: F.col("row_count") - F.col(name) for name in columns}
    return melt(
        counts_df, ["row_count"], null_counts, "column_name", "null_count"
    ).select(
        "column_name",
        "row_count",
        "null_count",
        (F.col("null_count") == 0).alias("passed"),
    )


def check_unique(
    df: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and any extra aggregates.

    As in SQL, a key that contains a null never violates uniqueness.
    """
    return (
        df.filter(~has_null(columns))
        .groupBy(*columns)
        .agg(F.count("*").alias("row_count"), *extra_aggs)
        .filter("row_count > 1")
    )


def check_primary_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return null or duplicate primary keys, with ``reason`` and ``row_count``."""
    reason = F.when(has_null(columns), "null_key").when(
        F.col("row_count") > 1, "repeated"
    )
    return (
        df.groupBy(*columns)
        .agg(F.count("*").alias("row_count"))
        .select(*columns, reason.alias("reason"), "row_count")
        .filter("reason IS NOT NULL")
    )


def check_foreign_key(
    child: DataFrame, parent: SizedFrame | DataFrame, on: Sequence[str], spread_by: str
) -> DataFrame:
    """Return orphaned child rows, whose non-null foreign key has no match in the parent.

    ``spread_by`` names a child column, such as a row ID, used to salt skewed keys across tasks.
    """
    return lookup_join(child.filter(~has_null(on)), parent, on, spread_by, "left_anti")


def check_domain(df: DataFrame, column: str, allowed_values: Iterable) -> DataFrame:
    """Return the rows whose ``column`` is not in ``allowed_values``. Nulls pass the check."""
    return df.filter(~F.col(column).isin(*allowed_values))


def count_violations(
    tables: Sequence[Table], dfs_by_table: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per declared constraint: ``table_name, rule, violations``.

    Every constraint is modelled as a limit on the occurrences (``claims``) of a value. The limit is
    1 for a unique key. It is 0 for a foreign key, unless a matching parent row removes the limit.
    It is also 0 for a null in a required column or a value outside its domain. A single aggregation
    by constraint and value therefore finds all violations, and map-side aggregation reduces hot
    keys before the shuffle.
    """
    rules = [rule for table in tables for rule in _constraint_rules(table)]
    rule_rows = [(rule_id, rule.table, rule.name) for rule_id, rule in enumerate(rules)]
    violations_df = _count_rule_violations(rules, dfs_by_table)
    rules_df = local_frame(
        violations_df.sparkSession,
        rule_rows,
        "number int, table_name string, rule string",
    )
    return rules_df.join(violations_df, "number", "left").drop("number").fillna(0)


def enforce(tables: Sequence[Table], dfs_by_table: Mapping[str, DataFrame]) -> None:
    """Raise :class:`ConstraintError` if any DataFrame violates its table's constraints."""
    rules = [rule for table in tables for rule in _constraint_rules(table)]
    violations = _count_rule_violations(rules, dfs_by_table).collect()
    if violations:
        raise ConstraintError(
            {
                f"{rules[rule_id].table} {rules[rule_id].name}": count
                for rule_id, count in violations
            }
        )


@dataclass(frozen=True)
class _ConstraintRule:
    """A limit of ``allowed`` rows per value among those matching the SQL predicate ``claimant``."""

    table: str
    kind: str
    columns: Sequence[str]
    claimant: str
    allowed: int = 0
    parent: str | None = None

    @property
    def name(self) -> str:
        return f"{self.kind} ({', '.join(self.columns)})"

    def mark(self, rule_id: int, claims: int, allowed: int) -> str:
        key_exprs = ", ".join(f"CAST({name} AS STRING)" for name in self.columns)
        return f"IF({self.claimant}, struct({rule_id}, array({key_exprs}), {claims}, {allowed}L), NULL)"


def _constraint_rules(table: Table) -> Iterator[_ConstraintRule]:
    for name in (*table.primary_key, *table.not_null):
        yield _ConstraintRule(table.name, "not null", [name], f"{name} IS NULL")
    for name, values in table.domains.items():
        yield _ConstraintRule(
            table.name,
            "domain",
            [name],
            f"{name} NOT IN ({', '.join(map(repr, values))})",
        )
    for kind, columns in (("primary key", table.primary_key), ("unique", table.unique)):
        if columns:
            not_null_predicate = " AND ".join(f"{name} IS NOT NULL" for name in columns)
            yield _ConstraintRule(
                table.name, kind, columns, not_null_predicate, allowed=1
            )
    for name, parent in table.foreign_keys.items():
        yield _ConstraintRule(
            table.name, "foreign key", [name], f"{name} IS NOT NULL", parent=parent
        )


def _count_rule_violations(
    rules: Sequence[_ConstraintRule], dfs_by_table: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the index (``number``) and ``violations`` count of each violated rule."""
    exprs_by_table = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        exprs_by_table[rule.table].append(
            rule.mark(rule_id, claims=1, allowed=rule.allowed)
        )
        if rule.parent:
            exprs_by_table[rule.parent].append(
                rule.mark(rule_id, claims=0, allowed=_UNLIMITED)
            )
    occurrences_df = union_all(
        dfs_by_table[name].selectExpr(
            f"inline(array({', '.join(exprs)})) (number, value, claims, allowed)"
        )
        for name, exprs in exprs_by_table.items()
    )
    return (
        occurrences_df.filter("number IS NOT NULL")
        .groupBy("number", "value")
        .agg((F.sum("claims") - F.max("allowed")).alias("excess"))
        .filter("excess > 0")
        .groupBy("number")
        .agg(F.sum("excess").alias("violations"))
    )
