"""Helpers for renaming, casting and reshaping columns."""

from __future__ import annotations

import json
import operator
import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.errors import RejectedInputError
from churnmart.schema import Table


class MissingColumnsError(RejectedInputError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise :class:`MissingColumnsError` unless ``df`` has all of ``columns``."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in existing_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"required columns are absent: {', '.join(missing_columns)}"
        )


def rename_if_present(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by case-sensitive match. Spark's built-in renaming would ignore case."""
    return df.toDF(*(column_mapping.get(name, name) for name in df.columns))


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select a table's columns by name, in schema order, and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in table.types.items()
        )
    )


def override_where(
    df: DataFrame, column: str, condition: Column, value: object
) -> DataFrame:
    """Overwrite ``column`` with ``value`` in the rows that match ``condition``."""
    return df.withColumn(column, F.when(condition, value).otherwise(F.col(column)))


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build a constant array from a single JSON literal instead of one literal per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def prevent_inlining(expr: Column) -> Column:
    """Wrap ``expr`` so that it is evaluated once, at this point in the query plan.

    Catalyst inlines a column's expression into every downstream predicate that references it. This
    recomputes expensive expressions, and makes planning time exponential for expressions over many
    aliased columns. A generator over a single-element array is never inlined.
    """
    return F.explode(F.array(expr))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def sum_columns(terms: Iterable[Column]) -> Column:
    """Sum ``terms`` row-wise, using a balanced expression tree to limit nesting depth."""
    terms = list(terms)
    if len(terms) <= 1:
        return terms[0] if terms else F.lit(0)
    middle = len(terms) // 2
    return sum_columns(terms[:middle]) + sum_columns(terms[middle:])


def has_null(columns: Iterable[str]) -> Column:
    """Return true if at least one of ``columns`` is null."""
    return F.expr(" OR ".join(f"`{name}` IS NULL" for name in columns))


def filter_any_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep the rows in which at least one of ``columns`` is null."""
    return df.filter(has_null(columns))


def melt(
    df: DataFrame,
    id_columns: Sequence[str],
    values: Mapping[str, Column],
    variable_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot expressions into one row per input row and entry in ``values``."""
    value_exprs = [column.alias(key) for key, column in values.items()]
    return df.unpivot(list(id_columns), value_exprs, variable_col, value_col)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name to avoid collisions with input columns."""
    return f"{prefix}_{uuid.uuid4().int % 10**12}"
