"""Change detection between two versions of customer data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.functions.numbers import amounts_differ
from churnmart.operators.columns import prevent_inlining
from churnmart.schema import AMOUNTS, FEATURES

_COMPARED_COLUMNS = tuple(sorted(("churn", *FEATURES)))


def compare_versions(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], removals: bool = True
) -> DataFrame:
    """Return one row per key whose label or features differ. Keys must be unique in each input.

    The result has the keys, both rows as structs ``old`` and ``new``, ``change_type`` (``added``,
    ``removed`` or ``changed``) and, for changed rows, ``changed_columns`` in alphabetical order.
    Comparisons are null-safe, with a half-cent tolerance for amounts. Pass ``removals=False`` if
    ``new_df`` is incremental, so that keys missing from it are not reported as removed.
    """
    joined_df = _pack_as_struct(old_df, keys, "old").join(
        _pack_as_struct(new_df, keys, "new"),
        list(keys),
        "full" if removals else "right",
    )
    in_both = F.col("old").isNotNull() & F.col("new").isNotNull()
    changed_columns = F.concat_ws(
        ",", *(F.when(_column_differs(name), name) for name in _COMPARED_COLUMNS)
    )
    change_type = (
        F.when(in_both, "changed").when(F.isnull("old"), "added").otherwise("removed")
    )
    return (
        joined_df.withColumn("change_type", change_type)
        .withColumn(
            "changed_columns", prevent_inlining(F.when(in_both, changed_columns))
        )
        .filter(~F.col("changed_columns").eqNullSafe(""))
    )


def count_changes(changes_df: DataFrame) -> DataFrame:
    """Count customers added, removed and changed per column in :func:`compare_versions` output."""
    column = F.explode_outer(F.split("changed_columns", ",")).alias("column_name")
    return (
        changes_df.select("change_type", column)
        .groupBy("change_type", "column_name")
        .agg(F.count("*").alias("customers"))
    )


def _pack_as_struct(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    return df.select(*keys, F.struct(*df.drop(*keys).columns).alias(name))


def _column_differs(name: str) -> Column:
    old = F.col(f"old.{name}")
    new = F.col(f"new.{name}")
    return amounts_differ(old, new) if name in AMOUNTS else ~old.eqNullSafe(new)
