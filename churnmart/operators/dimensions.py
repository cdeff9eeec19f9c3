"""Build dimension tables, look up surrogate keys and denormalize the star schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.errors import RejectedInputError
from churnmart.operators.columns import filter_any_null, has_null, melt, union_all
from churnmart.operators.joins import lookup_join
from churnmart.operators.ranking import number_rows
from churnmart.operators.sizing import SizedFrame, checkpoint_and_measure, measure_all
from churnmart.schema import (
    CUSTOMER_COLUMNS,
    DIM_CUSTOMER,
    DIMENSIONS,
    FACT,
    SURROGATE_KEYS,
    Dimension,
)

StarSchema = Mapping[str, DataFrame]
"""Warehouse tables by name."""


class UnmappedRowsError(RejectedInputError):
    """A dimension lookup failed. Exposes the unmatched ``rows`` and their ``count``."""

    def __init__(self, rows: DataFrame, count: int):
        self.rows = rows
        self.count = count
        super().__init__(f"{count} rows lack a surrogate key")


def distinct_members(
    rows: DataFrame, attributes: Sequence[str], order_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return distinct ``attributes`` combinations, with min ``order_col`` as ``first_seen``."""
    return rows.groupBy(*attributes).agg(
        F.min(order_col).alias("first_seen"), *extra_aggs
    )


def assign_surrogate_keys(members: DataFrame, key_col: str) -> DataFrame:
    """Assign surrogate keys 1..n to ``key_col`` in ``first_seen`` order and drop ``first_seen``."""
    numbered = number_rows(checkpoint_and_measure(members), [], ["first_seen"], key_col)
    return numbered.select(key_col, *members.drop("first_seen").columns)


def build_dimension(
    rows: DataFrame,
    dimension: Dimension,
    order_col: str,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Build a dimension table from ``rows``, assigning keys in order of first appearance.

    If an ``existing`` table is given, its keys are preserved and new keys start after its maximum.
    """
    members = distinct_members(rows, dimension.attributes, order_col)
    if existing is None:
        return assign_surrogate_keys(members, dimension.key)
    member = _member_struct(dimension)
    new_df = members.withColumn("_member", member).join(
        existing.select(member), "_member", "anti"
    )
    max_key = existing.agg(F.coalesce(F.max(dimension.key), F.lit(0))).scalar()
    inserts = assign_surrogate_keys(new_df.drop("_member"), dimension.key)
    return existing.unionByName(
        inserts.withColumn(dimension.key, F.col(dimension.key) + max_key)
    )


def unpivot_members(rows: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot each row into four ``dimension, member`` rows, one per dimension.

    ``member`` is an array of the dimension's attribute values, or null if any of them is null.
    """
    members = {
        d.name: F.when(~has_null(d.attributes), F.array(*d.attributes))
        for d in DIMENSIONS
    }
    return melt(rows, id_cols, members, "dimension", "member")


def union_dimensions(star: StarSchema) -> DataFrame:
    """Union the four dimension tables into ``dimension, member, sk`` rows."""
    return union_all(
        star[dimension.table.name].select(
            F.lit(dimension.name).alias("dimension"),
            F.array(*dimension.attributes).alias("member"),
            F.col(dimension.key).alias("sk"),
        )
        for dimension in DIMENSIONS
    )


def member_text() -> Column:
    """Format ``member`` as a pipe-delimited string for reports."""
    return F.array_join("member", "|").alias("member_text")


def list_members(star: StarSchema, previous: StarSchema) -> DataFrame:
    """Return ``dimension, sk, member_text, previous_sk``; new members have null ``previous_sk``."""
    join_keys = ["dimension", "member"]
    prev_sks = (
        union_dimensions(previous)
        .groupBy(join_keys)
        .agg(F.min("sk").alias("previous_sk"))
    )
    joined = union_dimensions(star).join(prev_sks, join_keys, "left")
    return joined.select("dimension", "sk", member_text(), "previous_sk")


def count_key_usage(star: StarSchema) -> DataFrame:
    """Count the fact rows referencing each surrogate key, as ``dimension, sk, customers``."""
    keys = {dimension.name: F.col(dimension.key) for dimension in DIMENSIONS}
    fact_keys = melt(star[FACT.name], [], keys, "dimension", "sk")
    return fact_keys.groupBy("dimension", "sk").agg(F.count("*").alias("customers"))


def measure_dimensions(star: StarSchema) -> dict[Dimension, SizedFrame]:
    """Estimate the sizes of the four surrogate-key dimensions so only small ones are broadcast."""
    sizes = measure_all(
        {dimension.name: star[dimension.table.name] for dimension in DIMENSIONS}
    )
    return {dimension: sizes[dimension.name] for dimension in DIMENSIONS}


def lookup_surrogate_key(
    rows: DataFrame,
    dimension: Dimension,
    table: SizedFrame,
    spread_by: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add the dimension's surrogate key to each row, or null if no member matches.

    The join is null-safe. Duplicate members resolve to their lowest key, so it never fans out.
    """
    member = _member_struct(dimension)
    keys = table.derive(
        lambda t: t.groupBy(member).agg(F.min(dimension.key).alias(dimension.key))
    )
    members = (rows if keys_from is None else keys_from).select(member)
    keyed = lookup_join(
        rows.select("*", member), keys, ["_member"], spread_by, keys_from=members
    )
    return keyed.drop("_member")


def attach_keys(rows: DataFrame, star: StarSchema, spread_by: str) -> DataFrame:
    """Add all four surrogate keys. The lookups are independent of each other."""
    keyed = rows
    for dimension, table in measure_dimensions(star).items():
        keyed = lookup_surrogate_key(keyed, dimension, table, spread_by, keys_from=rows)
    return keyed


def require_mapped(df: DataFrame) -> None:
    """Raise :class:`UnmappedRowsError` if any surrogate key is null, counting each row once."""
    unmapped = filter_any_null(df, SURROGATE_KEYS)
    count = unmapped.count()
    if count:
        raise UnmappedRowsError(unmapped, count)


def star_join(star: StarSchema) -> DataFrame:
    """Inner join the fact table to all five dimensions, replacing surrogate keys with attributes.

    The customer dimension is as large as the fact table and may require a shuffle, so it is joined
    first, while the rows are still narrow.
    """
    fact = star[FACT.name]
    wide = fact.join(star[DIM_CUSTOMER.name], "customer_id")
    for dimension, table in measure_dimensions(star).items():
        wide = lookup_join(
            wide, table, [dimension.key], "customer_id", "inner", keys_from=fact
        )
    return wide.select(*CUSTOMER_COLUMNS)


def _member_struct(dimension: Dimension) -> Column:
    """Pack the attributes into a struct join key. Struct equality treats null fields as equal."""
    return F.struct(*dimension.attributes).alias("_member")
