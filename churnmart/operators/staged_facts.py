"""Validate staged rows against the fact table's constraints before they are appended."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnmart.operators.dimensions import StarSchema, measure_dimensions
from churnmart.operators.joins import lookup_join, salted_join
from churnmart.schema import DIM_CUSTOMER, FACT, LABELS


def validate_staged_facts(staged: DataFrame, star: StarSchema) -> DataFrame:
    """Add ``reject_reason``: the first fact table constraint a staged row violates, or null.

    A row violates the primary key if its customer is already in the fact table, or if the customer
    has an otherwise valid row with a lower ``staging_id``.
    """
    df = _with_row_violation(staged, star)
    first_valid = (
        df.filter("fault IS NULL")
        .groupBy("customer_id")
        .agg(F.min("staging_id").alias("first_id"))
    )
    loaded = star[FACT.name].select("customer_id", F.lit(True).alias("loaded"))
    known_customers = (
        star[DIM_CUSTOMER.name]
        .select("customer_id")
        .join(first_valid, "customer_id")
        .join(loaded, "customer_id", "left")
    )
    is_duplicate = F.col("loaded") | (F.col("staging_id") > F.col("first_id"))
    reason = (
        F.when(F.isnotnull("fault"), F.col("fault"))
        .when(F.isnull("first_id"), "foreign key (customer_id)")
        .when(is_duplicate, "primary key (customer_id)")
    )
    joined = salted_join(
        df, known_customers, ["customer_id"], "staging_id", keys_from=staged
    )
    return joined.select(*staged.columns, reason.alias("reject_reason"))


def _with_row_violation(staged: DataFrame, star: StarSchema) -> DataFrame:
    """Add ``fault``: the row's first not-null, domain or surrogate foreign key violation."""
    violations = [
        F.when(F.isnull(name), f"not null ({name})") for name in FACT.foreign_keys
    ]
    violations.append(F.when(~F.col("churn").isin(*LABELS), "domain (churn)"))
    df = staged
    for dimension, table in measure_dimensions(star).items():
        key, found = dimension.key, f"{dimension.key}_found"
        keys = table.derive(
            lambda t, key=key, found=found: t.selectExpr(key, f"true AS {found}")
        )
        df = lookup_join(df, keys, [key], spread_by="staging_id", keys_from=staged)
        violations.append(F.when(F.isnull(found), f"foreign key ({key})"))
    return df.select(*staged.columns, F.coalesce(*violations).alias("fault"))
