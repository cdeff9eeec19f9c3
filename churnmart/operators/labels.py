"""Filters and aggregates for the stored churn label, which may be unknown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.schema import LABELS


def is_labelled() -> Column:
    return F.col("churn").isin(*LABELS)


def has_churned() -> Column:
    """Return true if the label is 1 and false otherwise, including for null."""
    return F.col("churn").eqNullSafe(1)


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows whose label is 0 or 1."""
    return df.filter(is_labelled())


def label_counts(count_alias: str) -> list[Column]:
    """Return aggregates counting all rows (``count_alias``) and churned rows (``churned``)."""
    return [F.count("*").alias(count_alias), F.count_if(has_churned()).alias("churned")]
