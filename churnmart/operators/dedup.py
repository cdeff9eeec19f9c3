"""Deterministic deduplication by key and sort order; ``dropDuplicates`` keeps an arbitrary row.

Spark optimizes a ``row_number() = 1`` filter into a window group limit that each task applies
before the shuffle. Even a heavily skewed key therefore shuffles only one row per task, as in a
partial aggregation, and for wide rows this is cheaper than ``min_by``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key, sorted by ``order``. Null keys form their own group."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", row_number).filter("_rank = 1").drop("_rank")


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the last row per key, sorted by ``order``. Null keys form their own group."""
    return keep_first(df, keys, [F.desc(name) for name in order])
