"""Lookup joins that handle skewed join keys by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnmart.operators.columns import literal_array, temp_column_name
from churnmart.operators.sizing import SizedFrame

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

_SALTS_PER_PARTITION = 4
_MIN_ROWS_PER_SALT = 32


def lookup_join(
    df: DataFrame,
    lookup: SizedFrame | DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: JoinType = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that has one row per join key.

    ``lookup`` is broadcast only if it is a small :class:`SizedFrame`. Otherwise the join is salted
    on ``spread_by``, a column of ``df`` with high cardinality within each join key.
    """
    if isinstance(lookup, SizedFrame):
        if lookup.is_small:
            return df.join(F.broadcast(lookup.frame), list(on), how)
        lookup = lookup.frame
    return salted_join(df, lookup, on, spread_by, how, keys_from)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: JoinType = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting hot keys to distribute their rows across tasks.

    A separate job counts the keys first; pass ``keys_from`` if it is cheaper to scan than ``df``.
    Only lookup rows with hot keys are replicated, and the join reads each input once. The salt is
    a hash, so it is deterministic across task retries.
    """
    hot = _hot_keys(df if keys_from is None else keys_from, on)
    if not hot:
        return df.join(lookup, list(on), how)
    key = F.xxhash64(*(F.col(name).try_cast(df.schema[name].dataType) for name in on))
    salt_map = F.map_from_arrays(
        literal_array(hot, "bigint"), literal_array(hot.values(), "int")
    )
    n_salts = F.when(key.isin(*hot), salt_map[key]).otherwise(1)
    salt = temp_column_name("salt")
    salted = df.withColumn(salt, F.pmod(F.hash(spread_by), n_salts))
    replicated = lookup.withColumn(salt, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted.join(replicated, [*on, salt], how).drop(salt)


def _hot_keys(df: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot key to its number of salt buckets, most frequent key first.

    Each bucket holds a fixed fraction of all rows, so there are only a few hot keys per partition.
    """
    n_buckets = _SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counts = df.select(F.xxhash64(*on).alias("key")).rollup("key").count()
    candidates = counts.filter(F.col("count") > _MIN_ROWS_PER_SALT).orderBy(
        F.desc("count")
    )
    top_counts = dict(candidates.limit(n_buckets + 1).collect())
    bucket_size = max(top_counts.pop(None, 0) // n_buckets, _MIN_ROWS_PER_SALT)
    return {
        key: -(-n // bucket_size) for key, n in top_counts.items() if n > bucket_size
    }
