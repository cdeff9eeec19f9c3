"""Estimate a table's size to decide whether it fits on a single node.

Dimensions, file lists and histograms are usually tiny, but dirty data can make any of them large.
Operators that have a cheaper plan for small inputs accept a :class:`SizedFrame` and fall back to
a fully distributed plan when it exceeds the size threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from churnmart.operators.columns import union_all
from churnmart.session import checkpoint

SMALL_TABLE_SETTING = "spark.churnmart.smallTableBytes"
DEFAULT_SMALL_TABLE_BYTES = 64 * 1024 * 1024

_BYTES_PER_ROW = 16
_BYTES_PER_FIELD = 8


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame and its estimated uncompressed size."""

    frame: DataFrame
    size_bytes: int

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast, sort in a single task or collect."""
        threshold = self.frame.sparkSession.conf.get(SMALL_TABLE_SETTING, None)
        return self.size_bytes <= int(threshold or DEFAULT_SMALL_TABLE_BYTES)

    def derive(self, transform: Callable[[DataFrame], DataFrame]) -> SizedFrame:
        """Apply ``transform``, which must not enlarge the table, and reuse the size estimate."""
        return SizedFrame(transform(self.frame), self.size_bytes)


def measure_all(tables: Mapping[str, DataFrame]) -> dict[str, SizedFrame]:
    """Estimate the sizes of several stored tables in one job."""
    row_sizes = union_all(
        df.select(F.lit(name).alias("name"), _row_bytes(df).alias("size"))
        for name, df in tables.items()
    )
    table_sizes = dict(row_sizes.groupBy("name").sum("size").collect())
    return {
        name: SizedFrame(df, table_sizes.get(name, 0)) for name, df in tables.items()
    }


def checkpoint_and_measure(df: DataFrame) -> SizedFrame:
    """Checkpoint ``df`` and estimate its size in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(
        df.observe(observation, F.sum(_row_bytes(df)).alias("size"))
    )
    return SizedFrame(checkpointed, observation.get["size"] or 0)


def _row_bytes(df: DataFrame) -> Column:
    """Estimate row size: fixed row and field overhead plus variable-width values as strings."""
    terms = [f"{_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)}L"]
    for field in df.schema.fields:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            terms.append(f"coalesce(octet_length(CAST(`{field.name}` AS STRING)), 0)")
    return F.expr(" + ".join(terms))
