"""Exact running totals and row numbers over groups of any size.

A window function processes each group in a single task. These operators split large groups into
contiguous slices, sum the slices in parallel, then offset each by the total of the preceding ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from churnmart.operators.sizing import SizedFrame
from churnmart.session import checkpoint

Order = Sequence[Column | str]


def running_total(
    table: SizedFrame | DataFrame,
    by: Sequence[str],
    order: Order,
    value: Column,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the inclusive cumulative sum of ``value`` per ``by`` group.

    ``order`` must have no ties within a group. A small :class:`SizedFrame` uses a plain window;
    any other input is range-partitioned first.
    """
    if isinstance(table, SizedFrame):
        if table.is_small:
            return table.frame.withColumn(
                name, F.sum(value).over(_cumulative_window(by, order))
            )
        table = table.frame
    # Range boundaries are sampled, so checkpoint to ensure both reads see the same partitions.
    sliced = checkpoint(
        table.repartitionByRange(*by, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    return running_total_by_slice(sliced, by, F.col("_range"), order, value, name).drop(
        "_range"
    )


def running_total_by_slice(
    df: DataFrame,
    by: Sequence[str],
    slice_id: Column,
    order: Order,
    value: Column,
    name: str,
) -> DataFrame:
    """Compute :func:`running_total` using a ``slice_id`` that is non-decreasing in ``order``."""
    sliced = df.withColumn("_slice", F.struct(*by, slice_id.alias("_no")))
    group_cols = [f"_slice.{column}" for column in by]
    offsets = (
        sliced.groupBy("_slice")
        .agg(F.sum(value).alias("_total"))
        .withColumn(
            "_through",
            F.sum("_total").over(_cumulative_window(group_cols, ["_slice._no"])),
        )
        .select("_slice", (F.col("_through") - F.col("_total")).alias("_offset"))
    )
    return (
        sliced.withColumn(
            name, F.sum(value).over(_cumulative_window(["_slice"], order))
        )
        .join(offsets, "_slice")
        .withColumn(name, F.col(name) + F.col("_offset"))
        .drop("_slice", "_offset")
    )


def number_rows(
    table: SizedFrame | DataFrame, by: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Add column ``name`` with a 1-based bigint row number per ``by`` group, in ``order``."""
    return running_total(table, by, order, F.lit(1), name)


def _cumulative_window(by: Sequence[str], order: Order) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
