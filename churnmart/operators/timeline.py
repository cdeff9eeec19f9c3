"""Date lookups and window helpers for snapshot tables and other dated tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Timeline:
    """A table's sorted distinct dates. Size is bounded by the date range, not the row count."""

    dates: tuple[date, ...]

    @classmethod
    def of(cls, df: DataFrame, column: str = "as_of_date") -> Timeline:
        return cls(
            tuple(sorted(day for (day,) in df.select(column).distinct().collect()))
        )

    @property
    def earliest(self) -> Column:
        """The earliest date as a literal, or null if the timeline is empty."""
        return F.array_min(self._array)

    @property
    def latest(self) -> Column:
        """The latest date as a literal, or null if the timeline is empty."""
        return F.array_max(self._array)

    def includes(self, column: str) -> Column:
        """Return a predicate matching these dates that can be pushed down to the scan."""
        return (
            F.expr(f"`{column}` IN ({self._literals})") if self.dates else F.lit(False)
        )

    def following(self, column: str) -> Column:
        """Return the next timeline date after ``column``, or null for the latest date."""
        return F.get(self._array, self._number(column))

    def after(self, column: str) -> Column:
        """Return an array of all timeline dates after ``column``."""
        return F.slice(self._array, self._number(column) + 1, len(self.dates))

    def _number(self, column: str) -> Column:
        return F.array_position(self._array, F.col(column)).cast("int")

    @property
    def _array(self) -> Column:
        return F.expr(f"CAST(array({self._literals}) AS ARRAY<DATE>)")

    @property
    def _literals(self) -> str:
        return ", ".join(f"DATE '{day}'" for day in self.dates)


def customer_history(date_column: str = "as_of_date") -> WindowSpec:
    """Return a window partitioned by customer and ordered by date.

    Use it on tables with one row per customer and date, so the date count bounds partition size.
    """
    return Window.partitionBy("customer_id").orderBy(date_column)


def next_snapshot_value(value: Column | str, timeline: Timeline) -> Column:
    """Return the customer's ``value`` in the next snapshot, or null if they are missing from it."""
    window = customer_history()
    in_next_snapshot = F.lead("as_of_date").over(window) == timeline.following(
        "as_of_date"
    )
    return F.when(in_next_snapshot, F.lead(value).over(window))


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the rows for the latest date, filtering on a literal to enable partition pruning."""
    return snapshots.filter(F.col("as_of_date") == Timeline.of(snapshots).latest)
