"""A merge-on-read table that keeps the latest row per primary key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from churnmart.operators.dedup import keep_last
from churnmart.schema import Table
from churnmart.sources.publishing import PublishedTable

COMPACTION_THRESHOLD = 0.25
MAX_PENDING_WRITES = 32
BUCKETS = 1024


@dataclass(frozen=True)
class UpsertScope:
    """The partitions and buckets affected by an upsert, and the rows it wrote."""

    parts: Sequence[str]
    buckets: Sequence[int]
    rows: DataFrame

    @property
    def in_buckets(self) -> str:
        """A SQL predicate for the affected buckets that can be pushed down to the scan."""
        bucket_list = ", ".join(map(str, self.buckets))
        return f"bucket IN ({bucket_list})" if len(self.buckets) < BUCKETS else "true"


class KeyedTable:
    """A table that upserts by primary key, keeping the latest row according to ``order``.

    Upserts are idempotent and the result does not depend on their order, so replaying a
    micro-batch is safe.

    To limit write amplification, changes are appended as delta files and merged on read. Deltas
    are compacted into the base data once their size relative to it reaches
    ``COMPACTION_THRESHOLD``, and with each other after ``MAX_PENDING_WRITES`` batches. For a
    date-partitioned table, this applies per partition, and the date column must be part of the
    primary key.

    Files are sorted by ``bucket``, a hash of the first key column, so reads that filter on buckets
    can use Parquet statistics for data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table: Table,
        order: Sequence[str],
        by_date: str | None = None,
    ):
        bucketed_table = replace(table, types={**table.types, "bucket": "int"})
        self._stored = PublishedTable(spark, root, bucketed_table, by_date)
        self._table = table
        self._order = order
        self._file_order = [by_date, "bucket"] if by_date else ["bucket"]

    def upsert(self, updates_df: DataFrame) -> UpsertScope | None:
        """Upsert ``updates_df`` atomically. Return the affected scope, or None for empty input."""
        observation = Observation()
        df = self._in_buckets(self._latest(updates_df.select(*self._table.columns)))
        staged = self._stored.stage(
            df.observe(observation, F.collect_set("bucket").alias("all"))
        )
        if not staged.rows:
            return None
        self._stored.append(staged)
        active_dirs = self._stored.log.current().parts
        self._merge(
            [
                partition
                for partition in staged.folders
                if self._is_due(active_dirs[partition])
            ]
        )
        self._stored.compact(MAX_PENDING_WRITES)
        return UpsertScope(
            list(staged.folders), sorted(observation.get["all"]), staged.frame
        )

    def merge_pending(self) -> None:
        """Compact all pending deltas into the base data so reads can skip deduplication."""
        active_dirs = self._stored.log.current().parts
        self._merge(
            [partition for partition, dirs in active_dirs.items() if len(dirs) > 1]
        )

    def read(self) -> DataFrame:
        """Return the latest row per key."""
        df, is_compacted = self._versions()
        return (df if is_compacted else self._latest(df)).drop("bucket")

    def read_buckets(self, scope: UpsertScope) -> DataFrame:
        """Return the latest row per key, with ``bucket``, in the scope's partitions and buckets."""
        df, is_compacted = self._versions(scope.parts)
        df = df.filter(scope.in_buckets)
        return df if is_compacted else self._latest(df)

    def read_related(self, scope: UpsertScope) -> DataFrame:
        """Return the latest rows in all partitions that match ``scope`` on the first key column."""
        df, is_compacted = self._versions()
        join_key = self._table.primary_key[0]
        df = df.filter(scope.in_buckets).join(
            scope.rows.select(join_key), join_key, "semi"
        )
        return df if is_compacted else self._latest(df)

    def _versions(
        self, partitions: Sequence[str] | None = None
    ) -> tuple[DataFrame, bool]:
        """Return row versions in ``partitions`` (default: all) and whether all are compacted."""
        active_dirs = self._stored.log.current().parts
        partition_dirs = [
            active_dirs[partition] for partition in partitions or active_dirs
        ]
        df = self._stored.files.read(path for dirs in partition_dirs for path in dirs)
        return df, all(len(dirs) == 1 for dirs in partition_dirs)

    def _merge(self, partitions: Sequence[str]) -> None:
        if partitions:
            compacted_df = self._in_buckets(self._latest(self._stored.read(partitions)))
            self._stored.replace(self._stored.stage(compacted_df))

    def _latest(self, df: DataFrame) -> DataFrame:
        return keep_last(df, self._table.primary_key, self._order)

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        bucket = F.pmod(F.xxhash64(self._table.primary_key[0]), F.lit(BUCKETS)).cast(
            "int"
        )
        return df.withColumn("bucket", bucket).sortWithinPartitions(*self._file_order)

    def _is_due(self, dirs: Sequence[str]) -> bool:
        base_size, *delta_sizes = map(self._stored.files.folder.size, dirs)
        return sum(delta_sizes) >= COMPACTION_THRESHOLD * base_size
