"""Base class and helpers for streaming jobs: checkpointing and idempotent writes."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from churnmart.operators.cleaning import normalize_columns
from churnmart.schema import FEED
from churnmart.sources.keyed_table import KeyedTable
from churnmart.sources.publishing import PublishedTable


class StreamJob(ABC):
    """Streams from a landing folder, storing its output tables and checkpoint under ``root``.

    On restart, Spark retries the last unfinished micro-batch with the same id. Every :meth:`apply`
    must be idempotent, so that a failure at any point neither loses nor duplicates data.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)

    def start(
        self,
        landing_dir: str,
        every: str | None = None,
        max_files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. It stops when idle unless ``every`` sets a trigger interval.

        A batch includes all pending files unless limited by ``max_files_per_batch``. Prefer large
        batches for jobs that look up stored messages, since each batch scans them once.
        """
        limit = (
            {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        # By default Spark would skip a file that is a week older than the newest one it has seen.
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge="36500d", **limit
        )
        return (
            self.prepare(self.open(reader, str(landing_dir)))
            .writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.root}/progress")
            .trigger(**trigger)
            .start()
        )

    def open(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        """Read the landing folder as a stream. Defaults to Parquet files with the feed schema."""
        return normalize_columns(reader.schema(FEED.ddl).parquet(landing_dir))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply row-level transformations. Doing so on the stream enables column pruning."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one prepared micro-batch into the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def keyed_outputs(self) -> list[KeyedTable]:
        """Return the keyed tables backing :meth:`result` that grow with the input."""
        return []


def has_applied(table: PublishedTable, batch_id: int) -> bool:
    """Return whether this batch or a later one has already been committed to ``table``."""
    return table.notes.get("batch_id", -1) >= batch_id


def append_once(table: PublishedTable, rows: DataFrame, batch_id: int) -> None:
    """Append a batch idempotently. The rows and batch id are committed atomically."""
    if not has_applied(table, batch_id):
        table.append(table.stage(rows), notes={"batch_id": batch_id})
        table.compact()
