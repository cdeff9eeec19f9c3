"""Replay an archived table through a streaming job to rebuild its tables or test the job."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.operators.feed import received_day
from churnmart.session import ROWS_PER_TASK, run_concurrently, small_tasks
from churnmart.sources.csv_files import restore_files
from churnmart.sources.files import Folder
from churnmart.streaming.job import StreamJob

DELIVERIES = 3


def replay_feed(
    job: StreamJob, df: DataFrame, num_deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay archived feed rows in equal arrival date ranges and return the job's result."""
    day = F.unix_date(received_day())
    row_count, *bounds = df.agg(F.count("*"), F.min(day), F.max(day)).first()
    min_day, max_day = (bound or 0 for bound in bounds)
    delivery_col = F.floor((day - min_day) * num_deliveries / (max_day - min_day + 1))
    with small_tasks(job.spark, row_count):
        _write_deliveries(df, delivery_col, f"{job.root}/pending")
        return _replay_with_restart(job)


def replay_files(
    job: StreamJob, df: DataFrame, num_deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay archived CSV lines as groups of complete files and return the job's result."""
    bucketed_df = df.withColumn(
        "delivery", F.pmod(F.xxhash64("file_name"), F.lit(num_deliveries))
    )
    restore_files(bucketed_df, f"{job.root}/pending", group_by=["delivery"])
    return _replay_with_restart(job)


def _write_deliveries(df: DataFrame, delivery_col: Column, folder: str) -> None:
    """Write each delivery to its own folder, in small files that all cores can read in parallel.

    A partitioned write would sort all rows in a task, and a task reads at least one Parquet row
    group, which may hold millions of rows. One filtered write per delivery avoids that sort.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism

    def write_delivery(index: int | None, row_count: int) -> None:
        writer = df.filter(delivery_col.eqNullSafe(index)).write
        writer = writer.option(
            "maxRecordsPerFile", min(ROWS_PER_TASK, -(-row_count // cores))
        )
        writer.parquet(f"{folder}/delivery={index}")

    row_counts = df.groupBy(delivery_col).count().collect()
    run_concurrently(
        spark, [partial(write_delivery, index, count) for index, count in row_counts]
    )


def _replay_with_restart(job: StreamJob) -> DataFrame:
    """Process the pending deliveries, restarting the job from its checkpoint after the first."""
    folder = Folder(job.spark, job.root)
    pending = [name for name in folder.names("pending") if name.startswith("delivery=")]
    for deliveries in (pending[:1], pending[1:]):
        if deliveries:
            _process_deliveries(job, folder, deliveries)
    # Unmerged changes would force the caller to sort the whole result, with unbounded task sizes.
    for table in job.keyed_outputs():
        table.merge_pending()
    return job.result()


def _process_deliveries(
    job: StreamJob, folder: Folder, deliveries: Sequence[str]
) -> None:
    """Run the job, landing one delivery at a time so that each is a separate micro-batch."""
    first, *remaining = deliveries
    folder.move(f"pending/{first}", f"landing/{first}")
    query = job.start(f"{job.root}/landing", every="0 seconds")
    try:
        query.processAllAvailable()
        for name in remaining:
            folder.move(f"pending/{name}", f"landing/{name}")
            query.processAllAvailable()
    finally:
        query.stop()
