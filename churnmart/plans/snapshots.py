"""Build feature snapshots from the warehouse, backfill from archived feeds and upsert late data."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnmart.functions.dates import resolve_as_of
from churnmart.operators.changes import compare_versions
from churnmart.operators.dimensions import StarSchema, star_join
from churnmart.operators.feed import (
    ARRIVAL_ORDER,
    deduplicate_messages,
    standing_messages,
    unsound_rows,
)
from churnmart.operators.timeline import Timeline
from churnmart.progress import StepListener, log_step
from churnmart.schema import FEED_QUARANTINE, SNAPSHOT
from churnmart.session import checkpoint, run_concurrently, small_tasks
from churnmart.sources.feature_store import FeatureStore
from churnmart.sources.publishing import PublishedTable

logger = logging.getLogger(__name__)

_SNAPSHOT_KEY = ["customer_id", "as_of_date"]


@dataclass(frozen=True)
class SnapshotReport:
    as_of: date
    rows: int


def build_snapshot(
    star: StarSchema,
    store: FeatureStore,
    as_of: str | date | None = None,
    on_step: StepListener = log_step,
) -> SnapshotReport:
    """Denormalize the star schema to one row per customer and write the ``as_of`` snapshot.

    ``as_of`` defaults to today and only labels the warehouse's current state: a past date does not
    restore historical values. Rerunning overwrites only that date.
    """
    as_of_date = resolve_as_of(store.spark, as_of)
    row_count = store.replace_date(star_join(star), as_of_date, on_step)
    logger.info("stored %d feature rows as of %s", row_count, as_of_date)
    return SnapshotReport(as_of_date, row_count)


def snapshots_from_feed(feed: DataFrame) -> DataFrame:
    """Build a snapshot per extract date from the latest valid messages, with arrival columns."""
    latest = standing_messages(feed).withColumnRenamed("extract_date", "as_of_date")
    return latest.select(*SNAPSHOT.columns, *ARRIVAL_ORDER)


def backfill_quarantine(store: FeatureStore) -> PublishedTable:
    """Return the quarantine table for invalid backfill messages, partitioned by extract date."""
    return PublishedTable(
        store.spark, f"{store.root}/quarantine", FEED_QUARANTINE, "extract_date"
    )


def backfill(
    store: FeatureStore,
    feed: DataFrame,
    backfill_id: str,
    dates_per_batch: int = 6,
    max_batches: int | None = None,
) -> list[date]:
    """Overwrite the snapshot for each extract date in ``feed`` and return all completed dates.

    Dates are published in batches, with progress recorded under ``backfill_id`` in the same commit.
    After a failure, or after ``max_batches`` batches, calling again with the same id resumes from
    the first pending date. A new id reprocesses all dates.
    """
    progress_key = f"backfill {backfill_id}"
    completed = {date.fromisoformat(day) for day in store.notes.get(progress_key, [])}
    pending = [
        day for day in Timeline.of(feed, "extract_date").dates if day not in completed
    ]
    quarantine = backfill_quarantine(store)
    for start in range(0, len(pending), dates_per_batch)[:max_batches]:
        dates = pending[start : start + dates_per_batch]
        df = feed.filter(F.col("extract_date").isin(dates))
        with small_tasks(store.spark, df.count()):
            staged, _ = run_concurrently(
                store.spark,
                [
                    partial(store.stage_checked, snapshots_from_feed(df)),
                    partial(
                        quarantine.write,
                        deduplicate_messages(unsound_rows(df)),
                        clear=dates,
                    ),
                ],
            )
        completed.update(dates)
        store.replace(
            staged, clear=dates, notes={progress_key: sorted(map(str, completed))}
        )
        logger.info(
            "backfilled %d rows from %s to %s", staged.rows, dates[0], dates[-1]
        )
    return sorted(completed)


def restate(store: FeatureStore, late_feed: DataFrame) -> DataFrame:
    """Upsert late-arriving messages into published snapshots and report the changes.

    Messages no newer than the stored row are ignored, so the merge is idempotent and late feeds can
    be applied in any order. Only dates with a newer valid message are rewritten.

    Returns one row per date and customer that was inserted or updated, with the applied
    ``message_id`` and the old and new churn label and monthly charges.
    """
    arrival = F.struct(*ARRIVAL_ORDER)
    source = checkpoint(snapshots_from_feed(late_feed))
    target = store.read(Timeline.of(source).dates, with_arrival=True)
    updates = checkpoint(
        source.join(
            target.select(*_SNAPSHOT_KEY, arrival.alias("stored")),
            _SNAPSHOT_KEY,
            "left",
        )
        .filter(F.isnull("stored") | (arrival > F.col("stored")))
        .drop("stored")
    )
    existing = target.filter(Timeline.of(updates).includes("as_of_date"))
    unchanged = existing.join(updates, _SNAPSHOT_KEY, "anti")
    store.replace_dates(unchanged.unionByName(updates))
    superseded = existing.join(updates, _SNAPSHOT_KEY, "semi")
    return compare_versions(superseded, updates, _SNAPSHOT_KEY, removals=False).select(
        "as_of_date",
        "customer_id",
        "change_type",
        "new.message_id",
        *(
            F.col(f"{version}.{name}").alias(f"{version}_{name}")
            for name in ("churn", "monthly_charges")
            for version in ("old", "new")
        ),
    )
