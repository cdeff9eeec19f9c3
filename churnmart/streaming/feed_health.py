"""Daily data quality metrics for the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.functions.numbers import is_number
from churnmart.operators.cleaning import is_sound
from churnmart.operators.columns import union_all
from churnmart.operators.feed import is_late, received_day
from churnmart.schema import Table
from churnmart.session import cached
from churnmart.sources.publishing import PublishedTable
from churnmart.streaming.job import StreamJob, has_applied
from churnmart.streaming.message_log import MessageLog

_QUALITY_FLAGS = ("unsound", "late", "unparsed_totals")
_COUNT_COLUMNS = ("delivered", "messages", *_QUALITY_FLAGS)

DAILY_COUNTS = Table(
    "feed_health", {"received_day": "date", **dict.fromkeys(_COUNT_COLUMNS, "bigint")}
)
SEEN_MESSAGES = Table(
    "seen_messages", {"message_id": "bigint", **dict.fromkeys(_QUALITY_FLAGS, "int")}
)


class QualityWindows(StreamJob):
    """Counts delivered rows, distinct messages and messages with quality issues per arrival day.

    Daily windows never close, so out-of-order rows are never dropped.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.counts = PublishedTable(spark, f"{root}/counts", DAILY_COUNTS)
        self.seen = MessageLog(spark, f"{root}/seen", SEEN_MESSAGES)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        checks = (
            ~is_sound(),
            is_late(),
            ~is_number(F.col("total_charges")).eqNullSafe(True),
        )
        flags = [
            check.cast("int").alias(name) for name, check in zip(_QUALITY_FLAGS, checks)
        ]
        return stream_df.select("message_id", "received_at", *flags)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            unseen = self.seen.stage_unseen(batch_df)
            # Commit the counts first. If the job fails between the two commits, the retry finds the
            # same unseen messages, skips the counts based on the batch id, and marks them as seen.
            if not has_applied(self.counts, batch_id):
                updated = self.counts.stage(self._counts_after(batch_df, unseen.frame))
                self.counts.replace(updated, notes={"batch_id": batch_id})
            self.seen.publish(unseen)

    def result(self) -> DataFrame:
        return self.counts.read()

    def _counts_after(self, batch_df: DataFrame, unseen_df: DataFrame) -> DataFrame:
        increments = [
            batch_df.select(
                received_day().alias("received_day"), F.lit(1).alias("delivered")
            ),
            unseen_df.selectExpr("received_day", "1 AS messages", *_QUALITY_FLAGS),
        ]
        totals = [
            F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNT_COLUMNS
        ]
        return (
            union_all([self.counts.read(), *increments])
            .groupBy("received_day")
            .agg(*totals)
        )
