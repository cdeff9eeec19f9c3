"""An append-only table that deduplicates messages, however late a duplicate arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.operators.feed import deduplicate_messages, received_day
from churnmart.operators.timeline import Timeline
from churnmart.schema import Table
from churnmart.sources.publishing import PublishedTable, StagedWrite


class MessageLog:
    """Stores the columns of ``table`` once per ``message_id``, partitioned by arrival month.

    Duplicates share the same ``received_at``, so a batch is compared only with messages received on
    the same days. Deduplication cost therefore does not grow with the length of the log.
    """

    def __init__(self, spark: SparkSession, root: str, table: Table):
        self._columns = table.columns
        schema = Table(
            table.name,
            {"received_month": "date", "received_day": "date", **table.types},
        )
        self._stored = PublishedTable(spark, root, schema, by_date="received_month")

    def read(self) -> DataFrame:
        return self._stored.read().select(*self._columns)

    def append_unseen(self, df: DataFrame) -> None:
        """Idempotently append the messages that are not yet in the log."""
        self.publish(self.stage_unseen(df))

    def stage_unseen(self, df: DataFrame) -> StagedWrite:
        """Stage the messages that are not yet in the log, without committing them.

        ``df`` must have ``received_at``. It is evaluated twice, so cache it if it is expensive.
        """
        dated_df = df.withColumns(
            {
                "received_month": F.trunc(received_day(), "month"),
                "received_day": received_day(),
            }
        )
        days = Timeline.of(dated_df, "received_day")
        stored_df = self._stored.read(day.replace(day=1) for day in days.dates)
        seen_df = stored_df.filter(days.includes("received_day"))
        return self._stored.stage(
            deduplicate_messages(dated_df).join(seen_df, "message_id", "anti")
        )

    def publish(self, staged: StagedWrite) -> None:
        if staged.rows:
            self._stored.append(staged)
            self._stored.compact()
