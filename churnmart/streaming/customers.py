"""Streaming jobs for current customer features, plan changes, churn totals and risk scores."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.functions.numbers import sum_amounts
from churnmart.models.scorecard import SCORE_TYPES, Scorecard
from churnmart.operators.feed import (
    ARRIVAL_ORDER,
    CUSTOMER_MONTH,
    sound_rows,
    unsound_rows,
)
from churnmart.operators.labels import label_counts
from churnmart.operators.timeline import customer_history
from churnmart.schema import CUSTOMER_TYPES, FEED, FEED_QUARANTINE, Table
from churnmart.session import cached, run_concurrently
from churnmart.sources.keyed_table import KeyedTable
from churnmart.streaming.job import StreamJob
from churnmart.streaming.message_log import MessageLog

WATCHED_COLUMNS = ("contract", "payment_method", "internet_service")

_METADATA_TYPES = {name: FEED.types[name] for name in ("extract_date", *ARRIVAL_ORDER)}

CURRENT_CUSTOMERS = Table(
    "current_customers", _METADATA_TYPES | CUSTOMER_TYPES, primary_key=("customer_id",)
)
CHURN_TOTALS = Table(
    "churn_totals",
    {
        "extract_date": "date",
        "contract": "string",
        "customers": "bigint",
        "churned": "bigint",
        "churn_rate": "double",
        "monthly_revenue": "double",
    },
)
PLAN_ALERTS = Table(
    "plan_alerts",
    {
        "customer_id": "string",
        "extract_date": "date",
        "column_name": "string",
        "previous_date": "date",
        "old_value": "string",
        "new_value": "string",
    },
)
MESSAGE_SCORES = Table(
    "message_scores",
    {
        "message_id": "bigint",
        "extract_date": "date",
        "customer_id": "string",
        **SCORE_TYPES,
    },
)

_SUM_COLUMNS = ("customers", "churned", "monthly_revenue")
_SUBTOTALS = Table(
    "churn_subtotals",
    {
        "extract_date": "date",
        "customer_bucket": "int",
        "contracts": CHURN_TOTALS.array_of("contract", *_SUM_COLUMNS),
        "batch_id": "bigint",
    },
    primary_key=("extract_date", "customer_bucket"),
)
_CUSTOMER_ALERTS = Table(
    "customer_alerts",
    {
        "customer_id": "string",
        "alerts": PLAN_ALERTS.array_of(*PLAN_ALERTS.columns[1:]),
        "batch_id": "bigint",
    },
    primary_key=("customer_id",),
)


class CustomerUpsert(StreamJob):
    """Upserts each customer's features from their latest month and quarantines invalid messages.

    A late message for an older month never overwrites a newer one.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.customers = KeyedTable(
            spark, f"{root}/customers", CURRENT_CUSTOMERS, [*_METADATA_TYPES]
        )
        self.quarantine = MessageLog(spark, f"{root}/quarantine", FEED_QUARANTINE)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(unsound_rows(batch_df)) as invalid_df:
            run_concurrently(
                self.spark,
                [
                    partial(self.customers.upsert, sound_rows(batch_df)),
                    partial(self.quarantine.append_unseen, invalid_df),
                ],
            )

    def result(self) -> DataFrame:
        return self.customers.read().drop("received_at")

    def keyed_outputs(self) -> list[KeyedTable]:
        return [self.customers]


class _LatestMessagesJob(StreamJob):
    """Base for jobs that use ``columns`` of the latest valid message per customer and month."""

    columns: tuple[str, ...]

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        types = _METADATA_TYPES | {
            name: CUSTOMER_TYPES[name] for name in ("customer_id", *self.columns)
        }
        self._layout = Table("standing_messages", types, primary_key=CUSTOMER_MONTH)
        self.standing = KeyedTable(
            spark,
            f"{root}/standing",
            self._layout,
            ARRIVAL_ORDER,
            by_date="extract_date",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return sound_rows(stream_df).select(*self._layout.columns)


class ChurnTotals(_LatestMessagesJob):
    """Maintains customer, churn and revenue totals per month and contract.

    Subtotals are stored per month and customer bucket. Each batch recomputes only the affected
    subtotals from their latest messages. A correction therefore replaces exactly the values it
    supersedes, without the floating-point drift that subtracting them would cause.
    """

    columns = ("contract", "churn", "monthly_charges")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.subtotals = KeyedTable(
            spark, f"{root}/totals", _SUBTOTALS, order=["batch_id"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if affected := self.standing.upsert(batch_df):
            revenue = sum_amounts("monthly_charges").alias("monthly_revenue")
            self.subtotals.upsert(
                self.standing.read_buckets(affected)
                .groupBy(
                    "extract_date", F.col("bucket").alias("customer_bucket"), "contract"
                )
                .agg(*label_counts("customers"), revenue)
                .groupBy(*_SUBTOTALS.primary_key)
                .agg(
                    F.collect_list(F.struct("contract", *_SUM_COLUMNS)).alias(
                        "contracts"
                    )
                )
                .withColumn("batch_id", F.lit(batch_id))
            )

    def result(self) -> DataFrame:
        return (
            self.subtotals.read()
            .select("extract_date", F.inline("contracts"))
            .groupBy("extract_date", "contract")
            .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
            .withColumn("churn_rate", F.col("churned") / F.col("customers"))
            .select(*CHURN_TOTALS.columns)
        )


class PlanChanges(_LatestMessagesJob):
    """Maintains one alert per change of contract, payment method or internet service.

    Alerts for the customers in a batch are recomputed from their monthly history and upserted as
    one row per customer. A late message or correction can therefore add, update or retract alerts
    without rewriting those of other customers.
    """

    columns = WATCHED_COLUMNS

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.alerts = KeyedTable(
            spark, f"{root}/alerts", _CUSTOMER_ALERTS, order=["batch_id"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if affected := self.standing.upsert(batch_df):
            history_df = self.standing.read_related(affected)
            self.alerts.upsert(
                detect_plan_changes(history_df).withColumn("batch_id", F.lit(batch_id))
            )

    def result(self) -> DataFrame:
        return self.alerts.read().select("customer_id", F.inline("alerts"))

    def keyed_outputs(self) -> list[KeyedTable]:
        return [self.alerts]


def detect_plan_changes(history_df: DataFrame) -> DataFrame:
    """Return each customer's ``alerts`` by comparing each month with the previous available one.

    Expects one row per customer and month.
    """
    snapshot = F.struct("extract_date", *WATCHED_COLUMNS)
    comparisons = [
        F.struct(
            "extract_date",
            F.lit(name).alias("column_name"),
            F.col("previous.extract_date").alias("previous_date"),
            F.col(f"previous.{name}").alias("old_value"),
            F.col(name).alias("new_value"),
        )
        for name in WATCHED_COLUMNS
    ]
    changes = F.filter(
        F.array(*comparisons), lambda pair: pair["old_value"] != pair["new_value"]
    )
    return (
        history_df.withColumn(
            "previous", F.lag(snapshot).over(customer_history("extract_date"))
        )
        .groupBy("customer_id")
        .agg(F.flatten(F.collect_list(changes)).alias("alerts"))
    )


class RiskScoring(StreamJob):
    """Scores each valid message with a scorecard and appends the result exactly once."""

    def __init__(self, spark: SparkSession, root: str, card: Scorecard):
        super().__init__(spark, root)
        self.card = card
        self.scores = MessageLog(spark, f"{root}/scores", MESSAGE_SCORES)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return sound_rows(stream_df).select(
            *_METADATA_TYPES, "customer_id", *self.card.features
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self.card.score(batch_df).drop(*self.card.features)) as scored_df:
            self.scores.append_unseen(scored_df)

    def result(self) -> DataFrame:
        return self.scores.read()
