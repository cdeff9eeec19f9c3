"""Entry points for running the streaming jobs on a folder of input tables.

Each replays a table through its job in several deliveries, restarting the job after the first, and
returns the final output table. Output is stored under ``root``, or in a new workspace if no root is
given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnmart.models.scorecard import current_scorecard
from churnmart.schema import FEED
from churnmart.session import new_workspace
from churnmart.sources.dataset import Dataset
from churnmart.streaming.csv_ingest import CsvIngest
from churnmart.streaming.customers import (
    ChurnTotals,
    CustomerUpsert,
    PlanChanges,
    RiskScoring,
)
from churnmart.streaming.feed_health import QualityWindows
from churnmart.streaming.replay import replay_feed, replay_files


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Clean incoming CSV files and append their valid records to a table exactly once."""
    job = CsvIngest(spark, root or new_workspace(spark, "stream_csv_ingest"))
    return replay_files(job, Dataset(spark, data_dir).line_archive())


def stream_customer_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert each customer's current features, handling late, duplicate and corrected rows."""
    job = CustomerUpsert(spark, root or new_workspace(spark, "stream_customer_upsert"))
    return replay_feed(job, Dataset(spark, data_dir).table(FEED))


def stream_churn_totals(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain customer, churn and revenue totals per month and contract, net of corrections."""
    job = ChurnTotals(spark, root or new_workspace(spark, "stream_churn_totals"))
    return replay_feed(job, Dataset(spark, data_dir).table(FEED))


def stream_quality_windows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Track daily feed metrics for duplicates, invalid rows, late rows and unparseable totals."""
    job = QualityWindows(spark, root or new_workspace(spark, "stream_quality_windows"))
    return replay_feed(job, Dataset(spark, data_dir).table(FEED))


def stream_plan_changes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Alert on contract, payment method or internet service changes, accounting for late rows."""
    job = PlanChanges(spark, root or new_workspace(spark, "stream_plan_changes"))
    return replay_feed(job, Dataset(spark, data_dir).table(FEED))


def stream_risk_scoring(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Score every incoming customer row with the current scorecard."""
    dataset = Dataset(spark, data_dir)
    scorecard = current_scorecard(dataset.scorecard_rules())
    job = RiskScoring(
        spark, root or new_workspace(spark, "stream_risk_scoring"), scorecard
    )
    return replay_feed(job, dataset.table(FEED))
