"""Churn risk alerts, opened when a customer becomes high risk and closed on churn or recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnmart.operators.labels import has_churned
from churnmart.operators.timeline import customer_history
from churnmart.schema import Table

ALERT_OPEN_THRESHOLD = 0.1
ALERT_CLEAR_THRESHOLD = 0.05

RISK_ALERTS = Table(
    "risk_alerts",
    {
        "model_version": "string",
        "customer_id": "string",
        "opened_on": "date",
        "closed_on": "date",
        "outcome": "string",
        "days_open": "int",
        "opening_risk": "double",
        "peak_risk": "double",
    },
)


def build_risk_alerts(
    scored: DataFrame,
    open_threshold: float = ALERT_OPEN_THRESHOLD,
    clear_threshold: float = ALERT_CLEAR_THRESHOLD,
) -> DataFrame:
    """Build ``RISK_ALERTS`` from scored snapshots. The gap between thresholds prevents flapping.

    Each customer's history is split into segments that end on churn or when risk is below
    ``clear_threshold``, whether or not an alert is open. Each segment has at most one alert, from
    its first high-risk snapshot to its end, so no state is carried between rows and only one
    shuffle is needed.
    """
    if clear_threshold > open_threshold:
        raise ValueError("an alert cannot clear above the risk that opens it")
    risk = F.col("risk")
    as_of_date = F.col("as_of_date")
    is_segment_end = F.col("closes")
    preceding_window = customer_history().rowsBetween(Window.unboundedPreceding, -1)
    high_risk_date = F.when(~is_segment_end & (risk >= open_threshold), as_of_date)
    outcome = F.when(F.col("left"), "churned").when(F.isnull("closed_on"), "open")
    return (
        scored.select(
            "model_version",
            "customer_id",
            as_of_date,
            risk,
            has_churned().alias("left"),
        )
        .withColumn("closes", F.col("left") | (risk < clear_threshold))
        .withColumn("stretch", F.count_if(is_segment_end).over(preceding_window))
        .groupBy("customer_id", "stretch", "model_version")
        .agg(
            F.min(high_risk_date).alias("opened_on"),
            F.max(F.when(is_segment_end, as_of_date)).alias("closed_on"),
            F.bool_or("left").alias("left"),
            F.min_by(risk, high_risk_date).alias("opening_risk"),
            F.max(F.when(~is_segment_end, risk)).alias("peak_risk"),
        )
        .filter("opened_on IS NOT NULL")
        .withColumn("outcome", outcome.otherwise("cleared"))
        .withColumn("days_open", F.datediff("closed_on", "opened_on"))
        .select(*RISK_ALERTS.columns)
    )
