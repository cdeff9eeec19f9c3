"""Detect anomalies in customers' snapshot histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.functions.numbers import finite
from churnmart.operators.columns import melt
from churnmart.operators.timeline import Timeline, customer_history

FINDINGS = ("gap", "tenure_fell", "total_fell", "back_after_churn")


def history_findings(snapshots: DataFrame) -> DataFrame:
    """Compare each row with the customer's previous snapshot and return one row per anomaly.

    The anomalies are ``gap`` (a snapshot date was skipped), ``tenure_fell``, ``total_fell`` and
    ``back_after_churn``. Null and non-finite values are never flagged.
    """

    def previous(value: Column | str) -> Column:
        return F.lag(value).over(customer_history())

    total = finite("total_charges")
    flagged = snapshots.select(
        "customer_id",
        "as_of_date",
        previous("as_of_date").alias("previous_date"),
        (F.col("tenure") < previous("tenure")).alias("tenure_fell"),
        (total < previous(total)).alias("total_fell"),
        (previous("churn") == 1).alias("back_after_churn"),
    ).withColumn(
        "gap", Timeline.of(snapshots).following("previous_date") < F.col("as_of_date")
    )
    findings = {name: F.col(name) for name in FINDINGS}
    return (
        melt(
            flagged,
            ["customer_id", "as_of_date", "previous_date"],
            findings,
            "finding",
            "found",
        )
        .filter("found")
        .select("customer_id", "as_of_date", "finding", "previous_date")
    )
