"""Temporal queries on the feature store: plan history and point-in-time features."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnmart.operators.dedup import keep_last
from churnmart.operators.labels import has_churned
from churnmart.operators.timeline import customer_history
from churnmart.schema import FEATURES, PLAN_COLUMNS, Table

PLAN_HISTORY = Table(
    "customer_plan_history",
    {
        "customer_id": "string",
        "version_no": "int",
        "valid_from": "date",
        "valid_to": "date",
        **dict.fromkeys(PLAN_COLUMNS, "string"),
        "snapshots": "bigint",
    },
)


def build_plan_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table, collapsing a customer's consecutive snapshots with the same plan.

    ``valid_to`` is exclusive, and null for the current version. A gap in a customer's snapshots
    does not close a version. The rows are shuffled once, by customer, and only the first row of
    each version is kept.
    """
    window = customer_history()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    plans = snapshots.select(
        "customer_id", "as_of_date", F.struct(*PLAN_COLUMNS).alias("plan")
    )
    version_starts = plans.select(
        "*",
        F.row_number().over(window).alias("place"),
        F.count("*").over(unbounded_window).alias("places"),
        F.lag("plan").over(window).alias("previous_plan"),
    ).filter("plan IS DISTINCT FROM previous_plan")
    version_end = F.coalesce(F.lead("place").over(window), F.col("places") + 1)
    return version_starts.select(
        "customer_id",
        F.row_number().over(window).alias("version_no"),
        F.col("as_of_date").alias("valid_from"),
        F.lead("as_of_date").over(window).alias("valid_to"),
        "plan.*",
        (version_end - F.col("place")).alias("snapshots"),
    )


def get_features_as_of(snapshots: DataFrame, as_of: date) -> DataFrame:
    """Return each customer's latest row on or before ``as_of``, with its ``age_days``."""
    eligible_df = snapshots.filter(F.col("as_of_date") <= as_of)
    latest_df = keep_last(eligible_df, ["customer_id"], ["as_of_date"])
    return latest_df.withColumn("age_days", F.datediff(F.lit(as_of), "as_of_date"))


def get_features_before_events(snapshots: DataFrame, lead_days: int) -> DataFrame:
    """Return the customer's latest features from at least ``lead_days`` before each churn event.

    Events with no such snapshot are kept with null features. This is an as-of join implemented as
    a single window pass over each customer's history.
    """
    lookback_window = (
        Window.partitionBy("customer_id")
        .orderBy(F.unix_date("as_of_date"))
        .rangeBetween(Window.unboundedPreceding, -lead_days)
    )
    features = F.struct(F.col("as_of_date").alias("feature_date"), *FEATURES)
    latest_features = F.last(features).over(lookback_window)
    return (
        snapshots.withColumn("known", latest_features)
        .filter(has_churned())
        .select("customer_id", F.col("as_of_date").alias("churn_date"), "known.*")
    )
