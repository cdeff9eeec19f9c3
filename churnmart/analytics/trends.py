"""Point-in-time trend features derived from each customer's snapshot history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnmart.functions.numbers import finite
from churnmart.operators.columns import sum_columns, any_of, conform_to_schema
from churnmart.operators.labels import has_churned
from churnmart.schema import REQUIRED_CATEGORIES, SERVICE_FLAGS, Table

TREND_FEATURES = Table(
    "customer_trend_features",
    {
        "as_of_date": "date",
        "customer_id": "string",
        "charge_change": "double",
        "mean_charge": "double",
        "plan_changes": "int",
        "days_since_change": "int",
        "services_dropped": "int",
        "earlier_churns": "int",
    },
)


def build_trend_features(snapshots: DataFrame, window_days: int = 180) -> DataFrame:
    """Build ``TREND_FEATURES`` per snapshot row, with no leakage from later rows or its own label.

    Changes are measured against the customer's previous row, regardless of its age, and a missing
    value does not count as a change. ``mean_charge`` and ``plan_changes`` cover the last
    ``window_days`` days, including the row's date. All windows share one shuffle and one sort.
    """
    window = Window.partitionBy("customer_id").orderBy("day")
    rolling_window = window.rangeBetween(1 - window_days, 0)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    previous = F.col("previous")
    changed = any_of(F.col(name) != previous[name] for name in REQUIRED_CATEGORIES)
    dropped = [
        (previous[name] == "Yes") & (F.col(name) != "Yes") for name in SERVICE_FLAGS
    ]
    last_change_day = F.max(F.when(F.col("changed"), F.col("day"))).over(window)
    features = (
        snapshots.withColumn("day", F.unix_date("as_of_date"))
        .withColumn("charge", finite("monthly_charges"))
        .withColumn(
            "previous", F.lag(F.struct("charge", *REQUIRED_CATEGORIES)).over(window)
        )
        .withColumn("changed", changed)
        .withColumn("charge_change", F.col("charge") - previous["charge"])
        .withColumn(
            "services_dropped",
            sum_columns(F.when(flag, 1).otherwise(0) for flag in dropped),
        )
        .withColumns(
            {
                "mean_charge": F.avg("charge").over(rolling_window),
                "plan_changes": F.count_if("changed").over(rolling_window),
                "days_since_change": F.col("day") - last_change_day,
                "earlier_churns": F.count_if(has_churned()).over(preceding_window),
            }
        )
    )
    return conform_to_schema(features, TREND_FEATURES)
