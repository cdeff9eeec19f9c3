"""Churn rates by plan, feature value, tenure and set of services."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnmart.functions.numbers import sum_amounts
from churnmart.operators.columns import sum_columns, melt
from churnmart.operators.labels import (
    has_churned,
    is_labelled,
    label_counts,
    filter_labelled,
)
from churnmart.schema import CATEGORICAL_FEATURES, SERVICE_FLAGS

CUBE_COLUMNS = ("contract", "payment_method", "internet_service")


def cube(wide_df: DataFrame) -> DataFrame:
    """Aggregate churn and revenue by every subset of ``CUBE_COLUMNS``; null means "all"."""
    base_agg = wide_df.groupBy(*CUBE_COLUMNS).agg(
        *label_counts("customers"),
        F.count_if(is_labelled()).alias("labelled"),
        sum_amounts("monthly_charges").alias("monthly_revenue"),
        sum_amounts(F.when(has_churned(), F.col("monthly_charges"))).alias(
            "lost_revenue"
        ),
    )
    # Pre-aggregating before the cube avoids expanding every customer row eight times.
    measures = [
        F.sum(name).alias(name) for name in base_agg.drop(*CUBE_COLUMNS).columns
    ]
    return (
        base_agg.cube(*CUBE_COLUMNS)
        .agg(*measures)
        .select(
            *CUBE_COLUMNS,
            "customers",
            "labelled",
            "churned",
            F.try_divide("churned", "labelled").alias("churn_rate"),
            "monthly_revenue",
            "lost_revenue",
        )
    )


def compute_churn_rates_by_feature(snapshots: DataFrame) -> DataFrame:
    """Compute churn rate per date and categorical value, and lift over that date's overall rate."""
    labelled_df = filter_labelled(snapshots)
    feature_cols = {name: F.col(name).cast("string") for name in CATEGORICAL_FEATURES}
    overall_rates = labelled_df.groupBy("as_of_date").agg(
        F.avg("churn").alias("overall_rate")
    )
    return (
        melt(
            labelled_df,
            ["as_of_date", "churn"],
            feature_cols,
            "feature",
            "feature_value",
        )
        .groupBy("as_of_date", "feature", "feature_value")
        .agg(*label_counts("customers"))
        .withColumn("churn_rate", F.col("churned") / F.col("customers"))
        .join(overall_rates, "as_of_date")
        .withColumn("lift", F.try_divide("churn_rate", "overall_rate"))
        .drop("overall_rate")
    )


def compute_survival_curve(snapshots: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival probability per contract and month of tenure.

    Every labelled row is one month at risk. The window runs over one row per month of tenure.
    """
    cumulative_window = Window.partitionBy("contract").orderBy("tenure")
    return (
        filter_labelled(snapshots)
        .filter("tenure >= 0")
        .groupBy("contract", "tenure")
        .agg(*label_counts("at_risk"))
        .withColumn("hazard", F.col("churned") / F.col("at_risk"))
        .withColumn("survival", F.product(1 - F.col("hazard")).over(cumulative_window))
    )


def find_frequent_service_sets(snapshots: DataFrame, min_percent: int = 2) -> DataFrame:
    """Find service sets present in at least ``min_percent`` of labelled rows, with churn rates.

    A row's services are encoded as one of 256 bitmasks, so a single count by mask replaces the
    repeated passes of general frequent itemset mining. All later steps work on at most 256 masks
    and their subsets.
    """
    bits = {name: 1 << index for index, name in enumerate(sorted(SERVICE_FLAGS))}
    mask = sum_columns(
        F.when(F.col(name) == "Yes", bit).otherwise(0) for name, bit in bits.items()
    )
    subset = F.col("subset")
    support_count = F.col("holders")
    itemsets = (
        filter_labelled(snapshots)
        .groupBy(mask.alias("held"))
        .agg(*label_counts("rows"))
        .withColumn("subset", F.explode(F.sequence(F.lit(0), "held")))
        .filter(subset.bitwiseAND(F.col("held")) == subset)
        .groupBy("subset")
        .agg(F.sum("rows").alias("holders"), F.sum("churned").alias("churned"))
    )
    total_rows = F.lit(filter_labelled(snapshots).count())
    service_names = [
        F.when(subset.bitwiseAND(bit) > 0, name) for name, bit in bits.items()
    ]
    is_frequent = support_count * 100 >= total_rows.cast("bigint") * min_percent
    return itemsets.filter((subset > 0) & is_frequent).select(
        F.concat_ws(",", *service_names).alias("services"),
        F.bit_count("subset").alias("set_size"),
        "holders",
        (support_count / total_rows).alias("support"),
        (F.col("churned") / support_count).alias("churn_rate"),
    )
