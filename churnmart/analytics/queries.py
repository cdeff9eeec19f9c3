"""Predefined analytical reports that run on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnmart.analytics import churn_rates, feature_stats, history, movements, sketches
from churnmart.analytics.outliers import find_charge_outliers
from churnmart.analytics.trends import TREND_FEATURES, build_trend_features
from churnmart.operators.dimensions import star_join
from churnmart.schema import FACT
from churnmart.sources.dataset import Dataset
from churnmart.sources.publishing import new_table


def customer_plan_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build and write an SCD Type 2 history of each customer's plans from the snapshots."""
    versions = history.build_plan_history(Dataset(spark, data_dir).snapshots())
    return new_table(spark, history.PLAN_HISTORY, root=root).write(versions)


def customer_trend_features(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write each date's charge changes, plan changes, dropped services and prior churn counts."""
    trends = build_trend_features(Dataset(spark, data_dir).snapshots())
    return new_table(spark, TREND_FEATURES, by_date="as_of_date", root=root).write(
        trends
    )


def features_before_churn(
    spark: SparkSession, data_dir: str, lead_days: int = 90
) -> DataFrame:
    """Look up point-in-time features from at least ``lead_days`` before each churn event."""
    return history.get_features_before_events(
        Dataset(spark, data_dir).snapshots(), lead_days
    )


def churn_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report churn and revenue by contract, payment method and internet service, with subtotals."""
    return churn_rates.cube(star_join(Dataset(spark, data_dir).star()))


def churn_rate_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the churn rate and lift of every categorical value on every date."""
    return churn_rates.compute_churn_rates_by_feature(
        Dataset(spark, data_dir).snapshots()
    )


def tenure_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival probability per contract and month of tenure."""
    return churn_rates.compute_survival_curve(Dataset(spark, data_dir).snapshots())


def frequent_service_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent combinations of services and the churn rate of each."""
    return churn_rates.find_frequent_service_sets(Dataset(spark, data_dir).snapshots())


def feature_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how strongly each feature separates churners from non-churners."""
    return feature_stats.compute_information_value(Dataset(spark, data_dir).snapshots())


def numeric_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the numeric features with each other and with churn on every date."""
    return feature_stats.compute_correlations(Dataset(spark, data_dir).snapshots())


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor how far each feature's distribution has drifted from the first snapshot."""
    return feature_stats.compute_psi(Dataset(spark, data_dir).snapshots())


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down revenue change into new, returned and lost customers and charge changes."""
    return movements.compute_revenue_movements(Dataset(spark, data_dir).snapshots())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many customers in each cohort are retained on each later date."""
    return movements.compute_cohort_retention(Dataset(spark, data_dir).snapshots())


def contract_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contract type transitions and customer drop-offs between consecutive snapshots."""
    return movements.count_contract_transitions(Dataset(spark, data_dir).snapshots())


def monthly_charge_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly charge outliers among customers with the same services."""
    return find_charge_outliers(Dataset(spark, data_dir).table(FACT))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per month, and estimate distinct customers per month, quarter and overall."""
    month_sketches = sketches.build_month_sketches(Dataset(spark, data_dir).feed())
    return sketches.estimate_distinct_customers(
        new_table(spark, sketches.MONTH_SKETCHES).write(month_sketches)
    )


def approx_customer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per date, and estimate the customer overlap between each pair of dates."""
    date_sketches = sketches.build_date_sketches(Dataset(spark, data_dir).snapshots())
    return sketches.estimate_customer_overlap(
        new_table(spark, sketches.DATE_SKETCHES).write(date_sketches)
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of tenure and charges on every date."""
    return sketches.estimate_feature_quantiles(Dataset(spark, data_dir).snapshots())


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters in every raw column, such as shared ids, in bounded memory."""
    return sketches.find_frequent_values(Dataset(spark, data_dir).feed())
