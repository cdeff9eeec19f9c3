"""Entry points for the scoring and modelling jobs, each run on a directory of input tables.

Models, scores and lists are written under ``root``, or to a new workspace if it is not set.
"""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from churnmart.models import evaluation, retention, training
from churnmart.models.alerts import RISK_ALERTS, build_risk_alerts
from churnmart.models.boosting import train_boosted_model
from churnmart.models.explanations import EXPLANATIONS, explain
from churnmart.models.hazards import estimate_hazard_ratios
from churnmart.models.lifetime_value import estimate_plan_lifetime_values
from churnmart.models.logistic import TRIALS, fit_logistic, tune_penalty
from churnmart.models.monthly_cycle import open_models, run_monthly_cycle
from churnmart.models.scorecard import (
    SCORES,
    current_scorecard,
    load_scorecards,
    reason_codes,
)
from churnmart.models.segments import (
    SEGMENT_PROFILES,
    assign_segments,
    segment_profiles,
)
from churnmart.operators.dedup import keep_last
from churnmart.operators.labels import filter_labelled
from churnmart.operators.timeline import latest_snapshot
from churnmart.plans.pipeline import open_stores
from churnmart.schema import FACT
from churnmart.session import local_frame, new_workspace
from churnmart.sources.csv_files import NoUsableFileError, restore_files
from churnmart.sources.dataset import Dataset
from churnmart.sources.publishing import PublishedTable, new_table


def risk_batch_scoring(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Score every snapshot with the current scorecard and write a date-partitioned table."""
    dataset = Dataset(spark, data_dir)
    scored = current_scorecard(dataset.scorecard_rules()).score(dataset.snapshots())
    return new_table(spark, SCORES, by_date="as_of_date", root=root).write(scored)


def risk_reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that most increase each customer's latest score."""
    dataset = Dataset(spark, data_dir)
    scorecard = current_scorecard(dataset.scorecard_rules())
    return reason_codes(latest_snapshot(dataset.snapshots()), scorecard)


def risk_alert_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backtest the current scorecard and write the resulting risk alerts with their outcomes."""
    dataset = Dataset(spark, data_dir)
    alerts = build_risk_alerts(
        current_scorecard(dataset.scorecard_rules()).score(dataset.snapshots())
    )
    return new_table(spark, RISK_ALERTS, root=root).write(alerts).drop("model_version")


def model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking and calibration metrics for each scorecard and snapshot date."""
    dataset = Dataset(spark, data_dir)
    scorecards = load_scorecards(dataset.scorecard_rules())
    histogram = evaluation.compute_score_histogram(
        dataset.snapshots(), scorecards, by=["as_of_date"]
    )
    return evaluation.compute_quality_metrics(
        histogram, ["model_version", "as_of_date"]
    )


def model_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of flagged customers and true positives at each score cut-off."""
    dataset = Dataset(spark, data_dir)
    scorecards = load_scorecards(dataset.scorecard_rules())
    return evaluation.compute_threshold_curve(
        evaluation.compute_score_histogram(dataset.snapshots(), scorecards)
    )


def risk_recalibration(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Fit and write a monotonic mapping from the current scorecard's points to observed churn."""
    dataset = Dataset(spark, data_dir)
    scorecard = current_scorecard(dataset.scorecard_rules())
    mapping = evaluation.recalibrate(
        evaluation.compute_score_histogram(dataset.snapshots(), [scorecard])
    )
    return (
        new_table(spark, evaluation.CALIBRATION, root=root)
        .write(mapping)
        .drop("model_version")
    )


def retention_call_list(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the active customers with the most monthly revenue at risk for each contract type."""
    dataset = Dataset(spark, data_dir)
    scorecard = current_scorecard(dataset.scorecard_rules())
    calls = retention.build_call_list(latest_snapshot(dataset.snapshots()), scorecard)
    published = new_table(
        spark, retention.CALL_LIST, by_date="as_of_date", root=root
    ).write(calls)
    return published.drop("as_of_date", "model_version")


def retention_action_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the offer with the highest expected retained revenue for each at-risk customer."""
    dataset = Dataset(spark, data_dir)
    scorecard = current_scorecard(dataset.scorecard_rules())
    return retention.choose_actions(latest_snapshot(dataset.snapshots()), scorecard)


def churn_train_and_score(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Train a boosted-tree model on older snapshots, save it, and score the latest snapshots."""
    root = root or new_workspace(spark, "churn_train_and_score")
    return training.train_and_score(Dataset(spark, data_dir).snapshots(), root)


def churn_next_date_forecast(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Predict which active customers will churn by the next snapshot."""
    root = root or new_workspace(spark, "churn_next_date_forecast")
    return training.forecast_next_date(Dataset(spark, data_dir).snapshots(), root)


def churn_tree_explanations(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Train a boosted-tree model and compute Shapley values for each customer's latest record."""
    snapshots = Dataset(spark, data_dir).snapshots()
    path = root or new_workspace(spark, "churn_tree_explanations")
    model = train_boosted_model(*training.split_by_time(snapshots), path)
    if model is None:
        return local_frame(spark, [], EXPLANATIONS.ddl)
    return explain(keep_last(snapshots, ["customer_id"], ["as_of_date"]), model)


def churn_logistic_fit(
    spark: SparkSession, data_dir: str, penalty: float = 0.001, root: str | None = None
) -> DataFrame:
    """Fit and save a logistic regression model, and return its coefficients as odds ratios."""
    ratios = []
    for model in fit_logistic(
        filter_labelled(Dataset(spark, data_dir).snapshots()), [penalty]
    ):
        model.save(spark, root or new_workspace(spark, "churn_logistic_fit"))
        ratios = model.odds_ratios()
    return local_frame(
        spark, ratios, "feature string, feature_value string, odds_ratio double"
    )


def churn_model_tuning(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Tune the logistic model's penalty on the latest snapshots; save the trials and best model."""
    train_df, validation_df = training.split_by_time(
        Dataset(spark, data_dir).snapshots()
    )
    trials, best_model = tune_penalty(
        filter_labelled(train_df), filter_labelled(validation_df)
    )
    root = root or new_workspace(spark, "churn_model_tuning")
    if best_model:
        best_model.save(spark, f"{root}/model")
    return PublishedTable(spark, f"{root}/trials", TRIALS).write(trials)


def churn_hazard_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly churn hazard ratios for price, age, contract and services."""
    ratios = estimate_hazard_ratios(Dataset(spark, data_dir).snapshots())
    return local_frame(spark, ratios.items(), "term string, hazard_ratio double")


def plan_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the discounted future revenue of a customer on each plan."""
    return estimate_plan_lifetime_values(Dataset(spark, data_dir).snapshots())


def customer_segments(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Group customers into six segments by tenure and spending, and write the segment profiles."""
    segmented = assign_segments(Dataset(spark, data_dir).table(FACT))
    new_table(spark, SEGMENT_PROFILES, root=root).write(segment_profiles(segmented))
    return segmented.select("customer_id", "segment")
