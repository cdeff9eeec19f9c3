"""Model training and scoring with a time-based holdout to prevent data leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnmart.models.boosting import train_boosted_model
from churnmart.operators.timeline import Timeline, next_snapshot_value
from churnmart.schema import Table
from churnmart.session import checkpoint
from churnmart.sources.publishing import PublishedTable

HELD_OUT_DATES = 3

PREDICTIONS = Table(
    "churn_predictions",
    {"as_of_date": "date", "customer_id": "string", "churn": "int", "risk": "double"},
)


def split_by_time(
    df: DataFrame, timeline: Timeline | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return training and holdout sets, holding out the last ``HELD_OUT_DATES`` timeline dates."""
    holdout_timeline = Timeline((timeline or Timeline.of(df)).dates[-HELD_OUT_DATES:])
    as_of_date = F.col("as_of_date")
    return df.filter(as_of_date < holdout_timeline.earliest), df.filter(
        holdout_timeline.includes("as_of_date")
    )


def train_and_score(snapshots_df: DataFrame, output_dir: str) -> DataFrame:
    """Train on same-snapshot churn labels and write the predicted ``risk`` of each holdout row."""
    return _predict_held_out(*split_by_time(snapshots_df), output_dir)


def forecast_next_date(snapshots_df: DataFrame, output_dir: str) -> DataFrame:
    """Predict whether active customers will churn on the next snapshot date.

    The dates just before the latest are scored, so each row's ``risk`` can be compared with its
    ``next_churn``. That label is null if the customer is absent or unlabelled on the next date.
    """
    timeline = Timeline.of(snapshots_df)
    examples_df = checkpoint(
        snapshots_df.withColumn("next_churn", next_snapshot_value("churn", timeline))
        .filter((F.col("churn") == 0) & (F.col("as_of_date") < timeline.latest))
        .drop("churn")
        .withColumnRenamed("next_churn", "churn")
    )
    predictions_df = _predict_held_out(
        *split_by_time(examples_df, Timeline(timeline.dates[:-1])), output_dir
    )
    return predictions_df.withColumnRenamed("churn", "next_churn")


def _predict_held_out(
    train_df: DataFrame, holdout_df: DataFrame, output_dir: str
) -> DataFrame:
    """Train and save a model and its holdout scores by date; return no rows if none can be fit."""
    model = train_boosted_model(train_df, None, f"{output_dir}/model")
    scores_table = PublishedTable(
        train_df.sparkSession, f"{output_dir}/scores", PREDICTIONS, "as_of_date"
    )
    if model is None:
        return scores_table.read(parts=[])
    scores_df = scores_table.write(model.score(holdout_df))
    model.with_metrics(scores_df)
    return scores_df
