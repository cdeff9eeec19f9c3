"""Ranking and calibration metrics for churn scores.

All metrics are computed from a *score histogram*: ``labelled`` and ``churned`` counts per distinct
score. A scorecard's rules bound the number of distinct scores, so exact ranking statistics do not
require sorting the customers, and the window functions below run over a few hundred rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnmart.models.scorecard import Scorecard, points_to_risk
from churnmart.operators.columns import temp_column_name, union_all
from churnmart.operators.labels import label_counts, filter_labelled
from churnmart.schema import Table
from churnmart.session import checkpoint, local_frame

CALIBRATION = Table(
    "risk_calibration",
    {
        "model_version": "string",
        "points": "bigint",
        "labelled": "bigint",
        "observed_rate": "double",
        "calibrated_risk": "double",
    },
)

_MIN_PROBABILITY = 1e-15

# With more scorecards per scan, the generated method exceeds the JVM's JIT compilation size limit
# and runs ten times slower.
_CARDS_PER_SCAN = 3


def compute_score_histogram(
    df: DataFrame, scorecards: Sequence[Scorecard], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the score histogram of the labelled rows for each scorecard."""

    def score_batch(batch: Sequence[Scorecard]) -> DataFrame:
        scored, score_structs = filter_labelled(df), []
        for scorecard in batch:
            points_col = temp_column_name("points")
            scored = scorecard.with_points(scored, points_col)
            version = F.lit(scorecard.version).cast("string").alias("model_version")
            score_structs.append(F.struct(version, F.col(points_col).alias("points")))
        return scored.select(*by, "churn", F.inline(F.array(*score_structs)))

    starts = range(0, len(scorecards), _CARDS_PER_SCAN)
    scored_batches = (
        score_batch(scorecards[start : start + _CARDS_PER_SCAN]) for start in starts
    )
    return (
        union_all(scored_batches)
        .filter("model_version IS NOT NULL")
        .groupBy("model_version", *by, "points")
        .agg(*label_counts("labelled"))
    )


def compute_quality_metrics(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact AUC (ties count as half), mean risk, Brier score and log loss per group."""
    churned = F.col("churned").cast("double")
    retained = F.expr("double(labelled - churned)")
    p_churn = points_to_risk(F.col("points"))
    p_retain = points_to_risk(-F.col("points"))
    cumulative_retained = F.sum(retained).over(
        Window.partitionBy(*by).orderBy("points")
    )

    def weighted_mean(if_churned: Column, if_retained: Column) -> Column:
        return F.sum(churned * if_churned + retained * if_retained) / F.sum("labelled")

    def log_loss(probability: Column) -> Column:
        return -F.ln(F.greatest(probability, F.lit(_MIN_PROBABILITY)))

    concordant_pairs = F.sum(churned * F.col("outranked"))
    return (
        histogram.withColumn("outranked", cumulative_retained - retained / 2)
        .groupBy(*by)
        .agg(
            F.sum("labelled").alias("labelled"),
            F.sum("churned").alias("churned"),
            F.try_divide(concordant_pairs, F.sum(churned) * F.sum(retained)).alias(
                "auc"
            ),
            weighted_mean(p_churn, p_churn).alias("mean_risk"),
            weighted_mean(p_retain * p_retain, p_churn * p_churn).alias("brier"),
            weighted_mean(log_loss(p_churn), log_loss(p_retain)).alias("log_loss"),
        )
    )


def compute_threshold_curve(histogram: DataFrame) -> DataFrame:
    """Compute counts, precision, recall and lift per model for rows at or above each cut-off."""
    model_window = Window.partitionBy("model_version")
    cumulative_window = model_window.orderBy(F.desc("points"))
    curve = histogram.select(
        "model_version",
        F.col("points").alias("cutoff"),
        F.sum("labelled").over(cumulative_window).alias("flagged"),
        F.sum("churned").over(cumulative_window).alias("caught"),
        F.sum("labelled").over(model_window).alias("all_rows"),
        F.sum("churned").over(model_window).alias("all_churned"),
    )
    precision = F.col("caught") / F.col("flagged")
    return curve.withColumns(
        {
            "hit_rate": precision,
            "recall": F.try_divide("caught", "all_churned"),
            "lift": F.try_divide(precision, F.col("all_churned") / F.col("all_rows")),
        }
    ).drop("all_rows", "all_churned")


def recalibrate(histogram: DataFrame) -> DataFrame:
    """Fit an isotonic (non-decreasing) regression of churn rate on points for a single model."""
    rates = checkpoint(
        histogram.withColumns(
            {
                "observed_rate": F.expr("churned / labelled"),
                "score": F.col("points").cast("double"),
            }
        )
    )
    if rates.isEmpty():
        return local_frame(rates.sparkSession, [], CALIBRATION.ddl)
    isotonic = IsotonicRegression(
        featuresCol="score",
        labelCol="observed_rate",
        weightCol="labelled",
        predictionCol="calibrated_risk",
    )
    return isotonic.fit(rates).transform(rates).select(*CALIBRATION.columns)
