"""Train, save, load and score with a gradient-boosted tree churn model."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.functions.numbers import logistic
from churnmart.models.encoding import CODE_COLUMNS, Encoding
from churnmart.models.evaluation import compute_quality_metrics
from churnmart.models.scorecard import POINTS_PER_LOG_ODDS
from churnmart.operators.labels import label_counts, filter_labelled
from churnmart.session import (
    cached,
    shared_folder,
    small_tasks,
    repartition_by_row_count,
)
from churnmart.sources.files import Folder

# MLlib's GBT margin is half the log odds.
LOG_ODDS_PER_MARGIN = 2

_CARD_FILE = "card.json"
_METRICS_FILE = "metrics.json"
_MIN_PROBABILITY = 1e-15


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient boosting.

    ``learning_rate`` is the fraction of a Newton step that each tree takes at the mean churn rate.
    Each level of each tree requires a pass over the training data. Churn is rare, so deep trees and
    small leaves tend to overfit.
    """

    trees: int = 16
    depth: int = 2
    learning_rate: float = 0.3
    bins: int = 32
    min_leaf_share: float = 0.03
    seed: int = 7


@dataclass(frozen=True)
class BoostedModel:
    """A saved model. ``card`` is the model card, with its settings and holdout metrics."""

    path: str
    encoding: Encoding
    ensemble: GBTClassificationModel
    card: dict[str, Any]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedModel:
        folder = Folder(spark, path)
        card = folder.read_json(_CARD_FILE)
        if folder.exists(_METRICS_FILE):
            card["held_out_metrics"] = folder.read_json(_METRICS_FILE)
        ensemble = GBTClassificationModel.load(f"{path}/ensemble")
        return cls(str(path), Encoding(**card["encoding"]), ensemble, card)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``risk``, the predicted churn probability, which depends only on the 19 features."""
        predictions = self.ensemble.transform(_with_feature_vectors(df, self.encoding))
        log_odds = LOG_ODDS_PER_MARGIN * vector_to_array(F.col("rawPrediction"))[1]
        return predictions.select(*df.columns, logistic(log_odds).alias("risk"))

    def with_metrics(self, scored: DataFrame) -> BoostedModel:
        """Compute metrics from this model's scored holdout data and save them with the model."""
        metrics = _compute_metrics(scored)
        Folder(scored.sparkSession, self.path).write_json(_METRICS_FILE, metrics)
        return replace(self, card=self.card | {"held_out_metrics": metrics})


def train_boosted_model(
    train_df: DataFrame,
    holdout_df: DataFrame | None,
    path: str,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedModel | None:
    """Train a ``churn`` model on the labelled rows of ``train_df``, then save and reload it.

    ``holdout_df`` is used only for metrics. Callers that already persist holdout scores can pass
    None and call :meth:`BoostedModel.with_metrics` with those scores. The model card is written
    after the ensemble, so its presence marks a complete model. Returns None unless the training
    data contains both classes.
    """
    spark = train_df.sparkSession
    train_df = filter_labelled(train_df)
    encoding = Encoding.fit(train_df, commonest=settings.bins - 1)
    if not encoding.has_both_labels:
        return None

    shared_folder(spark)
    # MLlib scales the raw gradient by its step size. With imbalanced classes the loss is flat and
    # the default 0.1 would need hundreds of trees, so divide the step by the loss curvature.
    curvature = 8 * encoding.churn_rate * (1 - encoding.churn_rate)
    estimator = GBTClassifier(
        labelCol="churn",
        maxIter=settings.trees,
        maxDepth=settings.depth,
        maxBins=max(settings.bins, *map(encoding.n_codes, encoding.categories)),
        minWeightFractionPerNode=settings.min_leaf_share,
        stepSize=min(settings.learning_rate / curvature, 1.0),
        seed=settings.seed,
    )
    vectors = _with_feature_vectors(train_df, encoding).select("churn", "features")
    # MLlib caches each partition as blocks of objects, which a single task rereads on every pass.
    with small_tasks(spark), cached(
        repartition_by_row_count(vectors, encoding.rows)
    ) as examples:
        ensemble = estimator.fit(examples)

    ensemble.save(f"{path}/ensemble")
    card = {"settings": asdict(settings), "encoding": asdict(encoding)}
    Folder(spark, path).write_json(_CARD_FILE, card)
    model = BoostedModel.load(spark, path)
    return model if holdout_df is None else model.with_metrics(model.score(holdout_df))


def _with_feature_vectors(df: DataFrame, encoding: Encoding) -> DataFrame:
    """Add ``features``, marking categorical features as nominal so trees use categorical splits.

    MLlib only reads this metadata on doubles, and rejects more categories than training rows.
    """
    nominal_metadata = {
        name: {"ml_attr": {"type": "nominal", "num_vals": encoding.n_codes(name)}}
        for name in encoding.categories
        if 1 < encoding.n_codes(name) <= encoding.rows
    }
    feature_cols = [
        F.col(code_col)
        .cast("double")
        .alias(code_col, metadata=nominal_metadata.get(name))
        for name, code_col in CODE_COLUMNS.items()
    ]
    assembler = VectorAssembler(
        inputCols=[*CODE_COLUMNS.values()], outputCol="features"
    )
    return assembler.transform(encoding.encode(df).select(*df.columns, *feature_cols))


def _compute_metrics(scored: DataFrame) -> dict:
    """Compute the scorecard metrics after converting log odds to integer points."""
    log_p_churn, log_p_retained = (
        F.ln(F.greatest(probability, F.lit(_MIN_PROBABILITY)))
        for probability in (F.col("risk"), 1 - F.col("risk"))
    )
    points = F.round((log_p_churn - log_p_retained) * POINTS_PER_LOG_ODDS).alias(
        "points"
    )
    histogram = filter_labelled(scored).groupBy(points).agg(*label_counts("labelled"))
    return compute_quality_metrics(histogram, by=[]).first().asDict()
