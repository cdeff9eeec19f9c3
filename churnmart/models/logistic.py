"""Ridge logistic regression of churn on standardised numeric and one-hot categorical features."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.functions.numbers import logistic
from churnmart.models.encoding import CODE_COLUMNS, Encoding
from churnmart.models.newton import NewtonSearch
from churnmart.operators.columns import literal_array
from churnmart.schema import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES, Table
from churnmart.session import cached, local_frame, repartition_evenly
from churnmart.sources.files import Folder

# Maximum number of terms for which the Hessian is small enough to use Newton's method.
MAX_NEWTON_TERMS = 400

PENALTIES = (0.0001, 0.001, 0.01, 0.1, 1.0)

TRIALS = Table(
    "tuning_trials",
    {
        "trial": "int",
        "penalty": "double",
        "train_rows": "bigint",
        "validation_rows": "bigint",
        "validation_loss": "double",
        "chosen": "boolean",
    },
)

_MODEL_FILE = "logistic.json"
_NON_CATEGORICAL_TERMS = ("intercept", *NUMERIC_FEATURES)


def model_terms(encoding: Encoding) -> list[tuple[str, str]]:
    """Return the ``(feature, value)`` pair for each weight. Non-indicators have an empty value."""
    categories = encoding.categories
    indicators = [
        (name, value) for name in CATEGORICAL_FEATURES for value in categories[name]
    ]
    return [(name, "") for name in _NON_CATEGORICAL_TERMS] + indicators


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model: its feature encoding, penalty and weights in :func:`model_terms` order."""

    encoding: Encoding
    penalty: float
    weights: Sequence[float]

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``risk``, the predicted probability. Null and unseen categories set no indicator."""
        weights = literal_array(self.weights, "double")
        encoded = self.encoding.encode(df).withColumn("weights", weights)
        return encoded.select(
            *df.columns, logistic(_log_odds(self.encoding)).alias("risk")
        )

    def odds_ratios(self) -> list[tuple[str, str, float]]:
        return [
            (*term, math.exp(w))
            for term, w in zip(model_terms(self.encoding), self.weights)
        ]

    def save(self, spark: SparkSession, path: str) -> None:
        Folder(spark, path).write_json(_MODEL_FILE, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        saved = Folder(spark, path).read_json(_MODEL_FILE)
        return cls(Encoding(**saved["encoding"]), saved["penalty"], saved["weights"])


def fit_logistic(
    train_df: DataFrame,
    penalties: Sequence[float],
    max_newton_terms: int = MAX_NEWTON_TERMS,
) -> list[LogisticModel]:
    """Fit one model per penalty on labelled rows, or return ``[]`` if either class is missing.

    Each model minimises the mean log loss plus ``penalty / 2`` times the sum of squared weights,
    excluding the intercept. A feature's indicators sum to nearly 1, which makes the problem
    ill-conditioned: L-BFGS needs hundreds of passes per penalty, while Newton's method needs fewer
    than ten for all penalties together. L-BFGS is only a fallback for when the Hessian is too big.
    """
    encoding = Encoding.fit(train_df)
    if not encoding.has_both_labels:
        return []
    solver = (
        _fit_newton
        if len(model_terms(encoding)) <= max_newton_terms
        else _fit_quasi_newton
    )
    encoded = (
        encoding.encode(train_df)
        .select("churn", *CODE_COLUMNS.values())
        .toDF("churn", *FEATURES)
    )
    with cached(repartition_evenly(encoded)) as design:
        solutions = solver(design, encoding, penalties)
    return [LogisticModel(encoding, *params) for params in zip(penalties, solutions)]


def tune_penalty(
    train_df: DataFrame,
    validation_df: DataFrame,
    penalties: Sequence[float] = PENALTIES,
) -> tuple[DataFrame, LogisticModel | None]:
    """Grid search the penalty, returning ``TRIALS`` and the model with the lowest validation loss.

    Ties are broken in favour of the larger penalty. Returns no trials and no model if the training
    set is missing either class or the validation set is empty.
    """
    validation_count = validation_df.count()
    models = fit_logistic(train_df, penalties) if validation_count else []
    if not models:
        return local_frame(train_df.sparkSession, [], TRIALS.ddl), None
    losses = _mean_log_losses(validation_df, models)
    _, best_model = min(
        zip(losses, models), key=lambda trial: (trial[0], -trial[1].penalty)
    )
    trials = [
        (
            trial_id,
            model.penalty,
            model.encoding.rows,
            validation_count,
            loss,
            model is best_model,
        )
        for trial_id, (model, loss) in enumerate(zip(models, losses), start=1)
    ]
    return local_frame(train_df.sparkSession, trials, TRIALS.ddl), best_model


def _indicator_offsets(encoding: Encoding) -> list[int]:
    """Return each categorical feature's offset from category code to weight index."""
    sizes = [len(encoding.categories[name]) for name in CATEGORICAL_FEATURES]
    return list(accumulate(sizes[:-1], initial=len(_NON_CATEGORICAL_TERMS) - 1))


def _log_odds(encoding: Encoding) -> Column:
    """Build the log odds expression for an encoded row, using its ``weights`` array column."""
    terms = ["weights[0]"]
    for index, name in enumerate(NUMERIC_FEATURES, start=1):
        terms.append(f"weights[{index}] * {CODE_COLUMNS[name]}")
    for offset, name in zip(_indicator_offsets(encoding), CATEGORICAL_FEATURES):
        terms.append(
            f"IF({CODE_COLUMNS[name]} = 0, 0, weights[{offset} + {CODE_COLUMNS[name]}])"
        )
    return F.expr(" + ".join(terms))


def _mean_log_losses(df: DataFrame, models: Sequence[LogisticModel]) -> list[float]:
    """Compute the mean log loss of models sharing an encoding, in one pass over labelled rows."""
    encoding = models[0].encoding
    weights = literal_array((model.weights for model in models), "array<double>")
    # Overflow-safe softplus, ln(1 + exp(x)), where x is the log odds against the true label.
    loss = F.expr("greatest(against, 0) + log1p(exp(-abs(against)))")
    mean_losses = (
        encoding.encode(df)
        .select(
            "churn",
            *CODE_COLUMNS.values(),
            F.posexplode(weights).alias("model", "weights"),
        )
        .withColumn("against", _log_odds(encoding) * (1 - 2 * F.col("churn")))
        .groupBy("model")
        .agg(F.avg(loss))
    )
    return [mean_loss for _, mean_loss in sorted(mean_losses.collect())]


def _fit_newton(
    design: DataFrame, encoding: Encoding, penalties: Sequence[float]
) -> list[list[float]]:
    n_terms = len(model_terms(encoding))
    initial_weights = np.zeros(n_terms)
    is_penalised = np.ones(n_terms)
    initial_weights[0] = math.log(encoding.churn_rate / (1 - encoding.churn_rate))
    is_penalised[0] = 0
    optimisers = [
        NewtonSearch(initial_weights, penalty * is_penalised) for penalty in penalties
    ]
    while unconverged := [optimiser for optimiser in optimisers if not optimiser.done]:
        weights = np.stack([optimiser.weights for optimiser in unconverged])
        for optimiser, sums in zip(
            unconverged, _derivative_sums(design, encoding, weights)
        ):
            loss, gradient, triangle = np.split(sums / encoding.rows, [1, 1 + n_terms])
            hessian = np.empty((n_terms, n_terms))
            hessian[np.triu_indices(n_terms)] = hessian.T[np.triu_indices(n_terms)] = (
                triangle
            )
            optimiser.advance(loss[0], gradient, hessian)
    return [optimiser.weights.tolist() for optimiser in optimisers]


def _derivative_sums(
    design: DataFrame, encoding: Encoding, weights: np.ndarray
) -> np.ndarray:
    """Sum the loss, gradient and upper triangle of the Hessian for each row of ``weights``.

    Each partition computes partial sums with matrix products, which Spark then adds element-wise.
    """
    n_models, n_terms = weights.shape
    n_dense = len(_NON_CATEGORICAL_TERMS)
    offsets = _indicator_offsets(encoding)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        upper_indices = np.triu_indices(n_terms)
        sums = np.zeros((n_models, 1 + n_terms + len(upper_indices[0])))
        for batch in batches:
            columns = [column.to_numpy() for column in batch.columns]
            label = columns[0]
            x = np.zeros((batch.num_rows, n_terms))
            x[:, :n_dense] = np.column_stack(
                [np.ones(batch.num_rows), *columns[1:n_dense]]
            )
            for offset, codes in zip(offsets, columns[n_dense:]):
                known_rows = np.flatnonzero(codes)
                x[known_rows, offset + codes[known_rows]] = 1
            for model_index, log_odds in enumerate(weights @ x.T):
                log_normaliser = np.logaddexp(0, log_odds)
                risk = np.exp(log_odds - log_normaliser)
                weighted_x = x * np.sqrt(risk * (1 - risk))[:, None]
                sums[model_index, 0] += (log_normaliser - label * log_odds).sum()
                sums[model_index, 1 : 1 + n_terms] += (risk - label) @ x
                sums[model_index, 1 + n_terms :] += (weighted_x.T @ weighted_x)[
                    upper_indices
                ]
        yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})

    partial_sums = design.mapInArrow(sum_partition, "cell bigint, total double")
    totals = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    return totals.sort_by("cell")["total"].to_numpy().reshape(n_models, -1)


def _fit_quasi_newton(
    design: DataFrame, encoding: Encoding, penalties: Sequence[float]
) -> list[list[float]]:
    # OneHotEncoder drops the last category, so remap the "unknown" code to the last index.
    sizes = {
        name: len(values) for name, values in encoding.categories.items() if values
    }
    indexed = design.withColumns(
        {name: F.pmod(F.col(name) - 1, F.lit(size + 1)) for name, size in sizes.items()}
    )
    for name, size in sizes.items():
        indexed = indexed.withMetadata(
            name, {"ml_attr": {"type": "nominal", "num_vals": size + 1}}
        )
    indicators = [f"{name}_indicators" for name in sizes]
    encoder = OneHotEncoder(inputCols=[*sizes], outputCols=indicators)
    encoded = encoder.fit(indexed).transform(indexed)
    assembler = VectorAssembler(
        inputCols=[*NUMERIC_FEATURES, *indicators], outputCol="features"
    )
    vectors = assembler.transform(encoded)
    estimator = LogisticRegression(
        labelCol="churn", standardization=False, tol=1e-12, maxIter=2000
    )
    models = (estimator.setRegParam(penalty).fit(vectors) for penalty in penalties)
    return [
        [model.intercept, *model.coefficients.toArray().tolist()] for model in models
    ]
