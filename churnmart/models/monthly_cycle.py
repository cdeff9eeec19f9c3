"""Monthly pipeline: load an extract, store its snapshot, retrain on history and publish scores.

Each step reads the published output of the previous steps. If a step fails, downstream steps are
skipped and completed steps are not rolled back.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.models.boosting import BoostedModel, train_boosted_model
from churnmart.plans.load import STRICT
from churnmart.plans.pipeline import open_stores, run_pipeline
from churnmart.schema import SNAPSHOT, Table
from churnmart.sources.publishing import ManifestLog, PublishedTable

_CONTEXT_COLUMNS = ("as_of_date", "customer_id", "contract", "monthly_charges", "churn")
PUBLISHED_RISKS = Table(
    "published_risks",
    {name: SNAPSHOT.types[name] for name in _CONTEXT_COLUMNS}
    | {"risk": "double", "model_version": "string"},
)


class ModelRegistry:
    """Registry of the versioned models saved under ``root`` and their training dates."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._log = ManifestLog(spark, root)

    def new_path(self) -> str:
        return f"{self._log.root}/{uuid.uuid4().hex}"

    def register(self, model: BoostedModel, training_dates: Sequence[date]) -> str:
        """Assign the next version to a model saved at a path returned by :meth:`new_path`."""
        manifest = self._log.current()
        version = f"v{manifest.version + 1:04d}"
        folder = model.path.rpartition("/")[2]
        self._log.publish(
            manifest, {version: [folder]}, {version: list(map(str, training_dates))}
        )
        return version

    def load(self, version: str) -> BoostedModel:
        (folder,) = self._log.current().parts[version]
        return BoostedModel.load(self._spark, f"{self._log.root}/{folder}")

    def training_dates(self, version: str) -> list[date]:
        return list(map(date.fromisoformat, self._log.current().notes[version]))


@dataclass(frozen=True)
class CycleReport:
    """Summary of a monthly run.

    If the training data is missing either class, nothing is scored and ``model_version`` is None.
    """

    as_of: date
    loaded_rows: int
    model_version: str | None


def open_models(spark: SparkSession, root: str) -> tuple[ModelRegistry, PublishedTable]:
    """Open the model registry and the risk score table under ``root``."""
    risk_table = PublishedTable(
        spark, f"{root}/risks", PUBLISHED_RISKS, by_date="as_of_date"
    )
    return ModelRegistry(spark, f"{root}/models"), risk_table


def run_monthly_cycle(
    spark: SparkSession,
    source: str | DataFrame,
    root: str,
    as_of: str | date | None = None,
    tolerance: float = STRICT,
    run_id: str | None = None,
    named: bool = True,
) -> CycleReport:
    """Call :func:`~churnmart.plans.pipeline.run_pipeline`, then retrain and score the new snapshot.

    The model is trained on earlier snapshots only. The new extract's labels are used to compute its
    evaluation metrics.
    """
    result = run_pipeline(spark, source, root, as_of, tolerance, run_id, named=named)
    (_, store), (registry, risk_table) = open_stores(spark, root), open_models(
        spark, root
    )
    training_dates = [day for day in store.dates() if day < result.as_of]
    version = None
    if trained_model := train_boosted_model(
        store.read(training_dates), None, registry.new_path()
    ):
        version = registry.register(trained_model, training_dates)
        model = registry.load(version)
        scored = model.score(store.read([result.as_of])).withColumn(
            "model_version", F.lit(version)
        )
        model.with_metrics(risk_table.write(scored, clear=[result.as_of]))
    return CycleReport(result.as_of, result.loaded_rows, version)
