"""End-to-end pipeline: load an extract into the warehouse, then build a feature snapshot."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from churnmart.functions.dates import resolve_as_of
from churnmart.plans.load import STRICT, full_reload
from churnmart.plans.snapshots import build_snapshot
from churnmart.progress import StepListener, log_step
from churnmart.schema import FACT
from churnmart.sources import catalog
from churnmart.sources.csv_files import read_extract
from churnmart.sources.feature_store import FeatureStore
from churnmart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

Stores = tuple[Warehouse, FeatureStore]


@dataclass(frozen=True)
class RunReport:
    as_of: date
    loaded_rows: int
    snapshot_rows: int


def open_stores(spark: SparkSession, root: str, named: bool = False) -> Stores:
    """Open the warehouse and the feature store under ``root``.

    If ``named`` is true, the tables they publish are registered in the catalog as ``dw.*`` and
    ``fs.*``.
    """
    warehouse = Warehouse(spark, f"{root}/dw")
    store = FeatureStore(spark, f"{root}/fs")
    if named:
        warehouse.log.followers.append(partial(catalog.show_warehouse, warehouse.files))
        store.log.followers.append(partial(catalog.show_snapshots, store.files))
    return warehouse, store


def run_pipeline(
    spark: SparkSession,
    source: str | DataFrame,
    root: str,
    as_of: str | date | None = None,
    tolerance: float = STRICT,
    run_id: str | None = None,
    on_step: StepListener = log_step,
    named: bool = True,
) -> RunReport:
    """Reload the warehouse under ``root``, then write its snapshot for ``as_of``.

    The two steps commit separately. If the load fails, no snapshot is built; if the snapshot
    fails, the load is not rolled back. An interrupted run can be retried without cleanup.

    Args:
        source: a path to CSV files, or an already parsed extract.
        tolerance: the fraction of rows that may be quarantined before the extract is rejected.
        run_id: identifies the run across retries. A retry skips the load if this run published the
            current warehouse version.
        named: whether to register the published tables in the catalog as ``dw.*`` and ``fs.*``.
    """
    as_of_date = resolve_as_of(spark, as_of)
    warehouse, store = open_stores(spark, root, named)
    if run_id is not None and warehouse.notes.get("run_id") == run_id:
        logger.info("run %s has already published its load", run_id)
        warehouse.log.announce()
        loaded_rows = warehouse.table(FACT).count()
    else:
        extract = (
            source if isinstance(source, DataFrame) else read_extract(spark, source)
        )
        load_report = full_reload(
            warehouse, extract, tolerance, {"run_id": run_id}, on_step
        )
        loaded_rows = load_report.accepted_rows
    snapshot_report = build_snapshot(warehouse.read(), store, as_of_date, on_step)
    return RunReport(as_of_date, loaded_rows, snapshot_report.rows)
