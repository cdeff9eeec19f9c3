"""Entry points for running the load jobs on a directory of input tables.

The input directory is never modified. Jobs that write to a warehouse or feature store run on a copy
in a new workspace and return the resulting published data.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext, suppress
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.errors import RejectedInputError
from churnmart.functions.numbers import sum_amounts
from churnmart.functions.text import missing_to_null
from churnmart.operators.changes import compare_versions, count_changes
from churnmart.operators.cleaning import clean, clean_validated, is_sound, parse_fields
from churnmart.operators.columns import union_all
from churnmart.operators.csv_lines import number_records
from churnmart.operators.dedup import keep_first
from churnmart.operators.dimensions import (
    UnmappedRowsError,
    attach_keys,
    distinct_members,
    count_key_usage,
    list_members,
    require_mapped,
    star_join,
    assign_surrogate_keys,
)
from churnmart.operators.feed import (
    ARRIVAL_ORDER,
    arrival_position,
    is_late,
    select_distinct_messages,
    sound_rows,
)
from churnmart.operators.timeline import Timeline, latest_snapshot
from churnmart.plans import snapshots
from churnmart.plans.pipeline import open_stores, run_pipeline
from churnmart.schema import (
    CUSTOMER_COLUMNS,
    DEMOGRAPHICS,
    FACT,
    SERVICE_BUNDLE,
    SERVICE_FLAGS,
    SNAPSHOT,
    SURROGATE_KEYS,
)
from churnmart.session import checkpoint, new_workspace, run_concurrently
from churnmart.sources import catalog
from churnmart.sources.csv_files import (
    Deliveries,
    NoUsableFileError,
    read_extract,
    restore_files,
)
from churnmart.sources.dataset import Dataset

logger = logging.getLogger(__name__)


def extract_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename, cast and repair the extract's columns, and flag whether each row is valid."""
    cleaned = clean(
        Dataset(spark, data_dir).extract().withColumn("is_sound", is_sound())
    )
    return cleaned.select("src_pos", *CUSTOMER_COLUMNS, "total_source", "is_sound")


def customer_dimension_first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from the feed, keeping each customer's first row."""
    columns = ("customer_id", "message_id", *DEMOGRAPHICS)
    cleaned = clean(Dataset(spark, data_dir).feed()).select(*columns, "received_at")
    return keep_first(cleaned, ["customer_id"], ARRIVAL_ORDER).select(*columns)


def service_bundle_dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to distinct service flag combinations in order of first arrival."""
    messages = select_distinct_messages(
        Dataset(spark, data_dir).feed(), "received_at", *SERVICE_FLAGS
    ).select(arrival_position().alias("arrival"), *map(missing_to_null, SERVICE_FLAGS))
    bundles = distinct_members(
        messages, SERVICE_FLAGS, "arrival", F.count("*").alias("messages")
    )
    return assign_surrogate_keys(bundles, SERVICE_BUNDLE.key)


def surrogate_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the four surrogate keys for each feed message in the stored dimensions."""
    dataset = Dataset(spark, data_dir)
    keyed = attach_keys(
        clean(dataset.feed()), dataset.dimensions(), spread_by="message_id"
    )
    return select_distinct_messages(keyed, "customer_id", *SURROGATE_KEYS)


def unmapped_rows_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract rows that would fail a fact load because a dimension has no match."""
    dataset = Dataset(spark, data_dir)
    keyed = attach_keys(
        clean(dataset.extract()), dataset.dimensions(), spread_by="src_pos"
    )
    try:
        require_mapped(keyed)
        unmapped, count = keyed.limit(0), 0
    except UnmappedRowsError as error:
        unmapped, count = error.rows, error.count
    return unmapped.select(
        "src_pos",
        "customer_id",
        *SURROGATE_KEYS,
        sum(F.isnull(key).cast("int") for key in SURROGATE_KEYS).alias("unmapped_keys"),
        F.lit(count).cast("bigint").alias("unmapped_rows"),
    )


def warehouse_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse and feature store into the catalog and describe the seven tables."""
    dataset = Dataset(spark, data_dir)
    tables = {**dataset.star(), SNAPSHOT.name: dataset.snapshots()}
    with catalog.CATALOG_LOCK:
        catalog.bootstrap(spark, new_workspace(spark, "warehouse_bootstrap"), tables)
        return catalog.describe_tables(spark)


def snapshot_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the next snapshot: how many customers it would add, remove or change per column.

    A column that changes for nearly every customer suggests an upstream data issue.
    """
    dataset = Dataset(spark, data_dir)
    latest = latest_snapshot(dataset.snapshots())
    upcoming = star_join(dataset.star())
    return count_changes(compare_versions(latest, upcoming, ["customer_id"]))


class DrillInterrupt(Exception):
    """An injected failure used to test recovery."""


@contextmanager
def _log_and_suppress(
    refusal: type[RejectedInputError] = RejectedInputError,
) -> Iterator[None]:
    try:
        yield
    except refusal as error:
        logger.warning("refused: %s", error)


def _restore_csv_files(spark: SparkSession, data_dir: str, root: str) -> str:
    csv_dir = f"{root}/csv"
    restore_files(Dataset(spark, data_dir).line_archive(), csv_dir)
    return csv_dir
