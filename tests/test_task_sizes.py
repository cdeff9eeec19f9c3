"""Tests that larger inputs increase task count rather than task size. All data is synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from churnmart import session
from churnmart.models import explanations
from churnmart.plans.snapshots import backfill
from churnmart.registry import QUERIES
from churnmart.schema import FEATURES, FEED, LINE_ARCHIVE, SCORECARD_RULES, SNAPSHOT
from churnmart.streaming import customers
from churnmart.streaming.feed_health import QualityWindows
from tests import support
from tests.awkward_data import make_edge_case_tables

NUM_CUSTOMERS = 1000
NUM_MONTHS = 6
TASK_ROWS = 200


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    customer_months = [
        (n, f"{n // NUM_MONTHS}", 1 + n % NUM_MONTHS)
        for n in range(NUM_CUSTOMERS * NUM_MONTHS)
    ]
    lines = support.format_csv_lines(
        [support.make_raw_customer("a"), support.make_raw_customer("b")]
    )
    tables = {
        SNAPSHOT.name: [
            support.make_wide_row(
                customer_id,
                as_of_date=date(2024, month, 28),
                tenure=n % 7,
                churn=n % 7 // 6,
            )
            for n, customer_id, month in customer_months
        ],
        FEED.name: [
            support.make_feed_row(n, customer_id, month, contract=f"{n % 5}")
            for n, customer_id, month in customer_months
        ],
        LINE_ARCHIVE.name: [
            {"file_name": "a.csv", "line_no": n, "raw_line": line}
            for n, line in enumerate(lines)
        ],
        SCORECARD_RULES.name: make_edge_case_tables()[SCORECARD_RULES.name],
    }
    return support.write_tables(tmp_path_factory.mktemp("task_sizes"), tables)


@pytest.fixture
def tables_are_large(spark, monkeypatch):
    """Simulate large tables: Spark would read each in one task, exceeding the per-task limits."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", TASK_ROWS, raising=False)
    monkeypatch.setattr(session, "BYTES_PER_TASK", 8192, raising=False)
    min_parallelism_conf = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with support.settings(spark, min_parallelism_conf):
        yield


def count_rows_per_partition(df) -> list[int]:
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.fixture
def training_tasks(tables_are_large, monkeypatch) -> list[int]:
    """Record the row count of each training partition passed to GBTClassifier.fit."""
    original_fit = GBTClassifier.fit
    partition_sizes = []

    def measure_and_fit(estimator, train_df):
        partition_sizes.extend(count_rows_per_partition(train_df))
        return original_fit(estimator, train_df)

    monkeypatch.setattr(GBTClassifier, "fit", measure_and_fit)
    return partition_sizes


def test_small_tasks_keeps_stricter_limits_and_restores_conf(spark):
    split_size_key = "spark.sql.files.maxPartitionBytes"
    with support.settings(spark, {split_size_key: "2MB"}):
        original_conf = spark.conf.getAll
        with pytest.raises(support.InjectedFailure), session.small_tasks(
            spark, rows=10**9
        ):
            overridden_conf = spark.conf.getAll
            with session.small_tasks(spark):
                assert spark.conf.get(split_size_key) == "2MB"
            assert spark.conf.getAll == overridden_conf != original_conf
            raise support.InjectedFailure
        assert spark.conf.getAll == original_conf


def test_trees_are_fitted_on_all_rows_in_small_tasks(spark, data_dir, training_tasks):
    assert (
        QUERIES["churn_train_and_score"](spark, data_dir).count() == 3 * NUM_CUSTOMERS
    )
    assert sum(training_tasks) == (NUM_MONTHS - 3) * NUM_CUSTOMERS
    assert max(training_tasks) <= TASK_ROWS


def test_training_and_explanations_run_in_small_tasks(
    spark, data_dir, training_tasks, monkeypatch
):
    partition_sizes = []

    def checkpoint_and_measure(df):
        checkpointed_df = session.checkpoint(df)
        partition_sizes.extend(count_rows_per_partition(checkpointed_df))
        return checkpointed_df

    monkeypatch.setattr(explanations, "checkpoint", checkpoint_and_measure)
    assert QUERIES["churn_tree_explanations"](
        spark, data_dir
    ).count() == NUM_CUSTOMERS * len(FEATURES)
    assert max(partition_sizes) <= TASK_ROWS
    assert max(training_tasks) <= TASK_ROWS


@pytest.mark.parametrize(
    "name, job",
    [
        ("stream_churn_totals", customers.ChurnTotals),
        ("stream_customer_upsert", customers.CustomerUpsert),
        ("stream_quality_windows", QualityWindows),
        ("stream_risk_scoring", customers.RiskScoring),
        ("stream_plan_changes", customers.PlanChanges),
    ],
)
def test_feed_is_replayed_in_small_tasks(
    spark, data_dir, tables_are_large, monkeypatch, name, job
):
    original_apply = job.apply
    batch_partition_sizes = []

    def measure_and_apply(self, batch_df, batch_id):
        batch_partition_sizes.append(count_rows_per_partition(batch_df))
        original_apply(self, batch_df, batch_id)

    monkeypatch.setattr(job, "apply", measure_and_apply)
    monkeypatch.setattr(
        "churnmart.streaming.replay.ROWS_PER_TASK", TASK_ROWS, raising=False
    )
    support.assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)
    assert len(batch_partition_sizes) == 3
    assert sum(map(sum, batch_partition_sizes)) == NUM_MONTHS * NUM_CUSTOMERS
    assert max(map(max, batch_partition_sizes)) <= 2 * TASK_ROWS


@pytest.mark.parametrize(
    "name",
    [
        "stream_customer_upsert",
        "stream_quality_windows",
        "stream_risk_scoring",
        "stream_plan_changes",
    ],
)
def test_row_group_is_split_into_deliveries_without_sorting(
    spark, data_dir, monkeypatch, name
):
    assert pq.read_metadata(f"{data_dir}/{FEED.name}.parquet").num_row_groups == 1
    original_parquet = DataFrameWriter.parquet
    sort_flags = []

    def inspect_and_write(writer, path, **options):
        if "/pending" in path:
            plan = support.get_query_plan(writer._df)
            # Spark adds an implicit sort to partitioned writes and round-robin repartitions.
            sort_flags.append(
                "partitionBy" in options or "Exchange" in plan or "Sort" in plan
            )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", inspect_and_write)
    support.assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)
    assert set(sort_flags) == {False}


@pytest.mark.parametrize(
    "switch",
    ["spark.sql.adaptive.enabled", "spark.sql.adaptive.coalescePartitions.enabled"],
)
@pytest.mark.parametrize(
    "name", ["stream_quality_windows", "stream_risk_scoring", "stream_plan_changes"]
)
def test_batches_are_sorted_in_small_tasks_without_aqe_coalescing(
    spark, data_dir, monkeypatch, tmp_path, name, switch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", TASK_ROWS)
    with support.settings(
        spark, {switch: "false", "spark.sql.shuffle.partitions": "1"}
    ):
        original_conf = spark.conf.getAll
        support.assert_matches_sql(
            QUERIES[name](spark, data_dir, str(tmp_path)), name, data_dir
        )
        assert spark.conf.getAll == original_conf
    rows_per_task = Counter()
    for write_dir in tmp_path.glob("*/data/write_id=*"):
        for path in write_dir.rglob("part-*.parquet"):
            task_id = path.name.split("-")[1]
            rows_per_task[write_dir, task_id] += pq.read_metadata(path).num_rows
    assert max(rows_per_task.values()) <= 2 * TASK_ROWS


@pytest.mark.parametrize("name", ["stream_plan_changes", "stream_customer_upsert"])
def test_read_requires_no_sort_after_small_final_delivery(spark, tmp_path, name):
    feed_rows = [
        support.make_feed_row(n, f"{n // 2}", 1 + n % 2, contract=f"{n}")
        for n in range(6 * NUM_CUSTOMERS)
    ]
    feed_rows.append(
        support.make_feed_row(len(feed_rows), "0", NUM_MONTHS, contract="last")
    )
    input_dir = support.write_tables(tmp_path, {FEED.name: feed_rows})
    result_df = QUERIES[name](spark, input_dir)
    support.assert_matches_sql(result_df, name, input_dir)
    assert "Sort" not in support.get_query_plan(result_df)
