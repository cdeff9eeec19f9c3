"""Tests for streaming jobs under failures, duplicate deliveries and late-arriving corrections."""

from __future__ import annotations

import random
import re
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from churnmart.models.scorecard import current_scorecard
from churnmart.schema import FEED, LINE_ARCHIVE, Table
from churnmart.session import local_frame
from churnmart.sources.csv_files import restore_files
from churnmart.sources.keyed_table import KeyedTable
from churnmart.sources.publishing import ManifestLog, PublishedTable
from churnmart.streaming.csv_ingest import CsvIngest
from churnmart.streaming.customers import (
    ChurnTotals,
    CustomerUpsert,
    PlanChanges,
    RiskScoring,
)
from churnmart.streaming.feed_health import QualityWindows
from churnmart.streaming.job import append_once
from tests.support import (
    InjectedFailure,
    assert_matches_sql,
    format_csv_lines,
    make_feed_row,
    get_query_plan,
    make_raw_customer,
    collect_sorted_rows,
    settings,
    write_csv,
    write_parquet,
)

FEED_JOBS = {
    "stream_churn_totals": ChurnTotals,
    "stream_customer_upsert": CustomerUpsert,
    "stream_plan_changes": PlanChanges,
    "stream_quality_windows": QualityWindows,
    "stream_risk_scoring": RiskScoring,
}


def run_with_crashes(job_factory, landing_dir, monkeypatch):
    """Process one file per batch, crashing and restarting after each table's second publish."""
    original_publish = ManifestLog.publish
    publish_counts = Counter()

    def publish_and_crash(log, *args):
        original_publish(log, *args)
        publish_counts[log.root] += 1
        if publish_counts[log.root] == 2:
            raise InjectedFailure("crash after publishing")

    monkeypatch.setattr(ManifestLog, "publish", publish_and_crash)
    for crash_count in range(4):
        job = job_factory()
        try:
            job.start(landing_dir, max_files_per_batch=1).awaitTermination()
        except StreamingQueryException as exc:
            assert "crash after publishing" in str(exc)
        else:
            assert crash_count > 0
            return job
    raise AssertionError("the job never finished")


def deliver_and_process(job, landing_dir, file_stem: str, rows):
    write_parquet(landing_dir / f"{file_stem}.parquet", FEED, rows)
    job.start(landing_dir).awaitTermination()
    return job.result()


@pytest.mark.parametrize("name", FEED_JOBS)
def test_result_is_unaffected_by_crashes_and_row_order(
    spark, awkward, tmp_path, monkeypatch, name
):
    rows = pq.read_table(f"{awkward.folder}/{FEED.name}.parquet").to_pylist()
    random.Random(5).shuffle(rows)
    for part in range(3):
        write_parquet(tmp_path / "landing" / f"{part}.parquet", FEED, rows[part::3])
    job_class = FEED_JOBS[name]
    scorecard_args = (
        [current_scorecard(awkward.scorecard_rules())]
        if job_class is RiskScoring
        else []
    )
    job = run_with_crashes(
        lambda: job_class(spark, tmp_path / "job", *scorecard_args),
        tmp_path / "landing",
        monkeypatch,
    )
    assert_matches_sql(job.result(), name, awkward.folder)


def test_csv_records_and_rejects_are_stored_exactly_once(spark, tmp_path, monkeypatch):
    lines = format_csv_lines(
        [
            make_raw_customer("a"),
            make_raw_customer("a"),
            make_raw_customer("b", tenure="?"),
        ]
    )
    write_csv(tmp_path / "landing" / "1.csv", lines)
    write_csv(tmp_path / "landing" / "2.csv", [*lines[:2], "cut,off"])
    write_csv(tmp_path / "landing" / "3.csv", ["no,header"])
    job = run_with_crashes(
        lambda: CsvIngest(spark, tmp_path / "job"), tmp_path / "landing", monkeypatch
    )
    assert collect_sorted_rows(job.result(), "file_name") == [
        ("1.csv",),
        ("1.csv",),
        ("2.csv",),
    ]
    assert collect_sorted_rows(
        job.quarantine.read(), "file_name", "line_no", "reject_reason"
    ) == [
        ("1.csv", 4, "unsound"),
        ("2.csv", 3, "malformed_line"),
        ("3.csv", 1, "unusable_file"),
    ]


@pytest.mark.parametrize("files_per_batch", [1, 2, None])
def test_multipart_deliveries_are_ingested_at_any_batch_size(
    spark, tmp_path, files_per_batch
):
    rows = [
        make_raw_customer(f"{n:02}", tenure="?" if n == 17 else "1") for n in range(20)
    ]
    file_names = ["a [1] 100%.csv", "b+{c}*.csv"]
    archive_rows = [
        (name, *line)
        for name in file_names
        for line in enumerate(format_csv_lines(rows))
    ]
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        restore_files(
            local_frame(spark, archive_rows, LINE_ARCHIVE.ddl), tmp_path / "landing"
        )
    assert len(list(tmp_path.glob("landing/*/part-*"))) >= 4
    write_csv(tmp_path / "landing" / "plain [2].csv", format_csv_lines(rows))
    file_names.append("plain [2].csv")

    job = CsvIngest(spark, tmp_path / "job")
    job.start(
        tmp_path / "landing", max_files_per_batch=files_per_batch
    ).awaitTermination()
    valid_rows = [
        (name, f"{n:02}") for name in file_names for n in range(20) if n != 17
    ]
    assert collect_sorted_rows(job.result(), "file_name", "customer_id") == valid_rows
    assert collect_sorted_rows(job.quarantine.read(), "file_name", "line_no") == [
        (name, 19) for name in file_names
    ]


@pytest.mark.parametrize("kind", [ChurnTotals, PlanChanges])
def test_late_row_updates_large_state_incrementally(spark, tmp_path, kind):
    def count_stored_rows() -> int:
        return sum(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("job/**/*.parquet")
        )

    job = kind(spark, tmp_path / "job")
    landing_dir = tmp_path / "landing"
    history_rows = [
        make_feed_row(n, f"{n // 2}", 1 + n % 2, contract=f"{n % 2}")
        for n in range(20_000)
    ]
    rows_before = set(
        deliver_and_process(job, landing_dir, "1", history_rows).collect()
    )
    initial_row_count = count_stored_rows()
    rows_after = deliver_and_process(
        job, landing_dir, "2", [make_feed_row(-1, "7", 2, days_late=40, contract="0")]
    ).collect()
    assert len(rows_before - set(rows_after)) == 1
    assert count_stored_rows() - initial_row_count == 2


def test_read_buckets_supports_data_skipping(spark, tmp_path):
    schema = Table(
        "versions", {"id": "bigint", "day": "date"}, primary_key=("id", "day")
    )
    table = KeyedTable(spark, tmp_path, schema, order=["id"], by_date="day")
    day_expr = "date_add(DATE '2025-01-01', int(id % 2)) AS day"
    table.upsert(spark.range(50_000).selectExpr("id", day_expr))
    affected_buckets = table.upsert(spark.range(1).selectExpr("id", day_expr))
    bucket_df = table.read_buckets(affected_buckets)
    assert 1 <= bucket_df.count() < 100
    assert re.search(r"PushedFilters: .*bucket", get_query_plan(bucket_df, "formatted"))
    for path in tmp_path.glob("data/**/*.parquet"):
        buckets = pq.ParquetFile(path).read()["bucket"].to_pylist()
        assert buckets == sorted(buckets)


def test_late_month_updates_alert_and_correction_retracts_it(spark, tmp_path):
    job = PlanChanges(spark, tmp_path / "job")
    landing_dir = tmp_path / "landing"
    initial_rows = [
        make_feed_row(1, "a", 1),
        make_feed_row(2, "a", 3, contract="One year"),
    ]
    assert collect_sorted_rows(
        deliver_and_process(job, landing_dir, "1", initial_rows), "previous_date"
    ) == [(date(2025, 1, 28),)]
    late_rows = [make_feed_row(3, "a", 2, days_late=60)]
    assert collect_sorted_rows(
        deliver_and_process(job, landing_dir, "2", late_rows), "previous_date"
    ) == [(date(2025, 2, 28),)]
    assert deliver_and_process(
        job, landing_dir, "3", [make_feed_row(4, "a", 3, days_late=60)]
    ).isEmpty()


def test_invalid_message_is_quarantined_once_and_not_upserted(spark, tmp_path):
    job = CustomerUpsert(spark, tmp_path / "job")
    landing_dir = tmp_path / "landing"
    invalid_row = make_feed_row(2, "a", 3, contract="NA", monthly_charges="49,90")
    deliver_and_process(job, landing_dir, "1", [make_feed_row(1, "a", 2), invalid_row])
    customers_df = deliver_and_process(
        job, landing_dir, "2", [invalid_row, make_feed_row(3, "a", 1, days_late=90)]
    )
    assert collect_sorted_rows(customers_df, "message_id") == [(1,)]
    quarantined_rows = collect_sorted_rows(
        job.quarantine.read(), "message_id", "faulty_columns"
    )
    assert quarantined_rows == [(2, "contract,monthly_charges")]


def test_compaction_preserves_rows_large_folders_and_batch_progress(spark, tmp_path):
    table = PublishedTable(spark, tmp_path, Table("numbers", {"id": "bigint"}))
    append_once(table, spark.range(5, 20_000), batch_id=0)
    large_files = set(table.read().inputFiles())
    for n in range(5):
        append_once(table, spark.range(n, n + 1), batch_id=n + 1)
    table.compact(max_folders=3)
    append_once(table, spark.range(4, 5), batch_id=5)
    assert len(set(table.read().inputFiles()) - large_files) == 1
    assert large_files < set(table.read().inputFiles())
    assert collect_sorted_rows(table.read()) == [(n,) for n in range(20_000)]


def test_small_upsert_does_not_rewrite_large_table(spark, tmp_path):
    schema = Table("versions", {"id": "bigint", "version": "int"}, primary_key=("id",))
    table = KeyedTable(spark, tmp_path, schema, order=["version"])
    table.upsert(spark.range(20_000).selectExpr("id", "5 AS version"))
    initial_files = set(table.read().inputFiles())
    table.upsert(local_frame(spark, [(1, 6), (2, 4), (-1, 0)], schema.ddl))
    assert initial_files < set(table.read().inputFiles())
    assert collect_sorted_rows(table.read().filter("id < 3")) == [
        (-1, 0),
        (0, 5),
        (1, 6),
        (2, 5),
    ]
