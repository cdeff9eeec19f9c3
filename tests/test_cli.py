"""End-to-end CLI tests, from input files to published tables."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

import pytest

from churnmart.cli import main
from churnmart.models.monthly_cycle import open_models
from churnmart.models.scorecard import SCORES
from churnmart.plans.pipeline import open_stores
from churnmart.schema import FACT, FEED, SCORECARD_RULES, SNAPSHOT, STAR_TABLES
from churnmart.sources.publishing import PublishedTable
from churnmart.streaming.customers import MESSAGE_SCORES, ChurnTotals
from churnmart.streaming.message_log import MessageLog
from tests.support import (
    format_csv_lines,
    make_feed_row,
    make_raw_customer,
    collect_sorted_rows,
    write_csv,
    write_parquet,
)

pytestmark = pytest.mark.usefixtures("spark")


def run_cli(*args) -> int:
    return main([str(arg) for arg in args])


def write_delivery_csv(folder, *customer_ids: str, **overrides: str) -> str:
    rows = [make_raw_customer(customer_id, **overrides) for customer_id in customer_ids]
    return write_csv(folder / f"{'-'.join(customer_ids)}.csv", format_csv_lines(rows))


def test_two_monthly_loads_end_to_end(spark, tmp_path, monkeypatch, capsys):
    root = tmp_path / "root"
    monkeypatch.setenv("AS_OF_DATE", "2025-01-31")
    assert (
        run_cli("run", write_delivery_csv(tmp_path, "a", "b"), root, "--tolerance", 0)
        == 0
    )
    assert (
        run_cli(
            "load", write_delivery_csv(tmp_path, "b", "c", churn="Yes"), root, "--merge"
        )
        == 0
    )
    assert run_cli("snapshot", root, "--as-of", "2025-02-28") == 0

    report_sql = (
        f"SELECT as_of_date, count(*) n, sum(churn) k FROM {SNAPSHOT.name} GROUP BY 1"
    )
    assert run_cli("sql", root, report_sql, "--save", tmp_path / "report") == 0
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert collect_sorted_rows(report_df) == [
        (date(2025, 1, 31), 2, 0),
        (date(2025, 2, 28), 3, 2),
    ]

    assert run_cli("leftovers", root) == 0
    unreferenced_dirs = capsys.readouterr().out.splitlines()
    assert len(unreferenced_dirs) == len(STAR_TABLES) + 2
    warehouse, store = open_stores(spark, root)
    active_files = [
        path
        for df in (*warehouse.read().values(), store.read())
        for path in df.inputFiles()
    ]
    assert not any(
        folder in path for folder in unreferenced_dirs for path in active_files
    )


def test_rejected_load_exits_with_error_and_writes_no_snapshot(tmp_path, caplog):
    assert (
        run_cli(
            "run",
            write_delivery_csv(tmp_path, "a", "a"),
            tmp_path / "root",
            "--tolerance",
            0,
        )
        == 1
    )
    assert "primary key (customer_id)" in caplog.text
    assert not (tmp_path / "root").exists()


def test_monthly_cycle_registers_model_and_overwrites_only_its_risk_partition(
    spark, awkward, tmp_path
):
    root = tmp_path / "root"
    historical_dates = (
        open_stores(spark, root)[1].import_snapshots(awkward.snapshots()).dates()
    )
    january = date(2025, 1, 31)
    february = date(2025, 2, 28)
    assert (
        run_cli(
            "cycle", write_delivery_csv(tmp_path, "a", "b"), root, "--as-of", january
        )
        == 0
    )
    assert (
        run_cli(
            "cycle",
            write_delivery_csv(tmp_path, "c", churn="Yes"),
            root,
            "--as-of",
            february,
        )
        == 0
    )
    registry, risk_table = open_models(spark, root)
    assert collect_sorted_rows(
        risk_table.read(), "as_of_date", "customer_id", "model_version"
    ) == [
        (january, "a", "v0001"),
        (january, "b", "v0001"),
        (february, "c", "v0002"),
    ]
    assert registry.training_dates("v0002") == [*historical_dates, january]
    assert registry.load("v0002").card["held_out_metrics"]["churned"] == 1


def test_malformed_date_fails_before_any_writes(tmp_path):
    assert (
        run_cli(
            "run",
            write_delivery_csv(tmp_path, "a"),
            tmp_path / "root",
            "--as-of",
            "tomorrow",
        )
        == 1
    )
    assert not (tmp_path / "root").exists()


def test_gate_command_validates_input_files(spark, tmp_path):
    write_delivery_csv(tmp_path / "in", "a", "a")
    write_delivery_csv(tmp_path / "in", "b")
    assert run_cli("gate", tmp_path / "in", "--save", tmp_path / "out") == 0
    validation_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_rows(validation_df, "file_name", "accepted") == [
        ("a-a.csv", False),
        ("b.csv", True),
    ]


def test_feed_is_backfilled_scored_streamed_and_restated(spark, tmp_path, capsys):
    feed_dir = tmp_path / "feed"
    rules_path = tmp_path / "rules.parquet"
    root = tmp_path / "root"
    write_parquet(
        feed_dir / "1.parquet",
        FEED,
        [make_feed_row(1, "a", 4), make_feed_row(2, "a", 5)],
    )
    write_parquet(
        rules_path,
        SCORECARD_RULES,
        [{"model_version": "v1", "feature": "base", "points": 0}],
    )
    assert run_cli("backfill", feed_dir, root) == 0
    assert open_stores(spark, root)[1].dates() == [date(2025, 4, 28), date(2025, 5, 28)]

    assert (
        run_cli("score", root, rules_path, tmp_path / "scores", "--as-of", "2025-05-28")
        == 0
    )
    scores_df = PublishedTable(spark, tmp_path / "scores", SCORES, "as_of_date").read()
    assert collect_sorted_rows(scores_df) == [(date(2025, 5, 28), "a", "v1", 0, 0.5)]

    assert run_cli("stream", "totals", feed_dir, tmp_path / "totals") == 0
    assert collect_sorted_rows(
        ChurnTotals(spark, tmp_path / "totals").result(), "customers"
    ) == [(1,), (1,)]

    assert run_cli("stream-scores", rules_path, feed_dir, tmp_path / "live") == 0
    stream_scores_df = MessageLog(
        spark, tmp_path / "live" / "scores", MESSAGE_SCORES
    ).read()
    assert collect_sorted_rows(stream_scores_df, "message_id", "risk") == [
        (1, 0.5),
        (2, 0.5),
    ]

    write_parquet(
        feed_dir / "2.parquet",
        FEED,
        [make_feed_row(3, "a", 4, days_late=40, churn="Yes")],
    )
    assert run_cli("restate", feed_dir, root, "--save", tmp_path / "restated") == 0
    restated_df = spark.read.parquet(str(tmp_path / "restated"))
    assert collect_sorted_rows(restated_df, "message_id", "old_churn", "new_churn") == [
        (3, 0, 1)
    ]

    assert run_cli("stream", "totals", feed_dir, tmp_path / "totals") == 0
    assert run_cli("leftovers", tmp_path / "totals") == 0
    unreferenced_dirs = capsys.readouterr().out.splitlines()
    tables = {
        Path(path).relative_to(tmp_path / "totals").parts[0]
        for path in unreferenced_dirs
    }
    assert tables == {"standing", "totals"}
    job = ChurnTotals(spark, tmp_path / "totals")
    active_files = [*job.result().inputFiles(), *job.standing.read().inputFiles()]
    assert not any(
        folder in path for folder in unreferenced_dirs for path in active_files
    )


def test_query_command_prints_named_query_result(awkward_dir, capsys):
    assert run_cli("query", "check_domain", awkward_dir) == 0
    assert "fact_staging" in capsys.readouterr().out
