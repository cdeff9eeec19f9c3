"""Tests for the tables and model artifacts that the built-in queries write under an output root."""

from __future__ import annotations

import pytest

from churnmart.models import queries as models
from churnmart.models.alerts import RISK_ALERTS
from churnmart.models.boosting import BoostedModel
from churnmart.models.evaluation import CALIBRATION
from churnmart.models.logistic import TRIALS, LogisticModel
from churnmart.models.retention import CALL_LIST
from churnmart.models.scorecard import SCORES
from churnmart.models.segments import SEGMENT_PROFILES
from churnmart.schema import LINE_ARCHIVE, SCORECARD_RULES
from churnmart.sources.publishing import PublishedTable
from tests.support import (
    format_csv_lines,
    make_raw_customer,
    collect_sorted_rows,
    read_table_rows,
    write_tables,
)


@pytest.fixture
def damaged_dir(tmp_path) -> str:
    """Write a synthetic archive with a valid record, a truncated line and a file missing columns."""
    files = {
        "a.csv": [*format_csv_lines([make_raw_customer("a")]), "cut,off"],
        "b.csv": ["customerID", "b"],
    }
    archive_rows = [
        {"file_name": name, "line_no": line_no, "raw_line": line}
        for name, file_lines in files.items()
        for line_no, line in enumerate(file_lines)
    ]
    return write_tables(tmp_path / "tables", {LINE_ARCHIVE.name: archive_rows})


@pytest.mark.parametrize(
    ("query", "table", "by_date"),
    [
        (models.risk_batch_scoring, SCORES, "as_of_date"),
        (models.retention_call_list, CALL_LIST, "as_of_date"),
        (models.risk_recalibration, CALIBRATION, None),
        (models.risk_alert_history, RISK_ALERTS, None),
    ],
)
def test_scorecard_writes_include_model_version_and_are_idempotent(
    spark, awkward_dir, tmp_path, query, table, by_date
):
    returned_count = query(spark, awkward_dir, root=str(tmp_path)).count()
    query(spark, awkward_dir, root=str(tmp_path))
    current_version = max(
        rule["model_version"] for rule in read_table_rows(awkward_dir, SCORECARD_RULES)
    )
    stored_df = PublishedTable(spark, tmp_path, table, by_date).read()
    assert collect_sorted_rows(stored_df.groupBy("model_version").count()) == [
        (current_version, returned_count)
    ]


def test_tuning_saves_trials_and_best_model(spark, awkward_dir, tmp_path):
    models.churn_model_tuning(spark, awkward_dir, str(tmp_path))
    (best_trial,) = (
        PublishedTable(spark, tmp_path / "trials", TRIALS)
        .read()
        .where("chosen")
        .collect()
    )
    assert LogisticModel.load(spark, tmp_path / "model").penalty == best_trial.penalty


def test_model_card_metrics_match_stored_scores(spark, awkward_dir, tmp_path):
    scores_df = models.churn_train_and_score(spark, awkward_dir, str(tmp_path))
    labelled_pdf = scores_df.where("churn IN (0, 1)").toPandas()
    metrics = BoostedModel.load(spark, tmp_path / "model").card["held_out_metrics"]
    assert metrics["labelled"] == len(labelled_pdf)
    assert metrics["brier"] == pytest.approx(
        ((labelled_pdf.risk - labelled_pdf.churn) ** 2).mean(), rel=0.01
    )


def test_segment_profile_counts_match_returned_assignments(
    spark, awkward_dir, tmp_path
):
    segmented_df = models.customer_segments(spark, awkward_dir, str(tmp_path)).dropna()
    profiles_df = PublishedTable(spark, tmp_path, SEGMENT_PROFILES).read()
    counts_df = segmented_df.groupBy("segment").count()
    assert collect_sorted_rows(
        profiles_df, "segment", "customers"
    ) == collect_sorted_rows(counts_df)
