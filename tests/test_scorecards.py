"""Tests for scorecards with small and large rule sets. All rules are synthetic."""

from __future__ import annotations

import math

from churnmart.models.evaluation import compute_score_histogram
from churnmart.models.retention import Offer, choose_actions
from churnmart.models.scorecard import current_scorecard, load_scorecards, reason_codes
from churnmart.operators.timeline import latest_snapshot
from churnmart.schema import SCORECARD_RULES, SNAPSHOT
from tests.support import (
    assert_same_rows,
    frame,
    get_query_plan,
    collect_sorted_rows,
    make_wide_row,
)


def rule(feature: str, points: int, version: str = "v1", **conditions) -> dict:
    return {
        "model_version": version,
        "feature": feature,
        "points": points,
        **conditions,
    }


def test_current_scorecard_avoids_join_despite_long_version_history(spark):
    history = [
        rule("tenure", n, f"v{n:03}", low_bound=k)
        for n in range(540)
        for k in range(20)
    ]
    rules_df = frame(spark, SCORECARD_RULES, history)
    scored_df = current_scorecard(rules_df).score(
        frame(spark, SNAPSHOT, [make_wide_row("a", tenure=1)])
    )
    assert "Join" not in get_query_plan(scored_df)
    assert collect_sorted_rows(scored_df, "model_version", "points") == [
        ("v539", 2 * 539)
    ]
    assert len(load_scorecards(rules_df)) == 540


def test_single_version_supports_large_rule_set(spark):
    range_rules = [
        rule("tenure", 1, low_bound=n, high_bound=n + 100) for n in range(6000)
    ]
    category_rules = [rule("contract", n, category=f"plan {n}") for n in range(6000)]
    scorecard = current_scorecard(
        frame(spark, SCORECARD_RULES, [rule("base", -7), *range_rules, *category_rules])
    )
    rows = [
        make_wide_row("a", tenure=9, contract="plan 5999"),
        make_wide_row("b", tenure=6098, contract="other"),
        make_wide_row("c", tenure=None, contract=None),
    ]
    actual = collect_sorted_rows(
        scorecard.score(frame(spark, SNAPSHOT, rows)), "customer_id", "points"
    )
    assert actual == [("a", -7 + 10 + 5999), ("b", -7 + 1), ("c", -7)]


def test_join_based_scorecard_matches_compiled_scorecard(spark, awkward):
    edge_case_rules = [
        rule("base", -200),
        *[rule("contract", 90, category="Month-to-month")] * 2,
        rule("contract", 1000),
        rule("monthly_charges", 30, high_bound=50.0),
        rule("monthly_charges", 20, low_bound=-0.0, high_bound=math.inf),
        rule("monthly_charges", 500, low_bound=60.0, high_bound=20.0),
        rule("monthly_charges", 500, low_bound=math.nan),
        rule("monthly_charges", 500, high_bound=math.nan),
        rule("shoe_size", 500),
    ]
    rules_df = frame(spark, SCORECARD_RULES, edge_case_rules)
    snapshots_df = awkward.snapshots()
    offers = [Offer("bind", "contract", "Two year", ("Month-to-month",), discount=0.1)]
    compiled = current_scorecard(rules_df)
    join_based = current_scorecard(rules_df, max_compiled=0)
    for query in (
        lambda scorecard: compute_score_histogram(snapshots_df, [scorecard]),
        lambda scorecard: reason_codes(latest_snapshot(snapshots_df), scorecard),
        lambda scorecard: choose_actions(
            latest_snapshot(snapshots_df), scorecard, offers
        ),
    ):
        assert_same_rows(query(join_based).collect(), query(compiled).collect())
