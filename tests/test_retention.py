"""Tests comparing offer selection with brute-force Python scoring of every customer and offer."""

from __future__ import annotations

import math
from statistics import mean

import pytest

from churnmart.models.queries import retention_action_choice
from churnmart.models.retention import DEFAULT_OFFERS, NO_ACTION, Offer
from churnmart.schema import FEATURES, SCORECARD_RULES, SNAPSHOT
from tests.support import read_table_rows


def matches_rule(rule: dict, row: dict) -> bool:
    value = row[rule["feature"]] if rule["feature"] in FEATURES else None
    if value is None:
        return rule["feature"] == "base"
    if isinstance(value, str):
        return value == rule["category"]
    low, high = rule["low_bound"], rule["high_bound"]
    return (low is None or low <= value) and (high is None or value < high)


def risk(rules: list[dict], row: dict) -> float:
    return 1 / (
        1
        + math.exp(
            -sum(rule["points"] for rule in rules if matches_rule(rule, row)) / 100
        )
    )


def yearly_revenue(rules: list[dict], row: dict, offer: Offer) -> float:
    price = row["monthly_charges"] * (1 - offer.discount)
    retention_prob = 1 - risk(
        rules, row | {"monthly_charges": price, offer.feature: offer.value}
    )
    return sum(
        (price - offer.monthly_cost) * retention_prob**month for month in range(1, 13)
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_selects_highest_revenue_offer_for_each_at_risk_customer(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    all_rules = read_table_rows(data_dir, SCORECARD_RULES)
    rows = read_table_rows(data_dir, SNAPSHOT)
    current_version = max(rule["model_version"] for rule in all_rules)
    rules = [rule for rule in all_rules if rule["model_version"] == current_version]
    latest_date = max(row["as_of_date"] for row in rows)
    paying_customers = {
        row["customer_id"]: row
        for row in rows
        if row["as_of_date"] == latest_date
        and row["churn"] != 1
        and (row["monthly_charges"] or 0) > 0
    }
    mean_risk = mean(risk(rules, row) for row in paying_customers.values())

    choices = retention_action_choice(spark, data_dir).collect()
    at_risk_ids = [
        customer_id
        for customer_id, row in paying_customers.items()
        if risk(rules, row) >= mean_risk
    ]
    assert sorted(choice.customer_id for choice in choices) == sorted(at_risk_ids)
    assert len({choice.action for choice in choices}) > 1
    for choice in choices:
        row = paying_customers[choice.customer_id]
        revenues = {
            offer.name: yearly_revenue(rules, row, offer)
            for offer in (NO_ACTION, *DEFAULT_OFFERS)
            if offer.feature is None or row[offer.feature] in offer.open_to
        }
        max_revenue = max(revenues.values())
        assert revenues[choice.action] == pytest.approx(max_revenue)
        assert choice.revenue_kept == pytest.approx(
            max_revenue - revenues[NO_ACTION.name], abs=1e-9
        )
