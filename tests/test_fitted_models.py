"""Tests comparing the fitted models with row-level NumPy reference implementations."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date
from itertools import pairwise

import numpy as np
import pytest

from churnmart.models import queries
from churnmart.models.encoding import CODE_COLUMNS, Encoding
from churnmart.models.hazards import INDICATORS, TERMS, estimate_hazard_ratios
from churnmart.models.lifetime_value import estimate_plan_lifetime_values
from churnmart.models.logistic import PENALTIES, LogisticModel, fit_logistic
from churnmart.models.segments import assign_segments, segment_profiles
from churnmart.operators.labels import filter_labelled
from churnmart.schema import (
    CATEGORICAL_FEATURES,
    FACT,
    NUMERIC_FEATURES,
    REQUIRED_CATEGORIES,
    SNAPSHOT,
)
from churnmart.sources.dataset import Dataset
from tests.support import (
    assert_same_rows,
    frame,
    collect_sorted_rows,
    read_table_rows,
    make_wide_row,
    write_tables,
)


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_labelled_rows(data_dir: str) -> list[dict]:
    return [
        row for row in read_table_rows(data_dir, SNAPSHOT) if row["churn"] in (0, 1)
    ]


def build_design_matrix(
    train_rows: list[dict], rows: list[dict]
) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """Fit an encoding on ``train_rows`` and return the terms, design matrix and labels for ``rows``."""
    columns = {("intercept", ""): [1] * len(rows)}
    for name in NUMERIC_FEATURES:
        non_null_values = np.array(
            [row[name] for row in train_rows if row[name] is not None]
        )
        mean, std = non_null_values.mean(), non_null_values.std()
        columns[name, ""] = [
            0 if r[name] is None else (r[name] - mean) / std for r in rows
        ]
    for name in CATEGORICAL_FEATURES:
        for value in {row[name] for row in train_rows} - {None}:
            columns[name, str(value)] = [row[name] == value for row in rows]
    labels = np.array([row["churn"] for row in rows])
    return list(columns), np.array(list(columns.values()), dtype=float).T, labels


def fit_ridge_logistic(x: np.ndarray, labels: np.ndarray, penalty: float) -> np.ndarray:
    weights = np.zeros(x.shape[1])
    ridge = np.diag([0] + [penalty] * (x.shape[1] - 1))
    for _ in range(25):
        risk = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * risk * (1 - risk)) @ x / len(x) + ridge
        weights -= np.linalg.solve(
            hessian, (risk - labels) @ x / len(x) + ridge @ weights
        )
    return weights


def test_logistic_odds_ratios(spark, data_dir):
    rows = read_labelled_rows(data_dir)
    terms, x, labels = build_design_matrix(rows, rows)
    expected = dict(zip(terms, np.exp(fit_ridge_logistic(x, labels, 0.001))))
    actual = {
        row[:2]: row[2] for row in queries.churn_logistic_fit(spark, data_dir).collect()
    }
    assert actual == pytest.approx(expected, rel=1e-7)


@pytest.mark.parametrize(
    ("penalty", "precision"), [(0.1, 1e-5), (min(PENALTIES), 1e-3)]
)
def test_high_dimensional_solver_matches_default_solver(awkward, penalty, precision):
    train_df = filter_labelled(awkward.snapshots())
    (default_model,), (high_dim_model,) = fit_logistic(
        train_df, [penalty]
    ), fit_logistic(train_df, [penalty], 0)
    assert high_dim_model.weights == pytest.approx(default_model.weights, abs=precision)


def test_encodes_high_cardinality_features(spark):
    rows = [
        make_wide_row(f"{n:03}", contract=f"plan {n:03}", senior_citizen=n)
        for n in range(100, 300)
    ]
    encoding = Encoding.fit(frame(spark, SNAPSHOT, rows))
    unseen_rows = [
        make_wide_row(None, contract=None, senior_citizen=None),
        make_wide_row("", contract="new"),
    ]
    encoded_df = encoding.encode(frame(spark, SNAPSHOT, rows + unseen_rows))
    codes = collect_sorted_rows(
        encoded_df,
        "customer_id",
        CODE_COLUMNS["contract"],
        CODE_COLUMNS["senior_citizen"],
    )
    assert [row[1:] for row in codes] == [(index, index) for index in (0, *range(201))]


def test_reloaded_logistic_model_matches_reference_scores(spark, awkward, tmp_path):
    train_df = filter_labelled(awkward.snapshots())
    (model,) = fit_logistic(train_df, [0.01])
    model.save(spark, tmp_path)
    risks = [
        row.risk
        for row in LogisticModel.load(spark, tmp_path).score(train_df).collect()
    ]
    rows = read_labelled_rows(awkward.folder)
    _, x, labels = build_design_matrix(rows, rows)
    expected = 1 / (1 + np.exp(-x @ fit_ridge_logistic(x, labels, 0.01)))
    assert sorted(risks) == pytest.approx(sorted(expected), rel=1e-7)


def test_tuning_validates_on_the_three_latest_dates(spark, data_dir):
    rows = read_labelled_rows(data_dir)
    cutoff_date = sorted({row["as_of_date"] for row in rows})[-3]
    train_rows = [row for row in rows if row["as_of_date"] < cutoff_date]
    val_rows = [row for row in rows if row["as_of_date"] >= cutoff_date]
    _, x_train, y_train = build_design_matrix(train_rows, train_rows)
    _, x_val, y_val = build_design_matrix(train_rows, val_rows)
    losses = [
        np.logaddexp(
            0, (1 - 2 * y_val) * (x_val @ fit_ridge_logistic(x_train, y_train, p))
        ).mean()
        for p in PENALTIES
    ]
    assert collect_sorted_rows(queries.churn_model_tuning(spark, data_dir)) == [
        (
            n,
            p,
            len(train_rows),
            len(val_rows),
            pytest.approx(loss, rel=1e-7),
            loss == min(losses),
        )
        for n, (p, loss) in enumerate(zip(PENALTIES, losses), start=1)
    ]


def hazard_gradient(rows: list[dict], ratios: dict[str, float]) -> np.ndarray:
    """Return the gradient of the penalised partial log-likelihood per churn event."""
    weights = np.log([ratios[term] for term in TERMS])
    risk_sets = defaultdict(list)
    for row in rows:
        if (
            row["tenure"] is not None
            and row["tenure"] >= 0
            and row["monthly_charges"] is not None
        ):
            flags = [row[name] == value for name, value in INDICATORS.items()]
            risk_sets[row["tenure"]].append(
                [row["churn"], row["monthly_charges"] / 10, *flags]
            )
    gradient, n_events = -weights, 0
    for risk_set in map(np.array, risk_sets.values()):
        churned, x = risk_set[:, 0], risk_set[:, 1:]
        hazards = np.exp(x @ weights - (x @ weights).max())
        gradient += churned @ (x - hazards @ x / hazards.sum())
        n_events += churned.sum()
    return gradient / n_events


def test_hazard_ratios_maximise_the_likelihood(spark, data_dir):
    ratios = dict(queries.churn_hazard_ratios(spark, data_dir).collect())
    assert np.abs(hazard_gradient(read_labelled_rows(data_dir), ratios)).max() < 1e-7


@pytest.mark.parametrize(("churn", "charge"), [(1, 1e7), (1, -1e12), (0, -1e12)])
def test_hazard_ratios_converge_with_outlier_charge(spark, awkward_dir, churn, charge):
    rows = read_labelled_rows(awkward_dir)
    rows[0] |= {"churn": churn, "tenure": 3, "monthly_charges": charge}
    ratios = estimate_hazard_ratios(frame(spark, SNAPSHOT, rows))
    assert np.abs(hazard_gradient(rows, ratios)[1:]).max() < 1e-7
    # The charge gradient is large even at the fitted maximum, so check for a sign change instead.
    gradient_below, gradient_above = (
        hazard_gradient(
            rows, ratios | {"monthly_charges": ratios["monthly_charges"] * factor}
        )[0]
        for factor in (1 - 1e-8, 1 + 1e-8)
    )
    assert gradient_below > 0 > gradient_above


def solve_plan_values(data_dir: str, discount: float) -> list[tuple]:
    rows = read_table_rows(data_dir, SNAPSHOT)
    next_dates = dict(pairwise(sorted({row["as_of_date"] for row in rows})))
    customer_plans = {
        (row["as_of_date"], row["customer_id"]): tuple(
            map(row.get, REQUIRED_CATEGORIES)
        )
        for row in rows
    }
    rows_by_plan = defaultdict(list)
    for row in rows:
        if row["as_of_date"] in next_dates:
            rows_by_plan[customer_plans[row["as_of_date"], row["customer_id"]]].append(
                row
            )
    plan_index = {plan: index for index, plan in enumerate(rows_by_plan)}
    system_matrix = np.eye(len(rows_by_plan))
    for plan, plan_rows in rows_by_plan.items():
        for row in plan_rows:
            next_plan = customer_plans.get(
                (next_dates[row["as_of_date"]], row["customer_id"])
            )
            if next_plan in plan_index:
                system_matrix[
                    plan_index[plan], plan_index[next_plan]
                ] -= discount / len(plan_rows)
    charges = [
        np.mean([row["monthly_charges"] or 0 for row in rows_by_plan[plan]])
        for plan in plan_index
    ]
    solutions = zip(
        rows_by_plan.items(), charges, np.linalg.solve(system_matrix, charges)
    )
    return [
        (*plan, len(plan_rows), charge, value)
        for (plan, plan_rows), charge, value in solutions
    ]


def test_plan_values_match_reference_solution(spark, data_dir):
    values_df = queries.plan_lifetime_value(spark, data_dir)
    assert_same_rows(values_df.collect(), solve_plan_values(data_dir, 0.99))


def test_plan_values_match_reference_solution_without_broadcast(
    awkward, nothing_is_small
):
    values_df = estimate_plan_lifetime_values(awkward.snapshots())
    assert_same_rows(values_df.collect(), solve_plan_values(awkward.folder, 0.99))


def test_multi_block_plan_values_converge_quickly_with_zero_churn(
    spark, tmp_path, caplog
):
    rng = random.Random(1)
    rows = [
        make_wide_row(
            f"{n}",
            as_of_date=date(2024, month, 1),
            contract=f"{plan}",
            monthly_charges=plan,
        )
        for n in range(30)
        for month, plan in enumerate(rng.choices(range(9), k=4), start=1)
    ]
    dataset = Dataset(spark, write_tables(tmp_path, {SNAPSHOT.name: rows}))
    with caplog.at_level("INFO", "churnmart"):
        values_df = estimate_plan_lifetime_values(
            dataset.snapshots(), rows_per_block=20
        )
    assert_same_rows(values_df.collect(), solve_plan_values(dataset.folder, 0.99))
    n_blocks, n_iterations = caplog.records[-1].args
    assert n_blocks > 2 and n_iterations <= 10


def scatter(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        len(points[labels == k]) * points[labels == k].var(0).sum() for k in set(labels)
    )


def test_segments_are_compact_and_no_worse_than_quadrant_baseline(spark, data_dir):
    segment_by_customer = dict(queries.customer_segments(spark, data_dir).collect())
    rows = read_table_rows(data_dir, FACT)
    complete_rows = [
        row for row in rows if all(row[name] is not None for name in NUMERIC_FEATURES)
    ]
    assert len(segment_by_customer) == len(rows)
    assert sum(segment is not None for segment in segment_by_customer.values()) == len(
        complete_rows
    )

    points = np.array(
        [[row[name] for name in NUMERIC_FEATURES] for row in complete_rows]
    )
    points = (points - points.mean(0)) / points.std(0)
    segments = np.array(
        [segment_by_customer[row["customer_id"]] for row in complete_rows]
    )
    assert set(segments) == {1, 2, 3, 4, 5, 6}
    centroids = np.array(
        [points[segments == segment].mean(0) for segment in range(1, 7)]
    )
    nearest_segments = ((points[:, None] - centroids) ** 2).sum(2).argmin(1) + 1
    assert (nearest_segments == segments).mean() >= 0.95
    assert scatter(points, segments) <= scatter(
        points, 2 * (points[:, 0] > 0) + (points[:, 1] > 0)
    )


def test_few_distinct_points_each_form_a_segment(spark):
    rows = [
        {"tenure": 5, "monthly_charges": 0.1, "total_charges": total, "churn": churn}
        for total, churn in (
            (1.0, 1),
            (1.0, 0),
            (1.0, None),
            (2.0, 0),
            (9.0, 1),
            (math.nan, 1),
        )
    ]
    profiles_df = segment_profiles(assign_segments(frame(spark, FACT, rows)))
    actual = collect_sorted_rows(
        profiles_df, "total_charges", "customers", "churn_rate"
    )
    assert sorted(actual) == [(1.0, 3, 0.5), (2.0, 1, 0.0), (9.0, 1, 1.0)]


def test_hazard_ratios_are_one_without_churn_events(spark, empty_dir):
    ratios = dict(queries.churn_hazard_ratios(spark, empty_dir).collect())
    assert ratios == dict.fromkeys(TERMS, 1.0)
