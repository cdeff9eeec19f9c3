"""Tests for the gradient-boosted tree model: held-out accuracy and Shapley explanations."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from churnmart.models import queries
from churnmart.models.boosting import BoostingSettings, train_boosted_model
from churnmart.models.encoding import CODE_COLUMNS
from churnmart.models.explanations import explain
from churnmart.models.training import split_by_time
from churnmart.operators.timeline import latest_snapshot
from churnmart.schema import FEATURES, SNAPSHOT
from tests.support import frame, collect_sorted_rows, read_table_rows, make_wide_row

KEY = ["as_of_date", "customer_id"]


@pytest.fixture(scope="module")
def model(awkward, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("boosting") / "model")
    settings = BoostingSettings(trees=4, depth=3, min_leaf_share=0.01)
    return train_boosted_model(*split_by_time(awkward.snapshots()), path, settings)


@pytest.fixture(scope="module")
def snapshots(sample_dir) -> pd.DataFrame:
    return pd.DataFrame(read_table_rows(sample_dir, SNAPSHOT))


def auc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def log_loss(labels: pd.Series, risk) -> float:
    return -np.mean(labels * np.log(risk) + (1 - labels) * np.log(1 - risk))


def assert_beats_baselines(
    scores: pd.DataFrame, examples: pd.DataFrame, label_col: str
) -> None:
    """Assert that scores cover the last three dates and beat the contract and constant baselines."""
    is_held_out = examples.as_of_date >= sorted(set(examples.as_of_date))[-3]
    training = examples[~is_held_out]
    held_out = examples[is_held_out]
    scored = held_out.merge(scores, on=[*KEY, label_col])
    assert len(scored) == len(held_out) == len(scores)
    assert scored.risk.between(0, 1).all()

    labelled = scored.dropna(subset=label_col)
    base_rate = training[label_col].mean()
    contract_baseline = labelled.contract.map(
        training.groupby("contract")[label_col].mean()
    ).fillna(base_rate)
    assert (
        auc(labelled[label_col], labelled.risk)
        >= auc(labelled[label_col], contract_baseline) + 0.03
    )
    assert log_loss(labelled[label_col], labelled.risk) < log_loss(
        labelled[label_col], base_rate
    )


def test_scores_beat_baselines_on_held_out_dates(spark, sample_dir, snapshots):
    assert_beats_baselines(
        queries.churn_train_and_score(spark, sample_dir).toPandas(), snapshots, "churn"
    )


def test_forecasts_beat_baselines_on_held_out_dates(spark, sample_dir, snapshots):
    dates = sorted(set(snapshots.as_of_date))
    outcomes = snapshots[KEY].assign(
        as_of_date=snapshots.as_of_date.map(dict(zip(dates[1:], dates))),
        next_churn=snapshots.churn,
    )
    active = snapshots[(snapshots.churn == 0) & (snapshots.as_of_date < dates[-1])]
    forecasts = queries.churn_next_date_forecast(spark, sample_dir).toPandas()
    assert_beats_baselines(forecasts, active.merge(outcomes, "left", KEY), "next_churn")


def test_risk_depends_only_on_features(spark, model):
    edge_case_features = {
        "contract": "Never seen",
        "tenure": None,
        "monthly_charges": math.inf,
    }
    rows = [
        make_wide_row("a", churn=0, **edge_case_features),
        make_wide_row("b", churn=1, **edge_case_features),
        {},
    ]
    risks = dict(
        collect_sorted_rows(
            model.score(frame(spark, SNAPSHOT, rows)), "customer_id", "risk"
        )
    )
    assert risks["a"] == risks["b"]
    assert all(0 < risk < 1 for risk in risks.values())


def test_single_split_separates_any_category_subset(spark, tmp_path):
    rows = [
        make_wide_row(f"{n}", contract=f"plan {n % 4}", churn=n % 2) for n in range(8)
    ]
    df = frame(spark, SNAPSHOT, rows)
    stump = train_boosted_model(
        df, df, str(tmp_path), BoostingSettings(trees=1, depth=1)
    )
    assert stump.card["held_out_metrics"]["auc"] == 1


def test_learns_from_rare_categories(spark, tmp_path):
    common_rows = [
        make_wide_row("", contract=f"common {n % 35}") for n in range(35 * 20)
    ]
    rare_rows = [
        make_wide_row("", contract=f"rare {n % 10}", churn=n % 2)
        for n in range(10 * 12)
    ]
    df = frame(spark, SNAPSHOT, common_rows + rare_rows)
    stump = train_boosted_model(
        df, df, str(tmp_path), BoostingSettings(trees=1, depth=1)
    )
    assert not any(
        value.startswith("rare") for value in stump.encoding.categories["contract"]
    )
    assert stump.card["held_out_metrics"]["auc"] == 1


def test_trains_on_two_rows(spark, tmp_path):
    df = frame(
        spark,
        SNAPSHOT,
        [make_wide_row("a"), make_wide_row("b", contract="One year", churn=1)],
    )
    stump = train_boosted_model(
        df, df, str(tmp_path), BoostingSettings(trees=1, depth=1)
    )
    assert stump.card["held_out_metrics"]["auc"] == 1


def test_model_card_has_settings_and_held_out_metrics(model):
    assert model.card["settings"]["trees"] == 4
    assert 0 <= model.card["held_out_metrics"]["auc"] <= 1


def test_training_on_single_class_returns_none(awkward, tmp_path):
    retained_df = awkward.snapshots().where("churn = 0")
    assert train_boosted_model(retained_df, retained_df, str(tmp_path)) is None


def expected_prediction(
    nodes: dict, codes: tuple, known_features: set[int], node_id: int = 0
) -> float:
    """Return a tree's expected prediction, weighting unknown-feature splits by training row count."""
    node = nodes[node_id]
    if node["leftChild"] < 0:
        return node["prediction"]
    split = node["split"]
    code = codes[split["featureIndex"]]
    split_values = split["leftCategoriesOrThreshold"]
    if split["featureIndex"] in known_features:
        left_weight = (
            code <= split_values[0]
            if split["numCategories"] < 0
            else code in split_values
        )
    else:
        left_weight = nodes[node["leftChild"]]["rawCount"] / node["rawCount"]
    left = expected_prediction(nodes, codes, known_features, node["leftChild"])
    return left_weight * left + (1 - left_weight) * expected_prediction(
        nodes, codes, known_features, node["rightChild"]
    )


def test_shapley_values_equal_mean_contribution_over_feature_permutations(
    awkward, model
):
    trees = defaultdict(dict)
    for row in pq.read_table(f"{model.path}/ensemble/data").to_pylist():
        trees[row["treeID"]][row["nodeData"]["id"]] = row["nodeData"]
    df = latest_snapshot(awkward.snapshots()).orderBy("customer_id").limit(3)
    expected = defaultdict(float)
    encoded_df = model.encoding.encode(df).select("customer_id", *CODE_COLUMNS.values())
    for customer_id, *codes in encoded_df.collect():
        for tree_id, weight in enumerate(model.ensemble.treeWeights):
            nodes = trees[tree_id]
            feature_orders = list(
                permutations(
                    {n["split"]["featureIndex"] for n in nodes.values()} - {-1}
                )
            )
            for order in feature_orders:
                subset_sizes = range(len(order) + 1)
                predictions = [
                    expected_prediction(nodes, codes, set(order[:size]))
                    for size in subset_sizes
                ]
                for feature, contribution in zip(order, np.diff(predictions)):
                    expected[customer_id, FEATURES[feature]] += (
                        2 * weight * contribution / len(feature_orders)
                    )

    actual = collect_sorted_rows(
        explain(df, model), "customer_id", "feature", "shapley_value"
    )
    assert len(actual) == 3 * len(FEATURES)
    for customer_id, feature, value in actual:
        assert value == pytest.approx(expected[customer_id, feature], abs=1e-9)


@pytest.mark.parametrize("depth", [3, 6])
def test_shapley_values_sum_to_score(awkward, tmp_path, depth):
    df = awkward.snapshots()
    settings = BoostingSettings(trees=2, depth=depth, min_leaf_share=0.0)
    model = train_boosted_model(df, None, str(tmp_path), settings)
    assert model.ensemble.trees[0].depth == depth
    log_odds = (F.first("base_log_odds") + F.sum("shapley_value")).alias("log_odds")
    totals_df = (
        explain(df, model)
        .groupBy(KEY)
        .agg(log_odds, F.first("risk").alias("explained"))
    )
    comparison = totals_df.join(model.score(df), KEY).toPandas()
    assert len(comparison) == df.count()
    assert np.allclose(
        1 / (1 + np.exp(-comparison.log_odds)), comparison.risk, rtol=1e-9
    )
    assert np.allclose(comparison.explained, comparison.risk, rtol=1e-9)


def test_every_customer_is_explained_and_features_are_ranked(spark, awkward_dir):
    explanations = queries.churn_tree_explanations(spark, awkward_dir).toPandas()
    customer_ids = {
        row["customer_id"] for row in read_table_rows(awkward_dir, SNAPSHOT)
    }
    assert explanations.customer_id.value_counts().to_dict() == dict.fromkeys(
        customer_ids, len(FEATURES)
    )
    importance = (
        explanations.shapley_value.abs().groupby(explanations.feature_rank).mean()
    )
    assert importance.is_monotonic_decreasing
    assert np.allclose(
        importance, explanations.groupby("feature_rank").mean_abs_shapley.first()
    )
