"""Exact Shapley values of a boosted-tree model's log odds.

The value of a feature coalition is the tree's expected prediction when splits on those features use
the customer's values and all other splits are weighted by training row counts. This value is a sum
over the leaves, where each leaf contributes a product with one factor per feature on its path.
Leaves can therefore be explained independently, at a cost quadratic in the tree depth.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from math import prod
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from churnmart.functions.numbers import logistic
from churnmart.models.boosting import LOG_ODDS_PER_MARGIN, BoostedModel
from churnmart.models.encoding import CODE_COLUMNS
from churnmart.operators.columns import sum_columns
from churnmart.schema import FEATURES, Table, ddl
from churnmart.session import (
    checkpoint,
    small_tasks,
    repartition_by_row_count,
    materialize,
)

EXPLANATIONS = Table(
    "churn_explanations",
    {
        "customer_id": "string",
        "as_of_date": "date",
        "risk": "double",
        "base_log_odds": "double",
        "feature": "string",
        "feature_value": "string",
        "shapley_value": "double",
        "mean_abs_shapley": "double",
        "feature_rank": "int",
    },
)


class PathSplit(NamedTuple):
    """A split on the path from the root to a leaf.

    ``left`` holds the threshold of a numeric feature, or the category codes of the left branch.
    ``share`` is the fraction of the node's training rows that took this path's branch.
    """

    feature: int
    is_numeric: bool
    left: Sequence[float]
    goes_left: bool
    share: float


class Leaf(NamedTuple):
    log_odds: float
    path: tuple[PathSplit, ...]


def read_leaves(spark: SparkSession, model: BoostedModel) -> list[Leaf]:
    """Read the leaves of all trees from the node table saved by MLlib."""
    nodes = defaultdict(dict)
    for row in spark.read.parquet(f"{model.path}/ensemble/data").collect():
        nodes[row.treeID][row.nodeData.id] = row.nodeData
    return [
        leaf
        for tree_id, weight in enumerate(model.ensemble.treeWeights)
        for leaf in _iter_leaves(nodes[tree_id], LOG_ODDS_PER_MARGIN * weight)
    ]


def _iter_leaves(
    nodes: Mapping[int, Row],
    weight: float,
    key: int = 0,
    path: tuple[PathSplit, ...] = (),
) -> Iterator[Leaf]:
    node = nodes[key]
    if node.leftChild < 0:
        yield Leaf(weight * node.prediction, path)
        return
    split = node.split
    rule = split.featureIndex, split.numCategories < 0, split.leftCategoriesOrThreshold
    for child in (node.leftChild, node.rightChild):
        branch = PathSplit(
            *rule, child == node.leftChild, nodes[child].rawCount / node.rawCount
        )
        yield from _iter_leaves(nodes, weight, child, (*path, branch))


def explain(rows: DataFrame, model: BoostedModel) -> DataFrame:
    """Compute Shapley values, returning one ``EXPLANATIONS`` row per snapshot row and feature.

    ``base_log_odds`` plus a customer's 19 ``shapley_value``s is the log odds of their ``risk``.
    ``feature_rank`` orders the features by ``mean_abs_shapley`` over all explained rows.
    """
    leaves = read_leaves(rows.sparkSession, model)
    base = sum(
        leaf.log_odds * prod(split.share for split in leaf.path) for leaf in leaves
    )
    codes = F.struct(
        *(F.col(code_col).alias(name) for name, code_col in CODE_COLUMNS.items())
    )
    shapley = _build_shapley_explainer(leaves)(codes).alias("shapley")
    with small_tasks(rows.sparkSession):
        inputs = materialize(
            rows.select("customer_id", "as_of_date", *FEATURES), "explained-rows"
        )
        encoded = model.encoding.encode(
            repartition_by_row_count(inputs, inputs.count())
        )
        attributions = checkpoint(encoded.select(*inputs.columns, shapley))
    shapley_cols = {name: F.col(f"shapley.{name}") for name in FEATURES}

    means = attributions.agg(
        *(F.avg(F.abs(column)) for column in shapley_cols.values())
    ).first()
    importance = {name: mean or 0.0 for name, mean in zip(FEATURES, means)}
    ranked_features = sorted(FEATURES, key=lambda name: (-importance[name], name))
    entries = [
        F.struct(
            F.lit(name).alias("feature"),
            F.col(name).cast("string").alias("feature_value"),
            shapley_cols[name].alias("shapley_value"),
            F.lit(importance[name]).alias("mean_abs_shapley"),
            F.lit(rank).alias("feature_rank"),
        )
        for rank, name in enumerate(ranked_features, start=1)
    ]
    return attributions.withColumns(
        {
            "risk": logistic(base + sum_columns(shapley_cols.values())),
            "base_log_odds": F.lit(base),
        }
    ).select(
        "customer_id",
        "as_of_date",
        "risk",
        "base_log_odds",
        F.inline(F.array(*entries)),
    )


def _build_shapley_explainer(leaves: Sequence[Leaf]) -> Callable[[Column], Column]:
    """Build a pandas UDF that maps a struct of encoded features to a struct of Shapley values.

    A feature's factor is its training fraction when absent from the coalition, and 1 or 0 when
    present. Its Shapley value is its expected marginal contribution when each other feature is
    present with probability p, integrated over p from 0 to 1. The integrand is a polynomial in p,
    so Gauss-Legendre quadrature is exact.
    """
    # Use plain tuples so that executors do not need to import this library.
    paths = [
        (leaf.log_odds, list(map(tuple, leaf.path))) for leaf in leaves if leaf.path
    ]

    @F.pandas_udf(ddl(dict.fromkeys(FEATURES, "double")))
    def compute_shapley_values(codes: pd.DataFrame) -> pd.DataFrame:
        columns = np.ascontiguousarray(codes.to_numpy(float).T)
        totals = np.zeros(columns.shape)
        for log_odds, path in paths:
            features = sorted({split[0] for split in path})
            absent = np.ones((len(features), 1))
            present = np.ones((len(features), len(codes)))
            for feature, is_numeric, left, goes_left, share in path:
                code = columns[feature]
                is_left = code <= left[0] if is_numeric else np.isin(code, left)
                present[features.index(feature)] *= is_left == goes_left
                absent[features.index(feature)] *= share
            for point, weight in zip(
                *np.polynomial.legendre.leggauss((len(features) + 1) // 2)
            ):
                factors = absent + (point + 1) / 2 * (present - absent)
                product_of_others = factors.prod(axis=0) / factors
                totals[features] += (
                    log_odds * weight / 2 * (present - absent) * product_of_others
                )
        return pd.DataFrame(totals.T, columns=codes.columns)

    return compute_shapley_values
