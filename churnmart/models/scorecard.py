"""Manually defined scorecards that sum per-feature points and interpret the total as log odds."""

from __future__ import annotations

import math
import sys
from abc import ABC, abstractmethod
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, fields
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.functions.numbers import finite, logistic
from churnmart.operators.columns import (
    sum_columns,
    literal_array,
    temp_column_name,
    union_all,
)
from churnmart.operators.joins import salted_join
from churnmart.operators.ranking import running_total
from churnmart.schema import CUSTOMER_TYPES, FEATURES, Table

POINTS_PER_LOG_ODDS = 100

# Versions with more rules are scored with joins, as the compiled expression would be too large.
MAX_COMPILED_RULES = 500

SCORE_TYPES = {"model_version": "string", "points": "bigint", "risk": "double"}
SCORES = Table(
    "risk_scores", {"as_of_date": "date", "customer_id": "string", **SCORE_TYPES}
)


def points_to_risk(points: Column) -> Column:
    """Convert scorecard points to a churn probability."""
    return logistic(points / POINTS_PER_LOG_ODDS)


@dataclass(frozen=True)
class Rule:
    """Points for a string feature's ``category`` or a numeric band ``[low_bound, high_bound)``."""

    feature: str
    category: str | None
    low_bound: float | None
    high_bound: float | None
    points: int

    def covers(self, value: float) -> bool:
        """Return whether ``value`` falls within the band. A null bound means unbounded."""
        meets_low_bound = self.low_bound is None or value >= self.low_bound
        return meets_low_bound and (self.high_bound is None or value < self.high_bound)


FeatureInputs = Mapping[str, tuple[str, Column]]
"""Maps each output column name to a feature and the value expression to score for it."""


@dataclass(frozen=True)
class Scorecard(ABC):
    """A single model version, with its base points and the features that have rules.

    Overlapping rules are additive. Rules for unknown features are ignored.
    """

    version: str | None
    base_points: int
    features: Sequence[str]

    @abstractmethod
    def with_feature_points(
        self, df: DataFrame, feature_inputs: FeatureInputs
    ) -> DataFrame:
        """Add a points column per entry in ``feature_inputs``. Requires a ``customer_id``."""

    def with_points(self, df: DataFrame, output_col: str = "points") -> DataFrame:
        """Add each row's total points as ``output_col``."""
        feature_inputs = {
            temp_column_name(feature): (feature, F.col(feature))
            for feature in self.features
        }
        total = sum_columns(
            [_points_literal(self.base_points), *map(F.col, feature_inputs)]
        )
        return (
            self.with_feature_points(df, feature_inputs)
            .withColumn(output_col, total)
            .drop(*feature_inputs)
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``model_version``, ``points`` and ``risk``. An empty scorecard returns no rows."""
        version = F.lit(self.version).cast("string")
        df = df.filter(version.isNotNull()).withColumn("model_version", version)
        return self.with_points(df).withColumn("risk", points_to_risk(F.col("points")))


@dataclass(frozen=True)
class _CompiledScorecard(Scorecard):
    """A scorecard that compiles its rules to column expressions, avoiding joins and shuffles."""

    rules: Sequence[Rule]

    def with_feature_points(
        self, df: DataFrame, feature_inputs: FeatureInputs
    ) -> DataFrame:
        return df.select(
            "*",
            *(
                self._points_of(*feature_inputs[name]).alias(name)
                for name in feature_inputs
            ),
        )

    def _points_of(self, feature: str, value: Column) -> Column:
        rules = [rule for rule in self.rules if rule.feature == feature]
        if not rules:
            return _points_literal(0)
        return (
            _category_points(rules, value)
            if _is_string_feature(feature)
            else _band_points(rules, value)
        )


@dataclass(frozen=True)
class _JoinedScorecard(Scorecard):
    """A scorecard that joins its rules table once per feature, supporting any number of rules."""

    rules: DataFrame

    def with_feature_points(
        self, df: DataFrame, feature_inputs: FeatureInputs
    ) -> DataFrame:
        scored_df = df
        join_key = temp_column_name("value")
        for output_col, (feature, value) in feature_inputs.items():
            rules_df = self.rules.filter(F.col("feature") == feature)
            value = (value if _is_string_feature(feature) else finite(value)).alias(
                join_key
            )
            if _is_string_feature(feature):
                lookup_df = rules_df.groupBy("category").sum("points")
            else:
                lookup_df = _points_by_number(
                    rules_df, df.select(value.alias("number"))
                )
            scored_df = salted_join(
                scored_df.select("*", value),
                lookup_df.toDF(join_key, output_col),
                [join_key],
                spread_by="customer_id",
                keys_from=df.select(value),
            )
            scored_df = scored_df.drop(join_key).fillna(0, output_col)
        return scored_df


def _points_by_number(bands_df: DataFrame, numbers_df: DataFrame) -> DataFrame:
    """Return the points for each distinct ``number`` as a running total of deltas at band edges."""
    low = F.coalesce("low_bound", F.lit(-math.inf))
    high = F.coalesce("high_bound", F.lit(math.inf))
    bands_df = bands_df.filter((low < high) & ~F.isnan(high))
    delta_dfs = [
        numbers_df.dropna(),
        bands_df.select(
            low.alias("number"), F.col("points").cast("bigint").alias("change")
        ),
        bands_df.select(
            high.alias("number"), (-F.col("points").cast("bigint")).alias("change")
        ),
    ]
    net_deltas_df = (
        union_all(delta_dfs)
        .groupBy("number")
        .agg(F.zeroifnull(F.sum("change")).alias("change"))
    )
    totals_df = running_total(net_deltas_df, [], ["number"], F.col("change"), "points")
    return totals_df.select("number", "points")


def _is_string_feature(feature: str) -> bool:
    return CUSTOMER_TYPES[feature] == "string"


def _points_literal(points: int) -> Column:
    return F.expr(f"{points}L")


def _category_points(rules: Iterable[Rule], value: Column) -> Column:
    """Look up a category's total points in a literal map, defaulting to 0."""
    points_by_category = Counter()
    for rule in rules:
        if rule.category is not None:
            points_by_category[rule.category] += rule.points
    categories = literal_array(points_by_category, "string")
    points = literal_array(points_by_category.values(), "bigint")
    lookup = F.map_from_arrays(categories, points)
    return F.coalesce(lookup[value], _points_literal(0))


def _band_points(rules: Sequence[Rule], value: Column) -> Column:
    """Build a step function that sums overlapping bands. Null, NaN and infinities score 0."""
    bounds = {
        bound for rule in rules for bound in (rule.low_bound, rule.high_bound)
    } - {None}
    edges = sorted({-sys.float_info.max, *filter(math.isfinite, bounds), math.inf})
    case_expr = F.when(value < edges[0], _points_literal(0))
    for start, end in pairwise(edges):
        case_expr = case_expr.when(
            value < end,
            _points_literal(sum(r.points for r in rules if r.covers(start))),
        )
    return case_expr.otherwise(_points_literal(0))


def load_scorecards(
    rules_df: DataFrame, max_compiled: int = MAX_COMPILED_RULES
) -> list[Scorecard]:
    """Load all versions in lexicographic order. An empty rules table gives one empty scorecard.

    Rules are collected to the driver only for versions with at most ``max_compiled`` rules.
    """
    version = F.col("model_version")
    feature = F.col("feature")
    summary_df = rules_df.groupBy(version).agg(
        F.zeroifnull(F.sum(F.when(feature == "base", F.col("points")))),
        F.sort_array(F.collect_set(F.when(feature.isin(*FEATURES), feature))),
        (F.count("*") > max_compiled).alias("is_large"),
    )
    versions = sorted(summary_df.collect())
    compilable_df = rules_df.filter(
        ~version.isin([row.model_version for row in versions if row.is_large])
    )
    rules_by_version = defaultdict(list)
    for name, *values in compilable_df.select(
        version, *(field.name for field in fields(Rule))
    ).collect():
        rules_by_version[name].append(Rule(*values))
    scorecards = [
        (
            _JoinedScorecard(
                name, base_points, features, rules_df.filter(version == name)
            )
            if is_large
            else _CompiledScorecard(name, base_points, features, rules_by_version[name])
        )
        for name, base_points, features, is_large in versions
    ]
    return scorecards or [_CompiledScorecard(None, 0, [], [])]


def current_scorecard(
    rules_df: DataFrame, max_compiled: int = MAX_COMPILED_RULES
) -> Scorecard:
    """Load only the scorecard with the lexicographically greatest version."""
    (current_version,) = rules_df.agg(F.max("model_version")).first()
    return load_scorecards(
        rules_df.filter(F.col("model_version") == current_version), max_compiled
    )[0]


def reason_codes(
    df: DataFrame, scorecard: Scorecard, max_reasons: int = 3
) -> DataFrame:
    """Return each customer's top features, ranked by points above the feature's mean in ``df``.

    Only positive contributions are included, and ties are broken by feature name. After one
    aggregation for the means, features are ranked within each customer's row to avoid a shuffle.
    """
    features = scorecard.features or FEATURES
    feature_inputs = {temp_column_name(name): (name, F.col(name)) for name in features}
    points_df = scorecard.with_feature_points(df, feature_inputs).select(
        "customer_id", *feature_inputs
    )
    points_df = points_df.toDF("customer_id", *features)
    count, *totals = points_df.agg(F.count("*"), *map(F.sum, features)).first()
    # Subtract before dividing so the numerator stays integral and rounding error cannot break ties.
    struct_exprs = ", ".join(
        f"struct(({total or 0}D - {name} * {count}D) / {max(count, 1)} AS shortfall,"
        f" '{name}' AS feature, {name} AS feature_points)"
        for name, total in zip(features, totals)
    )
    top_reasons = F.slice(
        F.sort_array(F.expr(f"array({struct_exprs})")), 1, max_reasons
    )
    return (
        points_df.select(
            "customer_id", F.posexplode(top_reasons).alias("position", "reason")
        )
        .filter("reason.shortfall < 0")
        .selectExpr(
            "customer_id",
            "position + 1 AS reason_rank",
            "reason.feature",
            "reason.feature_points",
            "-reason.shortfall AS contribution",
        )
    )
