"""Feature statistics: information value, correlation and drift."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.functions.numbers import finite
from churnmart.operators.columns import literal_array, melt
from churnmart.operators.labels import has_churned, filter_labelled
from churnmart.operators.timeline import Timeline
from churnmart.schema import FEATURES

BIN_WIDTHS = {"tenure": 12, "monthly_charges": 10, "total_charges": 500}
CORRELATED_COLUMNS = (
    "churn",
    "monthly_charges",
    "senior_citizen",
    "tenure",
    "total_charges",
)

_SMOOTHING = 0.5


def compute_information_value(snapshots: DataFrame) -> DataFrame:
    """Compute each binned feature's information value for churners versus non-churners."""
    counts = (
        _bin_features(filter_labelled(snapshots), "churn")
        .groupBy("feature", "bin")
        .agg(
            F.count_if(has_churned()).alias("p_rows"),
            F.count_if(~has_churned()).alias("q_rows"),
        )
    )
    return compute_divergence(counts, ["feature"], "information_value")


def compute_psi(snapshots: DataFrame) -> DataFrame:
    """Compute each feature's population stability index on every later date against the first."""
    timeline = Timeline.of(snapshots)
    is_baseline = F.col("as_of_date") == timeline.earliest
    psi_dates = F.when(is_baseline, timeline.after("as_of_date")).otherwise(
        F.array("as_of_date")
    )
    counts = (
        _bin_features(snapshots, "as_of_date")
        .groupBy("as_of_date", "feature", "bin")
        .count()
        .select(
            F.explode(psi_dates).alias("as_of_date"),
            "feature",
            "bin",
            F.when(is_baseline, 0).otherwise(F.col("count")).alias("p_rows"),
            F.when(is_baseline, F.col("count")).otherwise(0).alias("q_rows"),
        )
        .groupBy("as_of_date", "feature", "bin")
        .agg(F.sum("p_rows").alias("p_rows"), F.sum("q_rows").alias("q_rows"))
    )
    return compute_divergence(counts, ["as_of_date", "feature"], "psi")


def compute_divergence(
    counts: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Return each group's bin count (``bins``) and the sum of (p - q) ln(p / q) over its bins.

    ``counts`` has one row per bin with ``p_rows`` and ``q_rows``. Both get additive smoothing of
    0.5 so that an empty bin does not make the sum infinite. The proportions p and q each sum to 1,
    so the totals inside the logarithm cancel and one aggregation suffices.
    """
    p = F.col("p_rows") + _SMOOTHING
    q = F.col("q_rows") + _SMOOTHING
    log_ratio = F.ln(p / q)
    divergence = F.sum(p * log_ratio) / F.sum(p) - F.sum(q * log_ratio) / F.sum(q)
    differs = (F.min(log_ratio) < F.max(log_ratio)) & (divergence > 0)
    return counts.groupBy(*group_cols).agg(
        F.count("*").alias("bins"),
        F.when(differs, divergence).otherwise(0.0).alias(output_col),
    )


def compute_correlations(snapshots: DataFrame) -> DataFrame:
    """Compute Pearson's r per date and pair of ``CORRELATED_COLUMNS``.

    Only rows where both values are finite are used. The result is null if either column is
    constant over those rows.
    """
    finite_df = snapshots.select(
        "as_of_date", *(finite(c).alias(c) for c in CORRELATED_COLUMNS)
    )
    column_pairs = list(combinations(CORRELATED_COLUMNS, 2))
    stack_args = ", ".join(
        f"{index}, nvl2({b}, {a}, NULL), nvl2({a}, {b}, NULL)"
        for index, (a, b) in enumerate(column_pairs)
    )
    pair_names = literal_array(column_pairs, "array<string>")[F.col("pair")]
    return (
        finite_df.selectExpr(
            "as_of_date", f"stack({len(column_pairs)}, {stack_args}) AS (pair, x, y)"
        )
        .groupBy("as_of_date", "pair")
        .agg(
            pair_names[0].alias("column_a"),
            pair_names[1].alias("column_b"),
            F.count("x").alias("pairs"),
            _safe_corr("x", "y").alias("correlation"),
        )
        .drop("pair")
    )


def _safe_corr(x: str, y: str) -> Column:
    """Aggregate to Pearson's r, or null on a constant column, where ``corr`` divides by zero."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(both_vary, F.when(F.abs(r) > 1, F.signum(r)).otherwise(r))


def _bin_features(df: DataFrame, id_col: str) -> DataFrame:
    """Unpivot to one row per input row and feature, with its ``bin`` (null for missing values)."""
    return melt(
        df, [id_col], {name: _feature_bin(name) for name in FEATURES}, "feature", "bin"
    )


def _feature_bin(feature: str) -> Column:
    if feature not in BIN_WIDTHS:
        return F.col(feature).cast("string")
    scaled = finite(feature) / BIN_WIDTHS[feature]
    # A double this large is already integral, and could overflow the bigint that floor returns.
    return F.when(F.abs(scaled) >= 2**62, scaled.cast("string")).otherwise(
        F.floor(scaled).cast("string")
    )
