"""A Cox proportional hazards model of churn, with tenure as the time scale."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnmart.functions.numbers import finite
from churnmart.models.newton import NewtonSearch
from churnmart.operators.joins import lookup_join
from churnmart.operators.labels import label_counts, filter_labelled
from churnmart.operators.sizing import checkpoint_and_measure
from churnmart.session import checkpoint

CHARGE_UNIT = 10

# The level of each categorical feature whose effect is estimated. All others form the baseline.
INDICATORS = {
    "senior_citizen": 1,
    "contract": "Month-to-month",
    "internet_service": "Fiber optic",
    "payment_method": "Electronic check",
    "tech_support": "Yes",
}
TERMS = ("monthly_charges", *INDICATORS)


def estimate_hazard_ratios(
    snapshots: DataFrame, ridge: float = 1.0
) -> dict[str, float]:
    """Estimate each term's hazard ratio, its multiplicative effect on the monthly churn hazard.

    The ratio for ``monthly_charges`` is per ``CHARGE_UNIT``. Each labelled row is a month at risk,
    rows with the same tenure form a risk set, and tied events are handled with Breslow's method.
    The weights maximise the partial log likelihood minus ``ridge / 2`` times their sum of squares.
    """
    optimiser = NewtonSearch(np.zeros(len(TERMS)), np.full(len(TERMS), ridge))
    counts = checkpoint(_count_by_tenure_and_terms(snapshots))
    while not optimiser.done:
        optimiser.advance(
            *_compute_loss_and_derivatives(counts, optimiser.weights.tolist())
        )
    return {term: math.exp(weight) for term, weight in zip(TERMS, optimiser.weights)}


def _count_by_tenure_and_terms(snapshots: DataFrame) -> DataFrame:
    """Count at-risk and churned rows by tenure and terms, adding each tenure's min/max charge."""
    scaled_charge = finite("monthly_charges") / CHARGE_UNIT
    observations = (
        filter_labelled(snapshots)
        .filter((F.col("tenure") >= 0) & scaled_charge.isNotNull())
        .withColumn("monthly_charges", scaled_charge)
        .withColumns(
            {
                n: F.col(n).eqNullSafe(value).cast("int")
                for n, value in INDICATORS.items()
            }
        )
    )
    charge_ranges = checkpoint_and_measure(
        observations.groupBy("tenure").agg(
            F.min("monthly_charges").alias("lowest"),
            F.max("monthly_charges").alias("highest"),
        )
    )
    counts = observations.groupBy("tenure", *TERMS).agg(*label_counts("at_risk"))
    return lookup_join(counts, charge_ranges, ["tenure"], spread_by="monthly_charges")


def _compute_loss_and_derivatives(
    counts: DataFrame, weights: list[float]
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the negative partial log likelihood, its gradient and its Hessian in one query.

    The likelihood is shift-invariant within a risk set. Subtracting the set's highest-risk charge
    from each charge prevents the exponentials from overflowing, even for extreme values.
    """
    reference_col = "highest" if weights[0] > 0 else "lowest"
    score_expr = " + ".join(
        f"{weight!r}D * {term}" for weight, term in zip(weights, TERMS)
    )
    upper_indices = np.triu_indices(len(TERMS))
    term_pairs = [(TERMS[i], TERMS[j]) for i, j in zip(*upper_indices)]

    risk_set_aggs = [
        "sum(churned) AS events",
        "sum(churned) * ln(sum(hazard)) - sum(churned * score) AS loss",
        *(f"sum(churned * {a}) AS observed_{a}" for a in TERMS),
        *(f"sum(hazard * {a}) / sum(hazard) AS mean_{a}" for a in TERMS),
        *(
            f"sum(hazard * {a} * {b}) / sum(hazard) AS mean_{a}_{b}"
            for a, b in term_pairs
        ),
    ]
    global_aggs = [
        "sum(loss)",
        *(f"sum(events * mean_{a} - observed_{a})" for a in TERMS),
        *(f"sum(events * (mean_{a}_{b} - mean_{a} * mean_{b}))" for a, b in term_pairs),
    ]
    sums = (
        counts.withColumn(
            "monthly_charges", F.col("monthly_charges") - F.col(reference_col)
        )
        .selectExpr("*", f"{score_expr} AS score", "at_risk * exp(score) AS hazard")
        .groupBy("tenure")
        .agg(*map(F.expr, risk_set_aggs))
        .selectExpr(*global_aggs)
        .first()
    )
    loss, gradient, triangle = np.split(
        np.array([s or 0.0 for s in sums]), [1, 1 + len(TERMS)]
    )
    hessian = np.zeros((len(TERMS), len(TERMS)))
    hessian[upper_indices] = hessian.T[upper_indices] = triangle
    return loss[0], gradient, hessian
