"""Outlier detection for monthly charges among customers with the same services."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.functions.numbers import finite
from churnmart.operators.joins import lookup_join
from churnmart.operators.ranking import running_total
from churnmart.operators.sizing import SizedFrame, checkpoint_and_measure

PEER_GROUP_COLUMNS = ("internet_service_sk", "service_bundle_sk")

# Prevents floating-point error from flagging a charge that lies exactly on a Tukey fence.
_FENCE_TOLERANCE = 0.001


def find_charge_outliers(
    fact: DataFrame, min_peers: int = 8, iqr_factor: float = 1.5
) -> DataFrame:
    """Return fact rows with charges over ``iqr_factor`` IQRs outside their peers' quartiles."""
    charge = F.col("monthly_charges")
    charges_df = fact.filter(finite(charge).isNotNull())
    quartiles = _compute_quartiles(charges_df).derive(
        lambda df: df.filter(F.col("peers") >= min_peers)
    )
    margin = iqr_factor * (F.col("q3") - F.col("q1")) + _FENCE_TOLERANCE
    side = F.when(F.col("q1") - charge > margin, "low").when(
        charge - F.col("q3") > margin, "high"
    )
    return (
        lookup_join(
            charges_df,
            quartiles,
            PEER_GROUP_COLUMNS,
            spread_by="customer_id",
            how="inner",
        )
        .select(
            "customer_id",
            *PEER_GROUP_COLUMNS,
            charge,
            "peers",
            "q1",
            "q3",
            side.alias("side"),
        )
        .filter("side IS NOT NULL")
    )


def _compute_quartiles(charges_df: DataFrame) -> SizedFrame:
    """Compute exact ``peers, q1, q3`` per group from cumulative counts of its distinct charges.

    ``percentile_disc`` would hold a whole group's charges in one task's memory.
    """
    histogram = checkpoint_and_measure(
        charges_df.groupBy(*PEER_GROUP_COLUMNS, "monthly_charges").count()
    )
    sizes = histogram.derive(
        lambda df: df.groupBy(*PEER_GROUP_COLUMNS).agg(F.sum("count").alias("peers"))
    )
    ranked = running_total(
        histogram, PEER_GROUP_COLUMNS, ["monthly_charges"], F.col("count"), "rank"
    )

    def quartile(number: int) -> Column:
        at_or_above = 4 * F.col("rank") >= number * F.col("peers")
        return F.min(F.when(at_or_above, F.col("monthly_charges"))).alias(f"q{number}")

    quartiles = (
        lookup_join(
            ranked, sizes, PEER_GROUP_COLUMNS, spread_by="monthly_charges", how="inner"
        )
        .groupBy(*PEER_GROUP_COLUMNS, "peers")
        .agg(quartile(1), quartile(3))
    )
    return SizedFrame(quartiles, histogram.size_bytes)
