"""Customer lifetime value (discounted future revenue) per plan, as a Markov reward process.

A plan's value is its mean charge plus the discounted expected value of its customers' plans at the
next snapshot. Customers missing from that snapshot contribute zero future value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnmart.functions.numbers import finite_or_zero
from churnmart.models.linear_system import ROWS_PER_BLOCK, solve_linear_system
from churnmart.operators.joins import lookup_join, salted_join
from churnmart.operators.sizing import checkpoint_and_measure
from churnmart.operators.timeline import Timeline, next_snapshot_value
from churnmart.schema import REQUIRED_CATEGORIES
from churnmart.session import checkpoint


def estimate_plan_lifetime_values(
    snapshots: DataFrame, discount: float = 0.99, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Return ``observations, mean_charge, lifetime_value`` per plan seen before the latest date.

    Customer histories are aggregated into plan transition counts. Self-transitions, by far the most
    common, are solved in closed form. Transitions between different plans are handled by
    :mod:`churnmart.models.linear_system`, with ``rows_per_block`` controlling the task size.
    """
    if not 0 <= discount < 1:
        raise ValueError("the discount factor must be at least 0 and below 1")
    timeline = Timeline.of(snapshots)
    plans = checkpoint_and_measure(
        snapshots.filter(F.col("as_of_date") < timeline.latest)
        .groupBy(*REQUIRED_CATEGORIES)
        .agg(
            F.count("*").alias("observations"),
            F.avg(finite_or_zero("monthly_charges")).alias("mean_charge"),
        )
        .withColumn("plan", F.monotonically_increasing_id())
    )
    # Replace twelve string columns with a numeric surrogate key to reduce shuffle size.
    categories = F.struct(*REQUIRED_CATEGORIES).alias("categories")
    plan_history = lookup_join(
        snapshots.select("customer_id", "as_of_date", categories),
        plans.derive(lambda df: df.select(categories, "plan")),
        ["categories"],
        spread_by="customer_id",
        how="inner",
    )
    transitions = checkpoint(
        plan_history.select(
            "plan", next_snapshot_value("plan", timeline).alias("successor")
        )
        .dropna()
        .groupBy("plan", "successor")
        .count()
    )

    self_transitions = transitions.filter("plan = successor").selectExpr(
        "plan", "count AS stays"
    )
    nodes = plans.frame.join(self_transitions, "plan", "left").select(
        F.col("plan").alias("node"),
        (F.col("observations") - discount * F.coalesce("stays", F.lit(0))).alias(
            "outflow"
        ),
        (F.col("mean_charge") * F.col("observations") / F.col("outflow")).alias("own"),
    )
    nodes = checkpoint(nodes)
    edges = transitions.filter("plan != successor").withColumnRenamed("plan", "node")
    edges = salted_join(edges, nodes, ["node"], spread_by="successor").select(
        "node",
        "successor",
        (discount * F.col("count") / F.col("outflow")).alias("weight"),
    )
    values = solve_linear_system(nodes, checkpoint(edges), discount, rows_per_block)
    return plans.frame.join(values.toDF("plan", "lifetime_value"), "plan").drop("plan")
