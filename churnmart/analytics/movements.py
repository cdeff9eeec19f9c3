"""Revenue movements, cohort retention and contract transitions between snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnmart.functions.numbers import finite_or_zero
from churnmart.operators.labels import has_churned
from churnmart.operators.timeline import Timeline, customer_history, next_snapshot_value


def compute_revenue_movements(snapshots: DataFrame) -> DataFrame:
    """Break down each date's change in monthly revenue by movement type.

    A customer present on a date or the previous one is ``new``, ``returned``, ``lost``, ``raised``,
    ``lowered`` or ``steady``. Each row emits the movement for its own date, plus a ``lost``
    movement if the customer is absent on the next date, which avoids a self-join.
    """
    timeline = Timeline.of(snapshots)
    window = customer_history()
    charge = F.col("charge")
    prev_charge = F.col("before")
    zero = F.lit(0.0)
    charges_df = (
        snapshots.withColumn("charge", finite_or_zero("monthly_charges"))
        .withColumns(
            {
                "last_seen": F.lag("as_of_date").over(window),
                "last_charge": F.lag("charge").over(window),
                "next_charge": next_snapshot_value("charge", timeline),
            }
        )
        .withColumn(
            "before",
            F.when(
                timeline.following("last_seen") == F.col("as_of_date"),
                F.col("last_charge"),
            ),
        )
    )
    movement_type = (
        F.when(F.isnull("last_seen"), "new")
        .when(prev_charge.isNull(), "returned")
        .when(charge > prev_charge, "raised")
        .when(charge < prev_charge, "lowered")
        .otherwise("steady")
    )
    lost_date = F.when(F.isnull("next_charge"), timeline.following("as_of_date"))
    movements = F.array(
        _movement_struct(
            F.col("as_of_date"), movement_type, F.coalesce(prev_charge, zero), charge
        ),
        _movement_struct(lost_date, F.lit("lost"), charge, zero),
    )
    return (
        charges_df.select(F.inline(movements))
        .filter(F.col("as_of_date") > timeline.earliest)
        .groupBy("as_of_date", "movement")
        .agg(
            F.count("*").alias("customers"),
            F.sum("before").alias("revenue_before"),
            F.sum("after").alias("revenue_after"),
        )
    )


def _movement_struct(
    as_of: Column, movement: Column, before: Column, after: Column
) -> Column:
    return F.struct(
        as_of.alias("as_of_date"),
        movement.alias("movement"),
        before.alias("before"),
        after.alias("after"),
    )


def compute_cohort_retention(snapshots: DataFrame) -> DataFrame:
    """Compute retention for each first-seen cohort on its start date and every later date."""
    group_cols = ["cohort_date", "as_of_date"]
    counts = (
        snapshots.withColumn(
            "cohort_date", F.first("as_of_date").over(customer_history())
        )
        .groupBy(group_cols)
        .agg(
            F.count("*").alias("present"), F.count_if(~has_churned()).alias("retained")
        )
    )
    # A cohort has at most one entry per snapshot date, so its counts fit in a single map.
    entry = F.struct("as_of_date", F.struct("present", "retained"))
    counts_by_date = F.map_from_entries(F.collect_list(entry))
    report_dates = F.array_prepend(
        Timeline.of(snapshots).after("cohort_date"), F.col("cohort_date")
    )

    def get_count(metric: str, date_col: str) -> Column:
        return F.coalesce(F.col("by_date")[F.col(date_col)][metric], F.lit(0))

    return (
        counts.groupBy("cohort_date")
        .agg(counts_by_date.alias("by_date"))
        .withColumn("as_of_date", F.explode(report_dates))
        .select(
            *group_cols,
            get_count("present", "cohort_date").alias("cohort_size"),
            get_count("present", "as_of_date").alias("present"),
            get_count("retained", "as_of_date").alias("retained"),
        )
        .withColumn("retention_rate", F.col("retained") / F.col("cohort_size"))
    )


def count_contract_transitions(snapshots: DataFrame) -> DataFrame:
    """Count contract type transitions and customer drop-offs between consecutive snapshots."""
    timeline = Timeline.of(snapshots)
    counts = (
        snapshots.withColumn(
            "successor", next_snapshot_value(F.struct("contract"), timeline)
        )
        .filter(F.col("as_of_date") < timeline.latest)
        .groupBy(
            F.col("contract").alias("from_contract"),
            F.col("successor.contract").alias("to_contract"),
            F.isnull("successor").alias("gone"),
        )
        .agg(F.count("*").alias("transitions"))
    )
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_contract"))
    return counts.withColumn("share", F.col("transitions") / total_outgoing)
