"""Approximate aggregations using sketches of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnmart.functions.numbers import finite
from churnmart.functions.text import is_missing
from churnmart.operators.columns import melt
from churnmart.operators.joins import lookup_join
from churnmart.operators.sizing import measure_all
from churnmart.operators.timeline import Timeline
from churnmart.schema import CUSTOMER_COLUMNS, NUMERIC_FEATURES, Table

# Sketches of 2^14 entries have a standard error of about 0.8%.
SKETCH_LOG_SIZE = 14

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

_FREQUENCY_ERROR = 0.1

# Merging frequency counters is slow, so per-task sketches are first merged in this many groups.
_MERGE_PARTITIONS = 128

MONTH_SKETCHES = Table(
    "monthly_customer_sketches",
    {"month": "date", "row_count": "bigint", "sketch": "binary"},
)
DATE_SKETCHES = Table(
    "snapshot_customer_sketches",
    {"as_of_date": "date", "customers": "bigint", "sketch": "binary"},
)


def build_month_sketches(feed: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of customer ids and a row count for each month of the feed."""
    return (
        feed.filter(~is_missing("customer_id"))
        .groupBy(F.trunc("extract_date", "month").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("customer_id", SKETCH_LOG_SIZE).alias("sketch"),
        )
    )


def estimate_distinct_customers(month_sketches: DataFrame) -> DataFrame:
    """Estimate the distinct customers per month, per quarter and overall by merging sketches."""
    periods = {
        "month": F.col("month"),
        "quarter": F.trunc("month", "quarter"),
        "all": F.lit(None).cast("date"),
    }
    sketches = month_sketches.withColumn("first_day", F.col("month"))
    return (
        melt(sketches, ["first_day", "row_count", "sketch"], periods, "grain", "period")
        .groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min("first_day")).alias("period_start"),
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
        )
        .drop("period")
    )


def build_date_sketches(snapshots: DataFrame) -> DataFrame:
    """Build a theta sketch of customer ids and a row count for each snapshot date."""
    return snapshots.groupBy("as_of_date").agg(
        F.count("*").alias("customers"),
        F.theta_sketch_agg(F.xxhash64("customer_id"), SKETCH_LOG_SIZE).alias("sketch"),
    )


def estimate_customer_overlap(date_sketches: DataFrame) -> DataFrame:
    """Estimate the customer overlap between each pair of dates by intersecting their sketches."""
    sides = measure_all(
        {
            side: date_sketches.toDF(
                f"date_{side}", f"customers_{side}", f"sketch_{side}"
            )
            for side in "ab"
        }
    )
    pairs = date_sketches.select(
        F.col("as_of_date").alias("date_a"),
        F.explode(Timeline.of(date_sketches).after("as_of_date")).alias("date_b"),
    )
    pairs = lookup_join(pairs, sides["a"], ["date_a"], spread_by="date_b", how="inner")
    pairs = lookup_join(pairs, sides["b"], ["date_b"], spread_by="date_a", how="inner")
    estimate = F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b"))
    overlap = F.least(estimate, "customers_a", "customers_b")
    return pairs.select(
        "date_a", "date_b", "customers_a", "customers_b", overlap.alias("shared")
    )


def estimate_feature_quantiles(
    snapshots: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the ``PERCENTILES`` of every numeric feature on every date."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    feature_cols = {name: finite(name) for name in NUMERIC_FEATURES}
    return (
        melt(snapshots, ["as_of_date"], feature_cols, "feature", "value")
        .filter("value IS NOT NULL")
        .groupBy("as_of_date", "feature")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("value", fractions, round(1 / rank_error)).alias(
                "estimates"
            ),
        )
        .select(
            "*", F.explode(F.map_from_arrays(F.lit(list(PERCENTILES)), "estimates"))
        )
        .selectExpr(
            "as_of_date", "feature", "key AS pct", "value_count", "value AS estimate"
        )
    )


def find_frequent_values(feed: DataFrame, min_percent: float = 1) -> DataFrame:
    """Find each raw column's non-missing values that occur in at least ``min_percent`` of rows.

    A single pass keeps a fixed number of counters per column, so memory and shuffle size stay
    bounded even for high-cardinality ids and totals. The estimation error is at most a tenth of the
    threshold. There are no false negatives, but values just below the threshold may be included.
    """
    min_frequency = (1 - _FREQUENCY_ERROR) * min_percent / 100
    # Reserve one top-k slot for null. The sketch's error is under 3.5 / num_counters of all rows.
    k = math.ceil(1 / min_frequency) + 1
    num_counters = math.ceil(3.5 / (_FREQUENCY_ERROR * min_percent / 100))
    sketches = [
        F.expr(f"approx_top_k_accumulate({name}, {num_counters}) AS {name}")
        for name in CUSTOMER_COLUMNS
    ]
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {k})"
    )
    return (
        feed.withColumn("merger", F.spark_partition_id() % _MERGE_PARTITIONS)
        .groupBy("merger")
        .agg(F.count("*").alias("rows"), *sketches)
        .unpivot("rows", CUSTOMER_COLUMNS, "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.sum("rows").alias("total_rows"), top_k.alias("top"))
        .select(
            "column_name",
            F.inline("top").alias("raw_value", "estimated_rows"),
            "total_rows",
        )
        .filter(~is_missing("raw_value"))
        .filter(F.col("estimated_rows") >= min_frequency * F.col("total_rows"))
    )
