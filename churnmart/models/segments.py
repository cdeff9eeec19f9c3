"""K-means customer segmentation by tenure and spending.

Clusters are initialised from the four quadrants of tenure and monthly charge. Those with the
largest sum of squared errors (SSE) are split until there are enough, then refined with Lloyd's
algorithm. Unlike random initialisation, this gives the same segments regardless of partitioning
and never fits worse than the quadrants. Each iteration is one aggregation over three columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.functions.numbers import finite
from churnmart.operators.columns import has_null, prevent_inlining
from churnmart.operators.labels import is_labelled
from churnmart.schema import NUMERIC_FEATURES, Table

SEGMENT_PROFILES = Table(
    "customer_segments",
    {
        "segment": "int",
        **dict.fromkeys(NUMERIC_FEATURES, "double"),
        "customers": "bigint",
        "churn_rate": "double",
    },
)

_STANDARDISED_COLUMNS = tuple(f"{name}_standardised" for name in NUMERIC_FEATURES)
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class _Cluster:
    size: int
    moved: int
    mean: np.ndarray
    variance: np.ndarray
    extent: np.ndarray

    @property
    def scatter(self) -> float:
        """The within-cluster sum of squared errors; exactly 0 if all points are equal."""
        return self.size * self.variance[self.extent > 0].sum()

    def halves(self) -> list[np.ndarray]:
        """Return two centroids on either side of the mean, close enough that SSE cannot grow."""
        axis = np.argmax(self.variance * (self.extent > 0))
        offset = (
            np.eye(len(_STANDARDISED_COLUMNS))[axis]
            * self.variance[axis]
            / self.extent[axis]
        )
        return [self.mean - offset, self.mean + offset]


def assign_segments(
    customers_df: DataFrame, num_segments: int = 6, convergence_threshold: float = 0.99
) -> DataFrame:
    """Add ``segment``, from 1 to ``num_segments``; null where a numeric feature is missing.

    Iteration stops once the fraction of customers nearest to their own segment's centroid reaches
    ``convergence_threshold``. Fewer segments are returned only if there are fewer distinct points.
    """
    if num_segments < 4:
        raise ValueError(
            "the search starts from four quadrants, so it needs at least 4 segments"
        )
    standardised_df = _standardise(customers_df)
    points_df = standardised_df.filter(~has_null(_STANDARDISED_COLUMNS))
    quadrant = F.expr(
        f"2 * int({_STANDARDISED_COLUMNS[0]} > 0) + int({_STANDARDISED_COLUMNS[1]} > 0)"
    )
    assignment = quadrant
    clusters = _summarise_clusters(points_df, quadrant, quadrant)
    for _ in range(_MAX_ITERATIONS):
        centroids = _next_centres(clusters, num_segments)
        new_assignment = _nearest_centre(centroids)
        new_clusters = _summarise_clusters(points_df, new_assignment, assignment)
        is_cluster_count_stable = len(centroids) == len(clusters) == len(new_clusters)
        num_reassigned = sum(c.moved for c in new_clusters)
        num_points = sum(c.size for c in new_clusters)
        if (
            is_cluster_count_stable
            and assignment is not quadrant
            and num_reassigned <= (1 - convergence_threshold) * num_points
        ):
            return standardised_df.withColumn(
                "segment", prevent_inlining(assignment)
            ).drop(*_STANDARDISED_COLUMNS)
        assignment = new_assignment
        clusters = new_clusters
    raise ArithmeticError(f"the segments did not settle in {_MAX_ITERATIONS} steps")


def segment_profiles(segmented_df: DataFrame) -> DataFrame:
    """Return each segment's centroid in the original feature units, its size and its churn rate."""
    return (
        segmented_df.filter("segment IS NOT NULL")
        .groupBy("segment")
        .agg(
            *(F.avg(name).alias(name) for name in NUMERIC_FEATURES),
            F.count("*").alias("customers"),
            F.avg(F.when(is_labelled(), F.col("churn"))).alias("churn_rate"),
        )
    )


def _standardise(customers_df: DataFrame) -> DataFrame:
    features_df = customers_df.withColumns(
        dict(zip(_STANDARDISED_COLUMNS, map(finite, NUMERIC_FEATURES)))
    )
    for global_stats in _summarise_clusters(
        features_df.filter(~has_null(_STANDARDISED_COLUMNS)), F.lit(0), F.lit(0)
    ):
        stddevs = np.where(
            global_stats.extent > 0, np.sqrt(global_stats.variance), np.inf
        )
        scaling_params = zip(
            _STANDARDISED_COLUMNS, global_stats.mean.tolist(), stddevs.tolist()
        )
        features_df = features_df.withColumns(
            {
                name: (F.col(name) - mean) / stddev
                for name, mean, stddev in scaling_params
            }
        )
    return features_df


def _summarise_clusters(
    points_df: DataFrame, assignment: Column, previous_assignment: Column
) -> list[_Cluster]:
    """Return statistics and reassignment counts for non-empty clusters, ordered by cluster ID."""
    agg_templates = ("avg({0})", "var_pop({0})", "max({0}) - min({0})")
    agg_exprs = [
        F.expr(f"array({', '.join(map(template.format, _STANDARDISED_COLUMNS))})")
        for template in agg_templates
    ]
    rows = (
        points_df.withColumns({"cluster": assignment, "previous": previous_assignment})
        .groupBy("cluster")
        .agg(F.count("*"), F.expr("count_if(cluster != previous)"), *agg_exprs)
        .collect()
    )
    return [
        _Cluster(size, num_reassigned, *map(np.array, stats))
        for _, size, num_reassigned, *stats in sorted(rows)
    ]


def _next_centres(clusters: Sequence[_Cluster], target_count: int) -> list[np.ndarray]:
    """Return the next centroids, splitting the highest-SSE clusters if below ``target_count``."""
    indices_by_sse = sorted(
        range(len(clusters)), key=lambda index: -clusters[index].scatter
    )
    to_split = {
        index
        for index in indices_by_sse[: target_count - len(clusters)]
        if clusters[index].scatter > 0
    }
    return [
        centroid
        for index, cluster in enumerate(clusters)
        for centroid in (cluster.halves() if index in to_split else [cluster.mean])
    ]


def _nearest_centre(centroids: Sequence[np.ndarray]) -> Column:
    """Return the 1-based index of the nearest centroid, or null if any feature is null."""
    # Squared distance without the point's squared norm, which is the same for every centroid.
    distances = ", ".join(
        f"{centroid @ centroid:.17e}D"
        + "".join(
            f" {-2 * value:+.17e}D * {name}"
            for name, value in zip(_STANDARDISED_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    distance_array = f"CAST(array({distances}) AS ARRAY<DOUBLE>)"
    return F.expr(f"int(array_position({distance_array}, array_min({distance_array})))")
