"""Distributed connected components using iterative graph contraction.

Edges are partitioned evenly regardless of their endpoints, so high-degree nodes do not cause skew.
Each task computes the components of its own partition. Every node is then assigned its best-ranked
root across all tasks, and the edges between different roots form the next, smaller graph. Ranks are
re-randomized each round, which keeps the number of rounds logarithmic even for long chains.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnmart.llm.arrays import mix64
from churnmart.llm.runtime import prepare_workers
from churnmart.operators.joins import salted_join
from churnmart.session import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in the bigint edges ``(a, b)`` to a ``root`` representing its component.

    ``edges`` is read twice, so it should be materialized.
    """
    prepare_workers(edges.sparkSession)
    return _contract_graph(edges.select("a", "b"), edges_per_task, depth=0)


def assign_component_ids(
    members: DataFrame, roots: DataFrame, id_column: str
) -> DataFrame:
    """Add ``component_id``, the minimum id among members whose ``node`` has the same root.

    A node missing from ``roots`` is its own root. A member with a null node is a singleton.
    """
    singletons = members.filter("node IS NULL").withColumn(
        "component_id", F.col(id_column)
    )
    with_roots = salted_join(
        members.filter("node IS NOT NULL"), roots, ["node"], id_column
    )
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "node")), "members"
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min(id_column).alias("component_id")
    )
    assigned = salted_join(with_roots, component_ids, ["root"], id_column)
    return assigned.unionByName(singletons, allowMissingColumns=True)


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each node in ``0 .. n_nodes - 1`` to the smallest node in its component."""
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return parent


def _contract_graph(edges: DataFrame, edges_per_task: int, depth: int) -> DataFrame:
    n_partitions = max(1, -(-edges.count() // edges_per_task))
    merge = partial(_merge_edges, seed=depth)
    local_roots = edges.repartition(n_partitions).mapInArrow(
        merge, "node long, root long, rank long"
    )
    local_roots = materialize(local_roots, "stars")
    if n_partitions == 1:
        return local_roots.select("node", "root")
    labels = materialize(
        local_roots.groupBy("node").agg(F.min_by("root", "rank").alias("label")),
        "labels",
    )
    labeled_roots = salted_join(local_roots, labels.toDF("root", "b"), ["root"], "node")
    cross_edges = labeled_roots.join(labels.toDF("node", "a"), "node").filter("a != b")
    cross_edges = cross_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    next_roots = _contract_graph(
        materialize(cross_edges.distinct(), "edges"), edges_per_task, depth + 1
    )
    joined = salted_join(labels, next_roots.toDF("label", "root"), ["label"], "node")
    return materialize(
        joined.select("node", F.coalesce("root", "label").alias("root")), "roots"
    )


def _merge_edges(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    ranks, first_idx, local_ids = np.unique(
        mix64(endpoints, seed).view(np.int64), return_index=True, return_inverse=True
    )
    root = find_local_roots(len(ranks), *local_ids.reshape(2, -1))
    yield pa.record_batch(
        {
            "node": endpoints[first_idx],
            "root": endpoints[first_idx[root]],
            "rank": ranks[root],
        }
    )
