"""Distributed solver for the sparse linear system ``value = own + sum(weight * successor value)``.

Fixed-point iteration reduces the error by only the discount factor per pass, which at 0.99 means
thousands of joins. This module uses the generalized conjugate residual (GCR) method with a block
Jacobi preconditioner instead. Nodes are hash-partitioned into blocks of bounded size. In each
iteration, tasks solve their blocks exactly for the current residual, one join multiplies that
correction by the full system matrix, and the correction is combined with the previous ones to
minimise the residual. A single-block graph converges in one iteration.
"""

from __future__ import annotations

import logging
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from churnmart.operators.columns import literal_array
from churnmart.operators.joins import salted_join
from churnmart.session import checkpoint

logger = logging.getLogger(__name__)

ROWS_PER_BLOCK = 500_000

# Relative and absolute tolerance for each equation's residual.
_TOLERANCE = 1e-12
_MAX_STORED_CORRECTIONS = 100
_MAX_ITERATIONS = 2000


def solve_linear_system(
    nodes: DataFrame,
    edges: DataFrame,
    contraction: float,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Solve for each node's ``value``.

    Expects materialized ``nodes`` with columns ``(node, own)`` and ``edges`` with columns
    ``(node, successor, weight)``. Each node's outgoing weights must sum to at most ``contraction``,
    which must be less than 1.
    """
    n_blocks = max(1, math.ceil((nodes.count() + edges.count()) / rows_per_block))
    empty_array = F.array().cast("array<double>")
    state = nodes.select("node", F.col("own").alias("missing")).withColumns(
        {"value": F.lit(0.0), "corrections": empty_array, "effects": empty_array}
    )
    abs_residual = F.abs("missing")
    for iteration in range(_MAX_ITERATIONS):
        is_unconverged = abs_residual > _TOLERANCE * (F.abs("value") + 1)
        n_unconverged, max_norm = state.agg(
            F.count_if(is_unconverged), F.max(abs_residual)
        ).first()
        if not n_unconverged:
            logger.info("solved %d blocks in %d steps", n_blocks, iteration)
            return state.select("node", "value")
        if not (n_stored := iteration % _MAX_STORED_CORRECTIONS):
            state = state.withColumns(
                {"corrections": empty_array, "effects": empty_array}
            )
        scaled_residuals = state.select(
            "node", (F.col("missing") / max_norm).alias("own")
        )
        correction = checkpoint(
            _solve_blocks(scaled_residuals, edges, n_blocks, contraction)
        )
        state = _orthogonalize_and_step(
            state.join(_with_residual_effect(correction, edges), "node"), n_stored
        )
    raise ArithmeticError(f"no convergence after {_MAX_ITERATIONS} steps")


def _solve_blocks(
    nodes: DataFrame, edges: DataFrame, n_blocks: int, contraction: float
) -> DataFrame:
    """Compute each node's ``correction`` by solving its block, ignoring cross-block edges."""
    max_sweeps = math.ceil(math.log(2**-60, max(contraction, 0.5)))

    def block_id(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(n_blocks))

    def solve_block(block_nodes: pa.Table, block_edges: pa.Table) -> pa.Table:
        block_nodes = block_nodes.sort_by("node")
        ids = block_nodes["node"].to_numpy()
        rhs = block_nodes["own"].to_numpy()
        src, dst = (
            np.searchsorted(ids, block_edges[column])
            for column in ("node", "successor")
        )
        value = rhs
        weight = block_edges["weight"].to_numpy()
        for _ in range(max_sweeps):
            value, previous = (
                rhs + np.bincount(src, weight * value[dst], len(ids)),
                value,
            )
            if np.array_equal(value, previous):
                break
        return pa.table({"node": ids, "correction": value})

    def group_by_block(df: DataFrame) -> GroupedData:
        return df.withColumn("block", block_id("node")).groupBy("block")

    intra_block_edges = group_by_block(
        edges.filter(block_id("node") == block_id("successor"))
    )
    return (
        group_by_block(nodes)
        .cogroup(intra_block_edges)
        .applyInArrow(solve_block, "node long, correction double")
    )


def _with_residual_effect(correction: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``effect``, the reduction in each equation's residual if the correction were applied."""
    joined = salted_join(
        edges, correction.toDF("successor", "onward"), ["successor"], "node"
    )
    inflows = joined.groupBy("node").agg(
        F.sum(F.col("weight") * F.col("onward")).alias("inflow")
    )
    effect = F.col("correction") - F.zeroifnull("inflow")
    return (
        correction.join(inflows, "node", "left")
        .withColumn("effect", effect)
        .drop("inflow")
    )


def _orthogonalize_and_step(state: DataFrame, n_stored: int) -> DataFrame:
    """Orthogonalize the new effect against the stored ones and take a minimal-residual step."""
    effect = F.col("effect")
    correction = F.col("correction")
    if n_stored:
        state = checkpoint(state)
        dot_products = state.select(
            "effect", F.posexplode("effects").alias("number", "kept")
        )
        dot_products = dot_products.groupBy("number").agg(F.sum(effect * F.col("kept")))
        coefficients = literal_array(
            (coef for _, coef in sorted(dot_products.collect())), "double"
        )

        def combine_basis(basis_col: str) -> Column:
            terms = F.zip_with(basis_col, coefficients, lambda x, coef: x * coef)
            return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)

        state = state.withColumns(
            {
                "effect": effect - combine_basis("effects"),
                "correction": correction - combine_basis("corrections"),
            }
        )
    state = checkpoint(state)
    norm_sq, dot = state.agg(
        F.sum(effect * effect), F.sum(effect * F.col("missing"))
    ).first()
    return state.withColumns(
        {
            "value": F.col("value") + dot / norm_sq * correction,
            "missing": F.col("missing") - dot / norm_sq * effect,
            "corrections": F.array_append(
                "corrections", correction / math.sqrt(norm_sq)
            ),
            "effects": F.array_append("effects", effect / math.sqrt(norm_sq)),
        }
    ).drop("effect", "correction")
