"""Near-duplicate detection for embeddings using a pivot-permutation index.

A vector's signature lists its nearest pivots (fixed reference points) in order of distance, so
similar vectors have similar signatures. Each pivot has a posting list of the vectors whose
signature contains it. Two vectors in a list are candidates if they share enough pivots, and are
linked if their exact cosine similarity meets the threshold. There are no false positives, but a few
links may be missed.

Pairs are never emitted. Each posting list is processed in tiles of bounded size, and a tile outputs
only per-vector link counts and local connectivity. Identical vectors are collapsed into a single
weighted node.

A vector appears in one posting list per signature entry, so postings carry only its quantized code.
The full vector is joined only to postings that still have a candidate after prefiltering on codes.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.llm.arrays import Ragged, concat_ranges, row_indices
from churnmart.llm.components import (
    connected_components,
    find_local_roots,
    assign_component_ids,
)
from churnmart.llm.runtime import prepare_workers
from churnmart.llm.vector_codes import CODE_TYPE, may_reach_min_cosine, quantize
from churnmart.operators.joins import salted_join
from churnmart.session import materialize

# Nearly identical pivots would give the near-duplicates around them different signatures.
_MAX_PIVOT_COSINE = 0.8
_MIN_PIVOTS = 64
_SAMPLE_PER_PIVOT = 2
_VECTORS_PER_MATMUL = 512

_TILE_KEY = ("space", "pivot", "first_block", "last_block")
_POSTING_SCHEMA = "node long, space long, pivot int, signature array<int>"


@dataclass(frozen=True)
class PivotIndex:
    """Build and search parameters for the pivot index.

    The target pivot count is four times the square root of the distinct vector count, capped at
    ``max_pivots``. Pivots are drawn from a seeded sample of twice that many vectors, limited to
    ``max_sample_values`` elements in total. Longer signatures and a lower ``min_shared_pivots``
    improve recall at a higher cost. ``block_rows`` sets the tile size and does not affect results.
    """

    signature_length: int = 10
    min_shared_pivots: int = 2
    max_pivots: int = 16_384
    max_sample_values: int = 8_000_000
    block_rows: int = 512
    seed: int = 0


def find_near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Find near-duplicates among rows of ``vec_id``, ``embedding`` and ``label``.

    Returns one row per input row with only ``vec_id``, ``n_links`` (the number of other rows linked
    directly), ``component_id`` (the minimum id in the connected component) and ``kept`` (whether
    ``component_id`` is the row's own id).

    Vectors are compared in double precision, and only if their labels and dimensions match. A row
    is never linked if its label is null, or if its vector is null, empty, all zeros or contains a
    null or non-finite value. Duplicate rows are linked to each other and are kept or dropped
    together. ``component_id`` is null only if every id in the component is null.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    prepare_workers(vectors.sparkSession)
    keyed_vectors = _with_node_ids(vectors)
    nodes = keyed_vectors.filter("node IS NOT NULL").groupBy("node", "space")
    nodes = nodes.agg(F.first("vector").alias("vector"), F.count("*").alias("copies"))
    nodes = materialize(nodes, "vectors")
    edges = _find_similarity_edges(nodes, min_cosine, index)
    link_counts = (
        edges.select(F.col("a").alias("node"), "n_links")
        .union(nodes.filter("copies > 1").select("node", F.col("copies") - 1))
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
    )
    members = materialize(keyed_vectors.select("vec_id", "node"), "members")
    members = materialize(
        salted_join(members, link_counts, ["node"], "vec_id"), "members"
    )
    return assign_component_ids(members, connected_components(edges), "vec_id").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def _find_similarity_edges(
    nodes: DataFrame, min_cosine: float, index: PivotIndex
) -> DataFrame:
    """Prefilter the posting lists on quantized codes, then verify candidates on full vectors."""

    def prefilter(tile: pa.Table) -> pa.Table:
        return _prefilter_tile(tile, min_cosine, index.min_shared_pivots)

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, min_cosine, index.min_shared_pivots)

    code = F.arrow_udf(quantize, CODE_TYPE)("vector").alias("code")
    quantized = nodes.select(
        "node", "space", _pivot_signature(nodes, index).alias("signature"), code
    )
    postings = materialize(quantized, "signatures").withColumn(
        "pivot", F.explode("signature")
    )
    candidates = (
        _build_tiles(postings, index.block_rows)
        .groupBy(*_TILE_KEY)
        .applyInArrow(prefilter, _POSTING_SCHEMA)
    )
    tiles = _build_tiles(
        materialize(candidates.distinct(), "postings"), index.block_rows
    )
    tiles = tiles.join(nodes.drop("space"), "node").groupBy(*_TILE_KEY)
    return materialize(
        tiles.applyInArrow(find_edges, "a long, b long, n_links long"), "vector-links"
    )


def _with_node_ids(vectors: DataFrame) -> DataFrame:
    """Add hash keys: comparable vectors share a ``space``, and identical ones share a ``node``."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").alias("vector"),
        F.xxhash64("label", F.size(vector)).alias("space"),
        F.when(is_valid, F.xxhash64("label", vector)).alias("node"),
    )


def _choose_pivots(nodes: DataFrame, index: PivotIndex) -> np.ndarray:
    """Select well-separated unit vectors from a bounded sample. Always returns at least one.

    Pivots use the most common dimension, so a single oversized vector cannot inflate them all.
    """
    n_nodes, dim = nodes.agg(
        F.count("*"), F.mode(F.size("vector"), deterministic=True)
    ).first()
    if not n_nodes:
        return np.ones((1, 1))
    target_count = min(max(4 * isqrt(n_nodes), _MIN_PIVOTS), index.max_pivots)
    sample_size = max(
        min(_SAMPLE_PER_PIVOT * target_count, index.max_sample_values // dim), 1
    )
    eligible_nodes = nodes.filter(F.size("vector") == dim)
    sample = eligible_nodes.orderBy(F.xxhash64("node", F.lit(index.seed))).limit(
        sample_size
    )
    candidates = _to_scaled_matrix(
        sample.select("vector").toArrow()["vector"].combine_chunks(), dim
    )
    candidates /= np.linalg.norm(candidates, axis=1, keepdims=True)
    pivots = np.empty_like(candidates[:target_count])
    n_pivots = 0
    for candidate in candidates:
        if n_pivots < len(pivots) and np.all(
            pivots[:n_pivots] @ candidate <= _MAX_PIVOT_COSINE
        ):
            pivots[n_pivots] = candidate
            n_pivots += 1
    return pivots[:n_pivots]


def _pivot_signature(nodes: DataFrame, index: PivotIndex) -> Column:
    """Select pivots from ``nodes`` and return a column of those nearest ``vector``, in order."""
    pivots = nodes.sparkSession.sparkContext.broadcast(_choose_pivots(nodes, index))

    @F.arrow_udf("array<int>")
    def signature(vectors: pa.Array) -> pa.Array:
        starts = range(0, len(vectors), _VECTORS_PER_MATMUL)
        chunks = (vectors.slice(start, _VECTORS_PER_MATMUL) for start in starts)
        return pa.concat_arrays(
            [_nearest_pivots(c, pivots.value, index.signature_length) for c in chunks]
        )

    return signature("vector")


def _nearest_pivots(vectors: pa.Array, pivots: np.ndarray, k: int) -> pa.Array:
    k = min(k, len(pivots))
    distances = -(_to_scaled_matrix(vectors, pivots.shape[1]) @ pivots.T)
    nearest = np.argpartition(distances, k - 1)[:, :k]
    order = np.argsort(np.take_along_axis(distances, nearest, axis=1))
    nearest = np.take_along_axis(nearest, order, axis=1).astype(np.int32)
    return Ragged(nearest.ravel(), np.arange(0, nearest.size + 1, k)).to_lists()


def _build_tiles(postings: DataFrame, block_rows: int) -> DataFrame:
    """Split posting lists into blocks and replicate each posting to every tile with its block."""
    list_sizes = postings.groupBy("space", "pivot").count().filter("count > 1")
    list_sizes = list_sizes.select(
        "space", "pivot", F.ceil(F.col("count") / block_rows).alias("blocks")
    )
    return (
        salted_join(postings, list_sizes, ["space", "pivot"], "node", "inner")
        .withColumn("block", F.pmod("node", "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("first_block", F.least("block", "other"))
        .withColumn("last_block", F.greatest("block", "other"))
        .drop("blocks", "other")
    )


def _prefilter_tile(
    tile: pa.Table, min_cosine: float, min_shared_pivots: int
) -> pa.Table:
    """Keep postings with a candidate in this tile that the quantized codes cannot rule out."""
    left, right = _find_candidate_pairs(tile, min_shared_pivots)
    may_match = may_reach_min_cosine(
        tile["code"].combine_chunks(), left, right, min_cosine
    )
    postings = tile.select(["node", "space", "pivot", "signature"])
    return postings.take(np.union1d(left[may_match], right[may_match]))


def _find_tile_edges(
    tile: pa.Table, min_cosine: float, min_shared_pivots: int
) -> pa.Table:
    """Return each linked node ``a`` in the tile with its local root ``b`` and its link count."""
    nodes = tile["node"].to_numpy()
    weights = tile["copies"].to_numpy()
    left, right = _find_candidate_pairs(tile, min_shared_pivots)
    candidate_rows, inverse = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    vectors = _to_scaled_matrix(
        tile["vector"].combine_chunks().take(candidate_rows), len(tile["vector"][0])
    )
    gram, (i, j) = vectors @ vectors.T, inverse.reshape(2, -1)
    is_similar = gram[i, j] / np.sqrt(gram[i, i] * gram[j, j]) >= min_cosine
    left, right = left[is_similar], right[is_similar]

    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, left, weights[right])
    np.add.at(n_links, right, weights[left])
    roots = nodes[find_local_roots(len(nodes), left, right)]
    return pa.table({"a": nodes, "b": roots, "n_links": n_links}).filter(n_links > 0)


def _find_candidate_pairs(
    tile: pa.Table, min_shared_pivots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs that share enough pivots and are assigned only to this tile.

    A pair is assigned to the posting list of the first shared pivot in its smaller node's signature.
    """
    nodes = tile["node"].to_numpy()
    blocks = tile["block"].to_numpy()
    signatures = Ragged.of_lists(tile["signature"].combine_chunks()).values.reshape(
        len(tile), -1
    )
    tile_pivot_rank = (signatures == tile["pivot"][0].as_py()).argmax(axis=1)
    pivots, signatures = np.unique(signatures, return_inverse=True)
    has_pivot = np.zeros((len(pivots), len(tile)), bool)
    has_pivot[signatures, np.arange(len(tile))[:, None]] = True

    is_assigned = nodes[:, None] < nodes
    if tile["first_block"][0] != tile["last_block"][0]:
        is_assigned &= blocks[:, None] != blocks
    n_shared = np.zeros(is_assigned.shape, np.uint16)
    for rank, pivot in enumerate(signatures.T):
        shares_pivot = has_pivot[pivot]
        n_shared += shares_pivot
        is_assigned[rank < tile_pivot_rank] &= ~shares_pivot[rank < tile_pivot_rank]
    return np.nonzero(
        is_assigned & (n_shared >= min(min_shared_pivots, signatures.shape[1]))
    )


def _to_scaled_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Zero-pad or fold vectors to ``dim`` columns, scaling exactly so squares cannot overflow."""
    ragged = Ragged.of_lists(vectors)
    flat_indices = (
        row_indices(ragged.offsets) * dim + concat_ranges(0, ragged.lengths) % dim
    )
    matrix = np.bincount(flat_indices, ragged.values, len(vectors) * dim).reshape(
        -1, dim
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
