"""Test near-duplicate embedding detection against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from churnmart.llm.embedding_dedup import PivotIndex, find_near_duplicate_vectors
from churnmart.llm.vector_codes import may_reach_min_cosine, quantize
from churnmart.session import local_frame
from tests.llm.corpus import component_min_ids, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>, label int"
MIN_COSINE = 0.93


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(vectors: np.ndarray, cosine: float, seed: int) -> np.ndarray:
    """Rotate each unit vector so it has exactly the given cosine similarity to the original."""
    noise = np.random.default_rng(seed).normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def table(spark, vectors: np.ndarray):
    return local_frame(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())], SCHEMA
    )


@pytest.mark.parametrize("width", [2, 3, 64, 301])
@pytest.mark.parametrize("cosine", [-0.5, 0.0, MIN_COSINE, 1.0])
def test_quantized_codes_never_prune_pairs_at_threshold(width, cosine):
    originals = l2_normalize(np.random.default_rng(6).standard_t(2, size=(300, width)))
    vectors = np.vstack(
        [originals * 1e300, rotate_to_cosine(originals, cosine, 7) * 1e-300]
    )
    pairs = np.arange(600).reshape(2, -1)
    assert may_reach_min_cosine(
        quantize(pa.array(vectors.tolist())), *pairs, cosine
    ).all()


def test_quantized_codes_are_compact_and_prune_dissimilar_pairs():
    codes = quantize(pa.array(np.random.default_rng(8).normal(size=(300, 64)).tolist()))
    assert {len(code["levels"]) for code in codes.to_pylist()} == {32}
    assert not may_reach_min_cosine(codes, *np.triu_indices(300, 1), MIN_COSINE).any()


def test_high_recall_and_no_false_positives_near_threshold(spark):
    originals = l2_normalize(np.random.default_rng(1).normal(size=(3000, 64)))
    above = rotate_to_cosine(originals[:1000], 0.9301, 2)
    below = rotate_to_cosine(originals[1000:2000], 0.9299, 3)
    result_df = find_near_duplicate_vectors(
        table(spark, np.vstack([originals, above, below])), MIN_COSINE
    )
    duplicates = collect_sorted_rows(
        result_df.filter("NOT kept"), "vec_id", "component_id", "n_links"
    )
    assert set(duplicates) <= {(3000 + n, n, 1) for n in range(1000)}
    assert len(duplicates) >= 980


@pytest.mark.parametrize("block_rows", [512, 40])
def test_large_cluster_counts_each_edge_once(spark, block_rows):
    base_vectors = l2_normalize(np.random.default_rng(4).normal(size=(300, 64)))
    cluster = rotate_to_cosine(np.repeat(base_vectors[:1], 150, axis=0), 0.965, 5)
    vectors = np.vstack([base_vectors, cluster, cluster[:20], cluster[:5]])
    adjacency = (vectors @ vectors.T >= MIN_COSINE) & ~np.eye(len(vectors), dtype=bool)
    component_ids = component_min_ids(range(len(vectors)), zip(*np.nonzero(adjacency)))
    expected = [
        (n, adjacency[n].sum(), min_id, n == min_id)
        for n, min_id in enumerate(component_ids)
    ]
    index = PivotIndex(block_rows=block_rows)
    assert (
        collect_sorted_rows(
            find_near_duplicate_vectors(table(spark, vectors), MIN_COSINE, index)
        )
        == expected
    )


def test_handles_edge_case_vectors(spark):
    v = [1.0, 2.0, 3.0]
    cases = [
        ((1, v, 0), (5, 1, True)),
        *[((2, v, 0), (5, 1, False))] * 2,
        ((3, [x * 1e300 for x in v], 0), (5, 1, False)),
        ((4, [x * 1e-300 for x in v], 0), (5, 1, False)),
        ((None, v, 0), (5, 1, False)),
        ((None, v, 9), (0, None, True)),
    ]
    singletons = [
        *[
            (v, 1),
            (v, None),
            (v, None),
            ([-x for x in v], 0),
            ([*v, 0.0], 0),
            ([1.0] * 10**5, 0),
        ],
        *[(None, 0), ([], 0), ([0.0] * 3, 0), ([1.0, None, 3.0], 0)] * 2,
        *[([1.0, math.nan, 3.0], 0), ([math.inf, 2.0, 3.0], 0)] * 2,
    ]
    cases += [((n, *row), (0, n, True)) for n, row in enumerate(singletons, start=10)]
    vectors_df = with_conflicting_columns(
        local_frame(spark, [row for row, _ in cases], SCHEMA)
    )
    expected = [(row[0], *result) for row, result in cases]
    assert_same_rows(
        find_near_duplicate_vectors(vectors_df, MIN_COSINE).collect(), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(
            local_frame(spark, [], SCHEMA), MIN_COSINE
        ).collect()
        == []
    )
