"""Test near-duplicate clustering against brute-force pairwise Jaccard similarity."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import pytest

from churnmart.llm import jaccard_join
from churnmart.llm.components import connected_components
from churnmart.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from churnmart.llm.shingle_orders import SimilarityConfig
from churnmart.session import local_frame
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    ascii_lower,
    component_min_ids,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def brute_force_clusters(
    rows, similarity: SimilarityConfig = SimilarityConfig()
) -> list[tuple]:
    shingle_sets = []
    shingle_size = similarity.shingle_words
    for _, text in rows:
        words = split_words(ascii_lower(text or ""))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= similarity.percent * (len(a) + len(b) - len(a & b))
    ]
    ids = [doc_id for doc_id, _ in rows]
    return list(zip(ids, map(len, shingle_sets), component_min_ids(ids, edges)))


def numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


def test_clusters_match_brute_force(spark, nothing_is_small):
    rows = [
        *edge_case_documents(),
        # Pairs sharing 3 of 4 shingles (exactly at the threshold) and 74 of 100 (just below).
        *[(1, numbered_words(0, 7)), (2, numbered_words(0, 8))],
        *[(3, numbered_words(100, 178)), (4, numbered_words(100, 204))],
        *[
            (5, "Few WORDS"),
            (6, "few\n words "),
            (7, "few words more"),
            (8, "É"),
            (9, "é"),
        ],
        # A transitive chain of near-duplicates whose endpoints share no shingles.
        *((60 - n, numbered_words(1000 + 5 * n, 1050 + 5 * n)) for n in range(40)),
        *(
            (100 + n, apply_random_edits(generate_text(n % 3, 150), n, n % 7))
            for n in range(120)
        ),
        *(
            (300 + n, f"{generate_text(4, 100)} {generate_text(300 + n, n)}")
            for n in range(60)
        ),
        *((400 + n, generate_text(5, 50)) for n in range(100)),
    ]
    clusters_df = cluster_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows)),
        shingles_per_shard=9000,
    )
    assert_same_rows(clusters_df.collect(), brute_force_clusters(rows))


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(1, 60, n_orders=4), SimilarityConfig(2, 35, n_orders=1)],
)
def test_no_false_negatives_with_many_pairs_near_threshold(spark, similarity):
    rng = random.Random(3)
    vocabulary = "abcdefghijklmnopqrst"[: 20 // similarity.shingle_words]
    rows = [
        (n, " ".join(rng.choices(vocabulary, k=rng.randint(3, 12)))) for n in range(300)
    ]
    expected = brute_force_clusters(rows, similarity)
    assert 30 < len({component_id for *_, component_id in expected}) < 280
    assert_same_rows(
        cluster_near_duplicates(make_documents_df(spark, rows), similarity).collect(),
        expected,
    )


def test_large_cluster_avoids_quadratic_candidate_pairs(spark, monkeypatch):
    original_verify = jaccard_join._verified
    candidate_counts = []

    def count_and_verify(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    base_text = generate_text(1, 200)
    rows = [(n, apply_random_edits(base_text, n, 2)) for n in range(1500)]
    assert {
        row.component_id
        for row in cluster_near_duplicates(make_documents_df(spark, rows)).collect()
    } == {0}
    assert sum(candidate_counts) < 10 * len(rows)


def test_keeps_one_complete_row_per_cluster(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (3, text),
        (2, apply_random_edits(text, 1, 1)),
        (None, text),
        (5, other_text),
        (5, other_text),
    ]
    rows += [(6, None), (7, None), (7, None), (8, " "), (None, generate_text(3, 50))]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    actual = deduped_df.collect()
    assert_same_rows([row[:2] for row in actual], [rows[n] for n in (1, 3, 5, 6, 8, 9)])
    assert_conflicting_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_finds_connected_components_across_partitions(spark):
    nodes = random.Random(1).sample(range(300), 300)
    edges = [*pairwise(nodes[:150]), *((nodes[150], leaf) for leaf in nodes[151:290])]
    edges += [(nodes[290], nodes[290]), *[(nodes[291], nodes[292])] * 3]
    roots = dict(
        connected_components(local_frame(spark, edges, "a long, b long"), 70).collect()
    )
    expected = component_min_ids(range(300), edges)
    assert sorted(roots) == sorted(nodes[:293])
    assert len(set(roots.values())) == 4
    assert all(expected[node] == expected[root] for node, root in roots.items())
