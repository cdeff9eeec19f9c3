"""Test source mixing: budget allocation against hand-computed targets, and sampling accuracy."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from churnmart.llm import mixing
from churnmart.session import local_frame
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

DOCS_SCHEMA = "doc_id long, source string, size long"


def build_mixing_plan(docs_df):
    return mixing.allocate_budget(
        mixing.with_cyclic_weights(mixing.compute_source_sizes(docs_df), (5, 2, 1)), 3
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    sources = rng.choices(["B", "a", "é", "😀", None], [1, 20, 40, 6, 10], k=3000)
    typical_rows = [
        (n, source, rng.randint(1, 400)) for n, source in enumerate(sources)
    ]
    edge_case_rows = [
        (-1, "a", None),
        (-2, "B", 0),
        (-3, "a", -5),
        (None, "a", 9),
        (-4, "~empty", 0),
    ]
    return [*typical_rows, *edge_case_rows, *[(-5, "a", 100)] * 2]


@pytest.mark.parametrize(
    ("sizes", "weights", "budget", "targets"),
    [
        ([100, 100, 100], [3, 2, 1], None, [150, 100, 50]),
        # Redistributing the first source's excess pushes the second over its cap too.
        ([10, 100, 890], [5, 2, 1], None, [30, 300, 670]),
        ([10, 20], [1, 1], 1000, [30, 60]),
        (
            [0, 50, 50, 50, 50, 100],
            [9, 0, None, -1, math.nan, 1],
            None,
            [0, 0, 0, 0, 0, 300],
        ),
        ([0, 0], [1, 1], None, [0, 0]),
    ],
)
def test_redistributes_excess_budget_within_caps(
    spark, sizes, weights, budget, targets
):
    source_rows = zip("abcdef", sizes, weights)
    sources_df = local_frame(
        spark, source_rows, "source string, source_size long, weight double"
    )
    allocations = collect_sorted_rows(
        mixing.allocate_budget(sources_df, 3, budget), "source", "target"
    )
    assert [target for _, target in allocations] == pytest.approx(targets)


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    names = ["B", "a", "\uffff", "😀", None]
    sources_df = local_frame(spark, zip(reversed(names)), "source string")
    weights = dict(mixing.with_cyclic_weights(sources_df, (5, 2, 1)).collect())
    assert weights == dict(zip(names, [5, 2, 1, 5, 2]))


def test_sampled_source_size_is_within_half_a_document_of_target(spark, rows):
    docs_df = with_conflicting_columns(local_frame(spark, rows, DOCS_SCHEMA))
    sampled_rows = mixing.sample_copy_counts(
        docs_df, build_mixing_plan(docs_df)
    ).collect()
    assert len(sampled_rows) == len(rows)
    rows_by_source = defaultdict(list)
    for row in sampled_rows:
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        epochs = source_rows[0].target / (source_rows[0].source_size or 1)
        assert (
            abs(
                sum(row.copies * max(row.size or 0, 0) for row in source_rows)
                - source_rows[0].target
            )
            <= 200
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(epochs),
            math.ceil(epochs),
        }
    assert {row.copies for row in rows_by_source["B"]} == {3}
    assert_conflicting_columns_preserved(sampled_rows, "copies", "target")


def test_sampling_depends_on_seed_but_not_query_plan(spark, rows, request):
    docs_df = local_frame(spark, rows, DOCS_SCHEMA)
    targets_df = build_mixing_plan(docs_df)
    baseline = collect_sorted_rows(
        mixing.sample_copy_counts(docs_df, targets_df), "doc_id", "copies"
    )
    assert (
        collect_sorted_rows(
            mixing.sample_copy_counts(docs_df, targets_df, seed=1), "doc_id", "copies"
        )
        != baseline
    )
    request.getfixturevalue("nothing_is_small")
    assert (
        collect_sorted_rows(
            mixing.sample_copy_counts(docs_df.repartition(5), targets_df),
            "doc_id",
            "copies",
        )
        == baseline
    )


def test_explode_copies_emits_one_row_per_copy(spark):
    copy_counts_df = local_frame(
        spark, [(1, 0), (2, 2), (3, None)], "doc_id long, copies long"
    )
    assert collect_sorted_rows(
        mixing.explode_copies(copy_counts_df), "doc_id", "epoch"
    ) == [(2, 1), (2, 2)]


def test_empty_input_returns_no_rows(spark):
    docs_df = local_frame(spark, [], DOCS_SCHEMA)
    assert (
        mixing.sample_copy_counts(docs_df, build_mixing_plan(docs_df)).collect() == []
    )
