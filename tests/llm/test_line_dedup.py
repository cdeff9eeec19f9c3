"""Test line deduplication against a dictionary-based reference implementation."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import numpy as np
import pytest

from churnmart.llm.line_dedup import drop_repeated_lines
from churnmart.llm.perfect_hash import PerfectHash
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    ascii_lower,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_query_plan, collect_sorted_rows

ROWS = [
    *edge_case_documents(),
    (
        5,
        "All Rights Reserved\nown line of five\nall rights reserved\n123456789\néééééééééé",
    ),
    (
        6,
        " \tALL RIGHTS RESERVED\r\n123456789\néééééééééé\nÉÉÉÉÉÉÉÉÉÉ\n\u00a0all rights reserved",
    ),
    (7, "all rights reserved"),
    (8, "twice in one text\ntwice in one text\n"),
    *(
        (n, f"{generate_text(n // 3, 60)}\nall rights reserved\n{generate_text(n, 9)}")
        for n in range(120, 180)
    ),
]


def expected_line_dedup(rows, min_documents: int) -> list[tuple]:
    doc_ids_by_line = defaultdict(list)
    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]

    def normalize_line(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    def nulls_last_key(doc_id: int | None) -> float:
        return math.inf if doc_id is None else doc_id

    def should_keep_line(doc_id: int | None, line: str) -> bool:
        ids = doc_ids_by_line[normalize_line(line)]
        return (
            len(normalize_line(line)) < 10
            or len(ids) < min_documents
            or nulls_last_key(doc_id) == min(ids)
        )

    for doc_id, lines in doc_lines:
        for line_key in set(map(normalize_line, lines)):
            doc_ids_by_line[line_key].append(nulls_last_key(doc_id))
    retained_per_doc = [
        [line for line in lines if should_keep_line(doc_id, line)]
        for doc_id, lines in doc_lines
    ]
    return [
        (
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
        for (doc_id, lines), retained_lines in zip(doc_lines, retained_per_doc)
    ]


@pytest.mark.parametrize("n_keys", [0, 1, 2, 65, 50_000])
def test_perfect_hash_is_minimal_and_compact(n_keys):
    high = np.arange(n_keys) // 3
    low = np.arange(n_keys) % 3
    perfect_hash = PerfectHash.build(high, low)
    assert sorted(perfect_hash.slots(high, low)) == list(range(n_keys))
    assert sum(array.nbytes for array in perfect_hash) <= n_keys + 200
    assert perfect_hash.slots(high, low + 3).max(initial=-1) < n_keys


@pytest.mark.parametrize(
    ("lines_per_shard", "min_documents", "moves_rows"),
    [(1000, 2, False), (10, 2, False), (10, 4, False), (2, 2, True)],
)
def test_dropped_lines_are_independent_of_shard_size(
    spark, lines_per_shard, min_documents, moves_rows
):
    docs_df = with_conflicting_columns(make_documents_df(spark, ROWS))
    deduped_df = drop_repeated_lines(docs_df, 10, min_documents, lines_per_shard)
    plan = get_query_plan(deduped_df)
    assert ("Exchange" in plan) == moves_rows
    assert (
        bool(re.search("ArrowEvalPython.*\n.*Sort.*\n.*rangepartitioning", plan))
        == moves_rows
    )
    rows = deduped_df.collect()
    actual = [(row.doc_id, row.text, row.n_lines, row.n_dropped) for row in rows]
    assert_same_rows(actual, expected_line_dedup(ROWS, min_documents))
    assert_conflicting_columns_preserved(rows, "n_lines")


@pytest.mark.parametrize("rows", [[], [(1, "nothing is repeated here")], [(1, None)]])
def test_empty_index_drops_no_lines(spark, rows):
    assert collect_sorted_rows(
        drop_repeated_lines(make_documents_df(spark, rows))
    ) == expected_line_dedup(rows, 2)
