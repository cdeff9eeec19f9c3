"""Tests for per-section token counts, using ``tokenizers`` offsets as the reference."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnmart.llm.queries import BYTE_TOKENIZER
from churnmart.llm.token_counts import count_tokens, field_sections, line_sections
from churnmart.llm.word_cache import get_tokenizer_path
from churnmart.session import local_frame
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    edge_case_documents,
    with_conflicting_columns,
)

LENGTHS = [1, 2, 0, None, 5, -3, 1, 1, 7, 3, 30, 4, 200]


@pytest.fixture(scope="module")
def path() -> str:
    return get_tokenizer_path(BYTE_TOKENIZER)


def attribute_tokens_to_sections(
    token_spans: list[tuple], text: str, rule: str
) -> tuple[list[tuple], int]:
    """Assign tokens by brute force and return the sections and the unassigned token count."""
    sections, position, n_unassigned = [], 0, 0
    for length in LENGTHS:
        end = min(position + max(length or 0, 0), len(text))
        sections.append([position, end, 0, 0])
        position = end
    for token_start, token_end in token_spans:
        overlaps = [
            min(token_end, end) - max(token_start, start) for start, end, *_ in sections
        ]
        if overlapping := [idx for idx, overlap in enumerate(overlaps) if overlap > 0]:
            largest_idx = overlaps.index(max(overlaps))
            section_idx = {
                "first": overlapping[0],
                "last": overlapping[-1],
                "largest_overlap": largest_idx,
            }[rule]
            sections[section_idx][2] += 1
            sections[section_idx][3] += len(overlapping) > 1
        n_unassigned += not overlapping
    return list(map(tuple, sections)), n_unassigned


@pytest.mark.parametrize("rule", ["first", "last", "largest_overlap"])
def test_assigns_tokens_to_sections_by_rule(spark, path, rule):
    rows = edge_case_documents()
    tokenizer = Tokenizer.from_file(path)
    sections = F.array(
        *(F.struct(F.lit("part"), F.lit(n).cast("long")) for n in LENGTHS)
    )
    results = count_tokens(
        with_conflicting_columns(make_documents_df(spark, rows)), sections, path, rule
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        spans = tokenizer.encode(row.text or "", add_special_tokens=False).offsets
        assert row.n_tokens == len(spans)
        actual = [section[1:] for section in row.sections], row.n_unassigned
        assert actual == attribute_tokens_to_sections(spans, row.text or "", rule)
    assert sum(section.n_crossing for row in results for section in row.sections) > 20
    assert_conflicting_columns_preserved(results, "n_tokens")


def test_token_spanning_two_fields_is_counted_once(spark, path):
    fields_df = local_frame(
        spark, [("Say hel", None, "lo")], "title string, note string, body string"
    )
    docs_df = fields_df.withColumn("text", F.concat_ws("", *fields_df.columns))
    (row,) = count_tokens(docs_df, field_sections(*fields_df.columns), path).collect()
    assert row.sections == [
        ("title", 0, 7, 2, 1),
        ("note", 7, 7, 0, 0),
        ("body", 7, 9, 0, 0),
    ]


def test_per_line_token_counts_sum_to_total(spark, path):
    docs_df = make_documents_df(spark, edge_case_documents())
    for row in count_tokens(docs_df, line_sections(F.col("text")), path).collect():
        assert len(row.sections) == (row.text or "").count("\n") + 1
        assert sum(section.n_tokens for section in row.sections) == row.n_tokens


def test_null_sections_leave_all_tokens_unassigned(spark, path):
    (row,) = count_tokens(
        make_documents_df(spark, [(1, "two words")]), F.lit(None), path
    ).collect()
    assert (row.n_tokens, row.n_unassigned, row.sections) == (2, 2, [])


def test_empty_input_returns_no_rows(spark, path):
    assert (
        count_tokens(
            make_documents_df(spark, []), line_sections(F.col("text")), path
        ).collect()
        == []
    )
