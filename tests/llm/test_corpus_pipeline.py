"""End-to-end tests that each corpus pipeline stage's output feeds the next stage."""

from __future__ import annotations

from collections import Counter

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from churnmart.llm.queries import PIECE_MODEL
from churnmart.llm.word_cache import get_tokenizer_path
from churnmart.session import local_frame
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

SCHEMA = "doc_id long, text string, source string, n_chars long"
FOOTER = "Subscribe to our newsletter today"


def run(spark, folder, rows):
    docs_df = with_conflicting_columns(
        local_frame(spark, [(*row, len(row[1] or "")) for row in rows], SCHEMA)
    )
    docs_df.write.parquet(str(folder / "documents.parquet"))
    tokenized_df = corpus_pipeline.run(spark, str(folder), str(folder / "out"))
    stage_dfs = [
        spark.read.parquet(str(folder / "out" / name))
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs[:-1])
    return [*stage_dfs[:-1], tokenized_df]


def test_pipeline_applies_every_stage(spark, tmp_path):
    single_line_text = generate_text(3, 200).replace("\n", " ")
    rows = [
        (1, f"{generate_text(1, 50)}\n{FOOTER}", "books"),
        (2, f"{generate_text(2, 50)}\n{FOOTER}", "web"),
        (3, single_line_text, "web"),
        (4, f"{single_line_text} more", "web"),
        (5, generate_text(5, 50).upper(), "web"),
        (6, single_line_text, "web"),
        *((100 + n, generate_text(100 + n, 300), "web") for n in range(40)),
        *((doc_id, text, None) for doc_id, text in edge_case_documents()),
    ]
    filtered_df, line_deduped_df, doc_deduped_df, mixed_df, tokenized_df = run(
        spark, tmp_path, rows
    )

    assert collect_sorted_rows(
        filtered_df.filter("doc_id BETWEEN 3 AND 9"), "doc_id"
    ) == [(3,), (4,), (6,)]
    assert collect_sorted_rows(
        line_deduped_df.filter("doc_id IN (1, 2, 6)"), "doc_id", "text", "n_chars"
    ) == [
        (1, rows[0][1], len(rows[0][1])),
        (2, generate_text(2, 50), len(generate_text(2, 50))),
    ]
    assert collect_sorted_rows(
        doc_deduped_df.filter("doc_id IN (3, 4, 9101)"), "doc_id"
    ) == [(3,), (9101,)]
    sampled_rows = mixed_df.collect()
    assert Counter(row.doc_id for row in sampled_rows)[1] == 3
    assert_conflicting_columns_preserved(sampled_rows)

    tokenizer = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    expected = [(row.doc_id, tokenizer.encode(row.text)) for row in sampled_rows]
    assert_same_rows(collect_sorted_rows(tokenized_df, "doc_id", "token_ids"), expected)


def test_empty_input_returns_no_rows_at_every_stage(spark, tmp_path):
    assert all(stage_df.isEmpty() for stage_df in run(spark, tmp_path, []))
