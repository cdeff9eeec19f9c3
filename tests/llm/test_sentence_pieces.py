"""Tests for SentencePiece encoding, using the ``sentencepiece`` library as the reference."""

from __future__ import annotations

from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from churnmart.llm.piece_lattice import Chunk, piece_lattice
from churnmart.llm.queries import PIECE_MODEL
from churnmart.llm.sentence_pieces import (
    find_best_path_states,
    decode,
    encode,
    max_plus_matmul,
)
from churnmart.llm.word_cache import get_tokenizer_path
from churnmart.session import local_frame
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    edge_case_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

FRAGMENTS = [
    *"a \n=-.▁é梦😀",
    "   ",
    "the",
    "tion",
    "aaaa",
    "====",
    "\r\n",
    "<s>",
    "inter",
]
texts = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=60).map(
    "".join
)


@pytest.fixture(scope="module")
def model() -> str:
    return get_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=model)


@pytest.fixture(scope="module")
def lattice(model):
    return piece_lattice(Path(model).read_bytes())


@settings(deadline=None, max_examples=150)
@given(st.lists(texts, min_size=1, max_size=4))
def test_best_path_matches_reference_encoding(lattice, library, batch):
    assert [
        ids.tolist() for ids in lattice.encode(pa.array(batch)).rows()
    ] == library.encode(batch)


@settings(deadline=None, max_examples=60)
@given(st.lists(texts, min_size=3, max_size=6).map("".join), st.integers(32, 50))
def test_token_ids_are_independent_of_chunk_boundaries(
    lattice, library, text, chunk_chars
):
    normalized = lattice.normalize(text)
    bounds = [
        0,
        *range(chunk_chars, len(normalized) - chunk_chars, chunk_chars),
        len(normalized),
    ]
    chunks = [Chunk(normalized, start, end) for start, end in pairwise(bounds)]
    states = find_best_path_states(lattice.transfer_matrices(chunks))
    chunk_token_ids = lattice.backtrace(list(zip(chunks, states, states[1:])))
    assert np.concatenate(chunk_token_ids).tolist() == library.encode(text)


@pytest.mark.parametrize("n_chunks", range(1, 8))
def test_scan_finds_max_weight_path(n_chunks):
    sizes = [1, *[3] * (n_chunks - 1), 1]
    rng = np.random.default_rng(n_chunks)
    matrices = [rng.normal(size=shape) for shape in pairwise(sizes)]

    def path_weight(path) -> float:
        return sum(matrix[step] for matrix, step in zip(matrices, pairwise(path)))

    assert tuple(find_best_path_states(matrices)) == max(
        product(*map(range, sizes)), key=path_weight
    )


def test_max_plus_matmul_is_associative():
    a, b, c = np.random.default_rng(0).choice(
        [-np.inf, -3.0, -1.0, 0.0], size=(3, 4, 4)
    )
    assert np.array_equal(
        max_plus_matmul(max_plus_matmul(a, b), c),
        max_plus_matmul(a, max_plus_matmul(b, c)),
    )


@pytest.mark.parametrize("sizes", [(1, 300), (), (10**6, 300)])
def test_edge_cases_match_reference_at_any_chunk_size(spark, model, library, sizes):
    rows = [*edge_case_documents(), (1, "a▁b"), (2, "a▁b" * 400)]
    encoded = encode(
        with_conflicting_columns(make_documents_df(spark, rows)), model, *sizes
    ).collect()
    expected = []
    for doc_id, text in rows:
        ids = library.encode(text or "")
        expected.append((doc_id, ids, len(ids), library.decode(ids) == (text or "")))
    assert_same_rows(
        [(r.doc_id, r.token_ids, r.n_tokens, r.round_trip) for r in encoded], expected
    )
    assert {row.doc_id for row in encoded if not row.round_trip} == {1, 2}
    assert_conflicting_columns_preserved(encoded, "token_ids", "n_tokens")


def test_encodes_very_long_word_in_chunks(spark, model, library):
    long_words = [
        "a" * 500_000,
        "".join(np.random.default_rng(0).choice([*"ACGT"], 70_000)),
    ]
    encoded = collect_sorted_rows(
        encode(make_documents_df(spark, enumerate(long_words)), model),
        "doc_id",
        "token_ids",
    )
    assert encoded == list(enumerate(library.encode(long_words)))


def test_decode_restores_original_text(spark, model, library):
    rows = [(doc_id, text or "") for doc_id, text in edge_case_documents()]
    encoded = [(doc_id, library.encode(text)) for doc_id, text in rows]
    decoded_df = decode(
        local_frame(spark, encoded, "doc_id long, token_ids array<int>"), model
    )
    assert_same_rows(collect_sorted_rows(decoded_df, "doc_id", "text"), rows)


def test_decode_handles_null_special_and_invalid_ids(spark, model, library):
    invalid_byte_id = library.piece_to_id("<0xFF>")
    id_lists = [
        None,
        [1, *library.encode("hi"), 2],
        [invalid_byte_id],
        [None],
        [-4],
        [10**6],
    ]
    encoded_df = local_frame(spark, enumerate(id_lists), "n int, token_ids array<int>")
    decoded = [
        text.strip()
        for _, text in collect_sorted_rows(decode(encoded_df, model), "n", "text")
    ]
    assert decoded == ["", "hi", "\ufffd", "⁇", "⁇", "⁇"]


def test_empty_input_returns_no_rows(spark, model):
    assert decode(encode(make_documents_df(spark, []), model), model).collect() == []
