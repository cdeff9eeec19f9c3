"""Tests for byte-level encoding and binary token files, using ``tokenizers`` as the reference."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from tokenizers import Tokenizer

from churnmart.llm.arrays import Ragged
from churnmart.llm.byte_bpe import ByteLevelEncoder
from churnmart.llm.queries import BYTE_TOKENIZER
from churnmart.llm.token_files import read_token_files, write_token_files
from churnmart.llm.word_cache import WordCache, get_tokenizer_path
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, settings

WHITE_SPACE = (
    "\t\n\v\f\r \x1c\x85\xa0\u1680\u180e\u2000\u200a\u2028\u2029\u202f\u205f\u3000"
)
FRAGMENTS = [*WHITE_SPACE, *"    \n\né©à梦😀1!", "'s", "word", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join)
MANY_SHARDS_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def path() -> str:
    return get_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(path) -> ByteLevelEncoder:
    return ByteLevelEncoder(Path(path).read_bytes())


@examples(deadline=None, max_examples=400)
@given(st.lists(TEXTS, min_size=1))
def test_per_word_encoding_matches_reference(encoder, ids_of, texts):
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts)).rows()] == [
        *map(ids_of, texts)
    ]


def test_full_cache_evicts_old_words_and_encodes_correctly():
    cache_misses = []

    def encode_words(words: pa.Array) -> Ragged:
        cache_misses.extend(words.to_pylist())
        return Ragged.of_bytes(words)

    cache = WordCache(encode_words, capacity=4)
    for i in [*range(9), 0]:
        text = Ragged.of_bytes(pa.array([f" common rare{i}"]))
        assert (
            cache.encode(text, text.values == 32).values.tolist()
            == text.values.tolist()
        )
    assert (cache_misses.count(b" common"), cache_misses.count(b" rare0")) == (1, 2)


def test_rejects_tokenizer_that_modifies_text():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelEncoder(Path(get_tokenizer_path("word_bpe_49k.json")).read_bytes())


@pytest.mark.parametrize(("end_id", "dtype"), [(2, "<u2"), (70_000, "<u4")])
def test_token_files_contain_all_documents_in_order(
    spark, tmp_path, path, ids_of, end_id, dtype
):
    rows = [
        *edge_case_documents(),
        *((n * 7 % 50, generate_text(n, n)) for n in range(50)),
    ]
    output_dir = tmp_path / "two words 100%"
    with settings(spark, MANY_SHARDS_CONF):
        write_token_files(
            with_conflicting_columns(make_documents_df(spark, rows)),
            str(output_dir),
            path,
            end_id,
        )

    expected, token_stream = [], []
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    ):
        ids = [*ids_of(text), end_id]
        expected.append((len(token_stream), doc_id, len(ids), ids))
        token_stream += ids
    stored_df = read_token_files(spark, str(output_dir))
    assert (
        collect_sorted_rows(stored_df, "start", "doc_id", "n_tokens", "token_ids")
        == expected
    )

    shards = pq.read_table(output_dir / "manifest").sort_by("shard").to_pylist()
    assert len(shards) > 4
    for shard in shards:
        tokens = np.memmap(output_dir / f"{shard['name']}.bin", dtype, "r")
        offsets = np.memmap(output_dir / f"{shard['name']}.idx", "<u8", "r")
        assert (
            tokens.tolist()
            == token_stream[shard["base"] : shard["base"] + shard["n_tokens"]]
        )
        assert (tokens[offsets[1:] - 1] == end_id).all()


def test_ignores_orphan_files_and_detects_truncated_shards(spark, tmp_path, path):
    docs_df = make_documents_df(spark, [(1, "some text")])
    write_token_files(docs_df, str(tmp_path), path, 2)
    (shard,) = tmp_path.glob("*.bin")
    (tmp_path / "000000-lost-attempt.bin").write_bytes(b"\0\0")
    assert read_token_files(spark, str(tmp_path)).count() == 1
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), path, 2)
    shard.write_bytes(shard.read_bytes()[:-2])
    with pytest.raises(Exception, match="size that the manifest states"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_corpus(spark, tmp_path, path):
    write_token_files(make_documents_df(spark, []), str(tmp_path), path, 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
