"""Test the built-in corpus queries on realistic tables against reference SQL or tokenizers."""

from __future__ import annotations

from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from churnmart.llm import queries
from churnmart.llm.word_cache import get_tokenizer_path
from churnmart.specs import spec_sql
from tests.llm.corpus import split_words
from tests.llm.test_substring_dedup import without_repeats
from tests.support import assert_same_rows, get_query_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    return {row["doc_id"]: row["text"] or "" for row in table.to_pylist()}


@pytest.fixture(scope="module")
def byte_level_ids(texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.BYTE_TOKENIZER))
    return [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts.values()
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.deduplicated_lines,
        queries.quality_verdicts,
        queries.near_duplicate_classes,
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    result_df = query(spark, sample_dir)
    expected = connection.sql(spec_sql(query.__name__))
    expected_types = [
        str(dtype).lower().replace("varchar", "string") for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(result_df.collect(), expected.fetchall())


def test_quality_verdicts_agree_with_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labeled_pdf = (
        queries.quality_verdicts(spark, sample_dir).join(labels_df, "doc_id").toPandas()
    )
    assert (
        labeled_pdf.kept[(labeled_pdf.quality == 1) & ~labeled_pdf.base_failed].mean()
        >= 0.99
    )
    assert labeled_pdf.kept[labeled_pdf.quality == 0].mean() <= 0.05


def test_sentence_piece_ids(spark, sample_dir, texts):
    tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.PIECE_MODEL)
    )
    encoded = tokenizer.encode(list(texts.values()))
    expected = [(doc_id, len(ids), True, ids) for doc_id, ids in zip(texts, encoded)]
    assert (
        collect_sorted_rows(queries.sentence_piece_ids(spark, sample_dir)) == expected
    )


def test_section_token_counts(spark, sample_dir, texts, byte_level_ids):
    sections_df = queries.section_token_counts(spark, sample_dir)
    assert get_query_plan(sections_df).count("ArrowEvalPython") == 1
    totals = collect_sorted_rows(
        sections_df.groupBy("doc_id", "document_tokens").sum("n_tokens")
    )
    assert totals == [
        (doc_id, len(ids), len(ids)) for doc_id, ids in zip(texts, byte_level_ids)
    ]


def test_token_file_digests(spark, sample_dir, texts, byte_level_ids):
    ids_with_eos = [np.array([*ids, 2], "<u4") for ids in byte_level_ids]
    offsets = accumulate(map(len, ids_with_eos), initial=0)
    expected = list(
        zip(texts, offsets, map(len, ids_with_eos), map(crc32, ids_with_eos))
    )
    assert (
        collect_sorted_rows(queries.token_file_digests(spark, sample_dir)) == expected
    )


def test_deduplicated_substrings(spark, tiny_dir):
    table = pq.read_table(f"{tiny_dir}/documents.parquet").sort_by("doc_id")
    rows = [(row["doc_id"], row["text"]) for row in table.to_pylist()]
    expected = []
    for doc_id, spans, retained_bytes in without_repeats(rows, 400):
        n_removed = sum(end - start for start, end in spans)
        digest = sha256(retained_bytes).hexdigest()
        expected.append(
            (doc_id, len(retained_bytes) + n_removed, n_removed, len(spans), digest)
        )
    assert (
        collect_sorted_rows(queries.deduplicated_substrings(spark, tiny_dir))
        == expected
    )


def test_source_mix(spark, sample_dir, texts):
    mix_pdf = queries.source_mix(spark, sample_dir).toPandas().sort_values("doc_id")
    assert mix_pdf["size"].tolist() == [
        len(split_words(text)) for text in texts.values()
    ]
    assert (mix_pdf.taken <= 3 * mix_pdf["size"]).all()
    sources_pdf = mix_pdf.groupby(["source_size", "target"]).agg(
        {"taken": "sum", "size": "max"}
    )
    sources_pdf = sources_pdf.reset_index()
    assert sources_pdf.target.sum() == pytest.approx(mix_pdf["size"].sum())
    assert (
        (sources_pdf.taken - sources_pdf.target).abs() <= sources_pdf["size"] / 2
    ).all()


def test_url_verdicts_follow_host_keywords_when_no_rule_matches(spark, sample_dir):
    unmatched_pdf = (
        queries.url_verdicts(spark, sample_dir).where("rule IS NULL").toPandas()
    )
    is_spam = unmatched_pdf.host.str.contains("|".join(queries.BLOCKED_HOST_WORDS))
    assert is_spam.any()
    assert ((unmatched_pdf.verdict == "block") == is_spam).all()


def test_embedding_duplicates(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    labels = table["label"].to_numpy()
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    edge_counts = (
        (vectors @ vectors.T >= queries.MIN_COSINE) & (labels[:, None] == labels)
    ).sum(1) - 1
    actual = collect_sorted_rows(
        queries.embedding_duplicates(spark, sample_dir), "vec_id", "n_links"
    )
    assert actual == list(zip(table["vec_id"].to_pylist(), edge_counts))
