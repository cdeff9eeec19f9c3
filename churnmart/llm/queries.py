"""Queries that run each corpus operator with production settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.llm import mixing, quality_rules, sentence_pieces
from churnmart.llm.embedding_dedup import find_near_duplicate_vectors
from churnmart.llm.jaccard_join import cluster_near_duplicates
from churnmart.llm.line_dedup import drop_repeated_lines
from churnmart.llm.substring_dedup import remove_repeated_substrings
from churnmart.llm.text import null_to_empty, word_count
from churnmart.llm.token_counts import count_tokens, line_sections
from churnmart.llm.token_files import read_token_files, write_token_files
from churnmart.llm.url_filter import (
    UrlRule,
    filter_urls,
    label_by_host_words,
    train_url_classifier,
)
from churnmart.llm.word_cache import get_tokenizer_path
from churnmart.session import new_workspace, materialize

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
MIN_COSINE = 0.93
URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
# Hostname keywords that indicate a gambling, adult, drug, advertising or spam site.
BLOCKED_HOST_WORDS = (
    *("bet", "bets", "casino", "poker"),
    *("adult", "porn", "xxx"),
    *("pills", "viagra"),
    *("ads", "tracker"),
    *("spam", "warez"),
)


def sentence_piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_documents(_table(spark, sf_dir, "documents"))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return line counts and a hash of the remaining text."""
    deduplicated = drop_repeated_lines(_table(spark, sf_dir, "documents"))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def section_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count tokens per document and per line."""
    docs = _table(spark, sf_dir, "documents")
    token_counts = count_tokens(
        docs, line_sections(F.col("text")), get_tokenizer_path(BYTE_TOKENIZER)
    )
    return token_counts.select(
        "doc_id",
        F.col("n_tokens").alias("document_tokens"),
        F.posexplode("sections").alias("section_no", "section"),
    ).select("doc_id", "section_no", "section.*", "document_tokens")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block pages by rule, falling back to a tree model trained on host keyword labels."""
    pages = _table(spark, sf_dir, "pages")
    classifier = train_url_classifier(
        label_by_host_words(pages, BLOCKED_HOST_WORDS), pages
    )
    classified = filter_urls(pages, URL_RULES, classifier)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document in a weighted source mix."""
    docs = _table(spark, sf_dir, "documents")
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    sampled = sample_source_mix(materialize(sizes, "sizes"))
    return sampled.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def token_file_digests(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Write binary token files to ``root``; return each document's offset, length and checksum."""
    root = root or new_workspace(spark, "tokens")
    docs = _table(spark, sf_dir, "documents")
    write_token_files(docs, root, get_tokenizer_path(BYTE_TOKENIZER), END_OF_DOCUMENT)
    stored = read_token_files(spark, root, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def deduplicated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated substrings; return removal counts and a hash of the remaining bytes."""
    n_bytes = F.octet_length(null_to_empty("text")).cast("long")
    return remove_repeated_substrings(_table(spark, sf_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label by cosine similarity."""
    return find_near_duplicate_vectors(_table(spark, sf_dir, "embeddings"), MIN_COSINE)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's base signals and whether it passes all quality rules."""
    docs_with_signals = quality_rules.with_base_signals(
        _table(spark, sf_dir, "documents")
    )
    signals = quality_rules.BaseSignals.from_columns()
    evaluated = quality_rules.apply_quality_rules(
        docs_with_signals, quality_rules.standard_rules(signals)
    )
    return evaluated.select("doc_id", *signals, "base_failed", "kept")


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return cluster_near_duplicates(_table(spark, sf_dir, "documents"))


def sample_source_mix(docs: DataFrame) -> DataFrame:
    """Sample ``copies`` per document using the production weights. Requires a ``size`` column."""
    weighted = mixing.with_cyclic_weights(
        mixing.compute_source_sizes(docs), SOURCE_WEIGHTS
    )
    return mixing.sample_copy_counts(docs, mixing.allocate_budget(weighted, MAX_EPOCHS))


def encode_documents(docs: DataFrame) -> DataFrame:
    """Encode documents with the production SentencePiece model."""
    encoded = sentence_pieces.encode(docs, get_tokenizer_path(PIECE_MODEL))
    return encoded.select("doc_id", "n_tokens", "round_trip", "token_ids")


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")
