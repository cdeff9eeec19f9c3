"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage consumes the full output of the previous one. Outputs are materialized as Parquet and
read back, so losing an executor only requires recomputing part of one stage.

Every stage handles nulls and duplicates in any column, empty and very long texts, and empty input.
All but the last preserve their input columns, regardless of column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.llm.jaccard_join import drop_near_duplicates
from churnmart.llm.line_dedup import drop_repeated_lines
from churnmart.llm.mixing import explode_copies
from churnmart.llm.quality_rules import filter_by_quality, standard_rules
from churnmart.llm.queries import sample_source_mix, encode_documents
from churnmart.llm.text import word_count
from churnmart.session import new_workspace


def reject_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts count as too short."""
    return filter_by_quality(docs, standard_rules())


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document and recompute ``n_chars``.

    Documents left blank by the removal are dropped.
    """
    deduped_df = drop_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    became_blank = (F.col("n_dropped") > 0) & ~F.col("text").rlike(r"\S")
    return deduped_df.filter(~became_blank).select(row.alias("row")).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Copies keep the original id."""
    size = word_count(F.col("text")).alias("size")
    sized_df = docs.select("doc_id", "source", size, F.struct("*").alias("row"))
    return explode_copies(sample_source_mix(sized_df)).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``token_ids``, token count and whether its text round-trips."""
    return encode_documents(docs)


STAGES = [
    ("quality_rules", reject_junk),
    ("line_dedup", drop_boilerplate),
    ("jaccard_join", keep_one_of_each),
    ("source_mixing", mix_sources),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Apply all stages to ``documents.parquet``, keeping each result in a folder under ``root``."""
    root = root or new_workspace(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
