"""Data quality report queries that run on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.functions.text import missing_to_null
from churnmart.operators import constraints
from churnmart.operators.cleaning import parse_fields
from churnmart.operators.columns import union_all
from churnmart.operators.csv_lines import parse_archive
from churnmart.operators.dimensions import (
    count_key_usage,
    measure_dimensions,
    member_text,
    unpivot_members,
    union_dimensions,
)
from churnmart.quality import feed_audits
from churnmart.quality.file_gate import validate_files
from churnmart.quality.history_audit import history_findings
from churnmart.schema import (
    DIM_CUSTOMER,
    FACT,
    FACT_STAGING,
    LABELS,
    REQUIRED_CATEGORIES,
    REQUIRED_COLUMNS,
    SNAPSHOT,
    STAR_TABLES,
)
from churnmart.session import new_workspace
from churnmart.sources.dataset import EXTRACT_TABLE, Dataset


def csv_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered CSV file passes strict load validation."""
    return validate_files(parse_archive(Dataset(spark, data_dir).line_archive()))


def total_charges_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly counts of parsed, zeroed, imputed and unknown total charges, with sums."""
    return feed_audits.repair_audit(Dataset(spark, data_dir).feed())


def churn_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each raw label value is encoded, including values silently mapped to 0."""
    return feed_audits.label_audit(Dataset(spark, data_dir).feed())


def extract_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column of every monthly extract."""
    return feed_audits.column_profile(Dataset(spark, data_dir).feed())


def category_variant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that would split one dimension member into several."""
    return feed_audits.category_variants(Dataset(spark, data_dir).feed())


def feed_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the delivered row counts of each monthly extract."""
    return feed_audits.load_reconciliation(Dataset(spark, data_dir).feed())


def snapshot_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps, decreasing tenure or total charges, and reappearance after churn."""
    return history_findings(Dataset(spark, data_dir).snapshots())


def dimension_member_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per dimension member to identify unused and misspelled members."""
    star = Dataset(spark, data_dir).star()
    usage_df = union_dimensions(star).join(
        count_key_usage(star), ["dimension", "sk"], "left"
    )
    return usage_df.select("dimension", "sk", member_text(), "customers").fillna(
        0, "customers"
    )


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per constraint as if the staged rows were appended to the fact table."""
    dataset = Dataset(spark, data_dir)
    tables = {
        **dataset.star(),
        FACT.name: union_all([dataset.table(FACT), dataset.staged_facts()]),
        SNAPSHOT.name: dataset.snapshots(),
    }
    return constraints.count_violations([*STAR_TABLES, SNAPSHOT], tables)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column that the warehouse and the feature store require."""
    dataset = Dataset(spark, data_dir)
    targets = {
        EXTRACT_TABLE: (parse_fields(dataset.extract()), REQUIRED_COLUMNS),
        FACT_STAGING.name: (
            dataset.staged_facts(),
            (*FACT.primary_key, *FACT.not_null),
        ),
        SNAPSHOT.name: (dataset.snapshots(), SNAPSHOT.primary_key),
    }
    return union_all(
        constraints.check_not_null(df, columns).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, (df, columns) in targets.items()
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates that appending each month's members to the stored dimensions would create."""
    dataset = Dataset(spark, data_dir)
    plans_df = dataset.feed().select(
        "extract_date", *map(missing_to_null, REQUIRED_CATEGORIES)
    )
    monthly_members_df = unpivot_members(plans_df, ["extract_date"]).distinct()
    duplicates_df = constraints.check_unique(
        union_all([union_dimensions(dataset.dimensions()), monthly_members_df]),
        ["dimension", "member"],
        F.min("sk").alias("stored_sk"),
    )
    return duplicates_df.select(
        "dimension", member_text(), F.col("row_count").alias("occurrences"), "stored_sk"
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the rows for the fact table and feature store."""
    dataset = Dataset(spark, data_dir)
    as_of = F.col("extract_date").alias("as_of_date")
    snapshot_keys_df = dataset.feed().select(as_of, missing_to_null("customer_id"))
    targets = {
        "snapshot": (snapshot_keys_df, SNAPSHOT.primary_key),
        "fact": (
            union_all([dataset.table(FACT), dataset.staged_facts()]),
            FACT.primary_key,
        ),
    }
    return union_all(
        constraints.check_primary_key(df, key).select(
            F.lit(target).alias("target"), "*"
        )
        for target, (df, key) in targets.items()
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged fact rows with an orphaned foreign key to any of the five dimensions."""
    dataset = Dataset(spark, data_dir)
    staged_df = dataset.staged_facts()
    parent_tables = {"customer_id": dataset.table(DIM_CUSTOMER)} | {
        dim.key: table
        for dim, table in measure_dimensions(dataset.dimensions()).items()
    }
    return union_all(
        constraints.check_foreign_key(
            staged_df, parent, [column], spread_by="staging_id"
        ).select(
            "staging_id",
            F.lit(column).alias("column_name"),
            F.lit(FACT.foreign_keys[column]).alias("parent_table"),
            F.col(column).cast("string").alias("orphan_value"),
        )
        for column, parent in parent_tables.items()
    )


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels other than 0 and 1 in the staging table, fact table and feature store."""
    dataset = Dataset(spark, data_dir)
    violations_df = union_all(
        constraints.check_domain(dataset.table(table), "churn", LABELS).withColumn(
            "table_name", F.lit(table.name)
        )
        for table in (FACT_STAGING, FACT, SNAPSHOT)
    )
    return violations_df.select(
        "table_name", "staging_id", "as_of_date", "customer_id", "churn"
    )
