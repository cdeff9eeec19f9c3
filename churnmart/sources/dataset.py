"""Read input tables for the built-in queries from a directory with one ``<name>.parquet`` each."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from churnmart.operators.cleaning import normalize_columns
from churnmart.operators.dimensions import StarSchema
from churnmart.schema import (
    DIMENSION_TABLES,
    FACT_STAGING,
    FEED,
    LINE_ARCHIVE,
    SCORECARD_RULES,
    SNAPSHOT,
    STAR_TABLES,
    Table,
)

EXTRACT_TABLE = "subscriber_extract"


@dataclass(frozen=True)
class Dataset:
    """Lazy reader for the tables in ``folder``. Raw columns are renamed to warehouse names."""

    spark: SparkSession
    folder: str

    def table(self, table: Table) -> DataFrame:
        """Read a table with its declared schema to avoid a schema inference job."""
        return self.spark.read.schema(table.ddl).parquet(
            f"{self.folder}/{table.name}.parquet"
        )

    def extract(self) -> DataFrame:
        """Read a full extract as raw fields, inferring the schema to detect missing columns."""
        return normalize_columns(
            self.spark.read.parquet(f"{self.folder}/{EXTRACT_TABLE}.parquet")
        )

    def line_archive(self) -> DataFrame:
        """Read a full extract as raw CSV lines."""
        return self.table(LINE_ARCHIVE)

    def feed(self) -> DataFrame:
        """Read the raw row-level feed of monthly extracts."""
        return normalize_columns(self.table(FEED))

    def star(self) -> StarSchema:
        """Read the six star schema tables."""
        return {table.name: self.table(table) for table in STAR_TABLES}

    def dimensions(self) -> StarSchema:
        """Read only the four surrogate-key dimensions."""
        return {table.name: self.table(table) for table in DIMENSION_TABLES}

    def staged_facts(self) -> DataFrame:
        """Read staged fact rows, which have keys assigned but are not yet validated."""
        return self.table(FACT_STAGING)

    def snapshots(self) -> DataFrame:
        """Read the feature store snapshots."""
        return self.table(SNAPSHOT)

    def scorecard_rules(self) -> DataFrame:
        """Read the rules for all scorecard versions."""
        return self.table(SCORECARD_RULES)
