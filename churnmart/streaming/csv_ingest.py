"""Streaming ingestion and cleaning of CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from churnmart.operators.cleaning import clean_validated
from churnmart.operators.screening import mark_unsound
from churnmart.schema import CUSTOMER_COLUMNS, CUSTOMER_TYPES, LINE_ARCHIVE, Table
from churnmart.session import run_concurrently
from churnmart.sources.csv_files import Deliveries, find_delivery_paths, list_paths
from churnmart.sources.publishing import PublishedTable
from churnmart.streaming.job import StreamJob, append_once

RECORDS = Table("ingested_records", {"file_name": "string", **CUSTOMER_TYPES})
REJECTED_LINES = Table(
    "rejected_lines",
    {
        **LINE_ARCHIVE.types,
        **dict.fromkeys(CUSTOMER_COLUMNS, "string"),
        "reject_reason": "string",
    },
)


class CsvIngest(StreamJob):
    """Cleans and appends valid records exactly once, and quarantines invalid lines and files.

    Deliveries must appear in the landing folder atomically. Each is parsed using its own header. A
    multi-part delivery is read in full by the batch that receives its first part.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.records = PublishedTable(spark, f"{root}/records", RECORDS)
        self.quarantine = PublishedTable(spark, f"{root}/quarantine", REJECTED_LINES)
        self._landing: str | None = None

    def open(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        self._landing = landing_dir
        return list_paths(reader, landing_dir)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not (paths := find_delivery_paths(batch_df)):
            return
        lines_df = mark_unsound(
            Deliveries.under(self.spark, self._landing, only=paths).extract()
        )
        is_rejected = F.isnotnull("reject_reason")
        valid_df = lines_df.filter(~is_rejected)
        rejected_df = lines_df.filter(is_rejected)
        run_concurrently(
            self.spark,
            [
                partial(append_once, self.records, clean_validated(valid_df), batch_id),
                partial(append_once, self.quarantine, rejected_df, batch_id),
            ],
        )

    def result(self) -> DataFrame:
        return self.records.read()
