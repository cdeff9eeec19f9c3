"""Validate each incoming CSV file independently before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnmart.functions.text import missing_to_null
from churnmart.operators.cleaning import is_sound
from churnmart.operators.csv_lines import is_data_line


def validate_files(parsed_lines: DataFrame) -> DataFrame:
    """Return one row per file with its error counts and whether a strict load would accept it.

    ``parsed_lines`` comes from :class:`churnmart.sources.csv_files.Deliveries` or
    :func:`churnmart.operators.csv_lines.parse_archive`. Aggregating by file and customer first
    yields both the duplicate id counts and the file totals in a single scan.
    """
    file_cols = ["file_name", "usable", "absent_columns"]
    is_record = is_data_line() & F.col("usable") & ~F.col("is_malformed")
    metrics = {
        "data_lines": is_data_line(),
        "malformed_lines": is_data_line() & F.col("is_malformed"),
        "unsound_records": is_record & ~is_sound(),
    }
    flagged = parsed_lines.select(
        *file_cols,
        F.when(is_record, missing_to_null("customer_id")).alias("customer_id"),
        *(flag.alias(name) for name, flag in metrics.items()),
    )
    is_duplicate = F.isnotnull("customer_id") & (F.col("data_lines") > 1)
    error_count = (
        F.col("malformed_lines") + F.col("unsound_records") + F.col("repeated_ids")
    )
    return (
        flagged.groupBy(*file_cols, "customer_id")
        .agg(*(F.count_if(name).alias(name) for name in metrics))
        .groupBy(*file_cols)
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            F.count_if(is_duplicate).alias("repeated_ids"),
        )
        .withColumn("accepted", F.col("usable") & (error_count == 0))
    )
