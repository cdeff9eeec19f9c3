"""Parse CSV lines into raw customer rows using each file's own header.

Spark's CSV source applies one header to all files, which misaligns files with a different column
order. Here each line is parsed with a ``layout`` derived from the header of its own file.

A file is *usable* if its header contains each of the 21 customer columns exactly once. Non-empty
lines after the header are *data lines*. A data line is *malformed* if its quoting is invalid or its
field count differs from the header's. The remaining data lines of usable files are *records*.

*Parsed lines* have ``file_name``, ``line_no``, ``is_header`` and the :func:`parse_lines` columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.functions.csv_fields import split_fields
from churnmart.operators.columns import prevent_inlining
from churnmart.operators.joins import lookup_join
from churnmart.operators.ranking import running_total_by_slice
from churnmart.operators.sizing import checkpoint_and_measure
from churnmart.schema import CSV_HEADER_NAMES, CUSTOMER_COLUMNS

_LINES_PER_SLICE = 100_000


def with_layout(headers_df: DataFrame) -> DataFrame:
    """Replace the ``header`` string column with a parsed ``layout`` struct.

    The struct holds the field count (``width``), the 0-based ``positions`` of the customer columns,
    the number of them that are ``absent``, and whether the file is ``usable``. A leading byte-order
    mark (BOM) is stripped from the header.
    """
    header = F.regexp_replace("header", r"\A\uFEFF+", "")
    alias_pairs = ", ".join(
        f"'{alias}', '{name}'"
        for name, aliases in CSV_HEADER_NAMES.items()
        for alias in aliases
    )
    expected_columns = f"array{CUSTOMER_COLUMNS}"
    layout_expr = f"""
        struct(
            size(_names) AS width,
            transform({expected_columns}, name -> int(array_position(_names, name)) - 1) AS positions,
            size(array_except({expected_columns}, _names)) AS absent,
            sort_array(array_compact(_names)) = sort_array({expected_columns}) AS usable
        )"""
    return (
        headers_df.withColumn("_names", F.coalesce(split_fields(header), F.array()))
        .withColumn(
            "_names", F.expr(f"transform(_names, field -> map({alias_pairs})[field])")
        )
        .withColumn("layout", F.expr(layout_expr))
        .drop("header", "_names")
    )


def parse_archive(archive_df: DataFrame) -> DataFrame:
    """Parse a table of ``file_name, line_no, raw_line``; each file's first line is its header."""
    headers_df = archive_df.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"),
        F.min_by("raw_line", "line_no").alias("header"),
    )
    layouts = checkpoint_and_measure(with_layout(headers_df))
    return (
        parse_lines(
            lookup_join(archive_df, layouts, ["file_name"], spread_by="line_no")
        )
        .withColumn("is_header", F.col("line_no") == F.col("header_no"))
        .drop("header_no")
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Replace ``layout`` with ``usable``, ``absent_columns``, ``is_malformed`` and the raw columns.

    ``raw_line`` is kept only for lines that cannot be parsed, whose raw columns are null.
    """
    field_exprs = ", ".join(
        f"get(fields, layout.positions[{index}]) AS {name}"
        for index, name in enumerate(CUSTOMER_COLUMNS)
    )
    is_parseable = "usable AND NOT is_malformed"
    record_expr = f"transform(IF({is_parseable}, array(_fields), NULL), fields -> struct({field_exprs}))"
    return (
        lines_df.withColumn(
            "_fields", prevent_inlining(split_fields(F.col("raw_line")))
        )
        .selectExpr(
            "*",
            "layout.usable",
            "layout.absent AS absent_columns",
            "array_size(_fields) IS DISTINCT FROM layout.width AS is_malformed",
        )
        .selectExpr("*", f"inline_outer({record_expr})")
        .withColumn("raw_line", F.expr(f"IF({is_parseable}, NULL, raw_line)"))
        .drop("_fields", "layout")
    )


def is_data_line() -> Column:
    """Return true for a parsed line that is neither a header nor empty."""
    return F.expr("NOT is_header AND raw_line IS DISTINCT FROM ''")


def extract_from_lines(parsed_df: DataFrame) -> DataFrame:
    """Return records and rejected lines, with a ``defect`` column that is null for records.

    For rejected lines, ``defect`` is ``malformed_line`` or ``unusable_file``. An unusable file's
    header is included because it is the line to fix. Empty lines and valid headers are dropped.
    """
    is_usable = F.col("usable")
    defect = F.when(~is_usable, "unusable_file").when(
        F.col("is_malformed"), "malformed_line"
    )
    return (
        parsed_df.filter(is_data_line() | (F.col("is_header") & ~is_usable))
        .withColumn("defect", defect)
        .drop("usable", "absent_columns", "is_header", "is_malformed")
    )


def number_records(records_df: DataFrame) -> DataFrame:
    """Add ``record_no``, the 1-based row number within each file, ordered by ``line_no``."""
    slice_id = F.floor(F.col("line_no") / _LINES_PER_SLICE)
    return running_total_by_slice(
        records_df, ["file_name"], slice_id, ["line_no"], F.lit(1), "record_no"
    )
