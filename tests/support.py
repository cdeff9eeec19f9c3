"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import csv
import io
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from churnmart import schema
from churnmart.session import local_frame
from churnmart.sources.dataset import EXTRACT_TABLE
from churnmart.specs import spec_sql

EXTRACT = schema.Table(
    EXTRACT_TABLE,
    {"src_pos": "bigint", **dict.fromkeys(schema.RAW_COLUMN_NAMES, "string")},
)
INPUT_TABLES = (
    EXTRACT,
    schema.LINE_ARCHIVE,
    schema.FEED,
    *schema.STAR_TABLES,
    schema.FACT_STAGING,
    schema.SNAPSHOT,
    schema.SCORECARD_RULES,
)
HEADER = {name: aliases[0] for name, aliases in schema.CSV_HEADER_NAMES.items()}

_ARROW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int"}


def make_raw_customer(customer_id: str | None, **overrides: str | None) -> dict:
    """Build a valid synthetic raw customer row, with optional field overrides."""
    return {
        **dict.fromkeys(schema.CUSTOMER_COLUMNS, "No"),
        "customer_id": customer_id,
        "gender": "Female",
        "senior_citizen": "0",
        "tenure": "10",
        "monthly_charges": "50.0",
        "total_charges": "490.5",
        "contract": "Month-to-month",
        "payment_method": "Credit card",
        "internet_service": "DSL",
        **overrides,
    }


def make_wide_row(customer_id: str | None, **overrides) -> dict:
    """Build the cleaned equivalent of a :func:`make_raw_customer` row."""
    numeric_fields = {
        "senior_citizen": 0,
        "tenure": 10,
        "monthly_charges": 50.0,
        "total_charges": 490.5,
    }
    return {**make_raw_customer(customer_id), **numeric_fields, "churn": 0, **overrides}


def with_raw_names(row: Mapping) -> dict:
    return {
        **row,
        **{raw_name: row[name] for raw_name, name in schema.RAW_COLUMN_NAMES.items()},
    }


def make_feed_row(
    message_id: int, customer_id: str, month: int, days_late: int = 1, **overrides
) -> dict:
    """Build a feed row dated the 28th of ``month`` in 2025, received ``days_late`` days later."""
    extracted_at = datetime(2025, month, 28)
    envelope = {
        "message_id": message_id,
        "extract_date": extracted_at.date(),
        "received_at": extracted_at + timedelta(days_late),
    }
    return with_raw_names(make_raw_customer(customer_id, **overrides)) | envelope


def format_csv_line(
    fields: Iterable[str | None], quoting: int = csv.QUOTE_MINIMAL
) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def format_csv_lines(
    rows: Iterable[Mapping], header: Mapping[str, str] = HEADER
) -> list[str]:
    """Return CSV header and data lines. ``header`` maps row keys to header names, in file order."""
    return [
        format_csv_line(header.values()),
        *(format_csv_line(row.get(key) for key in header) for row in rows),
    ]


def write_csv(path: Path, lines: Iterable[str], line_break: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_break for line in lines).encode())
    return str(path)


def frame(
    spark: SparkSession, table: schema.Table, rows: Iterable[Mapping]
) -> DataFrame:
    values = [[row.get(name) for name in table.columns] for row in rows]
    return local_frame(spark, values, table.ddl)


def make_extract_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build a full extract DataFrame from raw rows, numbered in input order."""
    numbered_rows = [
        with_raw_names({"src_pos": n, **row}) for n, row in enumerate(rows, start=1)
    ]
    return frame(spark, EXTRACT, numbered_rows)


def write_parquet(path: Path, table: schema.Table, rows: Sequence[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema), path)


def write_tables(folder: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write all input tables to ``folder``. Tables missing from ``tables`` are written empty."""
    for table in INPUT_TABLES:
        write_parquet(
            folder / f"{table.name}.parquet", table, tables.get(table.name, [])
        )
    return str(folder)


def read_table_rows(data_dir: str, table: schema.Table) -> list[dict]:
    """Read an input table's rows, replacing non-finite amounts with None."""
    rows = pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()
    return [
        row
        | {
            name: None
            for name in schema.AMOUNTS
            if not math.isfinite(row.get(name) or 0)
        }
        for row in rows
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting a subset of columns."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue()


class InjectedFailure(Exception):
    """Raised by tests to simulate a failure."""


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
        )
    return connection


def assert_matches_sql(df: DataFrame, spec_name: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the SQL spec run in DuckDB."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(spec_sql(spec_name))
    expected_types = [
        _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
        for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    try:
        assert_same_rows(df.collect(), expected.fetchall())
    except AssertionError as exc:
        exc.add_note(f"in {spec_name} on {data_dir}")
        raise


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so rounding error cannot change which rows are compared."""
    exact_key = [
        (0, 0) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return exact_key, [
        f"{value:.6e}" if isinstance(value, float) else "" for value in row
    ]
