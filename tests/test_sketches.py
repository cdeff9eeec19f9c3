"""Tests that sketch estimates match exact results within their error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from churnmart.analytics import queries
from churnmart.analytics.sketches import PERCENTILES
from churnmart.functions.text import MISSING_TOKENS
from churnmart.schema import FEED, NUMERIC_FEATURES, RAW_COLUMN_NAMES, SNAPSHOT
from tests.support import connect_duckdb, write_tables


@pytest.fixture(scope="module")
def crowded_dir(awkward_dir, tmp_path_factory) -> str:
    """Write synthetic tables with more distinct customers and totals than any sketch can retain."""
    output_dir = write_tables(tmp_path_factory.mktemp("crowded"), {})
    replacements = {
        FEED.name: "if(n % 3, customerid || n, customerid) AS customerid, n::VARCHAR AS tenure",
        SNAPSHOT.name: "customer_id || '/' || n AS customer_id, total_charges * n AS total_charges",
    }
    for table, expressions in replacements.items():
        query = f"SELECT {table}.* REPLACE ({expressions}) FROM {table}, range(700) AS copies (n)"
        connect_duckdb(awkward_dir).execute(
            f"COPY ({query}) TO '{output_dir}/{table}.parquet'"
        )
    return output_dir


@pytest.fixture(params=["awkward_dir", "crowded_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_table_columns(data_dir: str, table, *columns: str) -> list[tuple]:
    return (
        connect_duckdb(data_dir)
        .execute(f"SELECT {', '.join(columns)} FROM {table.name}")
        .fetchall()
    )


def test_distinct_customers(spark, data_dir):
    rows = read_table_columns(data_dir, FEED, "extract_date", "customerid")
    rows_with_id = [row for row in rows if row[1] not in (None, *MISSING_TOKENS)]
    first_month = min((day.replace(day=1) for day, _ in rows_with_id), default=None)
    customers_by_period = defaultdict(list)
    for day, customer_id in rows_with_id:
        month = day.replace(day=1)
        quarter = month.replace(month=month.month - (month.month - 1) % 3)
        for period in (("month", month), ("quarter", quarter), ("all", first_month)):
            customers_by_period[period].append(customer_id)

    result = queries.approx_distinct_customers(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(customers_by_period)
    for grain, start, row_count, estimate in result:
        exact = len(set(customers_by_period[grain, start]))
        assert row_count == len(customers_by_period[grain, start])
        assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_customer_overlap(spark, data_dir):
    customers_by_date = defaultdict(set)
    for day, customer_id in read_table_columns(
        data_dir, SNAPSHOT, "as_of_date", "customer_id"
    ):
        customers_by_date[day].add(customer_id)

    result = queries.approx_customer_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == list(
        combinations(sorted(customers_by_date), 2)
    )
    for date_a, date_b, count_a, count_b, overlap in result:
        a = customers_by_date[date_a]
        b = customers_by_date[date_b]
        assert (count_a, count_b) == (len(a), len(b))
        assert 0 <= overlap <= min(len(a), len(b))
        assert abs(overlap - len(a & b)) <= max(0.05 * len(a | b), 2)


def test_feature_quantiles(spark, data_dir):
    values = defaultdict(list)
    for feature in NUMERIC_FEATURES:
        for day, value in read_table_columns(data_dir, SNAPSHOT, "as_of_date", feature):
            if value is not None and math.isfinite(value):
                values[day, feature].append(value)

    result = sorted(queries.approx_feature_quantiles(spark, data_dir).collect())
    assert [row[:3] for row in result] == [
        (*key, p) for key in sorted(values) for p in PERCENTILES
    ]
    for day, feature, percentile, count, estimate in result:
        sorted_values = sorted(values[day, feature])
        assert count == len(sorted_values)
        assert (
            bisect_left(sorted_values, estimate)
            <= (percentile / 100 + 0.005) * count + 1
        )
        assert (
            bisect_right(sorted_values, estimate)
            >= (percentile / 100 - 0.005) * count - 1
        )


def test_frequent_values(spark, data_dir):
    connection = connect_duckdb(data_dir)
    counts = Counter()
    for raw_name, name in RAW_COLUMN_NAMES.items():
        count_query = f"SELECT {raw_name}, count(*) FROM {FEED.name} GROUP BY ALL"
        for value, count in connection.execute(count_query).fetchall():
            if value not in (None, *MISSING_TOKENS):
                counts[name, value] = count
    ((total,),) = read_table_columns(data_dir, FEED, "count(*)")

    result = queries.approx_frequent_values(spark, data_dir).collect()
    assert {row[:2] for row in result} >= {
        key for key in counts if counts[key] >= 0.01 * total
    }
    for name, value, estimate, total_rows in result:
        assert total_rows == total
        assert counts[name, value] >= 0.005 * total
        assert abs(estimate - counts[name, value]) <= 0.005 * total
