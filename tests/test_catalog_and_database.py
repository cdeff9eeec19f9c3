"""Tests for Spark catalog tables and relational database tables."""

from __future__ import annotations

import math
import re
import sys
from datetime import date

import pytest
from churnmart.plans.queries import warehouse_bootstrap
from churnmart.schema import DIM_CUSTOMER, FACT, SNAPSHOT, STAR_TABLES
from churnmart.sources import catalog
from tests.support import (
    InjectedFailure,
    assert_matches_sql,
    frame,
    get_query_plan,
    make_raw_customer,
    collect_sorted_rows,
    make_wide_row,
)

JANUARY = date(2025, 1, 31)
FEBRUARY = date(2025, 2, 28)


@pytest.mark.parametrize(
    "table", catalog.CATALOG_TABLES.values(), ids=catalog.CATALOG_TABLES
)
def test_declared_schemas_match_stored_tables(spark, sample_dir, table):
    stored_df = spark.read.parquet(f"{sample_dir}/{table.name}.parquet")
    assert stored_df.dtypes == list(table.types.items())


def test_catalog_append_resolves_columns_by_name(spark, tmp_path):
    catalog.create_tables(spark, str(tmp_path))
    customers_df = frame(spark, DIM_CUSTOMER, [make_wide_row("a", partner="Yes")])
    catalog.table_append(
        customers_df.select(*reversed(customers_df.columns)), "dw.dim_customer"
    )
    assert collect_sorted_rows(spark.table("dw.dim_customer")) == [
        ("a", "Female", 0, "Yes", "No")
    ]
