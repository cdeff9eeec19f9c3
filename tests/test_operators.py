"""Unit tests for the DataFrame operators, using small hand-written inputs."""

from __future__ import annotations

import pytest

from churnmart.operators.cleaning import clean, clean_validated, is_sound
from churnmart.operators.columns import conform_to_schema, rename_if_present
from churnmart.operators.constraints import ConstraintError, enforce
from churnmart.operators.dedup import keep_first, keep_last
from churnmart.operators.dimensions import (
    UnmappedRowsError,
    build_dimension,
    lookup_surrogate_key,
    require_mapped,
)
from churnmart.operators.sizing import checkpoint_and_measure
from churnmart.schema import FACT, SURROGATE_KEYS, Dimension, Table
from churnmart.session import local_frame
from tests.support import assert_same_rows, frame, collect_sorted_rows

PLAN_DIMENSION = Dimension("plan", ("term", "paper"))


def test_rename_is_case_sensitive_and_skips_missing_columns(spark):
    df = local_frame(spark, [], "Contract string, churn string")
    renamed_df = rename_if_present(
        df, {"Contract": "plan", "Churn": "label", "other": "x"}
    )
    assert renamed_df.columns == ["plan", "churn"]


def test_conform_to_schema_selects_by_name_and_casts(spark):
    df = local_frame(spark, [("x", 7.0, "c")], "extra string, key double, id string")
    conformed_df = conform_to_schema(df, Table("t", {"id": "string", "key": "bigint"}))
    assert conformed_df.dtypes == [("id", "string"), ("key", "bigint")]
    assert collect_sorted_rows(conformed_df) == [("c", 7)]


def test_clean_validated_matches_clean_on_valid_rows(awkward):
    valid_df = awkward.feed().filter(is_sound())
    assert_same_rows(
        clean_validated(valid_df).collect(),
        clean(valid_df).drop("total_source").collect(),
    )


def test_deduplication_keeps_entire_rows_and_groups_null_keys(spark):
    rows = [("a", 2, "late"), ("a", 1, None), (None, 4, "x"), (None, 3, "y")]
    df = local_frame(spark, rows, "key string, place int, note string")
    assert collect_sorted_rows(keep_first(df, ["key"], ["place"])) == [
        (None, 3, "y"),
        ("a", 1, None),
    ]
    assert collect_sorted_rows(keep_last(df, ["key"], ["place"])) == [
        (None, 4, "x"),
        ("a", 2, "late"),
    ]


def test_surrogate_keys_are_assigned_in_first_seen_order_and_resolved_by_lookup(spark):
    rows = [(9, "a", "b|c"), (5, "a|b", "c"), (7, "a", None), (1, "a", "b|c")]
    df = local_frame(spark, rows, "place int, term string, paper string")
    dim_df = build_dimension(df, PLAN_DIMENSION, "place")
    assert collect_sorted_rows(dim_df) == [
        (1, "a", "b|c"),
        (2, "a|b", "c"),
        (3, "a", None),
    ]
    keyed_df = lookup_surrogate_key(
        df, PLAN_DIMENSION, checkpoint_and_measure(dim_df), spread_by="place"
    )
    assert collect_sorted_rows(keyed_df, "place", "plan_sk") == [
        (1, 1),
        (5, 2),
        (7, 3),
        (9, 1),
    ]


def test_duplicate_dimension_members_do_not_cause_join_fanout(spark):
    df = local_frame(spark, [(1, "a", "b")], "place int, term string, paper string")
    dim_df = local_frame(
        spark, [(4, "a", "b"), (2, "a", "b")], PLAN_DIMENSION.table.ddl
    )
    keyed_df = lookup_surrogate_key(
        df, PLAN_DIMENSION, checkpoint_and_measure(dim_df), spread_by="place"
    )
    assert collect_sorted_rows(keyed_df, "plan_sk") == [(2,)]


def test_row_with_multiple_missing_keys_is_counted_once(spark):
    mapped_row = dict.fromkeys(SURROGATE_KEYS, 1)
    require_mapped(frame(spark, FACT, [mapped_row]))
    with pytest.raises(UnmappedRowsError, match="^2 rows"):
        require_mapped(
            frame(spark, FACT, [mapped_row, {}, mapped_row | {"contract_sk": None}])
        )


def test_enforce_reports_violation_counts_for_each_constraint_type(spark):
    column_types = {"sk": "int", "a": "string", "b": "string"}
    parent = Table("parent", column_types, primary_key=("sk",), unique=("a", "b"))
    child = Table(
        "child",
        {"id": "string", "sk": "int", "label": "int"},
        primary_key=("id",),
        foreign_keys={"sk": "parent"},
        domains={"label": (0, 1)},
    )
    parent_rows = [
        (1, "x", "y"),
        (2, "x", "y"),
        (3, "x", None),
        (4, "x", None),
        (5, "x, y", ""),
    ]
    child_rows = [
        ("a", 1, 0),
        ("a", 9, 2),
        ("a", 9, None),
        ("a ", None, 1),
        (None, 1, 1),
    ]
    dfs_by_table = {
        "parent": local_frame(spark, parent_rows, parent.ddl),
        "child": local_frame(spark, child_rows, child.ddl),
    }
    with pytest.raises(ConstraintError) as exc_info:
        enforce([parent, child], dfs_by_table)
    assert exc_info.value.violations == {
        "parent unique (a, b)": 1,
        "child not null (id)": 1,
        "child primary key (id)": 2,
        "child foreign key (sk)": 2,
        "child domain (label)": 1,
    }
