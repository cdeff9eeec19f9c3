"""Tests for cluster scalability: skew handling, scan pruning and whole-stage codegen."""

from __future__ import annotations

import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from churnmart.operators.dimensions import attach_keys, star_join
from churnmart.operators.feed import sound_rows, standing_messages, unsound_rows
from churnmart.operators.joins import lookup_join
from churnmart.operators.ranking import number_rows
from churnmart.operators.sizing import SMALL_TABLE_SETTING, checkpoint_and_measure
from churnmart.registry import QUERIES
from churnmart.session import SHARED_FOLDER_SETTING, new_workspace, shared_folder
from tests.support import get_query_plan, collect_sorted_rows, settings

NUM_ROWS = 30_000

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_METHOD_BYTES = 8000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows have key 0 and all other keys are unique."""
    return spark.range(NUM_ROWS).selectExpr("id", "IF(id % 2 = 0, 0, id) AS key")


def get_max_partition_rows(df) -> int:
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


def get_max_method_bytes(spark, df) -> int:
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        generated_code = get_query_plan(df.select("*"), "codegen")
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))


def test_hot_key_is_salted_when_lookup_table_is_large(spark, skewed, nothing_is_small):
    lookup = checkpoint_and_measure(
        spark.range(NUM_ROWS - 1).selectExpr("id AS key", "-id AS negated")
    )
    joined_df = lookup_join(skewed, lookup, ["key"], spread_by="id")
    assert "Broadcast" not in get_query_plan(joined_df)
    assert (
        get_max_partition_rows(joined_df.filter("negated IS NULL OR negated = -key"))
        < NUM_ROWS / 4
    )
    assert collect_sorted_rows(joined_df.agg(F.count("*"), F.count("negated"))) == [
        (NUM_ROWS, NUM_ROWS - 1)
    ]


def test_salted_lookups_scan_each_table_once(sample, nothing_is_small):
    star = sample.star()
    assert get_query_plan(star_join(star)).count("FileScan") == len(star)
    keyed_df = attach_keys(sample.extract(), star, spread_by="src_pos")
    assert get_query_plan(keyed_df).count("FileScan") == 1 + len(sample.dimensions())


def test_number_rows_splits_skewed_group_across_partitions(skewed, nothing_is_small):
    numbered_df = number_rows(skewed, ["key"], [F.desc("id")], "place")
    expected = F.when(F.col("key") == 0, (NUM_ROWS - F.col("id")) / 2).otherwise(1)
    matching_df = numbered_df.filter(F.col("place") == expected)
    assert matching_df.count() == NUM_ROWS
    assert get_max_partition_rows(matching_df) < NUM_ROWS / 2


def test_size_estimate_accounts_for_string_length(spark):
    with settings(spark, {SMALL_TABLE_SETTING: "10000"}):
        assert checkpoint_and_measure(
            spark.range(10).selectExpr("repeat('x', 10) AS t")
        ).is_small
        nested_df = spark.range(10).selectExpr("array(repeat('x', 1000)) AS t")
        assert not checkpoint_and_measure(nested_df).is_small


def test_star_join_does_not_force_broadcast_of_customer_dimension(spark, sample):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(star_join(sample.star()))
    assert plan.count("BroadcastHashJoin") == 4
    assert re.search(r"SortMergeJoin \[customer_id", plan)


def test_cleaning_prunes_unused_columns(spark, sample_dir):
    plan = get_query_plan(
        QUERIES["customer_dimension_first_row"](spark, sample_dir), "formatted"
    )
    assert "charges" not in plan


@pytest.mark.parametrize("step", [sound_rows, unsound_rows, standing_messages])
def test_feed_validation_codegen_stays_below_jit_limit(spark, sample, step):
    assert get_max_method_bytes(spark, step(sample.feed())) < MAX_METHOD_BYTES


def test_workspace_is_under_configured_shared_folder(spark, tmp_path):
    shared_folder(spark)
    fake_session = SimpleNamespace(
        conf={SHARED_FOLDER_SETTING: str(tmp_path)}, sparkContext=spark.sparkContext
    )
    assert new_workspace(fake_session, "job").startswith(f"{tmp_path}/")


def test_missing_shared_folder_raises_on_cluster():
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(conf={}, sparkContext=yarn_context))
