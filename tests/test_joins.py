"""Tests that skew-handling operators match standard Spark results and spread hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from samplekin.operators import joins
from samplekin.operators.numbering import number_rows
from tests.support import assert_same_rows, configured, get_executed_plan


@pytest.fixture
def skewed(spark):
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id > 9 THEN id % 97 END AS key"
    return spark.range(3000).selectExpr("id", key_expr)


@pytest.fixture
def other(spark):
    return spark.range(120).selectExpr("id % 60 AS key", "id AS payload")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(
    skewed, other, nothing_is_small, monkeypatch, how
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 5)
    joined_df = joins.salted_join(skewed, other, ["key"], "id", how, rows_per_lane=4)
    assert_same_rows(joined_df, skewed.join(other, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(
    spark, skewed, other, nothing_is_small
):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.salted_join(skewed, other, ["key"], "id", rows_per_lane=20)
        partition_sizes = [
            row[1]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize("limit, is_broadcast", [(3, True), (2, False)])
def test_filter_by_ids_broadcasts_only_within_row_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    filtered_df = joins.filter_by_ids(
        spark.range(9).toDF("sha256"), spark.range(20).selectExpr("id % 3 AS sha256")
    )
    assert ("Broadcast" in get_executed_plan(filtered_df)) == is_broadcast
    assert_same_rows(filtered_df, [(0,), (1,), (2,)])


@pytest.mark.parametrize("width, is_broadcast", [(10, True), (1_000, False)])
def test_lookup_join_broadcasts_only_within_byte_limit(
    spark, monkeypatch, width, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000)
    lookup_df = spark.range(9).selectExpr(
        "id AS sha256", f"repeat('x', {width}) AS tags"
    )
    df = spark.range(6).selectExpr("id % 3 AS sha256", "id")
    joined_df = joins.lookup_join(df, lookup_df, df, spread_by="id")
    assert ("SortMergeJoin" not in get_executed_plan(joined_df)) == is_broadcast
    assert_same_rows(joined_df, df.join(lookup_df, "sha256"))


def test_number_rows_matches_window_functions(spark, skewed):
    df = skewed.dropna()
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = number_rows(df, [F.desc("id")], within=["key"])
    expected_df = df.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY key ORDER BY id DESC) - 1",
        "count(*) OVER (PARTITION BY key)",
    )
    assert_same_rows(numbered_df, expected_df)
    assert "row_number" not in get_executed_plan(numbered_df)
