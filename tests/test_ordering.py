"""Tests that skew-aware operators match standard window functions and joins."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chopcast.operators import ordering
from chopcast.operators.joins import lookup_join
from tests.support import assert_rows_equal, get_physical_plan

pytestmark = pytest.mark.usefixtures("scattered")


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame with half its rows on one key and many tied values."""
    return spark.range(600).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 31) AS key", "nullif(id * 7919 % 13, 0) AS value"
    )


def test_row_numbers_are_consecutive(rows):
    numbered_df, row_count = ordering.number_rows(rows, [F.desc("value"), "id"])
    expected = F.row_number().over(Window.orderBy(F.desc("value"), "id")) - 1
    assert row_count == 600
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 4
    assert_rows_equal(numbered_df, rows.withColumn("position", expected))


def test_running_total_continues_across_range_partitions(rows):
    expected = F.sum("id").over(Window.partitionBy("key").orderBy("value", "id"))
    actual = ordering.running_total(rows, ["key"], ["value", "id"], "id", "total")
    assert_rows_equal(actual, rows.withColumn("total", expected))


def test_ties_share_a_rank(rows):
    rank = F.when(F.isnotnull("value"), F.rank().over(Window.orderBy(F.desc("value"))))
    actual = ordering.rank_with_ties(rows, "value", "id")
    assert_rows_equal(actual.select("id", "rank"), rows.select("id", rank))


def test_empty_input(rows):
    assert ordering.number_rows(rows.limit(0), ["id"]).size == 0
    assert ordering.rank_rows(rows.limit(0), ["id"], ["key"]).collect() == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_bytes", [0, 10_000])
def test_lookup_join_above_and_below_broadcast_threshold(
    spark, rows, how, broadcast_bytes
):
    lookup_df = spark.range(0, 20, 2).selectExpr("id AS value", "id * 10 AS extra")
    joined_df = lookup_join(
        rows, lookup_df, ["value"], how, broadcast_bytes, hot_keys=4
    )
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) == (broadcast_bytes == 0)
    assert_rows_equal(joined_df, rows.join(lookup_df, "value", how))
