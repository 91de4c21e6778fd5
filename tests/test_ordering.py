import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, least, lit, spark_partition_id, when

from fareguard.operators.lookup import _find_hot_keys, lookup_join
from fareguard.operators.ordering import (
    latest_per_key,
    with_row_number,
    with_running_totals,
    top_n_per_group,
)
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(3)
    groups = ["hot", "hot", None, *(f"group {i}" for i in range(3))]
    positions = rng.sample(range(9000), 900)
    return [
        (rng.choice(groups), position, rng.choice([None, 0, 1, 5, -2]))
        for position in positions
    ]


def test_running_totals_match_reference_loop(spark, skewed_rows):
    running_totals, expected = defaultdict(int), []
    for group, position, amount in sorted(skewed_rows, key=lambda row: -row[1]):
        running_totals[group] += amount or 0
        expected.append((group, position, amount, running_totals[group]))
    df = spark.createDataFrame(skewed_rows, "group string, position int, amount int")
    result_df = with_running_totals(df, ["group"], [desc("position")], ["amount"])
    assert_same_rows(
        result_df.collect(), [(*row, running_totals[row[0]]) for row in expected]
    )


def test_running_totals_distribute_large_group_across_partitions(spark):
    df = spark.range(8000).withColumn("group", lit("only"))
    totals_df = with_running_totals(df, ["group"], ["id"], ["id"])
    partition_stats = (
        totals_df.groupBy(spark_partition_id())
        .agg(count("*").alias("rows"), F.max("id_so_far"))
        .collect()
    )
    assert max(partition.rows for partition in partition_stats) < 4000


def test_row_numbers_are_consecutive(spark, skewed_rows):
    df = spark.createDataFrame(skewed_rows, "group string, position int, amount int")
    numbered_df = with_row_number(df, ["position"], "number", start=5).select(
        "number", "position"
    )
    assert_same_rows(
        numbered_df.collect(), enumerate(sorted(row[1] for row in skewed_rows), start=5)
    )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).withColumn("group", col("id") % 2), ["group"], [desc("id")], 2
    )
    assert_same_rows(top_df.collect(), [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)])
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_large_top_n_uses_two_window_passes(spark):
    top_df = top_n_per_group(
        spark.range(20_000).withColumn("group", lit(0)), ["group"], ["id"], 1500
    )
    assert sorted(top_df.select("id", "place").collect()) == [
        (i, i + 1) for i in range(1500)
    ]
    assert get_physical_plan(top_df).count("Window [") == 2


def test_latest_per_key_preserves_nulls_in_latest_version(spark):
    rows = [
        (1, None, 9, "undated", 7),
        (1, 5, 1, "early", None),
        (1, 5, 2, None, None),
        (2, None, None, "only", None),
    ]
    df = spark.createDataFrame(
        rows, "key int, time int, id int, value string, origin int"
    )
    latest_df = latest_per_key(df, ["key"], ["time", "id"], lasting=["origin"])
    assert_same_rows(
        latest_df.collect(), [(1, 5, 2, None, 7), (2, None, None, "only", None)]
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_standard_join(spark, skewed_rows, broadcasting, how):
    df = spark.createDataFrame(skewed_rows, "group string, position int, amount int")
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("group 0", 2), ("unused", 3), (None, 4)], "group string, code int"
    )
    joined_df = lookup_join(df, lookup_df, ["group"], how)
    assert ("Broadcast" in get_physical_plan(joined_df)) == broadcasting
    assert_same_rows(joined_df.collect(), df.join(lookup_df, "group", how).collect())


def test_lookup_join_distributes_hot_key_across_partitions(spark, broadcasting):
    df = spark.range(8000, numPartitions=8).withColumn("key", least("id", lit(50)))
    joined_df = lookup_join(df, spark.range(100).toDF("key"), ["key"])
    partition_counts = joined_df.groupBy(spark_partition_id()).count().collect()
    assert sum(partition["count"] for partition in partition_counts) == 8000
    assert max(partition["count"] for partition in partition_counts) < 4000


def test_only_hot_keys_are_salted(spark):
    keys_df = spark.range(20_000).select(
        when(col("id") % 2 == 0, -1).otherwise(col("id")).alias("key")
    )
    assert _find_hot_keys(keys_df) == {16: [-1]}
