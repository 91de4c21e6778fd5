import math
import statistics
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, desc, when

from fareguard.operators.sampling import (
    assign_splits,
    exact_sample_condition,
    oversample,
)
from fareguard.plans.transactions import oversample_minority, three_way_split
from fareguard.sources.tables import read_table


@pytest.mark.parametrize(
    ("rows", "sizes"),
    [
        (0, (0, 0, 0)),
        (1, (0, 0, 1)),
        (2, (0, 1, 1)),
        (30, (21, 6, 3)),
        (1001, (720, 180, 101)),
        (284_807, (205_060, 51_266, 28_481)),
    ],
)
def test_splits_have_exact_sizes(spark, rows, sizes):
    counts = dict(
        assign_splits(spark.range(rows), "id").groupBy("split").count().collect()
    )
    assert (
        tuple(counts.get(split, 0) for split in ("train", "validation", "holdout"))
        == sizes
    )


def test_sample_size_is_exact_with_multi_pass_search(spark):
    df = spark.range(20_000_003)
    assert (
        df.filter(exact_sample_condition(df, "id", Fraction(1, 10), seed=7)).count()
        == 2_000_001
    )


def test_splits_are_uniform_and_independent_of_partitioning(spark):
    df = spark.range(20_000)
    splits = dict(assign_splits(df, "id").collect())
    assert splits == dict(
        assign_splits(
            df.repartition(7).sortWithinPartitions(desc("id")), "id"
        ).collect()
    )
    assert splits != dict(assign_splits(df, "id", holdout_seed=1).collect())
    for key_range in [range(2000), range(18_000, 20_000), range(0, 20_000, 10)]:
        counts = Counter(splits[key] for key in key_range)
        for split, fraction in {
            "train": 0.72,
            "validation": 0.18,
            "holdout": 0.1,
        }.items():
            assert abs(counts[split] / 2000 - fraction) < 4 * math.sqrt(
                fraction * (1 - fraction) / 2000
            )


def test_three_way_split_writes_all_rows_and_columns(spark, tiny_dir, tmp_path):
    splits_df = three_way_split(spark, tiny_dir, str(tmp_path))
    transactions_df = read_table(spark, tiny_dir, "card_txns")
    written_df = spark.read.parquet(f"{tmp_path}/splits")
    assert splits_df.dtypes == [("txn_id", "bigint"), ("split", "string")]
    assert (
        written_df.count() == transactions_df.count()
        and written_df.drop("split").exceptAll(transactions_df).isEmpty()
    )


@pytest.mark.parametrize("rare", [0, 1])
def test_oversampling_balances_classes_with_independent_draws(
    spark, broadcasting, rare
):
    df = spark.range(20_000).withColumn(
        "label", when(col("id") % 40 == 0, rare).otherwise(1 - rare)
    )
    copy_counts = dict(oversample(df, "id", "label").groupBy("id").count().collect())
    draw_counts = [count - 1 for key, count in copy_counts.items() if key % 40 == 0]
    assert len(copy_counts) == 20_000 and all(
        count == 1 for key, count in copy_counts.items() if key % 40
    )
    assert sum(draw_counts) == 19_000
    assert statistics.variance(draw_counts) == pytest.approx(
        statistics.mean(draw_counts), rel=0.25
    )
    assert copy_counts == dict(
        oversample(df.repartition(5), "id", "label").groupBy("id").count().collect()
    )


@pytest.mark.parametrize("labels", [[], [1, 1, 1], [0, 1, 0, 1]])
def test_oversampling_is_noop_without_minority_class(spark, labels):
    df = spark.createDataFrame(list(enumerate(labels)), "id bigint, label int")
    assert oversample(df, "id", "label").count() == len(labels)


def test_balanced_table_contains_full_copies_of_labeled_rows(spark, tiny_dir, tmp_path):
    copies_df = oversample_minority(spark, tiny_dir, str(tmp_path))
    labeled_df = read_table(spark, tiny_dir, "card_txns").filter("is_fraud IS NOT NULL")
    non_fraud_count = labeled_df.filter("NOT is_fraud").count()
    assert dict(copies_df.groupBy("label").sum("copies").collect()) == {
        0: non_fraud_count,
        1: non_fraud_count,
    }
    assert copies_df.count() == labeled_df.count()
    assert spark.read.parquet(f"{tmp_path}/balanced").subtract(labeled_df).isEmpty()
