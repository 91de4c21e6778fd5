from collections import Counter

import numpy as np
import pandas as pd
import pytest

from fareguard.operators import statistics
from fareguard.operators.statistics import STATISTICS, describe_columns, describe_groups
from fareguard.plans import bookings, transactions, transactions_sql
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    read_table_rows,
)


@pytest.fixture(autouse=True)
def small_task_groups(monkeypatch):
    """Force small inputs through the two-stage sketch merge used for large inputs."""
    monkeypatch.setattr("fareguard.functions.values.TASKS_PER_GROUP", 2)


def summary(values):
    values = values[np.isfinite(values)]
    return (
        len(values),
        values.mean(),
        values.std(ddof=1),
        *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
    )


@pytest.fixture(params=[0, 2, 100], ids=["all sliced", "some sliced", "none sliced"])
def slicing(request, monkeypatch):
    monkeypatch.setattr(statistics, "MAX_ROWS_IN_ONE_TASK", request.param)


def test_account_fraud_summary_handles_key_skew(spark, odd_dir, slicing):
    accounts_df = transactions.account_fraud_summary(spark, odd_dir)
    assert_matches_sql(accounts_df, odd_dir, transactions_sql.ACCOUNT_FRAUD_SUMMARY)


def test_quartiles_are_interpolated(spark, slicing):
    rows = (
        [("four", v) for v in (1.0, 2.0, 3.0, 4.0)]
        + [("one", 7.0), ("none", None)]
        + [("equal", 0.1)] * 3
    )
    stats_df = describe_groups(
        spark.createDataFrame(rows, "group string, value double"), ["group"]
    )
    assert_same_rows(
        stats_df.collect(),
        [
            ("four", 4, 2.5, (5 / 3) ** 0.5, 1.0, 1.75, 2.5, 3.25, 4.0),
            ("one", 1, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0),
            ("none", 0, *[None] * 7),
            ("equal", 3, 0.1, 0.0, 0.1, 0.1, 0.1, 0.1, 0.1),
        ],
    )
    assert stats_df.where("group = 'equal'").first().std == 0.0


def test_stddev_is_numerically_stable_with_large_offset(spark, slicing):
    df = spark.createDataFrame(
        [(1, 1e9 + step) for step in (0.0, 1.0, 2.0)], "group int, value double"
    )
    assert describe_groups(df, ["group"]).first().std == pytest.approx(1.0, rel=1e-9)


@pytest.mark.parametrize(
    "sketch_size", [statistics.SKETCH_SIZE, 8], ids=["good sketch", "misleading sketch"]
)
def test_quartiles_are_exact_for_large_inputs(spark, monkeypatch, sketch_size):
    monkeypatch.setattr(statistics, "SKETCH_SIZE", sketch_size)
    rng, size = np.random.default_rng(0), 60_002
    columns = {
        "long_tail": rng.lognormal(3, 2, size),
        "ascending": np.arange(size, dtype=float),
        "mostly_zero": rng.normal(size=size) * (rng.random(size) < 0.6),
        "two_clusters": rng.normal(size=size) + 1e6 * (np.arange(size) % 2),
        "gaps": np.where(rng.random(size) < 0.5, np.inf, rng.normal(size=size)),
    }
    df = spark.createDataFrame(pd.DataFrame(columns)).repartition(11)
    stats_df = describe_columns(df, list(columns)).select("column_name", *STATISTICS)
    assert_same_rows(
        stats_df.collect(),
        [(name, *summary(values)) for name, values in columns.items()],
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (transactions.explore_pca_txns, 31),
        (transactions.approx_column_quartiles, 30),
        (bookings.describe_bookings, 4),
        (bookings.demand_curve_stats, 2),
    ],
)
def test_empty_table_returns_stats_for_every_column(spark, tmp_path, job, columns):
    add_rows(tmp_path, "pca_txns", [])
    stats_df = job(spark, add_rows(tmp_path, "booking_history", []))
    assert_same_rows(stats_df.select("n", "q50").collect(), [(0, None)] * columns)


def test_approx_quartiles_are_within_rank_tolerance(spark, data_root):
    input_dir = data_root / "sf0.1"
    pdf = pd.read_parquet(input_dir / "pca_txns.parquet")
    estimates = transactions.approx_column_quartiles(spark, str(input_dir)).collect()
    assert len(estimates) == 30
    for name, count, *quartiles in estimates:
        values = pdf[name][np.isfinite(pdf[name])]
        assert count == len(values)
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (values < estimate).mean() <= quantile + 0.001 and (
                values <= estimate
            ).mean() >= quantile - 0.001


def test_approx_top_accounts_and_merchants_match_exact_counts(spark, small_dir):
    rows = read_table_rows(small_dir, "card_txns")
    estimates = transactions.approx_most_common(spark, small_dir).collect()
    for dimension, column in (
        ("account", "account_number"),
        ("merchant", "merchant_name"),
    ):
        counts = Counter(str(row[column]) for row in rows if row[column])
        top_rows = sorted(row for row in estimates if row.dimension == dimension)
        assert [row.estimated_txns for row in top_rows] == [
            count for _, count in counts.most_common(10)
        ]
        assert all(counts[row.item] == row.estimated_txns for row in top_rows)


def test_approx_weekly_supply_is_within_tolerance_and_ignores_duplicates_and_order(
    spark, tmp_path
):
    listings_df = spark.range(60_000, numPartitions=1).selectExpr(
        "id AS listing_id",
        "nullif(id % 25013, 5) AS vehicle_id",
        "date_add(DATE'2025-01-06', CAST(pow(id % 97, 3) / 30000 AS INT)) AS listing_date",
        "0D AS tmv",
        "CASE id % 50 WHEN 0 THEN 'van' WHEN 1 THEN '' ELSE 'suv' END AS category_grouped",
        "0D AS demand_supply_ratio",
        "0D AS price",
        "0 AS is_booked",
    )
    listings_df.write.parquet(f"{tmp_path}/once/booking_history.parquet")
    listings_df.union(listings_df).repartition(5).write.parquet(
        f"{tmp_path}/twice/booking_history.parquet"
    )
    baseline = sorted(
        bookings.approx_weekly_supply(spark, f"{tmp_path}/once").collect()
    )
    with_duplicates = sorted(
        bookings.approx_weekly_supply(spark, f"{tmp_path}/twice").collect()
    )
    _, exact = run_sql(
        tmp_path / "once",
        """SELECT category_grouped, listing_date + (7 - isodow(listing_date))::INT, count(*), count(DISTINCT vehicle_id)
           FROM booking_history WHERE category_grouped <> '' AND vehicle_id IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    assert [tuple(row[:3]) for row in baseline] == [row[:3] for row in exact]
    assert [row.vehicles for row in baseline] == pytest.approx(
        [row[3] for row in exact], rel=0.03, abs=1
    )
    assert [row.vehicles for row in with_duplicates] == [
        row.vehicles for row in baseline
    ]
