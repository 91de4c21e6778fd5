"""Tests for the physical plan properties that determine how jobs scale."""

import re

import pytest

from fareguard.plans import bookings, pricing, requests, scores
from fareguard.sources.feed import decode_feed, readable_transactions
from fareguard.sources.tables import read_table
from tests.support import get_physical_plan


def get_scanned_columns(df):
    return set(
        re.findall(
            r"(\w+)#\d+",
            re.search(r"FileScan parquet \[(.*?)\]", get_physical_plan(df))[1],
        )
    )


def test_unused_columns_are_pruned(spark, tiny_dir):
    assert get_scanned_columns(bookings.demand_curve(spark, tiny_dir)) == {
        "price",
        "is_booked",
    }
    assert get_scanned_columns(scores.threshold_precision(spark, tiny_dir)) == {
        "model_name",
        "prob",
        "test",
    }


def test_vehicle_filter_is_pushed_down(spark, tiny_dir):
    assert "EqualTo(vehicle_id,7)" in get_physical_plan(
        bookings.vehicle_daily_series(spark, tiny_dir, vehicle_id=7)
    )


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (pricing.elastic_demand, 0),
        (pricing.optimal_price, 0),
        (scores.classify_scores, 0),
        (scores.classification_report, 1),
        (bookings.category_means, 1),
        (bookings.approx_weekly_supply, 1),
        (bookings.describe_by_vehicle, 1),
        (pricing.expected_revenue, 1),
        (requests.request_features, 1),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_shuffle_count_is_minimal(spark, tiny_dir, job, shuffles):
    assert (
        len(re.findall(r"\bExchange ", get_physical_plan(job(spark, tiny_dir))))
        == shuffles
    )


def test_filters_do_not_duplicate_json_parsing(spark, tiny_dir):
    transactions_df = readable_transactions(
        decode_feed(read_table(spark, tiny_dir, "card_txn_lines"))
    )
    assert (
        get_physical_plan(transactions_df.filter("is_fraud")).count("from_json(") == 1
    )
    assert (
        get_physical_plan(requests.request_features(spark, tiny_dir)).count(
            "from_json("
        )
        == 1
    )


def test_filters_are_pushed_down_through_lookup_join(spark, tiny_dir, broadcasting):
    plan = get_physical_plan(pricing.plan_revenue_uplift(spark, tiny_dir), "formatted")
    assert (
        re.search(r"PushedFilters: .*IsNotNull\(plan_id\)", plan)
        and "SPARK_PARTITION_ID" not in plan
    )
    assert re.search(
        r"ReadSchema: struct<.*supply:double>\s+(\(\d+\) ColumnarToRow.*\s+.*\s+)?\(\d+\) Filter",
        plan,
    )
