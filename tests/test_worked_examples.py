"""Test reports against hand-calculated results on small inputs. All records and malformed lines are synthetic."""

import json
import math
from datetime import date, timedelta

import pytest

from fareguard.plans import bookings, feed, pricing, scores
from fareguard.plans.trial import trial_effects
from fareguard.sources.schemas import TRANSACTION_FIELDS
from fareguard.streaming.fraud import stream_clean_feed
from tests.support import add_rows, assert_same_rows

MONDAY = date(2025, 1, 6)


@pytest.fixture(scope="module")
def score_dir(tmp_path_factory):
    """Write holdout scores: four cases for model a; three for model b (case 1 twice) plus one invalid score."""
    rows = [
        ("a", 1, 0.9, 1, 100.0),
        ("a", 2, 0.6, 0, 400.0),
        ("a", 3, 0.6, 1, 8.0),
        ("a", 4, 0.2, 1, -5.0),
        ("b", 1, 0.8, 1, 100.0),
        ("b", 1, 0.5, 1, 100.0),
        ("b", 2, 0.7, 0, 400.0),
        ("b", 4, 0.1, 1, None),
        ("b", 3, -1.0, 1, 8.0),
    ]
    rows_with_ids = [(row_id, *row, None) for row_id, row in enumerate(rows)]
    return add_rows(tmp_path_factory.mktemp("scores"), "holdout_scores", rows_with_ids)


def listings(input_dir, rows):
    """Write booking_history from (vehicle_id, day offset, price, is_booked) tuples."""
    records = [
        (i, vehicle, MONDAY + timedelta(day), 1.0, "suv", 30.0, *rest)
        for i, (vehicle, day, *rest) in enumerate(rows)
    ]
    return add_rows(input_dir, "booking_history", records)


def collect_model_a_rows(report_df):
    return report_df.filter("model_name = 'a'").drop("model_name").collect()


def test_threshold_curve(spark, score_dir):
    expected = [
        (0.9, 1, 0, 1 / 3, 0.0, 1.0),
        (0.6, 2, 1, 2 / 3, 1.0, 2 / 3),
        (0.2, 3, 1, 1.0, 1.0, 0.75),
    ]
    assert_same_rows(
        collect_model_a_rows(scores.threshold_curve(spark, score_dir)), expected
    )


def test_average_precision_and_log_loss(spark, score_dir):
    expected = [(4, (1 + 2 / 3 + 3 / 4) / 3, -math.log(0.9 * 0.4 * 0.6 * 0.2) / 4)]
    assert_same_rows(
        collect_model_a_rows(scores.pr_auc_and_log_loss(spark, score_dir)), expected
    )


def test_cost_capture_flags_scores_strictly_above_threshold(spark, score_dir):
    capture_df = scores.fraud_cost_capture(spark, score_dir).filter(
        "threshold IN (0.5, 0.6)"
    )
    expected = [
        (0.5, 108.0, 0.0, 400.0, 2 / 3, 1.0),
        (0.6, 100.0, 8.0, 0.0, 1 / 3, 100 / 108),
    ]
    assert_same_rows(collect_model_a_rows(capture_df), expected)


@pytest.mark.parametrize(
    ("review_cost", "expected"),
    [
        (4, (0.9, 1, 1, 100.0, 96.0)),
        (1, (0.6, 3, 2, 108.0, 105.0)),
        (100, (None, 0, 0, 0, 0)),
    ],
)
def test_cheapest_threshold(spark, score_dir, review_cost, expected):
    assert collect_model_a_rows(
        scores.cheapest_threshold(spark, score_dir, review_cost)
    ) == [expected]


def test_calibration_bins_include_upper_bound(spark, score_dir):
    expected = [(0.1, 1, 0.2, 1.0), (0.5, 2, 0.6, 0.5), (0.8, 1, 0.9, 1.0)]
    assert_same_rows(
        collect_model_a_rows(scores.score_calibration(spark, score_dir)), expected
    )


def test_alerts_are_ranked_by_expected_loss_of_latest_score(spark, score_dir):
    alerts_df = scores.costliest_alerts(spark, score_dir, 2).select(
        "model_name", "place", "case_id", "expected_loss"
    )
    assert_same_rows(
        alerts_df.collect(), [("a", 1, 2, 240.0), ("a", 2, 1, 90.0), ("b", 1, 2, 280.0)]
    )


def test_models_are_compared_on_shared_cases(spark, score_dir):
    expected = [("a", "b", 0, 1, 1, 0, 0, 0), ("a", "b", 1, 2, 0, 1, 0, 1)]
    assert_same_rows(scores.compare_models(spark, score_dir).collect(), expected)


def test_feed_validation_reports_invalid_lines(spark, tmp_path):
    record = dict.fromkeys(TRANSACTION_FIELDS)
    renamed = {"isFraud" if name == "is_fraud" else name: "" for name in record}
    lines = [
        json.dumps(record),
        " \t",
        "{} {}",
        json.dumps(renamed),
        json.dumps({**record, "b": 1, "B": {"c": 1}}),
    ]
    invalid_df = feed.validate_feed_lines(
        spark, add_rows(tmp_path, "card_txn_lines", enumerate(lines))
    )
    parse_errors = [(1, "blank", None, None), (2, "not_object", None, None)]
    schema_errors = [
        (3, "missing_keys", "is_fraud", "isFraud"),
        (4, "extra_keys", "", "B,b"),
    ]
    assert_same_rows(invalid_df.collect(), parse_errors + schema_errors)


def test_feed_keys_are_counted_once_per_object(spark, tmp_path):
    lines = [
        '{"a": 1, "\\u0061": 2, "Z": {"inner": 1}}',
        '{"a": null}',
        "{}",
        "{}",
        '[{"b": 1}]',
    ]
    keys_df = feed.feed_keys(
        spark, add_rows(tmp_path, "card_txn_lines", enumerate(lines))
    )
    assert_same_rows(keys_df.collect(), [("Z", 1, 1, 0.25), ("a", 2, 2, 0.5)])


def test_categories_absent_from_labeled_transactions_are_unseen(spark, tmp_path):
    labeled_txn = {
        "txn_id": 1,
        "is_fraud": False,
        "acq_country": "US",
        "pos_entry_mode": 5.0,
    }
    add_rows(tmp_path, "card_txns", [labeled_txn, {"txn_id": 2, "acq_country": "us"}])
    lines = [
        '{"acq_country": "US", "pos_entry_mode": "05"}',
        '{"acq_country": "us", "pos_entry_mode": 9}',
    ] * 2 + ["?"]
    unseen_df = feed.unseen_feed_categories(
        spark, add_rows(tmp_path, "card_txn_lines", enumerate(lines))
    )
    assert_same_rows(
        unseen_df.collect(),
        [("acq_country", "us", 2, 0.5, 1), ("pos_entry_mode", "9.0", 2, 0.5, 1)],
    )


def test_streaming_cvv_match_ignores_numeric_format(spark, tmp_path):
    cvv_pairs = [
        ("123.0", "123.0"),
        ('"123.0"', '"123"'),
        ("1e2", "100"),
        ("123", "124"),
        ('"***"', '"***"'),
    ]
    lines = [
        f'{{"card_cvv": {card_cvv}, "entered_cvv": {entered_cvv}}}'
        for card_cvv, entered_cvv in cvv_pairs
    ]
    cleaned_df = stream_clean_feed(
        spark, add_rows(tmp_path, "card_txn_lines", enumerate(lines))
    )
    assert [row.cvv_match for row in cleaned_df.orderBy("line_id").collect()] == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_listing_gaps_and_category_utilization(spark, tmp_path):
    rows = [
        (1, 0, 9.0, 1),
        *[(1, day, 9.0, 0) for day in (0, 1, 5, 7)],
        (2, 3, 9.0, 0),
        (3, 3, 9.0, 1),
    ]
    input_dir = listings(tmp_path, rows)
    day = [MONDAY + timedelta(offset) for offset in range(7)]
    assert_same_rows(
        bookings.listing_gaps(spark, input_dir).collect(),
        [(1, day[2], day[4], 3), (1, day[6], day[6], 1)],
    )
    assert_same_rows(
        bookings.category_utilization(spark, input_dir).collect(),
        [("suv", 3, 1, 1.25 / 3, 0.25)],
    )


def test_price_booking_correlation_detects_one_week_lag(spark, tmp_path):
    weekly_listings = zip([70.0, 60.0, 50.0, 50.0, 60.0], [1, 0, 0, 1, 0])
    input_dir = listings(
        tmp_path,
        [(1, 7 * week, *listing) for week, listing in enumerate(weekly_listings)],
    )
    lags_df = (
        bookings.price_booking_lag(spark, input_dir)
        .filter("lag_weeks IN (1, 2, 3, 8)")
        .drop("category_grouped")
    )
    assert_same_rows(
        lags_df.collect(), [(1, 4, 1.0), (2, 3, -0.5), (3, 2, None), (8, 0, None)]
    )


def test_recommended_prices_decrease_with_square_root_of_supply(spark, tmp_path):
    input_dir = listings(tmp_path, [(1, 0, 50.0, 1), (1, 1, 70.0, 0)])
    report_df = pricing.supply_sensitivity(spark, input_dir, [1, 7.5, 3000]).drop(
        "category_grouped"
    )
    expected = [
        (1.0, 2, 150.0, 0.0, 1.0, 90.0),
        (7.5, 2, 110.0, 0.0, 0.0, 50.0),
        (3000.0, 2, 10.0, 1.0, 0.0, 50.0),
    ]
    assert_same_rows(report_df.collect(), expected)


def test_revenue_uplift_caps_sales_at_supply(spark, tmp_path, broadcasting):
    # Demand is 16 at a price of 50, so 64 at 25 and 4 at 100. With a supply of 4, the optimal price is 100.
    add_rows(tmp_path, "price_plans", [(1, "suv", 1.0, None, 50.0)])
    periods = [
        (1, 1, MONDAY, 25.0, 16.0, 4.0),
        (2, 1, MONDAY, 200.0, 16.0, 4.0),
        (3, 1, MONDAY, 0.0, 16.0, 4.0),
    ]
    uplift_df = pricing.plan_revenue_uplift(
        spark, add_rows(tmp_path, "plan_periods", periods)
    )
    assert_same_rows(
        uplift_df.collect(), [(1, 2, 25.0 * 4 + 200 * 1, 2 * 100.0 * 4, 8 / 3)]
    )


def test_trial_effects_are_not_biased_by_cohort_imbalance_or_listing_skew(
    spark, tmp_path
):
    # The treatment effect is 0.1 in both cohorts. The later cohort has a much higher booking rate and is assigned
    # the new model three times as often.
    groups = [
        (0, "old", [1, 3] * 3),
        (0, "new", [2, 4]),
        (50, "old", [5, 7]),
        (50, "new", [6, 8] * 3),
        (0, "New", [9]),
    ]
    vehicles = list(
        enumerate(
            (start, arm, booked_days)
            for start, arm, counts in groups
            for booked_days in counts
        )
    )
    enrollments = [
        (vehicle_id, "Rome", "suv", arm, MONDAY + timedelta(start))
        for vehicle_id, (start, arm, _) in vehicles
    ]
    add_rows(tmp_path, "trial_vehicles", enrollments)
    listing_rows = [
        (
            vehicle_id,
            MONDAY + timedelta(start + day),
            1.0,
            50.0,
            50.5 if arm == "new" else 60.0,
            int(0 <= day < booked_days),
        )
        for vehicle_id, (start, arm, booked_days) in vehicles + vehicles[:1] * 30
        for day in range(-1, 10)
    ]
    input_dir = add_rows(
        tmp_path,
        "trial_listings",
        [(row_id, *row) for row_id, row in enumerate(listing_rows)],
    )
    report = {
        (row.period, row.measure): row
        for row in trial_effects(spark, input_dir).collect()
    }
    standard_error = math.sqrt((0.012 / 6 + 0.02 / 2) / 2)
    assert report["after", "booking_rate"][2:9] == pytest.approx(
        (16, 16, 0.3, 0.4, 0.5, 0.1, standard_error)
    )
    assert (
        report["before", "booking_rate"].effect,
        report["after", "adoption_rate"].effect,
    ) == (0, 1)
