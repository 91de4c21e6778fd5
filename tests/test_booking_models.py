import random
from datetime import date, timedelta

import numpy as np
import pytest

from fareguard.plans.booking_models import (
    booking_probability_model,
    expected_value_prices,
    following_effect_on_bookings,
)
from tests.support import add_rows, pairwise_auc, read_table_rows


def write_synthetic_listings(data_dir, slope):
    """Write synthetic listings with booking odds of ``(price / 40) ** slope``."""
    rng, rows = random.Random(8), []
    for listing_id in range(6000):
        price = rng.uniform(15, 120)
        day = date(2025, 1, 1) + timedelta(rng.randrange(60))
        odds = (price / 40) ** slope
        rows.append(
            (
                listing_id,
                1,
                day,
                20_000.0,
                "suv",
                5.0,
                price,
                int(rng.random() < odds / (1 + odds)),
            )
        )
    return add_rows(data_dir, "booking_history", rows)


def fit_logistic(features, labels):
    weights = np.zeros(features.shape[1])
    for _ in range(20):
        probs = 1 / (1 + np.exp(-features @ weights))
        weights += np.linalg.solve(
            features.T * (probs * (1 - probs)) @ features, features.T @ (labels - probs)
        )
    return weights


def test_booking_probabilities_are_calibrated_and_generalise(
    spark, small_dir, tmp_path
):
    scores = booking_probability_model(spark, small_dir, str(tmp_path)).collect()
    holdout = [(row.prob, row.label) for row in scores if row.split == "holdout"]
    assert len(holdout) / len(scores) == pytest.approx(0.1, abs=0.015)
    assert spark.read.parquet(f"{tmp_path}/roc_auc").first().auc == pytest.approx(
        pairwise_auc(holdout)
    )
    assert pairwise_auc(holdout) >= 0.7
    assert np.mean([row.prob - row.label for row in scores]) == pytest.approx(
        0, abs=0.01
    )


def test_edge_case_listings_are_scored_and_priced(spark, odd_dir):
    listings = read_table_rows(odd_dir, "booking_history")
    scored_df = booking_probability_model(spark, odd_dir).where("prob BETWEEN 0 AND 1")
    assert scored_df.count() == sum(row["is_booked"] in (0, 1) for row in listings)
    priced_df = expected_value_prices(spark, odd_dir).where(
        "recommended_price BETWEEN 10 AND 150 AND booking_prob <= 1"
    )
    assert priced_df.count() == len(listings)


def test_unlabeled_input_yields_no_scores_and_default_probability(spark, tmp_path):
    data_dir = add_rows(tmp_path, "booking_history", [{"listing_id": 1}])
    assert booking_probability_model(spark, data_dir).isEmpty()
    assert expected_value_prices(spark, data_dir).first().booking_prob == 0.5


def test_recommended_price_maximises_revenue_over_integer_prices(spark, tmp_path):
    prices_pdf = (
        expected_value_prices(spark, write_synthetic_listings(tmp_path, slope=-3))
        .orderBy("listing_id")
        .toPandas()
    )

    listings = read_table_rows(tmp_path, "booking_history")
    days = [row["listing_date"] for row in listings]
    date_features = np.array(
        [(day.day, day.isocalendar().week, *np.eye(3)[day.month - 1]) for day in days]
    )
    features = np.column_stack(
        [np.log([row["price"] for row in listings]), date_features]
    )
    slope, *date_weights = fit_logistic(
        features, np.array([row["is_booked"] for row in listings])
    )
    price_grid = np.arange(10, 151)
    revenue = price_grid / (
        1
        + np.exp(
            -np.add.outer(date_features @ date_weights, slope * np.log(price_grid))
        )
    )

    recommended_revenue = revenue[
        prices_pdf.index, prices_pdf.recommended_price.astype(int) - 10
    ]
    assert recommended_revenue == pytest.approx(revenue.max(axis=1), rel=1e-3)
    assert prices_pdf.expected_revenue.to_numpy() == pytest.approx(
        recommended_revenue, rel=0.02
    )
    assert prices_pdf.recommended_price.median() == pytest.approx(
        40 / 2 ** (1 / 3), abs=1
    )
    assert (
        prices_pdf.expected_revenue >= prices_pdf.listed_expected_revenue - 0.01
    ).all()


def test_inelastic_demand_is_priced_at_upper_bound(spark, tmp_path):
    prices_df = (
        expected_value_prices(spark, write_synthetic_listings(tmp_path, slope=-0.5))
        .select("recommended_price")
        .distinct()
    )
    assert [tuple(row) for row in prices_df.collect()] == [(150.0,)]


def test_recommendation_effect_controls_for_seasonality(spark, tmp_path):
    # The recommended price at a demand ratio of 30 is 55. Adopting it adds 0.1 to the booking rate in January and July, but most adoption is in July.
    groups = [
        (1, 55.0, 100, 20),
        (1, 90.0, 900, 90),
        (7, 55.0, 900, 630),
        (7, 90.0, 100, 60),
        (9, 90.0, 500, 100),
    ]
    listings = [
        (month, price, int(i < n_booked))
        for month, price, n_listings, n_booked in groups
        for i in range(n_listings)
    ]
    rows = [
        (n, n, date(2025, month, 1), 1.0, "suv", 30.0, *rest)
        for n, (month, *rest) in enumerate(listings)
    ]
    rows += [
        (-1, 1, None, 1.0, "suv", 30.0, 55.0, 1),
        (-2, 1, date(2025, 1, 1), 1.0, "suv", float("nan"), 55.0, 1),
    ]
    effects_df = following_effect_on_bookings(
        spark, add_rows(tmp_path, "booking_history", rows)
    )
    category, overall = effects_df.orderBy("scope").collect()
    assert category[:2] == ("category", "suv") and overall[:2] == ("overall", None)
    assert category[2:] == pytest.approx(overall[2:])
    assert (overall.listings, overall.compared_followers) == (2500, 1000)
    assert overall.raw_difference > 0.4
    assert (overall.effect_on_followers, overall.effect_overall) == pytest.approx(
        (0.1, 0.04)
    )
    assert overall.adoption_rate == 0.4
    assert 0 < overall.effect_low < 0.1 < overall.effect_high < 0.2


def test_overall_scope_includes_listings_with_missing_category(spark, tmp_path):
    rows = [
        (n, n, date(2025, 1, 1), 1.0, category, 30.0, 55.0, 1)
        for n, category in enumerate(["suv", None, ""])
    ]
    effects = following_effect_on_bookings(
        spark, add_rows(tmp_path, "booking_history", rows)
    ).collect()
    assert {row[:3] for row in effects} == {
        ("category", "suv", 1),
        ("category", None, 2),
        ("overall", None, 3),
    }
