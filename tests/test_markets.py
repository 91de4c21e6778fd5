from datetime import date, timedelta

import pytest

from fareguard.plans.markets import city_demand_forecast
from fareguard.plans.trial import pricing_effect_on_bookings
from tests.support import add_rows, read_table_rows


def test_forecast_beats_seasonal_naive_baseline_without_lookahead(
    spark, small_dir, tmp_path
):
    forecasts = sorted(
        city_demand_forecast(spark, small_dir, f"{tmp_path}/out").collect()
    )
    errors_df = spark.read.parquet(f"{tmp_path}/out/errors")
    assert (
        0.55
        < errors_df.selectExpr(
            "sum(days * forecast_mae) / sum(days * repeat_mae)"
        ).first()[0]
        < 0.92
    )

    cutoff = date(2026, 6, 1)
    listings = read_table_rows(small_dir, "trial_listings")
    perturbed = [
        (
            row | {"demand_supply_ratio": 99.0}
            if (row["listing_date"] or cutoff) > cutoff
            else row
        )
        for row in listings
    ]
    add_rows(tmp_path, "trial_vehicles", read_table_rows(small_dir, "trial_vehicles"))
    new_forecasts = sorted(
        city_demand_forecast(
            spark, add_rows(tmp_path, "trial_listings", perturbed)
        ).collect()
    )
    changed_dates = [
        old.market_date
        for old, new in zip(forecasts, new_forecasts, strict=True)
        if old[-1] != new[-1]
    ]
    assert min(changed_dates) == cutoff + timedelta(8)


def test_pricing_effect_is_not_confounded_by_seasonality(spark, tmp_path):
    # The new model lifts the booking rate by 0.1 in both months, but is mostly used in July. Host adoption is 50%.
    groups = [(1, 3, 900, 90), (2, 3, 100, 20), (1, 7, 100, 60), (2, 7, 900, 630)]
    listings = [
        (vehicle_id, date(2026, month, 4), 1.0, 50.0, 50.0 + i % 2, int(i < num_booked))
        for vehicle_id, month, num_listings, num_booked in groups
        for i in range(num_listings)
    ]
    add_rows(tmp_path, "trial_listings", [(i, *row) for i, row in enumerate(listings)])
    vehicles = [
        (1, "Bern", "suv", "old", date(2026, 1, 1)),
        (2, "Bern", "suv", "new", date(2026, 1, 1)),
    ]
    overall = min(
        pricing_effect_on_bookings(
            spark, add_rows(tmp_path, "trial_vehicles", vehicles)
        ).collect()
    )
    assert overall[1:] == pytest.approx((2, 1000, 1000, 0.35, 0.45, 0.5, 0.1, 0.2))
