import itertools
import json
from datetime import datetime

import numpy as np

from fareguard.functions.demand import DemandModel
from fareguard.operators.pricing import (
    solve_clearing_prices,
    fit_elasticity,
    quote_requests,
)
from fareguard.plans.pricing import reprice_history
from fareguard.plans.requests import history_to_requests, price_request_batch
from tests.support import add_rows, assert_same_rows

# Each case is (demand, supply, elasticity, expected price, expected feasibility).
KNOWN_PRICES = [
    (4.70207, 30.0, -2.0, 22.0, True),
    (4.70207, 10.0, -2.0, 38.0, True),
    (4.70207, 1.0, -2.0, 119.0, True),
    (4.70207, 200.0, -2.0, 10.0, True),
    (0.0, 30.0, -2.0, 10.0, True),
    (0.0, 0.0, -0.5, 10.0, True),
    (4.70207, 30.0, -0.5, 150.0, True),
    (15.0, 30.0, -1.0, 28.0, True),
    (9.0, 100.0, -2.0, 16.0, True),
    (1.0, 4.0, -2.0, 28.0, True),
    (4.70207, 0.5, -2.0, 150.0, False),
    (4.70207, 0.0, -2.0, 150.0, False),
    (40.0, 30.0, 0.0, 150.0, False),
    (400.0, 30.0, 1.0, 10.0, False),
    (-1.0, 30.0, -2.0, None, None),
    (None, 30.0, -2.0, None, None),
    (1.0, None, -2.0, None, None),
]


def test_known_prices(spark):
    inputs = [case[:3] for case in KNOWN_PRICES]
    cases_df = spark.createDataFrame(
        inputs, "demand double, supply double, elasticity double"
    )
    model = DemandModel("demand", "elasticity")
    assert_same_rows(
        cases_df.select(
            "*", model.best_price("supply"), model.feasible("supply")
        ).collect(),
        KNOWN_PRICES,
    )


def test_closed_form_price_matches_grid_search(spark):
    cases = list(
        itertools.product(
            [0.3, 7.0, 90.0],
            [2.0, 40.0],
            [-3.6, -1.2, -0.4, 0.0, 0.8],
            [20.0, 55.0, 140.0],
        )
    )
    cases_df = spark.createDataFrame(
        cases, "demand double, supply double, elasticity double, nominal double"
    )
    prices = np.linspace(10, 150, 140_001)
    model = DemandModel("demand", "elasticity", "nominal")
    for row in cases_df.withColumns(
        {"best": model.best_price("supply"), "ok": model.feasible("supply")}
    ).collect():
        demand = row.demand * (prices / row.nominal) ** row.elasticity
        feasible_mask = demand <= row.supply
        assert row.ok == feasible_mask.any()
        if row.ok:
            assert (
                abs(row.best - prices[np.argmax(prices * demand * feasible_mask)])
                <= 0.501
            )


def test_deduplicates_requests_and_quarantines_invalid_ones(spark, tmp_path):
    body = dict(
        date="2018-11-14",
        tmv=19525,
        category_grouped="compact",
        demand_supply_ratio=4.70207,
        supply=30,
    )
    valid = (1, datetime(2025, 1, 1), json.dumps(body))
    invalid = (2, datetime(2025, 1, 1), "supply=30")
    input_dir = add_rows(tmp_path / "in", "price_requests", [valid, valid, invalid])
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        responses = price_request_batch(spark, input_dir, output_dir).collect()
    assert_same_rows(
        responses,
        [(1, True, 22.0, True, '{"price":22.0}'), (2, False, None, None, None)],
    )
    assert_same_rows(
        spark.read.text(f"{output_dir}/responses").collect(),
        [('{"request_id":1,"price":22.0}',)],
    )
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/quarantine").collect(),
        [(2, "not_object", "supply=30")],
    )


def test_history_replayed_as_requests_matches_repriced_history(spark, tiny_dir):
    quotes_df = quote_requests(history_to_requests(spark, tiny_dir, supply=7)).filter(
        "valid"
    )
    repriced_df = reprice_history(spark, tiny_dir, supply=7).filter(
        "recommended_price IS NOT NULL"
    )
    assert_same_rows(
        quotes_df.select("request_id", "price", "feasible").collect(),
        repriced_df.select("listing_id", "recommended_price", "feasible").collect(),
    )


def test_reprice_history_filters_by_vehicle(spark, tiny_dir):
    all_rows = (
        reprice_history(spark, tiny_dir).filter("vehicle_id IS NOT NULL").collect()
    )
    vehicle_id = all_rows[0].vehicle_id
    vehicle_rows = reprice_history(spark, tiny_dir, vehicle_id=vehicle_id).collect()
    assert_same_rows(
        vehicle_rows, [row for row in all_rows if row.vehicle_id == vehicle_id]
    )


def test_clearing_prices_are_accurate_for_extreme_elasticities(spark, broadcasting):
    pools = {
        "single": [(9.0, 100.0, -2.0, 55.0)],
        "overflowing": [(5.0, 3.0, -900.0, 120.0), (1.0, 0.0, -0.5, 55.0)],
        "flat and steep": [(10.0, 10.0, -0.001, 55.0), (1.0, 0.001, -40.0, 60.0)],
        "vanishing": [(1.0, 0.0, -3000.0, 11.0)],
    }
    offers_df = spark.createDataFrame(
        [(name, *offer) for name, pool in pools.items() for offer in pool],
        "pool string, nominal_demand double, supply double, elasticity double, nominal_price double",
    )
    clearing_prices = solve_clearing_prices(offers_df, ["pool"]).collect()
    assert len(clearing_prices) == len(pools)
    for row in clearing_prices:
        demand_at_lower_price, demand_at_higher_price = (
            sum(
                demand * (row.price * factor / nominal) ** elasticity
                for demand, _, elasticity, nominal in pools[row.pool]
            )
            for factor in (1 - 1e-7, 1 + 1e-7)
        )
        assert (
            row.feasible
            and demand_at_higher_price
            <= row.pooled_supply + 1e-9
            < demand_at_lower_price
        )


def test_fit_recovers_known_elasticity(spark):
    bookings = {27.5: 16, 55.0: 4, 110.0: 1, 500.0: 0}
    listings = [
        ("suv", price, int(i < num_booked))
        for price, num_booked in bookings.items()
        for i in range(32)
    ]
    fit_df = fit_elasticity(
        spark.createDataFrame(listings, "category string, price double, is_booked int"),
        "category",
    )
    assert_same_rows(fit_df.collect(), [("suv", 3, 96, -2.0, float(np.log(4 / 32)))])
