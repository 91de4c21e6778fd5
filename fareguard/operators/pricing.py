"""Batch pricing of requests, listings and vehicle pools, and price elasticity estimation."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from fareguard.functions.demand import (
    DEFAULT_ELASTICITY,
    DEFAULT_NOMINAL_PRICE,
    DEFAULT_SUPPLY,
    MAX_PRICE,
    MIN_PRICE,
    DemandModel,
    Operand,
)
from fareguard.functions.values import snap_to_zero
from fareguard.operators.columns import (
    filter_not_null,
    normalize_missing_values,
    union_all,
)
from fareguard.operators.lookup import lookup_join
from fareguard.sources.requests import decode_requests, build_price_response
from fareguard.workspace import cached, materialize

# Planned demand may exceed supply by this much, so that floating-point error never makes a price infeasible.
SUPPLY_TOLERANCE = 1e-9

PRICE_PRECISION = 1e-8
MAX_NEWTON_STEPS = 20


def quote_requests(requests_df: DataFrame) -> DataFrame:
    """Price raw requests, adding ``status``, ``valid`` and, if valid, ``price``, ``feasible`` and ``response``.

    The price depends only on demand and supply. A listed price in the request body is replaced by the recommended one.
    """
    is_valid = col("status") == "ok"
    model = DemandModel("demand_supply_ratio")
    quotes_df = decode_requests(requests_df).select(
        *requests_df.columns,
        "status",
        is_valid.alias("valid"),
        when(is_valid, model.best_price("supply")).alias("price"),
        when(is_valid, model.feasible("supply")).alias("feasible"),
    )
    return quotes_df.withColumn("response", build_price_response(col("price")))


def recommend_prices(
    listings_df: DataFrame, supply: Operand = DEFAULT_SUPPLY
) -> DataFrame:
    """Price each cleaned listing as a request at the given supply, adding ``recommended_price`` and ``feasible``.

    Like a request, a listing needs a date and a non-negative demand ratio; otherwise both columns are null.
    """
    has_date = col("listing_date").isNotNull()
    model = DemandModel("demand_supply_ratio")
    return listings_df.withColumns(
        {
            "recommended_price": when(has_date, model.best_price(supply)),
            "feasible": when(has_date, model.feasible(supply)),
        }
    )


def filter_priceable_listings(listings_df: DataFrame) -> DataFrame:
    """Return the cleaned listings that can be priced. Filtering on the recommendation would compute it twice."""
    return listings_df.filter("listing_date IS NOT NULL AND demand_supply_ratio >= 0")


def clean_plans(plans_df: DataFrame) -> DataFrame:
    """Replace invalid values in price plans with null, then fill in the default elasticity and nominal price."""
    return normalize_missing_values(plans_df).fillna(
        {"elasticity": DEFAULT_ELASTICITY, "nominal_price": DEFAULT_NOMINAL_PRICE}
    )


def fit_elasticity(listings_df: DataFrame, group_col: str) -> DataFrame:
    """Fit ``ln(booking rate) = intercept + elasticity * ln(price / 55)`` for each group of cleaned listings.

    Uses weighted least squares: each distinct positive price with a booking is a data point, weighted by its listing
    count. ``points`` and ``listings`` count the data used in the fit, which requires at least two points.
    """
    is_valid = (col("price") > 0) & col("is_booked").isin(0, 1)
    weight = col("weight")
    x = col("x")
    y = col("y")
    points_df = materialize(
        filter_not_null(listings_df, group_col)
        .groupBy(group_col, when(is_valid, col("price")).alias("price"))
        .agg(count("*").alias("listings"), avg("is_booked").alias("rate"))
        .select(
            group_col,
            when(col("price").isNotNull() & (col("rate") > 0), col("listings")).alias(
                "weight"
            ),
            log(col("price") / DEFAULT_NOMINAL_PRICE).alias("x"),
            log("rate").alias("y"),
        )
    )
    # Mean-centre first to keep the slope numerically stable when a group's prices are close together.
    means_df = points_df.groupBy(group_col).agg(
        (F.sum(weight * x) / F.sum(weight)).alias("mean_x"),
        (F.sum(weight * y) / F.sum(weight)).alias("mean_y"),
    )
    dx, dy = x - col("mean_x"), y - col("mean_y")
    slope = when(
        count(weight) >= 2, try_divide(F.sum(weight * dx * dy), F.sum(weight * dx * dx))
    )
    return (
        lookup_join(points_df, means_df, [group_col])
        .groupBy(group_col)
        .agg(
            count(weight).alias("points"),
            zeroifnull(F.sum(weight)).alias("listings"),
            snap_to_zero(slope).alias("elasticity"),
            snap_to_zero(F.max("mean_y") - slope * F.max("mean_x")).alias("intercept"),
        )
    )


def solve_clearing_prices(offers_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Find the lowest in-range price at which each pool's total demand does not exceed its total supply.

    Each offer has a ``supply`` and a demand curve with negative ``elasticity``; ``group_cols`` must be non-null. Mixed
    elasticities have no closed-form solution, so all pools are solved together with Newton's method. Each iteration
    is one join and one aggregation over the distinct curves, and no task holds a whole pool. Convergence typically
    takes about five iterations.
    """
    curves_df = offers_df.groupBy(*group_cols, "elasticity", "nominal_price").agg(
        count("*").alias("offers"),
        F.sum("supply").alias("supply"),
        F.sum("nominal_demand").alias("nominal_demand"),
    )
    model = DemandModel("nominal_demand", "elasticity", "nominal_price")
    demand = model.demand_at("price")
    demand_aggs = [
        F.sum(demand).alias("demand"),
        F.sum(demand * col("elasticity")).alias("demand_slope"),
    ]
    supply_limit = F.sum("supply") + SUPPLY_TOLERANCE
    feasible_at_min_price, feasible = (
        F.sum(model.demand_at(bound)) <= supply_limit
        for bound in (MIN_PRICE, MAX_PRICE)
    )
    state_cols = [
        *group_cols,
        "offers",
        "pooled_supply",
        "price",
        "feasible",
        "lower",
        "upper",
    ]

    with cached(curves_df):
        evaluated_df = (
            curves_df.withColumn("price", lit(math.sqrt(MIN_PRICE * MAX_PRICE)))
            .groupBy(*group_cols, "price")
            .agg(
                F.sum("offers").alias("offers"),
                F.sum("supply").alias("pooled_supply"),
                feasible.alias("feasible"),
                when(feasible, MIN_PRICE).otherwise(MAX_PRICE).alias("lower"),
                when(feasible_at_min_price, MIN_PRICE)
                .otherwise(MAX_PRICE)
                .alias("upper"),
                *demand_aggs,
            )
        )
        converged_dfs: list[DataFrame] = []
        while True:
            updated_df = materialize(
                evaluated_df.withColumns(
                    _next_price_estimate(len(converged_dfs) < MAX_NEWTON_STEPS)
                )
            )
            converged_dfs.append(updated_df.filter("settled"))
            unconverged_df = updated_df.filter("NOT settled").select(state_cols)
            if unconverged_df.isEmpty():
                return (
                    union_all(converged_dfs).select(state_cols).drop("lower", "upper")
                )
            evaluated_df = (
                lookup_join(curves_df.drop("offers"), unconverged_df, group_cols)
                .groupBy(state_cols)
                .agg(*demand_aggs)
            )


def _next_price_estimate(try_newton: bool) -> dict[str, Column]:
    """Return the column updates for one Newton step in log-log space, which is exact for a single elasticity.

    ``lower`` and ``upper`` bracket the solution. A step outside the bracket falls back to bisection, which
    guarantees termination.
    """
    price, demand = col("price"), col("demand")
    demand_ratio = demand / (col("pooled_supply") + SUPPLY_TOLERANCE)
    lower = greatest("lower", when(demand_ratio > 1, price))
    upper = least("upper", when(demand_ratio <= 1, price))
    newton_price = price * F.pow(demand_ratio, -try_divide(demand, "demand_slope"))
    next_price = when(
        lit(try_newton) & newton_price.between(lower, upper), newton_price
    ).otherwise(sqrt(lower * upper))
    converged = (lower == upper) | (F.abs(next_price / price - 1) <= PRICE_PRECISION)
    return {"price": next_price, "lower": lower, "upper": upper, "settled": converged}
