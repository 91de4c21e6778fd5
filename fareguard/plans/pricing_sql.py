"""DuckDB reference queries for the pricing jobs."""

from fareguard.plans.bookings_sql import BOOKINGS, LISTINGS, REVENUE, join_week_spine
from fareguard.plans.shared_sql import finite, clamp_and_round_price


def demand_at(price: str) -> str:
    return f"""CASE WHEN {price} > 0 AND nominal_price > 0 AND nominal_demand >= 0
               THEN nominal_demand * pow({price} / nominal_price, elasticity) END"""


RECOMMENDED_PRICE = f"""
    CASE WHEN listing_date IS NOT NULL AND demand_supply_ratio >= 0
         THEN {clamp_and_round_price("55 * sqrt(demand_supply_ratio / 30)")} END"""

RECOMMENDED_LISTINGS = (
    f"(SELECT *, {RECOMMENDED_PRICE} AS recommended_price FROM {LISTINGS})"
)

PLANS = f"""(
    SELECT plan_id, nullif(category_grouped, '') AS category_grouped, {finite("score")} AS score,
           coalesce({finite("elasticity")}, -2) AS elasticity, coalesce({finite("nominal_price")}, 55) AS nominal_price
    FROM price_plans)"""

PERIODS = f"""(
    SELECT period_id, plan_id, period_date, {finite("price")} AS price,
           {finite("nominal_demand")} AS nominal_demand, {finite("supply")} AS supply
    FROM plan_periods)"""

SOLVED_PERIODS = f"""(
    SELECT *, {demand_at("10")} AS at_floor, {demand_at("150")} AS at_ceiling, supply + 1e-9 AS cap,
           CASE WHEN score >= 0 AND supply >= 0 THEN at_floor <= cap OR at_ceiling <= cap END AS feasible,
           CASE WHEN feasible AND (at_floor > cap OR at_ceiling > cap)
                THEN nominal_price * pow(cap / nominal_demand, 1 / elasticity) END AS sold_out,
           CASE WHEN NOT feasible THEN if(at_floor < at_ceiling, 10, 150)
                WHEN elasticity > -1 AND nominal_demand > 0 AND score > 0 THEN if(at_ceiling <= cap, 150, sold_out)
                ELSE if(at_floor <= cap, 10, sold_out) END AS unrounded,
           CASE WHEN feasible IS NOT NULL THEN {clamp_and_round_price("unrounded")} END AS best_price
    FROM {PERIODS} JOIN {PLANS} USING (plan_id))"""

REPRICE_HISTORY = f"""
SELECT listing_id, vehicle_id, listing_date, price AS listed_price, recommended_price,
       CASE WHEN recommended_price IS NOT NULL THEN demand_supply_ratio * pow(55 / 150, 2) <= 30 END AS feasible
FROM {RECOMMENDED_LISTINGS}"""

SUPPLY_SENSITIVITY = f"""
SELECT category_grouped, supply, count(*) AS listings, avg(recommended) AS mean_recommended,
       avg((recommended = 10)::INT) AS floor_share, avg((recommended = 150)::INT) AS ceiling_share,
       avg(abs(price - recommended)) AS mean_distance
FROM (SELECT *, {clamp_and_round_price("55 * sqrt(demand_supply_ratio / supply)")} AS recommended
      FROM (SELECT *, unnest([1, 2, 5, 10, 20, 30, 50, 100])::DOUBLE AS supply FROM {LISTINGS}
            WHERE category_grouped IS NOT NULL AND listing_date IS NOT NULL AND demand_supply_ratio >= 0))
GROUP BY ALL"""

WEEKLY_PRICE_GAP = f"""
SELECT category_grouped, week_end, count(listing_id) AS listings, {BOOKINGS}, {REVENUE},
       count(price + recommended_price) AS compared,
       avg(price) FILTER (recommended_price IS NOT NULL) AS mean_listed,
       avg(recommended_price) FILTER (price IS NOT NULL) AS mean_recommended,
       count(*) FILTER (price > recommended_price) AS overpriced
FROM {join_week_spine(RECOMMENDED_LISTINGS, "category_grouped")} GROUP BY ALL"""

BOOKING_RATE_BY_ADOPTION = f"""
SELECT category_grouped, ['below', 'equal', 'above'][2 + sign(price - recommended_price)] AS stance,
       count(*) AS listings, count(*) / sum(count(*)) OVER (PARTITION BY category_grouped) AS share,
       avg(is_booked) AS booking_rate, avg(host_revenue) AS revenue_per_listing
FROM {RECOMMENDED_LISTINGS}
WHERE category_grouped IS NOT NULL AND price IS NOT NULL AND recommended_price IS NOT NULL AND is_booked IN (0, 1)
GROUP BY 1, 2"""

ELASTIC_DEMAND = f"""
SELECT listing_id,
       CASE WHEN price > 0 AND demand_supply_ratio >= 0 THEN demand_supply_ratio * pow(price / 55, -2) END AS demand,
       price * demand AS expected_revenue
FROM {LISTINGS}"""

CATEGORY_ELASTICITY_FIT = f"""
WITH rated AS (
    SELECT category_grouped, price, avg(is_booked) OVER (PARTITION BY category_grouped, price) AS rate
    FROM {LISTINGS} WHERE price > 0 AND is_booked IN (0, 1)),
fits AS (
    SELECT category_grouped, count(DISTINCT price) AS points, count(*) AS listings,
           regr_slope(ln(rate), ln(price / 55)) AS slope, regr_intercept(ln(rate), ln(price / 55)) AS height
    FROM rated WHERE rate > 0 GROUP BY ALL)
SELECT category_grouped, coalesce(points, 0) AS points, coalesce(listings, 0) AS listings,
       CASE WHEN points >= 2 THEN if(abs(slope) <= 1e-9, 0, slope) END AS elasticity,
       CASE WHEN points >= 2 THEN if(abs(height) <= 1e-9, 0, height) END AS intercept
FROM (SELECT DISTINCT category_grouped FROM booking_history WHERE category_grouped <> '')
LEFT JOIN fits USING (category_grouped)"""

REPRICE_WITH_FITTED_ELASTICITY = f"""
SELECT listing_id, elasticity,
       CASE WHEN ratio = 0 THEN 10
            WHEN ratio > 0 AND elasticity > -1 THEN 150
            WHEN ratio > 0 THEN {clamp_and_round_price("55 * pow(ratio / 30, -1 / elasticity)")} END AS recommended_price
FROM (SELECT listing_id, demand_supply_ratio AS ratio,
             if(round(elasticity, 2) < 0, round(elasticity, 2), -2) AS elasticity
      FROM {LISTINGS} LEFT JOIN ({CATEGORY_ELASTICITY_FIT}) USING (category_grouped))"""

EXPECTED_REVENUE = f"""
SELECT plan_id, count(period_id) AS periods, count({demand_at("price")}) AS priced_periods,
       coalesce(sum(price * {demand_at("price")}), 0) AS revenue, 0 - score * revenue / 100 AS objective
FROM {PLANS} LEFT JOIN {PERIODS} USING (plan_id) GROUP BY plan_id, score"""

PRICE_FEASIBILITY = f"""
SELECT period_id, plan_id, {demand_at("price")} AS demand,
       if(abs(supply - demand) <= 1e-9, 0, supply - demand) AS slack,
       price >= 0 AS price_ok, price BETWEEN 10 AND 150 AS in_range, slack >= 0 AS supply_ok,
       coalesce(price_ok AND supply_ok, false) AS feasible
FROM {PERIODS} JOIN {PLANS} USING (plan_id)"""

OPTIMAL_PRICE = f"SELECT period_id, plan_id, best_price, feasible FROM {SOLVED_PERIODS}"

PLAN_REVENUE_UPLIFT = f"""
SELECT plan_id, count(*) AS periods, sum(price * least({demand_at("price")}, supply)) AS proposed_revenue,
       sum(best_price * least({demand_at("best_price")}, supply)) AS best_revenue,
       best_revenue / nullif(proposed_revenue, 0) AS revenue_ratio
FROM {SOLVED_PERIODS} WHERE {demand_at("price")} IS NOT NULL AND score > 0 AND supply >= 0 GROUP BY plan_id"""

SHARED_SUPPLY_PRICE = f"""
WITH RECURSIVE pools AS (
    SELECT category_grouped, period_date, count(*) AS periods, sum(supply) AS pooled_supply,
           list(struct_pack(d := nominal_demand, p := nominal_price, e := elasticity)) AS curves,
           sum({demand_at("150")}) <= sum(supply) + 1e-9 AS feasible
    FROM {PERIODS} JOIN {PLANS} USING (plan_id)
    WHERE category_grouped IS NOT NULL AND period_date IS NOT NULL
      AND nominal_demand >= 0 AND nominal_price > 0 AND supply >= 0 AND elasticity < 0
    GROUP BY ALL),
bisection AS (
    SELECT *, 150::DOUBLE AS price, 70::DOUBLE AS step FROM pools
    UNION ALL
    SELECT * REPLACE (
        if(list_sum(list_transform(curves, lambda c: c.d * pow((price - step) / c.p, c.e))) <= pooled_supply + 1e-9,
           price - step, price) AS price,
        step / 2 AS step)
    FROM bisection WHERE step > 1e-13)
SELECT category_grouped, period_date, periods, pooled_supply, price AS shared_price, feasible
FROM bisection WHERE step <= 1e-13"""
