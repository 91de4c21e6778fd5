"""DuckDB SQL reference query used to test the city demand forecast job."""

CITY_DEMAND_FORECAST = """
WITH daily AS (
    SELECT city, listing_date AS market_date, count(*) AS listings,
           median(demand_supply_ratio) FILTER (isfinite(demand_supply_ratio) AND demand_supply_ratio >= 0) AS ratio
    FROM trial_listings JOIN trial_vehicles USING (vehicle_id)
    WHERE city != '' AND listing_date IS NOT NULL GROUP BY ALL),
calendar AS (
    SELECT city, unnest(generate_series(min(market_date), max(market_date) + 7, INTERVAL 1 DAY))::DATE AS market_date
    FROM daily GROUP BY city),
excesses AS (
    SELECT *, ln(1 + ratio) - avg(ln(1 + ratio)) OVER last_week AS excess
    FROM calendar LEFT JOIN daily USING (city, market_date)
    WINDOW last_week AS (PARTITION BY city ORDER BY market_date ROWS 6 PRECEDING)),
effects AS (
    SELECT *, coalesce(sum(excess) OVER so_far, 0) / (count(excess) OVER so_far + 3) AS effect
    FROM excesses WINDOW so_far AS (PARTITION BY city, isodow(market_date) ORDER BY market_date)),
levels AS (
    SELECT *, (SELECT weighted_avg(ln(1 + seen.ratio) - seen.effect, pow(0.5, (now.market_date - seen.market_date) / 4))
               FROM effects seen
               WHERE seen.city = now.city AND now.market_date - seen.market_date BETWEEN 0 AND 27) AS level
    FROM effects now),
expectations AS (
    SELECT *, last_value(level IGNORE NULLS) OVER (PARTITION BY city ORDER BY market_date) + effect AS expected
    FROM levels)
SELECT city, market_date, coalesce(listings, 0) AS listings, ratio, ratio * listings AS sessions,
       lag(if(expected < 0, 0, exp(expected) - 1), 7) OVER (PARTITION BY city ORDER BY market_date) AS forecast_ratio
FROM expectations"""
