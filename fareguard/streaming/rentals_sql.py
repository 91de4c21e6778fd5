"""DuckDB reference queries for the output of the pricing and booking streams after all input has been processed."""

from fareguard.plans.booking_loads_sql import LATEST_UPDATES
from fareguard.plans.bookings_sql import BOOKINGS, REVENUE
from fareguard.plans.requests_sql import PRICE_REQUEST_BATCH

PRICED_DELIVERIES = f"""
SELECT request_id, received_at, price, response
FROM price_requests JOIN ({PRICE_REQUEST_BATCH}) USING (request_id) WHERE valid"""

HOURLY_QUOTES = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS requests, count(*) FILTER (NOT valid) AS rejected,
       count(*) FILTER (price = 150) AS at_ceiling, avg(price) AS mean_price
FROM (SELECT DISTINCT request_id, received_at FROM price_requests) JOIN ({PRICE_REQUEST_BATCH}) USING (request_id)
GROUP BY 1"""

CURRENT_WEEKLY_BOOKINGS = f"""
SELECT category_grouped, week_end, count(*) AS listings, {BOOKINGS}, {REVENUE}
FROM {LATEST_UPDATES} WHERE category_grouped IS NOT NULL GROUP BY ALL"""
