"""DuckDB SQL equivalents of the booking reports."""

from fareguard.plans.shared_sql import (
    VALUE_SUMMARY_STATS,
    finite,
    week_end,
    weeks_between,
)


def cleaned_listings(table: str) -> str:
    return f"""(
        SELECT *, price * is_booked AS host_revenue, {week_end("listing_date")} AS week_end
        FROM (SELECT * REPLACE ({finite("tmv")} AS tmv, nullif(category_grouped, '') AS category_grouped,
                                {finite("demand_supply_ratio")} AS demand_supply_ratio, {finite("price")} AS price)
              FROM {table}))"""


def join_week_spine(listings: str, key: str) -> str:
    """Return SQL that left-joins listings onto a date spine covering each key's first through last week."""
    return f"""
        (SELECT {key}, {weeks_between("min(week_end)", "max(week_end)")} AS week_end
         FROM {listings} WHERE {key} IS NOT NULL GROUP BY {key})
        LEFT JOIN {listings} USING ({key}, week_end)"""


LISTINGS = cleaned_listings("booking_history")
BOOKINGS = "coalesce(sum(is_booked), 0)::BIGINT AS bookings"
REVENUE = "coalesce(sum(host_revenue), 0) AS revenue"

CLEAN_BOOKINGS = f"SELECT * EXCLUDE (week_end) FROM {LISTINGS}"

HEAD_ROWS = """
SELECT row_number() OVER (ORDER BY listing_id)::INT AS row_no, * FROM booking_history ORDER BY listing_id LIMIT 5"""

DESCRIBE_BOOKINGS = f"""
SELECT column_name, {VALUE_SUMMARY_STATS}
FROM (SELECT demand_supply_ratio, price, tmv, is_booked::DOUBLE AS is_booked FROM {LISTINGS}
      UNION ALL SELECT NULL, NULL, NULL, NULL)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (demand_supply_ratio, price, tmv, is_booked))
GROUP BY column_name"""

MOST_COMMON = """
WITH items AS (
    SELECT 'category' AS dimension, category_grouped AS item, listing_id FROM booking_history
    UNION ALL SELECT 'vehicle', vehicle_id::VARCHAR, listing_id FROM booking_history)
SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, min(listing_id))::INT AS place,
       item, count(*) AS listings
FROM items WHERE item <> '' GROUP BY dimension, item QUALIFY place <= 10"""

WEEKLY_BOOKING_SERIES = f"""
SELECT week_end, count(listing_id) AS listings, {BOOKINGS},
       coalesce(sum(demand_supply_ratio), 0) AS ratio_sum, avg(price) AS mean_price
FROM (SELECT {weeks_between("min(week_end)", "max(week_end)")} AS week_end FROM {LISTINGS})
LEFT JOIN {LISTINGS} USING (week_end) GROUP BY week_end"""

WEEKLY_BY_CATEGORY = f"""
SELECT category_grouped, week_end, count(listing_id) AS listings, {BOOKINGS}
FROM {join_week_spine(LISTINGS, "category_grouped")} GROUP BY ALL"""

VEHICLE_WEEKLY_SERIES = f"""
SELECT vehicle_id, week_end, count(listing_id) AS listings, {BOOKINGS}, {REVENUE},
       avg(price) AS mean_price, avg(demand_supply_ratio) AS mean_ratio
FROM {join_week_spine(LISTINGS, "vehicle_id")} GROUP BY ALL"""

LISTING_GAPS = """
SELECT vehicle_id, previous + 1 AS gap_start, listing_date - 1 AS gap_end,
       (listing_date - previous - 1)::INT AS missing_days
FROM (SELECT *, lag(listing_date) OVER (PARTITION BY vehicle_id ORDER BY listing_date) AS previous
      FROM booking_history WHERE vehicle_id IS NOT NULL AND listing_date IS NOT NULL)
WHERE listing_date - previous > 1"""

CATEGORY_MEANS = f"""
SELECT category_grouped, count(*) AS listings, avg(price) AS mean_price, avg(demand_supply_ratio) AS mean_ratio,
       avg(is_booked) AS booking_rate
FROM {LISTINGS} WHERE category_grouped IS NOT NULL GROUP BY ALL"""

CATEGORY_UTILIZATION = """
SELECT category_grouped, count(*) AS vehicles, count(*) FILTER (utilization = 0) AS never_booked,
       avg(utilization) AS mean_utilization, median(utilization) AS median_utilization
FROM (SELECT category_grouped, vehicle_id,
             count(DISTINCT listing_date) FILTER (is_booked = 1) / count(DISTINCT listing_date) AS utilization
      FROM booking_history
      WHERE category_grouped <> '' AND vehicle_id IS NOT NULL AND listing_date IS NOT NULL AND is_booked IN (0, 1)
      GROUP BY ALL)
GROUP BY ALL"""

BOOKING_SEASONALITY = """
WITH used AS (
    SELECT *, avg(is_booked) OVER (PARTITION BY category_grouped) AS overall_rate FROM booking_history
    WHERE category_grouped <> '' AND listing_date IS NOT NULL AND is_booked IN (0, 1))
SELECT category_grouped, month(listing_date)::INT AS month, count(*) AS listings, avg(is_booked) AS booking_rate,
       avg(is_booked) / nullif(max(overall_rate), 0) AS seasonal_index
FROM used GROUP BY ALL"""

PRICE_BOOKING_LAG = f"""
WITH weeks AS (
    SELECT category_grouped, week_end, {BOOKINGS}, avg(price) AS mean_price
    FROM {LISTINGS} WHERE category_grouped IS NOT NULL AND week_end IS NOT NULL GROUP BY ALL),
pairs AS (
    SELECT a.category_grouped, lag_weeks, b.mean_price AS y, CASE WHEN y IS NOT NULL THEN a.bookings END AS x
    FROM (SELECT *, unnest(range(9))::INT AS lag_weeks FROM weeks) a
    LEFT JOIN weeks b ON b.category_grouped = a.category_grouped AND b.week_end = a.week_end + 7 * lag_weeks)
SELECT category_grouped, lag_weeks, count(y) AS pairs,
       CASE WHEN count(y) >= 3 AND max(x) > min(x) AND max(y) - min(y) >= 1e-9 THEN corr(x, y) END AS correlation
FROM pairs GROUP BY ALL"""

DEMAND_CURVE = f"""
SELECT price, count(*) AS listings, {BOOKINGS} FROM booking_history WHERE isfinite(price) GROUP BY price"""

DEMAND_CURVE_STATS = f"""
SELECT measure, {VALUE_SUMMARY_STATS}
FROM (SELECT price, bookings::DOUBLE AS bookings FROM ({DEMAND_CURVE}) UNION ALL SELECT NULL, NULL)
UNPIVOT INCLUDE NULLS (value FOR measure IN (price, bookings)) GROUP BY measure"""

BOOKING_RATE_BY_PRICE = f"""
SELECT category_grouped, floor(price / 10) * 10 AS band_low, count(*) AS listings, {BOOKINGS},
       avg(is_booked) AS booking_rate, avg(host_revenue) AS revenue_per_listing
FROM {LISTINGS} WHERE category_grouped IS NOT NULL AND price > 0 AND is_booked IN (0, 1) GROUP BY ALL"""

REVENUE_RANKING = f"""
SELECT vehicle_id, row_number() OVER (ORDER BY revenue, vehicle_id) AS place, revenue, listings, first_category
FROM (SELECT vehicle_id, round(coalesce(sum(host_revenue), 0), 2) AS revenue, count(*) AS listings,
             first(category_grouped ORDER BY listing_id) AS first_category
      FROM {LISTINGS} WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id)"""

DESCRIBE_BY_VEHICLE = f"""
SELECT vehicle_id, measure, {VALUE_SUMMARY_STATS}
FROM {LISTINGS} UNPIVOT INCLUDE NULLS (value FOR measure IN (price, demand_supply_ratio))
WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id, measure"""

VEHICLE_DAILY_SERIES = f"""
SELECT vehicle_id, listing_date, count(*) AS listings, {BOOKINGS}, avg(price) AS mean_price,
       avg(demand_supply_ratio) AS mean_ratio
FROM {LISTINGS} WHERE vehicle_id IS NOT NULL AND listing_date IS NOT NULL GROUP BY ALL"""

EXTREME_VEHICLE_SERIES = f"""
WITH ranking AS ({REVENUE_RANKING}),
extremes AS (
    SELECT 'worst' AS role, arg_min(vehicle_id, place) AS vehicle_id FROM ranking
    UNION ALL SELECT 'best', arg_max(vehicle_id, place) FROM ranking)
SELECT role, row_number() OVER (PARTITION BY role ORDER BY listing_date, listing_id) AS seq_no,
       vehicle_id, listing_id, listing_date, price, demand_supply_ratio
FROM extremes JOIN {LISTINGS} USING (vehicle_id) WHERE listing_date IS NOT NULL"""
