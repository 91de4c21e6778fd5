"""DuckDB SQL equivalents of the booking load and upsert jobs."""

from fareguard.plans.bookings_sql import BOOKINGS, LISTINGS, REVENUE, cleaned_listings
from fareguard.plans.pricing_sql import RECOMMENDED_PRICE
from fareguard.plans.shared_sql import (
    DECIMAL_PATTERN,
    finite,
    parse_date,
    week_end,
    weeks_between,
)


def _parse_decimal(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{DECIMAL_PATTERN}') THEN {finite(f'try_cast({expr} AS DOUBLE)')} END"


FIELD_AND_COMMA = '("(?:[^"]|"")*"|[^,"]*),'

LOAD_BOOKING_CSV = f"""
WITH split AS (
    SELECT line_id, list_transform(regexp_extract_all(raw_line || ',', '{FIELD_AND_COMMA}', 1),
                                   lambda f: nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')) AS f
    FROM booking_lines WHERE regexp_full_match(raw_line || ',', '({FIELD_AND_COMMA}){{7}}')),
typed AS (
    SELECT line_id, CASE WHEN regexp_full_match(f[1], '[0-9]{{1,18}}') THEN f[1]::BIGINT END AS vehicle_id,
           {parse_date("f[2]")} AS listing_date, {_parse_decimal("f[3]")} AS tmv, f[4] AS category_grouped,
           {_parse_decimal("f[5]")} AS demand_supply_ratio, {_parse_decimal("f[6]")} AS price,
           CASE f[7] WHEN '1' THEN 1 WHEN '0' THEN 0 END AS is_booked, list_count(f) AS filled
    FROM split)
SELECT * EXCLUDE (filled), price * is_booked AS host_revenue FROM typed
WHERE filled = list_count([vehicle_id, tmv, demand_supply_ratio, price, is_booked])
             + list_count([listing_date::VARCHAR, category_grouped])"""

REPORT_MEASURES = f"""
    count(line_id) AS listings, {BOOKINGS}, {REVENUE},
    avg(price) AS mean_price, avg(demand_supply_ratio) AS mean_ratio"""

BOOKING_STUDY = f"""
WITH good AS (SELECT *, {week_end("listing_date")} AS week_end FROM ({LOAD_BOOKING_CSV}))
SELECT 'week' AS report, week_end::VARCHAR AS item, {REPORT_MEASURES}
FROM (SELECT {weeks_between("min(week_end)", "max(week_end)")} AS week_end FROM good)
LEFT JOIN good USING (week_end) GROUP BY week_end
UNION ALL
SELECT 'category', category_grouped, {REPORT_MEASURES} FROM good WHERE category_grouped IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'vehicle', vehicle_id::VARCHAR, {REPORT_MEASURES} FROM good WHERE vehicle_id IS NOT NULL GROUP BY 2"""

LATEST_HISTORY = f"""(
    SELECT *, {RECOMMENDED_PRICE} AS recommended_price FROM {LISTINGS}
    WHERE vehicle_id IS NOT NULL AND listing_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, listing_date ORDER BY listing_id DESC) = 1)"""

LATEST_UPDATES = f"""(
    SELECT *, {RECOMMENDED_PRICE} AS recommended_price FROM {cleaned_listings("booking_updates")}
    WHERE vehicle_id IS NOT NULL AND listing_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, listing_date
                               ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1)"""

MERGE_BOOKING_UPDATES = f"""
SELECT vehicle_id, listing_date, u.tmv, u.category_grouped, u.demand_supply_ratio, u.price, u.is_booked,
       u.host_revenue, if(listing_id IS NULL, 'inserted', 'updated') AS action
FROM {LATEST_UPDATES} u LEFT JOIN {LATEST_HISTORY} USING (vehicle_id, listing_date)
UNION ALL
SELECT vehicle_id, listing_date, tmv, category_grouped, demand_supply_ratio, price, is_booked, host_revenue, 'kept'
FROM {LATEST_HISTORY} ANTI JOIN {LATEST_UPDATES} USING (vehicle_id, listing_date)"""

REFRESH_RECOMMENDATIONS = f"""
SELECT vehicle_id, listing_date, h.recommended_price AS old_price, u.recommended_price AS new_price,
       CASE WHEN listing_id IS NULL THEN 'inserted'
            WHEN old_price IS NOT DISTINCT FROM new_price THEN 'unchanged' ELSE 'changed' END AS action
FROM {LATEST_UPDATES} u LEFT JOIN {LATEST_HISTORY} h USING (vehicle_id, listing_date)"""
