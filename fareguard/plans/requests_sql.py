"""DuckDB reference queries for the price request jobs."""

from fareguard.plans.feed_sql import json_object, latest_json_members
from fareguard.plans.shared_sql import finite, parse_date, clamp_and_round_price


def _extract_number(key: str) -> str:
    is_number = f"key_name = '{key}' AND kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"max({finite('try_cast(text AS DOUBLE)')}) FILTER ({is_number}) AS {key}"


PARSE_REQUESTS = f"""
WITH bodies AS (SELECT DISTINCT request_id, {json_object("body")} AS object FROM price_requests),
typed AS (
    SELECT request_id, object,
           count(*) FILTER (key_name IN ('date', 'tmv', 'category_grouped', 'demand_supply_ratio', 'supply')) AS found,
           max({parse_date("text")}) FILTER (key_name = 'date') AS request_date, {_extract_number("tmv")},
           max(text) FILTER (key_name = 'category_grouped' AND kind = 'VARCHAR') AS category_grouped,
           {_extract_number("demand_supply_ratio")}, {_extract_number("supply")}, {_extract_number("price")}
    FROM bodies LEFT JOIN {latest_json_members("bodies", "request_id")} USING (request_id) GROUP BY request_id, object)
SELECT request_id,
       CASE WHEN object IS NULL THEN 'not_object'
            WHEN found < 5 THEN 'missing_key'
            WHEN request_date IS NULL THEN 'bad_date'
            WHEN demand_supply_ratio >= 0 AND supply >= 0 THEN 'ok' ELSE 'bad_number' END AS status,
       request_date, tmv, category_grouped, demand_supply_ratio, supply, price
FROM typed"""

REQUEST_FEATURES = f"""
SELECT request_id, demand_supply_ratio, supply, day(request_date)::INT AS day, week(request_date)::INT AS week,
       month(request_date)::INT AS month, tmv, price, category_grouped
FROM ({PARSE_REQUESTS}) WHERE status = 'ok'"""

PRICE_REQUEST_BATCH = f"""
SELECT request_id, status = 'ok' AS valid,
       CASE WHEN NOT valid THEN NULL WHEN demand_supply_ratio = 0 THEN 10 WHEN supply = 0 THEN 150
            ELSE {clamp_and_round_price("55 * sqrt(demand_supply_ratio / supply)")} END AS price,
       CASE WHEN valid THEN demand_supply_ratio * pow(55 / 150, 2) <= supply END AS feasible,
       '{{"price":' || printf('%.1f', price) || '}}' AS response
FROM (SELECT * EXCLUDE (price) FROM ({PARSE_REQUESTS}))"""
