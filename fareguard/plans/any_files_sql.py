"""DuckDB SQL equivalents of the jobs that process files with no declared schema."""

from fareguard.plans.feed_sql import FEED_MEMBERS
from fareguard.plans.shared_sql import finite

CSV_FIELD = '"(?:[^"]|"")*"|[^,"]*'

CSV_PROFILE = rf"""
WITH records AS (
    SELECT line_id, list_transform(regexp_extract_all(raw_line || ',', '({CSV_FIELD}),', 1),
                                   lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM booking_lines WHERE raw_line <> '' AND regexp_full_match(raw_line, '({CSV_FIELD})(,({CSV_FIELD}))*')),
first AS (SELECT min_by(fields, line_id) AS header FROM records),
names AS (SELECT header, unnest(header) AS column_name, generate_subscripts(header, 1) AS place FROM first),
cells AS (
    SELECT place, column_name, line_id,
           CASE WHEN lower(fields[place]) NOT IN ('', 'nan', 'inf', '-inf') THEN fields[place] END AS text,
           CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN {finite("try_cast(text AS DOUBLE)")} END AS number
    FROM names LEFT JOIN records ON fields <> header AND len(fields) <= len(header))
SELECT place::INT AS column_position, column_name,
       CASE WHEN count(text) = 0 THEN 'empty' WHEN bool_and(lower(text) IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and(regexp_full_match(text, '[+-]?[0-9]{{1,18}}')) THEN 'bigint'
            WHEN count(number) = count(text) THEN 'double' ELSE 'string' END AS inferred_type,
       count(line_id) AS row_count, count(line_id) - count(text) AS null_count, count(DISTINCT text) AS distinct_count,
       count(number) AS number_count, avg(number) AS mean, stddev_samp(number) AS std,
       min(number) AS min_value, max(number) AS max_value
FROM cells GROUP BY place, column_name"""

JSON_CELLS = rf"""
WITH placed AS (SELECT *, dense_rank() OVER (ORDER BY key_name)::INT AS header_position FROM {FEED_MEMBERS}),
typed AS (
    SELECT *, CASE WHEN regexp_full_match(text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                   THEN {finite("try_cast(text AS DOUBLE)")} END AS number_value
    FROM placed WHERE text <> '')
SELECT line_id, header_position, key_name AS column_name,
       if(number_value IS NULL, text, NULL) AS text_value, number_value
FROM typed"""
