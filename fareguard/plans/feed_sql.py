"""DuckDB SQL reference queries for the feed jobs."""

from fareguard.plans.shared_sql import DECIMAL_PATTERN, INTEGER_PATTERN, finite
from fareguard.sources.schemas import TRANSACTION_FIELDS


def json_object(expr: str) -> str:
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr} END END"


def latest_json_members(source: str, id_column: str) -> str:
    """Build a subquery with one row per ``object`` and top-level key, giving the type and text of the key's last value."""
    return f"""(
        SELECT {id_column}, member.key AS key_name, member.type AS kind, member.value ->> '$' AS text
        FROM {source}, json_each(object) member
        QUALIFY member.id = max(member.id) OVER (PARTITION BY {id_column}, member.key))"""


FEED_OBJECTS = f"(SELECT line_id, {json_object('raw_line')} AS object FROM card_txn_lines WHERE object IS NOT NULL)"
FEED_MEMBERS = latest_json_members(FEED_OBJECTS, "line_id")

TYPED_MEMBER = {
    "bigint": f"CASE WHEN regexp_full_match(text, '{INTEGER_PATTERN}') THEN text::BIGINT END",
    "double": f"CASE WHEN regexp_full_match(text, '{DECIMAL_PATTERN}') THEN {finite('try_cast(text AS DOUBLE)')} END",
    "boolean": "CASE WHEN kind = 'BOOLEAN' THEN text = 'true' END",
    "string": "CASE WHEN kind = 'VARCHAR' THEN nullif(text, '') END",
}


def typed_feed(fields: dict[str, str]) -> str:
    select_exprs = [
        f"max({TYPED_MEMBER[dtype]}) FILTER (key_name = '{name}') AS {name}"
        for name, dtype in fields.items()
    ]
    return f"""
SELECT line_id, {", ".join(select_exprs)} FROM {FEED_OBJECTS} LEFT JOIN {FEED_MEMBERS} USING (line_id) GROUP BY line_id"""


CONVERT_FEED_TO_CSV = typed_feed(TRANSACTION_FIELDS)

VALIDATE_FEED_LINES = rf"""
WITH keyed AS (
    SELECT *, json_keys({json_object("raw_line")}) AS found, {list(TRANSACTION_FIELDS)} AS expected,
           list_sort(list_filter(expected, lambda name: NOT list_contains(found, name))) AS missing,
           list_sort(list_distinct(list_filter(found, lambda name: NOT list_contains(expected, name)))) AS extra
    FROM card_txn_lines)
SELECT line_id,
       CASE WHEN regexp_full_match(coalesce(raw_line, ''), '[ \t\r\n]*') THEN 'blank'
            WHEN found IS NULL THEN 'not_object'
            WHEN missing <> [] THEN 'missing_keys' WHEN extra <> [] THEN 'extra_keys' END AS problem,
       CASE WHEN found IS NOT NULL THEN coalesce(array_to_string(missing, ','), '') END AS missing_keys,
       CASE WHEN found IS NOT NULL THEN coalesce(array_to_string(extra, ','), '') END AS extra_keys
FROM keyed WHERE problem IS NOT NULL"""

FEED_KEYS = f"""
SELECT key_name, row_number() OVER (ORDER BY key_name)::INT AS header_position, count(*) AS line_count,
       count(*) / (SELECT count(*) FROM {FEED_OBJECTS}) AS line_share
FROM {FEED_MEMBERS} GROUP BY key_name"""

FEED_COLUMN_TYPES = f"""
SELECT key_name, missing_count, value_type,
       CASE WHEN value_type = 'empty' OR (value_type = 'bigint' AND missing_count > 0) THEN 'double'
            WHEN value_type = 'boolean' AND missing_count > 0 THEN 'string' ELSE value_type END AS loaded_type
FROM (SELECT key_name, (SELECT count(*) FROM {FEED_OBJECTS}) - count(value) AS missing_count,
             CASE WHEN count(value) = 0 THEN 'empty'
                  WHEN count(value) = count(*) FILTER (kind = 'BOOLEAN') THEN 'boolean'
                  WHEN bool_and(regexp_full_match(value, '{INTEGER_PATTERN}')) THEN 'bigint'
                  WHEN bool_and(regexp_full_match(value, '{DECIMAL_PATTERN}')) THEN 'double'
                  ELSE 'string' END AS value_type
      FROM (SELECT *, nullif(text, '') AS value FROM {FEED_MEMBERS}) GROUP BY key_name)"""

CATEGORY_TEXTS = """
    acq_country, merchant_category_code, merchant_country_code, transaction_type,
    printf('%.1f', pos_condition_code) AS pos_condition_code, printf('%.1f', pos_entry_mode) AS pos_entry_mode"""

UNSEEN_FEED_CATEGORIES = f"""
WITH feed AS (
    FROM (SELECT line_id, {CATEGORY_TEXTS} FROM ({CONVERT_FEED_TO_CSV}))
    UNPIVOT (feature_value FOR feature IN (COLUMNS(* EXCLUDE (line_id))))),
known AS (
    FROM (SELECT {CATEGORY_TEXTS} FROM card_txns WHERE is_fraud IS NOT NULL)
    UNPIVOT (feature_value FOR feature IN (COLUMNS(*))))
SELECT feature, feature_value, count(*) AS line_count, count(*) / (SELECT count(*) FROM {FEED_OBJECTS}) AS line_share,
       min(line_id) AS first_line_id
FROM feed ANTI JOIN known USING (feature, feature_value) GROUP BY feature, feature_value"""
