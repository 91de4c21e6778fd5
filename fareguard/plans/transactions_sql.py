"""DuckDB reference queries for the transaction reporting and cleaning jobs."""

from fareguard.plans.overview_sql import column_counts
from fareguard.plans.shared_sql import (
    FRAUD_COUNTS_AND_RATE,
    VALUE_SUMMARY_STATS,
    finite,
    parse_timestamp,
)


def _replace_zero_amount(amount_col: str) -> str:
    return f"if({amount_col} = 0, 0.01, {finite(amount_col)}) AS {amount_col}"


def cleaned_transactions(table: str, key: str) -> str:
    return f"""
SELECT {key}, coalesce(nullif(acq_country, ''), 'None') AS acq_country, {finite("available_money")} AS available_money,
       card_present, {_replace_zero_amount("credit_limit")}, {_replace_zero_amount("current_balance")}, expiration_date_key_in_match, is_fraud,
       nullif(merchant_category_code, '') AS merchant_category_code,
       coalesce(nullif(merchant_country_code, ''), 'None') AS merchant_country_code,
       printf('%.1f', coalesce({finite("pos_condition_code")}, 0)) AS pos_condition_code,
       printf('%.1f', coalesce({finite("pos_entry_mode")}, 0)) AS pos_entry_mode, {_replace_zero_amount("transaction_amount")},
       coalesce(nullif(transaction_type, ''), 'None') AS transaction_type,
       coalesce(hour(time), 0)::VARCHAR AS hour, coalesce(isodow(time) - 1, 0)::VARCHAR AS day,
       coalesce(card_cvv = entered_cvv, false) AS cvv_match,
       {finite("t.available_money")} / nullif({finite("t.credit_limit")}, 0) AS credit_share,
       coalesce(nullif(t.acq_country, '') = t.merchant_country_code, false) AS country_match
FROM (SELECT *, {parse_timestamp("transaction_date_time")} AS time FROM {table}) t"""


CLEAN_CARD_TXNS = cleaned_transactions("card_txns", "txn_id")

# Append an all-null row so that every column is listed even when the table is empty.
EXPLORE_PCA_TXNS = f"""
SELECT column_name, count(*) - 1 AS row_count, row_count - count(value) AS null_count, {VALUE_SUMMARY_STATS}
FROM (SELECT column_name, {finite("raw")} AS value
      FROM (SELECT COLUMNS(* EXCLUDE (txn_id))::DOUBLE FROM (FROM pca_txns UNION ALL BY NAME SELECT NULL AS txn_id))
      UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*))))
GROUP BY column_name"""

EXPLORE_CARD_TXNS = f"""
SELECT column_name, row_count, null_count, null_count / nullif(row_count, 0) AS null_share,
       row_count > 0 AND null_count = row_count AS all_null,
       CASE WHEN all_null THEN 'empty'
            WHEN column_name = 'is_fraud' THEN 'label'
            WHEN column_name IN ('account_number', 'customer_id', 'card_cvv', 'entered_cvv', 'card_last4_digits',
                                 'transaction_date_time', 'current_exp_date', 'account_open_date',
                                 'date_of_last_address_change', 'merchant_name') THEN 'dropped'
            WHEN data_type = 'string' THEN 'categorical'
            WHEN data_type = 'boolean' THEN 'boolean' ELSE 'numeric' END AS role
FROM ({column_counts("card_txns")}) WHERE column_name <> 'txn_id'"""

CLASS_COUNTS = """
SELECT dataset, coalesce(class::VARCHAR, 'missing') AS label, count(*) AS txns,
       count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS share
FROM (SELECT 'pca' AS dataset, fraud_class AS class FROM pca_txns UNION ALL SELECT 'card', is_fraud::INT FROM card_txns)
GROUP BY dataset, class"""

AMOUNT_HISTOGRAM = """
WITH amounts AS (SELECT amount FROM pca_txns WHERE isfinite(amount)),
span AS (
    SELECT if(min(amount) = max(amount), 0.5, 0) AS margin, min(amount) - margin AS lo, max(amount) + margin AS hi
    FROM amounts HAVING count(*) > 0),
binned AS (SELECT amount, least(floor(100 * (amount - lo) / (hi - lo)), 99)::INT AS bin FROM amounts, span)
SELECT bin, lo + bin * (hi - lo) / 100 AS bin_low, lo + (bin + 1) * (hi - lo) / 100 AS bin_high, count(amount) AS txns
FROM (SELECT lo, hi, unnest(range(100))::INT AS bin FROM span) LEFT JOIN binned USING (bin) GROUP BY ALL"""

FRAUD_RATE_BY_SEGMENT = f"""
SELECT dimension, segment, {FRAUD_COUNTS_AND_RATE}
FROM card_txns UNPIVOT (segment FOR dimension IN (transaction_type, merchant_category_code))
WHERE segment <> '' GROUP BY dimension, segment"""

ACCOUNT_FRAUD_SUMMARY = f"""
SELECT account_number, {FRAUD_COUNTS_AND_RATE}, coalesce(sum(value) FILTER (is_fraud), 0) AS fraud_amount,
       {VALUE_SUMMARY_STATS}
FROM (SELECT *, {finite("transaction_amount")} AS value FROM card_txns)
WHERE account_number IS NOT NULL GROUP BY account_number"""
