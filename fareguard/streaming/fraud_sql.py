"""DuckDB reference queries for the output of the fraud streams after all input has been processed."""

from fareguard.plans.feed_sql import typed_feed
from fareguard.plans.scores_sql import VALID_SCORES
from fareguard.plans.shared_sql import FRAUD_COUNTS_AND_RATE, parse_timestamp
from fareguard.plans.transactions_sql import cleaned_transactions
from fareguard.sources.schemas import TRANSACTION_FIELDS

FEED_WITH_NUMERIC_CVV = typed_feed(
    {**TRANSACTION_FIELDS, "card_cvv": "double", "entered_cvv": "double"}
)
CLEANED_FEED = cleaned_transactions(f"({FEED_WITH_NUMERIC_CVV})", "line_id")

DAILY_FRAUD_RATES = f"""
SELECT ({parse_timestamp("transaction_date_time")})::DATE AS txn_date, merchant_category_code, {FRAUD_COUNTS_AND_RATE}
FROM card_txns WHERE txn_date IS NOT NULL AND merchant_category_code <> '' GROUP BY 1, 2"""

DAILY_MODEL_QUALITY = f"""
SELECT model_name, scored_at::DATE AS score_date, count(*) AS scored, count(*) FILTER (test = 1) AS frauds,
       count(*) FILTER (prob > 0.5) AS flagged, count(*) FILTER (test = 1 AND prob > 0.5) AS caught,
       coalesce(caught / nullif(flagged, 0), 0) AS precision_score,
       coalesce(caught / nullif(frauds, 0), 0) AS recall_score
FROM {VALID_SCORES} WHERE scored_at IS NOT NULL GROUP BY 1, 2"""
