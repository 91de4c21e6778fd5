"""Cleaning and fraud aggregations for card transactions and anonymised transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hour,
    lit,
    try_divide,
    weekday,
    zeroifnull,
)

from fareguard.functions.dates import parse_timestamp
from fareguard.functions.text import format_category_code
from fareguard.functions.values import replace_zero_amount
from fareguard.operators.columns import (
    drop_columns,
    normalize_missing_values,
    require_columns,
)

# Person, card and merchant identifiers, and raw dates. These must never be used as model features.
IDENTIFIER_COLUMNS = [
    "account_number",
    "customer_id",
    "card_cvv",
    "entered_cvv",
    "card_last4_digits",
    "transaction_date_time",
    "current_exp_date",
    "account_open_date",
    "date_of_last_address_change",
    "merchant_name",
]
# Amounts that are log-transformed for models, POS terminal codes, and categoricals imputed with a placeholder.
MONEY_COLUMNS = ["credit_limit", "transaction_amount", "current_balance"]
CODE_COLUMNS = ["pos_condition_code", "pos_entry_mode"]
IMPUTED_CATEGORY_COLUMNS = ["acq_country", "merchant_country_code", "transaction_type"]
MISSING_CATEGORY = "None"

RETAINED_COLUMNS = [
    "acq_country",
    "available_money",
    "card_present",
    "credit_limit",
    "current_balance",
    "expiration_date_key_in_match",
    "is_fraud",
    "merchant_category_code",
    "merchant_country_code",
    "pos_condition_code",
    "pos_entry_mode",
    "transaction_amount",
    "transaction_type",
]
CLEANED_COLUMNS = [
    *RETAINED_COLUMNS,
    "hour",
    "day",
    "cvv_match",
    "credit_share",
    "country_match",
]
# The only input columns that the cleaned columns depend on.
SOURCE_COLUMNS = [*RETAINED_COLUMNS, "transaction_date_time", "card_cvv", "entered_cvv"]


def clean_card_transactions(transactions_df: DataFrame) -> DataFrame:
    """Derive time and match features, impute missing values, replace zero amounts with one cent and drop identifiers.

    Features are derived before imputation: two missing countries do not match, and a zero credit limit gives a null
    ``credit_share``. ``day`` is the day of the week, with Monday as ``'0'``. Other columns pass through. This is a
    stateless projection, so it works on both batch and streaming DataFrames.
    """
    require_columns(transactions_df, [*RETAINED_COLUMNS, *IDENTIFIER_COLUMNS])
    event_time = col("transaction_date_time")
    parsed_df = normalize_missing_values(
        transactions_df.withColumn("transaction_date_time", parse_timestamp(event_time))
    )
    cleaned_df = parsed_df.withColumns(
        {
            "hour": zeroifnull(hour(event_time)).cast("string"),
            "day": zeroifnull(weekday(event_time)).cast("string"),
            "cvv_match": _both_present_and_equal("card_cvv", "entered_cvv"),
            "credit_share": try_divide("available_money", "credit_limit"),
            "country_match": _both_present_and_equal(
                "acq_country", "merchant_country_code"
            ),
            **{name: replace_zero_amount(name) for name in MONEY_COLUMNS},
            **{name: format_category_code(zeroifnull(name)) for name in CODE_COLUMNS},
            **{
                name: coalesce(name, lit(MISSING_CATEGORY))
                for name in IMPUTED_CATEGORY_COLUMNS
            },
        }
    )
    return drop_columns(cleaned_df, IDENTIFIER_COLUMNS)


def clean_pca_transactions(transactions_df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null, and zero amounts with one cent."""
    return normalize_missing_values(transactions_df).withColumn(
        "amount", replace_zero_amount("amount")
    )


def fraud_counts() -> dict[str, Column]:
    """Return aggregate expressions that count total, labelled and fraudulent transactions."""
    return {
        "txns": count("*"),
        "labelled": count("is_fraud"),
        "frauds": count_if("is_fraud"),
    }


def fraud_rates(transactions_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute each group's :func:`fraud_counts` and the fraud rate among its labelled transactions."""
    counts_df = transactions_df.groupBy(*group_cols).agg(
        *[aggregate.alias(name) for name, aggregate in fraud_counts().items()]
    )
    return counts_df.withColumn("fraud_rate", try_divide("frauds", "labelled"))


def _both_present_and_equal(left: str, right: str) -> Column:
    return coalesce(col(left) == col(right), lit(False))
