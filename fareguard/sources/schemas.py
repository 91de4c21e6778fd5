"""Schemas for all input tables. The first column of each table is its primary key."""

from __future__ import annotations

from collections.abc import Mapping

Fields = Mapping[str, str]

PCA_COLUMNS = [f"v{index}" for index in range(1, 29)]

# Card transaction fields, sorted by name.
TRANSACTION_FIELDS = {
    "account_number": "bigint",
    "account_open_date": "string",
    "acq_country": "string",
    "available_money": "double",
    "card_cvv": "bigint",
    "card_last4_digits": "bigint",
    "card_present": "boolean",
    "credit_limit": "double",
    "current_balance": "double",
    "current_exp_date": "string",
    "customer_id": "bigint",
    "date_of_last_address_change": "string",
    "echo_buffer": "double",
    "entered_cvv": "bigint",
    "expiration_date_key_in_match": "boolean",
    "is_fraud": "boolean",
    "merchant_category_code": "string",
    "merchant_city": "double",
    "merchant_country_code": "string",
    "merchant_name": "string",
    "merchant_state": "double",
    "merchant_zip": "double",
    "pos_condition_code": "double",
    "pos_entry_mode": "double",
    "pos_on_premises": "double",
    "recurring_auth_ind": "double",
    "transaction_amount": "double",
    "transaction_date_time": "string",
    "transaction_type": "string",
}

# Daily vehicle listing fields, in the column order of the CSV exports.
LISTING_FIELDS = {
    "vehicle_id": "bigint",
    "listing_date": "date",
    "tmv": "double",
    "category_grouped": "string",
    "demand_supply_ratio": "double",
    "price": "double",
    "is_booked": "int",
}

RAW_LINE_FIELDS = {"line_id": "bigint", "raw_line": "string"}

TABLE_SCHEMAS: dict[str, Fields] = {
    "card_txns": {"txn_id": "bigint", **TRANSACTION_FIELDS},
    "card_txn_lines": RAW_LINE_FIELDS,
    "pca_txns": {
        "txn_id": "bigint",
        "elapsed_seconds": "double",
        **dict.fromkeys(PCA_COLUMNS, "double"),
        "amount": "double",
        "fraud_class": "int",
    },
    "holdout_scores": {
        "score_id": "bigint",
        "model_name": "string",
        "case_id": "bigint",
        "prob": "double",
        "test": "int",
        "amount": "double",
        "scored_at": "timestamp_ntz",
    },
    "booking_history": {"listing_id": "bigint", **LISTING_FIELDS},
    "booking_lines": RAW_LINE_FIELDS,
    "booking_updates": {
        "update_id": "bigint",
        **LISTING_FIELDS,
        "updated_at": "timestamp_ntz",
    },
    "price_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
    "price_plans": {
        "plan_id": "bigint",
        "category_grouped": "string",
        "score": "double",
        "elasticity": "double",
        "nominal_price": "double",
    },
    "plan_periods": {
        "period_id": "bigint",
        "plan_id": "bigint",
        "period_date": "date",
        "price": "double",
        "nominal_demand": "double",
        "supply": "double",
    },
    "trial_vehicles": {
        "vehicle_id": "bigint",
        "city": "string",
        "category_grouped": "string",
        "arm": "string",
        "rollout_date": "date",
    },
    "trial_listings": {
        "listing_id": "bigint",
        "vehicle_id": "bigint",
        "listing_date": "date",
        "demand_supply_ratio": "double",
        "suggested_price": "double",
        "price": "double",
        "is_booked": "int",
    },
}

# Maps schema column names to aliases commonly used in exported files.
COLUMN_ALIASES = {
    "elapsed_seconds": "Time",
    "fraud_class": "Class",
    "listing_date": "date",
}


def to_ddl(fields: Fields) -> str:
    """Convert the fields to a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in fields.items())


def spelling(name: str) -> str:
    """Normalize a column name for matching by removing underscores and lowercasing it."""
    return name.replace("_", "").lower()
