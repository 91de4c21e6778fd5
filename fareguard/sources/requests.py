"""Parse JSON requests and build JSON responses for the pricing service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_contains, col, struct, to_json, when

from fareguard.functions.dates import parse_day
from fareguard.functions.values import with_pushdown_barrier
from fareguard.sources.json_objects import (
    as_number,
    as_string,
    has_member,
    member,
    with_members,
)

REQUIRED_KEYS = ["date", "tmv", "category_grouped", "demand_supply_ratio", "supply"]

# Request schema: maps each column name to its JSON key and decoder.
REQUEST_FIELDS = {
    "request_date": ("date", lambda token: parse_day(as_string(token))),
    "tmv": ("tmv", as_number),
    "category_grouped": ("category_grouped", as_string),
    "demand_supply_ratio": ("demand_supply_ratio", as_number),
    "supply": ("supply", as_number),
    "price": ("price", as_number),
}


def decode_requests(requests_df: DataFrame) -> DataFrame:
    """Parse ``body`` into typed columns and add ``status``, which is ``ok`` or the reason the request cannot be priced.

    ``body`` is retained only for invalid requests, to keep downstream shuffles and caches small.
    """
    typed_cols = {
        name: decode(member(key)) for name, (key, decode) in REQUEST_FIELDS.items()
    }
    status = (
        when(col("members").isNull(), "not_object")
        .when(
            array_contains(array(*map(has_member, REQUIRED_KEYS)), False), "missing_key"
        )
        .when(col("request_date").isNull(), "bad_date")
        .when((col("demand_supply_ratio") >= 0) & (col("supply") >= 0), "ok")
        .otherwise("bad_number")
    )
    decoded_df = (
        with_members(requests_df, "body")
        .withColumns(typed_cols)
        .withColumn("status", with_pushdown_barrier(status))
    )
    return decoded_df.withColumn("body", when(col("status") != "ok", col("body"))).drop(
        "members"
    )


def build_price_response(price: Column) -> Column:
    """The JSON answer for a price, such as ``{"price":22.0}``; null without a price."""
    return to_json(when(price.isNotNull(), struct(price.alias("price"))))
