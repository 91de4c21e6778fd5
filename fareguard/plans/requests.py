"""Jobs that parse the pricing service's request log and price the requests in batch.

Redelivered requests are exact duplicates. Deduplication runs after decoding so that only small rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json

from fareguard.functions.dates import calendar_features
from fareguard.functions.demand import DEFAULT_SUPPLY
from fareguard.operators.columns import filter_not_null, union_all
from fareguard.operators.pricing import quote_requests
from fareguard.plans.bookings import clean_bookings
from fareguard.sources.output import Output
from fareguard.sources.requests import REQUEST_FIELDS, REQUIRED_KEYS, decode_requests
from fareguard.sources.tables import read_table
from fareguard.workspace import cached


def parse_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each request into typed fields, with a ``status`` that is ``ok`` or the reason validation failed.

    Writes valid requests to ``requests``, and invalid requests with their raw body to ``quarantine``.
    """
    with cached(decode_requests(_read_requests(spark, data_dir)).distinct()) as decoded:
        outputs = Output(spark, output_dir).write_all(
            requests=decoded.filter("status = 'ok'").drop("body"),
            quarantine=decoded.filter("status != 'ok'"),
        )
    return union_all(
        df.select("request_id", "status", *REQUEST_FIELDS) for df in outputs.values()
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build demand, supply and calendar features for each valid request, including its listed price if present."""
    valid_requests = decode_requests(_read_requests(spark, data_dir)).filter(
        "status = 'ok'"
    )
    calendar_cols = [
        feature.alias(name)
        for name, feature in calendar_features("request_date").items()
    ]
    features = valid_requests.select(
        "request_id",
        "demand_supply_ratio",
        "supply",
        *calendar_cols,
        "tmv",
        "price",
        "category_grouped",
    )
    return features.distinct()


def price_request_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the revenue-maximising daily price for each request, subject to its supply constraint.

    Writes ``responses`` as JSON with ``request_id`` and ``price``, and invalid requests to ``quarantine``.
    """
    output = Output(spark, output_dir)
    quotes = output.write(
        "quotes", quote_requests(_read_requests(spark, data_dir)).distinct()
    )
    quotes.filter("valid").select("request_id", "price").write.json(
        output.path("responses"), mode="overwrite"
    )
    output.write(
        "quarantine", quotes.filter("NOT valid").select("request_id", "status", "body")
    )
    return quotes.select("request_id", "valid", "price", "feasible", "response")


def history_to_requests(
    spark: SparkSession,
    data_dir: str,
    supply: float = DEFAULT_SUPPLY,
    vehicle_id: int | None = None,
) -> DataFrame:
    """Convert listings with a non-null date into a replayable request log, optionally for a single vehicle.

    The result has the ``price_requests`` schema, with the listing ID as ``request_id`` and its date as ``received_at``.
    """
    listings = filter_not_null(
        clean_bookings(spark, data_dir, vehicle_id), "listing_date"
    ).withColumns({"date": col("listing_date"), "supply": lit(float(supply))})
    return listings.select(
        col("listing_id").alias("request_id"),
        col("date").cast("timestamp_ntz").alias("received_at"),
        to_json(struct(*REQUIRED_KEYS), {"ignoreNullFields": "false"}).alias("body"),
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_requests").select("request_id", "body")
