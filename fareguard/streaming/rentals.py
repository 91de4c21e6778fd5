"""Streaming jobs that answer and monitor price requests and apply booking updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, unix_date, when

from fareguard.functions.dates import hour_start
from fareguard.functions.demand import MAX_PRICE
from fareguard.functions.values import sum_or_zero
from fareguard.operators.columns import filter_not_null
from fareguard.operators.listings import clean_listings, with_week_end
from fareguard.operators.pricing import quote_requests
from fareguard.operators.upsert import KeyedTable
from fareguard.plans.booking_loads import LISTING_KEY, UPDATE_ORDER
from fareguard.sources.output import Output
from fareguard.streaming.runner import (
    append_to_folders,
    followed,
    read_appended,
    run_stream,
)
from fareguard.workspace import cached

# Decimal sums allow retractions without rounding error. Amounts too large for decimals are summed separately as doubles.
AMOUNT_DECIMAL_TYPE = "decimal(38, 12)"
MAX_DECIMAL_AMOUNT = 1e12


def stream_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append a price response to ``responses.json`` for every delivery of a valid request. The stream is stateless.

    Invalid requests are written to ``quarantine`` with their body and the rejection reason.
    """

    def select_responses(quotes_df: DataFrame) -> DataFrame:
        return quotes_df.filter("valid").select(
            "request_id", "received_at", "price", "response"
        )

    def select_rejections(quotes_df: DataFrame) -> DataFrame:
        return quotes_df.filter("NOT valid").select(
            "request_id", "received_at", "status", "body"
        )

    output = Output(spark, output_dir)
    with followed(data_dir, "price_requests", output, every) as requests_df:
        stream = quote_requests(requests_df)
        append_to_folders(
            stream,
            output,
            {"responses.json": select_responses, "quarantine": select_rejections},
            every,
        )
    return read_appended(output, "responses.json", select_responses(stream).schema)


def stream_hourly_quotes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the pricing service's hourly request count, rejection count and mean price in ``hourly_quotes``.

    Redeliveries are deduplicated however late they arrive. They repeat the original ``received_at``, so request IDs
    are stored by hour in ``seen_requests`` and each batch reads only its own hours. The stream itself is stateless.
    """

    def aggregate_hourly(quotes_df: DataFrame) -> DataFrame:
        return quotes_df.groupBy("hour_start").agg(
            count("*").alias("requests"),
            count_if(~col("valid")).alias("rejected"),
            count_if(col("price") == MAX_PRICE).alias("at_ceiling"),
            sum_or_zero("price").alias("price_sum"),
        )

    output = Output(spark, output_dir)
    key_columns = ["hour_no", "request_id"]
    with followed(data_dir, "price_requests", output, every) as requests_df:
        hour = hour_start(col("received_at"))
        epoch_hour = 24 * unix_date(hour.cast("date")) + F.hour(hour)
        stream = quote_requests(requests_df).select(
            epoch_hour.alias("hour_no"),
            "request_id",
            hour.alias("hour_start"),
            "valid",
            "price",
        )
        seen_table = KeyedTable(
            spark,
            output.path("seen_requests"),
            stream.select(*key_columns, "valid").schema,
            key_columns,
            ["valid"],
        )
        hourly_table = KeyedTable(
            spark,
            output.path("hourly_quotes"),
            aggregate_hourly(stream).schema,
            ["hour_start"],
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(
                batch_df.distinct().join(
                    seen_table.versions_of(batch_df), key_columns, "anti"
                )
            ) as unseen_df:
                # Order matters: on replay, either the counts are already added or the IDs are not yet marked as seen.
                hourly_table.upsert(aggregate_hourly(unseen_df), batch_id)
                seen_table.upsert(unseen_df.select(*key_columns, "valid"), batch_id)

        run_stream(stream, output, process_batch, every)
    mean_price = try_divide("price_sum", col("requests") - col("rejected"))
    return hourly_table.read().withColumn("mean_price", mean_price).drop("price_sum")


def stream_weekly_bookings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain weekly bookings and revenue per category from a stream of updates that supersede earlier ones.

    ``listings`` holds the latest update per vehicle and day. Each batch applies a delta to ``weekly_bookings``, adding
    the latest records and retracting those they replace, so it writes no more rows than it contains.
    """

    def aggregate_weekly(signed_df: DataFrame) -> DataFrame:
        sign = col("sign")
        revenue = col("sign") * col("host_revenue")
        fits_decimal = F.abs(revenue) <= MAX_DECIMAL_AMOUNT
        return (
            with_week_end(filter_not_null(signed_df, "category_grouped"))
            .groupBy("category_grouped", "week_end")
            .agg(
                sum_or_zero(sign).alias("listings"),
                sum_or_zero(sign * col("is_booked").cast("bigint")).alias("bookings"),
                sum_or_zero(
                    when(fits_decimal, revenue.cast(AMOUNT_DECIMAL_TYPE))
                ).alias("revenue"),
                sum_or_zero(when(~fits_decimal, revenue)).alias("outsized_revenue"),
            )
        )

    output = Output(spark, output_dir)
    key_columns = ["day_no", "vehicle_id"]
    with followed(data_dir, "booking_updates", output, every) as updates_df:
        stream = clean_listings(filter_not_null(updates_df, *LISTING_KEY)).withColumn(
            "day_no", unix_date("listing_date")
        )
        stream = stream.select(
            *key_columns,
            *UPDATE_ORDER,
            "listing_date",
            "category_grouped",
            "is_booked",
            "host_revenue",
        )
        listings_table = KeyedTable(
            spark, output.path("listings"), stream.schema, key_columns, UPDATE_ORDER
        )
        weekly_schema = aggregate_weekly(stream.withColumn("sign", lit(1))).schema
        weekly_table = KeyedTable(
            spark,
            output.path("weekly_bookings"),
            weekly_schema,
            ["category_grouped", "week_end"],
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(
                listings_table.merge(listings_table.versions_of(batch_df))
            ) as previous_df:
                latest_df = listings_table.merge(
                    previous_df.unionByName(batch_df)
                ).withColumn("sign", lit(1))
                # Order matters: on replay, either the totals are already updated or the listings are still unchanged.
                weekly_table.upsert(
                    aggregate_weekly(
                        latest_df.union(previous_df.withColumn("sign", lit(-1)))
                    ),
                    batch_id,
                )
            listings_table.upsert(batch_df, batch_id)

        run_stream(stream, output, process_batch, every)
    revenue = col("revenue").cast("double") + col("outsized_revenue")
    return (
        weekly_table.read()
        .filter("listings > 0")
        .withColumn("revenue", revenue)
        .drop("outsized_revenue")
    )
