"""Daily supply and demand metrics and demand forecasts by city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from fareguard.functions.values import finite
from fareguard.operators.columns import filter_not_null
from fareguard.operators.forecasting import (
    HALF_LIFE_DAYS,
    WEEK,
    fill_calendar,
    compute_forecast_errors,
    with_forecast,
)
from fareguard.operators.lookup import lookup_join
from fareguard.operators.statistics import describe_groups
from fareguard.sources.output import Output
from fareguard.sources.tables import read_table
from fareguard.workspace import materialize


def city_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    half_life: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Aggregate daily supply and demand per city and forecast the demand-supply ratio one week ahead.

    Next week's ratio is needed to set next week's prices. ``ratio`` is the median over the day's listings, and
    ``sessions`` is ``ratio * listings``. Each city's series extends one week past its last listing. Writes the time
    series to ``series``, and forecast errors compared with a weekly seasonal naive baseline to ``errors``.
    """
    output = Output(spark, output_dir)
    group_cols = ["city"]
    date_col = "market_date"
    vehicle_cities = (
        read_table(spark, data_dir, "trial_vehicles")
        .filter("city != ''")
        .select("vehicle_id", "city")
    )
    listings = filter_not_null(
        read_table(spark, data_dir, "trial_listings"), "listing_date"
    )
    ratio = finite("demand_supply_ratio")
    city_listings = lookup_join(
        listings, vehicle_cities, ["vehicle_id"], spread_by=["listing_id"]
    ).select(
        "city",
        col("listing_date").alias(date_col),
        when(ratio >= 0, ratio).alias("value"),
    )
    stats_df = describe_groups(
        city_listings, [*group_cols, date_col], {"listings": count("*")}
    )
    daily_df = materialize(
        stats_df.selectExpr(
            *group_cols,
            date_col,
            "listings",
            "q50 AS ratio",
            "q50 * listings AS sessions",
        )
    )

    calendar_df = fill_calendar(daily_df, group_cols, date_col, days_after=WEEK).fillna(
        0, ["listings"]
    )
    forecast_df = output.write(
        "series", with_forecast(calendar_df, group_cols, date_col, "ratio", half_life)
    )
    output.write(
        "errors", compute_forecast_errors(forecast_df, group_cols, date_col, "ratio")
    )
    return forecast_df
