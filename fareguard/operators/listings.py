"""Cleaning, aggregation and time series gap filling for vehicle listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    lead,
    min_by,
    sequence,
    when,
)

from fareguard.functions.dates import week_end
from fareguard.functions.values import sum_or_zero
from fareguard.operators.columns import filter_not_null, normalize_missing_values
from fareguard.workspace import materialize

_MEASURES = {
    "listings": lambda: count("*"),
    "bookings": lambda: sum_or_zero("is_booked"),
    "revenue": lambda: sum_or_zero("host_revenue"),
    "ratio_sum": lambda: sum_or_zero("demand_supply_ratio"),
    "mean_price": lambda: avg("price"),
    "mean_ratio": lambda: avg("demand_supply_ratio"),
    "booking_rate": lambda: avg("is_booked"),
    "revenue_per_listing": lambda: avg("host_revenue"),
}
ADDITIVE_MEASURES = ["listings", "bookings", "revenue", "ratio_sum"]


def clean_listings(listings_df: DataFrame) -> DataFrame:
    """Replace NaN, infinities and empty strings with null, and add ``host_revenue``: the price if booked, else 0."""
    return normalize_missing_values(listings_df).withColumn(
        "host_revenue", col("price") * col("is_booked")
    )


def filter_known_outcomes(listings_df: DataFrame) -> DataFrame:
    """Keep listings whose ``is_booked`` is 0 or 1."""
    return listings_df.filter(col("is_booked").isin(0, 1))


def get_measure_columns(*measure_names: str) -> list[Column]:
    """Return the named aggregate expressions for cleaned listings. With no values, sums are 0 and means are null."""
    return [_MEASURES[name]().alias(name) for name in measure_names]


def summarize(
    listings_df: DataFrame, group_cols: Sequence[str], measure_names: Sequence[str]
) -> DataFrame:
    """Aggregate the named measures (see :func:`get_measure_columns`) per group, excluding rows with a null key."""
    return (
        filter_not_null(listings_df, *group_cols)
        .groupBy(*group_cols)
        .agg(*get_measure_columns(*measure_names))
    )


def with_week_end(listings_df: DataFrame) -> DataFrame:
    """Drop listings with a null date and add ``week_end``, the Sunday that ends each listing's week."""
    return filter_not_null(listings_df, "listing_date").withColumn(
        "week_end", week_end("listing_date")
    )


def build_weekly_series(
    listings_df: DataFrame, group_cols: Sequence[str], measure_names: Sequence[str]
) -> DataFrame:
    """Aggregate the named measures for every week from each group's first to its last, including empty weeks."""
    weekly_df = summarize(
        with_week_end(listings_df), [*group_cols, "week_end"], measure_names
    )
    return fill_missing_weeks(
        weekly_df,
        group_cols,
        zeros=[name for name in measure_names if name in ADDITIVE_MEASURES],
    )


def fill_missing_weeks(
    weekly_df: DataFrame, group_cols: Sequence[str], zeros: Sequence[str]
) -> DataFrame:
    """Add rows for the missing weeks in each group, with 0 in the ``zeros`` columns and null in the others.

    ``weekly_df`` has one row per group and ``week_end``, so window size is bounded by the date range, not data volume.
    """
    week = col("week_end")
    step = expr("INTERVAL 7 DAYS")
    if not group_cols:
        # A single series has no window partition key, so join it to the full range of weeks instead.
        weekly_df = materialize(weekly_df)
        all_weeks_df = weekly_df.select(
            explode(sequence(F.min(week), F.max(week), step)).alias("week_end")
        )
        return all_weeks_df.join(weekly_df, "week_end", "left").fillna(0, list(zeros))

    next_week = lead(week).over(Window.partitionBy(*group_cols).orderBy(week))
    week_range = sequence(week, coalesce(date_sub("_next", 7), week), step)
    value_cols = [
        name for name in weekly_df.columns if name not in (*group_cols, "week_end")
    ]
    return (
        weekly_df.withColumn("_next", next_week)
        .withColumn("_week", explode(week_range))
        .select(
            *group_cols,
            col("_week").alias("week_end"),
            *[when(col("_week") == week, col(name)).alias(name) for name in value_cols],
        )
        .fillna(0, list(zeros))
    )


def find_date_gaps(df: DataFrame, key_col: str, date_col: str) -> DataFrame:
    """Return the ranges of missing days between each key's first and last date.

    Dates are deduplicated first, so even a hot key contributes only one row per day to the window.
    """
    dates_df = (
        filter_not_null(df, key_col, date_col).select(key_col, date_col).distinct()
    )
    next_date = lead(date_col).over(Window.partitionBy(key_col).orderBy(date_col))
    return dates_df.select(
        key_col,
        date_add(date_col, 1).alias("gap_start"),
        date_sub(next_date, 1).alias("gap_end"),
        (datediff(next_date, date_col) - 1).alias("missing_days"),
    ).filter(col("missing_days") > 0)


def aggregate_vehicle_revenue(listings_df: DataFrame) -> DataFrame:
    """Return each vehicle's revenue rounded to cents, its listing count, and the category of its first listing."""
    # Spark uses sort-based aggregation for string results, so pick the category from pre-aggregated totals.
    category_totals_df = (
        filter_not_null(listings_df, "vehicle_id")
        .groupBy("vehicle_id", "category_grouped")
        .agg(
            *get_measure_columns("revenue", "listings"),
            F.min("listing_id").alias("first_listing"),
        )
    )
    return category_totals_df.groupBy("vehicle_id").agg(
        F.round(F.sum("revenue"), 2).alias("revenue"),
        F.sum("listings").alias("listings"),
        min_by("category_grouped", "first_listing").alias("first_category"),
    )
