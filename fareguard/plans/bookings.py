"""Reports on the booking history: weekly series, categories, prices and vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    collect_list,
    count_if,
    covar_pop,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    lead,
    lit,
    month,
    posexplode,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from fareguard.operators.columns import (
    filter_not_null,
    unpivot_numeric_columns,
    append_null_row,
)
from fareguard.operators.listings import (
    clean_listings,
    find_date_gaps,
    get_measure_columns,
    summarize,
    aggregate_vehicle_revenue,
    build_weekly_series,
    filter_known_outcomes,
    with_week_end,
)
from fareguard.operators.ordering import with_row_number, with_running_totals
from fareguard.operators.profiling import frequent_items
from fareguard.operators.statistics import describe_columns, describe_groups
from fareguard.sources.tables import read_table

CATEGORY = "category_grouped"
PRICE_BAND_WIDTH = 10.0

# A HyperLogLog sketch with 2**14 registers estimates distinct counts with a 0.8% standard error.
SKETCH_LOG_SIZE = 14


def clean_bookings(
    spark: SparkSession, data_dir: str, vehicle_id: int | None = None
) -> DataFrame:
    """Read the booking history, optionally for one vehicle, set invalid values to null and add host revenue."""
    history = read_table(spark, data_dir, "booking_history")
    return clean_listings(
        history
        if vehicle_id is None
        else history.filter(col("vehicle_id") == vehicle_id)
    )


def head_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Preview the first rows of the booking history in file order, exactly as they are stored."""
    first_rows = (
        read_table(spark, data_dir, "booking_history")
        .orderBy("listing_id")
        .limit(count)
    )
    preview = first_rows.agg(sort_array(collect_list(struct("*"))).alias("rows"))
    numbered = preview.select(posexplode("rows").alias("index", "row"))
    return numbered.select((col("index") + 1).alias("row_no"), "row.*")


def describe_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the four numeric booking columns."""
    history = read_table(spark, data_dir, "booking_history")
    return describe_columns(
        history, ["demand_supply_ratio", "price", "tmv", "is_booked"]
    ).drop("row_count")


def most_common(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the most frequently listed categories and vehicles."""
    history = read_table(spark, data_dir, "booking_history")
    top_items = frequent_items(
        history, {"category": CATEGORY, "vehicle": "vehicle_id"}, "listing_id", count
    )
    return top_items.withColumnRenamed("count", "listings")


def weekly_booking_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bookings, total demand ratio and mean price by week, to show trends and seasonality."""
    return build_weekly_series(
        clean_bookings(spark, data_dir),
        [],
        ["listings", "bookings", "ratio_sum", "mean_price"],
    )


def weekly_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly bookings by category, to show which categories deviate from the overall trend."""
    return build_weekly_series(
        clean_bookings(spark, data_dir), [CATEGORY], ["listings", "bookings"]
    )


def vehicle_weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each vehicle's weekly bookings, revenue, price and demand, from its first week to its last."""
    measures = ["listings", "bookings", "revenue", "mean_price", "mean_ratio"]
    return build_weekly_series(
        clean_bookings(spark, data_dir), ["vehicle_id"], measures
    )


def approx_weekly_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicles per category and week, using HyperLogLog to avoid shuffling vehicle IDs."""
    sketch = hll_sketch_agg("vehicle_id", SKETCH_LOG_SIZE)
    # Union the sketch with itself: a merged sketch is estimated from its registers only, so row order has no effect.
    vehicle_count = hll_sketch_estimate(hll_union(sketch, sketch))
    listings = filter_not_null(
        with_week_end(clean_bookings(spark, data_dir)), CATEGORY, "vehicle_id"
    )
    return listings.groupBy(CATEGORY, "week_end").agg(
        *get_measure_columns("listings"), vehicle_count.alias("vehicles")
    )


def listing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing date ranges in each vehicle's daily series."""
    return find_date_gaps(
        read_table(spark, data_dir, "booking_history"), "vehicle_id", "listing_date"
    )


def category_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price, mean demand ratio and booking rate per category."""
    measures = ["listings", "mean_price", "mean_ratio", "booking_rate"]
    return summarize(clean_bookings(spark, data_dir), [CATEGORY], measures)


def category_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize utilization, the fraction of a vehicle's listed days that were booked, by category."""
    listings = filter_not_null(
        filter_known_outcomes(clean_bookings(spark, data_dir)),
        CATEGORY,
        "vehicle_id",
        "listing_date",
    )
    vehicle_days = listings.groupBy(CATEGORY, "vehicle_id", "listing_date").agg(
        F.max("is_booked").alias("booked")
    )
    utilization = vehicle_days.groupBy(CATEGORY, "vehicle_id").agg(
        avg("booked").alias("value")
    )
    return describe_groups(
        utilization, [CATEGORY], {"never_booked": count_if(col("value") == 0)}
    ).select(
        CATEGORY,
        col("n").alias("vehicles"),
        "never_booked",
        col("mean").alias("mean_utilization"),
        col("q50").alias("median_utilization"),
    )


def booking_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's booking rate by calendar month, and a seasonal index relative to its overall rate."""
    listings = filter_known_outcomes(clean_bookings(spark, data_dir)).withColumn(
        "month", month("listing_date")
    )
    monthly_stats = summarize(
        listings, [CATEGORY, "month"], ["listings", "bookings", "booking_rate"]
    )
    category_window = Window.partitionBy(CATEGORY)
    overall_rate = F.sum("bookings").over(category_window) / F.sum("listings").over(
        category_window
    )
    return monthly_stats.withColumn(
        "seasonal_index", try_divide("booking_rate", overall_rate)
    ).drop("bookings")


def price_booking_lag(
    spark: SparkSession, data_dir: str, max_lag: int = 8
) -> DataFrame:
    """Correlate each category's weekly bookings with its mean price 0 to ``max_lag`` weeks later.

    The lag with the highest correlation shows how long hosts take to respond to demand. The correlation is null
    unless there are at least three pairs of weeks and both series have non-zero variance.
    """
    series = build_weekly_series(
        clean_bookings(spark, data_dir),
        [CATEGORY],
        ["listings", "bookings", "mean_price"],
    )
    week_window = Window.partitionBy(CATEGORY).orderBy("week_end")
    later_prices = array(
        *[lead("mean_price", lag).over(week_window) for lag in range(max_lag + 1)]
    )
    is_valid_pair = (col("listings") > 0) & col("later_price").isNotNull()
    bookings = when(is_valid_pair, col("bookings"))
    price = when(is_valid_pair, col("later_price"))
    is_defined = (
        (F.count(price) >= 3)
        & (F.max(bookings) > F.min(bookings))
        & (F.max(price) - F.min(price) >= 1e-9)
    )
    correlation = try_divide(
        covar_pop(bookings, price), stddev_pop(bookings) * stddev_pop(price)
    )
    return (
        series.withColumn("later_prices", later_prices)
        .select("*", posexplode("later_prices").alias("lag_weeks", "later_price"))
        .groupBy(CATEGORY, "lag_weeks")
        .agg(
            F.count(price).alias("pairs"),
            when(is_defined, correlation).alias("correlation"),
        )
    )


def demand_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings and bookings at each distinct listed price."""
    return summarize(
        clean_bookings(spark, data_dir), ["price"], ["listings", "bookings"]
    )


def demand_curve_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the demand curve's prices and bookings, weighting each price equally."""
    points = append_null_row(demand_curve(spark, data_dir))
    return describe_groups(
        unpivot_numeric_columns(points, ["price", "bookings"], "measure"), ["measure"]
    )


def booking_rate_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the booking rate and revenue per listing by category and price band of width 10."""
    listings = filter_known_outcomes(clean_bookings(spark, data_dir)).filter(
        col("price") > 0
    )
    binned = listings.withColumn(
        "band_low", col("price") - col("price") % PRICE_BAND_WIDTH
    )
    return summarize(
        binned,
        [CATEGORY, "band_low"],
        ["listings", "bookings", "booking_rate", "revenue_per_listing"],
    )


def revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vehicles by ascending host revenue (``place`` 1 is the lowest), breaking ties by ascending vehicle ID."""
    ranked = with_row_number(
        aggregate_vehicle_revenue(clean_bookings(spark, data_dir)),
        ["revenue", "vehicle_id"],
        "place",
    )
    return ranked.select("vehicle_id", "place", "revenue", "listings", "first_category")


def describe_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each vehicle's price and demand ratio."""
    history = filter_not_null(
        read_table(spark, data_dir, "booking_history"), "vehicle_id"
    )
    unpivoted = unpivot_numeric_columns(
        history, ["price", "demand_supply_ratio"], "measure", keep=["vehicle_id"]
    )
    return describe_groups(unpivoted, ["vehicle_id", "measure"])


def vehicle_daily_series(
    spark: SparkSession, data_dir: str, vehicle_id: int | None = None
) -> DataFrame:
    """Return the price and demand ratio for each listed day, for all vehicles or just one.

    Multiple listings with the same vehicle ID and date, as for a fleet, are averaged.
    """
    listings = clean_bookings(spark, data_dir, vehicle_id)
    return summarize(
        listings,
        ["vehicle_id", "listing_date"],
        ["listings", "bookings", "mean_price", "mean_ratio"],
    )


def extreme_vehicle_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price and demand time series of the lowest- and highest-revenue vehicles, for comparison."""
    listings = clean_bookings(spark, data_dir)
    sort_key = struct("revenue", "vehicle_id")
    worst_id, best_id = (
        aggregate_vehicle_revenue(listings)
        .agg(F.min(sort_key)["vehicle_id"], F.max(sort_key)["vehicle_id"])
        .first()
    )

    vehicle_id = col("vehicle_id")
    roles = array_compact(
        array(
            when(vehicle_id == lit(worst_id), "worst"),
            when(vehicle_id == lit(best_id), "best"),
        )
    )
    output_columns = [
        "vehicle_id",
        "listing_id",
        "listing_date",
        "price",
        "demand_supply_ratio",
    ]
    series = (
        filter_not_null(listings, "listing_date")
        .filter(vehicle_id.isin(worst_id, best_id))
        .select(explode(roles).alias("role"), lit(1).alias("rows"), *output_columns)
    )
    # The top earner may be a fleet and therefore a skewed key, so spread the row numbering across many tasks.
    numbered = with_running_totals(
        series, ["role"], ["listing_date", "listing_id"], ["rows"]
    )
    return numbered.select("role", col("rows_so_far").alias("seq_no"), *output_columns)
