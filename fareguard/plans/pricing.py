"""Price recommendations for historical listings and hosts' price plans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    try_divide,
    when,
)

from fareguard.functions.demand import (
    DEFAULT_ELASTICITY,
    DEFAULT_SUPPLY,
    MAX_PRICE,
    MIN_PRICE,
    DemandModel,
)
from fareguard.functions.values import snap_to_zero, sum_or_zero
from fareguard.operators.columns import filter_not_null, normalize_missing_values
from fareguard.operators.listings import (
    fill_missing_weeks,
    get_measure_columns,
    filter_known_outcomes,
    with_week_end,
)
from fareguard.operators.lookup import lookup_join
from fareguard.operators.pricing import (
    SUPPLY_TOLERANCE,
    clean_plans,
    solve_clearing_prices,
    fit_elasticity,
    filter_priceable_listings,
    recommend_prices,
)
from fareguard.plans.bookings import CATEGORY, clean_bookings
from fareguard.sources.output import Output
from fareguard.sources.tables import read_table
from fareguard.workspace import materialize

# The pricing objective is expressed as a cost to minimise, in units of 100.
OBJECTIVE_SCALE = 100


def reprice_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    supply: float = DEFAULT_SUPPLY,
    vehicle_id: int | None = None,
) -> DataFrame:
    """Recommend prices for past listings at a nominal supply, optionally for one vehicle. Writes ``recommendations``."""
    listings = clean_bookings(spark, data_dir, vehicle_id).withColumnRenamed(
        "price", "listed_price"
    )
    recommendations = recommend_prices(listings, supply).select(
        "listing_id",
        "vehicle_id",
        "listing_date",
        "listed_price",
        "recommended_price",
        "feasible",
    )
    return Output(spark, output_dir).write("recommendations", recommendations)


def supply_sensitivity(
    spark: SparkSession,
    data_dir: str,
    supplies: Sequence[float] = (1, 2, 5, 10, 20, 30, 50, 100),
) -> DataFrame:
    """Measure how each category's recommended prices vary with the assumed supply, which the history does not record.

    For each supply, returns the mean recommendation, the shares clipped to the price floor and ceiling, and the mean
    absolute difference from the listed prices. The supply with the smallest difference is the one hosts seem to assume.
    """
    listings = filter_not_null(clean_bookings(spark, data_dir), CATEGORY).withColumn(
        "supply", explode(lit(sorted(set(map(float, supplies)))))
    )
    recommended_price = col("recommended_price")
    return (
        recommend_prices(filter_priceable_listings(listings), "supply")
        .groupBy(CATEGORY, "supply")
        .agg(
            *get_measure_columns("listings"),
            avg(recommended_price).alias("mean_recommended"),
            avg((recommended_price == MIN_PRICE).cast("int")).alias("floor_share"),
            avg((recommended_price == MAX_PRICE).cast("int")).alias("ceiling_share"),
            avg(F.abs(col("price") - recommended_price)).alias("mean_distance"),
        )
    )


def weekly_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly bookings and revenue per category, and compare listed prices with recommended prices."""
    listed_price = col("price")
    recommended_price = col("recommended_price")
    has_both_prices = listed_price.isNotNull() & recommended_price.isNotNull()
    weekly_df = (
        filter_not_null(
            with_week_end(recommend_prices(clean_bookings(spark, data_dir))), CATEGORY
        )
        .groupBy(CATEGORY, "week_end")
        .agg(
            *get_measure_columns("listings", "bookings", "revenue"),
            count_if(has_both_prices).alias("compared"),
            avg(when(has_both_prices, listed_price)).alias("mean_listed"),
            avg(when(has_both_prices, recommended_price)).alias("mean_recommended"),
            count_if(listed_price > recommended_price).alias("overpriced"),
        )
    )
    return fill_missing_weeks(
        weekly_df,
        [CATEGORY],
        zeros=["listings", "bookings", "revenue", "compared", "overpriced"],
    )


def booking_rate_by_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share and booking rate of listings priced below, at and above the recommendation, per category."""
    listed_price = col("price")
    recommended_price = col("recommended_price")
    price_bucket = (
        when(listed_price < recommended_price, "below")
        .when(listed_price > recommended_price, "above")
        .otherwise("equal")
    )
    listings = filter_priceable_listings(
        filter_not_null(
            filter_known_outcomes(clean_bookings(spark, data_dir)), CATEGORY, "price"
        )
    )
    bucket_stats = (
        recommend_prices(listings)
        .groupBy(CATEGORY, price_bucket.alias("stance"))
        .agg(*get_measure_columns("listings", "booking_rate", "revenue_per_listing"))
    )
    share = col("listings") / F.sum("listings").over(Window.partitionBy(CATEGORY))
    return bucket_stats.select(
        CATEGORY,
        "stance",
        "listings",
        share.alias("share"),
        "booking_rate",
        "revenue_per_listing",
    )


def elastic_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each listing's demand and revenue at its listed price using the default demand model."""
    demand = DemandModel("demand_supply_ratio").demand_at("price")
    return clean_bookings(spark, data_dir).select(
        "listing_id",
        demand.alias("demand"),
        (col("price") * demand).alias("expected_revenue"),
    )


def category_elasticity_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's price elasticity from its bookings, to test the assumed value of -2."""
    return fit_elasticity(clean_bookings(spark, data_dir), CATEGORY)


def reprice_with_fitted_elasticity(
    spark: SparkSession, data_dir: str, supply: float = DEFAULT_SUPPLY
) -> DataFrame:
    """Price every listing with its category's estimated elasticity, or the default if the estimate is not negative."""
    listings = clean_bookings(spark, data_dir)
    elasticities = fit_elasticity(listings, CATEGORY).select(
        CATEGORY, F.round("elasticity", 2).alias("elasticity")
    )
    best_price = DemandModel("demand_supply_ratio", "elasticity").best_price(supply)
    return (
        lookup_join(
            listings,
            materialize(elasticities.filter(col("elasticity") < 0)),
            [CATEGORY],
            "left",
            ["listing_id"],
        )
        .fillna({"elasticity": DEFAULT_ELASTICITY})
        .select("listing_id", "elasticity", best_price.alias("recommended_price"))
    )


def expected_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plan's modelled revenue and pricing objective at its proposed prices, without a supply constraint."""
    revenue = col("price") * _build_plan_demand_model().demand_at("price")
    periods = _read_plan_periods(spark, data_dir).select(
        "plan_id", "period_id", revenue.alias("revenue")
    )
    # Union one extra row per plan with the periods so that plans without periods still appear in the result.
    plans = clean_plans(read_table(spark, data_dir, "price_plans")).select(
        "plan_id", "score"
    )
    return (
        periods.unionByName(plans, allowMissingColumns=True)
        .groupBy("plan_id")
        .agg(
            count("period_id").alias("periods"),
            count("revenue").alias("priced_periods"),
            sum_or_zero("revenue").alias("revenue"),
            (0 - F.max("score") * sum_or_zero("revenue") / OBJECTIVE_SCALE).alias(
                "objective"
            ),
        )
    )


def price_feasibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each proposed price is feasible: non-negative, with demand not exceeding supply."""
    price = col("price")
    slack = snap_to_zero(col("supply") - col("demand"), SUPPLY_TOLERANCE)
    return (
        _read_plan_periods(spark, data_dir)
        .withColumn("demand", _build_plan_demand_model().demand_at(price))
        .select(
            "period_id",
            "plan_id",
            "demand",
            slack.alias("slack"),
            (price >= 0).alias("price_ok"),
            price.between(MIN_PRICE, MAX_PRICE).alias("in_range"),
            (slack >= 0).alias("supply_ok"),
            coalesce((price >= 0) & (slack >= 0), lit(False)).alias("feasible"),
        )
    )


def optimal_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period's revenue-maximising price under its plan, and whether the supply constraint can be met."""
    model = _build_plan_demand_model()
    return _read_plan_periods(spark, data_dir, "score").select(
        "period_id",
        "plan_id",
        model.best_price("supply", "score", SUPPLY_TOLERANCE).alias("best_price"),
        when(col("score") >= 0, model.feasible("supply", SUPPLY_TOLERANCE)).alias(
            "feasible"
        ),
    )


def plan_revenue_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each plan's revenue at the proposed and optimal prices, with demand capped at supply."""
    model = _build_plan_demand_model()

    def revenue_at(price_col: str) -> Column:
        return F.sum(col(price_col) * least(model.demand_at(price_col), "supply"))

    return (
        _read_plan_periods(spark, data_dir, "score")
        .filter(
            model.demand_at("price").isNotNull()
            & (col("score") > 0)
            & (col("supply") >= 0)
        )
        .withColumn("best_price", model.best_price("supply", "score", SUPPLY_TOLERANCE))
        .groupBy("plan_id")
        .agg(
            count("*").alias("periods"),
            revenue_at("price").alias("proposed_revenue"),
            revenue_at("best_price").alias("best_revenue"),
        )
        .withColumn("revenue_ratio", try_divide("best_revenue", "proposed_revenue"))
    )


def shared_supply_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market-clearing price per category and day, at which the plans' total demand equals their pooled supply."""
    offers = filter_not_null(
        _read_plan_periods(spark, data_dir, CATEGORY), CATEGORY, "period_date"
    ).filter(
        "nominal_demand >= 0 AND supply >= 0 AND nominal_price > 0 AND elasticity < 0"
    )
    clearing_prices = solve_clearing_prices(offers, [CATEGORY, "period_date"])
    return clearing_prices.withColumnsRenamed(
        {"offers": "periods", "price": "shared_price"}
    )


def _read_plan_periods(
    spark: SparkSession, data_dir: str, *plan_columns: str
) -> DataFrame:
    """Read the periods and inner join their plan's demand parameters and any additional ``plan_columns``."""
    plans = clean_plans(read_table(spark, data_dir, "price_plans"))
    periods = normalize_missing_values(read_table(spark, data_dir, "plan_periods"))
    plan_params = plans.select("plan_id", "elasticity", "nominal_price", *plan_columns)
    return lookup_join(periods, plan_params, ["plan_id"], spread_by=["period_id"])


def _build_plan_demand_model() -> DemandModel:
    return DemandModel("nominal_demand", "elasticity", "nominal_price")
