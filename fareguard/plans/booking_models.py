"""Model how booking probability responds to price, and estimate the effect of following price recommendations."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    floor,
    grouping,
    lit,
    log1p,
    log2,
    month,
    sqrt,
    try_divide,
    when,
)

from fareguard.functions.dates import calendar_features
from fareguard.functions.demand import DEFAULT_NOMINAL_PRICE, MAX_PRICE, clamp_price
from fareguard.functions.values import sum_or_zero
from fareguard.learning.boosting import NOTHING_TO_LEARN
from fareguard.learning.classifier import Classifier
from fareguard.learning.features import BOOKING_FEATURES
from fareguard.learning.stages import PositiveProbabilityExtractor
from fareguard.learning.trees import LeafSum
from fareguard.operators.listings import filter_known_outcomes
from fareguard.operators.metrics import roc_auc
from fareguard.operators.pricing import filter_priceable_listings, recommend_prices
from fareguard.operators.sampling import HOLDOUT_SEED, random_bucket
from fareguard.plans.bookings import CATEGORY, clean_bookings
from fareguard.sources.output import Output
from fareguard.workspace import run_concurrently

RIDGE_PENALTY = 1e-4

Z_95 = 1.959964


def train_booking_model(listings: DataFrame) -> Classifier:
    """Fit a logistic regression that predicts ``is_booked`` from the output of :func:`build_booking_model_input`.

    Its probabilities are calibrated and, unlike those of tree models, smooth and monotonic in price. This makes
    them safe to use for revenue optimization.
    """
    feature_model = BOOKING_FEATURES.pipeline(fill_missing=True).fit(listings)
    if listings.isEmpty():
        logging.getLogger(__name__).warning(NOTHING_TO_LEARN)
        return Classifier.of(feature_model, [LeafSum()])
    estimator = LogisticRegression(
        labelCol="is_booked", family="binomial", regParam=RIDGE_PENALTY, tol=1e-4
    )
    lr_model = estimator.fit(feature_model.transform(listings))
    return Classifier.of(
        feature_model, [lr_model, PositiveProbabilityExtractor("probability", "prob")]
    )


def build_booking_model_input(listings: DataFrame) -> DataFrame:
    """Add the calendar and demand features to cleaned listings."""
    return listings.withColumns(
        {
            **calendar_features("listing_date"),
            "log_demand": log1p("demand_supply_ratio"),
        }
    )


def booking_probability_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a booking model and score each listing's booking probability and expected revenue at its listed price.

    A random 10% of the listings is held out. Writes ``scores``, ``model`` and the holdout ``roc_auc``.
    """
    output = Output(spark, output_dir)
    split = when(
        random_bucket("listing_id", 10, HOLDOUT_SEED) == 0, "holdout"
    ).otherwise("train")
    listings = build_booking_model_input(
        filter_known_outcomes(clean_bookings(spark, data_dir))
    ).withColumn("split", split)
    model = train_booking_model(listings.filter("split = 'train'"))

    def write_scores() -> DataFrame:
        revenue = (col("price") * col("prob")).alias("expected_revenue")
        scores = model.score(listings).select(
            "listing_id", col("is_booked").alias("label"), "split", "prob", revenue
        )
        saved_scores = output.write("scores", scores)
        output.write(
            "roc_auc", roc_auc(saved_scores.filter("split = 'holdout'"), ["split"])
        )
        return saved_scores

    return run_concurrently(spark, [write_scores, lambda: model.save(output.folder)])[0]


def expected_value_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the integer price from 10 to 150 that maximizes each listing's expected revenue.

    Expected revenue is price times predicted booking probability. The probability and expected revenue at the listed
    price are included for comparison. Unlike the elasticity model, this model does not account for supply.
    """
    listings = build_booking_model_input(clean_bookings(spark, data_dir))
    model = train_booking_model(filter_known_outcomes(listings))
    slope = _get_price_coefficient(model)

    # Booking odds are proportional to price ** slope, so scoring each listing once gives its odds at any price.
    nominal_prob = col("nominal_prob")

    def prob_at(price: Column) -> Column:
        return try_divide(
            nominal_prob,
            nominal_prob
            + (1 - nominal_prob) * F.pow(price / DEFAULT_NOMINAL_PRICE, -slope),
        )

    if slope < -1:
        # In this case expected revenue has a single maximum, where the odds equal -slope - 1.
        peak_price = clamp_price(
            DEFAULT_NOMINAL_PRICE
            * F.pow((-slope - 1) * (F.pow(nominal_prob, -1) - 1), 1 / slope)
        )
        low = floor(peak_price).cast("double")
        high = ceil(peak_price).cast("double")
        best_price = when(high * prob_at(high) > low * prob_at(low), high).otherwise(
            low
        )
    else:
        best_price = lit(MAX_PRICE)

    listed_price = when(col("listed_price") > 0, col("listed_price"))
    recommended_price = col("recommended_price")
    nominal_listings = listings.withColumns(
        {"listed_price": col("price"), "price": lit(DEFAULT_NOMINAL_PRICE)}
    )
    return (
        model.score(nominal_listings, "nominal_prob")
        .withColumn("recommended_price", best_price)
        .select(
            "listing_id",
            "listed_price",
            prob_at(listed_price).alias("listed_prob"),
            (listed_price * prob_at(listed_price)).alias("listed_expected_revenue"),
            recommended_price,
            prob_at(recommended_price).alias("booking_prob"),
            (recommended_price * prob_at(recommended_price)).alias("expected_revenue"),
        )
    )


def following_effect_on_bookings(
    spark: SparkSession, data_dir: str, tolerance: float = 0.1
) -> DataFrame:
    """Estimate the effect of listing at the recommended price on the booking rate, per category and ``overall``.

    A listing is a follower if its price is within a relative ``tolerance`` of the recommended price. The comparison
    with non-followers is stratified by category, calendar month and demand level to control for seasonality.
    ``effect_on_followers`` is the follower-weighted mean of the per-stratum differences, with a 95% confidence
    interval, whereas ``raw_difference`` is unadjusted. ``effect_overall`` scales the effect by the adoption rate.
    Hosts self-select, so this is not a substitute for a randomized trial. Listings with a null category form their
    own group.
    """
    listings = recommend_prices(
        filter_priceable_listings(
            filter_known_outcomes(clean_bookings(spark, data_dir))
        )
    ).filter(col("price") > 0)
    is_follower = F.abs(col("price") - col("recommended_price")) <= tolerance * col(
        "recommended_price"
    )
    demand_level = floor(2 * log2(1 + col("demand_supply_ratio")))
    strata = listings.groupBy(CATEGORY, month("listing_date"), demand_level).agg(
        count_if(is_follower).alias("followers"),
        count_if(~is_follower).alias("others"),
        sum_or_zero(when(is_follower, col("is_booked"))).alias("follower_bookings"),
        sum_or_zero(when(~is_follower, col("is_booked"))).alias("other_bookings"),
    )

    def rate_variance(bookings_column: str, count_column: str) -> Column:
        # Laplace smoothing (add one success and one failure) keeps small strata from having zero variance.
        rate = (col(bookings_column) + 1) / (col(count_column) + 2)
        return try_divide(rate * (1 - rate), count_column)

    weight = when(
        (col("followers") > 0) & (col("others") > 0), col("followers").cast("double")
    )
    difference = try_divide("follower_bookings", "followers") - try_divide(
        "other_bookings", "others"
    )
    variance = rate_variance("follower_bookings", "followers") + rate_variance(
        "other_bookings", "others"
    )
    followers = F.sum("followers")
    non_followers = F.sum("others")
    effect = F.sum(weight * difference) / F.sum(weight)
    standard_error = sqrt(F.sum(weight * weight * variance)) / F.sum(weight)
    raw_difference = try_divide(F.sum("follower_bookings"), followers) - try_divide(
        F.sum("other_bookings"), non_followers
    )
    adoption_rate = followers / (followers + non_followers)
    estimates = strata.rollup(CATEGORY).agg(
        when(grouping(CATEGORY) == 1, "overall").otherwise("category").alias("scope"),
        (followers + non_followers).alias("listings"),
        adoption_rate.alias("adoption_rate"),
        sum_or_zero(weight).cast("bigint").alias("compared_followers"),
        raw_difference.alias("raw_difference"),
        effect.alias("effect_on_followers"),
        standard_error.alias("standard_error"),
        (effect - Z_95 * standard_error).alias("effect_low"),
        (effect + Z_95 * standard_error).alias("effect_high"),
        (effect * adoption_rate).alias("effect_overall"),
    )
    return estimates.select("scope", *estimates.drop("scope").columns)


def _get_price_coefficient(model: Classifier) -> float:
    """Return the ``log_price`` coefficient: the change in booking log-odds per unit of log price."""
    *_, lr_model, _ = model.pipeline.stages
    if not isinstance(lr_model, LogisticRegressionModel):
        return 0.0
    numeric_features = BOOKING_FEATURES.numbers
    return float(
        lr_model.coefficients.toArray()[-len(numeric_features) :][
            numeric_features.index("log_price")
        ]
    )
