"""Jobs that analyse a randomised trial of a new price suggestion model against the old one.

The unit of randomisation is the vehicle, not the listing, and assignment probabilities vary by city and rollout wave.
The arms therefore differ in location and season mix, so effects are only estimated within strata that share both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
    zeroifnull,
)

from fareguard.functions.dates import week_end
from fareguard.functions.values import sum_or_zero
from fareguard.operators.columns import (
    filter_not_null,
    normalize_missing_values,
    create_small_dataframe,
)
from fareguard.operators.listings import clean_listings, filter_known_outcomes
from fareguard.operators.lookup import lookup_join
from fareguard.plans.booking_models import Z_95
from fareguard.sources.tables import read_table

STRATUM_COLUMNS = ["city", "rollout_date"]
ADOPTION_GROUPS = ("all", "followed", "ignored")

_STRATUM_RATES = ("old_rate", "new_rate", "new_adoption")


def pricing_effect_on_bookings(
    spark: SparkSession, data_dir: str, tolerance: float = 1.0
) -> DataFrame:
    """Estimate the new suggestions' effect on booking rate for the ``all``, ``followed`` and ``ignored`` groups.

    A listing is treated if its vehicle is in the new arm and it is dated on or after the rollout. Treated and control
    listings are compared within each city and week that has both, weighted by the precision of the difference. A host
    adopts a suggestion by pricing less than ``tolerance`` from it. Adoption is self-selected, so only the ``all`` row
    is free of selection bias; its ``follower_effect`` attributes the whole effect to the treated listings that adopted.
    """
    vehicles = _read_enrolled_vehicles(spark, data_dir).filter("city IS NOT NULL")
    is_treated = (col("arm") == "new") & (col("listing_date") >= col("rollout_date"))
    adopted = F.abs(col("price") - col("suggested_price")) < tolerance
    adoption_groups = array_compact(
        array(lit("all"), when(adopted, "followed").when(~adopted, "ignored"))
    )
    strata = (
        lookup_join(
            _read_dated_listings(spark, data_dir),
            vehicles,
            ["vehicle_id"],
            spread_by=["listing_id"],
        )
        .withColumn("stance", explode(adoption_groups))
        .groupBy("stance", "city", week_end("listing_date").alias("week"))
        .agg(
            count_if(~is_treated).alias("old_listings"),
            count_if(is_treated).alias("new_listings"),
            avg(when(~is_treated, col("is_booked"))).alias("old_rate"),
            avg(when(is_treated, col("is_booked"))).alias("new_rate"),
            try_divide(count_if(is_treated & adopted), count_if(is_treated)).alias(
                "new_adoption"
            ),
        )
        .filter("old_listings > 0 AND new_listings > 0")
    )

    control_count = col("old_listings").cast("double")
    treated_count = col("new_listings")
    weight = control_count * treated_count / (control_count + treated_count)
    group_spine = create_small_dataframe(
        spark, [{"stance": group} for group in ADOPTION_GROUPS], "stance string"
    )
    return (
        strata.unionByName(group_spine, allowMissingColumns=True)
        .groupBy("stance")
        .agg(
            count(weight).alias("strata"),
            *[
                sum_or_zero(name).alias(name)
                for name in ("old_listings", "new_listings")
            ],
            *[
                (F.sum(weight * col(name)) / F.sum(weight)).alias(name)
                for name in _STRATUM_RATES
            ],
        )
        .withColumn("effect", col("new_rate") - col("old_rate"))
        .withColumn("follower_effect", try_divide("effect", "new_adoption"))
    )


def trial_effects(
    spark: SparkSession, data_dir: str, tolerance: float = 1.0
) -> DataFrame:
    """Estimate the difference between the new and old arms for each metric, ``before`` and ``after`` rollout.

    The comparison is stratified by city and rollout date, and vehicles are weighted equally regardless of listing
    count. ``after`` is the intention-to-treat effect of offering the new suggestions, with a 95% confidence interval.
    ``before`` is a randomisation check and should show no effect. ``raw_difference`` is unstratified and shows the
    extent of seasonal confounding. A host adopts a suggestion by pricing less than ``tolerance`` from it.
    """
    listing_metrics = {
        "booking_rate": col("is_booked"),
        "revenue_per_listing": when(col("price") > 0, col("host_revenue")),
        "adoption_rate": (
            F.abs(col("price") - col("suggested_price")) < tolerance
        ).cast("int"),
        "suggested_price": when(col("suggested_price") > 0, col("suggested_price")),
    }
    vehicles = _read_enrolled_vehicles(spark, data_dir)
    listings = _read_dated_listings(spark, data_dir)
    period = (
        when(col("listing_date") < col("rollout_date"), "before")
        .otherwise("after")
        .alias("period")
    )
    strata = (
        lookup_join(listings, vehicles, ["vehicle_id"], spread_by=["listing_id"])
        .groupBy(*vehicles.columns, period)
        .agg(*[avg(value).alias(name) for name, value in listing_metrics.items()])
        .unpivot(
            ["period", "arm", *STRATUM_COLUMNS],
            list(listing_metrics),
            "measure",
            "value",
        )
        .groupBy("period", "measure", *STRATUM_COLUMNS)
        .agg(_arm_summary("old"), _arm_summary("new"))
    )

    # Weight strata by vehicle count, excluding those where either arm has too few vehicles for a sample variance.
    old, new = col("old"), col("new")
    weight = when((old.n > 1) & (new.n > 1), (old.n + new.n).cast("double"))
    variance = try_divide(old.variance, old.n) + try_divide(new.variance, new.n)
    old_mean, new_mean = (
        F.sum(weight * arm.mean) / F.sum(weight) for arm in (old, new)
    )
    raw_old_mean, raw_new_mean = (
        try_divide(F.sum(arm.n * arm.mean), F.sum(arm.n)) for arm in (old, new)
    )
    effect = new_mean - old_mean
    standard_error = sqrt(F.sum(weight * weight * variance)) / F.sum(weight)
    return strata.groupBy("period", "measure").agg(
        F.sum(old.n + new.n).alias("vehicles"),
        zeroifnull(F.sum(weight)).cast("bigint").alias("compared_vehicles"),
        (raw_new_mean - raw_old_mean).alias("raw_difference"),
        old_mean.alias("old_mean"),
        new_mean.alias("new_mean"),
        effect.alias("effect"),
        standard_error.alias("standard_error"),
        (effect - Z_95 * standard_error).alias("effect_low"),
        (effect + Z_95 * standard_error).alias("effect_high"),
    )


def _read_enrolled_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    vehicles = filter_not_null(
        normalize_missing_values(read_table(spark, data_dir, "trial_vehicles")),
        "rollout_date",
    )
    return vehicles.filter("arm IN ('old', 'new')").select(
        "vehicle_id", "arm", *STRATUM_COLUMNS
    )


def _read_dated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_not_null(
        filter_known_outcomes(
            clean_listings(read_table(spark, data_dir, "trial_listings"))
        ),
        "listing_date",
    )


def _arm_summary(arm: str) -> Column:
    value = when(col("arm") == arm, col("value"))
    moments = (
        count(value).alias("n"),
        avg(value).alias("mean"),
        var_samp(value).alias("variance"),
    )
    return struct(*moments).alias(arm)
