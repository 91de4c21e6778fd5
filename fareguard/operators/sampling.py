"""Deterministic dataset splits and oversampling.

All randomness comes from a seeded hash of each row's unique key. Results therefore do not depend on row order or
partitioning, and task retries reproduce them exactly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fareguard.operators.lookup import lookup_join
from fareguard.operators.neighbours import NeighbourSettings, find_nearest_neighbours
from fareguard.operators.ordering import with_row_number
from fareguard.workspace import materialize

# Fractions and seeds for the standard split, and the seed for oversampling.
HOLDOUT_SHARE = Fraction(1, 10)
VALIDATION_SHARE = Fraction(1, 5)
HOLDOUT_SEED = 4321
VALIDATION_SEED = 1234
OVERSAMPLING_SEED = 42

DRAWS_PER_TASK = 2_000_000

# Bundling duplicates requires a shuffle, which is not worth it below this many draws. Small bundles prevent skew.
MIN_BUNDLED_DRAWS = 100_000
DRAWS_PER_BUNDLE = 256

# The threshold search extends the hash prefix by this many bits per pass, until few enough hashes remain to collect.
_BITS_PER_PASS = 12
_MAX_COLLECTED_HASHES = 4_096


def random_bucket(key: Column | str, num_buckets: int, seed: int) -> Column:
    """Return a uniformly distributed bucket from 0 to ``num_buckets - 1``, determined by the key and seed."""
    return pmod(_hash_key(key, seed), lit(num_buckets))


def exact_sample_condition(
    rows: DataFrame, key: str, fraction: Fraction, seed: int
) -> Column:
    """Return a predicate that selects a uniform sample of exactly ``fraction`` of the rows, rounded up.

    The sample consists of the rows with the lowest hashes. The threshold is found by radix selection, counting hashes
    by successively longer prefixes, which reads only the key and avoids a full sort. Distinct bigint keys never collide.
    """
    candidates_df = rows.select(_hash_key(key, seed).alias("hash"))
    remaining = None
    for shift in range(64 - _BITS_PER_PASS, 0, -_BITS_PER_PASS):
        hash_prefix = shiftright("hash", shift)
        histogram = sorted(candidates_df.groupBy(hash_prefix).count().collect())
        if remaining is None:
            remaining = math.ceil(
                fraction * sum(bucket_size for _, bucket_size in histogram)
            )
        if remaining == 0:
            return lit(False)
        for prefix, bucket_size in histogram:
            if remaining <= bucket_size:
                break
            remaining -= bucket_size
        if remaining == bucket_size:
            return shiftright(_hash_key(key, seed), shift) <= prefix
        candidates_df = candidates_df.filter(hash_prefix == prefix)
        if bucket_size <= _MAX_COLLECTED_HASHES:
            break
    return (
        _hash_key(key, seed) <= candidates_df.orderBy("hash").take(remaining)[-1].hash
    )


def assign_splits(
    rows: DataFrame,
    key: str,
    holdout_seed: int = HOLDOUT_SEED,
    validation_seed: int = VALIDATION_SEED,
) -> DataFrame:
    """Add ``split``: ``holdout`` for 10% of the rows, ``validation`` for 20% of the rest, otherwise ``train``.

    Split sizes are exact and sampling is not stratified. The rows themselves are not shuffled.
    """
    is_holdout = exact_sample_condition(rows, key, HOLDOUT_SHARE, holdout_seed)
    is_validation = exact_sample_condition(
        rows.filter(~is_holdout), key, VALIDATION_SHARE, validation_seed
    )
    return rows.withColumn(
        "split",
        when(is_holdout, "holdout")
        .when(is_validation, "validation")
        .otherwise("train"),
    )


def assign_validation_split(
    rows: DataFrame, key: str, seed: int = VALIDATION_SEED
) -> DataFrame:
    """Add ``split`` without a holdout set: ``validation`` for about 20% of the rows, otherwise ``train``."""
    is_validation = (
        random_bucket(key, VALIDATION_SHARE.denominator, seed)
        < VALIDATION_SHARE.numerator
    )
    return rows.withColumn(
        "split", when(is_validation, "validation").otherwise("train")
    )


def oversample(
    rows: DataFrame,
    key: str,
    label: str,
    seed: int = OVERSAMPLING_SEED,
    bundle: bool = False,
) -> DataFrame:
    """Balance the classes by sampling the minority class uniformly with replacement.

    ``label`` must be boolean or 0/1. All original rows are kept, and single-class input gets no extra rows. The new
    ``draw`` column is 0 for originals and numbers the added rows from 1, so it is unique together with the key.

    With ``bundle``, one added row may represent several copies and lists their other draw numbers in ``_more_draws``.
    """
    empty_bundle_cols = {"_more_draws": array().cast("array<bigint>")} if bundle else {}
    original_df = rows.withColumns({"draw": lit(0).cast("bigint"), **empty_bundle_cols})
    is_positive = col(label).cast("int") == 1
    num_positive, num_negative = rows.agg(
        count_if(is_positive), count_if(~is_positive)
    ).first()
    num_minority = min(num_positive, num_negative)
    num_draws = abs(num_positive - num_negative)
    if num_minority == 0 or num_draws == 0:
        return original_df

    minority_df = with_row_number(
        rows.filter(is_positive if num_positive < num_negative else ~is_positive),
        [key],
        "_pick",
        start=0,
    )
    # Generate one row per draw, so that even the copies of a single source row are spread across many tasks.
    draws_df = rows.sparkSession.range(
        1, num_draws + 1, numPartitions=math.ceil(num_draws / DRAWS_PER_TASK)
    )
    samples_df = draws_df.select(
        col("id").alias("draw"), random_bucket("id", num_minority, seed).alias("_pick")
    )
    if bundle and num_draws >= MIN_BUNDLED_DRAWS:
        grouped_draws = samples_df.groupBy(
            "_pick",
            col("draw") % math.ceil(num_draws / num_minority / DRAWS_PER_BUNDLE),
        )
        bundles_df = materialize(
            grouped_draws.agg(sort_array(collect_list("draw")).alias("draws"))
        )
        samples_df = bundles_df.selectExpr(
            "_pick", "draws[0] AS draw", "slice(draws, 2, size(draws)) AS _more_draws"
        )
    elif bundle:
        samples_df = samples_df.withColumns(empty_bundle_cols)
    return original_df.unionByName(
        lookup_join(samples_df, minority_df, ["_pick"], spread_by=["draw"]).drop(
            "_pick"
        )
    )


def generate_smote_samples(
    rows: DataFrame,
    key: str,
    label: str,
    feature_cols: Sequence[str],
    seed: int = OVERSAMPLING_SEED,
    search: NeighbourSettings = NeighbourSettings(),
) -> DataFrame:
    """Generate enough synthetic minority rows to balance the classes (SMOTE: Chawla et al., 2002).

    Each row is interpolated, by a uniform random fraction ``gap``, between a uniformly sampled row (``base_id``) and
    one of its nearest neighbours in the same class (``neighbour_id``). Feature values must be finite. The result is
    empty if the minority class has at most ``search.count`` rows.
    """
    is_positive = col(label).cast("int") == 1
    num_positive, num_negative = rows.agg(
        count_if(is_positive), count_if(~is_positive)
    ).first()
    num_minority, minority_label = min((num_positive, 1), (num_negative, 0))
    num_synthetic = (
        abs(num_positive - num_negative) if num_minority > search.count else 0
    )
    minority_df = rows.filter(col(label).cast("int") == minority_label).select(
        col(key).alias("id"), *feature_cols
    )
    minority_df = with_row_number(minority_df, ["id"], "_pick", start=0)

    pairs_df = minority_df.select(
        "id", col("id").alias("neighbour"), lit(1).alias("place")
    ).limit(0)
    if num_synthetic:
        pairs_df = find_nearest_neighbours(
            minority_df.select("id", array(*feature_cols).alias("point")), search, seed
        )
    neighbour_features_df = minority_df.select(
        col("id").alias("neighbour"),
        *[col(name).alias(f"_to_{name}") for name in feature_cols],
    )
    pair_features_df = materialize(
        lookup_join(
            pairs_df.join(minority_df, "id"),
            neighbour_features_df,
            ["neighbour"],
            spread_by=["id"],
        )
    )

    def salted_key(salt: int) -> Column:
        return struct("synthetic_no", lit(salt))

    synthetic_ids_df = rows.sparkSession.range(
        1, num_synthetic + 1, numPartitions=num_synthetic // DRAWS_PER_TASK + 1
    )
    samples_df = synthetic_ids_df.toDF("synthetic_no").withColumns(
        {
            "_pick": random_bucket(salted_key(0), max(num_minority, 1), seed).cast(
                "bigint"
            ),
            "place": random_bucket(salted_key(1), search.count, seed).cast("int") + 1,
            "gap": random_bucket(salted_key(2), 2**53, seed) / 2**53,
        }
    )
    return lookup_join(
        samples_df, pair_features_df, ["_pick", "place"], spread_by=["synthetic_no"]
    ).select(
        "synthetic_no",
        lit(minority_label).alias(label),
        col("id").alias("base_id"),
        col("neighbour").alias("neighbour_id"),
        "gap",
        *[
            (col(name) + col("gap") * (col(f"_to_{name}") - col(name))).alias(name)
            for name in feature_cols
        ],
    )


def _hash_key(key: Column | str, seed: int) -> Column:
    return xxhash64(lit(seed), key)
