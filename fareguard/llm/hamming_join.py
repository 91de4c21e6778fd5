"""Find all pairs of 64-bit fingerprints within a Hamming distance, using the generalised pigeonhole principle.

Split the bits into m parts and assign each a threshold of at least -1, so that the thresholds sum to distance - m + 1.
Two fingerprints within the distance are then within the threshold in at least one part (Qin et al., "GPH: Similarity
Search in Hamming Space", 2018). Thresholds are chosen per fingerprint, so each can skip the parts in which it falls in
a hot bucket. Grouping correlated bits concentrates the skew in a few parts, where it can be avoided.

A fingerprint that falls in a hot bucket in every part instead looks up each possible neighbour directly, which is the
same principle with a single part. This bounds the work per fingerprint without missing any pair.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_count,
    col,
    explode,
    posexplode,
    when,
    zeroifnull,
)

from fareguard.functions.values import collection_literal
from fareguard.llm.storage import Materializer
from fareguard.llm.tasks import Batches, make_batch_udf, map_batches

FINGERPRINT_BITS = 64

# Approximate cost of shuffling one probe, relative to verifying one candidate.
PROBE_COST = 8

# A bucket is hot, and counted exactly, when its size exceeds twice the average by more than this many fingerprints.
HOT_BUCKET_SIZE = 16


def find_hamming_pairs(
    fingerprints: DataFrame,
    distance: int,
    keep: Materializer,
    n_parts: int | None = None,
) -> DataFrame:
    """Return the pairs ``node > other`` within ``distance``, given a materialized table of distinct ``fingerprint``.

    The result may contain duplicate pairs. By default, each part has about as many possible values as there are
    fingerprints. The number of parts and all estimates affect only performance.
    """
    cooccurrence, count = _count_bit_cooccurrence(fingerprints)
    bit_groups = group_correlated_bits(
        cooccurrence,
        count,
        n_parts
        or min(distance + 1, max(2, round(FINGERPRINT_BITS / math.log2(count + 2)))),
    )
    thresholds_df = keep(_with_thresholds(fingerprints, bit_groups, count, distance))

    # The last part is the whole fingerprint.
    bit_groups = [*bit_groups, range(FINGERPRINT_BITS)]
    fingerprint, part, threshold = map(col, ("fingerprint", "part", "threshold"))
    bucket = fingerprint.bitwiseAND(_bitmask_array(bit_groups)[part])
    radii = range(distance + 1)
    flip_masks = collection_literal(
        [
            [_enumerate_flip_masks(bits, radius) for radius in radii]
            for bits in bit_groups
        ],
        "array<array<array<bigint>>>",
    )
    probes_df = (
        thresholds_df.select(
            fingerprint, posexplode("thresholds").alias("part", "threshold")
        )
        .filter(threshold >= 0)
        .withColumn("flip", explode(flip_masks[part][threshold]))
        .select(
            fingerprint.alias("node"),
            part,
            bucket.bitwiseXOR(col("flip")).alias("bucket"),
        )
    )
    # Buckets that cost more than direct lookups are never probed, so leave them out of the join.
    index_df = (
        thresholds_df.select(
            fingerprint,
            posexplode(array_append("bucket_sizes", 1)).alias("part", "size"),
        )
        .filter(col("size") <= _estimate_lookup_cost(distance))
        .select(fingerprint.alias("other"), part, bucket.alias("bucket"))
    )
    is_match = (col("node") > col("other")) & (
        bit_count(col("node").bitwiseXOR(col("other"))) <= distance
    )
    return (
        probes_df.join(index_df.hint("merge"), ["part", "bucket"])
        .filter(is_match)
        .select("node", "other")
    )


def group_correlated_bits(
    cooccurrence: np.ndarray, count: int, n_parts: int
) -> list[list[int]]:
    """Group bits greedily: seed each part with the most correlated unassigned bit, then add those most correlated with it.

    ``cooccurrence[i, j]`` is the number of fingerprints, out of ``count``, in which both bits are set.
    """
    joint_probs = cooccurrence / max(count, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    std_devs = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_correlation = (
        np.abs(covariance)
        / np.outer(std_devs, std_devs)
        * (1 - np.eye(FINGERPRINT_BITS))
    )
    unassigned = list(range(FINGERPRINT_BITS))
    bit_groups = []
    for size in map(len, np.array_split(unassigned, n_parts)):
        group = [
            unassigned.pop(
                abs_correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        bit_groups.append(sorted(group))
    return bit_groups


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's minimum-cost valid thresholds and their cost, using dynamic programming over the parts.

    ``costs[row, part, t]`` is the cost of threshold ``t``, from 0 to the distance. Threshold -1 has zero cost. Each
    threshold uses ``t + 1`` units of a budget of ``distance + 1``, which must be used in full.
    """
    n_rows, n_parts, budget = costs.shape
    costs_by_units = np.concatenate([np.zeros((n_rows, n_parts, 1)), costs], axis=2)
    min_costs = np.full((n_rows, budget + 1), np.inf)
    choices = np.zeros((n_parts, n_rows, budget + 1), np.int32)
    min_costs[:, 0] = 0
    for part in range(n_parts):
        for used in reversed(range(budget + 1)):
            candidate_costs = (
                min_costs[:, used::-1] + costs_by_units[:, part, : used + 1]
            )
            choices[part, :, used], min_costs[:, used] = candidate_costs.argmin(
                axis=1
            ), candidate_costs.min(axis=1)
    thresholds = np.zeros((n_rows, n_parts), np.int32)
    remaining = np.full(n_rows, budget)
    for part in reversed(range(n_parts)):
        chosen_units = choices[part, np.arange(n_rows), remaining]
        thresholds[:, part], remaining = chosen_units - 1, remaining - chosen_units
    return thresholds, min_costs[:, budget]


def _count_bit_cooccurrence(fingerprints: DataFrame) -> tuple[np.ndarray, int]:
    """Return the co-occurrence matrix of set bits and the total number of fingerprints."""

    def count_partition(batches: Batches) -> Iterator[list]:
        counts = np.zeros(FINGERPRINT_BITS * FINGERPRINT_BITS + 1)
        for batch in batches:
            bits = (
                batch[0].to_numpy()[:, None] >> np.arange(FINGERPRINT_BITS) & 1
            ).astype(np.float64)
            counts += np.append(bits.T @ bits, len(bits))
        yield [np.flatnonzero(counts), counts[counts > 0]]

    counts = np.zeros(FINGERPRINT_BITS * FINGERPRINT_BITS + 1)
    partial_sums_df = map_batches(fingerprints, count_partition, "cell long, n double")
    for cell, total in partial_sums_df.groupBy("cell").sum("n").collect():
        counts[cell] = total
    return counts[:-1].reshape(FINGERPRINT_BITS, FINGERPRINT_BITS), int(counts[-1])


def _with_thresholds(
    fingerprints: DataFrame, bit_groups: list[list[int]], count: int, distance: int
) -> DataFrame:
    """Add each fingerprint's ``thresholds`` and per-part ``bucket_sizes``, which are 0 unless the bucket is hot."""
    radii = range(distance + 1)
    avg_bucket_sizes = np.array([count / 2 ** len(bits) for bits in bit_groups])
    buckets_df = fingerprints.select(
        "fingerprint", posexplode(_bitmask_array(bit_groups)).alias("part", "mask")
    ).select(
        "fingerprint",
        "part",
        col("fingerprint").bitwiseAND(col("mask")).alias("bucket"),
    )
    hot_cutoffs = collection_literal(
        (HOT_BUCKET_SIZE + 2 * avg_bucket_sizes).tolist(), "array<double>"
    )
    hot_buckets_df = (
        buckets_df.groupBy("part", "bucket")
        .count()
        .filter(col("count") > hot_cutoffs[col("part")])
    )
    flip_masks = collection_literal(
        [_enumerate_flip_masks(bits, distance) for bits in bit_groups],
        "array<array<bigint>>",
    )
    counts_by_radius = [
        F.sum(when(bit_count("flip") <= radius, col("count")).otherwise(0))
        for radius in radii
    ]
    hot_counts_df = (
        hot_buckets_df.withColumn("flip", explode(flip_masks[col("part")]))
        .groupBy("part", col("bucket").bitwiseXOR(col("flip")).alias("bucket"))
        .agg(array(*counts_by_radius).alias("crowd"))
    )
    hot_count_cols = [
        zeroifnull(F.max(when(col("part") == part, col("crowd")[radius])))
        for part, radius in itertools.product(range(len(bit_groups)), radii)
    ]
    estimates_df = (
        buckets_df.join(hot_counts_df.hint("merge"), ["part", "bucket"], "left")
        .groupBy("fingerprint")
        .agg(
            array(*hot_count_cols).alias("crowds"),
            array(*hot_count_cols[:: len(radii)]).alias("bucket_sizes"),
        )
    )
    probe_counts = np.array(
        [
            [_hamming_ball_size(len(bits), radius) for radius in radii]
            for bits in bit_groups
        ]
    )
    choose_fn = partial(
        _choose_thresholds,
        probe_counts * (PROBE_COST + avg_bucket_sizes[:, None]),
        _estimate_lookup_cost(distance),
    )
    thresholds = make_batch_udf(fingerprints.sparkSession, choose_fn, "array<int>")(
        "crowds"
    )
    return estimates_df.select(
        "fingerprint", "bucket_sizes", thresholds.alias("thresholds")
    )


def _choose_thresholds(
    usual_costs: np.ndarray, lookup_cost: float, crowds: pa.Array
) -> pa.Array:
    """Choose the cheapest thresholds, falling back to direct lookups when those cost less.

    Expected candidates are the hot-bucket counts within the radius (``crowds``) plus a uniform-distribution baseline.
    """
    distance = usual_costs.shape[1] - 1
    thresholds, cost = allocate_thresholds(
        crowds.flatten().to_numpy().reshape(-1, *usual_costs.shape) + usual_costs
    )
    use_direct_lookup = cost > lookup_cost
    thresholds[use_direct_lookup] = -1
    thresholds = np.column_stack(
        [thresholds, np.where(use_direct_lookup, distance, -1)]
    ).astype(np.int32)
    return pa.FixedSizeListArray.from_arrays(thresholds.ravel(), thresholds.shape[1])


def _estimate_lookup_cost(distance: int) -> int:
    return PROBE_COST * _hamming_ball_size(FINGERPRINT_BITS, distance)


def _hamming_ball_size(n_bits: int, radius: int) -> int:
    return sum(math.comb(n_bits, n_flipped) for n_flipped in range(radius + 1))


def _bitmask(bits: Sequence[int]) -> int:
    """Return a signed long with the given bits set."""
    return sum(-(2**bit) if bit == FINGERPRINT_BITS - 1 else 2**bit for bit in bits)


def _bitmask_array(bit_groups: Sequence[Sequence[int]]) -> Column:
    return collection_literal([_bitmask(bits) for bits in bit_groups], "array<bigint>")


def _enumerate_flip_masks(bits: Sequence[int], radius: int) -> list[int]:
    """Return every XOR mask that flips at most ``radius`` of the given bits."""
    return [
        _bitmask(subset)
        for n_flipped in range(radius + 1)
        for subset in itertools.combinations(bits, n_flipped)
    ]
