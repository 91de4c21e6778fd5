"""Approximate k-nearest-neighbour search without an all-pairs comparison.

Each pass sorts the rows by a random-projection LSH code, splits them into equal-sized blocks, and runs an exact search
within each block. Passes are repeated with new projections until the result meets the accuracy target, measured
against the exact neighbours of a sample of rows. Input that fits in one block is exact after a single pass.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from fareguard.functions.values import collection_literal
from fareguard.operators.ordering import with_row_number, top_n_per_group
from fareguard.workspace import materialize, ship_library

_PAIR_SCHEMA = "id bigint, neighbour bigint, distance double"
_SEARCH_BATCH_SIZE = 512


@dataclass(frozen=True)
class NeighbourSettings:
    """Neighbour search settings. The search stops once a ``min_accuracy`` fraction of the neighbours found for
    ``checked_rows`` sampled rows are within ``tolerance`` times the true k-th neighbour distance. It raises an error
    if that target is not met after ``max_passes``."""

    count: int = 5
    block_rows: int = 8_192
    checked_rows: int = 1_000
    tolerance: float = 1.1
    min_accuracy: float = 0.98
    max_passes: int = 200


def find_nearest_neighbours(
    points_df: DataFrame, settings: NeighbourSettings, seed: int
) -> DataFrame:
    """Return each row's nearest ``neighbour`` ids by Euclidean distance, with their 1-based rank in ``place``.

    The input must be materialized, have a unique ``id`` and a ``point``, and contain more than ``settings.count`` rows.
    """

    def search_block(block: pa.Table) -> pa.Table:
        return _search_candidates(block, block, settings.count)

    ship_library(points_df.sparkSession)
    sample = (
        points_df.orderBy(xxhash64(lit(seed), "id"))
        .limit(settings.checked_rows)
        .toArrow()
    )
    exact_df = _select_nearest_pairs(
        points_df.mapInArrow(
            partial(_search_batches, sample, settings.count), _PAIR_SCHEMA
        ),
        settings.count,
    )
    max_distances = dict(
        exact_df.groupBy("id").agg(F.max("distance") * settings.tolerance).collect()
    )

    num_rows = points_df.count()
    rng = np.random.default_rng(seed)
    neighbours_df = exact_df.limit(0)
    num_blocks = max(1, num_rows // max(settings.block_rows, settings.count + 1))
    for num_passes in itertools.count(1):
        sorted_df = with_row_number(
            _with_lsh_code(points_df, _to_point_matrix(sample), num_blocks, rng),
            ["code", "id"],
            "number",
            start=0,
        )
        blocks = sorted_df.select(
            "id", "point", expr(f"number * {num_blocks} DIV {num_rows} AS block")
        ).groupBy("block")
        pairs_df = blocks.applyInArrow(search_block, _PAIR_SCHEMA)
        neighbours_df = materialize(
            _select_nearest_pairs(
                pairs_df.union(neighbours_df.drop("place")).distinct(), settings.count
            )
        )
        sample_pairs = neighbours_df.filter(
            col("id").isin(list(max_distances))
        ).collect()
        if (
            np.mean([pair.distance <= max_distances[pair.id] for pair in sample_pairs])
            >= settings.min_accuracy
        ):
            return neighbours_df
        if num_passes == settings.max_passes:
            raise RuntimeError(
                f"The neighbours are not accurate enough after {num_passes} passes; raise block_rows"
            )


def _select_nearest_pairs(pairs_df: DataFrame, count: int) -> DataFrame:
    return top_n_per_group(pairs_df, ["id"], ["distance", "neighbour"], count)


def _with_lsh_code(
    points_df: DataFrame, sample: np.ndarray, num_blocks: int, rng: np.random.Generator
) -> DataFrame:
    """Add the LSH ``code``: one bit per random hyperplane, each of which splits the sample at its median.

    The normals are random linear combinations of the centred sample, so they favour directions of high variance.
    """
    normals = rng.normal(size=(math.ceil(math.log2(num_blocks)) + 4, len(sample))) @ (
        sample - sample.mean(axis=0)
    )
    planes = [
        {"normal": normal.tolist(), "middle": float(np.median(sample @ normal))}
        for normal in normals
    ]
    bit_expr = "aggregate(zip_with(point, plane.normal, (x, y) -> x * y), 0D, (total, term) -> total + term) > plane.middle"
    with_planes_df = points_df.withColumn(
        "code",
        collection_literal(
            planes, "array<struct<normal: array<double>, middle: double>>"
        ),
    )
    return with_planes_df.withColumn(
        "code", expr(f"transform(code, plane -> {bit_expr})")
    )


def _search_batches(
    queries: pa.Table, count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _search_candidates(
            queries, pa.Table.from_batches([batch]), count
        ).to_batches()


def _search_candidates(queries: pa.Table, candidates: pa.Table, count: int) -> pa.Table:
    """Find the nearest candidates for each query by brute force, excluding self-matches."""
    candidates = candidates.sort_by("id")
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    query_points = _to_point_matrix(queries)
    candidate_points = _to_point_matrix(candidates)
    centroid = candidate_points.mean(axis=0)
    k = min(count + 1, len(candidate_points))
    batch_results = []
    centred = candidate_points - centroid
    for start in range(0, len(query_ids), _SEARCH_BATCH_SIZE):
        query_batch = query_points[start : start + _SEARCH_BATCH_SIZE]
        distance_scores = (
            np.square(centred).sum(axis=1) - 2 * (query_batch - centroid) @ centred.T
        )
        nearest_indices = np.argpartition(distance_scores, k - 1, axis=1)[:, :k]
        distances = np.linalg.norm(
            query_batch[:, None] - candidate_points[nearest_indices], axis=2
        )
        batch_results.append(
            [
                query_ids[start : start + _SEARCH_BATCH_SIZE].repeat(k),
                candidate_ids[nearest_indices].ravel(),
                distances.ravel(),
            ]
        )
    query, neighbour, distance = map(np.concatenate, zip(*batch_results))
    return pa.table({"id": query, "neighbour": neighbour, "distance": distance}).filter(
        query != neighbour
    )


def _to_point_matrix(table: pa.Table) -> np.ndarray:
    return table["point"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
