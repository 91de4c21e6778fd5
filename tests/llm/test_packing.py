import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareguard.llm import jobs
from fareguard.llm.bin_evolution import UNASSIGNED_BIN, Island
from fareguard.llm.packing import PackingSettings, pack_chunks
from tests.llm.corpora import (
    token_checksum,
    huge_text,
    make_edge_case_documents,
    read_table_rows,
    reference_token_ids,
    write_table,
)
from tests.support import assert_same_rows


def count_sequences(packed_rows, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert [0, *itertools.accumulate(lengths[:-1])] == list(offsets) and sum(
            lengths
        ) <= capacity
    return len(sequences)


def best_fit_decreasing(lengths, capacity):
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (free for free in free_capacities if free >= length), default=None
        )
        if best_fit is not None:
            free_capacities.remove(best_fit)
        free_capacities.append((best_fit or capacity) - length)
    return len(free_capacities)


def fewest_bins(lengths, capacity, loads=()):
    """Return the optimal bin count by brute force, trying each item in every bin it fits and in a new bin."""
    if not lengths:
        return len(loads)
    item, *rest = lengths
    candidate_loads = {
        (*loads[:i], load + item, *loads[i + 1 :])
        for i, load in enumerate(loads)
        if load + item <= capacity
    }
    return min(
        fewest_bins(rest, capacity, next_loads)
        for next_loads in [*candidate_loads, (*loads, item)]
    )


def test_genetic_algorithm_usually_finds_optimum_missed_by_best_fit_decreasing():
    rng, extra_bins = random.Random(1), []
    cases = ([rng.randint(18, 52) for _ in range(9)] for _ in itertools.count())
    hard_cases = (
        case
        for case in cases
        if sum(case) <= 300 < 100 * best_fit_decreasing(case, 100)
    )
    for lengths in itertools.islice(
        (case for case in hard_cases if fewest_bins(case, 100) == 3), 20
    ):
        island = Island(np.array(sorted(lengths, reverse=True)), 100, size=8, seed=[0])
        island.settle([])
        island.breed(200)
        extra_bins.append(len(island.population[0].loads) - 3)
    assert set(extra_bins) <= {0, 1} and extra_bins.count(0) >= 15


@given(st.lists(st.integers(1, 100), min_size=1, max_size=60))
@settings(deadline=None, database=None)
def test_offspring_assign_each_item_once_within_capacity(lengths):
    island = Island(np.array(sorted(lengths, reverse=True)), 100, size=4, seed=[0])
    island.settle([])
    offspring = [
        island.cross(*parents)
        for parents in itertools.product(island.population, repeat=2)
    ]
    island.breed(10)
    for bins, loads in [*offspring, *island.population]:
        assert UNASSIGNED_BIN not in bins and 0 < loads.min() <= loads.max() <= 100
        assert np.array_equal(np.bincount(bins, island.lengths), loads)
    assert (
        island.fewest_bins
        <= len(island.population[0].loads)
        <= best_fit_decreasing(lengths, 100)
    )


def test_fitter_migrant_ranks_first_in_island_population():
    island = Island(np.array([5, 4, 3, 3, 3, 2]), 10, size=2, seed=[0])
    optimal_assignment = np.array([0, 1, 0, 1, 1, 0])
    island.settle([np.array([0, 0, 1, 1, 1, 2]), np.arange(6), optimal_assignment])
    assert [len(packing.loads) for packing in island.population] == [2, 3]


def test_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError, match="from 1 to 10"):
        Island(np.array([11]), 10, size=1, seed=[0])


def test_genetic_algorithm_beats_best_fit_decreasing_regardless_of_partitioning(spark):
    rng = random.Random(3)
    lengths = [rng.randint(250, 500) for _ in range(400)]
    chunks_df = spark.createDataFrame(
        list(enumerate(lengths)), "doc_id long, length long"
    )
    options = PackingSettings(capacity=1000)
    packed_rows, repartitioned_rows = (
        pack_chunks(df, options).collect()
        for df in (chunks_df, chunks_df.repartition(3))
    )
    assert count_sequences(packed_rows, 1000) < best_fit_decreasing(lengths, 1000) - 3
    assert_same_rows(packed_rows, repartitioned_rows)


def test_identical_rows_are_distributed_across_pools(spark):
    chunks_df = spark.range(30_000).selectExpr("7 AS doc_id", "512 AS length")
    packed_rows = pack_chunks(
        chunks_df, PackingSettings(pool_pieces=3000, epochs=1)
    ).collect()
    pool_sizes = np.bincount([row.sequence_id >> 32 for row in packed_rows])
    assert len(packed_rows) == 30_000 and pool_sizes.max() < 3500
    assert count_sequences(packed_rows, 2048) < 7500 + len(pool_sizes)


def test_packs_every_token_of_edge_case_documents_exactly_once(
    spark, tiny_dir, tmp_path
):
    rows = [
        *read_table_rows(tiny_dir, "documents"),
        *make_edge_case_documents(),
        (9100, "a " * 2047),
        (9101, "a " * 2048),
    ]
    rows.append((9102, huge_text()))
    packed_rows = jobs.packed_sequences(
        spark, write_table(tmp_path, "documents", rows)
    ).collect()
    expected = []
    for doc_id, text in rows:
        token_ids = reference_token_ids(jobs.PACKING_TOKENIZER, text)
        for chunk_index, start in enumerate(range(0, len(token_ids), 2048)):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(token_ids[start : start + 2048]),
                    token_checksum(token_ids[start : start + 2048]),
                )
            )
    assert_same_rows([row[:5] for row in packed_rows], expected)
    assert (
        count_sequences(packed_rows, 2048)
        <= math.ceil(sum(row.length for row in packed_rows) / 2048) + 1
    )
