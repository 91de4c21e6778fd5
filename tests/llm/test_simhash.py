import itertools
import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from fareguard.llm import hamming_join, jobs
from fareguard.llm.groups import connected_components, salted_join
from fareguard.llm.hamming_join import (
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_pairs,
)
from fareguard.llm.simhash import drop_near_duplicates
from fareguard.llm.storage import store
from tests.llm.corpora import (
    ASCII_LOWERCASE_TABLE,
    age,
    create_dataframe,
    huge_text,
    make_edge_case_documents,
    random_text,
    read_table_rows,
    words,
    write_table,
)
from tests.support import assert_same_rows


def reference_simhash(text):
    tokens = words((text or "").translate(ASCII_LOWERCASE_TABLE))
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    """Return all (larger, smaller) pairs of signed fingerprints within the given Hamming distance."""
    fingerprints = np.array(fingerprints, np.int64)
    within_distance = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= max_distance
    )
    return {
        (int(fingerprints[i]), int(fingerprints[j]))
        for i, j in np.argwhere(
            within_distance & (fingerprints[:, None] > fingerprints)
        )
    }


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def propagate_min_labels(labels, edges):
    """Propagate the minimum label along the edges until convergence."""
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b], key=age)
    return labels


def make_clustered_fingerprints():
    """Generate a dense cluster of fingerprints, a group sharing a 40-bit prefix, and isolated pairs."""
    rng = random.Random(9)

    def flip_random_bits(fingerprint, positions, max_flips):
        return fingerprint ^ sum(
            1 << bit for bit in rng.sample(positions, rng.randint(0, max_flips))
        )

    center = rng.getrandbits(64)
    prefix_base = rng.getrandbits(64)
    isolated = [rng.getrandbits(64) for _ in range(200)]
    clustered = [flip_random_bits(center, range(64), 4) for _ in range(1200)] + [
        flip_random_bits(prefix_base, range(24), 9) for _ in range(900)
    ]
    return sorted(
        {
            to_signed_int64(fp)
            for fp in clustered
            + isolated
            + [flip_random_bits(fp, range(64), 4) for fp in isolated]
        }
    )


def test_allocate_thresholds_finds_minimum_cost_valid_allocation():
    costs = np.random.default_rng(0).exponential(size=(200, 3, 4)).cumsum(axis=2) ** 3
    thresholds, min_costs = allocate_thresholds(costs)
    valid_allocations = [
        allocation
        for allocation in itertools.product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    for cost_table, selected, cost in zip(costs, thresholds, min_costs):
        total_costs = {
            allocation: sum(
                cost_table[part, t] for part, t in enumerate(allocation) if t >= 0
            )
            for allocation in valid_allocations
        }
        assert (
            total_costs[tuple(selected)]
            == pytest.approx(cost)
            == pytest.approx(min(total_costs.values()))
        )


def test_groups_correlated_bits_together():
    rng = np.random.default_rng(1)
    bits = (
        rng.integers(2, size=(3000, 2))[:, np.arange(64) % 2]
        ^ (rng.random((3000, 64)) < 0.2)
    ).astype(float)
    assert sorted(group_correlated_bits(bits.T @ bits, 3000, 2)) == [
        list(range(0, 64, 2)),
        list(range(1, 64, 2)),
    ]


@pytest.mark.parametrize(("distance", "parts"), [(2, None), (2, 2), (3, 4), (0, None)])
def test_hamming_pairs_match_brute_force(spark, distance, parts):
    fingerprints = make_clustered_fingerprints()
    fingerprints_df = store(
        spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint long")
    )
    assert set(
        map(
            tuple, find_hamming_pairs(fingerprints_df, distance, store, parts).collect()
        )
    ) == find_near_duplicate_pairs(fingerprints, distance)


def test_fingerprints_skewed_in_every_part_probe_neighbors(spark, monkeypatch):
    monkeypatch.setattr(hamming_join, "PROBE_COST", 0.05)
    fingerprints = make_clustered_fingerprints()
    stored_dfs = []
    fingerprints_df = store(
        spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint long")
    )
    pairs_df = find_hamming_pairs(
        fingerprints_df, 2, lambda df: stored_dfs.append(store(df)) or stored_dfs[-1]
    )
    assert set(map(tuple, pairs_df.collect())) == find_near_duplicate_pairs(
        fingerprints, 2
    )
    allocations = {tuple(row.thresholds) for row in stored_dfs[0].collect()}
    assert {(-1, -1, -1, 2), (0, 0, 0, -1)} < allocations


def test_connected_components_handles_long_chains_and_hubs(spark):
    nodes = random.Random(4).sample(range(-5000, 5000), 1200)
    edges = [
        *itertools.pairwise(nodes[:60]),
        *((nodes[60], node) for node in nodes[61:1198]),
        tuple(nodes[1198:]),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "node long, other long"), store
    ).collect()
    assert_same_rows(
        actual, propagate_min_labels({node: node for node in nodes}, edges).items()
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(9000).selectExpr("id", "if(id % 2 = 0, -1, id) AS key")
    joined_df = salted_join(
        skewed_df,
        store(skewed_df.groupBy("key").count().toDF("key", "size")),
        ["key"],
        ["id"],
    )
    partition_sizes = [
        size
        for _, size in joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 2500


def test_sample_and_edge_case_documents_match_reference(spark, small_dir, tmp_path):
    base_words = random_text("drifting", 1500).split()
    shifted_rows = [
        (
            5000 + step,
            " ".join(base_words[4 * step :] + random_text("tail", 4 * step).split()),
        )
        for step in range(40)
    ]
    rows = [
        *read_table_rows(small_dir, "documents"),
        *shifted_rows,
        *make_edge_case_documents(),
        (8000, huge_text()),
    ]
    fingerprints, canonical_ids = [reference_simhash(text) for _, text in rows], {}
    for (doc_id, _), fp in sorted(
        zip(rows, fingerprints), key=lambda pair: age(pair[0][0])
    ):
        canonical_ids.setdefault(to_signed_int64(fp), doc_id)
    canonical_ids = propagate_min_labels(
        canonical_ids, find_near_duplicate_pairs(list(canonical_ids), 2)
    )
    expected = {
        row: (row[0], f"{fp:016x}", canonical_ids[to_signed_int64(fp)])
        for row, fp in zip(rows, fingerprints)
    }
    assert_same_rows(
        jobs.near_duplicates(spark, write_table(tmp_path, "documents", rows)).collect(),
        expected.values(),
    )


def test_keeps_one_row_per_near_duplicate_group(spark, tmp_path):
    text = random_text("original", 3000)
    rows = [(3, text), (3, text), (5, text.replace("k", "K") + " end")]
    documents_df = create_dataframe(
        spark,
        tmp_path,
        [
            *rows,
            (None, text),
            (None, "alone"),
            (8, None),
            (7, ""),
            (9, random_text(1, 99)),
        ],
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id").collect(), [(3,), (None,), (7,), (9,)]
    )
