"""Pack tokenized documents into training sequences with an island-model grouping genetic algorithm.

Chunks are hash-partitioned into pools of a few thousand, each a representative sample of the corpus and an independent
bin-packing problem. Every pool has several islands, which Spark evolves in parallel. Between epochs, a shuffle migrates
each island's best packings to the next island in its pool. After the last epoch, each pool's best packing is selected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    desc,
    explode,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fareguard.llm import documents as docs
from fareguard.llm.arrays import concat_ranges
from fareguard.llm.bin_evolution import Island
from fareguard.llm.groups import get_shuffle_partitions
from fareguard.llm.storage import scratch_tables, store
from fareguard.llm.tasks import Batches, map_batches, split_batches
from fareguard.llm.tokenizing import DocumentTokenizer, ids_crc32
from fareguard.workspace import ship_library

_PACKINGS_SCHEMA = "pool long, island int, lengths array<int>, place int, bin_count int, fullness long, bins array<int>"
_COPIES_PER_ROW = 10_000


@dataclass(frozen=True)
class PackingSettings:
    """Sequence length and search parameters. Even an optimal packing wastes half a sequence per pool on average."""

    capacity: int = 2048
    pool_pieces: int = 4000
    islands: int = 3
    population: int = 4
    migrants: int = 1
    epochs: int = 3
    children_per_epoch: int = 20
    seed: int = 0


def pack_documents(
    documents: DataFrame,
    tokenizer: DocumentTokenizer,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Assign every token of every document to a sequence; see :func:`chunk_documents` and :func:`pack_chunks`.

    Null or empty text produces one chunk containing only the end-of-text token. Null ids are preserved, duplicate rows
    are packed once per occurrence, and other columns are ignored. Empty input produces an empty result.
    """
    with scratch_tables(documents.sparkSession) as materialize:
        return pack_chunks(
            materialize(chunk_documents(documents, tokenizer, settings.capacity)),
            settings,
        )


def chunk_documents(
    documents: DataFrame, tokenizer: DocumentTokenizer, capacity: int
) -> DataFrame:
    """Tokenize documents into chunks, splitting only those longer than ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (the chunk index), ``start``, ``length`` and ``ids_crc32``.
    """

    def chunk_batches(batches: Batches) -> Iterator[list]:
        for batch in split_batches(batches):
            token_ids, offsets = tokenizer.encode(batch["text"])
            counts = -(-np.diff(offsets) // capacity)
            row_idx = np.repeat(np.arange(len(batch)), counts)
            chunk_idx = concat_ranges(np.zeros_like(counts), counts)
            starts = offsets[row_idx] + chunk_idx * capacity
            ends = np.minimum(starts + capacity, offsets[row_idx + 1])
            checksums = [
                ids_crc32(token_ids[start:end])
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
            yield [
                batch["doc_id"].take(row_idx),
                chunk_idx,
                chunk_idx * capacity,
                ends - starts,
                checksums,
            ]

    texts = documents.select(docs.doc_id(), docs.text())
    return map_batches(
        texts,
        chunk_batches,
        "doc_id long, piece int, start long, length long, ids_crc32 long",
    )


def pack_chunks(
    chunks: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Add ``sequence_id`` and a contiguous ``offset`` to each chunk. ``length`` must be between 1 and the capacity.

    ``chunks`` is scanned twice. The result is deterministic regardless of row order or partitioning.
    """
    spark = chunks.sparkSession
    pool_count = max(1, math.ceil(chunks.count() / settings.pool_pieces))
    ship_library(spark)
    with scratch_tables(spark) as materialize:
        pools = materialize(_partition_into_pools(chunks, pool_count))
        best_packings = _find_best_packings(
            pools.select("pool", col("members.length").alias("lengths")), settings
        )
        packed = pools.join(best_packings, "pool").select(
            "pool", inline(arrays_zip("members", "bins"))
        )
        bin_window = Window.partitionBy("pool", "bins").orderBy(desc("members"))
        offset = F.sum("members.length").over(
            bin_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        packed = packed.select(
            "pool", "bins", "members.row", zeroifnull(offset).alias("offset")
        )
        return store(
            docs.unnest_documents(
                packed,
                sequence_id=shiftleft("pool", 32) + col("bins"),
                offset=col("offset"),
            )
        )


def _partition_into_pools(chunks: DataFrame, pool_count: int) -> DataFrame:
    """Hash-partition chunks into pools of ``members``, longest first. Duplicate rows are salted to avoid skew."""
    row_counts = chunks.select(struct("*").alias("row")).groupBy("row").count()
    salt_start = explode(sequence(lit(1), "count", lit(_COPIES_PER_ROW)))
    salt = explode(
        sequence("first", least("count", col("first") + (_COPIES_PER_ROW - 1)))
    )
    member = struct(col("row.length").cast("int").alias("length"), "row")
    return (
        row_counts.withColumn("first", salt_start)
        .withColumn("copy", salt)
        .groupBy(pmod(xxhash64("row", "copy"), lit(pool_count)).alias("pool"))
        .agg(sort_array(collect_list(member), asc=False).alias("members"))
    )


def _find_best_packings(pools: DataFrame, settings: PackingSettings) -> DataFrame:
    """Evolve all islands and return the bin assignments (``bins``) of each pool's best packing."""
    islands = explode(sequence(lit(0), lit(settings.islands - 1))).alias("island")
    packings = pools.select(
        "pool", islands, "lengths", lit(None).cast("array<int>").alias("bins")
    )
    for epoch in range(settings.epochs):
        if epoch:
            island = col("island")
            next_island = (col("island") + 1) % settings.islands
            targets = when(
                col("place") < settings.migrants, array(island, next_island)
            ).otherwise(array(island))
            packings = packings.withColumn("island", explode(targets))
        packings = _run_epoch(packings, settings, epoch)
    sort_key = struct("bin_count", -col("fullness"), "island")
    return (
        packings.filter("place = 0")
        .groupBy("pool")
        .agg(min_by("bins", sort_key).alias("bins"))
    )


def _run_epoch(packings: DataFrame, settings: PackingSettings, epoch: int) -> DataFrame:
    def evolve(table: pa.Table) -> pa.Table:
        return _evolve_island(settings, epoch, table)

    # Islands are small but CPU-intensive, so repartition explicitly to stop AQE from coalescing partitions by size.
    repartitioned = packings.repartition(
        get_shuffle_partitions(packings.sparkSession), "pool", "island"
    )
    return repartitioned.groupBy("pool", "island").applyInArrow(
        evolve, _PACKINGS_SCHEMA
    )


def _evolve_island(settings: PackingSettings, epoch: int, table: pa.Table) -> pa.Table:
    """Run one epoch on one island and return one row per packing, best first. Only the first row has ``lengths``."""
    pool_id = table["pool"][0].as_py()
    island_id = table["island"][0].as_py()
    lengths = table["lengths"].drop_null()[0].values.to_numpy()
    island = Island(
        lengths,
        settings.capacity,
        settings.population,
        seed=(settings.seed, pool_id, island_id, epoch),
    )
    island.settle([bins.values.to_numpy() for bins in table["bins"].drop_null()])
    island.breed(settings.children_per_epoch)
    population_size = len(island.population)
    return pa.table(
        {
            "pool": np.full(population_size, pool_id, np.int64),
            "island": np.full(population_size, island_id, np.int32),
            "lengths": [lengths, *[None] * (population_size - 1)],
            "place": np.arange(population_size, dtype=np.int32),
            "bin_count": np.array(
                [len(packing.loads) for packing in island.population], np.int32
            ),
            "fullness": [packing.fullness for packing in island.population],
            "bins": [packing.bins.astype(np.int32) for packing in island.population],
        }
    )
