"""Shuffle the columns of NumPy tables into numbered buckets through Spark, as compressed payloads.

If every table emitted a payload for every bucket, the payload count would grow quadratically with the data and each
payload would be tiny. A table is therefore split into at most ``fan_out`` payloads. When there are more buckets than
that, the shuffle runs in multiple stages: a payload is first routed to a bucket range, where it is merged with others
and split again. This keeps payloads large at any scale.

In the shuffled rows, ``address`` is the bucket id and ``parcel`` is the payload.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from fareguard.llm.arrays import find_run_starts
from fareguard.llm.tasks import Batches, map_batches, split_batches
from fareguard.llm.word_ids import pack, unpack

MAX_BUFFER_BYTES = 2**22

_PAYLOAD_SCHEMA = "address long, parcel binary"

TableGenerator = Callable[[Batches], Iterable[np.ndarray]]


@dataclass(frozen=True)
class Partitioner:
    """Partitions table columns into ``n_addresses`` buckets by ``address_of``, compacting each payload with ``tidy``."""

    address_of: Callable[[np.ndarray], np.ndarray]
    n_addresses: int
    tidy: Callable[[np.ndarray], np.ndarray]
    fan_out: int

    def send(self, df: DataFrame, generate_tables: TableGenerator) -> DataFrame:
        """Run ``generate_tables`` on each partition of ``df`` and split its output into ``(address, parcel)`` rows."""
        range_sizes = [1]
        while range_sizes[-1] * self.fan_out < self.n_addresses:
            range_sizes.append(range_sizes[-1] * self.fan_out)
        payloads = map_batches(
            df, partial(self._cut, generate_tables, range_sizes.pop()), _PAYLOAD_SCHEMA
        )
        while range_sizes:
            payloads = map_batches(
                colocate_by_bucket(payloads),
                partial(self._cut, pooled, range_sizes.pop()),
                _PAYLOAD_SCHEMA,
            )
        return payloads

    def _cut(
        self, generate_tables: TableGenerator, range_size: int, batches: Batches
    ) -> Iterator[list]:
        compressor = zstandard.ZstdCompressor(1)
        for table in generate_tables(batches):
            groups = dict(group_indices_by_key(self.address_of(table) // range_size))
            yield [
                list(groups),
                [
                    pack(self.tidy(table.take(indices, axis=1)), compressor)
                    for indices in groups.values()
                ],
            ]


def colocate_by_bucket(payloads: DataFrame) -> DataFrame:
    """Colocate payloads by bucket, while still allowing Spark to split a skewed bucket across tasks."""
    return payloads.hint("rebalance", "address").sortWithinPartitions("address")


def pooled(batches: Batches) -> Iterator[np.ndarray]:
    """Merge payloads into size-bounded tables, each from a single bucket. The input must be sorted by bucket."""
    for batch in split_batches(batches, MAX_BUFFER_BYTES, "parcel"):
        for _, tables in iter_buckets([batch]):
            yield np.hstack(list(tables))


def iter_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """Yield each bucket id with its lazily deserialized payloads. The input must be sorted by bucket."""
    rows = itertools.chain.from_iterable(
        zip(batch["address"].to_pylist(), batch["parcel"]) for batch in batches
    )
    for bucket, group in itertools.groupby(rows, lambda row: row[0]):
        yield bucket, (unpack(payload.as_py()) for _, payload in group)


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct key with the indices where it occurs, in ascending order."""
    order = (
        lexicographic_argsort(keys[None])
        if (keys[1:] < keys[:-1]).any()
        else np.arange(len(keys))
    )
    starts = find_run_starts(keys[order])
    return zip(keys[order[starts]].tolist(), np.split(order, starts[1:]))


def sum_by_key(table: np.ndarray) -> np.ndarray:
    """Group columns by all rows except the last and sum the last row. The result is sorted by key."""
    table = table.take(lexicographic_argsort(table[:-1]), axis=1)
    starts = find_run_starts(*table[:-1])
    return append_row(
        table[:-1].take(starts, axis=1),
        np.add.reduceat(table[-1], starts, dtype=np.uint64),
    )


def append_row(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Append a row of non-negative values to an unsigned table, widening its dtype only if necessary."""
    return np.vstack([table, values.astype(np.min_scalar_type(values.max(initial=0)))])


def lexicographic_argsort(rows: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the columns by the first row, then the second, and so on.

    Sorting values is much faster than argsort, so each pass packs the index and as many rows as fit into a 64-bit key.
    """
    indices, order = np.arange(rows.shape[1]), None
    index_bits = len(indices).bit_length()
    pending = [(row, int(row.max(initial=0)).bit_length()) for row in rows]
    while pending:
        keys = indices.astype(np.uint64)
        used_bits = index_bits
        while pending and (used_bits == index_bits or used_bits + pending[-1][1] <= 64):
            row, bits = pending.pop()
            keys |= (row if order is None else row[order]).astype(
                np.uint64
            ) << np.uint64(used_bits)
            used_bits += bits
        keys.sort()
        permutation = keys.view(np.int64) & 2**index_bits - 1
        order = permutation if order is None else order[permutation]
    return order
