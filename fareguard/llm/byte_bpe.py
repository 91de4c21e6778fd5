"""Byte-level BPE encoding and decoding from a rank file, using a two-tier lookup.

Most pre-tokens in typical text are already in the vocabulary, and a minimal perfect hash resolves these for a whole
batch at once. The rest are merged from their bytes using a linked list and a min-heap of adjacent pairs ordered by
rank. Each distinct pre-token is looked up once per batch, and each worker keeps a bounded cache of merge results.

The vocabulary is serialized with the tasks, so neither encoding nor decoding requires a shuffle.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fareguard.llm import documents as docs
from fareguard.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
    slice_by_budget,
)
from fareguard.llm.perfect_hash import PerfectHash
from fareguard.llm.pre_tokens import split_pre_tokens
from fareguard.llm.tasks import Batches, make_batch_udf, map_batches, split_batches

MAX_MERGE_CACHE_SIZE = 600_000
MAX_CACHED_PIECE_LENGTH = 48
IDS_PER_BATCH = 2**18


@dataclass(frozen=True)
class ByteVocabulary:
    """The contents of a rank file. Each line holds a Base64-encoded token and its rank, which is also its token ID."""

    definition: bytes = field(repr=False)

    @classmethod
    def from_file(cls, path: str) -> ByteVocabulary:
        """Load a rank file on the driver. Executors do not need access to it."""
        vocabulary = cls(Path(path).read_bytes())
        if sum(len(token) == 1 for token in vocabulary.ranks()) < 256:
            raise ValueError(
                f"{path} lacks some single bytes, so it cannot encode every text"
            )
        return vocabulary

    def ranks(self) -> dict[bytes, int]:
        """Return a mapping from token to rank."""
        lines = filter(None, map(bytes.split, self.definition.splitlines()))
        return {base64.b64decode(token): int(rank) for token, rank in lines}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs."""
        return _get_encoder(self).encode(texts)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes. A null list, or one with a null or unknown ID, decodes to null."""
        tokens = _build_decode_table(self)
        chunks = [pa.array([], pa.binary())]
        sizes = ids.value_lengths().fill_null(0).to_numpy()
        for row_slice in slice_by_budget(sizes, IDS_PER_BATCH):
            flat_ids = ids[row_slice].flatten()
            valid_ids = pc.if_else(
                pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens))),
                flat_ids,
                None,
            )
            chunks.append(
                pc.binary_join(
                    pa.ListArray.from_arrays(
                        sizes_to_offsets(sizes[row_slice]), tokens.take(valid_ids)
                    ),
                    b"",
                )
            )
        return pc.if_else(ids.is_valid(), pa.concat_arrays(chunks), None)


def encode_documents(
    documents_df: DataFrame, vocabulary: ByteVocabulary, decode_again: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full text. Special tokens are treated as plain text.

    Null or empty text produces an empty list. Rows are encoded independently, so null and duplicate ``doc_id`` values
    are preserved. Memory use is proportional to text length, and merging an ``n``-byte pre-token takes ``O(n log n)``
    time. Other columns are dropped, and empty input produces no rows.

    ``decode_again`` adds ``decoded`` as :func:`decode_documents` would, but without a second Python worker per task.
    """

    def encode_batches(batches: Batches):
        for batch in split_batches(batches):
            ids = vocabulary.encode(batch["text"])
            yield (
                [batch["doc_id"], ids, vocabulary.decode(ids)]
                if decode_again
                else [batch["doc_id"], ids]
            )

    schema = "doc_id long, ids array<int>" + (
        ", decoded binary" if decode_again else ""
    )
    return map_batches(
        documents_df.select(docs.doc_id(), docs.text()), encode_batches, schema
    )


def decode_documents(encoded_df: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column, replacing any existing column of that name.

    The column is binary because a truncated token sequence may end mid-character. An empty list decodes to empty
    bytes. A null list, or one with a null or unknown ID, decodes to null.
    """
    decode_udf = make_batch_udf(encoded_df.sparkSession, vocabulary.decode, "binary")
    return encoded_df.withColumn(
        "decoded", decode_udf(col("ids").try_cast("array<int>"))
    )


def byte_pair_merge(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a pre-token as token IDs by repeatedly merging the adjacent pair that forms the lowest-ranked token.

    Parts are identified by their start offset and form a doubly linked list via ``prev_start`` and ``next_start``.
    Heap entries invalidated by an earlier merge are skipped when popped (lazy deletion).
    """
    size, get_rank = len(piece), ranks.get
    prev_start = list(range(-1, size))
    next_start = list(range(1, size + 2))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if not middle or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], end))
        if (
            end < size
            and (rank := get_rank(piece[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank, start, next_start[end]))
    return [
        ranks[piece[start:end]] for start, end in zip(range(size), next_start) if end
    ]


class _Encoder:
    """BPE encoder that holds both lookup tiers and this worker's merge cache."""

    def __init__(self, vocabulary: ByteVocabulary) -> None:
        self.ranks, self.merged = vocabulary.ranks(), {}
        self.whole_tokens = PerfectHash(list(self.ranks))
        self.id_in_slot = np.array(
            [self.ranks[token] for token in self.whole_tokens.keys.to_pylist()],
            np.int32,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        pieces, text_offsets = split_pre_tokens(texts)
        encoded = pieces.dictionary_encode()
        ids, piece_offsets = get_bytes_and_offsets(
            self._look_up(encoded.dictionary).take(encoded.indices)
        )
        return pa.ListArray.from_arrays(
            piece_offsets[text_offsets] // self.id_in_slot.itemsize, ids.view(np.int32)
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the token IDs of each distinct pre-token, packed into one binary value per pre-token."""
        slots = self.whole_tokens.find(pieces)
        is_miss = pa.array(slots < 0)
        merged_ids = [
            self.merged.get(piece) or self._merge(piece)
            for piece in np.asarray(pieces.filter(is_miss))
        ]
        direct_ids = to_binary_array(self.id_in_slot[slots], np.arange(len(slots) + 1))
        return pc.replace_with_mask(
            direct_ids, is_miss, pa.array(merged_ids, direct_ids.type)
        )

    def _merge(self, piece: bytes) -> bytes:
        ids = array("i", byte_pair_merge(piece, self.ranks)).tobytes()
        # Frequent pre-tokens tend to be cached early, so evict the newer half.
        if len(self.merged) >= MAX_MERGE_CACHE_SIZE:
            self.merged = dict(islice(self.merged.items(), MAX_MERGE_CACHE_SIZE // 2))
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            self.merged[piece] = ids
        return ids


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: ByteVocabulary) -> _Encoder:
    """Return the cached encoder. Python workers are reused, so its merge cache persists across tasks."""
    return _Encoder(vocabulary)


@lru_cache(maxsize=1)
def _build_decode_table(vocabulary: ByteVocabulary) -> pa.Array:
    tokens_by_id = {rank: token for token, rank in vocabulary.ranks().items()}
    return pa.array(map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary())
