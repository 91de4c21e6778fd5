"""Encode a corpus as blocks of word ids, using a distributed vocabulary that is never collected or broadcast.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token, the empty string. Each block
is dictionary-encoded, so only its distinct words are joined with the vocabulary and frequent words do not become
hot keys.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    posexplode,
)

from fareguard.llm import documents as docs
from fareguard.llm.arrays import sizes_to_offsets, split_words
from fareguard.llm.storage import Materializer
from fareguard.llm.tasks import Batches, map_batches, split_batches
from fareguard.operators.ordering import with_row_number

END = ""

# Additive smoothing for the unigram model, applied to every word including the unknown word.
PSEUDOCOUNT = 0.1

TASKS_PER_BLOCK = 4

_BLOCK_SCHEMA = "block long, doc_ids array<bigint>, learnt array<boolean>, lengths array<bigint>, tokens binary"
_SHAPE_HEADER = struct.Struct("<BB")


@dataclass(frozen=True, eq=False)
class Unigrams:
    """Run-length encoded word counts. Ids are in descending count order; ``sizes[i]`` ids share ``counts[i]``.

    A corpus of N tokens has fewer than sqrt(2N) distinct counts, so this stays small for any corpus.
    """

    counts: np.ndarray
    sizes: np.ndarray

    @property
    def unknown_id(self) -> int:
        """The id of all out-of-vocabulary words, equal to the vocabulary size."""
        return int(self.sizes.sum())

    @property
    def token_count(self) -> int:
        """The total number of tokens counted."""
        return int(self.counts @ self.sizes)

    @property
    def probabilities(self) -> np.ndarray:
        """The word probability for each distinct count, then for the unknown word. Sums to one over all words."""
        return (np.append(self.counts, 0) + PSEUDOCOUNT) / (
            self.token_count + PSEUDOCOUNT * (self.unknown_id + 1)
        )

    def steps_of(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the index into ``probabilities`` for each word id."""
        return self.sizes.cumsum().searchsorted(word_ids, "right")


def split_into_blocks(
    documents_df: DataFrame, is_training: Column, block_bytes: int
) -> DataFrame:
    """Tokenize documents into blocks of whole documents, whose ``tokens`` index into the block's own ``words``.

    ``counts`` holds each word's frequency in the documents where ``is_training`` is true. Materialize the result
    before reading it more than once.
    """

    def tokenize_batches(batches: Batches) -> Iterator[list]:
        for batch_index, batch in enumerate(split_batches(batches, block_bytes)):
            distinct_words, codes, offsets = split_words(pc.ascii_lower(batch["text"]))
            tokens = np.insert(codes + 1, offsets[1:], 0)
            lengths = np.diff(offsets) + 1
            words = pa.concat_arrays(
                [pa.array([END], distinct_words.type), distinct_words]
            )
            counts = np.bincount(
                tokens[np.repeat(np.asarray(batch["learnt"]), lengths)],
                minlength=len(words),
            )
            document_arrays = map(one_list, (batch["doc_id"], batch["learnt"], lengths))
            block_id = TaskContext.get().partitionId() << 32 | batch_index
            yield [
                [block_id],
                *document_arrays,
                [pack(tokens[None])],
                one_list(words),
                one_list(counts),
            ]

    input_df = documents_df.select(
        docs.doc_id(), coalesce(is_training, lit(False)).alias("learnt"), docs.text()
    )
    return map_batches(
        input_df,
        tokenize_batches,
        f"{_BLOCK_SCHEMA}, words array<string>, counts array<int>",
    )


def build_vocabulary(blocks_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Return each ``word`` with a positive ``count`` and its zero-based ``id``, assigned by descending frequency."""
    block_counts_df = blocks_df.select(inline(arrays_zip("words", "counts"))).filter(
        "counts > 0"
    )
    word_counts_df = block_counts_df.groupBy(col("words").alias("word")).agg(
        F.sum("counts").alias("count")
    )
    return with_row_number(
        materialize(word_counts_df), [desc("count"), "word"], "id", start=0
    )


def collect_unigrams(vocabulary_df: DataFrame) -> Unigrams:
    """Collect the number of words with each distinct count to the driver."""
    histogram = (
        vocabulary_df.groupBy("count")
        .agg(count("*").alias("size"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    return Unigrams(histogram["count"].to_numpy(), histogram["size"].to_numpy())


def apply_vocabulary(
    blocks_df: DataFrame,
    vocabulary_df: DataFrame,
    unigrams: Unigrams,
    materialize: Materializer,
) -> DataFrame:
    """Map ``tokens`` to word ids, and add each document's ``known`` token count and unigram ``base_scores``."""

    def encode_block(block: pa.Table, id_mapping: pa.Table) -> pa.Table:
        codes = unpack(block["tokens"][0].as_py())[0].astype(np.int64)
        code_to_id = np.full(
            codes.max() + 1,
            unigrams.unknown_id,
            np.min_scalar_type(unigrams.unknown_id),
        )
        code_to_id[id_mapping["code"].to_numpy()] = id_mapping["id"].to_numpy()
        doc_starts = sizes_to_offsets(block["lengths"][0].values.to_numpy())[:-1]
        tokens = code_to_id[codes]
        known_counts = np.add.reduceat(
            tokens < unigrams.unknown_id, doc_starts, dtype=np.int64
        )
        scores = np.add.reduceat(
            np.log10(unigrams.probabilities)[unigrams.steps_of(code_to_id)][codes],
            doc_starts,
        )
        updated_cols = {
            "tokens": [pack(tokens[None])],
            "known": one_list(known_counts),
            "base_scores": one_list(scores),
        }
        return pa.table(dict(zip(block.column_names, block.columns)) | updated_cols)

    block_words_df = blocks_df.select(
        col("block").alias("owner"), posexplode("words").alias("code", "word")
    )
    # Keep the end token even if it is out of vocabulary, so every block has a matching row in the cogroup.
    id_mapping_df = materialize(
        block_words_df.join(
            vocabulary_df.select("word", "id").hint("shuffle_hash"), "word", "left"
        )
        .filter("id IS NOT NULL OR code = 0")
        .select("owner", "code", coalesce("id", lit(unigrams.unknown_id)).alias("id"))
    )
    # Blocks are few and large, so hashing them into fewer partitions would cause heavy skew.
    num_partitions = TASKS_PER_BLOCK * max(blocks_df.count(), 1)
    partitioned_df = blocks_df.drop("words", "counts").repartition(
        num_partitions, "block"
    )
    cogrouped = partitioned_df.groupBy("block").cogroup(
        id_mapping_df.repartition(num_partitions, "owner").groupBy("owner")
    )
    return cogrouped.applyInArrow(
        encode_block, f"{_BLOCK_SCHEMA}, known array<bigint>, base_scores array<double>"
    )


def one_list(values: pa.Array | np.ndarray) -> pa.Array:
    """Wrap the values in a single-row Arrow list array."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def pack(
    matrix: np.ndarray, compressor: zstandard.ZstdCompressor | None = None
) -> bytes:
    """Compress a 2-D array of non-negative integers, splitting each row into byte planes encoded one at a time."""
    dtype = np.min_scalar_type(matrix.max()).newbyteorder("<")
    planes = (
        np.ascontiguousarray(matrix, dtype)
        .view(np.uint8)
        .reshape(*matrix.shape, -1)
        .transpose(0, 2, 1)
    )
    stream = (compressor or zstandard.ZstdCompressor(1)).compressobj(planes.size)
    chunks = []
    for plane in planes.reshape(-1, matrix.shape[1]):
        chunks += [
            stream.compress(plane.tobytes()),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join(
        [_SHAPE_HEADER.pack(len(matrix), dtype.itemsize), *chunks, stream.flush()]
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of :func:`pack` into the narrowest unsigned dtype that holds its values."""
    num_rows, itemsize = _SHAPE_HEADER.unpack_from(packed)
    planes = np.frombuffer(
        zstandard.decompress(packed[_SHAPE_HEADER.size :]), np.uint8
    ).reshape(num_rows, itemsize, -1)
    return (
        np.stack(list(planes.transpose(1, 0, 2)), axis=2)
        .reshape(num_rows, -1)
        .view(f"<u{itemsize}")
    )
