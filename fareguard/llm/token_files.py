"""Read and write a tokenized corpus as compressed binary files, sorted by ascending ``doc_id``.

The folder contains ``frequencies.arrow``, the frequency table shared by all blocks; ``blocks/*.rans``, one file per id
range; and ``index``, a Parquet table recording each block's location and the documents and tokens it contains. The
index is written last, so a folder without it is incomplete, and any file it does not list is a failed task's orphan.

Each block contains whole documents and can be decoded independently. All numbers are little-endian::

    "RANS", u32 documents, u64 tokens, u32 segments, u32 lanes, u64 words
    i64 doc_id[documents], u32 length[documents], u8 id_is_null[documents]
    u64 state[segments][lanes], u64 position[segments], u32 crc32_of_ids[segments]
    u32 word[words]
    u32 crc32 of all bytes above
"""

from __future__ import annotations

import itertools
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from fareguard.llm import documents as docs
from fareguard.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
)
from fareguard.llm.rans import EncodedTokens, CorruptBlockError, FrequencyTable
from fareguard.llm.storage import (
    create_file,
    mmap_arrays,
    open_file,
    save_arrays,
    scratch_tables,
    store,
)
from fareguard.llm.tasks import Batches, map_batches, split_batches
from fareguard.llm.tokenizing import DocumentTokenizer, get_id_dtype
from fareguard.operators.ordering import with_running_totals
from fareguard.sources import files

BLOCK_TOKENS = 2**20

_MAGIC = b"RANS"
_HEADER = struct.Struct("<4sIQIIQ")
_BLOCK_INDEX_SCHEMA = "part int, block int, file string, at long, bytes long, first_id long, last_id long, tokens long"


def write_token_files(
    documents_df: DataFrame,
    tokenizer: DocumentTokenizer,
    folder: str,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Tokenize all documents into ``folder``, which must not already contain a complete corpus, and return the index.

    A null or empty text is stored as just the end id, and a very long text produces an oversized block. Null ids are
    preserved and sorted last. Rows with duplicate ids are all stored, ordered by a hash of their tokens. Empty input
    produces an empty index. Other columns are ignored.
    """
    spark = documents_df.sparkSession
    id_count = tokenizer.id_count
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds token files")

    def tokenize(batches: Batches) -> Iterator[list]:
        for batch in split_batches(batches):
            yield [batch["doc_id"], to_binary_array(*tokenizer.encode(batch["text"]))]

    with scratch_tables(spark) as materialize:
        tokens_df = materialize(
            map_batches(
                documents_df.select(docs.doc_id(), docs.text()),
                tokenize,
                "doc_id long, ids binary",
            )
        )
        freq_table = FrequencyTable.from_counts(_count_ids(tokens_df, id_count))
        save_arrays(
            f"{folder}/frequencies.arrow",
            {"frequencies": freq_table.frequencies.astype(np.uint32)},
        )
        sorted_df = tokens_df.withColumn(
            "row", xxhash64("_metadata.file_name", "_metadata.row_index")
        ).orderBy(asc_nulls_last("doc_id"), xxhash64("ids"), "row")
        blocks_df = materialize(
            map_batches(
                sorted_df,
                partial(_write_partition_file, folder, block_tokens),
                _BLOCK_INDEX_SCHEMA,
            )
        )
        running_totals_df = with_running_totals(
            blocks_df, [], ["part", "block"], ["tokens"]
        )
        start_offset = (col("tokens_so_far") - col("tokens")).alias("start")
        return store(
            running_totals_df.select(*blocks_df.columns, start_offset),
            f"{folder}/index",
        )


def read_token_files(
    spark: SparkSession, folder: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``ids`` (little-endian uint32 bytes).

    If an inclusive ``id_range`` is given, only the blocks and segments containing those documents are decoded. Corrupt
    files raise :class:`CorruptBlockError` in the task that reads them.
    """
    folder = files.qualify_path(spark, folder)
    index_df = spark.read.parquet(f"{folder}/index")
    if id_range:
        index_df = index_df.filter(
            (col("last_id") >= id_range[0]) & (col("first_id") <= id_range[1])
        )
    n_partitions = max(spark.sparkContext.defaultParallelism, index_df.count() // 16)
    blocks_df = index_df.select("file", "at", "bytes", "start").repartition(
        n_partitions, "start"
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(blocks_df, partial(_read_blocks, folder, id_range), schema)


def _count_ids(tokens_df: DataFrame, id_count: int) -> np.ndarray:
    """Count the occurrences of each token id. The result has the size of the tokenizer's vocabulary."""

    def count_partition(batches: Batches) -> Iterator[list]:
        counts = np.zeros(id_count, np.int64)
        for batch in split_batches(batches, column="ids"):
            counts += np.bincount(
                get_bytes_and_offsets(batch["ids"])[0].view(get_id_dtype(id_count)),
                minlength=id_count,
            )
        yield [np.flatnonzero(counts), counts[counts > 0]]

    totals = (
        map_batches(tokens_df.select("ids"), count_partition, "id long, n long")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(id_count, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _load_frequency_table(folder: str) -> FrequencyTable:
    return FrequencyTable(mmap_arrays(f"{folder}/frequencies.arrow")["frequencies"])


def _write_partition_file(
    folder: str, block_tokens: int, batches: Batches
) -> Iterator[list]:
    """Write a sorted partition to a file unique to this task attempt, and yield the index rows for its blocks."""
    freq_table = _load_frequency_table(folder)
    partition_id = TaskContext.get().partitionId()
    dtype = get_id_dtype(len(freq_table.frequencies))
    file_name = f"blocks/{partition_id:06d}-{uuid.uuid4().hex}.rans"
    blocks = split_batches(batches, block_tokens * dtype.itemsize, "ids")
    index_rows = []
    first_block = next(blocks, None)
    if first_block is None:
        return
    with create_file(f"{folder}/{file_name}") as stream:
        for block_number, block in enumerate(itertools.chain([first_block], blocks)):
            id_bytes, offsets = get_bytes_and_offsets(block["ids"])
            encoded = freq_table.encode(id_bytes.view(dtype))
            packed = _pack_block(
                block["doc_id"], np.diff(offsets) // dtype.itemsize, encoded
            )
            id_stats = pc.min_max(block["doc_id"]).as_py()
            index_rows.append(
                (
                    partition_id,
                    block_number,
                    file_name,
                    stream.tell(),
                    len(packed),
                    id_stats["min"],
                    id_stats["max"],
                    encoded.count,
                )
            )
            stream.write(packed)
    yield [list(column) for column in zip(*index_rows)]


def _read_blocks(
    folder: str, id_range: tuple[int, int] | None, batches: Batches
) -> Iterator[list]:
    freq_table = _load_frequency_table(folder)
    for block in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder}/{block['file']}") as stream:
            doc_ids, lengths, encoded = _unpack_block(
                stream.read_at(block["bytes"], block["at"])
            )
        start, stop = 0, len(lengths)
        if id_range:
            non_null_ids = doc_ids.drop_null().to_numpy()
            start = non_null_ids.searchsorted(id_range[0])
            stop = non_null_ids.searchsorted(id_range[1], "right")
        offsets = sizes_to_offsets(lengths)[start : stop + 1]
        if start < stop:
            token_ids = to_binary_array(
                freq_table.decode(encoded, offsets[0], offsets[-1]).astype(
                    "<u4", copy=False
                ),
                offsets - offsets[0],
            )
            yield [
                doc_ids[start:stop],
                block["start"] + offsets[:-1],
                np.diff(offsets),
                token_ids,
            ]


def _block_layout(
    n_documents: int, n_segments: int, n_lanes: int, n_words: int
) -> list[tuple[str, int]]:
    """Return the dtype and length of each array in a block."""
    per_document = [("<i8", n_documents), ("<u4", n_documents), ("?", n_documents)]
    return [
        *per_document,
        ("<u8", n_segments * n_lanes),
        ("<u8", n_segments),
        ("<u4", n_segments),
        ("<u4", n_words),
    ]


def _pack_block(
    doc_ids: pa.Array, lengths: np.ndarray, encoded: EncodedTokens
) -> bytes:
    sizes = (*encoded.states.shape, len(encoded.words))
    arrays = [doc_ids.fill_null(0), lengths, doc_ids.is_null(), *encoded[1:]]
    parts = [
        np.asarray(array).astype(dtype).tobytes()
        for array, (dtype, _) in zip(arrays, _block_layout(0, *sizes))
    ]
    body = b"".join([_HEADER.pack(_MAGIC, len(lengths), encoded.count, *sizes), *parts])
    return body + zlib.crc32(body).to_bytes(4, "little")


def _unpack_block(packed: bytes) -> tuple[pa.Array, np.ndarray, EncodedTokens]:
    if (
        not packed.startswith(_MAGIC)
        or zlib.crc32(packed[:-4]).to_bytes(4, "little") != packed[-4:]
    ):
        raise CorruptBlockError("A block does not match its checksum")
    _, n_documents, n_tokens, n_segments, n_lanes, n_words = _HEADER.unpack_from(packed)
    arrays, offset = [], _HEADER.size
    for dtype, length in _block_layout(n_documents, n_segments, n_lanes, n_words):
        arrays.append(np.frombuffer(packed, dtype, length, offset).copy())
        offset += arrays[-1].nbytes
    doc_ids, lengths, is_null, states, *rest = arrays
    return (
        pa.array(doc_ids, mask=is_null),
        lengths,
        EncodedTokens(n_tokens, states.reshape(n_segments, n_lanes), *rest),
    )
