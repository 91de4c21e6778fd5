"""Detect benchmark contamination in documents, tolerating changes in case and punctuation and a few edits.

The benchmark is indexed once (:mod:`fareguard.llm.qgram_search`) into files on shared storage that every task
memory-maps. Each text is normalized and hashed once, then searched against each index file. The corpus is therefore
read once and never shuffled, no item is collected or broadcast, and task memory does not grow with the benchmark.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, pmod, size, struct, xxhash64

from fareguard.functions.values import sum_or_zero
from fareguard.llm import documents as docs
from fareguard.llm.qgram_search import (
    MatchSettings,
    NormalizedTexts,
    WindowIndex,
    build_index,
    normalize,
)
from fareguard.llm.storage import mmap_arrays, save_arrays, store
from fareguard.llm.tasks import make_batch_udf, slice_texts
from fareguard.workspace import new_temp_path, ship_library

# Approximate bytes of benchmark text per index file. The file itself is about 20 times larger.
INDEXED_BYTES_PER_FILE = 6 * 2**20

_LEAKS_SCHEMA = "array<struct<item_id: bigint, start: bigint, end: bigint, edits: int>>"
_INDEX_REPORT_SCHEMA = "item_id long, text string, file string"
_TEXT_BYTES_PER_BATCH = 2**21


class BenchmarkIndex(NamedTuple):
    """The index ``files``, and the ``item_id`` and ``text`` of the items that are too short to search for."""

    files: Sequence[str]
    unsearchable: DataFrame


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Add a ``leaks`` column listing the passages that match an item of ``benchmark`` (``item_id``, ``text``).

    Each leak has the ``item_id``, the character span from ``start`` to ``end`` (exclusive) covered by its overlapping
    windows, and the minimum ``edits`` among those windows. Texts of any length are searched in full, row by row, so
    null and duplicate ids have no effect, and all input columns are preserved. Null and empty texts never match, on
    either side. An empty benchmark yields no leaks, and empty input yields no rows. Duplicate items produce one leak,
    and an item without an id is reported with a null id. :func:`index_benchmark` warns about items that are too short
    to search for.
    """
    return docs.unnest_documents(
        _with_leaks(documents, benchmark, settings), leaks=col("leaks")
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Return the documents in which :func:`find_leaks` finds no leaks, preserving all columns."""
    return docs.unnest_documents(
        _with_leaks(documents, benchmark, settings).filter(size("leaks") == 0)
    )


def index_benchmark(
    benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> BenchmarkIndex:
    """Index all benchmark items, using one task per index file.

    An item with fewer than ``q`` normalized characters, such as a bare answer, would match throughout any corpus.
    Non-empty items that short are listed in a report whose path is logged as a warning. Lower ``q`` to include them.
    """
    index_dir = new_temp_path(benchmark.sparkSession)
    items_df = benchmark.select(col("item_id").cast("bigint"), docs.text())
    n_files = (
        items_df.agg(sum_or_zero(octet_length("text"))).first()[0]
        // INDEXED_BYTES_PER_FILE
        + 1
    )
    items_by_file = (
        items_df.filter("text != ''")
        .distinct()
        .groupBy(pmod(xxhash64("item_id", "text"), lit(n_files)))
    )
    ship_library(benchmark.sparkSession)
    indexed_df = items_by_file.applyInArrow(
        lambda items: _write_index(items, index_dir, settings), _INDEX_REPORT_SCHEMA
    )
    report_df = store(indexed_df, f"{index_dir}/report")
    unsearchable_df = report_df.filter("file IS NULL").drop("file")
    if n_unsearchable := unsearchable_df.count():
        message = "%d benchmark items have under %d characters and are not searched for; see %s/report"
        logging.getLogger(__name__).warning(
            message, n_unsearchable, settings.q, index_dir
        )
    return BenchmarkIndex(
        [row.file for row in report_df.filter("file IS NOT NULL").collect()],
        unsearchable_df,
    )


def _write_index(items: pa.Table, index_dir: str, settings: MatchSettings) -> pa.Table:
    """Write one index file. Return a row for each unsearchable item, plus one row with the file path."""
    normalized = [normalize(text)[0] for text in items["text"].to_pylist()]
    item_ids = items["item_id"].combine_chunks()
    id_arrays = {
        "item_ids": item_ids.fill_null(0),
        "has_id": item_ids.is_valid().cast(pa.uint8()),
    }
    path = f"{index_dir}/{uuid.uuid4().hex}.index"
    save_arrays(path, build_index(normalized, settings) | id_arrays)
    short_items = items.select(["item_id", "text"]).filter(
        [len(item) < settings.q for item in normalized]
    )
    return pa.concat_tables(
        [short_items, pa.table({"file": [path]})], promote_options="default"
    )


@lru_cache(maxsize=2)
def _open_index(path: str) -> dict[str, np.ndarray]:
    """Memory-map an index file. Python workers are reused across tasks, so each usually maps or fetches it once."""
    return mmap_arrays(path)


def _with_leaks(
    documents: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    index_files = index_benchmark(benchmark, settings).files
    search_udf = make_batch_udf(
        documents.sparkSession,
        partial(_search_indexes, index_files, settings),
        _LEAKS_SCHEMA,
    )
    return documents.select(
        struct("*").alias("row"), search_udf(docs.text()).alias("leaks")
    )


def _search_indexes(
    index_files: Sequence[str], settings: MatchSettings, texts: pa.Array
) -> list[list[dict]]:
    matches = [{} for _ in range(len(texts))]
    for batch_slice in slice_texts(texts, _TEXT_BYTES_PER_BATCH):
        normalized, offsets = zip(*map(normalize, texts[batch_slice].to_pylist()))
        hashed = NormalizedTexts.of(normalized, settings.q)
        for arrays in map(_open_index, index_files):
            for row, item_idx, start, end, edits in (
                WindowIndex(arrays, settings).search(hashed).tolist()
            ):
                first, last = offsets[row][
                    [start - hashed.bounds[row], end - 1 - hashed.bounds[row]]
                ].tolist()
                item_id = (
                    int(arrays["item_ids"][item_idx])
                    if arrays["has_id"][item_idx]
                    else None
                )
                matches[batch_slice.start + row].setdefault(item_id, []).append(
                    (first, last + 1, edits)
                )
    return [_merge(spans_by_item) for spans_by_item in matches]


def _merge(spans_by_item: dict[int | None, list[tuple[int, int, int]]]) -> list[dict]:
    """Merge the overlapping spans of each item, and sort the resulting leaks by start offset."""
    leaks = []
    for item_id, spans in spans_by_item.items():
        leak = None
        for start, end, edits in sorted(spans):
            if leak and start <= leak["end"]:
                leak.update(end=max(end, leak["end"]), edits=min(edits, leak["edits"]))
            else:
                leaks.append(
                    leak := {
                        "item_id": item_id,
                        "start": start,
                        "end": end,
                        "edits": edits,
                    }
                )
    return sorted(
        leaks,
        key=lambda leak: (leak["start"], leak["item_id"] is None, leak["item_id"]),
    )
