"""Exact substring deduplication: remove long passages that occur in an earlier document, using seed-and-extend.

For each window of ``min_words`` words, the n-gram of ``anchor_words`` words with the smallest hash is selected as its
*anchor* (winnowing: Schleimer, Wilkerson and Aiken, 2003). Identical windows select the same anchor, and adjacent
windows usually do. Each occurrence of a shared anchor is a *seed*. A seed is joined only to the anchor's earliest
occurrence, avoiding an all-pairs join, and the match is extended word by word in both directions.

Two documents can match around an anchor even though its earliest occurrence has a different context. Windows left
unresolved by the extension therefore go through a second pass that uses the whole window as the anchor. This finds
every duplicate and keeps the cost linear, regardless of how many documents share an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    make_valid_utf8,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fareguard.llm import documents as docs
from fareguard.llm.arrays import (
    find_run_starts,
    compute_rolling_hashes,
    compute_word_hashes,
)
from fareguard.llm.documents import DOC_KEY_COLS
from fareguard.llm.groups import salted_join
from fareguard.llm.storage import Materializer, scratch_tables, store
from fareguard.llm.tasks import Batches, make_batch_udf, map_batches, split_batches

_SEEDS_SCHEMA = (
    "doc long, digest long, anchor long, position int, before string, after string"
)
_WINDOWS_PER_BATCH = 2**16


@dataclass(frozen=True)
class SubstringDedupSettings:
    """Settings for removing duplicate passages of at least ``min_words`` words.

    A larger ``anchor_words`` produces more seeds with shorter contexts. It does not affect the result.
    """

    min_words: int = 50
    anchor_words: int = 32

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words <= self.min_words:
            raise ValueError("anchor_words must be from 1 to min_words")

    @property
    def slack(self) -> int:
        """Number of words in a window that are outside its anchor."""
        return self.min_words - self.anchor_words


def remove_repeated_passages(
    documents_df: DataFrame, settings: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from each document's ``text``.

    The removed spans are listed in ``repeats`` and their total word count is in ``n_removed``. Each word is removed
    with its trailing whitespace; the rest of the text is preserved. Null, empty and short texts are unchanged. See
    :mod:`fareguard.llm.documents` for how null and duplicate ids are handled. Each text is processed by a single task,
    regardless of length. All rows and columns are retained, and empty input returns no rows.
    """
    remove_spans_udf = make_batch_udf(
        documents_df.sparkSession, _remove_spans, "string"
    )
    repeats = coalesce("repeats", array())
    return docs.unnest_documents(
        docs.nest_documents(documents_df).join(
            find_repeats(documents_df, settings).hint("merge"), DOC_KEY_COLS, "left"
        ),
        text=remove_spans_udf(
            make_valid_utf8(col("row.text").cast("string")), "repeats"
        ),
        repeats=repeats,
        n_removed=aggregate(
            repeats,
            lit(0).cast("bigint"),
            lambda acc, span: acc + span.end - span.start,
        ),
    )


def find_repeats(
    documents_df: DataFrame, settings: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Return the key and ``repeats`` (maximal ``[start, end)`` word spans) of each document with duplicate passages.

    A word is part of a repeat if it is covered by a window whose word sequence also occurs in an earlier document.
    """
    with scratch_tables(documents_df.sparkSession) as materialize:
        seeds_df = materialize(_find_seeds(documents_df, settings, materialize))
        matches_df = materialize(_extend_seeds(seeds_df, settings, materialize))
        position = col("position")
        spans_df = matches_df.filter("is_repeat").select(
            *DOC_KEY_COLS,
            position - col("left"),
            position + settings.anchor_words + col("right"),
        )
        return store(
            _merge_spans(
                spans_df.union(
                    _match_unresolved_windows(matches_df, settings, materialize)
                ).toDF(*DOC_KEY_COLS, "start", "end")
            )
        )


def winnow(
    words: list[bytes], settings: SubstringDedupSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each anchor's hash, its position, and the index of the first window that selects it."""
    if len(words) < settings.min_words:
        return (np.zeros(0, np.int64),) * 3
    hashes = compute_rolling_hashes(
        compute_word_hashes(words), settings.anchor_words
    ).view(np.int64)
    windows = sliding_window_view(hashes, settings.slack + 1)
    batch_argmins = [
        windows[i : i + _WINDOWS_PER_BATCH].argmin(axis=1)
        for i in range(0, len(windows), _WINDOWS_PER_BATCH)
    ]
    anchor_positions = np.concatenate(batch_argmins) + np.arange(len(windows))
    first_windows = find_run_starts(anchor_positions)
    return (
        hashes[anchor_positions[first_windows]],
        anchor_positions[first_windows],
        first_windows,
    )


def _find_seeds(
    documents_df: DataFrame, settings: SubstringDedupSettings, materialize: Materializer
) -> DataFrame:
    """Return each occurrence of an anchor shared by multiple rows, with its windows' words ``before`` and ``after`` it."""

    def extract_anchors(batches: Batches) -> Iterator[list]:
        for batch in split_batches(batches):
            doc_anchors = [
                np.unique(winnow(text.as_py().split(), settings)[0])
                for text in batch["text"]
            ]
            yield [
                np.repeat(
                    batch["holder"].to_numpy(),
                    [len(anchors) for anchors in doc_anchors],
                ),
                np.concatenate(doc_anchors),
            ]

    def extract_seeds(batches: Batches) -> Iterator[list]:
        for batch in split_batches(batches, 2**20):
            seeds = []
            for doc, digest, text, shared_anchors in zip(*batch.columns):
                key, words = (doc.as_py(), digest.as_py()), text.as_py().split()
                seeds += [
                    (*key, *seed)
                    for seed in _iter_seeds_with_context(
                        words, set(shared_anchors.values.to_numpy().tolist()), settings
                    )
                ]
            if seeds:
                yield [list(column) for column in zip(*seeds)]

    texts_df = documents_df.select(
        *docs.doc_key_columns(), docs.text().cast("binary")
    ).withColumn("holder", xxhash64(*DOC_KEY_COLS))
    anchors_df = materialize(
        map_batches(
            texts_df.select("holder", "text"),
            extract_anchors,
            "holder long, anchor long",
        )
    )
    shared_anchors_df = materialize(
        anchors_df.groupBy("anchor").agg(count("*").alias("size")).filter("size > 1")
    )
    candidates_df = (
        salted_join(anchors_df, shared_anchors_df, ["anchor"], ["holder"])
        .groupBy("holder")
        .agg(collect_set("anchor"))
    )
    return map_batches(
        texts_df.join(materialize(candidates_df).hint("merge"), "holder").drop(
            "holder"
        ),
        extract_seeds,
        _SEEDS_SCHEMA,
    )


def _iter_seeds_with_context(
    words: list[bytes], shared_anchors: set[int], settings: SubstringDedupSettings
) -> Iterator[tuple]:
    anchors, positions, starts = (column.tolist() for column in winnow(words, settings))
    ends = [*(start + settings.min_words - 1 for start in starts[1:]), len(words)]
    for anchor, position, start, end in zip(anchors, positions, starts, ends):
        if anchor in shared_anchors:
            before = words[start:position]
            after = words[position + settings.anchor_words : end]
            yield anchor, position, b" ".join(reversed(before)), b" ".join(after)


def _extend_seeds(
    seeds_df: DataFrame, settings: SubstringDedupSettings, materialize: Materializer
) -> DataFrame:
    """Match each seed against its anchor's earliest occurrence. ``left`` and ``right`` are the match lengths in words,
    and ``open`` lists the unresolved windows that extend beyond the match."""
    first_occurrence = F.min(
        struct(*DOC_KEY_COLS, "position", "before", "after")
    ).alias("source")
    sources_df = materialize(
        seeds_df.groupBy("anchor").agg(first_occurrence, count("*").alias("size"))
    )
    joined_df = salted_join(
        seeds_df, sources_df, ["anchor"], [*DOC_KEY_COLS, "position"]
    ).withColumns(
        {
            "words_before": _split_context_words(col("before")),
            "words_after": _split_context_words(col("after")),
        }
    )
    before, after, left, right = map(
        col, ("words_before", "words_after", "left", "right")
    )
    slack = settings.slack

    def build_window(n_before: Column) -> Column:
        """Return the start and context hash of the window with ``n_before`` words before the anchor."""
        context_hash = xxhash64(
            n_before, F.slice(before, 1, n_before), F.slice(after, 1, slack - n_before)
        )
        return struct(
            (col("position") - n_before).alias("start"), context_hash.alias("flanks")
        )

    anchor_offsets = sequence(slack - size(after), size(before))
    return joined_df.withColumns(
        {
            "left": _common_prefix_length("before"),
            "right": _common_prefix_length("after"),
        }
    ).select(
        *DOC_KEY_COLS,
        "anchor",
        "position",
        left,
        right,
        ((col("doc") > col("source.doc")) & (left + right >= slack)).alias("is_repeat"),
        transform(
            F.filter(
                anchor_offsets, lambda n_before: ~n_before.between(slack - right, left)
            ),
            build_window,
        ).alias("open"),
    )


def _split_context_words(context: Column) -> Column:
    """Split a context string into words, nearest to the anchor first."""
    return array_remove(split(context, " "), "")


def _common_prefix_length(side: str) -> Column:
    """Return the length, in words, of the common prefix of the seed's and the source's context on ``side``."""
    seed_words = col(f"words_{side}")
    source_context = col(f"source.{side}")
    is_equal = array_append(
        zip_with(
            seed_words,
            _split_context_words(source_context),
            lambda x, y: x.eqNullSafe(y),
        ),
        False,
    )
    return when(col(side) == source_context, size(seed_words)).otherwise(
        array_position(is_equal, False).cast("int") - 1
    )


def _match_unresolved_windows(
    matches_df: DataFrame, settings: SubstringDedupSettings, materialize: Materializer
) -> DataFrame:
    """Return the spans of unresolved windows that also occur in an earlier document.

    The earlier occurrence is always unresolved too, so only unresolved windows need to be compared.
    """
    windows_df = matches_df.select(*DOC_KEY_COLS, "anchor", inline("open"))
    join_keys = ["anchor", "flanks"]
    window_stats_df = windows_df.groupBy(*join_keys).agg(
        F.min("doc").alias("earliest"), count("*").alias("size")
    )
    joined_df = salted_join(
        windows_df,
        materialize(window_stats_df.filter("size > 1")),
        join_keys,
        [*DOC_KEY_COLS, "start"],
    )
    return joined_df.filter("doc > earliest").select(
        *DOC_KEY_COLS, "start", col("start") + settings.min_words
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping and adjacent spans."""
    window_spec = Window.partitionBy(*DOC_KEY_COLS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.distinct()
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("repeat", count_if("after_gap").over(window_spec))
        .groupBy(*DOC_KEY_COLS, "repeat")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*DOC_KEY_COLS)
        .agg(sort_array(collect_list("span")).alias("repeats"))
    )


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    deduplicated_texts = []
    for text, spans in zip(
        texts.filter(repeats.is_valid()).cast(pa.binary()),
        repeats.drop_null().to_pylist(),
    ):
        text_bytes = np.frombuffer(text.as_buffer(), np.uint8)
        is_space = np.append(
            True, (text_bytes == 32) | ((text_bytes >= 9) & (text_bytes <= 13))
        )
        word_starts = np.append(
            np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text_bytes)
        )
        parts = np.split(
            text_bytes,
            word_starts[
                [
                    boundary
                    for span in spans
                    for boundary in (span["start"], span["end"])
                ]
            ],
        )
        deduplicated_texts.append(b"".join(parts[::2]))
    return pc.replace_with_mask(
        texts, repeats.is_valid(), pa.array(deduplicated_texts, texts.type)
    )
