"""Line-level deduplication: use pairwise alignment to remove blocks of lines that appear in an earlier document.

A rare line shared by two documents indicates overlap, so the later document forms a candidate pair with the earliest
one containing that line. Each pair is aligned with patience diff on line hashes, and matching blocks are removed from
the later document, including moved or repeated blocks in the alignment's gaps. Only aligned lines are ever removed.
Pairing only with the earliest document means that a cluster of duplicates costs one alignment per copy.

Frequent lines usually match by chance, but any line becomes frequent if its text is copied often enough. The shortest
runs of lines that reach the minimum block size, starting and ending at each line, therefore also generate candidate
pairs, regardless of frequency. They also anchor the alignment where there is no unique line. Long documents are aligned
in overlapping sections, so no pair shuffles or aligns more than 512 lines per side.

An aligned block too short to rule out a chance match is removed only if it is an entire document that duplicates an
earlier one. Otherwise only its boilerplate is removed: short lines that appear in many documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    get,
    greatest,
    inline,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fareguard.functions.values import with_pushdown_barrier
from fareguard.llm import documents as docs
from fareguard.llm import patience
from fareguard.llm.arrays import (
    sizes_to_offsets,
    combine_hashes,
    concat_ranges,
    find_run_starts,
    slice_by_budget,
)
from fareguard.llm.documents import DOC_KEY_COLS
from fareguard.llm.groups import salted_join
from fareguard.llm.storage import Materializer, scratch_tables, store
from fareguard.llm.tasks import Batches, map_batches

SECTION_LINES = 256
OVERLAP_LINES = 128

# Consecutive blank lines beyond this limit are collapsed into one, so that a run always fits in the section overlap.
MAX_BLANK_LINES = 4

_SECTION_KEY_COLS = [*DOC_KEY_COLS, "section"]
_WHITESPACE = " \t\v\f\r"
_RUNS_SCHEMA = "doc long, digest long, section int, start int, end int, chars long, hash long, whole boolean, new boolean"
_LINES_PER_BATCH = 2**15


@dataclass(frozen=True)
class LineDedupSettings:
    """Thresholds for line deduplication. None of them depends on corpus size.

    A line is rare if it occurs at most ``rare_count`` times. Matching blocks shorter than ``min_block_chars`` are kept,
    except for whole-document duplicates and boilerplate. A line is boilerplate if it has at least
    ``min_boilerplate_chars`` characters and its length times its document frequency reaches ``boilerplate_total_chars``.
    """

    rare_count: int = 50
    min_block_chars: int = 20
    min_boilerplate_chars: int = 4
    boilerplate_total_chars: int = 200


def remove_repeated_lines(
    documents: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Remove the lines found by :func:`find_repeated_lines`, and add ``n_lines`` and ``removed_lines`` columns.

    All rows and columns are preserved: an exact duplicate is returned with empty text, and empty input produces no
    rows. Texts are aligned in full regardless of length. Null and empty texts are unchanged, and lines repeated only
    within one document are kept. See :mod:`fareguard.llm.documents` for how null and duplicate ids are handled.
    """
    joined = _with_removed_lines(documents, settings)
    n_lines = (
        when(col("row.text") != "", F.size(_split_original_lines()))
        .otherwise(0)
        .cast("bigint")
    )
    return docs.unnest_documents(
        joined,
        text=_deduplicated_text(),
        n_lines=n_lines,
        removed_lines=coalesce("removed_lines", F.array()),
    )


def deduplicate_lines(
    documents: DataFrame,
    settings: LineDedupSettings = LineDedupSettings(),
    min_words: int = 1,
    max_lost_share: float = 1.0,
) -> DataFrame:
    """Like :func:`remove_repeated_lines`, but add no columns and drop documents with too little text remaining.

    A document that had lines removed is dropped if fewer than ``min_words`` words remain, or if the fraction of
    characters removed exceeds ``max_lost_share``.
    """
    joined = _with_removed_lines(documents, settings).withColumn(
        "left", with_pushdown_barrier(_deduplicated_text())
    )
    deduped_text = col("left")
    has_min_words = deduped_text.rlike(rf"\A(?:\s*+\S++){{{min_words}}}")
    within_loss_limit = F.length(deduped_text) >= (1 - max_lost_share) * F.length(
        "row.text"
    )
    return docs.unnest_documents(
        joined.filter(
            col("removed_lines").isNull() | (has_min_words & within_loss_limit)
        ),
        text=deduped_text,
    )


def find_repeated_lines(
    documents: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Return the key of each document with lines to remove, and their zero-based line numbers in ``removed_lines``.

    Lines are split on line feeds and compared with leading and trailing whitespace trimmed.
    """
    with scratch_tables(documents.sparkSession) as materialize:
        signatures = materialize(_compute_line_signatures(documents))
        sections = _split_into_sections(signatures)
        candidates = materialize(
            _find_candidate_pairs(signatures, settings, materialize)
        )
        sources = sections.select(
            struct(*_SECTION_KEY_COLS).alias("source"),
            col("hashes").alias("source_hashes"),
        )
        matched_sources = materialize(
            candidates.groupBy("source")
            .agg(count("*").alias("size"))
            .join(sources.hint("merge"), "source")
        )
        pairs = salted_join(
            candidates.join(sections.hint("merge"), _SECTION_KEY_COLS),
            matched_sources,
            ["source"],
            _SECTION_KEY_COLS,
        )
        alignment_input = pairs.select(
            *DOC_KEY_COLS, "hashes", "source_hashes", "anchors", "lengths", "numbers"
        )
        removed_lines = map_batches(
            alignment_input,
            partial(_align_sections, patience.align, settings),
            "doc long, digest long, line int",
        )
        return store(
            removed_lines.groupBy(*DOC_KEY_COLS).agg(
                sort_array(collect_set("line")).alias("removed_lines")
            )
        )


def _compute_line_signatures(documents: DataFrame) -> DataFrame:
    """Compute each document's line ``hashes``, ``lengths`` and ``numbers``, the last with a trailing end sentinel."""
    trimmed_lines = transform(
        split(docs.text(), "\n"), lambda line: btrim(line, lit(_WHITESPACE))
    )
    hashed_lines = transform(
        trimmed_lines,
        lambda line: struct(
            xxhash64(line).alias("hash"), F.length(line).alias("chars")
        ),
    )
    lines = col("lines")
    line_numbers = col("numbers")

    def is_within_blank_limit(line_number: Column) -> Column:
        recent_chars = sum(
            get(lines, line_number - lag)["chars"] for lag in range(MAX_BLANK_LINES + 2)
        )
        return ~recent_chars.eqNullSafe(0)

    retained_numbers = F.slice(line_numbers, 1, F.size(line_numbers) - 1)
    return (
        documents.select(*docs.doc_key_columns(), hashed_lines.alias("lines"))
        .dropDuplicates(DOC_KEY_COLS)
        .withColumn(
            "numbers", F.filter(sequence(lit(0), F.size(lines)), is_within_blank_limit)
        )
        .withColumn(
            "hashes",
            transform(
                retained_numbers,
                lambda n, i: xxhash64(lines[n]["hash"], line_numbers[i + 1] - n),
            ),
        )
        .withColumn("lengths", transform(retained_numbers, lambda n: lines[n]["chars"]))
        .drop("lines")
    )


def _split_into_sections(signatures: DataFrame) -> DataFrame:
    """Explode each document's line signatures into one row per section, including the overlap on both sides."""

    def build_section(section_index: Column) -> Column:
        start = _overlap_start(section_index)
        n_lines = (section_index + 1) * SECTION_LINES + OVERLAP_LINES - start
        slice_sizes = {"hashes": n_lines, "lengths": n_lines, "numbers": n_lines + 1}
        slices = [
            F.slice(name, start + 1, size).alias(name)
            for name, size in slice_sizes.items()
        ]
        return struct(section_index.alias("section"), *slices)

    section_indices = sequence(
        lit(0), ((F.size("hashes") - 1) / SECTION_LINES).cast("int")
    )
    return signatures.select(
        *DOC_KEY_COLS, inline(transform(section_indices, build_section))
    )


def _overlap_start(section_index: Column) -> Column:
    return greatest(section_index * SECTION_LINES - OVERLAP_LINES, lit(0))


def _find_candidate_pairs(
    signatures: DataFrame, settings: LineDedupSettings, materialize: Materializer
) -> DataFrame:
    """Pair each section with the earlier ``source`` sections it shares lines with, and flatten each pair's ``anchors``."""
    runs = map_batches(signatures, partial(_hash_runs, settings), _RUNS_SCHEMA)
    runs = runs.withColumn("place", col("start") - _overlap_start(col("section")))
    first_occurrence = F.min(struct(*_SECTION_KEY_COLS, "place")).alias("first")
    run_stats = runs.groupBy("hash").agg(
        first_occurrence, count("*").alias("size"), count_if("new").alias("holders")
    )
    duplicate_runs = salted_join(
        runs, materialize(run_stats.filter("size > 1")), ["hash"], _SECTION_KEY_COLS
    ).filter("doc > first.doc")
    chars = col("chars")
    total_chars = col("chars") * col("holders")
    is_boilerplate = (chars >= settings.min_boilerplate_chars) & (
        total_chars >= settings.boilerplate_total_chars
    )
    is_anchor = (chars >= settings.min_block_chars) | col("whole") | is_boilerplate
    anchor = when(is_anchor, F.array("place", "first.place", col("end") - col("start")))
    return (
        duplicate_runs.filter(is_anchor | (col("size") <= settings.rare_count))
        .groupBy(*_SECTION_KEY_COLS, col("first").dropFields("place").alias("source"))
        .agg(flatten(sort_array(collect_list(anchor))).alias("anchors"))
    )


def _hash_runs(settings: LineDedupSettings, batches: Batches) -> Iterator[list]:
    for batch in batches:
        line_counts = batch["hashes"].value_lengths().to_numpy()
        for doc_slice in slice_by_budget(line_counts, _LINES_PER_BATCH):
            chunk, doc_offsets = batch[doc_slice], sizes_to_offsets(
                line_counts[doc_slice]
            )
            line_hashes = chunk["hashes"].flatten().to_numpy().view(np.uint64)
            char_offsets = sizes_to_offsets(chunk["lengths"].flatten().to_numpy())
            starts, ends, is_whole_doc = _find_line_runs(
                char_offsets, doc_offsets, settings.min_block_chars
            )
            doc_indices, run_lengths = (
                doc_offsets.searchsorted(starts, "right") - 1,
                ends - starts,
            )
            positions = concat_ranges(np.zeros_like(run_lengths), run_lengths)
            positional_hashes = combine_hashes(
                line_hashes[starts.repeat(run_lengths) + positions]
                + positions.view(np.uint64),
                np.uint64(0),
            )
            run_hashes = combine_hashes(
                np.add.reduceat(positional_hashes, sizes_to_offsets(run_lengths)[:-1]),
                is_whole_doc,
            ).view(np.int64)
            # Flag one occurrence of each run per document, so that repeats do not inflate its document frequency.
            sort_order = np.lexsort((run_hashes, doc_indices))
            is_first = np.zeros(len(run_hashes), bool)
            is_first[
                sort_order[
                    find_run_starts(doc_indices[sort_order], run_hashes[sort_order])
                ]
            ] = True
            local_starts = starts - doc_offsets[doc_indices]
            chars = char_offsets[ends] - char_offsets[starts]
            doc_keys = [chunk[name].take(doc_indices) for name in DOC_KEY_COLS]
            yield [
                *doc_keys,
                local_starts // SECTION_LINES,
                local_starts,
                local_starts + run_lengths,
                chars,
                run_hashes,
                is_whole_doc,
                is_first,
            ]


def _find_line_runs(
    char_offsets: np.ndarray, doc_offsets: np.ndarray, min_chars: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end indices of the line runs to hash, and a mask of short whole-document runs.

    The runs are each non-blank line, the shortest runs of at least ``min_chars`` that start or end at such a line, and
    each non-blank document shorter than ``min_chars``. ``char_offsets`` holds the number of characters before each
    line, and ``doc_offsets`` the number of lines before each document.
    """
    nonblank_lines = np.diff(char_offsets).nonzero()[0]
    short_lines = nonblank_lines[
        char_offsets[nonblank_lines + 1] - char_offsets[nonblank_lines] < min_chars
    ]
    doc_indices = np.tile(doc_offsets.searchsorted(short_lines, "right") - 1, 2)
    starts = np.append(
        short_lines,
        char_offsets.searchsorted(char_offsets[short_lines + 1] - min_chars, "right")
        - 1,
    )
    ends = np.append(
        char_offsets.searchsorted(char_offsets[short_lines] + min_chars),
        short_lines + 1,
    )
    in_bounds = (starts >= doc_offsets[doc_indices]) & (
        ends <= doc_offsets[doc_indices + 1]
    )
    doc_chars = np.diff(char_offsets[doc_offsets])
    short_docs = ((doc_chars > 0) & (doc_chars < min_chars)).nonzero()[0]
    starts = np.concatenate(
        [doc_offsets[short_docs], nonblank_lines, starts[in_bounds]]
    )
    ends = np.concatenate(
        [doc_offsets[short_docs + 1], nonblank_lines + 1, ends[in_bounds]]
    )
    return starts, ends, np.arange(len(starts)) < len(short_docs)


def _align_sections(
    aligner: Callable[..., list[patience.Block]],
    settings: LineDedupSettings,
    batches: Batches,
) -> Iterator[list]:
    """Align each pair of sections and yield the line numbers to remove from the later one."""
    for batch in batches:
        row_indices, removed_lines = [], []
        for row_index, arrays in enumerate(zip(*batch.columns[len(DOC_KEY_COLS) :])):
            hashes, source_hashes, flat_anchors, lengths, line_numbers = (
                array.values.to_numpy().tolist() for array in arrays
            )
            anchors = list(
                zip(flat_anchors[::3], flat_anchors[1::3], flat_anchors[2::3])
            )
            for start, _, n_lines in aligner(hashes, source_hashes, anchors):
                spans = [(start, start + n_lines)]
                if sum(lengths[start : start + n_lines]) < settings.min_block_chars:
                    # Any anchor inside a block this short is either boilerplate or a whole document.
                    spans = [
                        (pos, pos + length)
                        for pos, _, length in anchors
                        if start <= pos <= start + n_lines - length
                    ]
                for span_start, span_end in spans:
                    removed_lines += range(
                        line_numbers[span_start], line_numbers[span_end]
                    )
            row_indices += [row_index] * (len(removed_lines) - len(row_indices))
        if row_indices:
            yield [
                batch["doc"].take(row_indices),
                batch["digest"].take(row_indices),
                removed_lines,
            ]


def _with_removed_lines(documents: DataFrame, settings: LineDedupSettings) -> DataFrame:
    return docs.nest_documents(documents).join(
        find_repeated_lines(documents, settings).hint("merge"), DOC_KEY_COLS, "left"
    )


def _split_original_lines() -> Column:
    return split(col("row.text").cast("string"), "\n")


def _deduplicated_text() -> Column:
    """Return an expression for the text with its ``removed_lines`` dropped."""

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(
            sequence(lit(0), F.size(lines) - 1), "removed_lines"
        )
        return array_join(transform(line_numbers, lambda n: lines[n]), "\n")

    # Wrap the lines in a single-element array so that the text is split once rather than once per remaining line.
    return when(col("removed_lines").isNull(), col("row.text")).otherwise(
        transform(F.array(_split_original_lines()), join_remaining_lines)[0]
    )
