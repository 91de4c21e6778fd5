"""Exact term counts per document group, using fixed-width digests instead of term strings as shuffle keys.

Each slice of documents is pre-aggregated map-side, so it emits a term once regardless of frequency. The counts are
then shuffled without any text. Text is aggregated only once, as the minimum and maximum term of each digest: if they
are equal, that is the digest's term; otherwise there is a hash collision and the digest is split into numbered variants.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from fareguard.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    find_run_starts,
    split_words,
)
from fareguard.llm.storage import Materializer, scratch_tables
from fareguard.llm.tasks import Batches, map_batches, split_batches
from fareguard.operators.lookup import lookup_join

COUNT_SLICE_BYTES = 16 * 2**20

_DIGEST_KEY_COLS = ["scope", "digest"]
_TERM_KEY_COLS = [*_DIGEST_KEY_COLS, "variant"]
_PARTIAL_COUNTS_SCHEMA = "scope long, term string, n_documents long, scope_count long, groups array<bigint>, counts array<bigint>"

# Byte lookup table: lowercase A-Z, keep a-z and non-ASCII bytes, and map everything else to a space.
_LOWERCASE_ASCII = bytes(range(128)).lower()
_BYTE_NORMALIZATION_TABLE = np.array(
    [
        *(byte if chr(byte).isalpha() else ord(" ") for byte in _LOWERCASE_ASCII),
        *range(128, 256),
    ],
    np.uint8,
)


class TermCounts(NamedTuple):
    """``vocabulary`` holds the ``scope``, ``term_id``, ``term`` and ``scope_count`` of each retained term. ``counts``
    has one row per term and ``group`` it occurs in, with the same columns except ``term``, plus the group's ``count``.
    """

    vocabulary: DataFrame
    counts: DataFrame


def count_terms(
    df: DataFrame, min_documents: int, digest_bits: int, materialize: Materializer
) -> TermCounts:
    """Count terms in a DataFrame with a ``text`` column, a numeric ``group`` id and the group's numeric ``scope`` id.

    A term is a sequence of ASCII letters and non-ASCII characters, with A-Z lowercased. Each scope retains the terms
    that occur in at least ``min_documents`` of its rows. Lowering ``digest_bits`` causes more hash collisions to
    resolve but does not affect the counts.
    """
    with scratch_tables(df.sparkSession) as materialize_temp:
        partial_counts_df = materialize_temp(
            map_batches(
                df.select("scope", "group", "text"),
                _compute_partial_counts,
                _PARTIAL_COUNTS_SCHEMA,
            )
        )
        digest = shiftrightunsigned(xxhash64("term"), 64 - digest_bits)
        partial_counts_df = partial_counts_df.withColumns(
            {"digest": digest, "variant": lit(0)}
        )
        digests_df = materialize_temp(
            _aggregate_frequent_digests(partial_counts_df, min_documents)
        )

        terms_df, collisions_df = digests_df.filter(
            ~col("is_shared")
        ), digests_df.filter("is_shared").select(*_DIGEST_KEY_COLS)
        if not collisions_df.isEmpty():
            colliding_terms_df = (
                lookup_join(partial_counts_df, collisions_df, _DIGEST_KEY_COLS)
                .select(*_DIGEST_KEY_COLS, "term")
                .distinct()
            )
            variant = row_number().over(
                Window.partitionBy(*_DIGEST_KEY_COLS).orderBy("term")
            )
            variants_df = materialize_temp(
                colliding_terms_df.withColumn("variant", variant)
            )
            partial_counts_df = lookup_join(
                partial_counts_df.drop("variant"),
                variants_df,
                [*_DIGEST_KEY_COLS, "term"],
                "left",
            ).fillna(0, ["variant"])
            terms_df = terms_df.union(
                _aggregate_frequent_digests(
                    partial_counts_df.filter("variant > 0"), min_documents
                )
            )
        vocabulary_df = materialize(
            terms_df.drop("is_shared").withColumn(
                "term_id", monotonically_increasing_id()
            )
        )

        exploded_df = partial_counts_df.select(
            *_TERM_KEY_COLS,
            inline(arrays_zip("groups", "counts")).alias("group", "count"),
        )
        group_counts_df = exploded_df.groupBy(*_TERM_KEY_COLS, "group").agg(
            F.sum("count").alias("count")
        )
        counts_df = materialize(
            group_counts_df.join(
                vocabulary_df.drop("term").hint("shuffle_hash"), _TERM_KEY_COLS
            ).drop("digest", "variant")
        )
    return TermCounts(vocabulary_df.drop("digest", "variant"), counts_df)


def _aggregate_frequent_digests(
    partial_counts_df: DataFrame, min_documents: int
) -> DataFrame:
    """Aggregate partial counts by digest and keep the digests that reach ``min_documents``.

    Filtering before resolving collisions is safe: if a digest is below the threshold, so is each of its terms.
    """
    totals_df = partial_counts_df.groupBy(*_TERM_KEY_COLS).agg(
        F.min("term").alias("term"),
        (F.min("term") != F.max("term")).alias("is_shared"),
        F.sum("n_documents").alias("n_documents"),
        F.sum("scope_count").alias("scope_count"),
    )
    return totals_df.filter(col("n_documents") >= min_documents).drop("n_documents")


def _compute_partial_counts(batches: Batches) -> Iterator[list]:
    """Yield partial counts with one row per slice, scope and term.

    A single sort of packed (term, document) keys gives the document, group and scope counts.
    """
    for batch in split_batches(batches, COUNT_SLICE_BYTES):
        batch = batch.sort_by([("scope", "ascending"), ("group", "ascending")])
        text_bytes, text_offsets = get_bytes_and_offsets(batch["text"])
        distinct_terms, codes, word_offsets = split_words(
            to_binary_array(_BYTE_NORMALIZATION_TABLE[text_bytes], text_offsets).view(
                pa.large_string()
            )
        )
        occurrences = np.sort(
            codes.astype(np.int64) << 32
            | np.arange(len(batch)).repeat(np.diff(word_offsets))
        )

        doc_starts = find_run_starts(occurrences)
        term_codes = occurrences[doc_starts] >> 32
        row_indices = occurrences[doc_starts] & 0xFFFFFFFF
        scopes = batch["scope"].to_numpy()[row_indices]
        groups = batch["group"].to_numpy()[row_indices]
        group_starts, scope_starts = find_run_starts(
            term_codes, scopes, groups
        ), find_run_starts(term_codes, scopes)
        group_counts, scope_counts = (
            np.diff(doc_starts[starts], append=len(occurrences))
            for starts in (group_starts, scope_starts)
        )
        list_offsets = np.append(
            group_starts.searchsorted(scope_starts), len(group_starts)
        )
        yield [
            scopes[scope_starts],
            distinct_terms.take(term_codes[scope_starts]),
            np.diff(scope_starts, append=len(term_codes)),
            scope_counts,
            pa.ListArray.from_arrays(list_offsets, groups[group_starts]),
            pa.ListArray.from_arrays(list_offsets, group_counts),
        ]
