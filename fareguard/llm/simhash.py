"""Near-duplicate detection with SimHash (Charikar, 2002), based on the Hamming distance between fingerprints.

Fingerprints are deduplicated before the search, so a group of exact duplicates contributes a single row. Matching
pairs are found by the exact join in :mod:`fareguard.llm.hamming_join`, and clusters are their connected components.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    greatest,
    inline_outer,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from fareguard.llm import documents as docs
from fareguard.llm.documents import DOC_KEY_COLS
from fareguard.llm.groups import connected_components, salted_join
from fareguard.llm.hamming_join import find_hamming_pairs
from fareguard.llm.storage import scratch_tables, store


@dataclass(frozen=True)
class SimHashSettings:
    """The shingle size in words and the maximum Hamming distance between near-duplicate fingerprints."""

    shingle_words: int = 3
    max_distance: int = 2


def cluster_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each document's key columns, ``doc_id``, ``fingerprint``, ``component_id`` and ``is_first`` flag.

    ``component_id`` is the smallest id in the cluster, and ``is_first`` marks its earliest document. Null and empty
    texts have fingerprint zero and are clustered like any other. Rows with the same id and text are deduplicated. A
    null id stays null, and is used as ``component_id`` only if the cluster has no other id. Empty input returns no
    rows, and other columns are ignored. Long texts are not truncated.
    """
    with scratch_tables(documents.sparkSession) as materialize:
        fingerprints = materialize(
            compute_fingerprints(documents, settings.shingle_words)
        )
        earliest = F.min(struct(*DOC_KEY_COLS, "doc_id")).alias("earliest")
        vertices = materialize(
            fingerprints.groupBy("fingerprint").agg(earliest, count("*").alias("size"))
        )
        edges = find_hamming_pairs(
            vertices.select("fingerprint"), settings.max_distance, materialize
        )
        roots = connected_components(edges, materialize).toDF("fingerprint", "root")

        members = materialize(
            roots.join(vertices.drop("size").hint("merge"), "fingerprint")
        )
        components = materialize(
            members.groupBy("root").agg(
                F.min("earliest").alias("first"), count("*").alias("size")
            )
        )
        representatives = salted_join(
            members, components, ["root"], ["fingerprint"]
        ).select("fingerprint", "first")
        clusters = vertices.join(
            representatives.hint("merge"), "fingerprint", "left"
        ).select("fingerprint", "size", coalesce("first", "earliest").alias("first"))
        is_first = (col("doc") == col("first.doc")) & (
            col("digest") == col("first.digest")
        )
        return store(
            salted_join(
                fingerprints, materialize(clusters), ["fingerprint"], DOC_KEY_COLS
            ).select(
                *fingerprints.columns,
                col("first.doc_id").alias("component_id"),
                is_first.alias("is_first"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the earliest document of each cluster from :func:`cluster_near_duplicates`, with all its columns."""
    representatives = (
        cluster_near_duplicates(documents, settings)
        .filter("is_first")
        .select(*DOC_KEY_COLS)
    )
    return docs.unnest_documents(
        docs.nest_documents(documents)
        .dropDuplicates(DOC_KEY_COLS)
        .join(representatives.hint("merge"), DOC_KEY_COLS, "semi")
    )


def compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Return each document's key columns, ``doc_id`` and SimHash ``fingerprint``.

    A fingerprint bit is set if it is set in over half of the shingle hashes. Only ASCII letters are lowercased, and
    each shingle is its words joined by spaces, hashed with XXH64 and seed 42. Every occurrence of a repeated shingle is
    counted, and a text with fewer than ``shingle_words`` words forms a single shingle.
    """
    words_df = documents.select(
        *docs.doc_key_columns(),
        docs.doc_id(),
        docs.words(docs.lower_ascii(docs.text())).alias("words"),
    )
    num_shingles = greatest(size("words") - (shingle_words - 1), lit(1))
    word_cols = [f"word_{offset}" for offset in range(shingle_words)]
    shifted_words = [
        F.slice("words", offset + 1, num_shingles) for offset in range(shingle_words)
    ]
    shingles_df = words_df.select(
        *DOC_KEY_COLS,
        "doc_id",
        inline_outer(arrays_zip(*shifted_words)).alias(*word_cols),
    )
    hashed_df = shingles_df.withColumn(
        "hash",
        when(col(word_cols[0]).isNotNull(), xxhash64(concat_ws(" ", *word_cols))),
    )

    # Pack two bit counters into each sum, one per 32-bit half, to keep the aggregate narrow enough for codegen.
    votes_sql = ", ".join(
        f"sum(shiftrightunsigned(hash, {bit}) & {2**32 + 1})" for bit in range(32)
    )
    majority_sql = """aggregate(sequence(0, 63), 0L, (bits, bit) ->
        bits | IF(2 * (shiftright(votes[bit % 32], bit - bit % 32) & 4294967295) > shingles, shiftleft(1L, bit), 0L))"""
    votes_df = hashed_df.groupBy(*DOC_KEY_COLS, "doc_id").agg(
        expr(f"array({votes_sql}) AS votes"), expr("count(*) shingles")
    )
    return votes_df.select(
        *DOC_KEY_COLS, "doc_id", expr(majority_sql).alias("fingerprint")
    )
