"""Audit how term distributions differ between the sources of each language, and which terms drive the difference.

A group is one (language, source) pair. It assigns each of the language's ``V`` vocabulary terms a smoothed probability
in billionths, ``p = 1 + floor(SCALE * (count + 1) / (N + V))``, where ``N`` is the sum of its counts. The same is done
for the language as a whole. The divergence of ``p`` from ``q`` is ``floor((p - q) ** 2 / q)``, one summand of the
chi-square divergence. All arithmetic is on integers, so results do not depend on summation order.

Only numeric columns are shuffled here (:mod:`fareguard.llm.term_counts`), and text is joined back only for top-term
candidates. Sources are compared in blocks of two source tiles and one term slice. This bounds task memory regardless of
the size of a language or source, and zero counts are never materialized.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from fareguard.llm import documents as docs
from fareguard.llm.storage import Materializer, scratch_tables, store
from fareguard.llm.term_counts import TermCounts, count_terms
from fareguard.operators.lookup import lookup_join
from fareguard.operators.ordering import with_row_number, top_n_per_group

FIXED_POINT_SCALE = 10**9

SOURCES_PER_TILE = 64
TERMS_PER_SLICE = 8192


@dataclass(frozen=True)
class AuditSettings:
    """``min_documents`` is a term's minimum document frequency per language; each source lists ``top_terms`` terms."""

    min_documents: int = 3
    top_terms: int = 200
    digest_bits: int = 64

    def __post_init__(self) -> None:
        if not 1 <= self.digest_bits <= 64:
            raise ValueError("A digest has 1 to 64 bits")


def audit_sources(
    documents: DataFrame, settings: AuditSettings = AuditSettings()
) -> DataFrame:
    """Return two rankings per ``lang`` and ``source``, as rows of ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` lists every other source of the language, with this source's divergence from it over the whole
    vocabulary. Part ``term`` lists the most divergent of the terms that are overrepresented in the source relative to
    its language. Ties are broken by the UTF-8 bytes of ``item``.

    A null text, language or source is treated as an empty string. Texts are never truncated, and a source without terms
    still gets its ``pair`` rows. Every row counts as a document, including duplicates; ids and other columns are
    ignored. Empty input yields no rows.
    """
    group_cols = [
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("lang", "source")
    ]
    with scratch_tables(documents.sparkSession) as materialize:
        groups_df = _assign_group_ids(documents.select(*group_cols), materialize)
        texts_df = lookup_join(
            documents.select(*group_cols, docs.text()), groups_df, ["lang", "source"]
        )
        term_counts = count_terms(
            texts_df, settings.min_documents, settings.digest_bits, materialize
        )
        totals_df = _add_group_totals(
            groups_df.drop("lang", "source"), term_counts, materialize
        )
        probs_df = lookup_join(
            term_counts.counts.drop("scope"),
            totals_df,
            ["group"],
            spread_by=["term_id"],
        )
        probs_df = probs_df.withColumn("p", share(col("count"), col("mass")))

        pairs_df = _rank_source_pairs(probs_df, totals_df, groups_df).withColumn(
            "part", lit("pair")
        )
        top_terms_df = _rank_top_terms(
            probs_df, term_counts.vocabulary, settings.top_terms, materialize
        ).withColumn("part", lit("term"))
        report_df = lookup_join(
            materialize(pairs_df.unionByName(top_terms_df)), groups_df, ["group"]
        )
        return store(
            report_df.select("lang", "source", "part", "item", "value", "rank")
        )


def share(count: Column, total: Column) -> Column:
    """Return a term's smoothed probability, where ``total`` is ``N + V``. Uses decimals where longs would overflow."""
    divisor = greatest(total, lit(1))
    long_result, decimal_result = (
        _integer_divide((count + 1).cast(dtype) * FIXED_POINT_SCALE, divisor)
        for dtype in ("bigint", "decimal(20, 0)")
    )
    return 1 + when(count < 2**63 // FIXED_POINT_SCALE - 1, long_result).otherwise(
        decimal_result
    )


def _assign_group_ids(sources_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Assign a ``group`` id per ``lang`` and ``source``. Each language has ``n_sources`` ids, starting at ``scope``."""
    numbered_df = with_row_number(
        sources_df.distinct(), ["lang", "source"], "group", start=0
    )
    languages_df = numbered_df.groupBy("lang").agg(
        F.min("group").alias("scope"), F.count("*").alias("n_sources")
    )
    return materialize(lookup_join(numbered_df, languages_df, ["lang"]))


def _add_group_totals(
    groups_df: DataFrame, term_counts: TermCounts, materialize: Materializer
) -> DataFrame:
    """Add the language's vocabulary size ``n_terms`` and the probability denominators ``mass`` and ``scope_mass``."""
    group_totals_df = term_counts.counts.groupBy("group").agg(
        F.sum("count").alias("mass")
    )
    lang_totals_df = term_counts.vocabulary.groupBy("scope").agg(
        expr("count(*) n_terms"), F.sum("scope_count").alias("scope_mass")
    )
    totals_df = lookup_join(
        groups_df.join(group_totals_df, "group", "left"),
        materialize(lang_totals_df),
        ["scope"],
        "left",
    ).fillna(0)
    return materialize(
        totals_df.withColumns(
            {name: col(name) + col("n_terms") for name in ("mass", "scope_mass")}
        )
    )


def _rank_top_terms(
    probs_df: DataFrame, vocabulary_df: DataFrame, top_n: int, materialize: Materializer
) -> DataFrame:
    """Rank each group's top terms. Values alone set the cutoff; only terms that reach it need text to break ties."""
    p, q = col("p"), col("q")
    overrepresented_df = probs_df.withColumn(
        "q", share(col("scope_count"), col("scope_mass"))
    ).filter(p > q)
    scores_df = overrepresented_df.select(
        "group", "term_id", _integer_divide((p - q) * (p - q), q).alias("value")
    )
    top_scores_df = top_n_per_group(scores_df, ["group"], [desc("value")], top_n)
    cutoffs_df = materialize(
        top_scores_df.groupBy("group").agg(F.min("value").alias("bar"))
    )
    candidates_df = lookup_join(
        scores_df, cutoffs_df, ["group"], spread_by=["term_id"]
    ).filter("value >= bar")
    with_text_df = candidates_df.join(
        vocabulary_df.select("term_id", col("term").alias("item")).hint("merge"),
        "term_id",
    )
    ranked_df = top_n_per_group(with_text_df, ["group"], [desc("value"), "item"], top_n)
    return ranked_df.select("group", "item", "value", col("place").alias("rank"))


def _rank_source_pairs(
    probs_df: DataFrame, totals_df: DataFrame, groups_df: DataFrame
) -> DataFrame:
    """Compute and rank each group's divergence from every other group of the same language."""
    n_slices = greatest(ceil(col("n_terms") / TERMS_PER_SLICE), lit(1))
    seen_df = probs_df.withColumn("slice", pmod(xxhash64("term_id"), n_slices)).drop(
        "n_terms"
    )
    # Every block also gets one null-term row per group, carrying that group's probability for an unseen term.
    unseen_df = totals_df.withColumn("slice", explode(sequence(lit(0), n_slices - 1)))
    entries_df = seen_df.unionByName(
        unseen_df.withColumn("p", share(lit(0), col("mass"))), allowMissingColumns=True
    )

    tile, last_tile = (
        _integer_divide(expr(index_expr), lit(SOURCES_PER_TILE))
        for index_expr in ("group - scope", "n_sources - 1")
    )
    blocks = (
        entries_df.filter("n_sources > 1")
        .withColumn("other_tile", explode(sequence(lit(0), last_tile)))
        .withColumns(
            {
                "low": least(tile, "other_tile"),
                "high": greatest(tile, "other_tile"),
                "tile": tile,
            }
        )
        .select(
            "scope", "low", "high", "slice", "tile", "group", "term_id", "p", "n_terms"
        )
        .groupBy("scope", "low", "high", "slice")
    )
    partial_sums_df = blocks.applyInArrow(
        _compute_block_divergence, "group long, other long, value long"
    )
    divergences_df = partial_sums_df.groupBy("group", "other").agg(
        F.sum("value").alias("value")
    )
    with_source_df = divergences_df.join(
        groups_df.select(col("group").alias("other"), col("source").alias("item")),
        "other",
    )
    rank = row_number().over(Window.partitionBy("group").orderBy(desc("value"), "item"))
    return with_source_df.select("group", "item", "value", rank.alias("rank"))


def _compute_block_divergence(block: pa.Table) -> pa.Table:
    """Compute a block's partial divergences between groups in different tiles, or within the tile if it has only one.

    The first slice counts the language's whole vocabulary as unseen by every group. Each slice then corrects that
    baseline for its own terms.
    """
    unseen = block.filter(block["term_id"].is_null()).sort_by("group")
    seen = block.filter(block["term_id"].is_valid())
    group_ids, tiles, unseen_probs = (
        unseen[name].to_numpy() for name in ("group", "tile", "p")
    )
    terms = seen["term_id"].combine_chunks().dictionary_encode()
    probs = np.repeat(unseen_probs[:, None], len(terms.dictionary), axis=1)
    probs[
        group_ids.searchsorted(seen["group"].to_numpy()), terms.indices.to_numpy()
    ] = seen["p"].to_numpy()
    n_unseen = (
        unseen["n_terms"][0].as_py() if unseen["slice"][0].as_py() == 0 else 0
    ) - len(terms.dictionary)

    partial_sums = []
    for row, group_id in enumerate(group_ids):
        other_rows = np.flatnonzero(
            group_ids != group_id if tiles[0] == tiles[-1] else tiles != tiles[row]
        )
        values = _chi_square_terms(probs[row], probs[other_rows]).sum(
            axis=1
        ) + n_unseen * _chi_square_terms(unseen_probs[row], unseen_probs[other_rows])
        partial_sums.append(
            pa.table(
                {
                    "group": np.full_like(other_rows, group_id),
                    "other": group_ids[other_rows],
                    "value": values,
                }
            )
        )
    return pa.concat_tables(partial_sums)


def _chi_square_terms(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
