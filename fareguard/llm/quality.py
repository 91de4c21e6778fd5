"""Quality filtering: two fixed rules, then an isolation forest over rule statistics with a calibrated threshold.

The fixed rules reject documents with fewer than 50 words, or with over half of their words in repeated trigrams.
The remaining documents are rejected if the forest scores their statistics as anomalous. Its random splits are weighted
towards the features that separate labelled good and bad documents, so that harmless outliers have less influence. Each
tree is trained with only one document labelled bad, since a cluster of them would take as many splits to isolate as
normal documents do. The threshold is chosen to minimize misclassifications over all labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnull, lit, struct, xxhash64

from fareguard.llm import documents as docs
from fareguard.llm.arrays import to_code_points, hash_words, compute_rolling_hashes
from fareguard.llm.isolation_forest import IsolationForest
from fareguard.llm.storage import scratch_tables, store
from fareguard.llm.tasks import make_batch_udf, slice_texts
from fareguard.operators.lookup import lookup_join

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"

# Scores are binned at this resolution, which bounds the size of the threshold calibration histogram.
SCORE_STEPS = 1000
MIN_SPLIT_WEIGHT = 0.01

BASE_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
STATISTICS = (
    *BASE_STATISTICS,
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_digits",
    "top_word_count",
)

_WHITESPACE = " \t\n\v\f\r"
_OTHER, _SPACE, _SYMBOL, _SMALL_LETTER, _CAPITAL, _DIGIT = range(6)

# Maps each statistic name to its values for a batch of texts.
_Counts = dict[str, np.ndarray]


@dataclass(frozen=True)
class QualitySettings:
    """Training settings for the quality model.

    The forest is fitted on at most ``sample_rows`` documents, sampled by a seeded hash with labelled documents first.
    ``default_threshold`` applies unless both good and bad labelled documents pass the fixed rules.
    """

    trees: int = 200
    rows_per_tree: int = 256
    height: int = 4
    sample_rows: int = 16_384
    default_threshold: float = 0.65
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A fitted isolation forest and the anomaly score at or above which a document is rejected."""

    forest: IsolationForest
    threshold: float

    def judge(self, stats_df: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` and ``kept`` columns to a DataFrame of rule statistics."""
        scored_df = stats_df.withColumn(
            "anomaly_score", _anomaly_score(self.forest, stats_df)
        )
        return scored_df.withColumn(
            "kept", ~col("base_failed") & (col("anomaly_score") < self.threshold)
        )

    def filter(self, documents: DataFrame) -> DataFrame:
        """Return the documents that pass the quality filter, with all their columns.

        Statistics are recomputed to avoid a shuffle. A single UDF computes and scores them, since a second UDF would
        double the number of Python workers per executor, and those workers stay alive for later jobs.
        """

        def passes_quality_filter(texts: pa.Array) -> np.ndarray:
            stats = _compute_batch_statistics(texts)
            return ~_fails_fixed_rules(stats) & (
                self.forest.anomaly_scores(_build_features(stats)) < self.threshold
            )

        is_kept = make_batch_udf(
            documents.sparkSession, passes_quality_filter, "boolean"
        )(docs.text())
        return docs.unnest_documents(
            documents.select(struct("*").alias("row"), is_kept.alias("kept")).filter(
                "kept"
            )
        )


def compute_rule_statistics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, the counts listed in ``STATISTICS``, and the ``base_failed`` flag for each row."""

    def compute_stats(texts: pa.Array) -> pa.Array:
        return pa.record_batch(_compute_batch_statistics(texts)).to_struct_array()

    stats_udf = make_batch_udf(
        documents.sparkSession,
        compute_stats,
        ", ".join(f"{name} long" for name in STATISTICS),
    )
    stats_df = documents.select(
        docs.doc_id(), stats_udf(docs.text()).alias("counts")
    ).select("doc_id", "counts.*")
    return stats_df.withColumn("base_failed", _fails_fixed_rules(stats_df))


def fit_quality_model(
    stats_df: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Fit a quality model on the materialized output of :func:`compute_rule_statistics`.

    ``labels`` must have a ``doc_id`` and a ``quality`` of 0 or 1. Labels with a null in either column are ignored, and
    a document with conflicting labels is treated as bad.
    """
    doc_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy(docs.doc_id())
        .agg(F.min("quality").alias("quality"))
    )
    joined_df = stats_df.filter(col("doc_id").isNotNull()).join(
        doc_labels, "doc_id", "left"
    )
    sampled_df = joined_df.orderBy(
        isnull("quality"), _draw(settings), *STATISTICS
    ).limit(settings.sample_rows)
    sample = (
        sampled_df.filter(~col("base_failed")).select("quality", *STATISTICS).toArrow()
    )
    quality = sample["quality"].to_numpy()
    features = _build_features({name: sample[name].to_numpy() for name in STATISTICS})
    anomalies = features[quality == 0]
    inliers = features[quality != 0]
    weights = _compute_split_weights(anomalies, features[quality == 1])
    forest = IsolationForest.grow(
        inliers,
        settings.trees,
        settings.rows_per_tree,
        settings.seed,
        settings.height,
        weights,
        anomalies=anomalies,
    )

    labelled_df = joined_df.filter(~col("base_failed") & col("quality").isNotNull())
    binned_df = labelled_df.select(
        "quality",
        floor(_anomaly_score(forest, labelled_df) * SCORE_STEPS).alias("step"),
    )
    histogram = np.zeros((2, SCORE_STEPS + 2), np.int64)
    for quality, score_bin, count in (
        binned_df.groupBy("quality", "step").count().collect()
    ):
        histogram[int(quality), score_bin + 1] = count
    bad_accepted, good_accepted = histogram.cumsum(axis=1)
    if not (bad_accepted[-1] and good_accepted[-1]):
        return QualityModel(forest, settings.default_threshold)
    errors = bad_accepted + good_accepted[-1] - good_accepted
    best_bins = np.flatnonzero(errors == errors.min())
    return QualityModel(forest, int(best_bins[len(best_bins) // 2]) / SCORE_STEPS)


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Return the :func:`compute_rule_statistics` columns, ``anomaly_score`` and the ``kept`` flag for each row.

    Long texts are not truncated. Null or empty texts have no words and fail the fixed rules. Rows with null or
    duplicate ids are evaluated individually, other columns are ignored, and empty input returns no rows.
    """
    stats_df = store(compute_rule_statistics(documents))
    return fit_quality_model(stats_df, labels, settings).judge(stats_df)


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Return the documents that :func:`evaluate_quality` marks as ``kept``, with all their columns.

    Fitting only computes statistics for labelled and sampled documents, so most texts are processed once.
    """
    sampled_ids = (
        documents.select(docs.doc_id())
        .dropna()
        .orderBy(_draw(settings))
        .limit(settings.sample_rows)
    )
    with scratch_tables(documents.sparkSession) as materialize:
        training_ids = materialize(
            labels.select(docs.doc_id()).union(sampled_ids).distinct()
        )
        stats_df = materialize(
            compute_rule_statistics(
                lookup_join(
                    documents.select(docs.doc_id(), "text"), training_ids, ["doc_id"]
                )
            )
        )
        return fit_quality_model(stats_df, labels, settings).filter(documents)


def _draw(settings: QualitySettings) -> Column:
    return xxhash64(lit(settings.seed), "doc_id")


def _compute_batch_statistics(texts: pa.Array) -> _Counts:
    rows = [
        row
        for batch in slice_texts(texts, 2**18)
        for row in _iter_text_statistics(texts[batch])
    ]
    return dict(
        zip(STATISTICS, np.array(rows, np.int64).reshape(-1, len(STATISTICS)).T)
    )


def _fails_fixed_rules(stats: _Counts | DataFrame) -> np.ndarray | Column:
    n_words = stats["n_words"]
    n_repeat_words = stats["n_repeat_words"]
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _iter_text_statistics(texts: pa.Array) -> Iterator[tuple[int, ...]]:
    """Yield a tuple of counts for each text, in ``STATISTICS`` order."""
    words = hash_words(texts)
    trigram_hashes = compute_rolling_hashes(words.hashes, 3)
    for text, (start, end) in zip(texts.to_pylist(), pairwise(words.bounds.tolist())):
        lines = [line for line in text.split("\n") if line.strip(_WHITESPACE)]
        char_counts = np.bincount(
            _build_char_class_table().take(to_code_points(text), mode="clip"),
            minlength=_DIGIT + 1,
        ).tolist()
        n_repeat_words = _count_repeated_words(
            trigram_hashes[start : max(start, end - 2)]
        )
        base_stats = (
            end - start,
            len(text) - char_counts[_SPACE],
            char_counts[_SYMBOL],
            len(lines) - len(set(lines)),
            n_repeat_words,
        )
        top_word_count = np.unique_counts(words.hashes[start:end]).counts.max(initial=0)
        yield *base_stats, len(lines), char_counts[_SMALL_LETTER] + char_counts[
            _CAPITAL
        ], char_counts[_CAPITAL], char_counts[_DIGIT], top_word_count


def _count_repeated_words(trigram_hashes: np.ndarray) -> int:
    order = trigram_hashes.argsort()
    duplicates = np.flatnonzero(trigram_hashes[order[1:]] == trigram_hashes[order[:-1]])
    starts = np.concatenate([order[duplicates], order[duplicates + 1]])
    covered = np.zeros(len(trigram_hashes) + 2, bool)
    covered[starts] = covered[starts + 1] = covered[starts + 2] = True
    return np.count_nonzero(covered)


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a character class lookup table for the Basic Multilingual Plane. Higher code points use its last entry."""
    characters = np.arange(2**16, dtype=np.uint32).view("U1")
    conditions = [
        np.strings.isupper(characters),
        np.strings.isalpha(characters),
        np.strings.isdigit(characters),
    ]
    char_classes = np.select(
        conditions, [_CAPITAL, _SMALL_LETTER, _DIGIT], _OTHER
    ).astype(np.uint8)
    char_classes[to_code_points(_WHITESPACE)], char_classes[to_code_points(SYMBOLS)] = (
        _SPACE,
        _SYMBOL,
    )
    return char_classes


def _build_features(stats: _Counts) -> np.ndarray:
    """Convert the counts to a row of ratios per text, so that length alone does not make a document anomalous."""
    denominators = {
        "word_chars": stats["n_words"],
        "n_symbols": stats["n_words"],
        "n_letters": stats["word_chars"] - stats["n_digits"],
        "n_capitals": stats["n_letters"],
        "n_repeat_words": stats["n_words"],
        "top_word_count": stats["n_words"],
        "n_dup_lines": stats["n_lines"],
        "n_digits": stats["word_chars"],
    }
    return np.column_stack(
        [
            stats[name] / np.maximum(denominator, 1)
            for name, denominator in denominators.items()
        ]
    )


def _compute_split_weights(bad: np.ndarray, good: np.ndarray) -> np.ndarray | None:
    """Return the fraction of each feature's variance explained by the labels, plus ``MIN_SPLIT_WEIGHT``."""
    if not (len(bad) and len(good)):
        return None
    between_class_var = (
        (bad.mean(axis=0) - good.mean(axis=0)) ** 2
        * len(bad)
        * len(good)
        / (len(bad) + len(good)) ** 2
    )
    return (
        between_class_var / np.maximum(np.vstack([bad, good]).var(axis=0), 1e-12)
        + MIN_SPLIT_WEIGHT
    )


def _anomaly_score(forest: IsolationForest, stats_df: DataFrame) -> Column:
    def score_batch(*columns: pa.Array) -> np.ndarray:
        return forest.anomaly_scores(
            _build_features(
                {name: column.to_numpy() for name, column in zip(STATISTICS, columns)}
            )
        )

    return make_batch_udf(stats_df.sparkSession, score_batch, "double")(*STATISTICS)
