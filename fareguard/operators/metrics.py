"""Evaluation metrics for binary classifiers.

Each function takes scored rows with a ``prob`` and a ``label`` of 0 or 1, both non-null, and the ``group_cols``
that identify each model. Rows are pre-aggregated before any shuffle, and no model is ever ranked in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    exp,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log,
    log1p,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from fareguard.functions.values import finite, divide_or_zero, sum_or_zero
from fareguard.operators.lookup import lookup_join
from fareguard.operators.ordering import with_running_totals
from fareguard.workspace import materialize

# A row is flagged when its score is strictly greater than the threshold.
DECISION_THRESHOLD = 0.5
THRESHOLDS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]

MIN_PROBABILITY = 1e-15
BINS_PER_LOG_ODDS = 128
SLICES_PER_LOG_ODDS = 4_096


def predict_label(prob: Column) -> Column:
    """Return 1 if the score is strictly greater than ``DECISION_THRESHOLD``, else 0."""
    return (prob > DECISION_THRESHOLD).cast("int")


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add a ``predicted`` column by applying :func:`predict_label` to ``prob``."""
    return scored_df.withColumn("predicted", predict_label(col("prob")))


def score_curve(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per distinct ``prob`` with its ``positives`` and ``negatives`` and their running totals.

    ``*_so_far`` counts the rows with that score or higher, and ``*_total`` counts all rows for the model.
    """
    counts_df = scored_df.groupBy(*group_cols, "prob").agg(*_class_counts())
    return with_running_totals(
        counts_df, group_cols, [desc("prob")], ["positives", "negatives"]
    )


def roc_auc(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC, counting tied (positive, negative) pairs as half; null if either class is absent."""
    positives_above = col("positives_so_far") - col("positives") / 2
    return (
        score_curve(scored_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            *_class_totals(),
            _pair_fraction(col("negatives") * positives_above).alias("auc"),
        )
    )


def log_odds_auc(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the same exact ``auc`` as :func:`roc_auc` from ``log_odds`` instead of ``prob``.

    Log-odds have a known scale, so narrow fixed-width slices replace a sampled range sort and nothing is materialized.
    Concordant pairs are counted within each slice, then across slices.
    """

    def count_preceding_negatives(order_col: str, *partition_cols: str) -> Column:
        """Count the negatives ordered before the current row."""
        preceding_window = (
            Window.partitionBy(*group_cols, *partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return zeroifnull(F.sum("negatives").over(preceding_window)).cast("double")

    positives = col("positives")
    return (
        scored_df.groupBy(*group_cols, "log_odds")
        .agg(*_class_counts())
        .withColumn("slice", floor(col("log_odds") * SLICES_PER_LOG_ODDS))
        .withColumn(
            "pairs",
            positives
            * (count_preceding_negatives("log_odds", "slice") + col("negatives") / 2),
        )
        .groupBy(*group_cols, "slice")
        .agg(*_class_totals(), F.sum("pairs").alias("pairs"))
        .withColumn(
            "pairs", col("pairs") + positives * count_preceding_negatives("slice")
        )
        .groupBy(*group_cols)
        .agg(_pair_fraction(col("pairs")).alias("auc"))
    )


def log_odds_average_precision(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the same ``pr_auc`` as :func:`pr_auc_and_log_loss` from ``log_odds`` instead of ``prob``."""
    return (
        score_curve(scored_df.withColumn("prob", col("log_odds")), group_cols)
        .groupBy(*group_cols)
        .agg(_average_precision())
    )


def log_odds_loss(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the mean ``log_loss`` from ``log_odds``. It stays finite even for confidently wrong predictions."""
    negative_margin = (1 - 2 * col("label")) * col("log_odds")
    loss = greatest(negative_margin, lit(0.0)) + log1p(exp(-F.abs(negative_margin)))
    return scored_df.groupBy(*group_cols).agg(avg(loss).alias("log_loss"))


def bounded_roc_auc(
    scored_df: DataFrame, group_cols: Sequence[str], max_width: float = 0.01
) -> DataFrame:
    """Approximate the ROC AUC with bounds ``auc_low`` and ``auc_high`` that are at most ``max_width`` apart.

    A single scan builds a histogram of scores in narrow log-odds bins. Only pairs within a bin that has multiple
    distinct scores are ambiguous. Models whose bounds are too wide as a result fall back to the exact computation.
    """
    prob = col("prob")
    positives = col("positives")
    negatives = col("negatives")
    log_odds = log((prob + MIN_PROBABILITY) / (1 - prob + MIN_PROBABILITY))
    bins_df = scored_df.groupBy(
        *group_cols, floor(log_odds * BINS_PER_LOG_ODDS).alias("bin")
    ).agg(*_class_counts(), (F.min(prob) == F.max(prob)).alias("tied"))
    # Each model has fewer than 9,000 bins, so the window partitions are small.
    cumulative_positives = F.sum(positives).over(
        Window.partitionBy(*group_cols).orderBy(desc("bin"))
    )
    tie_correction = when(col("tied"), positives / 2).otherwise(0.0)
    bounds_df = materialize(
        bins_df.withColumn("so_far", cumulative_positives)
        .groupBy(*group_cols)
        .agg(
            *_class_totals(),
            _pair_fraction(
                negatives * (col("so_far") - positives + tie_correction)
            ).alias("auc_low"),
            _pair_fraction(negatives * (col("so_far") - tie_correction)).alias(
                "auc_high"
            ),
        )
    )
    is_too_wide = zeroifnull(col("auc_high") - col("auc_low")) > max_width
    fallback_models_df = bounds_df.filter(is_too_wide).select(*group_cols)
    if not fallback_models_df.isEmpty():
        exact_df = roc_auc(
            lookup_join(scored_df, fallback_models_df, group_cols, spread_by=["prob"]),
            group_cols,
        )
        bounds_df = bounds_df.filter(~is_too_wide).union(
            exact_df.select(*group_cols, "positives", "negatives", "auc", "auc")
        )
    midpoint = (col("auc_low") + col("auc_high")) / 2
    return bounds_df.select(
        *group_cols,
        "positives",
        "negatives",
        midpoint.alias("auc"),
        "auc_low",
        "auc_high",
    )


def threshold_curve(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the ROC and precision-recall curves, using each distinct score as an inclusive threshold."""
    return score_curve(scored_df, group_cols).select(
        *group_cols,
        "prob",
        col("positives_so_far").alias("true_positives"),
        col("negatives_so_far").alias("false_positives"),
        try_divide("positives_so_far", "positives_total").alias("recall_score"),
        try_divide("negatives_so_far", "negatives_total").alias("false_positive_rate"),
        _cumulative_precision().alias("precision_score"),
    )


def pr_auc_and_log_loss(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute non-interpolated average precision and the mean negative log-likelihood."""
    prob = col("prob")
    positives = col("positives")
    negatives = col("negatives")
    min_prob = lit(MIN_PROBABILITY)
    loss = -positives * log(greatest(prob, min_prob)) - negatives * log(
        greatest(1 - prob, min_prob)
    )
    row_count = F.sum(positives + negatives)
    return (
        score_curve(scored_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            row_count.alias("scored"),
            _average_precision(),
            (F.sum(loss) / row_count).alias("log_loss"),
        )
    )


def classification_report(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Report precision, recall, F1 and support per class present, plus accuracy and macro and weighted averages."""
    label = col("label")
    predicted = predict_label(col("prob"))
    class_counts = [
        struct(
            lit(str(class_label)).alias("entry"),
            count_if((label == class_label) & (predicted == class_label)).alias(
                "correct"
            ),
            count_if(predicted == class_label).alias("predictions"),
            count_if(label == class_label).alias("support"),
        )
        for class_label in (0, 1)
    ]
    support = col("support")
    metrics = {
        "precision_score": divide_or_zero("correct", "predictions"),
        "recall_score": divide_or_zero("correct", support),
        "f1_score": divide_or_zero(2 * col("correct"), col("predictions") + support),
    }
    class_metrics_df = (
        scored_df.groupBy(*group_cols)
        .agg(array(*class_counts).alias("tallies"))
        .select(*group_cols, inline("tallies"))
        .filter(col("predictions") + support > 0)
        .withColumns(metrics)
    )

    def build_summary_entry(entry_name: str, values: list[Column]) -> Column:
        metric_cols = [
            value.cast("double").alias(name) for name, value in zip(metrics, values)
        ]
        return struct(
            lit(entry_name).alias("entry"),
            *metric_cols,
            F.sum(support).alias("support"),
        )

    summary_entries = array(
        build_summary_entry(
            "accuracy", [lit(None), lit(None), F.sum("correct") / F.sum(support)]
        ),
        build_summary_entry("macro avg", [avg(name) for name in metrics]),
        build_summary_entry(
            "weighted avg",
            [F.sum(col(name) * support) / F.sum(support) for name in metrics],
        ),
    )
    class_entries = collect_list(struct("entry", *metrics, "support"))
    report_df = class_metrics_df.groupBy(*group_cols).agg(
        concat(class_entries, summary_entries).alias("entries")
    )
    return report_df.select(*group_cols, inline("entries"))


def threshold_precision(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute precision at each of the fixed thresholds.

    ``true_precision`` is null when nothing is flagged. ``reported_precision`` follows a legacy reporting
    convention and is 1 unless the flagged rows contain both classes; prefer ``true_precision``.
    """
    sweep_df = _aggregate_by_threshold(
        scored_df, group_cols, {"rows": lit(1), "frauds": col("label")}
    )
    flagged_count = col("rows_above")
    fraud_count = col("frauds_above")
    precision = try_divide(fraud_count, flagged_count)
    return sweep_df.select(
        *group_cols,
        "threshold",
        flagged_count.alias("flagged"),
        fraud_count.alias("frauds"),
        precision.alias("true_precision"),
        when((fraud_count > 0) & (fraud_count < flagged_count), precision)
        .otherwise(1.0)
        .alias("reported_precision"),
    )


def cost_capture(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum the ``amount`` caught, missed and falsely flagged at each fixed threshold. Only positive amounts count."""
    label, cost = col("label"), _cost()
    sweep_df = _aggregate_by_threshold(
        scored_df,
        group_cols,
        {
            "frauds": label,
            "fraud_cost": cost * label,
            "honest_cost": cost * (1 - label),
        },
    )
    caught_amount = col("fraud_cost_above")
    missed_amount = col("fraud_cost_below")
    return sweep_df.select(
        *group_cols,
        "threshold",
        caught_amount.alias("caught_amount"),
        missed_amount.alias("missed_amount"),
        col("honest_cost_above").alias("false_alarm_amount"),
        try_divide("frauds_above", col("frauds_above") + col("frauds_below")).alias(
            "case_recall"
        ),
        try_divide(caught_amount, caught_amount + missed_amount).alias("amount_recall"),
    )


def decision_costs(scored_df: DataFrame) -> DataFrame:
    """Summarize :func:`predict_label` outcomes in one row: the count and ``amount`` of caught and missed frauds, and
    the false positive count. Only positive amounts are summed."""
    is_fraud = col("label") == 1
    is_flagged = predict_label(col("prob")) == 1
    return scored_df.agg(
        count_if(is_fraud & is_flagged).alias("caught_frauds"),
        sum_or_zero(when(is_fraud & is_flagged, _cost())).alias("caught_amount"),
        count_if(is_fraud & ~is_flagged).alias("missed_frauds"),
        sum_or_zero(when(is_fraud & ~is_flagged, _cost())).alias("missed_amount"),
        count_if(~is_fraud & is_flagged).alias("false_alarms"),
    )


def cheapest_threshold(
    scored_df: DataFrame, group_cols: Sequence[str], review_cost: float
) -> DataFrame:
    """Find the inclusive threshold that maximizes net savings: the fraud ``amount`` caught minus review costs.

    Every distinct score is a candidate. Savings are rounded to cents, and ties go to the highest score. If no
    threshold yields positive savings, ``flag_from`` is null and nothing is flagged.
    """
    aggregates = {
        "flagged": count("*"),
        "frauds": F.sum("label"),
        "caught_amount": F.sum(_cost() * col("label")),
    }
    score_totals_df = scored_df.groupBy(*group_cols, "prob").agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    net_saving = F.round(
        col("caught_amount_so_far") - review_cost * col("flagged_so_far"), 2
    )
    candidate = struct(
        net_saving.alias("net_saving"),
        "prob",
        *[col(f"{name}_so_far").alias(name) for name in aggregates],
    )
    best_df = (
        with_running_totals(
            score_totals_df, group_cols, [desc("prob")], list(aggregates)
        )
        .groupBy(*group_cols)
        .agg(F.max(when(net_saving > 0, candidate)).alias("best"))
    )
    totals = [
        zeroifnull(f"best.{name}").alias(name) for name in [*aggregates, "net_saving"]
    ]
    return best_df.select(*group_cols, col("best.prob").alias("flag_from"), *totals)


def calibration(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the mean score and observed fraud rate for each non-empty bin between the fixed thresholds."""
    return scored_df.groupBy(
        *group_cols, (_count_thresholds_exceeded() / 10).alias("band_low")
    ).agg(
        count("*").alias("scored"),
        avg("prob").alias("mean_prob"),
        avg("label").alias("fraud_rate"),
    )


def pairwise_agreement(
    scored_df: DataFrame, model_col: str, case_col: str
) -> DataFrame:
    """For each model pair and label, count the cases scored by both models, broken down by which ones flag them.

    Expects one row per model and case. Cases are first counted by prediction pattern, which has one entry per
    model. Model pairs are then generated per distinct pattern rather than per case.
    """
    prediction = struct(
        col(model_col).alias("model"), predict_label(col("prob")).alias("flag")
    )
    predictions = sort_array(collect_list(prediction))
    patterns_df = (
        scored_df.groupBy(case_col, "label")
        .agg(predictions.alias("decisions"))
        .groupBy("label", "decisions")
        .count()
    )
    remaining_predictions = F.slice("decisions", col("index") + 2, size("decisions"))
    pairs_df = patterns_df.select(
        "*", posexplode("decisions").alias("index", "a")
    ).withColumn("b", explode(remaining_predictions))
    outcomes = {
        "both_flag": (1, 1),
        "only_a": (1, 0),
        "only_b": (0, 1),
        "neither": (0, 0),
    }
    return pairs_df.groupBy(
        col("a.model").alias("model_a"), col("b.model").alias("model_b"), "label"
    ).agg(
        F.sum("count").alias("cases"),
        *[
            sum_or_zero(
                when(
                    (col("a.flag") == flag_a) & (col("b.flag") == flag_b), col("count")
                )
            ).alias(name)
            for name, (flag_a, flag_b) in outcomes.items()
        ],
    )


def _aggregate_by_threshold(
    scored_df: DataFrame, group_cols: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Sum each measure over the rows above each threshold (``*_above``) and at or below it (``*_below``).

    Rows are pre-aggregated by the number of thresholds they exceed, so only ten bins are expanded per threshold.
    """
    bins_df = scored_df.groupBy(
        *group_cols, _count_thresholds_exceeded().alias("exceeded")
    ).agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
    is_above = col("exceeded") > col("index")
    return (
        bins_df.select("*", posexplode(lit(THRESHOLDS)).alias("index", "threshold"))
        .groupBy(*group_cols, "threshold")
        .agg(
            *[
                sum_or_zero(when(is_above, col(name))).alias(f"{name}_above")
                for name in measures
            ],
            *[
                sum_or_zero(when(~is_above, col(name))).alias(f"{name}_below")
                for name in measures
            ],
        )
    )


def _count_thresholds_exceeded() -> Column:
    return sum((col("prob") > threshold).cast("int") for threshold in THRESHOLDS)


def _cost() -> Column:
    return greatest(finite("amount"), lit(0.0))


def _class_counts() -> list[Column]:
    return [
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    ]


def _class_totals() -> list[Column]:
    return [
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
    ]


def _pair_fraction(pair_count: Column) -> Column:
    # Cast to double because the number of pairs can overflow a bigint at about six billion rows.
    return try_divide(
        F.sum(pair_count), F.sum("positives").cast("double") * F.sum("negatives")
    )


def _average_precision() -> Column:
    return try_divide(
        F.sum(col("positives") * _cumulative_precision()), F.sum("positives")
    ).alias("pr_auc")


def _cumulative_precision() -> Column:
    return try_divide(
        "positives_so_far", col("positives_so_far") + col("negatives_so_far")
    )
