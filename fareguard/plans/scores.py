"""Jobs that evaluate fraud models from their logged scores and ground-truth labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, desc, when

from fareguard.functions.values import finite
from fareguard.operators import metrics
from fareguard.operators.ordering import latest_per_key, top_n_per_group
from fareguard.sources.tables import read_table

MODEL_KEY = ["model_name"]


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep scores with a model name, a probability in [0, 1] and a binary label, renaming ``test`` to ``label``."""
    valid_scores = scores.filter(
        "model_name IS NOT NULL AND prob >= 0 AND prob <= 1 AND test IN (0, 1)"
    )
    return valid_scores.withColumnRenamed("test", "label")


def classify_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each score at a threshold of 0.5 and mark it as a true or false positive or negative."""
    predicted = col("predicted")
    label = col("test")
    outcome_suffix = when(predicted == 1, "p").when(predicted == 0, "n")
    outcome = concat(when(predicted == label, "t").otherwise("f"), outcome_suffix)
    return (
        read_table(spark, data_dir, "holdout_scores")
        .withColumn(
            "predicted",
            when(col("prob").between(0, 1), metrics.predict_label(col("prob"))),
        )
        .select("score_id", predicted, when(label.isin(0, 1), outcome).alias("outcome"))
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return metrics.roc_auc(_read_valid_scores(spark, data_dir), MODEL_KEY)


def approx_roc_auc(
    spark: SparkSession, data_dir: str, max_width: float = 0.01
) -> DataFrame:
    """Estimate each model's ROC AUC with guaranteed bounds, in a single scan and without ranking the scores."""
    return metrics.bounded_roc_auc(
        _read_valid_scores(spark, data_dir), MODEL_KEY, max_width
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall, F1 and support, plus accuracy, macro and weighted averages."""
    return metrics.classification_report(_read_valid_scores(spark, data_dir), MODEL_KEY)


def threshold_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision when flagging scores above each threshold from 0.1 to 0.9, in steps of 0.1."""
    return metrics.threshold_precision(_read_valid_scores(spark, data_dir), MODEL_KEY)


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves for threshold selection."""
    return metrics.threshold_curve(_read_valid_scores(spark, data_dir), MODEL_KEY)


def pr_auc_and_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's log loss and area under the precision-recall curve, which suits imbalanced classes."""
    return metrics.pr_auc_and_log_loss(_read_valid_scores(spark, data_dir), MODEL_KEY)


def fraud_cost_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall by case count and by amount at each threshold, to show whether high-value fraud is detected."""
    return metrics.cost_capture(_read_valid_scores(spark, data_dir), MODEL_KEY)


def cheapest_threshold(
    spark: SparkSession, data_dir: str, review_cost: float = 5.0
) -> DataFrame:
    """Find the inclusive score threshold that maximises each model's net savings, given the cost per review."""
    return metrics.cheapest_threshold(
        _read_valid_scores(spark, data_dir), MODEL_KEY, review_cost
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's mean score with the observed fraud rate in 0.1-wide bins. Oversampling inflates scores."""
    return metrics.calibration(_read_valid_scores(spark, data_dir), MODEL_KEY)


def costliest_alerts(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return each model's top ``count`` alerts by expected loss for review, using the latest score per case."""
    scores = read_table(spark, data_dir, "holdout_scores").select(
        "model_name", "score_id", "case_id", "prob", "amount"
    )
    latest_scores = _latest_per_case(
        scores.filter("model_name IS NOT NULL AND prob >= 0 AND prob <= 1")
    )
    alerts = latest_scores.filter(
        (metrics.predict_label(col("prob")) == 1) & (finite("amount") > 0)
    )
    alerts_with_loss = alerts.withColumn("expected_loss", col("prob") * col("amount"))
    return top_n_per_group(
        alerts_with_loss, MODEL_KEY, [desc("expected_loss"), "score_id"], count
    ).select(
        "model_name", "place", "score_id", "case_id", "prob", "amount", "expected_loss"
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count agreements and disagreements for each pair of models on the cases both scored, grouped by true label."""
    scores = _read_valid_scores(spark, data_dir).select(
        "model_name", "score_id", "case_id", "prob", "label"
    )
    agreement = metrics.pairwise_agreement(
        _latest_per_case(scores), "model_name", "case_id"
    )
    return agreement.withColumnRenamed("label", "test")


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_scores(read_table(spark, data_dir, "holdout_scores"))


def _latest_per_case(scores: DataFrame) -> DataFrame:
    return latest_per_key(
        scores.filter("case_id IS NOT NULL"), ["model_name", "case_id"], ["score_id"]
    )
