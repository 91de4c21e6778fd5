"""Streaming jobs that clean, score and monitor card transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from fareguard.functions.dates import parse_timestamp
from fareguard.functions.values import divide_or_zero
from fareguard.learning.classifier import Classifier
from fareguard.operators.metrics import predict_label, with_prediction
from fareguard.operators.transactions import (
    CLEANED_COLUMNS,
    SOURCE_COLUMNS,
    clean_card_transactions,
    fraud_rates,
)
from fareguard.plans.fraud_models import train_card_model
from fareguard.plans.scores import filter_valid_scores
from fareguard.sources import files
from fareguard.sources.feed import decode_feed, readable_transactions, unreadable_lines
from fareguard.sources.output import Output
from fareguard.sources.schemas import TRANSACTION_FIELDS
from fareguard.sources.tables import locate_table, separate_equal_lines, stream_table
from fareguard.streaming.runner import (
    Selector,
    append_to_folders,
    followed,
    upsert_streaming_aggregate,
    read_appended,
)


def stream_clean_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Clean the feed's transactions, drop their identifiers and append them to ``transactions``.

    Corrupt records are written to ``quarantine``.
    """
    output = Output(spark, output_dir)
    feed_df = _stream_cleaned_feed(spark, data_dir)
    _append_feed(
        feed_df, data_dir, output, {"transactions": readable_transactions}, every
    )
    return read_appended(output, "transactions", readable_transactions(feed_df).schema)


def stream_fraud_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Append a fraud score for each feed transaction to ``scores``, and corrupt records to ``quarantine``.

    Without a ``model_dir``, the first run trains a model with oversampling on the reviewed card transactions and
    saves it. Restarts reuse that model, so all scores are comparable.
    """
    output = Output(spark, output_dir)
    if model_dir is None and not files.exists(spark, output.path("_TRAINED")):
        train_card_model(spark, data_dir, output.folder, balance=True)
        files.touch(spark, output.path("_TRAINED"))
    model = Classifier.load(spark, model_dir or output.folder)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        scores = model.score(readable_transactions(batch_df)).withColumn(
            "label", col("is_fraud").cast("int")
        )
        return with_prediction(scores.select("line_id", "label", "prob"))

    _append_feed(
        _stream_cleaned_feed(spark, data_dir),
        data_dir,
        output,
        {"scores": score_batch},
        every,
    )
    return read_appended(
        output, "scores", "line_id bigint, label int, prob double, predicted int"
    )


def stream_fraud_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the daily fraud rate per merchant category in ``fraud_rates``.

    There is no watermark, so late transactions are always counted. The state is one row per day and category.
    """
    output = Output(spark, output_dir)
    key_columns = ["txn_date", "merchant_category_code"]
    with followed(data_dir, "card_txns", output, every) as transactions_df:
        dated_df = transactions_df.withColumn(
            "txn_date", parse_timestamp(col("transaction_date_time")).cast("date")
        )
        rates_df = fraud_rates(
            dated_df.filter("txn_date IS NOT NULL AND merchant_category_code != ''"),
            *key_columns,
        )
        return upsert_streaming_aggregate(
            rates_df, output, "fraud_rates", key_columns, every
        )


def stream_model_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each model's daily precision and recall in ``model_quality``. Late scores are always counted."""
    output = Output(spark, output_dir)
    with followed(data_dir, "holdout_scores", output, every) as scores:
        return upsert_streaming_aggregate(
            _aggregate_daily_quality(scores),
            output,
            "model_quality",
            ["score_date", "model_name"],
            every,
        )


def _aggregate_daily_quality(scores: DataFrame) -> DataFrame:
    is_fraud = col("label") == 1
    is_flagged = predict_label(col("prob")) == 1
    return (
        filter_valid_scores(scores)
        .filter("scored_at IS NOT NULL")
        .groupBy("model_name", col("scored_at").cast("date").alias("score_date"))
        .agg(
            count("*").alias("scored"),
            count_if(is_fraud).alias("frauds"),
            count_if(is_flagged).alias("flagged"),
            count_if(is_fraud & is_flagged).alias("caught"),
        )
        .withColumns(
            {
                "precision_score": divide_or_zero("caught", "flagged"),
                "recall_score": divide_or_zero("caught", "frauds"),
            }
        )
    )


def _append_feed(
    feed_df: DataFrame,
    data_dir: str,
    output: Output,
    selectors: dict[str, Selector],
    every: str | None,
) -> None:
    has_source_ids = locate_table(output.spark, data_dir, "card_txn_lines").endswith(
        ".parquet"
    )
    preprocess = None if has_source_ids else separate_equal_lines
    append_to_folders(
        feed_df, output, selectors | {"quarantine": unreadable_lines}, every, preprocess
    )


def _stream_cleaned_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    # The CVVs are only compared here, so any numeric format is accepted.
    fields = {**TRANSACTION_FIELDS, "card_cvv": "double", "entered_cvv": "double"}
    required_fields = {
        name: dtype for name, dtype in fields.items() if name in SOURCE_COLUMNS
    }
    null_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in fields.items()
        if name not in required_fields
    }
    decoded_df = decode_feed(
        stream_table(spark, data_dir, "card_txn_lines"), required_fields
    ).withColumns(null_columns)
    return clean_card_transactions(decoded_df).select(
        "line_id", "readable", "raw_line", *CLEANED_COLUMNS
    )
