"""Jobs that profile, clean, split and oversample the transaction tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from fareguard.functions.values import finite
from fareguard.operators.columns import get_columns_by_type
from fareguard.operators.profiling import (
    all_null_columns,
    approximate_frequent_items,
    histogram,
    null_profile,
    stack_items,
)
from fareguard.operators.sampling import assign_splits, oversample
from fareguard.operators.statistics import (
    STATISTICS,
    approximate_quartiles,
    describe_columns,
    describe_groups,
)
from fareguard.operators.transactions import (
    CLEANED_COLUMNS,
    IDENTIFIER_COLUMNS,
    clean_card_transactions,
    fraud_counts,
    fraud_rates,
)
from fareguard.sources.output import Output
from fareguard.sources.schemas import PCA_COLUMNS
from fareguard.sources.tables import read_table


def explore_pca_txns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute row counts, null counts and exact statistics for the anonymised transactions. Writes ``profile``."""
    transactions = read_table(spark, data_dir, "pca_txns").drop("txn_id")
    profile = describe_columns(transactions, transactions.columns).select(
        "column_name",
        "row_count",
        (col("row_count") - col("n")).alias("null_count"),
        *STATISTICS,
    )
    return Output(spark, output_dir).write("profile", profile)


def explore_card_txns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the missing values and modelling role of each card transaction column.

    Writes ``profile``, and a copy of the table without its all-null columns to ``transactions``.
    """
    output = Output(spark, output_dir)
    transactions = read_table(spark, data_dir, "card_txns")
    column_name = col("column_name")
    role = (
        when(col("all_null"), "empty")
        .when(column_name == "is_fraud", "label")
        .when(column_name.isin(IDENTIFIER_COLUMNS), "dropped")
        .when(
            column_name.isin(get_columns_by_type(transactions, "string")), "categorical"
        )
        .when(column_name.isin(get_columns_by_type(transactions, "boolean")), "boolean")
        .otherwise("numeric")
    )
    profile = output.write(
        "profile", null_profile(transactions.drop("txn_id")).withColumn("role", role)
    )
    output.write("transactions", transactions.drop(*all_null_columns(profile)))
    return profile


def approx_column_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the 30 feature columns of the anonymised transactions in a single scan."""
    return approximate_quartiles(
        read_table(spark, data_dir, "pca_txns"),
        ["elapsed_seconds", *PCA_COLUMNS, "amount"],
    )


def approx_most_common(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Estimate the most frequent accounts and merchants when cardinality is too high for exact counts."""
    dimensions = {"account": "account_number", "merchant": "merchant_name"}
    frequent_items = approximate_frequent_items(
        read_table(spark, data_dir, "card_txns"), dimensions, count
    )
    return frequent_items.withColumnRenamed("count", "estimated_txns")


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per label in both tables to show the class imbalance."""

    def count_by_label(dataset: str, table: str, label_col: str) -> DataFrame:
        counts = (
            read_table(spark, data_dir, table)
            .groupBy(label_col)
            .agg(F.count("*").alias("txns"))
        )
        label_text = coalesce(col(label_col).cast("int").cast("string"), lit("missing"))
        return counts.select(
            lit(dataset).alias("dataset"), label_text.alias("label"), "txns"
        )

    all_counts = count_by_label("pca", "pca_txns", "fraud_class").union(
        count_by_label("card", "card_txns", "is_fraud")
    )
    return all_counts.withColumn(
        "share", col("txns") / F.sum("txns").over(Window.partitionBy("dataset"))
    )


def amount_histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """Compute a histogram of anonymised transaction amounts, with equal-width bins from the minimum to the maximum."""
    return histogram(
        read_table(spark, data_dir, "pca_txns"), "amount", bins
    ).withColumnRenamed("count", "txns")


def fraud_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate per transaction type and per merchant category."""
    dimensions = {name: name for name in ("transaction_type", "merchant_category_code")}
    segments = stack_items(
        read_table(spark, data_dir, "card_txns"), dimensions, "is_fraud"
    )
    return fraud_rates(segments, "dimension", col("item").alias("segment"))


def account_fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's fraud rate, total fraud amount and exact summary statistics of transaction amounts."""
    transactions = read_table(spark, data_dir, "card_txns").filter(
        "account_number IS NOT NULL"
    )
    amounts = transactions.select(
        "account_number", "is_fraud", finite("transaction_amount").alias("value")
    )
    fraud_aggs = {
        **fraud_counts(),
        "fraud_amount": F.sum(when(col("is_fraud"), col("value"))),
    }
    return describe_groups(amounts, ["account_number"], fraud_aggs).select(
        "account_number",
        *fraud_counts(),
        try_divide("frauds", "labelled").alias("fraud_rate"),
        "fraud_amount",
        *STATISTICS,
    )


def clean_card_txns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the card transactions for modelling.

    Writes ``transactions`` without the identifier columns or any all-null columns. The returned DataFrame has a
    fixed schema, so downstream consumers get the same columns regardless of the data.
    """
    transactions = read_table(spark, data_dir, "card_txns")
    cleaned = clean_card_transactions(transactions)
    all_null_cols = all_null_columns(
        null_profile(transactions.drop("txn_id", *IDENTIFIER_COLUMNS))
    )
    written = Output(spark, output_dir).write(
        "transactions", cleaned.drop(*all_null_cols)
    )
    return (cleaned if set(all_null_cols) & set(CLEANED_COLUMNS) else written).select(
        "txn_id", *CLEANED_COLUMNS
    )


def three_way_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the card transactions deterministically into 72% train, 18% validation and 10% holdout.

    Writes all columns to ``splits``, partitioned by ``split``.
    """
    splits_path = Output(spark, output_dir).path("splits")
    splits = assign_splits(read_table(spark, data_dir, "card_txns"), "txn_id")
    splits.write.parquet(splits_path, mode="overwrite", partitionBy="split")
    return (
        spark.read.schema(splits.schema).parquet(splits_path).select("txn_id", "split")
    )


def oversample_minority(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Balance the labelled card transactions by oversampling the minority class.

    Writes the ``balanced`` table and returns the number of ``copies`` of each transaction in it.
    """
    labelled = read_table(spark, data_dir, "card_txns").filter("is_fraud IS NOT NULL")
    balanced = Output(spark, output_dir).write(
        "balanced", oversample(labelled, "txn_id", "is_fraud").drop("draw")
    )
    return balanced.groupBy("txn_id", col("is_fraud").cast("int").alias("label")).agg(
        F.count("*").alias("copies")
    )
