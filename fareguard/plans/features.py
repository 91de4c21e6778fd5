"""Feature tables for the fraud models."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, get, lit, pmod, when
from pyspark.sql.types import IntegralType

from fareguard.functions.values import parse_binary_label, finite
from fareguard.learning.by_type import (
    ColumnRoles,
    build_feature_table,
    describe_features,
)
from fareguard.learning.category_rates import (
    DEFAULT_NUM_FOLDS,
    FOLD_COL,
    DEFAULT_SMOOTHING,
    KFoldTargetEncoder,
    KFoldTargetEncoderModel,
)
from fareguard.learning.distance import MahalanobisDistance
from fareguard.learning.features import (
    CARD_FEATURES,
    CARD_CATEGORICAL_COLS,
    PCA_FEATURES,
)
from fareguard.learning.indicators import (
    ACTIVE_INDICES_COL,
    unpivot_categoricals,
    assign_vector_indices,
)
from fareguard.learning.stages import LogTransformer, Passthrough, ColumnScaler
from fareguard.operators.columns import filter_not_null, union_all
from fareguard.operators.neighbours import NeighbourSettings
from fareguard.operators.sampling import random_bucket, generate_smote_samples
from fareguard.operators.transactions import (
    IDENTIFIER_COLUMNS,
    MONEY_COLUMNS,
    clean_card_transactions,
    clean_pca_transactions,
    fraud_rates,
)
from fareguard.sources.output import Output
from fareguard.sources.schemas import PCA_COLUMNS
from fareguard.sources.tables import read_with_inferred_schema, read_table
from fareguard.workspace import run_concurrently

FITTED_FEATURES = "fitted_features"
FITTED_RATES = "fitted_rates"


def pca_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build features for the anonymised transactions: log amount, standardised time and the PCA components.

    Writes the table and feature vector to ``features``, and the fitted mean and standard deviation to ``fitted_features``.
    """
    transactions = clean_pca_transactions(read_table(spark, data_dir, "pca_txns"))
    model = PCA_FEATURES.pipeline().fit(transactions)
    label = col("fraud_class").alias("label")
    features_df = model.transform(transactions).select(
        "txn_id", label, *PCA_FEATURES.numbers, "features"
    )
    return _write_features(Output(spark, output_dir), model, features_df)


def card_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build features for the card transactions: twelve one-hot encoded columns followed by five numeric features.

    ``hot_positions`` lists the active one-hot indices, and ``width`` is the vector size. Writes the table and feature
    vector to ``features``, and the vocabularies, mean and standard deviation to ``fitted_features``.
    """
    transactions = clean_card_transactions(read_table(spark, data_dir, "card_txns"))
    model = CARD_FEATURES.pipeline().fit(transactions)
    return _write_features(
        Output(spark, output_dir), model, _build_card_feature_table(model, transactions)
    )


def apply_saved_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the card feature pipeline on labelled transactions and apply the saved model to the unlabelled ones.

    This mirrors production encoding: the vector layout is fixed, and unseen categories are encoded as all zeros.
    """
    model_path = Output(spark, output_dir).path(FITTED_FEATURES)
    transactions = clean_card_transactions(read_table(spark, data_dir, "card_txns"))
    CARD_FEATURES.pipeline().fit(
        transactions.filter("is_fraud IS NOT NULL")
    ).write().overwrite().save(model_path)
    return _build_card_feature_table(
        PipelineModel.load(model_path), transactions.filter("is_fraud IS NULL")
    ).drop("features")


def fraud_rate_by_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vector index, frequency and fraud rate of each one-hot card feature."""
    transactions = clean_card_transactions(read_table(spark, data_dir, "card_txns"))
    rates = assign_vector_indices(
        fraud_rates(
            unpivot_categoricals(transactions, CARD_CATEGORICAL_COLS, "is_fraud"),
            "block",
            "value",
        )
    )
    return rates.select(
        get(lit(CARD_CATEGORICAL_COLS), col("block")).alias("feature"),
        col("value").alias("feature_value"),
        col("position").alias("vector_position"),
        "txns",
        "labelled",
        "frauds",
        "fraud_rate",
    )


def custom_feature_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select, log-transform and standardise the amount with a pipeline of two custom transformers and an estimator."""
    amounts = read_table(spark, data_dir, "card_txns").select(
        "txn_id", finite("transaction_amount").alias("amount")
    )
    stages = [
        Passthrough("amount", "selected"),
        LogTransformer("selected", "logged"),
        ColumnScaler("logged", "scaled"),
    ]
    return Pipeline(stages=stages).fit(amounts).transform(amounts).drop("amount")


def anomaly_distance_stage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each anonymised transaction's Mahalanobis distance from the non-fraud class with a NumPy-based stage.

    The fitted pipeline is saved to ``fitted_features`` and reloaded before it is applied. The distance is null for
    rows with a missing component.
    """
    model_path = Output(spark, output_dir).path(FITTED_FEATURES)
    transactions = read_table(spark, data_dir, "pca_txns").withColumnRenamed(
        "fraud_class", "label"
    )
    stages = [
        Passthrough(PCA_COLUMNS),
        MahalanobisDistance(PCA_COLUMNS, "distance", condition="label = 0"),
    ]
    Pipeline(stages=stages).fit(transactions).write().overwrite().save(model_path)
    return (
        PipelineModel.load(model_path)
        .transform(transactions)
        .select("txn_id", "label", "distance")
    )


def wide_category_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Target-encode each card transaction's merchant and account, using out-of-fold fraud rates to avoid leakage.

    ``*_n`` is the number of labelled transactions used for each rate. See :func:`rate_any_categories` for details.
    """
    encoder = KFoldTargetEncoder(
        ["merchant_name", "account_number"], ["merchant_rate", "account_rate"]
    )
    encoded_df = _cross_fit_rates(
        encoder,
        read_table(spark, data_dir, "card_txns"),
        "txn_id",
        "is_fraud",
        Output(spark, output_dir),
    )
    rate_exprs = [
        "merchant_rate_n AS merchant_n",
        "merchant_rate",
        "account_rate_n AS account_n",
        "account_rate",
    ]
    return encoded_df.selectExpr(
        "txn_id", f"{FOLD_COL} AS fold", "prior_rate", *rate_exprs
    )


def rate_any_categories(
    spark: SparkSession,
    data_dir: str,
    key: str,
    label: str,
    columns: Sequence[str],
    output_dir: str | None = None,
    folds: int = DEFAULT_NUM_FOLDS,
    smoothing: float = DEFAULT_SMOOTHING,
) -> DataFrame:
    """Target-encode ``columns`` of the table at ``data_dir`` with each category's smoothed positive rate.

    Labelled rows are assigned to folds by ``key`` modulo ``folds`` (or by hash for non-integer keys) and get out-of-fold
    rates. Unlabelled rows get rates from all folds. Writes the table to ``rated`` and the model to ``fitted_rates``.
    """
    encoder = KFoldTargetEncoder(
        columns, [f"{c}_rate" for c in columns], folds, smoothing
    )
    output = Output(spark, output_dir)
    return output.write(
        "rated",
        _cross_fit_rates(
            encoder,
            read_with_inferred_schema(spark, data_dir, "table", key),
            key,
            label,
            output,
        ),
    )


def apply_category_rates(
    spark: SparkSession, data_dir: str, rates_dir: str
) -> DataFrame:
    """Apply the target encoder saved in an earlier job's output directory ``rates_dir`` to new rows, without refitting."""
    return KFoldTargetEncoderModel.load(f"{rates_dir}/{FITTED_RATES}").transform(
        read_with_inferred_schema(spark, data_dir, "table")
    )


def features_by_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build features for both transaction tables from their inferred schemas and return per-feature statistics.

    Writes the tables ``card`` and ``pca``. :func:`features_of_any_table` does the same for an arbitrary table.
    """
    output = Output(spark, output_dir)
    datasets = {
        "card": (
            "card_txns",
            ColumnRoles(
                "txn_id",
                "is_fraud",
                MONEY_COLUMNS,
                ["available_money"],
                IDENTIFIER_COLUMNS,
            ),
        ),
        "pca": (
            "pca_txns",
            ColumnRoles("txn_id", "fraud_class", ["amount"], ["elapsed_seconds"]),
        ),
    }

    def build_dataset_features(dataset: str) -> DataFrame:
        table, roles = datasets[dataset]
        features_df, catalogue = build_feature_table(
            read_with_inferred_schema(spark, data_dir, table, roles.key), roles
        )
        stats_df = describe_features(output.write(dataset, features_df), catalogue)
        return stats_df.select(lit(dataset).alias("dataset"), "*")

    return union_all(
        run_concurrently(
            spark, [partial(build_dataset_features, dataset) for dataset in datasets]
        )
    )


def features_of_any_table(
    spark: SparkSession,
    data_dir: str,
    key: str,
    label: str,
    logged: Sequence[str] = (),
    scaled: Sequence[str] = (),
    excluded: Sequence[str] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Build and describe features for the table at ``data_dir`` based on its column types. Writes ``features``.

    If the ``key`` column does not exist, it is generated from row numbers.
    """
    df = read_with_inferred_schema(spark, data_dir, "table", key)
    features_df, catalogue = build_feature_table(
        df, ColumnRoles(key, label, logged, scaled, excluded)
    )
    return describe_features(
        Output(spark, output_dir).write("features", features_df), catalogue
    )


def synthesize_minority(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    search: NeighbourSettings = NeighbourSettings(),
) -> DataFrame:
    """Oversample the minority class of the anonymised transactions with SMOTE and return the synthetic rows.

    Unlike duplicating rows, interpolating between neighbours gives a model new training examples. Only labelled rows
    with no missing features are used. Writes those rows and the synthetic ones to ``balanced``.
    """
    output = Output(spark, output_dir)
    feature_cols = PCA_FEATURES.numbers
    transactions = clean_pca_transactions(read_table(spark, data_dir, "pca_txns"))
    valid_df = filter_not_null(transactions, *transactions.columns).filter(
        "fraud_class IN (0, 1) AND amount > 0"
    )
    features_df = (
        PCA_FEATURES.pipeline()
        .fit(valid_df)
        .transform(valid_df)
        .selectExpr("txn_id", "fraud_class AS label", *feature_cols)
    )
    synthetic_df = generate_smote_samples(
        features_df, "txn_id", "label", feature_cols, search=search
    )
    balanced_df = output.write(
        "balanced", features_df.unionByName(synthetic_df, allowMissingColumns=True)
    )
    return filter_not_null(balanced_df, "synthetic_no").select(*synthetic_df.columns)


def _cross_fit_rates(
    encoder: KFoldTargetEncoder, df: DataFrame, key: str, label: str, output: Output
) -> DataFrame:
    """Assign folds, fit and save the target encoder, and apply it to the training data."""
    num_folds = encoder.getOrDefault(encoder.folds)
    is_integer_key = isinstance(df.schema[key].dataType, IntegralType)
    fold = (
        pmod(key, lit(num_folds))
        if is_integer_key
        else random_bucket(key, num_folds, seed=0)
    )
    binary_label = parse_binary_label(col(label))
    train_df = df.withColumns(
        {
            "label": binary_label,
            FOLD_COL: when(binary_label.isNotNull(), fold.cast("int")),
        }
    )
    model = encoder.fit(train_df)
    model.write().overwrite().save(output.path(FITTED_RATES))
    return model.transform(train_df)


def _build_card_feature_table(
    model: PipelineModel, transactions: DataFrame
) -> DataFrame:
    one_hot_model = model.stages[0]
    return model.transform(transactions).select(
        "txn_id",
        array_join(col(ACTIVE_INDICES_COL).cast("array<string>"), ",").alias(
            ACTIVE_INDICES_COL
        ),
        *CARD_FEATURES.numbers,
        lit(one_hot_model.width() + len(CARD_FEATURES.numbers)).alias("width"),
        "features",
    )


def _write_features(
    output: Output, model: PipelineModel, features_df: DataFrame
) -> DataFrame:
    written_df, _ = run_concurrently(
        output.spark,
        [
            lambda: output.write("features", features_df),
            lambda: model.write().overwrite().save(output.path(FITTED_FEATURES)),
        ],
    )
    return written_df.drop("features")
