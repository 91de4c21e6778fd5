"""Jobs that validate and profile the raw JSON Lines feed of card transactions and convert it to CSV."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bool_and,
    concat,
    count,
    explode,
    inline,
    left,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from fareguard.functions.text import (
    DECIMAL_PATTERN,
    INTEGER,
    format_category_code,
    is_full_match,
)
from fareguard.functions.values import with_pushdown_barrier
from fareguard.operators.columns import normalize_missing_values
from fareguard.operators.ordering import with_row_number
from fareguard.operators.transactions import CODE_COLUMNS, IMPUTED_CATEGORY_COLUMNS
from fareguard.sources import json_objects
from fareguard.sources.feed import (
    decode_feed,
    read_feed_csv,
    readable_transactions,
    write_feed_csv,
)
from fareguard.sources.output import Output
from fareguard.sources.schemas import TRANSACTION_FIELDS
from fareguard.sources.tables import read_table
from fareguard.workspace import materialize

CATEGORY_FIELDS = [*IMPUTED_CATEGORY_COLUMNS, "merchant_category_code", *CODE_COLUMNS]


def convert_feed_to_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the feed to ``transactions.csv`` with the fields sorted by name, and load it back typed.

    Lines that are not exactly one JSON object go to ``quarantine``.
    """
    output = Output(spark, output_dir)
    write_feed_csv(read_table(spark, data_dir, "card_txn_lines"), output)
    return read_feed_csv(output)


def validate_feed_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return lines that are blank, are not a JSON object, or have missing or extra keys. Writes ``faulty_lines``."""
    line = F.col("raw_line")
    keys = F.col("keys")
    expected_keys = lit(list(TRANSACTION_FIELDS))
    error_type = (
        when(line.isNull() | is_full_match(line, r"[ \t\r\n]*"), "blank")
        .when(keys.isNull(), "not_object")
        .when(size(array_except(expected_keys, keys)) > 0, "missing_keys")
        .when(size(array_except(keys, expected_keys)) > 0, "extra_keys")
    )
    invalid_df = (
        _read_members(spark, data_dir)
        .withColumn("keys", with_pushdown_barrier(json_objects.member_entries()["key"]))
        .filter(error_type.isNotNull())
        .select(
            "line_id",
            error_type.alias("problem"),
            array_join(sort_array(array_except(expected_keys, keys)), ",").alias(
                "missing_keys"
            ),
            array_join(sort_array(array_except(keys, expected_keys)), ",").alias(
                "extra_keys"
            ),
            line,
        )
    )
    return Output(spark, output_dir).write("faulty_lines", invalid_df).drop("raw_line")


def feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each top-level key in the feed with its position in the sorted header and how many objects contain it."""
    key_counts, num_objects = _count_items(
        _read_objects(spark, data_dir), json_objects.member_entries()["key"]
    )
    return with_row_number(key_counts, ["item"], "header_position").select(
        F.col("item").alias("key_name"),
        F.col("header_position").cast("int"),
        "line_count",
        try_divide("line_count", lit(num_objects)).alias("line_share"),
    )


def feed_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each field's type from all its values, so that even a single mismatched value is detected.

    ``value_type`` is the narrowest type that fits. ``loaded_type`` is the type that a loader without nullable
    integers and booleans would use, given the field's missing values.
    """

    def infer_member_type(member: Column) -> Column:
        return struct(
            member["key"].alias("key_name"),
            _infer_token_type(member["token"]).alias("token_type"),
        )

    def all_types_in(*types: str) -> Column:
        return bool_and(F.col("token_type").isin(*types))

    type_counts, num_objects = _count_items(
        _read_objects(spark, data_dir), json_objects.member_entries(), infer_member_type
    )
    non_null_count = zeroifnull(
        F.sum(when(F.col("token_type").isNotNull(), F.col("line_count")))
    )
    narrowest_type = (
        when(non_null_count == 0, "empty")
        .when(all_types_in("boolean"), "boolean")
        .when(all_types_in("bigint"), "bigint")
        .when(all_types_in("bigint", "double"), "double")
        .otherwise("string")
    )
    value_type = F.col("value_type")
    has_missing = F.col("missing_count") > 0
    loaded_type = (
        when(
            (value_type == "empty") | (has_missing & (value_type == "bigint")), "double"
        )
        .when(has_missing & (value_type == "boolean"), "string")
        .otherwise(value_type)
    )
    return (
        type_counts.select("item.*", "line_count")
        .groupBy("key_name")
        .agg(
            (num_objects - non_null_count).alias("missing_count"),
            narrowest_type.alias("value_type"),
        )
        .withColumn("loaded_type", loaded_type)
    )


def unseen_feed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category values in the live feed that are absent from the labelled transactions used for training."""
    string_cols = {
        name: format_category_code(F.col(name)) if name in CODE_COLUMNS else F.col(name)
        for name in CATEGORY_FIELDS
    }
    feature_values = array(
        *[
            struct(lit(name).alias("feature"), col.alias("feature_value"))
            for name, col in string_cols.items()
        ]
    )
    fields = {name: TRANSACTION_FIELDS[name] for name in CATEGORY_FIELDS}
    feed_df = readable_transactions(
        decode_feed(read_table(spark, data_dir, "card_txn_lines"), fields)
    )
    category_counts, num_objects = _count_items(feed_df, feature_values)
    line_share = try_divide("line_count", lit(num_objects)).alias("line_share")
    labelled_df = (
        read_table(spark, data_dir, "card_txns")
        .filter("is_fraud IS NOT NULL")
        .select(*CATEGORY_FIELDS)
    )
    known_categories = (
        normalize_missing_values(labelled_df).select(inline(feature_values)).distinct()
    )
    return (
        category_counts.select("item.*", "line_count", line_share, "first_line_id")
        .filter("feature_value IS NOT NULL")
        .join(known_categories, ["feature", "feature_value"], "left_anti")
    )


def _read_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return json_objects.with_members(
        read_table(spark, data_dir, "card_txn_lines"), "raw_line"
    )


def _read_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_members(spark, data_dir).filter(F.col("members").isNotNull())


def _count_items(
    lines_df: DataFrame,
    items: Column,
    key_func: Callable[[Column], Column] = lambda item: item,
) -> tuple[DataFrame, int]:
    """Return ``line_count`` and ``first_line_id`` per ``item`` (grouped by ``key_func``), and the total line count.

    A null sentinel is appended to each line's items. Its count is the total, so the feed is parsed only once.
    """
    exploded_df = lines_df.select(
        "line_id", explode(concat(items, array(lit(None)))).alias("item")
    )
    group_key = when(F.col("item").isNotNull(), key_func(F.col("item"))).alias("item")
    counts = materialize(
        exploded_df.groupBy(group_key).agg(
            count("*").alias("line_count"), F.min("line_id").alias("first_line_id")
        )
    )
    total_lines = sum(row.line_count for row in counts.filter("item IS NULL").collect())
    return counts.filter("item IS NOT NULL"), total_lines


def _infer_token_type(token: Column) -> Column:
    """Return the narrowest type of a JSON value, or null if the value is missing."""
    text = json_objects.unquote(token)
    # A number that overflows a double is decoded as an unquoted infinity literal, but must still count as numeric.
    is_json_number = ~json_objects.is_string(token) & ~left(token, lit(1)).isin(
        "{", "["
    )
    return when(
        text != "",
        when(json_objects.as_boolean(token).isNotNull(), "boolean")
        .when(is_full_match(text, INTEGER), "bigint")
        .when(is_json_number | is_full_match(text, DECIMAL_PATTERN), "double")
        .otherwise("string"),
    )
