"""Parse nested JSON objects with an unknown schema into typed data using Spark's ``VARIANT`` type.

Each line is parsed once, in the JVM. Records can then be stored as variants, cast to a common schema, or flattened
to one row per value. Keys are treated as data throughout, so the number of distinct keys is unbounded.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    replace,
    schema_of_variant,
    schema_of_variant_agg,
    sha2,
    substring_index,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
)

from fareguard.functions.values import with_pushdown_barrier, finite
from fareguard.operators.columns import union_all
from fareguard.workspace import materialize

# Spark rejects objects with duplicate keys unless this session config is enabled, in which case it keeps the last value.
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

LEVELS_PER_PASS = 4
MAX_INTEGER = 10**18 - 1

LEAF_TYPES = ("string", "boolean", "bigint", "double")


def with_variant_record(lines_df: DataFrame, json_col: str) -> DataFrame:
    """Add ``record``, holding ``json_col`` parsed as a variant, or null if it is not exactly one JSON object.

    As a side effect, this enables ``ALLOW_DUPLICATE_KEYS_CONF`` for the session.
    """
    lines_df.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
    # Spark ignores trailing content after the first value, so append the input's hash as a sentinel. An input cannot
    # contain its own hash, so finding it directly after the first value proves there was no trailing content.
    sentinel = sha2(json_col, 256)
    wrapper_array = col("record")
    parsed = try_parse_json(concat(lit("["), json_col, lit(',"'), sentinel, lit('"]')))
    is_single_object = col(json_col).rlike(r"\A\s*\{") & (
        try_variant_get(wrapper_array, "$[1]", "string") == sentinel
    )
    record = when(is_single_object, variant_get(wrapper_array, "$[0]", "variant"))
    return lines_df.withColumn("record", with_pushdown_barrier(parsed)).withColumn(
        "record", record
    )


def infer_common_schema(records_df: DataFrame) -> str:
    """Infer a struct type compatible with every ``record``. Fields with conflicting types remain variants."""
    merged_schema = records_df.agg(schema_of_variant_agg("record")).first()[0]
    replacements = {"OBJECT<": "STRUCT<", "VOID": "VARIANT"}
    ddl = re.sub(
        r"`(?:[^`]|``)*`|\w+:|OBJECT<|VOID",
        lambda match: replacements.get(match[0], match[0]),
        merged_schema,
    )
    return ddl if ddl.startswith("STRUCT") else "STRUCT<>"


def cast_to_struct(records_df: DataFrame) -> DataFrame:
    """Cast ``record`` to the schema from :func:`infer_common_schema`, so nested fields become regular typed columns."""
    return records_df.withColumn(
        "record", col("record").cast(infer_common_schema(records_df))
    )


def flatten(records_df: DataFrame, key_col: str) -> DataFrame:
    """Flatten ``record`` to one row per leaf, with ``key_col``, ``path`` (RFC 6901), ``value_type`` and ``<type>_value``.

    Nulls, empty objects and empty arrays are leaves with no value. Integer literals of up to 18 digits are ``bigint``;
    other numbers are ``double``, or null on overflow. No shuffle is required. Each pass explodes ``LEVELS_PER_PASS``
    nesting levels and materializes only the deeper nodes for the next pass.
    """
    pending_df = _explode_nodes(
        records_df.select(key_col, lit("").alias("path"), col("record").alias("node")),
        key_col,
    )
    leaf_dfs = []
    pending_df = pending_df.filter("path != ''")
    while True:
        for _ in range(LEVELS_PER_PASS):
            pending_df = _explode_nodes(pending_df, key_col)
        leaf_dfs.append(pending_df.filter("NOT is_new"))
        if pending_df.filter("is_new").isEmpty():
            return _with_typed_values(union_all(leaf_dfs), key_col)
        pending_df = materialize(pending_df.filter("is_new"))


def _explode_nodes(nodes_df: DataFrame, key_col: str) -> DataFrame:
    """Explode each non-leaf ``node`` into its children, flagged with ``is_new``. Leaves pass through."""
    children_df = nodes_df.sparkSession.tvf.variant_explode_outer(
        col("node").outer()
    ).toDF("_place", "_name", "_member")
    escaped_name = replace(replace("_name", lit("~"), lit("~0")), lit("/"), lit("~1"))
    return nodes_df.lateralJoin(children_df).select(
        key_col,
        concat_ws(
            "/", "path", coalesce(escaped_name, col("_place").cast("string"))
        ).alias("path"),
        coalesce("_member", "node").alias("node"),
        col("_place").isNotNull().alias("is_new"),
    )


def _with_typed_values(leaves_df: DataFrame, key_col: str) -> DataFrame:
    variant_type, node = col("kind"), col("node")
    value_type = (
        when(
            variant_type.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"),
            lower(variant_type),
        )
        .when(variant_type == "VOID", "null")
        .when(
            (variant_type == "BIGINT")
            & node.try_cast("bigint").between(-MAX_INTEGER, MAX_INTEGER),
            "bigint",
        )
        .otherwise("double")
    )
    value_cols = {
        f"{dtype}_value": when(col("value_type") == dtype, node.try_cast(dtype))
        for dtype in LEAF_TYPES
    }
    return (
        leaves_df.withColumn("kind", substring_index(schema_of_variant(node), "<", 1))
        .withColumn("value_type", value_type)
        .withColumns(value_cols | {"double_value": finite(value_cols["double_value"])})
        .select(key_col, "path", "value_type", *value_cols)
    )
