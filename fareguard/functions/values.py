"""Helpers for missing values, and arithmetic that is safe on empty groups."""

from __future__ import annotations

import json
import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    explode,
    floor,
    from_json,
    lit,
    lower,
    nullif,
    spark_partition_id,
    try_divide,
    when,
)

MIN_AMOUNT = 0.01
TASKS_PER_GROUP = 512


def as_column(value: Column | str | float) -> Column:
    """Convert a value to a Column, treating a string as a column name and a number as a literal."""
    if isinstance(value, Column):
        return value
    return col(value) if isinstance(value, str) else lit(value)


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal of the given SQL type. ``lit`` would send it to the JVM one element at a time."""
    return from_json(lit(json.dumps(value)), data_type)


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so that Spark does not recompute it in every downstream filter.

    The wrapper is a single-row generator, because filters on a generator's output are not pushed below it.
    """
    return explode(array(expr))


def finite(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(number)
    return when(F.abs(number) < math.inf, number)


def non_empty(text: Column | str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def parse_binary_label(label: Column) -> Column:
    """Parse a boolean, numeric or string label: 1 for true or 1, 0 for false or 0, and null otherwise."""
    text = lower(label.cast("string"))
    number = text.try_cast("double")
    return when((text == "true") | (number == 1), 1).when(
        (text == "false") | (number == 0), 0
    )


def sum_or_zero(number: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(number), lit(0))


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning 0 for a zero denominator or null input, as is conventional for precision and recall."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def snap_to_zero(number: Column, tolerance: float = 1e-9) -> Column:
    """Set values within ``tolerance`` of zero to exactly zero, so floating-point error cannot affect sign checks."""
    return when(F.abs(number) <= tolerance, 0.0).otherwise(number)


def replace_zero_amount(amount: Column | str) -> Column:
    """Replace an amount of exactly 0 with one cent so its logarithm is defined. Negative amounts are unchanged."""
    amount = as_column(amount)
    return when(amount == 0, MIN_AMOUNT).otherwise(amount)


def logistic(log_odds: Column | str) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-as_column(log_odds)))


def partition_group_key() -> Column:
    """Return a grouping key shared by the rows of adjacent partitions.

    Sketches are merged by this key first, so that no single task has to merge one from every input split.
    """
    return floor(spark_partition_id() / TASKS_PER_GROUP)
