"""Strict conversions between strings and numbers.

A plain cast is too lenient for raw feeds: it trims whitespace and accepts ``inf``, ``1d`` or ``0x1p3``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, rint, when

from fareguard.functions.values import finite

DIGITS_PATTERN = r"[0-9]{1,18}"
INTEGER = rf"-?{DIGITS_PATTERN}"
DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the regex."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_integer(text: Column, pattern: str = INTEGER) -> Column:
    """Parse up to 18 digits with an optional minus sign as a bigint. Return null if invalid."""
    return when(is_full_match(text, pattern), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal with optional minus sign, fraction and exponent as a double. Return null if invalid."""
    return when(is_full_match(text, DECIMAL_PATTERN), finite(text.try_cast("double")))


def format_category_code(code: Column) -> Column:
    """Format a numeric category code with one decimal place, e.g. 5 as ``'5.0'``, preserving nulls."""
    # In practice codes are small integers, for which a much cheaper cast produces the same string.
    is_small_integer = (F.abs(code) < 1e7) & (code == rint(code))
    return when(is_small_integer, (code + 0.0).cast("string")).when(
        code.isNotNull(), format_string("%.1f", code)
    )
