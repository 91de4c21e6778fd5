"""Parse and validate raw lines from the booking CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, from_csv, lit, when

from fareguard.functions.dates import parse_day
from fareguard.functions.text import (
    DIGITS_PATTERN,
    is_full_match,
    parse_decimal,
    parse_integer,
)
from fareguard.functions.values import with_pushdown_barrier
from fareguard.sources.files import CSV_QUOTE_OPTIONS
from fareguard.sources.schemas import LISTING_FIELDS, to_ddl

# Spark's CSV parser pads short lines and repairs stray quotes, so line structure is validated separately.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_LINE_PATTERN = ",".join([_FIELD_PATTERN] * len(LISTING_FIELDS))

_PARSERS = {
    "vehicle_id": lambda text: parse_integer(text, DIGITS_PATTERN),
    "listing_date": parse_day,
    "tmv": parse_decimal,
    "category_grouped": lambda text: text,
    "demand_supply_ratio": parse_decimal,
    "price": parse_decimal,
    "is_booked": lambda text: when(text == "1", 1).when(text == "0", 0),
}


def decode_booking_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into seven typed columns. Empty fields become null; an unparseable field invalidates the line.

    ``reason`` is null for valid lines. Otherwise it is ``blank``, ``malformed``, ``header``, or ``bad_<field>`` for
    the first invalid field, and ``raw_line`` is retained.
    """
    line = col("raw_line")
    parsed_csv = from_csv(
        line, to_ddl(dict.fromkeys(LISTING_FIELDS, "string")), CSV_QUOTE_OPTIONS
    )
    raw_fields = {name: col(f"texts.{name}") for name in LISTING_FIELDS}
    field_errors = [
        when(text.isNotNull() & col(name).isNull(), f"bad_{name}")
        for name, text in raw_fields.items()
    ]
    reason = (
        when(line.isNull() | is_full_match(line, r"\s*"), "blank")
        .when(col("texts").isNull(), "malformed")
        .when(array(*raw_fields.values()) == lit(list(LISTING_FIELDS)), "header")
        .otherwise(coalesce(*field_errors))
    )
    return (
        lines_df.withColumn(
            "texts",
            with_pushdown_barrier(when(is_full_match(line, _LINE_PATTERN), parsed_csv)),
        )
        .withColumns({name: _PARSERS[name](text) for name, text in raw_fields.items()})
        .withColumn("reason", reason)
        .select(
            "line_id",
            *LISTING_FIELDS,
            "reason",
            when(col("reason").isNotNull(), line).alias("raw_line"),
        )
    )


def select_valid_listings(decoded_df: DataFrame) -> DataFrame:
    """Return the listings parsed from valid lines."""
    return decoded_df.filter(col("reason").isNull()).drop("reason", "raw_line")


def select_invalid_lines(decoded_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine. Header lines are expected between exports and are skipped."""
    return decoded_df.filter(col("reason") != "header").select(
        "line_id", "reason", "raw_line"
    )
