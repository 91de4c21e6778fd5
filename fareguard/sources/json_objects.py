"""Strict parsing of a string column expected to contain one JSON object per row.

On its own, ``from_json`` ignores trailing content after the first value and does not distinguish ``5`` from ``"5"``.
Two preprocessing steps address this while still parsing the text only once, in the JVM:

* Every JSON string, including keys, is prefixed with a space as a marker. A parsed value, called a *token* here, is
  a string if and only if it starts with the marker; any other token is the JSON text of a number, boolean or container.
* The text is wrapped in an array, followed by a sentinel object with an unmarked key. No input can forge the
  sentinel, so finding it as the second element proves that the text was exactly one value.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    arrays_zip,
    coalesce,
    col,
    concat,
    element_at,
    from_json,
    get,
    lit,
    map_contains_key,
    map_from_arrays,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    reverse,
    size,
    substr,
    transform,
    try_element_at,
    when,
)

from fareguard.functions.text import parse_decimal, parse_integer
from fareguard.functions.values import with_pushdown_barrier, finite

_STRING_MARKER = " "
_STRING_LITERAL_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'

NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"

# To preserve its original formatting, a number is passed through the parser as a string with a separate marker.
_NUMBER_MARKER = "#"
_NEXT_NUMBER_PATTERN = (
    rf'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)({NUMBER_PATTERN})(?!\s*:)'
)
_MARKED_LITERAL_PATTERN = (
    rf'(?s)"{_NUMBER_MARKER}([^"]*+)"|("){_STRING_MARKER}((?:[^"\\]++|\\.)*+")'
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def with_fields(df: DataFrame, json_col: str, keys: Iterable[str]) -> DataFrame:
    """Add ``fields``, a struct of tokens for the given keys, or null if the text is not exactly one JSON object.

    Missing keys and JSON nulls become null, and duplicate keys keep their last value. Access tokens with
    :func:`field`.
    """
    fields_ddl = "".join(f"`{_STRING_MARKER}{key}`: string, " for key in keys)
    return _with_parsed_object(
        df, _mark_strings(col(json_col)), f"struct<{fields_ddl}end: string>", "fields"
    )


def field(key: str) -> Column:
    """Return the token for a key declared in :func:`with_fields`."""
    return col(f"fields.`{_STRING_MARKER}{key}`")


def with_members(
    df: DataFrame, json_col: str, keep_spelling: bool = False
) -> DataFrame:
    """Add ``members``, a map of each top-level key to its last token, or null if the text is not exactly one object.

    Unlike :func:`with_fields`, this distinguishes missing keys from JSON nulls and retains unknown keys. Access the
    result with :func:`member`, :func:`has_member` and :func:`member_entries`. With ``keep_spelling``, numbers keep
    their original formatting and precision, and tokens must be read with :func:`token_to_text`.
    """
    # ``from_json`` keeps one map entry per occurrence of a duplicate key, so deduplicate and keep the last value.
    keys = map_keys("members")
    tokens = map_values("members")
    distinct_keys = array_distinct(keys)
    last_tokens = transform(
        distinct_keys,
        lambda key: element_at(tokens, -array_position(reverse(keys), key).cast("int")),
    )
    members = when(
        size(distinct_keys) < size(keys), map_from_arrays(distinct_keys, last_tokens)
    ).otherwise(col("members"))
    marked_json = _mark_strings(col(json_col))
    if keep_spelling:
        marked_json = regexp_replace(
            marked_json, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"'
        )
    return _with_parsed_object(
        df, marked_json, "map<string, string>", "members"
    ).withColumn("members", with_pushdown_barrier(members))


def member(key: Column | str) -> Column:
    """Return the token for a key, or null if the key is missing or its value is null."""
    return try_element_at("members", concat(lit(_STRING_MARKER), lit(key)))


def has_member(key: str) -> Column:
    """Check whether the object contains the key, even if its value is null."""
    return map_contains_key("members", _STRING_MARKER + key)


def member_entries() -> Column:
    """Return the object's members as an array of (``key``, ``token``) structs."""
    keys = transform(map_keys("members"), _strip_marker)
    return arrays_zip(keys.alias("key"), map_values("members").alias("token"))


def is_string(token: Column) -> Column:
    """Check whether the token represents a JSON string."""
    return token.startswith(_STRING_MARKER)


def as_string(token: Column) -> Column:
    """Return the unescaped value of a JSON string, or null for any other token."""
    return when(is_string(token), _strip_marker(token))


def as_boolean(token: Column) -> Column:
    """Parse JSON ``true`` or ``false``, returning null for any other token."""
    return when(token == "true", True).when(token == "false", False)


def as_number(token: Column) -> Column:
    """Parse a finite JSON number, returning null for any other token, including quoted numbers."""
    return when(~is_string(token), finite(token.try_cast("double")))


def unquote(token: Column) -> Column:
    """Return the token's text, whether or not it was quoted."""
    return coalesce(as_string(token), token)


def token_to_text(token: Column) -> Column:
    """Convert a token to text, unescaping strings and rendering other values as compact JSON."""
    is_marked = is_string(token) | token.startswith(_NUMBER_MARKER)
    return when(is_marked, _strip_marker(token)).otherwise(
        regexp_replace(token, _MARKED_LITERAL_PATTERN, "$1$2$3")
    )


def as_decimal(token: Column) -> Column:
    """Parse a quoted or unquoted decimal number. Values that overflow a double become infinite or null."""
    return when(~is_string(token), token.try_cast("double")).when(
        token != _STRING_MARKER, parse_decimal(_strip_marker(token))
    )


def as_integer(token: Column) -> Column:
    """Parse a quoted or unquoted integer of up to 18 digits with an optional minus sign."""
    return parse_integer(unquote(token))


def _mark_strings(text: Column) -> Column:
    # A space after a closing quote is harmless, so only text with escaped quotes needs the slower regex.
    regex_marked = regexp_replace(text, _STRING_LITERAL_PATTERN, f'"{_STRING_MARKER}$1')
    return when(text.contains('\\"'), regex_marked).otherwise(
        replace(text, lit('"'), lit(f'"{_STRING_MARKER}'))
    )


def _strip_marker(text: Column) -> Column:
    return substr(text, lit(len(_STRING_MARKER) + 1))


def _with_parsed_object(
    df: DataFrame, marked_json: Column, object_type: str, output_col: str
) -> DataFrame:
    wrapped_json = concat(lit('{"items":['), marked_json, lit(',{"end":""}]}'))
    parsed = from_json(
        wrapped_json, f"items array<{object_type}>, error string", _STRICT_JSON_OPTIONS
    )
    items = col(f"{output_col}.items")
    is_single_object = (
        col(f"{output_col}.error").isNull()
        & (size(items) == 2)
        & get(items, 1)["end"].isNotNull()
    )
    return df.withColumn(output_col, with_pushdown_barrier(parsed)).withColumn(
        output_col, when(is_single_object, get(items, 0))
    )
