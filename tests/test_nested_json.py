"""Tests for parsing nested JSON into typed data. All lines are synthetic, and many are intentionally malformed."""

import json
import math
from collections import defaultdict

import pytest

from fareguard.plans.any_files import flatten_nested_json, profile_nested_json
from fareguard.sources import nested_json
from tests.odd_tables import MALFORMED_JSON, NON_OBJECT_INPUTS
from tests.support import add_rows, assert_same_rows, get_physical_plan, read_table_rows
from tests.test_sources import generate_mutated_json, parse_strict_json_object

TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    int: "bigint",
    float: "double",
    dict: "object",
    list: "array",
}
EDGE_CASE_LINES = [
    '{"a/b": {"~": {"": [[], {}, null, [true]]}}, "A/B": " 5 ", "0": ""}',
    '{"a": {"x": 1, "y": 2}, "a": {"x": 3, "x": "z"}}',
    '{"n": [5, 5.0, 5e0, -0, 0.1, 1e999, 1e-999, 999999999999999999, -1000000000000000000, 1'
    + "0" * 50
    + "]}",
    '{"n": [0.12345678901234567890123, 1234567890123456789012345, 100.00, -9223372036854775808], "\\u00e9\\n": 1}',
    '{"deep": ' + '[{"k": ' * 9 + '[1, {}], "beside": 2' + "}]" * 9 + "}",
    '{"a": 1}, "x"]',
    '{"a": NaN}',
    "{}",
]


def reference_leaves(value, path=""):
    children = (
        value.items()
        if isinstance(value, dict)
        else enumerate(value) if isinstance(value, list) else ()
    )
    for key, child in children:
        yield from reference_leaves(
            child, f"{path}/{str(key).replace('~', '~0').replace('/', '~1')}"
        )
    if path and not (value and isinstance(value, dict | list)):
        value = float(value) if type(value) is int and abs(value) >= 10**18 else value
        leaf_type, value = TYPE_NAMES.get(type(value), "null"), (
            None if value in (math.inf, -math.inf) else value
        )
        yield path, leaf_type, *(
            value if leaf_type == type_name else None
            for type_name in nested_json.LEAF_TYPES
        )


@pytest.fixture(scope="module")
def feed(tiny_dir, odd_dir, tmp_path_factory):
    raw_lines = [
        row["raw_line"]
        for input_dir in (tiny_dir, odd_dir)
        for row in read_table_rows(input_dir, "card_txn_lines")
    ]
    lines = list(
        enumerate(
            [
                *raw_lines,
                *EDGE_CASE_LINES,
                *EDGE_CASE_LINES,
                *NON_OBJECT_INPUTS,
                *MALFORMED_JSON,
                *generate_mutated_json(3000),
            ]
        )
    )
    objects = {line_id: parse_strict_json_object(line or "") for line_id, line in lines}
    return add_rows(tmp_path_factory.mktemp("feed"), "card_txn_lines", lines), objects


def test_flattened_leaves_match_reference_parser(spark, feed, tmp_path):
    input_dir, objects = feed
    leaves_df = flatten_nested_json(spark, input_dir, str(tmp_path))
    assert "Exchange" not in get_physical_plan(leaves_df)
    expected = [
        (line_id, *leaf)
        for line_id, value in objects.items()
        for leaf in reference_leaves(value)
    ]
    assert sorted(map(tuple, leaves_df.collect())) == sorted(expected)
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert sorted(row.line_id for row in quarantined) == [
        line_id for line_id, value in objects.items() if value is None
    ]
    assert spark.read.parquet(f"{tmp_path}/records").dtypes == [
        ("line_id", "bigint"),
        ("record", "variant"),
    ]


def test_profile_counts_types_per_path(spark, feed, tmp_path):
    input_dir, objects = feed
    groups, expected = defaultdict(list), []
    for path, leaf_type, _, _, *numbers in (
        leaf for value in objects.values() for leaf in reference_leaves(value)
    ):
        groups[
            "/".join(
                "*" if segment.isdigit() else segment for segment in path.split("/")
            ),
            leaf_type,
        ].append(numbers)
    for group_key, pairs in groups.items():
        numbers = [
            float(number) for pair in pairs for number in pair if number is not None
        ]
        expected.append(
            (
                *group_key,
                len(pairs),
                min(numbers, default=None),
                max(numbers, default=None),
            )
        )
    assert_same_rows(
        profile_nested_json(spark, input_dir, str(tmp_path)).collect(), expected
    )
    assert "deep: ARRAY<STRUCT<k: ARRAY<" in (tmp_path / "schema.txt").read_text()


def test_cast_to_struct_uses_merged_schema(spark):
    values = [
        {"wallet": {"checks": [1, 2], "ok": True}, "VOID": "x", "mixed": 1},
        {"OBJECT<": None, "mixed": "one"},
    ]
    lines_df = spark.createDataFrame(
        [(json.dumps(value),) for value in values], "line string"
    )
    typed_df = nested_json.cast_to_struct(
        nested_json.with_variant_record(lines_df, "line")
    ).select("record.*")
    assert dict(typed_df.dtypes) == {
        "OBJECT<": "variant",
        "VOID": "string",
        "mixed": "variant",
        "wallet": "struct<checks:array<bigint>,ok:boolean>",
    }
    assert [row.wallet and row.wallet.asDict() for row in typed_df.collect()] == [
        values[0]["wallet"],
        None,
    ]


def test_empty_feed_produces_empty_profile(spark, tmp_path):
    assert profile_nested_json(
        spark, add_rows(tmp_path, "card_txn_lines", [])
    ).isEmpty()
