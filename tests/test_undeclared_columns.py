"""Tests for jobs that infer their schema from the data. All records and malformed lines are synthetic."""

import csv
import math

import pytest

from fareguard.plans.any_files import convert_any_json_lines, profile_any_csv
from fareguard.plans.features import features_of_any_table
from tests.support import assert_same_rows


def test_profiles_csv_with_inferred_schema(spark, tmp_path):
    header = 'cardCVV,"a ""b"".c",isFraud,,cardCVV'
    lines = [
        "",
        'a"b',
        header,
        "+5,.5,TRUE,NaN,x",
        '007,"5.",false,,1e2',
        header,
        "-3",
        "1,2,3,4,5,6",
        "+5,1e999",
    ]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    assert_same_rows(
        profile_any_csv(spark, f"{tmp_path}/export.csv", f"{tmp_path}/out").collect(),
        [
            (1, "cardCVV", "bigint", 4, 0, 3, 4, 3.5, math.sqrt(59 / 3), -3.0, 7.0),
            (2, 'a "b".c', "string", 4, 1, 3, 2, 2.75, math.sqrt(10.125), 0.5, 5.0),
            (3, "isFraud", "boolean", 4, 2, 2, 0, None, None, None, None),
            (4, "", "empty", 4, 4, 0, 0, None, None, None, None),
            (5, "cardCVV", "string", 4, 2, 2, 1, 100.0, None, 100.0, 100.0),
        ],
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "line_id", "reason"
    )
    assert_same_rows(quarantine_df.collect(), [(1, "misquoted"), (7, "too_long")])


def test_profiles_multiline_csv_when_enabled(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        'note,n\n"two\nlines",1\nplain,3\na,2,surplus\n'
    )
    profile_df = profile_any_csv(spark, f"{tmp_path}/export.csv", multi_line=True)
    actual_df = profile_df.select("column_name", "inferred_type", "row_count", "mean")
    assert_same_rows(
        actual_df.collect(), [("note", "string", 2, None), ("n", "bigint", 2, 2.0)]
    )


def test_converts_arbitrary_jsonl_to_csv(spark, tmp_path):
    lines = [
        r'{"cardCVV": "007", "cardcvv": 1, "cardcvv": 0.12345678901234567890, "line_id": " a,\"b\"\\\r\n€"}',
        "{1: 2}",
        r'{"a.`b": {"z": [1e999, "# \" x", null], "a": true}, "": false, "cardCVV": "", "gone": null}',
        '{"n": 007}',
    ]
    (tmp_path / "feed.jsonl").write_text("\n".join(lines))
    cells_df = convert_any_json_lines(
        spark, f"{tmp_path}/feed.jsonl", f"{tmp_path}/out"
    )
    nested_json, text = r'{"z":[1e999,"# \" x",null],"a":true}', ' a,"b"\\\r\n€'
    assert_same_rows(
        cells_df.collect(),
        [
            (0, 3, "cardCVV", "007", None),
            (0, 4, "cardcvv", None, 0.12345678901234568),
            (0, 6, "line_id", text, None),
            (2, 1, "", "false", None),
            (2, 2, "a.`b", nested_json, None),
        ],
    )
    (csv_path,) = (tmp_path / "out" / "records.csv").glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        assert list(csv.reader(csv_file)) == [
            ["line_id", "", "a.`b", "cardCVV", "cardcvv", "gone", "line_id"],
            ["0", "", "", "007", "0.12345678901234567890", "", text],
            ["2", "false", nested_json, "", "", "", ""],
        ]
    assert sorted(
        row.line_id
        for row in spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    ) == [1, 3]


def test_builds_features_from_inferred_schema(spark, tmp_path):
    lines = [
        "txnId,newScore,isFraud,present,shop.name,amount,seen,unused,secret",
        "1,2,true,true,b,0,1,,7",
    ]
    (tmp_path / "table.csv").write_text(
        "\n".join([*lines, "2,,false,,B,-1,3,,8", "3,-4,true,true,b,1,,,9"])
    )
    args = (spark, f"{tmp_path}/table.csv", "txn_id", "is_fraud", ["amount"], ["seen"])
    assert_same_rows(
        features_of_any_table(*args, ["secret"], f"{tmp_path}/out").collect(),
        [
            (0, "shop.name", "indicator", "B", 3, 0.0, 1.0, 0.0),
            (1, "shop.name", "indicator", "b", 3, 0.0, 1.0, 1.0),
            (2, "present", "indicator", "None", 3, 0.0, 1.0, 0.0),
            (3, "present", "indicator", "true", 3, 0.0, 1.0, 1.0),
            (4, "amount", "log", None, 2, math.log(0.01), 0.0, math.log(0.1)),
            (5, "seen", "scaled", None, 2, -1.0, 1.0, -1.0),
            (6, "newScore", "plain", None, 2, -4.0, 2.0, -1.0),
        ],
    )
    assert spark.read.parquet(f"{tmp_path}/out/features").columns == [
        "txnId",
        "label",
        "features",
    ]
    with pytest.raises(ValueError, match="secrets"):
        features_of_any_table(*args, ["secrets"])


def test_builds_features_without_id_column(spark, tmp_path):
    (tmp_path / "export.csv").write_text("Time,V1,Amount,Class\n0,0.5,1,0\n2,-1,0,1\n")
    column_roles = "txn_id", "fraud_class", ["amount"], ["elapsed_seconds"]
    stats_df = features_of_any_table(
        spark, f"{tmp_path}/export.csv", *column_roles, output_dir=f"{tmp_path}/out"
    )
    assert [row[1:3] for row in sorted(stats_df.collect())] == [
        ("Amount", "log"),
        ("Time", "scaled"),
        ("V1", "plain"),
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/features").drop("features").collect(),
        [(1, 0), (2, 1)],
    )
