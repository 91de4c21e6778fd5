"""Tests for source parsing and file formats. All transactions and malformed lines are synthetic."""

import json
import random
from datetime import date
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import col

from fareguard.functions.dates import calendar_features, parse_day, week_end
from fareguard.functions.text import format_category_code
from fareguard.operators.transactions import IDENTIFIER_COLUMNS, clean_card_transactions
from fareguard.plans.booking_loads import booking_study, load_booking_csv
from fareguard.plans.feed import convert_feed_to_csv, feed_column_types
from fareguard.plans.transactions import (
    clean_card_txns,
    explore_card_txns,
    explore_pca_txns,
)
from fareguard.sources import files, json_objects
from fareguard.sources.csv_tables import read_csv_as_text
from fareguard.sources.schemas import TRANSACTION_FIELDS
from fareguard.sources.tables import QUARANTINE_DIR_CONF, read_table
from tests.support import add_rows, assert_same_rows, setting


def parse_strict_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def generate_mutated_json(count):
    rng = random.Random(11)
    seeds = [
        '{"a": "x\\"y\\\\", "b": [1, {"a": 2}], "c": -1.5e3}',
        '{"b":true,"a":null,"\\u0061":"z"}',
        "{}",
    ]
    tokens = [
        *"{}[]\",:\\ \t\n01.-ea'~",
        "NaN",
        "null",
        ',{"end":""}]}',
        '"end"',
        "/**/",
        "\x00",
        "\ufeff",
        "é",
    ]
    for _ in range(count):
        text = rng.choice(seeds)
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos] + rng.choice(["", *tokens]) + text[pos + rng.randrange(2) :]
            )
        yield text


def test_json_decoding_matches_strict_parser(spark):
    json_df = spark.createDataFrame(
        [(text,) for text in set(generate_mutated_json(20_000))], "text string"
    )
    decoded_df = json_objects.with_members(
        json_objects.with_fields(json_df, "text", ["a"]), "text"
    ).select(
        "text",
        col("fields").isNotNull(),
        json_objects.member_entries()["key"],
        json_objects.as_string(json_objects.field("a")),
        json_objects.as_string(json_objects.member("a")),
    )
    for text, is_valid, keys, field_value, member_value in decoded_df.collect():
        expected = parse_strict_json_object(text)
        assert is_valid == (keys is not None) == (expected is not None), text
        if is_valid:
            assert sorted(keys) == sorted(expected), text
            assert (
                field_value
                == member_value
                == (expected["a"] if isinstance(expected.get("a"), str) else None)
            ), text


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(2)
    names = [
        "".join(rng.choices(',"\\\r\n\t #é\U0001f697a\x00\ufeff', k=rng.randint(1, 5)))
        for _ in range(3000)
    ]
    names += ['\\"' * 100_000, "null", "NaN"]
    lines = enumerate(
        json.dumps({"merchant_name": name, "transaction_type": name}) for name in names
    )
    csv_df = convert_feed_to_csv(spark, add_rows(tmp_path, "card_txn_lines", lines))
    assert_same_rows(
        csv_df.select("line_id", "merchant_name", "transaction_type").collect(),
        zip(range(len(names)), names, names),
    )


def test_csv_conversion_writes_sorted_header_and_overwrites_on_rerun(spark, tmp_path):
    output_dir = tmp_path / "out"
    convert_feed_to_csv(
        spark,
        add_rows(tmp_path / "old", "card_txn_lines", [(8, "{}"), (9, "[]")]),
        str(output_dir),
    )
    lines = [
        (1, '{"card_cvv": "007", "acq_country": "", "is_fraud": "true"}'),
        (2, '{"card_cvv": '),
    ]
    convert_feed_to_csv(
        spark, add_rows(tmp_path / "new", "card_txn_lines", lines), str(output_dir)
    )
    (csv_path,) = (output_dir / "transactions.csv").glob("*.csv")
    header = ",".join(["line_id", *sorted(TRANSACTION_FIELDS)])
    assert csv_path.read_text().splitlines() == [header, "1,,,,,7" + "," * 24]
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/quarantine").collect(), lines[1:]
    )


def test_type_inference_uses_all_values(spark, tmp_path):
    lines = [
        '{"whole": "05", "gappy": 1, "float": 5.0, "long": 1234567890123456789, "flag": true, "odd": 1, "none": ""}',
        '{"whole": "x", "whole": -7, "float": 5, "long": 1e999, "flag": false, "odd": "true", "none": null}',
    ]
    assert_same_rows(
        feed_column_types(
            spark, add_rows(tmp_path, "card_txn_lines", enumerate(lines))
        ).collect(),
        [
            ("whole", 0, "bigint", "bigint"),
            ("gappy", 1, "bigint", "double"),
            ("float", 0, "double", "double"),
            ("long", 0, "double", "double"),
            ("flag", 0, "boolean", "boolean"),
            ("odd", 0, "string", "string"),
            ("none", 2, "empty", "double"),
        ],
    )


def test_invalid_booking_lines_are_quarantined_with_reason(spark, tmp_path):
    reasons = {
        " ": "blank",
        "7,2025-01-05,1,suv,2,45": "malformed",
        '7,2025-01-05,1,s"uv,2,45,1': "malformed",
        "7,2025-02-30,1,suv,2,$45,1": "bad_listing_date",
        "7,2025-01-05,1,suv,inf,45,1": "bad_demand_supply_ratio",
        "7,2025-01-05,1,suv,2,45,yes": "bad_is_booked",
    }
    header = "vehicle_id,listing_date,tmv,category_grouped,demand_supply_ratio,price,is_booked"
    lines = ['"007",2025-1-5,""," a,""b""",2e0,45,1', header, *reasons]
    bookings_df = load_booking_csv(
        spark, add_rows(tmp_path, "booking_lines", enumerate(lines)), f"{tmp_path}/out"
    )
    assert_same_rows(
        bookings_df.collect(),
        [(0, 7, date(2025, 1, 5), None, ' a,"b"', 2.0, 45.0, 1, 45.0)],
    )
    assert (
        dict(
            spark.read.parquet(f"{tmp_path}/out/quarantine")
            .select("raw_line", "reason")
            .collect()
        )
        == reasons
    )


def test_booking_study_reads_headerless_csv(spark, tmp_path):
    csv_path = tmp_path / "export.csv"
    csv_path.write_text("7,2018-11-14,1,suv,2,40,1\n7,2018-11-28,1,suv,4,60,1\n")
    report_df = (
        booking_study(spark, str(csv_path), f"{tmp_path}/out")
        .where("report = 'week'")
        .drop("report")
    )
    assert_same_rows(
        report_df.collect(),
        [
            ("2018-11-18", 1, 1, 40.0, 40.0, 2.0),
            ("2018-11-25", 0, 0, 0.0, None, None),
            ("2018-12-02", 1, 1, 60.0, 60.0, 4.0),
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/demand_curve").collect(),
        [(40.0, 1, 1), (60.0, 1, 1)],
    )


def test_csv_with_column_aliases_and_no_ids_matches_parquet_profile(
    spark, tiny_dir, tmp_path
):
    pdf = (
        pd.read_parquet(Path(tiny_dir) / "pca_txns.parquet")
        .drop(columns="txn_id")
        .astype(float)
    )
    pdf = pdf.rename(
        columns={"elapsed_seconds": "time", "fraud_class": "class"}
    ).rename(columns=str.capitalize)
    pdf[pdf.columns[::-1]].to_csv(tmp_path / "export.csv", index=False)
    csv_profile_df = explore_pca_txns(spark, f"{tmp_path}/export.csv")
    assert_same_rows(
        csv_profile_df.collect(), explore_pca_txns(spark, tiny_dir).collect()
    )


def test_read_table_accepts_jsonl_with_camel_case_keys(spark, tmp_path):
    plan = {
        "planId": "4",
        "categoryGrouped": "suv",
        "score": 1,
        "elasticity": "",
        "nominalPrice": "55.5",
    }
    (tmp_path / "price_plans.jsonl").write_text(json.dumps(plan))
    assert_same_rows(
        read_table(spark, str(tmp_path), "price_plans").collect(),
        [(4, "suv", 1.0, None, 55.5)],
    )


def test_read_table_quarantines_invalid_json_lines(spark, tmp_path):
    plan = json.dumps(
        {"category_grouped": "suv", "score": 1, "elasticity": None, "nominal_price": 55}
    )
    (tmp_path / "price_plans.jsonl").write_text(
        f"{plan}\n{plan[:20]}\n\n[{plan}]\n{plan}\n"
    )
    with setting(spark, QUARANTINE_DIR_CONF, f"{tmp_path}/bad"):
        assert sorted(
            row.plan_id
            for row in read_table(spark, str(tmp_path), "price_plans").collect()
        ) == [0, 1]
    quarantine_df = spark.read.parquet(f"{tmp_path}/bad/price_plans")
    assert {row.raw_line for row in quarantine_df.collect()} == {plan[:20], f"[{plan}]"}
    with pytest.raises(ValueError, match="period_date"):
        read_table(spark, f"{tmp_path}/price_plans.jsonl", "plan_periods")


@pytest.mark.parametrize("split_bytes", ["128m", "5000"])
def test_csv_records_and_ids_are_independent_of_partition_size(
    spark, tmp_path, split_bytes
):
    csv_dir = tmp_path / "price_plans.csv"
    header = "category_grouped,score,elasticity,nominal_price\n"
    csv_dir.mkdir()
    (csv_dir / "a [1].csv").write_text(
        header + "".join(f'"a ""b""",{number},1,1\n' for number in range(3000))
    )
    (csv_dir / "b 50%.csv").write_text(
        header + "".join(f'"two\nlines",{number},1,1\n' for number in range(3000, 4000))
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", split_bytes):
        split_count = (
            read_csv_as_text(spark, f"{csv_dir}/a*")
            .select(files.ORIGIN_COLUMN)
            .distinct()
            .count()
        )
        plans = read_table(spark, str(tmp_path), "price_plans").collect()
    assert split_count > 10 if split_bytes == "5000" else split_count == 1
    assert sorted(row[:3] for row in plans) == [
        (n, 'a "b"' if n < 3000 else "two\nlines", n) for n in range(4000)
    ]


def test_read_csv_supports_schema_inference(spark, tmp_path):
    (tmp_path / "any.csv").write_text("id,amount,flag,name\n1,2.5,True,a\n2,,False,\n")
    df = files.read_csv(spark, f"{tmp_path}/any.csv", inferSchema=True)
    assert_same_rows(df.collect(), [(1, 2.5, True, "a"), (2, None, False, None)])


def test_errors_identify_missing_tables_and_columns(spark, tiny_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="card_txns"):
        read_table(spark, str(tmp_path), "card_txns")
    incomplete_df = read_table(spark, tiny_dir, "card_txns").drop("entered_cvv")
    with pytest.raises(ValueError, match="entered_cvv"):
        clean_card_transactions(incomplete_df)
    incomplete_df.write.parquet(f"{tmp_path}/card_txns.parquet")
    with pytest.raises(ValueError, match="entered_cvv"):
        clean_card_txns(spark, str(tmp_path))


def test_empty_columns_are_detected_from_data_and_dropped(spark, tmp_path):
    rows = [
        {
            "txn_id": 1,
            "merchant_zip": 1.0,
            "echo_buffer": float("nan"),
            "card_cvv": 1,
            "acq_country": "",
        }
    ]
    input_dir = add_rows(tmp_path, "card_txns", rows)
    explore_card_txns(spark, input_dir, f"{tmp_path}/explored")
    assert spark.read.parquet(f"{tmp_path}/explored/transactions").columns == [
        "txn_id",
        "card_cvv",
        "merchant_zip",
    ]
    assert (
        clean_card_txns(spark, input_dir, f"{tmp_path}/cleaned").first().acq_country
        == "None"
    )
    output_columns = set(spark.read.parquet(f"{tmp_path}/cleaned/transactions").columns)
    assert "merchant_zip" in output_columns and not output_columns & {
        "echo_buffer",
        "acq_country",
        *IDENTIFIER_COLUMNS,
    }


def test_calendar_features(spark):
    dates_df = spark.createDataFrame(
        [("2018-11-14",), ("2018-11-18",), ("2018-12-31",), ("0000-01-01",)],
        "text string",
    )
    date_col = parse_day(col("text"))
    assert_same_rows(
        dates_df.select(
            *calendar_features(date_col).values(), week_end(date_col)
        ).collect(),
        [
            (14, 46, 11, date(2018, 11, 18)),
            (18, 46, 11, date(2018, 11, 18)),
            (31, 1, 12, date(2019, 1, 6)),
            (None, None, None, None),
        ],
    )


def test_category_codes_are_formatted_to_one_decimal_place(spark):
    expected = {5.0: "5.0", -0.0: "0.0", 2.71: "2.7", 1e8: "100000000.0", None: None}
    codes_df = spark.createDataFrame([(code,) for code in expected], "code double")
    assert (
        dict(codes_df.select("code", format_category_code(col("code"))).collect())
        == expected
    )
