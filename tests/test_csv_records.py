"""Tests for parallel reads of multiline CSV. All records are synthetic, and many are intentionally malformed."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import col, shiftright, size

from fareguard.operators.columns import normalize_missing_values
from fareguard.plans.any_files import load_any_csv, profile_any_csv
from fareguard.sources import csv_records
from fareguard.sources.csv_records import read_records
from fareguard.sources.csv_tables import read_csv_table
from fareguard.sources.schemas import TRANSACTION_FIELDS, to_ddl
from fareguard.sources.tables import read_with_inferred_schema, read_table
from tests.support import assert_same_rows, setting

MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"


def make_adversarial_csv(seed, num_records):
    """Generate CSV with stray quotes, blank lines, mixed line endings, and quoted text that looks like records."""
    rng, unquoted_values = random.Random(seed), [
        "",
        "x",
        '5" disk',
        'a""',
        "\\",
        " é ",
        "\x00",
        "#",
    ]
    quoted_parts = [
        '""',
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "\na,b,c\n",
        "x",
        "\\",
        '"",""',
        "line\n" * 60,
    ]

    def make_field():
        if rng.random() < 0.5:
            return rng.choice(unquoted_values)
        return (
            '"'
            + "".join(rng.choices(quoted_parts, k=rng.randrange(4)))
            + rng.choice(['"', '"', '"', '"tail', '" x"'])
        )

    records = (
        ",".join(make_field() for _ in range(rng.choice([1, 3, 3, 4])))
        for _ in range(num_records)
    )
    return (
        '\n"a\n",b,c\n'
        + "".join(record + rng.choice(["\n", "\r\n", "\n\n"]) for record in records)
        + ",,"
    )


@pytest.mark.parametrize("split_bytes", ["128m", "211"])
def test_records_match_reference_parser_for_any_split_size(
    spark, tmp_path, split_bytes
):
    texts = [
        make_adversarial_csv(1, 120),
        "",
        '"a\n",b,"c"\n',
        make_adversarial_csv(2, 40),
    ]
    expected = []
    for i, text in enumerate(texts):
        (tmp_path / f"part {i}.csv").write_bytes(
            text.encode("utf-8-sig" if i == 2 else "utf-8")
        )
        expected += [
            fields for fields in csv.reader(io.StringIO(text, newline="")) if fields
        ][1:]
    with setting(spark, MAX_PARTITION_BYTES_CONF, split_bytes), setting(
        spark, "spark.sql.files.openCostInBytes", "0"
    ):
        with setting(spark, "spark.sql.files.maxPartitionNum", "6"):
            with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "50"):
                header, records_df = read_records(spark, str(tmp_path))
    assert header == ["a\n", "b", "c"]
    assert sorted((row.row_no, row.fields) for row in records_df.collect()) == list(
        enumerate(expected, start=1)
    )
    assert records_df.filter(col("width") != size("fields")).isEmpty()


def test_single_csv_export_is_read_in_parallel_and_matches_source(
    spark, small_dir, tmp_path
):
    source_df = (
        normalize_missing_values(read_table(spark, small_dir, "card_txns"))
        .orderBy("txn_id")
        .drop("txn_id")
    )
    rows = source_df.collect()
    path = tmp_path / "export.csv"
    with path.open("w", newline="", encoding="utf-8") as csv_file:
        csv.writer(csv_file).writerows([source_df.columns, *rows])
    with setting(spark, MAX_PARTITION_BYTES_CONF, "100k"):
        num_tasks = (
            csv_records._read_traced_lines(spark, str(path))
            .select(shiftright("line_no", 33))
            .distinct()
            .count()
        )
        loaded_df = load_any_csv(spark, str(path), schema=to_ddl(TRANSACTION_FIELDS))
    assert num_tasks > 10 and any("\n" in (row.merchant_name or "") for row in rows)
    assert loaded_df.dtypes == [("row_no", "bigint"), *source_df.dtypes]
    assert sorted(map(tuple, loaded_df.collect())) == [
        (row_no, *row) for row_no, row in enumerate(rows, start=1)
    ]


def test_infers_schema_and_quarantines_records_with_extra_fields(spark, tmp_path):
    lines = [
        "row_no,a.b,A.B,,zip,none",
        '1,2.5,TRUE,"x\ny",007,',
        "1,2,3,4,5,6,7",
        "-2,-inf,false,3",
        "+3,1e2",
    ]
    (tmp_path / "any.csv").write_text("\n".join(lines))
    loaded_df = load_any_csv(
        spark, f"{tmp_path}/any.csv", f"{tmp_path}/out", "ZIP string"
    )
    assert loaded_df.columns == [
        "row_no",
        "row_no_1",
        "a.b",
        "A.B_3",
        "_4",
        "zip",
        "none",
    ]
    assert [dtype for _, dtype in loaded_df.dtypes[1:]] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
        "double",
    ]
    assert sorted(map(tuple, loaded_df.collect())) == [
        (1, 1, 2.5, True, "x\ny", "007", None),
        (3, -2, float("-inf"), False, "3", None, None),
        (4, 3, 100.0, None, None, None, None),
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine").collect(), [(2, lines[2])]
    )


def test_records_are_reassembled_once_and_width_filter_is_pushed_down(spark, tmp_path):
    (tmp_path / "any.csv").write_text('a,b\n1,"x\ny"\n2,z\n3,4,5\n')
    with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        dfs = read_csv_table(spark, f"{tmp_path}/any.csv", {"a": "int", "b": "string"})
        valid_plan, quarantine_plan = (
            df._jdf.queryExecution().executedPlan().toString() for df in dfs
        )
    assert "collect_list" not in valid_plan + quarantine_plan
    assert (
        quarantine_plan.count("GreaterThan(width,2)")
        == quarantine_plan.count("FileScan")
        == 2
    )


def test_edge_case_records_keep_row_numbers_in_table_and_quarantine(
    spark, tmp_path, broadcasting
):
    extra_field_records = ['"p\nq",r,s', ",,", '"t",5" disk,"u"']
    lines = [
        "",
        "a,b",
        "",
        ",",
        '"x,y,z",1',
        '"x,y,z",1',
        "a,b",
        *extra_field_records,
        '",,\n\n,,",',
        "",
        "v",
    ]
    (tmp_path / "in").mkdir()
    for i, text in enumerate(["\r\n".join(lines), "", "a,b\n\n", "a,b\nw,2\n"]):
        (tmp_path / "in" / f"{i}.csv").write_bytes(text.encode())
    with setting(spark, MAX_PARTITION_BYTES_CONF, "13"), setting(
        spark, "spark.sql.files.maxPartitionNum", "3"
    ):
        valid_df, quarantine_df = read_csv_table(
            spark, f"{tmp_path}/in", {"a": "string", "b": "string"}
        )
    assert sorted(map(tuple, valid_df.collect())) == [
        (1, None, None),
        (2, "x,y,z", "1"),
        (3, "x,y,z", "1"),
        (4, "a", "b"),
        (8, ",,\n\n,,", None),
        (9, "v", None),
        (10, "w", "2"),
    ]
    assert sorted(map(tuple, quarantine_df.collect())) == list(
        enumerate(extra_field_records, start=5)
    )


@pytest.mark.parametrize(
    ("texts", "complaint"),
    [
        (['a\n"open\nnever closed\n'], "ends inside"),
        (["a\n1\n", "b\n2\n"], "different headers"),
        (['a\n1\n"' + "long\n" * 30 + '"\n'], "Record 2"),
    ],
)
def test_invalid_files_raise_value_error(
    spark, tmp_path, monkeypatch, texts, complaint
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 100)
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_text(text)
    with pytest.raises(ValueError, match=complaint):
        read_records(spark, str(tmp_path))


def test_missing_key_column_is_generated_from_row_numbers(spark, tmp_path):
    (tmp_path / "any.jsonl").write_text('{"x": 7}\n{"x": 5}\n')
    assert_same_rows(
        read_with_inferred_schema(
            spark, f"{tmp_path}/any.jsonl", "table", "id"
        ).collect(),
        [(7, 1), (5, 2)],
    )


def test_mean_and_stddev_do_not_overflow_on_extreme_values(spark, tmp_path):
    (tmp_path / "any.csv").write_text("a,b\n1e308,1e308\n1e308,-1e308\n")
    profile_df = profile_any_csv(spark, f"{tmp_path}/any.csv").select(
        "column_name", "mean", "std"
    )
    assert_same_rows(
        profile_df.collect(), [("a", 1e308, 0.0), ("b", 0.0, 2**0.5 * 1e308)]
    )
