"""Upserts and streams must reach the same final state regardless of batch boundaries or failure points."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fareguard.operators import upsert
from fareguard.operators.upsert import KeyedTable
from fareguard.plans import booking_loads, booking_loads_sql
from fareguard.sources import files, tables
from fareguard.streaming import fraud, fraud_sql, rentals, rentals_sql, runner
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    setting,
    read_table_rows,
)

STREAMS = [
    (fraud.stream_clean_feed, "card_txn_lines", fraud_sql.CLEANED_FEED),
    (fraud.stream_fraud_rates, "card_txns", fraud_sql.DAILY_FRAUD_RATES),
    (fraud.stream_model_quality, "holdout_scores", fraud_sql.DAILY_MODEL_QUALITY),
    (rentals.stream_prices, "price_requests", rentals_sql.PRICED_DELIVERIES),
    (rentals.stream_hourly_quotes, "price_requests", rentals_sql.HOURLY_QUOTES),
    (
        rentals.stream_weekly_bookings,
        "booking_updates",
        rentals_sql.CURRENT_WEEKLY_BOOKINGS,
    ),
]
UPSERTS = [
    (booking_loads.merge_booking_updates, booking_loads_sql.MERGE_BOOKING_UPDATES),
    (booking_loads.refresh_recommendations, booking_loads_sql.REFRESH_RECOMMENDATIONS),
]


def make_listing(row_id, vehicle_id, listing_date, category="suv", price=40.0):
    return row_id, vehicle_id, listing_date, 1.0, category, 2.0, price, 1


def inject_failure_before_commit(monkeypatch):
    """Make a stream fail after it has written a batch, so that a restart must replay that batch."""
    original_run_stream = runner.run_stream

    def run_with_failure(stream, output, handle_batch, *args):
        def handle_then_fail(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            raise RuntimeError("stopped for the test")

        original_run_stream(stream, output, handle_then_fail, *args)

    monkeypatch.setattr(runner, "run_stream", run_with_failure)
    monkeypatch.setattr(rentals, "run_stream", run_with_failure)


@pytest.mark.parametrize(
    ("job", "table", "sql"), STREAMS, ids=[job.__name__ for job, _, _ in STREAMS]
)
def test_stream_is_exactly_once_across_restarts(
    spark, odd_dir, tmp_path, monkeypatch, job, table, sql
):
    rows = read_table_rows(odd_dir, table)
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    job(spark, add_rows(input_dir, table, rows[0::3]), output_dir)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        inject_failure_before_commit(patch)
        job(spark, add_rows(input_dir, table, rows[1::3]), output_dir)
    assert_matches_sql(
        job(spark, add_rows(input_dir, table, rows[2::3], days_old=365), output_dir),
        input_dir,
        sql,
    )


def test_backlog_is_processed_in_multiple_micro_batches(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_BATCH_FILES", 1)
    result_df = rentals.stream_weekly_bookings(spark, odd_dir, str(tmp_path))
    assert (tmp_path / "checkpoint" / "commits" / "1").exists()
    assert_matches_sql(result_df, odd_dir, rentals_sql.CURRENT_WEEKLY_BOOKINGS)


def test_running_stream_picks_up_new_text_files(spark, tmp_path):
    feed_dir = tmp_path / "card_txn_lines.jsonl"
    feed_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            fraud.stream_clean_feed,
            spark,
            str(tmp_path),
            f"{tmp_path}/out",
            every="1 second",
        )
        for batch_id in range(2):
            (tmp_path / "upload").write_text(
                f'{{"credit_limit": {batch_id + 1}}}\nnot a record\n'
            )
            (tmp_path / "upload").rename(feed_dir / f"{batch_id}.jsonl")
            (
                deadline,
                commit_path,
            ) = time.monotonic() + 120, tmp_path / "out" / "checkpoint" / "commits" / str(
                batch_id
            )
            while (
                not commit_path.exists()
                and not future.done()
                and time.monotonic() < deadline
            ):
                time.sleep(0.2)
        for query in spark.streams.active:
            query.stop()
        assert sorted(row.credit_limit for row in future.result().collect()) == [
            1.0,
            2.0,
        ]
    assert [
        row.raw_line
        for row in spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    ] == ["not a record"] * 2


def test_duplicate_lines_get_unique_deterministic_ids(spark, tmp_path):
    (tmp_path / "card_txn_lines.jsonl").write_text('{"credit_limit": 1}\n' * 3)
    ids, rerun_ids = (
        {row.line_id for row in fraud.stream_clean_feed(spark, str(tmp_path)).collect()}
        for _ in range(2)
    )
    assert len(ids) == 3 and ids == rerun_ids


@pytest.mark.parametrize("extension", ["csv", "jsonl"])
def test_requests_can_be_streamed_from_text_formats(
    spark, tiny_dir, tmp_path, extension
):
    requests_df = tables.read_table(spark, tiny_dir, "price_requests")
    table_dir = f"{tmp_path}/price_requests.{extension}"
    if extension == "csv":
        files.write_csv(requests_df, table_dir)
    else:
        requests_df.write.json(table_dir)
        # This JSON line is intentionally truncated.
        Path(f"{table_dir}/broken.json").write_text('{"request_id": 1, "bo')
    responses_df = rentals.stream_prices(spark, str(tmp_path), f"{tmp_path}/out")
    assert_matches_sql(responses_df, tiny_dir, rentals_sql.PRICED_DELIVERIES)
    assert (
        spark.read.parquet(f"{tmp_path}/out/quarantine")
        .filter("request_id IS NULL")
        .isEmpty()
    )
    assert (
        extension == "csv"
        or spark.read.parquet(f"{tmp_path}/out/unreadable_lines").count() == 1
    )


def test_streamed_multiline_csv_is_split_and_staged_once(spark, tmp_path, monkeypatch):
    def ingest_requests(file_name, request_ids):
        records = "".join(
            f'{request_id},2025-12-15T10:00:00,"{{\n}}"\n' for request_id in request_ids
        )
        (table_dir / file_name).write_text(f"request_id,received_at,body\n{records}")
        with setting(spark, "spark.sql.files.maxPartitionBytes", "3000"):
            return rentals.stream_prices(spark, str(tmp_path), f"{tmp_path}/out")

    def stage_then_fail(*args):
        original_stage(*args)
        raise RuntimeError("stopped for the test")

    table_dir = tmp_path / "price_requests.csv"
    original_stage = tables.stage_csv_files
    table_dir.mkdir()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(tables, "stage_csv_files", stage_then_fail)
        ingest_requests("first [1] 50%.csv", range(200))
    ingest_requests("second.csv", range(200, 210))
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "request_id", "body"
    )
    assert_same_rows(
        quarantine_df.collect(), [(request_id, "{\n}") for request_id in range(210)]
    )


def test_running_stream_fails_on_staging_error(spark, tmp_path):
    (tmp_path / "price_requests.csv").write_text("received_at,body\n")
    with pytest.raises(StreamingQueryException, match="request_id"):
        rentals.stream_prices(spark, str(tmp_path), every="1 second")


@pytest.mark.parametrize(
    ("job", "table", "sql"), STREAMS[-2:], ids=["hourly", "weekly"]
)
def test_failure_between_table_commits_does_not_double_count(
    spark, odd_dir, tmp_path, monkeypatch, job, table, sql
):
    original_rename = files.rename

    def commit_only_totals(session, temp_path, commit_path):
        if "/listings/" in commit_path or "/seen_requests/" in commit_path:
            raise RuntimeError("stopped for the test")
        original_rename(session, temp_path, commit_path)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(files, "rename", commit_only_totals)
        job(spark, odd_dir, str(tmp_path))
    assert_matches_sql(job(spark, odd_dir, str(tmp_path)), odd_dir, sql)
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_weekly_bookings_handle_max_date_and_extreme_price(spark, tmp_path):
    for update_id, price in enumerate([1e30, 0.1]):
        input_dir = add_rows(
            tmp_path,
            "booking_updates",
            [(*make_listing(update_id, 7, date.max, price=price), None)],
        )
        weekly_df = rentals.stream_weekly_bookings(spark, input_dir, f"{tmp_path}/out")
        assert weekly_df.selectExpr(
            "year(week_end)", "listings", "revenue"
        ).collect() == [(10_000, 1, price)]


def test_superseded_update_is_retracted(spark, tmp_path):
    def ingest_update(update_id, category, hour):
        update = (
            *make_listing(update_id, 7, date(2025, 1, 31), category),
            datetime(2025, 1, 1, hour),
        )
        input_dir = add_rows(tmp_path, "booking_updates", [update])
        return rentals.stream_weekly_bookings(
            spark, input_dir, f"{tmp_path}/out"
        ).collect()

    assert_same_rows(
        ingest_update(1, "suv", hour=5), [("suv", date(2025, 2, 2), 1, 1, 40.0)]
    )
    assert ingest_update(2, None, hour=6) == []
    assert ingest_update(3, "late and outdated", hour=4) == []


@pytest.mark.parametrize(
    ("job", "sql"), UPSERTS, ids=[job.__name__ for job, _ in UPSERTS]
)
def test_upserts_are_idempotent_and_independent_of_batching(
    spark, odd_dir, tmp_path, broadcasting, job, sql
):
    history = read_table_rows(odd_dir, "booking_history")
    updates = read_table_rows(odd_dir, "booking_updates")
    for i, batch in enumerate([updates[::2], updates[1::2], updates[::2]]):
        add_rows(tmp_path / str(i), "booking_history", history)
        result_df = job(
            spark,
            add_rows(tmp_path / str(i), "booking_updates", batch),
            f"{tmp_path}/out",
        )
    assert_matches_sql(result_df, odd_dir, sql)


def test_upsert_writes_only_updated_rows_and_preserves_quarantine(spark, tmp_path):
    days = [date(2025, month, day) for month in range(1, 13) for day in range(1, 11)]
    add_rows(
        tmp_path,
        "booking_history",
        [make_listing(i, 7, day) for i, day in enumerate([None, *days])],
    )
    input_dir = add_rows(
        tmp_path, "booking_updates", [(*make_listing(0, None, days[0]), None)]
    )
    booking_loads.merge_booking_updates(spark, input_dir, f"{tmp_path}/out")
    table_dir = Path(f"{tmp_path}/out/current_listings")
    files_before = set(table_dir.rglob("*.parquet"))

    add_rows(tmp_path / "later", "booking_history", [])
    monthly_updates = [
        (*make_listing(day.month, 7, day, price=50.0), None) for day in days[::10]
    ]
    input_dir = add_rows(tmp_path / "later", "booking_updates", monthly_updates)
    current_df = booking_loads.merge_booking_updates(
        spark, input_dir, f"{tmp_path}/out"
    )
    assert dict(current_df.groupBy("price").count().collect()) == {40.0: 108, 50.0: 12}
    files_after = set(table_dir.rglob("*.parquet"))
    assert (
        files_before < files_after
        and spark.read.parquet(*map(str, files_after - files_before)).count() == 12
    )
    quarantine_df = KeyedTable.open(spark, f"{tmp_path}/out/quarantine").read()
    assert_same_rows(
        quarantine_df.select("source", "row_id").collect(),
        [("history", 0), ("update", 0)],
    )


def test_upsert_failure_before_commit_leaves_table_intact(spark, tmp_path, monkeypatch):
    add_rows(
        tmp_path,
        "booking_history",
        [make_listing(day, 7, date(2025, 1, day)) for day in range(1, 6)],
    )
    booking_loads.refresh_recommendations(
        spark, add_rows(tmp_path, "booking_updates", []), f"{tmp_path}/out"
    )
    input_dir = add_rows(
        tmp_path, "booking_updates", [(*make_listing(1, 8, date(2025, 1, 2)), None)]
    )

    def fail_commit(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped for the test"
    ):
        patch.setattr(files, "rename", fail_commit)
        booking_loads.refresh_recommendations(spark, input_dir, f"{tmp_path}/out")
    assert KeyedTable.open(spark, f"{tmp_path}/out/recommendations").read().count() == 5
    result_df = booking_loads.refresh_recommendations(
        spark, input_dir, f"{tmp_path}/out"
    )
    assert_matches_sql(result_df, input_dir, booking_loads_sql.REFRESH_RECOMMENDATIONS)


def test_compaction_merges_small_segments_and_skips_large_segment(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upsert, "MAX_SEGMENTS", 2)
    base_df = spark.range(50_000).selectExpr("id", "xxhash64(id) % 1000 AS amount")
    table = KeyedTable(spark, str(tmp_path), base_df.schema, ["id"])
    table.upsert(base_df)
    large_segment_files = set(table.read().inputFiles())
    for batch_id in (0, 1, 1, 2):
        table.upsert(spark.sql("SELECT -1L AS id, 5L AS amount"), batch_id)
    versions_df = table.versions_of(spark.range(-1, 0))
    assert versions_df.collect() == [
        (-1, 15)
    ] and "EqualTo(id,-1)" in get_physical_plan(versions_df)
    assert (
        large_segment_files < set(versions_df.inputFiles())
        and table.read().count() == 50_001
    )


def test_cleanup_deletes_only_compacted_segments_from_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upsert, "MAX_SEGMENTS", 1)
    update_df = spark.sql("SELECT 1L AS id, 5L AS amount")
    KeyedTable(spark, str(tmp_path), update_df.schema, ["id"]).upsert(update_df)
    first_run_segments = set((tmp_path / "segments").iterdir())
    table = KeyedTable.open(spark, str(tmp_path))
    for _ in range(4):
        previous_df = table.read()
        table.upsert(update_df)
    remaining_segments = set((tmp_path / "segments").iterdir())
    assert first_run_segments < remaining_segments and len(remaining_segments) == 4
    assert (previous_df.collect(), table.read().collect()) == ([(1, 20)], [(1, 25)])
