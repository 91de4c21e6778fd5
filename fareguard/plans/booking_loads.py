"""Load booking exports and upsert later corrections into the stored bookings and recommendations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from fareguard.operators.columns import filter_not_null, union_all
from fareguard.operators.listings import clean_listings, summarize, build_weekly_series
from fareguard.operators.ordering import latest_per_key
from fareguard.operators.pricing import recommend_prices
from fareguard.operators.upsert import KeyedTable
from fareguard.sources.booking_csv import (
    select_invalid_lines,
    decode_booking_lines,
    select_valid_listings,
)
from fareguard.sources.output import Output
from fareguard.sources.schemas import LISTING_FIELDS
from fareguard.sources.tables import read_table
from fareguard.workspace import cached

LISTING_KEY = ["vehicle_id", "listing_date"]
# Both columns are null for history rows, so those rows sort before every update.
UPDATE_ORDER = ["updated_at", "update_id"]


def load_booking_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw booking CSV lines into the typed ``listings`` table and add host revenue.

    Header lines are skipped. Other invalid lines go to ``quarantine`` with a rejection reason.
    """
    with cached(
        decode_booking_lines(read_table(spark, data_dir, "booking_lines"))
    ) as decoded:
        listings = clean_listings(select_valid_listings(decoded))
        return Output(spark, output_dir).write_all(
            listings=listings, quarantine=select_invalid_lines(decoded)
        )["listings"]


def booking_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build reports by week, category and vehicle from raw booking CSV lines, parsing each line only once.

    Writes ``week_report``, ``category_report``, ``vehicle_report``, ``demand_curve`` and ``quarantine``. Returns
    the union of the three reports, with the week, category or vehicle cast to a string in ``item``.
    """
    measures = ["listings", "bookings", "revenue", "mean_price", "mean_ratio"]
    with cached(
        decode_booking_lines(read_table(spark, data_dir, "booking_lines"))
    ) as decoded:
        listings = clean_listings(select_valid_listings(decoded))
        tables = Output(spark, output_dir).write_all(
            week_report=build_weekly_series(listings, [], measures),
            category_report=summarize(listings, ["category_grouped"], measures),
            vehicle_report=summarize(listings, ["vehicle_id"], measures),
            demand_curve=summarize(listings, ["price"], ["listings", "bookings"]),
            quarantine=select_invalid_lines(decoded),
        )
    report_keys = {
        "week": "week_end",
        "category": "category_grouped",
        "vehicle": "vehicle_id",
    }
    return union_all(
        tables[f"{name}_report"].select(
            lit(name).alias("report"), col(key).cast("string").alias("item"), *measures
        )
        for name, key in report_keys.items()
    )


def merge_booking_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert corrections and new rows into ``current_listings``, which has one row per vehicle and date.

    The first run loads the history; later runs apply only the updates. The latest update per key takes precedence, so
    updates can be replayed, arrive late or be batched arbitrarily. ``quarantine`` accumulates rows with a null vehicle
    or date across runs. Read either table with :meth:`KeyedTable.open`. ``action`` indicates whether a row was ``kept``
    from the history, ``updated`` or ``inserted``.
    """
    output = Output(spark, output_dir)
    history = read_table(spark, data_dir, "booking_history")
    updates = read_table(spark, data_dir, "booking_updates")
    _quarantine_null_keys(output.path("quarantine"), history, updates)

    deduped_history = _deduplicate_history(clean_listings(history))
    current = _apply_updates(
        output.path("current_listings"),
        deduped_history,
        clean_listings(updates),
        ["listing_id"],
    )
    action = (
        when(col("update_id").isNull(), "kept")
        .when(col("listing_id").isNull(), "inserted")
        .otherwise("updated")
    )
    return current.select(*LISTING_FIELDS, "host_revenue", action.alias("action"))


def refresh_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the ``recommendations`` table by repricing only the updated listings.

    The first run prices the full history. Returns each updated vehicle and date with its recommended price from the
    history, its new recommended price, and whether it was ``inserted``, ``changed`` or ``unchanged``.
    """
    history, updates = (
        recommend_prices(clean_listings(read_table(spark, data_dir, table)))
        for table in ("booking_history", "booking_updates")
    )
    old_price = col("history_price")
    new_price = col("recommended_price")
    current = _apply_updates(
        Output(spark, output_dir).path("recommendations"),
        _deduplicate_history(
            history.select(*LISTING_KEY, new_price, "listing_id")
        ).withColumn("history_price", new_price),
        updates.select(*LISTING_KEY, new_price, *UPDATE_ORDER),
        ["listing_id", "history_price"],
    )
    action = (
        when(col("listing_id").isNull(), "inserted")
        .when(old_price.eqNullSafe(new_price), "unchanged")
        .otherwise("changed")
    )
    return filter_not_null(current, "update_id").select(
        *LISTING_KEY,
        old_price.alias("old_price"),
        new_price.alias("new_price"),
        action.alias("action"),
    )


def _deduplicate_history(history: DataFrame) -> DataFrame:
    return latest_per_key(
        filter_not_null(history, *LISTING_KEY), LISTING_KEY, ["listing_id"]
    )


def _apply_updates(
    path: str, history: DataFrame, updates: DataFrame, preserved_columns: Sequence[str]
) -> DataFrame:
    """Initialize the table from the history if it does not exist, then upsert the updates.

    Updated rows retain their history values in ``preserved_columns``.
    """
    history = history.withColumns(
        {name: lit(None).cast(updates.schema[name].dataType) for name in UPDATE_ORDER}
    )
    updates = updates.withColumns(
        {
            name: lit(None).cast(history.schema[name].dataType)
            for name in preserved_columns
        }
    )
    table = KeyedTable(
        history.sparkSession,
        path,
        history.schema,
        LISTING_KEY,
        UPDATE_ORDER,
        lasting=preserved_columns,
    )
    if not table.exists():
        table.upsert(history)
    table.upsert(filter_not_null(updates, *LISTING_KEY))
    return table.read()


def _quarantine_null_keys(path: str, history: DataFrame, updates: DataFrame) -> None:
    """Upsert rows with a null vehicle or date into the quarantine table. Only the first run reads the history."""
    source = when(col("update_id").isNull(), "history").otherwise("update")
    all_rows = history.unionByName(updates, allowMissingColumns=True)
    invalid_rows = all_rows.filter(
        col("vehicle_id").isNull() | col("listing_date").isNull()
    ).withColumns({"source": source, "row_id": coalesce("update_id", "listing_id")})
    table = KeyedTable(
        history.sparkSession,
        path,
        invalid_rows.schema,
        ["source", "row_id"],
        ["row_id"],
    )
    table.upsert(
        filter_not_null(invalid_rows, "update_id") if table.exists() else invalid_rows
    )
