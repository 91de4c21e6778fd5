"""Compare every job expressible in SQL against DuckDB on sample, adversarial and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fareguard.plans import (
    any_files,
    any_files_sql,
    booking_loads,
    booking_loads_sql,
    bookings,
    bookings_sql,
    features,
    features_sql,
    feed,
    feed_sql,
    markets,
    markets_sql,
    overview,
    overview_sql,
    pricing,
    pricing_sql,
    requests,
    requests_sql,
    scores,
    scores_sql,
    transactions,
    transactions_sql,
    trial,
    trial_sql,
)
from fareguard.sources.schemas import TABLE_SCHEMAS
from fareguard.streaming import fraud, fraud_sql, rentals, rentals_sql
from tests.support import add_rows, assert_matches_sql

JOBS_AND_SQL = {
    overview.table_overview: overview_sql.TABLE_OVERVIEW,
    any_files.profile_any_csv: any_files_sql.CSV_PROFILE,
    any_files.convert_any_json_lines: any_files_sql.JSON_CELLS,
    features.features_by_type: features_sql.FEATURES_BY_TYPE,
    feed.convert_feed_to_csv: feed_sql.CONVERT_FEED_TO_CSV,
    feed.validate_feed_lines: feed_sql.VALIDATE_FEED_LINES,
    feed.feed_keys: feed_sql.FEED_KEYS,
    feed.feed_column_types: feed_sql.FEED_COLUMN_TYPES,
    feed.unseen_feed_categories: feed_sql.UNSEEN_FEED_CATEGORIES,
    transactions.explore_pca_txns: transactions_sql.EXPLORE_PCA_TXNS,
    transactions.explore_card_txns: transactions_sql.EXPLORE_CARD_TXNS,
    transactions.class_counts: transactions_sql.CLASS_COUNTS,
    transactions.amount_histogram: transactions_sql.AMOUNT_HISTOGRAM,
    transactions.fraud_rate_by_segment: transactions_sql.FRAUD_RATE_BY_SEGMENT,
    transactions.account_fraud_summary: transactions_sql.ACCOUNT_FRAUD_SUMMARY,
    transactions.clean_card_txns: transactions_sql.CLEAN_CARD_TXNS,
    features.pca_features: features_sql.PCA_FEATURES,
    features.card_features: features_sql.CARD_FEATURES,
    features.apply_saved_features: features_sql.APPLY_SAVED_FEATURES,
    features.fraud_rate_by_indicator: features_sql.FRAUD_RATE_BY_INDICATOR,
    features.custom_feature_stage: features_sql.CUSTOM_FEATURE_STAGE,
    features.wide_category_features: features_sql.OUT_OF_FOLD_RATES,
    markets.city_demand_forecast: markets_sql.CITY_DEMAND_FORECAST,
    trial.pricing_effect_on_bookings: trial_sql.PRICING_EFFECT,
    scores.classify_scores: scores_sql.CLASSIFY_SCORES,
    scores.roc_auc: scores_sql.ROC_AUC,
    scores.classification_report: scores_sql.CLASSIFICATION_REPORT,
    scores.threshold_precision: scores_sql.THRESHOLD_PRECISION,
    scores.threshold_curve: scores_sql.THRESHOLD_CURVE,
    scores.pr_auc_and_log_loss: scores_sql.PR_AUC_AND_LOG_LOSS,
    scores.fraud_cost_capture: scores_sql.FRAUD_COST_CAPTURE,
    scores.cheapest_threshold: scores_sql.CHEAPEST_THRESHOLD,
    scores.score_calibration: scores_sql.SCORE_CALIBRATION,
    scores.costliest_alerts: scores_sql.COSTLIEST_ALERTS,
    scores.compare_models: scores_sql.COMPARE_MODELS,
    booking_loads.load_booking_csv: booking_loads_sql.LOAD_BOOKING_CSV,
    booking_loads.booking_study: booking_loads_sql.BOOKING_STUDY,
    booking_loads.merge_booking_updates: booking_loads_sql.MERGE_BOOKING_UPDATES,
    booking_loads.refresh_recommendations: booking_loads_sql.REFRESH_RECOMMENDATIONS,
    bookings.clean_bookings: bookings_sql.CLEAN_BOOKINGS,
    bookings.head_rows: bookings_sql.HEAD_ROWS,
    bookings.describe_bookings: bookings_sql.DESCRIBE_BOOKINGS,
    bookings.most_common: bookings_sql.MOST_COMMON,
    bookings.weekly_booking_series: bookings_sql.WEEKLY_BOOKING_SERIES,
    bookings.weekly_by_category: bookings_sql.WEEKLY_BY_CATEGORY,
    bookings.vehicle_weekly_series: bookings_sql.VEHICLE_WEEKLY_SERIES,
    bookings.listing_gaps: bookings_sql.LISTING_GAPS,
    bookings.category_means: bookings_sql.CATEGORY_MEANS,
    bookings.category_utilization: bookings_sql.CATEGORY_UTILIZATION,
    bookings.booking_seasonality: bookings_sql.BOOKING_SEASONALITY,
    bookings.price_booking_lag: bookings_sql.PRICE_BOOKING_LAG,
    bookings.demand_curve: bookings_sql.DEMAND_CURVE,
    bookings.demand_curve_stats: bookings_sql.DEMAND_CURVE_STATS,
    bookings.booking_rate_by_price: bookings_sql.BOOKING_RATE_BY_PRICE,
    bookings.revenue_ranking: bookings_sql.REVENUE_RANKING,
    bookings.describe_by_vehicle: bookings_sql.DESCRIBE_BY_VEHICLE,
    bookings.vehicle_daily_series: bookings_sql.VEHICLE_DAILY_SERIES,
    bookings.extreme_vehicle_series: bookings_sql.EXTREME_VEHICLE_SERIES,
    requests.parse_requests: requests_sql.PARSE_REQUESTS,
    requests.request_features: requests_sql.REQUEST_FEATURES,
    requests.price_request_batch: requests_sql.PRICE_REQUEST_BATCH,
    pricing.reprice_history: pricing_sql.REPRICE_HISTORY,
    pricing.supply_sensitivity: pricing_sql.SUPPLY_SENSITIVITY,
    pricing.weekly_price_gap: pricing_sql.WEEKLY_PRICE_GAP,
    pricing.booking_rate_by_adoption: pricing_sql.BOOKING_RATE_BY_ADOPTION,
    pricing.elastic_demand: pricing_sql.ELASTIC_DEMAND,
    pricing.category_elasticity_fit: pricing_sql.CATEGORY_ELASTICITY_FIT,
    pricing.reprice_with_fitted_elasticity: pricing_sql.REPRICE_WITH_FITTED_ELASTICITY,
    pricing.expected_revenue: pricing_sql.EXPECTED_REVENUE,
    pricing.price_feasibility: pricing_sql.PRICE_FEASIBILITY,
    pricing.optimal_price: pricing_sql.OPTIMAL_PRICE,
    pricing.plan_revenue_uplift: pricing_sql.PLAN_REVENUE_UPLIFT,
    pricing.shared_supply_price: pricing_sql.SHARED_SUPPLY_PRICE,
    fraud.stream_clean_feed: fraud_sql.CLEANED_FEED,
    fraud.stream_fraud_rates: fraud_sql.DAILY_FRAUD_RATES,
    fraud.stream_model_quality: fraud_sql.DAILY_MODEL_QUALITY,
    rentals.stream_prices: rentals_sql.PRICED_DELIVERIES,
    rentals.stream_hourly_quotes: rentals_sql.HOURLY_QUOTES,
    rentals.stream_weekly_bookings: rentals_sql.CURRENT_WEEKLY_BOOKINGS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, odd_dir, tmp_path_factory):
    """Run the selected comparisons concurrently, since each mostly waits on small Spark stages."""
    empty_dir = tmp_path_factory.mktemp("empty")
    for table in TABLE_SCHEMAS:
        add_rows(empty_dir, table, [])
    input_dirs = {"sample": small_dir, "odd": odd_dir, "empty": str(empty_dir)}

    def compare(job, tables):
        assert_matches_sql(
            job(spark, input_dirs[tables]), input_dirs[tables], JOBS_AND_SQL[job]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["job"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_AND_SQL, ids=lambda job: job.__name__)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()
