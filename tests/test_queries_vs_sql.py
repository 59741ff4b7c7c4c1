"""Every query with reference SQL returns the same multiset of rows as DuckDB.

Run on the smallest scale and on the odd-rows tables (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest

from clickpath.plans import clicks, clicks_sql, incremental, jobs, lifts, lifts_sql, quality, shoppers
from tests.compare import assert_same

CASES = {
    "gap_sessions": (clicks.gap_sessions, clicks_sql.GAP_SESSIONS_PER_USER),
    "category_sessions": (clicks.category_sessions, clicks_sql.CATEGORY_SESSIONIZED_EVENTS),
    "product_sessions": (clicks.product_sessions, clicks_sql.PRODUCT_SESSIONIZED_EVENTS),
    "aggregated_sessions": (clicks.aggregated_sessions, clicks_sql.AGGREGATED_SESSIONS),
    "session_durations": (clicks.session_durations, clicks_sql.SESSION_DURATIONS),
    "latest_user_event": (clicks.latest_user_event, clicks_sql.LATEST_USER_EVENT),
    "median_duration": (clicks.median_duration, clicks_sql.MEDIAN_DURATION),
    "median_duration_category_sessions": (
        clicks.median_duration_category_sessions,
        clicks_sql.MEDIAN_DURATION_CATEGORY_SESSIONS,
    ),
    "median_duration_product_sessions": (
        clicks.median_duration_product_sessions,
        clicks_sql.MEDIAN_DURATION_PRODUCT_SESSIONS,
    ),
    "users_by_band": (clicks.users_by_band, clicks_sql.USERS_BY_BAND),
    "user_counts_by_band": (clicks.user_counts_by_band, clicks_sql.USER_COUNTS_BY_BAND),
    "user_counts_by_band_category_sessions": (
        clicks.user_counts_by_band_category_sessions,
        clicks_sql.USER_COUNTS_BY_BAND_CATEGORY_SESSIONS,
    ),
    "top_products": (clicks.top_products, clicks_sql.TOP_PRODUCTS),
    "top_products_product_sessions": (clicks.top_products_product_sessions, clicks_sql.TOP_PRODUCTS_PRODUCT_SESSIONS),
    "top_products_total": (clicks.top_products_total, clicks_sql.TOP_PRODUCTS_TOTAL),
    "top_users_by_time": (clicks.top_users_by_time, clicks_sql.TOP_USERS_BY_TIME),
    "user_session_summary": (clicks.user_session_summary, clicks_sql.USER_SESSION_SUMMARY),
    "category_session_summary": (clicks.category_session_summary, clicks_sql.CATEGORY_SESSION_SUMMARY),
    "session_length_histogram": (clicks.session_length_histogram, clicks_sql.SESSION_LENGTH_HISTOGRAM),
    "daily_category_sessions": (clicks.daily_category_sessions, clicks_sql.DAILY_CATEGORY_SESSIONS),
    "session_conversion": (clicks.session_conversion, clicks_sql.SESSION_CONVERSION),
    "multi_category_sessions": (clicks.multi_category_sessions, clicks_sql.MULTI_CATEGORY_SESSIONS),
    "product_revisits": (clicks.product_revisits, clicks_sql.PRODUCT_REVISITS),
    "active_sessions_by_hour": (clicks.active_sessions_by_hour, clicks_sql.ACTIVE_SESSIONS_BY_HOUR),
    "session_gap_histogram": (clicks.session_gap_histogram, clicks_sql.SESSION_GAP_HISTOGRAM),
    "late_event_report": (clicks.late_event_report, clicks_sql.LATE_EVENT_REPORT),
    "adapted_median_duration": (clicks.adapted_median_duration, clicks_sql.ADAPTED_MEDIAN_DURATION),
    "late_page_events": (quality.late_page_events, clicks_sql.LATE_EVENTS),
    "dedup_page_events": (quality.dedup_page_events, clicks_sql.DEDUP_PAGE_EVENTS),
    "tagged_page_events": (quality.tagged_page_events, clicks_sql.VALIDATE_PAGE_EVENTS),
    "category_variants": (quality.category_variants, clicks_sql.CATEGORY_VARIANTS),
    "product_category_conflicts": (quality.product_category_conflicts, clicks_sql.PRODUCT_CATEGORY_CONFLICTS),
    "duration_sessions_job": (jobs.duration_sessions_job, clicks_sql.SESSIONIZED_EVENTS),
    "product_sessions_job": (jobs.product_sessions_job, clicks_sql.PRODUCT_SESSIONIZED_EVENTS),
    "median_duration_job": (jobs.median_duration_job, clicks_sql.MEDIAN_DURATION),
    "unique_users_job": (jobs.unique_users_job, clicks_sql.USERS_BY_BAND),
    "top_products_job": (jobs.top_products_job, clicks_sql.TOP_PRODUCTS),
    "sessions_by_date_write": (jobs.sessions_by_date_write, clicks_sql.SESSIONS_BY_DATE),
    "validate_page_events": (jobs.validate_page_events, clicks_sql.VALIDATE_PAGE_EVENTS),
    "incremental_sessions_merge": (incremental.incremental_sessions_merge, clicks_sql.AGGREGATED_SESSIONS),
    "car_state_upsert": (incremental.car_state_upsert, lifts_sql.CAR_STATE_LATEST),
    "normalize_car_updates": (lifts.normalize_car_updates, lifts_sql.NORMALIZE_CAR_UPDATES),
    "car_state_latest": (lifts.car_state_latest, lifts_sql.CAR_STATE_LATEST),
    "car_state_as_of": (lifts.car_state_as_of, lifts_sql.CAR_STATE_AS_OF),
    "nearest_car": (lifts.nearest_car, lifts_sql.NEAREST_CAR),
    "unmatched_pickups": (lifts.unmatched_pickups, lifts_sql.UNMATCHED_PICKUPS),
    "dispatch_round": (jobs.dispatch_round, lifts_sql.DISPATCH_ROUND),
    "merged_goal_floors": (lifts.merged_goal_floors, lifts_sql.MERGED_GOAL_FLOORS),
    "bank_status_summary": (lifts.bank_status_summary, lifts_sql.BANK_STATUS_SUMMARY),
    "asof_nearest_car": (lifts.asof_nearest_car, lifts_sql.ASOF_NEAREST_CAR),
    "car_report_cadence": (lifts.car_report_cadence, lifts_sql.CAR_REPORT_CADENCE),
    "pickup_demand": (lifts.pickup_demand, lifts_sql.PICKUP_DEMAND),
    "purchase_funnel": (shoppers.purchase_funnel, clicks_sql.PURCHASE_FUNNEL),
    "companion_products": (shoppers.companion_products, clicks_sql.COMPANION_PRODUCTS),
    "open_carts": (shoppers.open_carts, clicks_sql.OPEN_CARTS),
    "weekly_retention": (shoppers.weekly_retention, clicks_sql.WEEKLY_RETENTION),
    "heavy_user_report": (shoppers.heavy_user_report, clicks_sql.HEAVY_USER_REPORT),
    "folded_category_reports": (jobs.folded_category_reports, clicks_sql.FOLDED_CATEGORY_REPORTS),
    "bank_utilization": (lifts.bank_utilization, lifts_sql.BANK_UTILIZATION),
    "adapted_nearest_car": (lifts.adapted_nearest_car, lifts_sql.ADAPTED_NEAREST_CAR),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_scale(spark, small_dir, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows(spark, odd_dir, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, odd_dir), odd_dir, sql)
