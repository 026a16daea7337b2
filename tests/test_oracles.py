"""Every report against its DuckDB statement, on the dirty sample and the smallest scale."""

import os

import pytest

from mallpulse.plans import ads, area, jobs, offline, realtime

from .compare import diff, duck

CASES = {
    "parse_ads_log": (ads.parse_ads_log, ads.PARSE_ADS_LOG_SQL),
    "ads_log_rejects": (ads.ads_log_rejects, ads.ADS_LOG_REJECTS_SQL),
    "user_ad_daily_clicks": (ads.user_ad_daily_clicks, ads.USER_AD_DAILY_CLICKS_SQL),
    "ad_blacklist": (ads.ad_blacklist, ads.AD_BLACKLIST_SQL),
    "admitted_ad_clicks": (ads.admitted_ad_clicks, ads.ADMITTED_AD_CLICKS_SQL),
    "dropped_ad_clicks": (ads.dropped_ad_clicks, ads.DROPPED_AD_CLICKS_SQL),
    "user_ad_counters": (ads.user_ad_counters, ads.USER_AD_COUNTERS_SQL),
    "clicks_without_listed_users": (ads.clicks_without_listed_users, ads.CLICKS_WITHOUT_LISTED_USERS_SQL),
    "merge_blacklist": (ads.merge_blacklist, ads.MERGE_BLACKLIST_SQL),
    "ad_click_totals": (ads.ad_click_totals, ads.AD_CLICK_TOTALS_SQL),
    "ad_click_totals_changes": (ads.ad_click_totals_changes, ads.AD_CLICK_TOTALS_CHANGES_SQL),
    "area_ad_daily_clicks": (ads.area_ad_daily_clicks, ads.AREA_AD_DAILY_CLICKS_SQL),
    "area_top_ads": (ads.area_top_ads, ads.AREA_TOP_ADS_SQL),
    "area_top_ads_json": (ads.area_top_ads_json, ads.AREA_TOP_ADS_JSON_SQL),
    "city_top_ads": (ads.city_top_ads, ads.CITY_TOP_ADS_SQL),
    "category_conversion_rates": (offline.category_conversion_rates, offline.CATEGORY_CONVERSION_RATES_SQL),
    "top_ads_by_day": (ads.top_ads_by_day, ads.TOP_ADS_BY_DAY_SQL),
    "actions_in_dates": (offline.actions_in_dates, offline.ACTIONS_IN_DATES_SQL),
    "users_in_ages": (offline.users_in_ages, offline.USERS_IN_AGES_SQL),
    "cohort_actions": (offline.cohort_actions, offline.COHORT_ACTIONS_SQL),
    "classified_actions": (offline.classified_actions, offline.CLASSIFIED_ACTIONS_SQL),
    "exploded_category_ids": (offline.exploded_category_ids, offline.EXPLODED_CATEGORY_IDS_SQL),
    "category_action_counts": (offline.category_action_counts, offline.CATEGORY_ACTION_COUNTS_SQL),
    "category_counts": (offline.category_counts, offline.CATEGORY_COUNTS_SQL),
    "category_session_clicks": (offline.category_session_clicks, offline.CATEGORY_SESSION_CLICKS_SQL),
    "top_categories": (offline.top_categories, offline.TOP_CATEGORIES_SQL),
    "top_category_sessions": (offline.top_category_sessions, offline.TOP_CATEGORY_SESSIONS_SQL),
    "actions_in_top_categories": (offline.actions_in_top_categories, offline.ACTIONS_IN_TOP_CATEGORIES_SQL),
    "top_categories_per_day": (offline.top_categories_per_day, offline.TOP_CATEGORIES_PER_DAY_SQL),
    "page_flow_conversion": (offline.page_flow_conversion, offline.PAGE_FLOW_CONVERSION_SQL),
    "product_clicks": (area.product_clicks, area.PRODUCT_CLICKS_SQL),
    "product_clicks_with_city": (area.product_clicks_with_city, area.PRODUCT_CLICKS_WITH_CITY_SQL),
    "area_product_clicks": (area.area_product_clicks, area.AREA_PRODUCT_CLICKS_SQL),
    "area_product_city_clicks": (area.area_product_city_clicks, area.AREA_PRODUCT_CITY_CLICKS_SQL),
    "area_product_click_ranks": (area.area_product_click_ranks, area.AREA_PRODUCT_CLICK_RANKS_SQL),
    "area_product_city_remark": (area.area_product_city_remark, area.AREA_PRODUCT_CITY_REMARK_SQL),
    "area_product_city_shares": (area.area_product_city_shares, area.AREA_PRODUCT_CITY_SHARES_SQL),
    "area_top_products": (area.area_top_products, area.AREA_TOP_PRODUCTS_SQL),
    "area_top_products_in_cohort": (area.area_top_products_in_cohort, area.AREA_TOP_PRODUCTS_IN_COHORT_SQL),
    "city_remark_sql_aggregate": (area.city_remark_sql_aggregate, area.CITY_REMARK_SQL_AGGREGATE_SQL),
    "area_top_products_job": (jobs.area_top_products_job, area.AREA_TOP_PRODUCTS_SQL),
    "store_area_count_info": (jobs.store_area_count_info, jobs.STORE_AREA_COUNT_INFO_SQL),
    "save_visit_action_table": (jobs.save_visit_action_table, jobs.SAVE_VISIT_ACTION_TABLE_SQL),
    "visit_action_load_job": (jobs.visit_action_load_job, jobs.VISIT_ACTION_LOAD_JOB_SQL),
    "ad_log_publish_job": (jobs.ad_log_publish_job, jobs.AD_LOG_PUBLISH_JOB_SQL),
    "publish_user_ad_counters": (jobs.publish_user_ad_counters, jobs.PUBLISH_USER_AD_COUNTERS_SQL),
    "publish_blacklist_set": (jobs.publish_blacklist_set, jobs.PUBLISH_BLACKLIST_SET_SQL),
    "publish_click_totals": (jobs.publish_click_totals, jobs.PUBLISH_CLICK_TOTALS_SQL),
    "publish_top_ads": (jobs.publish_top_ads, jobs.PUBLISH_TOP_ADS_SQL),
    "read_published_totals": (jobs.read_published_totals, jobs.READ_PUBLISHED_TOTALS_SQL),
    "realtime_ads_job": (realtime.realtime_ads_job, realtime.REALTIME_ADS_JOB_SQL),
    "ads_log_ingest_job": (realtime.ads_log_ingest_job, realtime.ADS_LOG_INGEST_JOB_SQL),
    "stream_ad_blacklist": (realtime.stream_ad_blacklist, ads.AD_BLACKLIST_SQL),
    "stream_admitted_clicks": (realtime.stream_admitted_clicks, ads.ADMITTED_AD_CLICKS_SQL),
    "stream_user_ad_counters": (realtime.stream_user_ad_counters, ads.USER_AD_COUNTERS_SQL),
    "stream_ad_click_totals": (realtime.stream_ad_click_totals, ads.AD_CLICK_TOTALS_SQL),
    "stream_area_top_ads": (realtime.stream_area_top_ads, ads.AREA_TOP_ADS_JSON_SQL),
    "stream_drop_listed_users": (realtime.stream_drop_listed_users, ads.CLICKS_WITHOUT_LISTED_USERS_SQL),
    "stream_ad_click_totals_watermarked": (realtime.stream_ad_click_totals_watermarked,
                                           realtime.STREAM_AD_CLICK_TOTALS_WATERMARKED_SQL),
}

# The dirty sample carries NULLs, copies, repeated keys and malformed text.
SAMPLES = ["odd", "sf0.001"]


@pytest.mark.parametrize("sample", SAMPLES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, test_data_dir, sample, name):
    data = os.path.join(test_data_dir, sample)
    query, sql = CASES[name]
    spark_only, duck_only = diff(query(spark, data), duck(data), sql)
    assert not spark_only and not duck_only, (list(spark_only.items())[:3], list(duck_only.items())[:3])


LONG_JOBS = {
    "ads_archive_job": (realtime.ads_archive_job, realtime.ADS_ARCHIVE_JOB_SQL),
    "ads_serving_store_job": (realtime.ads_serving_store_job, realtime.ADS_SERVING_STORE_JOB_SQL),
    "realtime_ads_restart": (realtime.realtime_ads_restart, realtime.REALTIME_ADS_JOB_SQL),
    "stream_ad_click_trend": (realtime.stream_ad_click_trend, realtime.STREAM_AD_CLICK_TREND_SQL),
    "visit_log_audit_job": (jobs.visit_log_audit_job, jobs.VISIT_LOG_AUDIT_JOB_SQL),
}


@pytest.mark.parametrize("name", sorted(LONG_JOBS))
def test_long_jobs_match_duckdb(spark, test_data_dir, name):
    data = os.path.join(test_data_dir, "odd")
    query, sql = LONG_JOBS[name]
    spark_only, duck_only = diff(query(spark, data), duck(data), sql)
    assert not spark_only and not duck_only, (list(spark_only.items())[:3], list(duck_only.items())[:3])


@pytest.mark.parametrize("name", ["offline_category_job", "store_category_top10"])
def test_category_tables(spark, test_data_dir, name):
    data = os.path.join(test_data_dir, "odd")
    rows = getattr(jobs, name)(spark, data, task_id="task-1")
    expected = "SELECT 'task-1' AS task_id, * FROM (" + offline.TOP_CATEGORIES_SQL + ")"
    spark_only, duck_only = diff(rows, duck(data), expected)
    assert not spark_only and not duck_only


def test_session_table(spark, test_data_dir):
    data = os.path.join(test_data_dir, "odd")
    rows = jobs.store_category_session_top10(spark, data, task_id="task-2")
    expected = "SELECT 'task-2' AS task_id, * FROM (" + offline.TOP_CATEGORY_SESSIONS_SQL + ")"
    spark_only, duck_only = diff(rows, duck(data), expected)
    assert not spark_only and not duck_only
