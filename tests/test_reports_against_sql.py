"""Every report and check job against its reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from shelfwise.plans import event_jobs, export_jobs, feed_jobs
from shelfwise.plans import retail_reports as jobs
from shelfwise.plans import retail_sql as sql
from tests.frames import assert_matches_sql

CASES = [
    (jobs.enriched_sales, sql.ENRICHED_SALES_SQL),
    (jobs.enriched_store_details, sql.ENRICHED_STORE_DETAILS_SQL),
    (jobs.join_products, sql.JOIN_PRODUCTS_SQL),
    (jobs.join_stores, sql.JOIN_STORES_SQL),
    (jobs.line_revenue, sql.LINE_REVENUE_SQL),
    (jobs.price_bands, sql.PRICE_BANDS_SQL),
    (jobs.invalid_prices, sql.INVALID_PRICES_SQL),
    (jobs.orphan_sales, sql.ORPHAN_SALES_SQL),
    (jobs.join_coverage_summary, sql.JOIN_COVERAGE_SUMMARY_SQL),
    (jobs.revenue_by_store_category, sql.REVENUE_BY_STORE_CATEGORY_SQL),
    (jobs.revenue_formatted, sql.REVENUE_FORMATTED_SQL),
    (jobs.revenue_by_store_category_dedup, sql.REVENUE_BY_STORE_CATEGORY_DEDUP_SQL),
    (jobs.monthly_revenue_by_category, sql.MONTHLY_REVENUE_BY_CATEGORY_SQL),
    (jobs.revenue_by_store, sql.REVENUE_BY_STORE_SQL),
    (jobs.revenue_by_category, sql.REVENUE_BY_CATEGORY_SQL),
    (jobs.revenue_by_location, sql.REVENUE_BY_LOCATION_SQL),
    (jobs.revenue_rollup, sql.REVENUE_ROLLUP_SQL),
    (jobs.price_band_summary, sql.PRICE_BAND_SUMMARY_SQL),
    (jobs.top_products_by_revenue, sql.TOP_PRODUCTS_BY_REVENUE_SQL),
    (jobs.store_revenue_rank, sql.STORE_REVENUE_RANK_SQL),
    (jobs.category_revenue_share_by_store, sql.CATEGORY_REVENUE_SHARE_BY_STORE_SQL),
    (jobs.daily_quantity_by_store, sql.DAILY_QUANTITY_BY_STORE_SQL),
    (jobs.cumulative_monthly_quantity, sql.CUMULATIVE_MONTHLY_QUANTITY_SQL),
    (jobs.month_over_month_quantity_change, sql.MONTH_OVER_MONTH_QUANTITY_CHANGE_SQL),
    (jobs.product_price_stats, sql.PRODUCT_PRICE_STATS_SQL),
    (jobs.price_outliers, sql.PRICE_OUTLIERS_SQL),
    (jobs.store_share_of_sales, sql.STORE_SHARE_OF_SALES_SQL),
    (jobs.store_activity_span, sql.STORE_ACTIVITY_SPAN_SQL),
    (jobs.standardize_dates, sql.STANDARDIZE_DATES_SQL),
    (jobs.parse_date_pattern, sql.PARSE_DATE_PATTERN_SQL),
    (jobs.date_parts, sql.DATE_PARTS_SQL),
    (jobs.date_format_profile, sql.DATE_FORMAT_PROFILE_SQL),
    (jobs.ambiguous_dates, sql.AMBIGUOUS_DATES_SQL),
    (jobs.null_rows, sql.NULL_ROWS_SQL),
    (jobs.null_profile, sql.NULL_PROFILE_SQL),
    (jobs.null_profile_subset, sql.NULL_PROFILE_SUBSET_SQL),
    (jobs.duplicate_summary, sql.DUPLICATE_SUMMARY_SQL),
    (jobs.duplicate_summary_subset, sql.DUPLICATE_SUMMARY_SUBSET_SQL),
    (jobs.distinct_rows, sql.DISTINCT_ROWS_SQL),
    (jobs.deduplicate, sql.DEDUPLICATE_SQL),
    (jobs.dimension_key_conflicts, sql.DIMENSION_KEY_CONFLICTS_SQL),
    (jobs.category_text_variants, sql.CATEGORY_TEXT_VARIANTS_SQL),
    (jobs.column_profile, sql.COLUMN_PROFILE_SQL),
    (jobs.input_quality_report, sql.INPUT_QUALITY_REPORT_SQL),
    (jobs.price_keying_errors, sql.PRICE_KEYING_ERRORS_SQL),
    (jobs.weekday_revenue_by_category, sql.WEEKDAY_REVENUE_BY_CATEGORY_SQL),
    (feed_jobs.enforce_types, sql.ENFORCE_TYPES_SQL),
    (feed_jobs.feed_batch_quality, sql.FEED_BATCH_QUALITY_SQL),
    (feed_jobs.feed_change_audit, sql.FEED_CHANGE_AUDIT_SQL),
    (feed_jobs.feed_rejects_by_reason, sql.FEED_REJECTS_BY_REASON_SQL),
    (feed_jobs.late_sales_by_store, sql.LATE_SALES_BY_STORE_SQL),
    (feed_jobs.late_sales_by_week, sql.LATE_SALES_BY_WEEK_SQL),
    (jobs.clean_product_master, sql.CLEAN_PRODUCT_MASTER_SQL),
    (export_jobs.monthly_report_restatement, sql.MONTHLY_REPORT_RESTATEMENT_SQL),
    (feed_jobs.feed_last_known_price, sql.FEED_LAST_KNOWN_PRICE_SQL),
    (jobs.price_cut_effect, sql.PRICE_CUT_EFFECT_SQL),
    (jobs.store_like_for_like_revenue, sql.STORE_LIKE_FOR_LIKE_REVENUE_SQL),
    (jobs.store_assortment_overlap, sql.STORE_ASSORTMENT_OVERLAP_SQL),
    (event_jobs.user_sessions, sql.USER_SESSIONS_SQL),
    (event_jobs.purchases_after_click, sql.PURCHASES_AFTER_CLICK_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, folder, job, reference):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, reference)


def test_monthly_quantity_is_ordered(spark, odd_dir):
    assert_matches_sql(jobs.monthly_quantity(spark, odd_dir), odd_dir, sql.MONTHLY_QUANTITY_SQL, ordered=True)
