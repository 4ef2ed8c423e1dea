"""Every query with a reference statement returns exactly the rows of that statement.

The statements are plain SQL run by DuckDB over the same Parquet tables; the
odd table set carries NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from helpers import assert_same_rows
from conftest import duck_over
from strata.plans import analytics, approx, bronze, cube, gold, incremental, members, quality, recommendations, refresh, restatement, silver, warehouse
from strata.streaming import ingest

CASES = [
    ("silver_customers", silver.silver_customers, silver.SILVER_CUSTOMERS_SQL),
    ("silver_products", silver.silver_products, silver.SILVER_PRODUCTS_SQL),
    ("silver_sales", silver.silver_sales, silver.SILVER_SALES_SQL),
    ("silver_demographics", silver.silver_demographics, silver.SILVER_DEMOGRAPHICS_SQL),
    ("silver_locations", silver.silver_locations, silver.SILVER_LOCATIONS_SQL),
    ("silver_categories", silver.silver_categories, silver.SILVER_CATEGORIES_SQL),
    ("dim_customers", gold.dim_customers, gold.DIM_CUSTOMERS_SQL),
    ("dim_products", gold.dim_products, gold.DIM_PRODUCTS_SQL),
    ("fact_sales", gold.fact_sales, gold.FACT_SALES_SQL),
    ("fact_sales_as_of", gold.fact_sales_as_of, gold.FACT_SALES_AS_OF_SQL),
    ("check_key_unique", quality.check_key_unique, quality.CHECK_KEY_UNIQUE_SQL),
    ("profile_domain", quality.profile_domain, quality.PROFILE_DOMAIN_SQL),
    ("check_not_null", quality.check_not_null, quality.CHECK_NOT_NULL_SQL),
    ("check_whitespace", quality.check_whitespace, quality.CHECK_WHITESPACE_SQL),
    ("check_cost", quality.check_cost, quality.CHECK_COST_SQL),
    ("check_interval_order", quality.check_interval_order, quality.CHECK_INTERVAL_ORDER_SQL),
    ("check_date_format", quality.check_date_format, quality.CHECK_DATE_FORMAT_SQL),
    ("check_future_date", quality.check_future_date, quality.CHECK_FUTURE_DATE_SQL),
    ("check_date_range", quality.check_date_range, quality.CHECK_DATE_RANGE_SQL),
    ("check_chronology", quality.check_chronology, quality.CHECK_CHRONOLOGY_SQL),
    ("check_orphan_products", quality.check_orphan_products, quality.CHECK_ORPHAN_PRODUCTS_SQL),
    ("check_orphan_customers", quality.check_orphan_customers, quality.CHECK_ORPHAN_CUSTOMERS_SQL),
    ("check_amounts", quality.check_amounts, quality.CHECK_AMOUNTS_SQL),
    ("check_birthdates", quality.check_birthdates, quality.CHECK_BIRTHDATES_SQL),
    ("check_orphan_categories", quality.check_orphan_categories, quality.CHECK_ORPHAN_CATEGORIES_SQL),
    ("check_erp_orphans", quality.check_erp_orphans, quality.CHECK_ERP_ORPHANS_SQL),
    ("check_fact_keys", quality.check_fact_keys, quality.CHECK_FACT_KEYS_SQL),
    ("check_dimension_fanout", quality.check_dimension_fanout, quality.CHECK_DIMENSION_FANOUT_SQL),
    ("quality_report", quality.quality_report, quality.QUALITY_REPORT_SQL),
    ("sales_by_month_category", analytics.sales_by_month_category, analytics.SALES_BY_MONTH_CATEGORY_SQL),
    ("sales_by_country_year", analytics.sales_by_country_year, analytics.SALES_BY_COUNTRY_YEAR_SQL),
    ("customer_lifetime_value", analytics.customer_lifetime_value, analytics.CUSTOMER_LIFETIME_VALUE_SQL),
    ("top_products_per_category", analytics.top_products_per_category, analytics.TOP_PRODUCTS_PER_CATEGORY_SQL),
    ("rfm_scores", analytics.rfm_scores, analytics.RFM_SCORES_SQL),
    ("cohort_retention", analytics.cohort_retention, analytics.COHORT_RETENTION_SQL),
    ("order_basket_pairs", analytics.order_basket_pairs, analytics.ORDER_BASKET_PAIRS_SQL),
    ("ship_lead_time_stats", analytics.ship_lead_time_stats, analytics.SHIP_LEAD_TIME_STATS_SQL),
    ("repeat_purchase_rate", analytics.repeat_purchase_rate, analytics.REPEAT_PURCHASE_RATE_SQL),
    ("product_margin_as_of", analytics.product_margin_as_of, analytics.PRODUCT_MARGIN_AS_OF_SQL),
    ("cost_change_history", analytics.cost_change_history, analytics.COST_CHANGE_HISTORY_SQL),
    ("category_running_revenue", analytics.category_running_revenue, analytics.CATEGORY_RUNNING_REVENUE_SQL),
    ("customer_age_band_sales", analytics.customer_age_band_sales, analytics.CUSTOMER_AGE_BAND_SALES_SQL),
    ("order_gaps", analytics.order_gaps, analytics.ORDER_GAPS_SQL),
    ("order_rollup", analytics.order_rollup, analytics.ORDER_ROLLUP_SQL),
    ("yoy_category_growth", analytics.yoy_category_growth, analytics.YOY_CATEGORY_GROWTH_SQL),
    ("inactive_customers", analytics.inactive_customers, analytics.INACTIVE_CUSTOMERS_SQL),
    ("products_never_sold", analytics.products_never_sold, analytics.PRODUCTS_NEVER_SOLD_SQL),
    ("price_outliers", approx.price_outliers, approx.PRICE_OUTLIERS_SQL),
    ("bronze_load", bronze.bronze_load, bronze.BRONZE_LOAD_SQL),
    ("csv_reject_quarantine", bronze.csv_reject_quarantine, bronze.CSV_REJECT_QUARANTINE_SQL),
    ("feed_header_check", bronze.feed_header_check, bronze.FEED_HEADER_CHECK_SQL),
    ("feed_delivery_audit", bronze.feed_delivery_audit, bronze.FEED_DELIVERY_AUDIT_SQL),
    ("sales_incremental_load", incremental.sales_incremental_load, incremental.SALES_INCREMENTAL_LOAD_SQL),
    ("customer_upsert", incremental.customer_upsert, incremental.CUSTOMER_UPSERT_SQL),
    ("product_history_merge", incremental.product_history_merge, incremental.PRODUCT_HISTORY_MERGE_SQL),
    ("customer_change_capture", incremental.customer_change_capture, incremental.CUSTOMER_CHANGE_CAPTURE_SQL),
    ("customer_history_scd2", incremental.customer_history_scd2, incremental.CUSTOMER_HISTORY_SCD2_SQL),
    ("silver_load", refresh.silver_load, refresh.SILVER_LOAD_SQL),
    ("warehouse_refresh", refresh.warehouse_refresh, refresh.WAREHOUSE_REFRESH_SQL),
    ("warehouse_incremental_refresh", warehouse.warehouse_incremental_refresh, warehouse.WAREHOUSE_INCREMENTAL_REFRESH_SQL),
    ("warehouse_consistency", warehouse.warehouse_consistency, warehouse.WAREHOUSE_CONSISTENCY_SQL),
    ("persistent_dimension_keys", members.persistent_dimension_keys, members.PERSISTENT_DIMENSION_KEYS_SQL),
    ("late_sales_restatement", restatement.late_sales_restatement, restatement.LATE_SALES_RESTATEMENT_SQL),
    ("product_recommendations", recommendations.product_recommendations, recommendations.PRODUCT_RECOMMENDATIONS_SQL),
    ("sales_cube", cube.sales_cube, cube.SALES_CUBE_SQL),
    ("stream_sales_ingest", ingest.stream_sales_ingest, ingest.STREAM_SALES_INGEST_SQL),
    ("stream_daily_revenue", ingest.stream_daily_revenue, ingest.STREAM_DAILY_REVENUE_SQL),
    ("stream_late_sales", ingest.stream_late_sales, ingest.STREAM_LATE_SALES_SQL),
    ("stream_quality_counts", ingest.stream_quality_counts, ingest.STREAM_QUALITY_COUNTS_SQL),
    ("stream_customer_latest", ingest.stream_customer_latest, ingest.STREAM_CUSTOMER_LATEST_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    from conftest import data_dir
    folder = data_dir(request.param)
    return folder, duck_over(folder)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, tables, name, job, sql):
    folder, con = tables
    df = job(spark, folder)
    result = con.execute(sql)
    expected_columns = [d[0] for d in result.description]
    assert_same_rows(df.collect(), result.fetchall(), df.columns, expected_columns)
