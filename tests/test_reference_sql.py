"""Every read-only query against its reference SQL on DuckDB."""

from __future__ import annotations

import pytest

from lakemart.plans import (
    order_queries,
    order_queries_sql,
    price_queries,
    price_queries_sql,
    product_queries,
    product_queries_sql,
    store_queries,
    store_queries_sql,
    user_queries,
    user_queries_sql,
)
from oracle import assert_same

CASES = [
    (order_queries.end_to_end_daily_revenue, order_queries_sql.DAILY_REVENUE_SQL),
    (order_queries.fact_orders_query, order_queries_sql.FACT_ORDERS_SQL),
    (order_queries.silver_orders_query, order_queries_sql.SILVER_ORDERS_SQL),
    (order_queries.order_count, order_queries_sql.ORDER_COUNT_SQL),
    (order_queries.preview_orders, order_queries_sql.PREVIEW_ORDERS_SQL),
    (order_queries.monthly_revenue, order_queries_sql.MONTHLY_REVENUE_SQL),
    (order_queries.revenue_by_weekday, order_queries_sql.REVENUE_BY_WEEKDAY_SQL),
    (order_queries.product_daily_sales, order_queries_sql.PRODUCT_DAILY_SALES_SQL),
    (order_queries.product_sales_summary, order_queries_sql.PRODUCT_SALES_SUMMARY_SQL),
    (order_queries.user_order_summary, order_queries_sql.USER_ORDER_SUMMARY_SQL),
    (order_queries.late_orders, order_queries_sql.LATE_ORDERS_SQL),
    (order_queries.message_volume_by_day, order_queries_sql.MESSAGE_VOLUME_BY_DAY_SQL),
    (order_queries.order_key_report, order_queries_sql.ORDER_KEY_REPORT_SQL),
    (order_queries.revenue_reconciliation, order_queries_sql.REVENUE_RECONCILIATION_SQL),
    (order_queries.repeat_buyers, order_queries_sql.REPEAT_BUYERS_SQL),
    (order_queries.hourly_order_profile, order_queries_sql.HOURLY_ORDER_PROFILE_SQL),
    (user_queries.silver_users_query, user_queries_sql.SILVER_USERS_SQL),
    (user_queries.user_email_conflicts, user_queries_sql.USER_EMAIL_CONFLICTS_SQL),
    (user_queries.snapshot_summary, user_queries_sql.SNAPSHOT_SUMMARY_SQL),
    (user_queries.user_snapshot_changes, user_queries_sql.USER_SNAPSHOT_CHANGES_SQL),
    (user_queries.dim_users_history, user_queries_sql.DIM_USERS_HISTORY_SQL),
    (user_queries.revenue_by_job, user_queries_sql.REVENUE_BY_JOB_SQL),
    (user_queries.top_buyers, user_queries_sql.TOP_BUYERS_SQL),
    (user_queries.facts_without_user, user_queries_sql.FACTS_WITHOUT_USER_SQL),
    (product_queries.silver_products_query, product_queries_sql.SILVER_PRODUCTS_SQL),
    (product_queries.product_discounts, product_queries_sql.PRODUCT_DISCOUNTS_SQL),
    (product_queries.crawl_price_range, product_queries_sql.CRAWL_PRICE_RANGE_SQL),
    (product_queries.search_response_errors, product_queries_sql.SEARCH_RESPONSE_ERRORS_SQL),
    (product_queries.dim_products_history, product_queries_sql.DIM_PRODUCTS_HISTORY_SQL),
    (product_queries.top_products_by_revenue, product_queries_sql.TOP_PRODUCTS_BY_REVENUE_SQL),
    (product_queries.facts_without_product, product_queries_sql.FACTS_WITHOUT_PRODUCT_SQL),
    (product_queries.facts_outside_calendar, product_queries_sql.FACTS_OUTSIDE_CALENDAR_SQL),
    (product_queries.vendor_revenue, product_queries_sql.VENDOR_REVENUE_SQL),
    (price_queries.price_rows_query, price_queries_sql.PRICE_TRACKER_LANDING_SQL),
    (price_queries.latest_polled_price, price_queries_sql.LATEST_POLLED_PRICE_SQL),
    (price_queries.price_changes, price_queries_sql.PRICE_CHANGES_SQL),
    (price_queries.poll_failure_rate, price_queries_sql.POLL_FAILURE_RATE_SQL),
    (price_queries.price_vs_catalog, price_queries_sql.PRICE_VS_CATALOG_SQL),
    (store_queries.check_primary_key, store_queries_sql.CHECK_PRIMARY_KEY_SQL),
    (store_queries.check_foreign_key, store_queries_sql.CHECK_FOREIGN_KEY_SQL),
    (store_queries.cart_activity_by_day, store_queries_sql.CART_ACTIVITY_BY_DAY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, query, sql, tables):
    folder = f"{data_root}/{tables}"
    assert_same(query(spark, folder), sql, folder)


def test_revenue_first_days_order(spark, sf001):
    assert_same(order_queries.revenue_first_days(spark, sf001),
                order_queries_sql.REVENUE_FIRST_DAYS_SQL, sf001, ordered=True)
