"""Every query by its name, for the command line."""

from __future__ import annotations

from lakemart.plans import (
    history_jobs,
    lake_queries,
    order_queries,
    price_queries,
    product_queries,
    store_queries,
    user_queries,
)

QUERIES = {
    "approx_daily_buyers": order_queries.approx_daily_buyers,
    "approx_order_value_quantiles": order_queries.approx_order_value_quantiles,
    "bronze_order_events": lake_queries.bronze_order_events,
    "bronze_products": lake_queries.bronze_products,
    "bronze_to_silver": lake_queries.bronze_to_silver,
    "bronze_users": lake_queries.bronze_users,
    "cart_activity_by_day": store_queries.cart_activity_by_day,
    "check_foreign_key": store_queries.check_foreign_key,
    "check_primary_key": store_queries.check_primary_key,
    "compact_order_files": lake_queries.compact_order_files,
    "corrupt_order_lines": lake_queries.corrupt_order_lines,
    "crawl_price_range": product_queries.crawl_price_range,
    "crawl_products_landing": lake_queries.crawl_products_landing,
    "daily_revenue": order_queries.daily_revenue,
    "dim_products": lake_queries.dim_products,
    "dim_products_history": history_jobs.dim_products_history,
    "dim_users": lake_queries.dim_users,
    "dim_users_history": history_jobs.dim_users_history,
    "end_to_end_daily_revenue": order_queries.end_to_end_daily_revenue,
    "fact_orders": lake_queries.fact_orders,
    "facts_outside_calendar": product_queries.facts_outside_calendar,
    "facts_without_product": product_queries.facts_without_product,
    "facts_without_user": user_queries.facts_without_user,
    "gold_report": order_queries.gold_report,
    "hourly_order_profile": order_queries.hourly_order_profile,
    "incremental_bronze_orders": lake_queries.incremental_bronze_orders,
    "lake_refresh": lake_queries.lake_refresh,
    "land_user_snapshots": lake_queries.land_user_snapshots,
    "late_orders": order_queries.late_orders,
    "latest_polled_price": price_queries.latest_polled_price,
    "message_volume_by_day": order_queries.message_volume_by_day,
    "monthly_revenue": order_queries.monthly_revenue,
    "order_count": order_queries.order_count,
    "order_key_report": order_queries.order_key_report,
    "poll_failure_rate": price_queries.poll_failure_rate,
    "preview_orders": order_queries.preview_orders,
    "price_changes": price_queries.price_changes,
    "price_history": lake_queries.price_history,
    "price_tracker_landing": lake_queries.price_tracker_landing,
    "price_vs_catalog": price_queries.price_vs_catalog,
    "product_daily_sales": order_queries.product_daily_sales,
    "product_discounts": product_queries.product_discounts,
    "product_sales_summary": order_queries.product_sales_summary,
    "raw_to_bronze": lake_queries.raw_to_bronze,
    "repeat_buyers": order_queries.repeat_buyers,
    "revenue_by_job": user_queries.revenue_by_job,
    "revenue_by_weekday": order_queries.revenue_by_weekday,
    "revenue_first_days": order_queries.revenue_first_days,
    "revenue_reconciliation": order_queries.revenue_reconciliation,
    "search_response_errors": product_queries.search_response_errors,
    "silver_orders": lake_queries.silver_orders,
    "silver_orders_upsert": lake_queries.silver_orders_upsert,
    "silver_products": lake_queries.silver_products,
    "silver_products_upsert": lake_queries.silver_products_upsert,
    "silver_to_gold": lake_queries.silver_to_gold,
    "silver_users": lake_queries.silver_users,
    "silver_users_upsert": lake_queries.silver_users_upsert,
    "snapshot_summary": user_queries.snapshot_summary,
    "stream_land_orders": lake_queries.stream_land_orders,
    "stream_order_quarantine": lake_queries.stream_order_quarantine,
    "stream_order_revenue": lake_queries.stream_order_revenue,
    "top_buyers": user_queries.top_buyers,
    "top_products_by_revenue": product_queries.top_products_by_revenue,
    "user_email_conflicts": user_queries.user_email_conflicts,
    "user_order_summary": order_queries.user_order_summary,
    "user_snapshot_changes": user_queries.user_snapshot_changes,
    "vendor_revenue": product_queries.vendor_revenue,
    "warehouse_load": lake_queries.warehouse_load,
}
