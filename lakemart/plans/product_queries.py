"""Product queries over the input tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemart.operators import calendar, products, reports
from lakemart.plans.order_queries import fact_orders_query
from lakemart.sources import inputs


def crawl_rows_query(spark: SparkSession, folder: str) -> DataFrame:
    return products.crawl_rows(inputs.search_responses(spark, folder))


def silver_products_query(spark: SparkSession, folder: str) -> DataFrame:
    return products.silver_products(crawl_rows_query(spark, folder))


def dim_products_query(spark: SparkSession, folder: str) -> DataFrame:
    return products.dim_products(silver_products_query(spark, folder))


def product_discounts(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_discounts(silver_products_query(spark, folder))


def crawl_price_range(spark: SparkSession, folder: str) -> DataFrame:
    return products.crawl_price_range(crawl_rows_query(spark, folder))


def search_response_errors(spark: SparkSession, folder: str) -> DataFrame:
    return products.search_response_errors(inputs.search_responses(spark, folder))


def dim_products_history(spark: SparkSession, folder: str) -> DataFrame:
    return products.dim_products_history(crawl_rows_query(spark, folder))


def top_products_by_revenue(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return reports.top_products(fact_orders_query(spark, folder),
                                dim_products_query(spark, folder), k)


def facts_without_product(spark: SparkSession, folder: str) -> DataFrame:
    """Facts whose non-null product id is missing from the product dimension."""
    from lakemart.operators.keys import dangling

    fact = fact_orders_query(spark, folder)
    orphans = dangling(fact, "product_id", dim_products_query(spark, folder), "product_id")
    return orphans.select("order_id", "product_id")


def facts_outside_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Facts whose date the default calendar does not hold."""
    return calendar.facts_outside_calendar(fact_orders_query(spark, folder),
                                           calendar.dim_date(spark))


def vendor_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units and revenue per vendor of the products' latest listings."""
    return reports.vendor_revenue(fact_orders_query(spark, folder),
                                  silver_products_query(spark, folder))
