"""Price-poll queries over the input tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemart.operators import prices
from lakemart.plans.product_queries import silver_products_query
from lakemart.sources import inputs


def price_rows_query(spark: SparkSession, folder: str) -> DataFrame:
    return prices.price_rows(inputs.price_checks(spark, folder))


def latest_polled_price(spark: SparkSession, folder: str) -> DataFrame:
    return prices.latest_polled_price(price_rows_query(spark, folder))


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    return prices.price_changes(price_rows_query(spark, folder))


def poll_failure_rate(spark: SparkSession, folder: str) -> DataFrame:
    return prices.poll_failure_rate(inputs.price_checks(spark, folder))


def price_vs_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return prices.price_vs_catalog(latest_polled_price(spark, folder),
                                   silver_products_query(spark, folder))
