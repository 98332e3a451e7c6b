"""Readers for the lake's input tables.

The inputs are Parquet tables in one folder, ``<folder>/<name>.parquet``:
``order_messages`` (the order topic as consumed), ``user_snapshots``,
``search_responses``, ``price_checks`` and the operational staging tables
``db_users``, ``db_products`` and ``db_carts``. Reads select columns by name,
so Spark prunes the scan to what a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_MESSAGES = "order_messages"
USER_SNAPSHOTS = "user_snapshots"
SEARCH_RESPONSES = "search_responses"
PRICE_CHECKS = "price_checks"
DB_USERS = "db_users"
DB_PRODUCTS = "db_products"
DB_CARTS = "db_carts"

INPUT_COLUMNS = {
    ORDER_MESSAGES: ["kafka_partition", "kafka_offset", "topic", "broker_time", "value"],
    USER_SNAPSHOTS: ["user_id", "name", "username", "email", "phone", "gender",
                     "address", "job", "created_at", "snapshot_file", "landed_at"],
    SEARCH_RESPONSES: ["response_id", "vendor", "keyword", "page", "fetched_at",
                       "status", "body"],
    PRICE_CHECKS: ["check_id", "polled_at", "vendor", "vendor_product_id",
                   "status", "body"],
    DB_USERS: ["user_id", "name", "email", "created_at"],
    DB_PRODUCTS: ["product_id", "vendor", "vendor_product_id", "title", "category",
                  "price", "currency", "created_at"],
    DB_CARTS: ["cart_id", "user_id", "product_id", "qty", "added_at"],
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``folder`` with its documented columns."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*INPUT_COLUMNS[name]) if name in INPUT_COLUMNS else df


def order_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ORDER_MESSAGES)


def user_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, USER_SNAPSHOTS)


def search_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SEARCH_RESPONSES)


def price_checks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PRICE_CHECKS)


def db_users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DB_USERS)


def db_products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DB_PRODUCTS)


def db_carts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DB_CARTS)
