"""Checks over the rows staged for the operational store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemart.operators import keys
from lakemart.sources import inputs


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    return keys.check_primary_keys({
        "db_users": (inputs.db_users(spark, folder), "user_id"),
        "db_products": (inputs.db_products(spark, folder), "product_id"),
        "db_carts": (inputs.db_carts(spark, folder), "cart_id"),
    })


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    return keys.check_foreign_keys(inputs.db_carts(spark, folder),
                                   inputs.db_users(spark, folder),
                                   inputs.db_products(spark, folder))


def cart_activity_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return keys.cart_activity_by_day(inputs.db_carts(spark, folder))
