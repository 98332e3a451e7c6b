"""User queries over the input tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemart.operators import reports, users
from lakemart.plans.order_queries import fact_orders_query
from lakemart.sources import inputs


def silver_users_query(spark: SparkSession, folder: str) -> DataFrame:
    return users.silver_users(inputs.user_snapshots(spark, folder))


def dim_users_query(spark: SparkSession, folder: str) -> DataFrame:
    return users.dim_users(silver_users_query(spark, folder))


def user_email_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return users.user_email_conflicts(dim_users_query(spark, folder))


def snapshot_summary(spark: SparkSession, folder: str) -> DataFrame:
    return users.snapshot_summary(inputs.user_snapshots(spark, folder))


def user_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    return users.user_snapshot_changes(inputs.user_snapshots(spark, folder))


def dim_users_history(spark: SparkSession, folder: str) -> DataFrame:
    return users.dim_users_history(inputs.user_snapshots(spark, folder))


def revenue_by_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_job(fact_orders_query(spark, folder),
                                  dim_users_query(spark, folder))


def top_buyers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return reports.top_buyers(fact_orders_query(spark, folder),
                              dim_users_query(spark, folder), k)


def facts_without_user(spark: SparkSession, folder: str) -> DataFrame:
    """Facts whose non-null user id is missing from the user dimension."""
    from lakemart.operators.keys import dangling

    fact = fact_orders_query(spark, folder)
    orphans = dangling(fact, "user_id", dim_users_query(spark, folder), "user_id")
    return orphans.select("order_id", "user_id")
