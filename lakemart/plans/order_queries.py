"""Order queries over the input tables, each ``(spark, folder) -> DataFrame``.

``folder`` holds the input tables (see :mod:`lakemart.sources.inputs`). Each
query builds the silver orders and the fact as one lazy plan straight from
the order messages, so Catalyst prunes and pushes filters through all layers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.operators import reports
from lakemart.operators.orders import (
    decode_orders,
    fact_orders,
    order_problem,
    silver_orders,
)
from lakemart.sources import inputs


def decoded_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Order messages with their decoded fields."""
    return decode_orders(inputs.order_messages(spark, folder))


def silver_orders_query(spark: SparkSession, folder: str) -> DataFrame:
    """Silver orders from all messages: latest version of each order id."""
    return silver_orders(decoded_messages(spark, folder))


def fact_orders_query(spark: SparkSession, folder: str) -> DataFrame:
    """Order fact from all messages, no dimension lookup."""
    return fact_orders(silver_orders_query(spark, folder))


def end_to_end_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue straight from the raw messages, with no stored layer."""
    return reports.daily_revenue(fact_orders_query(spark, folder))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_revenue(fact_orders_query(spark, folder))


def order_count(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_count(fact_orders_query(spark, folder))


def revenue_first_days(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return reports.revenue_first_days(fact_orders_query(spark, folder), n)


def preview_orders(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return reports.preview_orders(fact_orders_query(spark, folder), n)


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue(fact_orders_query(spark, folder))


def revenue_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_weekday(fact_orders_query(spark, folder))


def product_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_daily_sales(fact_orders_query(spark, folder))


def product_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_sales_summary(fact_orders_query(spark, folder))


def user_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.user_order_summary(fact_orders_query(spark, folder))


def approx_daily_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_daily_buyers(fact_orders_query(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_order_value_quantiles(fact_orders_query(spark, folder))


def late_orders(spark: SparkSession, folder: str) -> DataFrame:
    silver = silver_orders(decoded_messages(spark, folder), keep_order_columns=True)
    return reports.late_orders(silver)


def message_volume_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.message_volume_by_day(decoded_messages(spark, folder))


def order_key_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_key_report(decoded_messages(spark, folder))


def corrupt_order_lines_rows(decoded: DataFrame) -> DataFrame:
    """Messages with a problem and the first problem found."""
    flagged = decoded.withColumn("reason", order_problem(decoded))
    return (flagged.where(F.col("reason").isNotNull())
            .select("kafka_partition", "kafka_offset", "broker_time", "reason", "value"))


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """One row checking that messages, silver, fact and revenue agree.

    The four figures come from one plan: each is a one-row aggregate, the
    rows are stacked with ``unionByName`` and folded into one row. The
    silver dedup shuffle appears once and is reused by Spark's exchange
    reuse for the fact and revenue figures.
    """
    decoded = decoded_messages(spark, folder)
    silver = silver_orders(decoded)
    fact = fact_orders(silver)
    figures = [
        decoded.agg(F.count(F.lit(1)).alias("messages"),
                    F.sum(F.when(F.col("is_object"), 0).otherwise(1))
                    .cast("bigint").alias("corrupt")),
        silver.agg(F.count(F.lit(1)).alias("silver_orders")),
        fact.agg(F.count(F.lit(1)).alias("fact_rows"),
                 reports.money_sum("total_amount").alias("fact_total")),
        reports.daily_revenue(fact).agg(
            reports.money_sum("revenue").alias("revenue_total")),
    ]
    stacked = figures[0]
    for more in figures[1:]:
        stacked = stacked.unionByName(more, allowMissingColumns=True)
    row = stacked.agg(*[F.max(c).alias(c) for c in
                        ["messages", "corrupt", "silver_orders", "fact_rows",
                         "fact_total", "revenue_total"]])
    balanced = ((F.col("fact_rows") == F.col("silver_orders"))
                & F.col("fact_total").eqNullSafe(F.col("revenue_total")))
    return row.select("messages", "corrupt", "silver_orders", "fact_rows",
                      "fact_total", "revenue_total",
                      F.coalesce(balanced, F.lit(False)).alias("balanced"))


def gold_report(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The gold check in one result: the order count, a preview of the ``n``
    facts with the smallest order ids, then the ``n`` earliest days of
    revenue (null date first). ``section`` tells the parts apart and
    ``position`` orders rows within a part."""
    fact = fact_orders_query(spark, folder)
    count = reports.order_count(fact).select(
        F.lit("order_count").alias("section"), F.lit(1).alias("position"),
        F.lit(None).cast("string").alias("order_id"), F.lit(None).cast("date").alias("date_key"),
        F.lit(None).cast(reports.MONEY).alias("amount"), F.col("order_count"))
    preview = reports.preview_orders(fact, n).select(
        F.lit("preview").alias("section"),
        F.row_number().over(Window.orderBy("order_id")).alias("position"),
        "order_id", "date_key", F.col("total_amount").cast(reports.MONEY).alias("amount"),
        F.lit(None).cast("bigint").alias("order_count"))
    first_days = reports.revenue_first_days(fact, n).select(
        F.lit("revenue_first_days").alias("section"),
        F.row_number().over(Window.orderBy(F.col("date_key").asc_nulls_first()))
        .alias("position"),
        F.lit(None).cast("string").alias("order_id"), "date_key",
        F.col("revenue").alias("amount"), F.lit(None).cast("bigint").alias("order_count"))
    return count.unionByName(preview).unionByName(first_days)


def repeat_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Users with orders on two or more days and the gap to their second."""
    return reports.repeat_buyers(fact_orders_query(spark, folder))


def hourly_order_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units and revenue per UTC weekday and hour of the day."""
    return reports.hourly_order_profile(fact_orders_query(spark, folder))
