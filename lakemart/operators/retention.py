"""What buyers and carts led to: cohorts of buyers by month, and the orders
that followed a cart entry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.operators.sequence import join_latest


def buyer_cohort_retention(facts: DataFrame) -> DataFrame:
    """Per month of first order and later month: buyers, their share of the
    cohort, and revenue.

    Facts are reduced to one row per user and month first, so the window over a
    user's rows is as short as the number of months.
    """
    monthly = (facts.where("user_id IS NOT NULL AND date_key IS NOT NULL")
               .groupBy("user_id", F.trunc("date_key", "month").alias("month"))
               .agg(F.sum(F.col("total_amount").cast("decimal(38,2)")).alias("revenue")))
    first = F.min("month").over(Window.partitionBy("user_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = (monthly.withColumn("cohort_month", first)
              .groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("buyers"), F.sum("revenue").alias("revenue")))
    # Everyone of a cohort orders in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(
        Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "buyers",
        (F.col("buyers") / F.col("cohort_size")).alias("retention"),
        F.col("revenue").cast("decimal(38,2)").alias("revenue"))


def cart_outcomes(carts: DataFrame, products: DataFrame, facts: DataFrame) -> DataFrame:
    """Each cart row with the time of its user's next order and of their next
    order of that product; null where none followed.

    ``products`` maps a cart's product to the vendor ids that orders name.
    """
    orders = facts.where("order_time IS NOT NULL AND user_id IS NOT NULL").select(
        F.col("user_id").alias("buyer"), F.col("product_id").alias("vendor_product_id"),
        "order_time")
    listed = products.select(F.col("product_id").alias("product"), "vendor_product_id").dropna()
    bought = orders.join(listed.distinct(), "vendor_product_id").select(
        "buyer", "product", F.col("order_time").alias("purchase_time"))
    rows = carts.select("cart_id", "user_id", "product_id", "added_at",
                        F.col("user_id").cast("string").alias("buyer"),
                        F.col("product_id").alias("product"))
    rows = join_latest(rows, "added_at", orders.withColumn("next_order_time", F.col("order_time")),
                       "order_time", ["buyer"], ["next_order_time"], following=True)
    return join_latest(rows, "added_at", bought, "purchase_time", ["buyer", "product"],
                       ["purchase_time"], following=True).drop("buyer", "product")
