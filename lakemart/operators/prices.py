"""Price polls: price rows, latest prices, changes and poll health.

Each poll run checks many products at one ``polled_at``. A check is failed
(bad status or body), priceless (no numeric price) or priced. Per product the
polls are first reduced to one price per poll time, the largest, which both
fixes repeated checks and bounds every later window by the number of polls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions import is_json_object, json_field, with_fields_once, with_parsed_json

PRICE_ROW_COLUMNS = ["timestamp", "vendor", "vendor_product_id", "price"]


def classify_checks(checks: DataFrame) -> DataFrame:
    """Add ``outcome`` (failed, no_price, priced) and the numeric ``price``."""
    with_parsed = with_parsed_json(checks, F.col("body"))
    checked = with_fields_once(with_parsed, {
        "_is_object": is_json_object(F.col("body"), F.col("_parsed")),
        "_price": json_field(F.col("_parsed"), "price", "double"),
    })
    failed = (F.col("status").isNull() | (F.col("status") != 200) | F.col("body").isNull()
              | ~F.col("_is_object"))
    outcome = (F.when(failed, F.lit("failed"))
               .when(F.col("_price").isNull(), F.lit("no_price"))
               .otherwise(F.lit("priced")))
    classified = with_fields_once(checked, {"outcome": outcome})
    return (classified.withColumn("price", F.when(F.col("outcome") == "priced", F.col("_price")))
            .drop("_parsed", "_is_object", "_price"))


def price_rows(checks: DataFrame) -> DataFrame:
    """Price rows of successful checks: poll time, vendor, product, price."""
    priced = classify_checks(checks).where(F.col("outcome") == "priced")
    return priced.select(F.col("polled_at").alias("timestamp"), "vendor",
                         "vendor_product_id", "price")


def poll_failure_rate(checks: DataFrame) -> DataFrame:
    """Per poll run: checks, failed, without a price, priced."""
    classified = classify_checks(checks)

    def count_of(outcome: str):
        return F.sum(F.when(F.col("outcome") == outcome, 1).otherwise(0)).cast("bigint")

    return classified.groupBy("polled_at").agg(
        F.count(F.lit(1)).alias("checks"), count_of("failed").alias("failed"),
        count_of("no_price").alias("no_price"), count_of("priced").alias("priced"))


def price_per_poll(rows: DataFrame) -> DataFrame:
    """One price per (vendor, product, poll time): the largest."""
    return (rows.groupBy("vendor", "vendor_product_id", F.col("timestamp").alias("polled_at"))
            .agg(F.max("price").alias("price")))


def latest_polled_price(rows: DataFrame) -> DataFrame:
    """Per product: the latest poll with a price, its price, and the number
    of polls with a price."""
    per_poll = price_per_poll(rows)
    latest = (per_poll.groupBy("vendor", "vendor_product_id")
              .agg(F.max(F.struct("polled_at", "price")).alias("_last"),
                   F.count(F.lit(1)).alias("polls")))
    return latest.select("vendor", "vendor_product_id",
                         F.col("_last.polled_at").alias("polled_at"),
                         F.col("_last.price").alias("price"), "polls")


def price_changes(rows: DataFrame) -> DataFrame:
    """Every poll whose price differs from the product's previous poll."""
    per_poll = price_per_poll(rows)
    w = Window.partitionBy("vendor", "vendor_product_id").orderBy("polled_at")
    with_prev = per_poll.select(
        "vendor", "vendor_product_id", "polled_at", "price",
        F.lag("polled_at").over(w).alias("previous_polled_at"),
        F.lag("price").over(w).alias("previous_price"))
    changed = with_prev.where(F.col("previous_polled_at").isNotNull()
                              & (F.col("price") != F.col("previous_price")))
    return changed.select("vendor", "vendor_product_id", "polled_at", "price",
                          "previous_polled_at", "previous_price",
                          (F.col("price") - F.col("previous_price")).alias("change"))


def price_vs_catalog(latest: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Latest polled price next to the silver product price (matched on the
    product id text, vendor not compared)."""
    listed = silver_products.select(F.col("product_id").alias("vendor_product_id"),
                                    F.col("price").alias("listed_price"))
    joined = latest.join(listed, "vendor_product_id", "left")
    return joined.select("vendor", "vendor_product_id", "polled_at",
                         F.col("price").alias("polled_price"), "listed_price",
                         (F.col("price") - F.col("listed_price")).alias("difference"))


def price_history(landed: DataFrame, silver_products: DataFrame) -> DataFrame:
    """The price series of each tracked product from the landed price rows:
    one price per (vendor, product, poll time), the largest, with the
    product's title from silver products (matched on the id text, vendor not
    compared; null when the product was never crawled)."""
    per_poll = price_per_poll(landed)
    titles = silver_products.select(F.col("product_id").alias("vendor_product_id"), "title")
    return (per_poll.join(titles, "vendor_product_id", "left")
            .select("vendor", "vendor_product_id", "polled_at", "price", "title"))
