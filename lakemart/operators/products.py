"""Product search responses: crawl rows, silver products, the dimension.

A search response body is ``{"data": [product, ...], "paging": {...}}``.
Each element of ``data`` becomes one crawl row. Bodies are parsed once into a
VARIANT; elements are exploded with their position, which later breaks ties
between rows of one response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions import (
    is_json_object,
    json_field,
    utc_date,
    variant_field,
    with_fields_once,
    with_parsed_json,
)
from lakemart.operators.dedup import latest_per_key

MEASURES = ["price", "original_price", "rating_average", "review_count"]
CRAWL_COLUMNS = ["vendor", "vendor_product_id", "title", *MEASURES, "image_url",
                 "fetched_at"]
SILVER_PRODUCT_COLUMNS = ["product_id", "title", *MEASURES, "vendor", "image_url",
                          "category"]
DIM_PRODUCT_COLUMNS = ["product_id", "title", "price", "image_url", "category",
                       "rating_average"]
LISTING_COLUMNS = ["title", *MEASURES, "vendor", "image_url"]
UNKNOWN_CATEGORY = "Unknown"


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``outcome`` (failed, unreadable, empty, ok) and ``_data``, the
    array of product elements of readable responses."""
    with_parsed = with_parsed_json(responses, F.col("body"))
    checked = with_fields_once(with_parsed, {
        "_is_object": is_json_object(F.col("body"), F.col("_parsed")),
        "_data": json_field(F.col("_parsed"), "data", "array<variant>"),
    })
    failed = F.col("status").isNull() | (F.col("status") != 200) | F.col("body").isNull()
    outcome = (F.when(failed, F.lit("failed"))
               .when(~F.col("_is_object"), F.lit("unreadable"))
               .when(F.col("_data").isNull() | (F.size("_data") == 0), F.lit("empty"))
               .otherwise(F.lit("ok")))
    return with_fields_once(checked, {"outcome": outcome}).drop("_parsed", "_is_object")


def crawl_rows(responses: DataFrame, keep: tuple[str, ...] = ("response_id", "pos")) -> DataFrame:
    """One row per product element of every readable 200 response.

    ``vendor_product_id`` is the element's id as text, ``title`` its name,
    ``image_url`` its thumbnail; measures are doubles when numeric.
    ``keep`` adds the response id and the element position.
    """
    classified = classify_responses(responses).where(F.col("outcome") == "ok")
    exploded = classified.select("response_id", "vendor", "fetched_at",
                                 F.posexplode("_data").alias("pos", "_el"))
    el = F.col("_el")
    out = exploded.select(
        "vendor",
        F.try_variant_get(el, "$.id", "string").alias("vendor_product_id"),
        F.try_variant_get(el, "$.name", "string").alias("title"),
        *[variant_field(el, f"$.{m}", "double").alias(m) for m in MEASURES],
        F.try_variant_get(el, "$.thumbnail_url", "string").alias("image_url"),
        "fetched_at",
        *keep,
    )
    return out


def failed_crawls(responses: DataFrame) -> DataFrame:
    """Responses that yield no product row, with the reason."""
    classified = classify_responses(responses)
    return (classified.where(F.col("outcome") != "ok")
            .select("response_id", "vendor", "keyword", "page", "fetched_at", "status",
                    "outcome"))


def search_response_errors(responses: DataFrame) -> DataFrame:
    """Per vendor and UTC fetch date: responses by outcome and products given."""
    classified = classify_responses(responses)

    def count_of(outcome: str):
        return F.sum(F.when(F.col("outcome") == outcome, 1).otherwise(0)).cast("bigint")

    return (classified.groupBy("vendor", utc_date(F.col("fetched_at")).alias("fetch_date"))
            .agg(F.count(F.lit(1)).alias("responses"),
                 count_of("failed").alias("failed"),
                 count_of("unreadable").alias("unreadable"),
                 count_of("empty").alias("empty"),
                 F.sum(F.when(F.col("outcome") == "ok", F.size("_data")).otherwise(0))
                 .cast("bigint").alias("products")))


def silver_products(rows: DataFrame) -> DataFrame:
    """One row per product id (exact text, vendor ignored): the row from the
    latest fetch, then the larger response id, then the later element."""
    keyed = (rows.where(F.col("vendor_product_id").isNotNull())
             .withColumnRenamed("vendor_product_id", "product_id"))
    latest = latest_per_key(keyed, ["product_id"], ["fetched_at", "response_id", "pos"],
                            LISTING_COLUMNS)
    return (latest.withColumn("category", F.lit(UNKNOWN_CATEGORY))
            .select(*SILVER_PRODUCT_COLUMNS))


def dim_products(silver: DataFrame) -> DataFrame:
    """Product dimension: six silver columns."""
    return silver.select(*DIM_PRODUCT_COLUMNS)


def product_discounts(silver: DataFrame) -> DataFrame:
    """Products priced below a positive original price, with the discount."""
    on_sale = silver.where(F.col("price").isNotNull() & F.col("original_price").isNotNull()
                           & (F.col("original_price") > 0)
                           & (F.col("price") < F.col("original_price")))
    pct = (F.col("original_price") - F.col("price")) / F.col("original_price") * 100
    return on_sale.select("product_id", "vendor", "price", "original_price",
                          pct.alias("discount_pct"))


def crawl_price_range(rows: DataFrame) -> DataFrame:
    """Per product id: sightings, priced sightings, price range, first and
    last fetch time."""
    keyed = rows.where(F.col("vendor_product_id").isNotNull())
    return keyed.groupBy("vendor_product_id").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.count("price").alias("priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"))


def dim_products_history(rows: DataFrame) -> DataFrame:
    """Versioned products: one row per product and run of crawl rows with
    equal listing values, in fetch, response and position order."""
    from lakemart.operators.history import versions

    keyed = (rows.where(F.col("vendor_product_id").isNotNull())
             .withColumnRenamed("vendor_product_id", "product_id"))
    return versions(keyed, key=["product_id"], order_by=["fetched_at", "response_id", "pos"],
                    value_columns=LISTING_COLUMNS, start_column="fetched_at")
