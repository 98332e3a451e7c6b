"""Order messages: decoding, validation, the silver table and the fact.

A message is decoded once. Text that is one JSON object yields the declared
order fields; any other text is corrupt and keeps its line. Silver keeps the
latest version of each order id, typed; the fact adds the date key and the
line total. Nothing here joins a dimension: unknown users, products and
dates stay in the fact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions import (
    is_json_object,
    json_field,
    parse_iso_timestamp,
    utc_date,
    with_fields_once,
    with_parsed_json,
)
from lakemart.operators.dedup import latest_per_key

# Declared order fields and the types they are decoded to.
ORDER_FIELDS = [
    ("order_id", "string"),
    ("user_id", "bigint"),
    ("product_id", "bigint"),
    ("price", "double"),
    ("quantity", "bigint"),
    ("created_at", "string"),
]
ORDER_FIELD_NAMES = [name for name, _ in ORDER_FIELDS]

SILVER_ORDER_COLUMNS = ["order_id", "user_id", "product_id", "price", "quantity",
                        "order_time", "order_date"]
FACT_COLUMNS = ["order_id", "user_id", "product_id", "date_key", "order_time",
                "quantity", "price", "total_amount"]

# Survivor order for messages read from the topic: latest broker time, then
# the larger partition and offset.
TOPIC_ORDER = ["broker_time", "kafka_partition", "kafka_offset"]


def is_blank(text: Column) -> Column:
    """Empty or white-space-only text; such lines carry no record."""
    return text.isNull() | text.rlike(r"^\s*$")


def decode_orders(df: DataFrame, text_col: str = "value") -> DataFrame:
    """Add ``is_object`` and the declared order fields decoded from ``text_col``.

    Fields of a JSON object are read by name, whatever their order; numeric
    text counts as its number; missing, null or unfit fields are null and
    undeclared fields are dropped. Text that is not one JSON object gets
    ``is_object`` false and null fields. Other input columns are kept.
    """
    text = F.col(text_col)
    with_parsed = with_parsed_json(df, text)
    checked = with_fields_once(with_parsed, {"is_object": is_json_object(text, F.col("_parsed"))})
    fields = {name: F.when(F.col("is_object"), json_field(F.col("_parsed"), name, type_name))
              for name, type_name in ORDER_FIELDS}
    return with_fields_once(checked, fields).drop("_parsed")


def bronze_order_rows(decoded: DataFrame, text_col: str = "value") -> DataFrame:
    """Bronze order columns: the decoded fields plus ``_corrupt_record``."""
    corrupt = F.when(~F.col("is_object"), F.col(text_col)).alias("_corrupt_record")
    return decoded.select(*ORDER_FIELD_NAMES, corrupt)


def order_problem(decoded: DataFrame) -> Column:
    """First problem of a decoded message, or null when it has none.

    ``not_object`` for text that is not one JSON object, then
    ``missing_order_id``, ``bad_price`` (absent, null or non-numeric) and
    ``bad_created_at`` (absent, null, empty or unparseable).
    """
    return (F.when(~F.col("is_object"), F.lit("not_object"))
            .when(F.col("order_id").isNull(), F.lit("missing_order_id"))
            .when(F.col("price").isNull(), F.lit("bad_price"))
            .when(parse_iso_timestamp(F.col("created_at")).isNull(),
                  F.lit("bad_created_at")))


def typed_orders(decoded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed order rows of decodable messages that carry an order id."""
    order_time = parse_iso_timestamp(F.col("created_at"))
    return (decoded
            .where(F.col("is_object") & F.col("order_id").isNotNull())
            .select(
                F.col("order_id"),
                F.col("user_id").cast("string").alias("user_id"),
                F.col("product_id").cast("string").alias("product_id"),
                F.col("price").try_cast("decimal(18,2)").alias("price"),
                F.col("quantity").try_cast("int").alias("quantity"),
                order_time.alias("order_time"),
                *[F.col(c) for c in keep],
            ))


def silver_orders(decoded: DataFrame, order_by: Sequence[str] = TOPIC_ORDER,
                  keep_order_columns: bool = False) -> DataFrame:
    """One typed row per order id: the latest version under ``order_by``.

    Order ids are compared as exact text. ``order_date`` is the UTC date of
    ``order_time`` and is null with it.
    """
    typed = typed_orders(decoded, keep=order_by)
    payload = ["user_id", "product_id", "price", "quantity", "order_time"]
    latest = latest_per_key(typed, ["order_id"], order_by, payload)
    out = latest.withColumn("order_date", utc_date(F.col("order_time")))
    extra = list(order_by) if keep_order_columns else []
    return out.select(*SILVER_ORDER_COLUMNS, *extra)


def fact_orders(silver: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Order fact: silver orders with ``date_key`` and exact ``total_amount``."""
    return silver.select(
        "order_id", "user_id", "product_id",
        F.col("order_date").alias("date_key"),
        "order_time", "quantity", "price",
        (F.col("price") * F.col("quantity")).alias("total_amount"),
        *keep,
    )
