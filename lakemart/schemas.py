"""Declared schemas of the landed feeds and layer tables.

Raw feeds are read with these schemas, never inferred, so one odd file can
not change a column's type and break the append-only bronze tables.
"""

from __future__ import annotations

from pyspark.sql import types as T

USER_FIELDS = ["user_id", "name", "username", "email", "phone", "gender", "address", "job",
               "created_at"]

# A user snapshot element: every field is text as generated.
USER_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in USER_FIELDS])

PRODUCT_FIELDS = [
    ("vendor", T.StringType()),
    ("vendor_product_id", T.StringType()),
    ("title", T.StringType()),
    ("price", T.DoubleType()),
    ("original_price", T.DoubleType()),
    ("rating_average", T.DoubleType()),
    ("review_count", T.DoubleType()),
    ("image_url", T.StringType()),
]

# A landed product row, as flattened from a search response.
PRODUCT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in PRODUCT_FIELDS])

# A landed product row with its fetch time, as the crawl lands it.
LANDED_PRODUCT_SCHEMA = T.StructType(PRODUCT_SCHEMA.fields
                                     + [T.StructField("fetched_at", T.TimestampType())])

# One row of a landed price-history CSV.
PRICE_ROW_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("vendor_product_id", T.StringType()),
    T.StructField("price", T.DoubleType()),
])

LINEAGE_FIELDS = [
    T.StructField("ingest_time", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("data_source", T.StringType()),
]

BRONZE_ORDER_COLUMNS = ["order_id", "user_id", "product_id", "price", "quantity",
                        "created_at", "_corrupt_record", "ingest_time", "source_file",
                        "data_source"]

# The order topic as consumed: one row per message.
ORDER_MESSAGE_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# A landed order message: its text, and where and when the broker had it.
LANDED_ORDER_SCHEMA = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
])
