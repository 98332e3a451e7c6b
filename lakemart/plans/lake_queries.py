"""Lake jobs as queries, each ``(spark, folder) -> DataFrame``.

Each query runs its jobs on a new lake under the session's work root (see
:func:`lakemart.session.new_run_folder`), starting from the input tables in
``folder``, and returns what it wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.layout import Lake
from lakemart.operators import orders, products, users
from lakemart.operators.orders import TOPIC_ORDER
from lakemart.plans import landing, layers, upserts, warehouse
from lakemart.plans.order_queries import corrupt_order_lines_rows, decoded_messages
from lakemart.schemas import BRONZE_ORDER_COLUMNS, USER_FIELDS
from lakemart.session import new_run_folder
from lakemart.sources import compaction, files, inputs, sinks
from lakemart.streaming import orders as order_streams
from lakemart.streaming import revenue as revenue_stream


def new_lake(spark: SparkSession, name: str) -> Lake:
    return Lake(new_run_folder(spark, name))


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


# ---------------------------------------------------------------- landing

# Lines per landed order file in the lake pipelines. The topic landing on
# its own keeps the small default cap; a pipeline lands bigger files so that
# bronze reads few files.
PIPELINE_LINES_PER_FILE = 100_000


def land_orders(spark: SparkSession, folder: str, lake: Lake,
                lines_per_file: int = PIPELINE_LINES_PER_FILE) -> None:
    """Land the order topic (the ``order_messages`` table as a stream).

    A table file is read as few partitions, so its messages are first spread
    round-robin over the session's shuffle partitions: landing files are
    then written by many tasks at once. A Kafka source needs no such step;
    its topic partitions already split the work.
    """
    stream = order_streams.table_order_stream(spark, folder)
    spread = stream.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    order_streams.run_to_end(order_streams.land_order_stream(spread, lake, lines_per_file))


def land_users(spark: SparkSession, folder: str, lake: Lake) -> DataFrame:
    return landing.land_user_snapshots(spark, inputs.user_snapshots(spark, folder), lake)


def land_products(spark: SparkSession, folder: str, lake: Lake) -> DataFrame:
    rows, failed = landing.crawl_products_landing(spark, inputs.search_responses(spark, folder),
                                                  lake)
    sinks.overwrite_table(failed, lake.report("failed_crawls"))
    return rows


def land_all(spark: SparkSession, folder: str, lake: Lake) -> None:
    land_orders(spark, folder, lake)
    land_users(spark, folder, lake)
    land_products(spark, folder, lake)


def stream_land_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Land the order topic as JSON Lines; returns every landed line."""
    lake = new_lake(spark, "stream_land_orders")
    land_orders(spark, folder, lake, order_streams.DEFAULT_LINES_PER_FILE)
    return order_streams.read_landed_orders(spark, lake)


def land_user_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Land each user snapshot as JSON arrays; returns the landed records."""
    lake = new_lake(spark, "land_user_snapshots")
    manifest = land_users(spark, folder, lake)
    return landing.read_landed_users(spark, lake, manifest)


def crawl_products_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land the product rows of every crawl; returns the landed rows."""
    lake = new_lake(spark, "crawl_products_landing")
    return land_products(spark, folder, lake)


def price_tracker_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land each price poll as headed CSV; returns the landed rows."""
    lake = new_lake(spark, "price_tracker_landing")
    return landing.price_tracker_landing(spark, inputs.price_checks(spark, folder), lake)


# ----------------------------------------------------------------- bronze

def bronze_order_events(spark: SparkSession, folder: str) -> DataFrame:
    lake = new_lake(spark, "bronze_order_events")
    land_orders(spark, folder, lake)
    layers.load_bronze_orders(spark, lake, _now())
    return files.scan_table(spark, lake.bronze("order_events"), BRONZE_ORDER_COLUMNS)


def bronze_users(spark: SparkSession, folder: str) -> DataFrame:
    lake = new_lake(spark, "bronze_users")
    land_users(spark, folder, lake)
    layers.load_bronze_users(spark, lake, _now())
    return files.scan_table(spark, lake.bronze("users"),
                            [*USER_FIELDS, "ingest_time", "source_file", "data_source"])


def bronze_products(spark: SparkSession, folder: str) -> DataFrame:
    lake = new_lake(spark, "bronze_products")
    land_products(spark, folder, lake)
    layers.load_bronze_products(spark, lake, _now())
    return spark.read.parquet(lake.bronze("products"))


def raw_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    lake = new_lake(spark, "raw_to_bronze")
    land_all(spark, folder, lake)
    return layers.raw_to_bronze(spark, lake)


def incremental_bronze_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest landed order files as a file stream, twice: the second run
    finds no new file and appends nothing."""
    lake = new_lake(spark, "incremental_bronze_orders")
    land_orders(spark, folder, lake)
    for _ in range(2):
        order_streams.load_new_orders(spark, lake)
    return files.scan_table(spark, lake.bronze("order_events"), BRONZE_ORDER_COLUMNS)


def compact_orders(spark: SparkSession, lake: Lake, target_bytes: int = compaction.TARGET_BYTES
                   ) -> DataFrame:
    """Merge the small files of landed and bronze orders; rows and files of
    each table before and after."""
    report = []
    for name, table, kind, partition in [
            ("order_raw", lake.raw_orders, "text", "dt"),
            ("order_events", lake.bronze("order_events"), "parquet", None)]:
        sizes = []
        for step in range(2):
            if step:
                compaction.compact(spark, table, kind, partition, target_bytes)
            sizes.append((compaction.read_files(spark, table, kind, partition).count(),
                          compaction.current_files(spark, table).count()))
        (rows_before, files_before), (rows_after, files_after) = sizes
        report.append((name, rows_before, rows_after, files_before, files_after))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, "
                                 "rows_after bigint, files_before bigint, files_after bigint")


def compact_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land the orders in small files, load them to bronze, and compact both."""
    lake = new_lake(spark, "compact_order_files")
    land_orders(spark, folder, lake, order_streams.DEFAULT_LINES_PER_FILE)
    order_streams.load_new_orders(spark, lake)
    return compact_orders(spark, lake)


# ------------------------------------------------------- silver and gold

def bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    lake = new_lake(spark, "bronze_to_silver")
    land_all(spark, folder, lake)
    layers.raw_to_bronze(spark, lake)
    return layers.bronze_to_silver(spark, lake)


def silver_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    lake = new_lake(spark, "silver_to_gold")
    land_all(spark, folder, lake)
    layers.raw_to_bronze(spark, lake)
    layers.bronze_to_silver(spark, lake)
    return layers.silver_to_gold(spark, lake)


def lake_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Land, then run raw to bronze, bronze to silver and silver to gold on
    an empty lake; one row per stored table with its row count."""
    lake = new_lake(spark, "lake_refresh")
    land_all(spark, folder, lake)
    reports = [("bronze", layers.raw_to_bronze(spark, lake)),
               ("silver", layers.bronze_to_silver(spark, lake)),
               ("gold", layers.silver_to_gold(spark, lake))]
    out = None
    for layer, report in reports:
        name = report.columns[0]
        rows = report.columns[2]
        part = report.where(F.col("status") == layers.WRITTEN).select(
            F.lit(layer).alias("layer"), F.col(name).alias("table_name"),
            F.col(rows).cast("bigint").alias("rows"))
        out = part if out is None else out.unionByName(part)
    return out


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Silver orders from all messages, stored partitioned by order date."""
    lake = new_lake(spark, "silver_orders")
    silver = orders.silver_orders(decoded_messages(spark, folder))
    sinks.overwrite_partitioned(silver, lake.silver("orders"), "order_date", "order_id")
    return layers.read_silver_orders(spark, lake)


def silver_users(spark: SparkSession, folder: str) -> DataFrame:
    lake = new_lake(spark, "silver_users")
    sinks.overwrite_table(users.silver_users(inputs.user_snapshots(spark, folder)),
                          lake.silver("users"))
    return layers.read_silver_users(spark, lake)


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    lake = new_lake(spark, "silver_products")
    rows = products.crawl_rows(inputs.search_responses(spark, folder))
    sinks.overwrite_table(products.silver_products(rows), lake.silver("products"))
    return layers.read_silver_products(spark, lake)


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    lake = new_lake(spark, "fact_orders")
    silver = orders.silver_orders(decoded_messages(spark, folder))
    sinks.overwrite_table(orders.fact_orders(silver), lake.gold("fact_orders"))
    return files.scan_table(spark, lake.gold("fact_orders"), orders.FACT_COLUMNS)


def dim_users(spark: SparkSession, folder: str) -> DataFrame:
    lake = new_lake(spark, "dim_users")
    dim = users.dim_users(users.silver_users(inputs.user_snapshots(spark, folder)))
    sinks.overwrite_table(dim, lake.gold("dim_users"))
    return files.scan_table(spark, lake.gold("dim_users"), users.DIM_USER_COLUMNS)


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    lake = new_lake(spark, "dim_products")
    rows = products.crawl_rows(inputs.search_responses(spark, folder))
    dim = products.dim_products(products.silver_products(rows))
    sinks.overwrite_table(dim, lake.gold("dim_products"))
    return files.scan_table(spark, lake.gold("dim_products"), products.DIM_PRODUCT_COLUMNS)


# ------------------------------------------------------------ quarantine

def corrupt_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Flag every message with a problem; the quarantine table read back."""
    lake = new_lake(spark, "corrupt_order_lines")
    flagged = corrupt_order_lines_rows(decoded_messages(spark, folder))
    sinks.overwrite_table(flagged, lake.quarantine("order_messages"))
    return files.scan_table(spark, lake.quarantine("order_messages"),
                            order_streams.QUARANTINE_COLUMNS)


def stream_order_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    lake = new_lake(spark, "stream_order_quarantine")
    stream = order_streams.table_order_stream(spark, folder)
    order_streams.run_to_end(order_streams.quarantine_order_stream(stream, lake))
    return files.scan_table(spark, lake.quarantine("order_messages"),
                            order_streams.QUARANTINE_COLUMNS)


def stream_order_revenue(spark: SparkSession, folder: str) -> DataFrame:
    lake = new_lake(spark, "stream_order_revenue")
    stream = order_streams.table_order_stream(spark, folder)
    order_streams.run_to_end(revenue_stream.revenue_order_stream(stream, lake))
    return revenue_stream.read_revenue(spark, lake)


# ---------------------------------------------------------------- upserts

def time_slices(df: DataFrame, column: str, slices: int) -> list[DataFrame]:
    """Split ``df`` into ``slices`` consecutive ranges of ``column``.

    Boundaries are approximate quantiles computed by Spark; every row falls
    in exactly one slice, a row with a null time in the first.
    """
    cuts = df.select(F.unix_micros(column).alias("t")).approxQuantile(
        "t", [i / slices for i in range(1, slices)], 0.001)
    micros = F.unix_micros(column)
    bounds = [None, *sorted(set(cuts)), None]
    parts = []
    for low, high in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if low is not None:
            cond = cond & (micros >= F.lit(int(low)))
        if high is not None:
            cond = cond & (micros < F.lit(int(high)))
        if low is None:
            # Rows without a time go with the first slice.
            cond = F.coalesce(cond, F.lit(True))
        parts.append(df.where(F.coalesce(cond, F.lit(False))))
    return parts


def silver_orders_upsert(spark: SparkSession, folder: str, increments: int = 4) -> DataFrame:
    """Backfill silver orders by merging the messages in broker-time slices."""
    lake = new_lake(spark, "silver_orders_upsert")
    path = lake.silver("orders")
    for part in time_slices(inputs.order_messages(spark, folder), "broker_time", increments):
        incoming = orders.silver_orders(orders.decode_orders(part), keep_order_columns=True)
        upserts.merge_latest(spark, path, incoming.select(*orders.SILVER_ORDER_COLUMNS,
                                                          *TOPIC_ORDER),
                             "order_id", TOPIC_ORDER, "order_date")
    return layers.read_silver_orders(spark, lake)


PRODUCT_ORDER = ["fetched_at", "response_id", "pos"]


def merge_products(spark: SparkSession, path: str, responses: DataFrame) -> list[str]:
    """Merge the product rows of newly crawled responses into silver products."""
    rows = products.crawl_rows(responses)
    keyed = (rows.where(F.col("vendor_product_id").isNotNull())
             .withColumnRenamed("vendor_product_id", "product_id")
             .withColumn("category", F.lit(products.UNKNOWN_CATEGORY)))
    incoming = upserts.with_bucket(keyed.select(*products.SILVER_PRODUCT_COLUMNS,
                                                *PRODUCT_ORDER), "product_id")
    return upserts.merge_latest(spark, path, incoming, "product_id", PRODUCT_ORDER,
                                upserts.BUCKET)


def silver_products_upsert(spark: SparkSession, folder: str, increments: int = 3) -> DataFrame:
    """Backfill silver products by merging crawls in fetch-time slices."""
    lake = new_lake(spark, "silver_products_upsert")
    path = lake.silver("products")
    for part in time_slices(inputs.search_responses(spark, folder), "fetched_at", increments):
        merge_products(spark, path, part)
    return layers.read_silver_products(spark, lake)


USER_ORDER = ["landed_at", "snapshot_file"]


def merge_user_snapshots(spark: SparkSession, path: str, snapshot_rows: DataFrame) -> list[str]:
    """Merge one or more user snapshots into silver users."""
    cleaned = users.clean_users(snapshot_rows)
    incoming = upserts.with_bucket(cleaned.select(*users.SILVER_USER_COLUMNS, *USER_ORDER),
                                   "user_id")
    return upserts.merge_latest(spark, path, incoming, "user_id", USER_ORDER, upserts.BUCKET)


def silver_users_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge snapshots one at a time, newest first, into silver users; an
    older snapshot arriving later does not replace newer rows."""
    lake = new_lake(spark, "silver_users_upsert")
    path = lake.silver("users")
    rows = inputs.user_snapshots(spark, folder)
    names = [r.snapshot_file for r in rows.select("snapshot_file").distinct()
             .orderBy(F.col("snapshot_file").desc()).collect()]
    for name in names:
        merge_user_snapshots(spark, path, rows.where(F.col("snapshot_file") == name))
    return layers.read_silver_users(spark, lake)


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Land the price polls, read the landed CSVs back and build each
    tracked product's price series, titled from silver products."""
    from lakemart.operators import prices

    lake = new_lake(spark, "price_history")
    landing.price_tracker_landing(spark, inputs.price_checks(spark, folder), lake)
    landed = landing.read_landed_prices(spark, lake)
    rows = products.crawl_rows(inputs.search_responses(spark, folder))
    return prices.price_history(landed, products.silver_products(rows))


def warehouse_load(spark: SparkSession, folder: str, increments: int = 3) -> DataFrame:
    """Load the raw tables into the warehouse in increments by time, the later
    ones first and one of them twice; describes the stored tables."""
    root = new_run_folder(spark, "warehouse")
    database = "warehouse_" + root.rpartition("-")[2]
    spark.sql(f"CREATE DATABASE {database} LOCATION '{root}/{database}'")
    parts = list(zip(time_slices(inputs.order_messages(spark, folder), "broker_time", increments),
                     time_slices(inputs.user_snapshots(spark, folder), "landed_at", increments),
                     time_slices(inputs.search_responses(spark, folder), "fetched_at", increments)))
    for messages, snapshots, responses in [*reversed(parts), parts[-1]]:
        warehouse.load_increment(spark, root, database, messages, snapshots, responses)
    return warehouse.describe(spark, database)
