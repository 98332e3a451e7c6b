"""Layer jobs: raw to bronze, bronze to silver, silver to gold.

Each job runs its tables one by one. A table whose input is missing or empty
is ``skipped``; one that raises is ``failed`` and does not stop the others.
After all tables are tried the job raises :class:`LayerJobError`, carrying
the report, if any table failed. Reports are small DataFrames with one row
per table.
"""

from __future__ import annotations

import datetime as dt
import traceback
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions import parse_iso_timestamp
from lakemart.layout import Lake
from lakemart.operators import calendar, orders, products, users
from lakemart.schemas import BRONZE_ORDER_COLUMNS, PRODUCT_SCHEMA, USER_FIELDS, USER_SCHEMA
from lakemart.sources import compaction, files, sinks, storage, versions
from lakemart.streaming.orders import landed_orders, written_by_stream

WRITTEN, SKIPPED, FAILED = "written", "skipped", "failed"


class LayerJobError(RuntimeError):
    """Raised after a layer job when at least one of its tables failed."""

    def __init__(self, message: str, report: list[tuple]):
        super().__init__(message)
        self.report = report


class EmptyInput(Exception):
    """A table's input is missing or has no rows."""


def add_lineage(df: DataFrame, data_source: str, run_time: dt.datetime) -> DataFrame:
    """Bronze lineage: the run's time, the source file URI and the feed name."""
    return df.withColumns({
        "ingest_time": F.lit(run_time).cast("timestamp"),
        "data_source": F.lit(data_source),
    })


def _run_tables(steps: list[tuple[str, Callable[[], int]]], job: str) -> list[tuple]:
    report, failures = [], []
    for name, step in steps:
        try:
            rows = step()
            report.append((name, WRITTEN, int(rows)))
        except EmptyInput:
            report.append((name, SKIPPED, 0))
        except Exception as exc:
            report.append((name, FAILED, 0))
            failures.append(f"{name}: {exc}\n{traceback.format_exc(limit=3)}")
    if failures:
        raise LayerJobError(f"{job}: {len(failures)} table(s) failed:\n" + "\n".join(failures),
                            report)
    return report


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


# ---------------------------------------------------------------- bronze

def bronze_order_rows(lines: DataFrame) -> DataFrame:
    """Landed order messages as bronze rows (without all lineage columns)."""
    decoded = orders.decode_orders(lines)
    return decoded.select(*orders.ORDER_FIELD_NAMES,
                          F.when(~F.col("is_object"), F.col("value")).alias("_corrupt_record"),
                          "source_file", *orders.TOPIC_ORDER)


def _appended_rows(spark: SparkSession, path: str, run_time: dt.datetime) -> int:
    """Rows of this run in an append-only table (matched on ``ingest_time``)."""
    table = spark.read.parquet(path)
    return table.where(F.col("ingest_time") == F.lit(run_time).cast("timestamp")).count()


def _require_input(spark: SparkSession, folder: str) -> None:
    if not storage.exists(spark, folder):
        raise EmptyInput(folder)


def load_bronze_orders(spark: SparkSession, lake: Lake, run_time: dt.datetime) -> int:
    """Append every landed order line to ``bronze/order_events``. A table that
    the incremental load writes is refused: its readers follow the stream's
    own file list and would never see the appended rows."""
    _require_input(spark, lake.raw_orders)
    if written_by_stream(spark, lake.bronze("order_events")):
        raise ValueError("bronze/order_events is loaded incrementally; run that load instead")
    lines = landed_orders(spark, lake).where(~orders.is_blank(F.col("value")))
    if lines.isEmpty():
        raise EmptyInput(lake.raw_orders)
    rows = add_lineage(bronze_order_rows(lines), "order_events", run_time)
    path = lake.bronze("order_events")
    sinks.append_table(rows.select(*BRONZE_ORDER_COLUMNS, *orders.TOPIC_ORDER), path)
    return _appended_rows(spark, path, run_time)


def load_bronze_users(spark: SparkSession, lake: Lake, run_time: dt.datetime) -> int:
    """Append every element of the landed snapshot arrays to ``bronze/users``."""
    _require_input(spark, lake.raw_users)
    rows = files.scan_json_arrays(spark, lake.raw_users, USER_SCHEMA)
    if rows.isEmpty():
        raise EmptyInput(lake.raw_users)
    path = lake.bronze("users")
    sinks.append_table(add_lineage(rows, "users", run_time)
                       .select(*USER_FIELDS, "ingest_time", "source_file", "data_source"), path)
    return _appended_rows(spark, path, run_time)


def load_bronze_products(spark: SparkSession, lake: Lake, run_time: dt.datetime) -> int:
    """Append every landed product row to ``bronze/products``."""
    _require_input(spark, lake.raw_products)
    rows = files.scan_json_lines(spark, lake.raw_products, PRODUCT_SCHEMA)
    if rows.isEmpty():
        raise EmptyInput(lake.raw_products)
    path = lake.bronze("products")
    sinks.append_table(add_lineage(rows, "products", run_time)
                       .select(*PRODUCT_SCHEMA.fieldNames(), "ingest_time", "source_file",
                               "data_source"), path)
    return _appended_rows(spark, path, run_time)


def raw_to_bronze(spark: SparkSession, lake: Lake, run_time: dt.datetime | None = None
                  ) -> DataFrame:
    """Run the three bronze loads; report ``data_source, status, rows_written``."""
    run_time = run_time or _now()
    report = _run_tables([
        ("order_events", lambda: load_bronze_orders(spark, lake, run_time)),
        ("users", lambda: load_bronze_users(spark, lake, run_time)),
        ("products", lambda: load_bronze_products(spark, lake, run_time)),
    ], "raw_to_bronze")
    return spark.createDataFrame(report, "data_source string, status string, rows_written bigint")


# ---------------------------------------------------------------- silver

def landed_stamp_time(source_file: F.Column) -> F.Column:
    """The UTC time of the ``yyyy-MM-ddTHHmmssZ`` folder a file was landed in."""
    stamp = F.regexp_extract(source_file, r"/(\d{4}-\d{2}-\d{2}T\d{6}Z)/", 1)
    iso = F.regexp_replace(stamp, r"T(\d{2})(\d{2})(\d{2})Z", "T$1:$2:$3Z")
    return parse_iso_timestamp(iso)


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """A stored table, whether rebuilt whole, merged into or compacted."""
    if versions.is_versioned(spark, path):
        return versions.read(spark, path)
    if compaction.is_compacted(spark, path):
        return compaction.read_files(spark, path, "parquet")
    with storage.listing_by_cores(spark):
        return spark.read.parquet(path)


def _bronze(spark: SparkSession, path: str) -> DataFrame:
    if not storage.exists(spark, path):
        raise EmptyInput(path)
    df = read_layer(spark, path)
    if df.isEmpty():
        raise EmptyInput(path)
    return df


def silver_orders_from_bronze(bronze: DataFrame) -> DataFrame:
    """Silver orders from bronze: the message that the broker had last wins."""
    return orders.silver_orders(bronze.withColumn("is_object", F.col("_corrupt_record").isNull()))


def silver_users_from_bronze(bronze: DataFrame) -> DataFrame:
    """Silver users from bronze: the snapshot landed last wins."""
    rows = bronze.select(*USER_FIELDS,
                         landed_stamp_time(F.col("source_file")).alias("landed_at"),
                         F.col("source_file").alias("snapshot_file"))
    return users.silver_users(rows)


def silver_products_from_bronze(bronze: DataFrame) -> DataFrame:
    """Silver products from bronze: the crawl landed last wins."""
    rows = bronze.select(*PRODUCT_SCHEMA.fieldNames(),
                         landed_stamp_time(F.col("source_file")).alias("fetched_at"),
                         F.col("ingest_time").alias("response_id"),
                         F.col("source_file").alias("pos"))
    return products.silver_products(rows)


def _stored_rows(spark: SparkSession, path: str) -> int:
    with storage.listing_by_cores(spark):
        return spark.read.parquet(path).count()


def build_silver_orders(spark: SparkSession, lake: Lake) -> int:
    silver = silver_orders_from_bronze(_bronze(spark, lake.bronze("order_events")))
    path = lake.silver("orders")
    sinks.overwrite_partitioned(silver, path, "order_date", "order_id")
    return _stored_rows(spark, path)


def build_silver_users(spark: SparkSession, lake: Lake) -> int:
    silver = silver_users_from_bronze(_bronze(spark, lake.bronze("users")))
    path = lake.silver("users")
    sinks.overwrite_table(silver, path)
    return _stored_rows(spark, path)


def build_silver_products(spark: SparkSession, lake: Lake) -> int:
    silver = silver_products_from_bronze(_bronze(spark, lake.bronze("products")))
    path = lake.silver("products")
    sinks.overwrite_table(silver, path)
    return _stored_rows(spark, path)


def bronze_to_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rebuild silver orders, users and products from all of bronze."""
    report = _run_tables([
        ("orders", lambda: build_silver_orders(spark, lake)),
        ("users", lambda: build_silver_users(spark, lake)),
        ("products", lambda: build_silver_products(spark, lake)),
    ], "bronze_to_silver")
    return spark.createDataFrame(report, "table_name string, status string, rows bigint")


def read_silver_orders(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_layer(spark, lake.silver("orders")).select(*orders.SILVER_ORDER_COLUMNS)


def read_silver_users(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_layer(spark, lake.silver("users")).select(*users.SILVER_USER_COLUMNS)


def read_silver_products(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_layer(spark, lake.silver("products")).select(*products.SILVER_PRODUCT_COLUMNS)


# ------------------------------------------------------------------ gold

def build_dim_date(spark: SparkSession, lake: Lake) -> int:
    path = lake.gold("dim_date")
    sinks.overwrite_table(calendar.dim_date(spark), path)
    return _stored_rows(spark, path)


def build_dim_products(spark: SparkSession, lake: Lake) -> int:
    silver = _bronze(spark, lake.silver("products")).select(*products.SILVER_PRODUCT_COLUMNS)
    path = lake.gold("dim_products")
    sinks.overwrite_table(products.dim_products(silver), path)
    return _stored_rows(spark, path)


def build_dim_users(spark: SparkSession, lake: Lake) -> int:
    silver = _bronze(spark, lake.silver("users")).select(*users.SILVER_USER_COLUMNS)
    path = lake.gold("dim_users")
    sinks.overwrite_table(users.dim_users(silver), path)
    return _stored_rows(spark, path)


def build_fact_orders(spark: SparkSession, lake: Lake) -> int:
    silver = _bronze(spark, lake.silver("orders")).select(*orders.SILVER_ORDER_COLUMNS)
    path = lake.gold("fact_orders")
    sinks.overwrite_table(orders.fact_orders(silver), path)
    return _stored_rows(spark, path)


def silver_to_gold(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rebuild the calendar, the product and user dimensions and the fact."""
    report = _run_tables([
        ("dim_date", lambda: build_dim_date(spark, lake)),
        ("dim_products", lambda: build_dim_products(spark, lake)),
        ("dim_users", lambda: build_dim_users(spark, lake)),
        ("fact_orders", lambda: build_fact_orders(spark, lake)),
    ], "silver_to_gold")
    return spark.createDataFrame(report, "table_name string, status string, rows bigint")
