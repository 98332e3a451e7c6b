"""The warehouse: the star schema as named SQL tables, kept current by loading
increments of the raw tables.

Increments may come in any order and more than once. A load rewrites only the
partitions that it changes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.operators import calendar, orders, products, users
from lakemart.plans.upserts import BUCKET, merge_latest, with_bucket
from lakemart.sources import sinks, storage, versions

BUCKETS = 16


@dataclass(frozen=True)
class StarTable:
    """One row per ``key``: the latest by ``order_by``, then by the other
    columns. ``columns`` is what SQL sees."""

    name: str
    columns: Sequence[str]
    key: str
    order_by: Sequence[str]
    partition: str
    cluster: str


FACT_ORDERS = StarTable("fact_orders", orders.FACT_COLUMNS, "order_id", orders.TOPIC_ORDER,
                        "date_key", "product_id")
DIM_USERS = StarTable("dim_users", users.DIM_USER_COLUMNS, "user_id",
                      ["landed_at", "snapshot_file"], BUCKET, "user_id")
DIM_PRODUCTS = StarTable("dim_products", products.DIM_PRODUCT_COLUMNS, "product_id",
                         ["fetched_at", "response_id", "pos"], BUCKET, "product_id")


def merge(spark: SparkSession, root: str, table: StarTable, incoming: DataFrame) -> list[str]:
    """Merge ``incoming`` rows, which also have the table's survivor and
    partition columns; see :func:`lakemart.plans.upserts.merge_latest`."""
    return merge_latest(spark, f"{root}/{table.name}", incoming, table.key, table.order_by,
                        table.partition, table.cluster)


def publish(spark: SparkSession, root: str, database: str, table: StarTable) -> None:
    """Let SQL query the table's current version as ``<database>.<name>``.

    Its partitions are registered in the catalog one by one, in a table of
    stored rows; a view over it shows the columns of the star schema. Those
    whose folder hasn't changed since the last call stay as they are.
    """
    path, stored = f"{root}/{table.name}", f"{database}.{table.name}_rows"
    version = versions.current(spark, path)
    if not version.partitions:
        return
    if not spark.catalog.tableExists(stored):
        fields = versions.read(spark, path).schema
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        spark.sql(f"CREATE TABLE {stored} ({ddl}) USING parquet PARTITIONED BY ({table.partition}) "
                  f"LOCATION '{path}/data' TBLPROPERTIES ('version' = '0')")
    shown = int(spark.sql(f"SHOW TBLPROPERTIES {stored} ('version')").first().value)
    old = versions.at(spark, path, shown).partitions
    gone = [name for name, folder in old.items() if version.partitions.get(name) != folder]
    new = [name for name, folder in version.partitions.items() if old.get(name) != folder]

    def spec(name: str) -> str:
        value = name.partition("=")[2]
        return f"PARTITION ({table.partition} = " + (
            "NULL)" if value == versions.NULL_PARTITION else f"'{value}')")

    if gone:
        spark.sql(f"ALTER TABLE {stored} DROP IF EXISTS {', '.join(map(spec, gone))}")
    if new:
        places = " ".join(f"{spec(n)} LOCATION '{path}/{version.partitions[n]}'" for n in new)
        spark.sql(f"ALTER TABLE {stored} ADD IF NOT EXISTS {places}")
    spark.sql(f"ALTER TABLE {stored} SET TBLPROPERTIES ('version' = '{version.number}')")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{table.name} AS "
              f"SELECT {', '.join(table.columns)} FROM {stored}")


def load_increment(spark: SparkSession, root: str, database: str, messages: DataFrame | None = None,
                   snapshots: DataFrame | None = None, responses: DataFrame | None = None) -> None:
    """Load new rows of the raw tables into the warehouse under ``root`` and
    show the result in ``database``. Rows loaded before change nothing."""
    if not spark.catalog.tableExists(f"{database}.dim_date"):
        if not storage.exists(spark, f"{root}/dim_date/_SUCCESS"):
            sinks.overwrite_table(calendar.dim_date(spark), f"{root}/dim_date")
        spark.sql(f"CREATE TABLE {database}.dim_date USING parquet LOCATION '{root}/dim_date'")
    incoming = []
    if messages is not None:
        silver = orders.silver_orders(orders.decode_orders(messages), keep_order_columns=True)
        incoming.append((FACT_ORDERS, orders.fact_orders(silver, keep=orders.TOPIC_ORDER)))
    if snapshots is not None:
        cleaned = users.clean_users(snapshots)
        incoming.append((DIM_USERS, with_bucket(cleaned.select(
            *users.SILVER_USER_COLUMNS, *DIM_USERS.order_by), "user_id", BUCKETS)))
    if responses is not None:
        rows = (products.crawl_rows(responses).where("vendor_product_id IS NOT NULL")
                .withColumnRenamed("vendor_product_id", "product_id")
                .withColumn("category", F.lit(products.UNKNOWN_CATEGORY)))
        incoming.append((DIM_PRODUCTS, with_bucket(rows.select(
            *products.SILVER_PRODUCT_COLUMNS, *DIM_PRODUCTS.order_by), "product_id", BUCKETS)))
    for table, rows in incoming:
        merge(spark, root, table, rows)
        publish(spark, root, database, table)


def describe(spark: SparkSession, database: str) -> DataFrame:
    """Rows and total amount of the stored tables, the fact's by date."""
    facts = spark.table(f"{database}.fact_orders").groupBy("date_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("total_amount").cast("decimal(38,2)")).cast("decimal(38,2)").alias("total")
    ).select(F.lit("fact_orders").alias("table_name"), "date_key", "rows", "total")
    sizes = [spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), F.lit(None).cast("date").alias("date_key"), "rows",
        F.lit(None).cast("decimal(38,2)").alias("total"))
        for name in ("dim_date", "dim_products", "dim_users")]
    return reduce(DataFrame.unionAll, sizes, facts)
