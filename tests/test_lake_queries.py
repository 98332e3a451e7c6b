"""The registered lake jobs on the test tables: data columns against
reference SQL, lineage columns on their own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakemart.plans import lake_queries, lake_queries_sql
from oracle import assert_same

LINEAGE = ["ingest_time", "source_file", "data_source"]

CASES = [
    (lake_queries.bronze_order_events, lake_queries_sql.BRONZE_ORDER_EVENTS_DATA_SQL,
     "order_events", r"/raw/order_raw/dt=\d{4}-\d{2}-\d{2}/part-[^/]+\.json$"),
    (lake_queries.incremental_bronze_orders, lake_queries_sql.BRONZE_ORDER_EVENTS_DATA_SQL,
     "order_events", r"/raw/order_raw/dt=\d{4}-\d{2}-\d{2}/part-[^/]+\.json$"),
    (lake_queries.bronze_users, lake_queries_sql.BRONZE_USERS_DATA_SQL,
     "users", r"/raw/users/\d{4}-\d{2}-\d{2}/\d{4}-\d{2}-\d{2}T\d{6}Z/users_master_[^/]+\.json$"),
    (lake_queries.bronze_products, lake_queries_sql.BRONZE_PRODUCTS_DATA_SQL,
     "products", r"/raw/products/[^/]+/\d{4}-\d{2}-\d{2}T\d{6}Z/part-[^/]+\.json$"),
]


@pytest.mark.parametrize("query,sql,source,path", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_bronze_tables(spark, data_root, tables, query, sql, source, path):
    folder = f"{data_root}/{tables}"
    bronze = query(spark, folder)
    assert bronze.columns[-3:] == LINEAGE
    assert_same(bronze.drop(*LINEAGE), sql, folder)
    bad = bronze.where(F.col("ingest_time").isNull() | (F.col("data_source") != source)
                       | ~F.col("source_file").rlike(path))
    assert bad.count() == 0


def test_snapshot_files_keep_their_names(spark, sf001):
    bronze = lake_queries.bronze_users(spark, sf001)
    names = {r.name for r in bronze.select(
        F.regexp_extract("source_file", r"([^/]+)$", 1).alias("name")).distinct().collect()}
    expected = {r.name for r in spark.read.parquet(f"{sf001}/user_snapshots.parquet").select(
        F.regexp_extract("snapshot_file", r"([^/]+)$", 1).alias("name")).distinct().collect()}
    assert names == expected


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_price_history_from_landed_csv(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert_same(lake_queries.price_history(spark, folder), lake_queries_sql.PRICE_HISTORY_SQL,
                folder)
