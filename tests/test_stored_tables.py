"""Compaction and the warehouse: nothing is lost or doubled when a job stops
between any two steps, is repeated, or gets old rows again."""

from __future__ import annotations

import os
import uuid
from collections import Counter

import pyarrow.parquet as pq
import pytest

from lakemart.layout import Lake
from lakemart.plans import lake_queries, lake_queries_sql, layers, warehouse
from lakemart.plans.order_queries_sql import FACT_ORDERS_SQL
from lakemart.plans.product_queries_sql import DIM_PRODUCTS_SQL
from lakemart.plans.user_queries_sql import DIM_USERS_SQL
from lakemart.schemas import BRONZE_ORDER_COLUMNS
from lakemart.sources import inputs, storage, versions
from oracle import assert_same


class Stopped(Exception):
    pass


def stop(*args, **kwargs):
    raise Stopped


def events(spark, lake: Lake) -> Counter:
    rows = layers._bronze(spark, lake.bronze("order_events"))
    return Counter(map(tuple, rows.select(*BRONZE_ORDER_COLUMNS).collect()))


def new_database(spark) -> str:
    database = f"test_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database}")
    return database


def test_warehouse_after_unordered_and_repeated_loads(spark, sf0001, tmp_path, monkeypatch):
    root, database = str(tmp_path), new_database(spark)
    tables = (inputs.order_messages(spark, sf0001), inputs.user_snapshots(spark, sf0001),
              inputs.search_responses(spark, sf0001))
    old, new = zip(*(lake_queries.time_slices(t, column, 2) for t, column in
                     zip(tables, ("broker_time", "landed_at", "fetched_at"))))
    warehouse.load_increment(spark, root, database, *new)
    held = warehouse.describe(spark, database).collect()
    with monkeypatch.context() as patch:
        patch.setattr(versions, "switch", stop)
        with pytest.raises(Stopped):
            warehouse.load_increment(spark, root, database, *old)
    assert sorted(held, key=str) == sorted(warehouse.describe(spark, database).collect(), key=str)
    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "publish", stop)
        with pytest.raises(Stopped):
            warehouse.load_increment(spark, root, database, *old)
    warehouse.load_increment(spark, root, database, *old)
    assert_same(warehouse.describe(spark, database), lake_queries_sql.WAREHOUSE_LOAD_SQL, sf0001)
    for name, sql in [("fact_orders", FACT_ORDERS_SQL), ("dim_users", DIM_USERS_SQL),
                      ("dim_products", DIM_PRODUCTS_SQL)]:
        assert_same(spark.sql(f"SELECT * FROM {database}.{name}"), sql, sf0001)
    number = versions.current(spark, f"{root}/fact_orders").number
    warehouse.load_increment(spark, root, database, *old)
    assert versions.current(spark, f"{root}/fact_orders").number == number


def test_a_product_is_in_few_files_of_a_date(spark, tmp_path):
    """The fact is clustered: files of one date hold separate product ranges."""
    columns = warehouse.FACT_ORDERS.columns
    facts = spark.range(4000).selectExpr(
        "uuid() order_id", "'1' user_id", "cast(id % 500 + 1000 as string) product_id",
        "date'2024-05-01' date_key", "timestamp'2024-05-01 10:00:00' order_time", "1 quantity",
        "cast(1 as decimal(18,2)) price", "cast(1 as decimal(29,2)) total_amount",
        "timestamp'2024-05-01 10:00:00' broker_time", "0 kafka_partition", "id kafka_offset")
    warehouse.merge(spark, str(tmp_path), warehouse.FACT_ORDERS, facts)
    ranges = []
    for folder, _, names in os.walk(tmp_path / "fact_orders" / "data"):
        for name in names:
            if name.endswith(".parquet"):
                group = pq.ParquetFile(os.path.join(folder, name)).metadata.row_group(0)
                column = next(group.column(k) for k in range(group.num_columns)
                              if group.column(k).path_in_schema == "product_id")
                ranges.append((column.statistics.min, column.statistics.max))
    holding = [low <= "1250" <= high for low, high in ranges]
    assert len(holding) > 4 and sum(holding) <= 2
    database = new_database(spark)
    warehouse.publish(spark, str(tmp_path), database, warehouse.FACT_ORDERS)
    found = spark.sql(f"SELECT * FROM {database}.fact_orders WHERE product_id = '1250'")
    assert found.columns == columns and found.count() == 8
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(product_id,1250)" in plan
