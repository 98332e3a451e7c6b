"""Small built cases: users, calendar, payloads, empty inputs, type drift."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

from lakemart.layout import Lake
from lakemart.operators import calendar, products, users
from lakemart.plans import layers
from lakemart.sources import files, sinks
from lakemart.schemas import USER_SCHEMA

T1 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SNAP = ("user_id string, name string, username string, email string, phone string, "
        "gender string, address string, job string, created_at string, "
        "snapshot_file string, landed_at timestamp")


def test_email_lowercases_unicode_and_null_ids_survive_once(spark):
    # Made-up user rows: a Vietnamese e-mail and two users without an id.
    rows = [("1", "n", "u", "ĐỨC@Example.COM", None, None, None, None, None, "s1", T1),
            (None, "a", "a", "A@X", None, None, None, None, None, "s1", T1),
            (None, "b", "b", "B@X", None, None, None, None, None, "s1", T1)]
    out = users.silver_users(spark.createDataFrame(rows, SNAP)).collect()
    emails = {r.user_id: r.email for r in out}
    assert emails == {"1": "đức@example.com", None: "b@x"}


def test_calendar_bounds_and_names(spark):
    cal = {r.date_key: r for r in calendar.dim_date(spark).collect()}
    assert len(cal) == 731
    jan1, sep1 = cal[dt.date(2024, 1, 1)], cal[dt.date(2024, 9, 1)]
    assert (jan1.day_of_week, jan1.day_name, jan1.month_name, jan1.quarter) == (2, "Mon", "Jan", 1)
    assert (sep1.day_of_week, sep1.month_name) == (1, "Sep")
    assert max(cal) == dt.date(2025, 12, 31)


def test_search_payload_shapes(spark):
    # Made-up search responses covering the payload shapes.
    bodies = ['{"data":[{"id":12},{}]}', '{"data":[]}', '{}', '{bad']
    responses = spark.createDataFrame(
        [(i, "v", "k", 1, T1, 200, b) for i, b in enumerate(bodies)],
        "response_id bigint, vendor string, keyword string, page int, fetched_at timestamp, "
        "status int, body string")
    rows = products.crawl_rows(responses).collect()
    assert sorted((r.vendor_product_id or "") for r in rows) == ["", "12"]
    outcomes = {r.response_id: r.outcome for r in products.classify_responses(responses).collect()}
    assert outcomes == {0: "ok", 1: "empty", 2: "empty", 3: "unreadable"}


def test_empty_array_file_is_empty_input(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    folder = os.path.join(lake.raw_users, "2024-01-01", "2024-01-01T000000Z")
    os.makedirs(folder)
    with open(os.path.join(folder, "users_master.json"), "w", encoding="utf-8") as fh:
        fh.write("[]")
    assert files.scan_json_arrays(spark, lake.raw_users, USER_SCHEMA).isEmpty()
    report = {r.data_source: r.status for r in layers.raw_to_bronze(spark, lake).collect()}
    assert report == {"order_events": "skipped", "users": "skipped", "products": "skipped"}
    assert not os.path.exists(lake.bronze("users"))


def test_price_type_drift_keeps_bronze_readable(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    for run, price in enumerate([20, 19.99]):
        folder = os.path.join(lake.raw_products, "v", f"2024-01-0{run + 1}T000000Z")
        os.makedirs(folder)
        with open(os.path.join(folder, "part-0.json"), "w", encoding="utf-8") as fh:
            fh.write(json.dumps({"vendor": "v", "vendor_product_id": "1", "price": price}) + "\n")
        layers.load_bronze_products(spark, lake, T1 + dt.timedelta(days=run))
    bronze = spark.read.parquet(lake.bronze("products"))
    assert dict(bronze.dtypes)["price"] == "double"
    # Each bronze run appends every landed file again: run 1 one row, run 2 two.
    assert sorted(r.price for r in bronze.collect()) == [19.99, 20.0, 20.0]


def test_null_order_date_reads_back_null(spark, tmp_path):
    path = str(tmp_path / "orders")
    df = spark.createDataFrame([("a", None), ("b", dt.date(2024, 1, 2))],
                               "order_id string, order_date date")
    sinks.overwrite_partitioned(df, path, "order_date", "order_id")
    back = {r.order_id: r.order_date for r in spark.read.parquet(path).collect()}
    assert back == {"a": None, "b": dt.date(2024, 1, 2)}


def test_partition_folders_are_spread_over_tasks(spark, tmp_path, monkeypatch):
    """One date holds most rows and many hold one row each: no task writes most
    of the folders, and the large date is written by several tasks."""
    monkeypatch.setattr(sinks, "ROWS_PER_TASK", 1000)
    path = tmp_path / "orders"
    df = spark.range(5100).selectExpr(
        "cast(id AS string) AS order_id",
        "date_add(date'2024-01-01', cast(greatest(id - 5000, 0) AS int)) AS order_date")
    sinks.overwrite_partitioned(df, str(path), "order_date", "order_id")
    tasks = Counter(f.name.split("-")[1] for f in path.glob("order_date=*/*.parquet"))
    assert max(tasks.values()) <= 60
    assert len(list((path / "order_date=2024-01-01").glob("*.parquet"))) > 1
    assert spark.read.parquet(str(path)).select(df.columns).exceptAll(df).isEmpty()
    assert spark.read.parquet(str(path)).count() == 5100
