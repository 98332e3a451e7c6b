"""Lake jobs on small built inputs: landing layout, reruns, restarts,
failure isolation."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from conftest import write_table
from lakemart.layout import Lake
from lakemart.plans import lake_queries, landing, layers
from lakemart.plans.order_queries_sql import SILVER_ORDERS_SQL
from lakemart.sources import files, inputs, storage
from oracle import assert_same

MESSAGE_SCHEMA = ("kafka_partition int, kafka_offset bigint, topic string, "
                  "broker_time timestamp, value string")
T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def order_rows(start: int, n: int):
    # Made-up order messages; every fifth one is not JSON.
    out = []
    for i in range(start, start + n):
        value = "ping" if i % 5 == 4 else json.dumps(
            {"order_id": f"o{i}", "user_id": i % 3, "product_id": 7, "price": 1.5,
             "quantity": 2, "created_at": "2024-03-01T10:00:00"})
        out.append((0, i, "order_raw", T0 + dt.timedelta(minutes=i), value))
    return out


def landed_line_counts(lake: Lake) -> list[int]:
    files = glob.glob(os.path.join(lake.raw_orders, "dt=*", "*.json"))
    counts = []
    for path in files:
        with open(path, encoding="utf-8") as fh:
            counts.append(sum(1 for _ in fh))
    return sorted(counts)


def user_rows():
    # Made-up user snapshot elements, with non-ASCII text and a null field.
    first = "raw/users/2024-01-15/users_master_2024-01-15T020311Z.json"
    second = "raw/users/2024-05-15/users_master_2024-05-15T020407Z.json"
    t1 = dt.datetime(2024, 1, 15, 2, 3, 41, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2024, 5, 15, 2, 4, 31, tzinfo=dt.timezone.utc)
    base = ("1", "an", "an", "AN@Example.COM", None, "M", "Số 1, Hà Nội", "Kỹ sư",
            "2023-03-07T00:00:00")
    moved = ("1", "an", "an", "ĐỨC@Example.COM", "0912", "M", "Số 2\nHuế", "Kỹ sư",
             "2023-03-07T00:00:00")
    other = ("2", "binh", "binh", None, None, None, "x", "y", "unknown")
    return [(*base, first, t1), (*other, first, t1), (*moved, second, t2), (*other, second, t2)]


USER_SCHEMA = ("user_id string, name string, username string, email string, phone string, "
               "gender string, address string, job string, created_at string, "
               "snapshot_file string, landed_at timestamp")


def test_user_snapshots_land_once_as_named_arrays(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    rows = spark.createDataFrame(user_rows(), USER_SCHEMA)
    first = landing.land_user_snapshots(spark, rows, lake).collect()
    again = landing.land_user_snapshots(spark, rows, lake).collect()
    assert {r.status for r in first} == {"landed"}
    assert {r.status for r in again} == {"exists"}
    files = sorted(glob.glob(os.path.join(lake.raw_users, "*", "*", "*.json")))
    assert [os.path.relpath(f, lake.raw_users) for f in files] == [
        "2024-01-15/2024-01-15T020341Z/users_master_2024-01-15T020311Z.json",
        "2024-05-15/2024-05-15T020431Z/users_master_2024-05-15T020407Z.json"]
    with open(files[0], encoding="utf-8") as fh:
        records = {r["user_id"]: r for r in json.load(fh)}
    assert set(records["1"]) == {"user_id", "name", "username", "email", "phone", "gender",
                                 "address", "job", "created_at"}
    assert records["1"]["phone"] is None and records["1"]["address"] == "Số 1, Hà Nội"
    manifest = landing.land_user_snapshots(spark, rows, lake)
    back = landing.read_landed_users(spark, lake, manifest)
    assert sorted(tuple(r) for r in back.collect()) == sorted(r[:10] for r in user_rows())


def test_layers_rebuild_and_rerun_keeps_silver(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    rows = spark.createDataFrame(user_rows(), USER_SCHEMA)
    landing.land_user_snapshots(spark, rows, lake)
    report = {r.data_source: (r.status, r.rows_written)
              for r in layers.raw_to_bronze(spark, lake).collect()}
    assert report["users"] == ("written", 4)
    assert report["order_events"][0] == "skipped"
    assert report["products"][0] == "skipped"
    silver = {r.table_name: r for r in layers.bronze_to_silver(spark, lake).collect()}
    assert (silver["users"].status, silver["users"].rows) == ("written", 2)
    first = sorted(tuple(r) for r in layers.read_silver_users(spark, lake).collect())
    assert [r[3] for r in first] == ["đức@example.com", None]
    layers.raw_to_bronze(spark, lake)
    assert spark.read.parquet(lake.bronze("users")).count() == 8
    layers.bronze_to_silver(spark, lake)
    assert sorted(tuple(r) for r in layers.read_silver_users(spark, lake).collect()) == first


def test_failed_table_does_not_stop_others(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    rows = spark.createDataFrame(user_rows(), USER_SCHEMA)
    landing.land_user_snapshots(spark, rows, lake)
    layers.raw_to_bronze(spark, lake)
    broken = lake.bronze("products")
    os.makedirs(broken, exist_ok=True)
    with open(os.path.join(broken, "part-0.parquet"), "w") as fh:
        fh.write("not parquet")
    with pytest.raises(layers.LayerJobError) as info:
        layers.bronze_to_silver(spark, lake)
    statuses = {name: status for name, status, _ in info.value.report}
    assert statuses == {"orders": "skipped", "users": "written", "products": "failed"}
    assert spark.read.parquet(lake.silver("users")).count() == 2


def test_crawl_and_price_landing_layout(spark, tables_dir, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    fetched = dt.datetime(2024, 2, 11, 11, 29, 28, 687374, tzinfo=dt.timezone.utc)
    # Made-up search responses: one good page, one empty and one error.
    body = json.dumps({"data": [{"id": 12, "name": "Nồi", "price": 1000, "thumbnail_url": "u"},
                                {"id": "13", "price": None}, {}]})
    responses = spark.createDataFrame(
        [(1, "norivo", "nồi", 1, fetched, 200, body),
         (2, "norivo", "nồi", 2, fetched, 200, '{"data": []}'),
         (3, "kelmo", "nồi", 1, fetched, 429, '{"error": "too many requests"}')],
        "response_id bigint, vendor string, keyword string, page int, fetched_at timestamp, "
        "status int, body string")
    rows, failed = landing.crawl_products_landing(spark, responses, lake)
    got = sorted((r.vendor_product_id or "", r.price or 0.0) for r in rows.collect())
    assert got == [("", 0.0), ("12", 1000.0), ("13", 0.0)]
    assert sorted(r.response_id for r in failed.collect()) == [2, 3]
    folders = {os.path.relpath(os.path.dirname(p), lake.raw_products)
               for p in glob.glob(os.path.join(lake.raw_products, "*", "*", "*.json"))}
    assert folders == {"norivo/2024-02-11T112928Z"}
    assert rows.where(F.col("vendor_product_id") == "12").first().fetched_at == \
        fetched.replace(tzinfo=None)

    polled = dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc)
    # Made-up price checks: priced, zero, null price, failed fetch.
    checks = spark.createDataFrame(
        [(1, polled, "norivo", "12", 200, '{"price": 100}'),
         (2, polled, "norivo", "13", 200, '{"price": 0}'),
         (3, polled, "norivo", "14", 200, '{"price": null}'),
         (4, polled, "kelmo", "15", None, None)],
        "check_id bigint, polled_at timestamp, vendor string, vendor_product_id string, "
        "status int, body string")
    prices = landing.price_tracker_landing(spark, checks, lake)
    assert sorted((r.vendor_product_id, r.price) for r in prices.collect()) == [
        ("12", 100.0), ("13", 0.0)]
    csvs = glob.glob(os.path.join(lake.raw_prices, "norivo", "2024-01-03T000000Z", "*.csv"))
    assert csvs
    for path in csvs:
        with open(path, encoding="utf-8") as fh:
            assert fh.readline().strip() == "timestamp,vendor,vendor_product_id,price"
    assert not os.path.exists(os.path.join(lake.raw_prices, "kelmo"))
    assert inputs.table_path(tables_dir, "x").endswith("x.parquet")


def test_snapshots_and_crawls_of_one_second_all_land_once(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    times = [dt.datetime(2024, 5, 1, 8, 0, 0, ms, tzinfo=dt.timezone.utc) for ms in (0, 300_000)]
    body = '{"data": [{"id": %d, "name": "n", "price": 5}], "paging": {}}'
    responses = spark.createDataFrame(
        [(k, "norivo", "k", 1, at, 200, body % k) for k, at in enumerate(times)],
        "response_id long, vendor string, keyword string, page int, fetched_at timestamp, "
        "status int, body string")
    for k in (0, 1, 1):
        rows, _ = landing.crawl_products_landing(spark, responses.where(f"response_id = {k}"), lake)
    assert rows.count() == 2

    fields = ["user_id", "name", "username", "email", "phone", "gender", "address", "job",
              "created_at"]
    users = spark.createDataFrame(
        [tuple([str(k)] * 9) + (f"users/{k}.json", at) for k, at in enumerate(times)],
        ", ".join(f"{f} string" for f in fields) + ", snapshot_file string, landed_at timestamp")
    manifest = landing.land_user_snapshots(spark, users, lake)
    assert {r.status for r in landing.land_user_snapshots(spark, users, lake).collect()} == {"exists"}
    back = landing.read_landed_users(spark, lake, manifest).collect()
    assert sorted((r.user_id, r.snapshot_file) for r in back) == [
        ("0", "users/0.json"), ("1", "users/1.json")]


def test_refreshed_lake_holds_the_orders_of_the_topic(spark, sf001, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    lake_queries.land_orders(spark, sf001, lake)
    layers.load_bronze_orders(spark, lake, dt.datetime.now(dt.timezone.utc))
    layers.build_silver_orders(spark, lake)
    assert_same(layers.read_silver_orders(spark, lake), SILVER_ORDERS_SQL, sf001)


def most_tasks(spark, group: str) -> int:
    """The tasks of the largest stage that ran in a job group."""
    tracker = spark.sparkContext.statusTracker()
    return max(tracker.getStageInfo(stage).numTasks for job in tracker.getJobIdsForGroup(group)
               for stage in tracker.getJobInfo(job).stageIds)


def test_many_landed_folders_are_listed_by_few_tasks(spark, tmp_path):
    for k in range(40):
        (tmp_path / f"crawl{k}").mkdir()
        (tmp_path / f"crawl{k}" / "rows.json").write_text(f'{{"a": {k}}}\n')
    context = spark.sparkContext
    context.setJobGroup("listing", "list many folders")
    rows = files.scan_json_lines(spark, str(tmp_path), StructType().add("a", "long"))
    context.setJobGroup("other", "read them")
    assert most_tasks(spark, "listing") <= context.defaultParallelism
    assert sorted(r.a for r in rows.collect()) == list(range(40))


def test_folders_move_beside_files_that_landed_before(spark, tmp_path):
    for path in ["new/a/1.json", "new/b/2.json", "old/b/3.json"]:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text("{}")
    storage.merge_dirs(spark, [(f"{tmp_path}/new/{k}", f"{tmp_path}/old/{k}") for k in "ab"])
    found = {str(p.relative_to(tmp_path)) for p in tmp_path.rglob("[0-9].json")}
    assert found == {"old/a/1.json", "old/b/2.json", "old/b/3.json"}
