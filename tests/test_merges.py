"""Upserts and history merges end equal to full rebuilds."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from lakemart.layout import Lake
from lakemart.operators import history, users
from lakemart.operators.orders import SILVER_ORDER_COLUMNS, TOPIC_ORDER, decode_orders, silver_orders
from lakemart.plans import history_jobs, lake_queries, layers, upserts
from lakemart.sources import versions
from lakemart.streaming import revenue

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
MESSAGE_SCHEMA = ("kafka_partition int, kafka_offset bigint, topic string, "
                  "broker_time timestamp, value string")


def ordered(rows):
    """Rows as tuples, sorted with nulls first in every column."""
    return sorted((tuple(r) for r in rows),
                  key=lambda t: tuple((v is not None, str(v)) for v in t))


def msg(offset, order_id, price, created_at):
    # A made-up order message.
    return (0, offset, "order_raw", T0 + dt.timedelta(hours=offset),
            json.dumps({"order_id": order_id, "price": price, "quantity": 1,
                        "created_at": created_at}))


def merge_orders(spark, path, rows):
    batch = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    incoming = silver_orders(decode_orders(batch), keep_order_columns=True)
    return upserts.merge_latest(spark, path, incoming.select(*SILVER_ORDER_COLUMNS, *TOPIC_ORDER),
                                "order_id", TOPIC_ORDER, "order_date")


def stored_orders(spark, path):
    return ordered(versions.read(spark, path).select(*SILVER_ORDER_COLUMNS).collect())


def test_order_upsert_moves_dates_and_ignores_replays(spark, tmp_path):
    path = str(tmp_path / "orders")
    first = [msg(0, "a", 1, "2024-01-01"), msg(1, "b", 2, "2024-01-01"), msg(2, "c", 3, None)]
    second = [msg(3, "a", 5, "2024-01-02"), msg(4, "c", 3, "2024-01-03"), msg(5, "d", 1, "2024-01-03")]
    merge_orders(spark, path, first)
    merge_orders(spark, path, second)
    after = stored_orders(spark, path)
    merge_orders(spark, path, second)
    merge_orders(spark, path, first)
    assert stored_orders(spark, path) == after
    everything = spark.createDataFrame(first + second, MESSAGE_SCHEMA)
    rebuilt = ordered(silver_orders(decode_orders(everything)).collect())
    assert after == rebuilt
    dates = {r.order_date for r in versions.read(spark, path).collect()}
    assert dates == {dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)}
    assert set(versions.current(spark, path).partitions) == {f"order_date={d}" for d in dates}


def test_stopped_order_upsert_changes_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "orders")
    merge_orders(spark, path, [msg(0, "a", 1, "2024-01-01"), msg(1, "b", 2, "2024-01-01")])
    before = stored_orders(spark, path)
    second = [msg(3, "a", 5, "2024-01-02")]

    def stop(*args, **kwargs):
        raise InterruptedError

    for step in ("write_rows", "write_index", "switch"):
        with monkeypatch.context() as patch:
            patch.setattr(versions, step, stop)
            with pytest.raises(InterruptedError):
                merge_orders(spark, path, second)
        assert stored_orders(spark, path) == before
    assert sorted(merge_orders(spark, path, second)) == [
        "order_date=2024-01-01", "order_date=2024-01-02"]
    assert merge_orders(spark, path, second) == []
    assert [r[0] for r in stored_orders(spark, path)] == ["a", "b"]


def test_stream_revenue_follows_corrections(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    batches = [[msg(0, "a", 1, "2024-01-01"), msg(1, "b", 2, "2024-01-01")],
               [msg(2, "a", 4, "2024-01-02"), msg(1, "b", 2, "2024-01-01")],
               [msg(3, "b", 7, "2024-01-02")]]
    for rows in batches:
        batch = spark.createDataFrame(rows, MESSAGE_SCHEMA)
        revenue.merge_order_messages(spark, lake, batch)
        revenue.refresh_revenue(spark, lake)
    got = {r.date_key: r.revenue for r in revenue.read_revenue(spark, lake).collect()}
    assert {k: float(v) for k, v in got.items()} == {dt.date(2024, 1, 2): 11.0}


@pytest.mark.parametrize("stopped_at", ["switch", "refresh_revenue", "move_dir"])
def test_replayed_batch_completes_revenue(spark, tmp_path, monkeypatch, stopped_at):
    lake = Lake(str(tmp_path / "lake"))
    first = spark.createDataFrame([msg(0, "a", 1, "2024-01-01")], MESSAGE_SCHEMA)
    second = spark.createDataFrame([msg(1, "b", 5, "2024-01-01")], MESSAGE_SCHEMA)
    revenue.apply_batch(lake, first, 0)

    def stop(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch:
        module = {"switch": versions, "refresh_revenue": revenue, "move_dir": revenue.storage}
        patch.setattr(module[stopped_at], stopped_at, stop)
        with pytest.raises(InterruptedError):
            revenue.apply_batch(lake, second, 1)
    revenue.apply_batch(lake, second, 1)
    assert [float(r.revenue) for r in revenue.read_revenue(spark, lake).collect()] == [6.0]


SNAP_SCHEMA = ("user_id string, name string, username string, email string, phone string, "
               "gender string, address string, job string, created_at string, "
               "snapshot_file string, landed_at timestamp")


def snapshots(spark):
    # Made-up user snapshots: a profile change, a change back, a null id.
    def row(uid, email, snap, day):
        return (uid, "n", "u", email, None, "F", "addr", "job", "2023-01-01T00:00:00",
                f"raw/users/s{snap}.json", dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc))
    rows = [row("1", "A@X.COM", 1, 1), row("2", "b@x", 1, 1), row(None, "z@x", 1, 1),
            row("1", "c@x", 2, 2), row("2", "b@x", 2, 2),
            row("1", "a@x.com", 3, 3), row(None, "y@x", 3, 3)]
    return spark.createDataFrame(rows, SNAP_SCHEMA)


def test_user_upsert_out_of_order_equals_rebuild(spark, tmp_path):
    path = str(tmp_path / "users")
    rows = snapshots(spark)
    for name in ["raw/users/s3.json", "raw/users/s1.json", "raw/users/s2.json",
                 "raw/users/s3.json"]:
        lake_queries.merge_user_snapshots(spark, path, rows.where(F.col("snapshot_file") == name))
    stored = ordered(versions.read(spark, path).select(*users.SILVER_USER_COLUMNS).collect())
    rebuilt = ordered(users.silver_users(rows).collect())
    assert stored == rebuilt
    assert [r[3] for r in stored if r[0] is None] == ["y@x"]


def test_history_merge_equals_full_build_and_keeps_closed_files(spark, tmp_path):
    path = str(tmp_path / "history")
    rows = snapshots(spark)
    values = users.DIM_USER_COLUMNS[1:]
    closed_files = set()
    for name in ["raw/users/s1.json", "raw/users/s2.json", "raw/users/s3.json"]:
        part = users.clean_users(users.user_snapshot_rows(rows.where(F.col("snapshot_file") == name)))
        history_jobs.merge_history(spark, path, part, ["user_id"], ["landed_at", "snapshot_file"],
                                   values, "landed_at")
        folders = versions.current(spark, path).partitions.values()
        now = {f for folder in folders if folder.endswith("is_current=false")
               for f in glob.glob(os.path.join(path, folder, "*.parquet"))}
        assert closed_files <= now
        closed_files = now
    merged = ordered(history_jobs.read_history(spark, path, ["user_id"], values).collect())
    full = ordered(users.dim_users_history(rows).collect())
    assert merged == full
    versions_of_1 = sorted((r for r in merged if r[0] == "1"), key=lambda r: r[-3])
    assert [r[3] for r in versions_of_1] == ["a@x.com", "c@x", "a@x.com"]
    assert [r[-1] for r in versions_of_1] == [False, False, True]


def test_replayed_late_and_stopped_history_merges_change_nothing(spark, tmp_path, monkeypatch):
    path, rows, values = str(tmp_path / "history"), snapshots(spark), users.DIM_USER_COLUMNS[1:]

    def merge(number):
        part = rows.where(F.col("snapshot_file") == f"raw/users/s{number}.json")
        history_jobs.merge_history(spark, path, users.clean_users(users.user_snapshot_rows(part)),
                                   ["user_id"], ["landed_at", "snapshot_file"], values, "landed_at")

    def stored():
        return ordered(history_jobs.read_history(spark, path, ["user_id"], values).collect())

    def stop(*args, **kwargs):
        raise InterruptedError

    merge(1)
    first = stored()
    with monkeypatch.context() as patch:
        patch.setattr(versions, "switch", stop)
        with pytest.raises(InterruptedError):
            merge(3)
    assert stored() == first
    merge(3)
    after = stored()
    for number in (1, 3, 2):  # Two replays, and a snapshot that comes too late for user 1.
        merge(number)
        now = stored()
        assert [r for r in now if r[0] == "1"] == [r for r in after if r[0] == "1"]
    for user in {r[0] for r in now}:
        own = sorted((r for r in now if r[0] == user), key=lambda r: r[-3])
        assert [r[-2] for r in own] == [r[-3] for r in own[1:]] + [None]


def test_versions_split_on_any_change_with_nulls_equal(spark):
    rows = spark.createDataFrame(
        [("p", 1, None), ("p", 2, None), ("p", 3, "x"), ("p", 4, None), ("q", 1, "y")],
        "k string, t int, v string")
    out = history.versions(rows.withColumn("ts", F.timestamp_seconds("t")), ["k"], ["ts"],
                           ["v"], "ts").orderBy("k", "valid_from").collect()
    assert [(r.k, r.v, r.is_current) for r in out] == [
        ("p", None, False), ("p", "x", False), ("p", None, True), ("q", "y", True)]


def test_silver_reads_ignore_partition_layout(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    rows = snapshots(spark)
    lake_queries.merge_user_snapshots(spark, lake.silver("users"), rows)
    assert layers.read_silver_users(spark, lake).columns == users.SILVER_USER_COLUMNS


def test_empty_increments_change_nothing(spark, tmp_path):
    path = str(tmp_path / "orders")
    empty = spark.createDataFrame([], MESSAGE_SCHEMA)
    assert merge_orders(spark, path, []) == []
    assert not os.path.exists(path)
    merge_orders(spark, path, [msg(0, "a", 1, "2024-01-01")])
    before = stored_orders(spark, path)
    merge_orders(spark, path, [])
    assert stored_orders(spark, path) == before
    assert empty.count() == 0


def test_time_slices_cover_every_row_once(spark):
    rows = [(i, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=i % 50))
            for i in range(300)] + [(1000, None)]
    df = spark.createDataFrame(rows, "id int, t timestamp")
    parts = lake_queries.time_slices(df, "t", 4)
    seen = sorted(r.id for p in parts for r in p.collect())
    assert seen == sorted(r[0] for r in rows)
