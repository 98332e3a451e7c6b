"""Order decoding, silver rules and daily revenue on small built inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lakemart.functions import parse_iso_timestamp, utc_date
from lakemart.operators import reports
from lakemart.operators.orders import (
    TOPIC_ORDER,
    decode_orders,
    fact_orders,
    order_problem,
    silver_orders,
)

# Order messages made up for the test: a repeat, a correction, an offset,
# a bad time, a null price, an old date, a keyless order and a cut-off line.
GOLDEN_LINES = [
    '{"order_id":"a","user_id":1,"product_id":10,"price":10.1,"quantity":3,"created_at":"2024-03-01T09:00:00"}',
    '{"order_id":"a","user_id":1,"product_id":10,"price":10.1,"quantity":3,"created_at":"2024-03-01T09:00:00"}',
    '{"order_id":"b","user_id":2,"product_id":11,"price":20,"quantity":1,"created_at":"2024-03-01T23:59:59"}',
    '{"order_id":"c","user_id":1,"product_id":10,"price":5.25,"quantity":2,"created_at":"2024-03-02T01:00:00+07:00"}',
    '{"order_id":"d","user_id":3,"product_id":12,"price":null,"quantity":4,"created_at":"2024-03-02T12:00:00"}',
    '{"order_id":"e","user_id":3,"product_id":12,"price":7.5,"quantity":2,"created_at":"not-a-date"}',
    '{"order_id":"f","user_id":2,"product_id":11,"price":99.99,"quantity":1,"created_at":"1987-06-05T04:03:02"}',
    '{"order_id":null,"user_id":4,"product_id":13,"price":1,"quantity":1,"created_at":"2024-03-01T00:00:00"}',
    '{"order_id":',
]


def messages(spark, lines, start=dt.datetime(2024, 3, 3, tzinfo=dt.timezone.utc)):
    rows = [(i % 2, i, "order_raw", start + dt.timedelta(seconds=i), v)
            for i, v in enumerate(lines)]
    return spark.createDataFrame(
        rows, "kafka_partition int, kafka_offset bigint, topic string, broker_time timestamp, "
              "value string")


def test_golden_daily_revenue(spark):
    fact = fact_orders(silver_orders(decode_orders(messages(spark, GOLDEN_LINES))))
    assert fact.count() == 6
    got = {r.date_key: r.revenue for r in reports.daily_revenue(fact).collect()}
    assert got == {
        None: Decimal("15.00"),
        dt.date(1987, 6, 5): Decimal("99.99"),
        dt.date(2024, 3, 1): Decimal("60.80"),
        dt.date(2024, 3, 2): None,
    }


def test_first_days_put_null_date_first(spark):
    fact = fact_orders(silver_orders(decode_orders(messages(spark, GOLDEN_LINES))))
    rows = reports.revenue_first_days(fact, 2).collect()
    assert [r.date_key for r in rows] == [None, dt.date(1987, 6, 5)]


def test_decode_non_objects_and_numeric_text(spark):
    # Made-up message texts covering each decoding branch.
    lines = ['ping', '', 'null', '[]', '{"a":1} trailing', '{"order_id": "x", user_id: 2}',
             '{"order_id":"n","price":"19.99","quantity":"3","user_id":7}',
             '{"created_at":"2024-01-01","price":20,"order_id":"m"}']
    rows = {r.value: r for r in decode_orders(messages(spark, lines)).collect()}
    for junk in lines[:6]:
        assert rows[junk].is_object is False
        assert rows[junk].order_id is None
    n = rows[lines[6]]
    assert (n.is_object, n.price, n.quantity, n.user_id) == (True, 19.99, 3, 7)
    m = rows[lines[7]]
    assert (m.order_id, m.price, m.created_at) == ("m", 20.0, "2024-01-01")


def test_decode_takes_one_object_and_plain_numbers(spark):
    # Made-up message texts that look almost right.
    joined = ['{"order_id":"a"}{"order_id":"b"}', '{"order_id":"a"} {"order_id":"b"}',
              '{"order_id":"a"},{"order_id":"b"}', '{"order_id":"a"},"end",{"order_id":"b"}']
    prices = {'"NaN"': None, '"19d"': None, "true": None, '"1e2"': 100.0, "-3": -3.0, "1.5": 1.5}
    priced = [f'{{"order_id":"p","price":{p}}}' for p in prices]
    repeated = '{"order_id":"first","order_id":"last"}'
    rows = {r.value: r for r in decode_orders(
        messages(spark, [*joined, *priced, repeated, None])).collect()}
    assert [rows[t].is_object for t in [*joined, None]] == [False] * 5
    assert [rows[t].price for t in priced] == list(prices.values())
    assert (rows[repeated].is_object, rows[repeated].order_id) == (True, "last")


def test_problems_in_rule_order(spark):
    lines = ['oops', '{"price": 1, "created_at": "2024-01-01"}',
             '{"order_id": "a", "price": "abc", "created_at": "2024-01-01"}',
             '{"order_id": "b", "price": 1, "created_at": ""}',
             '{"order_id": "c", "price": 1, "created_at": "2024-01-01 10:00:00"}']
    decoded = decode_orders(messages(spark, lines))
    got = [r.reason for r in decoded.select(order_problem(decoded).alias("reason"))
           .orderBy(F.col("kafka_offset") if "kafka_offset" in decoded.columns else "value")
           .collect()]
    assert got == ["not_object", "missing_order_id", "bad_price", "bad_created_at", None]


def test_timestamp_parsing_rules(spark):
    cases = {
        "2024-03-01T09:00:00": dt.datetime(2024, 3, 1, 9, 0),
        "2024-03-01 09:00:00": dt.datetime(2024, 3, 1, 9, 0),
        "2024-03-01T09:00:00.123456": dt.datetime(2024, 3, 1, 9, 0, 0, 123456),
        "2024-03-01T09:00:00Z": dt.datetime(2024, 3, 1, 9, 0),
        "2024-03-02T01:00:00+07:00": dt.datetime(2024, 3, 1, 18, 0),
        "2024-03-01": dt.datetime(2024, 3, 1),
        "2024-03": None, "2024": None, "not-a-date": None, "": None, "2024-02-30": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    out = df.select("s", F.date_format(parse_iso_timestamp(F.col("s")),
                                       "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t")).collect()
    for row in out:
        expected = cases[row.s]
        want = expected.strftime("%Y-%m-%d %H:%M:%S.%f") if expected else None
        assert row.t == want, row.s


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Ho_Chi_Minh")
    try:
        df = spark.createDataFrame([("2024-03-01T20:00:00Z",)], "s string")
        row = df.select(utc_date(parse_iso_timestamp(F.col("s"))).alias("d")).first()
        assert row.d == dt.date(2024, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_latest_version_wins_regardless_of_row_order(spark):
    lines = ['{"order_id":"x","price":1,"quantity":1,"created_at":"2024-01-01"}',
             '{"order_id":"x","price":2,"quantity":1,"created_at":"2024-01-05"}',
             '{"order_id":"X","price":3,"quantity":1,"created_at":"2024-01-02"}',
             '{"order_id":"x ","price":4,"quantity":1,"created_at":"2024-01-03"}']
    msgs = messages(spark, lines)
    expected = {r.order_id: r.price for r in silver_orders(decode_orders(msgs)).collect()}
    assert expected == {"x": Decimal("2.00"), "X": Decimal("3.00"), "x ": Decimal("4.00")}
    shuffled = msgs.orderBy(F.rand(7)).repartition(5)
    again = {r.order_id: r.price for r in silver_orders(decode_orders(shuffled)).collect()}
    assert again == expected


def test_ties_on_broker_time_go_to_larger_partition_then_offset(spark):
    when = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(0, 9, "order_raw", when, '{"order_id":"t","price":1,"created_at":"2024-01-01"}'),
            (1, 2, "order_raw", when, '{"order_id":"t","price":2,"created_at":"2024-01-01"}'),
            (1, 3, "order_raw", when, '{"order_id":"t","price":3,"created_at":"2024-01-01"}')]
    msgs = spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, topic string, "
                                       "broker_time timestamp, value string")
    out = silver_orders(decode_orders(msgs), order_by=TOPIC_ORDER).first()
    assert out.price == Decimal("3.00")


def test_price_rounds_half_up_and_total_is_exact(spark):
    lines = ['{"order_id":"r","price":19.995,"quantity":3,"created_at":"2024-01-01"}']
    fact = fact_orders(silver_orders(decode_orders(messages(spark, lines)))).first()
    assert fact.price == Decimal("20.00")
    assert fact.total_amount == Decimal("60.00")
