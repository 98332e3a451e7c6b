"""The as-of join, carts, cohorts and profiles: against reference SQL, and
against brute force on small invented rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from lakemart.operators import retention
from lakemart.operators.sequence import join_latest


def moment(minute: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minute)


@pytest.mark.parametrize("following", [False, True])
def test_join_latest_equals_brute_force(spark, following):
    """One key holds most rows and spans many ranges; there are gaps, ties,
    unknown keys and nulls."""
    draw = random.Random(7)
    keys = ["hot"] * 6 + ["a", "b", "only rows", None]
    rows = [(n, draw.choice(keys), draw.choice([None, *range(0, 400, 5)])) for n in range(600)]
    events = sorted({(draw.choice(["hot", "hot", "hot", "a", "b", "only events"]),
                      draw.randrange(0, 400, 5)) for _ in range(60)}) + [("hot", None), (None, 5)]
    found = join_latest(
        spark.createDataFrame([(n, k, None if t is None else moment(t)) for n, k, t in rows],
                              "n int, k string, at timestamp"), "at",
        spark.createDataFrame([(k, None if t is None else moment(t), f"{k}{t}") for k, t in events],
                              "k string, since timestamp, name string"), "since",
        ["k"], ["name"], following=following)
    want = {}
    for n, key, at in rows:
        times = [t for k, t in events if key is not None and k == key and None not in (t, at)
                 and (t >= at if following else t <= at)]
        want[n] = f"{key}{min(times) if following else max(times)}" if times else None
    collected = found.collect()
    assert len(collected) == len(rows) and {r.n: r.name for r in collected} == want


def test_every_cart_row_stays(spark):
    """A user with many carts and orders, a repeated cart, a product under two
    vendor ids, and carts without a user or product."""
    carts = [(1, 7, 1, moment(10)), (1, 7, 1, moment(10)), (2, 7, 2, moment(30)),
             (3, None, 1, moment(0)), (4, 7, None, moment(0)), (5, 8, 1, moment(0))]
    products = [(1, "p"), (1, "q"), (2, "r"), (3, "p"), (1, None)]
    facts = [("7", "x", moment(10)), ("7", "q", moment(20)), ("7", "p", moment(25)),
             (None, "p", moment(50)), ("7", "r", None), ("07", "r", moment(60))]
    found = retention.cart_outcomes(
        spark.createDataFrame(carts, "cart_id long, user_id long, product_id long, added_at timestamp"),
        spark.createDataFrame(products, "product_id long, vendor_product_id string"),
        spark.createDataFrame(facts, "user_id string, product_id string, order_time timestamp"))
    got = sorted((r.cart_id, r.next_order_time, r.purchase_time) for r in found.collect()
                 if r.cart_id not in (2, 3, 5))
    assert got == [(1, moment(10), moment(20))] * 2 + [(4, moment(10), None)]
    assert found.where("cart_id IN (2, 3, 5) AND next_order_time IS NULL").count() == 3
