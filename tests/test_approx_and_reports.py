"""Approximate reports against exact brute-force answers, and the gold report."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lakemart.plans import order_queries


@pytest.fixture(scope="module")
def fact_rows(spark, sf001):
    return order_queries.fact_orders_query(spark, sf001).collect()


def test_approx_daily_buyers_within_five_percent(spark, sf001, fact_rows):
    exact = defaultdict(set)
    dates = set()
    for r in fact_rows:
        if r.date_key is not None:
            dates.add(r.date_key)
            if r.user_id is not None:
                exact[r.date_key].add(r.user_id)
    got = {r.date_key: r.buyers for r in order_queries.approx_daily_buyers(spark, sf001).collect()}
    assert set(got) == dates
    for day in dates:
        n = len(exact[day])
        if n == 0:
            assert got[day] == 0
        else:
            assert math.floor(n * 0.95) <= got[day] <= math.ceil(n * 1.05), day


def test_approx_quantiles_pick_amounts_of_the_right_rank(spark, sf001, fact_rows):
    amounts = defaultdict(list)
    for r in fact_rows:
        if r.date_key is not None and r.total_amount is not None:
            amounts[r.date_key].append(float(r.total_amount))
    got = order_queries.approx_order_value_quantiles(spark, sf001).collect()
    assert {r.date_key for r in got} == set(amounts)
    for r in got:
        values = sorted(amounts[r.date_key])
        n = len(values)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r.date_key, q, v)
            slack = 0.01 * n + 1
            assert any(abs(rank - q * n) <= slack for rank in ranks), (r.date_key, q, v)


def test_gold_report_sections(spark, sf001, fact_rows):
    rows = order_queries.gold_report(spark, sf001).collect()
    sections = defaultdict(list)
    for r in rows:
        sections[r.section].append(r)
    assert [r.order_count for r in sections["order_count"]] == [len(fact_rows)]
    smallest = sorted(r.order_id for r in fact_rows)[:5]
    assert [r.order_id for r in sorted(sections["preview"], key=lambda r: r.position)] == smallest
    days = sorted(sections["revenue_first_days"], key=lambda r: r.position)
    assert len(days) == 5 and days[0].date_key is None


def test_revenue_totals_add_up(spark, sf001, fact_rows):
    total = sum((r.total_amount for r in fact_rows if r.total_amount is not None))
    daily = order_queries.daily_revenue(spark, sf001).agg(F.sum("revenue")).first()[0]
    assert daily == total
    check = order_queries.revenue_reconciliation(spark, sf001).first()
    assert check.balanced is True and check.fact_total == total
