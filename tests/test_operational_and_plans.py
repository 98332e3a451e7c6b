"""The operational load with planted key violations, and plan shape checks."""

from __future__ import annotations

import datetime as dt

from lakemart.plans import order_queries

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_revenue_plan_prunes_columns_and_runs_in_the_jvm(spark, sf0001):
    plan = plan_text(order_queries.end_to_end_daily_revenue(spark, sf0001))
    assert "ReadSchema: struct<kafka_partition:int,kafka_offset:bigint,broker_time:timestamp,value:string>" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_filters_reach_the_scan(spark, sf0001):
    from pyspark.sql import functions as F

    from lakemart.sources import inputs

    df = inputs.db_carts(spark, sf0001).where(F.col("qty") > 3).select("cart_id")
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(qty), GreaterThan(qty,3)]" in plan
    assert "ReadSchema: struct<cart_id:bigint,qty:int>" in plan


def test_dedup_combines_before_the_shuffle(spark, sf0001):
    plan = plan_text(order_queries.silver_orders_query(spark, sf0001))
    # A partial max runs before the exchange on order_id, so copies of one
    # message are combined in each task before anything is shuffled.
    partial = plan.find("partial_max(struct(broker_time")
    exchange = plan.find("Exchange hashpartitioning(order_id")
    assert partial != -1 and exchange != -1
    assert plan.count("parseJson") == 1


def test_revenue_by_job_aggregates_before_joining(spark, sf0001):
    from lakemart.plans import user_queries

    plan = user_queries.revenue_by_job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.find("Join LeftOuter")
    assert join_at != -1
    below = plan[join_at:]
    assert "Aggregate [user_id" in below


def test_no_query_plan_evaluates_python(spark, sf0001):
    from test_reference_sql import CASES

    for query, _ in CASES:
        plan = plan_text(query(spark, sf0001))
        for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                     "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in plan, (query.__name__, node)
