"""Daily revenue kept up to date from the order stream.

Each micro-batch is merged into a stored table of the latest version of each
order, partitioned by order date (see :func:`lakemart.plans.upserts.merge_latest`).
Revenue has one row a date and is stored anew for each version of that table,
under the version's number: the dates whose partitions changed since the last
stored revenue are computed, the others copied. A redelivered message changes
nothing, and a later version of an order moves its amount to its new date.

After a stop between the two steps, the next batch or the replay of the last one
finds the revenue behind the orders and brings it up to date.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakemart.layout import Lake
from lakemart.operators import reports
from lakemart.operators.orders import (
    SILVER_ORDER_COLUMNS,
    TOPIC_ORDER,
    decode_orders,
    fact_orders,
    silver_orders,
)
from lakemart.plans.upserts import merge_latest
from lakemart.sources import storage, versions
from lakemart.streaming.orders import with_trigger

STATE_COLUMNS = [*SILVER_ORDER_COLUMNS, *TOPIC_ORDER]
REVENUE = "date_key date, revenue decimal(38,2)"


def order_state_path(lake: Lake) -> str:
    return lake.silver("orders_state")


def revenue_path(lake: Lake) -> str:
    return lake.gold("daily_revenue")


def merge_order_messages(spark: SparkSession, lake: Lake, messages: DataFrame) -> None:
    """Merge raw messages into the stored orders."""
    incoming = silver_orders(decode_orders(messages), keep_order_columns=True)
    merge_latest(spark, order_state_path(lake), incoming.select(*STATE_COLUMNS), "order_id",
                 TOPIC_ORDER, "order_date")


def _stored_revenue(spark: SparkSession, lake: Lake) -> tuple[int, DataFrame]:
    """The latest stored revenue and the version of the orders it is from."""
    path = revenue_path(lake)
    number = max(map(int, storage.list_dirs(spark, path)), default=0)
    rows = spark.read.parquet(f"{path}/{number}") if number else spark.createDataFrame([], REVENUE)
    return number, rows


def refresh_revenue(spark: SparkSession, lake: Lake) -> None:
    """Store the revenue of the current orders, if it isn't yet."""
    path, orders = revenue_path(lake), order_state_path(lake)
    number, revenue = _stored_revenue(spark, lake)
    current = versions.current(spark, orders)
    if current.number == number:
        return
    changed = versions.changed_partitions(versions.at(spark, orders, number), current)
    names = spark.createDataFrame([(name,) for name in changed], "name string")
    same = F.concat(F.lit("order_date="), F.coalesce(F.col("date_key").cast("string"),
                                                     F.lit(versions.NULL_PARTITION)))
    revenue = revenue.join(names, same == F.col("name"), "left_anti")
    rows = versions.read_partitions(spark, orders, current, changed)
    if rows is not None:
        typed = rows.withColumn("order_date", F.col("order_date").cast("date"))
        revenue = revenue.union(reports.daily_revenue(fact_orders(typed)))
    staged = f"{lake.staging('daily_revenue')}/{uuid.uuid4().hex}"
    revenue.coalesce(1).write.parquet(staged)
    storage.move_dir(spark, staged, f"{path}/{current.number}")


def apply_batch(lake: Lake, batch: DataFrame, epoch_id: int) -> None:
    """Merge a batch and bring the revenue up to date."""
    merge_order_messages(batch.sparkSession, lake, batch)
    refresh_revenue(batch.sparkSession, lake)


def revenue_order_stream(stream: DataFrame, lake: Lake,
                         processing_time: str | None = None) -> StreamingQuery:
    """Run the stream, merging each batch and refreshing the dates it touched."""
    writer = (stream.writeStream
              .foreachBatch(lambda batch, epoch_id: apply_batch(lake, batch, epoch_id))
              .option("checkpointLocation", lake.checkpoint("order_revenue")))
    return with_trigger(writer, processing_time).start()


def read_revenue(spark: SparkSession, lake: Lake) -> DataFrame:
    return _stored_revenue(spark, lake)[1]
