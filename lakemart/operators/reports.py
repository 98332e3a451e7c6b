"""Reports over the order fact and the silver orders.

Every report is a grouped aggregate, so Spark pre-aggregates per map task
before shuffling on the report's key; a hot user or product costs one partial
row per task, not its share of the rows. Money is summed as decimal and is
exact; a group whose amounts are all null sums to null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions import utc_date

MONEY = "decimal(38,2)"


def money_sum(column: str) -> F.Column:
    return F.sum(column).cast(MONEY)


def order_count(fact: DataFrame) -> DataFrame:
    """One row: the number of facts."""
    return fact.agg(F.count(F.lit(1)).alias("order_count"))


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per ``date_key``; the null date is its own row."""
    return fact.groupBy("date_key").agg(money_sum("total_amount").alias("revenue"))


def first_rows(df: DataFrame, column: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``column`` ascending, nulls first."""
    return df.orderBy(F.col(column).asc_nulls_first()).limit(n)


def revenue_first_days(fact: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` earliest rows of daily revenue, null date first."""
    return first_rows(daily_revenue(fact), "date_key", n)


def preview_orders(fact: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` facts with the smallest order id (binary text order)."""
    return fact.orderBy(F.col("order_id").asc()).limit(n)


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Orders and revenue per (year, month) of a non-null date key."""
    dated = fact.where(F.col("date_key").isNotNull())
    return (dated.groupBy(F.year("date_key").alias("year"),
                          F.month("date_key").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 money_sum("total_amount").alias("revenue")))


def revenue_by_weekday(fact: DataFrame) -> DataFrame:
    """Orders and revenue per weekday (1 = Sunday) with its English name."""
    dated = fact.where(F.col("date_key").isNotNull())
    return (dated.groupBy(F.dayofweek("date_key").alias("day_of_week"))
            .agg(F.date_format(F.min("date_key"), "E").alias("day_name"),
                 F.count(F.lit(1)).alias("orders"),
                 money_sum("total_amount").alias("revenue")))


def product_daily_sales(fact: DataFrame) -> DataFrame:
    """Orders, units and revenue per (product, date); null date its own group."""
    return (fact.where(F.col("product_id").isNotNull())
            .groupBy("product_id", "date_key")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 money_sum("total_amount").alias("revenue")))


def product_sales_summary(fact: DataFrame) -> DataFrame:
    """Per product: orders, units, revenue, first and last order date."""
    return (fact.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 money_sum("total_amount").alias("revenue"),
                 F.min("date_key").alias("first_date"),
                 F.max("date_key").alias("last_date")))


def user_order_summary(fact: DataFrame) -> DataFrame:
    """Per user: orders, spend, first and last order time."""
    return (fact.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 money_sum("total_amount").alias("spend"),
                 F.min("order_time").alias("first_order_time"),
                 F.max("order_time").alias("last_order_time")))


def top_k(df: DataFrame, value: str, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``value``, ties by ``key`` ascending,
    numbered by ``rank``. Spark plans this as a per-task top-k followed by
    one small merge (``TakeOrderedAndProject``), never a full sort."""
    ordered = df.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col(value).desc(), F.col(key).asc()))
    return ordered.withColumn("rank", rank.cast("int"))


def top_products(fact: DataFrame, dim_products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with most revenue, titled from the dimension."""
    per_product = (fact.where(F.col("product_id").isNotNull())
                   .groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("orders"),
                        F.sum("quantity").cast("bigint").alias("units"),
                        money_sum("total_amount").alias("revenue"))
                   .where(F.col("revenue").isNotNull()))
    best = top_k(per_product, "revenue", "product_id", k)
    titles = dim_products.select("product_id", "title")
    return (best.join(titles, "product_id", "left")
            .select("rank", "product_id", "title", "orders", "units", "revenue"))


def top_buyers(fact: DataFrame, dim_users: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users who spent most, with their usernames."""
    per_user = (fact.where(F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("orders"),
                     money_sum("total_amount").alias("spend"))
                .where(F.col("spend").isNotNull()))
    best = top_k(per_user, "spend", "user_id", k)
    names = dim_users.where(F.col("user_id").isNotNull()).select("user_id", "username")
    return (best.join(names, "user_id", "left")
            .select("rank", "user_id", "username", "orders", "spend"))


def revenue_by_job(fact: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Orders and revenue per user job; unmatched facts share the null job."""
    # Facts are reduced to one row per user before the join, so the join
    # shuffles one row per buyer and a hot user costs nothing extra.
    per_user = fact.groupBy("user_id").agg(F.count(F.lit(1)).alias("_orders"),
                                           F.sum("total_amount").alias("_revenue"))
    jobs = dim_users.where(F.col("user_id").isNotNull()).select("user_id", "job")
    joined = per_user.join(jobs, "user_id", "left")
    return (joined.groupBy("job")
            .agg(F.sum("_orders").cast("bigint").alias("orders"),
                 money_sum("_revenue").alias("revenue")))


def approx_daily_buyers(fact: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct buyers per non-null date (HyperLogLog++)."""
    return (fact.where(F.col("date_key").isNotNull())
            .groupBy("date_key")
            .agg(F.approx_count_distinct("user_id", relative_error).alias("buyers")))


def approx_order_value_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of order totals per date (GK sketch)."""
    valued = (fact.where(F.col("date_key").isNotNull() & F.col("total_amount").isNotNull())
              .select("date_key", F.col("total_amount").cast("double").alias("amount")))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (valued.groupBy("date_key")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("date_key", "orders",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def late_orders(silver_with_arrival: DataFrame) -> DataFrame:
    """Per order date: orders, those that arrived on a later UTC day, and
    the largest delay between stated time and arrival, in hours."""
    delay_hours = ((F.unix_micros("broker_time") - F.unix_micros("order_time"))
                   / F.lit(3_600_000_000))
    dated = silver_with_arrival.where(F.col("order_date").isNotNull())
    return (dated.groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum(F.when(utc_date(F.col("broker_time")) > F.col("order_date"), 1)
                       .otherwise(0)).cast("bigint").alias("late"),
                 F.max(delay_hours).alias("max_delay_hours")))


def message_volume_by_day(decoded: DataFrame) -> DataFrame:
    """Per UTC arrival day: messages, corrupt ones, bytes, distinct orders."""
    return (decoded.groupBy(utc_date(F.col("broker_time")).alias("arrival_date"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum(F.when(F.col("is_object"), 0).otherwise(1)).cast("bigint")
                 .alias("corrupt"),
                 F.sum(F.octet_length("value")).cast("bigint").alias("bytes"),
                 F.count_distinct(F.when(F.col("is_object"), F.col("order_id")))
                 .alias("distinct_orders")))


def order_key_report(decoded: DataFrame) -> DataFrame:
    """Order ids that are null or sent in two or more messages, with how many
    distinct decoded versions they have and when they were first and last
    seen. Versions are counted as distinct tuples with nulls equal."""
    good = decoded.where(F.col("is_object"))
    version = F.struct("user_id", "product_id", "price", "quantity", "created_at")
    per_version = (good.groupBy("order_id", version.alias("v"))
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.min("broker_time").alias("first_seen"),
                        F.max("broker_time").alias("last_seen")))
    per_order = (per_version.groupBy("order_id")
                 .agg(F.sum("n").cast("bigint").alias("messages"),
                      F.count(F.lit(1)).alias("versions"),
                      F.min("first_seen").alias("first_seen"),
                      F.max("last_seen").alias("last_seen")))
    return per_order.where(F.col("order_id").isNull() | (F.col("messages") > 1))


def repeat_buyers(fact: DataFrame) -> DataFrame:
    """Users who ordered on two or more distinct days: how many days, the
    first and second order day and the days between them.

    Facts are first reduced to distinct (user, day) pairs, so a user's
    sequence is at most one row per calendar day however many orders the
    user places; the per-user window is bounded by the calendar.
    """
    days = (fact.where(F.col("user_id").isNotNull() & F.col("date_key").isNotNull())
            .select("user_id", "date_key").distinct())
    first = F.min("date_key").over(Window.partitionBy("user_id"))
    marked = days.withColumn("_first", first)
    per_user = marked.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.min("date_key").alias("first_date"),
        F.min(F.when(F.col("date_key") > F.col("_first"), F.col("date_key")))
        .alias("second_date"))
    return (per_user.where(F.col("order_days") >= 2)
            .withColumn("days_to_second", F.datediff("second_date", "first_date")))


def hourly_order_profile(fact: DataFrame) -> DataFrame:
    """Orders, units and revenue per UTC weekday (1 = Sunday) and hour of the
    order time, for sizing the order pipeline by time of day."""
    timed = fact.where(F.col("order_time").isNotNull())
    micros_of_day = F.pmod(F.unix_micros("order_time"), F.lit(86_400_000_000))
    hour = F.floor(micros_of_day / F.lit(3_600_000_000)).cast("int")
    return (timed.groupBy(F.dayofweek(utc_date(F.col("order_time"))).alias("day_of_week"),
                          hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 money_sum("total_amount").alias("revenue")))


def vendor_revenue(fact: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Orders, units and revenue per vendor of each product's latest crawled
    listing; facts whose product was never crawled, or has no product id,
    share the null vendor. Facts are reduced to one row per product before
    the join, so a hot product costs one row."""
    per_product = fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"),
                                                 F.sum("quantity").alias("_units"),
                                                 F.sum("total_amount").alias("_revenue"))
    vendors = silver_products.select("product_id", "vendor")
    joined = per_product.join(vendors, "product_id", "left")
    return (joined.groupBy("vendor")
            .agg(F.sum("_orders").cast("bigint").alias("orders"),
                 F.sum("_units").cast("bigint").alias("units"),
                 money_sum("_revenue").alias("revenue")))
