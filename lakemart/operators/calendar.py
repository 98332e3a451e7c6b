"""The calendar dimension and checks of facts against it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Default calendar bounds, inclusive.
CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)

DIM_DATE_COLUMNS = ["date_key", "day", "month", "year", "quarter", "day_of_week",
                    "day_name", "month_name"]


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``; weekday 1 is Sunday and
    names are English abbreviations (``Mon``, ``Jan``)."""
    days = (end - start).days + 1
    return (spark.range(days)
            .select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_key"))
            .select("date_key",
                    F.dayofmonth("date_key").alias("day"),
                    F.month("date_key").alias("month"),
                    F.year("date_key").alias("year"),
                    F.quarter("date_key").alias("quarter"),
                    F.dayofweek("date_key").alias("day_of_week"),
                    F.date_format("date_key", "E").alias("day_name"),
                    F.date_format("date_key", "MMM").alias("month_name")))


def facts_outside_calendar(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Facts with a non-null date that the calendar does not hold."""
    dated = fact.where(F.col("date_key").isNotNull()).select("order_id", "date_key")
    return dated.join(calendar.select("date_key"), "date_key", "left_anti").select(
        "order_id", "date_key")
