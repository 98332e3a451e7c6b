"""The previous (or next) row of each row within its key, without putting a
whole key in one task.

A plain ``lag`` window sends every row of a key to one task, so a key with
a large share of the rows becomes one huge task. Here rows are range
partitioned on (key, order); each range is a contiguous run of one or more
keys and is handled by its own task. Within a range the neighbour comes
from a window over (key, range). The first row of a key in a range takes
its neighbour from the last row of the same key in the nearest earlier
range: each range contributes one tail row per key it holds, and a window
over those tails (at most one row per range for a key) finds it. The
result is exact, and no task holds more than one range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE = "_range"


def _ranged(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Rows range partitioned on (key, order), tagged with their range.

    The partition count is explicit, so adaptive execution keeps the ranges
    as planned, and the tagged rows are checkpointed so that every later use
    sees the same range of each row.
    """
    spark = df.sparkSession
    from lakemart.session import work_root

    work_root(spark)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = df.repartitionByRange(ranges, *[F.col(k) for k in key], *order)
    return spread.withColumn(RANGE, F.spark_partition_id()).checkpoint()


def previous_value(df: DataFrame, key: Sequence[str], order_by: Sequence[str],
                   value: Column, name: str, descending: bool = False) -> DataFrame:
    """Add column ``name``: ``value`` of the row before each row in
    ``order_by`` order within ``key`` (after it when ``descending``), or
    null for a key's first row. ``order_by`` must order rows totally within
    a key."""
    order = [F.col(c).desc() if descending else F.col(c).asc() for c in order_by]
    ranged = _ranged(df.withColumn("_value", value), key, order)
    within = Window.partitionBy(*key, RANGE).orderBy(*order)
    local = (ranged.withColumn("_local_prev", F.lag("_value").over(within))
             .withColumn("_pos", F.row_number().over(within)))

    # One tail per (key, range): its last row's value.
    ordering = F.struct(*[F.col(c) for c in order_by])
    pick = F.min_by if descending else F.max_by
    tails = ranged.groupBy(*key, RANGE).agg(pick("_value", ordering).alias("_tail"))
    across = Window.partitionBy(*key).orderBy(RANGE)
    boundary = tails.select(*key, RANGE, F.lag("_tail").over(across).alias("_boundary"))

    heads = (local.where(F.col("_pos") == 1)
             .join(boundary, [*key, RANGE], "left")
             .withColumn(name, F.col("_boundary"))
             .drop("_boundary"))
    rest = local.where(F.col("_pos") > 1).withColumn(name, F.col("_local_prev"))
    return heads.unionByName(rest).drop("_value", "_local_prev", "_pos", RANGE)


def join_latest(rows: DataFrame, at: str, events: DataFrame, event_at: str,
                keys: Sequence[str], values: Sequence[str], following: bool = False) -> DataFrame:
    """``rows`` with ``values`` of the latest of ``events`` at or before the
    time ``at``, or with ``following`` of the first one at or after it.

    Only events with the same ``keys`` count; a null matches nothing. Every row
    stays once, with null values where it has no such event. Rows and events
    are sorted together, so no row is paired with more than one event, and a
    key with a large share of the rows is spread over many tasks.
    """
    # At the same time, events come before rows in the direction of the search.
    known = events.dropna(subset=[*keys, event_at]).select(
        *keys, F.col(event_at).alias("_at"), F.lit(2 if following else 0).alias("_kind"),
        F.struct(*values).alias("_event"))
    wanted = rows.select(*keys, F.col(at).alias("_at"), F.lit(1).alias("_kind"),
                         F.struct(*rows.columns).alias("_row"))
    order = [F.col(c).desc() if following else F.col(c).asc() for c in ("_at", "_kind")]
    ranged = _ranged(wanted.unionByName(known, allowMissingColumns=True), keys, order)

    within = Window.partitionBy(*keys, RANGE).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0)
    local = ranged.withColumn("_found", F.last("_event", ignorenulls=True).over(within))
    # What a range hands on: its last event of each key. One row for each key and range.
    place = F.when(F.col("_event").isNotNull(), F.struct("_at", "_kind"))
    last = (F.min_by if following else F.max_by)("_event", place)
    tails = ranged.dropna(subset=list(keys)).groupBy(*keys, RANGE).agg(last.alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    before = tails.select(*keys, RANGE, F.last("_last", ignorenulls=True).over(earlier)
                          .alias("_before")).where("_before IS NOT NULL")
    # A row without a time comes last when searching backwards, but finds nothing.
    found = F.when(F.col("_at").isNotNull(), F.coalesce("_found", "_before"))
    return (local.where("_row IS NOT NULL").join(before, [*keys, RANGE], "left")
            .select("_row.*", *(found[v].alias(v) for v in values)))
