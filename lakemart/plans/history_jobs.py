"""Versioned dimensions kept in storage and extended by merging new rows.

A merge adds newly closed versions as files of their own and never rewrites
closed ones. Open versions are stored anew, and one step switches to all of it
(see :mod:`lakemart.sources.versions`), so a stopped merge changes nothing.

Each open version carries the place of its key's last observation. A merge skips
observations up to that place: those it has seen, and those that come late. So a
replay changes nothing and versions never overlap. To take late observations
into account, build the history anew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.layout import Lake
from lakemart.operators import history, products, users
from lakemart.session import new_run_folder, work_root
from lakemart.sources import inputs, versions

CURRENT, SEEN = "is_current", "_seen"
OPEN = f"{CURRENT}=true"


def merge_history(spark: SparkSession, path: str, observations: DataFrame,
                  key: Sequence[str], order_by: Sequence[str],
                  value_columns: Sequence[str], start_column: str,
                  bounded: bool = False) -> None:
    """Merge ``observations`` into the stored history at ``path``;
    ``bounded`` as in :func:`lakemart.operators.history.versions`."""
    work_root(spark)
    place = F.struct(*order_by)
    before = versions.current(spark, path)
    kept = None
    if before.partitions:
        current = versions.read_partitions(spark, path, before, [OPEN]).drop(CURRENT)
        marks = current.select(*key, SEEN)
        observations = (observations.join(marks, list(key), "left")
                        .where(F.col(SEEN).isNull() | (place > F.col(SEEN))).drop(SEEN).checkpoint())
    if observations.isEmpty():
        return
    if before.partitions:
        new_keys = observations.select(*key).distinct()
        kept = current.join(new_keys, list(key), "left_anti")
        touched = current.join(new_keys, list(key), "left_semi").withColumn(CURRENT, F.lit(True))
        _, merged = history.merge_versions(touched, observations, key, order_by, value_columns,
                                           start_column, bounded)
    else:
        merged = history.versions(observations, key, order_by, value_columns, start_column, bounded)
    last = observations.groupBy(*key).agg(F.max(place).alias(SEEN))
    rows = merged.join(last, list(key))
    if kept is not None:
        rows = rows.unionByName(kept.withColumn(CURRENT, F.lit(True)))
    added = versions.write_rows(rows, path, CURRENT)
    # Closed versions add to those of earlier merges.
    named = {name if name == OPEN else folder: folder for name, folder in added.items()}
    versions.switch(spark, path, before, [OPEN], named)


def read_history(spark: SparkSession, path: str, key: Sequence[str],
                 value_columns: Sequence[str]) -> DataFrame:
    """The stored history; the partition column reads back as text."""
    table = versions.read(spark, path)
    return table.withColumn(CURRENT, F.col(CURRENT).cast("boolean")).select(
        *key, *value_columns, "valid_from", "valid_to", CURRENT)


def dim_products_history(spark: SparkSession, folder: str, increments: int = 3) -> DataFrame:
    """Product history built by merging crawls in fetch-time order."""
    from lakemart.plans.lake_queries import time_slices

    lake = Lake(new_run_folder(spark, "dim_products_history"))
    path = lake.gold("dim_products_history")
    responses = inputs.search_responses(spark, folder)
    for part in time_slices(responses, "fetched_at", increments):
        rows = (products.crawl_rows(part).where(F.col("vendor_product_id").isNotNull())
                .withColumnRenamed("vendor_product_id", "product_id"))
        merge_history(spark, path, rows, ["product_id"], ["fetched_at", "response_id", "pos"],
                      products.LISTING_COLUMNS, "fetched_at")
    return read_history(spark, path, ["product_id"], products.LISTING_COLUMNS)


def dim_users_history(spark: SparkSession, folder: str) -> DataFrame:
    """User history built by merging snapshots in landing order."""
    lake = Lake(new_run_folder(spark, "dim_users_history"))
    path = lake.gold("dim_users_history")
    rows = inputs.user_snapshots(spark, folder)
    snapshots = (rows.groupBy("snapshot_file").agg(F.max("landed_at").alias("landed_at"))
                 .orderBy("landed_at", "snapshot_file").collect())
    values = users.DIM_USER_COLUMNS[1:]
    for snap in snapshots:
        part = users.clean_users(users.user_snapshot_rows(
            rows.where(F.col("snapshot_file") == snap.snapshot_file)))
        # One row per user per snapshot: each merge sees at most two rows of
        # a user (the open version and the new snapshot), so windows are safe.
        merge_history(spark, path, part, ["user_id"], ["landed_at", "snapshot_file"], values,
                      "landed_at", bounded=True)
    return read_history(spark, path, ["user_id"], values)
