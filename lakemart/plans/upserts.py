"""Merge increments into stored tables instead of rebuilding them.

A stored table holds the latest version of each key (see
:mod:`lakemart.sources.versions` for its files). A narrow index says which
version of a key is stored and in which partition. Merging an increment

1. reduces it to its best row per key (a map-side combined aggregate);
2. looks the keys up in the index, and drops rows that the table has already
   or has outrun;
3. reads and rewrites the partitions where the rest go or come from;
4. switches to the new partitions in one step.

The result after any sequence of increments equals a full rebuild, and merging
an increment again changes nothing. A stop at any point leaves the table as it
was or as it should be. Orders are partitioned by date; users and products by a
hash bucket of the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.operators.dedup import latest_per_key
from lakemart.session import work_root
from lakemart.sources import versions

DEFAULT_BUCKETS = 64
BUCKET = "bucket"


def with_bucket(df: DataFrame, key: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add the hash bucket of ``key`` (a null key has a bucket too)."""
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))


def _changes(best: DataFrame, index: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """The rows of ``best`` that are newer than what the index has of their
    key, with that entry as ``known``."""
    entries = index.select(F.struct(*index.columns).alias("known"))
    same_key = F.col("known")[key].eqNullSafe(F.col(key))
    # Of the entries of a key, the one added last is of the stored row.
    stored = (entries.join(best.select(key), same_key, "left_semi")
              .groupBy(F.col(f"known.{key}").alias("_key"))
              .agg(F.max_by("known", "known._load").alias("known")))
    order, known = F.struct(*order_by), F.struct(*(f"known.{c}" for c in order_by))
    newer = (F.col("known").isNull() | (order > known)
             | ((order == known) & (F.col("_row") != F.col("known._row"))))
    return best.join(stored, F.col("_key").eqNullSafe(F.col(key)), "left").where(newer)


def merge_latest(spark: SparkSession, path: str, incoming: DataFrame, key: str,
                 order_by: Sequence[str], partition: str, cluster: str | None = None) -> list[str]:
    """Merge ``incoming`` rows into the table at ``path`` by ``key``, keeping
    per key the greatest row under ``order_by`` (then the other columns).

    ``incoming`` must have the stored table's columns, ``partition`` included.
    Within a partition, rows are sorted by ``cluster`` (by default the key).
    Returns the names of the partitions it changed.
    """
    work_root(spark)
    columns = incoming.columns
    payload = [c for c in columns if c != key and c not in order_by]
    best = (latest_per_key(incoming, [key], order_by, payload).select(*columns)
            .withColumn("_row", F.xxhash64(*payload)).checkpoint())
    before = versions.current(spark, path)
    index = versions.read_index(spark, path, before)
    if index is None:
        fresh, places = best, best.select(partition)
    else:
        changed = _changes(best, index, key, order_by).checkpoint()
        fresh = changed.select(*best.columns)
        places = fresh.select(partition).union(
            changed.where("known IS NOT NULL").select(f"known.{partition}"))
    touched = [r.name for r in versions.partition_names(places).collect()]
    if not touched:
        return []
    rows = fresh.select(*columns)
    stored = versions.read_partitions(spark, path, before, touched)
    if stored is not None:
        # A folder name alone doesn't tell the type of its value.
        typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in incoming.schema]
        rows = latest_per_key(stored.select(*typed).union(rows), [key], order_by, payload)
    added = versions.write_rows(rows, path, partition, cluster or key)
    entry = versions.write_index(fresh.select(key, *order_by, "_row", partition,
                                              F.lit(before.number).alias("_load")), path)
    versions.switch(spark, path, before, touched, added, entry)
    return touched
