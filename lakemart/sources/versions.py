"""Partitioned tables that are changed by adding files and switching to them.

A table folder holds

- ``data/<commit>/<partition>=<value>/``: rows, in folders that never change;
- ``index/<commit>/``: for tables with one row per key, each added row's key,
  the columns that decide between versions of a key, and its partition;
- ``commits/<number>/``: the list of all folders that make up the table.

A commit writes its folders first. Moving the finished list into place then
switches every partition at once. A job stopped before that leaves the table
as it was; nothing is deleted or overwritten.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.sources import storage

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Version:
    """The folders of a table after commit ``number``; partitions by the name
    of their folder, as in ``order_date=2024-01-31``."""

    number: int = 0
    partitions: dict[str, str] = field(default_factory=dict)
    index: tuple[str, ...] = ()


def is_versioned(spark: SparkSession, path: str) -> bool:
    return storage.exists(spark, f"{path}/commits")


def current(spark: SparkSession, path: str) -> Version:
    return at(spark, path, max(map(int, storage.list_dirs(spark, f"{path}/commits")), default=0))


def at(spark: SparkSession, path: str, number: int) -> Version:
    """The version after commit ``number``; before the first, an empty one."""
    if not number:
        return Version()
    rows = spark.read.parquet(f"{path}/commits/{number}").collect()
    return Version(number, {r.name: r.folder for r in rows if r.name is not None},
                   tuple(r.folder for r in rows if r.name is None))


def read_partitions(spark: SparkSession, path: str, version: Version, names: list[str]
                    ) -> DataFrame | None:
    """The rows of the named partitions; None if the table has none of them."""
    folders = [f"{path}/{version.partitions[n]}" for n in names if n in version.partitions]
    if not folders:
        return None
    with storage.listing_by_cores(spark):
        return spark.read.option("basePath", f"{path}/data").parquet(*folders).drop("commit")


def read(spark: SparkSession, path: str) -> DataFrame | None:
    version = current(spark, path)
    return read_partitions(spark, path, version, list(version.partitions))


def read_index(spark: SparkSession, path: str, version: Version) -> DataFrame | None:
    if not version.index:
        return None
    return spark.read.parquet(*(f"{path}/{folder}" for folder in version.index))


def write_rows(rows: DataFrame, path: str, partition: str, cluster: str | None = None
               ) -> dict[str, str]:
    """Write ``rows`` to new folders, which no version has yet; returns them.

    With ``cluster``, files of a partition hold separate ranges of that column,
    sorted, so that a reader who filters by it skips most of them.
    """
    spark, folder = rows.sparkSession, f"data/commit={uuid.uuid4().hex}"
    if cluster:
        ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
        rows = rows.repartitionByRange(ranges, partition, cluster).sortWithinPartitions(
            partition, cluster)
    rows.write.partitionBy(partition).parquet(f"{path}/{folder}")
    return {name: f"{folder}/{name}" for name in storage.list_dirs(spark, f"{path}/{folder}")}


def write_index(index: DataFrame, path: str) -> str:
    folder = f"index/{uuid.uuid4().hex}"
    index.write.parquet(f"{path}/{folder}")
    return folder


def switch(spark: SparkSession, path: str, before: Version, replaced: list[str],
           added: dict[str, str], index: str | None = None) -> Version:
    """Make a new version of ``before``: without the partitions ``replaced``,
    with those ``added``. Fails if another commit came first."""
    kept = {name: f for name, f in before.partitions.items() if name not in replaced}
    after = Version(before.number + 1, kept | added, (*before.index, index) if index else before.index)
    rows = [*after.partitions.items(), *((None, folder) for folder in after.index)]
    staged = f"{path}/_staging/{uuid.uuid4().hex}"
    spark.createDataFrame(rows, "name string, folder string").coalesce(1).write.parquet(staged)
    if not storage.move_dir(spark, staged, f"{path}/commits/{after.number}"):
        raise RuntimeError(f"{path} was changed by another job; repeat the load")
    return after


def partition_names(values: DataFrame) -> DataFrame:
    """The folder name of each distinct value of the only column of ``values``."""
    column = values.columns[0]
    value = F.coalesce(F.col(column).cast("string"), F.lit(NULL_PARTITION))
    return values.select(F.concat(F.lit(f"{column}="), value).alias("name")).distinct()


def changed_partitions(old: Version, new: Version) -> list[str]:
    """The names of partitions that differ between two versions of a table."""
    return [name for name in {**old.partitions, **new.partitions}
            if old.partitions.get(name) != new.partitions.get(name)]
