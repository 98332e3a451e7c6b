"""Landing jobs: put feeds into the raw zone in the lake's file layout.

* User snapshots become JSON array files, one folder per snapshot:
  ``raw/users/<UTC date>/<UTC stamp>/<snapshot file name>``.
* Search responses become JSON Lines product rows, one folder per crawl:
  ``raw/products/<vendor>/<UTC stamp>/``.
* Price checks become headed CSV, one folder per vendor and poll:
  ``raw/price_history/<vendor>/<UTC stamp>/``.

Spark names the files it writes, so each job writes to a fresh staging
folder of its own, names the files there, and moves each finished folder
into place with one rename. Stamps are whole seconds, so a folder may exist
already; new files then join those it holds. What has landed is decided by
snapshot file, response id or check id, so landing the same snapshot or crawl
twice adds no second copy.
"""

from __future__ import annotations

import math
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.functions import folder_stamp, utc_date
from lakemart.layout import Lake
from lakemart.operators import prices, products
from lakemart.schemas import (
    LANDED_PRODUCT_SCHEMA,
    PRICE_ROW_SCHEMA,
    USER_FIELDS,
    USER_SCHEMA,
)
from lakemart.sources import files, sinks, storage

# Microsecond timestamps in landed JSON and CSV text, with the UTC offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": TIMESTAMP_FORMAT,
                "encoding": "UTF-8"}
ROWS_PER_SNAPSHOT_FILE = 1_000_000


def json_array_lines(records: DataFrame, chunks: int) -> DataFrame:
    """Lines that make each of ``chunks`` groups of ``records.json`` one JSON
    array: ``[`` opens a chunk's first record, ``,`` precedes the others and
    ``]`` closes the last. Records are spread over chunks at random (a
    seeded draw, repeated alike when a task is retried), so each chunk, and
    each file written from it, has a bounded size even when many records are
    identical copies."""
    chunked = records.withColumn("_chunk", (F.rand(17) * F.lit(chunks)).cast("int"))
    w = Window.partitionBy("_chunk").orderBy("json")
    position = F.row_number().over(w)
    size = F.count(F.lit(1)).over(Window.partitionBy("_chunk"))
    line = F.concat(F.when(position == 1, F.lit("[")).otherwise(F.lit(",")),
                    F.col("json"),
                    F.when(position == size, F.lit("]")).otherwise(F.lit("")))
    return chunked.select("_chunk", line.alias("value"))


def _part(k: int, name: str) -> str:
    return f"part-{k:05d}-{name}"


def _move_staged(spark: SparkSession, staged: list[str], folder: str, name: str | None) -> int:
    """Move staged files into ``folder``; one file takes ``name`` exactly,
    several take ``part-<k>-<name>``. Returns the number of files."""
    for k, path in enumerate(staged):
        if name is None:
            target = f"{folder}/{posixpath.basename(path)}"
        elif len(staged) == 1:
            target = f"{folder}/{name}"
        else:
            target = f"{folder}/{_part(k, name)}"
        storage.move(spark, path, target)
    return len(staged)


def snapshot_folders(snapshot_rows: DataFrame, lake: Lake) -> DataFrame:
    """One row per snapshot: file, landing time, rows and its raw folder."""
    meta = snapshot_rows.groupBy("snapshot_file").agg(
        F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows"))
    folder = F.concat_ws("/", F.lit(lake.raw_users),
                         F.date_format(utc_date(F.col("landed_at")), "yyyy-MM-dd"),
                         folder_stamp(F.col("landed_at")))
    return meta.withColumn("folder", folder)


def land_user_snapshots(spark: SparkSession, snapshot_rows: DataFrame, lake: Lake,
                        rows_per_file: int = ROWS_PER_SNAPSHOT_FILE) -> DataFrame:
    """Land each snapshot of ``snapshot_rows`` as JSON arrays with null
    fields kept; returns ``snapshot_file, folder, rows, status`` where status
    is ``landed`` or ``exists``. The snapshot list is metadata (one row per
    snapshot); the rows themselves never pass through the driver. A snapshot
    of more than ``rows_per_file`` rows is split into several array files."""
    manifest = []
    for snap in snapshot_folders(snapshot_rows, lake).collect():
        name = posixpath.basename(snap.snapshot_file)
        if any(storage.exists(spark, f"{snap.folder}/{first}") for first in (name, _part(0, name))):
            manifest.append((snap.snapshot_file, snap.folder, snap.rows, "exists"))
            continue
        chunks = max(1, math.ceil(snap.rows / rows_per_file))
        records = (snapshot_rows.where(F.col("snapshot_file") == snap.snapshot_file)
                   .select(F.to_json(F.struct(*USER_FIELDS), JSON_OPTIONS).alias("json")))
        staging = lake.staging(f"users-{uuid.uuid4().hex}")
        json_array_lines(records, chunks).write.partitionBy("_chunk").text(staging)
        staged = [f for k in range(chunks)
                  for f in storage.list_files(spark, f"{staging}/_chunk={k}")]
        # Name the files inside the staging folder, then move them into place together.
        ready = f"{staging}/ready"
        _move_staged(spark, staged, ready, name)
        storage.merge_dir(spark, ready, snap.folder)
        storage.remove_staging(spark, staging)
        manifest.append((snap.snapshot_file, snap.folder, snap.rows, "landed"))
    return spark.createDataFrame(
        manifest, "snapshot_file string, folder string, rows bigint, status string")


def read_landed_users(spark: SparkSession, lake: Lake, manifest: DataFrame) -> DataFrame:
    """Landed user records read back, with the snapshot each came from."""
    landed = files.scan_json_arrays(spark, lake.raw_users, USER_SCHEMA)
    # Several snapshots of one second share a folder; the file name tells them apart.
    file = F.regexp_extract("source_file", r"^(?:file:)?(.*/)(?:part-\d{5}-)?([^/]+)$", 1)
    name = F.regexp_extract("source_file", r"^(?:file:)?(.*/)(?:part-\d{5}-)?([^/]+)$", 2)
    keys = manifest.select(
        F.concat(F.regexp_extract("folder", r"^(?:file:)?(.*)$", 1), F.lit("/"),
                 F.regexp_extract("snapshot_file", r"([^/]+)$", 1)).alias("_file"),
        "snapshot_file")
    return (landed.withColumn("_file", F.concat(file, name)).join(keys, "_file")
            .select(*USER_FIELDS, "snapshot_file"))


def _unescape(folder: str, column: str) -> str:
    """The value of a ``column=value`` folder written by ``partitionBy``."""
    from urllib.parse import unquote

    return unquote(folder[len(column) + 1:])


def _not_landed(spark: SparkSession, records: DataFrame, id_column: str, ids: str) -> DataFrame:
    """``records`` whose id isn't in the table of landed ids."""
    if not storage.exists(spark, ids):
        return records
    return records.join(spark.read.parquet(ids), id_column, "left_anti")


def _land_by_folder(spark: SparkSession, df: DataFrame, staging: str, root: str,
                    dirs: list[str], write) -> None:
    """Write ``df`` partitioned by ``dirs`` into ``staging`` with ``write``,
    then move the files of each leaf folder to ``root/<value>/<value>/``. Rows
    of a folder are written together, and in several files if they are many."""
    write(df.hint("rebalance", *dirs).write.partitionBy(*dirs), staging)
    # The leaves are found by listing the staging folder (file metadata
    # only), so the rows are not computed a second time.
    outer, inner = dirs
    leaves = [(f"{staging}/{first}/{second}",
               f"{root}/{_unescape(first, outer)}/{_unescape(second, inner)}")
              for first in storage.list_dirs(spark, staging)
              for second in storage.list_dirs(spark, f"{staging}/{first}")]
    storage.merge_dirs(spark, leaves)
    storage.remove_staging(spark, staging)


def crawl_products_landing(spark: SparkSession, responses: DataFrame, lake: Lake
                           ) -> tuple[DataFrame, DataFrame]:
    """Land the product rows of each crawl as UTF-8 JSON Lines with nulls
    kept. Returns ``(landed rows read back, failed crawls)``; a response that
    yields no product lands nothing and is listed as failed."""
    ids = lake.landed("products")
    new = _not_landed(spark, responses, "response_id", ids)
    rows = products.crawl_rows(new, keep=())
    dirs = rows.withColumns({"_vendor_dir": F.col("vendor"),
                             "_stamp_dir": folder_stamp(F.col("fetched_at"))})
    staging = lake.staging(f"products-{uuid.uuid4().hex}")
    _land_by_folder(spark, dirs, staging, lake.raw_products, ["_vendor_dir", "_stamp_dir"],
                    lambda w, path: w.options(**JSON_OPTIONS).json(path))
    sinks.append_table(new.select("response_id"), ids)
    return read_landed_products(spark, lake), products.failed_crawls(responses)


def read_landed_products(spark: SparkSession, lake: Lake) -> DataFrame:
    landed = files.scan_json_lines(spark, lake.raw_products, LANDED_PRODUCT_SCHEMA)
    return landed.drop("source_file")


def price_tracker_landing(spark: SparkSession, checks: DataFrame, lake: Lake) -> DataFrame:
    """Land each poll's price rows as a headed CSV per vendor and poll time;
    returns the landed rows read back. A poll with no price row lands nothing."""
    ids = lake.landed("price_history")
    new = _not_landed(spark, checks, "check_id", ids)
    rows = prices.price_rows(new)
    dirs = rows.withColumns({"_vendor_dir": F.col("vendor"),
                             "_stamp_dir": folder_stamp(F.col("timestamp"))})
    staging = lake.staging(f"prices-{uuid.uuid4().hex}")
    _land_by_folder(spark, dirs, staging, lake.raw_prices, ["_vendor_dir", "_stamp_dir"],
                    lambda w, path: (w.option("header", True)
                                     .option("timestampFormat", TIMESTAMP_FORMAT).csv(path)))
    sinks.append_table(new.select("check_id"), ids)
    return read_landed_prices(spark, lake)


def read_landed_prices(spark: SparkSession, lake: Lake) -> DataFrame:
    reader = (spark.read.schema(PRICE_ROW_SCHEMA).option("header", True)
              .option("timestampFormat", TIMESTAMP_FORMAT)
              .option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv"))
    with storage.listing_by_cores(spark):
        return reader.csv(lake.raw_prices)
