"""Scans of raw-zone files and layer tables.

Every raw scan declares its schema and reads folders recursively, and each
returns ``source_file``, the URI of the file a row came from, taken from the
scan's ``_metadata`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakemart.sources import storage


def scan_json_arrays(spark: SparkSession, folder: str, schema: StructType,
                     glob: str = "*.json") -> DataFrame:
    """One row per array element of every JSON array file under ``folder``."""
    reader = (spark.read.schema(schema)
              .option("multiLine", True)
              .option("recursiveFileLookup", True)
              .option("pathGlobFilter", glob))
    with storage.listing_by_cores(spark):
        df = reader.json(folder)
    return df.select(*schema.fieldNames(), F.col("_metadata.file_path").alias("source_file"))


def scan_json_lines(spark: SparkSession, folder: str, schema: StructType,
                    glob: str = "*.json") -> DataFrame:
    """One row per JSON Lines record under ``folder`` (blank lines skipped)."""
    reader = (spark.read.schema(schema)
              .option("recursiveFileLookup", True)
              .option("pathGlobFilter", glob))
    with storage.listing_by_cores(spark):
        df = reader.json(folder)
    return df.select(*schema.fieldNames(), F.col("_metadata.file_path").alias("source_file"))


def scan_csv(spark: SparkSession, folder: str, schema: StructType,
             glob: str = "*.csv") -> DataFrame:
    """Rows of every headed CSV file under ``folder``."""
    reader = (spark.read.schema(schema)
              .option("header", True)
              .option("recursiveFileLookup", True)
              .option("pathGlobFilter", glob))
    with storage.listing_by_cores(spark):
        df = reader.csv(folder)
    return df.select(*schema.fieldNames(), F.col("_metadata.file_path").alias("source_file"))


def scan_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """A Parquet layer table; partition columns come back from folder names."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df
