"""Writers for layer tables.

Bronze is append-only; silver and gold are replaced whole on each rebuild
(Snappy Parquet, Spark's default). A partitioned rebuild is a static
overwrite, so partitions absent from the new data disappear with the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows per written file, so a hot partition still gives files
# of bounded size.
MAX_RECORDS_PER_FILE = 5_000_000
ROWS_PER_TASK = 500_000  # Rows of one partition value that a task writes, about.


def append_table(df: DataFrame, path: str) -> None:
    """Append ``df`` to the table at ``path``; duplicates are kept."""
    df.write.mode("append").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(path)


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace the whole table at ``path`` with ``df``."""
    df.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(path)


def dealt_by_value(df: DataFrame, column: str, *order: str) -> DataFrame:
    """``df`` dealt over the session's shuffle partitions by ``column``.

    A new folder takes longer than its rows if these are few, so values are
    dealt by hash: each task gets about as many, however their rows are spread.
    A value of over ``ROWS_PER_TASK`` rows is split by ``order`` into parts of
    about that size. The number of tasks is fixed, so that small tables are
    written by many tasks too.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large = (df.groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
             .where(F.col("_rows") > ROWS_PER_TASK))
    parts = F.coalesce(F.ceil(F.col("_rows") / ROWS_PER_TASK), F.lit(1))
    return (df.join(F.broadcast(large), F.col(column).eqNullSafe(F.col("_value")), "left")
            .repartition(tasks, F.col(column), F.pmod(F.xxhash64(*order), parts))
            .select(*df.columns))


def overwrite_partitioned(df: DataFrame, path: str, column: str, *order: str) -> None:
    """Replace the whole table at ``path``, one folder per value of ``column``.

    Each value's rows are written by one task, or by several, split by
    ``order``, if they are many. A null value is stored in Spark's default
    partition and reads back as null.
    """
    (dealt_by_value(df, column, *order).write.mode("overwrite")
     .option("partitionOverwriteMode", "static")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy(column)
     .parquet(path))
