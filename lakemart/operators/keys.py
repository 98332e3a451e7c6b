"""Key checks for the operational tables: primary and foreign keys.

Both are set operations Spark runs distributed: a grouped count for
duplicate keys, and for dangling references an anti join of distinct keys
followed by a semi join of the child rows against the missing keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions import utc_date


def bad_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values that are null or held by more than one row, with counts."""
    counts = df.groupBy(F.col(key).alias("key_value")).agg(
        F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col("key_value").isNull() | (F.col("row_count") > 1))


def check_primary_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """``bad_keys`` for each ``name -> (table, key)``, tagged with the name."""
    parts = [bad_keys(df, key).select(F.lit(name).alias("table_name"),
                                      F.col("key_value").cast("bigint").alias("key_value"),
                                      "row_count")
             for name, (df, key) in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def dangling(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-null ``fk`` equals no parent ``pk``.

    The missing key values are found first, on distinct keys: the child's
    keys are combined map-side, so a hot key costs one row per task, and
    only keys are shuffled against the parent. Child rows are then matched
    to the missing keys with a semi join; that set is usually small, so
    adaptive execution broadcasts it at run time and the child is not
    shuffled at all.
    """
    parent_keys = parent.where(F.col(pk).isNotNull()).select(F.col(pk).alias(fk)).distinct()
    child_keys = child.where(F.col(fk).isNotNull()).select(fk).distinct()
    missing = child_keys.join(parent_keys, fk, "left_anti")
    return child.where(F.col(fk).isNotNull()).join(missing, fk, "left_semi")


def check_foreign_keys(carts: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Cart rows with a user or product reference that has no parent row."""
    cols = ["cart_id", "user_id", "product_id"]
    no_user = dangling(carts, "user_id", users, "user_id").select(
        *cols, F.lit("user").alias("missing"))
    no_product = dangling(carts, "product_id", products, "product_id").select(
        *cols, F.lit("product").alias("missing"))
    return no_user.unionByName(no_product)


def cart_activity_by_day(carts: DataFrame) -> DataFrame:
    """Per UTC day of ``added_at``: cart rows, distinct carts, quantity added."""
    return carts.groupBy(utc_date(F.col("added_at")).alias("added_date")).agg(
        F.count(F.lit(1)).alias("cart_rows"),
        F.count_distinct("cart_id").alias("carts"),
        F.sum("qty").cast("bigint").alias("qty_total"))
