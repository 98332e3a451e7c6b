"""User snapshots: silver users, the user dimension, change tracking.

A snapshot repeats every user signed up by then, so most of its rows equal
the previous snapshot's. Per-user sequences are as long as the number of
snapshots, which stays small however many users there are; windows over a
user's snapshots are therefore bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions import parse_iso_timestamp
from lakemart.operators.dedup import latest_per_key

PROFILE_COLUMNS = ["name", "username", "email", "phone", "gender", "address", "job",
                   "created_at"]
SILVER_USER_COLUMNS = ["user_id", "username", "name", "email", "phone", "address",
                       "gender", "job", "created_at"]
DIM_USER_COLUMNS = ["user_id", "name", "username", "email", "phone", "gender",
                    "address", "job", "created_at"]


def clean_users(rows: DataFrame) -> DataFrame:
    """Silver cleaning: lower-cased email (full Unicode, not trimmed) and a
    parsed signup time; ids and other text unchanged."""
    return rows.withColumns({
        "email": F.lower("email"),
        "created_at": parse_iso_timestamp(F.col("created_at")),
    })


def silver_users(snapshot_rows: DataFrame) -> DataFrame:
    """One row per user id, the null id included, from all snapshot rows.

    The survivor comes from the latest ``landed_at``, then the greater
    ``snapshot_file``, then the greatest cleaned row (nulls lowest).
    """
    cleaned = clean_users(snapshot_rows)
    latest = latest_per_key(cleaned, ["user_id"], ["landed_at", "snapshot_file"],
                            SILVER_USER_COLUMNS[1:])
    return latest.select(*SILVER_USER_COLUMNS)


def dim_users(silver: DataFrame) -> DataFrame:
    """User dimension: the nine silver columns in dimension order."""
    return silver.select(*DIM_USER_COLUMNS)


def user_email_conflicts(dim: DataFrame) -> DataFrame:
    """E-mail addresses held by two or more user ids, ids sorted."""
    pairs = (dim.where(F.col("user_id").isNotNull() & F.col("email").isNotNull())
             .select("email", "user_id").distinct())
    grouped = pairs.groupBy("email").agg(F.count(F.lit(1)).alias("users"),
                                         F.array_sort(F.collect_list("user_id"))
                                         .alias("user_ids"))
    return grouped.where(F.col("users") >= 2)


def snapshot_summary(snapshot_rows: DataFrame) -> DataFrame:
    """Per snapshot: landing time, rows, distinct users, null ids, repeats.

    Rows are first reduced to distinct rows with their multiplicity, so a
    repeated element costs one partial row per task.
    """
    cols = [c for c in snapshot_rows.columns]
    distinct_rows = snapshot_rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_snapshot = distinct_rows.groupBy("snapshot_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.sum("_n").cast("bigint").alias("rows"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.sum(F.when(F.col("user_id").isNull(), F.col("_n")).otherwise(0))
        .cast("bigint").alias("null_ids"),
        F.count(F.lit(1)).alias("_distinct_rows"),
    )
    return per_snapshot.select(
        "snapshot_file", "landed_at", "rows", "distinct_users", "null_ids",
        (F.col("rows") - F.col("_distinct_rows")).alias("repeated_rows"))


def user_snapshot_rows(snapshot_rows: DataFrame) -> DataFrame:
    """One raw row per (user, snapshot), null ids ignored: the greatest row
    comparing the profile columns in order, nulls lowest."""
    keyed = snapshot_rows.where(F.col("user_id").isNotNull())
    per_snapshot = keyed.groupBy("user_id", "snapshot_file").agg(
        F.max(F.struct(*PROFILE_COLUMNS)).alias("_best"),
        F.max("landed_at").alias("landed_at"))
    return per_snapshot.select("user_id", "snapshot_file",
                               *[F.col(f"_best.{c}").alias(c) for c in PROFILE_COLUMNS],
                               "landed_at")


def user_snapshot_changes(snapshot_rows: DataFrame) -> DataFrame:
    """Per user and snapshot, the profile columns that changed since the
    user's previous snapshot holding that user; unchanged snapshots and a
    user's first snapshot give no row."""
    rows = user_snapshot_rows(snapshot_rows)
    w = Window.partitionBy("user_id").orderBy("landed_at", "snapshot_file")
    with_prev = rows.select(
        "user_id", "snapshot_file", "landed_at",
        F.lag(F.struct(*PROFILE_COLUMNS)).over(w).alias("_prev"),
        F.struct(*PROFILE_COLUMNS).alias("_cur"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"_cur.{c}").eqNullSafe(F.col(f"_prev.{c}")), F.lit(c))
        for c in PROFILE_COLUMNS]))
    out = (with_prev.where(F.col("_prev").isNotNull())
           .select("user_id", "snapshot_file", "landed_at", changed.alias("changed")))
    return out.where(F.size("changed") > 0)


def dim_users_history(snapshot_rows: DataFrame) -> DataFrame:
    """Versioned users: one row per user and run of snapshots with an equal
    cleaned profile. A return to an earlier profile starts a new version."""
    from lakemart.operators.history import versions

    rows = clean_users(user_snapshot_rows(snapshot_rows))
    # A user has one row per snapshot, so the per-user sequence is short.
    return versions(rows, key=["user_id"], order_by=["landed_at", "snapshot_file"],
                    value_columns=DIM_USER_COLUMNS[1:], start_column="landed_at",
                    bounded=True)
