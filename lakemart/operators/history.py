"""Versioned (type 2) dimensions from ordered observations.

Consecutive observations of a key with equal values (nulls equal) form one
version. A version starts where the values differ from the previous
observation; it ends where the next version starts. Previous and next rows
come from :func:`lakemart.operators.sequence.previous_value`, so a key with
very many observations is spread over many tasks.

``versions`` builds a whole history. ``merge_versions`` folds new
observations into a stored history, touching only each key's open version,
so closed versions are never rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.operators.sequence import previous_value


def _neighbour(df: DataFrame, key: Sequence[str], order_by: Sequence[str], value,
               name: str, descending: bool, bounded: bool) -> DataFrame:
    """Previous (or next) ``value`` within ``key``: a plain window when every
    key's sequence is known to be short, else the range-split lookup."""
    if not bounded:
        return previous_value(df, key, order_by, value, name, descending=descending)
    order = [F.col(c).desc() if descending else F.col(c).asc() for c in order_by]
    return df.withColumn(name, F.lag(value).over(Window.partitionBy(*key).orderBy(*order)))


def _version_starts(rows: DataFrame, key: Sequence[str], order_by: Sequence[str],
                    value_columns: Sequence[str], bounded: bool) -> DataFrame:
    values = F.struct(*value_columns)
    flagged = _neighbour(rows, key, order_by, values, "_prev", False, bounded)
    # The previous values are a struct, null only before a key's first row.
    return (flagged.where(F.col("_prev").isNull() | ~values.eqNullSafe(F.col("_prev")))
            .drop("_prev"))


def _close(starts: DataFrame, key: Sequence[str], order_by: Sequence[str],
           value_columns: Sequence[str], start_column: str, bounded: bool) -> DataFrame:
    # Two versions starting at the same instant: the later-ordered one wins.
    keep = latest_per_key_by_start(starts, key, start_column, order_by, value_columns)
    closed = _neighbour(keep, key, ["valid_from"], F.col("valid_from"), "valid_to", True,
                        bounded)
    return (closed.withColumn("is_current", F.col("valid_to").isNull())
            .select(*key, *value_columns, "valid_from", "valid_to", "is_current"))


def latest_per_key_by_start(starts: DataFrame, key: Sequence[str], start_column: str,
                            order_by: Sequence[str], value_columns: Sequence[str]) -> DataFrame:
    from lakemart.operators.dedup import latest_per_key

    tagged = starts.withColumn("valid_from", F.col(start_column))
    ordering = [c for c in order_by if c != "valid_from"]
    return latest_per_key(tagged, [*key, "valid_from"], ordering, list(value_columns))


def versions(rows: DataFrame, key: Sequence[str], order_by: Sequence[str],
             value_columns: Sequence[str], start_column: str,
             bounded: bool = False) -> DataFrame:
    """Whole history: ``key``, values, ``valid_from``, ``valid_to``, ``is_current``.

    ``bounded`` says every key has few observations (say, one per
    snapshot), so plain windows over a key are safe; otherwise a key's
    observations are spread over many tasks.
    """
    starts = _version_starts(rows, key, order_by, value_columns, bounded)
    return _close(starts, key, order_by, value_columns, start_column, bounded)


def merge_versions(stored: DataFrame, new_rows: DataFrame, key: Sequence[str],
                   order_by: Sequence[str], value_columns: Sequence[str],
                   start_column: str, bounded: bool = False) -> tuple[DataFrame, DataFrame]:
    """Fold observations later than the stored history into it.

    Returns ``(closed, reopened)``: ``closed`` are stored closed versions,
    untouched; ``reopened`` replaces the open versions and adds new ones.
    Only keys present in ``new_rows`` change; a writer appends ``reopened``
    after dropping the old open versions of those keys.
    """
    closed = stored.where(~F.col("is_current"))
    current = stored.where(F.col("is_current"))
    # The open version re-enters as an observation at its start so that an
    # unchanged new observation extends it instead of starting a version.
    types = dict(new_rows.dtypes)
    seed = current.select(*key, *value_columns,
                          F.col("valid_from").alias(start_column),
                          *[F.lit(None).cast(types[c]).alias(c) for c in order_by
                            if c != start_column])
    observations = new_rows.select(*key, *value_columns, start_column,
                                   *[c for c in order_by if c != start_column])
    merged = versions(seed.unionByName(observations), key, order_by, value_columns,
                      start_column, bounded)
    return closed, merged
