"""Keep one row per key: the latest under a total order.

The survivor is chosen by ``max(struct(order..., rest...))`` grouped by the
key. That is an ordinary aggregate, so Spark combines rows map-side before the
shuffle: a key repeated across many rows (redeliveries, a hot user) is reduced
to one row per map task before it is sent anywhere, and the result does not
depend on row order or partitioning. Struct comparison puts nulls lowest,
field by field, which is the tie-break the silver tables use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the greatest by ``order_by``, then by ``columns``.

    ``columns`` (default: every other column) are carried along and also act
    as the final tie-break, so the survivor is fully determined.
    """
    keys = list(keys)
    order_by = list(order_by)
    if columns is None:
        columns = [c for c in df.columns if c not in keys and c not in order_by]
    rest = [c for c in columns if c not in order_by and c not in keys]
    best = F.max(F.struct(*[F.col(c) for c in order_by + rest])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order_by + rest])
