"""Document fingerprints by winnowing.

Every run of ``GRAM`` code points is hashed with a rolling hash, and of each
``WINDOW`` neighbouring hashes the smallest is kept, the rightmost of equal
ones. Texts that share a passage of at least ``GRAM + WINDOW - 1`` code points
therefore share a kept hash, and its kept position says where.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GRAM = 12
WINDOW = 24
BLOCK = 1 << 18  # Hashes made at once, which bounds the memory for long texts.
BASE = 0x9E3779B97F4A7C15  # An odd number, so that it has an inverse modulo 2**64.


def _powers(base: int) -> np.ndarray:
    factors = np.full(BLOCK + GRAM + WINDOW, np.uint64(base))
    factors[0] = 1
    return np.multiply.accumulate(factors)


POWERS, INVERSES = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))


class Fingerprint(NamedTuple):
    hashes: np.ndarray
    positions: np.ndarray


def _gram_hashes(points: np.ndarray) -> np.ndarray:
    """A 32-bit hash of every run of ``GRAM`` code points. Running sums with
    falling powers give each run's polynomial from two of them."""
    size = min(GRAM, len(points))
    sums = np.concatenate([[np.uint64(0)],
                           np.cumsum(points * INVERSES[:len(points)], dtype=np.uint64)])
    value = (sums[size:] - sums[:-size]) * POWERS[:len(sums) - size]
    return (value ^ (value >> np.uint64(29))) * np.uint64(BASE) >> np.uint64(32)


def fingerprint(text: str) -> Fingerprint:
    """The kept hashes of ``text`` and their positions, in order. A text
    shorter than a run is one run; an empty one has no hash."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + 1
    grams = max(1, len(points) - GRAM + 1) if len(points) else 0
    windows = max(1, grams - WINDOW + 1) if grams else 0
    kept = []
    for start in range(0, windows, BLOCK):
        hashes = _gram_hashes(points[start:start + BLOCK + WINDOW + GRAM - 2])
        # The lower half falls with the position, so that the rightmost of equal hashes is least.
        least = hashes << np.uint64(32) | np.arange(0xFFFFFFFF, 0xFFFFFFFF - len(hashes), -1,
                                                    dtype=np.uint64)
        width, wanted = 1, min(WINDOW, len(least))
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        least = least[np.concatenate([[True], least[1:] != least[:-1]])]
        position = start + (np.uint64(0xFFFFFFFF) - (least & np.uint64(0xFFFFFFFF))).astype(np.int64)
        kept.append(np.stack([(least >> np.uint64(32)).astype(np.int64), position]))
    if not kept:
        return Fingerprint(np.zeros(0, np.int64), np.zeros(0, np.int64))
    hashes, positions = np.concatenate(kept, axis=1)
    first = np.concatenate([[True], positions[1:] != positions[:-1]])
    return Fingerprint(hashes[first], positions[first])


def likeness(a: Fingerprint, b: Fingerprint) -> float:
    """The share of distinct hashes that two fingerprints have in common."""
    left, right = set(a.hashes.tolist()), set(b.hashes.tolist())
    return len(left & right) / len(left | right) if left or right else 1.0


def _with_next(docs: DataFrame, ranges: int) -> DataFrame:
    """``docs`` in ranges of falling doc_id, each followed by the first
    document of the next range (``edge``), and the last by that of the first.

    The ranges come from quantiles of doc_id. Only each range's first key
    passes through the driver and is broadcast, one row for each range.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.xxhash64("text").alias("text_hash"))
    cuts = sorted({int(c) for c in docs.select(F.col("doc_id").cast("double")).approxQuantile(
        "doc_id", [k / ranges for k in range(1, ranges)], 0.1 / ranges)})
    number = F.lit(len(cuts))
    if cuts:
        passed = F.array_position(F.array(*[F.lit(c) >= F.col("doc_id") for c in cuts]), True)
        number = F.when(F.col("doc_id").isNull(), len(cuts) + 1).otherwise(
            len(cuts) - F.when(passed == 0, len(cuts)).otherwise(passed - 1))
    rows = rows.withColumn("range", number.cast("int"))
    firsts = rows.groupBy("range").agg(F.max(F.struct("doc_id", "text_hash")).alias("first"))
    order = Window.orderBy("range")
    last = F.max("range").over(order.rowsBetween(Window.unboundedPreceding,
                                                 Window.unboundedFollowing))
    edges = firsts.select(F.col("range"), F.col("first.doc_id").alias("_id"),
                          F.col("first.text_hash").alias("_hash"),
                          F.coalesce(F.lag("range").over(order), last).alias("before"))
    copied = F.array(F.struct("range", F.lit(False).alias("edge")),
                     F.struct(F.col("before").alias("range"), F.lit(True).alias("edge")))
    own = F.array(F.struct("range", F.lit(False).alias("edge")))
    return (rows.join(F.broadcast(edges.drop("range")),
                      F.expr("doc_id <=> _id AND text_hash = _hash"), "left")
            .withColumn("_place", F.explode(F.when(F.col("_hash").isNull(), own)
                                            .otherwise(copied)))
            .select("_place.range", "_place.edge", "doc_id", "text_hash", "text"))


def compare_with_edited(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Fingerprint each text of ``docs`` (``doc_id, text``) and an edited copy,
    in which the start of the next document replaces the last third.

    The next document is the one with the next smaller doc_id; the first
    follows the last. Returns ``doc_id, n_chars, edited`` (text), ``hashes,
    positions, edited_hashes, edited_positions`` (arrays) and ``near_edited,
    near_next``: the likeness of the fingerprint to that of the edited copy
    and of the next document. Null texts count as empty. Rows that share a
    doc_id follow each other by a hash of their texts, rows without one come
    last, and other columns are ignored.
    """
    spark = docs.sparkSession
    ranges = ranges or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["range", "edge", F.desc_nulls_last("doc_id"), F.desc("text_hash")]
    ordered = _with_next(docs, ranges).repartition("range").sortWithinPartitions(*order)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, out = None, []
        for batch in batches:
            columns = (batch.column(c) for c in ("range", "edge", "doc_id", "text"))
            for number, edge, doc_id, text in zip(*columns):
                row = (number.as_py(), doc_id.as_py(), text.as_py())
                if before and before[0] == row[0]:
                    row += (fingerprint(row[2]),)
                    out.append(_compared(before, row))
                elif not edge.as_py():
                    row += (fingerprint(row[2]),)
                before = None if edge.as_py() else row
                if len(out) >= 1000:
                    yield pa.RecordBatch.from_pylist(out, schema=fields)
                    out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=fields)

    marks = pa.list_(pa.int64())
    fields = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited", pa.string()),
                        ("hashes", marks), ("positions", marks), ("edited_hashes", marks),
                        ("edited_positions", marks), ("near_edited", pa.float64()),
                        ("near_next", pa.float64())])
    return ordered.mapInArrow(compare, (
        "doc_id bigint, n_chars bigint, edited string, hashes array<bigint>, "
        "positions array<bigint>, edited_hashes array<bigint>, edited_positions array<bigint>, "
        "near_edited double, near_next double"))


def _compared(row: tuple, following: tuple) -> dict[str, object]:
    _, doc_id, text, own = row
    _, _, next_text, next_own = following
    cut = len(text) // 3
    edited = text[:len(text) - cut] + next_text[:cut]
    changed = fingerprint(edited)
    return {"doc_id": doc_id, "n_chars": len(text), "edited": edited,
            "hashes": own.hashes, "positions": own.positions,
            "edited_hashes": changed.hashes, "edited_positions": changed.positions,
            "near_edited": likeness(own, changed), "near_next": likeness(own, next_own)}
