"""Mixing sources to target weights by balanced sampling.

Each source gets a target number of words. Its documents are all taken
``target / size`` times on average: the whole part of that for certain, the
fraction by a draw. The draw is balanced with the cube method: inclusion
probabilities move along directions that leave both the number of words and
the number of documents unchanged, until each is 0 or 1. In a block of any
size at most two documents stay undecided. Blocks of a source run in
parallel, and what they leave is dealt into blocks again, until one block
with at most two undecided documents remains; these are rounded to the
nearest total. Long documents are decided first, so that short ones remain.
"""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.llm.frames import broadcast_if_small, saved

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_DOCUMENTS = 10_000
HELD_BACK = 12
NEAR = 1e-9


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """``source, documents, source_size, target`` for the rows ``source,
    size``. Sources in code-point order (null last) take the ``weights`` in
    turn and split ``share`` times the total size by weight. No target is
    above ``most`` times its source's size; the excess goes to the others."""
    sources = sizes.groupBy("source").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          (number % len(weights) + 1).cast("int"))
    # A source reaches its limit the sooner the less size it has for its
    # weight. In that order, each gets its part of what those before leave.
    limit = most * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    per_weight = ((share * F.sum("source_size").over(everything)
                   - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0)))
                  / F.sum("weight").over(later))
    filled = (sources.withColumn("weight", weight)
              .withColumn("_per_weight", per_weight)
              .withColumn("_open", F.col("_per_weight") * F.col("weight") < limit))
    level = F.first(F.when(F.col("_open"), F.col("_per_weight")), ignorenulls=True).over(everything)
    return filled.select("source", "documents", "source_size", F.least(
        limit, F.coalesce(level * F.col("weight"), limit)).cast("double").alias("target"))


def _decide(sizes: list[int], chance: list[float], count: int, draw: random.Random) -> None:
    """Move ``chance`` to 0 or 1 for all but two of the first ``count``
    documents, keeping its sum and its sum weighted by ``sizes``."""
    free: list[int] = []
    for k in range(count):
        free.append(k)
        while len(free) == 3:
            a, b, c = (sizes[i] for i in free)
            move = (c - b, a - c, b - a) if not a == b == c else (1, -1, 0)
            held = [(chance[i], m) for i, m in zip(free, move) if m]
            up = min((1 - x) / m if m > 0 else x / -m for x, m in held)
            down = min(x / m if m > 0 else (1 - x) / -m for x, m in held)
            step = up if draw.random() * (up + down) < down else -down
            for i, m in zip(free, move):
                x = chance[i] + step * m
                chance[i] = 0.0 if x < NEAR else 1.0 if x > 1 - NEAR else x
            free = [i for i in free if 0 < chance[i] < 1]


def _held_back(sizes: np.ndarray) -> list[int]:
    """Positions in the falling ``sizes`` of documents about half as long as
    the longest, a quarter as long and so on."""
    wanted = sizes[0] / 2.0 ** np.arange(1, HELD_BACK + 1)
    found = np.searchsorted(-sizes, -wanted)
    return sorted({int(k) for k in found if k < len(sizes)})


def _land(sizes: list[int], chance: list[float]) -> None:
    """Round the undecided documents so that the total size, and then their
    number, changes least."""
    free = [k for k, x in enumerate(chance) if 0 < x < 1]
    ways = (np.arange(1 << len(free))[:, None] >> np.arange(len(free))) & 1
    moves = ways - np.array([chance[k] for k in free])
    changed = np.abs(moves @ np.array([float(sizes[k]) for k in free]))
    best = np.lexsort((np.abs(moves.sum(axis=1)), changed.round(6)))[0]
    for k, taken in zip(free, ways[best]):
        chance[k] = float(taken)


def _decide_blocks(rows: DataFrame, level: int, seed: int) -> DataFrame:
    def block(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["size", "order"], ascending=False)
        last = part["blocks"].iloc[0] == 1
        held = _held_back(part["size"].to_numpy()) if last else []
        part = pd.concat([part.drop(part.index[held]), part.iloc[held]])
        sizes, chance = part["size"].tolist(), part["chance"].tolist()
        _decide(sizes, chance, len(sizes) - len(held), random.Random(f"{seed} {level} {key}"))
        if last:
            _land(sizes, chance)
        return part.assign(chance=chance)

    return rows.groupBy("source", "block").applyInPandas(block, rows.schema)


def _dealt(rows: DataFrame, documents: Column) -> DataFrame:
    blocks = F.ceil(documents / F.lit(BLOCK_DOCUMENTS)).cast("int")
    return rows.withColumn("blocks", blocks).withColumn(
        "block", F.pmod(F.col("order"), F.col("blocks")).cast("int"))


def take_documents(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0,
                   seed: int = 7) -> DataFrame:
    """How often the mix takes each row of ``docs`` (``doc_id, text, source``).

    Returns ``doc_id, text_hash, source, size`` (words of the text),
    ``source_size``, ``target`` (words wanted of the source) and ``copies``.
    Null texts have size 0, a null source is a source, rows without a doc_id
    and repeated rows take part like any other, and other columns are
    ignored. Draws depend on the rows and ``seed`` alone, so reruns agree.
    """
    sizes = saved(docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")))
    targets = broadcast_if_small(saved(source_targets(sizes, weights, share, most)))
    times = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rows = (sizes.alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source"))
            .select("d.*", "documents", "source_size", "target", times.alias("times"))
            .withColumn("whole", F.floor(F.col("times") + NEAR))
            .withColumn("chance", F.greatest(F.col("times") - F.col("whole"), F.lit(0.0)))
            .withColumn("order", F.xxhash64("doc_id", "text_hash", F.lit(seed))))
    columns = ["doc_id", "text_hash", "source", "size", "source_size", "target",
               (F.col("whole") + F.col("chance")).cast("int").alias("copies")]
    undecided = (F.col("chance") > NEAR) & (F.col("chance") < 1 - NEAR)
    done = rows.where(~undecided).select(*columns)
    rows = _dealt(rows.where(undecided).drop("times"), F.col("documents"))
    for level in range(100):
        decided = saved(_decide_blocks(rows, level, seed))
        done = done.union(decided.where(~undecided).select(*columns))
        left = decided.where(undecided)
        counts = saved(left.groupBy("source").agg(F.count(F.lit(1)).alias("left")))
        if counts.isEmpty():
            return done
        rows = _dealt(left.alias("d").join(counts.alias("c"), F.expr("d.source <=> c.source"))
                      .select("d.*", "left"), F.col("left")).drop("left")
    raise RuntimeError("the draw left documents undecided")


def mixed_documents(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0
                    ) -> DataFrame:
    """``docs`` as the mix takes them: some rows left out, some repeated."""
    copies = (take_documents(docs, weights, share, most).groupBy("doc_id", "text_hash")
              .agg(F.sum("copies").cast("int").alias("copies")).where("copies > 0")
              .select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "copies"))
    # Inside a struct, the columns of ``docs`` can have any names.
    keyed = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    return (keyed.dropDuplicates(["doc_id", "text_hash"])
            .join(copies, F.expr("doc_id <=> id AND text_hash = hash"))
            .select("row", F.explode(F.sequence(F.lit(1), "copies")))
            .select("row.*"))
