"""Near-duplicate documents by SimHash, found with deletion-variant signatures.

A document's 64-bit fingerprint is the bitwise majority of the hashes of its
word shingles. Documents are near-duplicates when their fingerprints differ
in at most ``max_bits`` bits. To find all such pairs without comparing all
fingerprints, each one is cut into ``max_bits // 2 + 1`` segments, so few
that one segment of a matching pair differs by at most one bit. Each segment
is indexed once as it is and once for each of its bits with that bit left
out. Two fingerprints then meet in an equality join: under the whole segment
if it is equal, or under the variant without the one bit that differs, where
one side holds a 0 and the other a 1. The full distance is checked on each
pair that meets.

Exact copies share a fingerprint and are grouped first, so a group of any
number of copies takes part in the join once.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.components import connected_components
from lakemart.llm.frames import map_batches, saved, utf8
from lakemart.llm.words import word_blocks

HASH_SEED = 42
EVERY_EIGHTH_BIT = np.uint64(0x0101010101010101)
LANE_ROWS = 255  # Sums of so many bits fit the eight bits of a lane.


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of ``hashes`` have each bit set, lowest bit first. Eight
    counters share a 64-bit word, so one addition counts eight bits."""
    rows = -(-len(hashes) // LANE_ROWS)
    padded = np.zeros(rows * LANE_ROWS, np.uint64)
    padded[:len(hashes)] = hashes
    blocks = padded.reshape(rows, LANE_ROWS)
    counts = np.empty((8, 8), np.int64)
    for bit in range(8):
        sums = ((blocks >> np.uint64(bit)) & EVERY_EIGHTH_BIT).sum(axis=1, dtype=np.uint64)
        counts[:, bit] = sums.view(np.uint8).reshape(rows, 8).sum(axis=0, dtype=np.int64)
    return counts.reshape(64)


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of one text; 0 if it has no word. A text of fewer
    words than a shingle is one shingle."""
    counts, total, tail = np.zeros(64, np.int64), 0, []
    for block in word_blocks((text or b"").lower()):
        tail += block
        shingles = map(b" ".join, zip(*(tail[k:] for k in range(shingle_words))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
        if len(hashes):
            counts += _bit_counts(hashes)
            total += len(hashes)
            tail = tail[len(hashes):]
    if tail and not total:
        counts += _bit_counts(np.array([xxhash.xxh64_intdigest(b" ".join(tail), HASH_SEED)],
                                       np.uint64))
        total = 1
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, keep: list[str], shingle_words: int) -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``fingerprint`` (bigint)."""
    carried = docs.select(*keep, F.col("text").alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in carried.schema
                       if f.name != "_text")

    def convert(batch: pa.RecordBatch) -> dict[str, object]:
        texts = utf8(batch.column("_text"))
        return {name: batch.column(name) for name in keep} | {
            "fingerprint": [simhash(t, shingle_words) for t in texts]}

    return map_batches(carried, f"{schema}, fingerprint bigint", convert)


def _variants(prints: DataFrame, max_bits: int) -> DataFrame:
    """``key, side, fingerprint``: each segment as it is, on both sides, and
    without each of its bits, on the side that the bit's value names."""
    segments = max(2, max_bits // 2 + 1)
    cuts = [round(64 * k / segments) for k in range(segments + 1)]

    def variant(slot: int, value: Column, side: Column) -> Column:
        # The top seven bits tell apart segments and left-out bits.
        tag = (slot << 57) - ((1 << 64) if slot >= 64 else 0)
        return F.struct(value.bitwiseOR(F.lit(tag)).alias("key"),
                        side.cast("tinyint").alias("side"))

    variants = []
    for number, (low, high) in enumerate(zip(cuts, cuts[1:])):
        part = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        variants += [variant(number, part, F.lit(side)) for side in (0, 1)]
        variants += [variant(segments + low + bit, part.bitwiseAND(F.lit(~(1 << bit))),
                             F.shiftright(part, bit).bitwiseAND(F.lit(1)))
                     for bit in range(high - low)]
    return (prints.select("fingerprint", F.explode(F.array(*variants)).alias("v"))
            .select("v.key", "v.side", "fingerprint"))


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """All pairs ``a, b`` of distinct ``prints.fingerprint`` values that differ
    in at most ``max_bits`` bits; a pair may come more than once."""
    variants = _variants(prints, max_bits)
    zero = variants.where("side = 0").select("key", F.col("fingerprint").alias("a"))
    one = variants.where("side = 1").select("key", F.col("fingerprint").alias("b"))
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return zero.join(one, "key").where((F.col("a") != F.col("b")) & (differing <= max_bits)
                                       ).select("a", "b")


def fingerprint_groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """One row per distinct fingerprint of ``prints`` (``doc_id, fingerprint``):
    ``fingerprint, group_print, component_id``, where ``group_print`` names
    the group of linked fingerprints and ``component_id`` is the smallest
    doc_id in it (null if none of its documents has an id)."""
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint",
                            "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group_print"))
    smallest = grouped.groupBy("group_print").agg(F.min("first_id").alias("component_id"))
    return grouped.join(smallest, "group_print").select(
        "fingerprint", "group_print", "component_id")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2
                          ) -> DataFrame:
    """The near-duplicate group of every row of ``docs`` (``doc_id, text``).

    Returns ``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the
    smallest doc_id that a chain of links reaches. Null and wordless texts
    have fingerprint zero and are linked like any other. Repeated rows each
    keep a row; rows without a doc_id are grouped but never name a group.
    Other columns of ``docs`` are ignored, and no rows give an empty result.
    """
    prints = saved(fingerprints(docs, ["doc_id"], shingle_words))
    return prints.join(fingerprint_groups(prints, max_bits), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: one that has the
    group's smallest doc_id. All columns of ``docs`` are kept; a document
    repeated as a whole row stays once."""
    key = ["doc_id", "text_hash"]
    # Inside a struct, the columns of ``docs`` can have any names.
    hashed = docs.select(F.struct("*").alias("row"), "doc_id", "text",
                         F.xxhash64("text").alias("text_hash"))
    prints = saved(fingerprints(hashed, key, shingle_words))
    chosen = (prints.join(fingerprint_groups(prints, max_bits), "fingerprint")
              .where("doc_id <=> component_id")
              .groupBy("group_print").agg(F.min(F.struct(*key)).alias("first"))
              .select(F.col("first.doc_id").alias("id"), F.col("first.text_hash").alias("hash")))
    return (hashed.drop("text").join(chosen, F.expr("doc_id <=> id AND text_hash = hash"), "left_semi")
            .dropDuplicates(key).select("row.*"))
