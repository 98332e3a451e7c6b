"""Alignment of two tokenizers: which tokens of one cover the same bytes as
tokens of the other, and how many documents of the corpus link each id pair.

Counting works outside memory. While texts are encoded, the pair-document
records of a batch are sorted into runs, one for each part of the first
tokenizer's ids, and compressed. Merging the runs' pairs in order counts the
documents of each pair, part by part and with each run reduced to one number
for a pair, so that no id is too frequent. In a merged part all pairs of an id
lie side by side, which gives the highest count of the id. The runs are then
read once more to add the counts up for each document.

Both tokenizers start a token at a single space between two words. So each
distinct word is encoded and aligned once and remembered.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakemart.llm.frames import BATCH_ROWS, saved
from lakemart.llm.trie_bpe import byte_letters

SPACE = "▁"  # Stands for a space in the second tokenizer's pieces.
# A single space between two words; it leads the pattern, which is faster.
CUT = re.compile(rf" (?<=[^\s{SPACE}] )(?=[^\s{SPACE}])")
BLOCK_LETTERS = 1 << 20
MOST_WORDS = 400_000
WORDS_AT_ONCE = 200_000
PARTS = 16  # Parts of the first tokenizer's ids that are counted apart.
MERGED_AT_ONCE = 64
# Ids of the second tokenizer are below this. A pair is one number, its first id leading.
SECOND_IDS = 1 << 20


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values, "<i8").tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), "<i8")


def _blocks(text: str) -> Iterator[list[str]]:
    """The words of ``text``, cut at single spaces, in lists of bounded size."""
    start = 0
    while start <= len(text):
        cut = CUT.search(text, start + BLOCK_LETTERS)
        end = cut.start() if cut else len(text)
        yield CUT.split(text[start:end])
        start = end + 1


class Alignment:
    """What is known of a text: its ids of either side, groups and links by
    number, the digest of its groups and its linked pairs."""

    def __init__(self) -> None:
        self.fits, self.counts = True, np.zeros(4, np.int64)
        self.groups, self.last = hashlib.sha256(), b""
        self.pairs: list[np.ndarray] = []

    def result(self) -> tuple[list[int], str, np.ndarray]:
        if self.fits and self.pairs:
            return self.counts.tolist(), self.groups.hexdigest(), np.concatenate(self.pairs)
        return [0] * 4, "", np.zeros(0, np.int64)


class WordAligner:
    """Aligns words, each with a space before it, and remembers the results."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        self._first = Tokenizer.from_file(byte_file)
        self._first.encode_special_tokens = True
        with open(byte_file, encoding="utf-8") as f:
            names = json.load(f)["model"]["vocab"]
        letters = byte_letters()
        first = [b""] * (1 + max(names.values()))
        for name, number in names.items():
            first[number] = bytes(letters[c] for c in name)
        self._second = SentencePieceProcessor(model_file=piece_file)
        pieces = range(self._second.get_piece_size())
        second = [bytes([int(self._second.id_to_piece(k)[1:-1], 16)]) if self._second.is_byte(k)
                  else self._second.id_to_piece(k).replace(SPACE, " ").encode() for k in pieces]
        self._bytes = first, second
        self._sizes = [np.array(list(map(len, b)), np.int64) for b in (first, second)]
        # Ids as text: before another id of the group, and as the last of its side.
        self._names = [[np.array([b"%d%s" % (k, end) for k in range(len(b))], object)
                        for end in (b",", last)] for b, last in ((first, b"|"), (second, b";"))]
        self._forget()

    def _forget(self) -> None:
        self._rows: dict[str, int] = {}
        self._groups = np.zeros(0, object)
        # For each word: ids of either side, groups, links and where its links start.
        self._counts = np.zeros((5, 0), np.int64)
        self._links = np.zeros(0, np.int64)

    def _encode(self, words: list[str]) -> list[list[list[int]]]:
        """The ids of either side for each word; none if some token doesn't
        stand for the bytes of its word."""
        sides = [[e.ids for e in self._first.encode_batch_fast([" " + w for w in words],
                                                               add_special_tokens=False)],
                 self._second.encode(words, num_threads=1)]

        def restored(side: int, ids: Iterable[int]) -> bytes:
            return b"".join(map(self._bytes[side].__getitem__, ids))

        whole = f" {' '.join(words)}".encode()
        if any(restored(k, chain.from_iterable(ids)) != whole for k, ids in enumerate(sides)):
            for k, word in enumerate(words):
                if any(restored(side, sides[side][k]) != f" {word}".encode() for side in (0, 1)):
                    sides[0][k] = sides[1][k] = []
        return sides

    def _learn(self, words: list[str]) -> None:
        """Align words not seen before."""
        lists = self._encode(words)
        sizes = [np.fromiter(map(len, x), np.int64, len(words)) for x in lists]
        ids = [np.fromiter(chain.from_iterable(side), np.int64, int(size.sum()))
               for side, size in zip(lists, sizes)]
        ends = [np.cumsum(size[i]) for size, i in zip(self._sizes, ids)]
        word_ends = np.concatenate([[0], ends[0]])[np.cumsum(sizes[0])]
        # Between two neighbouring token ends lie bytes of one token of each side.
        cuts, common = np.union1d(*ends), np.intersect1d(*ends)
        links = (ids[0][np.searchsorted(ends[0], cuts)] * SECOND_IDS
                 + ids[1][np.searchsorted(ends[1], cuts)])
        names = []
        group = [np.searchsorted(common, e) for e in ends]
        for k, (more, last) in enumerate(self._names):
            ending = np.isin(ends[k], common)
            names.append(np.where(ending, last[ids[k]], more[ids[k]]))
        order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
        texts = np.concatenate(names)[order].tolist()
        n_groups = np.diff(np.searchsorted(common, word_ends, "right"), prepend=0)
        n_links = np.diff(np.searchsorted(cuts, word_ends, "right"), prepend=0)
        tokens = np.cumsum(sizes[0] + sizes[1])
        groups = np.array([b"".join(texts[a:b]) for a, b in
                           zip([0, *tokens.tolist()], tokens.tolist())] + [None], object)[:-1]
        starts = len(self._links) + np.cumsum(n_links) - n_links
        self._rows.update(zip(words, range(len(self._rows), len(self._rows) + len(words))))
        self._groups = np.concatenate([self._groups, groups])
        self._counts = np.concatenate(
            [self._counts, np.stack([*sizes, n_groups, n_links, starts])], axis=1)
        self._links = np.concatenate([self._links, links])

    def align(self, texts: list[str | None]) -> list[Alignment]:
        """Align each of ``texts``."""
        found = [Alignment() for _ in texts]
        waiting: list[tuple[Alignment, list[str]]] = []
        held = 0

        def flush() -> None:
            if len(self._rows) > MOST_WORDS:
                self._forget()
            new = {w: None for _, words in waiting for w in words if w not in self._rows}
            if new:
                self._learn(list(new))
            for one, words in waiting:
                self._add(one, np.fromiter(map(self._rows.__getitem__, words), np.int64,
                                           len(words)))
            waiting.clear()

        for one, text in zip(found, texts):
            for words in _blocks(text) if text else ():
                waiting.append((one, words))
                held += len(words)
                if held >= WORDS_AT_ONCE:
                    flush()
                    held = 0
        flush()
        return found

    def _add(self, one: Alignment, rows: np.ndarray) -> None:
        """Add the words in these rows of the table to a text's alignment."""
        counts = self._counts[:, rows]
        if not counts[0].all():
            one.fits = False
            return
        one.counts += counts[:4].sum(axis=1)
        size, start = counts[3], counts[4]
        before = np.cumsum(size) - size
        one.pairs.append(self._links[np.repeat(start - before, size) + np.arange(size.sum())])
        # The groups' digest leaves out the mark after the last one.
        groups = one.last + b"".join(self._groups[rows].tolist())
        one.groups.update(groups[:-1])
        one.last = groups[-1:]


@lru_cache(maxsize=2)
def _aligner(byte_file: str, piece_file: str) -> WordAligner:
    """One aligner for each Python worker, kept between its tasks."""
    return WordAligner(byte_file, piece_file)


def _runs(first_row: int, pairs: list[np.ndarray]) -> Iterator[dict[str, object]]:
    """The sorted pair-document records of some documents, by part: each pair,
    its number of documents, and their numbers and how often each links it."""
    sizes = [len(p) for p in pairs]
    if not sum(sizes):
        return
    rows = np.repeat(np.arange(len(pairs)), sizes)
    pairs = np.concatenate(pairs)
    part_of = pairs // SECOND_IDS % PARTS
    for part in np.unique(part_of).tolist():
        own = part_of == part
        records, times = np.unique(pairs[own] * len(sizes) + rows[own], return_counts=True)
        distinct, documents = np.unique(records // len(sizes), return_counts=True)
        yield {"part": part, "row": first_row, "records": len(records),
               "pairs": _pack(np.diff(distinct, prepend=0)), "documents": _pack(documents),
               "rows": _pack(records % len(sizes)), "times": _pack(times)}


COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def write_alignments(docs: DataFrame, path: str, byte_file: str, piece_file: str) -> None:
    """Align every text of ``docs`` (``doc_id, text``) and write to ``path`` a
    row for each document and the runs of pair-document records."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {id_type}, row bigint, " + ", ".join(f"{c} bigint" for c in COUNTS)
              + ", groups_sha256 string, part int, records bigint, pairs binary, "
                "documents binary, rows binary, times binary")

    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = _aligner(byte_file, piece_file), TaskContext.get().partitionId() << 33

        def table(found: list[dict[str, object]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(found, schema=fields)

        for batch in (whole.slice(start, BATCH_ROWS) for whole in batches
                      for start in range(0, whole.num_rows, BATCH_ROWS)):
            found, pairs = [], []
            for doc_id, one in zip(batch.column("doc_id").to_pylist(),
                                   aligner.align(batch.column("text").to_pylist())):
                counts, digest, own = one.result()
                found.append({"doc_id": doc_id, "row": row + len(pairs), "groups_sha256": digest,
                              **dict(zip(COUNTS, counts))})
                pairs.append(own)
            yield table(found + list(_runs(row, pairs)))
            row += len(pairs)

    docs.select("doc_id", "text").mapInArrow(run, schema).write.parquet(path)


def _merge(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted pairs with their counts, merged; counts of a pair are added up."""
    if len(runs) == 1:
        return runs[0]
    pairs, counts = [], []
    for pair, count in heapq.merge(*(zip(p.tolist(), c.tolist()) for p, c in runs)):
        if pairs and pairs[-1] == pair:
            counts[-1] += count
        else:
            pairs.append(pair)
            counts.append(count)
    return np.array(pairs, np.int64), np.array(counts, np.int64)


def _merged_runs(runs: DataFrame) -> DataFrame:
    """``part, pairs, documents``: each task's runs merged into one for each part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            for part, pairs, documents in zip(*(c.to_pylist() for c in batch.columns)):
                own = held.setdefault(part, [])
                own.append((np.cumsum(_unpack(pairs)), _unpack(documents)))
                if len(own) == MERGED_AT_ONCE:
                    held[part] = [_merge(own)]
        for part, own in held.items():
            pairs, documents = _merge(own)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()),
                "pairs": [_pack(np.diff(pairs, prepend=0))], "documents": [_pack(documents)]})

    return runs.select("part", "pairs", "documents").mapInArrow(
        run, "part int, pairs binary, documents binary")


def count_pairs(spark: SparkSession, path: str) -> DataFrame:
    """``part, pairs, documents``: all linked pairs of a part in order and
    their numbers of documents, from the runs under ``path``."""
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    merged = _merged_runs(spark.read.parquet(path).where("part IS NOT NULL"))
    # Many tasks merge a share of each part first, then one task for each part the rest.
    spread = merged.repartition(max(tasks, PARTS), "part", F.xxhash64("pairs") % (1 + tasks // PARTS))
    return saved(_merged_runs(_merged_runs(spread).repartition(PARTS, "part")))


def _highest(pairs: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Whether each pair has the highest count of its first id."""
    starts = np.flatnonzero(np.diff(pairs // SECOND_IDS, prepend=-1))
    highest = np.maximum.reduceat(documents, starts)
    return documents == np.repeat(highest, np.diff(starts, append=len(pairs)))


def aligned_pairs(counts: DataFrame) -> DataFrame:
    """``id_a, id_b, documents, best``: the rows of :func:`count_pairs` as a
    table. The best partners of an id are those that most documents link."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, documents in zip(*(batch.column(c).to_pylist() for c in (1, 2))):
                pairs, documents = np.cumsum(_unpack(packed)), _unpack(documents)
                yield pa.RecordBatch.from_pydict({
                    "id_a": (pairs // SECOND_IDS).astype(np.int32),
                    "id_b": (pairs % SECOND_IDS).astype(np.int32),
                    "documents": documents, "best": _highest(pairs, documents)})

    return counts.mapInArrow(run, "id_a int, id_b int, documents bigint, best boolean")


def _contributions(spark: SparkSession, path: str, counts: DataFrame) -> DataFrame:
    """``row, n_best, count_sum`` for each run and document: what the counts
    of the run's pairs add to the document."""
    runs = spark.read.parquet(path).where("part IS NOT NULL")
    # Parts get tasks by their share of the records, however uneven. One row for each part.
    sizes = {r.part: r.records for r in runs.groupBy("part").agg(
        F.sum("records").alias("records")).collect()}
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    first, places = 0, []
    for part, records in sorted(sizes.items()):
        share = 1 + records * tasks // sum(sizes.values())
        places.append((part, first, share))
        first += share
    places = F.broadcast(spark.createDataFrame(places, "part int, first int, share int"))
    columns = ["part", "row", "pairs", "documents", "rows", "times"]
    to_read = runs.select(*columns).join(places, "part").withColumn(
        "task", F.expr("first + pmod(xxhash64(row), share)").cast("int"))
    known = (counts.join(places, "part")
             .withColumn("task", F.explode(F.expr("sequence(first, first + share - 1)")))
             .withColumns({"row": F.lit(-1).cast("bigint"), "rows": F.lit(None).cast("binary"),
                           "times": F.lit(None).cast("binary")}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = documents = best = None
        for batch in batches:
            for row, *packed in zip(*(batch.column(c).to_pylist() for c in columns[1:])):
                if row < 0:  # The counts come before the runs.
                    pairs, documents = np.cumsum(_unpack(packed[0])), _unpack(packed[1])
                    best = _highest(pairs, documents)
                    continue
                own, times_of, rows, times = map(_unpack, packed)
                place = np.repeat(np.searchsorted(pairs, np.cumsum(own)), times_of)
                sums = np.zeros((2, int(rows.max()) + 1), np.int64)
                np.add.at(sums[0], rows, times * best[place])
                np.add.at(sums[1], rows, times * documents[place])
                found = np.flatnonzero(sums[1])
                yield pa.RecordBatch.from_pydict({
                    "row": row + found, "n_best": sums[0, found], "count_sum": sums[1, found]})

    dealt = (to_read.select("task", *columns).unionByName(known.select("task", *columns))
             .repartitionById(max(first, 1), "task").sortWithinPartitions("task", "row"))
    return dealt.select(*columns).mapInArrow(run, "row bigint, n_best bigint, count_sum bigint")


def score_documents(spark: SparkSession, path: str) -> DataFrame:
    """How well the tokenizers agree in each document under ``path``.

    Returns ``doc_id, n_a, n_b`` (tokens of either side), ``n_groups`` (cuts
    at common token ends), ``n_links`` (overlapping tokens), ``n_best``
    (links to a best partner), ``count_sum`` (documents that link each pair,
    summed over the links) and ``groups_sha256``. A text that is null, empty
    or not restored by both tokenizers has no tokens, zeros and an empty
    digest. Each row that was written gives one row, repeated ones too.
    """
    sums = _contributions(spark, path, count_pairs(spark, path)).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    rows = spark.read.parquet(path).where("part IS NULL")
    return rows.select("doc_id", "row", *COUNTS, "groups_sha256").join(sums, "row", "left").select(
        "doc_id", *COUNTS, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")),
        "groups_sha256")
