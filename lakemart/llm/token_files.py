"""Token ids of documents in ORC files.

Each file holds documents in ascending doc_id order: ``doc_id``, ``ids`` (the
document's tokens and an end id), and ``part`` and ``part_start``, which place
the document's first token in its range of documents. ORC keeps the integers
run-length encoded in stripes. Readers take stripes in parallel and skip
those whose row indexes or Bloom filters rule out the doc_ids they look for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakemart.llm.frames import map_batches, utf8
from lakemart.llm.word_ids import WordIds, id_lists

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
PUNCTUATION = b"!\"#$%&()*+,-./:;<=>?@[]^_`{|}~"  # Without the apostrophe of contractions.
WORDS_AT_ONCE = 10_000
MOST_RUNS = 200_000


class LibraryEncoder:
    """Encodes words with the tokenizers library.

    The tokenizer must put text in lower case, drop white space, encode runs
    of letters and runs of punctuation apart, and end each run with a token
    whose name ends in ``</w>``. Many runs of letters are then encoded as one
    text and told apart by those tokens.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        names = self._tokenizer.get_vocab()
        self._ends = np.zeros(1 + max(names.values()), bool)
        self._ends[[i for name, i in names.items() if name.endswith("</w>")]] = True
        # Runs encoded before. Tuples of numbers cost the garbage collector nothing.
        self._known: dict[str, tuple[int, ...]] = {}

    def _batch(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _runs_of_letters(self, runs: list[str]) -> list[list[int]]:
        """The ids of each run, encoded together if they can be told apart."""
        ids = self._batch([" ".join(runs)])[0]
        ends = (np.flatnonzero(self._ends[ids]) + 1).tolist()
        if len(ends) == len(runs):
            return [ids[start:end] for start, end in zip([0, *ends], ends)]
        # Some run isn't all letters to the tokenizer, or not in lower case.
        return self._batch(runs)

    def encode_words(self, words: list[bytes]) -> list[tuple[int, ...]]:
        found, known = [], self._known
        for start in range(0, len(words), WORDS_AT_ONCE):
            if len(known) > MOST_RUNS:
                known.clear()
            split, letters, rest = [], {}, {}
            for word in words[start:start + WORDS_AT_ONCE]:
                run = word.rstrip(PUNCTUATION)
                text = (run.lower() if run.isascii() else run).decode()
                tail = word[len(run):].decode()
                if text.isalpha() and text.lower().isalpha():
                    if text not in known:
                        letters[text] = None
                else:
                    text, tail = word.decode(), ""
                    if text not in known:
                        rest[text] = None
                if tail and tail not in known:
                    rest[tail] = None
                split.append((text, tail))
            if letters:
                known.update(zip(letters, map(tuple, self._runs_of_letters(list(letters)))))
            known.update(zip(rest, map(tuple, self._batch(list(rest)))))
            found += [known[a] + known[b] if b else known[a] for a, b in split]
        return found


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> WordIds:
    """One encoder for each Python worker, kept between its tasks."""
    return WordIds(LibraryEncoder(tokenizer_file).encode_words)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      parts: int | None = None) -> None:
    """Write the token ids of every text of ``docs`` (``doc_id, text``) to new
    ORC files under ``path``.

    A null text is encoded as an empty one, which leaves the end id alone.
    Rows without a doc_id come first, rows that share one lie side by side in
    the order of a hash of their texts, and all are kept. Texts are sorted
    before they are encoded, in ``parts`` ranges (by default the session's
    number of shuffle partitions). Other columns of ``docs`` are ignored.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["doc_id", "_text_hash"]
    ordered = (docs.select("doc_id", "text", F.xxhash64("text").alias("_text_hash"))
               .repartitionByRange(parts, *order).sortWithinPartitions(*order))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = _encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                batch = whole.slice(first, 1000)
                ids = [np.append(i, np.int32(end_id))
                       for i in encoder.encode(utf8(batch.column("text")))]
                ends = start + np.cumsum([len(i) for i in ids], dtype=np.int64)
                starts = np.concatenate([[start], ends[:-1]]).astype(np.int64)
                start = int(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), id_lists(ids),
                     pa.array(np.full(len(ids), part, np.int32)), pa.array(starts)],
                    names=["doc_id", "ids", "part", "part_start"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    (ordered.mapInArrow(encode, f"doc_id {kind}, ids array<int>, part int, part_start bigint")
     .write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in the files under ``path``;
    ``start`` counts the ids of all documents before it."""
    rows = spark.read.orc(path)
    # One row for each range of documents, however many documents there are.
    ranges = rows.groupBy("part").agg(
        F.max(F.col("part_start") + F.size("ids")).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("base") + F.col("part_start")).alias("start"), "ids")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of rows from
    :func:`read_token_files`; the checksum is over the ids as little-endian
    unsigned 32-bit integers."""
    def convert(batch: pa.RecordBatch) -> dict[str, object]:
        lists = batch.column("ids")
        ids = lists.values.to_numpy().astype("<u4")
        ends = lists.offsets.to_numpy()
        return {"doc_id": batch.column("doc_id"), "start": batch.column("start"),
                "n_tokens": np.diff(ends).astype(np.int64),
                "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])]}

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return map_batches(tokens, f"doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint",
                       convert)
