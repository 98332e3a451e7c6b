"""Removal of benchmark passages from training documents, in DataFrame
operations only.

Documents and benchmark items are normalised to lower-case words. A window is
a run of ``WINDOW_WORDS`` words of an item, or the whole item if it is
shorter. The hashes of all windows form a set that is broadcast, in blocks of
a fixed size if it is large, and every run of words of a document is looked up
in it. A run whose hash is found is then compared word for word.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions import with_fields_once
from lakemart.llm.frames import broadcast_if_small, saved

WINDOW_WORDS = 10
MOST_HASHES = 1_000_000  # In one broadcast set.
# ASCII letters and digits and everything beyond ASCII make words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
IN_WORDS = BETWEEN_WORDS.replace("[", "[^", 1)
DOCUMENT = ["doc_id", "_text_hash"]


def _words(text: str) -> Column:
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, f"{BETWEEN_WORDS}+"), "")


def _with_word_hashes(texts: DataFrame, **more: Column) -> DataFrame:
    """Add ``words`` and ``hashes``, one for each word, each computed once."""
    read = with_fields_once(texts, {"words": _words("text"), **more})
    return with_fields_once(read, {"hashes": F.transform("words", lambda w: F.xxhash64(w))})


def _window_hashes(length: int) -> Column:
    """The hash of every run of ``length`` words, in order. It is made from the
    words' hashes by their places, so it takes the same time in any text."""
    following = [lambda k, step=step: F.get("hashes", k + step) for step in range(1, length)]
    return F.slice(F.transform("hashes", lambda h, k: F.xxhash64(h, *(f(k) for f in following))),
                   F.lit(1), F.greatest(F.size("hashes") - (length - 1), F.lit(0)))


def _window_text(start: Column, length: Column) -> Column:
    # Never null, so that Spark doesn't check it before the join that needs it.
    return F.coalesce(F.array_join(F.slice("words", start, length), " "), F.lit(""))


def _all_windows(texts: DataFrame, lengths: list[int], condition: str = "true") -> DataFrame:
    """``texts`` with ``length, start`` and ``hash`` of its runs of words."""
    runs = F.array(*(F.struct(F.lit(k).alias("length"), _window_hashes(k).alias("runs"))
                     for k in lengths))
    kept = [c for c in texts.columns if c != "hashes"]
    return (texts.select(*kept, F.inline(runs)).where(condition)
            .select(*kept, "length", F.posexplode("runs").alias("start", "hash")))


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``hash, window, length, items``: each distinct window of the items of
    ``benchmark`` (``item_id, text``) and the ids, as text, of those that hold it."""
    items = _with_word_hashes(benchmark.select(F.col("item_id").cast("string").alias("item"),
                                               "text")).drop("text")
    whole = f"length = least(size(words), {window_words})"
    windows = _all_windows(items, list(range(1, window_words + 1)), whole).select(
        "item", "hash", "length", _window_text(F.col("start") + 1, F.col("length")).alias("window"))
    return windows.groupBy("hash", "window", "length").agg(
        F.array_sort(F.collect_set("item")).alias("items"))


def _found_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``doc_id, _text_hash, start, end, items`` for each run of words of
    ``docs`` that equals one of ``windows``; words count from 1."""
    lengths = [r.length for r in windows.select("length").distinct().orderBy("length").collect()]
    runs = _all_windows(_with_word_hashes(docs.select("doc_id", "text"),
                                          _text_hash=F.xxhash64("text")).drop("text"), lengths)
    hashes = windows.select("hash").distinct()
    blocks = 1 + hashes.count() // MOST_HASHES
    known = reduce(DataFrame.union, (
        runs.join(F.broadcast(hashes.where(F.pmod("hash", F.lit(blocks)) == block)),
                  "hash", "left_semi") for block in range(blocks)))
    known = known.select(*DOCUMENT, "hash", (F.col("start") + 1).alias("start"),
                         (F.col("start") + F.col("length")).alias("end"),
                         _window_text(F.col("start") + 1, F.col("length")).alias("window"))
    # The same hash may stand for other words.
    return known.join(broadcast_if_small(windows.select("hash", "window", "items")),
                      ["hash", "window"]).select(*DOCUMENT, "start", "end", "items")


def _numbers_of_hit_words() -> Column:
    """The numbers of all words in the collected ``spans``, each once."""
    return F.array_distinct(F.flatten(F.transform(
        "spans", lambda span: F.sequence(span["start"], span["end"]))))


def find_contamination(docs: DataFrame, benchmark: DataFrame,
                       window_words: int = WINDOW_WORDS) -> DataFrame:
    """Documents of ``docs`` (``doc_id, text``) that hold a window of
    ``benchmark`` (``item_id, text``).

    Returns ``doc_id, _text_hash``, ``hit_words`` (the numbers of the words
    inside any such window, counting from 1) and ``items`` (the ids, as
    sorted text, of the items whose windows occur). Texts without a word,
    null ones included, match nothing. Items that share an id count as one,
    and an item without an id is found but not named. Rows that repeat both
    doc_id and text give one row. Other columns are ignored.
    """
    windows = saved(benchmark_windows(benchmark, window_words))
    if windows.isEmpty():
        return docs.limit(0).select("doc_id", F.xxhash64("text").alias("_text_hash"),
                                    F.array().cast("array<int>").alias("hit_words"),
                                    F.array().cast("array<string>").alias("items"))
    found = _found_windows(docs, windows).groupBy(*DOCUMENT).agg(
        F.collect_set(F.struct("start", "end")).alias("spans"),
        F.collect_set("items").alias("items"))
    return found.select(*DOCUMENT, _numbers_of_hit_words().alias("hit_words"),
                        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))


def _with_findings(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``doc``, each row of ``docs``, and ``found``, its row of ``found``; null
    if there is nothing in it."""
    return docs.select(F.struct(*docs.columns).alias("doc")).join(
        found.select(F.struct(*found.columns).alias("found")),
        F.expr("doc.doc_id <=> found.doc_id AND xxhash64(doc.text) = found._text_hash"), "left")


def report_contamination(docs: DataFrame, benchmark: DataFrame,
                         window_words: int = WINDOW_WORDS) -> DataFrame:
    """How much of each row of ``docs`` comes from ``benchmark``: ``doc_id,
    n_words, n_hit, n_items, items_sha256`` (of the comma-joined item ids) and
    ``contaminated``. Every row gives one row; see :func:`find_contamination`."""
    found = saved(find_contamination(docs, benchmark, window_words).select(
        *DOCUMENT, F.size("hit_words").alias("n_hit"), F.size("items").alias("n_items"),
        F.array_join("items", ",").alias("_items")).select(
            *DOCUMENT, "n_hit", "n_items", F.sha2("_items", 256).alias("items_sha256")))
    n_words = F.coalesce(F.regexp_count("doc.text", F.lit(f"{IN_WORDS}+")), F.lit(0))
    counted = _with_findings(docs.select("doc_id", "text"), broadcast_if_small(found))
    return counted.select(
        "doc.doc_id", n_words.cast("long").alias("n_words"),
        *(F.coalesce(f"found.{c}", F.lit(0)).cast("long").alias(c) for c in ("n_hit", "n_items")),
        F.coalesce("found.items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"),
        F.col("found").isNotNull().alias("contaminated"))


def remove_contamination(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = False,
                         window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the passages that come from ``benchmark``, or without
    the documents that hold one. All columns and all other rows are kept."""
    found = find_contamination(docs, benchmark, window_words).drop("items")
    joined = _with_findings(docs, found)
    if whole_documents:
        return joined.where("found IS NULL").select("doc.*")
    hit = F.col("found").isNotNull()
    # Each word with what stands before it, and the numbers of those that stay.
    words = F.regexp_extract_all("doc.text", F.lit(f"{BETWEEN_WORDS}*{IN_WORDS}+"), 0)
    split = with_fields_once(with_fields_once(joined, {"words": F.when(hit, words)}), {
        "kept": F.array_except(F.sequence(F.lit(1), F.size("words")), "found.hit_words")})
    text = F.when(hit, F.concat(
        F.array_join(F.transform("kept", lambda k: F.get("words", k - 1)), ""),
        F.regexp_extract("doc.text", f"{BETWEEN_WORDS}*$", 0))).otherwise(F.col("doc.text"))
    return split.select(*(text.alias(c) if c == "text" else F.col(f"doc.{c}")
                          for c in docs.columns))
