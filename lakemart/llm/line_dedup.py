"""Fuzzy line deduplication over a corpus, in DataFrame operations only.

Lines are normalised to lower-case words. Equal ones share a hash. For lines
that differ slightly, the words of each are put in ``ORDERS`` random orders.
The more words two lines share, the more often the same word comes first in
both. Each key of a line holds three of its first words, and lines that share a
key are compared by edit similarity, in words. Connected lines form a group,
and only its first line in the corpus stays.

Nearly all lines with one changed word share a key. Of long lines that are just
80 % alike, some don't.

Lines of fewer than five words take part as exact repeats only: with one of
so few words changed, two lines are less than 80 % alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.components import connected_components
from lakemart.llm.frames import broadcast_if_small, saved

NOT_WORD = r"[^\p{L}\p{N}]++"
FUZZY_WORDS = 5
# An order sorts words by their hashes, rotated by its number times ``TURN`` bits.
ORDERS, TURN = 16, 4
# Which orders make a key, counted from its first; no two keys share two orders.
KEY_ORDERS = (0, 1, 4)
# Words of at most so many letters come last in lines of more than so many words. The
# limit differs a little by order, so that lines on both sides of one still share keys.
SHORT, LAST_FROM = 4, 16
# Each word of a line sets one bit of so many numbers. Bits that only one of two lines has
# stand for as many edits at least.
MARKS = [f"marks{k}" for k in range(4)]
ABOUT = ["size", *MARKS]
LEAST_SIMILARITY = 0.8
LETTERS, FIRST_LETTER = 0x5000, 0x3400  # A range of code points without gaps.

FILTER_ROWS = 1 << 16
DOCUMENT = ["doc_id", "_text_hash"]
PLACE = "xxhash64(_text_hash, line)"  # Names a line's place in a single number.


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _first_word(order: int) -> Column:
    """The least of a group's ``word_hash`` in the order of this number. In
    lines of enough words, short words come last: most are common, and lines
    that share only those are not alike."""
    turn, least = order * TURN, -(1 << 63)
    turned = F.shiftleft("word_hash", turn).bitwiseOR(F.shiftrightunsigned("word_hash", 64 - turn))
    last = F.col("short") & (F.col("size") > LAST_FROM + 2 * order)
    value = turned if turn else F.col("word_hash")
    return F.min(F.when(last, value.bitwiseAND(F.lit(~least))).otherwise(
        value.bitwiseOR(F.lit(least)))).alias(f"_first{order}")


def _with(df: DataFrame, keep: list[str], **values: Column) -> DataFrame:
    """``keep`` and ``values``, each computed once a row. Spark would otherwise
    compute them again for every row that a later ``explode`` makes of it."""
    row = F.struct(*(v.alias(k) for k, v in values.items()))
    return df.select(*keep, F.explode(F.array(row)).alias("_row")).select(*keep, "_row.*")


def _raw_lines(docs: DataFrame) -> DataFrame:
    return (_with(docs, ["doc_id"], _text_hash=F.xxhash64("text"), lines=F.split("text", "\n"))
            .select(*DOCUMENT, F.posexplode("lines").alias("line", "raw")))


def _words(line: str) -> Column:
    return F.array_remove(F.split(F.lower(line), NOT_WORD), "")


def _split_lines(docs: DataFrame, **more: Column) -> DataFrame:
    """Every line: its document, number, the hash and number of its words, and ``more``."""
    lines = _raw_lines(docs).select(*DOCUMENT, "line", _words("raw").alias("words"))
    return _with(lines, [*DOCUMENT, "line"], hash=F.xxhash64("words"), size=F.size("words"), **more)


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """``hash, place``, the columns ``ABOUT`` and the ``keys`` of every distinct
    line that is long enough to have some. ``place`` is one of its places."""
    bit = F.expr("shiftleft(1L, cast(shiftrightunsigned(word_hash, 2) & 63 AS int))")
    own = [F.when(F.col("word_hash").bitwiseAND(F.lit(3)) == k, bit).otherwise(F.lit(0)).alias(name)
           for k, name in enumerate(MARKS)]
    line = ["hash", "size", F.expr(PLACE).alias("place")]
    words = (_split_lines(docs, words=F.col("words")).where(F.col("size") >= FUZZY_WORDS)
             .select(*line, F.explode("words").alias("word"))
             .select("hash", "size", "place", F.xxhash64("word").alias("word_hash"),
                     (F.length("word") <= SHORT).alias("short")).select("*", *own))
    keys = [F.xxhash64(F.lit(k), *(f"_first{(k + step) % ORDERS}" for step in KEY_ORDERS))
            for k in range(ORDERS)]
    # Copies of a line have the same words, so they merge before they are shuffled.
    return saved(words.groupBy("hash", "size").agg(
        F.min("place").alias("place"), *map(_first_word, range(ORDERS)),
        *(F.bit_or(name).alias(name) for name in MARKS))
        .select("hash", "place", *ABOUT, F.array(*keys).alias("keys")))


def _may_be_alike(a: str, b: str) -> Column:
    """False only if the words of the lines ``a`` and ``b`` (prefixes of the
    columns ``ABOUT``) need more edits than alike lines have."""
    def only(x: str, y: str) -> str:
        return " + ".join(f"bit_count({x}{m} & ~{y}{m})" for m in MARKS)

    return F.expr(f"greatest({only(a, b)}, {only(b, a)}, abs({a}size - {b}size)) <= "
                  f"greatest({a}size, {b}size) * {1 - LEAST_SIMILARITY:.6f}")


def _letters(words: Column) -> Column:
    """A text with one letter for each of ``words``, so that edits can be
    counted in words. The letter is one of ``LETTERS``, by the word's hash."""
    codes = F.transform(words, lambda w: F.lpad(
        F.hex(F.pmod(F.xxhash64(w), F.lit(LETTERS)) + FIRST_LETTER), 4, "0"))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-16BE")


def _line_texts(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``hash, words``: the words of the line at each of ``places``
    (``place, hash``), a letter for each.

    A broadcast bitmap first drops most other lines. It has at most
    ``FILTER_ROWS`` numbers, whatever the size of ``places``."""
    slot = F.expr(f"pmod(place, {FILTER_ROWS})")
    bit = F.expr("shiftleft(1L, cast(shiftrightunsigned(place, 32) & 63 AS int))")
    bitmap = places.groupBy(slot.alias("_slot")).agg(F.bit_or(bit).alias("_bits"))
    return (_raw_lines(docs).select("raw", F.expr(PLACE).alias("place"))
            .join(F.broadcast(bitmap), slot == F.col("_slot"))
            .where(F.col("_bits").bitwiseAND(bit) != 0)
            .join(places, "place")
            .groupBy("hash").agg(F.min("raw").alias("raw"))
            .select("hash", _letters(_words("raw")).alias("words")))


def _alike(a: str, b: str) -> Column:
    """Whether two lines, a letter for each word, reach the least similarity.
    The time for edits grows with the square of the length, the memory with it."""
    most = f"cast(greatest(length({a}), length({b})) * {1 - LEAST_SIMILARITY:.6f} AS int)"
    return F.expr(f"levenshtein({a}, {b}, {most}) >= 0")


def _alike_pairs(docs: DataFrame, lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a, b``: hashes of ``lines``) whose texts are alike."""
    pairs = saved(pairs.distinct())
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("hash")).distinct()
    texts = saved(_line_texts(docs, saved(lines.join(wanted, "hash").select("place", "hash"))))
    return saved(pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
                 .where(_alike("text_a", "text_b")).select("a", "b"))


def _links(docs: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of hashes of lines that connect all lines that are alike.

    Lines that share a key are first compared with one of them, which links
    most copies of a line without pairing them all. Then only those that are
    not connected yet are paired. Most keys belong to one line alone, so keys
    travel with no more than the line's hash until those are gone."""
    distinct = _distinct_lines(docs)
    keyed = distinct.select("hash", F.explode("keys").alias("key"))
    ones = saved(keyed.groupBy("key").agg(F.min("hash").alias("one"), F.count(F.lit(1)).alias("n"))
                 .where("n > 1"))
    keyed = saved(keyed.join(broadcast_if_small(ones), "key"))
    about = distinct.select("hash", *ABOUT)
    first = about.toDF("a", *(f"a_{c}" for c in ABOUT))
    second = about.toDF("b", *(f"b_{c}" for c in ABOUT))
    links = _alike_pairs(docs, distinct, keyed.where("one < hash")
                         .select(F.col("one").alias("a"), F.col("hash").alias("b")).distinct()
                         .join(first, "a").join(second, "b").where(_may_be_alike("a_", "b_"))
                         .select("a", "b"))
    groups = saved(connected_components(links))
    # Where only two lines share a key, they have been compared.
    keyed = (keyed.where("n > 2").join(groups, F.col("hash") == F.col("node"), "left")
             .select("key", "one", "hash", F.coalesce("component", "hash").alias("label"))
             .join(groups.toDF("one", "one_label"), "one", "left")
             .select("key", "hash", "label", F.coalesce("one_label", "one").alias("one_label")))
    keyed = saved(keyed.join(about, "hash"))
    # Of two lines in different groups, one at least is not in that of ``one``. If
    # neither is, they meet in both orders, of which one is enough.
    others = keyed.where("label <> one_label")
    apart = (others.alias("x").join(keyed.alias("y"), "key")
             .where(_may_be_alike("x.", "y.") & F.expr(
                 "x.label <> y.label AND (x.hash < y.hash OR y.label = y.one_label)"))
             .select(F.least("x.hash", "y.hash").alias("a"), F.greatest("x.hash", "y.hash").alias("b")))
    return links.union(_alike_pairs(docs, distinct, apart))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, _text_hash, lines``: for each document with lines that repeat
    an earlier one of the corpus, their numbers in order. Documents come in
    the order of their ids."""
    groups = connected_components(_links(docs)).withColumnRenamed("node", "hash")
    lines = saved(_split_lines(docs).where("size > 0").drop("size"))
    place = F.struct(*DOCUMENT, "line")
    by_hash = (lines.groupBy("hash").agg(F.min(place).alias("place"), F.count(F.lit(1)).alias("n"))
               .join(groups, "hash", "left")
               .withColumn("component", F.coalesce("component", "hash")))
    firsts = by_hash.groupBy("component").agg(F.min("place").alias("first"), F.sum("n").alias("all"))
    repeated = by_hash.join(firsts.where("all > 1"), "component").select("hash", "first")
    return saved(lines.join(repeated, "hash").where(place != F.col("first"))
                 .groupBy(*DOCUMENT).agg(F.sort_array(F.collect_set("line")).alias("lines")))


def _without(text: str, dropped: str) -> Column:
    """``text`` without the lines numbered in the sorted array ``dropped``."""
    def kept(lines: Column) -> Column:
        ends = F.concat(F.col(dropped), F.array(F.size(lines)))
        return _bound(ends, lambda e: F.flatten(F.transform(e, lambda end, k: _bound(
            F.coalesce(F.get(e, k - 1) + 1, F.lit(0)),
            lambda start: F.slice(lines, start + 1, end - start)))))

    return F.array_join(_bound(F.split(text, "\n"), kept), "\n")


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with every line dropped that repeats or nearly repeats an
    earlier line of the corpus, and ``dropped_lines``, how many those were.

    ``docs`` needs ``doc_id`` and ``text``; all its columns are kept, but for an
    earlier ``dropped_lines``. Lines
    without a letter or digit always stay, and a text all of whose lines are
    dropped becomes empty. Null texts stay null. Rows that repeat both doc_id
    and text count as one document, so each keeps the same lines.
    """
    # Inside a struct, the columns of ``docs`` can have any names.
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash"))
    repeats = repeated_lines(docs.select("doc_id", "text")).select(
        F.col("doc_id").alias("id"), F.col("_text_hash").alias("hash"), "lines")
    joined = keyed.join(repeats, F.expr("row.doc_id <=> id AND text_hash = hash"), "left")
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(
        _without("row.text", "lines"))
    return joined.select(
        *((text if c == "text" else F.col(f"row.`{c}`")).alias(c)
          for c in docs.columns if c != "dropped_lines"),
        F.coalesce(F.size("lines"), F.lit(0)).alias("dropped_lines"))
