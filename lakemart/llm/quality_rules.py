"""Quality rules: plain limits, then robust multivariate outliers.

Each text is measured natively: words, symbols, repeated lines and repeated
passages. Texts inside the plain limits are compared with others of the same
language and source. Their measures become a vector of transformed shares.
For each group, concentration steps search the half-or-more of its texts with
the smallest covariance determinant: take the nearest texts, estimate centre
and covariance from them, and repeat. Texts too far from the centre, by the
Mahalanobis distance under that estimate, are rejected. Extreme texts can't
hide each other, because they don't take part in the estimate.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.frames import broadcast_if_small, saved

SPACES = r"[\x20\x09-\x0D]+"
HAS_WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

# Added to a text before its shares are taken, so that a short text doesn't
# stand out by chance: so many words of this average length.
TYPICAL_WORDS, TYPICAL_LENGTH = 30, 5.0
# Least standard deviation of each measure; smaller differences are no fault.
LEAST_SPREAD = {"length": 0.08, "symbols": 0.04, "lines": 0.06, "repeats": 0.12}
CENTRAL_SHARE = 0.75
# Makes the covariance of the central three quarters of normal data in four
# dimensions that of all of it.
CONSISTENCY = 1.485
MOST_DISTANCE = 30.0  # Squared; normal data exceeds it once in 200,000.
STEPS = 6

GROUP = ["lang", "source"]
MEASURES = list(LEAST_SPREAD)
PAIRS = list(combinations_with_replacement(range(len(MEASURES)), 2))


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in a five-word window found twice or more."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    starts = F.when(F.size(words) >= WINDOW_WORDS,
                    F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)).otherwise(
                        F.array().cast("array<int>"))
    windows = _bound(hashes, lambda h: F.transform(starts, lambda k: F.xxhash64(
        *(F.get(h, k + j) for j in range(WINDOW_WORDS)))))

    def repeated(sorted_windows: Column) -> Column:
        same = lambda a, k: F.coalesce(F.get(sorted_windows, k)["h"] == a["h"], F.lit(False))
        return F.transform(F.filter(sorted_windows, lambda a, k: same(a, k - 1) | same(a, k + 1)),
                           lambda a: a["k"])

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        start = F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("total"))
        return F.aggregate(F.sort_array(_bound(placed, repeated)), start, lambda a, k: F.struct(
            k.alias("last"), (a["total"] + F.least(F.lit(WINDOW_WORDS), k - a["last"]))
            .alias("total")), lambda a: a["total"])

    return _bound(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0))
                  .otherwise(covered(w)))


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the measures of each text."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(HAS_WORD))
    return (docs.select("doc_id", *GROUP, F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"),
                        _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
                        .alias("n_dup_lines"),
                        _bound(F.array_remove(F.split(text, SPACES), ""), lambda w: F.struct(
                            F.size(w).alias("n_words"),
                            F.length(F.array_join(w, "")).alias("word_chars"),
                            repeated_words(w).alias("n_repeat_words"))).alias("w"))
            .select("doc_id", *GROUP, *(F.col(c).cast("bigint").alias(c.removeprefix("w."))
                                        for c in ("w.n_words", "w.word_chars", "n_symbols",
                                                  "n_dup_lines", "w.n_repeat_words"))))


def _vectors(measured: DataFrame) -> DataFrame:
    words = F.col("n_words") + TYPICAL_WORDS
    chars = F.col("word_chars") + TYPICAL_WORDS * TYPICAL_LENGTH
    return measured.withColumns({
        "length": F.log(chars / words), "symbols": F.sqrt(F.col("n_symbols") / chars),
        "lines": F.sqrt(F.col("n_dup_lines") / words),
        "repeats": F.sqrt(F.col("n_repeat_words") / words)})


def _distance() -> Column:
    """The squared Mahalanobis distance of a row's measures from its group's
    ``centre`` under ``factor``, the lower triangle of its covariance's
    Cholesky factor, row by row."""
    scaled: list[Column] = []
    for i, name in enumerate(MEASURES):
        rest = F.col(name) - F.col("centre")[i]
        for j in range(i):
            rest = rest - F.col("factor")[i * (i + 1) // 2 + j] * F.col(f"_z{j}")
        scaled.append(rest / F.col("factor")[i * (i + 1) // 2 + i])
    return scaled


def _with_distance(rows: DataFrame) -> DataFrame:
    for i, value in enumerate(_distance()):
        rows = rows.withColumn(f"_z{i}", value)
    squares = reduce(Column.__add__, (F.col(f"_z{i}") ** 2 for i in range(len(MEASURES))))
    return rows.withColumn("distance", squares).drop(*(f"_z{i}" for i in range(len(MEASURES))))


def _estimates(rows: DataFrame) -> DataFrame:
    """Centre, Cholesky factor and log determinant of each group of ``rows``."""
    moments = rows.groupBy(*GROUP).agg(
        F.array(*map(F.avg, MEASURES)).alias("centre"),
        *(F.covar_pop(MEASURES[i], MEASURES[j]).alias(f"_c{i}{j}") for i, j in PAIRS))
    factor: list[str] = []
    for i, name in enumerate(MEASURES):
        for j in range(i + 1):
            value = CONSISTENCY * F.col(f"_c{j}{i}") + (LEAST_SPREAD[name] ** 2 if i == j else 0)
            for k in range(j):
                value = value - F.col(f"_l{i}{k}") * F.col(f"_l{j}{k}")
            moments = moments.withColumn(
                f"_l{i}{j}", F.sqrt(value) if i == j else value / F.col(f"_l{j}{j}"))
            factor.append(f"_l{i}{j}")
    volume = reduce(Column.__add__, (F.log(f"_l{i}{i}") for i in range(len(MEASURES))))
    return moments.select(*GROUP, "centre", F.array(*factor).alias("factor"),
                          volume.alias("volume"))


def _joined(rows: DataFrame, groups: DataFrame) -> DataFrame:
    other = groups.withColumnsRenamed({c: f"_{c}" for c in GROUP})
    same = reduce(Column.__and__, (rows[c].eqNullSafe(other[f"_{c}"]) for c in GROUP))
    return rows.join(other, same).drop(*(f"_{c}" for c in GROUP))


def central_estimates(vectors: DataFrame) -> DataFrame:
    """The smallest-determinant estimate of each language and source.

    The search starts from medians and least spreads, which outliers can't
    move far, and ends when no group's determinant falls any more.
    """
    diagonal = [LEAST_SPREAD[MEASURES[i]] if i == j else 0.0
                for i in range(len(MEASURES)) for j in range(i + 1)]
    best = saved(vectors.groupBy(*GROUP).agg(
        F.array(*(F.percentile_approx(c, 0.5) for c in MEASURES)).alias("centre"))
        .withColumns({"factor": F.array(*map(F.lit, diagonal)), "volume": F.lit(float("inf"))}))
    for _ in range(STEPS):
        near = _with_distance(_joined(vectors, broadcast_if_small(best)))
        limits = near.groupBy(*GROUP).agg(
            F.percentile_approx("distance", CENTRAL_SHARE).alias("limit"))
        central = _joined(near.drop("centre", "factor", "volume"), broadcast_if_small(saved(limits)))
        found = _estimates(central.where("distance <= limit"))
        old = best.select(*GROUP, *(F.col(c).alias(f"old_{c}")
                                    for c in ("centre", "factor", "volume")))
        better = F.col("volume") < F.col("old_volume") - 1e-6
        best = saved(_joined(found, old).select(*GROUP, better.alias("better"), *(
            F.when(better, F.col(c)).otherwise(F.col(f"old_{c}")).alias(c)
            for c in ("centre", "factor", "volume"))))
        if best.where("better").isEmpty():
            break
        best = best.drop("better")
    return best.select(*GROUP, "centre", "factor")


def judge_quality(docs: DataFrame) -> DataFrame:
    """Judge every text of ``docs`` (``doc_id, text, lang, source``).

    Returns ``doc_id``, the measures ``n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words``, ``base_failed`` (too few words, or too many
    in repeated passages), ``kept`` and ``distance`` (squared; null if
    base_failed). Null texts have no words and fail. Null languages and
    sources form groups like any other. A group of a few texts is judged by
    the least spreads around its own centre. Each row gives one row, and
    other columns are ignored.
    """
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    vectors = _vectors(saved(text_measures(docs).withColumn("base_failed", failed)))
    measures = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                "base_failed"]
    passed = vectors.where("NOT base_failed")
    judged = _with_distance(_joined(passed, broadcast_if_small(saved(central_estimates(passed)))))
    return judged.select(*measures, (F.col("distance") <= MOST_DISTANCE).alias("kept"),
                         "distance").union(
        vectors.where("base_failed").select(*measures, F.lit(False), F.lit(None).cast("double")))
