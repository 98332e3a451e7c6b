"""Language of a text in two steps: its family, then the language within it.

A text becomes counts of letter runs of one to three code points, hashed into
a fixed number of features. Linear support vector machines, one for each pair
of classes, first choose the language family. Those for the pairs of closely
related languages inside that family then choose the language.

All labelled documents are learned from, whatever their number. They are dealt
into samples, each sample gives machines of its own, and their weights are
averaged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.frames import map_batches, saved

UNDETERMINED = "und"
# Families of closely related languages by ISO 639-1 code; any other language
# is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
}
SAMPLE_DOCUMENTS = 1000  # Documents in each of the samples that are learned from.
LEAST_OF_LANGUAGE = 20  # A rare language's documents join several samples to reach this.
EXCERPTS = 2  # Short runs of words learned from besides each whole document.
FEATURES = 1 << 12
BLOCK = 1 << 20
LETTER = regex.compile(r"\p{L}")
PASSES = 10
PENALTY = 10.0
TOLERANCE = 0.05  # Documents whose margin is this close to its best value are passed over.
UNIT = 1 << 20  # Weights are added up in whole units, so that their order does not matter.


def features(text: str) -> np.ndarray:
    """Unit-length square roots of the counts of hashed letter runs."""
    counts = np.zeros(FEATURES)
    text = f" {text.lower()} "
    for start in range(0, len(text), BLOCK):
        piece = text[start:start + BLOCK + 2].encode("utf-32-le", "surrogatepass")
        points = np.frombuffer(piece, "<u4").copy()
        points[points < ord("a")] = ord(" ")
        run = points[:0]
        for size in (1, 2, 3):
            run = (points[size - 1:] + run[:len(points) - size + 1] * np.uint32(31337)
                   if size > 1 else points)
            slot = (run * np.uint32(2654435761) + np.uint32(size * 97)) >> np.uint32(20)
            counts += np.bincount(slot, minlength=FEATURES)
    counts = np.sqrt(counts)
    return counts / np.linalg.norm(counts)


def _excerpts(text: str) -> list[str]:
    """The text and short runs of its words, evenly spaced and of rising length."""
    words = text.split()
    starts = [len(words) * (k + 1) // (EXCERPTS + 1) for k in range(EXCERPTS)]
    return [text, *(" ".join(words[s:s + 3 + 5 * k]) for k, s in enumerate(starts))]


def linear_svm(rows: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by
    dual coordinate descent."""
    weights, dual, own = np.zeros(rows.shape[1], rows.dtype), np.zeros(len(rows)), 0.5 / PENALTY
    norms = (rows ** 2).sum(axis=1) + own
    order = np.random.default_rng(0)
    for _ in range(PASSES):
        slopes = signs * (rows @ weights) - 1 + dual * own
        moving = np.flatnonzero((slopes < -TOLERANCE) | (slopes > TOLERANCE) & (dual > 0))
        if not len(moving):
            break
        for k in order.permutation(moving):
            slope = signs[k] * (rows[k] @ weights) - 1 + dual[k] * own
            moved = max(0.0, dual[k] - slope / norms[k])
            if moved != dual[k]:
                weights += rows.dtype.type((moved - dual[k]) * signs[k]) * rows[k]
                dual[k] = moved
    return weights


class OneVersusOne:
    """A linear support vector machine for each pair of classes."""

    def __init__(self, classes: set[str]) -> None:
        self.classes = sorted(classes)
        self.pairs = list(combinations(range(len(self.classes)), 2))
        self.weights = np.zeros((FEATURES, len(self.pairs)))

    def learned(self, rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """For each pair, the weights in units and a 1; zeros if a class has no row."""
        found = np.zeros((len(self.pairs), FEATURES + 1), np.int64)
        for number, (a, b) in enumerate(self.pairs):
            first, second = labels == self.classes[a], labels == self.classes[b]
            if first.any() and second.any():
                here = first | second
                weights = linear_svm(rows[here], np.where(first[here], 1.0, -1.0))
                found[number] = [*np.rint(weights * float(UNIT)).astype(np.int64), 1]
        return found

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best class of each row, and its mean share in its pairs."""
        if not self.pairs:
            return np.zeros(len(rows), np.int64), np.ones(len(rows))
        share = 1 / (1 + np.exp(-4 * (rows @ self.weights)))
        total = np.zeros((len(rows), len(self.classes)))
        for column, (a, b) in enumerate(self.pairs):
            total[:, a] += share[:, column]
            total[:, b] += 1 - share[:, column]
        best = total.argmax(axis=1)
        return best, total[np.arange(len(rows)), best] / (len(self.classes) - 1)


class LanguageModel:
    def __init__(self, languages: list[str]) -> None:
        family = {code: name for name, codes in FAMILIES.items() for code in codes}
        self.families = {code: family.get(code, code) for code in languages}
        self.family = OneVersusOne(set(self.families.values()))
        self.within = [OneVersusOne({c for c in languages if self.families[c] == f})
                       for f in self.family.classes]

    def learned(self, pairs: list[tuple[str, str]]) -> np.ndarray:
        """What all pairs of classes learn from one sample of ``(language, text)``."""
        parts = [(lang, part) for lang, text in sorted(pairs) for part in _excerpts(text)
                 if LETTER.search(part)]
        rows = np.stack([features(part).astype(np.float32) for _, part in parts])
        languages = np.array([lang for lang, _ in parts], object)
        families = np.array([self.families[lang] for lang in languages], object)
        return np.concatenate([self.family.learned(rows, families),
                               *(model.learned(rows, languages) for model in self.within)])

    def average(self, total: np.ndarray) -> None:
        """Set the weights to the mean of all samples, given the sum of ``learned``."""
        weights = (total[:, :-1] / (np.maximum(total[:, -1:], 1) * float(UNIT))).T
        start = 0
        for model in (self.family, *self.within):
            model.weights = weights[:, start:start + len(model.pairs)]
            start += len(model.pairs)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and a score from 0 to 1."""
        found, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        known = np.array([k for k, t in enumerate(texts) if t and LETTER.search(t)], np.int64)
        if not self.family.classes or not len(known):
            return found, scores
        rows = np.stack([features(texts[k]) for k in known])
        families, family_scores = self.family.predict(rows)
        for number, model in enumerate(self.within):
            here = families == number
            best, share = model.predict(rows[here])
            scores[known[here]] = share * family_scores[here]
            for k, b in zip(known[here], best):
                found[k] = model.classes[b]
        return found, scores


def learn(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """A model learned from all rows of ``labelled`` (``text, lang``), in samples
    of about ``sample_documents``. Rows are dealt by a hash of their text, so the
    same rows in any layout give the same model; copies count once. Null
    languages and texts without a letter are left out; with no row left, every
    text is undetermined."""
    usable = labelled.select("text", "lang").where(r"lang IS NOT NULL AND text RLIKE '\\p{L}'")
    counts = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    languages = sorted(counts)
    model = LanguageModel(languages)
    if len(languages) < 2:
        return model
    samples = -(-sum(counts.values()) // sample_documents)
    joined = F.element_at(F.create_map(*(F.lit(x) for lang in languages for x in (
        lang, min(samples, -(-LEAST_OF_LANGUAGE * samples // counts[lang]))))), F.col("lang"))
    turn = F.explode(F.sequence(F.lit(1), joined)).alias("turn")
    dealt = (usable.select("text", "lang", turn)
             .groupBy(F.pmod(F.xxhash64("text", "lang") + F.col("turn"), F.lit(samples)).alias("sample"))
             .agg(F.collect_set(F.struct("lang", "text")).alias("pairs")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blank, total = LanguageModel(languages), 0
        for batch in batches:
            for pairs in batch.column("pairs"):
                total = total + blank.learned([(p["lang"], p["text"]) for p in pairs.as_py()])
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    totals = saved(dealt.select("pairs").mapInArrow(run, "total binary")).rdd.map(
        lambda row: np.frombuffer(row.total, np.int64))
    model.average(totals.treeReduce(np.add).reshape(-1, FEATURES + 1))
    return model


def predict_languages(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``lang_pred`` and ``score``.

    Only the text is looked at. Null texts and texts without a letter are
    ``und`` with score 0. Each row gives one row, in any order.
    """
    carried = docs.select(*keep, F.col("text").alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in carried.schema
                       if f.name != "_text")
    shared: Callable = docs.sparkSession.sparkContext.broadcast(model)

    def convert(batch: pa.RecordBatch) -> dict[str, object]:
        found, scores = shared.value.predict(batch.column("_text").to_pylist())
        return {name: batch.column(name) for name in keep} | {"lang_pred": found, "score": scores}

    return map_batches(carried, f"{schema}, lang_pred string, score double", convert)
