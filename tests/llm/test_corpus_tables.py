"""Decontamination, token alignment and vector clusters against brute force on
small invented rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from lakemart.llm import decontamination, token_alignment, trie_bpe, vector_clusters

PASSAGE = "One two, three four five six seven eight nine ten eleven twelve."
SHORT = "Élan vital 7"
LONG = "word " * 30_000

DOCS = [
    (1, f"Before it. {PASSAGE} After it.", "a"), (2, PASSAGE.upper(), "a"),
    (3, f"{PASSAGE}\n{PASSAGE} {SHORT}!", "b"), (4, "one two three four five six", None),
    (5, "an ÉLAN vital 7", "b"), (6, "an Élan-vital: 7 of", "b"), (7, None, "b"), (8, "", "b"),
    (9, " \n\t", "b"), (10, LONG + PASSAGE, "b"), (2, PASSAGE.upper(), "a"), (None, PASSAGE, "a"),
    (11, "eleven two three four five six seven eight nine ten", "a"),
]
ITEMS = [(10, PASSAGE), (9, f"x {PASSAGE}"), (7, SHORT), (7, SHORT), (5, ""), (4, None), (3, "?!"),
         (None, "one two three four five six seven eight nine ten")]


@pytest.fixture(scope="module")
def docs(spark):
    """``window`` and ``found`` are columns that nothing asks for."""
    return spark.createDataFrame([(*d, 1) for d in DOCS],
                                 "doc_id long, text string, window string, found int")


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                      re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_contamination(docs, items):
    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        size = min(10, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            windows[tuple(own[k:k + size])].add(item)
    for doc_id, text, *_ in docs:
        own, hit, found = words(text), set(), set()
        for window, holders in windows.items():
            for k in range(len(own)):
                if own[k] == window[0] and tuple(own[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= holders
        ids = sorted(str(i) for i in found if i is not None)
        yield (doc_id, len(own), len(hit), len(ids),
               hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit))


def by_text(rows):
    return sorted(map(tuple, rows), key=repr)


def test_contamination_equals_brute_force(docs, items):
    found = decontamination.report_contamination(docs, items)
    assert by_text(found.collect()) == by_text(brute_contamination(DOCS, ITEMS))


def test_many_broadcast_blocks_find_the_same(docs, items, monkeypatch):
    monkeypatch.setattr(decontamination, "MOST_HASHES", 2)
    found = decontamination.report_contamination(docs, items)
    assert by_text(found.collect()) == by_text(brute_contamination(DOCS, ITEMS))


def test_passages_or_whole_documents_go(docs, items):
    cleaned = decontamination.remove_contamination(docs, items)
    assert cleaned.columns == docs.columns and cleaned.count() == len(DOCS)
    texts = {r.doc_id: r.text for r in cleaned.collect()}
    assert texts[1] == "Before it. After it."
    assert texts[5] == "an" and texts[7] is None and texts[8] == "" and texts[9] == " \n\t"
    assert texts[4] == "one two three four five six"
    kept = decontamination.remove_contamination(docs, items, whole_documents=True)
    assert sorted(r.doc_id for r in kept.collect()) == [4, 7, 8, 9, 11]


def test_no_documents_or_no_items(docs, items):
    assert decontamination.report_contamination(docs.limit(0), items).count() == 0
    found = decontamination.report_contamination(docs, items.limit(0))
    assert found.where("NOT contaminated").count() == len(DOCS)


# ------------------------------------------------------------------- alignment

def brute_alignment(texts, byte_file, piece_file):
    """Walks both token lists of each text side by side."""
    first = Tokenizer.from_file(byte_file)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    letters = trie_bpe.byte_letters()

    def piece(k):
        name = second.id_to_piece(k)
        return bytes([int(name[1:-1], 16)]) if second.is_byte(k) else name.replace("▁", " ").encode()

    found, holders = [], Counter()
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spans = [[], []]
        for side, names in enumerate([[bytes(letters[c] for c in first.id_to_token(k)) for k in a],
                                      [piece(k) for k in b]]):
            if b"".join(names) != f" {text}".encode():
                a, b, spans = [], [], [[], []]
                break
            start = 0
            for name in names:
                spans[side].append((start, start + len(name)))
                start += len(name)
        links = [(x, y) for x, (s, e) in zip(a, spans[0]) for y, (t, f) in zip(b, spans[1])
                 if s < f and t < e]
        cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = [[[k for k, (s, e) in zip(ids, own) if low <= s and e <= high]
                   for ids, own in ((a, spans[0]), (b, spans[1]))]
                  for low, high in zip([0, *cuts], cuts)]
        holders.update(set(links))
        found.append((len(a), len(b), groups, links))
    most = defaultdict(int)
    for (a, _), n in holders.items():
        most[a] = max(most[a], n)
    for a, b, groups, links in found:
        joined = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        yield (a, b, len(groups), len(links), sum(holders[p] == most[p[0]] for p in links),
               sum(holders[p] for p in links),
               hashlib.sha256(joined.encode()).hexdigest() if groups else "")


ODD_TEXTS = [None, "", " ", "a", "a  b", " two  spaces ", "tab\tand\nline \n end", "▁ mark", "x▁y z",
             "<|endoftext|> <s> </s>", "don't we'll, it's", "é é 中文 😀 ﬁ ﷽", "\0 null", "12 345,6",
             "end.\n\n  Next", "a ̈b", "the cat sat on the mat " * 40]


def test_alignment_equals_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_LETTERS", 50)
    files = [trie_bpe.tokenizer_path(n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    texts = ODD_TEXTS + ODD_TEXTS[3:6]
    rows = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)],
                                 "doc_id long, text string, row int").repartition(3)
    path = str(tmp_path / "runs")
    token_alignment.write_alignments(rows, path, *files)
    found = sorted(map(tuple, token_alignment.score_documents(spark, path).collect()))
    assert found == [(k, *r) for k, r in enumerate(brute_alignment(texts, *files))]
    pairs = token_alignment.aligned_pairs(token_alignment.count_pairs(spark, path))
    assert pairs.groupBy("id_a", "id_b").count().where("count > 1").count() == 0
    assert pairs.where("best").select("id_a").distinct().count() == (
        pairs.select("id_a").distinct().count())


def test_alignment_of_no_documents(spark, tmp_path):
    files = [trie_bpe.tokenizer_path(n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    path = str(tmp_path / "runs")
    token_alignment.write_alignments(spark.createDataFrame([], "doc_id long, text string"), path,
                                     *files)
    assert token_alignment.score_documents(spark, path).count() == 0


def test_merging_adds_up_equal_pairs():
    runs = [(np.array([1, 5, 9]), np.array([2, 1, 1])), (np.array([5]), np.array([4])),
            (np.array([0, 9]), np.array([1, 7]))]
    pairs, counts = token_alignment._merge(runs)
    assert pairs.tolist() == [0, 1, 5, 9] and counts.tolist() == [1, 2, 5, 8]


# -------------------------------------------------------------------- clusters

def brute_clusters(rows, clusters, rounds=3):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in order[:clusters]]
    for step in range(rounds + 1):
        found = []
        for i, v in kept:
            apart = [sum((x - y) ** 2 for x, y in zip(v, c)) for c in centres]
            found.append((i, apart.index(min(apart)), min(apart)))
        for k in range(len(centres) if step < rounds else 0):
            own = [v for (_, v), f in zip(kept, found) if f[1] == k]
            if own:
                centres[k] = [sum(column) // len(own) for column in zip(*own)]
    return sorted(found), centres


def vectors():
    draw = np.random.default_rng(5)
    rows = [(k, draw.normal(k % 5, 2, 64).tolist()) for k in range(120)]
    rows += [(k + 200, rows[k][1]) for k in range(20)]  # Ties and copies.
    broken = [None, [], [1.0] * 63, [1.0] * 65, [None] + [1.0] * 63, [math.nan] + [1.0] * 63,
              [math.inf] + [1.0] * 63]
    return rows + [(k + 300, v) for k, v in enumerate(broken)] + [rows[3], (400, [-1000.5] * 64)]


def test_clusters_equal_brute_force(spark):
    rows = vectors()
    table = spark.createDataFrame([(*r, 0) for r in rows],
                                  "vec_id long, embedding array<double>, cluster int").repartition(3)
    found, centroids = vector_clusters.cluster_vectors(table)
    want, centres = brute_clusters(rows, 16)
    assert centroids == centres
    assert sorted(map(tuple, found.collect())) == want
    whole = vector_clusters.with_inertia(found, centroids).collect()
    assert {r.inertia for r in whole} == {sum(d for _, _, d in want)}
    assert all(r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster) for r in whole)


def test_fewer_vectors_than_clusters_and_none(spark):
    table = spark.createDataFrame(vectors()[:3], "vec_id long, embedding array<double>")
    found, centroids = vector_clusters.cluster_vectors(table)
    assert len(centroids) == 3 and {r.distance for r in found.collect()} == {0}
    found, centroids = vector_clusters.cluster_vectors(table.limit(0))
    assert centroids == [] and vector_clusters.with_inertia(found, centroids).count() == 0


def test_components_that_could_overflow_are_refused(spark):
    table = spark.createDataFrame([(1, [1e30] * 64)], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="exceeds"):
        vector_clusters.cluster_vectors(table)


def test_pipeline_keeps_a_long_line_of_the_same_words_in_another_order(spark):
    words = [f"word{k}" for k in range(6_000)]
    texts = [" ".join(words), " ".join(reversed(words))]
    docs = spark.createDataFrame([(k, t, "en", "web", len(t)) for k, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "").orderBy("doc_id").collect()
    assert [r.text for r in kept] == texts
