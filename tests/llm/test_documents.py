"""Operators on document texts against brute force on small invented rows."""

from __future__ import annotations

import base64
import gzip
import random
import re
import string
import time
import zlib
from itertools import combinations, groupby

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lakemart.llm import (
    frames,
    language_id,
    line_dedup,
    mixing,
    near_duplicates,
    quality_rules,
    secret_scan,
    token_files,
    trie_bpe,
    winnowing,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars string, key int"
WORDS = "the cat sat on a mat while rain fell over hills and every bird was quiet".split()


def texts() -> list[str | None]:
    draw = np.random.default_rng(3)
    long = [" ".join(draw.choice(WORDS, 60)) for _ in range(12)]
    near = [long[0].replace("cat", "dog", 1), long[0] + " end", long[1].upper()]
    odd = [None, "", " \n\t ", "one", "two words", "ends here.\n\nends here.", "é" * 40,
           "word " * 3000, "# ** $$ %% | <a> && # ** $$ %% | <b> && ##"]
    return long + near + odd + long[:2] + [None]


@pytest.fixture(scope="module")
def docs(spark):
    """Invented documents: copies, near copies, odd texts, a repeated row and a
    row without an id; ``n_chars`` and ``key`` are columns nothing asks for."""
    rows = [(k, t, "xx", ["a", "b", None][k % 3], "?", 1) for k, t in enumerate(texts())]
    return spark.createDataFrame(rows + [rows[0], (None, "no id here", None, "a", None, None)],
                                 SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def brute_print(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(docs):
    rows = [(r.doc_id, brute_print(r.text)) for r in docs.collect()]
    group = {p: p for _, p in rows}

    def top(p):
        return p if group[p] == p else top(group[p])

    for a, b in combinations(set(group), 2):
        if (a ^ b).bit_count() <= 2:
            group[top(a)] = top(b)
    smallest = {}
    for doc_id, p in rows:
        if doc_id is not None:
            smallest[top(p)] = min(doc_id, smallest.get(top(p), doc_id))
    want = sorted(((d if d is not None else -1), f"{p:016x}", smallest.get(top(p), -1))
                  for d, p in rows)
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert want == sorted((-1 if r.doc_id is None else r.doc_id, r.fingerprint,
                           -1 if r.component_id is None else r.component_id) for r in found)


def test_one_row_of_each_group_stays(docs):
    kept = near_duplicates.one_per_group(docs)
    assert kept.columns == docs.columns
    groups = near_duplicates.near_duplicate_groups(docs).select("component_id").distinct()
    assert kept.count() == groups.count()


@pytest.mark.parametrize("bits", [1, 2, 3, 5])
def test_all_near_fingerprints_are_linked(spark, bits):
    draw = np.random.default_rng(bits)
    base = draw.integers(-2**63, 2**63, 8, dtype=np.int64)
    prints = {int(b) for b in base}
    for b in base:
        for _ in range(12):
            flips = draw.choice(63, draw.integers(1, 7), replace=False)
            prints.add(int(b) ^ sum(1 << int(k) for k in flips))
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = {frozenset((r.a, r.b)) for r in
             near_duplicates.fingerprint_links(frame, bits).collect()}
    assert found == {frozenset(p) for p in combinations(prints, 2)
                     if ((p[0] ^ p[1]) & (2**64 - 1)).bit_count() <= bits}


def test_encoding_equals_the_library_and_files_read_back(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = trie_bpe.tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    want = {r.doc_id: library.encode(r.text or "", add_special_tokens=False).ids
            for r in docs.collect()}
    for r in trie_bpe.encode_and_decode(docs, path).collect():
        assert r.ids == want[r.doc_id]
        assert r.decoded == library.decode(r.ids, skip_special_tokens=False)
    token_files.write_token_files(docs, str(tmp_path / "ids"), path, end_id=1, parts=3)
    tokens = token_files.read_token_files(spark, str(tmp_path / "ids"))
    rows = sorted(tokens.collect(), key=lambda r: r.start)
    assert [r.start for r in rows] == list(np.cumsum([0, *(len(r.ids) for r in rows)])[:-1])
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in rows),
                                              key=lambda d: -1 if d is None else d)
    assert all(r.ids == [*want[r.doc_id], 1] for r in rows)
    sums = {r.doc_id: r.ids_crc32 for r in token_files.token_checksums(tokens).collect()}
    assert sums == {d: zlib.crc32(np.array([*i, 1], "<u4").tobytes()) for d, i in want.items()}


def test_special_tokens_and_unusual_letters_are_encoded_as_the_library_does():
    from tokenizers import Tokenizer

    path = trie_bpe.tokenizer_path("word_bpe_49k.json")
    library, samples = Tokenizer.from_file(path), [
        "a<|endoftext|>B", "ΣΑΣ İstanbul ﬁn Å é", "don't IT'S 12½ 👩‍🔬", "x\x1cy\x85z"]
    for encoder in (trie_bpe.TrieEncoder(path), token_files.LibraryEncoder(path)):
        ids = trie_bpe.WordIds(encoder.encode_words).encode([s.encode() for s in samples])
        assert [i.tolist() for i in ids] == [
            library.encode(s, add_special_tokens=False).ids for s in samples]


def test_mix_reaches_targets_and_repeats(docs, spark):
    draw = np.random.default_rng(5)
    many = spark.createDataFrame(
        [(k, " ".join(["w"] * int(draw.integers(1, 90))), "abc"[k % 3]) for k in range(900)]
        + [(None, None, None)], "doc_id long, text string, source string")
    rows = mixing.take_documents(many, [3, 1, 2]).collect()
    for source in "abc":
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) < 5
        assert own[0].target <= 2 * own[0].source_size
    assert max(r.copies for r in rows) <= 2
    assert sorted(map(str, rows)) == sorted(map(str, mixing.take_documents(
        many.repartition(5), [3, 1, 2]).collect()))
    assert mixing.mixed_documents(docs, [1]).columns == docs.columns


def test_winnowing_keeps_the_rightmost_minimum_of_each_window(docs):
    text = "".join(t or "" for t in texts()[:3])
    hashes = winnowing._gram_hashes(np.frombuffer(text.encode("utf-32-le"), "<u4")
                                    .astype(np.uint64) + 1).tolist()
    kept = set()
    for k in range(len(hashes) - winnowing.WINDOW + 1):
        window = hashes[k:k + winnowing.WINDOW]
        kept.add(k + max(j for j, h in enumerate(window) if h == min(window)))
    assert winnowing.fingerprint(text).positions.tolist() == sorted(kept)
    rows = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    order = sorted(((r.doc_id, r.text or "") for r in rows.collect()), reverse=True)
    found = {r.doc_id: r for r in winnowing.compare_with_edited(rows, ranges=4).collect()}
    assert len(found) == len(order)
    for (doc_id, own), (_, after) in zip(order, order[1:] + order[:1]):
        cut = len(own) // 3
        assert found[doc_id].edited == own[:len(own) - cut] + after[:cut]


def test_secrets_under_layers_are_found_in_place():
    secret = "token=abcdefghij0123456789"  # Made up for this test.
    layers = [secret, "%74oken%3Dabcdefghij0123456789",
              base64.b64encode(secret.encode()).decode(),
              base64.b64encode(base64.b64encode(secret.encode())).decode(),
              base64.b64encode(gzip.compress(secret.encode())).decode()]
    for part in layers:
        (kind, start, end), = secret_scan.deep_scan(f"é before {part} after")
        assert kind == "assign" and 9 <= start < end <= 9 + len(part)
    assert secret_scan.scan("token: secret: abcdefghijklmnop") == []


def test_secrets_in_large_layers_of_layers_are_found(monkeypatch):
    monkeypatch.setattr(secret_scan, "UNPACKED_BLOCK", 1 << 12)
    secret = "token=abcdefghij0123456789"  # Made up for this test.
    words = " ".join(f"w{k * k:x}z" for k in range(20_000))
    text = f"{words} {secret} {words}"
    for _ in range(2):
        text = base64.b64encode(gzip.compress(f"see {text} end".encode())).decode()
        assert secret_scan.deep_scan(f"a {text} b") == [("assign", 2, 2 + len(text))]


def test_plain_secrets_equal_those_found_sign_by_sign():
    chance = random.Random(5)
    for _ in range(300):
        text = "".join(chance.choice(["AKIA", "a1b2c3", "0f", "Z9", "A", " ", "é", "g"]) for _ in range(60))
        expected, at = [], 0
        while at < len(text):
            end = at + 4 if text.startswith("AKIA", at) else at
            while end > at and end < len(text) and text[end] in string.ascii_uppercase + string.digits:
                end += 1
            expected += [("access", at, end)] if end - at >= 18 else []
            at = max(end, at + 1)
        at = 0
        for is_hex, run in groupby(text, lambda c: c in "0123456789abcdef"):
            size = len(list(run))
            expected += [("hex", at, at + size)] if is_hex and size >= 16 else []
            at += size
        assert secret_scan.scan(text) == expected


def test_many_secrets_each_keep_their_span():
    # Made up for this test.
    parts = [base64.b64encode(f"token=abcdefghij{k:06d}".encode()).decode() for k in range(3000)]
    found = secret_scan.deep_scan(" ".join(parts))
    assert len(found) == 3000 and all(b - a <= len(parts[0]) for _, a, b in found)


def test_documents_keep_columns_of_any_name(spark):
    names = ["doc_id", "text", "lines", "_id", "_hash", "_text_hash", "row", "id", "hash", "a.b"]
    text = "One line of some words here\nand another line of more words there"
    rows = [(k, text, *(f"{n}{k}" for n in names[2:])) for k in (1, 2)]
    docs = spark.createDataFrame(rows, names)
    lines = line_dedup.dedup_lines(docs)
    assert lines.columns == [*names, "dropped_lines"]
    assert sorted(map(tuple, lines.collect())) == [(*rows[0], 0), (2, "", *rows[1][2:], 2)]
    one = near_duplicates.one_per_group(docs)
    assert one.columns == names and [tuple(r) for r in one.collect()] == rows[:1]
    named = docs.withColumnRenamed("row", "source").withColumnRenamed("id", "copies")
    mixed = mixing.mixed_documents(named, [1], 1.0)
    assert mixed.columns == named.columns and {tuple(r) for r in mixed.collect()} == set(rows)


def test_secrets_are_found_at_every_place_and_across_breaks():
    def found(text):
        return [text[a:b] for kind, a, b in secret_scan.deep_scan(text) if kind == "assign"]

    secret = "token=abcdefghij0123456789"  # Made up for this test, as all below.
    part = base64.b64encode(secret.encode()).decode()
    assert len(found(f"{part} and again {part}")) == 2
    assert len(found('{"password": "' + "".join(f"\\u{ord(c):04x}" for c in secret[6:]) + '"}')) == 1
    filler = " ".join(map(str, range(60)))
    for data in (f"{filler[:45]} {secret} {filler}".encode(),
                 gzip.compress(f"{filler} {secret}".encode())):
        wrapped = base64.encodebytes(data).decode()
        assert len(found(f"before\n{wrapped}after")) == 1
    for odd in "\xa0\u3000\u200b\f":
        assert len(found(base64.b64encode(f"mot{odd}: {secret}".encode()).decode())) == 1
    long = gzip.compress(b" " * (65 << 20) + secret.encode())
    assert len(found(base64.b64encode(long).decode())) == 1


def test_quality_rules_reject_outliers_and_keep_the_rest(spark, nothing):
    draw = np.random.default_rng(1)
    plain = [" ".join(draw.permutation(WORDS * 4)) for _ in range(40)]
    marked = [" ".join(w + "***" for w in t.split()) for t in plain[:6]]
    rows = [(k, t, "xx", None) for k, t in enumerate(plain + marked + ["short", None])]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in quality_rules.judge_quality(frame).collect()}
    assert [found[k].kept for k in range(48)] == [True] * 40 + [False] * 8
    assert found[47].n_words == 0 and found[47].base_failed
    assert quality_rules.judge_quality(nothing).count() == 0


def test_repeated_lines_go_after_their_first_place(spark):
    line = "A line of many words that is long enough to be compared by its words alone"
    rows = [(1, f"{line}.\n--\nSome text"), (2, f"{line.upper()}!\nsome TEXT\nnew\n--"),
            (3, None), (4, ""), (None, "new")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.dedup_lines(frame).collect()}
    assert found == {1: rows[0][1], 2: "--", 3: None, 4: "", None: "new"}


def test_lines_with_a_changed_word_are_found_at_every_length(spark):
    draw, texts = np.random.default_rng(7), []
    for size in (6, 10, 20, 50) * 25:
        words = [f"word{k}" for k in draw.integers(0, 10**6, size)]
        texts += [" ".join(words), " ".join([*words[:size // 2], "changed", *words[size // 2 + 1:]])]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    dropped = {r.doc_id: r.dropped_lines for r in line_dedup.dedup_lines(frame).collect()}
    assert sum(dropped[k] for k in range(0, 200, 2)) == 0
    assert sum(dropped[k] for k in range(1, 200, 2)) >= 97


def test_saved_tables_free_their_shuffle_files(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return set(re.findall(r"shuffle_\d+", files.getAllBlocks().mkString(" ")))

    before, setting = shuffled(), spark.conf.get(frames.FREE_SHUFFLES)
    table = frames.saved(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    for _ in range(50):
        if shuffled() <= before:
            break
        time.sleep(0.2)
    assert shuffled() <= before and spark.conf.get(frames.FREE_SHUFFLES) == setting
    assert table.count() == 7


def test_near_copy_of_a_very_long_line_is_dropped(spark):
    draw = np.random.default_rng(5)
    words = list(draw.choice(WORDS, 2 * 16_383))
    texts = [" ".join(words), " ".join([*words[:-1], "new"]),
             " ".join(draw.permutation(400).astype(str))]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    dropped = {r.doc_id: r.dropped_lines for r in line_dedup.dedup_lines(frame).collect()}
    assert dropped == {0: 0, 1: 1, 2: 0}


@pytest.mark.parametrize("size", [4_000, 6_000])
def test_lines_of_the_same_words_in_another_order_stay(spark, size):
    words = [f"word{k}" for k in range(size)]
    texts = [" ".join(words), " ".join(reversed(words)), " ".join([*words[:-1], "new"])]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    dropped = {r.doc_id: r.dropped_lines for r in line_dedup.dedup_lines(frame).collect()}
    assert dropped == {0: 0, 1: 0, 2: 1}


def test_languages_of_one_family_are_told_apart(spark, nothing):
    # Invented sentences made of common words of each language.
    common = {"en": "the and of to in that was for with", "de": "der die und das ist nicht mit ein",
              "fr": "le la et les des une est dans", "es": "el los y que una por con para"}
    draw = np.random.default_rng(2)
    rows = [(f"{' '.join(draw.choice(words.split(), 12))} {k}", lang)
            for lang, words in common.items() for k in range(60)]
    model = language_id.learn(spark.createDataFrame(rows[::2], "text string, lang string"))
    found, scores = model.predict([t for t, _ in rows[1::2]] + [None, "", "123 !"])
    assert np.mean([f == lang for f, (_, lang) in zip(found, rows[1::2])]) > 0.97
    assert found[-3:] == ["und"] * 3 and min(scores) >= 0 and max(scores) <= 1
    assert language_id.learn(nothing).predict(["text"])[0] == ["und"]


def test_languages_are_learned_from_all_documents(spark):
    # Made-up words, each in a few documents: one sample of them holds too few.
    draw = np.random.default_rng(5)
    words = ["".join(draw.choice(list("abcdefghijklmnopqrstuvwxyz"), 7)) for _ in range(120)]
    lang = {word: "en" if k % 2 else "de" for k, word in enumerate(words)}
    rows = [(f"{word} {word} {'abcdefghij'[k]}", lang[word]) for word in words for k in range(10)]
    model = language_id.learn(spark.createDataFrame(rows, "text string, lang string"),
                              sample_documents=60)
    found, _ = model.predict([f"{word} {word}" for word in words])
    assert np.mean([f == lang[word] for f, word in zip(found, words)]) > 0.95


def test_empty_tables_give_empty_results(spark, nothing, tmp_path):
    path = trie_bpe.tokenizer_path("word_bpe_49k.json")
    token_files.write_token_files(nothing, str(tmp_path / "ids"), path, end_id=1)
    for result in (near_duplicates.near_duplicate_groups(nothing),
                   near_duplicates.one_per_group(nothing),
                   token_files.read_token_files(spark, str(tmp_path / "ids")),
                   line_dedup.dedup_lines(nothing), mixing.take_documents(nothing, [1]),
                   winnowing.compare_with_edited(nothing), secret_scan.find_secrets(nothing),
                   trie_bpe.encode_and_decode(nothing, path)):
        assert result.count() == 0


def test_language_model_does_not_depend_on_the_layout(spark):
    rows = [(f"{'der die und' if k % 2 else 'the and of'} {k} wort{k}", "de" if k % 2 else "en")
            for k in range(300)]
    table = spark.createDataFrame(rows + rows[:50], "text string, lang string")
    models = [language_id.learn(part, sample_documents=40)
              for part in (table.repartition(7), table.orderBy("text").coalesce(1))]
    texts = [*(t for t, _ in rows[:30]), None, "", "\u00bd \u00b2 \u2460 12", "_"]
    found = [m.predict(texts) for m in models]
    assert [list(f[0]) for f in found[:1]] == [list(f[0]) for f in found[1:]]
    assert [list(f[1]) for f in found[:1]] == [list(f[1]) for f in found[1:]]
    assert list(found[0][0])[30:] == [language_id.UNDETERMINED] * 4
