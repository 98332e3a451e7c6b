"""Byte-pair encoding by a walk over the trie of distinct words.

A byte-pair encoding has two properties that this operator rests on. Every
prefix of a word has one last token, and what precedes that token is encoded
as if it stood alone. And two tokens may stand side by side exactly when
their joined text is encoded as those two tokens. So the last token of a
prefix follows from the last tokens of its shorter prefixes alone.

The distinct words of a batch form a trie, whose depth-first order is the
sorted order of the words. The walk keeps the last token at each depth of the
current path. Moving on to the next word keeps the states of the prefix they
share, so a prefix of many words is encoded once.

The tokenizer file is a JSON file with word-end tokens: text is composed
(NFC), put in lower case and cut into words, and the last token of a word
ends in ``</w>``. No decoder is set, so decoding joins the tokens' own names
with spaces.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.frames import map_batches, utf8
from lakemart.llm.word_ids import WordIds, id_lists

WORD_END = "</w>"
MOST_PAIRS = 1_000_000
# Known words and pieces are kept by every Python worker, also after its tasks.
MOST_PIECES = 100_000
MOST_WORDS = 150_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a token's name: printable
    Latin-1 characters for themselves, code points from 256 for the rest."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(rest)}


class TrieEncoder:
    """Encodes lists of words with the tokenizer in a JSON file."""

    def __init__(self, tokenizer_file: str) -> None:
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        letters, model = byte_letters(), spec["model"]
        self.names = [""] * (1 + max([*model["vocab"].values(),
                                      *(t["id"] for t in spec["added_tokens"])]))
        # Token ids by their bytes, apart for tokens inside and at the end of a word.
        self._tokens: tuple[dict[bytes, int], dict[bytes, int]] = ({}, {})
        self._text: dict[int, tuple[bytes, bool]] = {}
        for name, token in model["vocab"].items():
            ends = name.endswith(WORD_END) and name != WORD_END
            text = bytes(letters[c] for c in (name.removesuffix(WORD_END) if ends else name))
            self.names[token] = name
            self._tokens[ends][text] = token
            self._text[token] = text, ends
        self._rank = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._rank[model["vocab"][left], model["vocab"][right]] = (
                rank, model["vocab"][left + right])
        self._sizes = [len(self._text.get(k, (b"",))[0]) for k in range(len(self.names))]
        self._longest = max(self._sizes)
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for name, token in self._special.items():
            self.names[token] = name
        self._specials = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")")
        self._pieces = regex.compile(
            spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
            .replace(r"\s", r"\p{White_Space}"))
        self._fits: dict[tuple[int, int], bool] = {}
        self._known: dict[bytes, list[int]] = {}

    def _merged(self, tokens: list[int]) -> list[int]:
        """Apply merges one at a time, the first-ranked and leftmost first."""
        while len(tokens) > 1:
            best = min((self._rank[pair] + (k,) for k, pair in enumerate(zip(tokens, tokens[1:]))
                        if pair in self._rank), key=lambda m: (m[0], m[2]), default=None)
            if best is None:
                break
            tokens[best[2]:best[2] + 2] = [best[1]]
        return tokens

    def _fit(self, left: int, right: int) -> bool:
        """Whether ``right`` may follow ``left`` (-1: start the word)."""
        known = self._fits.get((left, right))
        if known is None:
            if len(self._fits) >= MOST_PAIRS:
                self._fits.clear()
            text, ends = self._text[right]
            text = self._text[left][0] + text if left >= 0 else text
            single = [self._tokens[0][text[k:k + 1]] for k in range(len(text))]
            if ends:
                single[-1] = self._tokens[1][text[-1:]]
            known = self._merged(single) == ([left, right] if left >= 0 else [right])
            self._fits[left, right] = known
        return known

    def _last_token(self, word: bytes, end: int, path: list[int], ends: bool) -> int:
        """The last token of ``word[:end]``, given those of shorter prefixes."""
        find, fits = self._tokens[ends].get, self._fits.get
        for start in range(max(0, end - self._longest), end):
            token = find(word[start:end])
            if token is not None:
                fit = fits((path[start], token))
                if fit or fit is None and self._fit(path[start], token):
                    return token
        raise ValueError(f"no encoding of {word[:end]!r}")

    def encode_pieces(self, pieces: set[bytes]) -> dict[bytes, list[int]]:
        """The ids of each distinct piece, by a depth-first walk of their trie."""
        found, path, before, last, sizes = {}, [-1], b"", self._last_token, self._sizes
        for piece in sorted(pieces):
            # ``path`` holds the states of the last piece's prefixes; keep the shared ones.
            shared = min(len(piece) - 1, len(before))
            while piece[:shared] != before[:shared]:
                shared -= 1
            del path[shared + 1:]
            for end in range(shared + 1, len(piece)):
                path.append(last(piece, end, path, False))
            token = last(piece, len(piece), path, True)
            ids, end = [token], len(piece) - sizes[token]
            while end:
                token = path[end]
                ids.append(token)
                end -= sizes[token]
            ids.reverse()
            found[piece], before = ids, piece[:-1]
        return found

    def _split(self, word: str) -> list[bytes]:
        """The pieces of one word that the tokenizer encodes apart."""
        if not word.isascii():
            word = unicodedata.normalize("NFC", word)
        # Letter by letter: no letter's lower case depends on its neighbours.
        lower = "".join(map(str.lower, word)) if "Σ" in word else word.lower()
        return [p.encode() for p in self._pieces.findall(lower)]

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        split: list[list[bytes | int]] = []
        for word in words:
            text = word.decode()
            if "<" in text and self._specials.search(text):
                split.append([x for part in self._specials.split(text) for x in
                              ([self._special[part]] if part in self._special
                               else self._split(part))])
            else:
                split.append(self._split(text))
        if len(self._known) >= MOST_PIECES:
            self._known.clear()
        ids = self._known
        ids.update(self.encode_pieces({p for pieces in split for p in pieces
                                       if type(p) is bytes and p not in ids}))
        return [[i for p in pieces for i in (ids[p] if type(p) is bytes else (p,))]
                for pieces in split]


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> tuple[WordIds, np.ndarray]:
    """One encoder for each Python worker, kept between its tasks."""
    trie = TrieEncoder(tokenizer_file)
    return WordIds(trie.encode_words, MOST_WORDS), np.array(trie.names, object)


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The token ids of every text of ``docs`` and the text they decode to.

    Returns ``doc_id, ids`` (array of int) and ``decoded``. A null or blank
    text has no ids and decodes to an empty text. Every row of ``docs`` gives
    one row, repeated ones too; other columns are ignored. ``tokenizer_file``
    must be readable at the same path on every machine.
    """
    def convert(batch: pa.RecordBatch) -> dict[str, object]:
        encoder, names = _encoder(tokenizer_file)
        ids = encoder.encode(utf8(batch.column("text")))
        return {"doc_id": batch.column("doc_id"), "ids": id_lists(ids),
                "decoded": [" ".join(names[i].tolist()) for i in ids]}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"),
                       f"doc_id {kind}, ids array<int>, decoded string", convert)


def digests(encoded: DataFrame) -> DataFrame:
    """The size of each encoding and digests of its ids and decoded text."""
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
