"""Token ids of texts whose tokenizer never joins two words into a token, so
that each distinct word needs to be encoded only once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

from lakemart.llm.words import word_blocks

WORDS_AT_ONCE = 200_000
MOST_WORDS = 400_000


class _Rows(dict):
    """Numbers words in the order in which they are first looked up."""

    def __init__(self) -> None:
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = row = len(self)
        self.new.append(word)
        return row


class WordIds:
    """Encodes texts through a table of words seen so far.

    ``encode_words`` returns the ids of each word of a list. When the table
    holds ``most_words`` it starts anew, which bounds its memory and changes
    no result.
    """

    def __init__(self, encode_words: Callable[[list[bytes]], Sequence[Sequence[int]]],
                 most_words: int = MOST_WORDS) -> None:
        self._encode_words, self._most_words = encode_words, most_words
        self._forget()

    def _forget(self) -> None:
        self._rows = _Rows()
        self._start = self._length = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.int32)

    def _learn(self) -> None:
        """Encode the words that were looked up for the first time."""
        found = self._encode_words(self._rows.new)
        self._rows.new = []
        length = np.fromiter(map(len, found), np.int64, len(found))
        self._start = np.concatenate([self._start, len(self._ids) + np.cumsum(length) - length])
        self._length = np.concatenate([self._length, length])
        self._ids = np.concatenate([self._ids, np.fromiter(
            chain.from_iterable(found), np.int32, int(length.sum()))])

    def _ids_of(self, rows: np.ndarray) -> np.ndarray:
        length = self._length[rows]
        before = np.cumsum(length) - length
        return self._ids[np.repeat(self._start[rows] - before, length)
                         + np.arange(int(length.sum()))]

    def encode(self, texts: list[bytes | None]) -> list[np.ndarray]:
        """The ids of each text; none for a null."""
        parts: list[list[np.ndarray]] = [[] for _ in texts]
        waiting: list[tuple[int, np.ndarray]] = []
        held = 0

        def flush() -> None:
            self._learn()
            for number, rows in waiting:
                parts[number].append(self._ids_of(rows))
            waiting.clear()
            if len(self._rows) >= self._most_words:
                self._forget()

        for number, text in enumerate(texts):
            for words in word_blocks(text or b""):
                waiting.append((number, np.fromiter(map(self._rows.__getitem__, words),
                                                    np.int32, len(words))))
                held += len(words)
                if held >= WORDS_AT_ONCE:
                    flush()
                    held = 0
        flush()
        return [np.concatenate(p) if p else np.zeros(0, np.int32) for p in parts]


def id_lists(ids: list[np.ndarray]) -> pa.Array:
    """An Arrow list column of the given id arrays."""
    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *ids]))
