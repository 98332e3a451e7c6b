"""Words of a text: runs of bytes other than ASCII white space."""

from __future__ import annotations

import re
from collections.abc import Iterator

SPACE = re.compile(rb"[\x20\x09-\x0D]")
BLOCK_BYTES = 1 << 20


def word_blocks(text: bytes, block_bytes: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """All words of ``text`` in order, in lists made from about
    ``block_bytes`` each, so that memory is bounded however long the text."""
    start = 0
    while start < len(text):
        cut = SPACE.search(text, start + block_bytes)
        end = cut.start() if cut else len(text)
        if words := text[start:end].split():
            yield words
        start = end
