"""Secrets in texts, plain or under layers of encoding.

A text is scanned as it is. Then it is scanned with its escapes decoded
(percent, ``\\u`` and ``\\x`` escapes), and every part that is base64, also over
several lines, or zlib or gzip data inside base64 becomes a layer of its own.
Layers are searched for further layers in turn, until no new one appears; the
same layer is opened once at each place. Each layer can tell which span of the
one around it a part came from, so all findings are spans of the original.

Decompressed data can be far larger than the text, so it is read in blocks that
end between two words, where neither a secret nor an encoded part is cut. Only
parts of over ``LONGEST_PART`` bytes are cut, and their blocks overlap.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import re
import zlib
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.frames import map_batches

# kind, pattern, group whose length counts, least length; in the order of a report.
KINDS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          r"([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
]
ORDER = {kind: k for k, (kind, *_) in enumerate(KINDS)}
# What any finding of a kind contains; texts without it are not searched further.
HINTS = {"assign": re.compile(r"(?:passw|secret|token|api_?key)", re.ASCII | re.IGNORECASE),
         "access": re.compile("AKIA"), "hex": re.compile(r"[0-9a-f]{16}")}

ESCAPE = re.compile(r"((?:%[0-9A-Fa-f]{2})+)|\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
URL_SAFE = str.maketrans("-_", "+/")
LINE_BREAK = re.compile(r"\r?\n[\x20\t]*")
WRAPPED = re.compile(rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{16,}}+(?:{LINE_BREAK.pattern}[A-Za-z0-9+/_-]++)++={{0,2}}")
CONTROL = re.compile(r"[\x00-\x08\x0e-\x1f\x7f-\x84\x86-\x9f]")
MOST_CONTROL = 0.1
# A space between words. What comes before it can't end an escaped sign, as hex digits could.
GAP = re.compile(rb"[G-Zg-z.,;] (?=[0-9A-Za-z])")
UNPACKED_BLOCK, LONGEST_PART, OVERLAP = 16 << 20, 64 << 20, 1 << 20

Span = tuple[int, int]
Place = Callable[[int, int], Span]  # The span around a layer that a span of it came from.
Finding = tuple[str, int, int]


def scan(text: str) -> list[Finding]:
    """Findings in ``text`` as it is: kind, start and end of each match."""
    return [(kind, m.start(), m.end()) for kind, pattern, group, least in KINDS
            if HINTS[kind].search(text)
            for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]


def _unescaped(text: str) -> tuple[str, Place]:
    """``text`` with escapes decoded."""
    parts, at, size = [], 0, 0
    decoded, starts, ends = array("q"), array("q"), array("q")  # Of each decoded character.
    for m in ESCAPE.finditer(text):
        parts.append(text[at:m.start()])
        size += m.start() - at
        start, at = m.start(), m.end()
        chars = (bytes.fromhex(m[1].replace("%", "")).decode("utf-8", "replace") if m[1]
                 else chr(int(m[2] or m[3], 16)))
        for char in chars:
            end = min(start + 3 * len(char.encode()), at) if m[1] else at
            decoded.append(size)
            starts.append(start)
            ends.append(end)
            start, size = end, size + 1
        parts.append(chars)
    parts.append(text[at:])

    def source(char: int) -> Span:
        k = bisect_right(decoded, char) - 1
        if k >= 0 and decoded[k] == char:
            return starts[k], ends[k]
        start = char if k < 0 else ends[k] + char - decoded[k] - 1
        return start, start + 1

    return "".join(parts), lambda a, b: (source(a)[0], source(b - 1)[1])


def _last_gap(data: bytes) -> int:
    """Where the last word after a gap starts; 0 if there is no gap."""
    for size in (1 << 12, 1 << 20, len(data)):
        ends = [m.end() for m in GAP.finditer(data, max(0, len(data) - size))]
        if ends:
            return ends[-1]
    return 0


def _inflated(data: bytes) -> Iterator[bytes]:
    """Zlib or gzip ``data`` in blocks, as far as it can be decompressed."""
    while data:  # Gzip data may have several members.
        unpacker = zlib.decompressobj(wbits=47)
        while not unpacker.eof:
            try:
                block = unpacker.decompress(data, UNPACKED_BLOCK)
            except zlib.error:
                return
            if not block:
                break
            yield block
            data = unpacker.unconsumed_tail
        data = unpacker.unused_data


def _unpacked(data: bytes) -> Iterator[str]:
    """The text of zlib or gzip ``data`` in blocks that cut no encoded part."""
    if data[:2] != b"\x1f\x8b" and data[:1] != b"\x78":
        return
    rest = b""
    for block in _inflated(data):
        rest += block
        if len(rest) < UNPACKED_BLOCK:
            continue
        gap = _last_gap(rest)
        if gap:
            yield rest[:gap].decode("utf-8", "replace")
            rest = rest[gap:]
        elif len(rest) >= LONGEST_PART:
            yield rest.decode("utf-8", "replace")
            rest = rest[-OVERLAP:]
    if rest:
        yield rest.decode("utf-8", "replace")


def _unbased(part: str) -> Iterator[tuple[str, Place]]:
    """The texts that base64 ``part`` holds."""
    plain = part.rstrip("=").translate(URL_SAFE)
    if len(plain) % 4 == 1:
        plain = plain[:-1]
    try:
        data = base64.b64decode(plain + "=" * (-len(plain) % 4))
    except binascii.Error:
        return
    packed = False
    for text in _unpacked(data):
        packed = True
        yield text, lambda a, b: (0, len(part))
    if packed:
        return
    offsets = None  # Of each character's first byte, where that isn't its number.
    try:
        text = data.decode()
        if not text.isascii():
            offsets = np.flatnonzero(np.frombuffer(data + b"\0", np.uint8) & 0xC0 != 0x80)
    except UnicodeDecodeError:
        text = data.decode("latin-1")
    if len(CONTROL.findall(text)) > MOST_CONTROL * len(text):
        return

    def place(a: int, b: int) -> Span:
        first, after = (a, b) if offsets is None else (int(offsets[a]), int(offsets[b]))
        return first // 3 * 4 + first % 3, min(-(-after * 4 // 3), len(part))

    yield text, place


def _moved(place: Place, by: int) -> Place:
    def moved(a: int, b: int) -> Span:
        start, end = place(a, b)
        return start + by, end + by

    return moved


def _over_lines(place: Place, lines: list[Span]) -> Place:
    """``place`` in joined ``lines``, as one in the text that has them."""
    joined = [0, *accumulate(end - start for start, end in lines)]

    def source(char: int) -> int:
        k = bisect_right(joined, char) - 1
        return lines[k][0] + char - joined[k]

    def placed(a: int, b: int) -> Span:
        start, end = place(a, b)
        return source(start), source(end - 1) + 1

    return placed


def _unwrapped(part: str) -> Iterator[tuple[str, Place]]:
    """Layers of base64 over several lines. All lines but the first and last
    of one are equally long."""
    lines, at = [], 0
    for gap in [*LINE_BREAK.finditer(part), None]:
        lines.append((at, gap.start() if gap else len(part)))
        at = gap.end() if gap else at
    first = 0
    while first < len(lines) - 1:
        size = lines[first + 1][1] - lines[first + 1][0]
        last = first + 1
        while last + 1 < len(lines) and lines[last][1] - lines[last][0] == size >= (
                lines[last + 1][1] - lines[last + 1][0]):
            last += 1
        # A word on a line of its own may stand before or after the data.
        for start, end in sorted({(a, b) for a in (first, first + 1) for b in (last - 1, last)
                                  if a < b}):
            data = lines[start:end + 1]
            for text, place in _unbased("".join(part[a:b] for a, b in data)):
                yield text, _over_lines(place, data)
        first = last


def _layers(text: str) -> Iterator[tuple[str, Place]]:
    """Each part of ``text`` that decodes, and where its characters came from."""
    if ESCAPE.search(text):
        yield _unescaped(text)
    for m in WRAPPED.finditer(text):
        for inner, place in _unwrapped(m[0]):
            yield inner, _moved(place, m.start())
    for m in BASE64.finditer(text):
        for inner, place in _unbased(m[0]):
            yield inner, _moved(place, m.start())
        if "/" in m[0]:  # A path in front of the data shifts it.
            for part in re.finditer(r"[^/]{16,}", m[0]):
                for inner, place in _unbased(part[0]):
                    yield inner, _moved(place, m.start() + part.start())


class _Spans:
    """Spans by start, without those that lie within another."""

    def __init__(self) -> None:
        self._starts: list[int] = []
        self._ends: list[int] = []

    def add(self, start: int, end: int) -> bool:
        """Add a span; false if it lies within one that is known."""
        before = bisect_right(self._starts, start)
        if before and self._ends[before - 1] >= end:
            return False
        first = bisect_left(self._starts, start)
        after = bisect_right(self._ends, end)
        self._starts[first:after] = [start]
        self._ends[first:after] = [end]
        return True


def deep_scan(text: str) -> list[Finding]:
    """Findings in ``text`` and in all its layers, as spans of ``text``. A
    finding of a layer that lies within one of the same kind is left out."""
    found = scan(text)
    known = {kind: _Spans() for kind in ORDER}
    for kind, start, end in found:
        known[kind].add(start, end)
    seen: set[tuple[bytes, Span]] = set()
    # The layers still to open of each layer around the present one, outermost first.
    work: list[tuple[Iterator[tuple[str, Place]], list[Place]]] = [(_layers(text), [])]
    while work:
        layers, around = work[-1]
        inner, place = next(layers, (None, None))
        if inner is None:
            work.pop()
            continue
        if not inner:
            continue
        places = [place, *around]

        def origin(span: Span) -> Span:
            for outward in places:
                span = outward(*span)
            return span

        key = (hashlib.sha256(inner.encode("utf-8", "surrogatepass")).digest(),
               origin((0, len(inner))))
        if key in seen:
            continue
        seen.add(key)
        for kind, start, end in scan(inner):
            span = origin((start, end))
            if known[kind].add(*span):
                found.append((kind, *span))
        work.append((_layers(inner), places))
    return sorted(found, key=lambda f: (f[1], ORDER[f[0]], f[2]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every text of ``docs`` (``doc_id, text``).

    Returns ``doc_id`` and two arrays of ``kind, start, end`` in code points
    (end exclusive), in order of start, then kind: ``plain`` for findings in
    the text as it is and ``spans`` for those in encoded layers too. A null
    text has none. Each row gives one row; other columns are ignored.
    """
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def listed(findings: list[list[Finding]]) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), f)) for f in fs] for fs in findings],
                        pa.list_(item))

    def convert(batch: pa.RecordBatch) -> dict[str, object]:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        plain = [sorted(scan(t), key=lambda f: (f[1], ORDER[f[0]])) for t in texts]
        return {"doc_id": batch.column("doc_id"), "plain": listed(plain),
                "spans": listed([deep_scan(t) for t in texts])}

    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<kind:string,start:bigint,end:bigint>>"
    return map_batches(docs.select("doc_id", "text"),
                       f"doc_id {kind}, plain {spans}, spans {spans}", convert)


def span_text(spans: str) -> Column:
    """An array of findings as ``kind:start:end`` texts joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
