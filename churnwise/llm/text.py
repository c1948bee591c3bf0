"""Text helpers shared by the corpus operators: ASCII lower-casing and hashed words.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return, after lower-casing A-Z. All six are
ASCII, so the rule works on UTF-8 bytes directly and whole Arrow batches are
hashed with a few numpy passes instead of one Python step per word.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
SEGMENT = 1 << 20  # bytes hashed at once, which bounds the temporary arrays
_MULTIPLIER = 0x9E3779B97F4A7C15 - 2  # odd, 3 modulo 8
_MASK = (1 << 64) - 1


def ascii_lower(c: Column) -> Column:
    """``c`` with A-Z lower-cased and every other character kept; NULL gives the empty text."""
    c = F.coalesce(c, F.lit(""))
    # lower() is far faster than translate() and does the same to pure ASCII text.
    return F.when(F.octet_length(c) == F.length(c), F.lower(c)).otherwise(
        F.translate(c, string.ascii_uppercase, string.ascii_lowercase)
    )


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can choose a bucket."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x2545F4914F6CDD1D))
    for upper in range(ord("A"), ord("Z") + 1):
        codes[upper] = codes[upper + 32]
    codes[list(SPACES)] = 0
    return codes


_CODES = _byte_codes()
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, SEGMENT + 4096), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table[:n]


def _segments(data: np.ndarray, edges: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes into stretches of about :data:`SEGMENT` that split no word."""
    start = 0
    while start < len(data):
        end = min(start + SEGMENT, len(data))
        if end < len(data):
            edge = edges[np.searchsorted(edges, end)]
            while end < edge:
                window = _IS_SPACE[data[end : min(end + 4096, edge)]]
                if window.any():
                    end += int(window.argmax())
                    break
                end += len(window)
        yield start, end
        start = end


class Words:
    """The hashed words of a column of texts.

    ``hashes`` holds one 64-bit hash per word in text order, and the words of
    text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``. ``starts`` holds each
    word's first byte in ``data``, the texts' joined UTF-8 bytes.
    """

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        _, offsets, data = texts.buffers()
        edges = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        self.data = np.frombuffer(data, np.uint8)[edges[0] : edges[-1]] if data else np.zeros(0, np.uint8)
        self.edges = edges - edges[0]
        inverse = pow(_MULTIPLIER, -1, 1 << 64)
        hashes, starts = [], []
        for a, b in _segments(self.data, self.edges):
            part = self.data[a:b]
            inside = ~_IS_SPACE[part]
            first = inside.copy()
            first[1:] &= ~inside[:-1]
            lo, hi = np.searchsorted(self.edges, (a, b))
            cuts = self.edges[lo:hi] - a
            first[cuts] = inside[cuts]
            at = np.flatnonzero(first)
            if len(at):
                h = np.add.reduceat(_CODES[part] * _power_table(_MULTIPLIER, len(part)), at)
                hashes.append(mix(h * _power_table(inverse, len(part))[at]))
                starts.append(at + a)
        self.hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        self.starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
        self.offsets = np.searchsorted(self.starts, self.edges)

    def prefixes(self, n: int) -> np.ndarray:
        """A hash of the first ``n`` bytes of each word, which inflected forms of a word share; 0 for shorter words."""
        h, whole = np.zeros(len(self.starts), np.uint64), np.ones(len(self.starts), bool)
        for i in range(n):
            code = _CODES[self.data[np.minimum(self.starts + i, len(self.data) - 1)]]
            whole &= (code != 0) & (self.starts + i < self.edges[1:][self.text_of_word])
            h = h * np.uint64(_MULTIPLIER) + code
        return np.where(whole, mix(h + np.uint64(n)), np.uint64(0))

    @property
    def text_of_word(self) -> np.ndarray:
        """The position of each word's text in the column."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; far faster than ``np.unique``, which hashes them."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def hash_words(words: list[str]) -> np.ndarray:
    """The hash of each text in ``words`` taken as a single word."""
    return Words(pa.array(words, pa.string())).hashes


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose ``column`` holds about ``max_bytes`` at most; a longer text comes alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start, total = 0, 0
    for i, n in enumerate(sizes):
        if i > start and total + n > max_bytes:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += int(n)
    if start < batch.num_rows:
        yield batch.slice(start)


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` neighbouring words; ``words`` are the hashes of one stretch of text."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    h = np.zeros(count, np.uint64)
    for i in range(n):
        h = h * np.uint64(0xD6E8FEB86659FD93) + words[i : i + count]
    return mix(h)
