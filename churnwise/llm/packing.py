"""Packing tokenised documents into full sequences.

Documents longer than a sequence are cut into whole-sequence pieces with the
remainder first. All further planning works on the histogram of piece
lengths, which has at most one entry per possible length whatever the size of
the corpus:

1. Patterns of two and three lengths that fill a sequence are enumerated.
2. Non-negative least squares fits how often to use each pattern.
3. The counts are rounded down to what the histogram holds.
4. The pieces left over are packed best-fit, longest first.

The plan is a short table of runs, each saying where the next so-many pieces
of one length go. Pieces are numbered per length inside the task that makes
them, so looking up its place needs no global sort and no shuffle of tokens.

Defined results: NULL and empty texts become a piece with the end token only;
repeated rows are packed like any other; an empty table gives no pieces.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.text import slices
from churnwise.session import work_dir

CAPACITY = 1024
END = 2  # the token after each document
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{5000,}")
PIECES = "doc_id long, piece int, start long, length int, ids array<int>, task int, nth long"


class Vocabulary(NamedTuple):
    """Byte-pair ranks, and the added tokens that are matched in a text before any other rule."""

    ranks: bytes
    added: tuple[tuple[str, int], ...] = ()


def vocabulary(path: str | None = None) -> Vocabulary:
    """The byte-pair ranks in ``path``, by default the 50k byte-level vocabulary in $TOKENIZER_DIR.

    The added tokens come from the tokenizer's JSON file of the same name.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as ranks, open(os.path.splitext(path)[0] + ".json", "rb") as tokenizer:
        added = json.load(tokenizer)["added_tokens"]
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError(f"{path}: added tokens that depend on the text around them are not supported")
        return Vocabulary(ranks.read(), tuple((t["content"], t["id"]) for t in added))


@lru_cache(maxsize=1)
def encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    pairs = map(bytes.split, vocabulary.ranks.splitlines())
    ranks = {base64.b64decode(t): int(n) for t, n in pairs}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=dict(vocabulary.added))


@lru_cache(maxsize=8)
def _added(tokens: frozenset[str]) -> re.Pattern:
    return re.compile("(" + "|".join(map(re.escape, sorted(tokens, key=len, reverse=True))) + ")")


def encode(codec: tiktoken.Encoding, text: str) -> list[int]:
    """The token ids of ``text``; what stands between two added tokens is encoded like a text of its own."""
    if not any(token in text for token in codec.special_tokens_set):
        return _encode_plain(codec, text)
    ids = []
    for n, part in enumerate(_added(frozenset(codec.special_tokens_set)).split(text)):
        ids += [codec.encode_single_token(part)] if n % 2 else _encode_plain(codec, part)
    return ids


def _encode_plain(codec: tiktoken.Encoding, text: str) -> list[int]:
    """The token ids of a text without added tokens.

    White space before a word is one part of the text, up to its last
    character; very long stretches are cut out here because they overflow the
    stack of the library's pattern matcher.
    """
    ids, at = [], 0
    for m in _LONG_SPACE.finditer(text):
        end = m.end() - (m.end() < len(text))
        ids += codec.encode_ordinary(text[at : m.start()])
        ids += codec._encode_single_piece(text[m.start() : end])
        at = end
    return ids + codec.encode_ordinary(text[at:] if at else text)


def token_pieces(docs: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY) -> DataFrame:
    """The tokens of every document in pieces of at most ``capacity``.

    ``task`` and ``nth`` number the pieces of each length inside their task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, task, seen = encoding(shared.value), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for whole in batches:
            for batch in slices(whole, "text", 4 << 20):
                rows: dict[str, list] = {k: [] for k in ("doc_id", "piece", "start", "length", "ids", "task", "nth")}
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                    ids = np.array([*encode(codec, text or ""), END], np.int32)
                    cuts = range(len(ids) % capacity or capacity, len(ids), capacity)
                    start = 0
                    for piece, part in enumerate(np.split(ids, cuts)):
                        values = (doc_id, piece, start, len(part), part, task, seen[len(part)])
                        for column, value in zip(rows.values(), values, strict=True):
                            column.append(value)
                        seen[len(part)] += 1
                        start += len(part)
                arrays = [pa.array(v, t) for v, t in zip(rows.values(), _TYPES, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=list(rows))

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.int32(), pa.int64()]


def patterns(capacity: int) -> np.ndarray:
    """All ways to fill a sequence with two or three pieces; a pair has 0 as its first length."""
    a, b = np.meshgrid(np.arange(capacity), np.arange(1, capacity), indexing="ij")
    c = capacity - a - b
    good = (a <= b) & (b <= c)
    return np.stack([a[good], b[good], c[good]], 1)


def fit(lengths: np.ndarray, histogram: np.ndarray, rounds: int = 60, added: int = 48) -> np.ndarray:
    """How often to use each pattern: non-negative least squares by an active set.

    Each round adds the patterns that would help most, no two of which share
    a length, and solves for all patterns in use; those that would turn
    negative leave again.
    """
    x, used = np.zeros(len(lengths)), np.zeros(0, np.int64)
    for _ in range(rounds):
        rest = histogram - np.bincount(lengths.ravel(), np.repeat(x, 3), len(histogram))
        rest[0] = 0
        gain = rest[lengths].sum(1) / np.sqrt((lengths > 0).sum(1))
        gain[used] = 0
        taken, fresh = np.zeros(len(histogram), bool), []
        best = np.argsort(-gain)[: 40 * added]
        for p in best[gain[best] > 0.5]:
            if not taken[lengths[p]].any():
                fresh.append(p)
                taken[lengths[p][lengths[p] > 0]] = True
                if len(fresh) == added:
                    break
        if not fresh:
            break
        used = np.concatenate([used, fresh]).astype(np.int64)
        while len(used):
            a = np.zeros((len(histogram), len(used)))
            np.add.at(a, (lengths[used], np.arange(len(used))[:, None]), 1)
            a[0] = 0
            y = np.linalg.solve(a.T @ a + 1e-6 * np.eye(len(used)), a.T @ histogram)
            if (y > 0).all():
                x[:] = 0
                x[used] = y
                break
            now, down = x[used], y <= 0
            step = (now[down] / np.maximum(now[down] - y[down], 1e-12)).min()
            x[used] = now = np.maximum(now + step * (y - now), 0)
            leave = down & (now <= 1e-9)
            x[used[leave]] = 0
            used = used[~leave]
    return x


class Plan:
    """Runs of pieces: the next ``count`` pieces of ``length`` go to as many sequences in a row, at ``offset``."""

    def __init__(self, histogram: np.ndarray):
        self.capacity = len(histogram) - 1
        self.left = histogram.astype(np.int64).copy()
        self.next = np.zeros(len(histogram), np.int64)
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int]] = []  # length, first piece, first sequence, offset
        self._use(np.array([self.capacity]), int(self.left[-1]))
        lengths = patterns(self.capacity)
        times = fit(lengths, self.left.astype(float))
        for p in np.argsort(-times)[: np.count_nonzero(times)]:
            own, need = np.unique(lengths[p][lengths[p] > 0], return_counts=True)
            self._use(lengths[p][lengths[p] > 0], int(min(round(times[p]), *(self.left[own] // need))))
        self._best_fit()
        table = np.array(sorted(self.runs), np.int64).reshape(-1, 4)
        self.keys, self.first, self.sequence, self.offset = table[:, 0] << 40 | table[:, 1], *table[:, 1:].T

    def _place(self, length: int, sequence: int, offset: int, count: int) -> None:
        self.runs.append((length, int(self.next[length]), sequence, offset))
        self.next[length] += count
        self.left[length] -= count

    def _use(self, lengths: np.ndarray, times: int) -> None:
        if times > 0:
            for length, offset in zip(lengths, np.cumsum(lengths) - lengths, strict=True):
                self._place(int(length), self.sequences, int(offset), times)
            self.sequences += times

    def _best_fit(self) -> None:
        """Longest pieces first, each into the fullest sequence that still has room."""
        room: dict[int, list[tuple[int, int]]] = {}  # free tokens: (first sequence, count)
        for length in range(self.capacity, 0, -1):
            while left := int(self.left[length]):
                free = next((s for s in range(length, self.capacity) if room.get(s)), self.capacity)
                each = min(free // length, left)
                if free < self.capacity:
                    sequence, count = room[free].pop()
                else:
                    sequence, count = self.sequences, left // each
                    self.sequences += count
                taken = min(count, left // each)
                if taken < count:
                    room[free].append((sequence + taken, count - taken))
                for i in range(each):
                    self._place(length, sequence, self.capacity - free + i * length, taken)
                if free > each * length:
                    room.setdefault(free - each * length, []).append((sequence, taken))

    def find(self, length: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the ``nth`` piece of each ``length``."""
        run = np.searchsorted(self.keys, length.astype(np.int64) << 40 | nth, side="right") - 1
        return self.sequence[run] + nth - self.first[run], self.offset[run]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in place of ``task`` and ``nth``.

    ``pieces`` needs ``length``, ``task`` and ``nth``; other columns are kept.
    It is stored once, because the plan needs all lengths before any piece
    can be placed.
    """
    spark = pieces.sparkSession
    folder = work_dir(spark, "pieces")
    pieces.write.parquet(folder)
    pieces = spark.read.schema(pieces.schema).parquet(folder)
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("_n"))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("_n")).collect():
        histogram[length] = n
    plan = Plan(histogram)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))

    @F.pandas_udf("sequence_id long, offset long")
    def find(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.find(length.to_numpy(), nth.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    kept = [c for c in pieces.columns if c not in ("task", "nth")]
    placed = pieces.join(before, ["length", "task"]).withColumn("_at", find("length", F.col("nth") + F.col("_before")))
    return placed.select(*kept, "_at.sequence_id", "_at.offset")


def with_checksum(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``ids_crc32``, the checksum of their little-endian 32-bit ids, in place of ``ids``."""
    @F.arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        values, ends = ids.flatten().to_numpy().astype("<u4"), np.cumsum(ids.value_lengths().to_numpy())
        return pa.array([zlib.crc32(part) for part in np.split(values, ends[:-1])] if len(ids) else [], pa.int64())

    return pieces.withColumn("ids_crc32", checksum("ids")).drop("ids")


def pack_documents(spark, data_dir: str) -> DataFrame:
    """Every piece of every document of ``documents`` and its place in a sequence of 1,024 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    placed = pack(with_checksum(token_pieces(docs, vocabulary())))
    return placed.select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id", "offset"
    )
