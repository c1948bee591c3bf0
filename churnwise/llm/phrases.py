"""Phrases whose words occur together more often than apart.

Texts are lower-cased (A-Z) and cut into pieces at punctuation and line ends;
phrases lie within a piece. A phrase can only be frequent if all its parts are,
so a few scans of the corpus find every phrase that occurs often enough:

1. A filter of fixed size counts all word pairs by hash, so a pair that it says
   is rare is rare. Another one counts the triples whose pairs passed, and so on.
2. Each task counts the phrases that are left in a trie over word ids. Below its
   upper levels the trie keeps hash containers; one that grows too large bursts
   into a level of its own. When the trie is full, its largest subtrees are
   written out whole, as runs sorted by phrase.

The runs are partitioned by the phrases' first words and their counts added up.
This gives exact counts whatever the filter lets through; a filter that is too
small for a corpus only lets more rare phrases reach the shuffle.

Defined results: NULL and empty texts have no phrases; repeated rows count each
time; a NULL language is a language of its own, ``und``; an empty table gives an
empty result. Memory follows the longest single text.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.joins import skew_safe_left_join
from churnwise.llm.text import mix, slices
from churnwise.session import materialize

MIN_COUNT = 30
MAX_WORDS = 4
COVERED_PERCENT = 80
TOP = 2000
SCORE_SCALE = 2_000_000
UNKNOWN = "und"

FILTER_BITS = 25  # the filter has 2**25 counters, and what tasks share of it takes 4 MB
BLOCK_BITS = 15
BATCH_BYTES = 4 << 20
BURST = 4096  # entries of a container
TRIE_ENTRIES = 1_000_000
TASK_WORDS = 1_000_000  # distinct words that a task holds at once
RANKING_PARTS = 64

# 255 occurs in no UTF-8 text and marks the end of a piece.
BREAK = b"\xff"
_BYTES = bytes(255 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b for b in range(256)).lower()


class WordIds:
    """Numbers for the words of each language, from 1; 0 stands for the end of a piece."""

    class _Language(dict):
        def __init__(self, owner: WordIds, name: str):
            super().__init__({BREAK: 0})
            self.owner, self.name, self.seed = owner, name, xxhash.xxh3_64_intdigest(name)

        def __missing__(self, word: bytes) -> int:
            owner = self.owner
            self[word] = number = len(owner.words)
            owner.words.append((self.name, word))
            owner.hashes.append(xxhash.xxh3_64_intdigest(word, self.seed))
            return number

    def __init__(self) -> None:
        self.words: list[tuple[str, bytes]] = [("", BREAK)]
        self.hashes = array("Q", [0])
        self.languages: dict[str, WordIds._Language] = {}

    def of(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """For each language, the word ids of its texts in a row, with a 0 after each piece."""
        names = pc.fill_null(batch.column("lang"), UNKNOWN)
        for name in pc.unique(names).to_pylist():
            language = self.languages.setdefault(name, self._Language(self, name))
            texts = batch.column("text").filter(pc.equal(names, name)).drop_null().cast(pa.binary()).to_pylist()
            text = BREAK.join([*texts, b""]).translate(_BYTES).replace(BREAK, b" \xff ")
            yield np.array([language[word] for word in text.split()], np.int64)

    def candidates(self, ids: np.ndarray, filters: list[np.ndarray | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For runs of 1, 2, 3... words: the positions where one begins that may be frequent, and their filter counters.

        Item ``k - 1`` of ``filters`` is the filter for runs of ``k`` words; without one, a run passes if its parts do.
        """
        hashes = np.frombuffer(self.hashes, np.uint64)[ids]
        runs, at = hashes, np.flatnonzero(ids)
        for size, bits in enumerate([*filters, None], 1):
            if size > 1:
                at = at[:-1][np.diff(at) == 1]  # both parts of one word less passed
                runs = runs[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[size - 1 :]
            counters = mix(runs[at]) >> np.uint64(64 - FILTER_BITS)
            if bits is not None:
                passed = (bits[counters >> np.uint64(3)] << (counters & np.uint64(7)).astype(np.uint8)) & 128 > 0
                at, counters = at[passed], counters[passed]
            yield at, counters


def frequent_runs(texts: DataFrame, filters: list[np.ndarray | None], min_count: int = MIN_COUNT) -> np.ndarray:
    """The filter for runs of one word more than ``filters`` cover, and of all shorter ones without a filter.

    It has one bit per counter: whether the runs that share it occur ``min_count`` times in all. ``texts`` has ``lang``
    and ``text``. Counts stop at ``min_count``, so a task's counters are small.
    """
    dtype = np.min_scalar_type(min_count)
    side = 1 << BLOCK_BITS
    shared = texts.sparkSession.sparkContext.broadcast(filters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, counters = WordIds(), np.zeros(1 << FILTER_BITS, dtype)
        for whole in batches:
            for batch in slices(whole, "text", BATCH_BYTES):
                for words in ids.of(batch):
                    for bits, (_, found) in zip([*shared.value, None], ids.candidates(words, shared.value), strict=True):
                        if bits is None:
                            at, n = np.unique(found, return_counts=True)
                            counters[at] = np.minimum(counters[at] + n, min_count)
                if len(ids.words) > TASK_WORDS:
                    ids = WordIds()
        for block, part in enumerate(counters.reshape(-1, side)):
            at = np.flatnonzero(part)
            row = [pa.array([block]), pa.array([at.astype("<u2").tobytes()]), pa.array([part[at].tobytes()])]
            yield pa.RecordBatch.from_arrays(row, names=["block", "at", "n"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, at, n in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                total = totals.setdefault(block, np.zeros(side, np.int64))
                total[np.frombuffer(at, "<u2")] += np.frombuffer(n, dtype)
        bits = [np.packbits(total >= min_count).tobytes() for total in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int64()), pa.array(bits, pa.binary())], names=["block", "bits"])

    counted = texts.select("lang", "text").mapInArrow(count, "block long, at binary, n binary")
    frequent = np.zeros((1 << (FILTER_BITS - BLOCK_BITS), side // 8), np.uint8)
    for block, bits in counted.repartition("block").mapInArrow(add, "block long, bits binary").collect():
        frequent[block] = np.frombuffer(bits, np.uint8)
    return frequent.ravel()


class Node(dict):
    """An inner node of the trie: a word id leads to another node or to a container of counts."""


class PhraseTrie:
    """Counts sequences of word ids, each given as the bytes of 32-bit ids.

    A container maps the rest of a sequence, below the path that leads to it, to its count.
    """

    def __init__(self) -> None:
        self.root = Node()
        self.entries = 0

    def add(self, phrase: bytes) -> None:
        node, at = self.root, 4
        while type(child := node.get(phrase[at - 4 : at])) is Node:
            node, at = child, at + 4
        if child is None:
            child = node[phrase[at - 4 : at]] = {}
        rest = phrase[at:]
        if rest in child:
            child[rest] += 1
            return
        child[rest] = 1
        self.entries += 1
        if len(child) > BURST:
            node[phrase[at - 4 : at]] = burst = Node()
            for key, n in child.items():
                burst.setdefault(key[:4], {})[key[4:]] = n

    def take(self, keep: int) -> Iterator[dict[bytes, int]]:
        """Remove whole subtrees of one first word, largest first, until at most ``keep`` entries are left."""
        sizes = {word: sum(1 for _ in _entries(child)) for word, child in self.root.items()}
        for word in sorted(sizes, key=sizes.__getitem__, reverse=True):
            if self.entries <= keep:
                return
            self.entries -= sizes[word]
            yield {word + rest: n for rest, n in _entries(self.root.pop(word))}


def _entries(child: dict) -> Iterator[tuple[bytes, int]]:
    if type(child) is not Node:
        yield from child.items()
        return
    for word, below in child.items():
        for rest, n in _entries(below):
            yield word + rest, n


class Run(NamedTuple):
    lang: list[str]
    phrase: list[str]
    n: list[int]

    def batch(self) -> pa.RecordBatch:
        columns = [pa.array(self.lang, pa.string()), pa.array(self.phrase, pa.string()), pa.array(self.n, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=list(self._fields))


def _sorted_run(counts: dict[bytes, int], words: list[tuple[str, bytes]]) -> pa.RecordBatch:
    """A subtree as rows of language, phrase and count, for all beginnings of two or more words of what it holds."""
    totals: dict[bytes, int] = {}
    for phrase, n in counts.items():
        for end in range(8, len(phrase) + 1, 4):
            totals[phrase[:end]] = totals.get(phrase[:end], 0) + n
    rows = []
    for phrase, n in totals.items():
        parts = [words[i] for i in np.frombuffer(phrase, np.int32)]
        rows.append((parts[0][0], b" ".join([word for _, word in parts]).decode(), n))
    return Run(*map(list, zip(*sorted(rows), strict=True))).batch()


def count_phrases(texts: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> DataFrame:
    """(lang, phrase, n) for all phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    The empty phrase has the number of all words of the language.
    """
    filters: list[np.ndarray | None] = [None]
    filters = ([frequent_runs(texts, filters, min_count)] * 2)[: max_words - 1]  # one scan and one filter for words and pairs
    while len(filters) < max_words - 1:
        filters.append(frequent_runs(texts, filters, min_count))
    shared = texts.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def singles() -> pa.RecordBatch:
            """The counts of words and, as the empty phrase, of all words of each language."""
            rows = [(*ids.words[i], n) for i, n in enumerate(counts[: len(ids.words)].tolist()) if n]
            rows = [(lang, word.decode(), n) for lang, word, n in sorted(rows)] + [(lang, "", n) for lang, n in totals.items()]
            return Run(*map(list, zip(*rows, strict=True)) if rows else ([], [], [])).batch()

        ids, trie, counts, totals = WordIds(), PhraseTrie(), np.zeros(1, np.int64), {}
        for whole in batches:
            for batch in slices(whole, "text", BATCH_BYTES):
                for words in ids.of(batch):
                    single, *longer = [at for at, _ in ids.candidates(words, shared.value)]
                    known = words[single]
                    counts = np.bincount(known, minlength=len(ids.words)) + np.pad(counts, (0, len(ids.words) - len(counts)))
                    if (words > 0).any():
                        lang = ids.words[words.max()][0]
                        totals[lang] = totals.get(lang, 0) + int((words > 0).sum())
                    length = np.zeros(len(words), np.int64)  # of the longest phrase from each word on
                    for size, at in enumerate(longer, 2):
                        length[at] = size
                    at = np.flatnonzero(length)
                    data = words.astype(np.int32).tobytes()
                    for start, end in zip((4 * at).tolist(), (4 * (at + length[at])).tolist(), strict=True):
                        trie.add(data[start:end])
                full = len(ids.words) > TASK_WORDS
                if full or trie.entries > TRIE_ENTRIES:
                    for subtree in trie.take(0 if full else TRIE_ENTRIES // 2):
                        yield _sorted_run(subtree, ids.words)
                if full:
                    yield singles()
                    ids, counts, totals = WordIds(), np.zeros(1, np.int64), {}
        for subtree in trie.take(0):
            yield _sorted_run(subtree, ids.words)
        yield singles()

    runs = texts.select("lang", "text").mapInArrow(run, "lang string, phrase string, n long")
    # All rows of a phrase share its first words. Three of them keep partitions even when one pair is very common.
    prefix = F.substring_index("phrase", " ", 3)
    merged = runs.repartition("lang", prefix).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return merged.where((F.col("n") >= min_count) | (F.col("phrase") == ""))


def _joined(lang: str, phrase: str) -> F.Column:
    return F.concat_ws("\n", lang, phrase)


def score_phrases(counts: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) of every phrase of two or more words, for the cut with the lowest score.

    A cut splits the phrase, counted ``a`` times, into two parts counted ``l`` and ``r`` times.
    """
    split = F.split("phrase", " ")
    sides = (
        counts.where(F.size(split) > 1)
        .select("lang", "phrase", F.col("n").alias("a"), split.alias("_words"))
        .select("*", F.explode(F.sequence(F.lit(1), F.size("_words") - 1)).alias("_cut"))
        .select(
            "lang", "phrase", "a", "_cut",
            F.posexplode(F.array(
                F.concat_ws(" ", F.slice("_words", F.lit(1), F.col("_cut"))),
                F.concat_ws(" ", F.slice("_words", F.col("_cut") + 1, F.size("_words") - F.col("_cut"))),
            )).alias("_side", "_part"),
        )
        .withColumn("_key", _joined("lang", "_part"))
    )
    known = counts.select(_joined("lang", "phrase").alias("_key"), F.col("n").alias("_n"))
    cuts = (
        skew_safe_left_join(sides, known, "_key")
        .groupBy("lang", "phrase", "a", "_cut")
        .agg(F.max(F.when(F.col("_side") == 0, F.col("_n"))).alias("l"), F.max(F.when(F.col("_side") == 1, F.col("_n"))).alias("r"))
    )
    exact = [F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r")]
    score = F.call_function("div", exact[0] * F.lit(SCORE_SCALE).cast("decimal(7,0)"), exact[1] + exact[2])
    best = F.min(F.struct(score.alias("score"), "_cut", "l", "r")).alias("_best")
    return cuts.groupBy("lang", "phrase", "a").agg(best).select("lang", "phrase", "a", "_best.l", "_best.r", "_best.score")


def uncovered(scored: DataFrame, percent: int = COVERED_PERCENT) -> DataFrame:
    """``scored`` without phrases that are mostly part of one longer phrase, kept or not: in ``percent`` of their places."""
    split = F.split("phrase", " ")
    inner = (
        scored.where(F.size(split) > 2)
        .select("lang", "a", split.alias("_words"))
        .select("*", F.explode(F.sequence(F.lit(2), F.size("_words") - 1)).alias("_size"))
        .select("*", F.explode(F.sequence(F.lit(1), F.size("_words") - F.col("_size") + 1)).alias("_from"))
        .groupBy("lang", F.concat_ws(" ", F.slice("_words", F.col("_from"), F.col("_size"))).alias("phrase"))
        .agg(F.max("a").cast("decimal(19,0)").alias("_longer"))
    )
    covered = F.col("_longer") * 100 >= F.col("a").cast("decimal(19,0)") * percent
    return scored.join(inner, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False))).drop("_longer")


def top_phrases(scored: DataFrame, top: int = TOP) -> DataFrame:
    """The first ``top`` phrases of each language by score, then count, then phrase, with ``rank``.

    Parts of a language are cut to ``top`` rows first, so no task ranks a whole language.
    """
    best = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    for keys in (["lang", part], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).where(F.col("rank") <= top)
    return scored


def collocations(texts: DataFrame) -> DataFrame:
    """The leading phrases of two to four words of every language in ``texts`` (``lang``, ``text``).

    ``n`` counts the language's words, ``a`` the phrase, ``l`` and ``r`` its parts at the weakest cut.
    """
    counts = materialize(count_phrases(texts))
    words = counts.where(F.col("phrase") == "").select("lang", "n")
    scored = materialize(score_phrases(counts.where(F.col("phrase") != "")))
    return top_phrases(uncovered(scored)).join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark, data_dir: str) -> DataFrame:
    """The leading phrases of every language in ``documents``."""
    found = collocations(spark.read.parquet(f"{data_dir}/documents.parquet").select("lang", "text"))
    return found.withColumn("rank", F.col("rank").cast("long"))
