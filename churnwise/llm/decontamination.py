"""Find benchmark items inside training documents.

The test items form a small BM25 inverted index that every executor holds.
Each training document is cut into overlapping passages, and each passage is a
query that must retrieve every item scoring above a threshold. Block-max
bounds keep that cheap: a passage first adds up the largest score that each of
its words can give to any item, then to any item of a block, and only blocks
that could still reach the threshold are scored in full. Scores are relative
to the score of the item's own text, so 1 means all of its words are there.

Retrieved items are then verified: of the word runs of the question, and of
the answer where there is one, at least 80 % must occur in that part of the
document. One changed word breaks more than a fifth of a short text's runs, so
there it is enough that 80 % of the words stand in line with those of the document.

Item sets of any size work: the index is built and queried for
:data:`ITEMS_AT_ONCE` items at a time, which bounds what is sent to executors.

Defined results: NULL or empty documents contain nothing, items without words
are never found, equal items are all reported, and empty tables give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.text import Words, distinct, shingle_hashes, slices

ITEMS_AT_ONCE = 2_000
RETRIEVE = 0.7  # share of an item's own score that a passage must reach
OVERLAP = 0.8  # share of its word runs that must be found
RUN = 5  # words
BLOCK = 16  # items whose bounds are kept together
K1, B = 1.2, 0.75
HITS = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
_FILTER_BITS = 22


def _runs(words: np.ndarray) -> np.ndarray:
    """The distinct runs of :data:`RUN` words; a shorter text is one run."""
    return distinct(shingle_hashes(words, min(RUN, len(words)))) if len(words) else words


class Index:
    """BM25 over test items of at most ``longest`` words, in blocks with upper bounds."""

    def __init__(self, items: list[tuple[int, np.ndarray, np.ndarray]], longest: int, mean_length: float, idf: dict[int, float]):
        self.items, self.longest = items, longest
        self.terms = distinct(np.concatenate([np.concatenate(i[1:]) for i in items]))
        self.block_most = np.zeros((len(self.terms), -(-len(items) // BLOCK)), np.float32)
        self.scores: list[tuple[np.ndarray, np.ndarray]] = []  # terms and score of each item
        for n, (_, question, answer) in enumerate(items):
            words = np.concatenate([question, answer])
            found, counts = np.unique(words, return_counts=True)
            tf = counts * (K1 + 1) / (counts + K1 * (1 - B + B * len(words) / mean_length))
            score = tf * np.array([idf[int(t)] for t in found])
            terms, score = np.searchsorted(self.terms, found), (score / score.sum()).astype(np.float32)
            self.scores.append((terms, score))
            self.block_most[terms, n // BLOCK] = np.maximum(self.block_most[terms, n // BLOCK], score)
        self.most = self.block_most.max(1)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.terms >> np.uint64(64 - _FILTER_BITS)] = True

    def term_ids(self, words: np.ndarray) -> np.ndarray:
        """The term of each word, or -1."""
        ids = np.full(len(words), -1, np.int64)
        maybe = np.flatnonzero(self.filter[words >> np.uint64(64 - _FILTER_BITS)])
        at = np.minimum(np.searchsorted(self.terms, words[maybe]), len(self.terms) - 1)
        same = self.terms[at] == words[maybe]
        ids[maybe[same]] = at[same]
        return ids

    def retrieve(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
        """(text, first word, last word, item, score) of every passage and item above the threshold."""
        ids = self.term_ids(words)
        bound = np.concatenate([[0.0], np.cumsum(np.where(ids >= 0, self.most[ids], 0), dtype=np.float64)])
        passages = np.maximum(1, -(-np.diff(offsets) // self.longest) - 1)  # half overlapping, the last one may be short
        text = np.repeat(np.arange(len(passages)), passages)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(passages) - passages, passages)
        start = offsets[text] + nth * self.longest
        end = np.minimum(start + 2 * self.longest, offsets[text + 1])
        for p in np.flatnonzero(bound[end] - bound[start] >= RETRIEVE):
            terms = ids[start[p] : end[p]]
            terms = distinct(terms[terms >= 0])
            for block in np.flatnonzero(self.block_most[terms].sum(0) >= RETRIEVE):
                for n, (own, scores) in enumerate(self.scores[block * BLOCK : (block + 1) * BLOCK], block * BLOCK):
                    score = float(scores[np.isin(own, terms, assume_unique=True)].sum())
                    if score >= RETRIEVE:
                        yield int(text[p]), int(start[p]), int(end[p]), int(n), score


def build_indexes(items: list[tuple[int, str, str]]) -> list[Index]:
    """An index for each class of item lengths, so that passages are about as long as the items they look for."""
    questions, answers = (Words(pa.array([i[k] for i in items], pa.string())) for k in (1, 2))
    part = lambda w, n: w.hashes[w.offsets[n] : w.offsets[n + 1]]
    rows = [(item[0], part(questions, n), part(answers, n)) for n, item in enumerate(items)]
    rows = [r for r in rows if len(r[1])]
    if not rows:
        return []
    terms, holding = np.unique(np.concatenate([distinct(np.concatenate(r[1:])) for r in rows]), return_counts=True)
    idf = dict(zip(terms.tolist(), np.log(1 + (len(rows) - holding + 0.5) / (holding + 0.5)).tolist(), strict=True))
    lengths = np.array([len(q) + len(a) for _, q, a in rows])
    classes = np.maximum(16, 2 ** np.ceil(np.log2(lengths))).astype(int)
    return [Index([rows[i] for i in np.flatnonzero(classes == c)], int(c), lengths.mean(), idf) for c in np.unique(classes)]


def _search(docs: DataFrame, items: list[tuple[int, str, str]]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(build_indexes(items))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                words, best = Words(batch.column("text")), {}
                for index in shared.value:
                    for text, start, end, n, score in index.retrieve(words.hashes, words.offsets):
                        item_id, question, answer = index.items[n]
                        start = max(start - index.longest, words.offsets[text])
                        end = min(end + index.longest, words.offsets[text + 1])
                        passage = words.hashes[start:end]
                        overlaps = [_overlap(part, passage) for part in (question, answer)]
                        if min(overlaps) >= OVERLAP:
                            best[text, item_id] = max(best.get((text, item_id), (0.0,)), (score, *overlaps))
                ids = batch.column("doc_id").take(pa.array([t for t, _ in best], pa.int64()))
                columns = list(zip(*best.values(), strict=True)) or [[]] * 3
                found = [ids, pa.array([i for _, i in best], pa.int64()), *(pa.array(c, pa.float64()) for c in columns)]
                yield pa.RecordBatch.from_arrays(found, names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, HITS)


def _overlap(part: np.ndarray, passage: np.ndarray) -> float:
    """Share of the runs of ``part`` that ``passage`` holds; a missing part is no objection."""
    if not len(part):
        return 1.0
    found = float(np.isin(_runs(part), shingle_hashes(passage, min(RUN, len(part)))).mean())
    is_short = RUN > (1 - OVERLAP) * (len(part) - RUN + 1)
    return max(found, _aligned(part, passage)) if is_short and found < OVERLAP else found


def _aligned(part: np.ndarray, passage: np.ndarray) -> float:
    """Share of the words of ``part`` that stand in line in ``passage``, where one word may be missing or added."""
    n = len(part)
    around = np.concatenate([np.zeros(n, np.uint64), passage, np.zeros(n, np.uint64)])
    same = np.lib.stride_tricks.sliding_window_view(around, n) == part
    before = np.concatenate([np.zeros((len(same), 1), np.int64), np.cumsum(same, 1)], 1)
    after = before[:, -1:] - before
    # The words up to some place at one shift, and the others at the same or a neighbouring one.
    most = max((before + after).max(), (before[1:] + after[:-1]).max(), (before[:-1] + after[1:]).max())
    return float(most / n)


def find_items(docs: DataFrame, items: DataFrame, question: str = "text", answer: str | None = None) -> DataFrame:
    """One row for each document and test item inside it, with its retrieval score and verified overlaps."""
    items = items.select(
        F.col("item_id").cast("long").alias("item_id"), F.col(question).alias("q"), (F.col(answer) if answer else F.lit("")).alias("a")
    )
    parts = max(1, -(-items.count() // ITEMS_AT_ONCE))
    hits = None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("q", "a"), F.lit(parts)) == part).collect()
        found = _search(docs, [tuple(r) for r in rows])
        hits = found if hits is None else hits.unionByName(found)
    return hits


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a test item."""
    found = find_items(docs, items).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def benchmark_leaks(spark, data_dir: str) -> DataFrame:
    """Every ``benchmark`` item found in a whole text of ``documents``."""
    return find_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
