"""Drawing the documents that look most like a target collection.

Every run of up to ``n`` neighbouring words of a text is a feature, and its
checksum puts it into one of a fixed number of buckets. How much more often a
bucket occurs in the target texts than in the corpus gives the bucket's gain;
a document's weight is the sum of its features' gains. Adding random noise of
the right shape (Gumbel) to the weights and taking the highest scores draws
documents without replacement in proportion to their importance. The noise
comes from a hash of seed and id, so a rerun draws the same documents.

A text is scanned once: everything between words becomes a single space, and
an overlapping pattern search then yields each run of words as a span whose
bytes are counted by checksum. The buckets are stored and read again for the
weights. Only counts per bucket and per range of scores reach the driver.

Defined results: NULL and empty texts have no features and weight 0; repeated
rows are scored alike and drawn independently; documents without an id have no
noise, so they have no score and are never drawn; an empty table gives an
empty result. Memory follows the longest single text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from churnwise.llm.text import slices
from churnwise.session import work_dir

BUCKETS = 10_000
SEED = 2024
MIN_WORDS = 20
PERCENT = 10
BATCH_BYTES = 4 << 20
SCORE_RANGES = 1000

# Words are runs of digits, ASCII letters and all characters beyond ASCII, whose UTF-8 bytes are all above 127.
_WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()


def spans(n: int) -> regex.Pattern:
    """Matches runs of exactly ``n`` words in a text whose words are one space apart."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (n - 1))


def word_runs(text: bytes, patterns: list[regex.Pattern]) -> Iterator[bytes]:
    """All runs of words that ``patterns`` match, overlapping ones included."""
    spaced = b" ".join(text.translate(_WORD_BYTES).split())
    for pattern in patterns:
        for match in pattern.finditer(spaced, overlapped=True):
            yield match[0]


def with_features(docs: DataFrame, text: str = "text", n: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """``docs`` with ``buckets`` and ``n_words`` in place of the text.

    ``buckets`` holds the bucket of every feature, one little-endian unsigned 32-bit integer each.
    """
    added = [StructField("buckets", BinaryType()), StructField("n_words", LongType())]
    kept = [f for f in docs.schema.fields if f.name not in (text, "buckets", "n_words")]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single, longer = [spans(1)], [spans(k) for k in range(2, n + 1)]
        for whole in batches:
            for batch in slices(whole, text, BATCH_BYTES):
                found, words = [], []
                for data in pc.fill_null(batch.column(text), "").cast(pa.binary()).to_pylist():
                    sums = [crc32(run) for run in word_runs(data, single)]
                    words.append(len(sums))
                    sums += [crc32(run) for run in word_runs(data, longer)]
                    found.append((np.array(sums, np.uint32) % np.uint32(buckets)).astype("<u4").tobytes())
                columns = [*map(batch.column, names), pa.array(found, pa.binary()), pa.array(words, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, "buckets", "n_words"])

    columns = [F.col(f"`{name}`") for name in [*names, text]]
    return docs.select(*columns).mapInArrow(run, StructType([*kept, *added]))


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features fall into each bucket, added up per task before anything is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for data in batch.column(0):
                counts += np.bincount(np.frombuffer(data.as_py(), "<u4"), minlength=buckets)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    partial = features.select("buckets").mapInArrow(run, "bucket long, n long")
    for bucket, n in partial.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1,000 times the logarithm of its share in the target over its share in the corpus, rounded down."""
    s, t = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    ratios = [(b + 1.0) * s / ((a + 1.0) * t) for a, b in zip(corpus.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weight(buckets: Column, gain: np.ndarray) -> Column:
    """The sum of the gains of a document's features."""

    @F.arrow_udf("long")
    def run(found: pa.Array) -> pa.Array:
        return pa.array([int(gain[np.frombuffer(data.as_py(), "<u4")].sum()) for data in found], pa.int64())

    return run(buckets)


def noise(record_id: Column, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths, rounded down, from the first 32 bits of a hash of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), record_id.cast("string")).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def draw(scored: DataFrame, record_id: str, eligible: Column, percent: int = PERCENT) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3... by falling ``score`` for the drawn share of eligible rows, else NULL.

    Equal scores are ranked by id. Score ranges of about equal size are ranked side by side, each from the number of
    rows in the ranges above it; rows that can't be drawn are not sorted. ``scored`` is read several times.
    """
    candidate = F.coalesce(eligible, F.lit(False)) & F.col("score").isNotNull()
    pool = scored.where(candidate)
    cuts = np.unique(pool.approxQuantile("score", np.linspace(0, 1, SCORE_RANGES + 1)[1:-1].tolist(), 0.2 / SCORE_RANGES))

    @F.arrow_udf("int")
    def range_of(score: pa.Array) -> pa.Array:
        return pa.array(len(cuts) - np.searchsorted(cuts, score.to_numpy(zero_copy_only=False)), pa.int32())

    sizes = dict(pool.groupBy(range_of("score")).count().collect())
    drawn = percent * sum(sizes.values()) // 100
    above, rows = [], 0
    for i in range(len(cuts) + 1):
        above.append(rows)
        rows += sizes.get(i, 0)
    reached = sum(n < drawn for n in above)  # ranges that hold drawn rows come first
    if not reached:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    top = candidate & (F.col("score") > float(cuts[-reached]) if reached <= len(cuts) else F.lit(True))
    before = F.broadcast(scored.sparkSession.createDataFrame(list(enumerate(above)), "_range int, _above long"))
    order = Window.partitionBy("_range").orderBy(F.desc("score"), record_id)
    ranked = scored.where(top).withColumn("_range", range_of("score")).join(before, "_range")
    ranked = ranked.withColumn("rank", F.col("_above") + F.row_number().over(order)).drop("_range", "_above")
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        scored.where(~top).withColumn("rank", F.lit(None).cast("long"))
    )


def resample(
    docs: DataFrame, target: DataFrame, record_id: str = "doc_id", n: int = 1, min_words: int = MIN_WORDS, percent: int = PERCENT
) -> DataFrame:
    """``docs`` with ``n_features``, ``weight``, ``score`` and ``rank`` in place of the text.

    ``target`` holds the texts that the drawn documents shall resemble; documents of fewer than ``min_words`` are not drawn.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "features")
    with_features(docs, n=n).write.parquet(folder)
    features = spark.read.parquet(folder)
    gain = gains(bucket_counts(features), bucket_counts(with_features(target, n=n)))
    weighed = features.withColumns(
        {"n_features": (F.octet_length("buckets") / 4).cast("long"), "weight": weight(F.col("buckets"), gain)}
    ).drop("buckets")
    scored = weighed.withColumn("score", F.col("weight") + noise(F.col(record_id)))
    scored.write.parquet(f"{folder}-scored")
    return draw(spark.read.parquet(f"{folder}-scored"), record_id, F.col("n_words") >= min_words, percent).drop("n_words")


def resample_documents(spark, data_dir: str) -> DataFrame:
    """Every document of ``documents`` with its weight against the texts of ``benchmark``, and the rank of those drawn."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet").select("text")
    return resample(docs, benchmark).select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long"))
