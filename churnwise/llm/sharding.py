"""Even shards by sampled splitters.

A size-weighted sample of sort keys gives quantile boundaries, records are
range-partitioned between them, ranges that came out overfull are subdivided
by a denser sample, and the exact sizes of the ranges then decide where each
shard begins. Shards follow the key order, so records with neighbouring keys
share a shard and shard sizes differ by about one record.

The driver only sees the sample and one row per range: a few dozen values per
million records.

Defined results: a NULL text has no bytes; every record counts one byte more
than its text, so empty texts spread too. Records that repeat a key are
ordered by id; repeated rows with equal key and id are interchangeable. An
empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 500_000
RANGES_PER_SHARD = 8
SAMPLES_PER_RANGE = 32
OVERFULL = 2.0  # times the intended size of a range


def copies_key(text: Column, record_id: Column) -> Column:
    """A sort key that puts equal texts next to each other and can still be cut between them.

    The upper 40 bits come from the text, the lower 24 from the record's id.
    """
    high = F.shiftleft(F.shiftright(F.xxhash64(text), 24), 24)
    return high.bitwiseOR(F.xxhash64(record_id).bitwiseAND(F.lit((1 << 24) - 1)))


def _range_of(splitters: np.ndarray):
    @F.pandas_udf("int")
    def find(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, key.to_numpy(), side="right").astype(np.int32))

    return find


def _sample(narrow: DataFrame, per_byte: float, seed: int) -> np.ndarray:
    """Sorted keys, each drawn with a probability proportional to its record's size."""
    drawn = narrow.where(F.rand(seed) < F.col("_size") * F.lit(per_byte)).select("_key")
    return np.sort(drawn.toPandas()["_key"].to_numpy(np.int64))


def _quantiles(sample: np.ndarray, parts: int) -> np.ndarray:
    at = np.arange(1, parts) * len(sample) // parts
    return np.unique(sample[at]) if len(sample) else sample


def _fill(narrow: DataFrame, splitters: np.ndarray) -> pd.DataFrame:
    """Records and bytes of every range."""
    sizes = (
        narrow.groupBy(_range_of(splitters)("_key").alias("range"))
        .agg(F.count("*").alias("rows"), F.sum("_size").alias("bytes"))
        .toPandas()
        .set_index("range")
    )
    return sizes.reindex(range(len(splitters) + 1), fill_value=0)


def _splitters(narrow: DataFrame, rows: int, total: int, shards: int) -> tuple[np.ndarray, pd.DataFrame]:
    parts = max(shards * RANGES_PER_SHARD, math.ceil(rows / ROWS_PER_RANGE))
    splitters = _quantiles(_sample(narrow, parts * SAMPLES_PER_RANGE / total, seed=1), parts)
    while True:
        sizes = _fill(narrow, splitters)
        fill = np.maximum(sizes["bytes"] * parts / total, sizes["rows"] * parts / rows)
        overfull = [int(i) for i in np.flatnonzero(fill > OVERFULL)]
        inside = narrow.where(_range_of(splitters)("_key").isin(overfull))
        more = _sample(inside, 4 * parts * SAMPLES_PER_RANGE / total, seed=2) if overfull else splitters[:0]
        place = np.searchsorted(splitters, more, side="right")
        cuts = [_quantiles(more[place == i], 2 * math.ceil(fill[i])) for i in overfull]
        finer = np.unique(np.concatenate([splitters, *cuts]))
        if len(finer) == len(splitters):  # nothing overfull, or single large records that can't be divided
            return splitters, sizes
        splitters = finer


def shard(records: DataFrame, key: Column, record_id: str, size: Column, shards: int = 16) -> DataFrame:
    """``records`` with ``shard`` (from 0) and ``slot`` (its place in the shard, gapless from 0).

    ``key`` is a non-NULL long that orders the records; ``size`` is what the
    shards share evenly. All columns of ``records`` are kept.
    """
    keyed = records.withColumns({"_key": key, "_size": size.cast("long")})
    narrow = keyed.select("_key", "_size", F.col(record_id).alias("_id"))
    rows, total = narrow.agg(F.count("*"), F.coalesce(F.sum("_size"), F.lit(0))).first()
    if not rows:
        return records.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    splitters, sizes = _splitters(narrow, rows, total, shards)
    before = sizes.cumsum().shift(fill_value=0)
    find = _range_of(splitters)

    def placed(frame: DataFrame, id_col: str) -> DataFrame:
        """Each record's rank and shard in the order of all records, from its range's offsets and its place in the range."""
        offsets = F.broadcast(
            records.sparkSession.createDataFrame(
                [(int(i), int(r), int(b)) for i, r, b in before[["rows", "bytes"]].itertuples()],
                "_range int, _rows_before long, _bytes_before long",
            )
        )
        order = Window.partitionBy("_range").orderBy("_key", id_col)
        frame = frame.withColumns(
            {
                "_place": F.row_number().over(order),
                "_bytes": F.sum("_size").over(order.rowsBetween(Window.unboundedPreceding, -1)),
            }
        ).join(offsets, "_range")
        middle = F.col("_bytes_before") + F.coalesce("_bytes", F.lit(0)) + F.col("_size") / 2
        return frame.withColumns(
            {
                "_rank": F.col("_rows_before") + F.col("_place") - 1,
                "shard": F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int"),
            }
        )

    # A shard begins inside one range; only those few ranges are numbered to find the first record of each shard.
    edges = np.arange(1, shards) * total / shards
    held = np.flatnonzero(sizes["rows"])  # ranges can be empty, above all in small tables
    place = np.searchsorted(before["bytes"].to_numpy()[held], edges, side="right") - 1
    near = {int(held[np.clip(i + d, 0, len(held) - 1)]) for i in place for d in (-1, 0, 1)} | {int(held[0])}
    edge_rows = narrow.withColumn("_range", find("_key")).where(F.col("_range").isin(sorted(near)))
    first = placed(edge_rows, "_id").groupBy("shard").agg(F.min("_rank").alias("_first"))
    starts = F.broadcast(records.sparkSession.createDataFrame(first.collect(), "shard int, _first long"))
    return (
        placed(keyed.withColumn("_range", find("_key")), record_id)
        .join(starts, "shard")
        .withColumn("slot", F.col("_rank") - F.col("_first"))
        .select(*[F.col(f"`{c}`") for c in records.columns], "shard", "slot")
    )


def shard_documents(spark, data_dir: str) -> DataFrame:
    """All ``documents`` in 16 shards of nearly equal bytes, equal texts side by side."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    key = copies_key(F.col("text"), F.col("doc_id"))
    return shard(docs, key, "doc_id", size).select(
        "doc_id",
        size.cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
