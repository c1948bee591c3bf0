"""Exact similarity join of documents on their word n-grams, by PartEnum signatures.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. For sets of a known size band that bounds by how many shingles
they can differ. The space of shingles is partitioned into more parts than
that, so two such sets agree on whole parts. Each set emits one signature for
every part but its emptiest ones, and linked sets are sure to share one. No
similar pair is lost, and no pair is compared without sharing a part, which
holds some four shingles.

Documents with equal sets are one class from the start. Of the members of a
signature, neighbours are compared first. Members that are still in different
components afterwards are compared by bitmaps, in blocks,
and only pairs whose bitmaps leave a link possible are ever written out.

Defined results: NULL and empty texts have no shingles and link with nothing,
not even with each other; a text shorter than a shingle is one shingle;
repeated rows are equal sets and link; rows without an id link only with equal
sets; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.joins import broadcast_if_small
from churnwise.llm.graph import components
from churnwise.llm.text import Words, distinct, mix, shingle_hashes, slices
from churnwise.session import materialize

WORDS = 5
PERCENT = 80
SIGNATURE_BITS = 40  # equal ones are candidates only, so a chance match costs a comparison and no link
BLOCK = 256  # members of a signature that are compared with as many others at once
FEW = 16  # members of a signature that are paired by id; many signatures then share a pair, which is compared once
BROADCAST_IDS = 1_000_000  # 8 MB; more ids are joined by a shuffle


def shingle_set(words: np.ndarray, n: int) -> np.ndarray:
    """The sorted distinct shingles of ``n`` words."""
    return distinct(shingle_hashes(words, min(n, len(words)))) if len(words) else words


def set_id(shingles: np.ndarray) -> int:
    """One hash for a whole set."""
    total = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def _bands(size: int, percent: int) -> list[int]:
    """The largest set size of the band that ``size`` lies in, and of the next one.

    A band reaches as far as a set that its smallest member can link with, so
    two linked sets lie in the same band or in neighbouring ones.
    """
    least, tops = 1, []
    while len(tops) < 2:
        most = least * 100 // percent
        if size <= most:
            tops.append(most)
        least = most + 1
    return tops


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The PartEnum signatures of a set; none where it can only link with equal sets, which are one class already."""
    found = [np.zeros(0, np.uint64)]
    values = mix(shingles ^ np.uint64(0xA0761D6478BD642F))
    for most in _bands(len(shingles), percent):
        differ = 2 * most * (100 - percent) // (100 + percent)
        if not differ:
            continue
        spare = 1 + differ // 8
        groups = differ + 1 + spare
        # The shingles are sorted, so equal ranges of their values are neighbours in the array.
        part = (((shingles >> np.uint64(32)) * np.uint64(groups)) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        sums, held = np.zeros(groups, np.uint64), np.bincount(part, minlength=groups)
        sums[part[first]] = np.add.reduceat(values, first)
        keys = mix(sums + mix(np.arange(groups, dtype=np.uint64) + np.uint64(most << 32)))
        # Linked sets agree in more parts than ``spare``. So many of the smallest, which say least, can go, but of one size all or none.
        found.append(keys[held >= np.sort(held)[spare]])
    return np.concatenate(found) >> np.uint64(64 - SIGNATURE_BITS)


def sketch(shingles: np.ndarray) -> bytes:
    """A bitmap of which hash cells hold an odd number of shingles.

    Two bitmaps differ in at most as many bits as their sets differ in
    shingles. Larger sets have larger bitmaps; halves of one can be combined
    by XOR to compare it with a smaller one.
    """
    bits = max(1024, 1 << (2 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _bitmaps(members: list[dict]) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids, components, sizes and bitmaps of a block's members, for each length of bitmap."""
    for length in {len(m["sketch"]) for m in members}:
        rows = [m for m in members if len(m["sketch"]) == length]
        columns = (np.array([m[c] for m in rows], np.int64) for c in ("set_id", "component", "n_shingles"))
        yield *columns, np.frombuffer(b"".join(m["sketch"] for m in rows), np.uint64).reshape(len(rows), -1)


def possible_links(left: list[dict], right: list[dict], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of members in different components whose sizes and bitmaps don't rule out a link."""
    for ids, parts, sizes, maps in _bitmaps(left):
        for ids2, parts2, sizes2, maps2 in _bitmaps(right):
            ours, theirs = maps, maps2
            while ours.shape[1] > theirs.shape[1]:
                ours = ours[:, : ours.shape[1] // 2] ^ ours[:, ours.shape[1] // 2 :]
            while theirs.shape[1] > ours.shape[1]:
                theirs = theirs[:, : theirs.shape[1] // 2] ^ theirs[:, theirs.shape[1] // 2 :]
            for i in range(len(ids)):
                differ = np.bitwise_count(ours[i] ^ theirs).sum(1, dtype=np.int64)
                most = (100 - percent) * (sizes[i] + sizes2) // (100 + percent)
                least = np.abs(sizes[i] - sizes2)
                for other in ids2[(np.maximum(differ, least) <= most) & (parts[i] != parts2)].tolist():
                    yield min(int(ids[i]), other), max(int(ids[i]), other)


def _each_set(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for whole in batches:
        for batch in slices(whole, "text"):
            w = Words(batch.column("text"))
            yield batch, [shingle_set(w.hashes[a:b], n) for a, b in zip(w.offsets[:-1], w.offsets[1:], strict=True)]


def _members(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, and ``set_id`` and ``sketch``, which are NULL for an empty set."""

    def run(batches):
        for batch, sets in _each_set(batches, n):
            columns = (
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([sketch(s) if len(s) else None for s in sets], pa.binary()),
            )
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_shingles", "set_id", "sketch"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_id long, sketch binary"
    )


def _signed(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``signature`` and ``set_id``; a task signs equal sets once."""

    def run(batches):
        seen: set[int] = set()
        for _, sets in _each_set(batches, n):
            ids, keys, held = [], [], 0
            for s in sets:
                if len(s) and (own := set_id(s)) not in seen:
                    seen.add(own)
                    keys.append(signatures(s, percent))
                    ids.append(own)
                    held += len(keys[-1])
            if held:
                columns = np.concatenate(keys).view(np.int64), np.repeat(np.array(ids), [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["signature", "set_id"])

    return docs.select("text").mapInArrow(run, "signature long, set_id long")


def _plausible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose sizes and bitmaps don't rule out a link."""

    def check(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("a_set").to_pylist(), batch.column("b_set").to_pylist(), strict=True):
                a, b = ([{**x, "set_id": i, "component": i}] for i, x in enumerate((a, b)))
                keep.append(any(True for _ in possible_links(a, b, percent)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    for side in "ab":
        own = sketches.select(F.col("set_id").alias(side), F.struct("n_shingles", "sketch").alias(f"{side}_set"))
        pairs = pairs.join(own, side)
    return materialize(pairs.mapInArrow(check, "a long, b long"))


def _linked(docs: DataFrame, members: DataFrame, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of set ids whose sets really are similar enough."""
    needed = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    one = members.join(needed, "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))

    def sets(batches):
        for batch, found in _each_set(batches, n):
            # Where an id repeats with another text, only the text that made the set counts.
            mine = [i for i, (s, own) in enumerate(zip(found, batch.column("set_id").to_pylist(), strict=True)) if set_id(s) == own]
            batch, found = batch.take(pa.array(mine, pa.int64())), [found[i] for i in mine]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            values = pa.array(np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("set_id"), pa.ListArray.from_arrays(pa.array(ends), values)], names=["set_id", "s"])

    few = broadcast_if_small(materialize(one), BROADCAST_IDS)
    texts = docs.select("doc_id", "text").join(few, "doc_id").select("set_id", "text")
    stored = materialize(texts.mapInArrow(sets, "set_id long, s array<long>"))

    def verify(batches):
        for batch in batches:
            a, b = batch.column("sa"), batch.column("sb")
            keep = []
            for i in range(batch.num_rows):
                x, y = a[i].values.to_numpy(), b[i].values.to_numpy()
                shared = len(x) + len(y) - len(distinct(np.concatenate([x, y])))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    with_sets = pairs.join(stored.select(F.col("set_id").alias("a"), F.col("s").alias("sa")), "a").join(
        stored.select(F.col("set_id").alias("b"), F.col("s").alias("sb")), "b"
    )
    return materialize(with_sets.select("a", "b", "sa", "sb").mapInArrow(verify, "a long, b long"))


def similar_documents(docs: DataFrame, n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that a document reaches by links.

    Documents link when ``percent`` % of their joint shingles of ``n`` words are common to both.
    """
    members = materialize(_members(docs, n))
    same = Window.partitionBy("signature")
    ordered = same.orderBy("set_id")
    shared = (
        _signed(docs, n, percent)
        .withColumns(
            {
                "before": F.lag("set_id").over(ordered),
                "after": F.lead("set_id").over(ordered),
                "first": F.first("set_id").over(ordered),
                "all": F.sum(F.pmod(F.xxhash64("set_id"), F.lit(1 << 31))).over(same),
            }
        )
        .where("before != set_id or after != set_id")
    )
    # Near copies share many signatures; signatures with the same members are kept once.
    group = ["first", "all"]
    neighbours = materialize(shared.select(*group, "before", "set_id").distinct())
    sketches = members.where("set_id is not null").select("set_id", "n_shingles", "sketch").dropDuplicates(["set_id"])
    pairs = neighbours.where("before < set_id").select(F.col("before").alias("a"), F.col("set_id").alias("b")).distinct()
    links = _linked(docs, members, _plausible(pairs, sketches, percent), n, percent)
    found = materialize(components(links))

    # Neighbours need not be similar where others are: compare what is still apart.
    placed = neighbours.select(*group, "set_id").distinct().join(found.withColumnRenamed("node", "set_id"), "set_id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "set_id"))
    apart = placed.groupBy(*group).agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("size"))
    unsettled = materialize(placed.join(apart.where("x != y and size > 2").select(*group), group))
    # Only members of one signature are compared: clusters that span signatures can hold most of a corpus.
    sizes = unsettled.groupBy(*group).agg(F.count("*").alias("size"))
    sized = unsettled.join(sizes, group).withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
    few = sized.where(F.col("size") <= FEW).groupBy(*group).agg(F.collect_list(F.struct("set_id", "component")).alias("members"))
    few = few.select(F.explode("members").alias("x"), "members").select("x", F.explode("members").alias("y"))
    few = few.where("x.set_id < y.set_id and x.component != y.component").selectExpr("x.set_id as a", "y.set_id as b").distinct()
    blocks = materialize(
        sized.where(F.col("size") > FEW)
        .join(sketches, "set_id")
        .groupBy(*group, "blocks", F.pmod(F.xxhash64("set_id"), "blocks").cast("int").alias("block"))
        .agg(F.collect_list(F.struct("set_id", "component", "n_shingles", "sketch")).alias("members"))
    )

    def compare(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                found = set(possible_links(batch.column("members")[i].as_py(), batch.column("others")[i].as_py(), percent))
                columns = list(zip(*found, strict=True)) or [[], []]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["a", "b"])

    # Most signatures fill one block, which needs no join. Otherwise each pair of blocks has its own key and may run anywhere.
    single, several = blocks.where("blocks = 1"), blocks.where("blocks > 1")
    low = several.select(*group, F.col("block").alias("low"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("high"), "members")
    high = several.select(*group, F.explode(F.sequence(F.lit(0), "block")).alias("low"), F.col("block").alias("high"), F.col("members").alias("others"))
    met = single.select("members", F.col("members").alias("others")).union(low.join(high, [*group, "low", "high"]).select("members", "others"))
    few = _plausible(few.join(pairs, ["a", "b"], "left_anti"), sketches, percent)
    rest = met.mapInArrow(compare, "a long, b long").join(pairs, ["a", "b"], "left_anti")
    more = _linked(docs, members, materialize(rest.union(few).distinct()), n, percent)
    return _with_components(members, components(links.union(more)) if not more.isEmpty() else found)


def _with_components(members: DataFrame, found: DataFrame) -> DataFrame:
    classes = members.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    classes = classes.join(found.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return members.join(classes.join(smallest, "component").select("set_id", "component_id"), "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_similar(docs: DataFrame, n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with the smallest id of each component of similar documents."""
    found = similar_documents(docs, n, percent)
    others = found.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def near_duplicates(spark, data_dir: str) -> DataFrame:
    """Components of ``documents`` whose sets of four-word shingles are 85 % alike."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), n=4, percent=85)
