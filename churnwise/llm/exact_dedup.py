"""Exact deduplication that no large group of copies can slow down.

Copies are combined in three steps, each grouping by the full text and not
by its digest alone: inside every input partition, then per digest and salt,
then per digest. A text that makes up a third of the corpus therefore
reaches a shuffle as one row per partition, and its final group has one row
per salt.

Defined results: NULL text counts as empty, and all empty texts are copies
of each other. A row without an id is kept only when its whole group has no
id. Repeated rows with the same id and text are all marked kept;
:func:`drop_copies` returns one of them. An empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.text import ascii_lower
from churnwise.session import materialize

SALTS = 16


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _combined(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys, "text").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))


def copy_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """One row per input row: ``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are copies when they are identical after lower-casing A-Z; of each
    group the largest id stays. ``digest`` groups candidate copies; when two
    different texts share a digest, their rows are told apart by text.
    """
    rows = docs.select(F.col(id_col).alias("id"), ascii_lower(F.col(text_col)).alias("text"))
    rows = rows.withColumn("digest", digest(F.col("text")))
    # The partial aggregation of this step is the combining inside each input partition.
    local = rows.select(
        "digest", "text", (F.spark_partition_id() % SALTS).alias("salt"), F.col("id").alias("keep_id"), F.lit(1).alias("group_size")
    )
    groups = _combined(_combined(local, "digest", "salt"), "digest")
    by_digest = materialize(
        groups.groupBy("digest").agg(
            F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"), F.count("*").alias("texts")
        )
    )
    shared = by_digest.where("texts > 1").select("digest")
    if shared.isEmpty():
        found = rows.select("id", "digest", sha256(F.col("text")).alias("text_sha256")).join(
            by_digest.drop("texts"), "digest"
        )
    else:
        keyed = rows.withColumn("text_sha256", sha256(F.col("text")))
        unique = keyed.drop("text").join(by_digest.where("texts = 1").drop("texts"), "digest")
        told_apart = keyed.join(groups.join(shared, "digest", "left_semi"), ["digest", "text"]).drop("text")
        found = unique.unionByName(told_apart)
    return found.select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every group of copies, all columns as they were."""
    kept = materialize(
        copy_groups(docs, id_col, text_col)
        .where("kept")
        .groupBy(F.col(id_col).alias("_id"), F.col("text_sha256").alias("_digest"))
        .agg(F.count("*").alias("_rows"))
    )
    # The columns travel as one value, so that none of them can clash with the digest.
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    marked = docs.select(F.col(id_col).alias("id"), sha256(ascii_lower(F.col(text_col))).alias("digest"), whole)
    match = (marked["digest"] == kept["_digest"]) & marked["id"].eqNullSafe(kept["_id"])
    rows = marked.join(kept, match, "left_semi")
    if not kept.where("_rows > 1").isEmpty():  # the table repeats whole rows
        rows = rows.dropDuplicates(["id", "digest"])
    return rows.select("row.*")


def exact_copies(spark, data_dir: str) -> DataFrame:
    """Copy groups of the whole ``documents`` table in ``data_dir``."""
    return copy_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
