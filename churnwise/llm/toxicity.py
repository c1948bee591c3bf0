"""Toxicity scores from a sparse logistic regression trained with FTRL-proximal.

Features are hashed words and their stems (first bytes), pairs of neighbouring
words and skip-grams (pairs with one word between them), each counted once per
text. Stems let inflected forms that never trained count too. FTRL-proximal gives
every coordinate its own learning rate and its L1 term keeps most weights at
exactly zero, so the model is a short list of (feature, weight) pairs that is
sent to every executor.

Training uses at most ``max_examples`` labelled texts, drawn evenly. They are
split over independent learners of about :data:`EXAMPLES_PER_LEARNER` texts
each, whose weights are averaged.
Scoring reads every text to its end. Since only telling features have
weights, a long text does not dilute them.

Defined results: NULL and empty texts get the model's base rate. Rows with a
NULL label do not train. Without labelled rows every score is 0.5.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.text import Words, distinct, mix, slices

BITS = 22
STEMS = (4, 5)  # bytes
EXAMPLES_PER_LEARNER = 3_000
MAX_EXAMPLES = 24_000
EPOCHS = 3
THRESHOLD = 0.3
ALPHA, BETA, L1, L2 = 1.0, 1.0, 2.0, 1.0
MIN_TEXTS = 3  # texts of one learner that must hold a feature before it can carry weight


@dataclass(frozen=True)
class Model:
    """Nonzero weights by hashed feature, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a batch and the text of each; a text may repeat a feature."""
    h, text = words.hashes, words.text_of_word
    stems = [words.prefixes(n) for n in STEMS]
    keys, texts = [h, *(s[s != 0] for s in stems)], [text, *(text[s != 0] for s in stems)]
    for gap, salt in ((1, 0x9E6C63D0876A9A75), (2, 0xC2B2AE3D27D4EB4F)):
        same = text[:-gap] == text[gap:]
        keys.append(mix(h[:-gap] * np.uint64(salt) + h[gap:])[same])
        texts.append(text[gap:][same])
    return (np.concatenate(keys) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(texts)


def _distinct(features: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = distinct((texts << BITS) | features)
    return both & ((1 << BITS) - 1), both >> BITS


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            features, texts = _distinct(*_features(Words(batch.column("text"))))
            ends = np.searchsorted(texts, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(features.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("learner"), batch.column("label"), lists], names=["learner", "label", "features"]
            )


def _learn(examples: pd.DataFrame) -> pd.DataFrame:
    """FTRL-proximal over one learner's examples; returns its nonzero weights, the bias as feature -1."""
    rows = [np.asarray(f, np.int64) for f in examples["features"]]
    texts_with = np.zeros(1 << BITS, np.int32)
    for r in rows:
        texts_with[r] += 1
    known = np.flatnonzero(texts_with >= MIN_TEXTS)
    place = np.zeros(1 << BITS, np.int32)  # 0: left out
    place[known] = np.arange(1, len(known) + 1)
    labels = examples["label"].to_numpy(np.float64)
    rows = [(p := place[r])[p > 0] for r in rows]
    z, n = np.zeros(len(known) + 1), np.zeros(len(known) + 1)
    l1 = np.full(len(z), L1)
    l1[0] = 0.0  # the bias

    def weights(i):
        return np.where(np.abs(z[i]) <= l1[i], 0.0, (np.sign(z[i]) * l1[i] - z[i]) / ((BETA + np.sqrt(n[i])) / ALPHA + L2))

    order = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for r in order.permutation(len(rows)):
            i = np.concatenate([[0], rows[r]])
            w = weights(i)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[r]
            z[i] += gradient - (np.sqrt(n[i] + gradient**2) - np.sqrt(n[i])) / ALPHA * w
            n[i] += gradient**2
    w = weights(np.arange(len(z)))
    used = np.flatnonzero((w != 0) | (np.arange(len(w)) == 0))
    return pd.DataFrame({"feature": np.concatenate([[-1], known])[used], "weight": w[used]})


def train(examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> Model:
    """Fit on ``text`` and ``label`` (0 or 1); ``id`` decides which rows are drawn and who learns from them."""
    examples = examples.where(F.col("label").isNotNull())
    available = max(1, examples.count())
    share = min(1.0, max_examples / available)
    learners = math.ceil(min(available, max_examples) / EXAMPLES_PER_LEARNER)
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    drawn = examples.where(draw < int(share * (1 << 30))).select(
        (draw % learners).cast("int").alias("learner"), F.col("label").cast("double").alias("label"), "text"
    )
    weights = (
        drawn.mapInArrow(_examples, "learner int, label double, features array<int>")
        .groupBy("learner")
        .applyInPandas(_learn, "feature long, weight double")
        .groupBy("feature")
        .agg((F.sum("weight") / learners).alias("weight"))
        .toPandas()
    )
    bias = weights["feature"] == -1
    rest = weights[~bias].sort_values("feature")
    return Model(rest["feature"].to_numpy(np.int64), rest["weight"].to_numpy(), float(weights["weight"][bias].sum()))


def toxicity(text: Column, model: Model) -> Column:
    """The probability, from 0 to 1, that a text is toxic."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        dense = np.zeros(1 << BITS, np.float32)
        dense[model.features] = model.weights
        scores = []
        for batch in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            features, rows = _features(Words(batch.column("text")))
            telling = dense[features] != 0
            features, rows = _distinct(features[telling], rows[telling])
            total = np.bincount(rows, dense[features], batch.num_rows) + model.bias
            scores.append(1 / (1 + np.exp(-np.clip(total, -35, 35))))
        return pa.array(np.concatenate(scores) if scores else np.zeros(0))

    return score(text)


def is_held_out(record_id: Column) -> Column:
    """True for the quarter of all ids that never trains."""
    return F.crc32(record_id.cast("string").cast("binary")) % 4 == 2


def labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Training examples: the texts whose ``toxic`` label is known, without the held-out quarter."""
    known = labels.where(F.col("toxic").isNotNull() & ~is_held_out(F.col("doc_id"))).select("doc_id", "toxic")
    return docs.join(known, "doc_id").select(F.col("doc_id").alias("id"), "text", F.col("toxic").alias("label"))


def score_documents(spark, data_dir: str) -> DataFrame:
    """Toxicity of every whole text of ``documents``, learned from the labels outside the held-out quarter."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = train(labelled(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
