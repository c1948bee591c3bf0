"""Byte-pair encoding, phrase mining and importance sampling against plain restatements on small made-up tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from churnwise.llm import byte_pair, importance_sampling, phrases
from churnwise.llm.packing import SPLIT

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.fixture(scope="module")
def texts(spark):
    """Prose over few words in two languages and none, with capitals, punctuation, copies, empty and NULL texts."""
    rng = random.Random(5)
    vocabulary = ["Data", "plan", "the", "of", "new", "Ärger", "naïve", "x1", "l'été", "don't"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    rows = []
    for i in range(300):
        words = rng.choices(vocabulary, weights, k=rng.randint(1, 60))
        rows.append((i, "".join(w + rng.choice([" ", " ", " ", "  ", ", ", "\n", "\t"]) for w in words), rng.choice(["en", "de", None])))
    rows += [(300, None, "en"), (301, "", None), (302, "  \n", "de"), (303, "Free Roaming Pass " * 4000, "en"), *[(n, rows[3][1], "en") for n in (304, 304)]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("ids", F.lit("clash")).repartition(3)


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pair.read_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = byte_pair.codec(vocabulary).merges._mergeable_ranks
    return tiktoken.Encoding("whole", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_slices_and_ids_equal_the_pattern_based_library(vocabulary, library):
    rng = random.Random(3)
    alphabet = list("'''strevlmdSab 1 2  \t\n\r,.é漢٣½") + [" ", "　", "\x1c", "​", "\U0001f600"]
    made = ["".join(rng.choices(alphabet, k=rng.randint(0, 14))) for _ in range(20_000)]
    made += [" " * 50_000 + "x", "a" * 50_000, "ab'll " * 9_000]
    codec = byte_pair.codec(vocabulary)
    ids, offsets, bounds = codec.encode(pa.array(made))
    for text, a, b in zip(made, bounds, bounds[1:]):
        assert ids[a:b].tolist() == library.encode_ordinary(text), repr(text[:40])
        assert codec.decode(ids[a:b], offsets[a:b]) == text.encode()
    some = slice(bounds[-2] + 5, bounds[-2] + 9)
    part = codec.decode(ids[some], offsets[some])
    assert made[-1].encode()[offsets[some.start] :].startswith(part) and part


def test_tokens_of_a_table_decode_to_its_texts(spark, texts, vocabulary, library):
    tokens = byte_pair.encode(texts, vocabulary)
    assert tokens.columns == ["doc_id", "lang", "ids", "offsets"]
    rows = tokens.select("doc_id", "ids", byte_pair.decode(vocabulary, F.col("ids"), F.col("offsets"))).collect()
    sums = {r["doc_id"]: tuple(r)[1:] for r in byte_pair.checksums(texts, vocabulary).collect()}
    given = {r["doc_id"]: r["text"] or "" for r in texts.collect()}
    assert len(rows) == 306
    for doc_id, ids, data in rows:
        assert ids == library.encode_ordinary(given[doc_id]) and data.decode() == given[doc_id]
        assert sums[doc_id] == (len(ids), *[hashlib.sha256(d).hexdigest() for d in (np.array(ids, "<u4").tobytes(), data)])
    assert byte_pair.encode(texts.limit(0), vocabulary).count() == 0


def phrase_table(rows, min_count=30, top=2000):
    """The expected phrases, counted in plain Python."""
    counts, total = defaultdict(Counter), Counter()
    for row in rows:
        lang = row["lang"] or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (row["text"] or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(zip(*[words[i:] for i in range(k)]))
    out = []
    for lang, n in counts.items():
        found = {p: a for p, a in n.items() if a >= min_count and len(p) > 1}
        longer = Counter()
        for p, a in found.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i : i + k]] = max(longer[p[i : i + k]], a)
        ranked = []
        for p, a in found.items():
            score, k = min((2_000_000 * a // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
            if 100 * longer[p] < 80 * a:
                ranked.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def test_phrases_equal_plain_counts(texts):
    want = phrase_table(texts.collect())
    assert {len(row[2].split()) for row in want} == {2, 3, 4}
    assert sorted(map(tuple, phrases.collocations(texts).collect())) == want
    assert phrases.collocations(texts.limit(0)).count() == 0


def test_phrase_trie_keeps_counts_when_it_bursts_and_spills():
    rng = np.random.default_rng(1)
    keys = [rng.integers(1, 9 if i % 2 else 3000, rng.integers(2, 5)).astype(np.int32).tobytes() for i in range(30_000)]
    trie, got = phrases.PhraseTrie(), Counter()
    for i, key in enumerate(keys):
        trie.add(key)
        if i % 9_000 == 8_999:
            for subtree in trie.take(2_000):
                assert len({k[:4] for k in subtree}) == 1
                got.update(subtree)
            assert trie.entries <= 2_000
    for subtree in trie.take(0):
        got.update(subtree)
    assert got == Counter(keys) and trie.entries == 0
    deep = phrases.PhraseTrie()
    for i in range(phrases.BURST + 2):
        deep.add(np.array([7, i + 1], np.int32).tobytes())
    assert type(deep.root[np.int32(7).tobytes()]) is phrases.Node


def test_importance_sampling_equals_plain_scores(spark, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def features(text, n):
        words = word.findall((text or "").translate(LOWER))
        runs = [" ".join(words[i : i + k]) for k in range(1, n + 1) for i in range(len(words) - k + 1)]
        return len(words), [crc32(run.encode()) % 10_000 for run in runs]

    target = ["New data plan; new PLAN", "été x1", None]
    for n in (1, 2):
        rows = [(r["doc_id"], *features(r["text"], n)) for r in texts.collect()]
        corpus, wanted = Counter(b for _, _, f in rows for b in f), Counter(b for t in target for b in features(t, n)[1])
        s, t = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
        want, pool = [], []
        for doc_id, words, found in rows:
            weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in found)
            h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
            want.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
            pool += [want[-1]] if words >= 20 else []
        for rank, row in enumerate(sorted(pool, key=lambda r: (-r[3], r[0]))[: len(pool) // 10], 1):
            row[4] = rank
        got = importance_sampling.resample(texts, spark.createDataFrame([(t,) for t in target], "text string"), n=n)
        rows = got.select("doc_id", "n_features", "weight", "score", "rank").collect()
        assert sorted(map(list, rows), key=str) == sorted(want, key=str)
    assert importance_sampling.resample(texts.limit(0), texts.limit(0)).count() == 0
    unnamed = texts.withColumn("doc_id", F.lit(None).cast("long"))
    assert importance_sampling.resample(unnamed, texts).where("rank IS NOT NULL").count() == 0
