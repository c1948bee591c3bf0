"""Byte-level byte-pair encoding of texts and decoding back to bytes.

A text is first cut into slices (words, numbers, punctuation, white space),
and pairs of tokens are merged only within a slice. The cuts are found without
a pattern matcher, for a whole batch of texts at once:

1. Every character becomes a symbol: its class and what follows it, as far as
   a cut can depend on that.
2. A symbol is a function from the scanner's state before a character to the
   state after it. Composing functions is associative, so stretches of the
   batch are composed side by side, and the state at the start of each
   stretch follows from the composed functions.
3. With these states known, all stretches are walked again side by side, and
   state and symbol together say where a slice begins.

Slices recur, so each one's merged ids are kept and looked up the next time.
Every token keeps its byte offset in the text, which is where decoding puts
its bytes.

Defined results: NULL and empty texts have no tokens and decode to no bytes;
repeated rows are encoded alike; an empty table gives an empty table. Memory
follows the longest single text.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from churnwise.llm.text import slices

BATCH_BYTES = 1 << 20
CACHED_SLICES = 500_000
CACHED_BYTES = 64  # longer slices hardly recur

# Character classes. Letters that can follow an apostrophe in a contraction have classes of their own.
END, LETTER, NUMBER, OTHER, SPACE, BLANK, QUOTE = range(7)
CONTRACTION_LETTERS = "stmdrevl"  # 's 't 'm 'd 're 've 'll
S, T, M, D, R, E, V, L = range(7, 15)

# Symbols: a character's class with what follows it. White space that more white space or the end
# of the text follows is RUN; the last one before other text is LAST_SPACE or LAST_BLANK. SHORT and
# LONG are apostrophes before one and two letters of a contraction. FIRST marks a text's first symbol.
WORD, DIGIT, SIGN, LAST_SPACE, LAST_BLANK, RUN, SHORT, LONG = range(8)
FIRST = 8

# States: what the character before was part of. CLOSED: a finished slice. SPACED: a space that the
# next slice takes in. ONE and TWO: a contraction with so many letters to come.
CLOSED, IN_WORD, IN_DIGITS, IN_SIGNS, SPACED, IN_RUN, ONE, TWO = range(8)


def _scanner() -> tuple[np.ndarray, np.ndarray]:
    """For each symbol and state: the next state, and whether a slice begins at the character."""
    after, begins = np.zeros((16, 8), np.uint8), np.ones((16, 8), bool)
    alone = [IN_WORD, IN_DIGITS, IN_SIGNS, SPACED, CLOSED, IN_RUN, ONE, TWO]
    for symbol, state in enumerate(alone):
        after[[symbol, symbol + FIRST]] = state
    for symbol, state in ((WORD, IN_WORD), (DIGIT, IN_DIGITS), (SIGN, IN_SIGNS), (RUN, IN_RUN)):
        begins[symbol, state] = False
    begins[[WORD, DIGIT, SIGN, SHORT, LONG], SPACED] = False
    for symbol in (SHORT, LONG):  # an apostrophe inside other signs, or after a space, starts no contraction
        after[symbol, [IN_SIGNS, SPACED]] = IN_SIGNS
        begins[symbol, IN_SIGNS] = False
    begins[WORD, [ONE, TWO]] = False
    after[WORD, [ONE, TWO]] = CLOSED, ONE
    return after, begins


AFTER, BEGINS = _scanner()


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point, by the character tables of the tokenizer library itself."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single_bytes = {bytes([i]): i for i in range(256)}
    classes = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", BLANK)):
        members = tiktoken.Encoding("members", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        found = bytes(members.encode_ordinary(characters)).decode()
        classes[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    classes[ord(" ")], classes[ord("'")] = SPACE, QUOTE
    for kind, letter in enumerate(CONTRACTION_LETTERS, S):
        classes[ord(letter)] = kind
    return classes


def _symbols(classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The symbol of every character; ``first`` holds the positions of the texts' first characters."""
    ahead = np.concatenate([classes[1:], [END, END]])
    ahead[first[first > 0] - 1] = END
    following, second = ahead[:-1], ahead[1:]
    symbols = np.select([classes == NUMBER, classes == OTHER], [DIGIT, SIGN], WORD).astype(np.uint8)
    blank = (classes == SPACE) | (classes == BLANK)
    last = blank & (following != SPACE) & (following != BLANK) & (following != END)
    symbols[blank] = RUN
    symbols[last] = np.where(classes[last] == SPACE, LAST_SPACE, LAST_BLANK)
    quotes = np.flatnonzero(classes == QUOTE)
    a, b = following[quotes], second[quotes]
    long = ((b == E) & ((a == R) | (a == V))) | ((a == L) & (b == L))
    symbols[quotes] = np.select([(a >= S) & (a <= D), long], [SHORT, LONG], SIGN)
    symbols[first] += FIRST
    return symbols


def slice_starts(classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The positions where slices begin, for the characters of many texts in a row."""
    n = len(classes)
    width = int(np.sqrt(n)) + 1
    stretches = -(-n // width)
    symbols = np.zeros(stretches * width, np.uint8)
    symbols[:n] = _symbols(classes, first)
    steps = np.ascontiguousarray(symbols.reshape(stretches, width).T)  # steps[i]: the i-th symbol of every stretch
    composed = np.tile(np.arange(8, dtype=np.uint8), (stretches, 1))
    for step in steps:
        composed = AFTER[step[:, None], composed]
    state = np.zeros(stretches, np.uint8)
    for i in range(1, stretches):
        state[i] = composed[i - 1, state[i - 1]]
    begins = np.empty((width, stretches), bool)
    for i, step in enumerate(steps):
        begins[i] = BEGINS[step, state]
        state = AFTER[step, state]
    return np.flatnonzero(begins.T.ravel()[:n])


class Codec(dict):
    """Encodes and decodes with one vocabulary; as a mapping, it holds the ids of slices seen before, as bytes."""

    def __init__(self, vocabulary: bytes):
        super().__init__()
        pairs = map(bytes.split, vocabulary.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        # The pattern takes a slice as a whole, so the library only merges pairs.
        self.merges = tiktoken.Encoding("merges", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def __missing__(self, piece: bytes) -> bytes:
        ids = np.array(self.merges.encode_ordinary(piece.decode()), "<u4").tobytes()
        if len(piece) <= CACHED_BYTES:
            if len(self) >= CACHED_SLICES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each token's byte offset in its text, and where each text's tokens begin and end."""
        parts = pc.fill_null(texts, "").cast(pa.binary()).to_pylist()
        data = b"".join(parts)
        edges = np.cumsum([0, *map(len, parts)])
        if not data:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(len(parts) + 1, np.int64)
        points = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
        place = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)  # first byte of every character
        first = np.unique(np.searchsorted(place, edges[:-1][np.diff(edges) > 0]))
        cuts = [*place[slice_starts(character_classes()[points], first)].tolist(), len(data)]
        ids = np.frombuffer(b"".join([self[data[a:b]] for a, b in zip(cuts, cuts[1:])]), "<u4")
        offsets = np.cumsum(self.lengths[ids]) - self.lengths[ids]
        bounds = np.searchsorted(offsets, edges)
        return ids, offsets - np.repeat(edges[:-1], np.diff(bounds)), bounds

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """The bytes of one text's tokens, each written at its offset."""
        lengths = self.lengths[ids]
        within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        out = np.empty(len(within), np.uint8)
        out[np.repeat(offsets - offsets[:1].sum(), lengths) + within] = self.bytes[np.repeat(self.starts[ids], lengths) + within]
        return out.tobytes()


@lru_cache(maxsize=1)
def codec(vocabulary: bytes) -> Codec:
    return Codec(vocabulary)


def read_vocabulary(path: str | None = None) -> bytes:
    """The lines of token and rank in ``path``, by default the 50k vocabulary for many languages in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


TOKENS = [StructField("ids", ArrayType(IntegerType())), StructField("offsets", ArrayType(IntegerType()))]


def encode_batches(batches: Iterator[pa.RecordBatch], vocabulary: bytes, text: str = "text") -> Iterator[pa.RecordBatch]:
    """``batches`` with ``ids`` and ``offsets`` in place of the text, in smaller batches."""
    own = codec(vocabulary)
    for whole in batches:
        names = [name for name in whole.schema.names if name != text]
        for batch in slices(whole, text, BATCH_BYTES):
            ids, offsets, bounds = own.encode(batch.column(text))
            lists = [pa.ListArray.from_arrays(bounds.astype(np.int32), v.astype(np.int32)) for v in (ids, offsets)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), *lists], names=[*names, "ids", "offsets"])


def encode(docs: DataFrame, vocabulary: bytes, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` and ``offsets`` in place of the text: its tokens and their byte offsets in it."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kept = [f for f in docs.schema.fields if f.name not in (text, "ids", "offsets")]
    columns = [F.col(f"`{name}`") for name in [*[f.name for f in kept], text]]
    schema = StructType([*kept, *[StructField(name, ArrayType(IntegerType())) for name in ("ids", "offsets")]])
    return docs.select(*columns).mapInArrow(lambda batches: encode_batches(batches, shared.value, text), schema)


def _tokens_of(lists: pa.Array) -> list[np.ndarray]:
    ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    return np.split(lists.flatten().to_numpy(), ends[:-1]) if len(lists) else []


def decode_arrays(vocabulary: bytes, ids: pa.Array, offsets: pa.Array) -> list[bytes]:
    """The bytes of each text, or of any run of its tokens, from ids and offsets."""
    own = codec(vocabulary)
    return [own.decode(i, o) for i, o in zip(_tokens_of(ids), _tokens_of(offsets), strict=True)]


def decode(vocabulary: bytes, ids: Column, offsets: Column) -> Column:
    """:func:`decode_arrays` for columns."""

    @F.arrow_udf("binary")
    def run(ids: pa.Array, offsets: pa.Array) -> pa.Array:
        return pa.array(decode_arrays(vocabulary, ids, offsets), pa.binary())

    return run(ids, offsets)


def checksums(docs: DataFrame, vocabulary: bytes, record_id: str = "doc_id") -> DataFrame:
    """Per text: its number of tokens and the SHA-256 of its ids, as little-endian unsigned 32-bit integers, and of the bytes they decode to.

    The tokens are decoded in the task that makes them and don't leave it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in encode_batches(batches, shared.value):
            ids, offsets = batch.column("ids"), batch.column("offsets")
            of_ids = [hashlib.sha256(i.astype("<u4").tobytes()).hexdigest() for i in _tokens_of(ids)]
            of_bytes = [hashlib.sha256(data).hexdigest() for data in decode_arrays(shared.value, ids, offsets)]
            columns = [batch.column(0), ids.value_lengths().cast(pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    narrow = docs.select(F.col(record_id).cast("long").alias("doc_id"), "text")
    return narrow.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoding_round_trip(spark, data_dir: str) -> DataFrame:
    """Every text of ``documents`` encoded and decoded again, with the checksums of its ids and of the decoded bytes."""
    return checksums(spark.read.parquet(f"{data_dir}/documents.parquet"), read_vocabulary())
