"""Secret scanning by pattern and by compression novelty.

Two kinds of findings are reported for each text:

* Spans of three patterns: an assignment to a password-like name, a cloud
  access key id, and a long run of hexadecimal digits.
* Other long strings of mixed letters and digits next to a sensitive word.
  Each is measured by the bytes it adds when zstandard compresses it after
  its surrounding text, with a dictionary of common identifiers. Identifiers
  and repeated strings cost next to nothing; what stays incompressible is
  reported as ``novel``.

Positions are code points, the end exclusive. Defined results: NULL and
empty texts have no findings; repeated rows are scanned each by itself; a
text is always read to its end.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
#: Kinds in the order in which findings with the same start are listed.
KINDS = ("assign", "access", "hex", "novel")

SENSITIVE = r"password|passwd|passphrase|secret|token|api_?key|private_?key|access_?key|credential|bearer|authorization"
NEAR = 48  # characters between a sensitive word and a string that it makes suspicious
SHORTEST = 16
CONTEXT = 256  # characters before a candidate that the compressor has already seen
NOVELTY = 0.7  # added bytes for each character of the candidate

#: Names that code and configuration repeat, which say nothing secret.
IDENTIFIERS = (
    "access_token refresh_token client_id client_secret api_key apiKey private_key public_key secret_key "
    "authorization Authorization: Bearer Content-Type application/json x-www-form-urlencoded username password "
    "process.env os.environ getenv System.getProperty config settings default example placeholder changeme "
    "your_api_key_here YOUR_SECRET_TOKEN xxxxxxxxxxxxxxxx 0123456789abcdef ABCDEFGHIJKLMNOPQRSTUVWXYZ "
    "abcdefghijklmnopqrstuvwxyz 1234567890 00000000-0000-0000-0000-000000000000 sha256 base64 utf-8 localhost 127.0.0.1 "
    "https://www. http:// .example.com/ index.html function return import export const string integer boolean"
)

_FINDINGS = "array<struct<kind:string,start:long,end:long,novelty:double>>"
_ARROW = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("novelty", pa.float64())])
)
# Linear-time filters that pick the texts in which the exact search below can find anything.
_MAY_ASSIGN = rf"(?i){ASSIGN[: ASSIGN.rindex('(')]}[A-Za-z0-9+/_.=-]{{6}}"
_MAY_ACCESS = r"AKIA[A-Z0-9]{16}"
_MAY_HEX = r"[0-9a-f]{24}"
_MAY_NOVEL = rf"(?i)({SENSITIVE})"


@lru_cache(maxsize=1)
def _patterns() -> dict[str, re.Pattern]:
    ascii_any_case = re.ASCII | re.IGNORECASE
    return {
        "assign": re.compile(ASSIGN, ascii_any_case),
        "access": re.compile(ACCESS),
        # A shorter run fails as a whole, so asking for the length here finds the same spans.
        "hex": re.compile(HEX.replace("+", "{24,}")),
        "sensitive": re.compile(SENSITIVE, ascii_any_case),
        "candidate": re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}"),
    }


@lru_cache(maxsize=1)
def _compressor() -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=9, dict_data=words, write_content_size=False)


def novelty(text: str, start: int, end: int) -> float:
    """Compressed bytes that ``text[start:end]`` adds to its surroundings, for each of its characters."""
    around = text[max(0, start - CONTEXT) : start] + "\n" + text[end : end + CONTEXT] + "\n"
    size = lambda s: len(_compressor().compress(s.encode("utf-8", "replace")))
    return max(0, size(around + text[start:end]) - size(around)) / max(1, end - start)


def _matches(text: str, kinds: tuple[bool, bool, bool]) -> list[tuple[str, int, int]]:
    p = _patterns()
    assign, access, hexes = kinds
    found = [("assign", *m.span()) for m in p["assign"].finditer(text) if len(m[2]) >= 6] if assign else []
    found += [("access", *m.span()) for m in p["access"].finditer(text) if len(m[0]) >= 20] if access else []
    return found + ([("hex", *m.span()) for m in p["hex"].finditer(text)] if hexes else [])


def _suspects(text: str, known: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Long strings of letters and digits shortly after a sensitive word, outside the known spans."""
    p, done = _patterns(), 0
    spans = sorted((a, b) for _, a, b in known)
    starts, reached = [a for a, _ in spans], list(accumulate((b for _, b in spans), max))
    for word in p["sensitive"].finditer(text):
        at, latest = max(word.end(), done), word.end() + NEAR
        # The search ends where a string that begins in time has reached its least length, however long the text.
        while found := p["candidate"].search(text, at, latest + SHORTEST):
            m = p["candidate"].match(text, found.start())
            at, done, s = m.end(), m.end(), m[0]
            before = bisect_left(starts, m.end())
            if re.search(r"\d", s) and re.search(r"[A-Za-z]", s) and not (before and reached[before - 1] > m.start()):
                yield m.span()


def scan(text: str, kinds: tuple[bool, bool, bool] = (True, True, True), suspects: bool = True) -> list[dict]:
    """Every finding in ``text``, ordered by start and kind."""
    spans = _matches(text, kinds)
    found = [{"kind": k, "start": a, "end": b, "novelty": novelty(text, a, b)} for k, a, b in spans]
    for a, b in _suspects(text, spans) if suspects else ():
        if (score := novelty(text, a, b)) >= NOVELTY:
            found.append({"kind": "novel", "start": a, "end": b, "novelty": score})
    return sorted(found, key=lambda f: (f["start"], KINDS.index(f["kind"])))


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, and ``findings``: kind, start, end and novelty of each span."""
    kept = [c for c in docs.columns if c != text_col]
    given = next(name for n in range(len(kept) + 1) if (name := f"_text{n}") not in kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(given), "")
            flags = [pc.match_substring_regex(texts, p) for p in (_MAY_ASSIGN, _MAY_ACCESS, _MAY_HEX, _MAY_NOVEL)]
            rows: list[list[dict]] = [[] for _ in range(len(texts))]
            for i in pc.indices_nonzero(pc.or_(pc.or_(flags[0], flags[1]), pc.or_(flags[2], flags[3]))).to_pylist():
                assign, access, hexes, sensitive = (f[i].as_py() for f in flags)
                rows[i] = scan(texts[i].as_py(), (assign, access, hexes), sensitive)
            columns = [batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(rows, _ARROW)], names=[*kept, "findings"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*[F.col(f"`{c}`") for c in kept]).schema]
    return docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text_col).alias(given)).mapInArrow(
        run, ", ".join([*fields, f"findings {_FINDINGS}"])
    )


def secret_spans(spark, data_dir: str) -> DataFrame:
    """Findings in every whole text of ``documents``, with counts and a digest of the pattern spans."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(listed(F.filter("findings", lambda f: f["kind"] != "novel")).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"),
    )
