"""Web archives: writing pages, normalising whole-file gzip, and reading single records.

Crawlers often leave a WARC file as one long gzip stream, which can only be
read from its start. :func:`normalise_archives` inflates each such file once,
rewrites every record as a gzip member of its own, and leaves a sidecar index
of their offsets beside it (``<archive>.idx``, one JSON line per record), so
that :func:`read_records` can fetch any record by itself.

Archives lie in a folder that every executor can reach. Each attempt at a
task writes files under a new name and the list of archives names only those
of attempts that finished, so a lost executor leaves at most unused files.

Defined results: NULL html gives an empty payload, a NULL url leaves the
target out of the record, and rows that repeat the smallest id of a payload
are all stored in full. Line breaks in a url are percent-encoded. An empty
table gives no archives.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.session import materialize, work_dir

MIN_REVISIT_BYTES = 100  # shorter payloads are stored again, as a reference would take more room
CHUNK = 1 << 20
LEVEL = 6
ARCHIVES = "archive string, records long"
INDEX = "archive string, offset long, length long, page_id long, record_type string"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def mark_revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``payload``, ``digest`` and ``refers_to``: the smallest id with an equal payload, else NULL."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    first = (
        rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
    )
    return rows.join(first, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("page_id") != F.col("first_id"), F.col("first_id")).alias("refers_to")
    )


def _record(page_id, url, payload: bytes, digest: str, refers_to) -> bytes:
    """A response record, or a revisit that keeps the HTTP header and leaves the payload out."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": None if page_id is None else f"<urn:page:{page_id}>",
        "WARC-Target-URI": url and url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write each partition of :func:`mark_revisits` as one gzip stream; returns the archives written."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, records = None, 0
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(5)), strict=True):
                if out is None:
                    system, name = _open(path)
                    system.create_dir(name.rpartition("/")[0], recursive=True)
                    out, gzip = system.open_output_stream(name, compression=None), zlib.compressobj(1, wbits=31)
                out.write(gzip.compress(_record(*(v.as_py() for v in row))))
                records += 1
        if out is not None:
            out.write(gzip.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [path], "records": [records]})

    columns = ("page_id", "url", "payload", "digest", "refers_to")
    return materialize(pages.select(*columns).mapInArrow(write, ARCHIVES))


class _Stream:
    """The inflated bytes of a gzip file, read once from start to end."""

    def __init__(self, file):
        self.file, self.gzip, self.held = file, zlib.decompressobj(31), bytearray()

    def _more(self) -> bool:
        data = self.gzip.unused_data or self.file.read(CHUNK)
        if not data:
            return False
        if self.gzip.eof:
            self.gzip = zlib.decompressobj(31)
        self.held += self.gzip.decompress(data)
        return True

    def until(self, mark: bytes) -> bytes | None:
        """The bytes through ``mark``, or None at the end of the file."""
        at = self.held.find(mark)
        while at < 0:
            seen = max(0, len(self.held) - len(mark))
            if not self._more():
                return None
            at = self.held.find(mark, seen)
        return self.take(at + len(mark))

    def take(self, n: int) -> bytes:
        while len(self.held) < n:
            if not self._more():
                raise ValueError(f"archive ends {n - len(self.held)} bytes inside a record")
        taken = bytes(self.held[:n])
        del self.held[:n]
        return taken


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


def _page(reference: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", reference or "")
    return int(found[1]) if found else None


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive with one gzip member per record and a sidecar index; returns the new archives."""

    def rewrite(path: str) -> tuple[str, int]:
        target = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        (source_fs, source), (target_fs, name) = _open(path), _open(target)
        target_fs.create_dir(name.rpartition("/")[0], recursive=True)
        offset = records = 0
        with (
            source_fs.open_input_stream(source, compression=None) as file,
            target_fs.open_output_stream(name, compression=None) as out,
            target_fs.open_output_stream(f"{name}.idx", compression=None) as index,
        ):
            stream = _Stream(file)
            while (head := stream.until(b"\r\n\r\n")) is not None:
                fields = _fields(head)
                gzip = zlib.compressobj(LEVEL, wbits=31)
                body = stream.take(int(fields["content-length"]) + 4)
                member = gzip.compress(head) + gzip.compress(body) + gzip.flush()
                out.write(member)
                entry = {
                    "archive": target,
                    "offset": offset,
                    "length": len(member),
                    "page_id": _page(fields.get("warc-record-id")),
                    "record_type": fields["warc-type"],
                }
                index.write(json.dumps(entry).encode() + b"\n")
                offset += len(member)
                records += 1
        return target, records

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                target, records = rewrite(path)
                yield pa.RecordBatch.from_pydict({"archive": [target], "records": [records]})

    # One stream can't be divided, so every archive gets a task of its own.
    files = max(1, archives.count())
    return materialize(archives.repartition(files, "archive").mapInArrow(run, ARCHIVES))


def read_index(archives: DataFrame, folder: str) -> DataFrame:
    """The sidecar entries of ``archives``, which lie in ``folder``: where each record begins and how long it is."""
    spark = archives.sparkSession
    if archives.isEmpty():
        return spark.createDataFrame([], INDEX)
    entries = spark.read.schema(INDEX).option("pathGlobFilter", "*.idx").json(folder)
    return entries.join(archives.select("archive"), "archive", "left_semi")


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records that ``index`` points to, each by its own offset.

    Returns page_id, url, record_type, refers_to, payload_bytes,
    payload_digest and payload. A revisit has no payload; its bytes and
    digest are those its headers state for the full one.
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            rows, held = [], 0
            for archive, offset, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length")), strict=True):
                if archive != path:
                    system, name = _open(archive)
                    path, file = archive, system.open_input_file(name)
                file.seek(offset)
                head, _, rest = zlib.decompress(file.read(length), 31).partition(b"\r\n\r\n")
                fields = _fields(head)
                http, _, payload = rest[:-4].partition(b"\r\n\r\n")
                stored = fields["warc-type"] == "response"
                digest = hashlib.sha256(payload).hexdigest() if stored else fields["warc-payload-digest"].removeprefix("sha256:")
                size = len(payload) if stored else int(_fields(http)["content-length"])
                ids = _page(fields.get("warc-record-id")), _page(fields.get("warc-refers-to"))
                rows.append((ids[0], fields.get("warc-target-uri"), fields["warc-type"], ids[1], size, digest, payload if stored else None))
                held += len(payload)
                if held > 8 * CHUNK:
                    yield _batch(rows)
                    rows, held = [], 0
            if rows:
                yield _batch(rows)

    return index.select("archive", "offset", "length").mapInArrow(fetch, RECORDS)


_ARROW = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _ARROW, strict=True)], schema=_ARROW)


def archive_round_trip(spark, data_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table, normalise the archives, and read every record back."""
    folder = work_dir(spark, "warc")
    pages = mark_revisits(spark.read.parquet(f"{data_dir}/pages.parquet"))
    written = write_archives(pages, f"{folder}/whole")
    archives = normalise_archives(written, f"{folder}/members")
    return read_records(read_index(archives, f"{folder}/members")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
