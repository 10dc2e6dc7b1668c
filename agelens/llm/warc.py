"""Web archives (WARC 1.1, one gzip member per record): a writer that stores equal pages once, and a splittable reader.

A compressed archive has no index, so the reader cuts every file into byte
ranges and lets each task find its own records: it scans its range for the first
bytes of a gzip member, takes a candidate for a record only if it unpacks to a
WARC header, and reads all records that start inside the range, the last one past
its end if need be.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agelens.llm.files import create, open_file
from agelens.llm.words import slices
from agelens.session import cut_lineage, join_path

MAGIC = b"\x1f\x8b\x08"  # of a gzip member
FILE_BYTES = 1 << 30  # compressed size from which a task goes on in a new file
SPLIT_BYTES = 32 << 20  # compressed bytes that one task scans
MOST_TASKS = 20_000
BLOCK = 4 << 20  # bytes read at once
PIECE = 16 << 10  # bytes unpacked at once
BATCH_BYTES = 8 << 20  # payload in one Arrow batch
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_FIELDS = ("offset bigint, record_id string, record_type string, url string, written string, payload_digest string, "
           "payload_bytes bigint, refers_to string")
_CONTROL = re.compile(r"[\x00-\x20\x7f]")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id, url: str | None, payload: bytes, refers_to: str | None, written: str) -> bytes:
    """One record, not yet compressed: a response, or a revisit without payload if `refers_to` names an earlier record.

    A revisit keeps the response's HTTP header, and so the size of the payload it
    stands for. White space and control characters of a URL are percent-encoded.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", record_id(page_id)), ("WARC-Date", written)]
    if url is not None:
        fields.append(("WARC-Target-URI", _CONTROL.sub(lambda c: f"%{ord(c[0]):02X}", url)))
    if refers_to:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", refers_to)]
    fields += [("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"), ("Content-Type", "application/http;msgtype=response"),
               ("Content-Length", str(len(block)))]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields).encode()
    return b"WARC/1.1\r\n" + head + b"\r\n" + block + b"\r\n\r\n"


def starts_record(data: bytes) -> bool:
    """Whether a gzip member begins here that unpacks to a WARC header."""
    try:
        return data.startswith(MAGIC) and zlib.decompressobj(31).decompress(data, 8).startswith(b"WARC/")
    except zlib.error:
        return False


def member(content: bytes) -> bytes:
    """A record as one gzip member.

    gzip copies what it cannot compress. A page that holds an archive itself could
    then show its inner records to the scan, so a block of the compressed data ends
    inside each start of a gzip member that the page holds.
    """
    packer, packed = zlib.compressobj(6, zlib.DEFLATED, 31), []
    head, *rest = content.split(MAGIC)
    packed.append(packer.compress(head))
    for part in rest:
        packed += [packer.compress(MAGIC[:1]), packer.flush(zlib.Z_SYNC_FLUSH), packer.compress(MAGIC[1:] + part)]
    return b"".join([*packed, packer.flush()])


class Blocks:
    """A file's bytes at any place, read in blocks."""

    def __init__(self, file):
        self._file, self.size, self._start, self._data = file, file.size(), 0, b""

    def read(self, at: int, n: int) -> bytes:
        """`n` bytes from `at` on; fewer only at the end of the file."""
        n = min(n, self.size - at)
        if not self._start <= at <= at + n <= self._start + len(self._data):
            self._start, self._data = at, self._file.read_at(min(max(n, BLOCK), self.size - at), at)
        return self._data[at - self._start: at - self._start + n]


def next_record(blocks: Blocks, at: int, end: int) -> int | None:
    """The first record that starts in [at, end)."""
    while at < end:
        data = blocks.read(at, min(BLOCK, end - at + len(MAGIC) - 1))
        for m in re.finditer(re.escape(MAGIC), data):
            if starts_record(blocks.read(at + m.start(), PIECE)):
                return at + m.start()
        at += max(len(data) - len(MAGIC) + 1, 1)
    return None


def records(blocks: Blocks, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Place and content of every record that starts in [start, end)."""
    end = min(end, blocks.size)
    at = next_record(blocks, start, end)
    while at is not None and at < end:
        unpacker, parts, place = zlib.decompressobj(31), [], at
        while not unpacker.eof:
            data = blocks.read(place, PIECE)
            if not data:
                raise ValueError(f"the record at byte {at} breaks off")
            parts.append(unpacker.decompress(data))
            place += len(data) - len(unpacker.unused_data)
        yield at, b"".join(parts)
        at = place if starts_record(blocks.read(place, PIECE)) else next_record(blocks, place, end)


def parse(content: bytes) -> tuple[dict[str, str], bytes, int]:
    """A record's fields by lower-case name, its payload, and the full payload's size."""
    named = lambda head: {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = named(head)
    payload = rest[: int(fields["content-length"])]
    size = len(payload)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = int(named(http).get("content-length", len(payload))) if fields["warc-type"] == "revisit" else len(payload)
    return fields, payload, size


def earlier_copies(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """`page_id`, `payload_sum` and `first_id` of every page whose payload a page with a smaller id has too."""
    sums = cut_lineage(pages.select("page_id", F.sha1(F.coalesce("html", F.lit(""))).alias("payload_sum"))
                      .filter(F.octet_length(F.coalesce("html", F.lit(""))) >= least_bytes))
    total = sums.count()
    shared = cut_lineage(sums.groupBy("payload_sum").agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies")).filter("copies > 1"))
    # A payload that a thousandth of all pages share (1,000 at most) is sent to all tasks instead of filling one.
    often = F.broadcast(shared.filter(F.col("copies") * 1000 >= total))
    seldom = shared.filter(F.col("copies") * 1000 < total)
    found = sums.join(often, "payload_sum").union(sums.join(seldom, "payload_sum"))
    return found.filter(~F.col("page_id").eqNullSafe(F.col("first_id")) & F.col("first_id").isNotNull()).select("page_id", "payload_sum", "first_id").distinct()


def write_warc(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Archives `pages` (`page_id`, `url`, `html`) in `folder`; returns its files (`path`, `bytes`, `records`).

    Each page becomes one record, whose payload is its html in UTF-8; null is
    empty. Of the pages with equal payloads of at least `least_bytes`, the one with
    the smallest id is a response and the others are revisits of it. Pages that
    share their id and payload, or payloads of pages without any id, are all
    responses. Other columns are not archived.

    A task that is repeated writes new files. Only the files in the returned table,
    which is stored, belong to the archive.
    """
    spark = pages.sparkSession
    first = cut_lineage(earlier_copies(pages, least_bytes)).withColumnRenamed("page_id", "own_id")
    same = F.col("page_id").eqNullSafe(F.col("own_id")) & (F.sha1(F.coalesce("html", F.lit(""))) == F.col("payload_sum"))
    rows = pages.select("page_id", "url", "html").join(first, same, "left").select("page_id", "url", "html", "first_id")
    written = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        done, out = [], None
        for batch in slices(batches, 100):
            for row in batch.to_pylist():
                refers_to = None if row["first_id"] is None else record_id(row["first_id"])
                packed = member(record(row["page_id"], row["url"], (row["html"] or "").encode(), refers_to, written))
                if out is None or done[-1][1] >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    done.append([f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0])
                    out = create(done[-1][0])
                out.write(packed)
                done[-1][1] += len(packed)
                done[-1][2] += 1
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in done], t) for k, t in enumerate((pa.string(), pa.int64(), pa.int64()))],
                                         names=["path", "bytes", "records"])

    listed = join_path(folder, "files")
    rows.mapInArrow(write, "path string, bytes bigint, records bigint").write.parquet(listed)
    return spark.read.parquet(listed)


def warc_files(spark: SparkSession, path: str) -> DataFrame:
    """The archives under a folder or pattern, as `path` and `bytes`, without reading them."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").option("recursiveFileLookup", "true").load(path)
    return found.select("path", F.col("length").alias("bytes"))


def read_warc(files: DataFrame, payloads: bool = True, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the archives in `files` (`path`, `bytes`), one row each.

    Returns `path`, `offset`, `record_id`, `record_type`, `url`, `written`,
    `payload_digest`, `payload_bytes` and `refers_to`, and with `payloads` the
    `payload`. Digest and size are those of the full payload: counted from the
    payload where the record holds it, taken from the header of a revisit. A field
    that a record lacks is null. A record that breaks off raises an error.
    """
    cuts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes).cast("long"))
    splits = files.select("path", F.explode(cuts).alias("start"))
    n = min(splits.count(), MOST_TASKS) or 1

    def read(batches):
        for batch in batches:
            for path, start in zip(*(batch.column(c).to_pylist() for c in ("path", "start")), strict=True):
                with open_file(path) as file:
                    rows, held = [], 0
                    for offset, content in records(Blocks(file), start, start + split_bytes):
                        fields, payload, size = parse(content)
                        revisit = fields["warc-type"] == "revisit"
                        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None if revisit else payload_digest(payload)
                        rows.append((path, offset, fields.get("warc-record-id"), fields["warc-type"], fields.get("warc-target-uri"),
                                     fields.get("warc-date"), digest, size, fields.get("warc-refers-to"), payload))
                        held += len(payload)
                        if held >= BATCH_BYTES or len(rows) >= 10_000:
                            yield packed(rows)
                            rows, held = [], 0
                    yield packed(rows)

    strings, numbers = pa.string(), pa.int64()
    kinds = [strings, numbers, strings, strings, strings, strings, strings, numbers, strings] + [pa.binary()] * payloads
    names = ["path", *(field.split()[0] for field in _FIELDS.split(", "))] + ["payload"] * payloads

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)], names=names)

    return splits.repartition(n).mapInArrow(read, f"path string, {_FIELDS}" + ", payload binary" * payloads)
