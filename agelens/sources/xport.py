"""SAS transport (XPORT version 5) files as a Spark data source.

The layout follows the published SAS record layout for transport files: 80-byte
header records, one 140-byte ``namestr`` per variable, then fixed-length
observations. Numbers are IBM System/360 doubles (base-16 exponent); a
missing value is a byte '.', '_' or 'A'-'Z' followed by zero bytes. Text is
latin1, padded with blanks.

Reading is split into ``InputPartition``s of whole record ranges, so one large
file is decoded by many tasks. Each task reads only its byte range and
decodes it with numpy into one Arrow batch. The driver reads file headers only.

Usage::

    read_xport(spark, "/data/demographics/*.xpt")   # one table, from the first member of each file
    read_library(spark, "/data/release.xpt")        # every member of a file as a table of its own

A file may hold several members (data sets). No header tells where a member ends,
so ``find_members`` searches for the next one's header, which always starts at a
multiple of 80 bytes; large files are searched by many tasks.
"""

from __future__ import annotations

import glob as globlib
import json
import os
import re
import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

RECORD = 80
LIBRARY_PREFIX = b"HEADER RECORD*******LIBRARY HEADER RECORD!!!!!!!"
MEMBER_PREFIX = b"HEADER RECORD*******MEMBER  HEADER RECORD!!!!!!!"
DSCRPTR_PREFIX = b"HEADER RECORD*******DSCRPTR HEADER RECORD!!!!!!!"
NAMESTR_PREFIX = b"HEADER RECORD*******NAMESTR HEADER RECORD!!!!!!!"
OBS_PREFIX = b"HEADER RECORD*******OBS     HEADER RECORD!!!!!!!"
# First bytes that mark a missing number: '.', '_' and the letters A-Z.
MISSING_MARKS = bytes([0x2E, 0x5F, *range(0x41, 0x5B)])
# Records per partition when splitting a file.
RECORDS_PER_SPLIT = 500_000
# The library header comes first; the first member starts behind it.
FIRST_MEMBER = 3 * RECORD
# Bytes that one task searches for member headers.
SEARCH_BYTES = 800_000 * RECORD


class XportFormatError(ValueError):
    """The file is not a readable SAS transport (version 5) file."""


@dataclass(frozen=True)
class Variable:
    name: str
    numeric: bool
    length: int
    position: int


@dataclass(frozen=True)
class Member:
    """One data set of a file: its name and its bytes, header included."""

    path: str
    name: str
    start: int
    end: int


@dataclass(frozen=True)
class Layout:
    variables: tuple
    record_length: int
    data_start: int
    records: int


# ---------------------------------------------------------------- numbers

def ibm_to_ieee(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode (n, 8) uint8 IBM doubles; returns (values, is_missing)."""
    bits = raw.view(">u8").reshape(-1).astype(np.uint64)
    first = raw[:, 0]
    rest_zero = (bits & np.uint64(0x00FFFFFFFFFFFFFF)) == 0
    missing = np.isin(first, np.frombuffer(MISSING_MARKS, dtype=np.uint8)) & rest_zero
    sign = np.where((bits >> np.uint64(63)) == 1, -1.0, 1.0)
    exponent = ((bits >> np.uint64(56)) & np.uint64(0x7F)).astype(np.int64)
    fraction = (bits & np.uint64(0x00FFFFFFFFFFFFFF)).astype(np.float64)
    values = sign * np.ldexp(fraction, 4 * (exponent - 64) - 56)
    return np.where(missing, np.nan, values), missing


def ieee_to_ibm(values: np.ndarray) -> np.ndarray:
    """Encode doubles (NaN = missing) as (n, 8) uint8 IBM doubles."""
    x = np.asarray(values, dtype=np.float64)
    out = np.zeros(x.shape[0], dtype=np.uint64)
    missing = np.isnan(x)
    nonzero = ~missing & (x != 0)
    m, e2 = np.frexp(np.abs(np.where(nonzero, x, 1.0)))
    e16 = -((-e2) // 4)
    frac = np.ldexp(m, 56 + e2 - 4 * e16).astype(np.uint64)
    carry = frac >= (np.uint64(1) << np.uint64(56))
    frac = np.where(carry, frac >> np.uint64(4), frac)
    e16 = np.where(carry, e16 + 1, e16)
    if np.any(nonzero & ((e16 + 64 < 0) | (e16 + 64 > 127))):
        raise OverflowError("value outside the IBM double range")
    sign = np.where(x < 0, np.uint64(1) << np.uint64(63), np.uint64(0))
    word = sign | ((e16 + 64).astype(np.uint64) << np.uint64(56)) | frac
    out = np.where(nonzero, word, out)
    out = np.where(missing, np.uint64(0x2E) << np.uint64(56), out)
    return out.astype(">u8").view(np.uint8).reshape(-1, 8)


# ---------------------------------------------------------------- file layout

def _open(path: str):
    from pyarrow import fs

    if "://" in path:
        filesystem, inner = fs.FileSystem.from_uri(path)
    else:
        filesystem, inner = fs.LocalFileSystem(), os.path.abspath(path)
    return filesystem, inner


def file_size(path: str) -> int:
    from pyarrow import fs

    filesystem, inner = _open(path)
    info = filesystem.get_file_info(inner)
    if info.type == fs.FileType.NotFound:
        raise FileNotFoundError(f"SAS transport file not found: {path}")
    return info.size


def read_range(path: str, start: int, length: int) -> bytes:
    filesystem, inner = _open(path)
    with filesystem.open_input_file(inner) as f:
        return f.read_at(length, start)


def member_starts(path: str, start: int, length: int) -> list[tuple[int, str]]:
    """Place and name of every member whose header lies in the given bytes; ``start`` is a multiple of 80."""
    block = read_range(path, start, length + 3 * RECORD)
    found = []
    for m in re.finditer(re.escape(MEMBER_PREFIX), block[:length + len(MEMBER_PREFIX) - 1]):
        at = m.start()
        if at % RECORD == 0 and block[at + RECORD:].startswith(DSCRPTR_PREFIX):
            found.append((start + at, block[at + 2 * RECORD + 8: at + 2 * RECORD + 16].decode("latin1").rstrip()))
    return found


def _members(path: str, size: int, found: list[tuple[int, str]]) -> list[Member]:
    """Each member ends where the next one starts."""
    if not found or found[0][0] != FIRST_MEMBER or not read_range(path, 0, RECORD).startswith(LIBRARY_PREFIX):
        raise XportFormatError(f"not a SAS transport version 5 file: {path}")
    ends = [start for start, _ in found[1:]] + [size]
    return [Member(path, name, start, end) for (start, name), end in zip(found, ends, strict=True)]


def find_members(spark, paths: str, search_bytes: int = SEARCH_BYTES) -> list[Member]:
    """Every member of the files (comma-separated paths or globs), in file order.

    Each task searches one range of bytes; only places and names come back.
    """
    from agelens.session import ship_by_value

    ship_by_value(__name__)
    sizes = {path: file_size(path) for path in expand(paths)}
    ranges = [(path, start) for path, size in sizes.items() for start in range(0, max(size, 1), search_bytes)]

    def search(batches):
        for batch in batches:
            found = [(path, at, name) for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                     for at, name in member_starts(path, start, search_bytes)]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], t) for k, t in enumerate((pa.string(), pa.int64(), pa.string()))],
                                             names=["path", "start", "name"])

    tasks = spark.createDataFrame(ranges, "path string, start bigint").repartition(len(ranges))
    found: dict[str, list] = {path: [] for path in sizes}
    for path, at, name in tasks.mapInArrow(search, "path string, start bigint, name string").collect():
        found[path].append((at, name))
    return [member for path, size in sizes.items() for member in _members(path, size, sorted(found[path]))]


def first_member(path: str) -> Member:
    """The first member of one file, searched for here and now."""
    size, found = file_size(path), []
    for start in range(0, size, SEARCH_BYTES):
        found += member_starts(path, start, SEARCH_BYTES)
        if len(found) > 1:
            break
    return _members(path, size, found)[0]


def read_layout(path: str, member: Member | None = None) -> Layout:
    """Parse the headers of a member of a transport file, the first one by default."""
    member = member or first_member(path)
    at, size = member.start, member.end - member.start
    head = read_range(path, at, min(size, 64 * 1024))
    try:
        namestr_len = int(head[74:78].decode("ascii"))
        header = head[4 * RECORD: 5 * RECORD]
        if not header.startswith(NAMESTR_PREFIX):
            raise XportFormatError(f"no variable descriptors in {path}")
        count = int(header[54:58].decode("ascii"))
        start = 5 * RECORD
        need = start + count * namestr_len
        # Descriptors are padded to whole records, counted from the member's start, which is a multiple of 80.
        if need + 2 * RECORD > len(head):
            head = read_range(path, at, min(size, need + 2 * RECORD))
        variables = []
        for i in range(count):
            rec = head[start + i * namestr_len: start + (i + 1) * namestr_len]
            ntype, _, nlng, _, nname = struct.unpack(">hhhh8s", rec[:16])
            npos = struct.unpack(">i", rec[84:88])[0]
            variables.append(Variable(nname.decode("latin1").rstrip(), ntype == 1, nlng, npos))
        obs = need + (-need) % RECORD
        if not head[obs:obs + len(OBS_PREFIX)] == OBS_PREFIX:
            raise XportFormatError(f"no observation header in {path}")
    except (ValueError, struct.error, UnicodeDecodeError) as exc:
        if isinstance(exc, XportFormatError):
            raise
        raise XportFormatError(f"unreadable SAS transport header in {path}: {exc}") from exc
    data_start = at + obs + RECORD
    record_length = sum(v.length for v in variables)
    if record_length <= 0:
        raise XportFormatError(f"empty record layout in {path}")
    records = (member.end - data_start) // record_length
    # The last 80-byte block is padded with blanks; whole blank records there are padding.
    if records:
        tail_start = data_start + max(0, records - RECORD // record_length - 1) * record_length
        tail = read_range(path, tail_start, data_start + records * record_length - tail_start)
        while records and tail.endswith(b" " * record_length):
            tail = tail[:-record_length]
            records -= 1
    return Layout(tuple(variables), record_length, data_start, records)


def spark_schema(layout: Layout) -> StructType:
    return StructType([StructField(v.name, DoubleType() if v.numeric else StringType(), True)
                       for v in layout.variables])


def decode(block: bytes, layout: Layout) -> pa.RecordBatch:
    """Decode whole records into an Arrow batch (numbers as doubles, text stripped)."""
    n = len(block) // layout.record_length
    raw = np.frombuffer(block, dtype=np.uint8, count=n * layout.record_length).reshape(n, layout.record_length)
    arrays, names = [], []
    for v in layout.variables:
        cell = raw[:, v.position:v.position + v.length]
        if v.numeric:
            padded = np.zeros((n, 8), dtype=np.uint8)
            padded[:, :v.length] = cell
            values, missing = ibm_to_ieee(np.ascontiguousarray(padded))
            arrays.append(pa.array(values, mask=missing, type=pa.float64()))
        else:
            fixed = np.ascontiguousarray(cell).view(f"S{v.length}").reshape(-1)
            text = np.char.rstrip(np.char.decode(fixed, "latin1"), " ")
            arrays.append(pa.array(text.tolist(), type=pa.string()))
        names.append(v.name)
    return pa.RecordBatch.from_arrays(arrays, names=names)


def expand(paths: str) -> list[str]:
    """Comma-separated paths or globs; each must name at least one file."""
    out = []
    for p in [p.strip() for p in paths.split(",") if p.strip()]:
        if "://" not in p and any(ch in p for ch in "*?["):
            found = sorted(globlib.glob(p))
            if not found:
                raise FileNotFoundError(f"no SAS transport file matches: {p}")
            out.extend(found)
        else:
            file_size(p)
            out.append(p)
    return out


# ---------------------------------------------------------------- data source

class XportPartition(InputPartition):
    def __init__(self, member: Member, first: int, last: int):
        super().__init__((member, first, last))
        self.member, self.first, self.last = member, first, last


class XportReader(DataSourceReader):
    def __init__(self, members: list[Member], layout: Layout, per_split: int):
        self.members, self.layout, self.per_split = members, layout, per_split

    def partitions(self):
        parts = []
        for member in self.members:
            layout = read_layout(member.path, member)
            if [v.name for v in layout.variables] != [v.name for v in self.layout.variables]:
                raise XportFormatError(f"{member.path} has a different variable layout than {self.members[0].path}")
            for first in range(0, layout.records, self.per_split):
                parts.append(XportPartition(member, first, min(layout.records, first + self.per_split)))
        return parts or [XportPartition(self.members[0], 0, 0)]

    def read(self, partition):
        if partition.last <= partition.first:
            return iter(())
        path = partition.member.path
        layout = read_layout(path, partition.member)
        start = layout.data_start + partition.first * layout.record_length
        block = read_range(path, start, (partition.last - partition.first) * layout.record_length)
        return iter([decode(block, layout)])


class XportDataSource(DataSource):
    """``spark.read.format("xport").load(paths)``; options ``recordsPerSplit`` and ``members``.

    ``members`` lists the members to read as JSON. Without it, the first member of
    each file is searched for while the read is planned.
    """

    @classmethod
    def name(cls):
        return "xport"

    def _members(self) -> list[Member]:
        known = self.options.get("members")
        if known:
            return [Member(*m) for m in json.loads(known)]
        return [first_member(p) for p in expand(self.options.get("path") or self.options.get("paths", ""))]

    def schema(self):
        first = self._members()[0]
        return spark_schema(read_layout(first.path, first))

    def reader(self, schema):
        members = self._members()
        per_split = int(self.options.get("recordsPerSplit", RECORDS_PER_SPLIT))
        return XportReader(members, read_layout(members[0].path, members[0]), per_split)


def read_members(spark, members: list[Member], records_per_split: int = RECORDS_PER_SPLIT):
    """A DataFrame over members that share one layout."""
    from agelens.session import ship_by_value

    ship_by_value(__name__)
    spark.dataSource.register(XportDataSource)
    listed = json.dumps([[m.path, m.name, m.start, m.end] for m in members])
    return spark.read.format("xport").option("recordsPerSplit", str(records_per_split)).option("members", listed).load()


def read_xport(spark, paths: str, records_per_split: int = RECORDS_PER_SPLIT):
    """A DataFrame over the first member of each transport file (comma-separated paths or globs)."""
    first = [m for m in find_members(spark, paths) if m.start == FIRST_MEMBER]
    return read_members(spark, first, records_per_split)


def read_library(spark, path: str, records_per_split: int = RECORDS_PER_SPLIT) -> dict:
    """Every member of a transport file as a DataFrame, by name and in file order."""
    return {m.name: read_members(spark, [m], records_per_split) for m in find_members(spark, path)}
