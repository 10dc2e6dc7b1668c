"""Web archives: written, read back in ranges of any size, and compared with the pages."""

import base64
import gzip
import hashlib
import zlib

import pytest

from agelens.llm import warc
from agelens.llm.files import open_file

# Made-up pages. The last ones repeat earlier payloads.
PAGES = [
    (3, "http://a.example/x", "<p>one</p>", 1), (1, "http://a.example/a b\r\nWARC-Type: resource", "<p>two</p>\r\n\r\nWARC/1.1\r\n\r\n", 1),
    (7, None, "<p>one</p>", 1), (2, "http://b.example/é", "<p>ünï</p>" * 30_000, 1), (4, "", None, None), (5, "http://c.example", "", 1),
    (6, "http://c.example", "<p>one</p>", 1), (None, "http://c.example", "<p>one</p>", 1), (9, "http://d.example", "\x1f\x8b\x08", 1),
]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id bigint, url string, html string, first_id int")


def archived(pages, folder, split_bytes=warc.SPLIT_BYTES, **settings):
    files = warc.write_warc(pages, str(folder), **settings)
    return {r["record_id"]: r for r in warc.read_warc(files, split_bytes=split_bytes).collect()}


def test_records_hold_the_pages(pages, tmp_path):
    found = archived(pages, tmp_path / "a")
    assert len(found) == len(PAGES)
    first = {"<p>one</p>": 3, "": 4}
    for page_id, _, html, _ in PAGES:
        row, data = found[warc.record_id(page_id)], (html or "").encode()
        origin = first.get(html or "", page_id)
        assert row["record_type"] == ("response" if origin == page_id else "revisit")
        assert row["refers_to"] == (None if origin == page_id else warc.record_id(origin))
        assert row["payload_bytes"] == len(data)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert bytes(row["payload"]) == (data if origin == page_id else b"")
    assert found[warc.record_id(1)]["url"] == "http://a.example/a%20b%0D%0AWARC-Type:%20resource"
    assert found[warc.record_id(7)]["url"] is None and found[warc.record_id(2)]["url"] == "http://b.example/é"


def test_small_payloads_may_repeat(pages, tmp_path):
    found = archived(pages, tmp_path / "a", least_bytes=11)
    assert {r["record_type"] for r in found.values()} == {"response"}


@pytest.mark.parametrize("split_bytes", [97, 1000, 1 << 20])
def test_every_record_belongs_to_one_range(pages, tmp_path, split_bytes):
    files = warc.write_warc(pages, str(tmp_path / "a"))
    rows = warc.read_warc(files, payloads=False, split_bytes=split_bytes).collect()
    assert sorted((r["record_id"] for r in rows)) == sorted(warc.record_id(p[0]) for p in PAGES)


def test_repeated_rows_and_empty_tables(spark, pages, tmp_path):
    twice = pages.filter("page_id = 3")
    rows = warc.read_warc(warc.write_warc(twice.union(twice), str(tmp_path / "a"))).collect()
    assert [(r["record_id"], r["record_type"]) for r in rows] == [(warc.record_id(3), "response")] * 2
    assert warc.read_warc(warc.write_warc(pages.limit(0), str(tmp_path / "b"))).count() == 0


def test_an_archive_inside_a_page_is_no_record(tmp_path):
    """gzip stores what it cannot compress, so an inner archive would stand in the file as it is."""
    noise = b"".join(hashlib.sha256(bytes([k, j])).digest() for k in range(250) for j in range(8))
    inner = gzip.compress(warc.record(5, None, noise, None, "2020-01-01T00:00:00Z"))
    outer = warc.member(b"WARC/1.1\r\n\r\n" + noise + inner)
    assert zlib.decompress(outer, 31).endswith(inner)
    path = tmp_path / "x.warc.gz"
    path.write_bytes(outer + warc.member(b"WARC/1.1\r\n\r\n"))
    with open_file(str(path)) as file:
        blocks = warc.Blocks(file)
        assert warc.next_record(blocks, 1, blocks.size) == len(outer)


def test_archives_are_found_and_damage_is_named(spark, pages, tmp_path):
    files = warc.write_warc(pages, str(tmp_path / "a")).collect()
    found = warc.warc_files(spark, str(tmp_path / "a"))
    assert {r["bytes"] for r in found.collect()} == {r["bytes"] for r in files}
    assert warc.read_warc(found).count() == len(PAGES)
    longest = max(files, key=lambda r: r["bytes"])
    broken = tmp_path / "broken.warc.gz"
    with open_file(longest["path"]) as file:
        broken.write_bytes(file.read()[:-9])
    with pytest.raises(Exception, match="breaks off"):
        warc.read_warc(spark.createDataFrame([(str(broken), longest["bytes"] - 9)], "path string, bytes bigint")).collect()
