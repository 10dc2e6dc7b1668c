"""Transport files and CSV: decoding, errors and round trips."""

import struct

import numpy as np
import pytest

from agelens.sources import xport


def _pad(b, n):
    return b[:n].ljust(n, b" ")


def _xpt(path, columns, rows):
    """A tiny one-member transport file, built by hand for the test."""
    rec = lambda b: _pad(b, 80)
    head = [rec(xport.LIBRARY_PREFIX + b"0" * 30), rec(b"SAS     SAS     SASLIB  9.4"), rec(b""),
            rec(xport.MEMBER_PREFIX + b"000000000000000001600000000140"),
            rec(b"HEADER RECORD*******DSCRPTR HEADER RECORD!!!!!!!" + b"0" * 30), rec(b"SAS     TEST"), rec(b""),
            rec(xport.NAMESTR_PREFIX + b"000000" + f"{len(columns):04d}".encode() + b"0" * 20)]
    names, pos = b"", 0
    for i, (name, numeric, length) in enumerate(columns, 1):
        names += struct.pack(">hhhh8s40s8shhh2s8shhi52s", 1 if numeric else 2, 0, length, i, _pad(name.encode(), 8),
                             b" " * 40, b" " * 8, 0, 0, 0, b"  ", b" " * 8, 0, 0, pos, b"\0" * 52)
        pos += length
    names += b" " * ((-len(names)) % 80)
    data = b""
    for r in rows:
        for (name, numeric, length), v in zip(columns, r):
            data += xport.ieee_to_ibm(np.array([np.nan if v is None else v]))[0].tobytes() if numeric \
                else _pad(v.encode("latin1"), length)
    data += b" " * ((-len(data)) % 80)
    with open(path, "wb") as f:
        f.write(b"".join(head) + names + rec(xport.OBS_PREFIX + b"0" * 30) + data)


def test_ibm_round_trip_is_exact():
    v = np.array([0.0, 1.0, -1.0, 0.1, 1e-5, 123456789.123, 2.0 ** -60, 1e70, -7777.0, np.nan])
    back, missing = xport.ibm_to_ieee(xport.ieee_to_ibm(v))
    assert np.array_equal(back[:-1], v[:-1]) and missing.tolist() == [False] * 9 + [True]


def test_reads_records_split_across_partitions(spark, tmp_path):
    path = str(tmp_path / "t.xpt")
    rows = [(float(i), None if i % 3 == 0 else i / 7, "W " if i % 2 else "Käse") for i in range(25)]
    _xpt(path, [("SEQN", True, 8), ("X", True, 8), ("U", False, 4)], rows)
    df = xport.read_xport(spark, path, records_per_split=4)
    assert df.rdd.getNumPartitions() == 7
    got = sorted(tuple(r) for r in df.collect())
    assert got == sorted((a, b, c.rstrip(" ")) for a, b, c in rows)


@pytest.mark.parametrize("search_bytes", [80, 800, xport.SEARCH_BYTES])
def test_every_member_of_a_file_becomes_its_own_table(spark, tmp_path, search_bytes):
    """Made-up members: one whose text looks like a header, one without records, and one with other columns."""
    looks = (xport.MEMBER_PREFIX + b"x").decode()
    members = [([("SEQN", True, 8), ("NOTE", False, 60)], [(1.0, looks), (2.0, " b")]),
               ([("SEQN", True, 8)], []),
               ([("X", True, 8), ("U", False, 2), ("SEQN", True, 8)], [(None, "", 3.0), (0.0, "W", 4.0), (0.0, "W", 4.0)])]
    whole = b""
    for k, (columns, rows) in enumerate(members):
        _xpt(tmp_path / "one.xpt", columns, rows)
        data = (tmp_path / "one.xpt").read_bytes()
        data = data[:408] + f"PART{k}   ".encode() + data[416:]
        whole += data if k == 0 else data[xport.FIRST_MEMBER:]
    path = tmp_path / "all.xpt"
    path.write_bytes(whole)
    found = xport.find_members(spark, str(path), search_bytes)
    assert [m.name for m in found] == ["PART0", "PART1", "PART2"]
    for member, (columns, rows) in zip(found, members, strict=True):
        table = xport.read_members(spark, [member])
        assert table.columns == [c[0] for c in columns]
        assert sorted(map(str, map(tuple, table.collect()))) == sorted(map(str, rows))
    assert xport.read_xport(spark, str(path)).count() == 2


def test_release_is_unpacked_into_typed_tables(spark, tmp_path):
    from agelens.sources.survey import ingest_library

    path = str(tmp_path / "one.xpt")
    _xpt(path, [("A", True, 8), ("SEQN", True, 8), ("U", False, 3)], [(None, 7.0, " x"), (1.5, 8.0, "")])
    rows = ingest_library(spark, path, str(tmp_path / "out")).orderBy("SEQN").collect()
    assert [(r["SEQN"], r["numbers"], r["texts"]) for r in rows] == [(7, [None], [" x"]), (8, [1.5], [""])]
    stored = spark.read.parquet(str(tmp_path / "out" / f"{rows[0]['member']}.parquet"))
    assert dict(stored.dtypes) == {"A": "double", "SEQN": "bigint", "U": "string"}


def test_missing_and_invalid_files_fail(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nope.xpt"):
        xport.read_xport(spark, str(tmp_path / "nope.xpt"))
    bad = tmp_path / "bad.xpt"
    bad.write_bytes(b"this is not a transport file" * 10)
    with pytest.raises(xport.XportFormatError):
        xport.read_layout(str(bad))


def test_pushed_age_bound_keeps_the_same_rows_with_nan(spark, tmp_path):
    from pyspark.sql import functions as F

    from agelens import survey
    from agelens.operators import cleaning
    from agelens.sources import survey as sources

    # Made-up demographics with NaN, NULL and boundary ages.
    rows = [(1, 79.0), (2, 80.0), (3, float("nan")), (4, None), (5, 18.0), (6, 79.99)]
    path = str(tmp_path / "demographics.parquet")
    spark.createDataFrame(rows, "SEQN long, RIDAGEYR double").write.parquet(path)
    below = F.col(survey.AGE) < F.lit(survey.MAX_AGE)
    pushed = cleaning.topcode_filter(sources.read_table(spark, path, "demographics", where=below))
    plain = cleaning.topcode_filter(sources.read_table(spark, path, "demographics"))
    assert sorted(r["SEQN"] for r in pushed.collect()) == sorted(r["SEQN"] for r in plain.collect()) == [1, 5, 6]


def test_undeclared_columns_are_kept(spark, tmp_path):
    from agelens.sources import survey as sources

    rows = spark.createDataFrame([(1, 5.5, "x"), (2, float("nan"), None)], "SEQN long, LBXGH double, SITE string")
    rows.write.parquet(str(tmp_path / "glycohemoglobin.parquet"))
    got = sources.read_table(spark, str(tmp_path / "glycohemoglobin.parquet"), "glycohemoglobin")
    assert got.columns == ["SEQN", "WTLAB2YR", "LBXGH", "SITE"]
    assert sorted(map(tuple, got.collect())) == [(1, None, 5.5, "x"), (2, None, None, None)]
    _xpt(str(tmp_path / "g.xpt"), [("SEQN", True, 8), ("LBXGH", True, 8), ("SITE", False, 2)], [(1.0, 5.5, "x")])
    assert [tuple(r) for r in sources.read_xport_table(spark, str(tmp_path / "g.xpt"), "glycohemoglobin").collect()] == [(1, None, 5.5, "x")]
