"""XML dump ingestion against a brute-force per-line parser, plus edge cases."""

from __future__ import annotations

import datetime as dt
import os
import re
import xml.etree.ElementTree as ET

import pytest
from forumlake.runtime import work_dir

INT_RE = re.compile(r"^[+-]?[0-9]+$")
TS_RE = re.compile(r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?$")


def _typed(value: str, t: str):
    v = value.strip(" \t\n\r\f\v")
    if t == "bigint":
        if not INT_RE.match(v) or not (-(2**63) <= int(v) < 2**63):
            raise ValueError
        return int(v)
    m = TS_RE.match(v)
    if not m:
        raise ValueError
    frac = (m.group(2) or ".0")[1:7].ljust(6, "0")
    return dt.datetime.strptime(m.group(1), "%Y-%m-%dT%H:%M:%S").replace(microsecond=int(frac))


def brute_force(lines, fields):
    """(dump_file, line_no) -> (typed row, reason, column) for every record line."""
    names = [n for n, _ in fields]
    out = {}
    for f, n, line in lines:
        if not re.match(r"^\s*<row", line):
            continue
        s = line.strip()
        try:
            if not s.endswith("/>"):
                raise ET.ParseError("not closed")
            el = ET.fromstring(s)
            if el.tag != "row" or len(el) or (el.text or "").strip():
                raise ET.ParseError("not an empty row")
        except ET.ParseError:
            out[(f, n)] = (None, "malformed", None)
            continue
        row, bad = [], None
        for name, t in fields:
            v = el.attrib.get(name)
            if v is None or t == "string":
                row.append(v)
                continue
            try:
                row.append(_typed(v, t))
            except ValueError:
                row.append(None)
                bad = bad or name
        unknown = next((a for a in el.attrib if a not in names), None)
        if bad:
            out[(f, n)] = (tuple(row), "bad_value", bad)
        elif unknown:
            out[(f, n)] = (tuple(row), "unknown_attribute", unknown)
        else:
            out[(f, n)] = (tuple(row), None, None)
    return out


# Made-up dump records for the test, including broken ones.
EDGE_LINES = [
    ("d.xml", 1, '<?xml version="1.0" encoding="utf-8"?>'),
    ("d.xml", 2, "<posts>"),
    ("d.xml", 3, '  <row Id="1" PostTypeId="1" CreationDate="2020-01-02T03:04:05.678" OwnerUserId="10" Tags="|sql|c++|" Body="&lt;p&gt;a&#xA;b&lt;/p&gt;" Title="  padded  " />'),
    ("d.xml", 4, '  <row Id="2" PostTypeId="2" CreationDate="2020-01-03T00:00:00.000" ParentId="1" Score="-2" />'),
    ("d.xml", 5, '  <row Id="3" PostTypeId="11" CreationDate="2020-01-03T00:00:00.000" OwnerUserId="999" Tags="" Extra="x" />'),
    ("d.xml", 6, '  <row Id="4" PostTypeId="1" CreationDate="2020-01-04T00:00:00.000" Score="abc" />'),
    ("d.xml", 7, '  <row Id=" 5 " CreationDate="2024-02-30T25:61:00.000" />'),
    ("d.xml", 8, '  <row Id="6" Body="cut off'),
    ("d.xml", 9, '  <row Id="7" Score="+12" LastEditDate=" 2021-05-06T07:08:09 " />'),
    ("d.xml", 10, "</posts>"),
]


def test_incremental_upsert_one_call(spark):
    from forumlake.operators.incremental import incremental_upsert
    from forumlake.sources.tables import VersionedTable

    table = VersionedTable(spark, f"{work_dir(spark, 'test_one_call')}/t")
    schema = "PostId bigint, CreationDate timestamp_ntz, LastActivityDate timestamp_ntz, Score bigint"
    t = dt.datetime(2024, 1, 1)
    first = spark.createDataFrame([(1, t, t, 1), (2, t, t, 1)], schema)
    incremental_upsert(table, first, "PostId", "CreationDate")
    later = spark.createDataFrame([(2, t, t, 5), (3, t + dt.timedelta(days=1), t, 1)], schema)
    report = incremental_upsert(table, later, "PostId", "CreationDate")
    assert report.rows_past_cursor == 1 and report.inserted_rows == 1
    assert sorted((r.PostId, r.Score) for r in table.read().collect()) == [(1, 1), (2, 1), (3, 1)]
    incremental_upsert(table, later, "PostId", "CreationDate", full_refresh=True)
    assert table.read().count() == 2
