"""Dumps whose records span or share lines, against a parser that reads each file whole."""

from __future__ import annotations

import os
import random
import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict
from xml.sax.saxutils import escape

import pytest

from forumlake.plans import inputs
from forumlake.runtime import work_dir
from forumlake.sources.documents import read_document_files, split_records

LINES = "dump_file string, line_no bigint, line string"


def _records(df):
    """Attributes of each record, as any XML parser reads them."""
    return Counter((r.dump_file, tuple(sorted(ET.fromstring(r.line).attrib.items()))) for r in df.collect())


def _expected(files):
    return Counter((name, tuple(sorted(row.attrib.items()))) for name, text in files.items() for row in ET.fromstring(text).iter("row"))


def _files(df):
    lines = defaultdict(dict)
    for r in df.collect():
        lines[r.dump_file][r.line_no] = r.line
    return {name: "\n".join(text for _, text in sorted(of.items())) for name, of in lines.items()}


@pytest.mark.parametrize("block", [1, 3, 500])
def test_records_match_a_whole_file_parser(spark, data_root, block):
    lines = inputs.post_xml_lines(spark, os.path.join(data_root, "sf0.001"))
    got = split_records(lines, work_dir(spark, "test_split"), block_lines=block)
    files = _files(lines)
    assert _records(got) == _expected(files)
    texts = {name: text.split("\n") for name, text in files.items()}
    assert all("<row" in texts[r.dump_file][r.line_no - 1] for r in got.collect())


def _made_up(rng):
    """A document with hard cases, made up for this test: marks in values, comments, quotes of both kinds."""
    def value():
        return "".join(rng.choice(["a", " ", "\n", ">", "-->", "]]>", "?>", "'", "&quot;", "&#xA;", "&lt;row Id=", "/>", "é", "\t"]) for _ in range(rng.randint(0, 9)))

    parts = ['<?xml version="1.0" encoding="utf-8"?>\n', "<posts>"]
    for i in range(rng.randint(1, 25)):
        gap = rng.choice([" ", "\n", "\n\n  "])
        attributes = f'Id{rng.choice(["=", " = "])}"{i}"{gap}Title="{value()}"{gap}Body=\'{escape("x>y")} "{i}"\''
        parts.append(rng.choice([f"<row{gap}{attributes}/>", f"<row {attributes}{gap}></row>", f"<row {attributes}>text > here</row >", f"<!-- <row {attributes.replace('--', '')} /> ' -->"]))
        parts.append(rng.choice(["", "\n", "  "]))
    return "".join([*parts, "</posts>"])


def test_hard_layouts_in_lines_and_files(spark, tmp_path):
    rng = random.Random(3)
    files = {f"d{i}.xml": _made_up(rng) for i in range(40)}
    rows = [(name, n, line) for name, text in files.items() for n, line in enumerate(text.split("\n"), 1)]
    rng.shuffle(rows)
    lines = spark.createDataFrame(rows, LINES)
    for block in (1, 4):
        assert _records(split_records(lines, work_dir(spark, "test_hard"), block_lines=block)) == _expected(files)
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    assert _records(read_document_files(spark, str(tmp_path), work_dir(spark, "test_files"))) == _expected(files)


def test_one_large_line_gives_many_tasks(spark, tmp_path):
    row = '<row Id="1" Body="' + "long > text " * 50 + '"/>'
    (tmp_path / "one.xml").write_text("<posts>" + row * 4000 + "</posts>")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        got = read_document_files(spark, str(tmp_path), work_dir(spark, "test_large"))
        text = spark.read.option("lineSep", ">").text(str(tmp_path))
        assert got.count() == 4000 and text.rdd.getNumPartitions() > 8
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
