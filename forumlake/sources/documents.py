"""Dumps whose records span lines or share them, read in parallel.

A dump file is one XML document.  To read a large one with many tasks, its
lines are put together in blocks of a few hundred.  Whether a block begins
inside a comment, a tag or a quoted value depends on all text before it, so
each block is first reduced to a map from the state at its start to the
state at its end.  Chaining these maps, a few bytes per block, gives every
block its true state; then all blocks are cut into elements independently,
and elements cut at a block's edge are joined again.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.runtime import broadcast_if_small
from forumlake.sources.dumps import number_lines

BLOCK_LINES = 500

# States of the text: 0 between elements, 1 in a comment, 2 in a processing
# instruction, 3 in a CDATA section, 4 in a tag, 5 and 6 in its double- and
# single-quoted values.  7 to 9 are 4 to 6 for a tag opened in this block.
STATES = "0123456789"
# For each mark, the state that follows each of the ten states.
NEXT_STATE = {
    "<!--": "1123456789",
    "-->": "0023456789",
    "<?": "2123456789",
    "?>": "0103456789",
    "<![CDATA[": "3123456789",
    "]]>": "0120456789",
    "<": "7123456789",
    ">": "0123056089",
    '"': "0123546879",
    "'": "0123654987",
}
MARKS = r"""<!--|-->|<\?|\?>|<!\[CDATA\[|\]\]>|[<>"']"""
# Text that puts a reader into each state a block can begin in.
OPENERS = {"0": "", "1": "<!--", "2": "<?", "3": "<![CDATA[", "4": "<row ", "5": '<row a="', "6": "<row a='"}
# Comments, instructions, sections, tags and the text between them; the last may be cut off.
PARTS = (
    r"(?s)<!--.*?(?:-->|\z)|<\?.*?(?:\?>|\z)|<!\[CDATA\[.*?(?:\]\]>|\z)"
    r"""|<(?:[^<>"']++|"[^"]*+(?:"|\z)|'[^']*+(?:'|\z))*+(?:>|\z)|[^<]++"""
)


def _sql_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _blocks(lines: DataFrame, separator: str, block_lines: int) -> DataFrame:
    """The lines of each file in blocks, with ``ends``: the state after the block for each state before it."""
    blocks = lines.groupBy("dump_file", F.expr(f"line_no div {block_lines}").alias("block")).agg(
        F.min("line_no").alias("first_line"), F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("lines")
    )
    text = F.array_join(F.transform("lines", lambda x: F.concat(x["line"], F.lit(separator))), "")
    table = ", ".join(f"{_sql_text(mark)}, '{after}'" for mark, after in NEXT_STATE.items())
    ends = f"aggregate(regexp_extract_all(text, {_sql_text(MARKS)}, 0), '{STATES[:7]}', (s, mark) -> translate(s, '{STATES}', map({table})[mark]))"
    return blocks.select("dump_file", "block", "first_line", text.alias("text")).withColumn("ends", F.expr(ends))


def _chain(frame: pd.DataFrame) -> pd.DataFrame:
    """For each block of one file: its state at the start and at the end, and the block that opened the tag it begins in."""
    state, opened, rows = 0, None, []
    frame = frame.sort_values("block")
    for name, block, ends in zip(frame["dump_file"], frame["block"], frame["ends"]):
        end = int(ends[state])
        rows.append((name, block, str(state), str(end), opened if state >= 4 else None))
        if end >= 7:
            state, opened = end - 3, block
        else:
            state = end
    return pd.DataFrame(rows, columns=["dump_file", "block", "state", "end", "opened"]).astype({"opened": "Int64"})


def split_records(lines: DataFrame, folder: str, separator: str = "\n", block_lines: int = BLOCK_LINES) -> DataFrame:
    """One row per ``<row>`` element of dumps given line by line, however they are laid out.

    ``lines`` has dump_file, line_no and line; a file's text is its lines in
    order, each followed by ``separator``.  The result has the same columns:
    ``line`` is the element as ``<row .../>`` and ``line_no`` the line in which it
    begins.  Elements in comments give no row.  Blocks and their elements
    are stored in ``folder``, a new shared folder.  No task holds more than a
    block, one record, or one small entry per block of a file.
    """
    spark = lines.sparkSession
    _blocks(lines, separator, block_lines).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    chained = blocks.select("dump_file", "block", "ends").groupBy("dump_file").applyInPandas(
        _chain, "dump_file string, block long, state string, end string, opened long"
    )
    blocks = blocks.drop("ends").join(broadcast_if_small(chained, blocks.count()), ["dump_file", "block"])

    openers = F.create_map(*[F.lit(x) for pair in OPENERS.items() for x in pair])
    opener = F.element_at(openers, F.col("state"))
    parts = F.regexp_extract_all(F.concat(opener, "text"), F.lit(PARTS), 0)
    rows = blocks.select("*", F.length(opener).alias("added"), parts.alias("parts"))
    # Lines before each part, from the separators in the parts before it.
    ahead = f"aggregate(transform(parts, p -> length(p) - length(replace(p, {_sql_text(separator)}, ''))), array(0), (a, n) -> concat(a, array(a[size(a) - 1] + n)))"
    rows = rows.select("*", F.size("parts").alias("n"), F.expr(ahead).alias("ahead")).select("*", F.posexplode("parts").alias("i", "part"))
    goes_on = (F.col("i") == 0) & (F.col("state") >= "4")
    stays_open = (F.col("i") == F.col("n") - 1) & (F.col("end") >= "7")
    rows = rows.select(
        "dump_file",
        "block",
        (F.col("first_line") + F.get("ahead", F.col("i"))).alias("line_no"),
        F.when(goes_on, F.col("opened")).when(stays_open, F.col("block")).alias("opened"),
        F.when(goes_on, F.expr("substring(part, added + 1)")).otherwise(F.col("part")).alias("part"),
    )
    is_row = F.col("part").rlike(r"^<row[\s/>]")
    rows.where(F.col("opened").isNotNull() | is_row).withColumn("cut", F.col("opened").isNotNull()).write.partitionBy("cut").parquet(f"{folder}/parts")

    rows = spark.read.schema("dump_file string, block long, line_no long, opened long, part string, cut boolean").parquet(f"{folder}/parts")
    joined = (
        rows.where("cut")
        .groupBy("dump_file", "opened")
        .agg(F.array_sort(F.collect_list(F.struct("block", "line_no", "part"))).alias("pieces"))
        .select("dump_file", F.expr("pieces[0].line_no").alias("line_no"), F.array_join("pieces.part", "").alias("part"))
    )
    records = rows.where("NOT cut").select("dump_file", "line_no", "part").unionByName(joined.where(is_row))
    closed = F.when(F.col("part").endswith("/>"), F.col("part")).otherwise(F.expr("concat(left(part, length(part) - 1), '/>')"))
    return records.select("dump_file", "line_no", closed.alias("line"))


def read_document_files(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """The records of dump files under ``path`` as (dump_file, line_no, line) rows.

    Files are split at ``>``, which ends every record, so even a file without
    line breaks is read by many tasks; ``line_no`` counts these pieces.
    """
    text = spark.read.option("lineSep", ">").text(path)
    text = text.select("value", F.col("_metadata.file_path").alias("dump_file"), F.col("_metadata.file_block_start").alias("block_start"))
    records = split_records(number_lines(text), folder, ">")
    return records.withColumn("dump_file", F.element_at(F.split("dump_file", "/"), -1))
