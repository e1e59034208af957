"""SimHash near-duplicate detection with bit-sliced comparison of fingerprints.

Fingerprints within ``radius`` differing bits agree on at least one of
``radius + 1`` bit blocks, so only fingerprints that share a block are
compared.  Within a bucket the fingerprints are stored as bit planes, 64 to
a word; one pass over the planes updates 64 distances at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.llm.components import connected
from forumlake.llm.text import map_texts, with_row_keys
from forumlake.runtime import work_dir

LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SHINGLE = 4
RADIUS = 4
SEED = 42
# Distinct fingerprints of one bucket that a task compares with as many others.
TILE = 4096
PAIRS = 1 << 15  # (fingerprint, word of 64 others) pairs compared at once


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of the text's word shingles, as a signed number; 0 without words."""
    words = WORD.findall(text.encode("utf-8").translate(LETTERS))
    if not words:
        return 0
    flat = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    first = np.concatenate([[0], ends[:-1] + 1])
    n = max(len(words) - shingle + 1, 1)
    digest = xxhash.xxh64_intdigest
    last = ends[-n:].tolist()
    hashes = np.array([digest(flat[a:b], SEED) for a, b in zip(first[:n].tolist(), last)], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``fingerprint`` of every document in place of its ``text``, with its other columns; null texts count as empty."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        return frame.drop(columns="text").assign(fingerprint=[fingerprint(t, shingle) for t in frame["text"]])

    schema = ", ".join(f"{name} {kind}" for name, kind in [*documents.drop("text").dtypes, ("fingerprint", "long")])
    return map_texts(documents, run, schema, "doc_id")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """(64, words): bit b of every value, 64 values to a word; a part-filled word ends in zeros."""
    filled = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    filled[: len(values)] = values
    bits = np.unpackbits(filled.view(np.uint8), bitorder="little").reshape(-1, 64)
    return np.packbits(bits.T.copy(), axis=1, bitorder="little").view(np.uint64)


def near(values: np.ndarray, query: np.ndarray, planes: np.ndarray, word: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """(pair, lane) for each lane of planes[:, word[i]] within ``radius`` bits of values[query[i]].

    Distances live in three carry-save counter planes and an overflow plane,
    which starts with 7 - radius counted so that it is set once the radius
    is exceeded.  Pairs whose 64 lanes have all exceeded it are abandoned.
    """
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    pair = np.arange(len(query))
    own = values[query]
    start = 7 - radius
    one, two, four = (np.full(len(query), full if start >> k & 1 else 0, np.uint64) for k in range(3))
    over = np.zeros(len(query), np.uint64)
    for b in range(64):
        carry = planes[b, word] ^ (np.uint64(0) - (own >> np.uint64(b) & np.uint64(1)))
        one, carry = one ^ carry, one & carry
        two, carry = two ^ carry, two & carry
        four, carry = four ^ carry, four & carry
        over |= carry
        if b % 8 == 7:
            alive = over != full
            if not alive.all():
                pair, own, word, one, two, four, over = (x[alive] for x in (pair, own, word, one, two, four, over))
            if not len(pair):
                break
    lanes = np.unpackbits((~over).view(np.uint8), bitorder="little").reshape(-1, 64)
    at, lane = np.nonzero(lanes)
    return pair[at], lane


def merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Parents after joining a[i] with b[i]: each number points at the smallest of its group."""
    while True:
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return parent
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (parent != (up := parent[parent])).any():
            parent = up


def link_buckets(bucket: np.ndarray, side: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all values of a bucket within ``radius`` bits, at most one per value.

    ``side`` is 0 for values to compare with each other and, in a split
    bucket, 1 and 2 for values to compare across only.
    """
    order = np.lexsort((side, bucket))
    bucket, side, values = bucket[order], side[order], values[order].view(np.uint64)
    cut = np.flatnonzero(np.concatenate([[True], (np.diff(bucket) != 0) | (np.diff(side) != 0)]))
    size = np.diff(np.append(cut, len(values)))
    # Lay the groups out so that each begins a new word.
    words = -(-size // 64)
    first = np.concatenate([[0], np.cumsum(words)])
    place = np.repeat(first[:-1] * 64 - cut, size) + np.arange(len(values))
    padded, index = np.zeros(first[-1] * 64, np.uint64), np.full(first[-1] * 64, -1)
    padded[place], index[place] = values, np.arange(len(values))
    planes = bit_planes(padded)
    group = np.repeat(np.arange(len(cut)), size)
    # Values on side 2 are compared with the words of side 1, which stands before them; others with their own group from their own word on.
    across = side == 2
    low = np.where(across, first[np.maximum(group - 1, 0)], place // 64)
    count = np.where(across, first[group], np.where(side == 1, low, first[group + 1])) - low
    parent = np.arange(len(values))
    total = np.concatenate([[0], np.cumsum(count)])
    for at in range(0, int(total[-1]), PAIRS):
        pair = np.arange(at, min(at + PAIRS, int(total[-1])))
        query = np.searchsorted(total, pair, "right") - 1
        word = low[query] + pair - total[query]
        hit, lane = near(values, query, planes, word, radius)
        other = index[word[hit] * 64 + lane]
        real = other >= 0
        parent = merge(parent, query[hit][real], other[real])
    linked = np.flatnonzero(parent != np.arange(len(parent)))
    return values[linked].view(np.int64), values[parent[linked]].view(np.int64)


def links(prints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links (a, b) between distinct values of ``fingerprint`` that connect all pairs within ``radius`` bits.

    A bucket of more than ``tile`` values is split into tiles, and every two
    tiles meet in a task of their own, so no task holds a whole bucket.
    """
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    keys = [
        F.struct(F.lit(i).alias("block"), F.expr(f"shiftrightunsigned(fingerprint, {a}) & {(1 << (b - a)) - 1}L").alias("bits"))
        for i, (a, b) in enumerate(zip(edges, edges[1:]))
    ]
    spread = prints.select("fingerprint").distinct().select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("key.*", "fingerprint")
    sizes = spread.groupBy("block", "bits").agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles"))
    # The number of buckets is fixed by the block width, whatever the number of rows.
    spread = spread.join(F.broadcast(sizes), ["block", "bits"]).withColumn("own", F.expr("cast(pmod(xxhash64(fingerprint), tiles) as int)"))
    meet = F.explode(F.expr("transform(sequence(0, tiles - 1), t -> struct(least(t, own) as low, greatest(t, own) as high))"))
    spread = spread.select("block", "bits", "own", "fingerprint", meet.alias("t")).select(
        F.xxhash64("block", "bits", "t.low", "t.high").alias("bucket"),
        F.expr("case when t.low = t.high then 0 when own = t.low then 1 else 2 end").alias("side"),
        "fingerprint",
    )

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = [], 0
        for frame in frames:  # sorted by bucket: compare what is complete, keep the last bucket
            held.append(frame)
            rows += len(frame)
            if rows >= 16 * tile:
                both = pd.concat(held)
                last = both["bucket"].to_numpy() == both["bucket"].iloc[-1]
                yield compare(both[~last])
                held, rows = [both[last]], int(last.sum())
        if held:
            yield compare(pd.concat(held))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        if not len(rows):
            return pd.DataFrame({"a": np.zeros(0, np.int64), "b": np.zeros(0, np.int64)})
        a, b = link_buckets(rows["bucket"].to_numpy(), rows["side"].to_numpy(), rows["fingerprint"].to_numpy(), radius)
        return pd.DataFrame({"a": a, "b": b})

    return spread.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(run, "a long, b long")


def group_firsts(prints: DataFrame, first: Column, radius: int, root: str) -> DataFrame:
    """Each ``fingerprint`` with the least ``first``, a minimum over rows, of all fingerprints that links reach."""
    spark = prints.sparkSession
    links(prints, radius).write.parquet(f"{root}/links")
    groups = connected(spark.read.parquet(f"{root}/links"), f"{root}/groups")
    firsts = prints.groupBy("fingerprint").agg(first.alias("first"))
    named = firsts.join(groups, firsts["fingerprint"] == groups["node"], "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    named.write.parquet(f"{root}/named")
    named = spark.read.parquet(f"{root}/named")
    lowest = named.groupBy("root").agg(F.min("first").alias("first"))
    return named.drop("first").join(lowest, "root").select("fingerprint", "first")


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links reach, links being
    pairs of fingerprints within ``radius`` bits.  Texts without words have
    fingerprint 0 and link like any other.  Rows with a null ``doc_id`` keep
    their fingerprint and never name a component unless it has no other rows.
    """
    spark = documents.sparkSession
    root = work_dir(spark, "simhash")
    fingerprints(documents.select("doc_id", "text"), shingle).write.parquet(f"{root}/prints")
    prints = spark.read.parquet(f"{root}/prints")
    named = group_firsts(prints, F.min("doc_id"), radius, root)
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", F.col("first").alias("component_id"))


def keep_first(documents: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One row of each near-duplicate group, with all its columns: that with the smallest ``doc_id``.

    A row without a ``doc_id`` is kept only if its whole group has none; of
    rows that share the smallest ``doc_id`` one is kept.
    """
    spark = documents.sparkSession
    root = work_dir(spark, "first")
    rows = with_row_keys(documents, f"{root}/rows")
    order = [F.isnull("record.doc_id").alias("unnamed"), F.coalesce("record.doc_id", F.lit(0)).alias("doc_id"), "row"]
    fingerprints(rows.select(*order, "record.text"), shingle).write.parquet(f"{root}/prints")
    firsts = group_firsts(spark.read.parquet(f"{root}/prints"), F.min(F.struct("unnamed", "doc_id", "row")), radius, root)
    return rows.join(firsts.select("first.row").distinct(), "row", "left_semi").select("record.*")
