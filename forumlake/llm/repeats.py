"""Removal of long byte strings that occur more than once.

Every string of 200 bytes belongs to an anchor, the smallest hash of its
32-byte parts, so equal strings meet under equal anchors.  Strings that
start near each other under one anchor share a core; only cores seen twice
can hold a repeat.  What surrounds equal cores is sorted column by column:
each round puts one symbol before every piece and updates the order of the
collection and the common prefixes of neighbours, as in the column-wise
construction of a multi-document Burrows-Wheeler transform.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.llm.bits import bit_array, is_set
from forumlake.llm.text import map_texts, mix, rolling
from forumlake.runtime import work_dir

LENGTH = 200  # bytes of a repeated string
PART = 32  # bytes of an anchor
STARTS = 43  # neighbouring starts that share a core
CORE = LENGTH - STARTS + 1
FLANK = STARTS - 1
# Pieces with one core beyond which their strings are compared by hash one
# by one, so that a passage in a third of all documents fills no single task.
CROWD = 20_000
MAX_LOG2_BITS = 28
DOC_LOG2_BITS = 26  # 8 MB to tell documents with repeats from others
ROWS = 100_000  # pieces sorted at once
RANGE = 1 << 20  # starts of strings handled at once, so that memory does not grow with one text


def pieces(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """(core hash, first start, last start, start of the frame) of each piece.

    ``ends`` holds where each text ends in ``data``.  A piece is a run of
    starts of 200-byte strings with one anchor and one core; a frame is the
    43 starts that could share that core.
    """
    n = len(data) - LENGTH + 1
    empty = np.zeros(0, np.int64)
    if n <= 0:
        return (empty.view(np.uint64), empty, empty, empty)
    hashed = rolling(data)
    at = np.arange(len(data) - PART + 1)
    low = np.uint64((1 << len(data).bit_length()) - 1)
    # The place stands in the low bits, so the first of equal hashes is the least.
    least = (hashed(at, at + PART) & ~low) | at.astype(np.uint64)
    width = 1
    while 2 * width <= LENGTH - PART + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = LENGTH - PART + 1 - width
    anchor = (np.minimum(least[: len(least) - rest], least[rest:]) & low).astype(np.int64)
    start = np.arange(n)
    inside = start + LENGTH <= ends[np.searchsorted(ends, start, "right")]
    part = (anchor - start) // STARTS
    new = np.ones(n, bool)
    new[1:] = (np.diff(anchor) != 0) | (np.diff(part) != 0) | (np.diff(inside) != 0)
    first = np.flatnonzero(new)
    last = np.append(first[1:], n) - 1
    first, last = first[inside[first]], last[inside[first]]
    core = anchor[first] - part[first] * STARTS
    key = mix(hashed(core, core + CORE) + part[first].astype(np.uint64))
    return key, first, last, core - FLANK


def ranges(data: bytes, ends: np.ndarray) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """(offset, bytes, ends of the texts from there) of ranges that hold every 200-byte string once.

    A piece cut in two at an edge is two pieces with one core, each with
    the strings that start in it.
    """
    for at in range(0, max(len(data) - LENGTH + 1, 1), RANGE):
        yield at, data[at : at + RANGE + LENGTH - 1], ends - at


def repeated(group: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Bit i of each row: its string at start i also occurs in another row of its group.

    ``columns`` is (2 * FLANK, rows): the symbols before and behind the
    common core, 0 where a piece has none.  Rows are sorted by group.
    """
    order = np.arange(len(group))
    common = np.zeros(len(group) + 1, np.int64)  # with the row before, from this column on
    found = np.zeros(len(group), np.int64)
    for column in range(2 * FLANK - 1, -1, -1):
        symbol = columns[column, order].astype(np.int64)
        kind = group[order] * 257 + symbol
        step = np.argsort(kind, kind="stable")
        same = (np.diff(kind[step]) == 0) & (symbol[step][1:] > 0)
        # Rows that keep their symbol share what all rows between them shared.
        between = np.minimum.reduceat(common, np.stack([step[:-1] + 1, step[1:] + 1], axis=1).ravel())[::2] if len(step) > 1 else common[:0]
        common[1:-1] = np.where(same, between + 1, 0)
        common[0] = 0
        order = step if column == 2 * FLANK - 1 else order[step]
        if column == FLANK:
            common[1:-1] += np.where(np.diff(group[order]) == 0, CORE, 0)
        if column <= FLANK:
            hit = np.flatnonzero(common[:-1] >= LENGTH)
            bit = 1 << column
            found[order[hit]] |= bit
            found[order[hit - 1]] |= bit
    return found


def compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Masks of the repeated starts of distinct pieces, given all pieces of their cores."""
    size = rows.groupby("key")["key"].transform("size").to_numpy()
    alone, rows = rows[size == 1], rows[size > 1]
    lead, trail = rows["lead"].to_numpy(np.int64), rows["trail"].to_numpy(np.int64)
    columns = np.zeros((2 * FLANK, len(rows)), np.uint16)
    flanks = np.frombuffer(b"".join(rows["flanks"]), np.uint8)
    length = FLANK - lead + trail
    row = np.repeat(np.arange(len(rows)), length)
    columns[np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length) + lead[row], row] = flanks.astype(np.uint16) + 1
    mask = repeated(np.unique(rows["key"].to_numpy(), return_inverse=True)[1], columns) if len(rows) else np.zeros(0, np.int64)
    out = pd.concat([rows.assign(mask=mask), alone.assign(mask=0)])
    # What occurs twice as a whole is repeated from its first to its last start.
    whole = (1 << (out["trail"].to_numpy(np.int64) + 1)) - (1 << out["lead"].to_numpy(np.int64))
    out["mask"] = np.where(out["n"] > 1, whole, out["mask"])
    return out.loc[out["mask"] != 0, ["key", "piece", "mask"]]


def find_repeats(documents: DataFrame) -> DataFrame:
    """``row`` (hash of a document's id and text) and ``starts``: frames with masks of repeated starts."""
    spark = documents.sparkSession
    root = work_dir(spark, "repeats")
    docs = documents.select(F.xxhash64("doc_id", "text").alias("row"), "text")

    def read(frame: pd.DataFrame) -> tuple[bytes, np.ndarray]:
        texts = [t.encode("utf-8") for t in frame["text"]]
        return b"".join(texts), np.cumsum([len(t) for t in texts])

    def cores(frame: pd.DataFrame) -> pd.DataFrame:
        keys = [pieces(np.frombuffer(data, np.uint8), ends)[0] for _, data, ends in ranges(*read(frame))]
        return pd.DataFrame({"key": np.concatenate(keys).view(np.int64)})

    counts = map_texts(docs, cores, "key long").groupBy("key").count().where("count > 1")
    counts.write.parquet(f"{root}/cores")
    counts = spark.read.parquet(f"{root}/cores")
    # 16 bits per repeated core let under 7% of the others through; beyond the largest size more pass, which costs time only.
    log2_bits = min(max((16 * counts.count()).bit_length(), 16), MAX_LOG2_BITS)
    slot = F.expr(f"shiftrightunsigned(key, {64 - log2_bits})").alias("slot")
    twice = spark.sparkContext.broadcast(bit_array(counts.select(slot), log2_bits))
    crowded = spark.sparkContext.broadcast(bit_array(counts.where(F.col("count") > CROWD).select(slot), log2_bits))

    def candidates(frame: pd.DataFrame) -> pd.DataFrame:
        rows = frame["row"].to_numpy()
        return pd.concat([strings(rows, *part) for part in ranges(*read(frame))])

    def strings(rows: np.ndarray, offset: int, data: bytes, ends: np.ndarray) -> pd.DataFrame:
        codes = np.frombuffer(data, np.uint8)
        key, first, last, base = pieces(codes, ends)
        slots = key >> np.uint64(64 - log2_bits)
        kept, crowd = is_set(twice.value, slots), is_set(crowded.value, slots)
        # Single strings of crowded cores stand for themselves.
        size = np.where(crowd, last - first + 1, 0)
        single = np.repeat(first, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        alike = rolling(codes)(single, single + LENGTH) if len(single) else key[:0]
        key, first, last, base = (x[kept & ~crowd] for x in (key, first, last, base))
        flanks = [data[a : c + FLANK] + data[c + LENGTH : b + LENGTH] for a, b, c in zip(first.tolist(), last.tolist(), base.tolist())]
        begin = np.concatenate([base, single])
        text = np.searchsorted(ends, np.concatenate([first, single]), "right")
        none = np.zeros(len(single), np.int64)
        return pd.DataFrame(
            {
                "key": np.concatenate([key, mix(alike + np.uint64(LENGTH))]).view(np.int64),
                "lead": np.concatenate([first - base, none]),
                "trail": np.concatenate([last - base, none]),
                "flanks": flanks + [b""] * len(single),
                "row": rows[text],
                "begin": begin - np.concatenate([[-offset], ends])[text],
            }
        )

    schema = "key long, lead int, trail int, flanks binary, row long, begin int"
    map_texts(docs, candidates, schema).withColumn("piece", F.xxhash64("lead", "trail", "flanks")).write.parquet(f"{root}/pieces")
    found = spark.read.parquet(f"{root}/pieces")
    distinct = found.groupBy("key", "piece").agg(*[F.first(c).alias(c) for c in ("lead", "trail", "flanks")], F.count("*").alias("n"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = [], 0
        for frame in frames:  # sorted by core: the last one may go on in the next batch
            held.append(frame)
            rows += len(frame)
            if rows >= ROWS:
                both = pd.concat(held)
                last = both["key"].to_numpy() == both["key"].iloc[-1]
                yield compare(both[~last])
                held, rows = [both[last]], int(last.sum())
        if held:
            yield compare(pd.concat(held))

    masks = distinct.repartition("key").sortWithinPartitions("key").mapInPandas(run, "key long, piece long, mask long")
    starts = found.select("key", "piece", "row", "begin").join(masks, ["key", "piece"])
    return starts.groupBy("row").agg(F.collect_set(F.struct("begin", "mask")).alias("starts"))


def marked(begin: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Starts that the masks mark; bit i stands for the start i places behind ``begin``."""
    found = []
    for i in range(0, len(begin), ROWS):
        at, bit = np.nonzero(mask[i : i + ROWS, None] >> np.arange(STARTS) & 1)
        found.append(begin[i + at] + bit)
    return np.concatenate(found)


def removed(length: int, starts: np.ndarray) -> np.ndarray:
    """Which bytes of a text of ``length`` bytes lie in a string that begins at one of ``starts``."""
    edge = np.zeros(length + LENGTH, np.int8)
    edge[starts] = 1
    edge[LENGTH:] -= edge[:-LENGTH].copy()
    return np.cumsum(edge[:length]) > 0


def drop_repeats(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    Every byte in a 200-byte string that also starts elsewhere, in this or
    another document, is removed.  Null texts count as empty; of repeated
    rows each is the other's repeat.
    """
    docs = documents.select("doc_id", "text").withColumn("row", F.xxhash64("doc_id", "text"))

    def clean(frame: pd.DataFrame) -> pd.DataFrame:
        out = []
        for doc_id, text, starts in zip(frame["doc_id"], frame["text"], frame["starts"]):
            data, gone, spans = text.encode("utf-8"), 0, 0
            if starts is not None:
                begin, mask = np.array([(s["begin"], s["mask"]) for s in starts], np.int64).T
                cut = removed(len(data), marked(begin, mask))
                gone, spans = int(cut.sum()), int(cut[0]) + int((np.diff(cut.astype(np.int8)) == 1).sum())
                out_data = np.frombuffer(data, np.uint8)[~cut].tobytes()
            else:
                out_data = data
            out.append((doc_id, len(data), gone, spans, sha256(out_data).hexdigest()))
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    root = work_dir(documents.sparkSession, "repeats")
    find_repeats(documents).write.parquet(f"{root}/starts")
    starts = documents.sparkSession.read.parquet(f"{root}/starts")
    # Texts without a repeat are whole as they are and need not travel to the join.
    slot = F.expr(f"shiftrightunsigned(row, {64 - DOC_LOG2_BITS})")
    sent = documents.sparkSession.sparkContext.broadcast(bit_array(starts.select(slot.alias("slot")), DOC_LOG2_BITS))

    @F.pandas_udf("boolean")
    def touched(slots: pd.Series) -> pd.Series:
        return pd.Series(is_set(sent.value, slots.to_numpy(np.int64)))

    text = F.coalesce("text", F.lit(""))
    whole = docs.where(~touched(slot)).select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"),
        F.sha2(text, 256).alias("kept_sha256"),
    )
    joined = docs.where(touched(slot)).join(starts, "row", "left").select("doc_id", "text", "starts")
    cut = map_texts(joined, clean, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string", "doc_id")
    return whole.unionByName(cut)
