"""Mixing sources to target weights with an exact splitting tree.

Every source gives a quota of word blocks.  A tree halves the output shards
again and again, and at each node a multivariate hypergeometric draw settles
how many blocks of each source go left, as if all blocks had been shuffled.
Each source's blocks stand in a random order of their own; shards take
disjoint ranges of it and are then shuffled one by one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlake.llm.text import map_texts, mix, tokenize
from forumlake.runtime import work_dir

WEIGHTS = (3.0, 1.0, 2.0)  # by source in code point order, repeated as needed
SHARE = 1.5  # words of the mix per word of all documents
MOST = 2.0  # times that a source's words may be taken
BLOCK = 256  # words that stay together
SHARD = 1 << 17  # blocks of one output shard, about: 200 MB of text
MIN_SHARDS = 16
KEY_BITS = 60
BLOCKS = ["shard", "place", "doc_id", "source", "block", "text"]


class Plan(NamedTuple):
    """For each source: words, target, whole passes, and where the shards' ranges begin.

    A range begins at a pass over the source and a block's key within it,
    written as one number.
    """

    sources: pd.DataFrame  # source, source_no, source_size, target
    limits: list[np.ndarray]  # per source: number behind the last block taken, after the shards' beginnings
    seed: int


def targets(sizes: list[float], weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> list[float]:
    """Words to take of each source: by weight, but at most ``most`` times its size, the rest shared again."""
    out = [0.0] * len(sizes)
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    left, open_ = min(share, most) * sum(sizes), set(range(len(sizes)))
    while open_:
        unit = left / sum(weight[i] for i in open_)
        full = [i for i in open_ if unit * weight[i] > most * sizes[i]]
        if not full:
            for i in open_:
                out[i] = unit * weight[i]
            break
        for i in full:
            out[i] = most * sizes[i]
            left -= out[i]
            open_.remove(i)
    return out


def draw_marked(marked: int, others: int, take: int, rng: np.random.Generator) -> int:
    """How many marked blocks are among ``take`` of all blocks: a hypergeometric draw for any numbers.

    Inverts the distribution within twelve standard deviations of its mean;
    neighbouring probabilities have a simple ratio, so no factorials are needed.
    """
    total = marked + others
    mean = take * marked / total
    reach = 12 * (mean * (others / total) * ((total - take) / max(total - 1, 1))) ** 0.5 + 12
    low, high = max(take - others, 0, int(mean - reach)), min(marked, take, int(mean + reach) + 1)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log(marked - k) + np.log(take - k) - np.log(k + 1) - np.log(others - take + k + 1)
    likely = np.cumsum(np.concatenate([[0.0], steps]))
    below = np.cumsum(np.exp(likely - likely.max()))
    return low + int(np.searchsorted(below, rng.random() * below[-1], "right"))


def draw_each(quotas: np.ndarray, take: int, rng: np.random.Generator) -> np.ndarray:
    """How many blocks of each source are among ``take`` blocks of the shuffled whole."""
    total = int(quotas.sum())
    if total < 10**9:
        return rng.multivariate_hypergeometric(quotas, take)
    out = np.zeros_like(quotas)  # numpy draws from fewer blocks only; source by source it is the same distribution
    for i, quota in enumerate(quotas.tolist()):
        total -= quota
        out[i] = draw_marked(quota, total, take, rng) if quota and take else 0
        take -= int(out[i])
    return out


def split(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """(shards, sources): blocks of each source in each shard, summing to the quotas."""
    if shards == 1:
        return quotas[None]
    left = shards // 2
    part = draw_each(quotas, int(quotas.sum()) * left // shards, rng)
    return np.concatenate([split(part, left, rng), split(quotas - part, shards - left, rng)])


def block_keys(row_keys: np.ndarray, sizes: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, number in its document, random key, words) of every block."""
    count = -(-sizes // BLOCK)
    row = np.repeat(np.arange(len(sizes)), count)
    number = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    key = mix(mix(row_keys[row].astype(np.int64).view(np.uint64) + np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15) + number.astype(np.uint64))
    return row, number, (mix(key) >> np.uint64(64 - KEY_BITS)).astype(np.int64), np.minimum(sizes[row] - number * BLOCK, BLOCK)


# Tells rows apart whose ids are missing or repeated; only rows alike in id and text share it.
ROW_KEY = "xxhash64(doc_id, text) AS row_key"


def sized(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``row_key``, ``source`` and ``size``, the number of words between white space; 0 for null."""
    count = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    return documents.select("doc_id", F.expr(ROW_KEY), "source", F.coalesce(count, F.lit(0)).cast("long").alias("size"))


def plan(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST, seed: int = 11) -> tuple[Plan, DataFrame]:
    """Settle targets, quotas and shard ranges for rows of (row_key, source, size).

    One row per source reaches the driver, and one per source and shard.
    Also returns the rows with ``source_no``, ``source_size`` and ``target``.
    """
    spark = sizes.sparkSession
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()
    totals = sorted(totals, key=lambda r: (r["source"] is None, r["source"] or ""))
    wanted = targets([float(r["size"]) for r in totals], weights, share, most)
    table = [(r["source"], i, int(r["size"]), t) for i, (r, t) in enumerate(zip(totals, wanted))]
    schema = "source string, source_no int, source_size long, target double"
    named = spark.createDataFrame(table, schema)
    rows = sizes.join(F.broadcast(named.withColumnRenamed("source", "named")), F.col("source").eqNullSafe(F.col("named"))).drop("named")

    def spread(frames):
        for f in frames:
            row, _, key, size = block_keys(f["row_key"].to_numpy(), f["size"].to_numpy(), seed)
            yield pd.DataFrame({"source_no": f["source_no"].to_numpy()[row], "key": key, "words": size})

    # Order each source's blocks by key in 1024 ranges of keys, so that a large source is no single task.
    blocks = rows.select("row_key", "size", "source_no").mapInPandas(spread, "source_no int, key long, words long")
    blocks = blocks.withColumn("range", F.expr(f"cast(shiftright(key, {KEY_BITS - 10}) as int)"))
    inside = Window.partitionBy("source_no", "range").orderBy("key")
    ranked = blocks.select("*", F.row_number().over(inside).alias("nth"), F.sum("words").over(inside.rowsBetween(Window.unboundedPreceding, -1)).alias("ahead"))
    root = work_dir(spark, "mix")
    ranked.write.parquet(f"{root}/blocks")
    ranked = spark.read.parquet(f"{root}/blocks")
    before = Window.partitionBy("source_no").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranked.groupBy("source_no", "range").agg(F.count("*").alias("n"), F.sum("words").alias("w"))
    starts = starts.select("source_no", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n0"), F.coalesce(F.sum("w").over(before), F.lit(0)).alias("w0"))
    ranked = ranked.join(starts, ["source_no", "range"]).select(
        "source_no", "key", (F.col("n0") + F.col("nth") - 1).alias("rank"), (F.col("w0") + F.coalesce("ahead", F.lit(0)) + F.col("words") / 2).alias("middle")
    )
    passes = [int(t // r["size"]) if r["size"] else 0 for r, t in zip(totals, wanted)]
    rest = spark.createDataFrame([(i, t - p * r["size"]) for i, (r, t, p) in enumerate(zip(totals, wanted, passes))], "source_no int, rest double")
    counts = ranked.join(F.broadcast(rest), "source_no").groupBy("source_no").agg(F.count("*").alias("n"), F.count_if(F.col("middle") < F.col("rest")).alias("m")).collect()
    size, extra = np.zeros(len(totals), np.int64), np.zeros(len(totals), np.int64)
    for r in counts:
        size[r["source_no"]], extra[r["source_no"]] = r["n"], r["m"]
    quotas = np.array(passes, np.int64) * size + extra
    shards = max(MIN_SHARDS, -(-int(quotas.sum()) // SHARD))
    parts = split(quotas, shards, np.random.default_rng(seed)) if len(totals) else np.zeros((shards, 0), np.int64)
    ends = np.cumsum(parts, axis=0)
    wished = [(i, int(at % size[i])) for i in range(len(totals)) if size[i] for at in ends[:, i] if at % size[i]]
    keys = {}
    if wished:
        cut = spark.createDataFrame(sorted(set(wished)), "source_no int, rank long")
        keys = {(r["source_no"], r["rank"]): r["key"] for r in ranked.join(F.broadcast(cut), ["source_no", "rank"]).select("source_no", "rank", "key").collect()}
    limits = [
        np.array([(int(at // size[i]) << KEY_BITS) + keys.get((i, int(at % size[i])), 0) if size[i] else 0 for at in ends[:, i]], np.int64) for i in range(len(totals))
    ]
    return Plan(pd.DataFrame(table, columns=["source", "source_no", "source_size", "target"]), limits, seed), rows


def draw(row_keys: np.ndarray, sizes: np.ndarray, sources: np.ndarray, limits: list[np.ndarray], seed: int, passes: int = int(MOST) + 1) -> pd.DataFrame:
    """The blocks taken of the given documents: row, number, words, shard and place in the shard."""
    row, number, key, size = block_keys(row_keys, sizes, seed)
    out = []
    for turn in range(passes):
        at = key + (turn << KEY_BITS)
        shard = np.full(len(row), -1)
        for source in np.unique(sources):
            own = sources[row] == source
            shard[own] = np.searchsorted(limits[source], at[own], "right")
            shard[own & (shard >= len(limits[source]))] = -1
        kept = shard >= 0
        place = (mix(at[kept].view(np.uint64) + np.uint64(turn + 1)) >> np.uint64(1)).astype(np.int64)
        out.append(pd.DataFrame({"row": row[kept], "number": number[kept], "words": size[kept], "shard": shard[kept], "place": place}))
    return pd.concat(out)


def taken_words(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``.

    ``taken`` counts the words that the mix takes of the document, repeats
    included: at most twice its size.  Null and empty texts have size 0 and
    give nothing; a null source is a source of its own.  Ids may be missing or
    repeated; rows alike in id and text are taken alike.
    """
    spark = documents.sparkSession
    root = work_dir(spark, "mix")
    sized(documents).write.parquet(f"{root}/sizes")
    settled, rows = plan(spark.read.parquet(f"{root}/sizes"))
    sent = spark.sparkContext.broadcast((settled.limits, settled.seed))

    @F.pandas_udf("long")
    def taken(row_key: pd.Series, size: pd.Series, source: pd.Series) -> pd.Series:
        limits, seed = sent.value
        drawn = draw(row_key.to_numpy(), size.to_numpy(), source.to_numpy(), limits, seed)
        return pd.Series(np.bincount(drawn["row"], drawn["words"], len(size)).astype(np.int64))

    return rows.select("doc_id", "size", "source_size", "target", taken("row_key", "size", "source_no").alias("taken"))


def mixed_blocks(documents: DataFrame) -> DataFrame:
    """The mix itself: ``shard``, ``place``, ``doc_id``, ``source``, ``block`` and ``text``.

    Rows are dealt to partitions by shard and stand there in random order.
    """
    spark = documents.sparkSession
    root = work_dir(spark, "mix")
    sized(documents).write.parquet(f"{root}/sizes")
    settled, _ = plan(spark.read.parquet(f"{root}/sizes"))
    numbers = dict(zip(settled.sources["source"], settled.sources["source_no"]))
    sent = spark.sparkContext.broadcast((settled.limits, settled.seed, numbers))

    def cut(frame: pd.DataFrame) -> pd.DataFrame:
        limits, seed, numbers = sent.value
        texts, ids, names = list(frame["text"]), frame["doc_id"].to_numpy(), frame["source"].to_numpy()
        visible = np.ones(0x10000, np.uint8)
        visible[[0, 0x20, *range(9, 14)]] = 0
        # A NUL belongs to a word, but ends a text in the token arrays.
        t = tokenize([x.replace("\0", "\1") for x in texts], visible)
        size = np.bincount(t.text, minlength=len(texts))
        first = np.cumsum(size) - size
        drawn = draw(frame["row_key"].to_numpy(), size, np.array([numbers[None if pd.isna(s) else s] for s in names]), limits, seed)
        begin = t.starts - t.offsets[t.text]
        parts = []
        for row, number in zip(drawn["row"], drawn["number"]):
            a, b = first[row] + number * BLOCK, first[row] + (number + 1) * BLOCK
            parts.append(texts[row][begin[a] if number else 0 : begin[b] if b < first[row] + size[row] else None])
        row = drawn["row"].to_numpy()
        return drawn.assign(doc_id=ids[row], source=names[row], text=parts).rename(columns={"number": "block"})[BLOCKS]

    # Ids pass through pandas as text: a column of whole numbers with gaps would lose digits.
    schema = "shard int, place long, doc_id string, source string, block int, text string"
    blocks = map_texts(documents.select(F.col("doc_id").cast("string"), F.expr(ROW_KEY), "source", "text"), cut, schema)
    blocks = blocks.withColumn("doc_id", F.col("doc_id").cast("long"))
    return blocks.repartition("shard").sortWithinPartitions("shard", "place")
