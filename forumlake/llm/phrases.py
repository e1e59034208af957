"""Phrases whose words occur together far more often than apart.

Most word sequences of a corpus are rare, so counting all of them exactly
would shuffle the corpus several times over.  Here every sequence is first
hashed into one of many partitions, and each partition keeps a Misra-Gries
summary: a limited number of counters, all lowered together when there are
too many.  With more counters than the partition's mass divided by the
least frequency asked for, no frequent sequence is lost.  A second pass
over the texts counts exactly what survived.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlake.llm.bits import bit_array, is_set
from forumlake.llm.text import map_texts, mix, rolling, slices
from forumlake.runtime import work_dir

LONGEST = 3  # words of a phrase, at most
LEAST = 10  # occurrences of a phrase, at least
INSIDE = 50  # percent of a phrase's occurrences within one longer phrase that make it a fragment
PART_CHARS = 1 << 24  # text per summary partition: about 8 million word sequences
HELD = 1 << 22  # word sequences that a task holds before it passes them on
BREAKS = ".,;:!?\n\x0b\x0c\r"  # no phrase crosses these
MOST_BITS = 28  # base-2 logarithm of the largest filter: 32 MB
_STEP = np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    codes: np.ndarray  # code points of all texts, lower case, a line break after each text
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray  # per word: number of its text
    runs: list[np.ndarray]  # per phrase length less one: the first words of all phrases
    hashes: list[np.ndarray]  # likewise: their hashes


def find_words(texts: list[str], langs: list[str]) -> Words:
    """Words and word sequences of the texts; hashes differ between languages."""
    codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    ends_piece = np.isin(codes, [ord(c) for c in BREAKS])
    visible = ~(ends_piece | (codes == 32) | (codes == 9))
    edges = np.flatnonzero(np.diff(visible, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    piece = np.cumsum(ends_piece)[starts]
    offsets = np.cumsum([0, *[len(t) + 1 for t in texts]])
    text = np.searchsorted(offsets, starts, "right") - 1
    names, of_text = np.unique(np.array(langs, object).astype(str), return_inverse=True)
    seeds = np.array([int.from_bytes(n.encode("utf-8")[:8].ljust(8, b"\0"), "little") ^ len(n) for n in names], np.uint64)
    word = mix(rolling(codes)(starts, ends) + mix(seeds * _STEP)[of_text][text]) if len(starts) else np.zeros(0, np.uint64)
    runs, hashes, last = [np.arange(len(starts))], [mix(word * _STEP)], word
    for n in range(1, LONGEST):
        last = mix(last[:-1] * _STEP + word[n:]) if len(last) else last
        runs.append(np.flatnonzero(piece[n:] == piece[: max(len(piece) - n, 0)]))
        hashes.append(mix(last[runs[-1]] * _STEP + np.uint64(n)))
    return Words(codes, starts, ends, text, runs, hashes)


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Partition of each hash, by its upper half."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def merge(keys: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """One Misra-Gries summary of several: at most ``capacity`` counters, and by how much they were lowered."""
    keys, where = np.unique(keys, return_inverse=True)
    counts = np.bincount(where, counts, len(keys)).astype(np.int64)
    if len(keys) <= capacity:
        return keys, counts, 0
    cut = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
    kept = counts > cut
    return keys[kept], counts[kept] - cut, cut


def survivors(frame: pd.DataFrame, least: int) -> np.ndarray:
    """Keys of one partition that may occur ``least`` times, from its tasks' summaries."""
    blobs = [(np.frombuffer(k, np.uint32), np.frombuffer(c, np.uint32)) for k, c in zip(frame["keys"], frame["counts"])]
    capacity = sum(int(c.sum(dtype=np.int64)) for _, c in blobs) // least + 1
    keys, counts, lowered = np.zeros(0, np.uint32), np.zeros(0, np.int64), 0
    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    for i, blob in enumerate(blobs):
        waiting.append(blob)
        if i == len(blobs) - 1 or sum(len(k) for k, _ in waiting) > capacity:
            keys, counts, cut = merge(np.concatenate([keys, *[k for k, _ in waiting]]), np.concatenate([counts, *[c for _, c in waiting]]), capacity)
            lowered, waiting = lowered + cut, []
    return keys[counts + lowered >= least]


def slot(part: np.ndarray, key: np.ndarray, log2_bits: int) -> np.ndarray:
    """Bit of the filter for a key of a partition."""
    return mix((part.astype(np.uint64) << np.uint64(32)) + key.astype(np.uint64)) >> np.uint64(64 - log2_bits)


def frequent_filter(documents: DataFrame, least: int, folder: str) -> tuple[np.ndarray, int, int]:
    """First pass: a bit array holding every word sequence with ``least`` occurrences, its size and the partitions."""
    spark = documents.sparkSession
    chars = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = chars // PART_CHARS + 1

    def summarise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def passed_on() -> pd.DataFrame:
            hashes, counts = np.unique(np.concatenate(held), return_counts=True)
            part = part_of(hashes, parts)
            numbers, first = np.unique(part, return_index=True)
            keys, counts = hashes.astype(np.uint32), counts.astype(np.uint32)
            cuts = [*first.tolist(), len(keys)]
            blobs = [(keys[a:b].tobytes(), counts[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])]
            return pd.DataFrame({"part": numbers.astype(np.int64), "keys": [k for k, _ in blobs], "counts": [c for _, c in blobs]})

        for frame in frames:
            texts, langs = list(frame["text"]), list(frame["lang"])
            for a, b in slices(np.fromiter(map(len, texts), np.int64, len(texts))):
                found = find_words(texts[a:b], langs[a:b]).hashes
                held += found
                size += sum(map(len, found))
                if size > HELD:
                    yield passed_on()
                    held, size = [], 0
        if size:
            yield passed_on()

    def surviving(frame: pd.DataFrame) -> pd.DataFrame:
        keys = survivors(frame, least)
        return pd.DataFrame({"part": frame["part"].iloc[0], "key": keys.astype(np.int64)})

    summaries = documents.select("text", "lang").mapInPandas(summarise, "part long, keys binary, counts binary")
    summaries.groupBy("part").applyInPandas(surviving, "part long, key long").write.parquet(f"{folder}/survivors")
    kept = spark.read.parquet(f"{folder}/survivors")
    log2_bits = min(max((16 * kept.count()).bit_length(), 16), MOST_BITS)

    @F.pandas_udf("long")
    def to_slot(part: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series(slot(part.to_numpy(), key.to_numpy(), log2_bits).astype(np.int64))

    return bit_array(kept.select(to_slot("part", "key").alias("slot")), log2_bits), log2_bits, parts


def count_frequent(documents: DataFrame, least: int = LEAST) -> DataFrame:
    """Words and phrases of up to three words with at least ``least`` occurrences in a language.

    Columns: ``lang``, ``words`` (how many), ``phrase`` and ``a``, its exact count.  One
    row per language with ``words`` 0 counts all its word occurrences.
    Within one slice of text, sequences are told apart by 64-bit hashes.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "phrases")
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    bits, log2_bits, parts = frequent_filter(texts, least, folder)
    sent = spark.sparkContext.broadcast(bits)

    def count(frame: pd.DataFrame) -> pd.DataFrame:
        langs = frame["lang"].to_numpy()
        found = find_words(list(frame["text"]), list(langs))
        out = [pd.DataFrame({"lang": langs, "words": 0, "phrase": "", "a": np.bincount(found.text, minlength=len(langs))}).groupby(["lang", "words", "phrase"], as_index=False).sum()]
        for n, (runs, hashes) in enumerate(zip(found.runs, found.hashes)):
            kept = is_set(sent.value, slot(part_of(hashes, parts), hashes.astype(np.uint32), log2_bits))
            _, first, times = np.unique(hashes[kept], return_index=True, return_counts=True)
            first = runs[kept][first]
            spelled = [spell(found.codes, found.starts[first + i], found.ends[first + i]) for i in range(n + 1)]
            phrases = spelled[0] if n == 0 else [" ".join(p) for p in zip(*spelled)]
            out.append(pd.DataFrame({"lang": langs[found.text[first]], "words": n + 1, "phrase": phrases, "a": times}))
        return pd.concat(out)

    counts = map_texts(texts, count, "lang string, words int, phrase string, a long")
    counts = counts.groupBy("lang", "words", "phrase").agg(F.sum("a").alias("a"))
    counts.where((F.col("words") == 0) | (F.col("a") >= least)).write.parquet(f"{folder}/counts")
    return spark.read.parquet(f"{folder}/counts")


def spell(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    """The words at the given places as strings."""
    if not len(starts):
        return []
    sizes = ends - starts
    where = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    joined = codes[where].astype(np.uint32).tobytes().decode("utf-32-le", "surrogatepass")
    cuts = np.cumsum(sizes).tolist()
    return [joined[a:b] for a, b in zip([0, *cuts], cuts)]


def collocations(counts: DataFrame, inside: int = INSIDE) -> DataFrame:
    """Phrases with the score of their weakest cut: how much more often both parts meet than the parts occur.

    Takes the result of :func:`count_frequent`.  Cutting a phrase found ``a``
    times into parts found ``l`` and ``r`` times scores a million times a*a/(l*r),
    rounded down; of equally weak cuts the first counts.  A phrase is left
    out if ``inside`` percent of its occurrences or more lie within one longer
    phrase.  Returns ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language) and ``score``.
    """
    # Tables of phrases are joined by merging: broadcast, they would all pass through Spark's driver.
    phrases = counts.where("words > 1")
    total = counts.where("words = 0").select("lang", F.col("a").alias("n"))
    parts = counts.where(F.col("words").between(1, LONGEST - 1))
    scored = []
    for size in range(2, LONGEST + 1):
        rows = phrases.where(F.col("words") == size)
        cuts = []
        for k in range(1, size):
            left, right = F.substring_index("phrase", " ", k), F.substring_index("phrase", " ", k - size)
            for side, text in (("l", left), ("r", right)):
                known = parts.select("lang", F.col("phrase").alias("part"), F.col("a").alias(f"{side}{k}"))
                rows = rows.withColumn("part", text).join(known.hint("merge"), ["lang", "part"]).drop("part")
            # Decimals hold the products exactly where longs would not.
            a, l, r = (f"cast({c} AS decimal(16, 0))" for c in ("a", f"l{k}", f"r{k}"))
            score = F.expr(f"({a} * {a} * 1000000BD) div ({l} * {r})")
            cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
        scored.append(rows.select("lang", "phrase", "a", F.array_min(F.array(*cuts)).alias("cut")))
    scored = reduce(DataFrame.unionByName, scored)
    longer = []
    for size in range(3, LONGEST + 1):
        rows = phrases.where(F.col("words") == size).withColumn("w", F.split("phrase", " "))
        spans = [F.array_join(F.slice("w", i + 1, n), " ") for n in range(2, size) for i in range(size - n + 1)]
        longer.append(rows.select("lang", F.explode(F.array(*spans)).alias("phrase"), "a"))
    within = reduce(DataFrame.unionByName, longer).groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    whole = scored.join(within.hint("merge"), ["lang", "phrase"], "left").where(F.col("within").isNull() | (100 * F.col("within") < inside * F.col("a")))
    return whole.join(F.broadcast(total), "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_collocations(documents: DataFrame, most: int = 2000, least: int = LEAST, inside: int = INSIDE) -> DataFrame:
    """The ``most`` best phrases of each language, with their ``rank``.

    ``documents`` has ``text`` and ``lang``; null texts are empty and a null language
    is ``und``.  Repeated rows count each time.  Equal scores go by count and
    then by phrase.  A table without frequent phrases gives no row.
    """
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = collocations(count_frequent(documents, least), inside).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
