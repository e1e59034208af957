"""Benchmark decontamination with spaced seeds.

A seed hashes the words under a mask and ignores those between, so a few
changed words do not hide a copied passage.  Seeds of documents meet seeds
of benchmark items in a hash join; around every meeting the two texts are
compared word by word.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.llm.bits import bit_array, is_set
from forumlake.llm.text import map_texts, mix, rolling, split_unspaced, tokenize, with_row_keys, word_table
from forumlake.runtime import work_dir

# In any ten words of which eight are equal, at least one mask finds five equal ones.
MASKS = [(0, 1, 2, 4, 5), (0, 1, 3, 6, 7), (0, 1, 2, 3, 4)]
MIN_WORDS = 5  # shorter items are too common to tell a copy
CHANGEABLE = 10  # shorter items are copied only word for word: one other word makes another question
WINDOW = 20  # words that are compared; the whole item if it is shorter
SIMILARITY = 0.8
LOG2_BITS = 24  # filter of benchmark seeds, 2 MB; longer benchmarks let more documents' seeds through to the join


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-case word and the number of the text it stands in; letters of unspaced scripts are words."""
    t = split_unspaced(tokenize(texts, word_table(), lower=True))
    return rolling(t.codes)(t.starts, t.ends), t.text


def seeds(words: np.ndarray, text: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(place, hash) of all seeds of each mask that lie within one text."""
    out = []
    for number, mask in enumerate(MASKS):
        n = max(len(words) - mask[-1], 0)
        total = np.full(n, number, np.uint64)
        for offset in mask:
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[offset : offset + n]
        place = np.flatnonzero(text[:n] == text[mask[-1] : mask[-1] + n])
        out.append((place, mix(total[place])))
    return out


def overlap(a: np.ndarray, b: np.ndarray, shift: int) -> int:
    """Most equal words in any window when b[i] stands beside a[i + shift]; 0 if too few are equal.

    Words of b that stand beyond the edges of a count as unequal.
    """
    size = min(len(b), WINDOW)
    low, high = max(0, -shift), min(len(b), len(a) - shift)
    first, last = max(0, low - size), min(len(b), high + size)
    equal = np.zeros(last - first + 1, np.int64)
    equal[low - first + 1 : high - first + 1] = a[low + shift : high + shift] == b[low:high]
    sums = np.cumsum(equal)
    most = int((sums[size:] - sums[:-size]).max())
    return most if most >= (SIMILARITY * size if size >= CHANGEABLE else size) else 0


def find_leaks(documents: DataFrame, benchmark: DataFrame, log2_bits: int = LOG2_BITS) -> DataFrame:
    """One row per document and benchmark item that it copies: ``doc_id``, ``item_id`` and ``words``.

    A copy is a window of 20 words, or the whole item if it is shorter, with
    80% of the words equal in place; a document may begin or end within the
    window.  Items of five to nine words must be copied word for word.
    Shorter items, null and empty texts match nothing.  ``words`` is the
    most equal words found in a window.
    """
    spark = documents.sparkSession
    root = work_dir(spark, "leaks")

    def item_seeds(frame: pd.DataFrame) -> pd.DataFrame:
        words, text = word_hashes(list(frame["text"]))
        rows = []
        ends = np.searchsorted(text, np.arange(len(frame) + 1))
        found = [(place, value) for place, value in seeds(words, text)]
        for i, (item, a, b) in enumerate(zip(frame["item_id"], ends, ends[1:])):
            if b - a >= MIN_WORDS:
                own = [(p[text[p] == i] - a, v[text[p] == i]) for p, v in found]
                rows.append((item, words[a:b].view(np.int64), np.concatenate([v for _, v in own]).view(np.int64), np.concatenate([p for p, _ in own])))
        return pd.DataFrame(rows, columns=["item_id", "item_words", "seeds", "places"])

    map_texts(benchmark.select("item_id", "text"), item_seeds, "item_id long, item_words array<long>, seeds array<long>, places array<int>", "item_id").withColumn(
        "item", F.monotonically_increasing_id()
    ).write.parquet(f"{root}/items")
    items = spark.read.parquet(f"{root}/items")
    wanted = items.select("item", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select("item", F.col("s.seeds").alias("seed"), F.col("s.places").alias("item_place"))
    sent = spark.sparkContext.broadcast(bit_array(wanted.select(F.expr(f"shiftrightunsigned(seed, {64 - log2_bits})").alias("slot")), log2_bits))

    def regions(frame: pd.DataFrame) -> pd.DataFrame:
        """Stretches of words around seeds that the benchmark may hold."""
        words, text = word_hashes(list(frame["text"]))
        hits = [(p[k], v[k]) for p, v in seeds(words, text) for k in [is_set(sent.value, v >> np.uint64(64 - log2_bits))]]
        place, value = np.concatenate([p for p, _ in hits]), np.concatenate([v for _, v in hits])
        order = np.argsort(place, kind="stable")
        place, value = place[order], value[order]
        new = np.flatnonzero(np.concatenate([[True], (np.diff(place) > 2 * WINDOW) | (np.diff(text[place]) != 0)])) if len(place) else []
        ids, rows = frame["doc_id"].to_numpy(), []
        for a, b in zip(new, [*new[1:], len(place)]):
            own = text[place[a]]
            first = max(place[a] - WINDOW, np.searchsorted(text, own))
            last = min(place[b - 1] + 2 * WINDOW, np.searchsorted(text, own, "right"))
            rows.append((ids[own], words[first:last].view(np.int64), value[a:b].view(np.int64), place[a:b] - first))
        return pd.DataFrame(rows, columns=["doc_id", "words", "seeds", "places"])

    map_texts(documents.select("doc_id", "text"), regions, "doc_id long, words array<long>, seeds array<long>, places array<int>", "doc_id").withColumn(
        "region", F.monotonically_increasing_id()
    ).write.parquet(f"{root}/regions")
    found = spark.read.parquet(f"{root}/regions")
    met = found.select("region", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select("region", F.col("s.seeds").alias("seed"), F.col("s.places").alias("place"))
    met = met.join(wanted, "seed").select("region", "item", (F.col("place") - F.col("item_place")).alias("shift")).distinct()

    @F.pandas_udf("int")
    def equal(a: pd.Series, b: pd.Series, shift: pd.Series) -> pd.Series:
        return pd.Series([overlap(x, y, s) for x, y, s in zip(a, b, shift)], dtype="int32")

    rows = met.join(found.select("region", "doc_id", "words"), "region").join(items.select("item", "item_id", "item_words"), "item")
    rows = rows.select("doc_id", "item_id", equal("words", "item_words", "shift").alias("words")).where("words > 0")
    return rows.groupBy("doc_id", "item_id").agg(F.max("words").alias("words"))


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that copy no benchmark item, with all their columns.

    Each row is judged by its own text: null and empty texts stay, and so do
    repeated rows that copy nothing, whatever their ids.
    """
    rows = with_row_keys(documents, work_dir(documents.sparkSession, "clean"))
    # Rows go by their own keys, as a doc_id may be null or stand in several rows.
    leaks = find_leaks(rows.select(F.col("row").alias("doc_id"), "record.text"), benchmark).select(F.col("doc_id").alias("row")).distinct()
    return rows.join(leaks, "row", "left_anti").select("record.*")
