"""Token arrays over batches of texts, built without a Python loop over characters."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters handled at once, so that a task's arrays stay small whatever
# the number of rows in an Arrow batch.
SLICE_CHARS = 1 << 20
_BASE = 0x9E3779B97F4A7C15
# Scripts written without spaces between words, as Unicode names their characters.
UNSPACED = ("CJK ", "HIRAGANA ", "KATAKANA", "HALFWIDTH KATAKANA", "BOPOMOFO ", "YI ", "THAI ", "LAO ", "KHMER ", "MYANMAR ", "TAI ", "NEW TAI ", "JAVANESE ", "BALINESE ")


class Tokens(NamedTuple):
    codes: np.ndarray  # code points of all texts, one NUL after each text
    offsets: np.ndarray  # where each text starts in codes
    starts: np.ndarray  # per token: first position in codes
    ends: np.ndarray  # per token: position behind its last character
    text: np.ndarray  # per token: number of its text


@lru_cache(maxsize=1)
def lower_table() -> np.ndarray:
    """Lower-case code point of each code point of the basic plane."""
    table = np.arange(0x10000, dtype=np.uint32)
    for i in range(0x10000):
        low = chr(i).lower()
        if len(low) == 1:
            table[i] = ord(low)
    return table


@lru_cache(maxsize=1)
def word_table() -> np.ndarray:
    """1 for letters and digits, 0 for all other characters."""
    return np.fromiter((chr(i).isalnum() for i in range(0x10000)), np.uint8, 0x10000)


def tokenize(texts: list[str], kinds: np.ndarray, lower: bool = False) -> Tokens:
    """Maximal runs of characters of one kind; kind 0 separates tokens."""
    codes = np.frombuffer(("\0".join(texts) + "\0").encode("utf-32-le"), np.uint32)
    offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    low = np.minimum(codes, 0xFFFF)
    kind = kinds[low]
    if lower:
        codes = np.where(codes < 0x10000, lower_table()[low], codes)
    edges = np.concatenate([[0], np.flatnonzero(kind[1:] != kind[:-1]) + 1, [len(codes)]])
    kept = kind[edges[:-1]] != 0
    starts, ends = edges[:-1][kept], edges[1:][kept]
    return Tokens(codes, offsets, starts, ends, np.searchsorted(offsets, starts, "right") - 1)


@lru_cache(maxsize=1)
def unspaced_table() -> np.ndarray:
    """True for letters of scripts without spaces between words."""
    return np.fromiter((unicodedata.name(chr(i), "").startswith(UNSPACED) for i in range(0x10000)), bool, 0x10000) & (word_table() == 1)


def split_unspaced(t: Tokens) -> Tokens:
    """The words in ``t``, with each letter of an unspaced script as a word of its own."""
    low = np.minimum(t.codes, 0xFFFF)
    single = unspaced_table()[low]
    if not single.any():
        return t
    word = word_table()[low] == 1
    cuts = np.flatnonzero((single[1:] | single[:-1]) & word[1:] & word[:-1]) + 1
    starts, ends = (np.sort(np.concatenate([x, cuts])) for x in (t.starts, t.ends))
    return t._replace(starts=starts, ends=ends, text=np.searchsorted(t.offsets, starts, "right") - 1)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return x ^ (x >> np.uint64(29))


def rolling(codes: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes codes[start:end] for arrays of starts and ends."""
    up, down = _powers(1 << (len(codes) + 1).bit_length())
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up[: len(codes)], out=sums[1:])
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * down[starts])


def slices(lengths: np.ndarray, limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` characters; a longer text is a range of its own."""
    begin, total = 0, 0
    for i, n in enumerate(lengths):
        if total and total + n > limit:
            yield begin, i
            begin, total = i, 0
        total += n + 1
    if begin < len(lengths):
        yield begin, len(lengths)


def with_row_keys(df: DataFrame, folder: str) -> DataFrame:
    """``row``, a number of its own for each row, and ``record``, the row itself.

    They are written to ``folder``, a new shared folder, and read from there,
    so a task that runs again or a second use of ``df`` cannot renumber them.
    """
    df.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("record")).write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def map_texts(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str, ids: str | None = None) -> DataFrame:
    """Apply ``fn`` to slices of rows whose ``text`` is a string, null read as empty.

    ``ids`` names a column of whole numbers that ``fn`` only passes on.  It
    travels as text: pandas would turn a column with a null into
    floating-point numbers, which cannot tell large ids apart.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["text"] = [t or "" for t in frame["text"]]
            for a, b in slices(frame["text"].str.len().to_numpy()):
                yield fn(frame.iloc[a:b])

    if ids is None:
        return df.mapInPandas(run, schema)
    as_text = re.sub(rf"\b{ids} (long|bigint)\b", f"{ids} string", schema)
    return df.withColumn(ids, F.col(ids).cast("string")).mapInPandas(run, as_text).withColumn(ids, F.col(ids).cast("long"))
