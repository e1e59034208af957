"""Fixed-size bit arrays built from the rows of a DataFrame."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG2_WORDS = 14  # 64-bit words that travel as one value: 128 KB


def bit_array(slots: DataFrame, log2_bits: int) -> np.ndarray:
    """A bit array of 2**log2_bits bits with the bits in column ``slot`` set, as 64-bit words.

    Tasks combine the rows into stretches of the array, so the driver
    receives no more than the array itself, whatever the number of slots.
    """
    size = 1 << min(LOG2_WORDS, log2_bits - 6)

    def stretch(frame: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(size, np.int64)
        bits[frame["word"].to_numpy() % size] = frame["bits"].to_numpy()
        return pd.DataFrame({"begin": [frame["word"].iloc[0] // size * size], "bits": [bits.tobytes()]})

    words = slots.groupBy(F.expr("cast(shiftright(slot, 6) as int)").alias("word"))
    words = words.agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits"))
    out = np.zeros(1 << (log2_bits - 6), np.uint64)
    for begin, bits in words.groupBy(F.expr(f"word div {size}")).applyInPandas(stretch, "begin int, bits binary").collect():
        out[begin : begin + size] = np.frombuffer(bits, np.uint64)
    return out


def is_set(array: np.ndarray, slots: np.ndarray) -> np.ndarray:
    slots = slots.astype(np.uint64)
    return (array[(slots >> np.uint64(6)).astype(np.int64)] >> (slots & np.uint64(63))) & np.uint64(1) != 0
