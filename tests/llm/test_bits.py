"""Bit arrays hold what was set, and reach the driver in little more than their own size."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from forumlake.llm.bits import bit_array, is_set


@pytest.mark.parametrize("log2_bits", [6, 16, 22])
def test_bits_are_those_of_the_slots(spark, log2_bits):
    slots = spark.range(3000).select((F.col("id") * F.col("id") % (1 << log2_bits)).alias("slot"))
    expected = np.zeros(1 << log2_bits, bool)
    expected[np.arange(3000) ** 2 % (1 << log2_bits)] = True
    got = bit_array(slots, log2_bits)
    assert (is_set(got, np.arange(1 << log2_bits)) == expected).all()
    assert not bit_array(slots.limit(0), log2_bits).any()


def test_driver_holds_no_row_per_word(spark):
    slots = spark.range(1 << 17).select((F.col("id") * 64).alias("slot"))
    tracemalloc.start()
    array = bit_array(slots, 23)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (array == 1).all()
    assert peak < 8 * array.nbytes
