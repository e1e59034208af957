"""Phrase mining against exact counts of all word sequences, on small invented texts."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from forumlake.llm import phrases

LEAST, INSIDE = 4, 50


def expected(rows, most):
    """Every sequence counted one by one, scored with Python's whole numbers."""
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i : i + n])) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    out = {}
    for (lang, words), a in counts.items():
        if len(words) == 1 or a < LEAST:
            continue
        longer = (c for (other, w), c in counts.items() if other == lang and len(w) > len(words) and words in [w[i : i + len(words)] for i in range(len(w))])
        if any(100 * c >= INSIDE * a for c in longer):
            continue
        cuts = [(10**6 * a * a // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        out.setdefault(lang, []).append((" ".join(words), a, counts[lang, words[:k]], counts[lang, words[k:]], total[lang], score))
    for lang in out:
        out[lang] = sorted(out[lang], key=lambda p: (-p[5], -p[1], p[0].encode("utf-8")))[:most]
    return {(lang, i + 1, *p) for lang, ranked in out.items() for i, p in enumerate(ranked)}


@pytest.mark.parametrize("held", [phrases.HELD, 50])
def test_phrases_match_exact_counts(spark, monkeypatch, held):
    monkeypatch.setattr(phrases, "HELD", held)
    monkeypatch.setattr(phrases, "PART_CHARS", 2000)
    rng = random.Random(1)
    words = ["New", "york", "city", "the", "of", "é", "Ü", "a\0b", "x", "🙂k", "the", "the"]
    rows = [(" ".join(rng.choice(words) + rng.choice(["", "", "", ".", ",\n", "\t", "  "]) for _ in range(rng.randint(1, 40))), rng.choice(["en", "de", None])) for _ in range(150)]
    rows += [(None, "en"), ("", None), (" \n", "fr"), ("the the the the the the", "fr"), ("new york city new york", "en")] + rows[:9]
    documents = spark.createDataFrame([(t, lang, "x", 1) for t, lang in rows], "text string, lang string, phrase string, a int").repartition(5)
    got = {tuple(r) for r in phrases.top_collocations(documents, most=40, least=LEAST).collect()}
    assert got == expected(rows, 40) and len(got) > 60
    assert phrases.top_collocations(documents.limit(0)).count() == 0


def test_no_frequent_key_is_lost():
    rng = np.random.default_rng(3)
    keys = np.concatenate([np.repeat(np.arange(60), 12), rng.integers(100, 3000, 5000)]).astype(np.uint32)
    rng.shuffle(keys)
    blobs = [np.unique(part, return_counts=True) for part in np.array_split(keys, 40)]
    frame = pd.DataFrame({"keys": [k.tobytes() for k, _ in blobs], "counts": [c.astype(np.uint32).tobytes() for _, c in blobs]})
    kept = set(phrases.survivors(frame, 12).tolist())
    assert kept >= {k for k, n in Counter(keys.tolist()).items() if n >= 12} and len(kept) < 600


def test_products_beyond_64_bits_are_exact(spark):
    a, left, right = 3_000_000_007, 3_000_000_019, 5_000_000_029
    rows = [("en", 0, "", 10**12), ("en", 1, "x", left), ("en", 1, "y", right), ("en", 2, "x y", a)]
    (row,) = phrases.collocations(spark.createDataFrame(rows, "lang string, words int, phrase string, a long")).collect()
    assert row.score == 10**6 * a * a // (left * right)


def test_filter_of_many_sequences_is_small_on_the_driver(spark, tmp_path):
    words = F.expr("array_join(transform(sequence(0, 999), i -> concat('w', cast(id * 1000 + i as string))), ' ')")
    texts = spark.range(100).select(words.alias("text"), F.lit("en").alias("lang"))
    tracemalloc.start()
    bits, log2_bits, _ = phrases.frequent_filter(texts, 1, str(tmp_path))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert log2_bits == 23
    assert peak < 8 * bits.nbytes


def test_no_table_of_phrases_is_broadcast(spark, tmp_path):
    rows = [("en", 0, "", 99), ("en", 1, "x", 9), ("en", 1, "y", 8), ("en", 2, "x y", 7), ("en", 2, "y x", 6), ("en", 3, "x y x", 5)]
    spark.createDataFrame(rows, "lang string, words int, phrase string, a long").write.parquet(f"{tmp_path}/counts")
    ranked = phrases.collocations(spark.read.parquet(f"{tmp_path}/counts"))
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 1  # the totals: one row per language
    assert plan.count("SortMergeJoin") == 7
