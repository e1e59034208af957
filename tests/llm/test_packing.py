"""Packing: every id once, sequences without gaps, and the packing that plain first-fit decreasing gives."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forumlake.llm import packing


def test_tree_packs_like_a_plain_search():
    rng = random.Random(2)
    for n in (1, 2, 3, 100, 257):
        lengths = [rng.randint(1, 100) for _ in range(n)]
        room, expected = [], {}
        for i in sorted(range(n), key=lambda i: -lengths[i]):
            at = next((b for b, r in enumerate(room) if r >= lengths[i]), len(room))
            room += [100] if at == len(room) else []
            expected[i] = (at, 100 - room[at])
            room[at] -= lengths[i]
        sequence, offset = packing.first_fit_decreasing(np.array(lengths), 100)
        assert {i: (int(sequence[i]), int(offset[i])) for i in range(n)} == expected


def test_packed_ids_are_those_of_the_tokenizer(spark):
    rng = random.Random(3)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = [None, "", " ", "a", "a|b || |", "don't STOP now\x1cor\x85then", "x<|endoftext|>y <|startoftext|>", "ΑΣ ΟΔΟΣ́", "é\0é 🙂", "z" * 3000, "语言模型 " * 40]
    texts = odd + ["".join(rng.choice("abcde '.\n") for _ in range(rng.randint(1, 900))) for _ in range(120)]
    rows = [(None if i == 5 else 2**60 + i % 100, t, i, "x") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, row int, ids string").repartition(3)
    packed = packing.pack(packing.token_pieces(documents, file, length=256), capacity=256, group=40).collect()
    tokenizer = Tokenizer.from_file(file)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        pieces[r.row].append((r.start, np.frombuffer(bytes(r.ids), "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.doc_id == rows[r.row][0] and r.length == len(r.ids) // 4
    for i, text in enumerate(texts):
        whole = []
        for start, ids in sorted(pieces[i]):
            assert start == len(whole)
            whole += ids
        assert whole == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.CLOSING]
        assert {r.doc_tokens for r in packed if r.row == i} == {len(whole)}
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) * 256 < 1.1 * sum(r.length for r in packed)
    assert packing.pack(packing.token_pieces(documents.limit(0), file)).count() == 0


def test_a_long_text_is_cut_into_slices(spark, monkeypatch):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(file, encoding="utf-8") as f:
        spec = f.read()
    text = "some words, again and again. " * 500
    (whole,) = packing.WordIds(spec).encode([text])
    monkeypatch.setattr(packing, "SLICE", 100)
    assert list(packing.WordIds(spec).encode([text, "", text])) == [whole, b"", whole]
    assert np.frombuffer(whole, "<u4").tolist() == Tokenizer.from_str(spec).encode(text, add_special_tokens=False).ids
