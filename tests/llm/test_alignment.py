"""Token alignment against a search over all token pairs, on small invented texts."""

from __future__ import annotations

import os
import random
import time
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from forumlake.llm import alignment
from forumlake.llm.token_counts import byte_signs


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def reference(text, files):
    """Spans of both tokenizers' tokens, or nothing if they do not spell the text."""
    first = Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files[1])
    signs = {c: b for b, c in enumerate(byte_signs())}
    raw, sides = (" " + text).encode(), []
    for ids, spell in (
        (first.encode(" " + text, add_special_tokens=False).ids, lambda i: bytes(signs[c] for c in first.id_to_token(i))),
        (second.encode(text), lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()),
    ):
        spans, at = [], 0
        for i in ids:
            spans.append((i, at, at + len(spell(i))))
            at = spans[-1][2]
        if not text or b"".join(map(spell, ids)) != raw:
            return [], []
        sides.append(spans)
    return sides


def test_alignment_matches_brute_force(spark, files):
    rng = random.Random(8)
    words = ["the", "Tokenization", "naïve", "\n", "  ", "don't", "12345", "🙂", "语言", "</s>", "<|endoftext|>", "x" * 40, "!!", "a_b"]
    texts = [None, "", " ", "a", "under▁score", "tab\tand\0nul", "é", "y" * 1500, " leading", "trailing  "]
    texts += [rng.choice(["", " "]).join(rng.choice(words) + " " * rng.randint(0, 1) for _ in range(rng.randint(1, 30))) for _ in range(60)]
    texts += texts[10:20]
    documents = spark.createDataFrame([(None if i == 3 else 2**60 + i, t, i, "x") for i, t in enumerate(texts)], "doc_id long, text string, row int, groups string")
    width = alignment.vocabulary_size(files[1])
    got = {r.row: r for r in alignment.link_strength(alignment.align_tokens(documents.repartition(3), *files), width).collect()}
    links, sides = {}, {}
    for i, text in enumerate(texts):
        sides[i] = first, second = reference(text or "", files)
        links[i] = Counter((a, b) for a, s, e in first for b, t, f in second if max(s, t) < min(e, f))
    counts = Counter(pair for pairs in links.values() for pair in pairs)
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    assert sum(map(bool, links.values())) > 55
    for i, (first, second) in sides.items():
        row, groups, a, b = got[i], [], 0, 0
        for end in sorted({e for *_, e in first} & {e for *_, e in second}):
            i1, j1 = (next(k for k, t in enumerate(side) if t[2] == end) + 1 for side in (first, second))
            groups.append(",".join(str(t[0]) for t in first[a:i1]) + "|" + ",".join(str(t[0]) for t in second[b:j1]))
            a, b = i1, j1
        assert row.groups == ";".join(groups) and row.n_groups == len(groups)
        assert (row.n_a, row.n_b, row.n_links) == (len(first), len(second), links[i].total())
        assert row.n_best == sum(n for pair, n in links[i].items() if counts[pair] == most[pair[0]])
        assert row.count_sum == sum(n * counts[pair] for pair, n in links[i].items())
        assert row.doc_id == (None if i == 3 else 2**60 + i)
    assert alignment.link_strength(alignment.align_tokens(documents.limit(0), *files), width).count() == 0


def test_texts_of_new_words_align_faster_than_they_are_encoded(files):
    with open(files[0], encoding="utf-8") as f, open(files[1], "rb") as g:
        aligner = alignment.Aligner(f.read(), g.read())
    rng, shares = random.Random(2), []
    for _ in range(5):
        texts = [" ".join("".join(rng.choices("aeioubdklmnrst", k=rng.randint(4, 9))) for _ in range(500)) for _ in range(60)]
        start = time.process_time()
        for text in texts:
            aligner.tokens(text)
        encoded = time.process_time()
        for text in texts:
            aligner.align(text)
        shares.append((time.process_time() - encoded) / (encoded - start))
    assert min(shares) < 2, shares  # aligning encodes once more
