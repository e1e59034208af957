"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizers read each text whole.  The bytes at which their tokens end
then say everything: where tokens of both end, a group ends, and between two
neighbouring ends of either side lies exactly one pair of overlapping tokens.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forumlake.llm.token_counts import byte_signs
from forumlake.runtime import broadcast_if_small, work_dir

# How byte-level vocabularies of this kind split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The fast encoder takes time in the square of such runs; texts with one go to the other encoder.
LONG_RUN = re.compile(r"\S{1000}|\s{1000}")


class Vocabulary(NamedTuple):
    """Per token id: its bytes and their number."""

    pieces: list[bytes]
    sizes: np.ndarray

    @classmethod
    def of(cls, pieces: list[bytes]) -> Vocabulary:
        return cls(pieces, np.array([len(p) for p in pieces]))


NO_LINKS = np.zeros(0, np.int64)


class Aligner:
    """Aligns the tokens of a byte-level vocabulary (A) with those of a sentence-piece model (B)."""

    def __init__(self, byte_level: str, model: bytes) -> None:
        vocab = json.loads(byte_level)
        special = {t["content"] for t in vocab["added_tokens"]}
        codes = {sign: byte for byte, sign in enumerate(byte_signs())}
        ranks = {bytes(codes[c] for c in token): i for token, i in vocab["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.steady = Tokenizer.from_str(byte_level)
        self.steady.encode_special_tokens = True
        pieces = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            pieces[i] = piece
        self.a = Vocabulary.of(pieces)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.b = Vocabulary.of([self.spelled(i) for i in range(self.model.vocab_size())])
        # Each id as written before another id of its side, at the end of A's side, and at the end of a group.
        self.ids = max(len(self.a.pieces), len(self.b.pieces))
        self.written = [f"{i}{sign}" for sign in ",|;" for i in range(self.ids)]

    def spelled(self, i: int) -> bytes:
        """Bytes that a token of B stands for."""
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode("utf-8")

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers; none unless the tokens of both spell the text."""
        spaced = " " + text
        raw = spaced.encode("utf-8")
        if LONG_RUN.search(text):
            first = np.array(self.steady.encode(spaced, add_special_tokens=False).ids, np.uint32)
        else:
            first = self.fast.encode_to_numpy(spaced)
        second = self.model.encode(text, num_threads=1)
        # A byte-level vocabulary changes no byte, so A's tokens spell the text if none is missing.
        if self.a.sizes[first].sum() != len(raw) or b"".join(map(self.b.pieces.__getitem__, second)) != raw:
            return np.zeros(0, np.uint32), np.zeros(0, np.uint32)
        return first, np.array(second, np.uint32)

    def groups(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """The ids of all groups as text, given each group's last token on both sides."""
        before_b, through_a = np.concatenate([[0], last_b[:-1] + 1]), last_a + 1
        signs = np.empty(len(a) + len(b), np.int64)
        for ids, last, others, sign in ((a, last_a, before_b, 1), (b, last_b, through_a, 2)):
            written = ids.astype(np.int64)
            written[last] += sign * self.ids
            signs[np.arange(len(ids)) + np.repeat(others, np.diff(last, prepend=-1))] = written
        return "".join(map(self.written.__getitem__, signs.tolist()))[:-1]

    def align(self, text: str) -> tuple[int, int, int, int, str, np.ndarray, np.ndarray]:
        """Tokens of A and B, groups, links, the groups as text, and the distinct id pairs with their numbers."""
        a, b = self.tokens(text) if text else (NO_LINKS, NO_LINKS)
        if not len(a):
            return 0, 0, 0, 0, "", NO_LINKS, NO_LINKS
        ends_a, ends_b = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        at = np.searchsorted(ends_b, ends_a)  # B's token that holds the last byte of each of A's
        shared = ends_b[at] == ends_a
        first = np.concatenate([[0], at[:-1] + shared[:-1]])  # and the one that holds its first byte
        times = at - first + 1
        total = int(times.sum())
        linked = np.arange(total) + np.repeat(first - np.cumsum(times) + times, times)
        links = np.repeat(a.astype(np.int64) * len(self.b.pieces), times) + b[linked]
        last_a = np.flatnonzero(shared)
        pairs, times = np.unique(links, return_counts=True)
        return len(a), len(b), len(last_a), total, self.groups(a, b, last_a, at[last_a]), pairs, times


@lru_cache(maxsize=1)
def aligner(byte_level: str, model: bytes) -> Aligner:
    """One aligner per worker process, kept from task to task."""
    return Aligner(byte_level, model)


def align_tokens(documents: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """``documents`` without ``text``, with the alignment of both tokenizers' ids.

    Adds ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``groups`` (the ids of each
    group as ``a1,a2|b1``, joined by semicolons), and ``pairs`` with ``times``: the
    linked id pairs, each as one number, and how often the document links them.
    A text that is null, empty or not spelled by its tokens has none of them.
    """
    spark = documents.sparkSession
    with open(byte_level_file, encoding="utf-8") as f, open(piece_file, "rb") as g:
        sent = spark.sparkContext.broadcast((f.read(), g.read()))
    names = ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]

    @F.pandas_udf("n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>")
    def align(texts: pd.Series) -> pd.DataFrame:
        side_by_side = aligner(*sent.value)
        return pd.DataFrame([side_by_side.align(t or "") for t in texts], columns=names)

    align = align.asNondeterministic()  # evaluated once, however many of its fields are used
    others = [c for c in documents.columns if c != "text" and c not in names]
    return documents.select(*others, align("text").alias("_aligned")).select(*others, "_aligned.*")


def vocabulary_size(piece_file: str) -> int:
    return sentencepiece.SentencePieceProcessor(model_file=piece_file).vocab_size()


def link_strength(aligned: DataFrame, width: int) -> DataFrame:
    """``aligned`` without its pairs, with how its links compare with the whole corpus.

    A pair's count is the number of rows that link it.  ``count_sum`` adds these
    counts over all links of a row, and ``n_best`` counts the links whose pair is
    the most common one of its A id, ties included.  ``width`` is the size of B's
    vocabulary.  The rows are written to the shared folder first, so texts are
    aligned once.
    """
    spark = aligned.sparkSession
    folder = work_dir(spark, "alignment")
    aligned.select(F.monotonically_increasing_id().alias("_row"), F.struct(*[c for c in aligned.columns if c not in ("pairs", "times")]).alias("record"), "pairs", "times").write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("rows"))
    counts.write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts").withColumn("a", F.expr(f"pair div {width}"))
    most = counts.groupBy("a").agg(F.max("rows").alias("most"))
    counts = counts.join(most, "a").select("pair", F.col("rows").alias("count"), (F.col("rows") == F.col("most")).alias("best"))
    counts = broadcast_if_small(counts, spark.read.parquet(f"{folder}/counts").count())
    links = rows.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("_row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    sums = links.join(counts, "pair").groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")
    )
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]
    return rows.select("_row", "record").join(sums, "_row", "left").select("record.*", *numbers)
