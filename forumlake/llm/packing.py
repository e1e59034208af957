"""Packing tokenised documents into training sequences of one length.

Documents are cut into pieces of the sequence length; what is left over of
each is packed first-fit decreasing, longest piece first, into the first
sequence that still has room.  A tournament tree over the room of all
sequences finds it in logarithmic time.  Random groups of pieces are packed
independently, so no task sees more than one group.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forumlake.llm.token_counts import END, SEPARATORS, WORD, byte_signs, chunks
from forumlake.llm.text import slices
from forumlake.runtime import work_dir

LENGTH = 4096  # tokens of a sequence
CLOSING = 2  # token id after each document
GROUP = 10_000  # pieces packed together, about
MAX_KNOWN = 1_000_000  # words whose ids a worker remembers, at most
LONG_WORD = 64  # characters from which a word is not remembered
SLICE = 1 << 20  # characters encoded at once
# Words of Latin letters that stay letters in lower case, with a NUL between them, and words of
# letters, digits and signs without the bar and the angle bracket that special strings begin with.
LETTERS = re.compile(r"[\0A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017f]+").fullmatch
LATIN = re.compile(r"[!-;=-{}~\u00c0-\u017f]+").fullmatch


class WordIds:
    """Token ids of texts, with the ids of each word between white space remembered.

    For a tokenizer that drops white space, a text's ids are those of its
    words.  New words are encoded together, with a bar between them.  Words
    of the Latin script, nearly all, take a faster encoder with the same
    vocabulary; there a NUL stands for the end of a word.
    """

    def __init__(self, spec: str) -> None:
        self.tokenizer = Tokenizer.from_str(spec)
        (self.bar,) = self.tokenizer.encode("|", add_special_tokens=False).ids
        vocab = json.loads(spec)
        special = {t["content"] for t in vocab["added_tokens"]}
        codes = {sign: byte for byte, sign in enumerate(byte_signs())}
        ranks = {}
        for token, i in vocab["model"]["vocab"].items():
            if token not in special:
                ended = token.endswith(END)
                ranks[bytes(codes[c] for c in token[: -len(END) if ended else None]) + b"\0" * ended] = i
        self.fast = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.ended = np.zeros(max(ranks.values()) + 1, bool)  # tokens that end a word
        self.ended[[i for piece, i in ranks.items() if piece[1:].endswith(b"\0")]] = True
        self.known: dict[str, bytes] = {}

    def learn(self, words: set[str]) -> None:
        plain = list(filter(str.isalpha, words))
        text = "\0".join(plain)
        if not LETTERS(text):
            plain = [w for w in plain if LETTERS(w)]
            text = "\0".join(plain)
        if plain:
            ids = self.fast.encode_to_numpy(unicodedata.normalize("NFC", text).lower() + "\0")
            self.keep(plain, ids, np.flatnonzero(self.ended[ids]) + 1, 0)
            words = words.difference(plain)
        latin = [w for w in words if LATIN(w)]
        if latin:
            text = unicodedata.normalize("NFC", " | ".join(latin)).lower()
            ids = self.fast.encode_to_numpy("\0".join(WORD.findall(text)) + "\0")
            self.keep(latin, ids, np.append(np.flatnonzero(ids == self.bar), len(ids)), 1)
            words = words.difference(latin)
        for word in words:
            self.known[word] = self.spelled_out(word)

    def keep(self, words: list[str], ids: np.ndarray, ends: np.ndarray, gap: int) -> None:
        """Remember the ids of ``words``, which stand in ``ids`` up to ``ends`` with ``gap`` ids between them."""
        raw, ends = ids.astype("<u4").tobytes(), (4 * ends).tolist()
        self.known.update(zip(words, [raw[a:b] for a, b in zip([0, *[e + 4 * gap for e in ends]], ends)]))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian 32-bit numbers."""
        for a, b in slices(np.fromiter(map(len, texts), np.int64, len(texts)), SLICE):
            if len(texts[a]) > SLICE:
                yield b"".join(self.encode_slice([part])[0] for part in chunks(texts[a], SLICE))
            else:
                yield from self.encode_slice(texts[a:b])

    def encode_slice(self, texts: list[str]) -> list[bytes]:
        # str.split() also cuts at a few control characters, the tokenizer does not.
        words = [regex.split(r"\s+", t) if any(c in t for c in SEPARATORS) else t.split() for t in texts]
        if len(self.known) > MAX_KNOWN:
            self.known.clear()
        new = set().union(*words).difference(self.known)
        long = [w for w in new if len(w) >= LONG_WORD]
        for word in long:
            self.known[word] = self.spelled_out(word)
        if len(new) > len(long):
            self.learn(new.difference(long))
        ids = [b"".join(map(self.known.__getitem__, of_text)) for of_text in words]
        for word in long:
            del self.known[word]
        return ids

    def spelled_out(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def word_ids(spec: str) -> WordIds:
    """One encoder per worker process and tokenizer, kept from task to task."""
    return WordIds(spec)


def token_pieces(documents: DataFrame, tokenizer_file: str, length: int = LENGTH, closing: int = CLOSING) -> DataFrame:
    """Every document's token ids, ``closing`` behind them, cut into pieces of ``length``.

    One row per piece with the columns of ``documents`` but ``text``, and
    ``start`` (ids of the document before it), ``length``, ``ids`` (little-endian 32-bit
    numbers) and ``doc_tokens``.  Null and empty texts are the closing id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        sent = documents.sparkSession.sparkContext.broadcast(f.read())
    end, size = np.array([closing], "<u4").tobytes(), 4 * length

    @F.pandas_udf("array<binary>")
    def cut(texts: pd.Series) -> pd.Series:
        encoder = word_ids(sent.value)
        ids = (x + end for x in encoder.encode([t or "" for t in texts]))
        return pd.Series([[x[i : i + size] for i in range(0, len(x), size)] for x in ids])

    cut = cut.asNondeterministic()  # else Spark repeats it in a filter on empty arrays
    others = [c for c in documents.columns if c not in ("text", "start", "length", "ids", "doc_tokens")]
    cuts = documents.select(*others, cut("text").alias("_cuts"))
    tokens = F.expr(f"(size(_cuts) - 1L) * {length} + octet_length(element_at(_cuts, -1)) div 4")
    rows = cuts.select(*others, tokens.alias("doc_tokens"), F.posexplode("_cuts").alias("_i", "ids"))
    return rows.select(*others, (F.col("_i").cast("long") * length).alias("start"), F.expr("octet_length(ids) div 4").alias("length"), "ids", "doc_tokens")


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece: longest first, each into the first sequence with room."""
    leaves = 1 << max(len(lengths) - 1, 1).bit_length()
    room = [capacity] * (2 * leaves)  # room[1] is the root; a node holds the most room below it
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        size, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        sequence[i], offset[i] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node >>= 1
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = LENGTH, group: int = GROUP) -> DataFrame:
    """``pieces``, each with the ``sequence_id`` and ``offset`` at which it stands.

    ``pieces`` has ``length``, from 1 to ``capacity``, and any other columns.  The pieces
    of a sequence follow each other without gaps and hold ``capacity`` tokens at
    most.  They are written to the shared folder once, so that a task that
    runs again packs the same groups; only keys and lengths are packed.
    """
    spark = pieces.sparkSession
    folder = work_dir(spark, "packing")
    full = (F.col("length") == capacity).cast("int")
    rows = pieces.select(F.monotonically_increasing_id().alias("_piece"), F.struct("*").alias("piece"), full.alias("full"))
    rows.write.partitionBy("full").parquet(folder)
    rows = spark.read.schema(rows.schema).parquet(folder)
    rest = rows.where("full = 0")
    groups = rest.count() // group + 1
    keyed = rest.select(F.expr(f"pmod(xxhash64(_piece), {groups})").alias("part"), "_piece", F.col("piece.length").alias("length"))

    def place(frame: pd.DataFrame) -> pd.DataFrame:
        # Ties go by key, so that a group is packed alike whenever it is packed.
        frame = frame.sort_values("_piece")
        sequence, offset = first_fit_decreasing(frame["length"].to_numpy(), capacity)
        return pd.DataFrame({"_piece": frame["_piece"], "sequence_id": 2 * (sequence * groups + frame["part"].to_numpy()), "offset": offset})

    placed = keyed.groupBy("part").applyInPandas(place, "_piece long, sequence_id long, offset long")
    packed = rest.join(placed, "_piece").select("piece.*", "sequence_id", "offset")
    # Full pieces are sequences of their own and take the odd numbers.
    alone = rows.where("full = 1").select("piece.*", (2 * F.col("_piece") + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(alone)
