"""Token counts from a tokenizer compiled to a finite-state transducer.

Byte-pair encoding splits a word into tokens.  Which token a prefix of the
word ends in depends only on the prefixes that a longer token could still
replace, so the encoder is a deterministic transducer over the word's bytes.
Each transition carries the change in the number of tokens; a word's count
is the sum along its path.  States are made when a text first needs them.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = "</w>"
# Words as the tokenizer cuts them, in normalised text.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
LIMIT = 2048
CHUNK = 1 << 16  # characters that one transducer run reads at most before its next white space
MAX_KNOWN = 500_000  # words remembered by a worker, at most
LONG_PIECE = 64  # characters from which a word is not remembered
MAX_STATES = 250_000
SEPARATORS = "\x1c\x1d\x1e\x1f"  # str.split() cuts at these, the tokenizer does not
NEVER = 1 << 60


def byte_signs() -> list[str]:
    """The visible character that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return [chr(b) if b in plain else chr(256 + rest.index(b)) for b in range(256)]


class Transducer:
    """Counts the tokens of single words for a byte-level vocabulary with word-end marks."""

    def __init__(self, spec: dict) -> None:
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in merges]
        self.ranks = {pair: i for i, pair in enumerate(pairs)}
        self.parts = {a + b: (a, b) for a, b in reversed(pairs)}
        self.signs = byte_signs()
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.tokens = {t for t in vocab if t not in self.special}
        # A tree of all tokens: children by symbol, and the token that ends at each node.
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[str | None] = [None]
        for token in vocab:
            node = 0
            for symbol in self.symbols(token) if token not in self.special else ():
                if symbol not in self.children[node]:
                    self.children[node][symbol] = len(self.ends)
                    self.children.append({})
                    self.ends.append(None)
                node = self.children[node][symbol]
            if node:
                self.ends[node] = token
        self.fits: dict[tuple[str, str], bool] = {}
        self.known = Known(self)
        self.reset()

    def reset(self) -> None:
        # A state lists, for each prefix that a longer token may still start
        # at, the tree node since, the token before and the tokens lost by going back.
        self.states: dict[tuple, int] = {}
        self.views: list[tuple] = []
        self.moves: list[dict[str, tuple[int, int]]] = []
        self.start = self.state(((0, None, 0),))

    def state(self, view: tuple) -> int:
        if view not in self.states:
            self.states[view] = len(self.views)
            self.views.append(view)
            self.moves.append({})
        return self.states[view]

    @staticmethod
    def symbols(token: str) -> tuple[str, ...]:
        """Single-byte symbols of a token; the word-end mark belongs to the last one."""
        if token.endswith(END) and token != END:
            return (*token[: -len(END) - 1], token[-len(END) - 1 :])
        return tuple(token)

    def edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """How the token grows at one side: each part there with the rank of the merge that ends it."""
        out = [(token, NEVER)]
        while token in self.parts:
            pair = self.parts[token]
            token = pair[side]
            out.append((token, self.ranks[pair]))
        return out[::-1]

    def stays(self, left: str | None, right: str) -> bool:
        """Whether two neighbouring tokens stay apart when their text is encoded."""
        if left is None:
            return True
        if (left, right) not in self.fits:
            a, b = self.edge(left, 1), self.edge(right, 0)
            i = j = 0
            while True:
                rank = self.ranks.get((a[i][0], b[j][0]), NEVER)
                # Merges run by rank, equal ones from the left.
                if rank < a[i][1] and rank <= b[j][1]:
                    apart = False
                    break
                if a[i][1] == b[j][1] == NEVER:
                    apart = True
                    break
                i, j = (i + 1, j) if a[i][1] <= b[j][1] else (i, j + 1)
            self.fits[left, right] = apart
        return self.fits[left, right]

    def move(self, state: int, symbol: str) -> tuple[int, int]:
        """Next state and change in the token count when ``symbol`` follows."""
        grown, last, change = [], None, 0
        for node, before, back in self.views[state]:
            node = self.children[node].get(symbol)
            if node is None:
                continue
            token = self.ends[node]
            if token is not None and last is None and self.stays(before, token):
                last, change = token, back + 1
            if self.children[node]:
                grown.append((node, before, back))
        view = tuple([(node, before, back - change) for node, before, back in grown])
        out = (self.state((*view, (0, last, 0))), change)
        self.moves[state][symbol] = out
        return out

    def count(self, word: str) -> int:
        """Tokens of one word of normalised text."""
        symbols = [self.signs[b] for b in word.encode("utf-8")]
        symbols[-1] += END
        state, total, moves = self.start, 0, self.moves
        for symbol in symbols:
            state, change = moves[state].get(symbol) or self.move(state, symbol)
            total += change
        return total

    def words(self, text: str) -> int:
        """Tokens of a text without special strings."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
            if "Σ" in text:  # letters are lowered one by one, whatever their place in a word
                text = "".join(c.lower() for c in text)
        text = text.lower()
        pieces = regex.split(r"\s+", text) if any(c in text for c in SEPARATORS) else text.split()
        total = sum(map(self.known.__getitem__, pieces))
        if len(self.known) > MAX_KNOWN:
            self.known.clear()
        if len(self.views) > MAX_STATES:
            self.reset()
        return total


class Known(dict):
    """Tokens of each short piece between white space met so far; the transducer runs on new and long ones only."""

    def __init__(self, transducer: Transducer) -> None:
        super().__init__()
        self.transducer = transducer

    def __missing__(self, piece: str) -> int:
        n = sum(map(self.transducer.count, WORD.findall(piece)))
        if len(piece) < LONG_PIECE:
            self[piece] = n
        return n


def chunks(text: str, size: int = CHUNK) -> Iterator[str]:
    """Pieces of about ``size`` characters that begin with white space.

    White space takes the transducer from every state back to its start, so
    the state map of a piece is constant and maps compose by adding counts.
    """
    at = 0
    while at < len(text):
        cut = regex.compile(r"\s").search(text, at + size)
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end


@lru_cache(maxsize=2)
def compiled(spec: str) -> Transducer:
    """One transducer per worker process and tokenizer; its states are kept from task to task."""
    return Transducer(json.loads(spec))


def count_tokens(text: str, transducer: Transducer) -> int:
    pieces = [text]
    if any(s in text for s in transducer.special):
        pattern = "|".join(map(regex.escape, transducer.special))
        pieces = regex.split(pattern, text)
    # Each special string inside a text is one token.
    return len(pieces) - 1 + sum(transducer.words(part) for piece in pieces for part in chunks(piece))


def token_counts(documents: DataFrame, tokenizer_file: str, limit: int = LIMIT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``tokenizer_file`` is a JSON vocabulary of byte-pair merges with
    word-end marks, which the driver reads and sends along.  Null texts
    count as empty: no bytes and no tokens.  Repeated rows stay.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        sent = documents.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def count(column: pd.Series) -> pd.Series:
        transducer = compiled(sent.value)
        return pd.Series(np.fromiter((count_tokens(t or "", transducer) for t in column), np.int64, len(column)))

    rows = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count("text").alias("n_tokens"))
    return rows.withColumn("over_limit", F.col("n_tokens") > limit)
