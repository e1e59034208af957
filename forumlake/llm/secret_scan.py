"""Secret scanner: fixed patterns plus a linear-chain conditional random field.

The patterns find keys written in a known way.  The field tags every token
as outside, begin or inside of a secret from its shape, its neighbouring
words and features of the whole file, so that it also finds keys without a
known prefix.  It is trained on what the patterns find in a bounded sample
of documents.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.llm.text import Tokens, map_texts, rolling, slices, tokenize, word_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ["assign", "access", "hex", "model"]
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

# Documents with a pattern match that the field is trained on, at most; four
# times as many windows of their tokens are used.
TRAIN_DOCS = 2000
WINDOW = 32  # tokens in a training window
BUCKETS = 1 << 12  # hash buckets of a neighbouring word
OUTSIDE, BEGIN, INSIDE = range(3)
SHAPES = 8 * 8 * 4
BOTH_CASES = 3 * 4  # in a shape: has upper-case and lower-case letters
# Shape, length and share of digits alone, word before, two before, word after, file.
SIZES = [SHAPES, 8 * 4, BUCKETS, BUCKETS, BUCKETS, 4 * 16]
STARTS = np.concatenate([[0], np.cumsum(SIZES)])


class Field(NamedTuple):
    weights: np.ndarray  # (feature, state)
    moves: np.ndarray  # (state, next state)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of each pattern match, in code points."""
    low = text.lower()
    found = []
    if any(k in low for k in KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _kinds() -> np.ndarray:
    """1: letters, digits and the signs that keys are made of; 2: other visible signs."""
    kinds = word_table().copy()
    for i in range(33, 0x10000):
        if not kinds[i] and not chr(i).isspace():
            kinds[i] = 2
    kinds[[ord(c) for c in "_+/-"]] = 1
    return kinds


_TABLES: dict[str, np.ndarray] = {}


def read_tokens(texts: list[str]) -> tuple[Tokens, np.ndarray]:
    """Tokens of the texts and the feature numbers of each token."""
    if not _TABLES:
        _TABLES["kinds"] = _kinds()
    t = tokenize(texts, _TABLES["kinds"])
    if not len(t.starts):
        return t, np.zeros((0, len(SIZES)), np.int64)
    ascii_codes = np.minimum(t.codes, 127)

    def share(first: str, last: str) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum((ascii_codes >= ord(first)) & (ascii_codes <= ord(last)))])
        return sums[t.ends] - sums[t.starts]

    size, digits, upper = t.ends - t.starts, share("0", "9"), share("A", "Z")
    length = np.searchsorted([2, 4, 8, 12, 16, 20, 32], size, "right")
    lower = size - digits - upper
    part = (digits > 0) + (2 * digits >= size) + (digits == size).astype(np.int64)
    shape = length * 32 + ((digits > 0) * 4 + (upper > 0) * 2 + (lower > 0)) * 4 + part
    word = (rolling(t.codes)(t.starts, t.ends) >> np.uint64(52)).astype(np.int64)

    def beside(step: int) -> np.ndarray:
        out = np.zeros(len(word), np.int64)
        here, there = (slice(step, None), slice(None, -step)) if step > 0 else (slice(None, step), slice(-step, None))
        out[here] = np.where(t.text[here] == t.text[there], word[there], 0)
        return out

    # Files differ in how much of them is signs and digits: code and settings have more than prose.
    n = np.bincount(t.text, minlength=len(texts)).clip(1)
    signs = np.bincount(t.text, (digits == 0) & (lower + upper > 0) & (size > 1), len(texts)) / n
    numbers = np.bincount(t.text, digits > 0, len(texts)) / n
    file = np.searchsorted([0.5, 0.75, 0.9], signs, "right") * 4 + np.searchsorted([0.01, 0.05, 0.2], numbers, "right")
    kind = (digits > 0) * 2 + (size >= 16)
    ids = np.stack([shape, length * 4 + part, beside(1), beside(2), beside(-1), kind * 16 + file[t.text]], axis=1)
    return t, ids + STARTS[:-1]


def label_tokens(t: Tokens, texts: list[str]) -> np.ndarray:
    """States that the patterns give: the value of a match is the secret, not its keyword."""
    states = np.zeros(len(t.starts), np.int64)
    for i, text in enumerate(texts):
        for start, kind, end in pattern_spans(text):
            begin = ASSIGN.match(text, start).start(2) if kind == 0 else start
            a, b = np.searchsorted(t.ends, t.offsets[i] + begin, "right"), np.searchsorted(t.starts, t.offsets[i] + end)
            states[a:b] = INSIDE
            if a < b:
                states[a] = BEGIN
    return states


def _windows(frame: pd.DataFrame) -> pd.DataFrame:
    """Training windows around secrets, around other long tokens and numbers, and from anywhere in the same texts.

    Each secret is also shown with letters of both cases, as keys of other
    kinds are written.
    """
    t, ids = read_tokens(list(frame["text"]))
    states = label_tokens(t, list(frame["text"]))
    hits = np.flatnonzero(states == BEGIN)
    others = np.linspace(0, len(states), len(hits) + 2)[1:-1].astype(int)
    length, digits = np.divmod(ids[:, 1] - SHAPES, 4)
    close = np.flatnonzero((states == OUTSIDE) & ((digits > 0) | (length >= 5)))
    rows = []
    for at in np.concatenate([hits, others, close[:: max(1, len(close) // (2 * len(hits) + 1))]]):
        a = max(at - WINDOW // 2, 0)
        a, b = max(a, np.searchsorted(t.text, t.text[at])), min(a + WINDOW, np.searchsorted(t.text, t.text[at], "right"))
        rows.append((ids[a:b].ravel(), states[a:b]))
        if states[at]:
            mixed = ids[a:b].copy()
            mixed[:, 0] |= np.where(states[a:b] > 0, BOTH_CASES, 0)
            rows.append((mixed.ravel(), states[a:b]))
    return pd.DataFrame([(crc32(x.tobytes()), x, y) for x, y in rows], columns=["key", "ids", "states"])


def _sums(scores: np.ndarray, moves: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of states and of neighbouring pairs of states (forward-backward).

    Each sequence stands between two outside tokens; ``real`` marks the
    tokens of shorter sequences, which are filled up with outside tokens.
    """
    n, length, _ = scores.shape
    scores = np.where(real[:, :, None], scores, [0.0, -1e9, -1e9])
    step = np.exp(moves)
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    ahead, back = np.zeros_like(emit), np.zeros_like(emit)
    state = np.tile([1.0, 0.0, 0.0], (n, 1))
    for i in range(length):
        state = state @ step * emit[:, i]
        state /= state.sum(axis=1, keepdims=True)
        ahead[:, i] = state
    state = np.tile(step[:, OUTSIDE], (n, 1))
    for i in reversed(range(length)):
        back[:, i] = state / state.sum(axis=1, keepdims=True)
        state = (back[:, i] * emit[:, i]) @ step.T
    single = ahead * back
    single /= single.sum(axis=2, keepdims=True)
    pairs = ahead[:, :-1, :, None] * step * (emit * back)[:, 1:, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return single, pairs


def fit(ids: list[np.ndarray], states: list[np.ndarray], rounds: int = 80, rate: float = 0.3, decay: float = 1e-4) -> Field:
    """Maximise the likelihood of the given states with AdaGrad steps over all windows."""
    weights, moves = np.zeros((STARTS[-1], 3)), np.zeros((3, 3))
    moves[OUTSIDE, INSIDE] = -4.0  # a secret starts with its begin tag
    if not ids:
        weights[:, OUTSIDE] = 1.0
        return Field(weights, moves)
    x = np.zeros((len(ids), WINDOW, len(SIZES)), np.int64) + STARTS[:-1]
    y, real = np.zeros((len(ids), WINDOW), np.int64), np.zeros((len(ids), WINDOW), bool)
    for i, (a, b) in enumerate(zip(ids, states)):
        x[i, : len(b)], y[i, : len(b)], real[i, : len(b)] = np.reshape(a, (-1, len(SIZES))), b, True
    truth = np.eye(3)[y]
    pair_truth = np.einsum("nta,ntb,nt->ab", truth[:, :-1], truth[:, 1:], real[:, 1:])
    seen_w, seen_m = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    flat = x[real].ravel()
    for _ in range(rounds):
        single, pairs = _sums(weights[x].sum(axis=2), moves, real)
        miss = np.repeat((truth - single)[real], len(SIZES), axis=0)
        up = np.stack([np.bincount(flat, miss[:, k], len(weights)) for k in range(3)], axis=1) / len(ids) - decay * weights
        up_moves = (pair_truth - (pairs * real[:, 1:, None, None]).sum(axis=(0, 1))) / len(ids) - decay * moves
        seen_w += up**2
        seen_m += up_moves**2
        weights += rate * up / np.sqrt(seen_w)
        moves += rate * up_moves / np.sqrt(seen_m)
    return Field(weights, moves)


def viterbi(scores: np.ndarray, moves: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Best state of each token; every text stands between two outside tokens.

    A stretch of tokens can only be tagged on the best path if that gains at
    least as much as leaving all of it outside.  Tokens in no such stretch
    cut the chain into short runs, which are decoded side by side.
    """
    states = np.zeros(len(scores), np.int64)
    if not len(scores):
        return states
    rel = moves - moves[OUTSIDE, OUTSIDE]
    step = rel[1:, 1:].max()
    gain = np.concatenate([[0.0], np.cumsum(scores[:, 1:].max(axis=1) - scores[:, OUTSIDE] + step)])
    most = np.maximum.accumulate(gain[:0:-1])[::-1] - np.minimum.accumulate(gain[:-1])
    open_ = np.flatnonzero(most + rel[OUTSIDE, 1:].max() + rel[1:, OUTSIDE].max() - step >= -1e-6)
    if not len(open_):
        return states
    new = np.concatenate([[True], (np.diff(open_) > 1) | (np.diff(text[open_]) != 0)])
    begin = np.flatnonzero(new)
    length = np.diff(np.append(begin, len(open_)))
    order = np.argsort(-length, kind="stable")
    begin, length = open_[begin[order]], length[order]
    best = moves[OUTSIDE] + scores[begin]
    came = np.zeros((len(scores), 3), np.int8)
    last = np.zeros(len(begin), np.int64)
    for i in range(1, length[0] + 1):
        n = np.searchsorted(-length, -i, "left")  # runs longer than i tokens
        m = np.searchsorted(-length, -i, "right")
        last[n:m] = (best[n:m] + moves[:, OUTSIDE]).argmax(axis=1)
        if not n:
            break
        paths = best[:n, :, None] + moves
        came[begin[:n] + i] = paths.argmax(axis=1)
        best = np.concatenate([paths.max(axis=1) + scores[begin[:n] + i], best[n:]])
    for i in reversed(range(length[0])):
        n = np.searchsorted(-length, -i, "left")
        at = begin[:n] + i
        states[at] = last[:n]
        last[:n] = came[at, last[:n]]
    return states


def model_spans(texts: list[str], field: Field) -> list[list[tuple[int, int]]]:
    """Spans that the field tags, from a begin tag over the inside tags that follow."""
    return [spans for a, b in slices([len(t) for t in texts]) for spans in _model_spans(texts[a:b], field)]


def _model_spans(texts: list[str], field: Field) -> list[list[tuple[int, int]]]:
    t, ids = read_tokens(texts)
    scores = np.zeros((len(ids), 3))
    for k in range(len(SIZES)):
        scores += field.weights[ids[:, k]]
    states = viterbi(scores, field.moves, t.text)
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    before = -2
    for i in np.flatnonzero(states):
        own, shift = spans[t.text[i]], t.offsets[t.text[i]]
        if states[i] == INSIDE and before == i - 1 and own:
            own[-1] = (own[-1][0], int(t.ends[i] - shift))
        else:
            own.append((int(t.starts[i] - shift), int(t.ends[i] - shift)))
        before = i
    return spans


def train(documents: DataFrame, max_docs: int = TRAIN_DOCS) -> Field:
    """Fit the field on at most ``max_docs`` documents in which a pattern may match, and four times as many windows."""
    hint = r"(?i)password|passwd|secret|token|api_?key|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"
    docs = documents.select("doc_id", "text")
    chosen = docs.where(F.col("text").rlike(hint)).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    windows = map_texts(docs.join(F.broadcast(chosen), "doc_id", "left_semi"), _windows, "key long, ids array<long>, states array<long>")
    windows = windows.orderBy("key", "ids", "states").limit(4 * max_docs).toPandas()
    return fit(list(windows["ids"]), list(windows["states"]))


def apart(added: list[tuple[int, int]], found: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """The spans in ``added`` that overlap none of the pattern spans in ``found``, which are sorted."""
    starts = [start for start, _, _ in found]
    reach = [0, *accumulate((end for _, _, end in found), max)]  # of the first spans, how far they go
    return [(a, b) for a, b in added if reach[bisect_left(starts, b)] <= a]


def find_secrets(documents: DataFrame, field: Field) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of (kind, start, end).

    Positions count code points, ends are exclusive.  Model spans are added
    where no pattern matched.  A null or empty text has no spans; repeated
    rows give repeated results; other columns are not read.
    """
    sent = documents.sparkSession.sparkContext.broadcast(field)

    def scan(frame: pd.DataFrame) -> pd.DataFrame:
        texts = list(frame["text"])
        out = []
        for text, added in zip(texts, model_spans(texts, sent.value)):
            found = pattern_spans(text)
            found += [(a, 3, b) for a, b in apart(added, found)]
            out.append([(KINDS[kind], start, end) for start, kind, end in sorted(found)])
        return pd.DataFrame({"doc_id": frame["doc_id"].to_numpy(), "spans": out})

    return map_texts(documents.select("doc_id", "text"), scan, "doc_id long, spans array<struct<kind:string,start:int,end:int>>", "doc_id")


def redact(documents: DataFrame, field: Field, mark: str = "<SECRET>") -> DataFrame:
    """The documents with every found secret replaced by ``mark``; all rows stay.

    All columns are kept; ``n_chars``, where present, follows the new text.
    A null text stays null.
    """
    names = documents.columns
    sent = documents.sparkSession.sparkContext.broadcast(field)

    @F.pandas_udf("string")
    def clean(column: pd.Series) -> pd.Series:
        texts = [t or "" for t in column]
        out = []
        for old, text, added in zip(column, texts, model_spans(texts, sent.value)):
            parts, at = [], 0
            for a, b in sorted([(s, e) for s, _, e in pattern_spans(text)] + added):
                if a >= at:
                    parts += [text[at:a], mark]
                at = max(at, b)
            out.append("".join(parts) + text[at:] if old is not None else None)
        return pd.Series(out, dtype=object)

    changed = documents.withColumn("text", clean("text"))
    if "n_chars" in names:
        changed = changed.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return changed.select(*names)
