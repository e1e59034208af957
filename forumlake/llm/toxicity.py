"""Toxicity classifier learnt from confirmed toxic examples and unlabelled text.

Non-negative positive-unlabelled learning: the risk on clean text is
estimated from unlabelled text minus the toxic share expected in it, and
never allowed below zero.  Only confirmed toxic examples are needed; clean
labels serve to estimate that share and nothing else.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.llm.text import map_texts, rolling, slices, tokenize, word_table

# Documents that the classifier is fitted on, at most.
MAX_POSITIVE = 2000
MAX_UNLABELLED = 6000
MAX_FEATURES = 1024
STEMS = (4, 5, 6)  # word beginnings used as features beside whole words
THRESHOLD = 0.3


class Classifier(NamedTuple):
    features: np.ndarray  # sorted feature hashes
    weights: np.ndarray
    bias: float


def text_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature hash) of every lower-case word and word beginning."""
    t = tokenize(texts, word_table(), lower=True)
    hashed, size = rolling(t.codes), t.ends - t.starts
    text, found = [t.text], [hashed(t.starts, t.ends)]
    for n in STEMS:
        long = size > n
        text.append(t.text[long])
        found.append(hashed(t.starts[long], t.starts[long] + n) + np.uint64(n))
    return np.concatenate(text), np.concatenate(found)


def presence(texts: list[str], features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, feature number) pairs for known features."""
    if not len(features):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    rows, columns = [], []
    for a, b in slices([len(t) for t in texts]):
        text, found = text_features(texts[a:b])
        at = np.searchsorted(features, found).clip(max=len(features) - 1)
        known = features[at] == found
        pairs = np.unique((text[known] + a) * len(features) + at[known])
        rows.append(pairs // len(features))
        columns.append(pairs % len(features))
    return (np.concatenate(rows), np.concatenate(columns)) if rows else (np.zeros(0, np.int64),) * 2


def select_features(positive: list[str], unlabelled: list[str], most: int = MAX_FEATURES) -> np.ndarray:
    """Features much more frequent among toxic texts than in unlabelled text."""
    found = [np.zeros(0, np.uint64)]
    for a, b in slices([len(t) for t in positive]):
        text, hashes = text_features(positive[a:b])
        order = np.lexsort((text, hashes))
        text, hashes = text[order], hashes[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
        found.append(hashes[new])
    features, count = np.unique(np.concatenate(found), return_counts=True)
    features, count = features[count >= 3], count[count >= 3]
    general = np.bincount(presence(unlabelled, features)[1], minlength=len(features))
    ratio = (count / max(len(positive), 1)) / ((general + 1) / (len(unlabelled) + 1))
    strength = count * np.log(ratio.clip(1e-9))
    best = np.argsort(-strength, kind="stable")[:most]
    return np.sort(features[best[ratio[best] > 4]])


def fit(positive: list[str], unlabelled: list[str], prior: float, rounds: int = 600, rate: float = 0.05, decay: float = 2e-4) -> Classifier:
    """Minimise the non-negative risk of a logistic model with Adam.

    ``prior`` is the toxic share of unlabelled text.  With no toxic example
    or no useful feature every text scores the prior.
    """
    prior = float(np.clip(prior, 1e-4, 0.9))
    features = select_features(positive, unlabelled)
    base = float(np.log(prior / (1 - prior)))
    if not len(features) or not unlabelled:
        return Classifier(np.zeros(0, np.uint64), np.zeros(0), base)

    def matrix(texts: list[str]) -> np.ndarray:
        x = np.zeros((len(texts), len(features) + 1), np.float32)
        x[presence(texts, features)] = 1
        x[:, -1] = 1
        return x

    pos, unl = matrix(positive), matrix(unlabelled)
    w = np.zeros(len(features) + 1)
    w[-1] = base
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for i in range(1, rounds + 1):
        at = w.astype(np.float32)
        p, u = 1 / (1 + np.exp(-pos @ at)), 1 / (1 + np.exp(-unl @ at))
        # Logistic losses: toxic as toxic, and the clean risk left when the toxic share is taken off.
        clean_risk = -np.log1p(-u.clip(max=1 - 1e-6)).mean() + prior * np.log1p(-p.clip(max=1 - 1e-6)).mean()
        clean = u @ unl / len(u) - prior * (p @ pos) / len(p)
        up = prior * ((p - 1) @ pos) / len(p) + clean if clean_risk >= 0 else -clean
        up[:-1] += decay * w[:-1]
        mean += 0.1 * (up - mean)
        square += 0.001 * (up**2 - square)
        w -= rate * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.999**i)) + 1e-8)
    return Classifier(features, w[:-1], float(w[-1]))


def predict(texts: list[str], model: Classifier) -> np.ndarray:
    rows, columns = presence(texts, model.features)
    margin = np.full(len(texts), model.bias)
    if len(rows):
        margin += np.bincount(rows, model.weights[columns], len(texts))
    return 1 / (1 + np.exp(-margin.clip(-500, 500)))


def held_out() -> F.Column:
    """Documents whose labels are never learnt from: a quarter, by checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(documents: DataFrame, labels: DataFrame, max_positive: int = MAX_POSITIVE, max_unlabelled: int = MAX_UNLABELLED) -> Classifier:
    """Fit on a bounded sample: confirmed toxic documents and documents of any kind.

    Labels of held-out documents are not read.  The toxic share is the one
    among the remaining labelled documents.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", "toxic")
    prior = known.agg(F.avg("toxic")).first()[0]
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    toxic = known.where("toxic = 1").select("doc_id").distinct().orderBy(*order).limit(max_positive).withColumn("positive", F.lit(True))
    docs = documents.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    some = docs.select("doc_id").orderBy(*order).limit(max_unlabelled).withColumn("positive", F.lit(False))
    chosen = toxic.unionByName(some)
    rows = docs.join(F.broadcast(chosen), "doc_id").select("positive", "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.toPandas().sort_values(["positive", "doc_id", "text"])
    is_positive = rows["positive"].to_numpy(bool)
    return fit(list(rows["text"][is_positive]), list(rows["text"][~is_positive]), prior or 0.01)


def score(documents: DataFrame, model: Classifier, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    The score uses the whole text and nothing else.  A null or empty text
    scores what a text without any known feature scores.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"doc_id": frame["doc_id"].to_numpy(), "score": predict(list(frame["text"]), sent.value)})

    scored = map_texts(documents.select("doc_id", "text"), run, "doc_id long, score double", "doc_id")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_toxic(documents: DataFrame, model: Classifier, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns.

    Each row is judged by its text alone; null and empty texts score what a
    text without any known feature scores, and repeated rows go or stay together.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxic(column: pd.Series) -> pd.Series:
        return pd.Series(predict([t or "" for t in column], sent.value))

    return documents.where(toxic("text") < threshold)
