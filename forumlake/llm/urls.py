"""URL filter: host and path rules first, then a list of blocked pages.

A blocked Bloom filter of the listed canonical URLs lets most pages pass
without a lookup; its possible hits are checked by an exact join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.llm.bits import bit_array, is_set

# (host, path, verdict): a rule holds for the host, its subdomains and paths that begin like its own.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
LOG2_BITS = 22  # 512 KB; more for lists of over 400,000 URLs, or more pages go to the join
BLOCK = 512  # bits of one block, a cache line
PROBES = 6


def host(url: Column) -> Column:
    """Lower-case host; empty for null and for addresses without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """Host without ``www.`` or ``m.``, and path without a last slash, page suffix or anything behind it."""
    return F.concat(F.regexp_replace(host(url), r"^(www|m)\.", ""), F.regexp_replace(path(url), r"(/|\.html?)$", ""))


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]] = RULES) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, null if none does."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for h, p, v in sorted(rules, key=lambda r: len(r[0]) + len(r[1])):
        fits = ((host == h) | F.endswith(host, F.lit("." + h))) & F.startswith(path, F.lit(p))
        text, verdict = F.when(fits, h + p).otherwise(text), F.when(fits, v).otherwise(verdict)
    return text, verdict


def bloom_slots(hashes: np.ndarray, log2_bits: int) -> np.ndarray:
    """(url, probe): bits of each hash, all within one block."""
    hashes = hashes.view(np.uint64)
    block = hashes >> np.uint64(64 - (log2_bits - 9))
    step = (hashes & np.uint64(BLOCK - 1)) | np.uint64(1)
    at = (hashes >> np.uint64(9)) + np.arange(PROBES, dtype=np.uint64)[:, None] * step
    return (block * np.uint64(BLOCK) + (at & np.uint64(BLOCK - 1))).T


def bloom_filter(listed: DataFrame, log2_bits: int = LOG2_BITS) -> np.ndarray:
    """Blocked Bloom filter of the column ``canonical``."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"slot": bloom_slots(frame["h"].to_numpy(np.int64), log2_bits).ravel().view(np.int64)})

    return bit_array(listed.select(F.xxhash64("canonical").alias("h")).mapInPandas(run, "slot long"), log2_bits)


def judge(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str, str]] = RULES, log2_bits: int = LOG2_BITS) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    A page that no rule fits is blocked if its canonical URL is in
    ``listed`` (column ``canonical``) and allowed otherwise.  Null URLs have
    an empty host and path and are allowed; repeated rows stay.
    """
    wanted = listed.select("canonical").where("canonical <> ''").distinct()
    sent = pages.sparkSession.sparkContext.broadcast(bloom_filter(wanted, log2_bits))

    @F.pandas_udf("boolean")
    def maybe(hashes: pd.Series) -> pd.Series:
        return pd.Series(is_set(sent.value, bloom_slots(hashes.to_numpy(np.int64), log2_bits)).all(axis=1))

    url = F.col("url")
    text, verdict = rule_for(F.col("host"), F.col("path"), rules)
    rows = pages.select("page_id", host(url).alias("host"), path(url).alias("path"), canonical(url).alias("canonical"))
    rows = rows.withColumn("rule", text).withColumn("verdict", verdict).withColumn("maybe", maybe(F.xxhash64("canonical")) & F.col("rule").isNull())
    # Only possible hits carry a key into the join, salted rows take the rest past it.
    hits = rows.where("maybe").join(wanted.withColumn("on_list", F.lit(True)), "canonical", "left")
    hits = hits.withColumn("verdict", F.when(F.col("on_list"), "block").otherwise("allow"))
    rest = rows.where("not maybe").withColumn("verdict", F.coalesce("verdict", F.lit("allow")))
    names = ["page_id", "host", "path", "rule", "verdict"]
    return rest.select(*names).unionByName(hits.select(*names))


def spam_titles(pages: DataFrame) -> DataFrame:
    """Canonical URLs of pages whose title is strewn with runs of signs, the mark of generated spam."""
    title = F.regexp_extract("html", r"(?is)<title>(.*?)</title>", 1)
    return pages.where(title.rlike(r"(%%%|\$\$\$|&&&|###|\*\*\*|(&amp;){3})")).select(canonical(F.col("url")).alias("canonical"))
