"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.llm import alignment, decontaminate, licenses, mixing, packing, phrases, repeats, secret_scan, simhash, token_counts, toxicity, urls, vectors


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts of pattern matches, their checksum, and all spans as text."""
    docs = _table(spark, data_dir, "documents")
    found = secret_scan.find_secrets(docs, secret_scan.train(docs))

    def listed(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    base = "filter(spans, s -> s.kind <> 'model')"
    return found.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(F.expr(listed(base)), 256).alias("base_sha256"),
        F.expr(listed("spans")).alias("spans"),
    )


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = _table(spark, data_dir, "documents")
    return toxicity.score(docs, toxicity.train(docs, _table(spark, data_dir, "labels")))


def licenses_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return vectors.search(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all pages by the rules and by the addresses at which spam titles were seen."""
    pages = _table(spark, data_dir, "pages")
    return urls.judge(pages, urls.spam_titles(pages))


def tokens_of_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts.token_counts(_table(spark, data_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))


def repeats_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeats.drop_repeats(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return decontaminate.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return mixing.taken_words(_table(spark, data_dir, "documents"))


def phrases_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return phrases.top_collocations(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document stands in sequences of 4096 tokens, with a checksum of its ids."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(_table(spark, data_dir, "documents").select("doc_id", "text"), file)
    pieces = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(pieces)


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two tokenizers' tokens of each document correspond, with a checksum of the groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = os.path.join(folder, "piece_bpe_32k.model")
    aligned = alignment.align_tokens(_table(spark, data_dir, "documents").select("doc_id", "text"), os.path.join(folder, "byte_bpe_50k.json"), pieces)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = aligned.withColumn("groups_sha256", digest).drop("groups")
    scored = alignment.link_strength(aligned, alignment.vocabulary_size(pieces))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
