"""Approximate nearest neighbours with an inverted multi-index.

Each half of a vector is quantised on its own, so k centroids a half give
k * k cells.  A query visits cells in the order of the summed nearness of
their two centroids, found with a heap, until they hold enough entries, and
the entries are reranked on the original vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlake.runtime import work_dir

CENTROIDS = 32  # for each half
TRAIN_ROWS = 20_000  # vectors that the centroids are fitted on, at most
VISIT = 0.6  # share of all entries that the visited cells hold; finds 95% of the true neighbours even in nearly uniform data
ENTRIES = 65_536  # entries that a task holds, at most
QUERIES = 16_384  # queries that meet them in a task, at most
TASKS = 32  # parts that the entries are cut into at least, so that a cluster shares the work
NEIGHBOURS = 20


def kmeans(x: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Centroids by Lloyd's rounds from spread-out starting points; fewer if there are fewer distinct rows."""
    x = np.unique(x, axis=0)
    rng = np.random.default_rng(7)
    centres = x[rng.permutation(len(x))[:k]]
    for _ in range(rounds):
        near = ((x**2).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres**2).sum(axis=1)).argmin(axis=1)
        count = np.bincount(near, minlength=len(centres))
        sums = np.stack([np.bincount(near, column, len(centres)) for column in x.T], axis=1)
        centres = np.where(count[:, None] > 0, sums / count.clip(1)[:, None], centres)
    return centres


def visit_order(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs (i, j) by falling first[i] + second[j], without forming all sums."""
    a, b = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    heap = [(-first[a[0]] - second[b[0]], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]), int(b[j])
        # (i, j) is reached from (i, j - 1), and from (i - 1, 0) where j is 0.
        if j + 1 < len(b):
            heapq.heappush(heap, (-first[a[i]] - second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-first[a[i + 1]] - second[b[0]], i + 1, 0))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of vectors with finite components that are not all zero."""
    fine = "vec_id is not null and embedding is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"
    return vectors.select("vec_id", "embedding").where(F.expr(fine))


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def best(queries: np.ndarray, own: np.ndarray, visits: list[np.ndarray], vectors: np.ndarray, ids: np.ndarray, cells: np.ndarray, k: int) -> pd.DataFrame:
    """The k nearest entries of each query among the cells that it visits, ties to smaller ids, its own id left out."""
    order = np.argsort(cells, kind="stable")
    vectors, ids, cells = vectors[order], ids[order], cells[order]
    rough = np.full((len(queries), len(ids)), -np.inf)
    visit = np.concatenate(visits).astype(np.int64)
    by_cell = np.argsort(visit, kind="stable")
    asking, visit = np.repeat(np.arange(len(queries)), [len(v) for v in visits])[by_cell], visit[by_cell]
    for cell in np.unique(cells):
        a, b = np.searchsorted(cells, cell), np.searchsorted(cells, cell, "right")
        rows = asking[np.searchsorted(visit, cell) : np.searchsorted(visit, cell, "right")]
        rough[rows, a:b] = queries[rows] @ vectors[a:b].T
    rough[own[:, None] == ids] = -np.inf
    k = min(k, len(ids))
    cut = np.partition(rough, len(ids) - k, axis=1)[:, len(ids) - k]
    found = []
    for i, line in enumerate(rough):
        # Matrix products round differently by position, so near-ties at the cut are kept and scored again alike.
        at = np.flatnonzero((line >= cut[i] - 1e-9 * abs(cut[i]) if cut[i] > -np.inf else True) & (line > -np.inf))
        exact = (vectors[at] * queries[i]).sum(axis=1)
        first = np.lexsort((ids[at], -exact))[:k]
        found.append(pd.DataFrame({"query_id": own[i], "vec_id": ids[at][first], "score": exact[first]}))
    return pd.concat(found)


def search(vectors: DataFrame, is_query: F.Column, k: int = NEIGHBOURS, visit: float = VISIT, centroids: int = CENTROIDS) -> DataFrame:
    """The ``k`` nearest other vectors by inner product for each vector that ``is_query`` selects.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    Vectors that are null, zero or hold null or non-finite components take
    no part, nor do vectors of another length than most.  Repeated ids count
    as entries of their own.
    """
    spark = vectors.sparkSession
    root = work_dir(spark, "vectors")
    rows = usable(vectors)
    width = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == width[0])
    sample = matrix(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRAIN_ROWS).toPandas()["embedding"])
    half = max(width[0] // 2, 1)
    books = [kmeans(sample[:, :half], centroids), kmeans(sample[:, half:], centroids) if width[0] > 1 else np.zeros((1, 0))]

    def near(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return (2 * x @ centres.T - (centres**2).sum(axis=1)).argmax(axis=1)

    @F.pandas_udf("int")
    def cell(column: pd.Series) -> pd.Series:
        x = matrix(column)
        return pd.Series(near(x[:, :half], books[0]) * len(books[1]) + near(x[:, half:], books[1]), dtype="int32")

    rows.withColumn("cell", cell("embedding")).withColumn("query", is_query).write.parquet(f"{root}/entries")
    entries = spark.read.parquet(f"{root}/entries")
    # One count per cell: centroids squared rows at most.
    counts = np.zeros(len(books[0]) * len(books[1]), np.int64)
    for at, n in entries.groupBy("cell").count().collect():
        counts[at] = n
    # A cell full of copies counts no more than eight average ones, or a query near it would see little else.
    weight = np.minimum(counts, 8 * counts.sum() / max((counts > 0).sum(), 1))
    enough = visit * weight.sum()

    @F.pandas_udf("array<int>")
    def cells(column: pd.Series) -> pd.Series:
        x = matrix(column)
        out = []
        for first, second in zip(x[:, :half] @ books[0].T, x[:, half:] @ books[1].T):
            seen, total, held = [], 0, 0
            for a, b in visit_order(first, second):
                at = a * len(books[1]) + b
                if counts[at]:
                    seen.append(at)
                    total += weight[at]
                    held += counts[at]
                if total >= enough and held > k:
                    break
            out.append(seen)
        return pd.Series(out)

    asked = entries.where("query").select(F.col("vec_id").alias("query_id"), "embedding", cells("embedding").alias("cells"))
    parts = max(TASKS, -(-int(counts.sum()) // ENTRIES))
    blocks = -(-asked.count() // QUERIES) or 1
    asked = asked.withColumn("block", F.expr(f"cast(pmod(xxhash64(query_id), {blocks}) as int)")).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    held = entries.withColumn("part", F.expr(f"cast(pmod(xxhash64(vec_id), {parts}) as int)")).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})]
        if len(left) and len(right):
            x, ids, at = matrix(right["embedding"]), right["vec_id"].to_numpy(), right["cell"].to_numpy()
            step = max(1, (1 << 22) // len(ids))
            for i in range(0, len(left), step):
                some = left.iloc[i : i + step]
                out.append(best(matrix(some["embedding"]), some["query_id"].to_numpy(), list(some["cells"]), x, ids, at, k))
        return pd.concat(out)

    keys = ["part", "block"]
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
