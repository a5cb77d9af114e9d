"""Nearest vectors by cosine through an inverted multi-index.

Unit vectors are cut in two halves, and each half has its own centroids; a pair
of centroids is a cell.  A query visits cells in the order of the summed
distances of its halves, found with a heap, until they hold the asked share of
the vectors.  Only those are compared with it, exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.llm.storage import stored

#: The centroids are fitted to at most this many vectors, those with the smallest hashes of their ids.
SAMPLE = 20_000
#: Cells are searched in parts of about this many vectors.
PART = 4_000


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector that has a direction: no null, no non-finite number, not all zero."""
    good = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    ok = F.col("embedding").isNotNull() & F.forall("embedding", good) & F.exists("embedding", lambda x: x != 0)
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        "vec_id is not null").where(F.coalesce(ok, F.lit(False)))


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (x * x).sum(1)[:, None] - 2 * x @ centroids.T + (centroids * centroids).sum(1)


def fit_centroids(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of the rows of x by Lloyd's method, begun at k spread rows."""
    centroids = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)].copy()
    for _ in range(rounds):
        near = _distances(x, centroids).argmin(axis=1)
        for c in range(len(centroids)):
            if (own := near == c).any():
                centroids[c] = x[own].mean(axis=0)
    return centroids


def cells_by_distance(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs (i, j) in the order of first[i] + second[j]."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, seen = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]), int(b[j])
        for p, q in ((i + 1, j), (i, j + 1)):
            if p < len(a) and q < len(b) and (p, q) not in seen:
                seen.add((p, q))
                heapq.heappush(heap, (first[a[p]] + second[b[q]], p, q))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, visit: float = 0.75, centroids: int = 16) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k nearest vectors other than itself.

    Both tables need vec_id and embedding, all of one length; other columns are
    ignored, as are rows that ``usable`` leaves out.  ``visit`` is the share of
    distinct vectors that a query is compared with.  Equal vectors are kept once
    with their k + 1 smallest ids, which is all a query can return of them.
    Ties go to the smaller id; a repeated row counts once.
    """
    spark = vectors.sparkSession
    schema = "query_id long, rank int, vec_id long, score double"
    by_vector = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = (usable(vectors).distinct().withColumn("n", F.row_number().over(by_vector)).where(F.col("n") <= k + 1)
                .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    distinct = stored(distinct, "distinct-vectors")
    sample = distinct.orderBy(F.xxhash64(F.get("ids", F.lit(0)))).limit(SAMPLE).select("embedding").toPandas()
    if sample.empty:
        return spark.createDataFrame([], schema)
    x = _unit(np.stack(sample["embedding"].to_numpy()))
    half = x.shape[1] // 2
    books = [fit_centroids(x[:, :half], centroids), fit_centroids(x[:, half:], centroids)]

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                u = _unit(np.stack(b["embedding"].to_numpy()))
                i, j = (_distances(h, book).argmin(axis=1) for h, book in zip((u[:, :half], u[:, half:]), books))
                yield b.assign(cell=i * len(books[1]) + j)

    index = stored(distinct.mapInPandas(placed, "embedding array<double>, ids array<long>, cell int"), "multi-index")
    sizes = {r["cell"]: r["count"] for r in index.groupBy("cell").count().collect()}  # one number for each cell
    parts = {cell: -(-n // PART) for cell, n in sizes.items()}
    enough = visit * sum(sizes.values())

    def routed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for query_id, vector in zip(b["vec_id"], b["embedding"]):
                u, held = _unit(np.asarray(vector)[None]), 0
                near = [_distances(h, book)[0] for h, book in zip((u[:, :half], u[:, half:]), books)]
                for i, j in cells_by_distance(*near):
                    cell = i * len(books[1]) + j
                    if cell in sizes:
                        out += [(query_id, vector, cell, part) for part in range(parts[cell])]
                        held += sizes[cell]
                        if held >= max(enough, k + 1):
                            break
            yield pd.DataFrame(out, columns=["query_id", "query", "cell", "part"])

    def compared(those: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(those) and len(own):
            v = np.stack(own["embedding"].to_numpy())
            norms = np.sqrt((v * v).sum(axis=1))
            for query_id, q in zip(those["query_id"], those["query"]):
                score = (v * q).sum(axis=1) / (norms * np.sqrt((q * q).sum()))
                edge = np.partition(score, -(k + 1))[-(k + 1)] if len(score) > k + 1 else -np.inf
                hits = [(-score[p], i) for p in np.flatnonzero(score >= edge) for i in own["ids"].iat[p] if i != query_id]
                found += [(query_id, i, -s) for s, i in sorted(hits)[:k]]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    split = index.withColumn("part", F.pmod(F.xxhash64("embedding"), F.get(F.array(
        *[F.lit(parts.get(c, 1)) for c in range(len(books[0]) * len(books[1]))]), F.col("cell"))).cast("int"))
    asked = usable(queries).dropDuplicates(["vec_id"]).repartition(spark.sparkContext.defaultParallelism, "vec_id")
    routes = asked.mapInPandas(routed, "query_id long, query array<double>, cell int, part int")
    hits = routes.groupBy("cell", "part").cogroup(split.groupBy("cell", "part")).applyInPandas(
        compared, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
