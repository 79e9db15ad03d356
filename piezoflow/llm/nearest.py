"""Exact top-k search by inner product with multi-resolution segment statistics.

A vector is cut into segments. The means and deviations of two vectors' segments
bound their distance from below, so the inner product from above. Coarse segments
rule out most candidates, finer ones more, and only the rest are compared exactly.
Queries and candidates meet in blocks of bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from piezoflow.llm.workers import ship_package
from piezoflow.session import materialize

SEGMENTS = (4, 16, 32)
LARGEST_BLOCK = 16384  # candidates
SMALLEST_BLOCK = 256
QUERY_BLOCK = 2048
SCALE = 1024


def segment_statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Scaled segment means and deviations; products of two rows bound the
    inner product of the two vectors from above."""
    length = -(-x.shape[1] // segments)
    padded = np.zeros((len(x), length * segments))
    padded[:, :x.shape[1]] = x
    parts = padded.reshape(len(x), segments, length)
    return np.sqrt(length) * np.concatenate([parts.mean(2), parts.std(2)], axis=1)


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """Yield (query position, vector positions, scores) of the k best in a block.

    ``ids`` ascend, so equal scores go to the smaller id. A query never finds
    vectors of its own id.
    """
    levels = [s for s in SEGMENTS if s < vectors.shape[1]]
    bound = (segment_statistics(queries, levels[0]) @ segment_statistics(vectors, levels[0]).T if levels
             else queries @ vectors.T)
    own = query_ids[:, None] == ids[None, :]
    bound[own] = -np.inf
    enough = min(k + 1, len(ids))
    likely = np.argpartition(-bound, enough - 1, axis=1)[:, :enough]
    scores = np.einsum("qd,qkd->qk", queries, vectors[likely])
    scores[np.take_along_axis(own, likely, 1)] = -np.inf
    # The k-th best of some candidates: what is bounded below it cannot be among the k best.
    reached = np.sort(scores, axis=1)[:, -k] if enough >= k else np.full(len(queries), -np.inf)
    slack = 1e-6 * (1 + np.abs(reached))
    alive = (bound >= (reached - slack)[:, None]) & ~own
    for segments in levels[1:]:
        kept = alive.any(0)
        finer = segment_statistics(queries, segments) @ segment_statistics(vectors[kept], segments).T
        alive[:, kept] &= finer >= (reached - slack)[:, None]
    kept = np.flatnonzero(alive.any(0))
    exact = queries @ vectors[kept].T  # whole numbers below 2**53, so exact
    for q in range(len(queries)):
        mine = np.flatnonzero(alive[q, kept])
        best = mine[np.argsort(-exact[q, mine], kind="stable")[:k]]
        yield q, kept[best], exact[q, best]


def whole_vectors(rows: DataFrame, id_column: str, vector: str, scale: int = SCALE) -> DataFrame:
    """``id`` and ``v``, each component as floor(scale * x); incomplete vectors are left out."""
    number = lambda x: x.cast("double")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(number(x)) < float("inf"), F.lit(False)) & ~F.isnan(number(x)))
    return (rows.where(F.col(vector).isNotNull() & finite)
            .select(F.col(id_column).cast("long").alias("id"),
                    F.transform(vector, lambda x: F.floor(number(x) * scale).cast("double")).alias("v")))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` vectors of largest inner product with each query.

    ``vectors`` has ``id`` and ``v``, whole numbers; ``is_query`` picks the queries.
    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``; ties go to the
    smaller id. A query is not compared with rows of its own id. Repeated rows
    count once each as candidates and together as one query. Shorter vectors are filled up with zeros. Without queries or
    other vectors there are no rows.
    """
    spark = vectors.sparkSession
    vectors = materialize(vectors, "vectors")
    n, n_queries = vectors.count(), vectors.where(is_query).count()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(1, min(math.ceil(n / SMALLEST_BLOCK), max(tasks, math.ceil(n / LARGEST_BLOCK))))
    query_blocks = max(1, math.ceil(n_queries / QUERY_BLOCK))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n: F.pmod(F.xxhash64("id", "v"), F.lit(n)).cast("int")
    candidates = vectors.select("id", "v", block(blocks).alias("block"), each(query_blocks).alias("query_block"))
    queries = vectors.where(is_query).distinct().select("id", "v", block(query_blocks).alias("query_block"), each(blocks).alias("block"))

    def matrix(rows: pd.Series, width: int) -> np.ndarray:
        out = np.zeros((len(rows), width))
        for i, v in enumerate(rows):
            out[i, :len(v)] = v
        return out

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"query_id": [], "id": [], "score": []}).astype("int64")
        if not len(asked) or not len(held):
            return none
        held = held.sort_values("id", kind="stable")
        width = max(max(map(len, asked["v"])), max(map(len, held["v"])), 1)
        ids, query_ids = held["id"].to_numpy(), asked["id"].to_numpy()
        found = [pd.DataFrame({"query_id": query_ids[q], "id": ids[at], "score": scores.astype("int64")})
                 for q, at, scores in search(matrix(asked["v"], width), query_ids, matrix(held["v"], width), ids, k)]
        return pd.concat(found) if found else none

    keys = ["block", "query_block"]
    best = (queries.groupBy(*keys).cogroup(candidates.groupBy(*keys))
            .applyInPandas(compare, "query_id long, id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    ship_package(spark)
    vectors = whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding")
    return top_k(vectors, F.col("id") % 100 == 0).withColumnRenamed("id", "vec_id")
