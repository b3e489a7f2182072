"""Exact nearest vectors by inner product with the threshold algorithm.

Vectors lie in blocks. In each block every dimension has its list of values
in order. A query walks all lists from their best end, scores each vector it
meets in full, and stops when no vector further down can beat its k-th score.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanrisk.llm import texts


class SortedLists:
    """The vectors of one block with each dimension's rows in ascending order of value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.rows = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.rows, axis=0)

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors but the query's own; of equal scores the smaller ids."""
        n = len(self.ids)
        used = np.flatnonzero(query)
        rising = query[used] < 0
        met = np.zeros(n, bool)
        depth = min(n, max(k, n // 64))
        while True:
            ends = np.where(rising, depth - 1, n - depth)
            met[self.rows[:depth, used[rising]]] = True
            met[self.rows[n - depth :, used[~rising]]] = True
            if depth == n or not len(used):
                met[:] = True
            rows = np.flatnonzero(met & (self.ids != query_id))
            scores = self.vectors[rows] @ query
            best = np.argsort(-scores, kind="stable")[:k]
            bound = self.values[ends, used] @ query[used]
            if met.all() or len(best) == k and scores[best[-1]] > bound:
                return self.ids[rows[best]], scores[best]
            depth = min(n, 4 * depth)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows of one array, padded with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def top_k(
    vectors: DataFrame, is_query, id_col: str = "vec_id", vector: str = "embedding", k: int = 10,
    scale: int = 1024, block: int = 8192,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` best other vectors for each row where ``is_query`` holds.

    Components become ``floor(scale * x)`` and the score is their integer inner product; of equal scores the
    smaller id ranks first. Null vectors, vectors with a null or non-finite component and rows without an id take
    no part; missing components of shorter vectors count as 0.

    Vectors and queries are dealt into blocks of about ``block`` rows, and each pair of blocks is one group, so
    a task never holds more than two blocks.
    """
    x = F.col(vector)
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < math.inf))
    scaled = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long"))
    rows = vectors.where(x.isNotNull() & whole & F.col(id_col).isNotNull())
    rows = texts.stored(rows.select(F.col(id_col).cast("long").alias("id"), scaled.alias("x"), F.coalesce(is_query, F.lit(False)).alias("q")), "vectors")
    n, queries = rows.agg(F.count("*"), F.count_if("q")).first()
    across, down = max(1, math.ceil(n / block)), max(1, math.ceil(queries / block))
    dealt = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    candidates = rows.select("id", "x", dealt(across).alias("i"), F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("j"))
    asking = rows.where("q").select("id", "x", F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("i"), dealt(down).alias("j"))

    def search(candidates: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(asking):
            width = max(asking.x.map(len).max(), candidates.x.map(len).max())
            vectors, queries = _matrix(candidates.x, width), _matrix(asking.x, width)
            if float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * width < 2**53:
                vectors, queries = vectors.astype(float), queries.astype(float)
            lists = SortedLists(candidates.id.to_numpy(), vectors)
            for query_id, query in zip(asking.id, queries):
                ids, scores = lists.top(query_id, query, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores.astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    best = candidates.groupBy("i", "j").cogroup(asking.groupBy("i", "j")).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one."""
    return top_k(texts.read(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
