"""Exact search for the highest inner products by Fagin's threshold algorithm.

Vectors are dealt into blocks.  In each block every dimension has a list of the vectors sorted by that
component.  A query reads all lists from their better ends, scores every vector it meets in full, and
stops when its k-th score beats the threshold: the score a vector would have with the last component read
from each list, which no unread vector can exceed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialgrid.llm import blocks
from trialgrid.operators.joins import materialize

QUERY_ROWS = 1024


class SortedLists:
    """The per-dimension lists of a block; ties everywhere go to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.rising = np.argsort(self.vectors, axis=0, kind="stable")

    def top(self, query: np.ndarray, k: int, without: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the ``k`` best, other than the vector whose id is ``without``."""
        n, dims = self.vectors.shape
        lists = np.where(query >= 0, self.rising[::-1], self.rising)
        wanted = query != 0
        met = np.zeros(n, bool)
        depth, step = 0, max(1, n // 64)
        best, scores = np.zeros(0, np.int64), np.zeros(0, self.vectors.dtype)
        while depth < n:
            reach = min(n, depth + step)
            fresh = np.zeros(n, bool)
            fresh[lists[depth:reach, wanted] if wanted.any() else np.arange(n)] = True
            fresh &= ~met
            met |= fresh
            new = np.flatnonzero(fresh & (self.ids != without))
            best = np.concatenate([best, new])
            scores = np.concatenate([scores, self.vectors[new] @ query])
            first = np.lexsort((best, -scores))[:k]
            best, scores = best[first], scores[first]
            threshold = self.vectors[lists[reach - 1], np.arange(dims)] @ query
            if met.all() or len(best) == k and scores[-1] > threshold:
                break
            depth, step = reach, step * 2
        return best, scores


def search(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, vector of integral doubles) that score highest for each query.

    ``is_query`` picks the queries among the rows.  Vectors only meet others of their length.  A row does
    not meet rows of its own id.  Returns query_id, rank, vec_id, score; ties go to the smaller vec_id.
    """
    vectors = materialize(vectors.withColumn("dims", F.size("vector")))
    count = vectors.count()
    deal = lambda rows: F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-count // rows))))
    held = materialize(blocks.pack(vectors.withColumn("block", deal(blocks.BLOCK_ROWS)), ["dims", "block"]))
    queries = vectors.where(is_query)
    asked = queries.count()
    groups = max(1, -(-asked // QUERY_ROWS))
    queries = materialize(blocks.pack(queries.withColumn("ask", F.pmod(F.xxhash64("vec_id"), F.lit(groups))), ["dims", "ask"])
                          .select("dims", "ask", F.col("n").alias("q_n"), F.col("vec_id").alias("q_ids"), F.col("vector").alias("q_vectors")))
    pairs = held.withColumn("ask", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))).join(queries, ["dims", "ask"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in blocks.rows_of(batches):
            held, asked = blocks.matrix(row["vector"], row["n"]), blocks.matrix(row["q_vectors"], row["q_n"])
            if np.abs(held).max() * np.abs(asked).max() * row["dims"] >= 2**53:  # sums of doubles may round
                held, asked = held.astype(np.int64), asked.astype(np.int64)
            lists = SortedLists(blocks.longs(row["vec_id"]), held)
            found = [(q, *lists.top(v, k, q)) for q, v in zip(blocks.longs(row["q_ids"]).tolist(), asked, strict=True)]
            yield pa.RecordBatch.from_pydict({
                "query_id": np.repeat(np.array([q for q, _, _ in found], np.int64), [len(b) for _, b, _ in found]),
                "vec_id": lists.ids[np.concatenate([b for _, b, _ in found])],
                "score": np.concatenate([s for _, _, s in found]).astype(np.int64)})

    found = pairs.repartition(F.col("block"), F.col("ask")).mapInArrow(answer, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_embeddings(embeddings: DataFrame, every: int = 100, scale: int = 1024) -> DataFrame:
    """For each vector whose id ``every`` divides, the 10 others with the highest integer inner product.

    Components become floor(``scale`` * x).  Null vectors and those with null or non-finite components
    take no part.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    vectors = embeddings.where(blocks.usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", whole.alias("vector"))
    return search(vectors, F.col("vec_id") % every == 0)
