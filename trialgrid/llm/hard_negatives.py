"""Hard negatives for contrastive training: rows of another label almost as close to an anchor as its positives.

Vectors are cut into segments that are summed up by their mean and deviation.  Over a segment of length n, the
inner product of two vectors is n times the product of their means, give or take n times the product of their
deviations.  These bounds rule out most vectors from one segment, more from four, and more from sixteen; only
what is left is scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialgrid.llm import blocks
from trialgrid.operators.joins import materialize

LEVELS = (1, 4, 16)
# Anchors compared with a block at a time, and vectors of a block.
ANCHOR_ROWS = 2048
BLOCK_ROWS = 8192
# Below this many candidates full scores cost less than further bounds.
FEW = 64


def summaries(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per level, the segments' means and deviations, both times the root of the segment's length."""
    out = []
    for level in LEVELS:
        cuts = np.linspace(0, vectors.shape[1], min(level, vectors.shape[1]) + 1).astype(int)
        size = np.diff(cuts)
        mean = np.add.reduceat(vectors, cuts[:-1], axis=1) / size
        away = np.add.reduceat((vectors - np.repeat(mean, size, axis=1)) ** 2, cuts[:-1], axis=1)
        out.append((mean * np.sqrt(size), np.sqrt(away)))
    return out


def narrowed(rows: np.ndarray, fits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``rows`` that fit, or all of them if more than a quarter do: taking those out of a matrix would cost more
    than comparing every row."""
    few = 4 * np.count_nonzero(fits) <= len(rows)
    return (rows[fits], fits[fits]) if few else (rows, fits)


class Block:
    """Vectors with labels and segment summaries; of rows with equal ids, the smallest takes part."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.lexsort([*vectors.T[::-1], labels, ids]) if len(np.unique(ids)) < len(ids) else np.argsort(ids)
        order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.levels = summaries(self.vectors)
        self.exact = self.vectors if np.abs(vectors).max() ** 2 * vectors.shape[1] < 2**53 else self.vectors.astype(np.int64)

    def best(self, query: "Block", n: int, wanted: np.ndarray, k: int, ranges: list[tuple[float, float]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each of ``ranges``, positions and scores of the ``k`` ``wanted`` vectors that score highest with the
        ``n``-th of ``query`` from its low to its high end; ties go to the smaller id.

        A range with a higher low end must not have a lower high end.  All ranges share one set of scores.
        """
        (low, high), top = min(ranges), max(high for _, high in ranges)
        rows, fits = np.arange(len(self.ids)), wanted & (self.ids != query.ids[n])
        of = lambda values: values if len(rows) == len(values) else values[rows]
        for (mean, away), (query_mean, query_away) in zip(self.levels, query.levels, strict=True):
            rows, fits = narrowed(rows, fits)
            if len(rows) <= FEW:
                break
            middle, spread = of(mean) @ query_mean[n], of(away) @ query_away[n]
            spread += 1e-9 * (np.abs(middle) + spread) + 1e-3
            least, most = middle - spread, middle + spread
            sure = least[fits & (least >= low) & (most <= high)]
            floor = max(low, np.partition(sure, -k)[-k]) if len(sure) >= k else low
            fits = fits & (most >= floor) & (least <= top)
        rows, fits = narrowed(rows, fits)
        scores = of(self.exact) @ query.exact[n].astype(self.exact.dtype)
        out = []
        for low, high in ranges:
            inside = np.flatnonzero(fits & (scores >= low) & (scores <= high))
            first = inside[np.lexsort((inside, -scores[inside]))[:k]]
            out.append((rows[first], scores[first]))
        return out


def block_of(row: dict, prefix: str = "") -> Block:
    return Block(blocks.longs(row[f"{prefix}vec_id"]), blocks.longs(row[f"{prefix}label"]), blocks.matrix(row[f"{prefix}vector"], row[f"{prefix}n"]))


def nearest_of_label(row: dict, k: int) -> dict:
    """The ``k`` best of a block for each anchor, among other rows of its label."""
    held, anchors = block_of(row), block_of(row, "a_")
    found = []
    for n, (anchor, label) in enumerate(zip(anchors.ids, anchors.labels, strict=True)):
        at, scores = held.best(anchors, n, held.labels == label, k, [(-np.inf, np.inf)])[0]
        found += [(anchor, held.ids[i], s) for i, s in zip(at, scores, strict=True)]
    return {name: pa.array([int(x) for x in values], pa.int64()) for name, values in zip(
        ("anchor_id", "positive_id", "positive_score"), zip(*found, strict=True) if found else ((), (), ()), strict=True)}


def negatives_below(row: dict, k: int, percent: int) -> dict:
    """The ``k`` best of a block for each anchor and positive, among rows of other labels that score from
    ``percent`` % of the positive up to as much."""
    held, anchors = block_of(row), block_of(row, "a_")
    asked: dict[int, list[tuple[int, int]]] = {}
    for anchor, positive, score in zip(*[blocks.longs(row[c]).tolist() for c in ("anchor_id", "positive_id", "positive_score")], strict=True):
        if -(-percent * score // 100) <= score:
            asked.setdefault(anchor, []).append((positive, score))
    found = []
    for anchor, positives in asked.items():
        n = int(np.searchsorted(anchors.ids, anchor))
        best = held.best(anchors, n, held.labels != anchors.labels[n], k, [(-(-percent * score // 100), score) for _, score in positives])
        found += [(anchor, positive, score, held.ids[i], s) for (positive, score), (at, scores) in zip(positives, best, strict=True) for i, s in zip(at, scores, strict=True)]
    return {name: pa.array([int(x) for x in values], pa.int64()) for name, values in zip(
        ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"), zip(*found, strict=True) if found else ((),) * 5, strict=True)}


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """Hard negatives of every anchor and positive among ``vectors`` (vec_id, label, vector of integral doubles).

    An anchor's positives are the other rows of its label with the highest inner products.  The negatives of a
    positive are the rows of other labels with the highest inner products from ``percent`` % of the positive's
    up to as much.  Ties go to the smaller vec_id.  Vectors only meet others of their length; of rows that share
    a vec_id, the one with the smallest label and vector takes part.  Inner products must fit in a long.
    """
    vectors = materialize(vectors.withColumn("dims", F.size("vector")))
    deal = lambda number, rows: F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-number // rows))).cast("long"))
    held = materialize(blocks.pack(vectors.withColumn("block", deal(vectors.count(), BLOCK_ROWS)), ["dims", "block"]))
    anchors = vectors.where(is_anchor)
    asked = anchors.count()
    group = deal(asked, ANCHOR_ROWS)
    packed = blocks.pack(anchors.withColumn("ask", group), ["dims", "ask"])
    packed = materialize(packed.select("dims", "ask", *[F.col(c).alias(f"a_{c}") for c in ("n", "vec_id", "label", "vector")]))
    groups = F.sequence(F.lit(0).cast("long"), F.lit(max(1, -(-asked // ANCHOR_ROWS)) - 1).cast("long"))

    def meet(questions: DataFrame, answer, schema: str) -> DataFrame:
        """Every block with every group of anchors, each meeting in a task of its own."""
        def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in blocks.rows_of(batches):
                yield pa.RecordBatch.from_pydict(answer(row))

        pairs = held.withColumn("ask", F.explode(groups)).join(questions, ["dims", "ask"])
        return pairs.repartition("dims", "block", "ask").mapInArrow(answers, schema)

    def best(rows: DataFrame, keys: list[str], score: str, key: str, k: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), key))
        return rows.withColumn("rank", rank).where(F.col("rank") <= k)

    near = meet(packed, lambda row: nearest_of_label(row, positives), "anchor_id long, positive_id long, positive_score long")
    near = materialize(best(near, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"))
    limits = near.join(anchors.select(F.col("vec_id").alias("anchor_id"), "dims", group.alias("ask")).distinct(), "anchor_id")
    questions = materialize(packed.join(blocks.pack(limits, ["dims", "ask"]).drop("n"), ["dims", "ask"]))
    found = meet(questions, lambda row: negatives_below(row, negatives, percent),
                 "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mine_embeddings(embeddings: DataFrame, every: int = 100, scale: int = 256) -> DataFrame:
    """Hard negatives for each vector whose id ``every`` divides; components become floor(``scale`` * x).

    Every seventh id counts under the next of the ten labels, as if labelled wrongly: training must stand some
    noise, and so must the search.  Rows without an id, label or vector, and those with null or non-finite
    components, take no part.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).cast("long")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = blocks.usable("embedding") & F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    return mine(embeddings.where(usable).select("vec_id", label.alias("label"), whole.alias("vector")), F.col("vec_id") % every == 0)
