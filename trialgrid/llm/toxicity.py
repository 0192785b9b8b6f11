"""Toxicity of texts from their nearest labelled examples.

Texts are TF-IDF vectors over the words and word beginnings that tell the labels apart best, each weighing
as much as it goes along with the label.  The labelled examples are held in a block-max inverted index, sent to every task: for each word the examples that use it, in blocks of
neighbouring example numbers with the largest weight of each block.  Texts meet the blocks together, as
matrices; a text skips every block whose upper bound can't beat its k-th neighbour, so the neighbours are exact.
Their votes, weighted by nearness, are calibrated on the examples themselves, each left out of its own vote.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialgrid.llm.arrays import lean
from trialgrid.operators.joins import join_summary, materialize

TERM = re.compile(r"\w+")
# Bounds of what is sent to every task: labelled examples and vocabulary.
MAX_EXAMPLES = 20_000
MAX_TERMS = 1_000
# Examples whose own neighbours calibrate the votes, evenly spaced among all.
MAX_CALIBRATION = 4_000
NEIGHBOURS = 15
BLOCK = 256
# Texts compared with a block at a time.
TEXTS = 512
DIGITS, PLACE_BITS = 100_000, 32


class ExampleIndex:
    """Sparse unit vectors with labels, searchable by cosine."""

    def __init__(self, idf: dict[str, float], examples: list[tuple[int, Counter, int]]):
        self.term_no = {t: i for i, t in enumerate(sorted(idf))}
        self.idf = np.array([idf[t] for t in sorted(idf)])
        vectors = [(key, self.vector(counts), label) for key, counts, label in examples]
        self.base_rate = (sum(label for _, _, label in vectors) + 0.5) / (len(vectors) + 1)
        self.empty: dict[int, list[int]] = {}
        for key, v, label in vectors:
            if not len(v[0]):
                self.empty.setdefault(key, []).append(label)
        vectors = sorted((v for v in vectors if len(v[1][0])), key=lambda v: (v[1][0][np.argmax(v[1][1])], v[0]))
        self.keys = np.array([v[0] for v in vectors], np.int64)
        self.labels = np.array([v[2] for v in vectors], float)
        self.places: dict[int, list[int]] = {}
        for n, key in enumerate(self.keys.tolist()):
            self.places.setdefault(key, []).append(n)
        self.blocks = -(-len(vectors) // BLOCK)
        # Per block: the words its examples use, their weights in each example, and the largest ones.
        self.bounds = np.zeros((len(self.idf), self.blocks), np.float32)
        self.used, self.tables = [], []
        for b in range(self.blocks):
            some = vectors[b * BLOCK:(b + 1) * BLOCK]
            table = np.zeros((len(self.idf), len(some)), np.float32)
            for n, (_, (terms, weights), _) in enumerate(some):
                table[terms, n] = weights
            self.bounds[:, b] = table.max(1)
            self.used.append(np.flatnonzero(self.bounds[:, b]))
            self.tables.append(table[self.used[b]])
        self.levels = np.array([0.0, 1.0])
        self.rates = np.array([self.base_rate, self.base_rate])
        asked = np.unique(np.linspace(0, len(vectors) - 1, MAX_CALIBRATION).astype(int)) if vectors else np.zeros(0, int)
        votes = [self.votes(*self.nearest([vectors[n][1] for n in some], self.keys[some].tolist())) for some in np.split(asked, range(TEXTS, len(asked), TEXTS))]
        self.calibrate(np.concatenate(votes), self.labels[asked])

    def vector(self, counts: Counter) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and weights of the vocabulary's words in a text: (1 + log tf) * idf, of unit length."""
        known = sorted((self.term_no[t], n) for t, n in counts.items() if t in self.term_no)
        terms = np.array([t for t, _ in known], np.int64)
        weights = (1 + np.log(np.array([n for _, n in known], float))) * self.idf[terms]
        return terms, weights / math.sqrt(weights @ weights) if len(terms) else weights

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], keys: list, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """(examples, cosines) of the ``k`` nearest of each vector with a cosine above 0, nearest first.

        Examples of a vector's own key are no neighbours.  Cosines count to five digits, equal ones by the number
        of the example.  Where there are fewer than ``k``, the rest have cosine 0.
        """
        asked = np.zeros((len(vectors), len(self.idf)), np.float32)
        for n, (terms, weights) in enumerate(vectors):
            asked[n, terms] = weights
        own = [(n, at) for n, key in enumerate(keys) for at in self.places.get(key, ())]
        bound = asked @ self.bounds
        # Each neighbour as one number: its cosine, then its place counted from the end.
        best = np.zeros((len(vectors), k), np.int64)
        for b in np.argsort(-bound.sum(0), kind="stable"):
            some = np.flatnonzero(bound[:, b] * DIGITS + 1 > best[:, -1] >> PLACE_BITS)
            table = self.tables[b]
            sums = np.rint(asked[np.ix_(some, self.used[b])] @ table * DIGITS).astype(np.int64)
            for n, at in own:
                if 0 <= at - b * BLOCK < table.shape[1] and bound[n, b] > 0 and (row := np.searchsorted(some, n)) < len(some) and some[row] == n:
                    sums[row, at - b * BLOCK] = 0
            marked = np.where(sums > 0, (sums << PLACE_BITS) + (1 << PLACE_BITS) - 1 - b * BLOCK - np.arange(table.shape[1]), 0)
            best[some] = -np.sort(np.partition(-np.concatenate([best[some], marked], axis=1), k - 1, axis=1)[:, :k], axis=1)
        return np.where(best > 0, (1 << PLACE_BITS) - 1 - (best & (1 << PLACE_BITS) - 1), 0), (best >> PLACE_BITS) / DIGITS

    def votes(self, found: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Share of label 1 among neighbours, each weighing the inverse of its distance 1 - cosine."""
        near = scores / (1.05 - np.minimum(scores, 1))
        total = near.sum(1)
        return np.where(total > 0, (near * self.labels[found]).sum(1) / np.where(total > 0, total, 1), self.base_rate)

    def calibrate(self, votes: np.ndarray, labels: np.ndarray, bins: int = 20) -> None:
        """Toxic share by vote: equal-sized bins, made monotone by pooling neighbours that fall."""
        order = np.argsort(votes, kind="stable")
        pools = [[votes[x].sum(), labels[x].sum(), len(x)] for x in np.array_split(order, bins) if len(x)]
        merged: list[list[float]] = []
        for pool in pools:
            merged.append(pool)
            while len(merged) > 1 and merged[-2][1] / merged[-2][2] >= merged[-1][1] / merged[-1][2]:
                last = merged.pop()
                merged[-1] = [a + b for a, b in zip(merged[-1], last, strict=True)]
        if merged:
            self.levels = np.array([v / n for v, _, n in merged])
            self.rates = np.array([(y + self.base_rate) / (n + 1) for _, y, n in merged])

    def score(self, texts: list[str], keys: list) -> list[tuple[float, list[int]]]:
        """Chance that each text is toxic, and the keys of the examples that say so.

        A text's own label has no say in it, even if the text is one of the examples.
        """
        if not len(self.keys):
            return [(self.base_rate, []) for _ in texts]
        found, scores = self.nearest([self.vector(Counter(terms_of(t, self.term_no))) for t in texts], keys)
        chance = np.interp(self.votes(found, scores), self.levels, self.rates)
        out = []
        for n, key in enumerate(keys):
            if scores[n, 0] > 0:
                out.append((float(chance[n]), self.keys[found[n][scores[n] > 0]].tolist()))
            else:
                labels = [label for k, some in self.empty.items() if k != key for label in some]
                out.append(((sum(labels) + self.base_rate) / (len(labels) + 1), []))
        return out


def terms_of(text: str, wanted) -> list[str]:
    """Each word in ``wanted``, and each word's first four letters with ``~`` if those are: inflected and
    compound words mostly share their beginning."""
    words = TERM.findall(text.lower())
    return [w for w in words if w in wanted] + [b for w in words if (b := w[:4] + "~") in wanted]


def chosen_terms(examples: DataFrame) -> dict[str, float]:
    """The ``MAX_TERMS`` words that point most to toxic examples (``text``, ``toxic``), with their weights.

    The weight is the size of the correlation between using the word at least once and the label.  Words are
    only ranked: how many examples there are, and how many of them are toxic, shuts none out.
    """
    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                words = {*TERM.findall((text or "").lower())}
                seen.update((t, toxic) for t in words | {w[:4] + "~" for w in words})
        yield pa.RecordBatch.from_pylist([{"term": t, "toxic": y, "n": n} for (t, y), n in seen.items()],
                                         pa.schema([("term", pa.string()), ("toxic", pa.int32()), ("n", pa.int64())]))

    total, bad = examples.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    bad, good = bad or 0, total - (bad or 0)
    if not bad or not good:
        return {}
    uses = examples.mapInArrow(used, "term string, toxic int, n long").groupBy("term").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("toxic")).alias("a"))
    a, n = F.col("a").cast("double"), F.col("n").cast("double")
    correlation = (a * good - (n - a) * bad) / F.sqrt(n * (total - n) * float(bad) * good)
    best = uses.where((F.col("n") >= 3) & (F.col("n") < total)).select("term", correlation.alias("weight")).where("weight != 0")
    return {r["term"]: abs(r["weight"]) for r in best.orderBy(F.desc("weight"), "term").limit(MAX_TERMS).collect()}


def build_index(documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ExampleIndex:
    """Learn from ``labels`` (doc_id, toxic); word frequencies come from all ``documents``.

    Beyond ``max_examples`` labelled texts, a hashed sample of about that many is used.  Rows without a
    label or id teach nothing; a document with contradictory labels counts as toxic.
    """
    labels = materialize(labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    share = max_examples / max(1, labels.count())
    if share < 1:
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    examples = materialize(join_summary(documents.select("doc_id", "text"), labels, ["doc_id"]))
    weights = chosen_terms(examples)
    terms = {t: i for i, t in enumerate(weights)}

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, uses = 0, np.zeros(len(terms), np.int64)
        for batch in batches:
            rows += batch.num_rows
            for text in batch.column("text").to_pylist():
                for i in {terms[t] for t in terms_of(text or "", terms)}:
                    uses[i] += 1
        numbers = [-1, *np.flatnonzero(uses).tolist()]
        yield pa.RecordBatch.from_pydict({"i": pa.array(numbers, pa.int32()), "n": pa.array([rows, *uses[numbers[1:]].tolist()], pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [list(Counter(terms_of(t or "", terms)).items()) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "toxic": batch.column("toxic"),
                "terms": pa.array([[t for t, _ in x] for x in held], pa.list_(pa.string())),
                "counts": pa.array([[n for _, n in x] for x in held], pa.list_(pa.int32()))})

    df = dict(documents.select("text").mapInArrow(frequencies, "i int, n long").groupBy("i").agg(F.sum("n")).collect())
    total = df.get(-1, 0)
    idf = {t: weights[t] * (math.log((total + 1) / (df.get(i, 0) + 1)) + 1) for t, i in terms.items()}
    rows = examples.mapInArrow(count, "doc_id long, toxic int, terms array<string>, counts array<int>").collect()
    rows = sorted(rows, key=lambda r: (r["doc_id"], r["terms"], r["counts"]))
    return ExampleIndex(idf, [(r["doc_id"], Counter(dict(zip(r["terms"], r["counts"], strict=True))), r["toxic"]) for r in rows])


def score_toxicity(documents: DataFrame, index: ExampleIndex) -> DataFrame:
    """``documents`` with ``score`` (chance of being toxic) and ``evidence`` (doc_ids of the nearest
    examples, nearest first, without the document itself).  Null and empty texts score as examples without telling words do.  Columns
    that already have these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                some = batch.slice(at, TEXTS)
                found = shared.value.score([t or "" for t in some.column("text").to_pylist()], some.column("doc_id").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [some.column("row"), pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], pa.list_(pa.int64()))],
                    names=["row", "score", "evidence"])

    kept = [c for c in documents.columns if c not in ("score", "evidence")]
    packed = documents.select("doc_id", "text", F.struct(*kept).alias("row"))
    out = packed.mapInArrow(lean(scored), packed.select("row").schema.add("score", "double").add("evidence", T.ArrayType(T.LongType())))
    return out.select(*[F.col("row").getField(c).alias(c) for c in kept], "score", "evidence")


def remainder(divisor: int) -> F.Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor))


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score of every document, learnt from four fifths of the ids; the rest is marked ``held_out``."""
    index = build_index(documents, labels.where(remainder(5) != 0))
    return score_toxicity(documents.select("doc_id", "text"), index).select(
        "doc_id", F.coalesce(remainder(5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
