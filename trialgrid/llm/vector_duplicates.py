"""Vectors that point almost the same way, found through product quantisation.

Vectors of unit length are filed under their nearest coarse centroid, in blocks of a few thousand.  What is
left after subtracting it is coded part by part with small codebooks.  Two blocks are compared if one has a
vector that can have a neighbour in the other's list: centroid distances bound how far a vector is from the
region of each list.  There, tables of distances between its parts and the code words give distances to all
coded vectors at once; those that can be near enough, given how exactly each was coded, are compared by
their true cosine.  The centroids and code words are learnt from a bounded sample; because both bounds hold
for any centroids, no link is lost, however densely vectors lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialgrid.llm import blocks
from trialgrid.operators.graph import connected_components
from trialgrid.operators.joins import join_summary, materialize

# Bounds of the sample that centroids are learnt from, and of the lists, whose centroids every task gets.
SAMPLE_ROWS = 10_000
SAMPLE_PER_LIST = 8
MAX_LISTS = 5_000
# Vectors per list, about; lists that outgrow a block are held in several.
LIST_ROWS = blocks.BLOCK_ROWS // 2
PARTS = 4
CODE_WORDS = 256


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all rows of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T), 0)


def centroids(rows: np.ndarray, k: int, turns: int = 8) -> np.ndarray:
    """k-means from evenly spaced rows; a centroid without rows stays where it is."""
    centres = rows[np.linspace(0, len(rows) - 1, min(k, len(rows))).astype(int)].copy()
    for _ in range(turns):
        home = distances(rows, centres).argmin(1)
        counts = np.bincount(home, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, home, rows)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


@dataclass
class Quantiser:
    """Coarse centroids and, per part of the dimensions, code words for what they leave."""

    centres: np.ndarray
    parts: list[np.ndarray]
    words: list[np.ndarray]

    @classmethod
    def learn(cls, sample: np.ndarray, lists: int) -> Quantiser:
        centres = centroids(sample, lists)
        rest = sample - centres[distances(sample, centres).argmin(1)]
        parts = np.array_split(np.arange(sample.shape[1]), min(PARTS, sample.shape[1]))
        return cls(centres, parts, [centroids(rest[:, p], CODE_WORDS) for p in parts])

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Code words of residuals, and how far each residual is from what its code words say."""
        near = [distances(rest[:, p], w) for p, w in zip(self.parts, self.words, strict=True)]
        codes = np.stack([d.argmin(1) for d in near], 1)
        return codes, np.sqrt(sum(d.min(1) for d in near))

    def reachable(self, rows: np.ndarray, home: int, radius: float) -> np.ndarray:
        """Per row of list ``home`` and per list, whether that list can hold a vector within ``radius``.

        A vector in another list is beyond the plane halfway between the two centroids, so the row is at
        least as far from it as from that plane.
        """
        to = distances(rows, self.centres)
        apart = np.sqrt(distances(self.centres[home:home + 1], self.centres))[0]
        apart[home] = 0
        return to - to[:, home:home + 1] <= 2 * apart * radius + 1e-9


def local_links(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position that links lead to, for positions 0 .. count - 1."""
    label = np.arange(count)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def linked_vectors(vectors: DataFrame, cosine: float, list_rows: int = LIST_ROWS) -> DataFrame:
    """Links among unit vectors (vec_id, copies, vector): ``vec_id``, ``links`` and ``other``.

    ``links`` sums the copies of linked vectors met in one comparison of two blocks; ``other`` is a vector
    linked with ``vec_id`` over any number of steps, and these pairs connect all that links connect.
    """
    count = vectors.count()
    lists = min(MAX_LISTS, max(1, -(-count // list_rows)))
    sample_rows = max(SAMPLE_ROWS, SAMPLE_PER_LIST * lists)
    share = min(1.0, sample_rows / max(count, 1))
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) <= int(share * 1_000_000)).orderBy("vec_id").select("vector").limit(2 * sample_rows).collect()
    if not sample:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("links"), F.col("vec_id").alias("other"))
    quantiser = Quantiser.learn(np.array([r[0] for r in sample]), lists)
    radius = float(np.sqrt(2 - 2 * cosine))

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                home = distances(np.array(batch.column("vector").to_pylist()), quantiser.centres).argmin(1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home, pa.int64())], names=[*batch.schema.names, "list"])

    filed_rows = materialize(vectors.mapInArrow(filed, "vec_id long, copies long, vector array<double>, list long"))
    sizes = filed_rows.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / F.lit(blocks.BLOCK_ROWS)).alias("parts"))
    held = join_summary(filed_rows, sizes, ["list"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts")).drop("parts")

    def reaching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in blocks.rows_of(batches):
            rows, reach = blocks.matrix(row["vector"], row["n"]), np.zeros(len(quantiser.centres), bool)
            for begin in range(0, len(rows), 256):
                reach |= quantiser.reachable(rows[begin:begin + 256], row["list"], radius).any(0)
            yield pa.RecordBatch.from_pydict({k: [v] for k, v in row.items()} | {"reach": pa.array([np.flatnonzero(reach)], pa.list_(pa.int64()))})

    held = materialize(blocks.pack(held, ["list", "part"]).mapInArrow(
        reaching, "list long, part long, n long, vec_id binary, copies binary, vector binary, reach array<long>"))

    # Every two blocks meet once; which of them comes first is even, so that all tasks get similar work.  Tasks read
    # the blocks from the table: shuffled, each would be stored once for every block it meets.
    side = lambda x: held.select(*[F.col(c).alias(f"{x}_{c}") for c in held.columns])
    key = lambda x: F.struct(F.col(f"{x}_list").alias("list"), F.col(f"{x}_part").alias("part"))
    even = F.xxhash64("a_list", "a_part").bitwiseXOR(F.xxhash64("b_list", "b_part")).bitwiseAND(F.lit(1)) == 0
    once = (key("a") == key("b")) | ((key("a") < key("b")) == even)
    pairs = side("a").hint("shuffle_replicate_nl").join(side("b").drop("b_reach"), F.array_contains("a_reach", F.col("b_list")) & once).drop("a_reach")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in blocks.rows_of(batches):
            (a_ids, a_copies, a_rows), (b_ids, b_copies, b_rows) = (
                (blocks.longs(row[f"{x}_vec_id"]), blocks.longs(row[f"{x}_copies"]), blocks.matrix(row[f"{x}_vector"], row[f"{x}_n"])) for x in "ab")
            a_list, b_list = row["a_list"], row["b_list"]
            same = (a_list, row["a_part"]) == (b_list, row["b_part"])
            if a_list != b_list:
                a_near = np.flatnonzero(quantiser.reachable(a_rows, a_list, radius)[:, b_list])
                b_near = np.flatnonzero(quantiser.reachable(b_rows, b_list, radius)[:, a_list])
                a_ids, a_copies, a_rows = a_ids[a_near], a_copies[a_near], a_rows[a_near]
                b_ids, b_copies, b_rows = b_ids[b_near], b_copies[b_near], b_rows[b_near]
            if not len(a_ids) or not len(b_ids):
                continue
            centre = quantiser.centres[b_list]
            codes, errors = quantiser.encode(b_rows - centre)
            reach = ((radius + errors + 1e-6) ** 2).astype(np.float32)
            a_links, b_links = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
            both, place = np.unique(np.concatenate([a_ids, b_ids]), return_inverse=True)
            label = every = np.arange(len(both))
            for begin in range(0, len(a_ids), 256):
                some = a_rows[begin:begin + 256]
                far = np.zeros((len(some), len(b_ids)), np.float32)
                for j, (p, words) in enumerate(zip(quantiser.parts, quantiser.words, strict=True)):
                    far += distances((some - centre)[:, p], words).astype(np.float32).take(codes[:, j], axis=1)
                a, b = np.nonzero(far <= reach)
                if same:
                    a, b = a[begin + a < b], b[begin + a < b]
                # Among many near vectors, one matrix product costs less than their single cosines.
                cosines = (some @ b_rows.T)[a, b] if 64 * len(a) > far.size else np.einsum("ij,ij->i", some[a], b_rows[b])
                near = cosines >= cosine - 1e-15
                a, b = a[near] + begin, b[near]
                a_links += np.bincount(a, b_copies[b], len(a_ids)).astype(np.int64)
                b_links += np.bincount(b, a_copies[a], len(b_ids)).astype(np.int64)
                if len(a):
                    label = local_links(len(both), np.append(place[a], every), np.append(place[len(a_ids) + b], label))
            total = np.zeros(len(both), np.int64)
            total[place[:len(a_ids)]] += a_links
            total[place[len(a_ids):]] += b_links
            told = np.flatnonzero((total > 0) | (label != every))
            yield pa.RecordBatch.from_pydict({"vec_id": both[told], "links": total[told], "other": both[label[told]]})

    return pairs.mapInArrow(compare, "vec_id long, links long, other long")


def vector_duplicate_groups(embeddings: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Per row of ``embeddings`` (vec_id, embedding): ``n_links``, ``component_id``, ``kept``.

    Vectors are linked if their cosine in double precision is at least ``cosine``.  Null and zero vectors
    and those with null or non-finite components link with nothing; vectors only link with others of
    their length.  Equal vectors are compared once and counted as often as they occur.
    """
    doubles = F.transform("embedding", lambda x: x.cast("double"))
    rows = embeddings.where(blocks.usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", doubles.alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    unit = rows.withColumn("norm", norm).where("norm > 0").select("vec_id", F.transform("vector", lambda x: x / F.col("norm")).alias("vector"))
    # Two hashes stand for a vector, so that only ids and hashes are shuffled to find equal ones.
    rows = materialize(unit.select("*", F.monotonically_increasing_id().alias("row"), F.xxhash64("vector").alias("h"), F.xxhash64(F.lit(1), "vector").alias("g")))
    equal = materialize(rows.groupBy("h", "g").agg(F.min(F.struct("vec_id", "row")).alias("first"), F.count(F.lit(1)).alias("copies")))
    members = materialize(rows.select("vec_id", "h", "g").join(equal, ["h", "g"]).select("vec_id", F.col("first.vec_id").alias("first"), "copies"))
    distinct = materialize(join_summary(rows.select("row", "vector"), equal.select("first.row", F.col("first.vec_id").alias("first"), "copies"), ["row"]))
    found = None
    for (dims,) in distinct.select(F.size("vector")).distinct().collect():
        one = linked_vectors(distinct.where(F.size("vector") == dims).select(F.col("first").alias("vec_id"), "copies", "vector"), cosine)
        found = one if found is None else found.union(one)
    if found is None:
        return embeddings.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = materialize(found)
    edges = found.where("vec_id != other").select(F.col("vec_id").alias("src"), F.col("other").alias("dst"))
    groups = connected_components(distinct.select(F.col("first").alias("node")), edges).select(F.col("node").alias("first"), "component")
    links = found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links"))
    per_vector = groups.join(links, "first", "left")
    per_row = join_summary(members, per_vector, ["first"]).select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component")
    component = F.coalesce("component", "vec_id")
    return embeddings.select("vec_id").join(per_row, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
