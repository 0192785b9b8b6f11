"""Documents whose word shingles are nearly the same, linked into groups.

Every document has a MinHash signature: per coordinate, the smallest scrambled hash of its shingles.  Two
documents agree in a coordinate with a chance equal to the Jaccard similarity of their sets, so similar
ones agree in at least ``least_matches`` of ``COORDINATES``.  Documents are posted under their coordinate-value
pairs; by the prefix rule, two of them with that many agreements meet under one of the rarest
``COORDINATES - matches + 1`` pairs of each, so common passages bring nobody together.  Documents that meet
form candidate groups.  Inside a group the short posting lists of a document are merged to find its partners,
the long ones are only looked up for those, pairs already linked are skipped, and pairs with enough
agreements are confirmed on their full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialgrid.llm import tokens
from trialgrid.llm.arrays import lean
from trialgrid.operators.graph import connected_components
from trialgrid.operators.joins import join_summary, materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.75
COORDINATES = 48
# Accepted chance that a pair at exactly the asked similarity agrees too rarely to be compared.
MISS = 1e-5
# Shingles compared in one task; a larger candidate group is compared block by block.
TASK_SHINGLES = 2_000_000

_rng = np.random.default_rng(48)
MASKS = _rng.integers(0, 2**32, COORDINATES, dtype=np.uint32)
FACTORS = _rng.integers(0, 2**31, COORDINATES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def least_matches(similarity: float) -> int:
    """Agreements that all but ``MISS`` of the pairs at ``similarity`` reach: 22 of 48 at 0.75.

    Similarities too low to expect even one are refused.
    """
    below, matches = 0.0, 0
    while matches < COORDINATES:
        below += math.comb(COORDINATES, matches) * similarity ** matches * (1 - similarity) ** (COORDINATES - matches)
        if below > MISS:
            break
        matches += 1
    if not matches:
        raise ValueError(f"a similarity of {similarity} is too low for {COORDINATES} coordinates")
    return matches


def signatures(sets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Smallest scrambled hash per row and coordinate; rows without shingles have zeros."""
    out = np.zeros((len(sizes), COORDINATES), np.uint32)
    full = sizes > 0
    begins = (np.cumsum(sizes) - sizes)[full]
    if len(begins):
        high = (sets >> np.uint64(32)).astype(np.uint32)
        for j in range(COORDINATES):
            out[full, j] = np.minimum.reduceat((high ^ MASKS[j]) * FACTORS[j], begins)
    return out


def shingled(batches: Iterator[pa.RecordBatch], with_sets: bool) -> Iterator[pa.RecordBatch]:
    """Per text: number of shingles, a 128-bit digest of the set, its signature and, if asked, the set."""
    for batch in batches:
        sizes, digests, signs, sets = [], [], [], []
        for _, data, offsets in tokens.text_chunks(batch.column("text")):
            hashes, counts = tokens.words(data, offsets)
            found, n = tokens.shingles(hashes, counts, SHINGLE_WORDS)
            sums = np.zeros((2, len(found) + 1), np.uint64)
            np.cumsum(tokens.mix(found), out=sums[0, 1:])
            np.cumsum(tokens.mix(found ^ np.uint64(0x5555)), out=sums[1, 1:])
            ends = np.cumsum(n)
            digests.append((sums[:, ends] - sums[:, ends - n]).view(np.int64))
            sizes.append(n)
            signs.append(signatures(found, n))
            if with_sets:
                sets += [s.tobytes() for s in np.split(found, ends[:-1])]
        n, digest = np.concatenate(sizes or [np.zeros(0, np.int64)]), np.concatenate(digests or [np.zeros((2, 0), np.int64)], 1)
        columns = {"row": batch.column("row"), "n": pa.array(n, pa.int64()), "digest1": pa.array(digest[0]), "digest2": pa.array(digest[1]),
                   "signature": pa.array([x.tobytes() for s in signs for x in s], pa.binary())}
        if with_sets:
            columns["shingles"] = pa.array(sets, pa.binary())
        yield pa.RecordBatch.from_pydict(columns)


def shingle_table(documents: DataFrame, with_sets: bool = False) -> DataFrame:
    packed = documents.select("text", F.struct(*[c for c in documents.columns if c != "text"]).alias("row"))
    schema = packed.select("row").schema
    for name, kind in {"n": "long", "digest1": "long", "digest2": "long", "signature": "binary", **({"shingles": "binary"} if with_sets else {})}.items():
        schema = schema.add(name, kind)
    return packed.mapInArrow(lean(lambda b: shingled(b, with_sets)), schema).select("row.*", *schema.names[1:])


class Postings:
    """Members of a group by coordinate-value pair, in rising order."""

    def __init__(self, signs: np.ndarray):
        self.signs = signs
        pairs = (signs.astype(np.int64) + (np.arange(COORDINATES, dtype=np.int64) << 32)).ravel()
        _, codes, sizes = np.unique(pairs, return_inverse=True, return_counts=True)
        self.members = (np.argsort(codes, kind="stable") // COORDINATES).astype(np.int32)
        self.codes, self.ends = codes.reshape(signs.shape), np.cumsum(sizes)
        self.sizes = sizes

    def partners(self, a: int, wanted: np.ndarray, matches: int) -> np.ndarray:
        """Those of the ``wanted`` members that agree with ``a`` in at least ``matches`` coordinates.

        A partner stands in one of the shortest lists, so only these are merged, unless the wanted are fewer.
        """
        lists = self.codes[a][np.argsort(self.sizes[self.codes[a]], kind="stable")[:COORDINATES - matches + 1]]
        if self.sizes[lists].sum() < len(wanted):
            met = np.concatenate([self.members[self.ends[c] - self.sizes[c]:self.ends[c]] for c in lists])
            wanted = np.intersect1d(met, wanted)
        return wanted[(self.signs[wanted] == self.signs[a]).sum(1) >= matches]


def link_group(ids: np.ndarray, signs: np.ndarray, sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links that connect the members of a candidate group as all their links would.

    Each member looks for partners among the later ones that no links connect it with yet, and they are
    confirmed on their full sets.
    """
    matches, postings = least_matches(similarity), Postings(signs)
    label = np.arange(len(ids))
    sizes = np.array([len(s) for s in sets], np.int64)
    ends = np.cumsum(sizes)
    begins = ends - sizes
    vocabulary, codes = np.unique(np.concatenate(sets), return_inverse=True)
    held = np.zeros(len(vocabulary), bool)
    links = []
    for a in range(len(ids) - 1):
        near = np.flatnonzero(label[a + 1:] != label[a]) + a + 1
        near = near[np.minimum(sizes[near], sizes[a]) >= similarity * np.maximum(sizes[near], sizes[a])]
        near = postings.partners(a, near, matches)
        if not len(near):
            continue
        own = codes[begins[a]:ends[a]]
        held[own] = True
        if len(near) * 4 > len(ids) - a:
            common = np.add.reduceat(held[codes[ends[a]:]], begins[a + 1:] - ends[a], dtype=np.int64)[near - a - 1]
        else:
            common = np.array([np.count_nonzero(held[codes[begins[b]:ends[b]]]) for b in near])
        held[own] = False
        for b in near[common >= similarity * (sizes[a] + sizes[near] - common) - 1e-9]:
            if label[a] != label[b]:
                links.append((int(ids[a]), int(ids[b])))
                label[label == label[b]] = label[a]
    return links


def candidate_groups(sets: DataFrame, matches: int) -> DataFrame:
    """``sets`` (doc_id, signature) that meet others under a rare coordinate-value pair, with their ``component``.

    Any two with at least ``matches`` agreements are in one component.
    """
    def posts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.arange(COORDINATES, dtype=np.int64) << 32
        for batch in batches:
            signs = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(-1, COORDINATES)
            yield pa.RecordBatch.from_pydict({
                "doc_id": np.repeat(batch.column("doc_id").to_numpy(), COORDINATES), "post": (signs.astype(np.int64) + place).ravel()})

    posted = sets.select("doc_id", "signature").mapInArrow(posts, "doc_id long, post long")
    shared = materialize(posted.groupBy("post").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    # A document's unshared pairs are its rarest; the prefix holds what room they leave.
    own = posted.join(shared, "post").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("n", "post"))).alias("posts"))
    prefix = materialize(own.select("doc_id", F.explode(F.slice("posts", F.lit(1), F.greatest(
        F.lit(0), F.size("posts") - F.lit(matches - 1)))).alias("p")).select("doc_id", "p.post"))
    first = materialize(prefix.groupBy("post").agg(F.min("doc_id").alias("dst")))
    edges = materialize(prefix.join(first, "post").where("doc_id != dst").select(F.col("doc_id").alias("src"), "dst").distinct())
    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    return connected_components(nodes, edges).select(F.col("node").alias("doc_id"), "component")


def near_duplicate_groups(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked if their sets of shingles have a Jaccard similarity of at least ``similarity``;
    the component is the smallest doc_id that links lead to, and that document is kept.  Texts without
    words link with nothing.  Rows that share a doc_id are one document; rows without one link with
    nothing and are kept.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    table = materialize(shingle_table(texts))
    full = table.where("n > 0 and doc_id is not null")
    # Equal sets are linked through their smallest document, which alone looks for others.
    same = ["n", "digest1", "digest2"]
    first = materialize(full.groupBy(*same).agg(F.min("doc_id").alias("first"), F.first("signature").alias("signature"), F.count(F.lit(1)).alias("copies")))
    copies = full.select("doc_id", *same).join(first.where("copies > 1").select(*same, "first"), same).where("doc_id != first")
    groups = candidate_groups(first.select(F.col("first").alias("doc_id"), "signature").dropDuplicates(["doc_id"]), least_matches(similarity))
    sized = materialize(groups.join(first.groupBy("first").agg(F.sum("n").alias("n")), F.col("doc_id") == F.col("first")).drop("first"))
    loads = sized.groupBy("component").agg(F.sum("n").alias("load"))
    total = sized.agg(F.sum("n")).first()[0] or 0
    # Small groups share tasks; the blocks of a large one meet pairwise.
    blocks = F.ceil(F.col("load") / F.lit(TASK_SHINGLES / 2)).cast("int")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = join_summary(sized, loads.select("component", F.when(F.col("load") > TASK_SHINGLES, blocks).otherwise(1).alias("blocks")), ["component"])
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.struct(F.least(o, block).alias("i"), F.greatest(o, block).alias("j")))
    share = F.when(F.col("blocks") > 1, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(1 + total // TASK_SHINGLES)))
    members = dealt.select("doc_id", "component", (F.col("blocks") > 1).alias("large"), share.alias("share"), others.alias("pairs"))
    sets = shingle_table(join_summary(texts, members, ["doc_id"]), with_sets=True).drop("digest1", "digest2")

    def link(part: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, group in part.groupby("component"):
            signs = np.frombuffer(b"".join(group["signature"]), np.uint32).reshape(-1, COORDINATES)
            links += link_group(group["doc_id"].to_numpy(), signs, [np.frombuffer(s, np.uint64) for s in group["shingles"]], similarity)
        return pd.DataFrame(links, columns=["src", "dst"])

    found = sets.withColumn("pair", F.explode("pairs")).drop("pairs").groupBy("large", "share", "pair").applyInPandas(link, "src long, dst long")
    edges = materialize(found.union(copies.select("doc_id", "first")))
    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    linked = connected_components(nodes, edges).select(F.col("node").alias("doc_id"), "component")
    component = F.coalesce("component", "doc_id")
    return join_summary(table.select("doc_id", "n"), linked, ["doc_id"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
