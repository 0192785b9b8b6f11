"""Graph algorithms as DataFrame iterations: connected components and weighted PageRank.

Both loops cut their lineage every round with ``checkpoint()`` into the session's checkpoint folder,
so plans stay small and a lost executor only recomputes the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialgrid.operators.joins import materialize
from trialgrid.sinks.tables import ensure_checkpoint_dir


def _ensure_checkpoint_dir(df: DataFrame) -> None:
    ensure_checkpoint_dir(df.sparkSession)


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Component of every node: the smallest node name reachable from it.

    Alternating large-star / small-star rounds (Kiveris et al., 2014) turn each component into a star
    around its minimum in O(log^2 n) rounds.  Each node's smallest neighbour is written before the edges
    are joined with it, so both join sides are shuffled and adaptive execution can split the edges of a
    node with very many neighbours.  Raises ``RuntimeError`` if the stars are not final after ``max_rounds``.
    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst``.
    """
    def star(pairs: DataFrame) -> DataFrame:
        return materialize(pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))

    def canonical(pairs: DataFrame, a: str, b: str) -> DataFrame:
        return pairs.where(F.col(a) != F.col(b)).select(
            F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()

    def state(pairs: DataFrame):
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    e = materialize(canonical(edges, "src", "dst"))
    seen = state(e)
    for _ in range(max_rounds if seen[0] else 0):
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = materialize(canonical(both.join(star(both), "u").where(F.col("v") > F.col("u")), "v", "m"))
        m = star(large)
        small = large.join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            m.select(F.col("u").alias("a"), F.col("m").alias("b")))
        e = materialize(canonical(small, "a", "b"))
        before, seen = seen, state(e)
        if seen == before:
            break
    else:
        if seen[0]:
            raise RuntimeError(f"components not final after {max_rounds} rounds")
    centre = e.groupBy("u").agg(F.min("v").alias("component"))
    labelled = nodes.join(centre, nodes["node"] == centre["u"], "left").select(
        "node", F.coalesce("component", "node").alias("component"))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("node", "component", "size")


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-12,
             max_iter: int = 10_000, block: int = 16) -> DataFrame:
    """Weighted PageRank on an undirected graph.

    rank(v) = (1 - d) / N + d * (sum over neighbours u of rank(u) * w(u, v) / W(u) + D / N), where W(u) is
    u's total edge weight and D the rank held by nodes without edges.  ``nodes`` has ``node``;
    ``edges`` has ``a``, ``b`` and ``w`` (each undirected edge once).  Iterates from the uniform vector
    until no rank moves by more than ``tol``; raises ``RuntimeError`` if ``max_iter`` rounds do not get there.

    Nodes without edges receive no flow, so they all hold the same rank, which follows a scalar
    recurrence computed on the driver from two counts; only linked nodes are iterated, each round being
    one join with the transition table and one grouped sum.  Rounds run in blocks of ``block`` between
    checkpoints; the change is measured on the last round of each block.
    """
    _ensure_checkpoint_dir(nodes)
    directed = edges.where(F.col("a") != F.col("b")).select(F.col("a").alias("src"), F.col("b").alias("dst"), "w").unionByName(
        edges.where(F.col("a") != F.col("b")).select(F.col("b").alias("src"), F.col("a").alias("dst"), "w"))
    out_w = directed.groupBy("src").agg(F.sum("w").alias("total_w"))
    # Partitioned by source and checkpointed once: each round joins the ranks against it in place.
    trans = (directed.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("total_w")).alias("p"))
             .repartition("src").checkpoint())
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast(T.DoubleType()).alias("rank"))
    linked = out_w.select(F.col("src").alias("node"))
    n_isolated = n - linked.count()
    isolated_rank = 1.0 / n

    def step(ranks: DataFrame, iso: float) -> DataFrame:
        base = (1 - damping) / n + damping * (n_isolated * iso) / n
        flow = ranks.join(trans, ranks["node"] == trans["src"]).groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        return flow.select("node", (F.lit(base) + F.lit(damping) * F.col("inflow")).alias("rank"))

    def next_isolated(iso: float) -> float:
        return (1 - damping) / n + damping * (n_isolated * iso) / n

    ranks = linked.select("node", F.lit(1.0 / n).cast(T.DoubleType()).alias("rank")).checkpoint()
    done = 0
    while done < max_iter:
        for _ in range(block - 1):
            ranks, isolated_rank = step(ranks, isolated_rank), next_isolated(isolated_rank)
            done += 1
        prev, prev_iso = ranks.checkpoint(), isolated_rank
        ranks, isolated_rank = step(prev, prev_iso).checkpoint(), next_isolated(prev_iso)
        done += 1
        delta = ranks.join(prev.withColumnRenamed("rank", "old"), "node").agg(
            F.max(F.abs(F.col("rank") - F.col("old")))).first()[0]
        if max(delta or 0.0, abs(isolated_rank - prev_iso) if n_isolated else 0.0) <= tol:
            break
    else:
        raise RuntimeError(f"ranks still move by more than {tol} after {max_iter} rounds")
    isolated = nodes.join(linked, "node", "left_anti").select("node", F.lit(isolated_rank).alias("rank"))
    return ranks.unionByName(isolated)
