"""Mixing sources to target weights: a min-cost flow decides how many words each group of documents
gives to each source's quota, then seeded documents are taken to match.

Documents may belong to several sources.  They are summed by membership pattern (the set of their
sources), so the flow is solved on a table with one row per pattern, separately for each set of sources
connected by shared documents.  Every further reading of the same words costs more than the one before
(a convex cost), so shared documents go where they save repetition.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialgrid.llm.text import numbered, word_count
from trialgrid.operators.graph import connected_components
from trialgrid.operators.joins import join_summary, materialize

# Hash ranges that a pattern's documents are dealt into when only part of them is taken.
RANGES = 4096


def water_fill(sources: DataFrame, total: int, budget_share: float, max_epochs: float) -> DataFrame:
    """``sources`` (source_no, source_size, weight) with ``target``: shares of the budget by weight.

    The budget is ``budget_share`` times ``total``, the words of all documents.  A target above ``max_epochs`` times its source stops
    there and its excess is shared again by weight, until none is above.
    """
    cap = F.col("source_size") * max_epochs
    budget, level, full = total * min(budget_share, max_epochs), 0.0, -1
    while True:
        held = cap <= F.col("weight") * level
        s = sources.agg(F.count_if(held), F.sum(F.when(held, cap)), F.sum(F.when(~held, F.col("weight")))).first()
        if s[0] == full or not s[2]:
            break
        full, level = s[0], (budget - (s[1] or 0)) / s[2]
    return sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.lit(float(level))))


def min_cost_flow(words: list[int], members: list[list[int]], quotas: dict[int, int], epochs: int) -> dict[tuple[int, int], int]:
    """Words that each pattern gives to each of its sources, at the least total repetition cost.

    Reading a pattern's words for the k-th time costs k per word.  Because costs depend only on the
    pattern, the cheapest augmenting path is found by trying patterns level by level: a quota first draws
    on fresh words of its own patterns, directly or by displacing another source to that source's words.
    """
    flow: dict[tuple[int, int], int] = {}
    room = [0] * len(words)
    of_source: dict[int, list[int]] = {}
    for p, sources in enumerate(members):
        for s in sources:
            of_source.setdefault(s, []).append(p)
    missing = {s: q for s, q in quotas.items() if s in of_source}
    for _ in range(epochs):
        room = [r + w for r, w in zip(room, words, strict=True)]
        for s in sorted(missing):
            while missing[s] > 0:
                came: dict[int, tuple[int, int] | None] = {p: None for p in of_source[s]}
                queue, end = list(came), None
                for p in queue:
                    if room[p]:
                        end = p
                        break
                    for other in members[p]:
                        if flow.get((p, other), 0):
                            for q in of_source[other]:
                                if q not in came:
                                    came[q] = (p, other)
                                    queue.append(q)
                if end is None:
                    break
                amount, p = min(missing[s], room[end]), end
                while came[p]:
                    amount, p = min(amount, flow[came[p]]), came[p][0]
                room[end] -= amount
                p = end
                while came[p]:
                    before, other = came[p]
                    flow[(p, other)] = flow.get((p, other), 0) + amount
                    flow[(before, other)] -= amount
                    p = before
                flow[(p, s)] = flow.get((p, s), 0) + amount
                missing[s] -= amount
    return flow


def route(patterns: DataFrame, quotas: DataFrame, epochs: int) -> DataFrame:
    """Words taken from each pattern (``members``, ``words``) to fill ``quotas`` (source_no, target)."""
    links = patterns.where(F.size("members") > 1).select(
        F.col("members")[0].alias("src"), F.explode("members").alias("dst"))
    groups = connected_components(quotas.select(F.col("source_no").alias("node")), links)
    owned = quotas.join(groups, quotas["source_no"] == groups["node"]).select("component", "source_no", "target")
    net = patterns.join(groups, F.col("members")[0] == F.col("node")).select(
        "component", "members", "words", F.lit(None).cast("long").alias("source_no"), F.lit(None).cast("double").alias("target")
    ).unionByName(owned.withColumns({"members": F.lit(None).cast("array<long>"), "words": F.lit(None).cast("long")}))

    def solve(part: pd.DataFrame) -> pd.DataFrame:
        supply = part[part["words"].notna()]
        demand = part[part["words"].isna()]
        members = [[int(s) for s in m] for m in supply["members"]]
        flow = min_cost_flow([int(w) for w in supply["words"]], members,
                             {int(s): round(t) for s, t in zip(demand["source_no"], demand["target"], strict=True)}, epochs)
        taken = [0] * len(members)
        for (p, _), amount in flow.items():
            taken[p] += amount
        return pd.DataFrame({"members": members, "words": supply["words"].astype("int64"), "drawn": taken})

    return net.groupBy("component").applyInPandas(solve, "members array<long>, words long, drawn long")


def take_documents(docs: DataFrame, drawn: DataFrame, seed: int) -> DataFrame:
    """``docs`` (doc_id, size, members, ...) with ``taken``: words the mix takes, repeats counted.

    All documents of a pattern are read equally often; what is left of the pattern's words comes from
    documents in seeded order, of which the last gives only its beginning.
    """
    whole = F.when(F.col("words") > 0, F.floor(F.col("drawn") / F.col("words"))).otherwise(0)
    drawn = drawn.select("members", whole.alias("_times"), (F.col("drawn") - whole * F.col("words")).alias("_rest"))
    key = F.xxhash64(F.lit(seed), "doc_id", "size")
    dealt = docs.withColumn("_key", key).withColumn("_range", F.pmod("_key", F.lit(RANGES)))
    sums = dealt.groupBy("members", "_range").agg(F.sum("size").alias("_in_range"))
    before = sums.withColumn("_before", F.sum("_in_range").over(Window.partitionBy("members").orderBy("_range")) - F.col("_in_range"))
    plan = before.join(drawn, "members").select(
        "members", "_range", "_times", (F.col("_rest") - F.col("_before")).alias("_left"), "_in_range")
    rows = join_summary(dealt, plan, ["members", "_range"])
    cut = (F.col("_left") > 0) & (F.col("_left") < F.col("_in_range"))
    so_far = F.sum("size").over(Window.partitionBy("members", "_range").orderBy("_key", "doc_id").rowsBetween(Window.unboundedPreceding, -1))
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("_left") - F.coalesce(so_far, F.lit(0))))
    inner = rows.where(cut).withColumn("_extra", part)
    outer = rows.where(~cut).withColumn("_extra", F.when(F.col("_left") > 0, F.col("size")).otherwise(0))
    return inner.unionByName(outer).withColumn("taken", (F.col("_times") * F.col("size") + F.col("_extra")).cast("long")).drop(
        "_key", "_range", "_times", "_left", "_in_range", "_extra")


def mix_by_source(documents: DataFrame, weights: Iterator[float] = (3, 1, 2), budget_share: float = 1.5,
                  max_epochs: int = 2, seed: int = 17, sources: Column | None = None) -> DataFrame:
    """How many words of each document a mix of ``budget_share`` times the corpus takes.

    ``sources`` lists the names of a document's sources; without it the column ``source`` names the only one.  No name,
    or a null one, is a source of its own.  Sources in code-point order, null last, weigh ``weights`` in turn; none is
    given more than ``max_epochs`` times its size.  ``source_size`` and ``target`` are those of a document's first
    source.  Documents without words take part with size 0; repeated rows are documents of their own.
    """
    listed = F.array("source") if sources is None else F.when(F.size(sources) > 0, sources).otherwise(F.array(F.lit(None).cast("string")))
    # Marked names sort by code point with the null source behind them.
    names = F.array_sort(F.array_distinct(F.transform(listed, lambda s: F.coalesce(F.concat(F.lit("="), s), F.lit("~")))))
    sizes = materialize(documents.select("doc_id", names.alias("names"), word_count().alias("size")))
    groups = materialize(sizes.groupBy("names").agg(F.sum("size").alias("words")))
    each = groups.select("names", "words", F.explode("names").alias("source"))
    table = numbered(each.groupBy("source").agg(F.sum("words").alias("source_size")), F.col("source"), name="source_no")
    weights = F.array(*[F.lit(float(w)) for w in weights])
    weight = F.element_at(weights, (F.col("source_no") % F.size(weights) + 1).cast("int"))
    total = groups.agg(F.sum("words")).first()[0] or 0
    table = materialize(water_fill(materialize(table.withColumn("weight", weight)), total, budget_share, max_epochs))
    members = F.array_sort(F.collect_list(F.struct("source_no", "source_size", "target")))
    patterns = materialize(each.join(table, "source").groupBy("names", "words").agg(members.alias("m")).select(
        "names", "words", F.col("m.source_no").alias("members"), F.col("m")[0]["source_size"].alias("source_size"), F.col("m")[0]["target"].alias("target")))
    drawn = materialize(route(patterns.select("members", "words"), table.select("source_no", "target"), max_epochs))
    docs = join_summary(sizes, patterns.drop("words"), ["names"])
    return take_documents(docs, drawn, seed).select("doc_id", "size", "source_size", "target", "taken")
