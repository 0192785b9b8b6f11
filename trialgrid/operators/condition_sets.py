"""Sets of conditions that are often studied together, found level by level.

A set can only be frequent if every smaller set in it is.  So each level joins, inside each study, frequent sets
that differ in their last token only, and keeps those that enough studies hold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialgrid.operators.frequency import distinct_row_tokens
from trialgrid.operators.joins import join_summary, materialize


def frequent_sets(studies: DataFrame, least: int = 5, one_in: int = 10_000, key: str = "nct_number") -> DataFrame:
    """Every set of two or more conditions that ``least`` studies and one in ``one_in`` list together.

    ``studies`` has one row per study.  Returns conditions (joined by ``|`` in binary order), size, studies, and lift:
    how many times more often the set occurs than if its conditions were independent.
    """
    total = studies.count()
    least = max(least, -(-total // one_in))
    tokens = distinct_row_tokens(studies, keep=(key,)).select(key, F.explode("tokens").alias("last"))
    single = tokens.groupBy("last").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    # Per study, the frequent sets it holds: all tokens but the last, the last, its share of studies, and the
    # product of all shares.
    held = join_summary(tokens, single.select("last", (F.col("n") / F.lit(total)).alias("share")), ["last"])
    held = materialize(held.select(key, F.array().cast("array<string>").alias("first"), "last", "share", F.col("share").alias("chance")))
    levels = []
    while not levels or not levels[-1].isEmpty():
        others = held.select(key, "first", F.col("last").alias("next"), F.col("share").alias("next_share"))
        sets = held.join(others, [key, "first"]).where("next > last").select(
            key, F.concat("first", F.array("last")).alias("first"), F.col("next").alias("last"), F.col("next_share").alias("share"),
            (F.col("chance") * F.col("next_share")).alias("chance"))
        sets = materialize(sets)
        counts = sets.groupBy("first", "last").agg(F.count(F.lit(1)).alias("studies"), F.first("chance").alias("chance"))
        levels.append(materialize(counts.where(F.col("studies") >= least)))
        held = materialize(join_summary(sets, levels[-1].select("first", "last"), ["first", "last"]))
    found = reduce(DataFrame.union, levels)
    return found.select(F.array_join(F.concat("first", F.array("last")), "|").alias("conditions"), (F.size("first") + 1).alias("size"),
                        "studies", (F.col("studies") / F.lit(total) / F.col("chance")).alias("lift"))
