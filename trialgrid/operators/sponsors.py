"""Sponsor analyses: rankings, outcomes, collaborations and spelling variants.

One sponsor holds about a tenth of all studies.  Every grouping here aggregates partially before the
shuffle, so that sponsor costs one partial row per task rather than a tenth of the data in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialgrid.functions.dates import registry_date_of
from trialgrid.functions.text import split_items, trim_spaces, UNICODE_OUTER_WHITE_SPACE, UNICODE_WHITE_SPACE_RUN
from trialgrid.operators.frequency import distinct_row_tokens, explode_tokens, top_k


def sponsor_counts(dedup: DataFrame, k: int = 20) -> DataFrame:
    """Studies per lead sponsor as stored (null excluded), top k, ties to the smaller name."""
    counted = dedup.where(F.col("sponsor").isNotNull()).groupBy("sponsor").agg(F.count(F.lit(1)).alias("studies"))
    return top_k(counted, "studies", k, "sponsor")


def sponsor_outcomes(dedup: DataFrame) -> DataFrame:
    """Per sponsor: studies, completed, terminated and completed / (completed + terminated)."""
    agg = dedup.where(F.col("sponsor").isNotNull()).groupBy("sponsor").agg(
        F.count(F.lit(1)).alias("studies"),
        F.count_if(F.col("study_status") == "COMPLETED").alias("completed"),
        F.count_if(F.col("study_status") == "TERMINATED").alias("terminated"),
    )
    done = F.col("completed") + F.col("terminated")
    return agg.withColumn("completion_share",
                          F.when(done > 0, F.col("completed").cast(T.DoubleType()) / done))


def sponsor_top_condition(dedup: DataFrame) -> DataFrame:
    """Each sponsor's most mentioned normalized condition, ties to the smaller condition."""
    tokens = explode_tokens(dedup.where(F.col("sponsor").isNotNull()), "conditions", keep=("sponsor",))
    counts = tokens.groupBy("sponsor", "Condition").agg(F.count(F.lit(1)).alias("mentions"))
    # Most mentions first, then the smaller condition: the minimum of (-mentions, condition).
    best = counts.groupBy("sponsor").agg(
        F.min(F.struct((-F.col("mentions")).alias("m"), F.col("Condition").alias("c"))).alias("__b"))
    return best.select("sponsor", F.col("__b.c").alias("Condition"), (-F.col("__b.m")).alias("mentions"))


def collaborator_items(df: DataFrame) -> Column:
    """Distinct collaborator names of a row: split on '|', outer spaces stripped, empty pieces dropped."""
    pieces = F.transform(split_items("collaborators"), trim_spaces)
    return F.array_distinct(F.filter(pieces, lambda p: p != ""))


def sponsor_collaborator_pairs(dedup: DataFrame) -> DataFrame:
    """Studies per (lead sponsor, collaborator); a collaborator equal to the sponsor is kept."""
    rows = dedup.where(F.col("sponsor").isNotNull() & F.col("collaborators").isNotNull())
    pairs = rows.select("sponsor", F.explode(collaborator_items(rows)).alias("collaborator"))
    return pairs.groupBy("sponsor", "collaborator").agg(F.count(F.lit(1)).alias("studies"))


def canonical_name(col: Column) -> Column:
    """Sponsor canonical form: outer white space removed, inner runs made one space, lower-cased."""
    return F.lower(F.regexp_replace(F.regexp_replace(col, UNICODE_OUTER_WHITE_SPACE, ""), UNICODE_WHITE_SPACE_RUN, " "))


def sponsor_name_variants(df: DataFrame) -> DataFrame:
    """Canonical sponsor names spelled more than one way, with rows and the most common spelling."""
    spellings = (df.where(F.col("sponsor").isNotNull()).groupBy("sponsor")
                 .agg(F.count(F.lit(1)).alias("n")))
    grouped = spellings.groupBy(canonical_name(F.col("sponsor")).alias("canonical")).agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("n").cast(T.LongType()).alias("rows"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("sponsor").alias("s"))).alias("__b"),
    )
    return grouped.where(F.col("variants") > 1).select("canonical", "variants", "rows",
                                                      F.col("__b.s").alias("most_common"))


def top_condition_shifts(studies: DataFrame, years: int = 5) -> DataFrame:
    """Per sponsor and period of ``years``, its most studied condition where that differs from the period before.

    Periods without a condition have no top condition, and nothing differs from them.
    """
    year = F.year(registry_date_of(studies, "start_date"))
    known = studies.select("sponsor", "conditions", (year - F.pmod(year, F.lit(years))).alias("period_start")).where("sponsor is not null and period_start is not null")
    tokens = distinct_row_tokens(known, keep=("sponsor", "period_start")).select("sponsor", "period_start", F.explode("tokens").alias("condition"))
    counts = tokens.groupBy("sponsor", "period_start", "condition").agg(F.count(F.lit(1)).alias("studies"))
    top = counts.groupBy("sponsor", "period_start").agg(F.min(F.struct((-F.col("studies")).alias("n"), "condition")).alias("top"))
    before = F.lag(F.struct("period_start", "top")).over(Window.partitionBy("sponsor").orderBy("period_start"))
    both = top.withColumn("before", before).where((F.col("before.period_start") == F.col("period_start") - years) & (F.col("before.top.condition") != F.col("top.condition")))
    return both.select("sponsor", "period_start", F.col("before.top.condition").alias("previous_condition"), (-F.col("before.top.n")).alias("previous_studies"),
                       "top.condition", (-F.col("top.n")).alias("studies"))
