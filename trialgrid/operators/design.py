"""Structured text fields of a study: interventions, design attributes, phases, enrollment, rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialgrid.functions.text import after_first, before_first, split_items, trim_spaces


def _nonempty_pieces(col: str):
    return F.filter(split_items(col), lambda p: p != "")


def intervention_kinds(dedup: DataFrame) -> DataFrame:
    """Per intervention kind (text before the first ': '): pieces and studies listing it.

    Kinds are computed per row as an array; a piece also flags whether it is its kind's first
    occurrence in the row, so one aggregation yields both counts without a per-row shuffle.
    """
    kinds = F.transform(_nonempty_pieces("interventions"), lambda p: trim_spaces(before_first(p, ": ")))
    rows = dedup.select(kinds.alias("k"))
    exploded = rows.select("k", F.posexplode("k").alias("pos", "kind"))
    first = F.array_position(F.col("k"), F.col("kind")) == F.col("pos") + 1
    return exploded.groupBy("kind").agg(F.count(F.lit(1)).alias("mentions"), F.count_if(first).alias("studies"))


def design_attributes(dedup: DataFrame) -> DataFrame:
    """Studies per (attribute, value) pair of the design field; a piece without ': ' has a null value."""
    pairs = F.transform(_nonempty_pieces("study_design"), lambda p: F.struct(
        trim_spaces(before_first(p, ": ")).alias("attribute"),
        trim_spaces(after_first(p, ": ")).alias("value")))
    rows = dedup.select(F.array_distinct(pairs).alias("p"))
    return rows.select(F.inline("p")).groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("studies"))


def phase_counts(dedup: DataFrame) -> DataFrame:
    """Studies per single phase, splitting combined values such as 'PHASE1|PHASE2'."""
    phases = dedup.select(F.array_distinct(F.filter(split_items("phases"), lambda p: p != "")).alias("p"))
    return phases.select(F.explode("p").alias("phase")).groupBy("phase").agg(F.count(F.lit(1)).alias("studies"))


def enrollment_by_phase(dedup: DataFrame) -> DataFrame:
    """Per phases value as stored: studies, reported enrollments, their total, mean and exact median."""
    e = F.col("enrollment")
    return dedup.groupBy("phases").agg(
        F.count(F.lit(1)).alias("studies"),
        F.count(e).alias("reported"),
        F.sum(e).cast(T.LongType()).alias("total"),
        F.avg(e).alias("mean_enrollment"),
        F.percentile(e.cast(T.DoubleType()), F.lit(0.5)).alias("median_enrollment"),
    )


def study_counts_rollup(df: DataFrame) -> DataFrame:
    """Rows per (study_type, study_status), per study_type and overall, with a level column."""
    r = df.rollup("study_type", "study_status").agg(F.count(F.lit(1)).alias("rows"),
                                                   F.grouping_id().alias("__g"))
    level = F.when(F.col("__g") == 0, "pair").when(F.col("__g") == 1, "type").otherwise("all")
    return r.select(level.alias("level"), "study_type", "study_status", "rows")
