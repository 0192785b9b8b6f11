"""Pairing studies with their most comparable counterparts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialgrid.functions.dates import registry_date_of
from trialgrid.operators.frequency import explode_tokens
from trialgrid.operators.joins import materialize


def nearest_starts(studies: DataFrame, status: str = "TERMINATED", other: str = "COMPLETED") -> DataFrame:
    """For each study of ``status``, the study of ``other`` that started closest to it, with equal type and phases and
    a condition in common; ties go to the smaller id, and a study without a counterpart has nulls.

    No pairs are compared: per type, phases and condition one row stands for each start day, and looks back
    and ahead for the nearest day with a counterpart.
    """
    kept = materialize(studies.where(F.col("study_status").isin(status, other)).select(
        "nct_number", (F.col("study_status") == status).alias("asks"), "study_type", "phases", "conditions",
        registry_date_of(studies, "start_date").alias("start")))
    group = ["study_type", "phases", "condition"]
    tokens = explode_tokens(kept.where("start is not null"), "conditions", keep=("nct_number", "asks", "study_type", "phases", "start"), name="condition")
    days = tokens.groupBy(*group, "start").agg(F.min(F.when(~F.col("asks"), F.col("nct_number"))).alias("id"), F.bool_or("asks").alias("asked"))
    found = F.when(F.col("id").isNotNull(), F.struct("start", "id"))
    by_day = Window.partitionBy(*group).orderBy("start")
    near = days.select(*group, "start", "asked", F.array(
        F.last(found, ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, 0)),
        F.first(found, ignorenulls=True).over(by_day.rowsBetween(0, Window.unboundedFollowing))).alias("near")).where("asked")
    near = near.select(*[F.col(c).alias(f"_{c}") for c in (*group, "start")], F.array_min(F.transform(
        F.filter("near", lambda n: n.isNotNull()),
        lambda n: F.struct(F.abs(F.date_diff(n["start"], F.col("start"))).alias("days_apart"), n["id"].alias("matched_nct")))).alias("best"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*group, "start")]
    best = tokens.where("asks").join(near, same).groupBy("nct_number").agg(F.min("best").alias("best"))
    return kept.where("asks").join(best, "nct_number", "left").select("nct_number", "best.matched_nct", "best.days_apart")
