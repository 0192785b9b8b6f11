"""Registry activity and follow-up: sponsor starts per year, when conditions first appear, how stale
open records are, and enrollment values far above their peers.

All four are grouped aggregations with partial aggregation before the shuffle; the per-group medians of
the outlier check form a table of at most (phase values x study types) rows that the row-level check
joins against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialgrid.functions.dates import registry_date_of
from trialgrid.operators.frequency import yearly_token_counts

# Statuses of studies that are still open, as registry codes.
OPEN_STATUSES = ("NOT_YET_RECRUITING", "RECRUITING", "ENROLLING_BY_INVITATION", "ACTIVE_NOT_RECRUITING")


def sponsor_yearly_starts(dedup: DataFrame) -> DataFrame:
    """Studies per lead sponsor (as stored) and calendar year of a convertible start date."""
    year = F.year(registry_date_of(dedup, "start_date")).alias("start_year")
    rows = dedup.select("sponsor", year).where(F.col("sponsor").isNotNull() & F.col("start_year").isNotNull())
    return rows.groupBy("sponsor", "start_year").agg(F.count(F.lit(1)).alias("studies"))


def condition_first_seen(df: DataFrame) -> DataFrame:
    """Per normalized condition: the first start year it is mentioned in, its mentions that year, and
    all its mentions (also those of rows without a start date, whose first year may then be null)."""
    yearly = yearly_token_counts(df)
    first = F.min(F.when(F.col("start_year").isNotNull(), F.struct("start_year", "mentions")))
    return yearly.groupBy("Condition").agg(first.alias("__f"), F.sum("mentions").alias("total_mentions")).select(
        "Condition", F.col("__f.start_year").alias("first_start_year"),
        F.col("__f.mentions").alias("first_year_mentions"), "total_mentions")


def open_study_staleness(dedup: DataFrame, as_of=None) -> DataFrame:
    """Open studies per status and whole years (of 365 days) since their last update.

    Statuses are compared after trimming spaces and upper-casing.  ``as_of`` defaults to the newest
    last update in the table, so the report describes the snapshot, not the day it is run.
    """
    updated = registry_date_of(dedup, "last_update_posted")
    status = F.upper(F.trim(F.col("study_status")))
    rows = dedup.select(status.alias("study_status"), updated.alias("__u"))
    if as_of is None:
        as_of = rows.agg(F.max("__u")).scalar()
    open_rows = rows.where(F.col("study_status").isin(*OPEN_STATUSES) & F.col("__u").isNotNull())
    years = F.floor(F.datediff(F.lit(as_of), F.col("__u")) / F.lit(365)).cast(T.IntegerType())
    return open_rows.groupBy("study_status", years.alias("years_since_update")).agg(F.count(F.lit(1)).alias("studies"))


def enrollment_outliers(dedup: DataFrame, factor: float = 100.0, min_reported: int = 5) -> DataFrame:
    """Studies whose enrollment is at least ``factor`` times the exact median of the positive
    enrollments of their (phases, study_type) group, in groups with at least ``min_reported`` of them.
    Groups compare null phases or types with each other."""
    keys = ["phases", "study_type"]
    pos = dedup.where(F.col("enrollment") > 0)
    groups = pos.groupBy(*keys).agg(F.percentile(F.col("enrollment").cast(T.DoubleType()), 0.5).alias("group_median"),
                                    F.count(F.lit(1)).alias("group_reported"))
    groups = groups.where(F.col("group_reported") >= min_reported).select(
        *[F.col(k).alias(f"__g_{k}") for k in keys], "group_median")
    cond = [F.col(k).eqNullSafe(F.col(f"__g_{k}")) for k in keys]
    joined = pos.join(groups, cond).where(F.col("enrollment") >= F.lit(factor) * F.col("group_median"))
    return joined.select("nct_number", *keys, "enrollment", "group_median",
                         (F.col("enrollment") / F.col("group_median")).alias("ratio"))


def funder_status_mix(dedup: DataFrame) -> DataFrame:
    """Studies per funder type (as stored) and status (spaces trimmed, upper-cased), with the status's
    share of the funder type's studies.  Shares come from a window over the aggregated table, which has
    one row per (funder type, status)."""
    status = F.upper(F.trim(F.col("study_status")))
    counts = dedup.groupBy("funder_type", status.alias("study_status")).agg(F.count(F.lit(1)).alias("studies"))
    total = F.sum("studies").over(Window.partitionBy("funder_type"))
    return counts.withColumn("share", (F.col("studies") / total).cast(T.DoubleType()))
