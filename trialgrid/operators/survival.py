"""How long trials keep running, with those still open counted for as long as they are known to run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialgrid.functions.dates import months_between, registry_date_of

ENDED = ("COMPLETED", "TERMINATED")
OPEN = ("RECRUITING", "ENROLLING_BY_INVITATION", "ACTIVE_NOT_RECRUITING")


def length_survival(trials: DataFrame, by: str = "study_type") -> DataFrame:
    """Kaplan-Meier estimate of the share of trials still running after each number of whole months.

    Ended trials ran from start to completion, open ones at least until their last update.  Lengths at which none
    ended give no row.  Rows are counted per length first, so the running sums cover a few hundred rows a group.
    """
    ended = F.col("study_status").isin(*ENDED)
    start = registry_date_of(trials, "start_date")
    end = F.when(ended, registry_date_of(trials, "completion_date")).otherwise(registry_date_of(trials, "last_update_posted"))
    known = trials.where(F.col("study_status").isin(*ENDED, *OPEN)).select(by, ended.alias("ended"), start.alias("s"), end.alias("e")).where("e >= s")
    lengths = known.groupBy(by, F.floor(months_between("e", "s")).cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("ended").alias("ended"))
    longer = Window.partitionBy(by).orderBy(F.desc("month"))
    shorter = Window.partitionBy(by).orderBy("month")
    at_risk = lengths.withColumn("at_risk", F.sum("rows").over(longer)).where("ended > 0")
    return at_risk.select(by, "month", "at_risk", "ended", F.product(1 - F.col("ended") / F.col("at_risk")).over(shorter).alias("still_running"))
