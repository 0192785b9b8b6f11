"""How sponsors carry research on a condition from one trial phase to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialgrid.functions.dates import months_between, registry_date_of
from trialgrid.operators.frequency import explode_tokens

PHASES = ("EARLY_PHASE1", "PHASE1", "PHASE2", "PHASE3", "PHASE4")


def phase_progress(studies: DataFrame) -> DataFrame:
    """Per condition and phase: sponsors that entered it, those that went on to the next one, and the median months
    this took them.

    A sponsor enters a phase with its earliest study there, and goes on with its first study of the next phase that
    starts no earlier.  Only distinct start days are gathered per sponsor, condition and phase, so a sponsor with
    very many studies stays small.
    """
    order = F.array(*[F.lit(p) for p in PHASES])
    dated = studies.where("sponsor is not null").select(
        "sponsor", "conditions", registry_date_of(studies, "start_date").alias("start"),
        F.array_intersect(F.split("phases", r"\|"), order).alias("listed")).where("start is not null and size(listed) > 0")
    tokens = explode_tokens(dated, "conditions", keep=("sponsor", "start", "listed"), name="condition")
    steps = tokens.select("sponsor", "condition", "start", F.explode("listed").alias("phase"))
    steps = steps.groupBy("sponsor", "condition", "phase").agg(F.collect_set("start").alias("starts"))
    steps = steps.withColumn("step", F.array_position(order, F.col("phase")))
    following = Window.partitionBy("sponsor", "condition").orderBy("step")
    steps = steps.withColumns({"entered": F.array_min("starts"),
                               "later": F.when(F.lead("step").over(following) == F.col("step") + 1, F.lead("starts").over(following))})
    went_on = F.array_min(F.filter("later", lambda day: day >= F.col("entered")))
    return steps.where(F.col("phase") != PHASES[-1]).withColumn("went_on", went_on).groupBy("condition", "phase").agg(
        F.count(F.lit(1)).alias("sponsors"), F.count("went_on").alias("advanced"),
        F.percentile(months_between("went_on", "entered"), F.lit(0.5)).alias("median_months"))
