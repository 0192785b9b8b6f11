"""Repeatable samples: every row draws a lot that only its key and a seed decide."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialgrid.functions.dates import registry_date_of
from trialgrid.operators.joins import join_summary, materialize


def lowest_lots(studies: DataFrame, size: int = 10, seed: int = 1) -> DataFrame:
    """``size`` studies of each study type and start year, with the number of studies in their group.

    A lot is the SHA-256 digest of seed and study id, and the smallest of a group win.  Samples of parts of the
    registry that share no study can be merged the same way.  Each task only passes on its own smallest lots.
    """
    group = F.struct("study_type", F.year(registry_date_of(studies, "start_date")).alias("start_year"))
    lots = materialize(studies.select(group.alias("group"), "nct_number", "study_title", F.sha2(F.concat(F.lit(f"{seed}:"), "nct_number"), 256).alias("lot")))
    # Nulls are groups too, and a text of the group joins them.
    lots = lots.withColumn("group_key", F.to_json("group"))
    sizes = lots.groupBy("group_key").agg(F.count(F.lit(1)).alias("group_studies"))
    rank = F.row_number().over(Window.partitionBy("group_key").orderBy("lot"))
    drawn = lots.withColumn("rank", rank).where(F.col("rank") <= size)
    return join_summary(drawn, sizes, ["group_key"]).select("group.*", "nct_number", "study_title", "group_studies")
