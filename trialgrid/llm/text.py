"""Column expressions and small table steps shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialgrid.operators.joins import join_summary, materialize

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Words of a text: runs of anything but space and tab to carriage return; null counts as empty."""
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long")


def numbered(df: DataFrame, *order: Column, name: str = "row_no") -> DataFrame:
    """``df`` with its rows numbered from 0 in the given order, without gathering them in one task.

    Rows are range-partitioned, written once, numbered inside each partition, and shifted by the sizes of
    the partitions before.
    """
    parts = materialize(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    sizes = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return join_summary(parts.withColumn("_in", inside), before, ["_part"]).withColumn(
        name, (F.col("_before") + F.col("_in") - 1).cast("long")).drop("_part", "_in", "_before")
