"""Joining a large table with a small per-group summary of itself.

Two-level scans (per file chunk, per study time bucket) compute a summary row per group, derive values
over the summaries, and join them back.  The summary is written once as a table under the shared
folder (so the large input is not scanned again to rebuild it) and measured there: up to ``max_rows`` rows
in files of ``SUMMARY_BROADCAST_BYTES`` it is broadcast and the large side keeps its partitioning; beyond
that an ordinary shuffle join is used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialgrid.sinks.tables import shared_root, stored_bytes

# Largest summary table sent to every executor: rows, and bytes of its compressed files.
SUMMARY_BROADCAST_ROWS = 2_000_000
SUMMARY_BROADCAST_BYTES = 32_000_000


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written once as a Parquet table under the shared folder and read back, lineage cut.

    For summaries joined back to their source and for intermediates read by several branches of a plan.
    """
    path = _written(df)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _written(df: DataFrame) -> str:
    path = f"{shared_root(df.sparkSession)}/intermediate/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return path


def join_summary(big: DataFrame, summary: DataFrame, on: list[str], how: str = "inner",
                 max_rows: int = SUMMARY_BROADCAST_ROWS) -> DataFrame:
    """``big`` joined with a small table on ``on``, broadcasting it only when its measured size allows."""
    spark, path = summary.sparkSession, _written(summary)
    small = spark.read.schema(summary.schema).parquet(path)
    if stored_bytes(spark, path) <= SUMMARY_BROADCAST_BYTES and small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)
