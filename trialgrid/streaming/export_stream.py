"""Streaming load of export files landing in a folder.

The file source takes whole files into each micro-batch (its lines read in parallel, numbered per
file), so quoted line breaks never straddle batches.  The file source's checkpoint records which files were
taken; the registry and quarantine merges are keyed and idempotent, so a batch replayed after a stop
has no further effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trialgrid.functions.csv_text import EXPORT_COLUMNS
from trialgrid.operators.dedup import latest_snapshot_rows
from trialgrid.plans.export_jobs import apply_export_lines
from trialgrid.sinks.merge import read_merged
from trialgrid.sources.export_files import number_lines

# Size of the files that one micro-batch takes.
BATCH_BYTES = 256 * 2**20


def start_export_stream(spark: SparkSession, folder: str, registry_path: str, quarantine_path: str,
                        checkpoint: str, bytes_per_batch: int = BATCH_BYTES, available_now: bool = True) -> StreamingQuery:
    """Load files as they land, oldest first: whole files of up to ``bytes_per_batch`` together, or one larger file.

    A batch costs the same few jobs however small its files are, so many small files share one.
    """
    files = (spark.readStream.option("lineSep", "\n").option("maxBytesPerTrigger", bytes_per_batch)
             .format("text").load(folder))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        apply_export_lines(number_lines(batch), registry_path, quarantine_path)

    writer = (files.select("value", "_metadata").writeStream.queryName("export_files_load")
              .option("checkpointLocation", checkpoint).foreachBatch(handle))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def registry_table(spark: SparkSession, registry_path: str) -> DataFrame:
    """The registry table the stream maintains: one row per study."""
    schema = ", ".join(f"{c} {'bigint' if c == 'enrollment' else 'string'}" for c in EXPORT_COLUMNS)
    return read_merged(spark, registry_path, T._parse_datatype_string(schema), latest_snapshot_rows)
