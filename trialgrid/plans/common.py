"""Table access shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialgrid.operators.dedup import latest_snapshot_rows
from trialgrid.sources.tables import read_table

# Types the registry export is expected to load with; every other column is text.
EXPECTED_TYPES = {
    "start_date": "date",
    "completion_date": "date",
    "last_update_posted": "date",
    "enrollment": "bigint",
}
CHECKED_NULL_COLUMNS = ("conditions", "study_type", "completion_date")
DATE_TEXT_COLUMNS = ("start_date", "completion_date", "last_update_posted")


def trials(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trials")


def current_trials(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """One current row per study, with the id, status, update date and ``columns``; no other column is read."""
    needed = dict.fromkeys(("nct_number", "study_status", "last_update_posted", *columns))
    return latest_snapshot_rows(trials(spark, base_dir).select(*needed))


def trial_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trial_updates")


def keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "keywords")


def export_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "export_lines")
