"""Preparation of the raw registry table: drop unused columns and standardize dates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trialgrid.functions.dates import registry_date_of

# Columns of the registry export that the four registry questions never read.
UNUSED_COLUMNS = (
    "nct_number", "study_title", "acronym", "interventions",
    "sponsor", "collaborators", "enrollment", "study_design",
)
DATE_COLUMNS = ("start_date", "completion_date")


def drop_columns(df: DataFrame, cols) -> DataFrame:
    """Remove the listed columns; names the table does not have are ignored."""
    return df.drop(*cols)


def replace_columns(df: DataFrame, mapping) -> DataFrame:
    """Overwrite columns in place, keeping their names and positions."""
    return df.withColumns(dict(mapping))


def standardize_dates(df: DataFrame, cols=DATE_COLUMNS) -> DataFrame:
    """Turn date columns into dates under the registry date rule; already typed dates pass through."""
    return replace_columns(df, {c: registry_date_of(df, c) for c in cols if c in df.columns})


def prepare_trials(raw: DataFrame) -> DataFrame:
    """Drop the unused columns and standardize both study dates; every row is kept."""
    return standardize_dates(drop_columns(raw, UNUSED_COLUMNS))
