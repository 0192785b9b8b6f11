"""Registry tables stored as Parquet, one dataset per table name under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REGISTRY_TABLES = ("trials", "trial_updates", "export_lines", "keywords")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))


def register_tables(spark: SparkSession, base_dir: str, names=REGISTRY_TABLES) -> None:
    """Expose the registry tables as session views named after the tables."""
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
