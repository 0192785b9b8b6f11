"""Session views: name a DataFrame for SQL, read a view back, define views over views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register(df: DataFrame, name: str) -> DataFrame:
    """Name ``df`` as a temporary view, replacing any view of that name; returns ``df``."""
    df.createOrReplaceTempView(name)
    return df


def view_scan(spark: SparkSession, name: str) -> DataFrame:
    """All rows and columns of a view; names resolve case-insensitively."""
    return spark.table(name)


def derived_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Define a lazy view from SQL over other views and return it."""
    df = spark.sql(query)
    df.createOrReplaceTempView(name)
    return df
