"""CSV files with a header, in the registry export's dialect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             multiline: bool = False) -> DataFrame:
    """Read CSV files with a header; a doubled quote inside a quoted field is a literal quote.

    Without a schema the column types are inferred from the data, which costs an extra pass over the
    files; pass a schema for production loads.  Line breaks inside quoted fields are honoured only with
    ``multiline=True``, which reads each file in one task.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multiline)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)
