"""Validation of loaded registry tables: counts, null profiles, type checks and audits.

Each check is one aggregation pass over the table: per-column counters are built as one ``agg`` and
turned into rows afterwards, so a profile of any number of columns scans the data once and shuffles
only one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialgrid.functions.dates import registry_date
from trialgrid.functions.text import UNICODE_OUTER_WHITE_SPACE
from trialgrid.operators.joins import join_summary

BIGINT_TEXT = r"^[+-]?[0-9]+$"


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def row_count(df: DataFrame) -> DataFrame:
    """One row: total_records, the number of rows (an empty table gives 0)."""
    return df.agg(F.count(F.lit(1)).alias("total_records"))


def percent(part: Column, total: Column, scale: int = 1) -> Column:
    """100 * part / total rounded half-up; null when total is 0."""
    return F.round(
        F.try_divide(part.cast(T.DecimalType(38, 0)) * 100, total.cast(T.DecimalType(38, 0))), scale
    ).cast(T.DoubleType())


def null_profile(df: DataFrame, cols: list[str] | None = None, with_empty: bool = False) -> DataFrame:
    """Null count and percentage per column (true nulls only; empty strings are values)."""
    cols = list(cols) if cols is not None else df.columns
    aggs = [F.count(F.lit(1)).alias("__total")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(_q(c).isNull()).alias(f"__n{i}"))
        if with_empty:
            is_text = isinstance(df.schema[c].dataType, T.StringType)
            empty = F.count_if(_q(c) == "") if is_text else F.lit(0).cast(T.LongType())
            aggs.append(empty.alias(f"__e{i}"))
    counts = df.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        fields = [F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_count"),
                  percent(F.col(f"__n{i}"), F.col("__total")).alias("null_pct")]
        if with_empty:
            fields.append(F.col(f"__e{i}").alias("empty_count"))
        rows.append(F.struct(*fields))
    return counts.select(F.inline(F.array(*rows)))


def bigint_from_text(col: Column) -> Column:
    """Text -> bigint when it is an optionally signed decimal integer in range, else null."""
    return F.when(col.rlike(BIGINT_TEXT), col.try_cast(T.LongType()))


def converts_to(col: Column, actual: T.DataType, expected: str) -> Column:
    """Whether a non-null value of type ``actual`` converts to the ``expected`` type name."""
    if expected == "date":
        return registry_date(col, actual).isNotNull()
    if expected == "bigint":
        if isinstance(actual, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            return F.lit(True)
        return bigint_from_text(col.cast(T.StringType())).isNotNull()
    return F.lit(True)


def schema_check(df: DataFrame, expected: dict[str, str], default: str = "string") -> DataFrame:
    """Per column: loaded type, expected type and the count of non-null values that will not convert."""
    aggs = []
    for i, f in enumerate(df.schema.fields):
        want = expected.get(f.name, default)
        bad = _q(f.name).isNotNull() & ~converts_to(_q(f.name), f.dataType, want)
        aggs.append(F.count_if(bad).alias(f"__u{i}"))
    counts = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("actual_type"),
            F.lit(expected.get(f.name, default)).alias("expected_type"),
            F.col(f"__u{i}").alias("uncastable_count"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return counts.select(F.inline(F.array(*rows)))


def _melt(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, raw_value) per row and column, values as text; one pass, no shuffle."""
    pairs = [F.struct(F.lit(c).alias("column_name"), _q(c).cast(T.StringType()).alias("raw_value")) for c in cols]
    return df.select(F.inline(F.array(*pairs)))


def malformed_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Raw texts of date columns that fail the registry date rule, with their occurrence counts."""
    melted = _melt(df, cols)
    bad = melted.where(F.col("raw_value").isNotNull() & registry_date(F.col("raw_value")).isNull())
    return bad.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


def categorical_audit(df: DataFrame, cols: list[str]) -> DataFrame:
    """Spelling audit of code columns against their trimmed, upper-cased canonical form."""
    counted = _melt(df, cols).groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    canon = F.upper(F.regexp_replace(F.col("raw_value"), UNICODE_OUTER_WHITE_SPACE, ""))
    return counted.select(
        "column_name", "raw_value", "rows",
        F.when(canon != "", canon).alias("canonical"),
    ).withColumn("is_canonical", F.coalesce(F.col("raw_value") == F.col("canonical"), F.lit(False)))


def duplicate_keys(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Keys listed more than once, with how many copies differ and the newest date among them.

    Keys are counted alone first, so only rows of repeated keys are compared in full.
    """
    # Inside a struct, null keys equal each other in a join too.
    keyed = df.withColumn("__key", F.struct(_q(key)))
    repeated = keyed.groupBy("__key").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).select("__key")
    row = F.struct(*[_q(c) for c in df.columns])
    return (
        join_summary(keyed, repeated, ["__key"])
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(row).alias("distinct_rows"),
            F.max(registry_date(_q(date_col), df.schema[date_col].dataType)).alias("latest_update"),
        )
        .select(key, "rows", "distinct_rows", (F.col("distinct_rows") > 1).alias("conflicting"), "latest_update")
    )
