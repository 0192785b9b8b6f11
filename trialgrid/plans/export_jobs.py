"""Jobs over delivered registry CSV export files.

Every job takes the folder the export files land in.  Files are read as CSV text with a header line;
records are parsed with the export's dialect, malformed ones are quarantined with a reason, and clean
ones are typed and merged into the registry table keyed by study.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialgrid.functions.csv_text import EXPORT_COLUMNS, EXPORT_HEADER, encode_record
from trialgrid.operators import dedup, duration, frequency, prepare, quality, trend
from trialgrid.operators.joins import materialize
from trialgrid.operators.quality import bigint_from_text
from trialgrid.sinks.merge import merge_into
from trialgrid.plans.common import trials
from trialgrid.sinks.tables import source_tag, table_dir, write_table
from trialgrid.sources import export_files as ef

REGISTRY_COLUMNS = EXPORT_COLUMNS


def load_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records one per physical line, as a reader without multi-line support sees the files."""
    lines = ef.read_export_lines(spark, folder)
    return write_table(ef.single_line_records(lines, layouts=ef.file_layouts(lines)), "registry_csv_records")


def load_records_multiline(spark: SparkSession, folder: str) -> DataFrame:
    """Whole logical records, keeping line breaks inside quoted fields."""
    lines = ef.read_export_lines(spark, folder)
    return write_table(ef.parsed_records(ef.multiline_records(lines), layouts=ef.file_layouts(lines)), "registry_csv_records_multiline")


def quarantine_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean records and the quarantine of malformed ones; returns the quarantine."""
    lines = ef.read_export_lines(spark, folder)
    records, layouts = materialize(ef.multiline_records(lines)), ef.file_layouts(lines)
    write_table(ef.clean_records(records, layouts), "registry_csv_clean_records")
    return write_table(ef.quarantine(records, layouts), "registry_csv_quarantine")


def load_mixed_layouts(spark: SparkSession, folder: str, extra_columns=("export_batch",)) -> DataFrame:
    """Clean records of files whose headers differ in the order and number of their columns, in one table.

    Each value goes to the column that its own file's header names; a column that a file lacks is null.
    """
    lines = ef.read_export_lines(spark, folder)
    columns = (*REGISTRY_COLUMNS, *extra_columns)
    rows = ef.clean_records(ef.multiline_records(lines), ef.file_layouts(lines), columns)
    return write_table(rows.select(*[_typed(c) for c in columns]), "registry_mixed_layouts")


def audit_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: lines, records, malformed records, blank lines, CRLF use and header check."""
    return ef.file_audit(ef.read_export_lines(spark, folder))


def typed_registry_rows(clean: DataFrame, *keep: str) -> DataFrame:
    """Clean parsed records with a study id, enrollment as bigint, other values as text; ``keep`` columns lead."""
    return clean.where(F.col("nct_number").isNotNull()).select(*keep, *[_typed(c) for c in REGISTRY_COLUMNS])


def _typed(column: str) -> Column:
    return bigint_from_text(F.col(column)).alias(column) if column == "enrollment" else F.col(column)


def apply_export_lines(lines: DataFrame, registry_path: str, quarantine_path: str) -> DataFrame:
    """Parse, quarantine and merge one delivery (any set of whole files) into the registry table.

    Both merges are keyed and order-insensitive, so applying the same files again changes nothing.
    """
    records, layouts = ef.multiline_records(lines), ef.file_layouts(lines)
    merge_into(ef.quarantine(records, layouts), quarantine_path, _one_per_record)
    return merge_into(typed_registry_rows(ef.clean_records(records, layouts)), registry_path, dedup.latest_snapshot_rows)


def _one_per_record(q: DataFrame) -> DataFrame:
    """Equal rows once: a file applied again adds nothing, files of equal names keep their own records."""
    return q.distinct()


def export_to_registry(spark: SparkSession, folder: str, registry_path: str | None = None) -> DataFrame:
    """Load delivered export files into the registry table, one row per study."""
    base = table_dir(spark, f"registry/{source_tag(folder)}")
    lines = ef.read_export_lines(spark, folder)
    return apply_export_lines(lines, registry_path or f"{base}/studies", f"{base}/quarantine")


def infer_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Narrowest type that holds every non-null value of each export column, in one aggregation.

    The order of candidates follows Spark's CSV inference: int, bigint, double, boolean, date,
    timestamp, else string; dates follow the registry date rule, timestamps a date with a time part.
    """
    lines = ef.read_export_lines(spark, folder)
    records = ef.parsed_records(ef.multiline_records(lines), layouts=ef.file_layouts(lines))
    checks = {
        "int": lambda c: c.rlike(r"^[+-]?[0-9]+$") & c.try_cast(T.IntegerType()).isNotNull(),
        "bigint": lambda c: c.rlike(r"^[+-]?[0-9]+$") & c.try_cast(T.LongType()).isNotNull(),
        "double": lambda c: c.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"),
        "boolean": lambda c: F.lower(c).isin("true", "false"),
        "date": lambda c: c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & c.try_cast(T.DateType()).isNotNull(),
        "timestamp": lambda c: c.rlike(r"^[0-9]{4}-[0-9]{2}(-[0-9]{2}([ T][0-9:.]+)?)?$") & c.try_cast(T.TimestampType()).isNotNull(),
    }
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, col in enumerate(EXPORT_COLUMNS):
        c = F.col(col)
        aggs.append(F.count(c).alias(f"__nn{i}"))
        for t, fn in checks.items():
            aggs.append(F.count_if(c.isNotNull() & fn(c)).alias(f"__{t}{i}"))
    counts = records.agg(*aggs)
    rows = []
    for i, col in enumerate(EXPORT_COLUMNS):
        nn = F.col(f"__nn{i}")
        inferred = F.lit("string")
        for t in reversed(list(checks)):
            inferred = F.when((nn > 0) & (F.col(f"__{t}{i}") == nn), F.lit(t)).otherwise(inferred)
        rows.append(F.struct(F.lit(i + 1).alias("position"), F.lit(col).alias("column_name"),
                             F.lit(EXPORT_HEADER[i]).alias("header_name"), inferred.alias("inferred_type"),
                             nn.alias("non_null"), (F.col("__rows") - nn).alias("nulls")))
    return counts.select(F.inline(F.array(*rows)))


def write_csv_files(named: DataFrame, path: str) -> None:
    """Rows as CSV files in the export's dialect, under a header of their column names."""
    (named.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", '""').option("nullValue", "").csv(path))


def export_registry_csv(dedup_rows: DataFrame, path: str) -> DataFrame:
    """Write studies in the export's CSV dialect with its header; returns (nct_number, line)."""
    out = dedup_rows.select(*REGISTRY_COLUMNS)
    write_csv_files(out.select(*[F.col(c).alias(h) for c, h in zip(REGISTRY_COLUMNS, EXPORT_HEADER)]), path)
    return out.select("nct_number", encode_record([F.col(c) for c in REGISTRY_COLUMNS]).alias("line"))


def registry_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The deduplicated registry written back out as export CSV files, one encoded line per study."""
    out = f"{table_dir(spark, 'registry_csv_export')}/{source_tag(base_dir)}-{uuid.uuid4().hex[:12]}"
    return export_registry_csv(dedup.latest_snapshot_rows(trials(spark, base_dir)), out)


def registry_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """The whole registry job over delivered export files, answers stacked in one table.

    Load the files (one record per physical line, values as text), validate them (row count and null
    profile, written as tables), prepare the registry, register it and its condition tokens as views,
    write it, answer the four questions, write each answer, and stack them as
    (question, label, value, rank).
    """
    lines = ef.read_export_lines(spark, folder)
    records = ef.single_line_records(lines, layouts=ef.file_layouts(lines)).drop("file_name", "line_no")
    records = write_table(records, "analysis_records")
    write_table(quality.row_count(records), "analysis_row_count")
    write_table(quality.null_profile(records, ["conditions", "study_type", "completion_date"]), "analysis_null_profile")
    prepared = write_table(prepare.prepare_trials(records), "analysis_prepared_trials")
    prepared.createOrReplaceTempView("prepared_trials")
    frequency.explode_tokens(prepared, "conditions").createOrReplaceTempView("condition_tokens")

    types = write_table(frequency.value_counts(prepared, "study_type", 20, name="label"), "analysis_study_types")
    conds = write_table(frequency.top_tokens(spark.table("prepared_trials"), name="label"), "analysis_top_conditions")
    stats = write_table(duration.duration_stats(duration.durations(prepared, keep=())), "analysis_duration_stats")
    years = write_table(trend.keyword_trend(prepared, "diabetes", "COMPLETED"), "analysis_diabetes_trend")

    def ranked(df: DataFrame, question: str) -> DataFrame:
        return df.select(F.lit(question).alias("question"), "label", F.col("Frequency").cast("double").alias("value"),
                         F.row_number().over(_rank_window()).cast("int").alias("rank"))

    stat_names = ["trials_measured", "mean_duration_months", "stddev_duration_months", "min_duration_months",
                  "max_duration_months", "median_duration_months"]
    stat_rows = stats.select(F.inline(F.array(*[
        F.struct(F.lit("duration").alias("question"), F.lit(n).alias("label"),
                 F.col(n).cast("double").alias("value"), F.lit(None).cast("int").alias("rank")) for n in stat_names])))
    trend_rows = years.select(F.lit("diabetes_trend").alias("question"), F.col("Completion_Year").cast("string").alias("label"),
                              F.col("Diabetes_Studies").cast("double").alias("value"), F.lit(None).cast("int").alias("rank"))
    return ranked(types, "study_type").unionByName(ranked(conds, "condition")).unionByName(stat_rows).unionByName(trend_rows)


def _rank_window() -> Window:
    # Over an already truncated top-k table of at most k rows.
    return Window.orderBy(F.col("Frequency").desc(), F.col("label").asc())
