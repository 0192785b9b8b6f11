"""The registry job's building blocks, each bound to the registry table.

These are single Spark operations -- filters, projections, aggregates, sorts and scalar functions --
exposed one by one over ``trials`` so that each can be run, inspected with ``explain`` and checked on
its own.  The composite jobs in ``registry_questions`` are built from the same calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialgrid.functions.dates import months_between, months_between_sql, registry_date_of
from trialgrid.functions.text import contains_ignore_case, split_items
from trialgrid.operators import duration, frequency, prepare, quality
from trialgrid.plans import sql
from trialgrid.plans.common import trials
from trialgrid.sources import views


def _prepared(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.prepare_trials(trials(spark, base_dir))


def _durations(spark: SparkSession, base_dir: str) -> DataFrame:
    return duration.durations(trials(spark, base_dir))


# ---- views ------------------------------------------------------------------------------------------

def temp_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the prepared registry as view prepared_registry."""
    return views.register(_prepared(spark, base_dir), "prepared_registry")


TEMP_VIEW_SQL = (
    "SELECT study_status, conditions, funder_type, study_type, phases, "
    f"{sql.START} AS start_date, {sql.COMPLETION} AS completion_date, last_update_posted FROM trials"
)


def view_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the view back under another spelling of its name."""
    views.register(_prepared(spark, base_dir), "prepared_registry")
    return views.view_scan(spark, "Prepared_Registry")


VIEW_SCAN_SQL = TEMP_VIEW_SQL


def derived_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mentions per condition as a view defined over a view of the registry's condition tokens."""
    prepared = views.register(_prepared(spark, base_dir), "prepared_registry")
    views.register(frequency.explode_tokens(prepared, "conditions"), "condition_mentions")
    return views.derived_view(
        spark, "condition_counts", "SELECT Condition, count(*) AS Frequency FROM condition_mentions GROUP BY Condition")


DERIVED_VIEW_SQL = f"SELECT Condition, count(*)::BIGINT AS Frequency FROM ({sql.TOKENS}) GROUP BY 1"


# ---- validation -------------------------------------------------------------------------------------

def row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of rows."""
    return quality.row_count(trials(spark, base_dir))


ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS total_records FROM trials"


# ---- projections, filters and predicates ------------------------------------------------------------

def drop_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The registry without the columns the questions never read."""
    return prepare.drop_columns(trials(spark, base_dir), prepare.UNUSED_COLUMNS)


DROP_COLUMNS_SQL = (
    "SELECT study_status, conditions, funder_type, study_type, phases, start_date, completion_date, "
    "last_update_posted FROM trials"
)


def replace_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both dates replaced in place by their registry-rule dates, other columns unchanged."""
    return prepare.standardize_dates(trials(spark, base_dir))


REPLACE_COLUMNS_SQL = (
    f"SELECT * REPLACE ({sql.START} AS start_date, {sql.COMPLETION} AS completion_date) FROM trials"
)


def select_alias(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns and expressions under display names, including names with spaces."""
    t = trials(spark, base_dir)
    return t.select(F.col("study_type").alias("Study Type"), F.col("conditions").alias("Conditions"),
                    F.year(registry_date_of(t, "completion_date")).alias("Completion_Year"))


SELECT_ALIAS_SQL = (
    f'SELECT study_type AS "Study Type", conditions AS "Conditions", year({sql.COMPLETION})::INTEGER AS Completion_Year FROM trials'
)


def filter_is_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows without conditions."""
    return trials(spark, base_dir).where(F.col("conditions").isNull())


FILTER_IS_NULL_SQL = "SELECT * FROM trials WHERE conditions IS NULL"


def filter_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with a study type."""
    return trials(spark, base_dir).where(F.col("study_type").isNotNull())


FILTER_NOT_NULL_SQL = "SELECT * FROM trials WHERE study_type IS NOT NULL"


def filter_equals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose status is exactly COMPLETED (case and spaces matter)."""
    return trials(spark, base_dir).where(F.col("study_status") == "COMPLETED")


FILTER_EQUALS_SQL = "SELECT * FROM trials WHERE study_status = 'COMPLETED'"


def filter_non_empty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Condition pieces that are not exactly empty; blank pieces stay."""
    return frequency.item_pieces(trials(spark, base_dir), "conditions").select(F.col("__piece").alias("piece"))


FILTER_NON_EMPTY_SQL = (
    "SELECT p AS piece FROM (SELECT unnest(string_split(conditions, '|')) AS p FROM trials "
    "WHERE conditions IS NOT NULL) WHERE p <> ''"
)


def filter_valid_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepared rows that end on or after their start."""
    return duration.valid_intervals(_prepared(spark, base_dir))


FILTER_VALID_INTERVAL_SQL = (
    f"SELECT * FROM ({TEMP_VIEW_SQL}) WHERE start_date IS NOT NULL AND completion_date IS NOT NULL "
    "AND completion_date >= start_date"
)


def filter_contains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose conditions mention diabetes in any case."""
    return trials(spark, base_dir).where(contains_ignore_case("conditions", "diabetes"))


FILTER_CONTAINS_SQL = "SELECT * FROM trials WHERE contains(lower(conditions), 'diabetes')"


def filter_conjunction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed rows that mention diabetes and have a completion date (a null predicate drops the row)."""
    p = _prepared(spark, base_dir)
    return p.where(contains_ignore_case("conditions", "diabetes") & (F.col("study_status") == "COMPLETED")
                   & F.col("completion_date").isNotNull())


FILTER_CONJUNCTION_SQL = (
    f"SELECT * FROM ({TEMP_VIEW_SQL}) WHERE contains(lower(conditions), 'diabetes') AND study_status = 'COMPLETED' "
    "AND completion_date IS NOT NULL"
)


# ---- generator --------------------------------------------------------------------------------------

def explode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every piece of every conditions list, empty pieces included; null lists give no rows."""
    return trials(spark, base_dir).select(F.explode(split_items("conditions")).alias("piece"))


EXPLODE_SQL = "SELECT unnest(string_split(conditions, '|')) AS piece FROM trials WHERE conditions IS NOT NULL"


# ---- aggregations -----------------------------------------------------------------------------------

def group_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per study status as stored (null is a value)."""
    return trials(spark, base_dir).groupBy("study_status").agg(F.count(F.lit(1)).alias("n"))


GROUP_COUNT_SQL = "SELECT study_status, count(*)::BIGINT AS n FROM trials GROUP BY 1"


def group_by_expression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per completion year, grouping on the computed key by its alias."""
    t = trials(spark, base_dir)
    return t.groupBy(F.year(registry_date_of(t, "completion_date")).alias("Completion_Year")).agg(
        F.count(F.lit(1)).alias("n"))


GROUP_BY_EXPRESSION_SQL = f"SELECT year({sql.COMPLETION})::INTEGER AS Completion_Year, count(*)::BIGINT AS n FROM trials GROUP BY 1"


def agg_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of rows with a valid date pair."""
    return _durations(spark, base_dir).agg(F.count(F.lit(1)).alias("trials_measured"))


AGG_COUNT_SQL = f"SELECT count(*)::BIGINT AS trials_measured FROM ({sql.DURATIONS})"


def _one_stat(spark, base_dir, fn, name):
    return _durations(spark, base_dir).agg(fn(F.col("duration_months")).alias(name))


def agg_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean trial length, rounded to 2 decimals."""
    return _one_stat(spark, base_dir, lambda c: F.round(F.avg(c), 2), "mean_duration_months")


AGG_MEAN_SQL = f"SELECT round(avg(duration_months), 2) AS mean_duration_months FROM ({sql.DURATIONS})"


def agg_stddev(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample standard deviation of trial length, rounded to 2 decimals."""
    return _one_stat(spark, base_dir, lambda c: F.round(F.stddev_samp(c), 2), "stddev_duration_months")


AGG_STDDEV_SQL = f"SELECT round(stddev_samp(duration_months), 2) AS stddev_duration_months FROM ({sql.DURATIONS})"


def agg_min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shortest trial length."""
    return _one_stat(spark, base_dir, F.min, "min_duration_months")


AGG_MIN_SQL = f"SELECT min(duration_months) AS min_duration_months FROM ({sql.DURATIONS})"


def agg_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longest trial length."""
    return _one_stat(spark, base_dir, F.max, "max_duration_months")


AGG_MAX_SQL = f"SELECT max(duration_months) AS max_duration_months FROM ({sql.DURATIONS})"


def agg_percentile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact interpolated median trial length."""
    return _one_stat(spark, base_dir, lambda c: F.percentile(c, F.lit(0.5)), "median_duration_months")


AGG_PERCENTILE_SQL = f"SELECT quantile_cont(duration_months, 0.5) AS median_duration_months FROM ({sql.DURATIONS})"


# ---- sorts and top-k --------------------------------------------------------------------------------

def sort_desc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every condition token by mention count, largest first."""
    return frequency.token_frequency(trials(spark, base_dir)).orderBy(F.col("Frequency").desc(), "Condition")


SORT_DESC_SQL = f"SELECT Condition, count(*)::BIGINT AS Frequency FROM ({sql.TOKENS}) GROUP BY 1 ORDER BY 2 DESC, 1"


def sort_asc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per completion year in chronological order."""
    return group_by_expression(spark, base_dir).orderBy(F.col("Completion_Year").asc_nulls_first())


SORT_ASC_SQL = GROUP_BY_EXPRESSION_SQL + " ORDER BY 1 NULLS FIRST"


def top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 most frequent study statuses as stored, ties to the smaller status."""
    counted = trials(spark, base_dir).where(F.col("study_status").isNotNull()).groupBy("study_status").agg(
        F.count(F.lit(1)).alias("n"))
    return frequency.top_k(counted, "n", 5, "study_status")


TOP_K_SQL = ("SELECT study_status, count(*)::BIGINT AS n FROM trials WHERE study_status IS NOT NULL "
             "GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5")


# ---- scalar functions -------------------------------------------------------------------------------

def str_lower(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased conditions text."""
    return trials(spark, base_dir).select("nct_number", F.lower("conditions").alias("conditions"))


STR_LOWER_SQL = "SELECT nct_number, lower(conditions) AS conditions FROM trials"


def str_trim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sponsor names with outer spaces stripped (tabs and no-break spaces stay)."""
    return trials(spark, base_dir).select("nct_number", F.trim("sponsor").alias("sponsor"))


STR_TRIM_SQL = "SELECT nct_number, trim(sponsor, ' ') AS sponsor FROM trials"


def str_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conditions split on the literal pipe, empty pieces kept."""
    return trials(spark, base_dir).select("nct_number", split_items("conditions").alias("items"))


STR_SPLIT_SQL = "SELECT nct_number, string_split(conditions, '|') AS items FROM trials"


def date_cast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both study dates as dates under the registry date rule (unconvertible text gives null)."""
    t = trials(spark, base_dir)
    return t.select("nct_number", registry_date_of(t, "start_date").alias("start_date"),
                    registry_date_of(t, "completion_date").alias("completion_date"))


DATE_CAST_SQL = f"SELECT nct_number, {sql.START} AS start_date, {sql.COMPLETION} AS completion_date FROM trials"


def date_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar year of the completion date."""
    t = trials(spark, base_dir)
    return t.select("nct_number", F.year(registry_date_of(t, "completion_date")).alias("completion_year"))


DATE_YEAR_SQL = f"SELECT nct_number, year({sql.COMPLETION})::INTEGER AS completion_year FROM trials"


def date_months_between(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fractional months from start to completion for every row with both dates (reversed included)."""
    t = date_cast(spark, base_dir)
    return t.select("nct_number", months_between("completion_date", "start_date").alias("months")).where(
        F.col("months").isNotNull())


DATE_MONTHS_BETWEEN_SQL = (
    f"SELECT nct_number, {months_between_sql('e', 's')} AS months FROM (SELECT nct_number, {sql.START} AS s, "
    f"{sql.COMPLETION} AS e FROM trials) WHERE s IS NOT NULL AND e IS NOT NULL"
)


def math_round(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trial lengths rounded half-up to 2 decimals."""
    return _durations(spark, base_dir).select("nct_number", F.round("duration_months", 2).alias("duration_months"))


MATH_ROUND_SQL = f"SELECT nct_number, round(duration_months, 2) AS duration_months FROM ({sql.DURATIONS})"


def math_percent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of all rows held by each study type, in percent to one decimal."""
    t = trials(spark, base_dir)
    counts = t.groupBy("study_type").agg(F.count(F.lit(1)).alias("n"))
    total = t.agg(F.count(F.lit(1))).scalar()
    return counts.select("study_type", "n", quality.percent(F.col("n"), total).alias("pct"))


MATH_PERCENT_SQL = (
    "SELECT study_type, count(*)::BIGINT AS n, round(100.0 * count(*) / (SELECT count(*) FROM trials), 1)::DOUBLE AS pct "
    "FROM trials GROUP BY 1"
)
