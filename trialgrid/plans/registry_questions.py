"""The registry's four questions and the steps that feed them.

Validate the raw table (row count, null profile, types), prepare it (drop unused columns, standardize
dates), then answer: how often each study type occurs, which conditions are mentioned most, how long
trials last, and how many completed diabetes studies ended in each year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialgrid.operators import duration, frequency, prepare, quality, trend
from trialgrid.plans import sql
from trialgrid.plans.common import CHECKED_NULL_COLUMNS, EXPECTED_TYPES, trials
from trialgrid.sinks.tables import write_table

PREVIEW_ORDER = ("start_date", "study_type", "study_status", "conditions", "completion_date")


def registry_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of loaded registry records, repeats included."""
    return quality.row_count(trials(spark, base_dir))


REGISTRY_ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS total_records FROM trials"


def registry_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null count and share of the columns the questions depend on, on the raw table."""
    return quality.null_profile(trials(spark, base_dir), list(CHECKED_NULL_COLUMNS))


def _null_profile_sql(cols, with_empty=False):
    parts = []
    for c in cols:
        empty = f", count_if({c} = '')::BIGINT AS empty_count" if with_empty else ""
        parts.append(
            f"SELECT '{c}' AS column_name, count_if({c} IS NULL)::BIGINT AS null_count, "
            f"round(100.0 * count_if({c} IS NULL) / nullif(count(*), 0), 1)::DOUBLE AS null_pct{empty} FROM trials")
    return " UNION ALL ".join(parts)


REGISTRY_NULL_PROFILE_SQL = _null_profile_sql(CHECKED_NULL_COLUMNS)


def null_profile_all_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null and empty-string counts of every column of the raw table, in one scan."""
    return quality.null_profile(trials(spark, base_dir), None, with_empty=True)


NULL_PROFILE_ALL_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (count(*) FILTER (WHERE {c} IS NULL))::BIGINT AS null_count, "
    f"round(100.0 * count(*) FILTER (WHERE {c} IS NULL) / nullif(count(*), 0), 1)::DOUBLE AS null_pct, "
    + (f"(count(*) FILTER (WHERE {c} = ''))::BIGINT" if c != "enrollment" else "0::BIGINT")
    + " AS empty_count FROM trials"
    for c in sql.TRIALS_COLUMNS
)


def registry_schema_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded versus expected column types, with the count of values that will not convert."""
    return quality.schema_check(trials(spark, base_dir), EXPECTED_TYPES)


REGISTRY_SCHEMA_CHECK_SQL = " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, 'date' AS actual_type, 'date' AS expected_type, 0::BIGINT AS uncastable_count"
     for c in ()]
    + [f"SELECT '{c}' AS column_name, 'string' AS actual_type, 'date' AS expected_type, "
       f"count_if({c} IS NOT NULL AND {sql.registry_date_sql(c)} IS NULL)::BIGINT AS uncastable_count FROM trials"
       for c in ("start_date", "completion_date", "last_update_posted")]
    + ["SELECT 'enrollment', 'bigint', 'bigint', 0::BIGINT"]
    + [f"SELECT '{c}', 'string', 'string', 0::BIGINT" for c in (
        "nct_number", "study_title", "acronym", "study_status", "conditions", "interventions", "sponsor",
        "collaborators", "funder_type", "study_type", "study_design", "phases")]
)


def prepare_trials(spark: SparkSession, base_dir: str) -> DataFrame:
    """The prepared registry, written as a table and read back."""
    return write_table(prepare.prepare_trials(trials(spark, base_dir)), "prepared_trials")


PREPARE_TRIALS_SQL = (
    "SELECT study_status, conditions, funder_type, study_type, phases, "
    f"{sql.START} AS start_date, {sql.COMPLETION} AS completion_date, last_update_posted FROM trials"
)


def preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """First five prepared rows in a fixed order (nulls last), so the preview is repeatable."""
    prepared = prepare.prepare_trials(trials(spark, base_dir))
    return prepared.orderBy(*[F.col(c).asc_nulls_last() for c in PREVIEW_ORDER]).limit(5)


def study_type_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most frequent study types as stored (nulls excluded)."""
    return frequency.value_counts(trials(spark, base_dir), "study_type", 20, name="Study Type")


STUDY_TYPE_FREQUENCY_SQL = (
    'SELECT study_type AS "Study Type", count(*)::BIGINT AS Frequency FROM trials WHERE study_type IS NOT NULL '
    "GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20"
)


def condition_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """One normalized row per item of each study's conditions list."""
    return frequency.explode_tokens(trials(spark, base_dir), "conditions")


CONDITION_TOKENS_SQL = sql.TOKENS


def top_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 most mentioned normalized conditions."""
    return frequency.top_tokens(trials(spark, base_dir))


TOP_CONDITIONS_SQL = (
    f"SELECT Condition, count(*)::BIGINT AS Frequency FROM ({sql.TOKENS}) GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"
)


def condition_token_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mention count of every normalized condition."""
    return frequency.token_frequency(trials(spark, base_dir))


CONDITION_TOKEN_FREQUENCY_SQL = f"SELECT Condition, count(*)::BIGINT AS Frequency FROM ({sql.TOKENS}) GROUP BY 1"


def trial_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length in months of every row with a valid date pair."""
    return duration.durations(trials(spark, base_dir))


TRIAL_DURATIONS_SQL = f"SELECT nct_number, start_date, completion_date, duration_months FROM ({sql.DURATIONS})"


def trial_duration_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, deviation, min, max and exact median of trial lengths."""
    return duration.duration_stats(duration.durations(trials(spark, base_dir)))


def _stats_sql(group: str = "") -> str:
    sel = f"{group}, " if group else ""
    tail = f" GROUP BY {group}" if group else ""
    return (
        f"SELECT {sel}count(duration_months)::BIGINT AS trials_measured, "
        "round(avg(duration_months), 2) AS mean_duration_months, "
        "round(stddev_samp(duration_months), 2) AS stddev_duration_months, "
        "min(duration_months) AS min_duration_months, max(duration_months) AS max_duration_months, "
        "quantile_cont(duration_months, 0.5) AS median_duration_months "
        f"FROM ({sql.DURATIONS}){tail}"
    )


TRIAL_DURATION_STATS_SQL = _stats_sql()


def keyword_yearly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed studies mentioning diabetes, per completion year."""
    return trend.keyword_trend(trials(spark, base_dir), "diabetes", "COMPLETED")


KEYWORD_YEARLY_TREND_SQL = (
    f"SELECT year({sql.COMPLETION})::INTEGER AS Completion_Year, count(*)::BIGINT AS Diabetes_Studies FROM trials "
    f"WHERE contains(lower(conditions), 'diabetes') AND study_status = 'COMPLETED' AND {sql.COMPLETION} IS NOT NULL "
    "GROUP BY 1 ORDER BY 1"
)


def trend_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart-ready diabetes trend: years filled, change from the previous year, peak flags."""
    yearly = trend.keyword_trend(trials(spark, base_dir), "diabetes", "COMPLETED")
    return trend.trend_series(yearly, "Completion_Year", "Diabetes_Studies")


TREND_SERIES_SQL = (
    f"WITH y AS ({KEYWORD_YEARLY_TREND_SQL}), "
    "r AS (SELECT unnest(range(min(Completion_Year), max(Completion_Year) + 1))::INTEGER AS year FROM y "
    "HAVING count(*) > 0), "
    "f AS (SELECT r.year, coalesce(y.Diabetes_Studies, 0)::BIGINT AS n FROM r LEFT JOIN y ON r.year = y.Completion_Year) "
    "SELECT year, n, (n - lag(n) OVER (ORDER BY year))::BIGINT AS yoy_change, n = max(n) OVER () AS is_peak FROM f"
)
