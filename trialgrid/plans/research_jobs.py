"""Jobs on where research is heading: steps between phases, terminated studies, and expected studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialgrid.functions.dates import months_between_sql
from trialgrid.operators import matching, phases, trend
from trialgrid.operators.dedup import latest_snapshot_rows
from trialgrid.operators.joins import materialize
from trialgrid.plans import sql
from trialgrid.plans.common import keywords, trials
from trialgrid.sinks.tables import write_table

# The last full year of the registry export, and the last year that the tested forecast may know.
LAST_FULL_YEAR, LAST_KNOWN_YEAR = 2024, 2021


def phase_progression(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often and how fast sponsors carry research on a condition on to the next trial phase."""
    return phases.phase_progress(latest_snapshot_rows(trials(spark, base_dir)))


PHASE_PROGRESSION_SQL = (
    "WITH s AS (SELECT sponsor, conditions, phases, " + sql.START + f" AS start FROM ({sql.SNAPSHOT_DEDUP})), "
    "p AS (SELECT sponsor, conditions, start, unnest(string_split(phases, '|')) AS phase FROM s WHERE sponsor IS NOT NULL AND start IS NOT NULL), "
    "c AS (SELECT sponsor, start, phase, unnest(string_split(conditions, '|')) AS piece FROM p), "
    "r AS (SELECT DISTINCT sponsor, start, trim(lower(piece), ' ') AS condition, phase, "
    "list_position(['EARLY_PHASE1', 'PHASE1', 'PHASE2', 'PHASE3', 'PHASE4'], phase) AS step FROM c WHERE piece <> ''), "
    "e AS (SELECT sponsor, condition, phase, step, min(start) AS entered FROM r WHERE step BETWEEN 1 AND 4 GROUP BY ALL), "
    "n AS (SELECT e.*, (SELECT min(r.start) FROM r WHERE r.sponsor = e.sponsor AND r.condition = e.condition "
    "AND r.step = e.step + 1 AND r.start >= e.entered) AS went_on FROM e) "
    f"SELECT condition, phase, count(*), count(went_on), median({months_between_sql('went_on', 'entered')}) FROM n GROUP BY ALL"
)


def terminated_study_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each terminated study with the comparable completed study that started closest to it."""
    return matching.nearest_starts(latest_snapshot_rows(trials(spark, base_dir)))


TERMINATED_STUDY_MATCHES_SQL = (
    f"WITH s AS (SELECT nct_number, study_status, study_type, phases, {sql.START} AS start, "
    "list_transform(list_filter(string_split(conditions, '|'), lambda x: x <> ''), lambda x: trim(lower(x), ' ')) AS names "
    f"FROM ({sql.SNAPSHOT_DEDUP})), "
    "m AS (SELECT t.nct_number, c.nct_number AS matched, abs(date_diff('day', t.start, c.start)) AS apart FROM s t JOIN s c "
    "ON t.study_status = 'TERMINATED' AND c.study_status = 'COMPLETED' AND t.study_type IS NOT DISTINCT FROM c.study_type "
    "AND t.phases IS NOT DISTINCT FROM c.phases AND list_has_any(t.names, c.names) AND t.start IS NOT NULL AND c.start IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY t.nct_number ORDER BY apart, matched) = 1) "
    "SELECT nct_number, matched, apart FROM s LEFT JOIN m USING (nct_number) WHERE study_status = 'TERMINATED'"
)


def keyword_trend_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Studies expected to match each search term in the next three years, and in three known years for comparison.

    The error in the known years is written as a one-row table, next to that of repeating the last count.
    """
    terms = keywords(spark, base_dir)
    yearly = materialize(trend.keyword_trends(trials(spark, base_dir), terms))
    ids = terms.select("keyword_id")
    tested = trend.forecast(ids, yearly, "keyword_id", "completion_year", "studies", LAST_KNOWN_YEAR)
    ahead = trend.forecast(ids, yearly, "keyword_id", "completion_year", "studies", LAST_FULL_YEAR)
    both = tested.withColumn("held_back", F.lit(True)).union(ahead.withColumn("held_back", F.lit(False)))
    out = write_table(both.select("keyword_id", "completion_year", "held_back", "expected"), "keyword_trend_forecast")
    last = yearly.where(F.col("completion_year") == LAST_KNOWN_YEAR).select("keyword_id", F.col("studies").alias("repeated"))
    known = out.where("held_back").join(yearly, ["keyword_id", "completion_year"], "left").join(last, "keyword_id", "left").fillna(0)
    write_table(known.agg(F.sum(F.abs(F.col("expected") - F.col("studies"))).alias("forecast_error"),
                          F.sum(F.abs(F.col("repeated") - F.col("studies"))).alias("repeating_error")), "keyword_trend_forecast_error")
    return out
