"""Reports over the registry snapshot beyond the four questions: sponsors, conditions, durations by
group, data-quality audits, structured fields and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialgrid.operators import activity, dedup, design, duration, frequency, quality, sampling, sponsors, survival, trend
from trialgrid.functions.dates import months_between_sql
from trialgrid.plans import sql
from trialgrid.plans.common import DATE_TEXT_COLUMNS, current_trials, keywords, trials
from trialgrid.sinks.tables import write_table


# ---- snapshot deduplication -------------------------------------------------------------------------

def trials_snapshot_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per study (latest update date, then smallest status), written as a table."""
    return write_table(dedup.latest_snapshot_rows(trials(spark, base_dir)), "trials_snapshot_dedup")


TRIALS_SNAPSHOT_DEDUP_SQL = sql.SNAPSHOT_DEDUP


def duplicate_study_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Studies listed more than once, how many distinct copies they have and their newest update."""
    return quality.duplicate_keys(trials(spark, base_dir), "nct_number", "last_update_posted")


DUPLICATE_STUDY_REPORT_SQL = (
    "SELECT nct_number, count(*)::BIGINT AS rows, count(DISTINCT t)::BIGINT AS distinct_rows, "
    "count(DISTINCT t) > 1 AS conflicting, max(d) AS latest_update FROM "
    f"(SELECT nct_number, trials AS t, {sql.LAST_UPDATE} AS d FROM trials) GROUP BY nct_number HAVING count(*) > 1"
)


# ---- sponsors ---------------------------------------------------------------------------------------

def top_sponsors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 lead sponsors with most studies in the deduplicated registry."""
    return sponsors.sponsor_counts(current_trials(spark, base_dir, "sponsor"), 20)


TOP_SPONSORS_SQL = (
    f"SELECT sponsor, count(*)::BIGINT AS studies FROM ({sql.current_trials('sponsor')}) WHERE sponsor IS NOT NULL "
    "GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20"
)


def sponsor_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sponsor: studies, completed, terminated and the completion share of those outcomes."""
    return sponsors.sponsor_outcomes(current_trials(spark, base_dir, "sponsor"))


SPONSOR_OUTCOMES_SQL = (
    "SELECT sponsor, studies, completed, terminated, CASE WHEN completed + terminated > 0 THEN "
    "completed::DOUBLE / (completed + terminated) END AS completion_share FROM (SELECT sponsor, count(*)::BIGINT AS studies, "
    "(count(*) FILTER (WHERE study_status = 'COMPLETED'))::BIGINT AS completed, (count(*) FILTER (WHERE study_status = 'TERMINATED'))::BIGINT AS terminated "
    f"FROM ({sql.current_trials('sponsor')}) WHERE sponsor IS NOT NULL GROUP BY sponsor)"
)

_DEDUP_TOKENS = (
    "SELECT sponsor, trim(lower(p), ' ') AS Condition FROM (SELECT sponsor, unnest(string_split(conditions, '|')) AS p "
    f"FROM ({sql.current_trials('sponsor', 'conditions')}) WHERE conditions IS NOT NULL AND sponsor IS NOT NULL) WHERE p <> ''"
)


def sponsor_top_condition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sponsor's most mentioned normalized condition."""
    return sponsors.sponsor_top_condition(current_trials(spark, base_dir, "sponsor", "conditions"))


SPONSOR_TOP_CONDITION_SQL = (
    "SELECT sponsor, Condition, mentions FROM (SELECT sponsor, Condition, count(*)::BIGINT AS mentions, "
    "row_number() OVER (PARTITION BY sponsor ORDER BY count(*) DESC, Condition) AS rn "
    f"FROM ({_DEDUP_TOKENS}) GROUP BY sponsor, Condition) WHERE rn = 1"
)


def sponsor_collaborator_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Studies per (lead sponsor, collaborator)."""
    return sponsors.sponsor_collaborator_pairs(current_trials(spark, base_dir, "sponsor", "collaborators"))


SPONSOR_COLLABORATOR_PAIRS_SQL = (
    "SELECT sponsor, collaborator, count(*)::BIGINT AS studies FROM (SELECT DISTINCT nct_number, sponsor, "
    "trim(p, ' ') AS collaborator FROM (SELECT nct_number, sponsor, unnest(string_split(collaborators, '|')) AS p "
    f"FROM ({sql.current_trials('sponsor', 'collaborators')}) WHERE sponsor IS NOT NULL AND collaborators IS NOT NULL) WHERE trim(p, ' ') <> '') "
    "GROUP BY 1, 2"
)


def sponsor_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sponsor names spelled several ways that differ only in case or white space."""
    return sponsors.sponsor_name_variants(trials(spark, base_dir))


SPONSOR_NAME_VARIANTS_SQL = (
    f"SELECT {sql.canonical('sponsor')} AS canonical, count(*)::BIGINT AS variants, sum(n)::BIGINT AS rows, "
    "arg_min(sponsor, (-n, sponsor)) AS most_common FROM (SELECT sponsor, count(*) AS n FROM trials "
    "WHERE sponsor IS NOT NULL GROUP BY 1) GROUP BY 1 HAVING count(*) > 1"
)


# ---- conditions -------------------------------------------------------------------------------------

def condition_yearly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mentions of each normalized condition per study start year."""
    return frequency.yearly_token_counts(trials(spark, base_dir))


CONDITION_YEARLY_COUNTS_SQL = (
    "SELECT trim(lower(p), ' ') AS Condition, y AS start_year, count(*)::BIGINT AS mentions FROM "
    f"(SELECT year({sql.START})::INTEGER AS y, unnest(string_split(conditions, '|')) AS p FROM trials "
    "WHERE conditions IS NOT NULL) WHERE p <> '' GROUP BY 1, 2"
)

_ROW_TOKENS = (
    "SELECT DISTINCT __r, trim(lower(p), ' ') AS c FROM (SELECT row_number() OVER () AS __r, "
    "unnest(string_split(conditions, '|')) AS p FROM trials WHERE conditions IS NOT NULL) WHERE p <> ''"
)


def condition_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows listing each unordered pair of different normalized conditions."""
    return frequency.cooccurrence(trials(spark, base_dir))


CONDITION_COOCCURRENCE_SQL = (
    f"WITH t AS ({_ROW_TOKENS}) SELECT a.c AS condition_a, b.c AS condition_b, count(*)::BIGINT AS studies "
    "FROM t a JOIN t b ON a.__r = b.__r AND a.c < b.c GROUP BY 1, 2"
)


def top_conditions_canonical(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 most mentioned conditions after folding all white space and case."""
    return frequency.canonical_frequency(trials(spark, base_dir))


TOP_CONDITIONS_CANONICAL_SQL = (
    f"SELECT {sql.canonical('p')} AS Condition, count(*)::BIGINT AS Frequency FROM ({sql.PIECES}) "
    f"WHERE {sql.canonical('p')} <> '' GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"
)


def condition_variant_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Condition spellings that a stricter normalization would merge."""
    return frequency.variant_groups(trials(spark, base_dir))


CONDITION_VARIANT_GROUPS_SQL = (
    f"SELECT {sql.canonical('p')} AS canonical, count(DISTINCT p)::BIGINT AS variants, count(*)::BIGINT AS mentions "
    f"FROM ({sql.PIECES}) GROUP BY 1 HAVING count(DISTINCT p) > 1"
)


def distinct_conditions_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct normalized conditions."""
    return frequency.approx_distinct_tokens(trials(spark, base_dir))


def heavy_hitter_conditions_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conditions holding at least half a percent of all mentions."""
    return frequency.heavy_hitters(trials(spark, base_dir), share=0.005)


HEAVY_HITTER_CONDITIONS_APPROX_SQL = (
    f"SELECT Condition, count(*)::BIGINT AS mentions FROM ({sql.TOKENS}) GROUP BY 1 "
    f"HAVING count(*) >= 0.005 * (SELECT count(*) FROM ({sql.TOKENS}))"
)


# ---- durations --------------------------------------------------------------------------------------

def median_duration_by_condition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median trial length and count per normalized condition."""
    durs = duration.durations(trials(spark, base_dir), keep=("conditions",))
    toks = frequency.distinct_row_tokens(durs, "conditions", keep=("duration_months",))
    per_token = toks.select("duration_months", F.explode("tokens").alias("Condition"))
    return per_token.groupBy("Condition").agg(
        F.count(F.lit(1)).alias("trials_measured"),
        F.percentile("duration_months", F.lit(0.5)).alias("median_duration_months"))


MEDIAN_DURATION_BY_CONDITION_SQL = (
    "SELECT Condition, count(*)::BIGINT AS trials_measured, quantile_cont(duration_months, 0.5) AS median_duration_months "
    "FROM (SELECT DISTINCT __r, duration_months, trim(lower(p), ' ') AS Condition FROM (SELECT row_number() OVER () AS __r, "
    f"duration_months, unnest(string_split(conditions, '|')) AS p FROM ({sql.DURATIONS}) WHERE conditions IS NOT NULL) "
    "WHERE p <> '') GROUP BY 1"
)


def duration_stats_by_study_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trial length statistics per study type as stored."""
    durs = duration.durations(trials(spark, base_dir), keep=("study_type",))
    return duration.duration_stats(durs, group=("study_type",))


def _stats_by(group_expr: str, name: str) -> str:
    return (
        f"SELECT {group_expr} AS {name}, count(*)::BIGINT AS trials_measured, round(avg(duration_months), 2) AS mean_duration_months, "
        "round(stddev_samp(duration_months), 2) AS stddev_duration_months, min(duration_months) AS min_duration_months, "
        "max(duration_months) AS max_duration_months, quantile_cont(duration_months, 0.5) AS median_duration_months "
        f"FROM ({sql.DURATIONS}) GROUP BY 1"
    )


DURATION_STATS_BY_STUDY_TYPE_SQL = _stats_by("study_type", "study_type")


def duration_stats_by_completion_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trial length statistics per completion year."""
    durs = duration.durations(trials(spark, base_dir))
    durs = durs.withColumn("completion_year", F.year("completion_date"))
    return duration.duration_stats(durs, group=("completion_year",))


DURATION_STATS_BY_COMPLETION_YEAR_SQL = _stats_by("year(completion_date)::INTEGER", "completion_year")


def duration_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact percentiles of trial length."""
    return duration.exact_percentiles(duration.durations(trials(spark, base_dir)))


DURATION_PERCENTILES_SQL = (
    "SELECT unnest([0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99])::DOUBLE AS p, "
    "unnest(coalesce(quantile_cont(duration_months, [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]), "
    f"[NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL])) AS value FROM ({sql.DURATIONS})"
)


def duration_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate percentiles of trial length, within a 1e-4 rank error."""
    return duration.approx_percentiles(duration.durations(trials(spark, base_dir)))


def active_trials_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trials running in each calendar month between their start and completion months."""
    return duration.active_per_month(duration.durations(trials(spark, base_dir)))


ACTIVE_TRIALS_PER_MONTH_SQL = (
    "SELECT m::DATE AS month_start, count(*)::BIGINT AS active FROM (SELECT unnest(range(date_trunc('month', start_date), "
    f"date_trunc('month', completion_date) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS m FROM ({sql.DURATIONS})) GROUP BY 1"
)


def interval_anomaly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per state of their start/completion pair."""
    return duration.interval_categories(trials(spark, base_dir))


INTERVAL_ANOMALY_COUNTS_SQL = (
    "SELECT CASE WHEN start_date IS NOT NULL AND s IS NULL THEN 'start_unparsed' "
    "WHEN completion_date IS NOT NULL AND e IS NULL THEN 'completion_unparsed' "
    "WHEN start_date IS NULL THEN 'start_missing' WHEN completion_date IS NULL THEN 'completion_missing' "
    "WHEN e < s THEN 'reversed' WHEN e = s THEN 'zero_length' ELSE 'valid' END AS category, count(*)::BIGINT AS rows "
    f"FROM (SELECT start_date, completion_date, {sql.START} AS s, {sql.COMPLETION} AS e FROM trials) GROUP BY 1"
)


def studies_missing_completion_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose completion date is null, for follow-up."""
    t = trials(spark, base_dir)
    return t.where(F.col("completion_date").isNull()).select("nct_number", "study_status", "study_type", "start_date")


STUDIES_MISSING_COMPLETION_DATE_SQL = (
    "SELECT nct_number, study_status, study_type, start_date FROM trials WHERE completion_date IS NULL"
)


# ---- keyword trends ---------------------------------------------------------------------------------

def keyword_matching_studies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed studies mentioning diabetes: the rows the yearly trend counts."""
    return trend.keyword_matches(trials(spark, base_dir), "diabetes", "COMPLETED")


KEYWORD_MATCHING_STUDIES_SQL = (
    f"SELECT nct_number, conditions, {sql.COMPLETION} AS completion_date, year({sql.COMPLETION})::INTEGER AS completion_year "
    f"FROM trials WHERE contains(lower(conditions), 'diabetes') AND study_status = 'COMPLETED' AND {sql.COMPLETION} IS NOT NULL"
)


def completions_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and completed rows per completion year, any status."""
    return trend.completions_per_year(trials(spark, base_dir))


COMPLETIONS_PER_YEAR_SQL = (
    f"SELECT year({sql.COMPLETION})::INTEGER AS completion_year, count(*)::BIGINT AS studies, "
    "(count(*) FILTER (WHERE study_status = 'COMPLETED'))::BIGINT AS completed FROM trials GROUP BY 1"
)


def keyword_trend_all_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly matching studies for every search term, each with its own status condition."""
    return trend.keyword_trends(trials(spark, base_dir), keywords(spark, base_dir))


KEYWORD_TREND_ALL_KEYWORDS_SQL = (
    "SELECT k.keyword_id, year(t.e)::INTEGER AS completion_year, count(*)::BIGINT AS studies FROM "
    f"(SELECT conditions, study_status, {sql.COMPLETION} AS e FROM trials) t JOIN keywords k "
    "ON contains(lower(t.conditions), lower(k.keyword)) AND (k.study_status IS NULL OR k.study_status = t.study_status) "
    "WHERE t.conditions IS NOT NULL AND t.e IS NOT NULL GROUP BY 1, 2"
)


def keyword_trend_series_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart-ready yearly series for every search term."""
    yearly = trend.keyword_trends(trials(spark, base_dir), keywords(spark, base_dir))
    return trend.trend_series(yearly, "completion_year", "studies", by=("keyword_id",))


KEYWORD_TREND_SERIES_ALL_SQL = (
    f"WITH y AS ({KEYWORD_TREND_ALL_KEYWORDS_SQL}), "
    "r AS (SELECT keyword_id, unnest(range(min(completion_year), max(completion_year) + 1))::INTEGER AS year FROM y GROUP BY 1), "
    "f AS (SELECT r.keyword_id, r.year, coalesce(y.studies, 0)::BIGINT AS n FROM r LEFT JOIN y "
    "ON r.keyword_id = y.keyword_id AND r.year = y.completion_year) "
    "SELECT keyword_id, year, n, (n - lag(n) OVER (PARTITION BY keyword_id ORDER BY year))::BIGINT AS yoy_change, "
    "n = max(n) OVER (PARTITION BY keyword_id) AS is_peak FROM f"
)


# ---- audits and structured fields -------------------------------------------------------------------

def malformed_date_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw date texts that fail the registry date rule, per column, with their counts."""
    return quality.malformed_values(trials(spark, base_dir), list(DATE_TEXT_COLUMNS))


MALFORMED_DATE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value, count(*)::BIGINT AS rows FROM trials "
    f"WHERE {c} IS NOT NULL AND {sql.registry_date_sql(c)} IS NULL GROUP BY 2"
    for c in DATE_TEXT_COLUMNS
)


def categorical_value_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spelling of status, type and funder codes against their canonical upper-case form."""
    return quality.categorical_audit(trials(spark, base_dir), ["study_status", "study_type", "funder_type"])


CATEGORICAL_VALUE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value, count(*)::BIGINT AS rows, "
    f"nullif(upper({sql.outer_trimmed(c)}), '') AS canonical, "
    f"coalesce({c} = nullif(upper({sql.outer_trimmed(c)}), ''), false) AS is_canonical FROM trials GROUP BY {c}"
    for c in ("study_status", "study_type", "funder_type")
)


def study_counts_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows by study type and status with per-type subtotals and a grand total."""
    return design.study_counts_rollup(trials(spark, base_dir))


STUDY_COUNTS_ROLLUP_SQL = (
    "SELECT CASE grouping(study_type, study_status) WHEN 0 THEN 'pair' WHEN 1 THEN 'type' ELSE 'all' END AS level, "
    "study_type, study_status, count(*)::BIGINT AS rows FROM trials GROUP BY ROLLUP (study_type, study_status)"
)


def intervention_kind_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interventions per kind across the deduplicated registry."""
    return design.intervention_kinds(current_trials(spark, base_dir, "interventions"))


INTERVENTION_KIND_FREQUENCY_SQL = (
    "SELECT kind, count(*)::BIGINT AS mentions, count(DISTINCT r)::BIGINT AS studies FROM (SELECT r, "
    "trim(CASE WHEN position(': ' IN p) > 0 THEN p[1:position(': ' IN p) - 1] ELSE p END, ' ') AS kind FROM "
    f"(SELECT row_number() OVER () AS r, unnest(string_split(interventions, '|')) AS p FROM ({sql.current_trials('interventions')}) "
    "WHERE interventions IS NOT NULL) WHERE p <> '') GROUP BY 1"
)


def design_attribute_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Studies per design attribute and value."""
    return design.design_attributes(current_trials(spark, base_dir, "study_design"))


DESIGN_ATTRIBUTE_FREQUENCY_SQL = (
    "SELECT attribute, value, count(DISTINCT r)::BIGINT AS studies FROM (SELECT r, "
    "trim(CASE WHEN position(': ' IN p) > 0 THEN p[1:position(': ' IN p) - 1] ELSE p END, ' ') AS attribute, "
    "CASE WHEN position(': ' IN p) > 0 THEN trim(p[position(': ' IN p) + 2:], ' ') END AS value FROM "
    f"(SELECT row_number() OVER () AS r, unnest(string_split(study_design, '|')) AS p FROM ({sql.current_trials('study_design')}) "
    "WHERE study_design IS NOT NULL) WHERE p <> '') GROUP BY 1, 2"
)


def phase_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Studies per single trial phase."""
    return design.phase_counts(current_trials(spark, base_dir, "phases"))


PHASE_FREQUENCY_SQL = (
    "SELECT phase, count(*)::BIGINT AS studies FROM (SELECT DISTINCT nct_number, p AS phase FROM "
    f"(SELECT nct_number, unnest(string_split(phases, '|')) AS p FROM ({sql.current_trials('phases')}) WHERE phases IS NOT NULL) "
    "WHERE p <> '') GROUP BY 1"
)


def enrollment_stats_by_phase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrollment count, total, mean and exact median per phases value."""
    return design.enrollment_by_phase(current_trials(spark, base_dir, "phases", "enrollment"))


ENROLLMENT_STATS_BY_PHASE_SQL = (
    "SELECT phases, count(*)::BIGINT AS studies, count(enrollment)::BIGINT AS reported, sum(enrollment)::BIGINT AS total, "
    "avg(enrollment)::DOUBLE AS mean_enrollment, quantile_cont(enrollment::DOUBLE, 0.5) AS median_enrollment "
    f"FROM ({sql.current_trials('phases', 'enrollment')}) GROUP BY 1"
)


def prepared_trials_partitioned_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """The prepared registry written partitioned by completion year, published atomically."""
    from trialgrid.operators.prepare import prepare_trials
    prepared = prepare_trials(trials(spark, base_dir))
    out = prepared.withColumn("completion_year", F.year("completion_date"))
    return write_table(out, "prepared_trials_by_completion_year", partition_by=["completion_year"])


PREPARED_TRIALS_PARTITIONED_WRITE_SQL = (
    "SELECT study_status, conditions, funder_type, study_type, phases, "
    f"{sql.START} AS start_date, {sql.COMPLETION} AS completion_date, last_update_posted, "
    f"year({sql.COMPLETION})::INTEGER AS completion_year FROM trials"
)



# ---- activity and follow-up ------------------------------------------------------------------------

def sponsor_yearly_starts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Studies started per lead sponsor and start year, for sponsor activity trends."""
    return activity.sponsor_yearly_starts(current_trials(spark, base_dir, "sponsor", "start_date"))


SPONSOR_YEARLY_STARTS_SQL = (
    f"SELECT sponsor, year(s)::INTEGER AS start_year, count(*)::BIGINT AS studies FROM "
    f"(SELECT sponsor, {sql.START} AS s FROM ({sql.current_trials('sponsor', 'start_date')})) WHERE sponsor IS NOT NULL AND s IS NOT NULL "
    "GROUP BY 1, 2"
)


def condition_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first start year in which each normalized condition appears, for emerging-condition reports."""
    return activity.condition_first_seen(trials(spark, base_dir))


CONDITION_FIRST_SEEN_SQL = (
    f"WITH y AS ({CONDITION_YEARLY_COUNTS_SQL}) "
    "SELECT Condition, min(start_year) AS first_start_year, "
    "(SELECT mentions FROM y y2 WHERE y2.Condition = y.Condition AND y2.start_year = min(y.start_year)) AS first_year_mentions, "
    "sum(mentions)::BIGINT AS total_mentions FROM y GROUP BY Condition"
)


def open_study_staleness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open studies by status and years since their last update, to find records to chase."""
    return activity.open_study_staleness(current_trials(spark, base_dir))


OPEN_STUDY_STALENESS_SQL = (
    f"WITH d AS (SELECT upper(trim(study_status)) AS st, {sql.LAST_UPDATE} AS u FROM ({sql.current_trials()})) "
    "SELECT st AS study_status, floor(date_diff('day', u, (SELECT max(u) FROM d)) / 365)::INTEGER AS years_since_update, "
    "count(*)::BIGINT AS studies FROM d WHERE u IS NOT NULL AND st IN "
    "('NOT_YET_RECRUITING', 'RECRUITING', 'ENROLLING_BY_INVITATION', 'ACTIVE_NOT_RECRUITING') GROUP BY 1, 2"
)


def enrollment_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Studies enrolling at least 100 times the median of their phase and study type, for review."""
    return activity.enrollment_outliers(current_trials(spark, base_dir, "phases", "study_type", "enrollment"))


ENROLLMENT_OUTLIERS_SQL = (
    f"WITH p AS (SELECT * FROM ({sql.current_trials('phases', 'study_type', 'enrollment')}) WHERE enrollment > 0), "
    "g AS (SELECT phases, study_type, quantile_cont(enrollment::DOUBLE, 0.5) AS m FROM p GROUP BY 1, 2 "
    "HAVING count(*) >= 5) "
    "SELECT p.nct_number, p.phases, p.study_type, p.enrollment, g.m AS group_median, p.enrollment / g.m AS ratio "
    "FROM p JOIN g ON p.phases IS NOT DISTINCT FROM g.phases AND p.study_type IS NOT DISTINCT FROM g.study_type "
    "WHERE p.enrollment >= 100 * g.m"
)


def funder_status_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each status among the studies of each funder type, to compare outcomes across funders."""
    return activity.funder_status_mix(current_trials(spark, base_dir, "funder_type"))


FUNDER_STATUS_MIX_SQL = (
    "SELECT funder_type, study_status, studies, studies / sum(studies) OVER (PARTITION BY funder_type) AS share "
    "FROM (SELECT funder_type, upper(trim(study_status)) AS study_status, count(*)::BIGINT AS studies "
    f"FROM ({sql.current_trials('funder_type')}) GROUP BY 1, 2)"
)


def trial_length_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of trials still running after each number of months, per study type.  Statistics over finished trials
    alone make trials look shorter than they are, since long ones are more often still open."""
    return survival.length_survival(trials(spark, base_dir))


TRIAL_LENGTH_SURVIVAL_SQL = (
    "WITH known AS (SELECT study_type, study_status IN ('COMPLETED', 'TERMINATED') AS ended, "
    f"{sql.START} AS s, CASE WHEN study_status IN ('COMPLETED', 'TERMINATED') THEN {sql.COMPLETION} ELSE {sql.LAST_UPDATE} END AS e "
    "FROM trials WHERE study_status IN ('COMPLETED', 'TERMINATED', 'RECRUITING', 'ENROLLING_BY_INVITATION', 'ACTIVE_NOT_RECRUITING')), "
    f"lengths AS (SELECT study_type, floor({months_between_sql('e', 's')})::INT AS month, ended FROM known WHERE e >= s), "
    "steps AS (SELECT a.study_type, a.month, (SELECT count(*) FROM lengths b WHERE b.study_type IS NOT DISTINCT FROM a.study_type AND b.month >= a.month) AS at_risk, "
    "count(*) AS ended FROM lengths a WHERE a.ended GROUP BY ALL) "
    "SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY study_type ORDER BY month) AS still_running FROM steps"
)


def review_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten studies per study type and start year to check by hand: those with the smallest seeded digests, so that the
    same registry gives the same sample."""
    return sampling.lowest_lots(dedup.latest_snapshot_rows(trials(spark, base_dir)))


REVIEW_SAMPLE_SQL = (
    f"SELECT study_type, year({sql.START})::INT AS start_year, nct_number, study_title, count(*) OVER g AS group_studies "
    f"FROM ({sql.SNAPSHOT_DEDUP}) WINDOW g AS (PARTITION BY study_type, year({sql.START})) "
    f"QUALIFY row_number() OVER (PARTITION BY study_type, year({sql.START}) ORDER BY sha256('1:' || nct_number)) <= 10"
)


def sponsor_condition_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sponsors whose most studied condition changed from one five-year period of start dates to the next."""
    return sponsors.top_condition_shifts(current_trials(spark, base_dir, "sponsor", "start_date", "conditions"))


SPONSOR_CONDITION_SHIFT_SQL = (
    f"WITH studies AS ({sql.current_trials('sponsor', 'start_date', 'conditions')}), "
    f"tokens AS (SELECT DISTINCT nct_number, sponsor, year({sql.START}) // 5 * 5 AS p, trim(lower(c), ' ') AS c FROM "
    "(SELECT *, unnest(string_split(conditions, '|')) AS c FROM studies) WHERE c <> '' AND sponsor IS NOT NULL), "
    "top AS (SELECT sponsor, p, c, count(*) AS n FROM tokens WHERE p IS NOT NULL GROUP BY sponsor, p, c "
    "QUALIFY row_number() OVER (PARTITION BY sponsor, p ORDER BY count(*) DESC, c) = 1) "
    "SELECT a.sponsor, b.p::INT AS period_start, a.c AS previous_condition, a.n AS previous_studies, b.c AS condition, b.n AS studies "
    "FROM top a JOIN top b ON a.sponsor = b.sponsor AND b.p = a.p + 5 AND a.c <> b.c"
)
