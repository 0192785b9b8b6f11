"""Jobs over the registry change feed (``trial_updates``).

The feed carries full record values per update, in arrival order, with redeliveries and rows that
arrive days late.  Every job orders a study's updates by posting time, revision and update id, never
by arrival, so late rows take their proper place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialgrid.functions.dates import months_between_sql
from trialgrid.operators import dedup, feed, trend
from trialgrid.plans import sql
from trialgrid.plans.common import current_trials, trial_updates
from trialgrid.sinks.merge import merge_into
from trialgrid.sinks.tables import source_tag, table_dir, write_table


def trial_feed_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per update_id, written as a table."""
    return write_table(dedup.dedup_updates(trial_updates(spark, base_dir)), "trial_feed_dedup")


TRIAL_FEED_DEDUP_SQL = "SELECT DISTINCT * FROM trial_updates"


def merge_feed_batch(batch: DataFrame, state_path: str) -> DataFrame:
    """Upsert a batch of feed rows into the state table at ``state_path``; returns live studies.

    The stored table keeps each study's latest update including DELETE tombstones, so that an older
    update arriving later cannot bring a deleted study back.
    """
    stored = merge_into(batch, state_path, dedup.latest_feed_rows)
    return dedup.live_view(stored)


def trial_current_state_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-state registry table rebuilt from the whole feed by keyed upsert."""
    path = table_dir(spark, f"trial_current_state/{source_tag(base_dir)}")
    return merge_feed_batch(trial_updates(spark, base_dir), path)


TRIAL_CURRENT_STATE_UPSERT_SQL = sql.CURRENT_STATE


def trial_status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-2 status history per study, written as a table."""
    return write_table(feed.status_history(trial_updates(spark, base_dir)), "trial_status_history")


TRIAL_STATUS_HISTORY_SQL = (
    "WITH u AS (SELECT DISTINCT nct_number, posted_at, revision, update_id, action = 'DELETE' AS deleted, "
    "CASE WHEN action = 'DELETE' THEN NULL ELSE study_status END AS study_status FROM trial_updates), "
    "m AS (SELECT *, lag(study_status) OVER w AS ps, lag(deleted) OVER w AS pd FROM u "
    "WINDOW w AS (PARTITION BY nct_number ORDER BY posted_at, revision, update_id)), "
    "s AS (SELECT * FROM m WHERE pd IS NULL OR pd <> deleted OR ps IS DISTINCT FROM study_status) "
    "SELECT nct_number, posted_at AS valid_from, lead(posted_at) OVER (PARTITION BY nct_number "
    "ORDER BY posted_at, revision, update_id) AS valid_to, study_status, deleted FROM s"
)


def status_transition_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of status moves between consecutive updates of a study."""
    return feed.status_transitions(trial_updates(spark, base_dir))


STATUS_TRANSITION_COUNTS_SQL = (
    "SELECT from_status, to_status, count(*)::BIGINT AS n FROM (SELECT lag(study_status) OVER w AS from_status, "
    "study_status AS to_status, row_number() OVER w AS i FROM (SELECT DISTINCT * FROM trial_updates WHERE action <> 'DELETE') "
    "WINDOW w AS (PARTITION BY nct_number ORDER BY posted_at, revision, update_id)) WHERE i > 1 GROUP BY 1, 2"
)


def feed_lateness_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per posting month: updates, late deliveries and the worst lag in seconds."""
    return feed.lateness_profile(trial_updates(spark, base_dir))


FEED_LATENESS_PROFILE_SQL = (
    "SELECT date_trunc('month', posted_at AT TIME ZONE 'UTC')::DATE AS month_start, count(*)::BIGINT AS updates, "
    "(count(*) FILTER (WHERE lag > 86400))::BIGINT AS late, max(lag)::BIGINT AS max_lag_seconds FROM "
    "(SELECT posted_at, floor((epoch_us(received_at) - epoch_us(posted_at)) / 1000000)::BIGINT AS lag "
    "FROM (SELECT DISTINCT * FROM trial_updates)) GROUP BY 1"
)


def keyword_trend_from_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Diabetes completion trend over the current state rebuilt from the feed."""
    state = dedup.current_state(trial_updates(spark, base_dir))
    return trend.keyword_trend(state, "diabetes", "COMPLETED")


KEYWORD_TREND_FROM_FEED_SQL = (
    f"SELECT year({sql.COMPLETION})::INTEGER AS Completion_Year, count(*)::BIGINT AS Diabetes_Studies "
    f"FROM ({sql.CURRENT_STATE}) WHERE contains(lower(conditions), 'diabetes') AND study_status = 'COMPLETED' "
    f"AND {sql.COMPLETION} IS NOT NULL GROUP BY 1"
)


def active_studies_as_of_year_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live studies per status at each year end of the feed's span."""
    return feed.status_as_of_year_ends(trial_updates(spark, base_dir))


ACTIVE_STUDIES_AS_OF_YEAR_END_SQL = (
    "WITH u AS (SELECT DISTINCT * FROM trial_updates), "
    "y AS (SELECT unnest(range(min(year(posted_at AT TIME ZONE 'UTC')), max(year(posted_at AT TIME ZONE 'UTC')) + 1)) AS year FROM u), "
    "l AS (SELECT y.year, u.action, u.study_status, row_number() OVER (PARTITION BY y.year, u.nct_number "
    "ORDER BY u.posted_at DESC, u.revision DESC, u.update_id DESC) AS rn FROM y JOIN u "
    "ON u.posted_at < make_timestamptz(CAST(y.year + 1 AS BIGINT), 1, 1, 0, 0, 0, 'UTC')) "
    "SELECT year::INTEGER AS year, study_status, count(*)::BIGINT AS studies FROM l WHERE rn = 1 AND action <> 'DELETE' GROUP BY 1, 2"
)


def snapshot_feed_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Studies where the deduplicated snapshot and the feed's current state disagree."""
    snapshot = current_trials(spark, base_dir)
    state = dedup.current_state(trial_updates(spark, base_dir))
    return feed.reconcile(snapshot, state)


SNAPSHOT_FEED_RECONCILIATION_SQL = (
    f"SELECT coalesce(s.nct_number, f.nct_number) AS nct_number, CASE WHEN f.nct_number IS NULL THEN 'only_snapshot' "
    "WHEN s.nct_number IS NULL THEN 'only_feed' ELSE 'status_mismatch' END AS issue, s.study_status AS snapshot_status, "
    f"f.study_status AS feed_status FROM ({sql.current_trials()}) s FULL OUTER JOIN ({sql.CURRENT_STATE}) f "
    "ON s.nct_number = f.nct_number WHERE s.nct_number IS NULL OR f.nct_number IS NULL "
    "OR s.study_status IS DISTINCT FROM f.study_status"
)


def merge_snapshot_batch(batch: DataFrame, registry_path: str) -> DataFrame:
    """Merge snapshot rows into the registry table at ``registry_path``: newest record per study wins."""
    return merge_into(batch, registry_path, dedup.latest_snapshot_rows)


def feed_update_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Studies with two or more updates posted on one day, to find feed loops and data-entry storms."""
    return feed.update_bursts(trial_updates(spark, base_dir))


FEED_UPDATE_BURSTS_SQL = (
    "SELECT nct_number, (posted_at AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS updates, "
    "(count(*) FILTER (WHERE action = 'DELETE'))::BIGINT AS deletes "
    "FROM (SELECT DISTINCT update_id, nct_number, posted_at, action FROM trial_updates) GROUP BY 1, 2 HAVING count(*) >= 2"
)


def completion_date_slippage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each study's stated completion date has moved over its updates, to judge planned dates."""
    return feed.date_slippage(trial_updates(spark, base_dir))


COMPLETION_DATE_SLIPPAGE_SQL = (
    f"WITH stated AS (SELECT DISTINCT update_id, nct_number, posted_at, revision, {sql.COMPLETION} AS d FROM trial_updates WHERE action <> 'DELETE'), "
    "steps AS (SELECT *, lag(d) OVER w AS before, first(d) OVER w AS a, row_number() OVER w AS i, count(*) OVER (PARTITION BY nct_number) AS n "
    "FROM stated WHERE d IS NOT NULL WINDOW w AS (PARTITION BY nct_number ORDER BY posted_at, revision, update_id)), "
    "studies AS (SELECT nct_number, any_value(a) AS a, max(d) FILTER (WHERE i = n) AS b, count(*) FILTER (WHERE before <> d) AS changes "
    "FROM steps WHERE n > 1 GROUP BY 1) "
    f"SELECT nct_number, a AS first_date, b AS last_date, changes, {months_between_sql('b', 'a')} AS slip_months FROM studies"
)


def late_registrations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Studies per sponsor that entered the registry only after they had begun, by their first update."""
    updates = trial_updates(spark, base_dir).select(*dedup.FEED_ORDER, "nct_number", "sponsor", "start_date")
    return feed.late_registrations(dedup.first_feed_rows(updates))


LATE_REGISTRATIONS_SQL = (
    f"WITH f AS (SELECT sponsor, CAST(posted_at AS DATE) - {sql.START} AS days FROM trial_updates "
    "QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY posted_at, revision, update_id) = 1) "
    "SELECT sponsor, count(*), count(*) FILTER (days > 0), count(*) FILTER (days > 0) / count(*), median(days) FILTER (days > 0) "
    "FROM f WHERE sponsor IS NOT NULL AND days IS NOT NULL GROUP BY sponsor"
)
