"""One current row per study, from snapshots or from the change feed.

Both reductions are ``groupBy`` + ``min``/``max`` over a struct whose leading fields encode the
ordering rule and whose last field is the whole row.  That is an ordinary aggregate: Spark combines it
map-side, so exact copies and stale copies collapse before the shuffle and a study with very many rows
never lands in one task as a list.  Including the whole row makes the choice deterministic when the
ordering fields tie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialgrid.functions.dates import registry_date_of

FEED_ORDER = ("posted_at", "revision", "update_id")


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def snapshot_rank(df: DataFrame) -> Column:
    """Ascending key whose minimum is a study's current row: newest last_update_posted (unconverted
    dates lowest), then smallest study_status with nulls last."""
    days = F.unix_date(registry_date_of(df, "last_update_posted"))
    return F.struct(
        F.coalesce(-days, F.lit(2**31)).alias("__d"),
        F.col("study_status").isNull().alias("__sn"),
        F.col("study_status").alias("__s"),
    )


def snapshot_order(df: DataFrame, cols: list[str]) -> Column:
    """Ascending key whose minimum is a study's current row, with ``cols`` of that row in its field ``row``."""
    parts = [x for i, c in enumerate(cols) for x in (_q(c).isNull().alias(f"__n{i}"), _q(c))]
    return F.struct(snapshot_rank(df).alias("r"), F.struct(*parts).alias("row"))


def latest_snapshot_rows(df: DataFrame, key: str = "nct_number") -> DataFrame:
    """One row per study: the row with the latest update date; equal dates go to the smallest status, then to
    the smallest row, column by column with nulls last."""
    best = df.groupBy(key).agg(F.min(snapshot_order(df, df.columns)).alias("__m"))
    return best.select(*[F.col("__m.row").getField(c).alias(c) for c in df.columns])


def latest_feed_rows(feed: DataFrame, key: str = "nct_number", order=FEED_ORDER) -> DataFrame:
    """One row per study: its latest update by posted_at, revision, update_id (DELETE rows kept)."""
    cols = feed.columns
    best = feed.groupBy(key).agg(F.max(F.struct(*[_q(c) for c in order],
                                                F.struct(*[_q(c) for c in cols]).alias("row"))).alias("__m"))
    return best.select("__m.row.*")


def first_feed_rows(feed: DataFrame, key: str = "nct_number", order=FEED_ORDER) -> DataFrame:
    """One row per study: its first update by posted_at, revision, update_id."""
    cols = feed.columns
    best = feed.groupBy(key).agg(F.min(F.struct(*[_q(c) for c in order],
                                                F.struct(*[_q(c) for c in cols]).alias("row"))).alias("__m"))
    return best.select("__m.row.*")


def dedup_updates(feed: DataFrame) -> DataFrame:
    """One row per update_id; redeliveries carry equal values, so any copy will do."""
    return feed.dropDuplicates(["update_id"])


CURRENT_STATE_COLUMNS = ("nct_number", "last_update_id", "revision", "posted_at", "study_status", "study_type",
                         "conditions", "sponsor", "enrollment", "start_date", "completion_date")


def current_state(feed: DataFrame) -> DataFrame:
    """Live studies as of the whole feed: latest update per study unless that update is a DELETE."""
    latest = latest_feed_rows(feed)
    return live_view(latest)


def live_view(latest: DataFrame) -> DataFrame:
    """Project a latest-update-per-study table (tombstones included) to the live current state, as far as it has the columns."""
    return latest.where(F.col("action") != "DELETE").select(
        "nct_number", F.col("update_id").alias("last_update_id"), *[c for c in CURRENT_STATE_COLUMNS[2:] if c in latest.columns])
