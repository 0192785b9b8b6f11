"""Trial lengths: valid date pairs, month arithmetic and their statistics.

A row's length counts when both dates convert and completion is on or after the start; zero lengths and
outliers stay, reversed pairs do not.  Exact medians use Spark's ``percentile`` aggregate, whose partial
state is a value-to-count map: lengths are multiples of 1/31 month within a bounded span, so the map
stays small however many rows a group holds, and partial maps merge without moving rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialgrid.functions.columns import with_computed
from trialgrid.functions.dates import months_between, registry_date_of

PERCENTILES = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)
APPROX_PERCENTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def with_dates(df: DataFrame, start: str = "start_date", end: str = "completion_date") -> DataFrame:
    """Replace both date columns by their registry-rule dates."""
    return df.withColumns({start: registry_date_of(df, start), end: registry_date_of(df, end)})


def valid_intervals(df: DataFrame, start: str = "start_date", end: str = "completion_date") -> DataFrame:
    """Rows whose dates both exist and end on or after the start (dates must already be typed)."""
    return df.where(_q(start).isNotNull() & _q(end).isNotNull() & (_q(end) >= _q(start)))


def durations(df: DataFrame, start: str = "start_date", end: str = "completion_date",
              keep=("nct_number",)) -> DataFrame:
    """Per qualifying row: kept columns, both dates and duration_months.

    Rows missing either raw date are dropped first (a filter the Parquet scan applies); the two dates
    are then converted once per row and reused by the validity test and the month arithmetic.
    """
    present = df.where(_q(start).isNotNull() & _q(end).isNotNull())
    typed = with_computed(present, [_q(c) for c in keep],
                          **{start: registry_date_of(df, start), end: registry_date_of(df, end)})
    return valid_intervals(typed, start, end).select(
        *[_q(c) for c in keep], _q(start), _q(end), months_between(_q(end), _q(start)).alias("duration_months"))


def duration_stats(durs: DataFrame, group=(), value: str = "duration_months") -> DataFrame:
    """Count, mean and sample deviation (rounded to 2), min, max and exact median, per group."""
    v = F.col(value)
    aggs = [
        F.count(v).alias("trials_measured"),
        F.round(F.avg(v), 2).alias("mean_duration_months"),
        F.round(F.stddev_samp(v), 2).alias("stddev_duration_months"),
        F.min(v).alias("min_duration_months"),
        F.max(v).alias("max_duration_months"),
        F.percentile(v, F.lit(0.5)).alias("median_duration_months"),
    ]
    return durs.groupBy(*group).agg(*aggs) if group else durs.agg(*aggs)


def exact_percentiles(durs: DataFrame, ps=PERCENTILES, value: str = "duration_months") -> DataFrame:
    """Exact interpolated percentiles, one row per p."""
    arr = durs.agg(F.percentile(F.col(value), F.array(*[F.lit(p) for p in ps])).alias("__v"))
    return arr.select(F.inline(F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"),
                                            F.coalesce(F.col("__v"), F.array_repeat(F.lit(None).cast("double"), len(ps))).alias("value"))))


def approx_percentiles(durs: DataFrame, ps=APPROX_PERCENTILES, value: str = "duration_months",
                       accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna percentiles (rank error about 1/accuracy of n); values are input values."""
    arr = durs.agg(F.percentile_approx(F.col(value), [float(p) for p in ps], accuracy).alias("__v"))
    return arr.select(F.inline(F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"),
                                            F.coalesce(F.col("__v"), F.array_repeat(F.lit(None).cast("double"), len(ps))).alias("value"))))


def active_per_month(durs: DataFrame, start: str = "start_date", end: str = "completion_date") -> DataFrame:
    """Rows active in each calendar month, from the start month to the completion month inclusive.

    Each row emits one (month, +1) at its start month and one (month after completion, -1); a running
    sum over months gives the active count.  Work is linear in rows, not in rows x months, and the
    running sum runs over the small per-month table.
    """
    first = F.trunc(_q(start), "month")
    after = F.add_months(F.trunc(_q(end), "month"), 1)
    deltas = durs.select(F.inline(F.array(
        F.struct(first.alias("month_start"), F.lit(1).alias("d")),
        F.struct(after.alias("month_start"), F.lit(-1).alias("d")),
    )))
    per_month = deltas.groupBy("month_start").agg(F.sum("d").cast(T.LongType()).alias("delta"))
    # Bounds come from the per-month table itself, so the scan and its shuffle are shared.
    bounds = per_month.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    months = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month_start"))
    w = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = months.join(per_month, "month_start", "left").fillna(0, ["delta"])
    running = filled.select("month_start", F.sum("delta").over(w).cast(T.LongType()).alias("active"))
    return running.where(F.col("active") > 0)


def interval_categories(df: DataFrame, start: str = "start_date", end: str = "completion_date") -> DataFrame:
    """Rows per state of the date pair: unparsed, missing, reversed, zero length or valid."""
    s, e = registry_date_of(df, start), registry_date_of(df, end)
    raw_s, raw_e = _q(start), _q(end)
    category = (
        F.when(raw_s.isNotNull() & s.isNull(), "start_unparsed")
        .when(raw_e.isNotNull() & e.isNull(), "completion_unparsed")
        .when(raw_s.isNull(), "start_missing")
        .when(raw_e.isNull(), "completion_missing")
        .when(e < s, "reversed")
        .when(e == s, "zero_length")
        .otherwise("valid")
    )
    return df.groupBy(category.alias("category")).agg(F.count(F.lit(1)).alias("rows"))
