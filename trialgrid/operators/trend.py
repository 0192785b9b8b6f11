"""Keyword trends: studies whose condition text mentions a term, per completion year.

The whole unsplit conditions text is searched as a literal, case-insensitive substring, so one study
counts once however often it mentions the term, and longer words containing the term match too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialgrid.functions.dates import registry_date_of
from trialgrid.functions.text import contains_ignore_case

# Largest keyword table joined by broadcast; beyond it keywords are matched through a trigram index.
BROADCAST_KEYWORDS_LIMIT = 10_000


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def keyword_matches(df: DataFrame, keyword: str = "diabetes", status: str | None = "COMPLETED",
                    text: str = "conditions", date: str = "completion_date") -> DataFrame:
    """Rows whose text mentions ``keyword``, whose status equals ``status`` and whose date converts."""
    cond, d = _match(df, keyword, status, text, date)
    return (df.where(cond)
            .select("nct_number", _q(text), d.alias(date), F.year(d).alias("completion_year")))


def _match(df: DataFrame, keyword: str, status: str | None, text: str, date: str):
    d = registry_date_of(df, date)
    cond = contains_ignore_case(_q(text), keyword) & d.isNotNull()
    if status is not None:
        cond = cond & (F.col("study_status") == status)
    return cond, d


def keyword_trend(df: DataFrame, keyword: str = "diabetes", status: str | None = "COMPLETED",
                  year_name: str = "Completion_Year", count_name: str = "Diabetes_Studies",
                  text: str = "conditions", date: str = "completion_date") -> DataFrame:
    """Matching rows per completion year, ordered by year; years without matches are absent."""
    cond, d = _match(df, keyword, status, text, date)
    return (df.where(cond).groupBy(F.year(d).alias(year_name))
            .agg(F.count(F.lit(1)).alias(count_name)).orderBy(year_name))


def trend_series(yearly: DataFrame, year: str, n: str, by=()) -> DataFrame:
    """Chart-ready series: every year between the first and last filled (0 when absent), the change
    from the previous year (null first) and a flag on every year equal to the maximum.

    ``by`` names series keys (for example a keyword id); the windows are partitioned by them and run on
    the already aggregated one-row-per-year table.
    """
    keys = [_q(c) for c in by]
    bounds = yearly.groupBy(*keys).agg(F.min(_q(year)).alias("__lo"), F.max(_q(year)).alias("__hi"))
    years = bounds.select(*keys, F.explode(F.sequence("__lo", "__hi")).alias("year"))
    counts = yearly.select(*keys, _q(year).alias("year"), _q(n).cast(T.LongType()).alias("n"))
    filled = years.join(counts, [*by, "year"], "left").fillna(0, ["n"])
    order = Window.partitionBy(*keys).orderBy("year")
    whole = Window.partitionBy(*keys)
    return filled.select(
        *keys, "year", "n",
        (F.col("n") - F.lag("n").over(order)).alias("yoy_change"),
        (F.col("n") == F.max("n").over(whole)).alias("is_peak"),
    )


def completions_per_year(df: DataFrame, status: str = "COMPLETED") -> DataFrame:
    """Rows per completion year (null year for missing or unconverted dates) and those completed."""
    year = F.year(registry_date_of(df, "completion_date"))
    return df.groupBy(year.alias("completion_year")).agg(
        F.count(F.lit(1)).alias("studies"),
        F.count_if(F.col("study_status") == status).alias("completed"),
    )


def keyword_trends(trials: DataFrame, keywords: DataFrame, size_checked_rows: int | None = None) -> DataFrame:
    """Yearly matching rows for every keyword row, each with its own optional status condition.

    The keyword table is a small dimension (search terms).  Its row count is checked and, when within
    ``BROADCAST_KEYWORDS_LIMIT``, it is broadcast and every trial row is tested against each term
    (work linear in trial rows).  A larger table goes through an exact trigram equi-join instead.
    """
    d = registry_date_of(trials, "completion_date")
    t = (trials.where(F.col("conditions").isNotNull() & d.isNotNull())
         .select(F.lower("conditions").alias("__text"), F.col("study_status").alias("__status"),
                 F.year(d).alias("completion_year")))
    k = keywords.select("keyword_id", F.lower("keyword").alias("__kw"), F.col("study_status").alias("__kstatus"))
    matched = match_terms(t, k, size_checked_rows if size_checked_rows is not None else keywords.count())
    return matched.groupBy("keyword_id", "completion_year").agg(F.count(F.lit(1)).alias("studies"))


def match_terms(t: DataFrame, k: DataFrame, terms: int) -> DataFrame:
    """Rows of ``t`` (__text, __status) with each of the ``terms`` rows of ``k`` (__kw, __kstatus) that they hold,
    where the term's status is null or theirs."""
    status_ok = F.col("__kstatus").isNull() | (F.col("__kstatus") == F.col("__status"))
    if terms <= BROADCAST_KEYWORDS_LIMIT:
        return t.join(F.broadcast(k), F.col("__text").contains(F.col("__kw")) & status_ok, "inner")
    return _trigram_join(t, k).where(status_ok)


def _trigram_join(t: DataFrame, k: DataFrame) -> DataFrame:
    """Exact substring join for large keyword tables.

    Keywords of three or more characters are indexed by their first trigram; each text emits its
    distinct trigrams, joins on equality and is verified with ``contains``.  Shorter keywords are few
    by construction (at most every 1-2 character string) and are matched by broadcast.
    """
    t = t.withColumn("__row", F.monotonically_increasing_id())
    long_kw = k.where(F.length("__kw") >= 3).withColumn("__g", F.substring("__kw", 1, 3))
    short_kw = k.where(F.length("__kw") < 3)
    grams = t.select("*", F.explode(F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("__text") - 2, F.lit(1))),
        lambda i: F.substring("__text", i, 3)))).alias("__g"))
    long_m = grams.join(long_kw, "__g").where(F.col("__text").contains(F.col("__kw"))).drop("__g", "__row")
    short_m = t.join(F.broadcast(short_kw), F.col("__text").contains(F.col("__kw"))).drop("__row")
    return long_m.unionByName(short_m)


def forecast(series: DataFrame, yearly: DataFrame, key: str, year: str, n: str, last: int, ahead: int = 3,
             level_years: int = 3, trend_years: int = 10, damping: float = 1 / 3) -> DataFrame:
    """Counts expected in the ``ahead`` years after ``last`` for every row of ``series`` (key), from ``yearly`` up to ``last``.

    The mean of the last ``level_years`` is carried on along the straight line through the last ``trend_years``.  Its
    slope counts as far as it exceeds what chance alone gives counts of that size, and is damped, since
    trends rarely hold.  Years without a row count as 0; later years are never read.
    """
    back = F.lit(last) - F.col(year)
    recent = yearly.where((back >= 0) & (back < trend_years))
    middle, spread = (trend_years - 1) / 2, trend_years * (trend_years ** 2 - 1) / 12
    sums = recent.groupBy(key).agg(
        (F.sum(F.when(back < level_years, F.col(n)).otherwise(0)) / level_years).alias("level"),
        (F.sum((F.lit(middle) - back) * F.col(n)) / spread).alias("slope"),
        (F.sum(n) / trend_years / spread).alias("chance"))
    slope = F.when(F.col("slope") * F.col("slope") > F.col("chance"), F.col("slope") - F.col("chance") / F.col("slope")).otherwise(0.0)
    steps = F.col("step") + (level_years - 1) / 2
    return series.join(sums, key, "left").withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(ahead)))).select(
        key, (F.lit(last) + F.col("step")).cast("int").alias(year),
        F.coalesce(F.greatest(F.lit(0.0), F.col("level") + damping * slope * steps), F.lit(0.0)).alias("expected"))
