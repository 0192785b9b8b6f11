"""Value and token frequencies.

Counting is a ``groupBy`` with partial (map-side) aggregation, so a hot value -- one study type or one
condition holding a large share of rows -- is collapsed to one partial count per task before the
shuffle.  Top-k keeps ``orderBy`` and ``limit`` adjacent so Spark plans ``TakeOrderedAndProject``
instead of a global sort.  Ties at the cut go to the smaller key in binary string order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialgrid.functions.columns import with_computed
from trialgrid.functions.dates import registry_date_of
from trialgrid.functions.text import canonical_text, normalize_token, split_items


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def value_counts(df: DataFrame, col: str, k: int | None = 20, name: str | None = None,
                 count_name: str = "Frequency") -> DataFrame:
    """Most frequent non-null values of a column, as stored (no normalization)."""
    out = name or col
    counted = (df.where(_q(col).isNotNull()).groupBy(_q(col).alias(out))
               .agg(F.count(F.lit(1)).alias(count_name)))
    return top_k(counted, count_name, k, out) if k is not None else counted


def top_k(df: DataFrame, by: str, k: int, tiebreak: str) -> DataFrame:
    """First k rows by ``by`` descending, ties to the smaller ``tiebreak``."""
    return df.orderBy(_q(by).desc(), _q(tiebreak).asc()).limit(k)


def item_pieces(df: DataFrame, col: str, sep: str = "|", keep=()) -> DataFrame:
    """One row per piece of a delimited field, empty pieces dropped; ``keep`` columns ride along."""
    exploded = df.select(*[_q(c) for c in keep], F.explode(split_items(_q(col), sep)).alias("__piece"))
    return exploded.where(F.col("__piece") != "")


def explode_tokens(df: DataFrame, col: str, sep: str = "|", keep=(), name: str = "Condition") -> DataFrame:
    """One normalized row per item: split, drop exactly-empty pieces, then lower-case and strip spaces.

    Filtering happens before normalizing, so a piece of only spaces survives as ''.  Repeats within one
    row each give a row; a null field gives none.
    """
    pieces = item_pieces(df, col, sep, keep)
    return pieces.select(*[_q(c) for c in keep], normalize_token(F.col("__piece")).alias(name))


def token_frequency(df: DataFrame, col: str = "conditions", sep: str = "|", name: str = "Condition") -> DataFrame:
    """Untruncated mention count per normalized token."""
    return explode_tokens(df, col, sep, name=name).groupBy(name).agg(F.count(F.lit(1)).alias("Frequency"))


def top_tokens(df: DataFrame, col: str = "conditions", sep: str = "|", k: int = 10, name: str = "Condition") -> DataFrame:
    """The k most mentioned normalized tokens."""
    return top_k(token_frequency(df, col, sep, name), "Frequency", k, name)


def canonical_frequency(df: DataFrame, col: str = "conditions", k: int = 10) -> DataFrame:
    """Top-k by the stricter canonical form (all Unicode white space folded); blank pieces dropped."""
    canon = item_pieces(df, col).select(canonical_text(F.col("__piece")).alias("Condition"))
    counted = canon.where(F.col("Condition") != "").groupBy("Condition").agg(F.count(F.lit(1)).alias("Frequency"))
    return top_k(counted, "Frequency", k, "Condition")


def variant_groups(df: DataFrame, col: str = "conditions") -> DataFrame:
    """Canonical forms reached by more than one raw spelling, with spelling and mention counts."""
    pieces = item_pieces(df, col)
    per_spelling = pieces.groupBy(F.col("__piece").alias("raw")).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_spelling.groupBy(canonical_text(F.col("raw")).alias("canonical"))
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").cast(T.LongType()).alias("mentions"))
        .where(F.col("variants") > 1)
    )


def yearly_token_counts(df: DataFrame, col: str = "conditions", date_col: str = "start_date") -> DataFrame:
    """Token mentions per (token, calendar year of ``date_col``); the year is null when the date is."""
    with_year = df.select(_q(col), F.year(registry_date_of(df, date_col)).alias("start_year"))
    tokens = explode_tokens(with_year, col, keep=("start_year",))
    return tokens.groupBy("Condition", "start_year").agg(F.count(F.lit(1)).alias("mentions"))


def distinct_row_tokens(df: DataFrame, col: str = "conditions", keep=()) -> DataFrame:
    """Per row, the sorted distinct array of its normalized tokens (rows without tokens dropped)."""
    arr = F.filter(split_items(_q(col)), lambda p: p != "")
    toks = F.array_sort(F.array_distinct(F.transform(arr, normalize_token)))
    rows = with_computed(df.where(_q(col).isNotNull()), [_q(c) for c in keep], tokens=toks)
    return rows.where(F.size("tokens") > 0)


def cooccurrence(df: DataFrame, col: str = "conditions") -> DataFrame:
    """Rows listing each unordered pair of different tokens.

    Pairs are generated inside each row from its own sorted distinct token array (quadratic only in the
    length of that row's list), then counted with partial aggregation.
    """
    rows = distinct_row_tokens(df, col)
    pairs = F.flatten(F.transform(
        F.col("tokens"),
        lambda a, i: F.transform(F.slice(F.col("tokens"), i + 2, F.size(F.col("tokens"))),
                                 lambda b: F.struct(a.alias("condition_a"), b.alias("condition_b"))),
    ))
    return (rows.select(F.inline(pairs))
            .groupBy("condition_a", "condition_b").agg(F.count(F.lit(1)).alias("studies")))


def approx_distinct_tokens(df: DataFrame, col: str = "conditions", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct normalized tokens; one pass, no token shuffle."""
    return explode_tokens(df, col).agg(
        F.approx_count_distinct("Condition", rsd).cast(T.LongType()).alias("distinct_conditions"))


def heavy_hitters(df: DataFrame, col: str = "conditions", share: float = 0.005) -> DataFrame:
    """Tokens holding at least ``share`` of all mentions, with their counts.

    Counts are exact: partial aggregation shrinks each task's tokens to one count per distinct token
    before the shuffle; the mention total is summed from those counts as a scalar subquery, so both
    read the same shuffle output and the table is scanned once.
    """
    tokens = explode_tokens(df, col)
    counts = tokens.groupBy("Condition").agg(F.count(F.lit(1)).alias("mentions"))
    total = counts.agg(F.sum("mentions")).scalar()
    return counts.where(F.col("mentions") >= total * F.lit(share)).select("Condition", "mentions")
