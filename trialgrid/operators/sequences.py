"""The previous and next row of each row within its key, in a given order, without hot keys in one task.

A plain window partitioned by the key sends every row of a key to one task; a study with a third of
the feed would make that task hold a third of the data.  Keys with more than ``hot_rows`` rows are
found first with a partially aggregated count; there are at most rows / ``hot_rows`` of them, so their
names are brought to the driver and rows are split on membership.  Ordinary keys use the window.  Rows
of hot keys are split into time buckets of their leading order column: the window runs per (key,
bucket), and the first row of a bucket takes its predecessor from the last row of the key's previous
non-empty bucket (and the last row its successor from the next bucket's first).  Those come from one
summary row per (key, bucket), a table bounded by the hot keys times the buckets of the time span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialgrid.operators.joins import join_summary

# Rows above which one key's sequence is split into time buckets.
HOT_KEY_ROWS = 1_000_000
# Width of a time bucket of a hot key's sequence.
BUCKET_MICROS = 3_600_000_000
# Hot keys tested as an IN list up to this many; more are joined as a broadcast table.
IN_LIST_KEYS = 200


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def hot_keys(df: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS) -> list:
    """Keys with more than ``hot_rows`` rows; at most rows / ``hot_rows`` of them."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    return [r[0] for r in counts.where(F.col("__n") > hot_rows).select(key).collect()]


def with_neighbours(df: DataFrame, key: str, order: Sequence[str], prev: Sequence[str] = (), nxt: Sequence[str] = (),
                    hot: list | None = None, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """``df`` plus ``__prev`` (struct of ``prev`` columns of the preceding row of the same key) and
    ``__next`` (struct of ``nxt`` columns of the following row); null at either end of a sequence.

    ``order`` must order rows within a key completely; its first column is a timestamp.
    """
    hot = hot if hot is not None else hot_keys(df, key, hot_rows)
    if not hot:
        return _plain(df, key, order, prev, nxt)
    if len(hot) <= IN_LIST_KEYS:
        tagged, is_hot = df, _q(key).isin(hot)
    else:
        names = df.sparkSession.createDataFrame([(k,) for k in hot], df.select(key).schema).withColumn("__hot", F.lit(True))
        tagged = df.join(F.broadcast(names), key, "left").select(*[_q(c) for c in df.columns], "__hot")
        is_hot = F.col("__hot").isNotNull()
    plain = _plain(tagged.where(~is_hot).drop("__hot"), key, order, prev, nxt)
    return plain.unionByName(_bucketed(tagged.where(is_hot).drop("__hot"), key, order, prev, nxt))


def _cols(names: Sequence[str]) -> Column:
    return F.struct(*[_q(c) for c in names])


def _plain(df: DataFrame, key: str, order: Sequence[str], prev: Sequence[str], nxt: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumns({"__prev": F.lag(_cols(prev)).over(w) if prev else F.lit(None),
                           "__next": F.lead(_cols(nxt)).over(w) if nxt else F.lit(None)})


def _bucketed(df: DataFrame, key: str, order: Sequence[str], prev: Sequence[str], nxt: Sequence[str]) -> DataFrame:
    bucket = F.floor(F.unix_micros(_q(order[0])) / F.lit(BUCKET_MICROS))
    b = df.withColumn("__bucket", bucket)
    w = Window.partitionBy(key, "__bucket").orderBy(*order)
    local = b.withColumns({"__lp": F.lag(_cols(prev)).over(w) if prev else F.lit(None),
                           "__ln": F.lead(_cols(nxt)).over(w) if nxt else F.lit(None)})
    # Each bucket's last row (for the next bucket's first) and first row (for the previous bucket's last).
    edges = []
    if prev:
        edges.append(F.max(F.struct(_cols(order).alias("o"), _cols(prev).alias("v"))).alias("__last"))
    if nxt:
        edges.append(F.min(F.struct(_cols(order).alias("o"), _cols(nxt).alias("v"))).alias("__first"))
    ends = b.groupBy(key, "__bucket").agg(*edges)
    kw = Window.partitionBy(key).orderBy("__bucket")
    ends = ends.select(key, "__bucket",
                       (F.lag("__last").over(kw) if prev else F.lit(None)).alias("__bp"),
                       (F.lead("__first").over(kw) if nxt else F.lit(None)).alias("__bn"))
    out = join_summary(local, ends, [key, "__bucket"])
    return out.withColumns({
        "__prev": F.coalesce(F.col("__lp"), F.col("__bp.v")) if prev else F.lit(None),
        "__next": F.coalesce(F.col("__ln"), F.col("__bn.v")) if nxt else F.lit(None),
    }).drop("__bucket", "__lp", "__ln", "__bp", "__bn")
