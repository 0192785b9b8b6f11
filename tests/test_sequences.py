"""Previous/next rows per key: the window path, the time-bucketed path for hot keys, and a brute force."""

import datetime as dt

from pyspark.sql import functions as F
from trialgrid.operators.sequences import with_neighbours

SCHEMA = "k string, t timestamp, r int, v string"


def _made_up_rows():
    # Made-up sequences: one key with many rows, several per hour, and a few short ones.
    start = dt.datetime(2020, 1, 1)
    rows = [("hot", start + dt.timedelta(minutes=7 * i), i % 3, f"s{i % 5}" if i % 11 else None) for i in range(400)]
    rows += [("a", start, 1, "x"), ("a", start + dt.timedelta(days=40), 2, "y"), ("b", start, 1, None)]
    rows += [("c", start + dt.timedelta(hours=h), h, f"c{h}") for h in (0, 1, 5, 5000)]
    return rows


def _brute_force(rows):
    out = {}
    by_key = {}
    for row in rows:
        by_key.setdefault(row[0], []).append(row)
    for seq in by_key.values():
        seq.sort(key=lambda x: (x[1], x[2]))
        for i, row in enumerate(seq):
            prev = (seq[i - 1][3],) if i > 0 else None
            nxt = (seq[i + 1][1],) if i + 1 < len(seq) else None
            out[(row[0], row[1], row[2])] = (prev, nxt)
    return out


def _run(spark, rows, hot_rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = with_neighbours(df, "k", ("t", "r"), prev=("v",), nxt=("t",), hot_rows=hot_rows).collect()
    return {(r.k, r.t, r.r): (tuple(r["__prev"]) if r["__prev"] else None, tuple(r["__next"]) if r["__next"] else None)
            for r in got}


def test_neighbours_equal_brute_force_on_both_paths(spark):
    rows = _made_up_rows()
    want = _brute_force(rows)
    for hot_rows in (10**9, 3, 0):
        assert _run(spark, rows, hot_rows) == want


def test_bucketed_path_keeps_nothing_extra(spark):
    df = spark.createDataFrame(_made_up_rows(), SCHEMA)
    out = with_neighbours(df, "k", ("t", "r"), prev=("v",), hot_rows=0)
    assert out.columns == df.columns + ["__prev", "__next"]
    assert out.count() == df.count()
    assert out.where(F.col("__prev").isNull()).count() == 4
