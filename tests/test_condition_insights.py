"""Frequent condition sets and breaks in trends against exhaustive searches on small invented rows."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from trialgrid.operators.condition_sets import frequent_sets
from trialgrid.operators.trend_breaks import PENALTY, best_periods, share_breaks


def test_sets_equal_counting_every_combination(spark):
    rng = random.Random(1)
    lists = [[rng.choice(["flu", "Cold ", "x", " ", "é", "pain", "fever"]) for _ in range(rng.randint(0, 6))] for _ in range(120)]
    studies = [(str(i), "|".join(items) if items else None) for i, items in enumerate(lists)]
    seen = Counter()
    for items in lists:
        tokens = sorted({i.lower().strip(" ") for i in items}, key=str.encode)
        seen.update(c for n in range(1, 7) for c in itertools.combinations(tokens, n))
    got = {r.conditions: r for r in frequent_sets(spark.createDataFrame(studies, "nct_number string, conditions string")).collect()}
    assert {c: r.studies for c, r in got.items()} == {"|".join(c): n for c, n in seen.items() if len(c) > 1 and n >= 5}
    for c, n in seen.items():
        if len(c) > 1 and n >= 5:
            row = got["|".join(c)]
            assert row.size == len(c) and row.lift == pytest.approx(n / 120 / math.prod(seen[(t,)] / 120 for t in c))


def test_rare_sets_are_left_out_of_large_registries(spark):
    studies = spark.range(300).selectExpr("string(id) as nct_number", "if(id < 20, 'a|b', if(id < 60, 'c|d', 'e')) as conditions")
    assert [r.conditions for r in frequent_sets(studies, least=5, one_in=10).collect()] == ["c|d"]
    assert frequent_sets(studies.limit(0)).count() == 0


def every_division(years):
    for n in range(years):
        for cuts in itertools.combinations(range(1, years), n):
            yield list(zip((0, *cuts), (*cuts, years), strict=True))


@pytest.mark.parametrize("seed", range(6))
def test_periods_equal_trying_every_division(seed):
    rng = np.random.default_rng(seed)
    totals = rng.integers(50, 400, 9)
    counts = rng.binomial(totals, np.repeat(rng.choice([0.0, 0.02, 0.1, 0.3], 3), 3))

    def value(periods):
        sums = [(int(counts[a:b].sum()), int(totals[a:b].sum())) for a, b in periods]
        return sum((c * math.log(c / n) if c else 0) - PENALTY for c, n in sums)

    best = max(map(value, every_division(9)))
    ties = [p for p in every_division(9) if value(p) > best - 1e-9]
    assert best_periods(counts, totals) == min(ties, key=lambda p: (len(p), [b for _, b in p]))


def test_all_names_are_judged_over_the_same_years(spark):
    rows = [("a", 2000, 50), ("a", 2001, 50), ("b", 2005, 900), ("a", 2005, 1), (None, 2001, 2)]
    got = share_breaks(spark.createDataFrame(rows, "name string, year int, n bigint"), "name", "year", "n").collect()
    assert {(r.name, r.from_year, r.to_year, r.mentions) for r in got} >= {("a", 2000, 2001, 100), ("a", 2005, 2005, 1), ("b", 2000, 2001, 0), ("b", 2005, 2005, 900)}
    assert share_breaks(spark.createDataFrame([], "name string, year int, n bigint"), "name", "year", "n").count() == 0
