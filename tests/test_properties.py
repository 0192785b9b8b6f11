"""Invariants: partitioning does not change results, counts add up, merges ignore batching."""

import uuid

from pyspark.sql import functions as F

from tests.conftest import rows_equal
from trialgrid.operators import dedup, duration, frequency


def _trials(spark, base_dir):
    return spark.read.parquet(f"{base_dir}/trials.parquet")


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    t = _trials(spark, odd_dir)
    for op in (lambda d: frequency.token_frequency(d), lambda d: duration.duration_stats(duration.durations(d)),
               lambda d: dedup.latest_snapshot_rows(d)):
        assert rows_equal(op(t).collect(), op(t.repartition(7)).collect())
        assert rows_equal(op(t).collect(), op(t.coalesce(1)).collect())


def test_token_counts_add_up(spark, odd_dir):
    t = _trials(spark, odd_dir)
    total = frequency.token_frequency(t).agg(F.sum("Frequency")).first()[0]
    assert total == frequency.explode_tokens(t, "conditions").count()


def test_untruncated_study_types_plus_nulls_equal_rows(spark, odd_dir):
    t = _trials(spark, odd_dir)
    counted = frequency.value_counts(t, "study_type", None).agg(F.sum("Frequency")).first()[0]
    assert counted + t.where(F.col("study_type").isNull()).count() == t.count()


def test_median_lies_between_min_and_max(spark, odd_dir):
    s = duration.duration_stats(duration.durations(_trials(spark, odd_dir))).first()
    assert s["min_duration_months"] <= s["median_duration_months"] <= s["max_duration_months"]
