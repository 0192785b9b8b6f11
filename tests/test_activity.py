"""Activity reports on made-up rows: update bursts and funder status shares."""

import datetime as dt

from tests.conftest import rows_equal
from trialgrid.operators import activity

FEED_SCHEMA = ("update_id bigint, nct_number string, revision int, action string, posted_at timestamp, "
               "received_at timestamp, study_status string")


def test_funder_status_mix_shares(spark):
    rows = [("NIH", "COMPLETED"), ("NIH", " completed "), ("NIH", None), ("NIH", "TERMINATED"),
            (None, "RECRUITING"), (None, "RECRUITING")]
    df = spark.createDataFrame(rows, "funder_type string, study_status string")
    got = activity.funder_status_mix(df).collect()
    assert rows_equal(got, [("NIH", "COMPLETED", 2, 0.5), ("NIH", None, 1, 0.25), ("NIH", "TERMINATED", 1, 0.25),
                            (None, "RECRUITING", 2, 1.0)])


def test_enrollment_outliers_compare_null_groups_and_skip_small_ones(spark):
    # Made-up studies: a null-phase group of six with one value 1,000 times its median, a group of
    # four (too small to judge) with an extreme value, and zero or missing enrollments left out.
    rows = [(f"N{i}", None, "INTERVENTIONAL", e) for i, e in enumerate([10, 12, 11, 9, 10, 10_000])]
    rows += [(f"S{i}", "PHASE1", "INTERVENTIONAL", e) for i, e in enumerate([5, 5, 5, 50_000])]
    rows += [("Z1", None, "INTERVENTIONAL", 0), ("Z2", None, "INTERVENTIONAL", None)]
    df = spark.createDataFrame(rows, "nct_number string, phases string, study_type string, enrollment bigint")
    got = activity.enrollment_outliers(df).collect()
    assert rows_equal(got, [("N5", None, "INTERVENTIONAL", 10_000, 10.5, 10_000 / 10.5)])
