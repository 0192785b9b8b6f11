"""Hand-built registry rows covering the semantics the registry questions must keep.

Every value below is made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_equal
from trialgrid.operators import duration, frequency, prepare, quality, trend

COLS = "nct_number string, study_status string, conditions string, study_type string, start_date string, completion_date string"
EDGE = [
    ("N01", "COMPLETED", "Type 2 Diabetes|Obesity", "INTERVENTIONAL", "2020-01-15", "2020-03-15"),
    ("N02", "COMPLETED", "PREDIABETES", "INTERVENTIONAL", "2020-01-31", "2020-02-29"),
    ("N03", "COMPLETED", "Diabetes|diabetes", "OBSERVATIONAL", "2018-06", "2019-06"),
    ("N04", "Completed", "Diabetes", "INTERVENTIONAL", "2020-01-30", "2020-02-29"),
    ("N05", "RECRUITING", " Obesity ||Stroke|", "OBSERVATIONAL", "2020-05-05", "2020-05-05"),
    ("N06", "COMPLETED", "Diabetic Foot| ", None, "2021-03-01", "2021-01-01"),
    ("N07", "COMPLETED", "Diabetes", "EXPANDED_ACCESS", "2019-01-01", None),
    ("N08", "COMPLETED", 'Diabetes, "Brittle"', "INTERVENTIONAL", None, "2022-07-01"),
    ("N09", "TERMINATED", None, "INTERVENTIONAL", "1990-01-01", "2100-01-01"),
    ("N10", None, None, "OBSERVATIONAL", "not-a-date", "2021-02-30"),
]


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE, COLS)


def test_row_count_and_null_profile(edge):
    assert quality.row_count(edge).first()[0] == 10
    prof = {r[0]: (r[1], r[2]) for r in quality.null_profile(edge, ["conditions", "study_type", "completion_date"]).collect()}
    assert prof == {"conditions": (2, 20.0), "study_type": (1, 10.0), "completion_date": (1, 10.0)}


def test_study_type_frequency(edge):
    got = [tuple(r) for r in frequency.value_counts(edge, "study_type", 20).collect()]
    assert got == [("INTERVENTIONAL", 5), ("OBSERVATIONAL", 3), ("EXPANDED_ACCESS", 1)]


def test_top_conditions_filter_then_normalize(edge):
    got = [tuple(r) for r in frequency.top_tokens(edge).collect()]
    assert got == [("diabetes", 4), ("obesity", 2), ("", 1), ('diabetes, "brittle"', 1), ("diabetic foot", 1),
                   ("prediabetes", 1), ("stroke", 1), ("type 2 diabetes", 1)]


def test_durations_and_stats(edge):
    months = {r[0]: r[3] for r in duration.durations(edge).collect()}
    assert months == {"N01": 2.0, "N02": 1.0, "N03": 12.0, "N04": 0.96774194, "N05": 0.0, "N09": 1320.0}
    s = duration.duration_stats(duration.durations(edge)).first()
    assert tuple(s) == (6, 222.66, 537.6, 0.0, 1320.0, 1.5)


def test_keyword_trend_and_series(edge):
    yearly = trend.keyword_trend(edge)
    assert [tuple(r) for r in yearly.collect()] == [(2019, 1), (2020, 2), (2022, 1)]
    series = trend.trend_series(yearly, "Completion_Year", "Diabetes_Studies").orderBy("year")
    assert [tuple(r) for r in series.collect()] == [
        (2019, 1, None, False), (2020, 2, 1, True), (2021, 0, -2, False), (2022, 1, 1, False)]


def test_prepare_keeps_rows_and_is_idempotent(edge):
    once = prepare.prepare_trials(edge)
    twice = prepare.prepare_trials(once)
    assert once.count() == 10
    assert rows_equal(once.collect(), twice.collect())
    assert dict(once.dtypes)["start_date"] == "date"


def test_registry_date_rule(spark):
    from trialgrid.functions.dates import registry_date
    values = ["2020", "2020-3", "2020-3-5", " 2018-05-01", "2018-05-01T12:00", "2018-05-01 junk", "2019-01-01 ",
              "\t2019-01-01", "2018-05 x", "20190401", "2021-02-30", "TBD", "03/15/2019", "+2018-01-01", "", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(registry_date(F.col("s")).cast("string")).collect()]
    assert got == ["2020-01-01", "2020-03-01", "2020-03-05", "2018-05-01", "2018-05-01", "2018-05-01", "2019-01-01",
                   "2019-01-01", "2018-05-01", None, None, None, None, None, None, None]


def test_empty_table(spark):
    empty = spark.createDataFrame([], COLS)
    assert quality.row_count(empty).first()[0] == 0
    assert [tuple(r) for r in quality.null_profile(empty, ["conditions"]).collect()] == [("conditions", 0, None)]
    assert frequency.value_counts(empty, "study_type", 20).count() == 0
    assert frequency.top_tokens(empty).count() == 0
    assert trend.keyword_trend(empty).count() == 0
    assert trend.trend_series(trend.keyword_trend(empty), "Completion_Year", "Diabetes_Studies").count() == 0
    assert tuple(duration.duration_stats(duration.durations(empty)).first()) == (0, None, None, None, None, None)


def test_single_row_has_null_deviation(spark):
    one = spark.createDataFrame(EDGE[:1], COLS)
    assert tuple(duration.duration_stats(duration.durations(one)).first()) == (1, 2.0, None, 2.0, 2.0, 2.0)


def test_top_k_cut_goes_to_smaller_key(spark):
    rows = [(f"N{i}", "X", "a", f"TYPE_{i:02d}", None, None) for i in range(25)]
    got = [r[0] for r in frequency.value_counts(spark.createDataFrame(rows, COLS), "study_type", 20).collect()]
    assert got == [f"TYPE_{i:02d}" for i in range(20)]


def test_duplicate_report_counts_null_keys_as_one_study(spark):
    rows = [("a", "x", "2020-01-02"), ("a", "x", "2020-01-02"), ("b", "x", None), (None, "x", "2020-01-01"), (None, "y", "2021-01-01"), ("c", "x", None), ("c", None, None)]
    table = spark.createDataFrame(rows, "id string, title string, updated string")
    got = {r.id: (r.rows, r.distinct_rows, r.conflicting, str(r.latest_update)) for r in quality.duplicate_keys(table, "id", "updated").collect()}
    assert got == {"a": (2, 1, False, "2020-01-02"), None: (2, 2, True, "2021-01-01"), "c": (2, 2, True, "None")}
