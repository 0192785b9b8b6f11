"""Forecasts of yearly counts."""

from trialgrid.operators.trend import forecast
from trialgrid.plans.research_jobs import keyword_trend_forecast
from trialgrid.sinks.tables import read_published, table_dir


def test_forecast_follows_level_and_trend(spark):
    rows = [(1, y, 50) for y in range(2010, 2030)] + [(2, y, 100 * (y - 2011)) for y in range(2012, 2022)] + [(3, 2025, 9), (4, 2012, 500)]
    yearly = spark.createDataFrame(rows, "id long, year int, n long")
    series = spark.createDataFrame([(i,) for i in range(1, 6)], "id long")
    got = {(r.id, r.year): r.expected for r in forecast(series, yearly, "id", "year", "n", 2021).collect()}
    assert sorted(got) == [(i, y) for i in range(1, 6) for y in (2022, 2023, 2024)]
    assert all(got[1, y] == 50 for y in (2022, 2023, 2024))
    assert 900 < got[2, 2022] < got[2, 2023] < got[2, 2024] < 1300
    # Only later years, a trend below zero, and no year at all.
    assert all(got[i, y] == 0 for i in (3, 4, 5) for y in (2022, 2023, 2024))


def test_forecast_is_not_much_worse_than_repeating_the_last_count(spark, data_root):
    got = keyword_trend_forecast(spark, f"{data_root}/sf0.01")
    assert got.count() == 6 * spark.read.parquet(f"{data_root}/sf0.01/keywords.parquet").count()
    error = read_published(spark, table_dir(spark, "keyword_trend_forecast_error")).first()
    assert error.forecast_error <= 1.25 * error.repeating_error
