"""Every job that has reference SQL returns the same rows as that SQL run by DuckDB on the same tables."""

import inspect

import duckdb
import pytest

from tests.conftest import rows_equal
from trialgrid.plans import building_blocks, feed_jobs, registry_questions, registry_reports, release_jobs, research_jobs

MODULES = (registry_questions, registry_reports, feed_jobs, building_blocks, release_jobs, research_jobs)
TABLES = ("trials", "trial_updates", "export_lines", "keywords")


def _pairs():
    for m in MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ == m.__name__ and hasattr(m, f"{name.upper()}_SQL"):
                yield pytest.param(fn, getattr(m, f"{name.upper()}_SQL"), id=name)


def _duck(base_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("fn,query", list(_pairs()))
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, fn, query, which):
    base_dir = f"{data_root}/{which}"
    got = [tuple(r) for r in fn(spark, base_dir).collect()]
    want = _duck(base_dir).execute(query).fetchall()
    assert rows_equal(got, want), f"{fn.__name__}: {len(got)} rows vs {len(want)}"
