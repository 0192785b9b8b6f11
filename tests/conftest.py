import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[4]").appName("trialgrid-tests")
         .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.shuffle.partitions", "4").config("spark.sql.session.timeZone", "UTC")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return f"{data_root}/odd"


def rows_equal(got, want, digits=6):
    """Order-insensitive comparison with floats rounded."""
    def norm(v):
        if isinstance(v, float):
            return round(v, digits)
        if getattr(v, "tzinfo", None) is not None:
            return v.replace(tzinfo=None)
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        return v

    def key(rows):
        return sorted((tuple(norm(x) for x in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))

    return key(got) == key(want)
