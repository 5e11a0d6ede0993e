import os
import sys

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("simrec-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def visits_of(spark):
    """Build a distinct-visits frame from {user: [(city, item), ...]}; user None is the anonymous user."""

    def build(by_user):
        rows = [(u, c, i) for u, items in by_user.items() for c, i in items]
        return spark.createDataFrame(rows, "user_id string, city_id int, item_id int")

    return build
