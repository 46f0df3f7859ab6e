import os
import time
from pathlib import Path

import pytest

from shelfpulse.session import build_session
from shelfpulse.sources.store import Store

pytest.register_assert_rewrite("tests.support")

# Pin the process time zone because Spark converts collected timestamps to local time.
os.environ["TZ"] = "UTC"
time.tzset()


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that whole queries run on",
    )
    parser.addoption(
        "--seed", type=int, default=1, help="varies the made-up dirty tables"
    )


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--scale"))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession in a time zone far from UTC, since results must not depend on the session time zone."""
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Return an empty store in a temporary directory."""
    return Store.open(spark, str(tmp_path / "store"))
