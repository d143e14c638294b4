import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from crewledger import build_session
from tests.builders import LARGE_DATA_CONF, sample_lookups, write_database
from tests.odd_firm import write_edge_case_firm

pytest.register_assert_rewrite("tests.comparison")


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Limit retained UI history, since the suite runs thousands of small queries.
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_firm() -> str:
    """Return the path to a generated dataset of a few hundred employees."""
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_firm() -> str:
    """Return the path to a generated dataset of a few thousand employees, enough for training."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_firm(tmp_path_factory) -> str:
    return write_edge_case_firm(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_firm(tmp_path_factory) -> str:
    return write_database(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_firm(tmp_path) -> Callable[..., str]:
    """Provide a factory that writes the sample lookups and given tables and returns their path."""
    return lambda **rows: write_database(tmp_path / "firm", **(sample_lookups() | rows))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def small_groups(configure) -> None:
    """Force large-data code paths on small tables."""
    for key, value in LARGE_DATA_CONF.items():
        configure(key, value)


@pytest.fixture
def count_jobs(spark) -> Callable[[Callable[[], object]], int]:
    """Return a function that runs an action and counts the Spark jobs it triggers."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()

    def count(action: Callable[[], object]) -> int:
        jobs_before = scheduler.numTotalJobs()
        action()
        return scheduler.numTotalJobs() - jobs_before

    return count
