import os
from pathlib import Path

import pytest

from chatterlake.plans.scoring import ChatScorer
from chatterlake.session import build_session
from tests.awkward import write_edge_case_data_folder
from tests.support import MANY_TASKS_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Thousands of small jobs produce a lot of generated code and don't need large memory pages.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.buffer.pageSize": "1m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to verify that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_tasks(spark):
    for name, value in MANY_TASKS_CONF.items():
        spark.conf.set(name, value)
    yield
    for name in MANY_TASKS_CONF:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def sample_data():
    """The folder that holds the sample tables at scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_edge_case_data_folder(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def scorer(spark):
    return ChatScorer.create()
