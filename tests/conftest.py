import os
import re

import pytest

from rimcast.session import build_session
from tests import awkward
from tests.support import write_tables

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    rb"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    rb"|windowspecdefinition\((?:specifiedwindowframe|[^,]* (?:ASC|DESC) NULLS)"
)


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR whose tables the jobs run on",
    )


@pytest.fixture(scope="session")
def event_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="session")
def spark(tmp_path_factory, event_dir):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(event_dir),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def event_log(spark, event_dir):
    with next(event_dir.glob("local-*")).open("rb") as log_file:
        yield log_file


@pytest.fixture(autouse=True)
def only_plans_that_scale(event_log):
    """Fail any test whose query plans contain an operator that does not scale to large tables."""
    yield
    unscalable_operators = sorted(
        set(UNSCALABLE_PLAN_PATTERN.findall(event_log.read()))
    )
    assert not unscalable_operators, f"Spark ran {unscalable_operators}"


@pytest.fixture(scope="session")
def samples_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(request, samples_dir):
    return os.path.join(samples_dir, request.config.getoption("--scale"))


@pytest.fixture(scope="session")
def small_data_dir(samples_dir):
    return os.path.join(samples_dir, "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
