import os

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import ALL_TABLES, write_data_folder
from tillhouse.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    derby_log = tmp_path_factory.mktemp("derby") / "derby.log"
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={derby_log}",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Return a session with auto-broadcast disabled, so that jobs take the code paths for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
        pytrace=False,
    )


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(ALL_TABLES, [])
    )
