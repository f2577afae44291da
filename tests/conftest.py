import os
from pathlib import Path

import pytest

from rightsledger.runtime import get_session
from tests.awkward import write_edge_case_dataset
from tests.support import write_dataset


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession that retries failed tasks once, to mimic cluster retries."""
    session = get_session(
        "local[*, 2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", autouse=True)
def fixed_run_date():
    """Pin the run date so results don't depend on the current date or a midnight rollover."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv("RIGHTSLEDGER_RUN_DATE", "2025-01-16")
        yield


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"), seed=7)


@pytest.fixture
def dataset(tmp_path_factory):
    """Return a factory that writes a dataset from rows per table. Omitted tables are empty."""
    return lambda **tables: write_dataset(tmp_path_factory.mktemp("dataset"), **tables)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark configuration for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
