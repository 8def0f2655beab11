import os
from pathlib import Path

import pytest

from tests.made_up import generate_dirty_tables
from tests.support import write_tables
from weirline.operators.skew import MIN_SLICE_ROWS_SETTING
from weirline.session import build_session, defaults


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.crossJoin.enabled": "false",
            # Results must not depend on the session time zone, so use an unusual one.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("dirty"), **generate_dirty_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_slices(spark):
    """Lower the skew threshold so that small test datasets have hot keys."""
    with defaults(spark, {MIN_SLICE_ROWS_SETTING: "5"}):
        yield
