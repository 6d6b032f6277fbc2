import os
import tempfile

import pytest

from cellstream.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cellstream-tests-")
    session = build_session(
        "local[8]", "cellstream-tests", shuffle_partitions=8,
        **{"spark.sql.session.timeZone": "UTC",
           "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
           "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
           "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")
