import os
import tempfile

import pytest

from mallpulse.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="mallpulse-tests-")
    session = build_session("local[8]", app_name="mallpulse-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": os.path.join(work, "checkpoints"),
                                   "spark.sql.warehouse.dir": os.path.join(work, "warehouse"),
                                   "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data_dir():
    return os.environ["TEST_DATA_DIR"]
