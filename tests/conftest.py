import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
TESTS = os.path.dirname(os.path.abspath(__file__))
if TESTS not in sys.path:
    sys.path.insert(0, TESTS)


@pytest.fixture(scope="session")
def spark():
    from carepipe.session import build_session

    scratch = tempfile.mkdtemp(prefix="carepipe-test-")
    session = build_session(
        master="local[8]", app_name="carepipe-tests", shuffle_partitions=8,
        extra_conf={
            "spark.driver.memory": "8g", "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            # tests name their own checkpoint folder; clusters set a shared one
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from oracle import data_dir
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    from oracle import data_dir
    return data_dir("odd")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="carepipe-run-")
