import os
import re
import tempfile

import pytest

from claimflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    # A folder of its own per session, so that no test reads tables of an earlier one.
    folder = tempfile.mkdtemp(prefix="claimflow-tests-")
    s = build_session("local[4]", shuffle_partitions=4, app="claimflow-tests", checkpoint_dir=folder)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")
