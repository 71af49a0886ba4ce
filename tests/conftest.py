import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from starmart.session import local_session
    session = local_session(cores=4, shuffle_partitions=8, app="starmart-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    # The folder holding sf0.001, sf0.01, sf0.1 and odd; set for every process that runs tests.
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture()
def work(spark):
    from starmart.session import new_work_dir
    return new_work_dir(spark, "test")
