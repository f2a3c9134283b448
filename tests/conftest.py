import os
from contextlib import contextmanager

import pytest

from tests.support.odd_rows import make_edge_case_tables
from tests.support.plans import FORCE_LARGE_TABLE_CONF
from tests.support.rows import write_tables
from tripmart.session import local_session
from tripmart.sources.tables import INPUT_SCHEMAS
from tripmart.storage.files import Folder
from tripmart.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    catalog_dir = str(tmp_path_factory.mktemp("catalog"))
    session = local_session(
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": catalog_dir,
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(settings):
    settings(FORCE_LARGE_TABLE_CONF)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@contextmanager
def _simulate_stop(publish):
    def publish_and_fail(*args):
        publish(*args)
        raise OSError("simulated stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(Folder, "publish_text", publish_and_fail)
        yield


@pytest.fixture
def stop_before_publishing():
    """Return a context manager factory that fails a job after it writes its files but before it publishes them."""
    return lambda: _simulate_stop(lambda *args: None)


@pytest.fixture
def stop_after_publishing():
    """Return a context manager factory that fails a job immediately after it publishes a version."""
    return lambda: _simulate_stop(Folder.publish_text)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in INPUT_SCHEMAS}
    )


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def any_dir(request):
    """Parametrize a test over the sample, edge-case and empty input directories."""
    return request.getfixturevalue(request.param)
