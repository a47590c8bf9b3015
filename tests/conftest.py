import os

import pytest

from kioskledger.session import build_session
from tests.awkward import build_edge_case_tables
from tests.support import CANCELLED, export_file, log_row, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Thousands of tiny jobs need a large code cache and do not benefit from concurrent GC.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC",
            "spark.sql.crossJoin.enabled": "false",
            # Use a zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward():
    return build_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture(scope="session")
def idle_dir(tmp_path_factory, awkward):
    """Write tables in which every print is filtered out, and return their directory."""
    tables = {
        **awkward,
        "print_log": [
            log_row(code=9999),
            log_row(location=None, print_status=CANCELLED),
        ],
        "export_files": [export_file(1, "", "notes.txt")],
        "registry_files": [],
    }
    return write_tables(tmp_path_factory.mktemp("idle"), **tables)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    previous_settings = []

    def set_conf(key, value):
        previous_settings.append((key, spark.conf.get(key, None)))
        spark.conf.set(key, value)

    yield set_conf
    for key, previous_value in reversed(previous_settings):
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
