import os
from pathlib import Path

import pytest

from rungwise.operators.skew import BROADCAST_BYTES_SETTING, HOT_GROUP_ROWS_SETTING
from rungwise.session import create_session
from rungwise.sources.tables import SCHEMAS
from rungwise.sources.warehouse import Warehouse
from tests.odd_rows import make_edge_case_rows
from tests.support import write_input_files, session_settings, read_stored_rows


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.showConsoleProgress": "false",
        # This time zone has a DST transition within the test data; no result may depend on it.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(spark, data_root, tmp_path_factory):
    """Return a directory containing the smallest sample tables plus edge-case rows."""
    directory = tmp_path_factory.mktemp("sample")
    write_input_files(
        directory,
        **{table: read_stored_rows(data_root / "sf0.001", table) for table in SCHEMAS}
    )
    write_input_files(directory, **make_edge_case_rows())
    return directory


@pytest.fixture
def landing(spark, tmp_path):
    """Return a landing directory in which every table is empty."""
    write_input_files(tmp_path / "landing", **dict.fromkeys(SCHEMAS, ()))
    return tmp_path / "landing"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def at_scale(spark):
    """Force large-scale plans on small data: lower the hot-key threshold and disable broadcasts."""
    settings = {
        HOT_GROUP_ROWS_SETTING: "12",
        BROADCAST_BYTES_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["plain", "at_scale"])
def either_way(request):
    """Run a test once with the default plans and once with the large-scale plans."""
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")
