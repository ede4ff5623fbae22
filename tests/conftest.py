import os
from pathlib import Path

import pytest

from tallyloom.runtime.session import local_session
from tallyloom.runtime.settings import overridden
from tests.awkward import build_edge_case_tables
from tests.support import LARGE_SCALE_CONF, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(
        6,
        {
            # Allow one retry per task, as would be needed after an executor loss.
            "spark.master": "local[6, 2]",
            "spark.sql.shuffle.partitions": "3",
            "spark.driver.memory": "3g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.maxMetadataStringLength": "1000",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(params=["generated", "awkward"])
def small_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.001")


@pytest.fixture
def as_if_large(spark):
    with overridden(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def at_any_scale(spark, request):
    with overridden(spark, LARGE_SCALE_CONF if request.param == "shuffled" else {}):
        yield
