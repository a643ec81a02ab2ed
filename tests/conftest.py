"""Shared Spark session and test data fixtures."""

import pytest

from quayside import Store, build_session
from quayside.folders import CHECKPOINT_DIR_SETTING
from quayside.operators.skew import HOT_KEY_ROWS_SETTING
from tests.rough_tables import write_fuzzed_copy
from tests.small_tables import write_tables
from tests.support import FAST_STARTUP_JVM_OPTIONS, get_data_folder, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.stream.error.file={folder}/derby.log",
        "spark.buffer.pageSize": "1m",
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
    }
    with build_session("tests", "local[*]", spark_conf) as session:
        if session.conf.get(CHECKPOINT_DIR_SETTING, None) is None:
            session.sparkContext.setCheckpointDir(str(folder / "shared"))
        yield session


@pytest.fixture
def store(spark):
    return Store.scratch(spark)


@pytest.fixture
def source(tmp_path):
    """Provide a factory that writes source tables from row lists and returns their folder. Omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path / "source", **tables)


@pytest.fixture(scope="session")
def rough_folder(tmp_path_factory):
    return write_fuzzed_copy(
        get_data_folder("sf0.001"), tmp_path_factory.mktemp("rough"), seed=1
    )


@pytest.fixture
def as_if_large(spark):
    """Simulate large, skewed tables by disabling automatic broadcast joins and lowering the hot key threshold."""
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, HOT_KEY_ROWS_SETTING: 5}
    ):
        yield
