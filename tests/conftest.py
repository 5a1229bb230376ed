import os

import pytest

from accordant.dataflow import limits
from accordant.session import build_session
from tests import odd_tables

# Thresholds low enough that small test inputs trigger the query plans for very large tables.
FORCE_SPLIT_SETTINGS = {
    limits.BROADCAST_BYTES.setting: "0",
    limits.MAX_FREQUENT_LABELS.setting: "12",
    limits.MAX_GROUP_ROWS.setting: "1",
    limits.MAX_UNSPLIT_UPLOAD_BYTES.setting: "120",
    limits.RECORDS_PER_BLOCK.setting: "3",
    limits.PROVIDER_COUNT_THRESHOLD.setting: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# Simulate an externally created session that does not use the recommended settings.
NON_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "Pacific/Auckland",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """Return a session that forces the large-table query plans and uses a time zone far from UTC."""
    session = spark.newSession()
    for setting, value in (FORCE_SPLIT_SETTINGS | NON_DEFAULT_SETTINGS).items():
        session.conf.set(setting, value)
    return session


@pytest.fixture(params=["spark", "splitting_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_folder():
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "Set TEST_DATA_DIR to the folder of the sample tables"
    )


@pytest.fixture(scope="session")
def sample_folder(data_folder):
    return os.path.join(data_folder, "sf0.001")


@pytest.fixture(scope="session")
def medium_folder(data_folder):
    return os.path.join(data_folder, "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory):
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), {})
